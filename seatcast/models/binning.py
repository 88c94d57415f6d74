"""Bin predictors into small integers, so that training rows can be aggregated into cell counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.operators.encoding import Dictionary, count_levels, with_bucket_index
from seatcast.session import run_concurrently, materialize


def _nullify_unsplittable_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns as doubles, nulling NaN and +inf, which no threshold can send left."""
    return df.selectExpr(
        *(
            f"if(`{name}` < double('inf'), double(`{name}`), NULL) AS `{name}`"
            for name in columns
        )
    )


def _compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, np.ndarray]:
    """Compute the upper edges of up to ``max_bins`` roughly equal-frequency bins per column.

    A column with at most ``max_bins`` distinct values uses all of them as edges. Otherwise the
    edges are exact quantiles, computed from cumulative counts within range partitions and across
    the partition totals. The result does not depend on the partition boundaries.
    """
    if not columns:
        return {}
    value_counts_df = count_levels(
        _nullify_unsplittable_values(df, columns), columns, "double"
    ).toDF("name", "value", "count")
    partitioned_df = value_counts_df.repartitionByRange("name", "value")
    column_window = Window.partitionBy("name")
    counts_df = materialize(partitioned_df.withColumn("range", F.spark_partition_id()))
    totals_df = counts_df.groupBy("name", "range").agg(
        F.sum("count").alias("n"), F.count("*").alias("values")
    )
    offsets_df = totals_df.select(
        "name",
        "range",
        (F.sum("n").over(column_window.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(column_window).alias("n_rows"),
        F.sum("values").over(column_window).alias("n_values"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("name", "range").orderBy("value")
    )
    is_bin_edge = (
        f"reached * {max_bins} div n_rows > (reached - count) * {max_bins} div n_rows"
    )
    edges_df = (
        counts_df.join(offsets_df, ["name", "range"])
        .withColumn("reached", F.col("before") + running_count)
        .filter(f"n_values <= {max_bins} OR {is_bin_edge}")
    )
    edge_names, edge_values = (
        c.to_numpy() for c in edges_df.select("name", "value").toArrow().columns
    )
    return {name: np.sort(edge_values[edge_names == name]) for name in columns}


def bin_column(predictor: str) -> str:
    return f"bin_{predictor}"


class FeatureBins(NamedTuple):
    """The metadata about a predictor that is needed to grow a tree."""

    size: int
    is_category: bool


@dataclass(frozen=True)
class Binning:
    """Bin definitions for numeric and categorical predictors.

    Numeric predictors get ascending intervals. Categorical (string) predictors get bin 0 for null
    and then one bin per level. Every predictor has a final catch-all bin, which no split sends
    left. Categorical ``levels``, and the ``values`` of numeric predictors with one bin per value,
    remain distributed tables. Only a bounded number of quantile ``edges`` is held on the driver.
    """

    predictors: tuple[str, ...]
    levels: Dictionary
    values: Dictionary
    edges: Mapping[str, np.ndarray]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        max_bins: int | None,
        min_level_rows: int = 1,
    ) -> "Binning":
        """Fit at most ``max_bins`` bins per numeric predictor, or one per observed value if None.

        A categorical predictor may have any number of levels. Only levels with fewer than
        ``min_level_rows`` rows, which the caller would never send left anyway, share the last bin.
        """
        dtypes = dict(df.dtypes)
        categorical_cols = [name for name in predictors if dtypes[name] == "string"]
        numeric_cols = [name for name in predictors if name not in categorical_cols]
        exact_cols, quantile_cols = (
            (numeric_cols, []) if max_bins is None else ([], numeric_cols)
        )
        fitted = run_concurrently(
            df.sparkSession,
            lambda: Dictionary.learn(df, categorical_cols, min_level_rows),
            lambda: Dictionary.learn(
                _nullify_unsplittable_values(df, exact_cols), exact_cols, kind="double"
            ),
            lambda: _compute_quantile_edges(df, quantile_cols, max_bins),
        )
        return cls(tuple(predictors), *fitted)

    @cached_property
    def columns(self) -> list[str]:
        return [bin_column(name) for name in self.predictors]

    def bins(self, predictors: Sequence[str]) -> tuple[FeatureBins, ...]:
        bins_by_name = {
            name: FeatureBins(len(edges) + 1, False)
            for name, edges in self.edges.items()
        }
        bins_by_name |= {
            name: FeatureBins(size + 1, False)
            for name, size in self.values.sizes.items()
        }
        bins_by_name |= {
            name: FeatureBins(size + 2, True)
            for name, size in self.levels.sizes.items()
        }
        return tuple(bins_by_name[name] for name in predictors)

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add one bin index column per predictor to the rows that the bins were fitted on."""
        for name, edges in self.edges.items():
            df = with_bucket_index(df, name, edges, bin_column(name))
        for dictionary in (self.values, self.levels):
            df = dictionary.with_codes(df, bin_column(""))
        shifted_bins = {
            bin_column(name): F.when(F.isnull(name), 0).otherwise(
                F.col(bin_column(name)) + 1
            )
            for name in self.levels.sizes
        }
        return df.withColumns(shifted_bins)

    def describe(self, splits: Sequence[tuple[str, list[int]]]) -> list[dict]:
        """Convert each split (predictor, ascending left bins) to the equivalent threshold or levels.

        Only the levels and values that the splits reference are collected from their tables.
        """
        level_splits = [split for split in splits if split[0] in self.levels.sizes]
        value_splits = [split for split in splits if split[0] in self.values.sizes]
        lookup = self.levels.levels_of(
            {
                (name, bin_id - 1)
                for name, left_bins in level_splits
                for bin_id in left_bins
            }
        )
        lookup |= self.values.levels_of(
            {(name, left_bins[-1]) for name, left_bins in value_splits}
        )

        def describe_split(name: str, left_bins: list[int]) -> dict:
            if name in self.levels.sizes:
                return {
                    "levels": tuple(
                        lookup[name, bin_id - 1] if bin_id else None
                        for bin_id in left_bins
                    )
                }
            edge = (
                self.edges[name][left_bins[-1]]
                if name in self.edges
                else lookup[name, left_bins[-1]]
            )
            return {"threshold": float(edge)}

        return [
            {"predictor": name, **describe_split(name, left_bins)}
            for name, left_bins in splits
        ]
