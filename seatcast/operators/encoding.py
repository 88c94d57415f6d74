"""Encoding of categorical and numeric features, shared by training and scoring."""

import itertools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import collection_literal, bucketize
from seatcast.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from seatcast.operators.ranking import with_ranks

# Use linear search for up to this many edges, and binary search for more.
_MAX_LINEAR_SEARCH_EDGES = 64

_ENTRY_BYTES = 48


def count_levels(
    df: DataFrame, features: Sequence[str], kind: str = "string"
) -> DataFrame:
    """Count ``n_rows`` per ``feature`` and non-null ``level``, in one pass over all features."""
    levels_df = df.select([F.col(name).cast(kind) for name in features])
    return (
        levels_df.unpivot([], list(features), "feature", "level")
        .filter("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(F.count("*").alias("n_rows"))
    )


@dataclass(frozen=True)
class Dictionary:
    """Dictionary encoding of training levels, stored as a DataFrame to support any cardinality.

    ``table`` has one row per ``feature`` and ``level``, with its ``code`` and ``n_rows``. Codes
    start at 0 for each feature, with strings ordered by Unicode code point. Only the feature
    cardinalities (``sizes``) are kept on the driver. The table is broadcast if its measured size
    is small enough.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    is_small: bool = True

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Sequence[str],
        min_rows: int = 1,
        kind: str = "string",
    ) -> "Dictionary":
        """Build a dictionary of the levels, cast to ``kind``, with at least ``min_rows`` rows."""
        if not features:
            empty_exprs = ("'' feature", f"{kind}(NULL) level", "0 code", "0L n_rows")
            return cls(df.sparkSession.range(0).selectExpr(*empty_exprs), {})
        counts_df = count_levels(df, features, kind).filter(F.col("n_rows") >= min_rows)
        ranked_df = with_ranks(counts_df, ["feature", "level"])
        stats_df = ranked_df.groupBy("feature").agg(
            F.min("rank").alias("first"),
            F.count("*").alias("size"),
            F.expr(f"sum(octet_length(string(level)) + {_ENTRY_BYTES}) AS n_bytes"),
        )
        stats = stats_df.collect()
        min_ranks = collection_literal(
            {row.feature: row.first for row in stats}, "map<string, bigint>"
        )
        code = (F.col("rank") - min_ranks[F.col("feature")]).cast("int")
        return cls(
            ranked_df.select("feature", "level", code.alias("code"), "n_rows"),
            dict.fromkeys(features, 0) | {row.feature: row.size for row in stats},
            sum(row.n_bytes for row in stats) <= MAX_BROADCAST_BYTES,
        )

    def offsets(self, first: int = 0) -> dict[str, int]:
        """Return each feature's offset in the one-hot vector, starting from index ``first``."""
        return dict(
            zip(self.sizes, itertools.accumulate(self.sizes.values(), initial=first))
        )

    def look_up(self, df: DataFrame, feature: str, entry: str, name: str) -> DataFrame:
        """Join on each row's level to add table column ``entry`` as ``name``; null if unmatched."""
        feature_df = self.table.filter(F.col("feature") == feature)
        lookup_df = feature_df.select(
            F.col("level").alias("_level"), F.col(entry).alias("_entry")
        )
        level = F.col(feature).cast(self.table.schema["level"].dataType)
        hinted_df = lookup_df.hint("broadcast" if self.is_small else "merge")
        joined_df = lookup_join(df.withColumn("_level", level), hinted_df, ["_level"])
        return joined_df.withColumn(name, F.col("_entry")).drop("_level", "_entry")

    def with_codes(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add each feature's code as column ``prefix + feature``, overwriting it by default.

        Null and unseen levels share one extra code, equal to the feature's cardinality.
        """
        for feature, size in self.sizes.items():
            name = prefix + feature
            df = self.look_up(df, feature, "code", name).fillna(size, name)
        return df

    def with_one_hot(
        self, df: DataFrame, numbers: Sequence[str], name: str
    ) -> DataFrame:
        """Add a sparse vector of the numeric columns ``numbers``, then one indicator per level.

        The vector is a struct of ``size``, ascending ``indices`` and their ``values``, so row size
        is independent of cardinality. Null and unseen levels set no indicator.
        """
        encoded_df = df
        index_cols = [F.lit(i) for i in range(len(numbers))]
        for feature, offset in self.offsets(len(numbers)).items():
            encoded_df = self.look_up(encoded_df, feature, "code", f"_code_{feature}")
            index_cols.append(F.coalesce(F.col(f"_code_{feature}") + offset, F.lit(-1)))
        indices = F.array_remove(F.array(*index_cols).cast("array<int>"), -1)
        ones = F.array_repeat(F.lit(1.0), F.size(indices) - len(numbers))
        vector = F.struct(
            F.lit(len(numbers) + sum(self.sizes.values())).alias("size"),
            indices.alias("indices"),
            F.concat(F.array(*numbers).cast("array<double>"), ones).alias("values"),
        )
        return encoded_df.withColumn(name, vector).drop(
            *(f"_code_{col}" for col in self.sizes)
        )

    def levels_of(
        self, pairs: Collection[tuple[str, int]]
    ) -> dict[tuple[str, int], str | float]:
        """Decode (feature, code) pairs, such as those used in a model's splits, to their levels."""
        if not pairs:
            return {}
        pairs_table = pa.table(dict(zip(("feature", "code"), zip(*pairs))))
        pairs_df = self.table.sparkSession.createDataFrame(pairs_table)
        matches = self.table.join(pairs_df, ["feature", "code"], "left_semi").collect()
        return {(row.feature, row.code): row.level for row in matches}


def to_dense_array(vector_col: str) -> Column:
    """Convert a sparse vector column from ``Dictionary.with_one_hot`` to a dense array."""
    indices, values, size = (
        f"`{vector_col}`.{field}" for field in ("indices", "values", "size")
    )
    gap_zeros = f"array_repeat(0D, place - coalesce(get({indices}, n - 1), -1) - 1)"
    entries = (
        f"transform({indices}, (place, n) -> array_append({gap_zeros}, {values}[n]))"
    )
    trailing_zeros = (
        f"array_repeat(0D, {size} - coalesce(array_max({indices}), -1) - 1)"
    )
    return F.expr(f"concat(flatten({entries}), {trailing_zeros})")


def with_bucket_index(
    df: DataFrame, column: str, edges: Sequence[float], name: str
) -> DataFrame:
    """Add the index of the first edge that is at least the value. ``edges`` must be ascending.

    Null, NaN and values above the last edge get index ``len(edges)``.
    """
    if len(edges) <= _MAX_LINEAR_SEARCH_EDGES:
        index = bucketize(column, edges, range(len(edges) + 1))
        return df.withColumn(name, index.cast("int"))
    splits = [-np.inf, *np.nextafter(edges, np.inf).tolist(), np.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol=name, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(
        name, F.least(name, F.lit(len(edges))).cast("int")
    )
