"""Prefix scans over arbitrarily large groups, using only built-in functions.

The caller splits each ordered group into numbered ranges. Rows are scanned within their range, and
each range is then offset by the preceding ranges, so no task has to process an entire group.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

MAX_RANGE_BITS = 20
_RANGES_PER_PARTITION = 16
_RANGE_KEY = ["group", "range"]


class Scan(NamedTuple):
    """An associative aggregate over non-negative integers, with identity 0."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def before(self, value: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(self.aggregate(value).over(preceding_rows), F.lit(0))


def running_sum(value: Column) -> Scan:
    return Scan(value, F.sum, operator.add)


def running_max(value: Column) -> Scan:
    return Scan(value, F.max, F.greatest)


def range_bits(spark: SparkSession) -> int:
    """Return log2 of a range count large enough to balance the shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min((_RANGES_PER_PARTITION * num_partitions).bit_length(), MAX_RANGE_BITS)


def hash_range(spark: SparkSession, hash_col: Column, shared_bits: int = 0) -> Column:
    """Return the range ID for rows ordered by a 64-bit hash.

    ``shared_bits`` is the number of leading hash bits that all rows in a group have in common.
    """
    return F.shiftright(hash_col, 64 - shared_bits - range_bits(spark))


def range_totals(df: DataFrame, **scans: Scan) -> DataFrame:
    """Compute each scan's aggregate per ``group`` and ``range``."""
    agg_exprs = (scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    return df.groupBy(*_RANGE_KEY).agg(*agg_exprs)


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals_df: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add each exclusive prefix scan as ``<name>`` and its group total as ``<name>_total``.

    ``df`` must have non-null ``group`` and ``range`` columns. Rows are ordered by ``range``, then
    ``order_by``, and are shuffled once. ``df`` is read a second time unless the caller passes its
    precomputed ``range_totals`` as ``totals_df``.
    """
    if totals_df is None:
        totals_df = range_totals(df, **scans)
    group_window = Window.partitionBy("group")
    range_window = Window.partitionBy(*_RANGE_KEY).orderBy(*order_by)
    offsets, local_scans, global_scans = [], {}, {}
    for name, scan in scans.items():
        offsets.append(
            scan.before(F.col(name), group_window.orderBy("range")).alias(
                f"{name}_offset"
            )
        )
        offsets.append(
            scan.aggregate(F.col(name)).over(group_window).alias(f"{name}_total")
        )
        local_scans[name] = scan.before(scan.value, range_window)
        global_scans[name] = scan.combine(F.col(f"{name}_offset"), F.col(name))
    joined_df = df.withColumns(local_scans).join(
        totals_df.select(*_RANGE_KEY, *offsets), _RANGE_KEY
    )
    return joined_df.withColumns(global_scans).drop(
        *(f"{name}_offset" for name in scans)
    )
