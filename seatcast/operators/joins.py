"""Join utilities that handle skewed keys."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
COPIES_PER_CHUNK = 1_000
ROWS_PER_TASK = 1_000_000


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to use all cores and let each task sort or aggregate in memory.

    Spark sizes partitions by compressed bytes, which for narrow rows are about 1/20 of their
    in-memory size.
    """
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``fact_df``, whose join keys may be skewed, to an aggregated ``lookup_df``.

    Adaptive query execution splits a skewed partition only when both join inputs come directly
    from a shuffle. An aggregate is already partitioned by its key and would feed the join without
    one, leaving the hot key in a single task. Adding the key's hash to the join keys forces a
    shuffle of the lookup side and stops downstream operators relying on the join's partitioning.
    """
    key_hash = F.hash(*on)
    left_df, right_df = (
        df.withColumn("_route", key_hash) for df in (fact_df, lookup_df)
    )
    return left_df.join(right_df, [*on, "_route"], how).drop("_route")


def broadcast_if_small(
    lookup_df: DataFrame, row_bytes: Column, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure ``lookup_df`` and hint a broadcast join if it fits, otherwise a sort-merge join.

    Intended for derived tables, whose size Spark cannot estimate before shuffling the other side.
    """
    total_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return lookup_df.hint("broadcast" if total_bytes <= max_bytes else "merge")


def repeat_rows(
    df: DataFrame, copies: Column, key: Sequence[str], max_copies: int | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), adding a zero-based ``copy`` index.

    This completes a one-to-many join whose many side was aggregated to counts. Counts are split
    into chunks and repartitioned by ``key`` and chunk before being exploded. If ``max_copies``,
    a known upper bound on the counts, fits in one chunk, rows are exploded without a shuffle.
    """
    counts_df = df.withColumn("_copies", F.greatest(copies.cast("long"), F.lit(1)))
    if max_copies is not None and max_copies <= COPIES_PER_CHUNK:
        copy_index = F.expr("explode(sequence(0L, _copies - 1))")
        return counts_df.withColumn("copy", copy_index).drop("_copies")
    chunk_start = F.expr(f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK}L))")
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, _copies) - 1))"
    )
    # An explicit count stops Spark from coalescing partitions that are small only until exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = counts_df.withColumn("_first", chunk_start).repartition(
        num_partitions, *key, "_first"
    )
    return chunks_df.withColumn("copy", copy_index).drop("_copies", "_first")


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    return repeat_rows(counts_df, F.col("_rows"), df.columns).drop("_rows")


def values_to_dataframe(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame, e.g. of the groups that a report must always include."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def fill_missing_groups(
    totals_df: DataFrame, groups_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``groups_df`` to ``totals_df``, zero-filling ``count_cols`` for missing groups."""
    return groups_df.join(totals_df, groups_df.columns, "left").fillna(
        0, list(count_cols)
    )
