"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import collection_literal
from seatcast.session import materialize


def with_ranks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Materialize ``df`` and add a consecutive, zero-based ``rank`` ordered by ``order_cols``.

    ``order_cols`` should form a unique key. Each task sorts and numbers one range partition. Only
    per-partition statistics are collected, and the running row count gives each partition's offset.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    id_cols = {
        "_range": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        materialized_df.groupBy("_range").agg(F.min("rank"), F.count("*")).collect()
    )
    offsets, preceding_rows = [], 0
    for partition_id, min_id, row_count in partition_stats:
        offsets += [preceding_rows - min_id] * (partition_id + 1 - len(offsets))
        preceding_rows += row_count
    offset = F.get(collection_literal(offsets, "array<bigint>"), "_range")
    return materialized_df.withColumn("rank", F.col("rank") + offset).drop("_range")
