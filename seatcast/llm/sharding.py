"""Proportional stratified interleaving, so that every shard matches the corpus's source mix.

Each source's rows are shuffled and assigned evenly spaced fractional ranks between 0 and 1.
Sorting all rows by fractional rank interleaves the sources proportionally, so any contiguous slice,
including every shard and every prefix of a shard, preserves the source proportions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm import scans
from seatcast.llm.rows import pack_row, row_hash, unpack_row
from seatcast.sources import files

# A row with rank r out of n has fractional rank (r + phase / _PHASE_RESOLUTION) / n. Each source
# has its own phase offset, so that sources of equal size do not collide on the same fractions.
_PHASE_RESOLUTION = 1 << scans.MAX_RANGE_BITS


def _group_phase(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "group"), F.lit(_PHASE_RESOLUTION))


def _round_robin_rank(num_shards: int) -> Column:
    """Re-rank a source round-robin into one bucket per shard, to separate adjacent duplicates."""
    bucket = f"(rank % {num_shards})"
    return F.expr(
        f"{bucket} * (rank_total div {num_shards}) + least({bucket}, rank_total % {num_shards})"
        f" + rank div {num_shards}"
    )


def _rows_per_fraction_range(
    group_sizes: DataFrame, num_ranges: int, seed: int
) -> DataFrame:
    """Compute each source's ``n_rows`` per fractional rank range from its row count alone."""
    range_width = _PHASE_RESOLUTION // num_ranges

    def rows_before(range_index: str) -> str:
        return f"((n * {range_width} * {range_index} - phase + {_PHASE_RESOLUTION - 1}) div {_PHASE_RESOLUTION})"

    # Small sources emit the range of each row; large sources emit the row count of each range.
    exploded = group_sizes.select(
        "n",
        _group_phase(seed).alias("phase"),
        F.expr(f"explode(sequence(0L, least(n, {num_ranges}) - 1)) i"),
    )
    return exploded.selectExpr(
        f"if(n < {num_ranges}, (i * {_PHASE_RESOLUTION} + phase) div (n * {range_width}), i) AS range",
        f"if(n < {num_ranges}, 1, {rows_before('(i + 1)')} - {rows_before('i')}) AS n_rows",
        "0 AS group",
    )


def _assign_global_positions(
    df: DataFrame, range_counts: DataFrame, num_ranges: int
) -> DataFrame:
    """Sort the rows globally by fractional rank and add each row's ``position`` in that order.

    Ranges are equally populated, so grouping consecutive ranges gives balanced partitions without
    sampling. The broadcast totals have one row per partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(f"int(range * {num_partitions} div {num_ranges})")
    row_total = scans.running_sum(F.col("n_rows"))
    totals = F.broadcast(
        scans.range_totals(
            range_counts.withColumn("range", partition_id), position=row_total
        )
    )
    partitioned = df.withColumn("range", partition_id).repartitionById(
        num_partitions, F.col("range")
    )
    running_count = scans.running_sum(F.lit(1))
    return scans.prefix_scan(
        partitioned, ["fraction", "stratum"], totals, position=running_count
    )


def interleave_into_shards(
    df: DataFrame,
    num_shards: int,
    strata_cols: Sequence[str] = ("source",),
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on the
    input partitioning. Null is a valid stratum and a valid key. Rows with duplicate keys are all
    retained and placed far apart. If there are fewer rows than shards, or no rows, some shards are
    empty. Every row has equal weight, whether its text is null, empty or long. Existing ``shard``
    and ``slot`` columns are overwritten. All other columns go through two shuffles, so select only
    those that are needed.

    The output is ordered by shard and slot, as are any files written from it.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    spark = df.sparkSession
    num_ranges = 1 << scans.range_bits(spark)
    running_count = scans.running_sum(F.lit(1))
    key_hash = F.xxhash64(F.lit(seed), *key_cols)
    packed = pack_row(
        df,
        group=F.struct(*strata_cols),
        draw=key_hash,
        range=scans.hash_range(spark, key_hash),
    )
    range_counts = scans.range_totals(packed, rank=running_count)
    ranked = scans.prefix_scan(
        packed, ["draw", row_hash()], range_counts, rank=running_count
    )

    with_fractions = ranked.withColumn(
        "ticks", _round_robin_rank(num_shards) * _PHASE_RESOLUTION + _group_phase(seed)
    ).selectExpr(
        "row",
        "group AS stratum",
        "ticks / rank_total AS fraction",
        f"ticks div (rank_total * {_PHASE_RESOLUTION // num_ranges}) AS range",
        "0 AS group",
    )
    group_sizes = range_counts.groupBy("group").agg(F.sum("rank").alias("n"))
    ordered = _assign_global_positions(
        with_fractions,
        _rows_per_fraction_range(group_sizes, num_ranges, seed),
        num_ranges,
    )

    sharded = ordered.withColumn(
        "shard", F.expr(f"int(position * {num_shards} div position_total)")
    )
    shard_start = F.expr(
        f"(shard * position_total + {num_shards - 1}) div {num_shards}"
    )
    return unpack_row(
        sharded.withColumn("slot", F.col("position") - shard_start), "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    strata_cols: Sequence[str] = ("source",),
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> None:
    """Write ``interleave_into_shards`` output as Parquet, with shard k in ``output_dir/shard=k``.

    Multiple tasks write each shard; reading its files in name order gives its rows in slot order.
    Empty shards have no directory. Existing output is replaced only after the write completes.
    """
    sharded = interleave_into_shards(df, num_shards, strata_cols, key_cols, seed)
    with files.publishing(df.sparkSession, output_dir) as staging_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_dir)
