"""Deterministic train/test splits, cross-validation folds and mini-batches of exact size.

Rows are ordered by a seeded hash of their key, so assignments depend only on the seed and the keys,
not on row order, partitioning, cluster size or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

_HASH_BITS = 64
_BITS_PER_PASS = 10
_MAX_KEYS_SORTED = 20_000


def _shuffle_hash(seed: int, columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def _find_holdout_boundary(keys: DataFrame, fraction: float) -> Row | None:
    """Return the last (hash, key) in the first ``fraction`` of the distinct keys, in hash order.

    Uses radix selection: each pass counts keys by a longer hash prefix and keeps only the bucket
    containing the boundary, until that bucket is small enough to sort.
    """
    rank = None
    for shift in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        prefix = F.shiftright("hash", shift)
        bucket_counts = sorted(keys.distinct().groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(
                Fraction(str(fraction)) * sum(count for _, count in bucket_counts)
            )
        if rank == 0:
            return None
        for bucket, count in bucket_counts:
            if rank <= count:
                break
            rank -= count
        keys = keys.filter(prefix == bucket)
        if count <= _MAX_KEYS_SORTED:
            break
    return keys.distinct().orderBy("hash", "key").offset(rank - 1).first()


def holdout_split(
    df: DataFrame, key: str, fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Add ``split``, set to 'test' for exactly ``fraction`` of the distinct keys, rounded up.

    Rows with the same key get the same split. Full rows are never shuffled, but ``df`` is scanned
    several times to find the cutoff, so materialize it first if it is expensive to compute.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the held-out fraction must lie between 0 and 1, not {fraction}"
        )
    sort_cols = [_shuffle_hash(seed, [key]).alias("hash"), F.col(key).alias("key")]
    boundary = _find_holdout_boundary(df.select(*sort_cols), fraction)
    if boundary is None:
        return df.withColumn("split", F.lit(TRAIN))
    cutoff = F.struct(
        F.lit(boundary["hash"]).cast("long").alias("hash"),
        F.lit(boundary["key"]).cast(df.schema[key].dataType).alias("key"),
    )
    return df.withColumn(
        "split", F.when(F.struct(*sort_cols) <= cutoff, TEST).otherwise(TRAIN)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given train or test ``split``."""
    return df.filter(F.col("split") == split)


def with_shuffled_position(
    df: DataFrame, key: Sequence[str], stratum: str, seed: int
) -> DataFrame:
    """Add ``position``, from 0 to n-1 in pseudorandom order within each value of ``stratum``.

    To avoid processing a whole stratum in one task, rows are numbered within evenly sized hash
    ranges. Each range is then offset by the row count of the preceding ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (32 * num_partitions).bit_length()
    hashed_df = df.withColumn(
        "_hash", _shuffle_hash(seed, [stratum, *key])
    ).withColumns(
        {
            "_stratum": F.xxhash64(stratum),
            "_range": F.shiftright("_hash", _HASH_BITS - range_bits),
        }
    )
    range_cols = ["_stratum", "_range"]
    offset = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("_range")
    ) - F.col("count")
    offsets_df = (
        hashed_df.groupBy(*range_cols)
        .count()
        .select(*range_cols, offset.alias("_start"))
    )
    range_window = Window.partitionBy(*range_cols).orderBy("_hash", *df.columns)
    return (
        hashed_df.withColumn("_number", F.row_number().over(range_window))
        .join(offsets_df, range_cols)
        .select(*df.columns, F.expr("_start + _number - 1 AS position"))
    )


def _explode_range(df: DataFrame, name: str, first: int, count: int) -> DataFrame:
    if count < 1:
        raise ValueError(f"at least one {name} is needed")
    return df.withColumn(
        name, F.explode(F.sequence(F.lit(first), F.lit(first + count - 1)))
    )


def stratified_folds(
    df: DataFrame, key: Sequence[str], stratum: str, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``fold``. Within each stratum, fold sizes differ by at most one."""
    shuffled_df = with_shuffled_position(df, key, stratum, seed)
    return shuffled_df.withColumn("fold", (F.col("position") % folds).cast("int")).drop(
        "position"
    )


def repeated_folds(
    df: DataFrame, key: Sequence[str], folds: int = 10, repeats: int = 10, seed: int = 0
) -> DataFrame:
    """Repeat each row per zero-based ``repetition``, assigning its ``fold`` independently."""
    repeated_df = _explode_range(df, "repetition", 0, repeats)
    return stratified_folds(repeated_df, key, "repetition", folds, seed)


def minibatches(
    df: DataFrame, key: Sequence[str], size: int = 200, epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Repeat each row per one-based ``epoch`` and assign a ``batch_id``, reshuffling every epoch.

    Only the last batch of an epoch may have fewer than ``size`` rows.
    """
    shuffled_df = with_shuffled_position(
        _explode_range(df, "epoch", 1, epochs), key, "epoch", seed
    )
    return shuffled_df.withColumn("batch_id", F.expr(f"position div {size:d}")).drop(
        "position"
    )
