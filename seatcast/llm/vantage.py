"""Exact near-neighbor search over 64-bit fingerprints, using a forest of vantage-point trees.

A node splits its fingerprints by their Hamming distance to a vantage point. By the triangle
inequality, two fingerprints within ``r`` of each other differ by at most ``r`` in that distance. So
if the inner and outer branches overlap by ``r``, every close pair stays together in one of them,
and the branches never need to be compared.

Over all 64 bits, the overlap would contain most of a node and prune almost nothing. Each tree
therefore measures distance on its own subset of the bits, and there are enough trees that a close
pair differs by at most one bit in some subset. Leaves verify the distance on all bits.

The upper levels of the trees run in Spark and produce shards; the lower levels run inside a task.
Regardless of depth, a fingerprint is replicated to at most 64 shards, one for each of its bits.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.components import UnionFind
from seatcast.operators.joins import broadcast_if_small, lookup_join
from seatcast.session import materialize, ship_package

DEFAULT_SHARD_SIZE = 20_000

_LEAF_SIZE = 256
_VANTAGE_TRIALS = 4
_PAIRS_PER_BATCH = 1 << 18
# Approximate fraction of a node that falls into each branch, including the overlap.
_BRANCH_FRACTION = 0.6
_SHARD_KEYS = ["mask", "branch"]


def _build_tree_masks(max_distance: int) -> np.ndarray:
    """Build each tree's bit mask. Bits are assigned in pairs so the median distance is an integer."""
    n_trees = max_distance // 2 + 1
    masks = [
        sum(0b11 << 2 * pair for pair in range(tree, 32, n_trees))
        for tree in range(n_trees)
    ]
    return np.array(masks, np.uint64)


def _choose_upper_vantage_points(mask: np.uint64, n_levels: int) -> np.ndarray:
    """Choose one vantage point per level, about half the bits apart so splits are uncorrelated.

    Fingerprint bits are uniformly random, so the median distance to any point is known in advance
    and the upper levels need no sampling.
    """
    candidates = (
        np.random.default_rng(0).integers(1 << 64, size=1 << 16, dtype=np.uint64) & mask
    )
    penalties = np.zeros(len(candidates))
    vantage_points = np.empty(n_levels, np.uint64)
    for level in range(n_levels):
        vantage_points[level] = candidates[penalties.argmin()]
        penalties += (
            np.bitwise_count(candidates ^ vantage_points[level]) - mask.bit_count() / 2
        ) ** 4
    return vantage_points


def _to_long_literal(value: np.uint64) -> Column:
    return F.lit(int(value.astype(np.int64))).cast("long")


def _levels(mask: np.uint64, shard_fraction: float) -> int:
    """Return the depth at which a shard holds at most about ``shard_fraction`` of all fingerprints."""
    fractions = (
        min(_BRANCH_FRACTION**n, mask.bit_count() / 2**n) for n in itertools.count()
    )
    return next(
        n_levels
        for n_levels, fraction in enumerate(fractions)
        if fraction <= shard_fraction
    )


def _route_to_shards(
    fingerprints_df: DataFrame, mask: np.uint64, n_levels: int
) -> DataFrame:
    """Replicate each fingerprint to every shard of one tree where it may match a neighbor.

    Each branch tracks ``flips``, the bits in which a neighbor matched in that branch can differ. At
    a split boundary, they are divided into bits that move toward the vantage point and bits that
    move away. A branch with no bits left is pruned, so replicas do not double at every boundary.
    """
    median = mask.bit_count() // 2
    masked = F.col("fingerprint").bitwiseAND(_to_long_literal(mask))

    def make_branch(branch_id: Column, flips: Column) -> Column:
        return F.struct(branch_id.alias("number"), flips.alias("flips"))

    def make_children(branches: Column, side: int, flips: Column) -> Column:
        return F.transform(
            branches,
            lambda parent: make_branch(
                2 * parent["number"] + side, parent["flips"].bitwiseAND(flips)
            ),
        )

    def descend(branches: Column, vantage_point: Column) -> Column:
        diff_bits = masked.bitwiseXOR(vantage_point)
        distance = F.bit_count(diff_bits)
        inner_flips = (
            F.when(distance < median, -1)
            .when(distance > median, 0)
            .otherwise(diff_bits)
        )
        children = F.concat(
            make_children(branches, 0, inner_flips),
            make_children(branches, 1, F.bitwise_not(inner_flips)),
        )
        return F.filter(children, lambda child: child["flips"] != 0)

    vantage_points = F.array(
        *map(_to_long_literal, _choose_upper_vantage_points(mask, n_levels))
    ).cast("array<long>")
    root = F.array(make_branch(F.lit(0).cast("long"), _to_long_literal(mask)))
    branch_ids = F.aggregate(vantage_points, root, descend)["number"]
    return fingerprints_df.withColumn("mask", _to_long_literal(mask)).withColumn(
        "branch", F.explode(branch_ids)
    )


def assign_overlapping_shards(
    fingerprints_df: DataFrame, max_distance: int, shard_fraction: float
) -> DataFrame:
    """Replicate each row to every shard of its ``fingerprint``, keyed by ``mask`` and ``branch``.

    Any two fingerprints within ``max_distance`` share a shard. If fingerprints are uniformly
    distributed, each shard holds about ``shard_fraction`` of them.
    """
    tree_dfs = (
        _route_to_shards(fingerprints_df, mask, _levels(mask, shard_fraction))
        for mask in _build_tree_masks(max_distance)
    )
    return functools.reduce(DataFrame.unionByName, tree_dfs)


def _tiled(shards_df: DataFrame, shard_size: int) -> DataFrame:
    """Add a ``tile`` column that splits shards skewed by dense clusters into pairs of buckets."""
    oversized_df = (
        shards_df.groupBy(*_SHARD_KEYS).count().filter(F.col("count") > 2 * shard_size)
    )
    n_buckets = F.ceil(F.col("count") / shard_size).alias("pieces")
    bucket_counts_df = materialize(oversized_df.select(*_SHARD_KEYS, n_buckets))
    joined_df = lookup_join(
        shards_df, broadcast_if_small(bucket_counts_df, F.lit(64)), _SHARD_KEYS
    ).fillna(1, "pieces")
    bucket = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    replicated_df = joined_df.withColumn(
        "partner", F.expr("explode(sequence(0L, pieces - 1))")
    )
    tile = F.least(bucket, "partner") * F.col("pieces") + F.greatest(bucket, "partner")
    return replicated_df.select(*_SHARD_KEYS, tile.alias("tile"), "fingerprint")


def _split_by_vantage_point(
    masked: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return boolean masks for the inner and outer branches, or ``()`` if no split saves work."""
    for vantage_point in masked[rng.integers(len(masked), size=_VANTAGE_TRIALS)]:
        distances = np.bitwise_count(masked ^ vantage_point)
        histogram = np.bincount(distances)
        inner_sizes = np.cumsum(histogram)
        pair_counts = inner_sizes**2 + (len(masked) - inner_sizes + histogram) ** 2
        radius = int(pair_counts.argmin())
        if pair_counts[radius] < 0.9 * len(masked) ** 2:
            return distances <= radius, distances >= radius
    return ()


def _iter_leaves(masked: np.ndarray) -> Iterator[np.ndarray]:
    """Yield overlapping leaves as index arrays. Any two values at most one bit apart share a leaf."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(masked))]
    while stack:
        node = stack.pop()
        branches = (
            _split_by_vantage_point(masked[node], rng) if len(node) > _LEAF_SIZE else ()
        )
        stack += [node[branch] for branch in branches]
        if not branches:
            yield node


def _find_component_minimums(
    fingerprints: np.ndarray, mask: np.uint64, max_distance: int
) -> np.ndarray:
    """Map each of the sorted ``fingerprints`` to its connected component's minimum in one tree."""
    union_find = UnionFind(len(fingerprints))
    for leaf in _iter_leaves(fingerprints & mask):
        members = fingerprints[leaf]
        batch_size = max(_PAIRS_PER_BATCH // len(leaf), 1)
        for start in range(0, len(leaf), batch_size):
            distances = np.bitwise_count(
                members[start : start + batch_size, None] ^ members[start:]
            )
            matches = np.flatnonzero(distances <= max_distance)
            if len(matches) > len(distances):
                rows, cols = np.divmod(matches, distances.shape[1])
                union_find.link(leaf[start + rows], leaf[start + cols])
    return fingerprints[union_find.roots(np.arange(len(fingerprints)))]


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int = DEFAULT_SHARD_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same components as all pairs within ``max_distance``.

    ``fingerprints_df`` must hold distinct values in a long ``fingerprint`` column and is scanned
    several times. A task searches about ``shard_size`` fingerprints at once and returns fewer edges
    than that.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63 bits")
    if shard_size < 1:
        raise ValueError("a shard needs room for a fingerprint")
    ship_package(fingerprints_df.sparkSession)
    shards_df = assign_overlapping_shards(
        fingerprints_df, max_distance, shard_size / max(fingerprints_df.count(), 1)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        members = np.sort(tile["fingerprint"].to_numpy())
        mask = tile["mask"].to_numpy().view(np.uint64)[0]
        roots = _find_component_minimums(
            members.view(np.uint64), mask, max_distance
        ).view(np.int64)
        return pa.table({"one": roots, "other": members}).filter(roots != members)

    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles_df = _tiled(shards_df, shard_size).repartition(
        n_partitions, *_SHARD_KEYS, "tile"
    )
    return tiles_df.groupBy(*_SHARD_KEYS, "tile").applyInArrow(
        search_tile, "one long, other long"
    )
