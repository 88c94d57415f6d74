"""Training data cached on executors as NumPy blocks, for iterative model fitting."""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.session import get_checkpoint_dir, ship_package

MAX_ROWS_PER_SHARD = 250_000
MIN_ROWS_PER_TASK = 4_000

_REDUCE_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 8

Sums = Sequence[np.ndarray]
_PartialSums = tuple[tuple[int, int], Sums]


def shard_count(num_rows: int, min_rows_per_task: int = MIN_ROWS_PER_TASK) -> int:
    """Return the number of shards to use for ``num_rows`` rows.

    Shard count and size both scale with the square root of the row count until shards reach
    ``MAX_ROWS_PER_SHARD``; after that only the count grows. Lower ``min_rows_per_task`` to get more
    shards when rows are expensive to process. The result does not depend on cluster size, so a fit
    produces the same model on any cluster.
    """
    balanced_count = 2 ** max(
        round(math.log2(math.sqrt(num_rows / min_rows_per_task))), 2
    )
    return max(balanced_count, math.ceil(num_rows / MAX_ROWS_PER_SHARD))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a (rows, width) matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def as_sparse_matrices(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert sparse vectors to zero-padded index and value matrices of shape (entries, rows)."""
    lengths = indices.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    index_matrix, value_matrix = (
        np.zeros(mask.T.shape, dtype) for dtype in (np.int32, float)
    )
    index_matrix.T[mask], value_matrix.T[mask] = (
        array.flatten().to_numpy(zero_copy_only=False) for array in (indices, values)
    )
    return index_matrix, value_matrix


def as_array_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@cache
def _freeze_imports() -> None:
    """Exclude this worker's imported modules from the garbage collection run after every task.

    Scanning them takes several times as long as a pass over a small shard.
    """
    gc.collect()
    gc.freeze()


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at ``_shard`` boundaries and yield (shard id, rows without ``_shard``)."""
    for batch in batches:
        shard_ids = batch["_shard"].to_numpy()
        rows = batch.drop_columns("_shard")
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield int(shard_ids[start]), rows[start:stop]


def _aggregate_each_block(
    measure: Callable, blocks: Iterable[tuple[int, Any]]
) -> Iterator[_PartialSums]:
    """Apply ``measure`` to each block and return its partial sums keyed by (key, shard id)."""
    _freeze_imports()
    return (
        ((key, shard), sums) for shard, block in blocks for key, sums in measure(block)
    )


def _aggregate_blocks_jointly(
    measure: Callable, blocks: Iterable[tuple[int, Any]]
) -> Iterator[_PartialSums]:
    _freeze_imports()
    if by_shard := dict(blocks):
        yield from (
            ((0, shard), sums)
            for shard, sums in zip(by_shard, measure(list(by_shard.values())))
        )


def _apply_updates(changes: Sequence[Callable], block: Any) -> Any:
    return reduce(lambda acc, update_fn: update_fn(acc), changes, block)


def _add(left: Sums, right: Sums) -> Sums:
    return [a + b for a, b in zip(left, right)]


def _sum_adjacent_shards(parts: Iterable[_PartialSums]) -> Iterator[_PartialSums]:
    """Merge each key's partial sums across groups of adjacent shards.

    Summing in a fixed order keeps floating-point rounding deterministic.
    """
    groups = defaultdict(list)
    for (key, shard), sums in sorted(parts, key=lambda part: part[0]):
        groups[key, shard // _REDUCE_FAN_IN].append(sums)
    return ((group_key, reduce(_add, sums)) for group_key, sums in groups.items())


def _reduce_group_id(keys: int, tag: tuple[int, int]) -> int:
    key, shard = tag
    return shard // _REDUCE_FAN_IN * keys + key


class Shards:
    """A non-empty DataFrame, hash-partitioned by ``key`` into shards and cached as blocks.

    ``pack_fn(shard_id, rows)`` builds each shard's block. If ``num_groups`` is greater than 1, the
    input needs a zero-based ``group`` column, and each group gets its own ``count`` shards.

    Blocks are checkpointed every few updates, so recovering from executor loss only requires
    rereading that executor's blocks and replaying those updates. They are stored as an RDD to avoid
    query planning and conversion on each pass. When there are more shards than cores, up to
    ``per_task`` shards share a task, which reduces task launch overhead without affecting any sum.

    If ``ordered`` is true, each shard's rows are sorted by the key and then the remaining columns,
    which makes sums deterministic. Disable it if ``pack_fn`` sorts the rows itself.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        count: int,
        pack_fn: Callable[[int, pa.Table], Any],
        num_groups: int = 1,
        per_task: int = 1,
        ordered: bool = True,
    ):
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, chunks in groupby(
                _split_batches_by_shard(batches), lambda chunk: chunk[0]
            ):
                block = pack_fn(
                    shard % count, pa.Table.from_batches(rows for _, rows in chunks)
                )
                yield pa.record_batch({"block": [pickle.dumps((shard % count, block))]})

        self.count, self.groups = count, num_groups
        get_checkpoint_dir(df.sparkSession)
        ship_package(df.sparkSession)
        slots = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            count * num_groups,
            slots * math.ceil(count * num_groups / (slots * per_task)),
        )
        shard_id = F.pmod(F.hash(*key), count) + (
            F.col("group") * count if num_groups > 1 else 0
        )
        sort_cols = (
            [*key, *(name for name in df.columns if name not in key)] if ordered else []
        )
        packed_df = (
            df.withColumn("_shard", shard_id.cast("int"))
            .repartitionById(num_tasks, F.col("_shard") % num_tasks)
            .sortWithinPartitions("_shard", *sort_cols)
            .mapInArrow(pack_partition, "block binary")
        )
        self._blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._replaced: list[RDD] = []
        self._unstored: tuple[Callable, ...] = ()
        self._updates = 0

    def _current(self) -> RDD:
        return self._blocks.mapValues(partial(_apply_updates, self._unstored))

    def _collect(self, rdd: RDD) -> list:
        results = rdd.collect()
        while self._replaced:
            self._replaced.pop().unpersist()
        return results

    def settle(
        self,
        measure: Callable[[Any], Iterable[tuple[int, Sums]]],
        finalize: Callable[[int, Sums], Any],
        keys: int,
        small: bool = False,
    ) -> dict[int, Any]:
        """Sum the arrays from ``measure`` by key in one pass, then apply ``finalize`` to each key.

        Keys must be less than ``keys``. Partial sums are tree-reduced on the executors, and only
        the finalized results are collected. Set ``small`` if the sums for all keys together are
        small: the last reduce step then runs on the driver, which saves a stage.
        """
        parts = self._current().mapPartitions(partial(_aggregate_each_block, measure))
        return self._settle(parts, finalize, keys, small)

    def _settle(
        self, parts: RDD, finalize: Callable, keys: int, small: bool
    ) -> dict[int, Any]:
        parts_per_key = self.count
        slots = parts.context.defaultParallelism
        while parts_per_key > (_REDUCE_FAN_IN if small else 1):
            # Avoid queuing tiny tasks: exceed the core count only to bound each task's fan-in.
            min_tasks = math.ceil(keys * parts_per_key / _REDUCE_FAN_IN)
            parts_per_key = math.ceil(parts_per_key / _REDUCE_FAN_IN)
            num_tasks = min(keys * parts_per_key, max(slots, min_tasks))
            shuffled = parts.partitionBy(num_tasks, partial(_reduce_group_id, keys))
            parts = shuffled.mapPartitions(_sum_adjacent_shards)

        def finalize_part(part: _PartialSums) -> tuple[int, Any]:
            (key, _), sums = part
            return key, finalize(key, sums)

        if small:
            return dict(map(finalize_part, _sum_adjacent_shards(self._collect(parts))))
        return dict(self._collect(parts.map(finalize_part)))

    def total(self, measure: Callable[[Any], Sums]) -> Sums:
        """Apply ``measure`` to each block and sum the resulting arrays in one pass."""
        return self.settle(
            lambda block: [(0, measure(block))], lambda _, sums: sums, 1, True
        )[0]

    def total_together(self, measure: Callable[[list], Iterable[Sums]]) -> Sums:
        """Like ``total``, but ``measure`` takes all of a task's blocks and returns sums for each."""
        parts = self._current().mapPartitions(
            partial(_aggregate_blocks_jointly, measure)
        )
        return self._settle(parts, lambda _, sums: sums, 1, True)[0]

    def update(self, update_fn: Callable[[Any], Any], persist_every: int = 1) -> None:
        """Lazily apply ``update_fn`` to every block as part of the next pass.

        Increase ``persist_every`` for updates that are cheaper to recompute than to persist.
        """
        self._unstored += (update_fn,)
        if len(self._unstored) < persist_every:
            return
        self._replaced.append(self._blocks)
        self._blocks, self._unstored = (
            self._current().persist(StorageLevel.MEMORY_AND_DISK),
            (),
        )
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def release(self) -> None:
        for blocks in (*self._replaced, self._blocks):
            blocks.unpersist()

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()
