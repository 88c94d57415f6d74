"""Write token sequences once in training order, so that a trainer can read them sequentially.

The corpus is treated as one stream of token ids, split into fixed-length sequences. A keyed
permutation assigns each sequence a global slot. Shard ``k`` is a flat file holding the ``k``-th
range of slots, so any slot's offset can be computed directly and a run resumes with one seek.
"""

import itertools
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.llm import token_files
from seatcast.llm.batches import sanitize_text
from seatcast.llm.feistel import FeistelPermutation
from seatcast.llm.tokenizer import Tokenizer
from seatcast.operators.joins import broadcast_if_small
from seatcast.session import materialize, ship_package
from seatcast.sources import files

MANIFEST = "_layout.json"

_TOKENS_PER_READ = 1 << 21
_MAX_BYTES_PER_WRITER = 1 << 33
_SEGMENT_COLUMNS = {
    "path": "string",
    "offset": "long",
    "start": "long",
    "n_tokens": "long",
    "tokens": "binary",
}


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. ``n_tokens`` excludes the last sequence's padding."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    key: int
    dtype: str
    separator: int

    @classmethod
    def of(cls, folder: str) -> "Layout":
        with token_files.open_input_file(f"{folder}/{MANIFEST}") as file:
            return cls(**json.loads(file.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _stretches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into consecutive segments, each with its file split and ``start`` within it."""
    tokens_per_split = Counter()
    for batch in batches:
        paths = batch["path"].dictionary_encode().indices
        offsets = batch["offset"]
        boundaries = (np.flatnonzero(np.diff(paths) | np.diff(offsets)) + 1).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            split = batch["path"][start].as_py(), offsets[start].as_py()
            for tokens in tokenizer.encode(batch["text"][start:end]):
                values = (
                    *split,
                    tokens_per_split[split],
                    len(tokens),
                    tokens.tobytes(),
                )
                yield pa.record_batch(
                    [[value] for value in values], list(_SEGMENT_COLUMNS)
                )
                tokens_per_split[split] += len(tokens)


def _in_stream(stretches: DataFrame) -> tuple[DataFrame, int]:
    """Return the segments with their global ``start`` offset, and the total token count."""
    split_keys = ["path", "offset"]
    sizes_df = materialize(
        stretches.groupBy(*split_keys).agg(F.sum("n_tokens").alias("size"))
    )
    split_start = F.sum("size").over(Window.orderBy(*split_keys)) - F.col("size")
    starts_df = sizes_df.select(*split_keys, split_start.alias("before"))
    joined_df = stretches.join(
        broadcast_if_small(starts_df, F.octet_length("path") + 48), split_keys
    )
    n_tokens = sizes_df.agg(F.sum("size")).first()[0] or 0
    return joined_df.selectExpr("before + start AS start", "tokens"), n_tokens


def _to_binary_array(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one element of token bytes per pair of consecutive ``bounds``."""
    offsets = (bounds * tokens.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _split_and_position_segments(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Split segments at sequence boundaries and compute each chunk's output byte ``position``."""
    length = layout.sequence_length
    permutation = layout.order
    for segment in (segment for batch in batches for segment in batch.to_pylist()):
        tokens = np.frombuffer(segment["tokens"], layout.dtype)
        start = segment["start"]
        end = segment["start"] + len(tokens)
        if end == layout.n_tokens:
            tokens = np.pad(
                tokens, (0, -end % length), constant_values=layout.separator
            )
        sequence_ids = np.arange(start // length, -(-end // length))
        chunk_starts = np.maximum(sequence_ids * length, start)
        positions = (
            permutation.forward(sequence_ids) * layout.stride
            + chunk_starts % length * tokens.itemsize
        )
        chunks = _to_binary_array(tokens, np.append(chunk_starts - start, len(tokens)))
        yield pa.record_batch({"position": positions, "piece": chunks})


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_rows in itertools.groupby(rows, lambda row: row[0] // shard_bytes):
        with token_files.created(shard_path(folder, shard)) as file:
            bytes_written = 0
            for position, chunk in shard_rows:
                if position != shard * shard_bytes + bytes_written:
                    raise RuntimeError("the corpus changed while it was being written")
                bytes_written += file.write(chunk)
        yield pa.record_batch({"n_bytes": [bytes_written]})


def _tasks(spark: SparkSession, layout: Layout) -> int:
    """Return the task count.

    This is the number of shuffle partitions, raised if a task would get too much data and capped
    at the number of shards so that no task is idle.
    """
    min_tasks = layout.n_sequences * layout.stride // _MAX_BYTES_PER_WRITER + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(shuffle_partitions, min_tasks), max(layout.n_shards, 1))


def _shard_sizes(stretches: DataFrame, layout: Layout, folder: str) -> DataFrame:
    """Build the lazy plan that writes each shard and returns its ``n_bytes``.

    Each task writes a contiguous range of shards.
    """
    chunks_df = stretches.mapInArrow(
        lambda batches: _split_and_position_segments(batches, layout),
        "position long, piece binary",
    )
    shard_bytes = layout.shard_sequences * layout.stride
    n_tasks = _tasks(stretches.sparkSession, layout)
    partition_id = F.expr(
        f"int(position div {shard_bytes} * {n_tasks} div {max(layout.n_shards, 1)})"
    )
    sorted_df = chunks_df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "position"
    )
    return sorted_df.mapInArrow(
        lambda batches: _write_shards(batches, folder, shard_bytes), "n_bytes long"
    )


def write_training_order(
    spark: SparkSession,
    corpus: str,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
) -> Layout:
    """Write the ``text`` column of the Parquet table at ``corpus`` as shards in a new ``folder``.

    The stream is ordered by file name and then by row, with a separator after every text, so the
    output depends on the table and ``key`` but not on the cluster. No other column is read, and
    duplicate rows are kept. A null or empty text produces only a separator; a long text spans as
    many sequences as it needs. The stream's last sequence is padded with separators. An empty
    table produces no shards. The manifest is written last and marks the folder as complete. A path
    without a scheme is resolved against Spark's default file system.

    Texts are tokenized once, and the tokens are shuffled once, directly to the task that writes
    their shard. They are cached on disk until all are counted; lost partitions are tokenized again.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("sequences and shards cannot be empty")
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a training order")
    texts_df = spark.read.parquet(corpus).select(
        sanitize_text().alias("text"),
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("offset"),
    )
    schema = ", ".join(map(" ".join, _SEGMENT_COLUMNS.items()))
    segments_df = texts_df.mapInArrow(
        lambda batches: _stretches(batches, tokenizer), schema
    )
    segments_df.persist(StorageLevel.DISK_ONLY)
    try:
        positioned_df, n_tokens = _in_stream(segments_df)
        layout = Layout(
            n_tokens,
            sequence_length,
            shard_sequences,
            key,
            tokenizer.dtype,
            tokenizer.separator,
        )
        # Accessing the RDD runs the shuffle, so the cache can be freed before shards use disk space.
        shard_sizes_rdd = _shard_sizes(positioned_df, layout, folder).rdd
    finally:
        segments_df.unpersist(blocking=True)
    if (
        sum(shard.n_bytes for shard in shard_sizes_rdd.collect())
        != layout.n_sequences * layout.stride
    ):
        raise RuntimeError("the corpus changed while it was being written")
    with token_files.created(f"{folder}/{MANIFEST}") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return layout


def _read_shard(
    folder: str, layout: Layout, shard: int, start_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a shard's slots and their concatenated tokens, starting at ``start_slot``."""
    length = layout.sequence_length
    shard_start = shard * layout.shard_sequences
    shard_end = min(shard_start + layout.shard_sequences, layout.n_sequences)
    batch_size = max(_TOKENS_PER_READ // length, 1)
    with token_files.open_input_file(shard_path(folder, shard)) as file:
        for batch_start in range(max(shard_start, start_slot), shard_end, batch_size):
            slots = np.arange(batch_start, min(batch_start + batch_size, shard_end))
            token_offset, n_tokens = (batch_start - shard_start) * length, len(
                slots
            ) * length
            yield slots, token_files.read_tokens(
                file, layout.dtype, token_offset, n_tokens
            )


def iterate_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``start_slot``, for a trainer running without Spark."""
    layout = Layout.of(folder)
    for shard in range(start_slot // layout.shard_sequences, layout.n_shards):
        for _, tokens in _read_shard(folder, layout, shard, start_slot):
            yield from tokens.reshape(-1, layout.sequence_length)


def read_training_order(
    spark: SparkSession, folder: str, start_slot: int = 0
) -> DataFrame:
    """Read the shards in parallel, returning one row per ``slot`` from ``start_slot`` onward.

    Each row has its ``sequence_id`` in the stream, its location (``shard`` and ``byte_offset``),
    the number of non-padding tokens (``n_tokens``), and the ``tokens`` as stored.
    """
    ship_package(spark)
    folder = files.qualify_path(spark, folder)
    layout = Layout.of(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, tokens in _read_shard(folder, layout, shard, start_slot):
                token_bytes = _to_binary_array(
                    tokens, np.arange(len(slots) + 1) * layout.sequence_length
                )
                sequence_ids = layout.order.backward(slots)
                yield pa.record_batch(
                    {"slot": slots, "sequence_id": sequence_ids, "tokens": token_bytes}
                )

    first_shard = min(start_slot // layout.shard_sequences, layout.n_shards)
    shards_df = spark.range(
        first_shard, layout.n_shards, numPartitions=_tasks(spark, layout)
    )
    length = layout.sequence_length
    return shards_df.mapInArrow(
        read_shards, "slot long, sequence_id long, tokens binary"
    ).selectExpr(
        "slot",
        "sequence_id",
        f"int(slot div {layout.shard_sequences}) AS shard",
        f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
        f"least({length}, {layout.n_tokens} - sequence_id * {length}) AS n_tokens",
        "tokens",
    )
