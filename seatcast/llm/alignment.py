"""Align two tokenizations of each document, e.g. for cross-tokenizer distillation.

Each text is split into byte ranges (chunks), and each chunk produces a ``Fragment``. Most texts fit
in one chunk and are aligned without a shuffle. Chunks of longer texts are distributed across the
cluster, and their fragments are merged by a tree reduction whose depth depends on the chunk count.
"""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import list_column, slice_by_bytes, sanitize_text
from seatcast.llm.byte_tokenizers import TokenizerPair
from seatcast.llm.fragments import INEXACT, EMPTY, START, Fragment
from seatcast.llm.tokenizer import find_word_starts
from seatcast.session import materialize, ship_package

# Larger slices have a lower proportion of distinct words to encode.
_SLICE_BYTES = 2 << 20

_LIST_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_ALIGNMENT_SCHEMA = ", ".join(
    ["doc_id long", "exact boolean", *(f"{name} array<int>" for name in _LIST_COLUMNS)]
)
_POSITION_COLUMNS = ["text_id", "doc_id", "number"]
_POSITION_SCHEMA = ", ".join(f"{name} long" for name in _POSITION_COLUMNS)

_Batches = Iterator[pa.RecordBatch]


class AlignmentProjection(NamedTuple):
    """A function (``of``) applied to each batch of alignments, and its output ``schema``."""

    of: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


FULL_ALIGNMENT = AlignmentProjection(lambda alignments: alignments, _ALIGNMENT_SCHEMA)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size in bytes and fan-in of the tree reduction. Neither affects the result."""

    chunk_bytes: int = 1 << 16
    fan_in: int = 16

    def __post_init__(self):
        if self.chunk_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                "a chunk needs a byte, and a tree needs two fragments to compose"
            )

    def depth(self, n_chunks: int) -> int:
        return next(
            depth for depth in itertools.count(1) if self.fan_in**depth >= n_chunks
        )


class Chunk(NamedTuple):
    """The byte range ``start`` to ``end`` within ``context``, a sequence of whole words."""

    context: bytes
    start: int
    end: int


def split_into_chunks(spaced_text: bytes, chunk_bytes: int) -> list[Chunk]:
    """Ranges that end at multiples of ``chunk_bytes``, even in the middle of a token or character.

    A word must be encoded whole, so both neighbours get the word in which they meet. A word that is
    longer than a chunk is therefore not cut.
    """
    word_offsets = np.concatenate(
        [
            [0],
            find_word_starts(np.frombuffer(spaced_text, np.uint8)),
            [len(spaced_text)],
        ]
    )
    cuts = np.append(np.arange(0, len(spaced_text), chunk_bytes), len(spaced_text))
    before = word_offsets[word_offsets.searchsorted(cuts, "right") - 1]
    after = word_offsets[word_offsets.searchsorted(cuts)]
    valid_cuts = np.column_stack([before, cuts, after])[
        after - before <= chunk_bytes
    ].tolist()
    return [
        Chunk(
            spaced_text[context_start:context_end],
            start - context_start,
            end - context_start,
        )
        for (context_start, start, _), (_, end, context_end) in itertools.pairwise(
            valid_cuts
        )
    ]


def build_fragments(chunks: pa.RecordBatch, pair: TokenizerPair) -> Iterator[Fragment]:
    """Yield one fragment per row of a batch that has the ``Chunk`` fields as columns."""

    def select_tokens(
        ids: np.ndarray, widths: np.ndarray, bounds: tuple[int, int]
    ) -> tuple:
        ends = np.cumsum(widths.take(ids))
        in_range = slice(*ends.searchsorted(bounds, "right"))
        return ids[in_range], ends[in_range]

    ranges = zip(chunks["start"].to_pylist(), chunks["end"].to_pylist())
    for (a_ids, b_ids, exact), bounds in zip(pair.encode(chunks["context"]), ranges):
        ids_and_ends = *select_tokens(a_ids, pair.a.widths, bounds), *select_tokens(
            b_ids, pair.b.widths, bounds
        )
        yield Fragment.of(*ids_and_ends) if exact else INEXACT


def _slice_batches(batches: _Batches, column: str) -> _Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], _SLICE_BYTES)
    )


def _build_alignment_batch(
    doc_ids: pa.Array, fragments: Iterable[Fragment]
) -> pa.RecordBatch:
    """Build output rows from whole-text fragments.

    Only the start boundary needs adding, since the end of a text is already a group boundary.
    """
    alignments = [START + fragment for fragment in fragments]
    list_values = zip(
        *(
            (alignment.a_ids, alignment.b_ids, *alignment.groups.T)
            for alignment in alignments
        )
    )
    columns = [
        doc_ids,
        [alignment.exact for alignment in alignments],
        *map(list_column, list_values),
    ]
    return pa.record_batch(columns, ["doc_id", "exact", *_LIST_COLUMNS])


def _align_unchunked(
    pair: Broadcast, summary: AlignmentProjection, batches: _Batches
) -> _Batches:
    for chunks in _slice_batches(batches, "context"):
        yield summary.of(
            _build_alignment_batch(
                chunks["doc_id"], build_fragments(chunks, pair.value)
            )
        )


def _chunk_batches(chunking: ChunkingConfig, batches: _Batches) -> _Batches:
    for row in (
        row for batch in _slice_batches(batches, "context") for row in batch.to_pylist()
    ):
        chunks = split_into_chunks(row.pop("context"), chunking.chunk_bytes)
        metadata = row | {"depth": chunking.depth(len(chunks))}
        columns = {
            name: pa.array([value] * len(chunks), pa.int64())
            for name, value in metadata.items()
        }
        columns |= {
            "number": np.arange(len(chunks)),
            **dict(zip(Chunk._fields, zip(*chunks))),
        }
        yield pa.record_batch(columns).select(
            [*_POSITION_COLUMNS, "depth", *Chunk._fields]
        )


def _serialize_fragments(
    places: pa.RecordBatch, fragments: Iterable[Fragment]
) -> pa.RecordBatch:
    return places.select(_POSITION_COLUMNS).append_column(
        "fragment", pa.array(map(pickle.dumps, fragments))
    )


def _build_leaf_fragments(pair: Broadcast, batches: _Batches) -> _Batches:
    return (
        _serialize_fragments(batch, build_fragments(batch, pair.value))
        for batch in _slice_batches(batches, "context")
    )


def _merge_fragments(runs: pa.Array) -> Iterator[Fragment]:
    return (sum(map(pickle.loads, run.as_py()), EMPTY) for run in runs)


def _merge_intermediate_runs(batches: _Batches) -> _Batches:
    return (
        _serialize_fragments(batch, _merge_fragments(batch["run"])) for batch in batches
    )


def _merge_final_runs(summary: AlignmentProjection, batches: _Batches) -> _Batches:
    return (
        summary.of(
            _build_alignment_batch(batch["doc_id"], _merge_fragments(batch["run"]))
        )
        for batch in batches
    )


def _group_into_runs(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Group every ``fan_in`` consecutive fragments of a text into one renumbered ``run``."""
    sorted_fragments = F.array_sort(F.collect_list(F.struct("number", "fragment")))[
        "fragment"
    ]
    parent_number = F.expr(f"number div {fan_in} AS number")
    return fragments.groupBy("text_id", "doc_id", parent_number).agg(
        sorted_fragments.alias("run")
    )


def _tree_reduce_runs(
    texts: DataFrame, pair: Broadcast, chunking: ChunkingConfig
) -> DataFrame:
    """Reduce each text to a single run.

    Each text enters the reduction as late as possible, so all texts finish in the same round.
    """
    texts_with_ids = texts.withColumn("text_id", F.monotonically_increasing_id())
    chunk_schema = (
        f"{_POSITION_SCHEMA}, depth long, context binary, start long, end long"
    )
    chunks = materialize(
        texts_with_ids.mapInArrow(partial(_chunk_batches, chunking), chunk_schema)
    )
    # An explicit partition count stops Spark from coalescing these small but expensive partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragment_schema = f"{_POSITION_SCHEMA}, fragment binary"
    runs = None
    for depth in range(chunks.agg(F.max("depth")).first()[0] or 1, 0, -1):
        level_chunks = chunks.filter(F.col("depth") == depth).repartition(
            num_partitions, "text_id", "number"
        )
        fragments = level_chunks.mapInArrow(
            partial(_build_leaf_fragments, pair), fragment_schema
        )
        if runs is not None:
            fragments = fragments.union(
                runs.mapInArrow(_merge_intermediate_runs, fragment_schema)
            )
        runs = _group_into_runs(fragments, chunking.fan_in)
    return runs


def align_tokens(
    docs: DataFrame,
    pair: TokenizerPair,
    chunking: ChunkingConfig = ChunkingConfig(),
    summary: AlignmentProjection = FULL_ALIGNMENT,
) -> DataFrame:
    """Tokenize each text, prefixed with a space, with both tokenizers and align the tokens.

    Returns one row per input row, with ``doc_id``, ``exact``, the token ids ``a_ids`` and ``b_ids``,
    and the alignment group sizes. Group k pairs the next ``a_sizes[k]`` tokens of one side with the
    next ``b_sizes[k]`` of the other: the shortest sequences that decode to the same bytes.

    Null and empty texts have no tokens. Texts that fail to round-trip through either tokenizer also
    have none, and are the only rows where ``exact`` is false. Texts are never truncated. Rows with
    null or duplicate ids are aligned independently, other columns are ignored, and empty input
    gives an empty result.

    The output arrays are several times larger than the texts. Pass a ``summary`` projection to
    reduce each batch in the task that computes it and return that output instead.
    """
    ship_package(docs.sparkSession)
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(pair)
    spaced_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(
        ""
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    is_short = F.octet_length("text") < chunking.chunk_bytes
    short_texts, long_texts = (
        texts.filter(condition).select(
            "doc_id", spaced_text.cast("binary").alias("context")
        )
        for condition in (is_short, ~is_short)
    )
    single_chunks = short_texts.withColumns(
        {"start": F.lit(0), "end": F.length("context")}
    )
    short_alignments = single_chunks.mapInArrow(
        partial(_align_unchunked, broadcast_pair, summary), summary.schema
    )
    final_runs = _tree_reduce_runs(long_texts, broadcast_pair, chunking)
    return short_alignments.union(
        final_runs.mapInArrow(partial(_merge_final_runs, summary), summary.schema)
    )
