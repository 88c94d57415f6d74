"""Map the tokens of one vocabulary to those of another by counting links across alignments.

A *link* pairs an A token and a B token that end at the same byte offset, i.e. the last token on
each side of an alignment group. One is therefore a suffix of the other. Regardless of corpus size,
the number of distinct pairs is bounded by the number of suffixes in the vocabularies (about half a
million), so their counts can be broadcast.
"""

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.alignment import AlignmentProjection
from seatcast.llm.batches import list_column, to_struct_array
from seatcast.session import materialize

_LIST_COLUMNS = ("a_ids", "a_sizes", "b_ids", "b_sizes")
_SIZE_COLUMNS = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
_B_ID_BITS = 32


def _iter_row_views(*columns: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over the rows of the list columns as tuples of NumPy views."""
    offsets = (column.offsets.to_numpy() for column in columns)
    return zip(
        *(
            np.split(column.values.to_numpy(), bounds)[1:-1]
            for column, bounds in zip(columns, offsets)
        )
    )


@functools.lru_cache(maxsize=1)
def _build_id_strings(ids: int) -> np.ndarray:
    """Build a lookup table of every id below ``ids`` in decimal, prefixed by each delimiter."""
    return np.array(
        [f"{delimiter}{id_}" for delimiter in ",;|" for id_ in range(ids)], "S"
    )


def serialize_alignment(
    a_ids: np.ndarray, a_sizes: np.ndarray, b_ids: np.ndarray, b_sizes: np.ndarray
) -> bytes:
    """Serialize one alignment in the format ``a1,a2|b1;a3|b2,b3``."""
    if not len(a_sizes):
        return b""
    sizes = np.column_stack([a_sizes, b_sizes]).ravel()
    from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    indices = np.empty(len(from_b), np.int64)
    indices[np.flatnonzero(~from_b)], indices[np.flatnonzero(from_b)] = a_ids, b_ids
    n_ids = 1 << max(int(indices.max()).bit_length(), 16)
    starts = np.cumsum(sizes) - sizes
    indices[starts[0::2]] += n_ids
    indices[starts[1::2]] += 2 * n_ids
    return _build_id_strings(n_ids).take(indices).tobytes().translate(None, b"\0")[1:]


def _summarize_links(alignments: pa.RecordBatch) -> pa.RecordBatch:
    digests, pair_counts = [], []
    for a_ids, a_sizes, b_ids, b_sizes in _iter_row_views(
        *(alignments[name] for name in _LIST_COLUMNS)
    ):
        serialized = serialize_alignment(a_ids, a_sizes, b_ids, b_sizes)
        digests.append(hashlib.sha256(serialized).hexdigest() if serialized else "")
        a_last = a_ids[a_sizes.cumsum() - 1]
        b_last = b_ids[b_sizes.cumsum() - 1]
        pair_counts.append(
            np.unique(
                a_last.astype(np.int64) << _B_ID_BITS | b_last, return_counts=True
            )
        )
    sizes = {
        name: pc.list_value_length(alignments[source]).cast(pa.int64())
        for name, source in _SIZE_COLUMNS.items()
    }
    pairs, counts = zip(*pair_counts)
    links = {"pairs": list_column(pairs), "times": list_column(counts, np.int32)}
    return pa.record_batch(
        {"doc_id": alignments["doc_id"], **sizes, "digest": digests, **links}
    )


# Summarizes each alignment as its sizes, a digest of its serialized groups (for comparing runs),
# and its links: the distinct id pairs and the number of occurrences of each.
LINK_SUMMARY = AlignmentProjection(
    _summarize_links,
    """doc_id long, n_a long, n_b long, n_groups long, digest string,
    pairs array<long>, times array<int>""",
)


def _sum_link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = pa.table(
            {"pair": batch["pairs"].flatten(), "times": batch["times"].flatten()}
        )
        partial_sums = links.group_by("pair", use_threads=False).aggregate(
            [("times", "sum")]
        )
        yield from partial_sums.select(["pair", "times_sum"]).to_batches()


class LinkCounts:
    """Corpus-wide link counts, computed once from alignments projected with ``LINK_SUMMARY``."""

    def __init__(self, links_df: DataFrame):
        self._documents = materialize(links_df)
        pair_lists_df = self._documents.select("pairs", "times")
        partial_sums_df = pair_lists_df.mapInArrow(
            _sum_link_counts, "pair long, times_sum long"
        )
        counts_df = partial_sums_df.groupBy("pair").agg(
            F.sum("times_sum").alias("n_links")
        )
        id_exprs = {
            "a_id": f"int(pair >> {_B_ID_BITS})",
            "b_id": f"int(pair % {1 << _B_ID_BITS})",
        }
        pairs_df = materialize(
            counts_df.withColumns(
                {name: F.expr(expr) for name, expr in id_exprs.items()}
            )
        )
        max_counts_df = pairs_df.groupBy("b_id").agg(F.max("n_links").alias("highest"))
        self._pairs = pairs_df.join(max_counts_df, "b_id").withColumn(
            "is_best", F.expr("n_links = highest")
        )

    def pairs(self) -> DataFrame:
        """Return ``n_links`` per (``a_id``, ``b_id``), flagging each B id's most frequent pair.

        The ``is_best`` rows map B's vocabulary to A's. In a tie, all tied pairs are flagged.
        """
        return self._pairs.select("a_id", "b_id", "n_links", "is_best")

    def by_document(self) -> DataFrame:
        """Return each document with its link arrays replaced by ``n_links`` and frequency stats.

        ``n_best`` counts the document's links whose pair is flagged ``is_best``. ``count_sum`` is
        the sum, over all its links, of the pair's corpus-wide count.
        """
        pair_table = self._pairs.select("pair", "n_links", "is_best").toArrow()
        metrics = np.stack(
            [
                np.ones(len(pair_table), np.int64),
                pair_table["is_best"],
                pair_table["n_links"],
            ]
        )
        lookup = pd.Index(pair_table["pair"].to_numpy()), metrics.astype(np.int64)
        broadcast_lookup = self._documents.sparkSession.sparkContext.broadcast(lookup)

        @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
        def compute_totals(pairs: pa.Array, counts: pa.Array) -> pa.Array:
            index, pair_metrics = broadcast_lookup.value
            positions = index.get_indexer(pairs.flatten().to_numpy())
            weights = counts.flatten()
            offsets = np.append(0, pc.list_value_length(pairs)).cumsum()
            prefix_sums = (
                np.append(0, metric[positions] * weights.to_numpy()).cumsum()
                for metric in pair_metrics
            )
            n_links, n_best, count_sum = (
                np.diff(sums[offsets]) for sums in prefix_sums
            )
            return to_struct_array(n_links=n_links, n_best=n_best, count_sum=count_sum)

        totals_df = self._documents.withColumn(
            "totals", compute_totals("pairs", "times")
        )
        return totals_df.select("*", "totals.*").drop("pairs", "times", "totals")
