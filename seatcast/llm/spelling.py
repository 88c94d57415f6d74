"""Group a corpus's rare spelling variants under frequent words at edit distance one.

Only the vocabulary is searched, using one k-d tree over letter counts per word length. The top
levels of each tree are built from a sample and partition the words into *cells*. Each word is
indexed in its home cell and routed as a query to every cell whose bounding box is within one edit,
in the trees for its own length and for one letter fewer. One task per cell builds the rest of the
tree and runs those queries. The sample affects only load balancing: every pair is found regardless
of which words are sampled.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import ascii_lower, sanitize_text
from seatcast.llm.kd_tree import KdTree
from seatcast.llm.near_words import WordMatrix, WordIndex
from seatcast.operators.joins import broadcast_if_small, lookup_join
from seatcast.session import materialize, ship_package

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

_SAMPLES_PER_CELL = 64
_MAX_SAMPLED_LENGTH = 100
_QUERY_BATCH_SIZE = 1 << 17

_CELL_KEY = ["length", "cell"]


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for which words are grouped and how much more frequent a canonical form must be.

    Cells are sized to hold up to ``cell_words`` words, based on a sample of at most ``max_sample``
    words. These two settings affect performance only, not the result.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10
    cell_words: int = 1 << 15
    max_sample: int = 1 << 18

    def __post_init__(self):
        if min(self.min_length, self.cell_words) < 1 or self.min_ratio < 2:
            raise ValueError(
                "words and cells cannot be empty, and a form must be commoner"
            )


def extract_words(
    docs: DataFrame, min_length: int = VariantConfig.min_length
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of Latin-1 letters, lowercasing A to Z."""
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0
    )
    exploded = docs.select("doc_id", F.explode(matches).alias("word"))
    return exploded.withColumn("word", ascii_lower(F.col("word")))


def count_words(
    occurrences: DataFrame, variants: VariantConfig = VariantConfig()
) -> DataFrame:
    """Count each ``word`` from ``extract_words`` as ``n``, filtering out short and rare words."""
    long_enough = occurrences.filter(F.length("word") >= variants.min_length)
    counts = long_enough.groupBy("word").agg(F.count("*").alias("n"))
    return materialize(counts.filter(F.col("n") >= variants.min_count))


class _CellPartitioner(NamedTuple):
    """The top levels of the k-d tree for one word length, built over the sample's alphabet."""

    tree: KdTree
    alphabet: np.ndarray

    def within(
        self, words: WordMatrix, gain: int, loss: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        counts = words.counts(self.alphabet).astype(self.tree.low.dtype)
        return self.tree.search(counts, gain, loss)


_SINGLE_CELL_PARTITIONER = _CellPartitioner(
    KdTree.build(np.zeros((1, 1), np.int8), tight=False), np.zeros(1, np.uint8)
)


def _group_by_length(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[WordMatrix, pa.Table]]:
    lengths = pc.utf8_length(table["word"])
    for length in pc.unique(lengths):
        rows = table.filter(pc.equal(lengths, length))
        yield WordMatrix(rows["word"]), rows


def _build_partition_plan(
    words: DataFrame, variants: VariantConfig
) -> dict[int, _CellPartitioner]:
    sample_rate = min(
        _SAMPLES_PER_CELL / variants.cell_words,
        variants.max_sample / (words.count() + 1),
    )
    uniform_hash = F.pmod(F.xxhash64("word"), F.lit(1 << 40)) / (1 << 40)
    candidates = words.filter(
        (uniform_hash < sample_rate) & (F.length("word") <= _MAX_SAMPLED_LENGTH)
    )
    sample = (
        candidates.orderBy(uniform_hash)
        .limit(variants.max_sample)
        .select("word")
        .toArrow()
    )
    plan = {}
    leaf_size = max(int(min(sample_rate, 1) * variants.cell_words), 1)
    for matrix, _ in _group_by_length(sample):
        alphabet = np.unique(matrix.letters)
        tree = KdTree.build(matrix.counts(alphabet), leaf_size, tight=False)
        plan[matrix.length] = _CellPartitioner(tree, alphabet)
    return plan


def _route_to_cells(
    rows: pa.RecordBatch, words: WordMatrix, plan: Mapping[int, _CellPartitioner]
) -> Iterator:
    """Yield batches that replicate each row to every cell it queries, flagging its ``home``."""
    home_cells = np.zeros(len(rows), np.intp)
    for word_idx, cell_ids in plan.get(words.length, _SINGLE_CELL_PARTITIONER).within(
        words, gain=0, loss=0
    ):
        home_cells[word_idx] = cell_ids
    for length in (words.length, words.length - 1):
        same_length = length == words.length
        for word_idx, cell_ids in plan.get(length, _SINGLE_CELL_PARTITIONER).within(
            words, int(same_length), loss=1
        ):
            key_cols = {"length": np.full(len(word_idx), length), "cell": cell_ids}
            word_cols = {name: rows[name].take(word_idx) for name in ("word", "n")}
            yield pa.record_batch(
                key_cols
                | word_cols
                | {"home": same_length & (home_cells[word_idx] == cell_ids)}
            )


def _route(
    plan: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, rows in _group_by_length(batch):
            yield from _route_to_cells(rows, words, plan.value)


def _bounded_tasks(visits: DataFrame, variants: VariantConfig) -> DataFrame:
    """Assign routed rows to each ``task`` as index entries (``is_indexed``) or queries (``asks``).

    Anagrams have identical letter counts and cannot be split by the tree, so a cell can receive far
    more words or queries than planned. To handle this skew, both are hashed into buckets of bounded
    size, with one task per pair of index bucket and query bucket.
    """
    limit = variants.cell_words
    bucket_counts = visits.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if("home") / (2 * limit)).alias("indexes"),
        F.ceil(F.count("*") / (16 * limit)).alias("queues"),
    )
    nonempty_cells = broadcast_if_small(
        materialize(bucket_counts.filter("indexes > 0")), F.lit(48)
    )
    index_bucket, query_bucket = (
        f"pmod(xxhash64(word, '{name}'), {name})" for name in ("indexes", "queues")
    )
    query_tasks = f"sequence({query_bucket}, indexes * queues - 1, queues)"
    index_tasks = (
        f"sequence({index_bucket} * queues, {index_bucket} * queues + queues - 1)"
    )
    tasks = F.expr(
        f"explode(if(home, array_union({query_tasks}, {index_tasks}), {query_tasks})) AS task"
    )
    assigned = lookup_join(visits, nonempty_cells, _CELL_KEY, "inner").select(
        "*", tasks
    )
    role_exprs = (
        f"home AND task div queues = {index_bucket} AS is_indexed",
        f"task % queues = {query_bucket} AS asks",
    )
    return assigned.selectExpr(*_CELL_KEY, "task", "word", "n", *role_exprs)


def _find_pairs_in_cell(rows: pa.Table) -> pa.Table:
    indexed, queries = (rows.filter(rows[role]) for role in ("is_indexed", "asks"))
    left_parts = [queries[:0]]
    right_parts = [indexed[:0]]
    if len(indexed) and len(queries):
        batches = (
            queries.slice(offset, _QUERY_BATCH_SIZE)
            for offset in range(0, len(queries), _QUERY_BATCH_SIZE)
        )
        indexed_words = WordMatrix(indexed["word"])
        query_groups = [group for batch in batches for group in _group_by_length(batch)]
        matrices = [indexed_words, *(words for words, _ in query_groups)]
        index = WordIndex(
            indexed_words,
            np.unique(np.concatenate([np.unique(m.letters) for m in matrices])),
        )
        for words, query_rows in query_groups:
            query_idx, match_idx = np.hstack(
                [np.zeros((2, 0), int), *index.near(words)]
            )
            left_parts.append(query_rows.take(query_idx))
            right_parts.append(indexed.take(match_idx))
    left = pa.concat_tables(left_parts)
    right = pa.concat_tables(right_parts)
    columns = [left["word"], left["n"], right["word"], right["n"]]
    return pa.table(columns, ["word", "n", "near", "near_n"]).combine_chunks()


def find_one_edit_pairs(
    words: DataFrame, variants: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return each pair from ``count_words`` at Levenshtein distance one, exactly once.

    ``word`` is the longer word, or the one that sorts first if the lengths are equal, and ``near``
    is the other; both counts are included. A word's neighbours are bounded by its possible edits,
    so the number of pairs grows linearly with the vocabulary.
    """
    ship_package(words.sparkSession)
    plan = words.sparkSession.sparkContext.broadcast(
        _build_partition_plan(words, variants)
    )
    visit_schema = "length long, cell long, word string, n long, home boolean"
    visits = materialize(
        words.select("word", "n").mapInArrow(partial(_route, plan), visit_schema)
    )
    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = _bounded_tasks(visits, variants).repartition(
        num_partitions, *_CELL_KEY, "task"
    )
    pair_schema = "word string, n long, near string, near_n long"
    return tasks.groupBy(*_CELL_KEY, "task").applyInArrow(
        _find_pairs_in_cell, pair_schema
    )


def _resolve_roots(forms: DataFrame, variants: VariantConfig) -> DataFrame:
    """Resolve the ``root`` of every ``word`` that has a canonical form, using pointer jumping.

    Counts grow by a factor of at least ``min_ratio`` at each step, which bounds the chain length.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    max_count = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log(max_count, variants.min_ratio)).bit_length()):
        joined = lookup_join(roots, roots.toDF("root", "further"), ["root"])
        roots = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
    return roots


def group_variants(
    words: DataFrame, variants: VariantConfig = VariantConfig()
) -> DataFrame:
    """Map each word from ``count_words`` to its canonical form and root.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is its
    most frequent neighbour, with ties broken by code-point order, provided that neighbour occurs
    at least ``min_ratio`` times as often; otherwise it is null. The root is the end of the chain of
    forms, or the word itself if it has no form. Words with the same root belong to one group.
    """
    both_directions = "inline(array(struct(word, near, near_n), struct(near word, word near, n near_n)))"
    best_neighbour = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias(
        "best"
    )
    edges = find_one_edit_pairs(words, variants).selectExpr(both_directions)
    neighbour_stats = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), best_neighbour
    )
    meets_min_ratio = f"-best.minus_n >= {variants.min_ratio} * n"
    forms = materialize(
        words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"if({meets_min_ratio}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({meets_min_ratio}, -best.minus_n, NULL) AS form_n",
        )
    )
    with_roots = forms.join(_resolve_roots(forms, variants), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) root", "n", "n_near", "form_n"
    )


def spelling_variants(
    docs: DataFrame, variants: VariantConfig = VariantConfig()
) -> DataFrame:
    """Extract and count the words in all documents, then apply ``group_variants``.

    Texts and words are never truncated, and null or empty texts contribute no words. Every row is
    counted, including duplicates. Other columns are ignored. Without words, the result is empty.
    """
    return group_variants(
        count_words(extract_words(docs, variants.min_length), variants), variants
    )
