"""Benchmark decontamination by greedy string tiling, which also detects reordered passages.

The corpus is scanned once. Word n-grams (seeds) are checked against a Bloom filter of the
benchmark's seeds, and only the words in matching n-grams are retained. A join on seeds produces
candidate document-item pairs, and tiling measures how much of each item is covered.

Seeds shared by many items, such as those from a prompt template, are treated as boilerplate.
Joining on them would pair a document with all of those items, so an item is tiled individually only
against documents that contain one of its rare seeds. Any other document can cover only the item's
boilerplate, with the same result for all items that share it. Those items form an equivalence
class, which is tiled once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import to_list_array, apply_text_udf, to_struct_array
from seatcast.llm.bloom import BloomFilter
from seatcast.llm.hashing import RollingHash
from seatcast.llm.rows import document_key, pack_row, unpack_row
from seatcast.llm.tiling import Tile, find_greedy_tiles
from seatcast.llm.words import CodePoints, WordSpans
from seatcast.operators.joins import broadcast_if_small, lookup_join
from seatcast.operators.ranking import with_ranks
from seatcast.session import materialize

_EXCERPT_SCHEMA = "struct<tokens: array<long>, places: array<long>, seeds: array<long>>"
_TILE_TYPE = pa.struct([(name, pa.int64()) for name in Tile._fields])
_TILES_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in Tile._fields)}>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Tiles of ``min_match`` words or more must cover at least ``min_coverage`` of the item's words.
    A seed shared by more than ``common_seed`` items is boilerplate. That setting affects performance
    and which words count towards ``own_coverage``, but never whether a document is contaminated.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    common_seed: int = 8

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a match needs a word, and coverage must lie above 0 and up to 1"
            )


def _extract_excerpts(
    texts: pa.Array, ngram_size: int, seed_filter: BloomFilter | None
) -> pa.Array:
    """Return each text's seeds that pass ``seed_filter``, with their words' hashes and positions."""
    words = WordSpans(CodePoints(texts))
    hashes, row_indices = words.hashes(), words.owners
    seeds = RollingHash(hashes).windows(ngram_size).view(np.int64)
    within_text = row_indices[: len(seeds)] == row_indices[ngram_size - 1 :]
    starts = np.flatnonzero(
        within_text
        if seed_filter is None
        else within_text & seed_filter.may_hold(seeds)
    )
    covered = np.zeros(len(hashes), bool)
    covered[starts[:, None] + np.arange(ngram_size)] = True
    # Keep the word after each covered run as a 0 separator, so tiles cannot span the gap.
    selected = np.flatnonzero(covered | np.diff(covered, prepend=False))
    positions = (
        selected - (np.cumsum(words.counts) - words.counts)[row_indices[selected]]
    )
    return to_struct_array(
        tokens=to_list_array(
            hashes[selected].view(np.int64) * covered[selected],
            row_indices[selected],
            len(texts),
        ),
        places=to_list_array(positions, row_indices[selected], len(texts)),
        seeds=to_list_array(seeds[starts], row_indices[starts], len(texts)),
    )


def _prepare_benchmark_items(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Deduplicate and tokenize items, and locate their ``common`` seeds and ``boilerplate`` words."""
    excerpt = apply_text_udf(
        lambda texts: _extract_excerpts(texts, overlap.min_match, None), _EXCERPT_SCHEMA
    )
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    distinct_items = benchmark.select("item_id", "text").distinct()
    tokenized = materialize(
        distinct_items.select(
            item_key.alias("item"), excerpt.alias("whole")
        ).selectExpr(
            "item", "array_remove(whole.tokens, 0L) AS item_tokens", "whole.seeds"
        )
    )
    seed_positions = tokenized.selectExpr("item", "posexplode(seeds) AS (start, seed)")
    seed_counts = (
        tokenized.selectExpr("explode(array_distinct(seeds)) AS seed")
        .groupBy("seed")
        .count()
    )
    common_seeds = seed_counts.filter(F.col("count") > overlap.common_seed)
    starts_by_item = lookup_join(
        seed_positions, common_seeds, ["seed"], "left_semi"
    ).groupBy("item")
    with_common = tokenized.join(
        starts_by_item.agg(F.collect_list("start").alias("common")), "item", "left"
    )
    covered_sql = (
        f"flatten(transform(common, n -> sequence(n, n + {overlap.min_match - 1})))"
    )
    derived_columns = {
        "item_words": F.size("item_tokens"),
        "boilerplate": F.array_sort(F.array_distinct(F.expr(covered_sql))),
    }
    nulls_filled = with_common.withColumn("common", F.coalesce("common", F.array()))
    return materialize(nulls_filled.withColumns(derived_columns))


def _assign_item_classes(items: DataFrame) -> DataFrame:
    """Add each item's boilerplate ``class`` and a ``rank`` ordered by class, then by item length.

    ``outline`` lists the positions of the boilerplate words, with -1 for each gap. ``skeleton``
    lists their hashes, with a sentinel for each gap that matches no word.
    """
    after_gap_sql = "place - get(boilerplate, n - 1) > 1"
    outline_sql = f"transform(boilerplate, (place, n) -> if({after_gap_sql}, array(-1, place), array(place)))"
    skeleton = F.expr(
        "transform(outline, place -> coalesce(get(item_tokens, place), 1L))"
    )
    with_skeleton = items.withColumn(
        "outline", F.flatten(F.expr(outline_sql))
    ).withColumn("skeleton", skeleton)
    with_class = with_skeleton.withColumn("class", F.xxhash64("skeleton"))
    return with_ranks(with_class, ["class", "item_words", "item"])


def _build_seed_index(
    items: DataFrame, overlap: OverlapConfig, by_common: bool
) -> DataFrame:
    """Build an inverted index of the items' common seeds if ``by_common``, else their rare seeds.

    The number of words a document can cover is bounded by the item's ``credit`` (boilerplate words
    whose seeds are not indexed) plus the ``gain`` of each shared seed.
    """
    rare_starts_sql = "array_except(transform(seeds, (seed, start) -> start), common)"
    starts_sql, credited_sql = (
        ("common", "array()") if by_common else (rare_starts_sql, "boilerplate")
    )
    postings = items.select("*", F.expr(f"explode({starts_sql}) AS start")).selectExpr(
        "seeds[start] AS seed",
        "item",
        "item_words",
        f"size({credited_sql}) AS credit",
        f"size(array_except(sequence(start, start + {overlap.min_match - 1}), {credited_sql})) AS gain",
    )
    return postings.groupBy("seed", "item", "item_words", "credit").agg(
        F.sum("gain").alias("gain")
    )


def _compute_tiles(
    items: pa.Array, texts: pa.Array, places: pa.Array, min_match: int
) -> pa.Array:
    tiles_by_pair = []
    for item, text, positions in zip(items, texts, places):
        tokens = (
            sequence.values.to_numpy().view(np.uint64) for sequence in (item, text)
        )
        tiles = find_greedy_tiles(*tokens, min_match)
        tiles_by_pair.append(
            [
                tile._replace(text_start=positions[tile.text_start].as_py())
                for tile in tiles
            ]
        )
    return pa.array(tiles_by_pair, pa.list_(_TILE_TYPE))


def _tiled(
    seeded: DataFrame, items: DataFrame, overlap: OverlapConfig, by_common: bool
) -> DataFrame:
    """Compute ``tiles`` and the ``covered`` word count for each candidate document-item pair."""
    doc_seeds = seeded.select("key", F.explode(F.array_distinct("seeds")).alias("seed"))
    shared_seeds = lookup_join(
        doc_seeds, _build_seed_index(items, overlap, by_common), ["seed"], "inner"
    )
    upper_bounds = shared_seeds.groupBy("key", "item", "item_words", "credit").agg(
        F.sum("gain").alias("gain")
    )
    candidates = upper_bounds.filter(
        F.expr("(credit + gain) / item_words") >= overlap.min_coverage
    )
    with_text = lookup_join(candidates.select("key", "item"), seeded, ["key"], "inner")
    pairs = lookup_join(with_text, items.drop("seeds"), ["item"], "inner")

    @F.arrow_udf(_TILES_SCHEMA)
    def tiles_udf(
        item_tokens: pa.Array, tokens: pa.Array, places: pa.Array
    ) -> pa.Array:
        return _compute_tiles(item_tokens, tokens, places, overlap.min_match)

    tile_positions_sql = "sequence(tile.item_start, tile.item_start + tile.length - 1)"
    covered_sql = f"flatten(transform(tiles, tile -> {tile_positions_sql}))"
    own_coverage_operands = (
        f"size(array_except({covered_sql}, boilerplate))",
        "item_words - size(boilerplate)",
    )
    return materialize(
        pairs.withColumn(
            "tiles", tiles_udf("item_tokens", "tokens", "places")
        ).selectExpr(
            *("key", "item", "item_words", "tiles"),
            f"size({covered_sql}) AS covered",
            f"coalesce(try_divide({', '.join(own_coverage_operands)}), 0) AS own_coverage",
        )
    )


def _match_boilerplate_classes(
    seeded: DataFrame,
    item_matches: DataFrame,
    members: DataFrame,
    overlap: OverlapConfig,
) -> DataFrame:
    """Per document and class, count the items matched on boilerplate alone and return the best one.

    The same words are covered in every member of a class, so the ``n_items`` that reach the
    threshold are the shortest, which rank first. Pairs in ``item_matches`` were already tiled
    individually and are excluded.
    """
    length_counts = members.groupBy("class", "item_words").agg(
        F.min("rank").alias("rank"), F.count("*")
    )
    classes = (
        length_counts.toDF("class", "words", "rank", "n")
        .groupBy("class")
        .agg(
            F.min("rank").alias("rank"),
            F.collect_list(F.struct("words", "n")).alias("lengths"),
        )
    )
    representatives = members.join(classes, ["class", "rank"]).withColumn(
        "item_tokens", F.col("skeleton")
    )
    tiled = _tiled(seeded, representatives, overlap, by_common=True)
    class_matches = lookup_join(
        tiled, representatives.select("item", "class", "rank", "lengths"), ["item"]
    )

    ranked_matches = lookup_join(
        item_matches, members.select("item", "class", "rank"), ["item"], "inner"
    )
    excluded_ranks = ranked_matches.groupBy("key", "class").agg(
        F.collect_list("rank").alias("apart")
    )
    meets_threshold_sql = f"covered / own.words >= double('{overlap.min_coverage}')"
    n_matched = F.expr(
        f"aggregate(lengths, 0L, (n, own) -> n + if({meets_threshold_sql}, own.n, 0))"
    )
    match_counts = (
        class_matches.join(excluded_ranks, ["key", "class"], "left")
        .withColumn("apart", F.coalesce("apart", F.array()))
        .withColumn("held", n_matched)
        .selectExpr(
            *("key", "covered", "tiles"),
            "held - size(filter(apart, other -> other < rank + held)) AS n_items",
            "array_min(array_except(sequence(rank, rank + size(apart)), apart)) AS rank",
        )
    )
    remapped_tile_sql = "struct(bigint(outline[int(t.item_start)]) AS item_start, t.text_start, t.length)"
    return lookup_join(
        match_counts.filter("n_items > 0"), members, ["rank"], "inner"
    ).selectExpr(
        *(
            "key",
            "item",
            "item_words",
            f"transform(tiles, t -> {remapped_tile_sql}) AS tiles",
        ),
        *("covered", "0D AS own_coverage", "n_items"),
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``key``, and the matches, each representing ``n_items`` benchmark items."""
    items = _prepare_benchmark_items(benchmark, overlap)
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(items.select(F.explode("seeds")))
    )
    excerpt = apply_text_udf(
        lambda texts: _extract_excerpts(texts, overlap.min_match, seed_filter.value),
        _EXCERPT_SCHEMA,
    )
    doc_excerpts = materialize(
        docs.select(document_key().alias("key"), excerpt.alias("excerpt"))
    )
    seeded = (
        doc_excerpts.select("key", "excerpt.*")
        .filter("size(seeds) > 0")
        .dropDuplicates(["key"])
    )

    item_matches = _tiled(seeded, items, overlap, by_common=False)
    matches = item_matches.withColumn("n_items", F.lit(1))
    boilerplate_ratio = F.try_divide(F.size("boilerplate"), "item_words")
    templated_items = items.filter(boilerplate_ratio >= overlap.min_coverage)
    if not templated_items.isEmpty():
        matches = matches.union(
            _match_boilerplate_classes(
                seeded, item_matches, _assign_item_classes(templated_items), overlap
            )
        )
    with_coverage = matches.selectExpr(
        "*", "item.item_id", "covered / item_words AS coverage"
    )
    return doc_excerpts.select("key"), with_coverage.filter(
        F.col("coverage") >= overlap.min_coverage
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its match count, ``n_items``.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id; for a clean document they are null, 0 and empty. Tile positions are
    0-based word offsets. ``own_coverage`` is the highest coverage of non-boilerplate words among
    the matched items, so it is 0 when only a shared prompt was quoted.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits,
    compared case-insensitively. Texts and items that are null or shorter than ``min_match`` words
    never match. Duplicate items count once; duplicate documents are each reported and evaluated on
    their own text. Texts are never truncated, and other columns are ignored. Empty ``docs`` gives
    an empty result, and with an empty benchmark every document is clean.
    """
    keys, matches = _find_overlaps(docs, benchmark, overlap)
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    match_stats = matches.groupBy("key").agg(
        F.sum("n_items").alias("n_items"),
        best_match.alias("best"),
        F.max("own_coverage").alias("own"),
    )
    return lookup_join(keys, match_stats, ["key"]).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.tiles, array()) AS tiles",
        "coalesce(own, 0) AS own_coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    _, matches = _find_overlaps(docs, benchmark, overlap)
    contaminated_keys = broadcast_if_small(matches.select("key"), F.lit(64))
    packed_docs = pack_row(docs, key=document_key())
    return unpack_row(lookup_join(packed_docs, contaminated_keys, ["key"], "left_anti"))
