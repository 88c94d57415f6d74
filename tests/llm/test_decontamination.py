import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm import decontamination, queries
from seatcast.llm.decontamination import (
    OverlapConfig,
    benchmark_overlap,
    drop_contaminated,
)
from seatcast.llm.recipe import read_table
from seatcast.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    """Compute greedy string tiling by brute force, repeatedly masking the longest match."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and t + n < len(text)
                    and item[i + n] == text[t + n]
                ):
                    n += 1
                best = (i, t, n) if n > best[2] else best
        i, t, n = best
        if n < min_match:
            return tiles
        tiles.append(best)
        item[i : i + n], text[t : t + n] = ["used item"] * n, ["used text"] * n


def items(spark, texts: list):
    return make_documents_from_texts(spark, texts).withColumnRenamed(
        "doc_id", "item_id"
    )


TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=40)


@settings(max_examples=400, deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 5))
def test_karp_rabin_tiling_matches_brute_force(item, text, min_match):
    actual = find_greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_greedy_tiling(item, text, min_match)


def test_single_repeated_word_produces_one_tile():
    assert find_greedy_tiles(
        np.ones(60, np.uint64), np.ones(200_000, np.uint64), 4
    ) == [(0, 0, 60)]


def test_flags_reordered_and_reformatted_passages_but_not_fragments(spark):
    words = [f"q{i}" for i in range(24)]
    parts = [" ".join(words[start : start + 6]) for start in range(0, 24, 6)]
    cases = {
        f"{generate_text(1)} {' '.join(words)} {generate_text(2)}": 1.0,
        " but ".join(reversed(parts)): 1.0,
        "“" + ",\n".join(words).upper() + "”": 1.0,
        f"{parts[3]} {generate_text(3, 5000)} {parts[0]}": 0.5,
        f"{parts[0]} " * 10: 0.0,
        " ".join(words[:11]): 0.0,
        " ".join(reversed(words)): 0.0,
    }
    overlap_df = benchmark_overlap(
        make_documents_from_texts(spark, list(cases)), items(spark, [" ".join(words)])
    )
    rows = overlap_df.orderBy("doc_id").collect()
    assert [row.coverage for row in rows] == list(cases.values())
    assert all(row.contaminated == (row.coverage > 0) for row in rows)
    assert rows[3].tiles == [(0, 5006, 6), (18, 0, 6)]


@pytest.mark.parametrize("common_seed", [1, 3, 1000])
def test_candidate_filters_and_joins_have_no_false_negatives(spark, common_seed):
    template = "which of the following is"
    benchmark = [
        f"{template} {generate_text(seed, 3 + seed, vocabulary=13)}"
        for seed in range(12)
    ]
    texts = [
        f"{generate_text(seed, 50, vocabulary=13)} {template * (seed % 2)}"
        for seed in range(50, 90)
    ]
    config = OverlapConfig(min_match=3, min_coverage=0.55, common_seed=common_seed)
    rows = benchmark_overlap(
        make_documents_from_texts(spark, texts), items(spark, benchmark), config
    ).collect()
    assert len({row.n_items for row in rows}) > 3
    for row in rows:
        tilings = [
            reference_greedy_tiling(item.split(), texts[row.doc_id].split(), 3)
            for item in benchmark
        ]
        coverages = [
            sum(t[2] for t in tiles) / len(item.split())
            for tiles, item in zip(tilings, benchmark)
        ]
        assert row.n_items == sum(coverage >= 0.55 for coverage in coverages)
        if row.contaminated:
            assert (row.coverage, row.item_id) == (
                max(coverages),
                coverages.index(max(coverages)),
            )
            assert row.tiles == tilings[row.item_id]


def test_items_with_shared_prompt_are_tiled_once_per_document(spark, monkeypatch):
    prefix = "read this passage with care and then answer"
    suffix = "reply with one letter only"

    def make_question(index: int) -> str:
        return " ".join(f"q{index}w{word}" for word in range(6 + index % 11))

    benchmark = [f"{prefix} {make_question(index)} {suffix}" for index in range(1000)]
    texts = [
        f"{generate_text(seed, 5)} {suffix} {generate_text(-seed, 5)} {prefix}"
        for seed in range(300)
    ]
    texts += [
        benchmark[0],
        f"{benchmark[21]} {benchmark[5]}",
        make_question(10),
        prefix,
    ]
    texts += [
        f"{suffix} so {prefix} q0w0",
        f"{suffix} so {prefix} so {make_question(11)}",
    ]

    original_tiled = decontamination._tiled
    tiled_dfs = []

    def spy_tiled(*args, **kwargs):
        tiled_dfs.append(original_tiled(*args, **kwargs))
        return tiled_dfs[-1]

    monkeypatch.setattr(decontamination, "_tiled", spy_tiled)
    rows = sorted(
        benchmark_overlap(
            make_documents_from_texts(spark, texts), items(spark, benchmark)
        ).collect()
    )
    assert sum(pairs_df.count() for pairs_df in tiled_dfs) < len(texts) + 10
    assert len({row[1:5] for row in rows[:300]}) == 1
    assert [row.own_coverage for row in rows] == [0] * 300 + [1, 1, 1, 0, 1 / 6, 1]
    for row in rows[299:]:
        tilings = [
            reference_greedy_tiling(item.split(), texts[row.doc_id].split(), 4)
            for item in benchmark
        ]
        coverages = [
            sum(t[2] for t in tiles) / len(item.split())
            for tiles, item in zip(tilings, benchmark)
        ]
        assert row.n_items == sum(coverage >= 0.5 for coverage in coverages)
        if row.contaminated:
            assert (row.coverage, row.item_id) == (
                max(coverages),
                coverages.index(max(coverages)),
            )
            assert row.tiles == tilings[row.item_id]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd, empty):
    tail = " ".join(generate_text(9, 30_000).split()[-20:])
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(5, 30)),
        (5, generate_text(8, 30)),
    ]
    rows += [(6, tail)] * 2
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    overlap_rows = benchmark_overlap(odd, benchmark).collect()
    assert len(overlap_rows) == len(make_edge_case_rows())
    contaminated = {
        (row.doc_id, row.item_id, row.n_items)
        for row in overlap_rows
        if row.contaminated
    }
    assert contaminated == {(None, None, 1), (7, 5, 1), (8, 6, 1)}

    clean_df = drop_contaminated(odd, benchmark)
    expected = [
        row
        for row in make_edge_case_rows()
        if row[1] not in (generate_text(5), generate_text(8), generate_text(9, 30_000))
    ]
    assert clean_df.columns == odd.columns
    assert Counter(row[:4] for row in clean_df.collect()) == Counter(expected)
    assert drop_contaminated(odd, benchmark.limit(0)).count() == len(
        make_edge_case_rows()
    )
    assert benchmark_overlap(empty, benchmark).isEmpty()


def test_query_flags_all_verbatim_matches_with_few_false_positives(spark, data_dir):
    def read_normalized_texts(table: str) -> dict:
        rows = read_table(spark, data_dir, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    passages = read_normalized_texts("benchmark").values()
    verbatim_ids = {
        i
        for i, text in read_normalized_texts("documents").items()
        if any(p in text for p in passages)
    }
    flagged_rows = (
        queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .collect()
    )
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= 1.1 * len(verbatim_ids)
