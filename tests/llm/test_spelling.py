import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatcast.llm import spelling
from seatcast.llm.kd_tree import KdTree
from seatcast.llm.recipe import read_table
from seatcast.llm.spelling import (
    VariantConfig,
    group_variants,
    find_one_edit_pairs,
    spelling_variants,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.plain_spelling import reference_spelling_groups, extract_words

VECTORS = st.lists(
    st.lists(st.integers(0, 3), min_size=4, max_size=4), min_size=1, max_size=40
)


@settings(max_examples=200, deadline=None)
@given(VECTORS, VECTORS, st.integers(0, 2), st.integers(0, 2))
def test_kd_tree_range_search_matches_linear_scan(points, queries, max_gain, max_loss):
    points, queries = np.unique(np.array(points, np.int8), axis=0), np.array(
        queries, np.int8
    )
    tree = KdTree.build(points)
    delta = points - queries[:, None]
    actual = [
        pair
        for batch in tree.search(queries, max_gain, max_loss)
        for pair in zip(*batch)
    ]
    in_range = (delta.clip(0).sum(axis=2) <= max_gain) & (
        (-delta).clip(0).sum(axis=2) <= max_loss
    )
    assert sorted(actual) == sorted(
        (q, tree.leaf_of[p]) for q, p in np.argwhere(in_range)
    )

    leaf_assignments = KdTree.build(points, leaf_size=3, tight=False).search(
        queries, 0, 0
    )
    assert sorted(query for batch, _ in leaf_assignments for query in batch) == list(
        range(len(queries))
    )


def make_word_counts(spark, counts: dict):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def test_grouping_applies_frequency_ratio_breaks_ties_by_order_and_resolves_roots(
    spark,
):
    chain = {"a" * (7 + step): 2 * 10**step for step in range(12)}
    others = {
        "colour": 3,
        "colours": 30,
        "coloür": 30,
        "cloour": 900,
        "flavour": 4,
        "flavor": 39,
    }
    rows = {
        row.word: row[1:]
        for row in group_variants(make_word_counts(spark, chain | others)).collect()
    }
    assert {rows[word][1] for word in chain} == {"a" * 18}
    assert rows["colour"] == ("colours", "colours", 3, 2, 30)
    assert rows["flavour"] == (None, "flavour", 4, 1, None)
    assert rows["cloour"] == (None, "cloour", 900, 0, None)


@pytest.mark.parametrize(
    "variants",
    [
        VariantConfig(),
        VariantConfig(cell_words=12),
        VariantConfig(cell_words=12, max_sample=3),
    ],
)
def test_dense_vocabulary_grouping_is_independent_of_cell_size(spark, variants):
    rng = random.Random(0)
    words = ("".join(rng.choices("abcÉÿ", k=rng.randint(1, 6))) for _ in range(1500))
    counts = {word: int(2 * 3 ** rng.randint(0, 7)) for word in words}
    counts |= {
        "z" * n + suffix: 5
        for n in (99, 100, 126, 127, 128, 300)
        for suffix in ("", "q")
    }
    assert_same_rows(
        group_variants(make_word_counts(spark, counts), variants),
        reference_spelling_groups(counts),
    )


def test_anagram_skew_is_split_across_bounded_tasks(spark, monkeypatch):
    anagram_groups = (
        itertools.permutations(letters) for letters in ("abcdef", "abcdeg", "abcde")
    )
    counts = {"".join(word): 2 for group in anagram_groups for word in group}
    original_bounded_tasks = spelling._bounded_tasks
    task_dfs = []
    monkeypatch.setattr(
        spelling,
        "_bounded_tasks",
        lambda *args: task_dfs.append(original_bounded_tasks(*args)) or task_dfs[0],
    )
    pairs = find_one_edit_pairs(
        make_word_counts(spark, counts), VariantConfig(cell_words=20)
    ).collect()
    assert len(pairs) == len(set(pairs)) == 3 * 720
    task_sizes_df = task_dfs[0].groupBy("length", "cell", "task").count()
    assert task_sizes_df.agg(F.max("count")).first()[0] < 450


def test_handles_edge_case_rows_and_very_long_words(spark, empty):
    long_word = "".join(random.Random(1).choices("abÖ", k=200_000))
    rows = [
        *make_edge_case_rows(),
        (30, "GRÖSSERE größere×x GrÖssere9größere×x_GrößereĀgrößerE"),
    ]
    rows += [(31, f"{long_word} {long_word[:5000]}{long_word[5001:]}")] * 2
    actual = spelling_variants(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert [row[3:] for row in actual if len(row.word) > 100] == [(2, 1, None)] * 2
    counts = Counter(
        word for row in rows for word in extract_words(row[1]) if 7 <= len(word) <= 100
    )
    expected = reference_spelling_groups(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert_same_rows([row for row in actual if len(row.word) <= 100], expected)
    assert {"grÖssere", "größere×x", "größere"} <= {row.word for row in actual}
    assert spelling_variants(empty).isEmpty()


def test_sample_document_grouping_matches_brute_force(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    counts = Counter(
        word
        for row in docs.collect()
        for word in extract_words(row.text)
        if len(word) >= 7
    )
    expected = reference_spelling_groups(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert any(canonical_form for _, canonical_form, *_ in expected)
    assert_same_rows(spelling_variants(docs), expected)
