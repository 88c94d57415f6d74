import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.llm import queries
from seatcast.llm.components import UnionFind, connected_components
from seatcast.llm.recipe import read_table
from seatcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from seatcast.llm.vantage import assign_overlapping_shards, find_spanning_edges
from seatcast.session import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted([components[src], components[dst]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }


def brute_force_close_pairs(points: np.ndarray, max_distance: int) -> np.ndarray:
    bits = points.view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


def make_test_fingerprints(max_distance: int) -> np.ndarray:
    """Generate pairs at and just above the Hamming threshold, a dense cluster, and a long chain."""
    rng = random.Random(max_distance)

    def flip_bits(point: int, count: int, bit_width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    points = [rng.getrandbits(64) for _ in range(1200)]
    points += [flip_bits(point, max_distance + i % 2) for i, point in enumerate(points)]
    points += [
        flip_bits(points[0], rng.randint(1, 7), bit_width=24) for _ in range(1500)
    ]
    for _ in range(60):
        points.append(flip_bits(points[-1], max_distance))
    return np.unique(np.array(points, np.uint64)).view(np.int64)


@pytest.mark.parametrize("max_distance, shard_size", [(4, 20_000), (4, 200), (3, 700)])
def test_spanning_edges_give_same_components_as_brute_force(
    spark, max_distance, shard_size
):
    points = make_test_fingerprints(max_distance)
    df = materialize(spark.createDataFrame(zip(points.tolist()), "fingerprint long"))
    edges = find_spanning_edges(df, max_distance, shard_size).collect()
    pairs = points[brute_force_close_pairs(points, max_distance)].tolist()
    assert reference_connected_components(
        points.tolist(), edges
    ) == reference_connected_components(points.tolist(), pairs)


def test_sharding_at_scale_colocates_close_pairs_with_bounded_replication(spark):
    points = make_test_fingerprints(4)
    df = spark.createDataFrame(zip(points.tolist()), "fingerprint long")
    shards = {point: set() for point in points.tolist()}
    for point, *shard in assign_overlapping_shards(df, 4, 20_000 / 3e10).collect():
        shards[point].add(tuple(shard))
    assert max(map(len, shards.values())) <= 64
    assert all(
        shards[left] & shards[right]
        for left, right in points[brute_force_close_pairs(points, 4)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100)] + [
        (700, leaf) for leaf in range(200, 1000)
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(250)
    ]
    nodes = sorted({node for edge in edges for node in edge})
    component_rows = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    expected = reference_connected_components(nodes, edges)
    assert sorted(row.node for row in component_rows) == nodes
    assert reference_connected_components(nodes, component_rows) == expected
    assert len({row.component for row in component_rows}) == len(expected)

    union_find = UnionFind(1500)
    union_find.link(*np.array(edges).T)
    assert all(
        set(union_find.roots(np.array(list(group)))) == {min(group)}
        for group in expected
    )


def test_fingerprint_bit_is_set_by_strict_majority_of_shingles(spark):
    texts = [text or "" for _, text, *_ in make_edge_case_rows()] + [
        "A b\tc d  E",
        "x " * 70_000 + "y",
    ]
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [
            " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        ]
        df = spark.createDataFrame([(shingles,)], "shingles array<string>").coalesce(1)
        hashes = df.select(F.transform("shingles", lambda s: F.xxhash64(s))).first()[0]
        bits = (
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            for bit in range(64)
        )
        assert fingerprint(text.encode()) == sum(
            is_set << bit for bit, is_set in enumerate(bits)
        )


def test_groups_edge_case_rows_by_text(odd, empty):
    actual = near_duplicate_groups(odd).select("doc_id", "component_id").collect()
    expected = [(1, 1), (6, 1), (2, 2), (3, 2), (4, 2), (None, None), *[(7, 7)] * 3]
    assert_same_rows(actual, [*expected, (8, 8), (9, 9), (-10, -10)])
    assert (
        near_duplicate_groups(empty).isEmpty() and drop_near_duplicates(empty).isEmpty()
    )


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_deduplication_keeps_one_unchanged_row_per_group(odd, monkeypatch, join):
    monkeypatch.setattr(
        "seatcast.llm.simhash.broadcast_if_small", lambda keys, _: keys.hint(join)
    )
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    expected = {row for row in make_edge_case_rows() if row[0] not in (3, 4, 6)}
    assert sorted((row[:4] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplicates_large_cluster_of_exact_and_near_duplicates(spark):
    original = generate_text(0, 3000)
    texts = [
        generate_text(1),
        *[original] * 300,
        *(f"{original} page {n}" for n in range(100)),
        generate_text(2),
    ]
    deduped_df = drop_near_duplicates(make_documents_from_texts(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 401]


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    points = np.array([fingerprint(text.encode()) for text in texts], np.uint64)
    groups = reference_connected_components(
        ids, np.array(ids)[brute_force_close_pairs(points, 4)].tolist()
    )
    component_ids = {doc_id: min(group) for group in groups for doc_id in group}
    expected = [
        (doc_id, f"{point:016x}", component_ids[doc_id])
        for doc_id, point in zip(ids, points)
    ]
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == sorted(expected)
