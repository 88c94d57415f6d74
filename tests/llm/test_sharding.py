import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from seatcast.llm import queries
from seatcast.llm.sharding import interleave_into_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, find_python_operators

GROUP_SIZES = {"hot": 2000, "large": 700, "middle": 256, "small": 41, "one": 1, None: 6}


@pytest.fixture(scope="module")
def skewed(spark):
    sources = Counter(GROUP_SIZES).elements()
    return make_documents(
        spark, [(i, "", "en", source) for i, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_every_shard_and_prefix_preserves_source_proportions(skewed):
    rows = interleave_into_shards(skewed, 7).orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 7)
    assert sorted(row.doc_id for row in rows) == list(range(sum(GROUP_SIZES.values())))
    rows_by_shard = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for subset in rows_by_shard + [rows[:length] for length in range(0, len(rows), 97)]:
        source_counts = Counter(row.source for row in subset)
        for source, size in GROUP_SIZES.items():
            proportion = size / len(rows)
            assert abs(
                source_counts[source] - proportion * len(subset)
            ) <= 1 + proportion * len(GROUP_SIZES)


def test_assignments_depend_on_seed_but_not_partitioning(skewed, configure):
    def collect_assignments(docs, seed):
        return set(
            interleave_into_shards(docs, 4, seed=seed)[
                "doc_id", "shard", "slot"
            ].collect()
        )

    baseline = collect_assignments(skewed, 0)
    assert len(baseline & collect_assignments(skewed, 1)) < 30
    configure({"spark.sql.shuffle.partitions": "1"})
    assert collect_assignments(skewed.repartition(5), 0) == baseline


def test_duplicate_rows_are_assigned_to_different_shards(skewed):
    rows = interleave_into_shards(
        skewed.union(skewed.filter("doc_id < 500")), 8
    ).collect()
    assert len({(row.doc_id, row.shard) for row in rows}) >= len(rows) - 5


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_assigns_shard_and_slot_to_all_edge_case_rows(odd, shards):
    sharded_df = interleave_into_shards(odd.withColumnRenamed("score", "Shard"), shards)
    assert sharded_df.columns == [name for name in odd.columns if name != "score"] + [
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert_balanced_and_contiguous(rows, shards)


def test_empty_input_produces_no_shards(empty):
    assert interleave_into_shards(empty, 8).isEmpty()


def test_query_produces_balanced_shards_without_python_udfs(spark, data_dir):
    sharded_df = queries.stratified_shards(spark, data_dir)
    assert not find_python_operators(sharded_df)
    assert_balanced_and_contiguous(sharded_df.collect(), 8)


@pytest.mark.parametrize("partitions", ["3", "20"])
def test_rows_and_files_are_ordered_by_shard_and_slot(
    spark, configure, tmp_path, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "string(least(id % 9, 3)) AS source"
    )
    rows = interleave_into_shards(docs, 5).collect()
    assert [(row.shard, row.slot) for row in rows] == [
        divmod(n, 200) for n in range(1000)
    ]

    write_shards(docs, str(tmp_path / "shards"), 5)
    part_files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written_ids = [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in rows]


def test_write_shards_handles_edge_case_and_empty_tables(spark, odd, empty, tmp_path):
    output_dir = str(tmp_path / "shards")
    write_shards(odd, output_dir, 3)
    written_df = spark.read.parquet(output_dir).drop("shard", "slot")
    assert sorted(written_df.collect(), key=str) == sorted(odd.collect(), key=str)
    write_shards(empty, output_dir, 3)
    assert not list(tmp_path.glob("shards/shard=*"))


def test_query_matches_reference_sort_by_fractional_rank(spark, skewed, tmp_path):
    edge_case_rows = [
        (5000 + index, *row[1:]) for index, row in enumerate(make_edge_case_rows())
    ]
    docs = skewed.union(make_documents(spark, edge_case_rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    by_source, ranked_rows = defaultdict(list), []
    for row in docs.selectExpr(
        "xxhash64(0, doc_id)", "xxhash64(0, source) phase", "*"
    ).collect():
        by_source[row.source].append(row)
    for rows in map(sorted, by_source.values()):
        bucketed_rows = (row for bucket in range(8) for row in rows[bucket::8])
        phase = Fraction(rows[0].phase % 2**20, 2**20)
        ranked_rows += [
            ((rank + phase) / len(rows), row) for rank, row in enumerate(bucketed_rows)
        ]

    expected, shard_sizes = [], Counter()
    for position, (_, row) in enumerate(sorted(ranked_rows)):
        shard = position * 8 // len(ranked_rows)
        content = (row.text or "").encode()
        digest = row.doc_id, len(content) + 1, zlib.crc32(content)
        expected.append((*digest, "rows", shard, shard_sizes[shard], None, row.source))
        shard_sizes[shard] += 1
    assert_same_rows(queries.stratified_shards(spark, str(tmp_path)), expected)
