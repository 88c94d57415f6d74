"""Test every operator and stage on single-character runs far longer than one text slice."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seatcast.llm import queries
from seatcast.llm.recipe import read_table
from seatcast.llm.spelling import spelling_variants
from tests.llm.corpus import generate_text

# The email address is fictional.
TEXT_SUFFIX = f" {generate_text(1, 30)} jo@example.test, MIT License"


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("long")
    (base_dir / "documents.parquet").mkdir()
    for doc_id, char in enumerate(" \na"):
        row = {
            "doc_id": doc_id,
            "text": char * 5_000_000 + TEXT_SUFFIX,
            "lang": "en",
            "source": "web",
        }
        pq.write_table(
            pa.Table.from_pylist([row]),
            base_dir / f"documents.parquet/{doc_id}.parquet",
        )
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "toxic": [0, 0, 1]}), base_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(1, 30)]}),
        base_dir / "benchmark.parquet",
    )
    return str(base_dir)


@pytest.mark.parametrize(
    "query, read_to_the_end",
    [
        (queries.personal_data, "n_email = 1"),
        (queries.stratified_shards, "size > 5000000"),
        (queries.context_tree_scores, "n_tokens >= 34 AND score < 0"),
        (queries.quality_verdicts, "n_words >= 33"),
        (queries.source_mixture, "n_tokens >= 34"),
        (queries.simhash_groups, "fingerprint != repeat('0', 16)"),
        (queries.benchmark_contamination, "coverage = 1"),
        (queries.toxicity_scores, "score BETWEEN 0 AND 1"),
        (queries.token_alignment, "n_a > 1000000 AND n_links = n_groups"),
        (queries.licence_scan, "labels = 'mit'"),
    ],
)
def test_operator_processes_long_texts_without_truncation(
    spark, long_dir, query, read_to_the_end
):
    rows = query(spark, long_dir).selectExpr("doc_id", read_to_the_end).collect()
    assert sorted(rows) == [(0, True), (1, True), (2, True)]


def test_spelling_variants_handles_five_million_character_word(spark, long_dir):
    docs = read_table(spark, long_dir, "documents")
    assert (
        spelling_variants(docs.union(docs)).filter("length(word) = 5000000").count()
        == 1
    )


@pytest.mark.parametrize(
    "stage, kept",
    list(zip(dict(corpus_pipeline.STAGES).values(), [range(4), [1, 2], [0], [3], [3]])),
)
def test_stage_keeps_or_drops_long_texts_without_truncation(
    spark, long_dir, stage, kept
):
    result_df = stage(spark, read_table(spark, long_dir, "documents"), long_dir)
    lengths = [length for [length] in result_df.selectExpr("length(text)").collect()]
    assert len(lengths) in kept and set(lengths) <= {5_000_000 + len(TEXT_SUFFIX)}
