from collections import Counter

import pytest

import corpus_pipeline
from seatcast.llm import queries, recipe
from seatcast.llm.recipe import read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def ids_of(frame) -> Counter:
    return Counter(row.doc_id for row in frame.select("doc_id").collect())


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    final_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    docs = read_table(spark, data_dir, "documents")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs[:-1])
    assert final_df.select(*docs.columns).subtract(docs).isEmpty()
    filtered_ids, deduped_ids, clean_ids, mixed_ids, sharded_ids = map(
        ids_of, stage_dfs
    )

    labels = read_table(spark, data_dir, "labels")
    toxic_ids, non_toxic_ids = (
        ids_of(labels.filter(f"toxic = {label}")).keys() for label in (1, 0)
    )
    assert len(toxic_ids & filtered_ids.keys()) < 0.2 * len(toxic_ids)
    assert len(non_toxic_ids & filtered_ids.keys()) > 0.97 * len(non_toxic_ids)
    assert deduped_ids < filtered_ids and stage_dfs[1].select(
        "text"
    ).distinct().count() == len(deduped_ids)
    contaminated_ids = ids_of(
        queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    )
    assert clean_ids == deduped_ids - contaminated_ids != deduped_ids
    assert mixed_ids.keys() < clean_ids.keys() and set(mixed_ids.values()) == {1, 2}
    assert (
        sharded_ids == mixed_ids
        and final_df.select("shard", "slot").distinct().count() == mixed_ids.total()
    )

    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    totals = spark.read.parquet(str(tmp_path / "funnel")).groupBy().sum().first()
    assert list(totals) == [stage_df.count() for stage_df in (docs, *stage_dfs)]

    (tmp_path / "sharding" / "_SUCCESS").unlink()
    assignments = sorted(final_df.select("shard", "slot", "doc_id").collect())
    resumed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert sorted(resumed_df.select("shard", "slot", "doc_id").collect()) == assignments
    assert [path.name.partition("-")[0] for path in tmp_path.glob("_superseded/*")] == [
        "sharding"
    ]


def test_rerun_recomputes_stages_when_input_or_config_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def passthrough_stage(spark, docs, sf_dir):
        calls.append(sf_dir)
        return docs

    def run_pipeline() -> tuple[int, int]:
        return corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).count(), len(calls)

    def append_rows(table: str, n_rows: int) -> None:
        spark.range(n_rows).write.parquet(f"{tmp_path}/{table}.parquet", mode="append")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", passthrough_stage)],
    )
    for table in ("documents", "labels", "benchmark"):
        append_rows(table, 3)
    assert run_pipeline() == run_pipeline() == (3, 2)
    append_rows("documents", 4)
    assert run_pipeline() == (7, 4)
    append_rows("benchmark", 1)
    assert run_pipeline() == (7, 6)
    monkeypatch.setattr(recipe, "MAX_EPOCHS", 3)
    assert run_pipeline() == (7, 8)


@pytest.mark.parametrize(
    "name, kept", [("odd", {1, 2, None, 7, 8, 9, -10}), ("empty", set())]
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, tmp_path, request, name, kept
):
    docs = request.getfixturevalue(name).withColumnRenamed("count", "epoch")
    items = [(1, generate_text(8, 30)), (2, None)]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(
            [(1, 0), (None, 1), (2, None)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for table, df in tables.items():
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    final_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert ids_of(
        spark.read.parquet(str(tmp_path / "out" / "decontamination"))
    ) == Counter(kept)
    assert final_df.columns == [*docs.columns, "shard", "slot"]
    rows = final_df.collect()
    # The long text's source has nearly all tokens, so it is downsampled and the others are upsampled.
    sampled_ids = Counter(row.doc_id for row in rows)
    assert sampled_ids - Counter(kept) == Counter(kept & {None, 7, 9}) and sampled_ids[
        8
    ] == (8 in kept)
    assert all(
        row[:4] in make_edge_case_rows() and row.epoch == "theirs" for row in rows
    )


# The toxic terms are made-up words.
TOXIC_ROWS = [
    (100 + n, f"{generate_text(100 + n, 40)} grobnik snarfle", "en", "web")
    for n in range(40)
]
NON_TOXIC_ROWS = [
    (200 + n, generate_text(200 + n, 42), "en", "web") for n in range(120)
]
MIXED_ROWS = [*make_edge_case_rows(), *TOXIC_ROWS, *NON_TOXIC_ROWS]


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("side-tables")
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in MIXED_ROWS] + [(1, None)]
    items = [
        (1, generate_text(8, 30)),
        (None, generate_text(5, 30)),
        (2, None),
        (3, ""),
    ]
    for name, rows, schema in [
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


def run_stage_on_edge_cases(spark, name: str, side_tables: str) -> Counter:
    """Run one stage on edge-case input with no upstream cleaning and count each output row."""
    docs = with_conflicting_columns(make_documents(spark, MIXED_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, side_tables).drop(
        "shard", "slot"
    )
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    extra_values = docs.first()[4:]
    assert all(row[4:] == extra_values for row in rows)
    return Counter(row[:4] for row in rows)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", TOXIC_ROWS),
        ("near_duplicates", [make_edge_case_rows()[index] for index in (2, 3, 5, 6)]),
        (
            "decontamination",
            [
                row
                for row in make_edge_case_rows()
                if row[1] in (generate_text(5), generate_text(8))
            ],
        ),
        ("sharding", []),
    ],
)
def test_isolated_stage_drops_only_expected_rows(spark, side_tables, name, dropped):
    assert run_stage_on_edge_cases(spark, name, side_tables) == Counter(
        MIXED_ROWS
    ) - Counter(dropped)


def test_isolated_mixing_stage_samples_duplicate_rows_together(spark, side_tables):
    input_counts = Counter(MIXED_ROWS)
    output_counts = run_stage_on_edge_cases(spark, "mixing", side_tables)
    assert all(
        count in (input_counts[row], 2 * input_counts[row])
        for row, count in output_counts.items()
    )
    assert output_counts[7, generate_text(7), "fr", "news"] == 4
