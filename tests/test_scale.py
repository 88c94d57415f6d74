"""Tests for query plan properties that only matter at scale, checked on small datasets."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.jobs.recipes import PRODUCTION
from seatcast.operators import joins
from seatcast.operators.shards import MAX_ROWS_PER_SHARD, Shards, shard_count
from seatcast.plans import attendance, audits, cohorts, engagement, offers
from tests.building import Town
from tests.comparing import assert_same_rows


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def full_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def as_if_large(configure):
    """Simulate large data by disabling auto-broadcast and lowering AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_join_splits_hot_key_across_partitions(spark, as_if_large, hot):
    key_expr = f"if(id % 3 = 0, {hot}, id) AS key"
    facts = spark.range(0, 90_000, 1, 8).selectExpr(key_expr, "md5(string(id))")
    lookup = spark.range(50_000).groupBy(F.expr("id % 40000 AS key")).count()
    skewed = facts.join(lookup, "key", "left")
    balanced = joins.lookup_join(facts, lookup, ["key"])
    assert max_partition_fraction(skewed) > 1 / 3
    assert max_partition_fraction(balanced) < 0.1
    assert balanced.exceptAll(skewed).isEmpty() and balanced.count() == 90_000


def test_first_offer_date_splits_skewed_application_across_partitions(
    spark, as_if_large
):
    offers_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "md5(string(id)) AS offer_id",
        "if(id % 3 = 0, NULL, string(id)) AS application_id",
        "date_from_unix_date(int(id % 999)) AS offer_date",
    )
    assert max_partition_fraction(offers.with_first_offer_date(offers_df)) < 0.1


def test_repeat_rows_splits_large_repeat_across_partitions(spark, as_if_large):
    repeated = joins.repeat_rows(
        spark.range(400_000), F.expr("if(id = 5, 200001, NULL)"), ["id"]
    )
    assert max_partition_fraction(repeated) < 0.1
    stats = repeated.where("id = 5").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert (
        tuple(stats.first()) == (200_001, 200_001, 200_000)
        and repeated.count() == 600_000
    )


def test_duplicate_rows_are_numbered(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("b",)], "v string")
    expected = [("a", 0), ("a", 1), (None, 0), (None, 1), ("b", 0)]
    assert_same_rows(joins.with_copy_number(df), expected)


def test_lookup_is_broadcast_only_within_size_limit(spark):
    for max_bytes, join_strategy in (
        (800, "BroadcastHashJoin"),
        (799, "SortMergeJoin"),
    ):
        lookup = joins.broadcast_if_small(spark.range(100), F.lit(8), max_bytes)
        assert join_strategy in get_executed_plan(spark.range(1000).join(lookup, "id"))


def test_cohort_plan_runs_in_jvm_with_predicate_pushdown(sources):
    plan = get_executed_plan(cohorts.training_table(sources, SEASON.as_of, SEASON))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|SortAggregate", plan
    )
    pushed = " ".join(re.findall(r"PushedFilters: \[.*", plan))
    assert "GreaterThanOrEqual(status_date,2023-08-14)" in pushed
    assert (
        "EqualTo(offer_status,Accepted)" in pushed
        and "EqualTo(status,Submitted)" in pushed
    )


def test_cohort_plan_limits_scans_and_shuffles(sources):
    plan = get_executed_plan(cohorts.training_table(sources, SEASON.as_of, SEASON))
    assert [plan.count(f"/{table}.parquet") for table in ("offers", "contacts")] == [
        2,
        2,
    ]
    assert plan.count("Exchange hashpartitioning") <= 12


def test_skewed_application_name_is_split_across_partitions(
    spark, tmp_path, as_if_large
):
    town = Town()
    for n in range(1100):
        town.family(n, application={"application_name": "shared"})
    for n in range(150):
        town.add(
            "event_log",
            contact_ref=f"P{n}",
            event_type="Webinars",
            status="checkin_yes",
        )
    sources = town.sources(spark, tmp_path)
    cohort = cohorts.training_table(sources, SEASON.as_of, SEASON)
    for df in (cohort, engagement.application_event_features(sources, SEASON)):
        attended = df.select("virtual_event_attended")
        assert max_partition_fraction(attended) < 0.1
        assert_same_rows(
            attended.groupBy(attended[0]).count(), [(0, 1100), (1, 1100 * 150)]
        )


def test_production_model_prunes_long_text_columns(sources, geography):
    cohort = geography.enrich(cohorts.training_table(sources, SEASON.as_of, SEASON))
    plan = get_executed_plan(cohort.select("id", "yield", *PRODUCTION.predictors))
    assert not re.search(
        "utm_|event_name|date_rsvped", " ".join(re.findall("ReadSchema.*", plan))
    )


def test_milestone_dates_apply_window_group_limit_before_shuffle(sources):
    plan = get_executed_plan(
        attendance.milestone_dates(sources["daily_status"], SEASON)
    )
    assert (
        len(re.findall("WindowGroupLimit.*5, Partial", plan))
        == plan.count(" Window [")
        == 1
    )
    assert plan.count("FileScan") == 2


def test_large_source_audit_uses_bounded_partitions(spark, monkeypatch):
    edge_values = "array(0D, -0D, double('NaN'), NULL, double(id))[id % 5] AS value"
    df = spark.range(0, 9000, 1, 1).selectExpr(
        "if(id % 3 = 0, NULL, id % 4000) AS key", edge_values
    )
    expected = audits._count_rows_by_key(df, ["key"]).collect()
    for module in (audits, joins):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 300)
    counts = audits._count_rows_by_key(df, ["key"])
    assert "Aggregate" not in get_executed_plan(counts).rpartition("Exchange")[2]
    assert (
        get_executed_plan(counts).count("Exchange") == 2
        and max_partition_fraction(counts) < 0.05
    )
    assert_same_rows(counts, expected)
    assert (None, 3000, 600 + 3) in expected


def test_shard_count_is_at_least_two_and_bounds_shard_size():
    for num_rows in (1, 10**3, 10**6, 10**9, 10**12):
        assert shard_count(num_rows) >= max(2, num_rows / MAX_ROWS_PER_SHARD)


def make_id_shards(spark, num_ids: int, count: int) -> Shards:
    return Shards(
        spark.range(num_ids), ["id"], count, lambda _, rows: rows["id"].to_numpy()
    )


def test_tree_aggregation_handles_empty_shards(spark):
    with make_id_shards(spark, 200, count=200) as shards:
        assert shards.total(lambda block: [block.sum(), len(block)]) == [199 * 100, 200]
        by_parity = shards.settle(
            lambda block: [
                (parity, [block[block % 2 == parity].sum()]) for parity in (0, 1)
            ],
            lambda _, sums: (sums[0], TaskContext.get() is not None),
            keys=2,
        )
        assert by_parity == {0: (9900, True), 1: (10_000, True)}


def test_sums_are_identical_regardless_of_shards_per_task(spark):
    cores = spark.sparkContext.defaultParallelism
    totals = []

    def build_block(shard_id, rows):
        return (shard_id + 1) / rows["id"].to_numpy()

    for per_task in (1, 3):
        with Shards(
            spark.range(1, 200_000), ["id"], 3 * cores, build_block, per_task=per_task
        ) as shards:
            assert shards._blocks.getNumPartitions() == 3 * cores // per_task
            shards.update(lambda block: block / 7)
            totals.append(shards.total(lambda block: [block.sum(), len(block), 1]))
    assert totals[0] == totals[1] and totals[1][1:] == [199_999, 3 * cores]


@pytest.mark.parametrize("updates", [1, 8])
def test_shards_recover_from_checkpoint_after_cache_eviction(spark, updates):
    with make_id_shards(spark, 9000, count=4) as shards:
        for _ in range(updates):
            shards.update(lambda block: block * 2)
            shards.total(lambda block: [len(block)])
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        lineage = shards._blocks.toDebugString().decode()
        assert "ReliableCheckpointRDD" in lineage and lineage.count("PythonRDD[") <= 2
        expected = [4500 * 8999 << updates, 9000]
        assert shards.total(lambda block: [block.sum(), len(block)]) == expected
