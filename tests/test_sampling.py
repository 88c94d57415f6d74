import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatcast.operators import sampling
from seatcast.queries import features
from tests.comparing import assert_same_rows


def held_out(df, **options) -> set:
    split_df = sampling.holdout_split(df, "id", **options)
    return {row.id for row in sampling.filter_split(split_df, "test").collect()}


@pytest.mark.parametrize(
    ("keys", "fraction", "expected"),
    [(0, 0.25, 0), (1, 0.25, 1), (9, 0.25, 3), (100, 0.07, 7), (40, 0, 0), (40, 1, 40)],
)
def test_holdout_size_is_rounded_up(spark, keys, fraction, expected):
    assert len(held_out(spark.range(keys), fraction=fraction)) == expected


def test_multi_pass_cutoff_search_matches_single_pass(spark, monkeypatch):
    expected = held_out(spark.range(5000))
    monkeypatch.setattr(sampling, "_MAX_KEYS_SORTED", 1)
    assert held_out(spark.range(5000)) == expected and len(expected) == 1250


def test_duplicate_and_null_keys_stay_in_one_split(spark):
    df = spark.range(300).selectExpr("if(id < 100, NULL, string(id % 7)) AS id")
    for fraction in (0.125, 0.5, 1):
        splits = sampling.holdout_split(df, "id", fraction).distinct().collect()
        assert (
            len(splits) == 8
            and sum(row.split == "test" for row in splits) == 8 * fraction
        )


@pytest.mark.parametrize(
    "assign",
    [
        lambda df, seed: sampling.holdout_split(df, "id", seed=seed),
        lambda df, seed: sampling.stratified_folds(df, ["id"], "label", seed=seed),
        lambda df, seed: sampling.repeated_folds(df, ["id"], 4, 2, seed),
        lambda df, seed: sampling.minibatches(df, ["id"], 50, 2, seed),
    ],
)
def test_assignments_depend_on_seed_but_not_partitioning(spark, configure, assign):
    df = spark.range(700).withColumn("label", F.expr("nullif(id % 3, 2)"))
    baseline = assign(df, 0).collect()
    assert set(assign(df, 1).collect()) != set(baseline)
    configure({"spark.sql.shuffle.partitions": "37"})
    assert_same_rows(
        assign(df.repartition(5).sortWithinPartitions(F.desc("id")), 0), baseline
    )
    assert {row.id for row in baseline} == set(range(700))


def test_holdout_is_uniform_across_id_range(spark, data_dir):
    split = (
        features.holdout_split(spark, data_dir).toPandas().sort_values("applicant_id")
    )
    is_test = (split["split"] == "test").to_numpy()
    assert is_test.sum() == math.ceil(len(split) / 4)
    for chunk in np.array_split(is_test, 30):
        assert abs(chunk.mean() - 0.25) <= 2.5 / math.sqrt(len(chunk))


def test_stratified_folds_are_balanced_and_shuffled(spark, data_dir):
    folds = (
        features.stratified_folds(spark, data_dir)
        .toPandas()
        .sort_values("applicant_id")
    )
    assert folds["applicant_id"].is_unique
    for _, stratum in folds.groupby("yield"):
        sizes = stratum["fold"].value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
        assert abs((stratum["fold"].diff() == 0).mean() - 0.2) <= 2.5 / math.sqrt(
            len(stratum)
        )


def test_repeated_folds_are_balanced_and_independent(spark, data_dir):
    folds = features.repeated_folds(spark, data_dir).toPandas()
    wide = folds.pivot(index="applicant_id", columns="repetition", values="fold")
    assert (
        wide.shape[1] == 10
        and np.ptp(folds.groupby(["repetition", "fold"]).size()) <= 1
    )
    for i in range(10):
        for j in range(i):
            proportions = pd.crosstab(wide[i], wide[j], normalize=True).to_numpy()
            assert np.abs(proportions - 0.01).max() <= 1 / math.sqrt(len(wide))


def test_minibatches_are_full_and_reshuffled_each_epoch(spark, data_dir):
    batches = features.shuffled_minibatches(spark, data_dir).toPandas()
    wide = batches.pivot(
        index="applicant_id", columns="epoch", values="batch_id"
    ).sort_index()
    unshuffled_batches = np.arange(len(wide)) // 200
    for epoch in (1, 2, 3):
        assert sorted(wide[epoch].value_counts()) == [len(wide) % 200] + [200] * (
            len(wide) // 200
        )
        for other_batches in (unshuffled_batches, wide[epoch % 3 + 1]):
            assert pd.crosstab(wide[epoch], other_batches).to_numpy().max() <= 25
