import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.models.binning import Binning
from seatcast.operators import encoding
from seatcast.operators.encoding import Dictionary, to_dense_array, with_bucket_index
from seatcast.operators.ranking import with_ranks
from tests.comparing import assert_same_rows


def test_levels_are_encoded_in_code_point_order(spark):
    levels = ["", "10", "2", "K", "k", "é", "￮", "😀"]
    df = spark.createDataFrame(zip([*reversed(levels), None, "K"]), "g string")
    dictionary = Dictionary.learn(df.withColumn("f", F.lit("x")), ["g", "f"])
    assert dictionary.sizes == {"g": len(levels), "f": 1}
    expected = [
        ("g", level, code, 1 + (level == "K")) for code, level in enumerate(levels)
    ]
    assert_same_rows(dictionary.table, [*expected, ("f", "x", 0, 10)])
    assert dictionary.levels_of({("g", 5), ("f", 0)}) == {("g", 5): "é", ("f", 0): "x"}


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_null_and_unseen_levels_share_a_code_and_one_hot_encode_to_zeros(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", broadcast_limit)
    df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3), (None, 4)], "g string, n int"
    )
    dictionary = Dictionary.learn(df.filter("n <= 2"), ["g"])
    assert dictionary.is_small == bool(broadcast_limit)
    assert_same_rows(dictionary.with_codes(df), [(0, 1), (1, 2), (2, 3), (2, 4)])
    assert_same_rows(
        dictionary.with_one_hot(df, ["n"], "v").select(
            "v.indices", to_dense_array("v")
        ),
        [([0, 1], [1, 1, 0]), ([0, 2], [2, 0, 1]), ([0], [3, 0, 0]), ([0], [4, 0, 0])],
    )


def test_dictionary_handles_empty_input_and_empty_feature_list(spark):
    df = spark.createDataFrame([("a", 1)], "g string, n int")
    for dictionary in (Dictionary.learn(df.limit(0), ["g"]), Dictionary.learn(df, [])):
        assert dictionary.table.isEmpty()
        assert dictionary.with_one_hot(df, ["n"], "v").select(
            to_dense_array("v")
        ).first()[0] == [1]
        assert (
            dictionary.with_one_hot(df, [], "v").select(to_dense_array("v")).first()[0]
            == []
        )


def test_high_cardinality_encoding_stays_distributed_and_sparse(spark, monkeypatch):
    df = spark.range(1_000_000).selectExpr(
        "id", "lpad(id, 7, '0') AS g", "string(id % 2) AS h"
    )
    collected_counts = []
    for action in ("collect", "toArrow"):

        def spy_action(self, original=getattr(type(df), action)):
            collected_counts.append(len(rows := original(self)))
            return rows

        monkeypatch.setattr(type(df), action, spy_action)
    dictionary = Dictionary.learn(df, ["g", "h"])
    encoded_df = dictionary.with_one_hot(df, [], "v")
    is_correct = (
        "v.indices = array(int(id), int(1000000 + id % 2)) AND v.size = 1000002"
    )
    assert (
        encoded_df.filter(is_correct).count() == 1_000_000
        and max(collected_counts) <= 8
    )
    partition_counts_df = dictionary.table.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 400_000


def test_ranks_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_ranks(
        spark.range(500).selectExpr("id * 7 % 500 AS place"), ["place"]
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_same_rows(ranked_df, zip(range(500), range(500)))


def test_high_cardinality_feature_does_not_displace_levels_of_other_features(spark):
    df = spark.range(24_000).selectExpr(
        "string(id div 2) grade", "string(least(id, 2)) school"
    )
    binning = Binning.learn(df, ["grade", "school"], max_bins=255)
    school_levels_df = binning.levels.table.filter("feature = 'school'").select(
        "code", "level"
    )
    assert_same_rows(school_levels_df, enumerate("012"))
    bin_counts_df = binning.with_bins(df).agg(*map(F.count_distinct, binning.columns))
    assert tuple(bin_counts_df.first()) == (12_000, 3)


def test_only_levels_below_min_level_rows_share_last_bin(spark):
    df = spark.range(100).selectExpr("string(nullif(if(id < 60, id % 3, id), 2)) AS g")
    binned_df = Binning.learn(df, ["g"], max_bins=255, min_level_rows=2).with_bins(df)
    assert_same_rows(
        binned_df.groupBy("bin_g").count(), [(0, 20), (1, 20), (2, 20), (3, 40)]
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    cases = {
        -math.inf: 0,
        0.0: 0,
        1e-300: 1,
        2.5: 1,
        2.6: 2,
        math.inf: 2,
        math.nan: 2,
        None: 2,
    }
    df = spark.createDataFrame([(value,) for value in cases], "v double")
    for extra_edges in ([], np.linspace(1, 2, 200).tolist()):
        actual = [
            row.at
            for row in with_bucket_index(
                df, "v", [0.0, *extra_edges, 2.5], "at"
            ).collect()
        ]
        assert actual == [
            bucket + len(extra_edges) * (v is None or not v < 1)
            for v, bucket in cases.items()
        ]


@pytest.mark.parametrize("partitions", [2, 7])
def test_bin_edges_are_exact_quantiles_regardless_of_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    df = spark.range(0, 250_000, 1, partitions).selectExpr(
        "sqrt(id) v", "least(id, 999) w"
    )
    edges = Binning.learn(df, ["v", "w"], 250).edges
    assert edges["v"].tolist() == np.sqrt(np.arange(999, 250_000, 1000)).tolist()
    assert edges["w"].tolist() == [999]
    assert Binning.learn(df, ["v"], None).values.sizes == {"v": 250_000}
