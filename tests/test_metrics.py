import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.operators import metrics
from seatcast.plans.engagement import event_reach
from seatcast.plans.reports import commute_quantiles
from seatcast.queries import evaluation, families, sql
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql

RNG = np.random.default_rng(3)
SCORE_DISTRIBUTIONS = {
    "spread": RNG.random(3000),
    "few values": RNG.integers(0, 4, 3000) / 4,
    "one heavy tie": np.where(
        RNG.random(3000) < 0.6, 0.5, RNG.normal(0.5, 1e-12, 3000)
    ),
    "vanishing": 10.0 ** -RNG.integers(100, 330, 3000),
    "unbounded": RNG.normal(0, 50, 3000),
    "constant": np.full(3000, 0.3),
}


def make_scored_df(spark, rows):
    return spark.createDataFrame(rows, "yield int, score double")


@pytest.fixture(params=SCORE_DISTRIBUTIONS)
def sample(request) -> pd.DataFrame:
    scores = pd.Series(SCORE_DISTRIBUTIONS[request.param])
    probabilities = 0.05 + 0.5 * scores.rank(pct=True)
    return pd.DataFrame(
        {"yield": np.random.default_rng(0).binomial(1, probabilities), "score": scores}
    )


def test_exact_metrics_match_brute_force(spark, configure, sample):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = metrics.evaluate(spark.createDataFrame(sample), "score").first()
    labels, scores = sample["yield"], sample["score"]
    assert actual.auc == pytest.approx(brute_force.auc(labels, scores), abs=1e-12)
    assert actual.error == pytest.approx(((scores > 0.5) != labels).mean())
    assert actual.log_loss == pytest.approx(brute_force.log_loss(labels, scores))


def test_auc_bounds_are_tight_and_contain_exact_auc(spark, sample):
    actual = metrics.bounded_auc(spark.createDataFrame(sample), "score").first()
    exact_auc = brute_force.auc(sample["yield"], sample["score"])
    assert actual.auc_low - 1e-12 <= exact_auc <= actual.auc_high + 1e-12
    assert (
        actual.auc_high - actual.auc_low <= 0.01
        and abs(actual.approx_auc - exact_auc) <= 0.005
    )


def test_approx_roc_auc_query_agrees_with_exact_sql(spark, data_dir):
    exact_by_segment = {
        row[0]: row for row in run_sql(sql.load_definition("roc_auc"), data_dir)[1]
    }
    approx_rows = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in approx_rows], [row[:3] for row in exact_by_segment.values()]
    )
    for row in approx_rows:
        assert (
            row.auc_low
            <= exact_by_segment[row.segment][3]
            <= row.auc_high
            <= row.auc_low + 0.01
        )


@pytest.mark.parametrize("label", [0, 1])
def test_auc_is_null_for_single_class(spark, label):
    df = make_scored_df(spark, [(label, 0.2), (label, 0.9)])
    assert metrics.evaluate(df, "score").first().auc is None
    assert metrics.bounded_auc(df, "score").first()[2:] == (None, None, None)


def test_score_equal_to_threshold_is_predicted_negative(spark):
    thresholds = np.arange(0, 101) / 100
    rows = [(1, float(s)) for s in thresholds] + [
        (0, float(s)) for s in np.nextafter(thresholds, 2)
    ]
    sweep_df = metrics.threshold_sweep(make_scored_df(spark, rows), "score")
    expected = [(pct, 100 - pct, 101 - pct) for pct in range(1, 100)]
    assert_same_rows(sweep_df.select("threshold_pct", "tp", "fp"), expected)


def test_fixed_shape_reports_handle_empty_input(spark):
    empty_df = make_scored_df(spark, [])

    def collect_metric_values(metric_fn, num_key_columns=1):
        return [row[num_key_columns:] for row in metric_fn(empty_df, "score").collect()]

    assert (
        collect_metric_values(metrics.confusion_matrix, num_key_columns=2) == [(0,)] * 4
    )
    assert collect_metric_values(metrics.classification_report) == [(0,) * 4] * 5
    assert collect_metric_values(metrics.threshold_sweep) == [(0,) * 7] * 99
    assert collect_metric_values(metrics.band_calibration) == [(0, 0, None, None)] * 6
    assert metrics.score_density(empty_df, "score").isEmpty()
    assert metrics.score_density(
        make_scored_df(spark, [(0, 0.1)] * 3), "score"
    ).isEmpty()


def test_score_density_matches_exact_kde_with_narrow_bandwidth(spark):
    scores = np.append(np.random.default_rng(0).normal(0.2, 1e-4, 5000), 0.9)
    df = spark.createDataFrame(pd.DataFrame({"score": scores}))
    actual = metrics.score_density(df, "score").toPandas()
    bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
    z = (actual["x"].to_numpy()[:, None] - scores) / bandwidth
    expected = np.exp(-z * z / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    assert len(actual) == 200 and (expected == 0).any()
    np.testing.assert_allclose(actual["density"], expected, rtol=1e-8, atol=1e-300)


def test_commute_quantiles_are_observed_values_within_rank_tolerance(open_offers):
    offers = open_offers.select("accepted_school", "commute_time").collect()
    quantile_rows = commute_quantiles(open_offers).collect()
    assert sum(row.n_offers for row in quantile_rows) == len(offers)
    for row in quantile_rows:
        times = np.array(
            [time for school, time in offers if school == row.accepted_school]
        )
        for quantile, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            assert value in times
            assert (
                (times < value).mean() - 0.01
                <= quantile
                <= (times <= value).mean() + 0.01
            )


def test_event_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """-- uses: registrations
        SELECT bucket, month, count(*), count(DISTINCT event_parent_id)
        FROM (SELECT *, unnest([strftime(checked_in, '%Y-%m'), 'all']) AS month FROM registrations
              WHERE came AND checked_in IS NOT NULL AND event_parent_id <> '')
        GROUP BY bucket, month"""
    _, expected = run_sql(sql.inline_dependencies(exact_sql), data_dir)
    assert_same_rows(families.approx_event_reach(spark, data_dir), expected)


def test_event_reach_is_close_at_high_cardinality_and_ignores_duplicates(spark):
    event_log_df = spark.range(300_000).selectExpr(
        "concat('Contact:', id % 200001) AS contact_ref",
        "'Tour' AS event_name",
        "'' AS event_type",
        "'checkin_yes' AS status",
        "make_timestamp_ntz(2023, 1 + id % 2, 1, 0, 0, 0) AS checked_in",
    )
    baseline = (
        event_reach(event_log_df, SEASON).select("month", "approx_parents").collect()
    )
    assert dict(baseline) == pytest.approx(
        {"2023-01": 150e3, "2023-02": 150e3, "all": 200e3}, rel=0.03
    )
    with_duplicates_df = event_reach(
        event_log_df.union(event_log_df).repartition(5, F.rand(1)), SEASON
    )
    assert_same_rows(with_duplicates_df.select("month", "approx_parents"), baseline)
