"""Test the school backtest, out-of-fold predictions and predictor ablation."""

import random
import re
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.config import SEASON
from seatcast.jobs import boosted, refits
from seatcast.jobs.recipes import PRODUCTION
from tests.comparing import assert_same_rows

FAST_MODEL_SPEC = replace(
    PRODUCTION,
    predictors=("had_enrolled_sib", "commute_time"),
    settings=replace(PRODUCTION.settings, n_rounds=8),
)


def test_school_backtest_beats_global_rate_baseline(enriched):
    backtest_pdf = (
        refits.school_backtest(enriched, SEASON).toPandas().set_index("accepted_school")
    )
    offers_by_school = enriched.toPandas().groupby("accepted_school")
    assert dict(backtest_pdf.n_offers) == dict(offers_by_school.size())
    assert dict(backtest_pdf.actual_yields) == dict(offers_by_school["yield"].sum())
    actual = backtest_pdf.actual_yields
    assert backtest_pdf.unhalved_yields.sum() == pytest.approx(actual.sum(), rel=0.03)
    baseline = backtest_pdf.n_offers * actual.sum() / backtest_pdf.n_offers.sum()
    assert (backtest_pdf.unhalved_yields - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()
    is_discounted = backtest_pdf.expected_yields < backtest_pdf.unhalved_yields
    assert dict(is_discounted) == dict(
        offers_by_school["grade"].agg(lambda grades: "4" in set(grades))
    )
    assert (backtest_pdf.seat_error == backtest_pdf.expected_yields - actual).all()
    assert (backtest_pdf.relative_error.isna() == (actual == 0)).all()


def test_out_of_fold_predictions_have_no_label_leakage(enriched):
    predictions_df = refits.out_of_fold_predictions(enriched, FAST_MODEL_SPEC, folds=3)
    fold_sizes = predictions_df.toPandas().groupby("fold")["id"].nunique()
    assert len(fold_sizes) == 3 and np.ptp(fold_sizes) <= 1
    flipped_df = predictions_df.withColumn(
        "yield", F.expr("if(fold = 0, 1 - yield, yield)")
    )
    refit_df = refits.out_of_fold_predictions(flipped_df, FAST_MODEL_SPEC, folds=3)
    before_df, after_df = (
        df.where("fold = 0").select("id", "probability")
        for df in (predictions_df, refit_df)
    )
    assert_same_rows(before_df, after_df)


def test_ablation_metrics_match_standalone_fits(enriched):
    ablation_df = refits.predictor_ablation(
        enriched, FAST_MODEL_SPEC, ["commute_time", "utm_source_bucketing"]
    )
    actual = {(row.change, row.predictor): row for row in ablation_df.collect()}
    expected = {
        ("none", "all"): FAST_MODEL_SPEC.predictors,
        ("drop", "had_enrolled_sib"): ("commute_time",),
        ("drop", "commute_time"): ("had_enrolled_sib",),
        ("add", "utm_source_bucketing"): (
            *FAST_MODEL_SPEC.predictors,
            "utm_source_bucketing",
        ),
    }
    assert (
        actual.keys() == expected.keys()
        and actual["drop", "had_enrolled_sib"].auc_change < 0
    )
    for key, predictors in expected.items():
        fit = boosted.fit_with_holdout(
            enriched, replace(FAST_MODEL_SPEC, predictors=predictors)
        )
        _, *holdout_metrics = (
            boosted.evaluate_splits(fit.predictions()).where("split = 'test'").first()
        )
        assert actual[key][2:6] == pytest.approx((len(predictors), *holdout_metrics))
        assert actual[key].auc_change == actual[key].auc - actual["none", "all"].auc


@pytest.mark.parametrize(("leaves", "rounds"), [(2, 100), (3, 2)])
def test_ablation_codegen_stays_within_jit_method_size_limit(
    enriched, capsys, leaves, rounds
):
    settings = replace(PRODUCTION.settings, num_leaves=leaves, n_rounds=rounds)
    ablation_df = refits.predictor_ablation(
        enriched, replace(PRODUCTION, settings=settings)
    )
    assert [row.auc > 0.5 for row in ablation_df.collect()] == [True] * 13
    ablation_df.explain("codegen")
    # HotSpot does not JIT-compile methods larger than 8,000 bytes; they always run interpreted.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
