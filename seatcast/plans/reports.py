"""Yield reports: last season's actuals, this season's forecast and season-over-season comparisons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.models.tree_scoring import contribution_column
from seatcast.operators.joins import (
    values_to_dataframe,
    lookup_join,
    fill_missing_groups,
)
from seatcast.operators.metrics import OVERALL
from seatcast.plans.attendance import with_outcome
from seatcast.plans.families import attributed_applications
from seatcast.plans.forecast import TOP_PREDICTORS
from seatcast.plans.geography import TRACT_KEYS
from seatcast.plans.offers import (
    best_offers,
    is_eligible,
    is_first_choice,
    with_enrollee_ids,
)
from seatcast.session import materialize
from seatcast.sources.catalog import Sources

_COMMUTE_BAND_MINUTES = 10


def actual_yield(cohort: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the offer count, yield count and yield rate per group."""
    return cohort.groupBy(*group_cols).agg(
        F.count("*").alias("n_offers"),
        F.sum("yield").alias("n_yields"),
        F.avg("yield").alias("yield_rate"),
    )


def expected_yield(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate open offers, expected yields and rate, and predicted positives per group."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_offers"),
        F.sum("probability").alias("expected_yields"),
        F.avg("probability").alias("expected_rate"),
        F.sum("predicted").alias("n_likely"),
    )


def yield_by_segment(cohort: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute actual yield overall and per level of each dimension in a single pass."""
    unpivoted_df = cohort.withColumn(OVERALL, F.lit(OVERALL)).unpivot(
        "yield", [*dimensions, OVERALL], "dimension", "level"
    )
    return actual_yield(unpivoted_df, ["dimension", "level"])


def first_choice_yield(sources: Sources, season: Season) -> DataFrame:
    """Compute actual yield for first-choice versus other offers made by the as-of date."""
    offers_df = best_offers(sources, season).filter(
        F.col("first_offer_date") <= F.lit(season.as_of)
    )
    labelled_df = with_outcome(
        with_enrollee_ids(offers_df, sources["contacts"]), sources, season
    )
    flagged_df = labelled_df.withColumn("accepted_first_rank", is_first_choice())
    return actual_yield(flagged_df, ["accepted_first_rank"])


def engagement_lift(cohort: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Compute the yield rate with and without each 0/1 flag, and their ratio as ``lift``."""
    flag_stats = [
        F.expr(f"""struct('{name}' AS flag,
                count_if({name} = 1) AS n_with, count_if({name} = 0) AS n_without,
                avg(if({name} = 1, yield, NULL)) AS rate_with,
                avg(if({name} = 0, yield, NULL)) AS rate_without)""")
        for name in flag_cols
    ]
    totals = cohort.agg(F.array(*flag_stats).alias("flags")).select(F.inline("flags"))
    return totals.withColumn("lift", F.try_divide("rate_with", "rate_without"))


def channel_conversion(sources: Sources, season: Season) -> DataFrame:
    """Count total, eligible, accepted and attended applications per marketing channel."""
    accepted_df = with_enrollee_ids(best_offers(sources, season), sources["contacts"])
    outcomes = (
        with_outcome(accepted_df, sources, season)
        .groupBy("application_id")
        .agg(F.max("yield").alias("yield"))
    )
    return (
        attributed_applications(sources, season)
        .join(outcomes, "application_id", "left")
        .withColumn("eligible", is_eligible(season))
        .select("application_id", "utm_source_bucketing", "eligible", "yield")
        .distinct()
        .groupBy("utm_source_bucketing")
        .agg(
            F.count("*").alias("n_applications"),
            F.count_if("eligible").alias("n_eligible"),
            F.count("yield").alias("n_accepted"),
            F.count_if(F.col("yield") == 1).alias("n_attended"),
            F.avg("yield").alias("yield_rate"),
        )
    )


def cohort_series(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the training cohort's size and yield as of each date in a single pass."""
    totals = (
        history.groupBy("first_offer_date", "uniform_ordered_date", "yield")
        .agg(F.sum("copies").alias("n"))
        .withColumn("as_of", F.explode(F.lit(list(dates))))
        .filter("first_offer_date <= as_of")
        .groupBy("as_of")
        .agg(
            F.expr("sum(n) AS n_offers"),
            F.expr("sum(n * yield) AS n_yields"),
            F.expr("sum(if(uniform_ordered_date <= as_of, n, 0)) AS n_uniform_ordered"),
            F.expr("sum(n * yield) / sum(n) AS yield_rate"),
            F.expr(
                "sum(n * datediff(as_of, first_offer_date)) / sum(n) AS mean_days_since_offer"
            ),
        )
    )
    date_spine = values_to_dataframe(history.sparkSession, "as_of", dates)
    return fill_missing_groups(
        totals, date_spine, ["n_offers", "n_yields", "n_uniform_ordered"]
    )


def _union_seasons(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union both cohorts for a single aggregation. Only open offers have a null ``yield``."""
    return previous_df.unionByName(current_df, allowMissingColumns=True)


def season_totals(training_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return offers, yields and yield rate: actual for last season, expected for this season."""
    combined_df = _union_seasons(
        training_df.select("yield"), scored_df.select("probability")
    )
    totals = combined_df.agg(F.expr("""array(
                struct('last' AS season, count(yield) AS n_offers,
                       coalesce(sum(yield), 0D) AS yields, avg(yield) AS yield_rate),
                struct('current' AS season, count(probability) AS n_offers,
                       coalesce(sum(probability), 0D) AS yields, avg(probability) AS yield_rate)
            ) AS seasons"""))
    return totals.select(F.inline("seasons"))


def season_comparison(training_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compare last season's actual yield with this season's expected yield per school."""
    combined_df = _union_seasons(
        training_df.select("school", "yield"), scored_df.select("school", "probability")
    )
    return combined_df.groupBy("school").agg(
        F.expr("count(yield) AS last_offers"),
        F.expr("count_if(yield = 1) AS last_yields"),
        F.expr("avg(yield) AS last_rate"),
        F.expr("count(probability) AS open_offers"),
        F.expr("coalesce(sum(probability), 0) AS expected_yields"),
        F.expr("avg(probability) AS expected_rate"),
    )


def tract_yield(
    training_df: DataFrame, scoring_df: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Aggregate last season's yield and commute and this season's open offers per census tract."""
    combined_df = _union_seasons(
        training_df.select(*TRACT_KEYS, "yield", "commute_time"),
        scoring_df.select(*TRACT_KEYS),
    )
    totals = combined_df.groupBy(*TRACT_KEYS).agg(
        F.expr("count(yield) AS last_offers"),
        F.expr("count_if(yield = 1) AS last_yields"),
        F.expr("avg(yield) AS last_rate"),
        F.expr("avg(commute_time) AS mean_commute"),
        F.expr("count_if(yield IS NULL) AS open_offers"),
    )
    count_cols = ["last_offers", "last_yields", "open_offers"]
    return fill_missing_groups(
        totals, tracts.select(*TRACT_KEYS).distinct(), count_cols
    )


def predictor_drift(
    training_df: DataFrame, scoring_df: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Compute each predictor level's share of each cohort and its yield rate last season."""
    bin_width = _COMMUTE_BAND_MINUTES
    combined_df = _union_seasons(
        training_df.select(*predictors, "yield"), scoring_df.select(*predictors)
    )
    if "commute_time" in predictors:
        commute_bin = F.expr(
            f"floor(greatest(commute_time, 0)) div {bin_width} * {bin_width}"
        )
        combined_df = combined_df.withColumn("commute_time", commute_bin)
    level_stats_df = materialize(
        combined_df.withColumns(
            {name: F.col(name).cast("string") for name in predictors}
        )
        .unpivot("yield", list(predictors), "predictor", "level")
        .groupBy("predictor", "level")
        .agg(
            F.expr("count(yield) AS n_train"),
            F.expr("count_if(yield IS NULL) AS n_score"),
            F.expr("avg(yield) AS yield_rate"),
        )
    )
    totals = level_stats_df.groupBy("predictor").agg(
        F.sum("n_train").alias("all_train"), F.sum("n_score").alias("all_score")
    )
    return lookup_join(level_stats_df, totals, ["predictor"]).selectExpr(
        "predictor",
        "level",
        "n_train",
        "n_score",
        "try_divide(n_train, all_train) AS train_share",
        "try_divide(n_score, all_score) AS score_share",
        "yield_rate",
    )


def contribution_summary(scored_df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Aggregate mean contributions and top-predictor counts per school and predictor."""
    contribution_cols = [
        F.col(contribution_column(name)).alias(name) for name in predictors
    ]
    return (
        scored_df.unpivot(
            ["school", *TOP_PREDICTORS], contribution_cols, "predictor", "contribution"
        )
        .groupBy("school", "predictor")
        .agg(
            F.expr("count(*) AS n_offers"),
            F.expr("avg(contribution) AS mean_contribution"),
            F.expr("avg(abs(contribution)) AS mean_abs_contribution"),
            F.expr(f"count_if(predictor = {TOP_PREDICTORS[0]}) AS n_first"),
            F.expr(
                f"count_if(predictor IN ({', '.join(TOP_PREDICTORS)})) AS n_top_three"
            ),
        )
    )


def commute_quantiles(cohort: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p99 commute time per school, within 0.1% rank error."""
    quantiles_df = cohort.groupBy("accepted_school").agg(
        F.count("*").alias("n_offers"),
        F.expr("percentile_approx(commute_time, array(0.5, 0.9, 0.99), 1000) AS at"),
    )
    return quantiles_df.selectExpr(
        "* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )
