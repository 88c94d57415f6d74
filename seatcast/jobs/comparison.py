"""All model families side by side, on the same held-out offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.scores import sigmoid
from seatcast.jobs import recipes
from seatcast.jobs.networks import fit_wide_network
from seatcast.models.boosting import fit_boosted_trees
from seatcast.models.linear import Moments, fit_least_squares
from seatcast.models.logistic import fit_logistic
from seatcast.models.tree_scoring import margin
from seatcast.operators import metrics
from seatcast.operators.joins import (
    values_to_dataframe,
    lookup_join,
    fill_missing_groups,
)
from seatcast.operators.sampling import TEST, TRAIN, holdout_split, filter_split
from seatcast.plans.geography import Geography
from seatcast.plans.numeric import NUMERIC_COLUMNS, numeric_rows
from seatcast.session import run_concurrently, materialize_as_parquet

FAMILIES = ("boosted", "logistic", "linear", "wide_network", "constant")

_USED_COLUMNS = {
    *NUMERIC_COLUMNS,
    *recipes.PRODUCTION.predictors,
    "grade",
    "accepted_school",
}


def _materialize_used_columns(rows: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        rows.select([own for own in rows.columns if own in _USED_COLUMNS])
    )


def compare_model_families(
    cohort: DataFrame,
    geography: Geography,
    season: Season,
    holdout: recipes.Holdout = recipes.Holdout(),
) -> DataFrame:
    """ROC area, accuracy and log loss per family, on held-out rows of the numeric table.

    Each family learns from its usual input without the held-out applicants. The fits are
    independent, so they run at the same time, on numeric rows that are prepared once for all.
    """
    routed = _materialize_used_columns(geography.with_commutes(cohort))
    prepared = _materialize_used_columns(numeric_rows(routed, season))
    numeric = holdout_split(prepared, "id", holdout.fraction, holdout.seed)
    train = filter_split(numeric, TRAIN)
    test = filter_split(numeric, TEST)

    def boosted() -> Column:
        recipe = recipes.PRODUCTION
        # Judged by their compressed files, even a million ids would seem few enough to broadcast.
        held_out = test.select("id").distinct().hint("merge")
        enriched = geography.with_tree_inputs(
            lookup_join(routed, held_out, ["id"], "left_anti")
        )
        rows = materialize_as_parquet(enriched.select(*recipe.predictors, "yield"))
        return sigmoid(
            margin(fit_boosted_trees(rows, recipe.predictors, recipe.settings))
        )

    by_trees, logistic, linear, network, rate = run_concurrently(
        cohort.sparkSession,
        boosted,
        lambda: fit_logistic(
            train,
            recipes.LOGISTIC_NUMERIC_PREDICTORS,
            recipes.LOGISTIC_CATEGORICAL_PREDICTORS,
        ),
        lambda: fit_least_squares(Moments.of(train, recipes.SIX_FLAGS)),
        lambda: fit_wide_network(train),
        lambda: train.agg(F.coalesce(F.avg("yield"), F.lit(0.5))).first()[0],
    )
    scored = network.with_probability(
        logistic.with_probability(test, "logistic"), "wide_network"
    )
    scored = scored.withColumns({"linear": linear.margin(), "constant": F.lit(rate)})
    scored = geography.with_tree_inputs(scored).withColumn("boosted", by_trees)
    scores = scored.unpivot("yield", list(FAMILIES), "family", "score")
    measured = metrics.evaluate(scores, "score", ["family"])
    families = values_to_dataframe(cohort.sparkSession, "family", FAMILIES)
    complete = fill_missing_groups(measured, families, ["n_rows"])
    return complete.select("family", "n_rows", "auc", "accuracy", "log_loss")
