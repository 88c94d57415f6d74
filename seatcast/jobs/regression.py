"""Logistic, least-squares and Bayesian regression on the numeric table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.scores import predicted_class
from seatcast.jobs.recipes import (
    LOGISTIC_CATEGORICAL_PREDICTORS,
    LOGISTIC_NUMERIC_PREDICTORS,
    SIX_FLAGS,
    Holdout,
)
from seatcast.jobs.reporting import JobResult, build_report
from seatcast.models.linear import (
    Moments,
    Priors,
    fit_least_squares,
    fit_mean_field_posterior,
)
from seatcast.models.logistic import gradient_descent_history, fit_logistic
from seatcast.operators import metrics
from seatcast.operators.sampling import TRAIN, holdout_split, filter_split
from seatcast.session import materialize


def evaluate_logistic_holdout(
    numeric: DataFrame,
    numeric_cols: Sequence[str] = LOGISTIC_NUMERIC_PREDICTORS,
    categorical_cols: Sequence[str] = LOGISTIC_CATEGORICAL_PREDICTORS,
    holdout: Holdout = Holdout(),
) -> JobResult:
    """Fit on the training split and score all rows, reporting the loss curve and accuracy."""
    df = materialize(numeric.select("id", "yield", *numeric_cols, *categorical_cols))
    df = holdout_split(df, "id", holdout.fraction, holdout.seed)
    model = fit_logistic(filter_split(df, TRAIN), numeric_cols, categorical_cols)
    scored = model.with_probability(df).select("id", "yield", "split", "probability")
    metrics_df = metrics.losses(scored, "probability", ["split"])
    report = build_report(numeric.sparkSession, **model.progress(), quality=metrics_df)
    return JobResult(
        scored.withColumn("predicted", predicted_class(F.col("probability"))), report
    )


def odds_ratios(
    numeric: DataFrame, predictors: Sequence[str] = LOGISTIC_NUMERIC_PREDICTORS
) -> DataFrame:
    """Return each term's maximum-likelihood coefficient (log-odds per unit) and odds ratio."""
    model = fit_logistic(numeric, predictors).numbers
    terms = numeric.sparkSession.createDataFrame(
        list(model.terms.items()), "term string, coefficient double"
    )
    return terms.withColumn("odds_ratio", F.exp("coefficient"))


def adjusted_effects(
    numeric: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = LOGISTIC_NUMERIC_PREDICTORS,
    priors: Priors = Priors(),
) -> JobResult:
    """Estimate each term's effect on the log-odds of attending, controlling for the other terms.

    Each row has the ``term``, its ``level`` if categorical, the supporting ``n_rows`` and
    ``n_yields``, and its ``weight``. The priors shrink rare levels towards zero, so every level
    gets its own finite weight. The report tracks training progress. Empty input returns no rows.
    """
    spark = numeric.sparkSession
    df = materialize(numeric.select("yield", *numeric_cols, *categorical_cols))
    model = fit_logistic(df, numeric_cols, categorical_cols, priors=priors)
    agg_exprs = (F.count("*").alias("n_rows"), F.sum("yield").alias("n_yields"))
    n_rows, n_yields = df.agg(*agg_exprs).first()
    numeric_effects = spark.createDataFrame(
        [
            (term, None, n_rows, n_yields, w)
            for term, w in model.numbers.terms.items()
            if n_rows
        ],
        "term string, level string, n_rows bigint, n_yields bigint, weight double",
    )
    by_level = df.unpivot("yield", list(categorical_cols), "term", "level").groupBy(
        "term", "level"
    )
    weights = model.levels.table.selectExpr("feature AS term", "level", "weight")
    level_effects = by_level.agg(*agg_exprs).join(weights, ["term", "level"])
    return JobResult(
        numeric_effects.unionByName(level_effects),
        build_report(spark, **model.progress()),
    )


def logistic_descent(
    numeric: DataFrame, flag_cols: Sequence[str] = SIX_FLAGS
) -> DataFrame:
    """Return logistic model parameters and metrics every 50 of 1,000 gradient descent steps."""
    return numeric.sparkSession.createDataFrame(
        gradient_descent_history(numeric, flag_cols),
        "step int, bias double, weights array<double>, log_loss double, accuracy double",
    )


def linear_terms(
    numeric: DataFrame, predictors: Sequence[str] = SIX_FLAGS
) -> DataFrame:
    """Return the least-squares coefficients and squared error, or no rows for empty input."""
    moments = Moments.of(numeric, predictors)
    terms = fit_least_squares(moments).terms
    fit_stats = (moments.n_rows, moments.squared_error(list(terms.values())))
    return numeric.sparkSession.createDataFrame(
        [(*term, *fit_stats) for term in terms.items() if moments.n_rows],
        "term string, coefficient double, n_rows bigint, squared_error double",
    )


def linear_fitted_values(
    numeric: DataFrame, predictors: Sequence[str] = SIX_FLAGS
) -> DataFrame:
    """Return each row's least-squares prediction as ``mean``, which may lie outside [0, 1]."""
    df = materialize(numeric.select("id", "yield", *predictors))
    model = fit_least_squares(Moments.of(df, predictors))
    return df.select("id", "yield", model.margin().alias("mean"))


def linear_posterior(
    numeric: DataFrame, predictors: Sequence[str] = SIX_FLAGS, priors: Priors = Priors()
) -> JobResult:
    """Return the posterior mean and standard deviation of each coefficient and the noise term."""
    spark = numeric.sparkSession
    posterior = fit_mean_field_posterior(Moments.of(numeric, predictors), priors)
    terms = spark.createDataFrame(
        [(term, *moments) for term, moments in posterior.terms.items()],
        "term string, posterior_mean double, posterior_sd double",
    )
    losses = [
        {"sweep": n, "loss_per_row": loss} for n, loss in enumerate(posterior.losses, 1)
    ]
    return JobResult(terms, build_report(spark, loss=losses))
