"""Backtests and ablations that refit the production model on different rows or predictors.

All model variants in an analysis are fitted in shared passes over the data.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.scores import adjust_segment, sigmoid
from seatcast.jobs.boosted import prepare_train_test_split
from seatcast.jobs.recipes import ALL_PREDICTORS, PRODUCTION, BoostingRecipe
from seatcast.models.boosting import ModelVariant, fit_variants
from seatcast.models.tree_scoring import margin
from seatcast.operators import metrics
from seatcast.operators.joins import lookup_join
from seatcast.operators.sampling import TEST, TRAIN, repeated_folds, filter_split
from seatcast.session import materialize


def out_of_fold_predictions(
    cohort: DataFrame,
    recipe: BoostingRecipe,
    extra_cols: Sequence[str] = (),
    folds: int = 4,
) -> DataFrame:
    """Predict each row's ``probability`` with the model trained without its applicant's fold."""
    df = materialize(
        cohort.select(*dict.fromkeys(["id", "yield", *extra_cols, *recipe.predictors]))
    )
    applicant_folds = repeated_folds(
        df.select("id").distinct(), ["id"], folds, 1, recipe.holdout.seed
    )
    df = materialize(lookup_join(df, applicant_folds.drop("repetition"), ["id"]))

    variants = [
        ModelVariant(recipe.predictors, F.col("fold") != fold) for fold in range(folds)
    ]
    models = fit_variants(df, variants, recipe.settings)
    margins = (
        F.when(F.col("fold") == fold, margin(model))
        for fold, model in enumerate(models)
    )
    return df.withColumn("margin", F.coalesce(*margins)).withColumn(
        "probability", sigmoid(F.col("margin"))
    )


def school_backtest(
    cohort: DataFrame,
    season: Season,
    recipe: BoostingRecipe = PRODUCTION,
    folds: int = 4,
) -> DataFrame:
    """Compare the seats actually filled with the out-of-fold forecast for each school.

    ``expected_yields`` includes the grade discount, as published; ``unhalved_yields`` does not.
    """
    scored = out_of_fold_predictions(
        cohort, recipe, ["accepted_school", "scholar_grade"], folds
    )
    is_discounted = F.col("scholar_grade") == season.discounted_grade
    adjusted_prob = adjust_segment(
        F.col("probability"), is_discounted, season.grade_discount
    )
    return (
        scored.groupBy("accepted_school")
        .agg(
            F.count("*").alias("n_offers"),
            F.sum("yield").alias("actual_yields"),
            F.sum("probability").alias("unhalved_yields"),
            F.sum(adjusted_prob).alias("expected_yields"),
        )
        .withColumn("seat_error", F.col("expected_yields") - F.col("actual_yields"))
        .withColumn("relative_error", F.try_divide("seat_error", "actual_yields"))
    )


def predictor_ablation(
    cohort: DataFrame,
    recipe: BoostingRecipe = PRODUCTION,
    candidates: Sequence[str] = ALL_PREDICTORS.predictors,
) -> DataFrame:
    """Compute holdout metrics for the recipe and for variants that drop or add one predictor."""
    spark = cohort.sparkSession
    base_cols = recipe.predictors
    extra_cols = [name for name in candidates if name not in base_cols]
    variants = [
        ("none", metrics.OVERALL, base_cols),
        *(
            ("drop", name, [col for col in base_cols if col != name])
            for name in base_cols
        ),
        *(("add", name, [*base_cols, name]) for name in extra_cols),
    ]
    df = prepare_train_test_split(
        cohort, replace(recipe, predictors=(*base_cols, *extra_cols))
    )
    model_variants = [ModelVariant(predictors) for *_, predictors in variants]
    models = fit_variants(filter_split(df, TRAIN), model_variants, recipe.settings)

    # Unpivot so that codegen emits one method per model; a single method is too large to compile.
    margins = [margin(model).alias(str(idx)) for idx, model in enumerate(models)]
    scored = (
        filter_split(df, TEST)
        .unpivot("yield", margins, "variant", "margin")
        .withColumns(
            {"variant": F.col("variant").cast("int"), "p": sigmoid(F.col("margin"))}
        )
    )
    variants_df = spark.createDataFrame(
        [
            (idx, change, name, len(cols))
            for idx, (change, name, cols) in enumerate(variants)
        ],
        "variant int, change string, predictor string, n_predictors int",
    )
    metrics_df = metrics.evaluate(scored, "p", ["variant"])
    results_df = variants_df.join(metrics_df, "variant", "left").fillna(0, "n_rows")
    deltas = {
        f"{name}_change": F.col(name) - F.first(name).over(Window.orderBy("variant"))
        for name in ("auc", "log_loss")
    }
    metric_cols = ("n_rows", "auc", "error", "log_loss", *deltas)
    return results_df.withColumns(deltas).select(
        "change", "predictor", "n_predictors", *metric_cols
    )
