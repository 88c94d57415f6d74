"""Training, evaluation, cross-validation and tuning of gradient-boosted tree models."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.scores import predicted_class, sigmoid
from seatcast.jobs.recipes import EXACT_STUMPS, LEAFWISE, PRODUCTION, BoostingRecipe
from seatcast.jobs.reporting import JobResult, build_report
from seatcast.models.boosting import fit_boosted_trees
from seatcast.models.cross_validation import CrossValidation
from seatcast.models.growth import BoostingSettings
from seatcast.models.journal import Journal
from seatcast.models.tree_scoring import margin, staged_margins
from seatcast.models.trees import Node, Split, TreeEnsemble, iter_numbered_nodes
from seatcast.models.tuning import FULL_SEARCH, best_trial, tune
from seatcast.operators import metrics
from seatcast.operators.joins import fill_missing_groups
from seatcast.operators.sampling import TEST, TRAIN, holdout_split, filter_split
from seatcast.plans.reports import actual_yield
from seatcast.session import materialize
from seatcast.sources import files

_STUMP_SCHEMA = """round int, predictor string, threshold double, left_levels array<string>,
    left_value double, right_value double, left_rows bigint, right_rows bigint"""

_NODE_SCHEMA = """round int, node bigint, n_rows bigint, predictor string, threshold double,
    levels array<string>, gain double, value double"""

_TRIAL_SCHEMA = """trial int, stage string, n_rounds int, num_leaves int, feature_fraction double,
    bagging_fraction double, bagging_freq int, lambda_l1 double, lambda_l2 double,
    min_leaf_rows int, cv_error double, is_best boolean"""


@dataclass(frozen=True)
class BoostedFit:
    """A fitted model with its train and test ``rows`` (id, predictors, yield, split)."""

    model: TreeEnsemble
    rows: DataFrame

    def predictions(self) -> DataFrame:
        probability = sigmoid(margin(self.model)).alias("probability")
        return self.rows.select("id", "yield", "split", probability)


def evaluate_splits(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and error for the train and test splits."""
    metrics_df = metrics.evaluate(predictions, "probability", ["split"])
    return metrics_df.select("split", "n_rows", "auc", "error")


def prepare_train_test_split(cohort: DataFrame, recipe: BoostingRecipe) -> DataFrame:
    """Materialize the recipe's training columns and assign each applicant a ``split``."""
    recipe.require_in(cohort.columns, "training")
    df = materialize(cohort.select("id", *recipe.predictors, "yield"))
    return holdout_split(df, "id", recipe.holdout.fraction, recipe.holdout.seed)


def fit_with_holdout(
    cohort: DataFrame, recipe: BoostingRecipe = PRODUCTION
) -> BoostedFit:
    """Fit on the training split of an enriched cohort, without refitting on the full data."""
    df = prepare_train_test_split(cohort, recipe)
    model = fit_boosted_trees(
        filter_split(df, TRAIN), recipe.predictors, recipe.settings
    )
    return BoostedFit(model, df)


def split_count_importance(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    counts = sorted(model.split_counts().items(), key=lambda item: -item[1])
    return spark.createDataFrame(counts, "predictor string, n_splits bigint")


def stump_table(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Return one row per decision stump, preceded by a round 0 row with the base log-odds."""
    if not model.is_additive:
        raise ValueError(
            "only two-leaf trees fit in one row each: use node_table for deeper ones"
        )
    rows = [(0, None, None, None, model.base, None, None, None)]
    for tree_id, tree in enumerate(model.trees, 1):
        if isinstance(tree, Split):
            rule = (tree.predictor, tree.threshold, tree.levels)
            left = tree.left
            right = tree.right
            rows.append(
                (tree_id, *rule, left.value, right.value, left.rows, right.rows)
            )
        else:
            rows.append((tree_id, *[None] * 7))
    return spark.createDataFrame(rows, _STUMP_SCHEMA)


def node_table(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Return one row per node, for trees of any shape.

    Rows that satisfy the split condition of node n go to node 2n, and the rest to node 2n + 1.
    """

    def get_node_fields(node: Node) -> tuple:
        if isinstance(node, Split):
            return node.predictor, node.threshold, node.levels, node.gain, None
        return None, None, None, None, node.value

    rows = [
        (tree_id, node_id, node.rows, *get_node_fields(node))
        for tree_id, tree in enumerate(model.trees, 1)
        for node_id, node in iter_numbered_nodes(tree)
    ]
    return spark.createDataFrame(rows, _NODE_SCHEMA)


def train_and_store(
    cohort: DataFrame, path: str, recipe: BoostingRecipe = LEAFWISE
) -> None:
    """Fit on the full enriched cohort and save the model to ``path`` for scoring-only runs.

    Unless both classes are present there is nothing to learn, so the saved model has no trees.
    """
    recipe.require_in(cohort.columns, "training")
    train_df = materialize(cohort.select(*recipe.predictors, "yield"))
    model = fit_boosted_trees(train_df, recipe.predictors, recipe.settings)
    if train_df.select("yield").distinct().count() < 2:
        model = replace(model, trees=())
    files.publish_text(cohort.sparkSession, path, model.to_json())


def tree_count_range(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    return spark.range(1, len(model.trees) + 1, numPartitions=1).selectExpr(
        "int(id) AS n_trees"
    )


def staged_metrics(
    df: DataFrame, model: TreeEnsemble, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Run ``metrics.evaluate`` on the first ``n_trees`` trees, for every value of ``n_trees``.

    Rows with identical predictors are scored once, and all stages are computed in a single pass.
    """
    counts = df.groupBy(*group_cols, *model.predictors, "yield").count()
    stages = counts.select(
        *group_cols, "yield", "count", F.posexplode(staged_margins(model))
    )
    scored = stages.withColumns(
        {"n_trees": F.col("pos") + 1, "score": sigmoid(F.col("col"))}
    )
    return metrics.evaluate(scored, "score", ["n_trees", *group_cols], weight="count")


def history(fit: BoostedFit) -> DataFrame:
    """Return train and test ROC AUC and error after each boosting round."""
    stages = tree_count_range(fit.rows.sparkSession, fit.model)
    stages = stages.withColumn("split", F.explode(F.lit([TRAIN, TEST])))
    metrics_df = fill_missing_groups(
        staged_metrics(fit.rows, fit.model, ["split"]), stages, ["n_rows"]
    )
    return metrics_df.selectExpr("n_trees AS round", "split", "n_rows", "auc", "error")


def evaluate_fit(fit: BoostedFit) -> JobResult:
    """Return predictions for all rows, with a report of test-set diagnostics."""
    predictions = materialize(fit.predictions())
    test_df = filter_split(predictions, TEST)
    report = build_report(
        predictions.sparkSession,
        cohort=actual_yield(predictions),
        quality=evaluate_splits(predictions),
        test_probabilities=metrics.prediction_summary(test_df, "probability"),
        test_confusion=metrics.confusion_matrix(test_df, "probability"),
        test_classes=metrics.classification_report(test_df, "probability"),
        test_density=metrics.score_density(test_df, "probability"),
        split_counts=[fit.model.split_counts()],
    )
    classified_df = predictions.withColumn(
        "predicted", predicted_class(F.col("probability"))
    )
    return JobResult(classified_df, report)


def exact_loss_curve(
    cohort: DataFrame,
    predictors: Sequence[str] = PRODUCTION.predictors,
    settings: BoostingSettings = EXACT_STUMPS,
) -> DataFrame:
    """Fit on all rows and return each round's root predictor, split gain and resulting log loss.

    The result is empty unless both classes are present, as there is nothing to fit.
    """
    train_df = materialize(cohort.select(*predictors, "yield"))
    model = fit_boosted_trees(train_df, predictors, settings)
    root_splits = [
        (
            (tree_id, tree.predictor, tree.gain)
            if isinstance(tree, Split)
            else (tree_id, None, 0.0)
        )
        for tree_id, tree in enumerate(model.trees, 1)
    ]
    return (
        cohort.sparkSession.createDataFrame(
            root_splits, "n_trees int, predictor string, gain double"
        )
        .join(
            staged_metrics(train_df, model).filter("n_positive > 0 AND n_negative > 0"),
            "n_trees",
        )
        .selectExpr("n_trees AS round", "predictor", "gain", "log_loss")
    )


def _build_cross_validation(
    cohort: DataFrame, recipe: BoostingRecipe, folds: int, repeats: int
) -> CrossValidation:
    """Build folds from the training split only, to avoid leaking the holdout set."""
    train_df = filter_split(prepare_train_test_split(cohort, recipe), TRAIN)
    return CrossValidation(
        train_df, "id", recipe.predictors, folds, repeats, recipe.settings
    )


def cross_validate(
    cohort: DataFrame,
    recipe: BoostingRecipe = PRODUCTION,
    folds: int = 10,
    repeats: int = 10,
) -> DataFrame:
    """Return the recipe's error per fold and repetition, with its mean and standard deviation."""
    with _build_cross_validation(cohort, recipe, folds, repeats) as cv:
        errors = cv.errors([recipe.settings]).drop("candidate")
    return metrics.with_mean_and_stddev(errors, "error")


@dataclass(frozen=True)
class TuningResult(JobResult):
    """One row per trial, a report of the best trial, and a ``recipe`` with its hyperparameters."""

    recipe: BoostingRecipe

    def save_recipe(self, path: str) -> None:
        files.publish_text(self.rows.sparkSession, path, self.recipe.to_json())


def read_recipe(spark: SparkSession, path: str) -> BoostingRecipe:
    return BoostingRecipe.from_json(files.read_text(spark, path))


def tune_hyperparameters(
    cohort: DataFrame,
    recipe: BoostingRecipe = PRODUCTION,
    initial_settings: BoostingSettings = BoostingSettings(),
    search_plan: Mapping[str, int] = FULL_SEARCH,
    folds: int = 10,
    repeats: int = 10,
    output_dir: str | None = None,
) -> TuningResult:
    """Tune hyperparameters for the recipe's predictors, starting from ``initial_settings``.

    If ``output_dir`` is set, completed trials are checkpointed there and skipped on a rerun.
    """
    spark = cohort.sparkSession
    journal = Journal(spark, f"{output_dir}/_trials") if output_dir else None
    with _build_cross_validation(
        cohort, replace(recipe, settings=initial_settings), folds, repeats
    ) as cv:
        trials = tune(cv, initial_settings, search_plan, journal=journal)
    best = best_trial(trials)
    rows = [
        {"trial": trial_id, "stage": trial.stage, **asdict(trial.settings)}
        | {"cv_error": trial.cv_error, "is_best": trial is best}
        for trial_id, trial in enumerate(trials, 1)
    ]
    report = build_report(spark, best_trial=[row for row in rows if row["is_best"]])
    tuned_recipe = replace(recipe, settings=best.settings)
    return TuningResult(
        spark.createDataFrame(rows, _TRIAL_SCHEMA), report, tuned_recipe
    )
