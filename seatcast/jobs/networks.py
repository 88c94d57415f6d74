"""Neural network jobs: forecasting with the wide network and cross-validating the narrow one."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.scores import predicted_class
from seatcast.jobs import recipes
from seatcast.jobs.recipes import WIDE_PREDICTORS
from seatcast.jobs.reporting import JobResult, build_report
from seatcast.models.network import NetworkSettings, TrainedNetwork, fit_networks
from seatcast.operators import metrics
from seatcast.operators.encoding import Dictionary
from seatcast.operators.joins import with_copy_number
from seatcast.operators.sampling import (
    TEST,
    holdout_split,
    filter_split,
    stratified_folds,
)
from seatcast.plans.numeric import with_numeric_grades
from seatcast.session import run_concurrently, materialize


@dataclass(frozen=True)
class WideModel:
    """A trained network with its numeric input columns and one-hot encoding dictionary."""

    numbers: Sequence[str]
    dictionary: Dictionary
    trained: TrainedNetwork

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        encoded_df = self.dictionary.with_one_hot(df, self.numbers, output_col)
        return encoded_df.withColumn(
            output_col, self.trained.last.sparse_probability(output_col)
        )


def fit_wide_network(
    df: DataFrame,
    settings: NetworkSettings = recipes.WIDE_NETWORK,
    predictors: Sequence[str] = WIDE_PREDICTORS,
) -> WideModel:
    """Train on a materialized numeric table, excluding rows whose ``split`` is 'test'.

    String predictors are one-hot encoded.
    """
    categorical_cols = [
        name for name in predictors if dict(df.dtypes)[name] == "string"
    ]
    numeric_cols = [name for name in predictors if name not in categorical_cols]
    dictionary, examples = run_concurrently(
        df.sparkSession,
        lambda: Dictionary.learn(df, categorical_cols),
        lambda: materialize(
            with_copy_number(df.select("id", "yield", "split", *predictors))
        ),
    )
    row_key = ["id", "copy"]
    [network] = fit_networks(
        examples, row_key, numeric_cols, "split", [TEST], settings, dictionary
    )
    return WideModel(numeric_cols, dictionary, network)


def _prepare_train_test_split(
    numeric: DataFrame,
    holdout: recipes.Holdout,
    predictors: Sequence[str] = WIDE_PREDICTORS,
) -> DataFrame:
    df = materialize(numeric.select("id", "yield", *predictors))
    return holdout_split(df, "id", holdout.fraction, holdout.seed)


def wide_training_history(
    numeric: DataFrame,
    settings: NetworkSettings = recipes.WIDE_NETWORK,
    holdout: recipes.Holdout = recipes.WIDE_HOLDOUT,
    predictors: Sequence[str] = WIDE_PREDICTORS,
) -> DataFrame:
    """Train the wide network and return its train and test loss and accuracy per epoch."""
    model = fit_wide_network(
        _prepare_train_test_split(numeric, holdout, predictors), settings, predictors
    )
    return numeric.sparkSession.createDataFrame(
        [asdict(epoch) for epoch in model.trained.history],
        "epoch int, loss double, accuracy double, held_out_loss double, held_out_accuracy double",
    )


def wide_forecast(
    numeric: DataFrame,
    open_offers: DataFrame,
    settings: NetworkSettings = recipes.WIDE_NETWORK,
    holdout: recipes.Holdout = recipes.WIDE_HOLDOUT,
) -> JobResult:
    """Train on last season's numeric table, then score the enriched open offers."""
    df = _prepare_train_test_split(numeric, holdout)
    model = fit_wide_network(df, settings)

    test_df = materialize(
        model.with_probability(filter_split(df, TEST)).select("yield", "probability")
    )
    output_cols = (
        "school",
        "scholar_grade",
        "accepted_first_rank",
        "had_enrolled_sib",
        "commute_time",
    )
    scored_offers = model.with_probability(with_numeric_grades(open_offers))
    forecast = materialize(
        scored_offers.select("round_app_id", *output_cols, "probability")
    )
    report = build_report(
        numeric.sparkSession,
        epochs=[asdict(epoch) for epoch in model.trained.history],
        test_quality=metrics.evaluate(test_df, "probability"),
        test_confusion=metrics.confusion_matrix(test_df, "probability"),
        test_density=metrics.score_density(test_df, "probability"),
        forecast_density=metrics.score_density(forecast, "probability"),
    )
    derived_cols = {
        "predicted": predicted_class(F.col("probability")),
        "holdout_auc": F.lit(report["test_quality"][0]["auc"]).cast("double"),
    }
    return JobResult(forecast.withColumns(derived_cols), report)


@dataclass(frozen=True)
class FoldNetworks:
    """One trained network per fold, and the input rows labeled with their validation ``fold``."""

    networks: list[TrainedNetwork]
    rows: DataFrame

    def summary(self) -> DataFrame:
        """Return each fold's size, best epoch and accuracy, with the mean and standard deviation.

        The best epoch is selected on the fold it is evaluated on, so the accuracy is slightly
        optimistic.
        """
        best_epochs = [
            (
                (fold, network.best_epoch.epoch, network.best_epoch.held_out_accuracy)
                if network.history
                else (fold, None, None)
            )
            for fold, network in enumerate(self.networks)
        ]
        fold_sizes = self.rows.groupBy("fold").agg(
            F.count("*").alias("n_rows"), F.sum("yield").alias("n_yields")
        )
        schema = "fold int, best_epoch int, accuracy double"
        fold_metrics = (
            self.rows.sparkSession.createDataFrame(best_epochs, schema)
            .join(fold_sizes, "fold", "left")
            .fillna(0, ["n_rows", "n_yields"])
            .select(*fold_sizes.columns, "best_epoch", "accuracy")
        )
        return metrics.with_mean_and_stddev(fold_metrics, "accuracy")


def cross_validate_narrow(
    numeric: DataFrame,
    predictors: Sequence[str] = recipes.SIX_FLAGS,
    settings: NetworkSettings = recipes.NARROW_NETWORK,
    folds: int = 5,
) -> FoldNetworks:
    """Run stratified k-fold cross-validation; each fold's network keeps its ``best`` epoch."""
    df = materialize(with_copy_number(numeric.select("id", *predictors, "yield")))
    row_key = ["id", *predictors, "copy"]
    folds_df = materialize(stratified_folds(df, row_key, "yield", folds, settings.seed))
    networks = fit_networks(
        folds_df, row_key, predictors, "fold", range(folds), settings
    )
    return FoldNetworks(networks, folds_df)
