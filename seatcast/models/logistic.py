"""Binary logistic regression on numeric features and categorical features of any cardinality."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.scores import LOG_LOSS_EPSILON, sigmoid
from seatcast.models.linear import LinearModel, Priors
from seatcast.models.newton import (
    IterationMetrics,
    NewtonSettings,
    Patterns,
    Solution,
    minimise,
)
from seatcast.operators.encoding import Dictionary
from seatcast.operators.metrics import LABEL
from seatcast.operators.shards import Shards, shard_count
from seatcast.session import materialize

MAX_PATTERNS = 100_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model.

    ``numbers`` holds the bias and numeric feature weights. ``levels`` holds the categorical
    levels, with their coefficients in a ``weight`` column.
    """

    numbers: LinearModel
    levels: Dictionary
    history: list[IterationMetrics]
    converged: bool

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add a predicted probability column. Null and unseen levels add 0 to the log-odds."""
        weight_cols = [f"_weight_{feature}" for feature in self.levels.sizes]
        for feature, weight_col in zip(self.levels.sizes, weight_cols):
            df = self.levels.look_up(df, feature, "weight", weight_col)
        margin = sum(
            (F.coalesce(col, F.lit(0.0)) for col in weight_cols), self.numbers.margin()
        )
        return df.withColumn(output_col, sigmoid(margin)).drop(*weight_cols)

    def progress(self) -> dict[str, list[dict]]:
        """Return the per-iteration loss and the final convergence status for reporting."""
        iterations = [iteration._asdict() for iteration in self.history]
        convergence = {"converged": self.converged} | (
            iterations[-1] if iterations else {}
        )
        return {"training_loss": iterations, "convergence": [convergence]}


def _count_patterns(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str,
) -> tuple[DataFrame, int]:
    """Aggregate ``rows`` and ``positives`` for each distinct combination of feature values.

    Returns the materialized aggregate and its row count.
    """
    is_valid = F.col(label).between(0, 1)
    for col in numeric_cols:
        is_valid &= F.abs(col) < float("inf")
    aggregates = (
        F.count("*").alias("rows"),
        F.sum(label).cast("double").alias("positives"),
    )
    grouped = train_df.dropna(subset=[*numeric_cols, label]).groupBy(
        *numeric_cols, *categorical_cols
    )
    patterns_df = materialize(
        grouped.agg(*aggregates, F.bool_and(is_valid).alias("usable"))
    )
    n_patterns, n_invalid = patterns_df.selectExpr(
        "count(*)", "count_if(NOT usable)"
    ).first()
    if n_invalid:
        raise ValueError(
            f"a logistic fit needs finite numbers, and {label} between 0 and 1"
        )
    return patterns_df, n_patterns


def _with_weights(dictionary: Dictionary, weights: np.ndarray) -> Dictionary:
    weight_index = F.col("code")
    for feature, offset in dictionary.offsets().items():
        weight_index += F.when(F.col("feature") == feature, offset).otherwise(0)
    weights_table = pa.table({"place": np.arange(len(weights)), "weight": weights})
    weights_df = dictionary.table.sparkSession.createDataFrame(weights_table)
    joined_df = (
        dictionary.table.withColumn("place", weight_index)
        .join(weights_df, "place")
        .drop("place")
    )
    return replace(dictionary, table=joined_df)


def fit_logistic(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    label: str = LABEL,
    priors: Priors | None = None,
    settings: NewtonSettings = NewtonSettings(),
) -> LogisticModel:
    """Fit by maximum likelihood, or by maximum a posteriori (MAP) if ``priors`` is given.

    Every level of ``categorical_cols`` seen in training gets a weight. ``train_df`` is scanned
    once: duplicate rows are aggregated, which shrinks every pass and avoids hot keys. Rows with a
    missing numeric feature or label are dropped. If the fit does not converge, the model's
    ``converged`` flag is false and a warning is logged.
    """
    patterns_df, n_patterns = _count_patterns(
        train_df, numeric_cols, categorical_cols, label
    )
    dictionary = Dictionary.learn(patterns_df, categorical_cols)
    penalty = np.zeros(1 + len(numeric_cols) + sum(dictionary.sizes.values()))
    if priors:
        penalty[0], penalty[1:] = priors.bias_sd**-2, priors.weight_sd**-2

    solution = Solution(np.zeros(len(penalty)), [], True)
    if n_patterns:
        encoded_df = dictionary.with_one_hot(patterns_df, numeric_cols, "features")
        features_df = encoded_df.select("features", "rows", "positives")
        with Shards(
            features_df, ["features"], shard_count(n_patterns), Patterns.pack
        ) as shards:
            solution = minimise(shards, penalty, settings)
    if not solution.converged:
        _log.warning("the logistic fit did not converge: %s", solution.history[-1])

    dense_weights, level_weights = np.split(solution.weights, [1 + len(numeric_cols)])
    linear = LinearModel(
        float(dense_weights[0]), dict(zip(numeric_cols, dense_weights[1:].tolist()))
    )
    levels = _with_weights(dictionary, level_weights)
    return LogisticModel(linear, levels, solution.history, solution.converged)


def gradient_descent_history(
    train_df: DataFrame,
    flag_cols: Sequence[str],
    steps: int = 1000,
    learning_rate: float = 0.01,
    report_every: int = 50,
    label: str = LABEL,
) -> list[tuple[int, float, list[float], float, float]]:
    """Run full-batch gradient descent and return (step, bias, weights, log loss, accuracy) tuples.

    Weights start at 1 and the bias at 0. The gradient depends only on the row count for each
    combination of flags and label, so a single aggregation is reused for every step.
    """
    patterns = train_df.groupBy(*flag_cols, label).count().take(MAX_PATTERNS + 1)
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"{list(flag_cols)} are not a few flags: use fit_logistic instead"
        )
    if not patterns:
        return []
    table = np.array(sorted(patterns), dtype=float)
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    labels = table[:, -2]
    sample_weights = table[:, -1] / table[:, -1].sum()

    def predict_proba(beta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-design @ beta))

    beta, history = np.array([0.0] + [1.0] * len(flag_cols)), []
    for step in range(1, steps + 1):
        beta -= (
            learning_rate * (sample_weights * (predict_proba(beta) - labels)) @ design
        )
        if step % report_every == 0:
            probs = np.clip(predict_proba(beta), LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON)
            loss = -sample_weights @ np.log(np.where(labels == 1, probs, 1 - probs))
            accuracy = sample_weights @ ((probs > 0.5) == labels)
            history.append(
                (step, float(beta[0]), beta[1:].tolist(), float(loss), float(accuracy))
            )
    return history
