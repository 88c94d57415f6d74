"""Column expressions for a tree model's margins and SHAP values. No shuffle is required.

An ensemble of stumps reduces to one lookup per predictor and is scored in the JVM. Deeper trees
would make the generated code too large to compile efficiently, so they are broadcast as node
arrays, whose size is bounded by the model's hyperparameters, and scored on Arrow batches.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.columns import collection_literal, bucketize
from seatcast.models.node_arrays import NodeArrays
from seatcast.models.shapley import contributions
from seatcast.models.trees import Split, TreeEnsemble
from seatcast.operators.shards import as_array_column
from seatcast.session import ship_package


def contribution_column(predictor: str) -> str:
    return f"shap_{predictor}"


def _centred_sum(stumps: Sequence[Split], goes_left: Callable[[Split], bool]) -> float:
    return sum(
        ((s.left if goes_left(s) else s.right).value - s.value for s in stumps), 0.0
    )


def _threshold_stump_contribution(predictor: str, stumps: Sequence[Split]) -> Column:
    """Return the total contribution of threshold stumps, which is constant between thresholds."""

    def sum_effects(value: float) -> float:
        return _centred_sum(stumps, lambda stump: value <= stump.threshold)

    edges = sorted({stump.threshold for stump in stumps})
    return bucketize(
        predictor, edges, [sum_effects(value) for value in (*edges, np.nan)]
    )


def _categorical_stump_contribution(predictor: str, stumps: Sequence[Split]) -> Column:
    """Return the total contribution of categorical stumps, keyed by the predictor as a string."""

    def sum_effects(level: str | None) -> float:
        return _centred_sum(stumps, lambda stump: level in stump.levels)

    levels = sorted({level for stump in stumps for level in stump.levels} - {None})
    effects = collection_literal(
        {level: sum_effects(level) for level in levels}, "map<string, double>"
    )
    key = F.col(predictor).cast("string")
    default = F.when(key.isNull(), sum_effects(None)).otherwise(
        _centred_sum(stumps, lambda _: False)
    )
    return F.coalesce(F.try_element_at(effects, key), default)


def _additive_contribution(model: TreeEnsemble, predictor: str) -> Column:
    stumps = [split for split in model.splits() if split.predictor == predictor]
    total = F.lit(0.0)
    if threshold_stumps := [stump for stump in stumps if stump.levels is None]:
        total += _threshold_stump_contribution(predictor, threshold_stumps)
    if categorical_stumps := [stump for stump in stumps if stump.levels is not None]:
        total += _categorical_stump_contribution(predictor, categorical_stumps)
    return total


def _compute_array_column(
    model: TreeEnsemble, compute: Callable[[NodeArrays, np.ndarray], np.ndarray]
) -> Column:
    """Build an array column from the (output, row) matrix that ``compute`` returns per batch."""
    spark = SparkSession.active()
    nodes = NodeArrays(model)
    ship_package(spark)
    broadcast_nodes = spark.sparkContext.broadcast(nodes)

    @F.arrow_udf("array<double>")
    def walk_trees(batch: pa.Array) -> pa.Array:
        return as_array_column(
            compute(broadcast_nodes.value, broadcast_nodes.value.encode(batch)).T
        )

    # The literal column preserves the batch length even if the model has no splits.
    inputs = [*(F.col(name).cast(dtype) for name, dtype in nodes.inputs), F.lit(0)]
    return walk_trees(
        F.struct(*(column.alias(str(i)) for i, column in enumerate(inputs)))
    )


def staged_margins(model: TreeEnsemble) -> Column:
    """Return an array of each row's cumulative margin after each successive tree."""
    return _compute_array_column(model, NodeArrays.staged_margins)


def with_contributions(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add one SHAP value column per predictor, the ``base_value``, and their sum ``margin``."""
    names = [contribution_column(predictor) for predictor in model.predictors]
    if model.is_additive:
        values = [
            _additive_contribution(model, predictor) for predictor in model.predictors
        ]
    else:
        df = df.withColumn("_shapley", _compute_array_column(model, contributions))
        values = [F.expr(f"_shapley[{i}]") for i in range(len(names))]
    margin = F.expr(" + ".join(f"`{name}`" for name in ["base_value", *names]))
    return (
        df.withColumns(
            {"base_value": F.lit(model.expected_margin), **dict(zip(names, values))}
        )
        .withColumn("margin", margin)
        .drop("_shapley")
    )


def margin(model: TreeEnsemble) -> Column:
    """Return each row's margin (log-odds) without the per-predictor contributions."""
    if model.is_additive:
        terms = (
            _additive_contribution(model, predictor) for predictor in model.predictors
        )
        return sum(terms, F.lit(model.expected_margin))
    return _compute_array_column(
        model, lambda nodes, values: nodes.margins(values)[None]
    )[0]
