"""Binary classification metrics, computed as aggregates without collecting the scores."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions.columns import safe_divide
from seatcast.functions.scores import (
    PROBABILITY_BANDS,
    cross_entropy,
    predicted_class,
    probability_band,
)
from seatcast.operators.encoding import with_bucket_index
from seatcast.operators.joins import values_to_dataframe, fill_missing_groups

LABEL = "yield"
OVERALL = "all"

_MAX_SKETCHED_GROUPS = 1_000

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_KERNEL_RADIUS = 39


def with_overall_segment(frame: DataFrame, segment_col: str) -> DataFrame:
    """Duplicate each row into an 'all' segment, so aggregating also yields an overall total."""
    return frame.withColumn(
        segment_col, F.explode(F.array(segment_col, F.lit(OVERALL)))
    )


def prediction_summary(
    frame: DataFrame, score: str, group_cols: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute the range and mean of the scores, and the expected and actual outcomes."""
    return frame.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.sum(score).alias("expected_yields"),
        F.sum(label).alias("actual_yields"),
        F.avg(label).alias("actual_rate"),
    )


def losses(
    frame: DataFrame, score: str, group_cols: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute accuracy, error rate, log loss and the sum of squared errors."""
    y_score, y_true = F.col(score), F.col(label)
    is_correct = (predicted_class(y_score) == y_true).cast("int")
    return frame.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg(is_correct).alias("accuracy"),
        F.avg(1 - is_correct).alias("error"),
        F.avg(cross_entropy(y_true, 1 - y_true, y_score)).alias("log_loss"),
        F.sum((y_score - y_true) * (y_score - y_true)).alias("squared_error"),
    )


def with_mean_and_stddev(folds_df: DataFrame, metric: str) -> DataFrame:
    """Add the mean and population standard deviation of ``metric`` across all folds."""
    global_window = Window.partitionBy()
    return folds_df.withColumns(
        {
            f"mean_{metric}": F.avg(metric).over(global_window),
            f"std_{metric}": F.stddev_pop(metric).over(global_window),
        }
    )


def _label_counts(label: str, weight: Column) -> list[Column]:
    y_true = F.col(label)
    return [
        F.sum(weight * y_true).alias("positive"),
        F.sum(weight * (1 - y_true)).alias("negative"),
    ]


def _cumulative_negatives(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (F.sum("negative").over(window) - F.col("negative")).cast("double")


def evaluate(
    frame: DataFrame,
    score: str,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ROC AUC, accuracy, error rate and log loss.

    Ties count as half in the AUC, which is null unless both classes are present. ``weight``
    optionally names a column of frequency weights.

    Rows are aggregated to counts per distinct score, then range-partitioned into partitions of
    roughly equal size. Concordant pairs within a partition are counted with a window function;
    pairs across partitions are derived from the partition totals.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts_df = frame.groupBy(*group_cols, F.col(score).alias("_score")).agg(
        *_label_counts(label, row_weight)
    )
    y_score = F.col("_score")
    positive = F.col("positive")
    negative = F.col("negative")
    ranges_df = (
        counts_df.repartitionByRange(*group_cols, "_score")
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_below", _cumulative_negatives([*group_cols, "_range"], "_score"))
        .groupBy(*group_cols, "_range")
        .agg(
            F.expr("sum(positive) AS positive"),
            F.expr("sum(negative) AS negative"),
            F.expr("sum(positive * (_below + negative / 2)) AS ordered_pairs"),
            F.sum(
                F.when(predicted_class(y_score) == 1, negative).otherwise(positive)
            ).alias("wrong"),
            F.sum(cross_entropy(positive, negative, y_score)).alias("loss"),
        )
    )
    totals_df = (
        ranges_df.withColumn("_below", _cumulative_negatives(group_cols, "_range"))
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(positive), 0) AS n_positive"),
            F.expr("coalesce(sum(negative), 0) AS n_negative"),
            F.expr("sum(ordered_pairs + positive * _below) AS ordered_pairs"),
            F.expr("sum(wrong) AS wrong"),
            F.expr("sum(loss) AS loss"),
        )
    )
    return totals_df.withColumn("n_rows", F.expr("n_positive + n_negative")).selectExpr(
        *group_cols,
        "n_rows",
        "n_positive",
        "n_negative",
        "try_divide(ordered_pairs, double(n_positive) * n_negative) AS auc",
        "try_divide(n_rows - wrong, n_rows) AS accuracy",
        "try_divide(wrong, n_rows) AS error",
        "try_divide(loss, n_rows) AS log_loss",
    )


def bounded_auc(
    frame: DataFrame,
    score: str,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    tolerance: float = 0.01,
) -> DataFrame:
    """Approximate ROC AUC, with guaranteed bounds at most ``tolerance`` apart.

    Individual scores are never shuffled. The first pass computes approximate quantiles of each
    group's positive-class scores. The second counts labels at each quantile and in the bins between
    them. Only pairs within the same bin have an unknown order, and no bin between quantiles holds
    more than a ``tolerance`` fraction of the positives, regardless of ties.
    """
    num_bins = int(np.ceil(2 / tolerance))
    sketches = (
        frame.filter(F.col(label) == 1)
        .groupBy(*group_cols)
        .agg(
            F.percentile_approx(
                score, np.linspace(0, 1, num_bins + 1).tolist(), 10 * num_bins
            )
        )
        .take(_MAX_SKETCHED_GROUPS + 1)
    )
    if len(sketches) > _MAX_SKETCHED_GROUPS:
        raise ValueError(f"over {_MAX_SKETCHED_GROUPS} groups: use evaluate() instead")
    quantiles = np.array(
        [value for row in sketches for value in row[-1] or ()], dtype=float
    )
    edges = np.unique([quantiles, np.nextafter(quantiles, -np.inf)])
    totals_df = (
        with_bucket_index(frame, score, edges, "_bin")
        .groupBy(*group_cols, "_bin")
        .agg(
            *_label_counts(label, F.lit(1)),
            (F.min(score) < F.max(score)).alias("mixed"),
        )
        .withColumn("_below", _cumulative_negatives(group_cols, "_bin"))
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(positive), 0) AS n_positive"),
            F.expr("coalesce(sum(negative), 0) AS n_negative"),
            F.expr("sum(positive * (_below + negative / 2)) AS ordered_pairs"),
            F.expr("sum(if(mixed, positive * (negative / 2), 0)) AS doubt"),
        )
    )
    return totals_df.withColumn(
        "pairs", F.expr("double(n_positive) * n_negative")
    ).selectExpr(
        *group_cols,
        "n_positive",
        "n_negative",
        "try_divide(ordered_pairs, pairs) AS approx_auc",
        "try_divide(ordered_pairs - doubt, pairs) AS auc_low",
        "try_divide(ordered_pairs + doubt, pairs) AS auc_high",
    )


def _confusion_counts(frame: DataFrame, score: str, label: str) -> DataFrame:
    """Return a single row of confusion counts, in columns named ``n<actual><predicted>``."""
    cell = F.col(label) * 2 + predicted_class(F.col(score))
    return frame.agg(
        *(F.count_if(cell == code).alias(f"n{code:02b}") for code in range(4))
    )


def confusion_matrix(frame: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """Count rows by actual and predicted class, always returning all four combinations."""
    return _confusion_counts(frame, score, label).selectExpr(
        "stack(4, 0, 0, n00, 0, 1, n01, 1, 0, n10, 1, 1, n11) AS (actual, predicted, n_rows)"
    )


def classification_report(
    frame: DataFrame, score: str, label: str = LABEL
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages.

    Undefined metrics are reported as 0.
    """
    tn, fp, fn, tp = (F.col(f"n{code:02b}") for code in range(4))
    support_0, support_1 = tn + fp, fn + tp
    total = support_0 + support_1

    def precision_recall_f1(
        correct: Column, predicted: Column, support: Column
    ) -> list[Column]:
        denominators = (predicted, support, (predicted + support) / 2)
        return [safe_divide(correct, denominator) for denominator in denominators]

    class_0 = precision_recall_f1(tn, tn + fn, support_0)
    class_1 = precision_recall_f1(tp, fp + tp, support_1)
    metric_pairs = list(zip(class_0, class_1))
    weighted_avg = [
        safe_divide(a * support_0 + b * support_1, total) for a, b in metric_pairs
    ]
    report_rows = {
        "0": [*class_0, support_0],
        "1": [*class_1, support_1],
        "accuracy": [*[safe_divide(tn + tp, total)] * 3, total],
        "macro avg": [*((a + b) / 2 for a, b in metric_pairs), total],
        "weighted avg": [*weighted_avg, total],
    }
    cells = [
        cell for name, values in report_rows.items() for cell in (F.lit(name), *values)
    ]
    return _confusion_counts(frame, score, label).select(
        F.stack(F.lit(len(report_rows)), *cells).alias(
            "label", "precision", "recall", "f1", "support"
        )
    )


def threshold_sweep(frame: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """Compute confusion counts and rates at thresholds of 1%, 2%, ... 99%.

    A score is classified as positive if it is strictly above the threshold.
    """
    # Compare against the nearest threshold directly to avoid rounding error in score * 100.
    nearest_pct = F.rint(F.col(score) * 100)
    max_exceeded_pct = F.when(F.col(score) > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    max_exceeded_pct = F.least(F.greatest(max_exceeded_pct, F.lit(0)), F.lit(99)).alias(
        "passed"
    )
    thresholds = F.expr("explode(sequence(1, 99)) AS threshold_pct")
    totals_df = (
        frame.groupBy(max_exceeded_pct)
        .agg(*_label_counts(label, F.lit(1)))
        .select("*", thresholds)
        .groupBy("threshold_pct")
        .agg(
            F.expr("sum(if(passed >= threshold_pct, positive, 0)) AS tp"),
            F.expr("sum(if(passed >= threshold_pct, negative, 0)) AS fp"),
            F.expr("sum(if(passed < threshold_pct, positive, 0)) AS fn"),
            F.expr("sum(if(passed < threshold_pct, negative, 0)) AS tn"),
        )
    )
    thresholds_df = frame.sparkSession.range(1).select(thresholds)
    return fill_missing_groups(
        totals_df, thresholds_df, ["tp", "fp", "fn", "tn"]
    ).withColumns(
        {
            "recall": safe_divide("tp", F.expr("tp + fn")),
            "false_positive_rate": safe_divide("fp", F.expr("fp + tn")),
            "precision": safe_divide("tp", F.expr("tp + fp")),
        }
    )


def band_calibration(frame: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """Compute the mean score and observed positive rate for each published probability band."""
    totals_df = frame.groupBy(probability_band(F.col(score)).alias("yield_bucket")).agg(
        F.count("*").alias("n_rows"),
        F.sum(label).alias("n_yields"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("actual_rate"),
    )
    bands_df = values_to_dataframe(
        frame.sparkSession, "yield_bucket", PROBABILITY_BANDS
    )
    return fill_missing_groups(totals_df, bands_df, ["n_rows", "n_yields"])


def score_density(frame: DataFrame, score: str, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid, with Scott's bandwidth.

    Scans ``frame`` twice. Each distinct score contributes only to grid points within the kernel
    radius, which shrinks as the data grows. Returns no rows for fewer than two distinct scores.
    """
    n, stddev, min_score, max_score = frame.agg(
        F.count(score), F.stddev_samp(score), F.min(score), F.max(score)
    ).first()
    if min_score == max_score or not stddev:
        return frame.sparkSession.createDataFrame(
            [], "point int, x double, density double"
        )
    bandwidth = stddev * n**-0.2
    start = min_score - 3 * bandwidth
    step = (max_score + 3 * bandwidth - start) / (num_points - 1)

    y_score = F.col(score)
    x = start + F.col("point") * step
    centre = (y_score - start) / step
    radius = _KERNEL_RADIUS * bandwidth / step
    first_point = F.greatest(F.floor(centre - radius), F.lit(0)).cast("int")
    last_point = F.least(F.ceil(centre + radius), F.lit(num_points - 1)).cast("int")
    z = (x - y_score) / bandwidth
    kernel_sums_df = (
        frame.filter(y_score.isNotNull())
        .groupBy(score)
        .count()
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .groupBy("point")
        .agg(F.sum(F.col("count") * F.exp(-0.5 * z * z)).alias("mass"))
    )
    grid_df = frame.sparkSession.range(num_points).selectExpr("int(id) AS point")
    density = F.col("mass") / float(n * bandwidth * np.sqrt(2 * np.pi))
    return fill_missing_groups(kernel_sums_df, grid_df, ["mass"]).select(
        "point", x.alias("x"), density.alias("density")
    )
