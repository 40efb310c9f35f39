"""Binary classification metrics, computed from a DataFrame with ``label`` (0 or 1) and ``probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    when,
)

from sluicebox.functions.numbers import safe_divide

DECISION_THRESHOLD = 0.5
_MIN_PROBABILITY = 1e-7
_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def predicted_class(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 where the probability is strictly above the threshold, else 0."""
    return (col("probability") > threshold).cast("int")


def evaluate(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, accuracy and log loss. The other reports derive from this small table."""
    label = col("label") == 1
    predicted = predicted_class() == 1
    clipped = least(
        greatest("probability", lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_if(predicted & label).alias("true_positives"),
        count_if(predicted & ~label).alias("false_positives"),
        count_if(~predicted & ~label).alias("true_negatives"),
        count_if(~predicted & label).alias("false_negatives"),
        avg((predicted == label).cast("int")).alias("accuracy"),
        avg(-log(when(label, clipped).otherwise(1 - clipped))).alias("log_loss"),
    )


def per_class_metrics(
    evaluation_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support, prediction counts, precision, recall and F1 per label from the output of ``evaluate``."""
    per_label_sql = """stack(2,
        0, true_negatives + false_positives, true_negatives + false_negatives, true_negatives,
        1, true_positives + false_negatives, true_positives + false_positives, true_positives
    ) AS (label, support, predicted, correct)"""
    scores = (
        safe_divide("correct", "predicted"),
        safe_divide("correct", "support"),
        safe_divide(col("correct") * 2, col("predicted") + col("support")),
    )
    return evaluation_df.selectExpr(*group_cols, per_label_sql).withColumns(
        dict(zip(_METRIC_COLUMNS, scores))
    )


def class_report(evaluation_df: DataFrame) -> DataFrame:
    """Build report rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg' from the output of ``evaluate``."""
    # Every report row is a weighted mean over the labels. Accuracy is the mean recall, weighted by support.
    scores_sql = ", ".join(_METRIC_COLUMNS)
    report_rows_sql = f"""stack(4,
        string(label), 1L, {scores_sql},
        'accuracy', support, recall_score, recall_score, recall_score,
        'macro avg', 1L, {scores_sql},
        'weighted avg', support, {scores_sql}
    ) AS (report_line, weight, {scores_sql})"""
    means = [
        safe_divide(F.sum(col(name) * col("weight")), F.sum("weight")).alias(name)
        for name in _METRIC_COLUMNS
    ]
    stacked_df = per_class_metrics(evaluation_df).selectExpr("support", report_rows_sql)
    return stacked_df.groupBy("report_line").agg(
        *means, F.sum("support").alias("support")
    )
