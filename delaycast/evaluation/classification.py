"""Metrics for predicted classes and scores, computed from pre-aggregated counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    log,
    max_by,
    struct,
    when,
)

from delaycast.functions.numbers import ratio_or_zero
from delaycast.operators.ordering import scan_in_order, sum_after, sum_before
from delaycast.operators.reshaping import with_totals


def class_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    classes: Sequence[object],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each true class's confusion counts, precision, recall and F1, plus overall metrics.

    ``log_loss`` estimates a row's probability as the relative frequency of its true class among
    all rows with the same prediction.
    """
    count = col("count")
    is_correct = col(label) == col(prediction)
    cells = df.groupBy(*by, label, prediction).count()
    cells = cells.withColumn(
        "predicted", F.sum(count).over(Window.partitionBy(*by, prediction))
    )

    def sum_if(condition: Column, value: Column = count) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    tp = sum_if(is_correct)
    predicted = sum_if(is_correct, col("predicted"))
    support = F.sum(count)
    per_class = cells.groupBy(*by, label).agg(
        *(sum_if(col(prediction) == name).alias(f"as_{name}") for name in classes),
        ratio_or_zero(tp, predicted).alias("class_precision"),
        (tp / support).alias("class_recall"),
        (2 * tp / (predicted + support)).alias("class_f1"),
        tp.alias("hits"),
        support.alias("size"),
        F.sum(count * log(col("predicted") / count)).alias("surprise"),
    )
    return with_totals(
        per_class,
        by,
        accuracy=expr("sum(hits) / sum(size)"),
        weighted_f1=expr("sum(class_f1 * size) / sum(size)"),
        log_loss=expr("sum(surprise) / sum(size)"),
    ).drop("hits", "size", "surprise")


def score_curves(
    df: DataFrame, score: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC and precision-recall curves, their AUCs and the threshold with the best F1.

    A row is predicted positive if its score is at least ``threshold``. Every distinct score is
    used as a threshold, without binning.
    """
    score_counts = df.groupBy(*by, col(score).alias("threshold")).agg(
        count_if(is_positive).alias("hits"), count_if(~is_positive).alias("alarms")
    )
    cumulative_counts = scan_in_order(
        score_counts,
        by,
        ["threshold"],
        hits_above=sum_after("hits"),
        alarms_above=sum_after("alarms"),
        hits_below=sum_before("hits"),
        alarms_below=sum_before("alarms"),
    )
    tp = expr("hits + hits_above")
    fp = expr("alarms + alarms_above")
    positives = tp + col("hits_below")
    negatives = fp + col("alarms_below")
    precision = tp / (tp + fp)
    precision_above = coalesce(
        expr("try_divide(hits_above, hits_above + alarms_above)"), precision
    )
    mean_recall = ratio_or_zero((tp + col("hits_above")) / 2, positives)
    curve_points = cumulative_counts.select(
        *by,
        "threshold",
        ratio_or_zero(tp, positives).alias("true_rate"),
        ratio_or_zero(fp, negatives).alias("false_rate"),
        precision.alias("hit_precision"),
        (2 * tp / (tp + fp + positives)).alias("f1"),
        (ratio_or_zero("alarms", negatives) * mean_recall).alias("roc_strip"),
        (ratio_or_zero("hits", positives) * (precision + precision_above) / 2).alias(
            "pr_strip"
        ),
    )
    curves = with_totals(
        curve_points,
        by,
        best=max_by("threshold", struct("f1", "threshold")),
        roc_area=expr(
            "sum(roc_strip) + (1 - max(false_rate)) * (1 + max(true_rate)) / 2"
        ),
        pr_area=F.sum("pr_strip"),
    )
    return curves.withColumn("best", expr("threshold = best")).drop(
        "roc_strip", "pr_strip"
    )
