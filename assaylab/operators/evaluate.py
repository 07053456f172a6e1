"""Classification metrics of prediction tables, grouped by any keys.

Counts are four ``count_if`` in one aggregate.  The exact ROC area ranks the
scores within each group over tie groups, as the probe screening does, so
no pair of rows is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.stats import safe_ratio

RATE_METRICS = ("accuracy", "sensitivity", "specificity", "precision", "recall")
CV_METRICS = RATE_METRICS + ("roc_auc",)


def confusion(pred: DataFrame, keys: list[str], y: str = "y", p: str = "y_pred") -> DataFrame:
    """``tn, fp, fn, tp`` per group; all four always present."""
    yc, pc = F.col(y), F.col(p)
    return pred.groupBy(*keys).agg(
        F.count_if((yc == 0) & (pc == 0)).alias("tn"), F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"), F.count_if((yc == 1) & (pc == 1)).alias("tp"))


def rates(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, sensitivity, specificity, precision, recall; 0 on an empty denominator."""
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return counts.select(
        *keys, "tn", "fp", "fn", "tp",
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        safe_ratio(tp, tp + fn).alias("sensitivity"),
        safe_ratio(tn, tn + fp).alias("specificity"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"))


def exact_auc(pred: DataFrame, keys: list[str], y: str = "y", score: str = "y_pred_prob") -> DataFrame:
    """ROC area per group with ties counting one half; NULL when a group holds one class."""
    ties = pred.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("t"),
                                          F.sum(F.col(y).cast("long")).alias("t1"))
    w = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ties.withColumn("below", F.sum("t").over(w) - F.col("t"))
    avg_rank = F.col("below") + (F.col("t") + 1.0) / 2.0
    g = ranked.groupBy(*keys).agg(F.sum("t").alias("n"), F.sum("t1").alias("n1"),
                                  F.sum(F.col("t1") * avg_rank).alias("r1"))
    n1 = F.col("n1").cast("double")
    n0 = (F.col("n") - F.col("n1")).cast("double")
    u = F.col("r1") - n1 * (n1 + 1.0) / 2.0
    return g.select(*keys, F.when((n1 > 0) & (n0 > 0), u / (n1 * n0)).alias("roc_auc"))


def metric_rows(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Long ``(keys..., metric, value)`` with the five rates and the exact ROC area."""
    r = rates(confusion(pred, keys), keys).join(exact_auc(pred, keys), keys, "left")
    return r.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in CV_METRICS
    ])).alias("mv")).select(*keys, "mv.metric", "mv.value")
