"""Evaluation: confusion counts, accuracy, per-label and weighted metrics, RMSE.

All classification metrics derive from one small aggregate, the confusion
counts (one row per true and predicted label pair), so the scored rows are
read once however many metrics are reported. A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return (scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def stored_confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts computed once and held as a small local frame.

    The counts have one row per label pair, so collecting them is bounded;
    every metric derived from them then costs no further pass over the rows.
    """
    conf = confusion_counts(scored, label, prediction)
    rows = conf.collect()
    return scored.sparkSession.createDataFrame(rows, conf.schema)


def accuracy(confusion: DataFrame) -> DataFrame:
    """One row: total, correct and their ratio."""
    agg = confusion.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)),
                   F.lit(0)).cast("bigint").alias("correct"))
    return agg.select("total", "correct", _ratio(F.col("correct"), F.col("total")).alias("accuracy"))


def per_label_metrics(confusion: DataFrame) -> DataFrame:
    """Per true label: support, precision, recall and F1."""
    truth = confusion.groupBy("label").agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"))
    predicted = (confusion.groupBy(F.col("prediction").alias("label"))
                 .agg(F.sum("rows").alias("predicted")))
    m = truth.join(predicted, "label", "left").fillna(0, subset=["predicted"])
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    return (m.select("label", F.col("support").cast("bigint").alias("support"),
                     precision.alias("precision"), recall.alias("recall"))
            .withColumn("f1", F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
                        .otherwise(2 * F.col("precision") * F.col("recall")
                                   / (F.col("precision") + F.col("recall")))))


def weighted_metrics(per_label: DataFrame) -> DataFrame:
    """Support-weighted means of precision, recall and F1 (one row)."""
    total = F.sum("support")
    return per_label.agg(*[
        _ratio(F.sum(F.col(x) * F.col("support")), total).alias(f"weighted_{x}")
        for x in ("precision", "recall", "f1")])


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n and the root mean squared error (NULL when n is 0)."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def classification_report(model: str, scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Long metrics table for one classifier: (model, label, metric, value)."""
    conf = stored_confusion(scored, label, prediction)
    acc = accuracy(conf)
    per = per_label_metrics(conf)
    wtd = weighted_metrics(per)
    null_label = F.lit(None).cast("double")
    rows = [acc.select(F.lit(model).alias("model"), null_label.alias("label"),
                       F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))]
    for x in ("precision", "recall", "f1"):
        rows.append(wtd.select(F.lit(model).alias("model"), null_label.alias("label"),
                               F.lit(f"weighted_{x}").alias("metric"),
                               F.col(f"weighted_{x}").alias("value")))
        rows.append(per.select(F.lit(model).alias("model"), F.col("label").cast("double").alias("label"),
                               F.lit(x).alias("metric"), F.col(x).alias("value")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def regression_report(model: str, scored: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Long metrics table for one regressor: its RMSE."""
    return rmse(scored, label, prediction).select(
        F.lit(model).alias("model"), F.lit(None).cast("double").alias("label"),
        F.lit("rmse").alias("metric"), F.col("rmse").alias("value"))


def balanced_accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Mean of the per-label recalls (one driver-side number)."""
    per = per_label_metrics(confusion_counts(scored, label, prediction)).collect()
    return sum(r["recall"] for r in per) / len(per) if per else 0.0
