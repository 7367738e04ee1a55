"""Classifier quality: confusion matrix, per-class report, exact ROC AUC and curve.

Scores are ranked without a global sort: distinct scores fall into equal-width
range buckets, each bucket is ordered on its own task, and bucket totals
(a few hundred rows) give the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

SCORE_BUCKETS = 256


def confusion_matrix(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Four rows (actual, predicted, rows) for 0/1 x 0/1, zero-filled."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "actual int, predicted int")
    counts = (scored.select(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted"))
              .groupBy("actual", "predicted").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    return (grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
            .orderBy("actual", "predicted"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted means; 0/0 is 0."""
    c = confusion.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("rows"))
                              .otherwise(0)).cast("double").alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])

    def safe(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    p0, r0 = safe(F.col("c00"), F.col("c00") + F.col("c10")), safe(F.col("c00"), F.col("c00") + F.col("c01"))
    p1, r1 = safe(F.col("c11"), F.col("c11") + F.col("c01")), safe(F.col("c11"), F.col("c11") + F.col("c10"))
    per = c.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                   (F.col("c00") + F.col("c01")).alias("s0"), (F.col("c10") + F.col("c11")).alias("s1"))
    per = per.withColumns({"f0": safe(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
                           "f1": safe(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
                           "s": F.col("s0") + F.col("s1")})

    def wavg(a, b):
        return safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("s"))

    def row(label, precision, recall, f1, support):
        return F.struct(F.lit(label).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("s")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("s")))
    return per.select(F.inline(rows)).select("label", "precision", "recall", "f1",
                                             F.col("support").cast("long").alias("support"))


def score_cumulatives(scored: DataFrame, score: str, actual: str) -> DataFrame:
    """Per distinct score: pos, neg, and the negatives below and positives/negatives at or above it."""
    per = (scored.select(F.col(score).alias("s"), F.col(actual).cast("int").alias("y"))
           .where(F.col("y").isNotNull())
           .groupBy("s").agg(F.sum("y").cast("long").alias("pos"),
                             F.sum(1 - F.col("y")).cast("long").alias("neg"))
           # These are read several times, and rows may be costly to score.  A filter on the score set before this would score them twice.
           .checkpoint().where("s is not null"))
    lo, hi = per.agg(F.min("s")).scalar(), per.agg(F.max("s")).scalar()
    b = (F.floor((F.col("s") - lo) / ((hi - lo) / SCORE_BUCKETS))).cast("int")
    per = per.withColumn("b", F.when(hi > lo, F.least(b, F.lit(SCORE_BUCKETS - 1))).otherwise(0))
    totals = per.groupBy("b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("b", F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"))
    inside = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per.join(F.broadcast(offsets), "b")
              .withColumn("pos_below", F.col("op") + F.coalesce(F.sum("pos").over(inside), F.lit(0)))
              .withColumn("neg_below", F.col("on") + F.coalesce(F.sum("neg").over(inside), F.lit(0))))
    total_pos, total_neg = per.agg(F.sum("pos")).scalar(), per.agg(F.sum("neg")).scalar()
    return (ranked.withColumns({"P": total_pos, "N": total_neg})
            .select("s", "pos", "neg", "neg_below", "P", "N",
                    (F.col("P") - F.col("pos_below")).alias("pos_at_or_above"),
                    (F.col("N") - F.col("neg_below")).alias("neg_at_or_above")))


def roc_auc(scored: DataFrame, score: str, actual: str) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half; null unless both classes occur."""
    cum = score_cumulatives(scored, score, actual)
    return cum.agg(
        F.try_divide(F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)),
                     F.first("P").cast("double") * F.first("N")).alias("roc_auc"))


def roc_curve(scored: DataFrame, score: str, actual: str) -> DataFrame:
    """(threshold, fpr, tpr) for each distinct score, predicting 1 at or above it."""
    cum = score_cumulatives(scored, score, actual)
    return cum.select(F.col("s").alias("threshold"),
                      F.try_divide("neg_at_or_above", "N").alias("fpr"),
                      F.try_divide("pos_at_or_above", "P").alias("tpr"))
