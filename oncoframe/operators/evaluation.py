"""Multiclass evaluation over labelled predictions, grouped by any key (e.g. model version).

Every metric is computed from aggregates: the confusion counts per
(group, actual, predicted) and, for ROC-AUC, positive and negative counts per
(group, class, score). Only those small tables are windowed or joined, so the
prediction rows themselves are scanned once and never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoframe.functions import columns as C


def confusion_counts(pred: DataFrame, group: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """Counts per (group, actual, predicted) over the K x K grid of the group's classes.

    A group's classes are the distinct labels among its actual and predicted
    values; pairs that never occur get count 0.
    """
    g = list(group)
    counts = pred.groupBy(*g, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    classes = (counts.select(*g, F.col("actual").alias("cls"))
               .union(counts.select(*g, F.col("predicted").alias("cls"))).distinct())
    grid = (classes.withColumnRenamed("cls", "actual")
            .join(classes.withColumnRenamed("cls", "predicted"), on=g))
    return (grid.join(counts, on=g + ["actual", "predicted"], how="left")
                .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))


def per_class(confusion: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per (group, class) from a full confusion grid."""
    g = list(group)
    by_actual = confusion.groupBy(*g, F.col("actual").alias("cls")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"))
    by_pred = confusion.groupBy(*g, F.col("predicted").alias("cls")).agg(
        F.sum("count").alias("predicted_n"))
    m = by_actual.join(by_pred, on=g + ["cls"])
    p = C.safe_div(F.col("tp"), F.col("predicted_n"))
    r = C.safe_div(F.col("tp"), F.col("support"))
    return (m.withColumn("precision", p).withColumn("recall", r)
             .withColumn("f1", C.safe_div(2 * F.col("precision") * F.col("recall"),
                                          F.col("precision") + F.col("recall")))
             .select(*g, "cls", "precision", "recall", "f1", F.col("support").cast("long"), "tp"))


def summary(per_cls: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows, correct, accuracy and support-weighted F1 per group (unrounded)."""
    g = list(group)
    return per_cls.groupBy(*g).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"))


def report(per_cls: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class rows plus 'macro avg' and 'weighted avg' rows, support = the group's rows."""
    g = list(group)
    classes = per_cls.select(*g, F.col("cls").alias("class"), "precision", "recall", "f1", "support")
    n = F.sum("support")
    macro = per_cls.groupBy(*g).agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.alias("support"))
    weighted = per_cls.groupBy(*g).agg(
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"), n.alias("support"))
    return classes.unionByName(macro).unionByName(weighted)


def class_scores(pred: DataFrame, group: Sequence[str], actual: str, probabilities: str,
                 class_names: Sequence[str]) -> DataFrame:
    """One row per (prediction, class): the class name, its score and whether it is the actual class."""
    names = F.array(*[F.lit(c) for c in class_names])
    exploded = pred.select(*group, F.col(actual).alias("_actual"),
                           F.posexplode(probabilities).alias("_pos", "score"))
    return exploded.select(*group, F.element_at(names, F.col("_pos") + 1).alias("cls"), "score",
                           (F.col("_actual") == F.element_at(names, F.col("_pos") + 1)).alias("is_pos"))


def _auc_weighted(per_class_auc: DataFrame, group: Sequence[str]) -> DataFrame:
    """Mean AUC over the classes with rows on both sides; NULL for a group that has none."""
    positives = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("P"))
    return per_class_auc.groupBy(*group).agg(
        F.try_divide(F.sum(F.col("auc") * positives), F.sum(positives)).alias("roc_auc_ovr"))


def roc_auc_exact(scores: DataFrame, group: Sequence[str], buckets: int = 1 << 20) -> DataFrame:
    """Exact one-vs-rest AUC per (group, class), ties counting half, and the positive-weighted mean.

    AUC_c = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N).
    The running count neg(< s) is split in two so no single task holds a whole
    class: scores are first pre-aggregated to one row per distinct value, cut
    into ``buckets`` value ranges whose negative totals give each range's
    offset (a window over at most ``buckets`` rows per class), and the
    running sum inside a range is a window partitioned by that range. Ranges
    are equal steps of sqrt(sqrt(score)), which keeps the order of scores and
    spreads the many tiny probabilities a confident model produces over many
    ranges; ``buckets`` should be a power of two.
    Returns (per-class table, weighted table).
    """
    g = list(group) + ["cls"]
    by_score = scores.groupBy(*g, "score").agg(
        F.count_if(F.col("is_pos")).alias("pos"), F.count_if(~F.col("is_pos")).alias("neg"))
    # sqrt is correctly rounded, hence monotone; scaling by a power of two is exact.
    spread = F.sqrt(F.sqrt(F.greatest(F.col("score"), F.lit(0.0))))
    bucket = F.least(F.greatest(F.floor(spread * buckets), F.lit(0)), F.lit(buckets - 1))
    by_score = by_score.withColumn("bucket", bucket.cast("long"))
    offsets = (by_score.groupBy(*g, "bucket").agg(F.sum("neg").alias("bneg"))
               .withColumn("offset", F.coalesce(F.sum("bneg").over(
                   Window.partitionBy(*g).orderBy("bucket")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*g, "bucket", "offset"))
    inner = Window.partitionBy(*g, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    contrib = (by_score.join(offsets, on=g + ["bucket"])
               .withColumn("below", F.col("offset") + F.coalesce(F.sum("neg").over(inner), F.lit(0)))
               .withColumn("c", F.col("pos") * (F.col("below") + F.col("neg") * 0.5)))
    per_cls = contrib.groupBy(*g).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("c").alias("pairs"))
    per_cls = per_cls.withColumn("auc", F.try_divide(F.col("pairs"), F.col("P") * F.col("N")))
    return per_cls, _auc_weighted(per_cls, group)


def roc_auc_binned(scores: DataFrame, group: Sequence[str], bins: int = 10000) -> DataFrame:
    """Approximate AUC: scores grouped into ``bins`` equal-width bins, ties within a bin half.

    One aggregate to at most ``bins`` rows per (group, class), then a running
    sum over those rows; the error is at most half the share of
    positive-negative pairs that fall in the same bin.
    """
    g = list(group) + ["cls"]
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("long")
    by_bin = scores.groupBy(*g, b.alias("bin")).agg(
        F.count_if(F.col("is_pos")).alias("pos"), F.count_if(~F.col("is_pos")).alias("neg"))
    w = Window.partitionBy(*g).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    contrib = by_bin.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0))) \
        .withColumn("c", F.col("pos") * (F.col("below") + F.col("neg") * 0.5))
    per_cls = contrib.groupBy(*g).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("c").alias("pairs"))
    per_cls = per_cls.withColumn("auc", F.try_divide(F.col("pairs"), F.col("P") * F.col("N")))
    return _auc_weighted(per_cls, group)


def ranked_classes(probabilities: str, class_names: Sequence[str]) -> Column:
    """Array of (rank, class_name, probability), highest probability first, ties by class order.

    Sorting inside the row (no shuffle): structs compare field by field, so
    (-probability, position) gives the required order.
    """
    names = F.array(*[F.lit(c) for c in class_names])
    keyed = F.transform(F.col(probabilities), lambda p, i: F.struct(
        (-p).alias("neg_p"), i.alias("pos"), p.alias("probability"),
        F.element_at(names, i + 1).alias("class_name")))
    ordered = F.array_sort(keyed)
    return F.transform(ordered, lambda s, i: F.struct(
        (i + 1).cast("int").alias("rank"), s["class_name"].alias("class_name"),
        s["probability"].alias("probability")))
