"""Profiling and report aggregates over the raw and feature tables.

Each report is one aggregate: partial aggregation runs map-side, so only one
small row per group and input split crosses the shuffle, however skewed the
grouping key. Sorted reports add the group key as a tie-break so the order is
fully determined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.functions import columns as C
from oncoframe.operators.features import age_group


def row_count(df: DataFrame, out: str = "total_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(out))


def distribution(df: DataFrame, col: str = spec.LABEL_COL, with_pct: bool = True) -> DataFrame:
    """Rows per value (NULL is a group) with its share of all rows, largest first.

    The grand total is a window over the already-aggregated groups, one row per
    distinct value, so the raw table is scanned once.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if with_pct:
        total = F.sum("count").over(_whole())
        counts = counts.withColumn(
            "pct", C.round_half_up(F.col("count") * F.lit(100.0) / total, 2))
    return counts.orderBy(F.col("count").desc(), F.col(col).asc_nulls_first())


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def null_profile(df: DataFrame, cols: Sequence[tuple[str, str]]) -> DataFrame:
    """One row of NULL counts, one column per (source column, output name)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(out) for c, out in cols])


def numeric_summary(df: DataFrame, stats: Sequence[tuple[str, str, str, int | None]]) -> DataFrame:
    """One row of ``(kind, column, output, digits)`` statistics; means are rounded."""
    exprs = []
    for kind, c, out, digits in stats:
        e = {"avg": F.avg, "min": F.min, "max": F.max}[kind](c)
        if digits is not None:
            e = C.round_half_up(e, digits)
        exprs.append(e.alias(out))
    return df.agg(*exprs)


def cross_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per occurring combination, ordered by the columns, NULL first."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
              .orderBy(*[F.col(c).asc_nulls_first() for c in cols]))


def bucket_counts(df: DataFrame, col: str = "age") -> DataFrame:
    """Rows per age group, largest first, ties by group name."""
    return (df.groupBy(age_group(col).alias("age_group"))
              .agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.col("count").desc(), F.col("age_group").asc()))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = (spec.KEY_COL,)) -> DataFrame:
    """Keys held by more than one row, with ``occurrences``; NULL counts as one key."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def group_means(df: DataFrame, by: str, means: Iterable[tuple[str, str, int]],
                count_as: str | None = None, order_by: str | None = None) -> DataFrame:
    """Per group: rounded means (NULLs skipped) and optionally the row count.

    With ``order_by`` the rows are sorted by that output descending, ties by the
    group key ascending.
    """
    exprs = [C.round_half_up(F.avg(c), d).alias(out) for c, out, d in means]
    if count_as:
        exprs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(by).agg(*exprs)
    if order_by:
        out = out.orderBy(F.col(order_by).desc_nulls_last(), F.col(by).asc())
    return out


def feature_summary(features: DataFrame) -> DataFrame:
    """Average derived sums (2 places) and the number of senior rows."""
    return features.agg(
        C.round_half_up(F.avg("lifestyle_burden"), 2).alias("avg_lifestyle_burden"),
        C.round_half_up(F.avg("protective_score"), 2).alias("avg_protective_score"),
        C.round_half_up(F.avg("env_exposure"), 2).alias("avg_env_exposure"),
        F.count_if(F.col("is_senior") == 1).cast("long").alias("senior_patients"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def head(df: DataFrame, order: str = spec.ORDER_COL, limit: int = 20) -> DataFrame:
    """First ``limit`` rows by ``order``; a negative limit means every row.

    A non-negative limit plans as TakeOrderedAndProject: each split keeps its
    own top rows, so only ``limit`` rows per split cross the network.
    """
    ordered = df.orderBy(F.col(order).asc())
    return ordered if limit < 0 else ordered.limit(limit)


def raw_profile(raw: DataFrame, label: str = spec.LABEL_COL, key: str = spec.KEY_COL) -> DataFrame:
    """Every raw-table profile as one long table ``(report, group_key, metric, value)``.

    Three scans instead of eight: one global aggregate (row count, NULL counts,
    numeric summary), one grouping-sets aggregate for the low-cardinality
    breakdowns (label, label x gender, age group, risk level) and one for
    duplicate keys. Partial aggregation keeps each shuffle to one row per
    group and input split.
    """
    nulls = (("patient_id", "null_patient_id"), ("cancer_type", "null_cancer_type"),
             ("age", "null_age"), ("gender", "null_gender"), ("smoking", "null_smoking"),
             ("bmi", "null_bmi"), ("overall_risk_score", "null_risk_score"))
    stats = (("avg", "age", "avg_age", 2), ("min", "age", "min_age", None),
             ("max", "age", "max_age", None), ("avg", "bmi", "avg_bmi", 2),
             ("avg", "overall_risk_score", "avg_risk_score", 4), ("avg", "smoking", "avg_smoking", 2))
    g = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                *[F.count_if(F.col(c).isNull()).alias(o) for c, o in nulls],
                *[(C.round_half_up(F.avg(c), d) if k == "avg" else {"min": F.min, "max": F.max}[k](c))
                  .alias(o) for k, c, o, d in stats])
    metrics = ["total_rows"] + [o for _, o in nulls] + [o for _, _, o, _ in stats]
    overall = g.select(F.inline(F.array(*[
        F.struct(F.lit("overall" if m == "total_rows" else ("null_profile" if m.startswith("null_")
                                                             else "numeric_summary")).alias("report"),
                 F.lit(None).cast("string").alias("group_key"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value")) for m in metrics])))
    with_group = raw.select(label, "gender", "risk_level", age_group("age").alias("age_group"))
    sets = with_group.groupingSets(
        [[label], [label, "gender"], ["age_group"], ["risk_level"]],
        label, "gender", "age_group", "risk_level").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid"))
    total = F.sum(F.when(F.col("report") == "label_distribution", F.col("count"))).over(_whole())
    grouped = sets.select(
        F.when(F.col("gid") == 0b0111, "label_distribution").when(F.col("gid") == 0b0011, "label_gender")
         .when(F.col("gid") == 0b1101, "age_group").otherwise("risk_level").alias("report"),
        F.when(F.col("gid") == 0b0111, F.col(label))
         .when(F.col("gid") == 0b0011, F.concat_ws("|", F.coalesce(F.col(label), F.lit("<NULL>")),
                                                   F.coalesce(F.col("gender").cast("string"),
                                                              F.lit("<NULL>"))))
         .when(F.col("gid") == 0b1101, F.col("age_group")).otherwise(F.col("risk_level"))
        .alias("group_key"), "count")
    grouped = grouped.withColumn("pct", C.round_half_up(F.col("count") * F.lit(100.0) / total, 2))
    breakdowns = grouped.select("report", "group_key", F.inline(F.array(
        F.struct(F.lit("count").alias("metric"), F.col("count").cast("double").alias("value")),
        F.struct(F.lit("pct").alias("metric"), F.col("pct").alias("value")))))
    breakdowns = breakdowns.where((F.col("metric") == "count") | (F.col("report") == "label_distribution"))
    dups = duplicate_keys(raw, [key]).select(
        F.lit("duplicate_keys").alias("report"), F.col(key).cast("string").alias("group_key"),
        F.lit("occurrences").alias("metric"), F.col("occurrences").cast("double").alias("value"))
    return overall.unionByName(breakdowns).unionByName(dups)
