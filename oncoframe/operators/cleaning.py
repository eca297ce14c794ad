"""Cleaning operators: keep-first dedup, label and range filters, clamping, encoding.

The steps run in a fixed order and the order is observable: dedup runs first,
so a patient whose first record is invalid disappears even when a later record
would pass (the later record is a duplicate, not a replacement).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.functions import columns as C


def _list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def dedup_first(df: DataFrame, keys: Sequence[str] | str = spec.KEY_COL,
                order: Sequence[str] | str = spec.ORDER_COL) -> DataFrame:
    """Keep the row with the lowest ``order`` per key; NULL keys form one group.

    ``row_number() == 1`` is planned with a partial WindowGroupLimit before the
    shuffle, so every map task forwards at most one row per key: a placeholder
    key holding a third of the table costs one row per input split, not a
    third of the table in one reducer.
    """
    w = Window.partitionBy(*_list(keys)).orderBy(*[F.col(c).asc() for c in _list(order)])
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1).drop("_first_rank"))


def first_flag(df: DataFrame, keys: Sequence[str] = (spec.KEY_COL),
               order: str = spec.ORDER_COL, out: str = "is_first") -> DataFrame:
    """Mark the first row per key instead of dropping the others.

    Used where every row has to stay (removed-row reports, the funnel). The
    per-key minimum is a partial/final hash aggregate, and it is joined back on
    the unique order column, so no reducer sees a hot key's rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    firsts = (df.groupBy(*keys).agg(F.min(order).alias(order))
                .select(F.col(order), F.lit(True).alias(out)))
    return (df.join(firsts, on=order, how="left")
              .withColumn(out, F.coalesce(F.col(out), F.lit(False))))


def drop_blank(df: DataFrame, col: str = spec.LABEL_COL) -> DataFrame:
    """Drop rows whose value is NULL or only U+0020 spaces; kept values are untouched."""
    return df.where(~C.is_blank(col))


def drop_out_of_range(df: DataFrame, bounds=spec.RANGE_BOUNDS) -> DataFrame:
    """Keep rows whose values lie in their inclusive bounds; NULL values are kept."""
    cond = None
    for c, lo, hi in bounds:
        k = C.in_range_or_null(c, lo, hi)
        cond = k if cond is None else cond & k
    return df.where(cond)


def clamp(df: DataFrame, cols: Iterable[str] = spec.CLAMPED_SCORES,
          lo=spec.SCORE_RANGE[0], hi=spec.SCORE_RANGE[1]) -> DataFrame:
    """Cap the columns to [lo, hi] in place; NULL stays NULL."""
    return df.withColumns({c: C.clamp(c, lo, hi).cast(df.schema[c].dataType) for c in cols})


def encode_ordinal(df: DataFrame, col: str = "risk_level", levels=spec.RISK_LEVELS,
                   out: str = "risk_level_encoded") -> DataFrame:
    """Add the ordinal code of a text column (ASCII case folded, not trimmed)."""
    return df.withColumn(out, C.encode_levels(col, levels))


def clean_records(raw: DataFrame, key: str = spec.KEY_COL,
                  order: Sequence[str] | str = spec.ORDER_COL,
                  label: str = spec.LABEL_COL) -> DataFrame:
    """Dedup, then drop blank labels, then impossible ages and BMIs, then clamp and encode."""
    out = dedup_first(raw, [key], order)
    out = drop_blank(out, label)
    out = drop_out_of_range(out)
    out = clamp(out)
    return encode_ordinal(out)


def removal_rule(df: DataFrame, first_col: str = "is_first", label: str = spec.LABEL_COL) -> Column:
    """The first cleaning rule that removes a row, NULL when the row survives."""
    (age, alo, ahi), (bmi, blo, bhi) = spec.RANGE_BOUNDS
    return (F.when(~F.col(first_col), F.lit("duplicate_key"))
             .when(C.is_blank(label), F.lit("blank_label"))
             .when(~C.in_range_or_null(age, alo, ahi), F.lit("age_out_of_range"))
             .when(~C.in_range_or_null(bmi, blo, bhi), F.lit("bmi_out_of_range")))


def removed_rows(raw: DataFrame, key: str = spec.KEY_COL, order: str = spec.ORDER_COL) -> DataFrame:
    """Every raw row that cleaning removes, with the first rule that removes it."""
    flagged = first_flag(raw.select(order, key, spec.LABEL_COL, "age", "bmi"), [key], order)
    return (flagged.withColumn("rule", removal_rule(flagged))
                   .where(F.col("rule").isNotNull())
                   .select(order, key, "rule"))


def cleaning_funnel(raw: DataFrame, key: str = spec.KEY_COL, order: str = spec.ORDER_COL) -> DataFrame:
    """Rows left after each cleaning step, in step order, from one aggregate pass."""
    flagged = first_flag(raw.select(order, key, spec.LABEL_COL, "age", "bmi"), [key], order)
    (age, alo, ahi), (bmi, blo, bhi) = spec.RANGE_BOUNDS
    dedup = F.col("is_first")
    label = dedup & ~C.is_blank(spec.LABEL_COL)
    age_ok = label & C.in_range_or_null(age, alo, ahi)
    bmi_ok = age_ok & C.in_range_or_null(bmi, blo, bhi)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(dedup).alias("dedup"),
        F.count_if(label).alias("label"), F.count_if(age_ok).alias("age"),
        F.count_if(bmi_ok).alias("bmi"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("step_order"), F.lit(name).alias("step"),
                 F.col(name).cast("long").alias("rows"))
        for i, name in enumerate(["raw", "dedup", "label", "age", "bmi"], start=1)])))
