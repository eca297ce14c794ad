"""Running totals and previous rows over large orders, without one task that holds a whole order.

Both cut the order into ranges, work within each range, and carry one small row per range on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncoframe.sources.store import checkpointed

#: Ranges for each doubling of the absolute value.
STEPS = 64


def value_range(value: str):
    """The number of a value's range: ranges follow the values' order and widen with their size."""
    v = F.col(value).cast("double")
    return F.floor(F.signum(v) * F.log2(1 + F.abs(v) * 1024) * STEPS)


def running_totals(counts: DataFrame, group: Sequence[str], value: str, totals: Sequence[str]) -> DataFrame:
    """Each row's ``totals`` become sums over the group's rows with values up to its own.

    ``counts`` has one row per group and distinct value. NULL groups are groups of their own.
    """
    ranged = checkpointed(counts.withColumn("_range", value_range(value)))
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")) for g in group] + [F.col(g).isNull() for g in group]
    ranged = ranged.withColumn("_group", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # A few thousand ranges a group, at most some 130,000, whatever its number of rows.
    starts = ranged.groupBy("_group", "_range").agg(*[F.sum(t).alias(f"_{t}") for t in totals])
    starts = starts.select("_group", "_range", *[F.coalesce(F.sum(f"_{t}").over(before), F.lit(0)).alias(f"_before_{t}") for t in totals])
    inner = Window.partitionBy("_group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.join(starts, ["_group", "_range"]).withColumns({t: F.col(f"_before_{t}") + F.sum(t).over(inner) for t in totals})
    return found.select(*counts.columns)


def with_previous(rows: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add the ``value`` of the row before in the whole table's order; the first row gets NULL.

    ``order`` is unique and never NULL. Rows are dealt by ranges of it, stored with the number of their range.
    """
    ranged = checkpointed(rows.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))
    last = ranged.groupBy("_part").agg(F.max_by(value, order).alias("_last"))
    # One row per range: the last value of the range before.
    carried = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carried"))
    inner = Window.partitionBy("_part").orderBy(order)
    joined = ranged.join(carried, "_part")
    previous = F.when(F.row_number().over(inner) == 1, F.col("_carried")).otherwise(F.lag(value).over(inner))
    return joined.withColumn(out, previous).drop("_part", "_carried")
