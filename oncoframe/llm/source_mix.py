"""Mix text sources to target weights by Sainte-Lague apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoframe.llm.common import WORD, stored, text_of

#: Weights by source in order, repeating; at most so many passes over a source.
WEIGHTS, MAX_PASSES = (5, 2, 1), 3
#: The mix is cut into about so many equal blocks; a shard holds about so many documents.
BLOCKS, SHARD_ROWS = 1_000_000, 1000


def source_targets(sources: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds target to one row per source (source, source_size).

    Every source gets its weight's share of all words; what exceeds max_passes times its size goes to
    the others by weight. Sources fill up in the order of limit / weight, so running sums over that
    order give the shares at once.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int")).cast("double")
    filling = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    return (sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_passes))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            .withColumn("open", F.col("level") < F.col("full_at"))
            .withColumn("level", F.min(F.when(F.col("open"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .drop("weight", "most", "full_at", "level", "open"))


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Adds quota: the seats of each group (within) go to its rows by the highest quotients votes / (2 s + 1).

    Rounding each exact share is at most half a seat a row away from the full count, so only the few
    quotients about that point are laid out and ranked.
    """
    group = Window.partitionBy(*within)
    share = F.col(votes) * F.col("seats") / F.sum(votes).over(group)
    spare = F.ceil(F.col("share") * F.count(F.lit(1)).over(group) / (2 * F.greatest("seats", F.lit(1)))) + 1
    laid = (parties.withColumn("seats", seats.cast("long")).withColumn("share", F.coalesce(share, F.lit(0.0)))
            .withColumn("near", F.round("share").cast("long")).withColumn("spare", spare.cast("long"))
            .withColumn("sure", F.greatest(F.col("near") - F.col("spare"), F.lit(0)))
            .withColumn("seat", F.explode(F.expr("sequence(sure, near + spare)"))))
    first = F.col("seat") == F.col("sure")
    free = F.col("seats") - F.sum(F.when(first, F.col("sure")).otherwise(0)).over(group)
    best = Window.partitionBy(*within).orderBy(F.desc("quotient"), *order)
    won = (laid.withColumn("free", free).withColumn("quotient", F.col(votes) / (2 * F.col("seat") + 1))
           .withColumn("won", (F.row_number().over(best) <= F.col("free")).cast("long")))
    return won.groupBy(*parties.columns).agg((F.max("sure") + F.sum("won")).alias("quota"))


def mix_sources(documents: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES, blocks: int = BLOCKS,
                shard_rows: int = SHARD_ROWS, seed: int = 7) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted) of each document.

    Each source is dealt by a seeded hash into shards. Blocks go to sources by their targets, then to a
    source's shards by their words. A shard lays its documents end to end in seeded order and takes its
    quota from the start, over again where the quota exceeds its words, so at most max_passes times (a
    block never takes more than that). Null and empty texts have size 0 and are not taken; a null source
    is a source of its own, the last one. Repeated rows count as documents of their own. An empty table
    gives an empty result. Reruns give the same rows.
    """
    size = F.regexp_count(text_of(), F.lit(WORD)).cast("long")
    docs = stored(documents.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "mix-sizes")
    per_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    all_words = F.sum("source_size").over(Window.partitionBy())
    sources = source_targets(per_source, weights, max_passes).withColumn("block", F.greatest(F.lit(1), F.floor(all_words / blocks)).cast("long"))
    sources = stored(apportion(sources.withColumn("every", F.lit(0)), "target", F.round(F.sum("target").over(Window.partitionBy()) / F.col("block")), ["every"], ["source"]).drop("every"), "mix-sources")

    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    dealt = (docs.alias("d").join(sources.alias("s"), same)
             .select("d.*", "source_size", "target", "block", F.col("quota").alias("blocks"), F.pmod(F.xxhash64("draw"), F.col("shards")).alias("shard")))
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("cell"), F.first("blocks").alias("blocks"))
    quotas = apportion(cells.where("cell > 0"), "cell", F.col("blocks"), ["source"], ["shard"])
    line = Window.partitionBy("d.source", "d.shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = F.least(F.col("quota") * F.col("block"), F.lit(max_passes) * F.col("cell"))
    left = F.greatest(F.lit(0), F.least(F.col("size"), F.pmod("words", "cell") - F.col("upto") + F.col("size")))
    return (dealt.alias("d").join(quotas.alias("q"), same_cell(), "left").withColumn("upto", F.sum("size").over(line))
            .withColumn("words", words)
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(F.floor(F.col("words") / F.col("cell")).cast("long") * F.col("size") + left, F.lit(0)).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, rounded; all columns as they were.

    Rows that share an id get the copies of their average.
    """
    taken = mix_sources(documents, **options).where("size > 0").groupBy("doc_id")
    copies = taken.agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")).where("copies > 0")
    # Whole rows travel as one column, so that no name of theirs can clash with one here.
    joined = documents.select(F.struct(*documents.columns).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def same_cell() -> Column:
    return F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.shard") == F.col("q.shard"))
