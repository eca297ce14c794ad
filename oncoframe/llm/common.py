"""Helpers the operators of this package share: words, stored tables, connected components."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word is a run of anything but the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: The folder of vocabulary files where a call names none: the one in TOKENIZER_DIR.
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def text_of(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def fold_of(column: str, folds: int) -> Column:
    """crc32 of the id as text, modulo the folds; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir; only a local session may go without."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        folder = tempfile.mkdtemp(prefix="oncoframe-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage: write the rows to a new table in the shared folder and read them back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for undirected edges (a, b): component is the smallest node reachable.

    Randomised contraction: each node joins the neighbour (or itself) with the smallest seeded hash,
    edges move to those representatives, and the graph shrinks by a constant factor a round, whatever
    its shape. Self-loops keep single nodes; null ends are dropped. Hubs are reduced by partial
    aggregation before the shuffle, and no group is gathered.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    left = stored(edges.distinct(), "edges")
    levels = []
    while True:
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seed = F.lit(len(levels) + 1)
        rank = lambda c: F.struct(F.xxhash64(c, seed).alias("h"), F.col(c).alias("n"))
        step = both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a")))["n"].alias("up"))
        step = stored(step.withColumnRenamed("a", "node"), "components")
        levels.append(step)
        ends = [step.select(F.col("node").alias(c), F.col("up").alias(f"up_{c}")) for c in "ab"]
        left = stored(left.where("a <> b").join(ends[0], "a").join(ends[1], "b").where("up_a <> up_b")
                      .select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
                      .distinct(), "edges")
        if left.isEmpty():
            break
    found = levels.pop()
    while levels:
        above = found.select(F.col("node").alias("up"), F.col("up").alias("top"))
        found = stored(levels.pop().join(above, "up", "left").select("node", F.coalesce("top", "up").alias("up")), "components")
    names = found.groupBy("up").agg(F.min("node").alias("component"))
    return stored(found.join(names, "up").select("node", "component"), "components")
