"""Near-copies among embeddings by neighbour descent.

Each vector of a label starts with the nearest ones of its cell in several random hyperplane cuts. Rounds
of descent then compare the neighbours of its neighbours and keep the nearest. Linked vectors form groups.
A list that holds nothing but links may hide more: such vectors are compared across their groups in further
cuts, and groups that a link joins become one. An audit compares a few vectors with all others of their
label; while too many of their links lead out of their groups, all this is repeated with new cuts. Links are
then counted inside each group, block by block, without listing pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import connected_components, stored

#: Neighbours kept for each vector; cuts of a round and rows of a cell; rows of a block.
NEIGHBOURS, CUTS, CELL_ROWS, BLOCK = 8, 8, 256, 512
AUDIT_ROWS, RECALL = 200, 0.95
EDGES = "a long, b long, near double"


def matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["unit"].to_numpy())


def nearest_in(most: int) -> Callable:
    """The most similar other rows of the same cell for each row."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x = rows["row"].to_numpy(), matrix(rows)
        near = x @ x.T
        np.fill_diagonal(near, -2)
        k = min(most, len(ids) - 1)
        at = np.argpartition(-near, k - 1, 1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
        return pd.DataFrame({"a": np.repeat(ids, k), "b": ids[at].ravel(), "near": np.take_along_axis(near, at, 1).ravel()})
    return run


def best(edges: DataFrame, most: int) -> DataFrame:
    """The most similar neighbours of each vector, each once."""
    ranked = edges.distinct().withColumn("place", F.expr("row_number() over (partition by a order by near desc, b)"))
    return ranked.where(F.col("place") <= most).drop("place")


def descend(edges: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """Candidates from neighbours of neighbours, in both directions, with their similarity."""
    both = best(edges.union(edges.select("b", "a", "near")), 2 * most)
    way = both.select("a", F.col("b").alias("over")).join(both.select(F.col("a").alias("over"), "b"), "over")
    fresh = way.where("a < b").select("a", "b").distinct().join(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), ["a", "b"], "left_anti")
    ends = [vectors.select(F.col("row").alias(c), F.col("unit").alias(f"unit_{c}")) for c in "ab"]

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                near = np.einsum("nd,nd->n", np.stack(f["unit_a"].to_numpy()), np.stack(f["unit_b"].to_numpy()))
                yield pd.DataFrame({"a": [*f["a"], *f["b"]], "b": [*f["b"], *f["a"]], "near": [*near, *near]})

    return fresh.join(ends[0], "a").join(ends[1], "b").mapInPandas(measure, EDGES)


def cells_of(vectors: DataFrame, turn: int) -> DataFrame:
    """Each vector once for each of the turn's cuts, with its cell there."""
    sizes = vectors.groupBy("label").agg(F.ceil(F.log2(F.count("row") / CELL_ROWS)).alias("planes"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, part in f.groupby(f["unit"].map(len)):
                planes = np.random.default_rng([int(size), turn]).standard_normal((int(size), CUTS * 48))
                side = (matrix(part) @ planes > 0).reshape(len(part), CUTS, 48)
                bits = np.clip(part["planes"].to_numpy(), 0, 48)
                side &= np.arange(48)[None, None, :] < bits[:, None, None]
                cells = side @ (1 << np.arange(48))
                for k in range(CUTS):
                    yield pd.DataFrame({"row": part["row"], "label": part["label"], "cut": turn * CUTS + k, "cell": cells[:, k], "unit": part["unit"]})

    return stored(vectors.select("row", "label", "unit").join(sizes, "label").mapInPandas(cut, "row long, label long, cut int, cell long, unit array<double>"), "vector-cells")


def first_lists(vectors: DataFrame, turn: int, most: int) -> DataFrame:
    """The nearest vectors of the same cell."""
    cells = cells_of(vectors, turn)
    # Cells of near-copies can't be cut by planes: they are dealt into parts of bounded size.
    counts = cells.groupBy("label", "cut", "cell").agg(F.ceil(F.count("row") / (4 * CELL_ROWS)).alias("parts"))
    dealt = cells.join(counts, ["label", "cut", "cell"]).withColumn("part", F.pmod(F.xxhash64("row", "cut"), "parts"))
    return best(dealt.groupBy("label", "cut", "cell", "part").applyInPandas(nearest_in(most), EDGES), most)


def block_pairs(rows: DataFrame) -> DataFrame:
    """Rows with a number of parts, sent so that each pair of blocks (one, two) of the same key meets once."""
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    sent = rows.withColumn("block", F.pmod(F.xxhash64("row"), "parts")).select("*", others)
    return sent.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})


def linked_blocks(f: pd.DataFrame, threshold: float) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """The rows of both blocks of a pair, and which of them link."""
    ours, theirs = f[f["block"] == f["one"]], f[f["block"] == f["two"]]
    if not len(ours) or not len(theirs):
        return ours, theirs, np.zeros((len(ours), len(theirs)), bool)
    return ours, theirs, (matrix(ours) @ matrix(theirs).T >= threshold) & (ours["row"].to_numpy()[:, None] != theirs["row"].to_numpy())


def bridges(crowded: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Pairs of groups (a, b) that a link joins, among vectors (row, label, unit, group)."""
    key = ["label", "cut", "cell"]
    cells = cells_of(crowded, turn).join(crowded.select("row", "group"), "row")
    mixed = cells.groupBy(key).agg(F.ceil(F.count("row") / BLOCK).alias("parts"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").drop("low", "high")

    def across(f: pd.DataFrame) -> pd.DataFrame:
        ours, theirs, link = linked_blocks(f, threshold)
        a, b = ours["group"].to_numpy(), theirs["group"].to_numpy()
        i, j = np.nonzero(link & (a[:, None] != b))
        return pd.DataFrame({"a": np.minimum(a[i], b[j]), "b": np.maximum(a[i], b[j])}).drop_duplicates()

    return block_pairs(cells.join(mixed, key)).groupBy(*key, "one", "two").applyInPandas(across, "a long, b long").distinct()


def missing_links(grouped: DataFrame, turn: int, threshold: float) -> float:
    """The share of a few vectors' links that lead out of their groups, each vector with links counting alike."""
    queries = grouped.orderBy(F.xxhash64("row", F.lit(11 + turn)), "row").limit(AUDIT_ROWS).toPandas()
    if not len(queries):
        return 0.0
    asked = {label: (part["row"].to_numpy(), part["group"].to_numpy(), matrix(part)) for label, part in queries.groupby("label")}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for label, part in f.groupby("label"):
                if label in asked:
                    ids, group, x = asked[label]
                    # Pairs at the very threshold may link or not, as rounding has it.
                    link = (x @ matrix(part).T >= threshold + 1e-9) & (ids[:, None] != part["row"].to_numpy())
                    yield pd.DataFrame({"a": ids, "links": link.sum(1), "lost": (link & (group[:, None] != part["group"].to_numpy())).sum(1)})

    true = grouped.mapInPandas(count, "a long, links long, lost long").groupBy("a").agg(F.sum("links").alias("links"), F.sum("lost").alias("lost"))
    return true.where("links > 0").agg(F.avg(F.col("lost") / F.col("links"))).first()[0] or 0.0


def near_copies(embeddings: DataFrame, threshold: float = 0.98, neighbours: int = NEIGHBOURS) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of embeddings (vec_id, embedding, label).

    Rows link when their labels are equal and their cosine reaches the threshold. Null labels and vectors
    that are null, empty, zero or hold null or non-finite components link with nothing; a vector only
    links with others of its length. Repeated rows are vectors of their own and link with each other; a
    null vec_id takes the smallest id of its component.
    """
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    rows = stored(embeddings.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", values.alias("v"), norm.alias("norm")), "vectors")
    valid = F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    vectors = stored(rows.where(valid).select("row", F.xxhash64("label", F.size("v")).alias("label"), F.transform("v", lambda x: x / F.col("norm")).alias("unit")), "unit-vectors")

    edges, joined = stored(first_lists(vectors, 0, neighbours), "neighbours"), None
    for turn in itertools.count():
        edges = stored(best(edges.union(descend(edges, vectors, neighbours)), neighbours), "neighbours")
        links = edges.where(F.col("near") >= threshold)
        known = links.select("a", "b") if joined is None else links.select("a", "b").union(joined)
        groups = connected_components(known).withColumnsRenamed({"node": "row", "component": "group"})
        grouped = stored(vectors.join(groups, "row", "left").withColumn("group", F.coalesce("group", "row")), "vector-groups")
        full = links.groupBy(F.col("a").alias("row")).agg(F.count("b").alias("n")).where(F.col("n") >= neighbours).select("row")
        found = stored(bridges(grouped.join(full, "row"), 2 * turn + 1, threshold), "group-links")
        if not found.isEmpty():
            joined = found if joined is None else joined.union(found)
            merged = connected_components(found).withColumnsRenamed({"node": "group", "component": "whole"})
            grouped = stored(grouped.join(merged, "group", "left").select("row", "label", "unit", F.coalesce("whole", "group").alias("group")), "vector-groups")
        if missing_links(grouped, turn, threshold) <= 1 - RECALL:
            break
        edges = stored(best(edges.union(first_lists(vectors, 2 * turn + 2, neighbours)), neighbours), "neighbours")

    sizes = grouped.groupBy("group").agg(F.count("row").alias("size")).where("size > 1")
    sizes = stored(sizes.select("group", F.ceil(F.col("size") / BLOCK).alias("parts")), "group-sizes")
    # Groups of one block share a batch with others.
    batch = F.when(F.col("parts") > 1, F.col("group")).otherwise(-1 - F.pmod(F.xxhash64("group"), F.lit(1 + sizes.count() // 64)))
    members = grouped.join(sizes, "group").select("group", "row", "unit", "parts", batch.alias("batch"))

    def count_links(f: pd.DataFrame) -> pd.DataFrame:
        ours, theirs, link = linked_blocks(f, threshold)
        link &= ours["group"].to_numpy()[:, None] == theirs["group"].to_numpy()
        out = [pd.DataFrame({"row": ours["row"], "n": link.sum(1)})]
        if f["one"].iloc[0] != f["two"].iloc[0]:
            out.append(pd.DataFrame({"row": theirs["row"], "n": link.sum(0)}))
        return pd.concat(out)

    counted = block_pairs(members).groupBy("batch", "one", "two").applyInPandas(count_links, "row long, n long").groupBy("row").agg(F.sum("n").alias("n"))
    ids = rows.select("row", "vec_id").join(grouped.select("row", "group"), "row", "left").withColumn("group", F.coalesce("group", "row"))
    names = ids.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    out = ids.join(names, "group").join(counted, "row", "left")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
