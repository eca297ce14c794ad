"""Texts that share most of their word n-grams, joined exactly through signature trees.

A text's set holds its distinct n-grams (one of all its words where it has fewer than n). Two texts link
when intersection / union reaches the threshold. Equal sets are one class from the start, so copies cost
one row. The rest is exact as well:

1. Routes. Sets are cut by token hash into more parts than linked sets can differ in, so linked sets have
   an equal part. Small sets, whose parts may be empty, use their first tokens by hash instead (linked
   sets share one of those). Sets that share a route, directly or over others, are a family.
2. Leaves. A family's sets are dealt by size into leaves of bounded size, where overlaps are counted by
   matrix products. A leaf gives one row for each linked set, not for each pair.
3. Trees. Every set of a larger family has a signature, a bitmap of its tokens (large sets also have the
   number of tokens in each of many parts, as bitmaps fill up). Branches hold up to some
   thousands of them, the OR of their bitmaps, their size range and fewest bits. Pairs of branches, then of
   sets, are followed only while the largest overlap that these allow can still link two sets, and only
   between sets that no link connects yet. Tokens travel for the pairs left at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import WORD, ascii_lower, connected_components, stored, text_of, words_of

LEAF_SETS, BRANCH_SETS, BAND = 256, 4096, 1.5
#: Sets below this size are routed by single tokens.
SMALL = 40
BITS = 4096
#: Sets from this size on fill most of a bitmap, so their signatures also count their tokens by part.
LARGE, PARTS = BITS // 2, 1024
#: Rows of the filter that says which texts a join needs, 64 bits each.
FILTER_ROWS = 1 << 18
LINKS = "a long, b long, size long, bits array<long>, counts binary"


def with_ngrams(documents: DataFrame, n: int) -> DataFrame:
    """Adds tokens (the set as distinct hashes) and node (a hash of the set) to rows with a text.

    Filter on text before the call, not on the added columns after it: Spark moves such a filter below
    the split into words and then splits once for each n-gram.
    """
    words = documents.withColumn("_words", words_of(ascii_lower(text_of())))
    size = F.size("_words")
    gram = lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(n)])
    tokens = (F.when(size == 0, F.array().cast("array<long>")).when(size < n, F.array(F.xxhash64(F.array_join("_words", " "))))
              .otherwise(F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(size - n, F.lit(0))), gram))))
    return words.withColumn("tokens", tokens).drop("_words").withColumn("node", F.xxhash64(F.array_sort("tokens")))


def spread(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def routes(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which linked sets have at least one in common (see the module's notes)."""
    size, found = len(tokens), []
    if size * percent < SMALL * 100:
        order = np.sort(spread(tokens, 1))
        found.append(order[: size - math.ceil(size * percent / 100) + 1])
    if size >= SMALL:
        # The smaller set of a pair says how many parts are cut; this set may be the smaller or the larger one.
        for band in range(int(math.log(size * percent / 100, BAND)), int(math.log(size, BAND)) + 1):
            most = BAND ** (band + 1) * (1 + 100 / percent)
            parts = int(most * (100 - percent) / (100 + percent)) + 2
            part = (spread(tokens, 2) % np.uint64(parts)).astype(np.int64)
            total = np.zeros(parts, np.uint64)
            np.add.at(total, part, spread(tokens, 3))
            held = np.flatnonzero(np.bincount(part, minlength=parts))
            found.append(spread(total[held], band * 1_000_003 + 17) + spread(held.astype(np.uint64), band))
    return np.concatenate(found)


def route_batches(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values, ends = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.diff(lists.offsets).cumsum()
            out = [routes(x, percent).view(np.int64) for x in np.split(values, ends[:-1])]
            cuts = np.cumsum([0, *map(len, out)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(out)))], names=["node", "routes"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The intersection size of each set with each."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if column.size else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out.astype(np.int64)


def roots(tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links connect it with."""
    both, size = overlaps(tokens), np.array([len(t) for t in tokens])
    link = (100 * both >= percent * (size[:, None] + size[None, :] - both)) | np.eye(len(size), dtype=bool)
    label = np.arange(len(size))
    while True:
        new = np.where(link, label[None, :], len(size)).min(1)
        if (new == label).all():
            return label
        label = new


def bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[spread(tokens.astype(np.int64).view(np.uint64), 5) % np.uint64(BITS)] = True
    return bits


def part_counts(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each part, 255 at most."""
    part = spread(tokens.astype(np.int64).view(np.uint64), 6) % np.uint64(PARTS)
    return np.bincount(part.astype(np.int64), minlength=PARTS).clip(max=255).astype(np.uint8).tobytes()


def counts_allow(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sets can link by their part counts; sizes are those of both sets together.

    Sets differ in at least as many tokens as their counts do. Pairs without counts on both sides pass.
    """
    passes = np.ones(len(one), bool)
    known = np.flatnonzero([x is not None and y is not None for x, y in zip(one, two, strict=True)])
    for at in np.split(known, range(4096, len(known), 4096)):
        x, y = (np.frombuffer(b"".join(side[at]), np.uint8).reshape(-1, PARTS) for side in (one, two))
        apart = (np.maximum(x, y) - np.minimum(x, y)).sum(1, dtype=np.int64)
        passes[at] = apart * (100 + percent) <= sizes[at] * (100 - percent)
    return passes


def join_leaf(percent: int) -> Callable:
    """Each set (a), one that links connect it with (b), and the signatures of sets whose family has more leaves."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        tokens, node = list(rows["tokens"]), rows["node"].to_numpy()
        bits = [np.packbits(bitmap(t)).view(np.int64) if split else None for t, split in zip(tokens, rows["split"], strict=True)]
        counts = [part_counts(t) if split and len(t) >= LARGE else None for t, split in zip(tokens, rows["split"], strict=True)]
        return pd.DataFrame({"a": node, "b": node[roots(tokens, percent)], "size": [len(t) for t in tokens], "bits": bits, "counts": counts})
    return run


def may_link(percent: int) -> Column:
    """Whether the largest overlap of sets under the branches l and r can reach the threshold."""
    common = F.aggregate(F.zip_with("l.bits", "r.bits", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda s, x: s + x)
    most = F.least(F.col("l.high"), F.col("r.high"), F.col("l.high") - F.col("l.fewest") + common, F.col("r.high") - F.col("r.fewest") + common)
    return most * (100 + percent) >= percent * (F.col("l.low") + F.col("r.low"))


def branch_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs of branches (one, two) of a family that may hold linked sets; each branch is also paired with itself."""
    word, ones = lambda i: F.expr(f"bit_or(bits[{i}])"), F.aggregate("bits", F.lit(0), lambda s, x: s + F.bit_count(x))
    branches = signatures.groupBy("family", "branch").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.min(ones).alias("fewest"), F.array(*map(word, range(BITS // 64))).alias("bits"))
    return (branches.alias("l").join(branches.alias("r"), (F.col("l.family") == F.col("r.family")) & (F.col("l.branch") <= F.col("r.branch")))
            .where(may_link(percent)).select(F.col("l.branch").alias("one"), F.col("r.branch").alias("two")))


def join_branches(percent: int, every: bool) -> Callable:
    """Pairs of sets (a, b) of two branches, not connected yet, whose signatures allow a link.

    Without ``every``, only the likeliest pair of each component: enough to connect most of a large group.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        node, top, size = (rows[c].to_numpy() for c in ("node", "top", "size"))
        counts = rows["counts"].to_numpy() if "counts" in rows else np.full(len(rows), None)
        bits = np.unpackbits(np.stack(rows["bits"]).astype(np.int64).view(np.uint8), axis=1).astype(np.float32)
        spare, found = size - bits.sum(1), []
        ours, theirs = (np.flatnonzero(rows["branch"] == rows[c]) for c in ("one", "two"))
        for at in np.split(ours, range(512, len(ours), 512)):
            common = bits[at] @ bits[theirs].T
            most = np.minimum(common + np.minimum(spare[at][:, None], spare[theirs]), np.minimum(size[at][:, None], size[theirs]))
            most *= (100 + percent) / (size[at][:, None] + size[theirs])
            most[(top[at][:, None] == top[theirs]) | (most < percent - 1e-6)] = -1
            i, j = np.nonzero(most >= 0) if every else (np.arange(len(at)), most.argmax(1))
            fits = counts_allow(counts[at[i]], counts[theirs[j]], size[at[i]] + size[theirs[j]], percent)
            i, j = i[fits], j[fits]
            pairs = pd.DataFrame({"a": node[at[i]], "b": node[theirs[j]], "top": top[at[i]], "most": most[i, j]})
            found.append(pairs[pairs["most"] >= 0])
        pairs = pd.concat(found)
        if not every:
            pairs = pairs.sort_values(["most", "a"]).drop_duplicates("top", keep="last")
        return pd.DataFrame({"a": np.minimum(pairs["a"], pairs["b"]), "b": np.maximum(pairs["a"], pairs["b"])})
    return run


def links_across(sets: DataFrame, signatures: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) given, and those that connect their components across a family's leaves."""
    met = stored(branch_pairs(signatures, percent), "ngram-branch-pairs")
    both = F.size(F.array_intersect("of_a", "of_b"))
    for every in (False, True):
        sides = met.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("branch"))
        pairs = stored(signatures.join(sides, "branch").groupBy("one", "two").applyInPandas(join_branches(percent, every), "a long, b long").distinct(), "ngram-pairs")
        paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        tokens = sets.join(paired, "node", "left_semi").groupBy("node").agg(F.first("tokens").alias("tokens"))
        ends = [tokens.select(F.col("node").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab"]
        found = pairs.join(ends[0], "a").join(ends[1], "b").where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
        links = stored(links.union(found.select("a", "b")), "ngram-links")
        if not every:
            tops = connected_components(links).withColumnRenamed("component", "top")
            signatures = signatures.drop("top").join(tops, "node")
    return links


def likely_in(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys may be among the wanted ones: all that are, and few others.

    A table of bounded size, with a bit for each wanted key's hash, spares the other rows a shuffle.
    """
    key = F.xxhash64(*keys)
    slot, bit = F.pmod(key, F.lit(FILTER_ROWS)).alias("_slot"), F.expr("shiftleft(1L, cast(shiftrightunsigned(_key, 58) as int))")
    held = wanted.select(key.alias("_key"), slot).groupBy("_slot").agg(F.bit_or(bit).alias("_held"))
    found = rows.select("*", key.alias("_key"), slot).join(F.broadcast(held), "_slot")
    return found.where(F.col("_held").bitwiseAND(bit) != 0).select(rows.columns)


def ngram_components(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for each document.

    Texts without a word have no n-grams and link with nothing, copies of theirs included. Null texts
    count as such. A null id stays null and takes the smallest id of its component, if any. Repeated
    rows are copies. Other columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    slim = with_ngrams(docs, n).select("doc_id", F.xxhash64("text").alias("text_key"), F.size("tokens").cast("long").alias("n_shingles"), "node")
    slim = stored(slim, "ngram-sets")
    classes = slim.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("n_shingles").alias("size"))

    routed = with_ngrams(docs.where(F.col("text").rlike(WORD)), n).select("node", "tokens").mapInArrow(route_batches(percent), "node long, routes array<long>")
    routed = routed.groupBy("node").agg(F.first("routes").alias("routes")).select("node", F.explode("routes").alias("route"))
    hub = F.expr("min(node) over (partition by route)")
    met = routed.withColumn("hub", hub).where("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    families = connected_components(met).withColumnRenamed("component", "family")

    placed = stored(families.join(classes, "node"), "ngram-families").withColumn("band", F.floor(F.log("size") / math.log(100 / percent)))
    needed = likely_in(docs.withColumn("text_key", F.xxhash64("text")), placed.select("first.*"), ["doc_id", "text_key"])
    counts = placed.groupBy("family", "band").agg(F.count("band").alias("sets"))
    whole = placed.groupBy("family").agg(F.count("band").alias("all_sets"))
    small = F.col("all_sets") <= LEAF_SETS // 2
    packs = max(1, placed.count() // (LEAF_SETS // 2))
    part = lambda most: F.xxhash64("family", "band", F.pmod(F.xxhash64("node", F.lit(most)), F.ceil(F.col("sets") / most)))
    leaf = F.when(small, F.pmod(F.xxhash64("family"), F.lit(packs))).otherwise(part(LEAF_SETS))
    placed = placed.join(counts, ["family", "band"]).join(whole, "family").select("node", "family", leaf.alias("leaf"), part(BRANCH_SETS).alias("branch"), (~small).alias("split"), "first.doc_id", "first.text_key")

    texts = needed.alias("d").join(placed.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.text_key") == F.col("p.text_key")))
    entries = stored(with_ngrams(texts.select("text", "leaf", "split"), n).select("node", "leaf", "split", "tokens"), "ngram-leaves")
    first = stored(entries.groupBy("leaf").applyInPandas(join_leaf(percent), LINKS), "ngram-links")
    links, signatures = first.select("a", "b"), first.where("bits is not null").select(F.col("a").alias("node"), F.col("b").alias("top"), "size", "bits", "counts")
    if not signatures.isEmpty():
        signatures = stored(signatures.join(placed.select("node", "family", "branch"), "node"), "ngram-signatures")
        links = links_across(entries.where("split"), signatures, links, percent)
    joined = classes.join(connected_components(links), "node", "left").select("node", F.coalesce("component", "node").alias("class"), "first.doc_id")
    # A class's members are found by their set, so copies are never listed in pairs.
    named = joined.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    names = joined.join(named, "class").select("node", "component_id")
    return (slim.join(names, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but the one with the smallest doc_id of each component.

    Rows that repeat entirely stay once. Other rows that share an id count as one document.
    """
    keep = ngram_components(documents, n, percent).where("doc_id <=> component_id").select("doc_id").distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    return rows.join(keep, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left_semi").select("row.*").dropDuplicates()
