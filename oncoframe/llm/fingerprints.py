"""Document fingerprints as invertible Bloom lookup sketches over digests of paragraph pieces.

A sketch is a row of cells (count, key sum, check sum); each piece's digest is added to one cell in each
of three parts. The difference of two sketches holds only what differs, and peeling cells with a single
digest recovers it. A sketch too small for the difference fails to peel and is made again, larger.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoframe.llm.common import stored

#: Cells in each of a sketch's parts, at first; each retry has GROWTH times as many.
PARTS, CELLS, GROWTH = 3, 6, 6
#: A piece is up to four words of one line or sentence, so that an edit changes few of them.
PIECE = r"(?:[^\s.!?]+[^\S\n]*){1,4}[.!?]*|[.!?]+"
NEIGHBOUR_BLOCKS, BLOCK_ROWS = 65_536, 64


def pieces_of(text: Column) -> Column:
    """The distinct digests of a text's pieces."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p)))


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit finaliser: well-spread bits from a digest and a salt."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def places(keys: np.ndarray, rows: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each key in each part, numbered through all rows."""
    base = rows * (PARTS * cells)
    return np.stack([base + part * cells + (mixed(keys, part + 1) % np.uint64(cells)).astype(np.int64) for part in range(PARTS)])


def sketches(keys: np.ndarray, rows: np.ndarray, n_rows: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, key sums and check sums (modulo 2^64) of every row's sketch, laid end to end."""
    at = places(keys, rows, cells)
    size = n_rows * PARTS * cells
    count, total, check = np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64)
    checks = mixed(keys, 99)
    for part in at:
        count += np.bincount(part, minlength=size)
        np.add.at(total, part, keys)
        np.add.at(check, part, checks)
    return count, total, check


def differences(a: tuple, b: tuple, n_rows: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Subtract the sketches b from a and peel: per row the number of digests on one side only, and success."""
    count, total, check = a[0] - b[0], a[1] - b[1], a[2] - b[2]
    found = np.zeros(n_rows, np.int64)
    look = np.flatnonzero(np.abs(count) == 1)
    while look.size:
        sign = count[look]
        key = np.where(sign == 1, total[look], -total[look])
        sum_ = np.where(sign == 1, check[look], -check[look])
        pure = mixed(key, 99) == sum_
        rows = look[pure] // (PARTS * cells)
        _, once = np.unique(np.stack([rows.astype(np.uint64), key[pure]]), axis=1, return_index=True)
        key, rows, sign = key[pure][once], rows[once], sign[pure][once]
        found += np.bincount(rows, minlength=n_rows)
        at = places(key, rows, cells)
        signed, checks = np.where(sign == 1, key, -key), mixed(key, 99)
        checks = np.where(sign == 1, checks, -checks)
        for part in at:
            np.subtract.at(count, part, sign)
            np.subtract.at(total, part, signed)
            np.subtract.at(check, part, checks)
        touched = np.unique(at)
        look = touched[np.abs(count[touched]) == 1]
    whole = ~(count.reshape(n_rows, -1).any(1) | total.reshape(n_rows, -1).any(1))
    return found, whole


def flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    keys = np.concatenate(lists).astype(np.int64).view(np.uint64) if sizes.sum() else np.zeros(0, np.uint64)
    return keys, np.repeat(np.arange(len(lists)), sizes)


def likeness(ours: list[np.ndarray], theirs: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """Shared pieces over all pieces of each pair, by peeled differences; 1 where both have none."""
    out, left = np.ones(len(ours)), np.arange(len(ours))
    while left.size:
        a, b = [ours[i] for i in left], [theirs[i] for i in left]
        sketched = [sketches(*flat(x), len(left), cells) for x in (a, b)]
        found, whole = differences(*sketched, len(left), cells)
        every = np.array([len(x) + len(y) for x, y in zip(a, b, strict=True)])
        both = (every - found) / 2
        out[left[whole]] = np.where(every[whole] > 0, both[whole] / np.maximum(1, every[whole] - both[whole]), 1.0)
        left, cells = left[~whole], cells * GROWTH
    return out


def encoded(lists: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """The first, small sketch of each list as text: counts, key sums, then check sums."""
    count, total, check = (x.reshape(len(lists), -1) for x in sketches(*flat(lists), len(lists), cells))
    return [b64encode(c.astype("<i4").tobytes() + t.astype("<u8").tobytes() + (k & np.uint64(0xFFFF)).astype("<u2").tobytes()).decode() for c, t, k in zip(count, total, check, strict=True)]


def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in frames:
        for start in range(0, len(whole), 500):
            frame = whole[start : start + 500]
            own, edited, following = (list(frame[c]) for c in ("pieces", "edited_pieces", "next_pieces"))
            yield frame[["doc_id", "n_chars", "edited_sha256"]].assign(
                fingerprint=encoded(own), edited_fingerprint=encoded(edited), near_edited=likeness(own, edited), near_next=likeness(own, following))


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text that follows in descending doc_id; after the last comes the first.

    Ids are cut into blocks of equal width, and each block also gets the first document of the block
    that follows. So texts move once, and no task sorts more than a block.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**62)))
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    span = docs.agg(F.count("key").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.col("key"))).alias("low"), F.max("key").alias("high")).first()
    low, width = span["low"] or 0, 1
    if span["n"]:
        blocks = min(NEIGHBOUR_BLOCKS, max(1, span["n"] // BLOCK_ROWS))
        width = max(1, ((span["high"] or 0) - low) // blocks + 1)
    block = F.greatest(F.floor((F.col("key") - low) / width), F.lit(-1)).cast("long")
    down = Window.orderBy(F.desc("block"))
    heads = docs.groupBy(block.alias("block")).agg(F.max("key").alias("key"))
    last = F.min("block").over(Window.partitionBy())
    heads = stored(heads.withColumn("goes_to", F.coalesce(F.lag("block").over(down), last)), "block-heads")
    placed = docs.withColumn("block", block).join(F.broadcast(heads.select("key", "goes_to")), "key", "left")
    copies = F.array(F.struct("block", F.lit(0).alias("turn")), F.struct(F.col("goes_to").alias("block"), F.lit(1).alias("turn")))
    placed = placed.select("doc_id", "text", "key", F.inline(F.filter(copies, lambda c: c["block"].isNotNull())))
    order = Window.partitionBy("block").orderBy("turn", F.desc("key"), "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).where("turn = 0").select("doc_id", "text", "next_text")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text ends in the start of the next document instead of its own second half. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null
    texts are empty; two empty texts are alike. Repeated ids are ordered by text; a null id is the last.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars") - half), F.substr("next_text", F.lit(1), half))
    rows = with_next_text(documents).withColumn("n_chars", F.length("text")).withColumn("edited", edited)
    rows = rows.select("doc_id", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"), pieces_of(F.col("text")).alias("pieces"),
                       pieces_of(F.col("edited")).alias("edited_pieces"), pieces_of(F.col("next_text")).alias("next_pieces"))
    kind = documents.select("doc_id").schema[0].dataType.simpleString()
    return rows.mapInPandas(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
