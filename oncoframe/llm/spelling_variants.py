"""Groups spellings of a word: rare forms one edit away from a far more frequent one.

Words one edit apart are found through pivotal bigrams. All bigrams have a common order, rare ones first.

1. A word's prefix is its three rarest bigrams (with ties). Its pivots are the two of them that do not
   overlap and cost least, chosen by dynamic programming: one edit leaves one of the pivots whole.
2. Of two such words, take the one whose prefix ends first in that order. Its whole pivot is then in the
   other one's prefix, and all text between the pivot and one end of the word is the same in both. So words
   meet on a bigram with its place and the text on that side, among words of nearly the same length.
3. Meetings are verified by edit distance, after a look at the bigrams that both hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import ascii_lower, stored, text_of

LETTER = "[A-Za-zÀ-ÿ]"
#: Bigrams are told apart by a hash of so many values, which bounds the table of their counts.
GRAMS = 1 << 16
PREFIX = 3
#: Places further from the end that a pivot is tied to are worth more: fewer words share the text up to there.
WORTH = 0.5
#: Bits for the letters of a word; the others are for its bigrams.
LOW = 24
#: Bigrams with less text than this on their side are dealt over several keys, one for each so many words.
SHORT, WORDS_A_KEY = 5, 1_000_000


def letter_runs(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """doc_id and word for each whole run of so many letters or more, A-Z lower-cased. Null texts have none."""
    runs = F.regexp_extract_all(text_of(), F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", ascii_lower(F.col("run")).alias("word"))


def grams_of(words: pa.Array) -> list[np.ndarray]:
    """The hashed bigrams of each word, in their order."""
    texts = words.to_pylist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    grams = (codes[:-1] * np.uint32(40503) + codes[1:] * np.uint32(2654435761)) >> np.uint32(16)
    ends = np.cumsum([len(t) for t in texts])
    return [grams[end - len(t) : end - 1] for t, end in zip(texts, ends, strict=True)]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(GRAMS, np.int64)
    for batch in batches:
        if batch.num_rows:
            total += np.bincount(np.concatenate(grams_of(batch.column(0))), minlength=GRAMS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["gram", "n"])


def choose_pivots(places: list[int], costs: list[float], length: int) -> tuple[int, int]:
    """The places of the two disjoint bigrams that cost least, the first tied to the start, the second to the end."""
    best, left, behind = (math.inf, 0, 0), (math.inf, 0), 0
    for place, cost in zip(places, costs, strict=True):
        while places[behind] <= place - 2:
            left = min(left, (costs[behind] * WORTH ** places[behind], places[behind]))
            behind += 1
        best = min(best, (left[0] + cost * WORTH ** (length - 2 - place), left[1], place))
    return best[1:]


def mark_words(counts: np.ndarray) -> Callable:
    """Adds to each word its pivots, the places of its prefix, the rank at which that ends, and which letters and bigrams it holds an odd number of times."""
    order = np.lexsort([np.arange(GRAMS), counts])
    rank = np.empty(GRAMS, np.int64)
    rank[order] = np.arange(GRAMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second, prefixes, last, parity = [], [], [], [], []
            for word, grams in zip(batch.column("word").to_pylist(), grams_of(batch.column("word")), strict=True):
                ranks = rank[grams]
                end = int(np.partition(ranks, PREFIX - 1)[PREFIX - 1])
                places = np.flatnonzero(ranks <= end)
                a, b = choose_pivots(places.tolist(), counts[grams[places]].tolist(), len(word))
                # One edit replaces one letter and two bigrams at most, so it turns two of the low bits and four of the others at most.
                bits = np.bitwise_xor.reduce(np.int64(1) << (LOW + grams.astype(np.int64) % (63 - LOW)))
                for char in word:
                    bits ^= 1 << (ord(char) % LOW)
                for column, value in ((first, a), (second, b), (prefixes, places), (last, end), (parity, bits)):
                    column.append(value)
            new = [pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(prefixes, pa.list_(pa.int32())), pa.array(last, pa.int32()), pa.array(parity, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=["word", "n", "first", "second", "prefix", "last", "parity"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of distinct words (word, n) exactly one edit apart, both ways: word, other, other_n."""
    counts = np.zeros(GRAMS, np.int64)
    for gram, n in words.select("word").mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    marked = stored(words.select("word", "n").mapInArrow(mark_words(counts), "word string, n long, first int, second int, prefix array<int>, last int, parity long"), "marked-words")
    deals, length, short = 1 + marked.count() // WORDS_A_KEY, F.length("word"), F.length("text") < SHORT
    kept = ["word", "n", "last", "parity"]

    def tied(first: Column, second: Column) -> Column:
        """The text from the word's start through the first bigram, and from the second one to its end."""
        return F.inline(F.array(F.struct(F.lit("start").alias("side"), F.substring("word", F.lit(1), first + 2).alias("text")),
                                F.struct(F.lit("end").alias("side"), F.substring("word", second + 1, length).alias("text"))))

    key = F.xxhash64("side", "text", "long", "deal").alias("key")
    asks = marked.select(*kept, tied(F.col("first"), F.col("second"))).withColumn("long", F.explode(F.array(length - 1, length, length + 1)))
    asks = asks.withColumn("deal", F.explode(F.when(short, F.sequence(F.lit(0), F.lit(deals - 1))).otherwise(F.array(F.lit(0))))).select(key, *kept)
    held = marked.select(*kept, F.explode("prefix").alias("place")).select(*kept, tied(F.col("place"), F.col("place"))).withColumn("long", length)
    held = held.withColumn("deal", F.when(short, F.pmod(F.xxhash64("word"), F.lit(deals)).cast("int")).otherwise(0)).select(key, *kept)

    met = asks.alias("l").join(held.alias("r"), "key").where(f"l.last <= r.last and bit_count((l.parity ^ r.parity) >> {LOW}) <= 4 and bit_count((l.parity ^ r.parity) & {(1 << LOW) - 1}) <= 2 and levenshtein(l.word, r.word, 1) = 1")
    ways = F.inline(F.array(F.struct("l.word", F.col("r.word").alias("other"), F.col("r.n").alias("other_n")), F.struct("r.word", F.col("l.word").alias("other"), F.col("l.n").alias("other_n"))))
    return met.select(ways).distinct()


def group_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word that is long and frequent enough.

    ``occurrences`` has one row for each time that a word occurs. n counts them, n_near the words one edit
    away. form is the most frequent of these, by code points on ties, if it occurs at least ``ratio`` times
    as often; root is where following the forms ends, the word itself without one. Nulls do not count, other
    columns are ignored, and an empty table gives an empty result. ``least_length`` is 4 or more, so that a
    word has two bigrams apart, and ``ratio`` 2 or more, so that following the forms ends.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("least_length must be 4 or more, and ratio 2 or more")
    words = stored(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("other").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("top"))
    usual = F.col("top.n") * -1 >= F.col("n") * ratio
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                                    F.when(usual, F.col("top.word")).alias("form"), F.when(usual, -F.col("top.n")).alias("form_n"))
    found = stored(found, "word-forms")
    # Counts grow by the ratio with each step, which bounds the steps; each round doubles those taken.
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, ratio), ratio) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
