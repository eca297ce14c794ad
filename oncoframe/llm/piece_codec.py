"""Encode texts to the pieces of a SentencePiece vocabulary and back, as a relational lattice.

A word's substrings are joined to the piece table; the matches are the edges of its lattice, and a fold
over the edges in order keeps the best path to each position (Viterbi). Characters without a piece go to
byte pieces, so decoding gives every text back exactly. The most frequent words are encoded once for all
texts; each text's other words are encoded beside it.
"""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe.llm.common import TOKENIZERS, stored

#: Ideographs and what follows them, which few pieces join.
FAR = "\u2e80"
#: Spaces, punctuation or letters in one run beyond this are cut, which may cost one piece in so many characters.
LONGEST_RUN = 10_000
#: Piece lengths are looked up by so many first characters.
FIRST = 3
#: At most so many words are encoded in advance and sent to all tasks.
FREQUENT_WORDS = 400_000
#: A task encodes about so many frequent words, or the rare words of so many characters of text: the edges
#: of their lattices are some hundred bytes each, and stay in memory at these sizes.
TASK_WORDS, TASK_CHARACTERS = 12_500, 4_000_000
SPACE = "▁"
UNKNOWN = -40.0


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, int, float]]:
    """(piece, id, score) of a vocabulary file; the folder defaults to TOKENIZERS.

    Vocabularies of merges hold ranks in place of log-probabilities; Zipf's law turns them into such.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or TOKENIZERS, name))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    ranked = min(s for s in scores if s > -1e6) < -1000
    zipf = lambda s: -math.log(1 + (-s if s > -1e6 else 0)) - math.log(math.log(len(ids) + 1))
    return [(model.id_to_piece(i), i, zipf(s) if ranked else s) for i, s in zip(ids, scores, strict=True)]


def byte_ids(pieces: list[tuple[str, int, float]]) -> dict[int, int]:
    return {int(p[3:5], 16): i for p, i, _ in pieces if re.fullmatch("<0x[0-9A-F]{2}>", p)}


def packed(ids: list[int], of_byte: dict[int, int]) -> bytes:
    """The ids as 32-bit integers, characters without a piece as their bytes' pieces."""
    out: list[int] = []
    for i in ids:
        out += [i] if i >= 0 else [of_byte[b] for b in chr(-1 - i).encode()]
    return np.array(out, "<i4").tobytes()


def word_pattern(pieces: list[tuple[str, int, float]]) -> str:
    """A pattern, for Python and Spark alike, that cuts texts only where no piece of the vocabulary can lie across.

    A word is spaces, then characters that pieces join to punctuation behind them, then any others. Controls and
    digits stand alone where no longer piece holds them, and so do the characters from FAR on.
    """
    names = [p.replace(SPACE, " ") for p, _, _ in pieces if not re.fullmatch("<0x[0-9A-F]{2}>", p)]
    joined = {pair for p in names for pair in pairwise(p)}
    longer = {c for pair in joined for c in pair}
    front = set(string.punctuation) | ({" "} if any(b == " " != a for a, b in joined) else set())
    while more := {a for a, b in joined if b in front and a != " "} - front:
        front |= more
    alone = {c for c in map(chr, [*range(32), *range(48, 58)]) if c not in longer}
    far = {c for c in longer if c >= FAR}
    apart = bool(far) and not any((a in far) != (b in far) for a, b in joined) and not far & front
    listed = lambda chars: "".join(f"\\x{ord(c):02X}" if c < "\x80" else c for c in sorted(chars))
    single = listed(alone) + (f"{FAR}-{chr(0x10FFFF)}" if apart else "")
    most = f"{{0,{LONGEST_RUN}}}+"
    some = f"(?=[^{single}])" if single else r"(?=[\s\S])"
    word = rf"{some}\x20{most}[{listed(front)}]{most}[^\x20{single}{listed(front)}]{most}"
    return word + (f"|[{listed(far)}]{{1,{LONGEST_RUN}}}+" if apart else "") + r"|[\s\S]"


def encode_words(words: DataFrame, keys: list[str], pieces: DataFrame, lengths: DataFrame) -> DataFrame:
    """Adds ids, the best path's pieces, to each distinct (keys, word); an id below 0 is -1 less a character's code.

    Only substrings as long as some piece with the same first characters are looked up. Words partitioned by a
    key stay where they are: the piece table comes to them.
    """
    part = lambda length: F.substr("word", F.col("start") + 1, length)
    starts = words.withColumn("word_length", F.length("word")).select(*keys, "word", "word_length", F.explode(F.sequence(F.lit(0), F.col("word_length") - 1)).alias("start"))
    starts = starts.withColumn("first", part(F.lit(FIRST))).join(F.broadcast(lengths), "first", "left")
    spans = starts.select(*keys, "word", "word_length", "start", F.explode(F.coalesce("lengths", F.sequence(F.lit(1), F.lit(FIRST - 1)))).alias("length"))
    spans = spans.where("start + length <= word_length").withColumn("part", part(F.col("length")))
    # A space is looked up as its mark, the mark itself as a character that no piece has.
    edges = spans.withColumn("piece", F.translate("part", " " + SPACE, SPACE + "\uFFFF")).join(F.broadcast(pieces), "piece", "left")
    edges = edges.where("id is not null or length = 1")
    edge = F.struct((F.col("start") + F.col("length")).alias("stop"), "start", F.coalesce("id", -1 - F.ascii("part")).alias("id"), F.coalesce("score", F.lit(UNKNOWN)).alias("score"))
    begin = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("id"), F.lit(0).alias("start")))

    def reach(best: Column, e: Column) -> Column:
        last, score = F.size(best) - 1, F.get(best, e["start"])["score"] + e["score"]
        way = F.array(F.struct(score.alias("score"), e["id"].alias("id"), e["start"].alias("start")))
        return F.when(e["stop"] > last, F.concat(best, way)).when(score > F.get(best, last)["score"], F.concat(F.slice(best, F.lit(1), last), way)).otherwise(best)

    def back(best: Column) -> Column:
        """Follow the best edges from the end of the word to its start."""
        end = F.struct((F.size(best) - 1).alias("at"), F.array().cast("array<int>").alias("ids"))
        step = lambda way, at: F.when(way["at"] == at, F.struct(F.get(best, at)["start"].alias("at"), F.concat(way["ids"], F.array(F.get(best, at)["id"])).alias("ids"))).otherwise(way)
        return F.aggregate(F.sequence(F.size(best) - 1, F.lit(1), F.lit(-1)), end, step, lambda way: F.reverse(way["ids"]))

    lattice = edges.groupBy(*keys, "word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    return lattice.select(*keys, "word", F.aggregate("edges", begin, reach, back).alias("ids"))


def frequent_words(documents: DataFrame, most: int, pattern: str) -> DataFrame:
    """The words that tasks see most; a task leaves out what it sees once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(find(text or ""))
        often = {w: n for w, n in seen.items() if n > 1}
        yield pa.RecordBatch.from_pydict({"word": pa.array(often, pa.string()), "n": pa.array(often.values(), pa.int64())})

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).select("word")


class PieceCodec:
    """Encodes and decodes documents with one vocabulary."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frequent: int = FREQUENT_WORDS):
        self.pieces, self.frequent = read_pieces(folder), frequent
        self.bytes = byte_ids(self.pieces)
        self.pattern = word_pattern(self.pieces)
        named = [p for p in self.pieces if p[1] not in self.bytes.values()]
        self.table = spark.createDataFrame(named, "piece string, id int, score double")
        lengths: dict[str, set[int]] = {}
        for piece, _, _ in named:
            if len(piece) >= FIRST:
                lengths.setdefault(piece[:FIRST].replace(SPACE, " "), set(range(1, FIRST))).add(len(piece))
        self.lengths = spark.createDataFrame([(first, sorted(found)) for first, found in lengths.items()], "first string, lengths array<int>")

    def encode(self, documents: DataFrame) -> DataFrame:
        """doc_id, ids and decoded (the text that the ids give back) of each document.

        Null texts are empty ones, with no ids. Repeated rows and ids and null ids stay as they are.
        """
        spark, pattern = documents.sparkSession, self.pattern
        known = stored(encode_words(frequent_words(documents, self.frequent, pattern).repartition(-(-self.frequent // TASK_WORDS), "word"), [], self.table, self.lengths), "piece-words")
        ready = spark.sparkContext.broadcast({r["word"]: packed(r["ids"], self.bytes) for r in known.toLocalIterator()})
        key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
        characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
        texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).repartition(1 + characters // TASK_CHARACTERS, "key")
        # Both branches use the same columns, so that Spark moves the texts once for both.
        words = texts.select("key", "doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))).alias("word"))
        rare = encode_words(words.join(F.broadcast(known.select("word")), "word", "left_anti"), ["key", "doc_id"], self.table, self.lengths)
        rare = rare.groupBy("key", "doc_id").agg(F.collect_list("word").alias("words"), F.collect_list("ids").alias("paths")).drop("doc_id")
        text_of = {i: (p.replace(SPACE, " ").encode() if i not in self.bytes.values() else bytes([int(p[3:5], 16)])) for p, i, _ in self.pieces}
        of_byte = self.bytes

        def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find, common = re.compile(pattern).findall, ready.value
            for whole in batches:
                for start in range(0, whole.num_rows, 500):
                    batch = whole.slice(start, 500)
                    out, back = [], []
                    for text, own, paths in zip(*(batch[c].to_pylist() for c in ("text", "words", "paths")), strict=True):
                        local = {w: packed(p, of_byte) for w, p in zip(own or (), paths or (), strict=True)}
                        ids = np.frombuffer(b"".join([common.get(w) or local[w] for w in find(text)]), "<i4")
                        out.append(ids)
                        back.append(b"".join(map(text_of.__getitem__, ids.tolist())).decode())
                    cuts = np.cumsum([0, *map(len, out)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(out))), pa.array(back, pa.string())], names=["doc_id", "ids", "decoded"])

        joined = texts.join(rare, "key", "left").select("doc_id", "text", "words", "paths")
        kind = documents.schema["doc_id"].dataType.simpleString()
        return joined.mapInArrow(assemble, f"doc_id {kind}, ids array<int>, decoded string")
