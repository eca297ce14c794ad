"""Toxic passages as maximum-scoring segments of token log-odds.

Fitting compares how many toxic and clean labelled texts hold each token, with an informative Dirichlet
prior from all of them; a token counts by the lower end of its log-odds, every other one costs a little.
Beginnings of words are tokens too, so that inflected and compound forms share their evidence, and near
copies of a text count once.
Scoring walks each whole text once and keeps every maximal segment (Ruzzo and Tompa). A segment's chance
under clean text follows the extreme-value law of Karlin and Altschul; the surprise of all significant
segments, calibrated on the labelled texts, gives the text's probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import stored

#: The model is fitted on at most so many labelled texts, chosen by a seeded hash of the id.
FIT_ROWS = 20_000
#: What a token without evidence costs at least; the weight of the prior; the deviations taken off a log-odds.
DRIFT, PRIOR, DEVIATIONS = 0.05, 100.0, 2.5
TOKEN = re.compile(r"[^\W\d_]+")
#: Letters of the beginnings that count beside whole words; a beginning is written with a hyphen behind it.
BEGINNINGS = (4, 5, 6)
#: Odd factors that put the hashes of a text's words in different orders.
ORDERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    drift: float = DRIFT
    bias: float = -4.0
    slope: float = 1.0

    def __post_init__(self):
        """Beginnings by length, and how words with a weight start: most others are passed over by that."""
        self.starts = [{t[:-1]: w for t, w in self.weights.items() if t[-1] == "-" and len(t) == k + 1} for k in BEGINNINGS]
        self.heads = {t[: BEGINNINGS[0]] for t in self.weights}

    def weight(self, token: str) -> float:
        """The weight of the word, or else of its longest beginning that has one."""
        (a, b, c), (short, middle, long) = BEGINNINGS, self.starts
        return self.weights.get(token) or long.get(token[:c]) or middle.get(token[:b]) or short.get(token[:a]) or 0.0

    def segments(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        """Every maximal scoring segment as (score, first token, last token), and the number of tokens."""
        heads, head, weight, n = self.heads, BEGINNINGS[0], self.weight, 0
        # Sum before, sum after, first, last, and the place of the last run before it that starts from a lower sum.
        runs: list[tuple[float, float, int, int, int]] = []
        total, seen = 0.0, 0
        tokens = TOKEN.findall(text.lower())
        for n, w in [(i, w) for i, t in enumerate(tokens) if t[:head] in heads and (w := weight(t))]:
            total -= self.drift * (n - seen)
            before, total, first, seen = total, total + w, n, n + 1
            lower = len(runs) - 1
            while lower >= 0:
                start, end, begin, _, link = runs[lower]
                if start < before:
                    if end >= total:
                        break
                    before, first = start, begin
                    del runs[lower:]
                lower = link
            runs.append((before, total, first, n, lower))
        return [(after - before, first, last) for before, after, first, last, _ in runs], len(tokens)

    def surprise(self, text: str | None) -> float:
        """The sum of -ln(expected number of such segments in clean text) over significant segments."""
        found, n = self.segments(text or "")
        return sum(max(0.0, self.decay * score - math.log(n + 1)) for score, _, _ in found)

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + self.slope * math.log1p(self.surprise(text))))))


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of the text's words in each of a few orders, which near copies mostly share."""
    for batch in batches:
        sketches = []
        for text in batch["text"].to_pylist():
            hashes = np.array([zlib.crc32(w.encode()) for w in set(TOKEN.findall((text or "").lower()))] or [0], np.uint32)
            sketches.append((hashes[:, None] * ORDERS).min(0).tobytes())
        yield pa.RecordBatch.from_arrays([batch["text"], batch["toxic"], pa.array(sketches, pa.binary())], names=["text", "toxic", "sketch"])


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each word and beginning; the empty token counts the texts."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            held = set(TOKEN.findall((text or "").lower()))
            counts[toxic].update({"", *held, *(f"{w[:k]}-" for k in BEGINNINGS for w in held if len(w) >= k)})
    words = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_pydict({"token": pa.array(words, pa.string()), "clean": pa.array([counts[0][w] for w in words], pa.int64()), "toxic": pa.array([counts[1][w] for w in words], pa.int64())})


def telling(found: dict[str, float]) -> dict[str, float]:
    """The weights without words and beginnings that say no more than a shorter beginning of theirs."""
    def shorter(token: str) -> list[str]:
        letters = token.removesuffix("-")
        return [b for k in BEGINNINGS if k <= len(letters) and (b := f"{letters[:k]}-") != token]

    return {t: w for t, w in found.items() if all(found.get(b, 0.0) < w for b in shorter(t))}


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on texts whose id has a label toxic of 0 or 1 in labels; without both kinds all texts score low.

    Only the labels choose the rows, and only the texts chosen are moved. Near copies with the same label count
    once: what they share tells no more than one text does.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    labelled = labelled.mapInArrow(sketched, "text string, toxic int, sketch binary")
    rows = stored(labelled.groupBy("sketch", "toxic").agg(F.min("text").alias("text")).select("text", "toxic"), "labelled-texts")
    counts = rows.mapInArrow(count_tokens, "token string, clean long, toxic long").groupBy("token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    texts = counts.where("token = ''").first()
    if not texts or not texts["clean"] or not texts["toxic"]:
        return ToxicityModel()
    clean, toxic = float(texts["clean"]), float(texts["toxic"])
    share = (F.col("clean") + F.col("toxic") + 0.5) / (clean + toxic + 1)
    odds = lambda held, n: (F.col(held) + share * PRIOR) / (n + PRIOR - F.col(held) - share * PRIOR + 1e-9)
    deviation = F.sqrt(1 / (F.col("toxic") + share * PRIOR) + 1 / (F.col("clean") + share * PRIOR))
    weight = F.log(odds("toxic", toxic) / odds("clean", clean)) - DEVIATIONS * deviation
    # A token needs several toxic texts for a positive weight, so their number is bounded by the fitted rows.
    marked = counts.where("token <> '' and toxic >= 3").withColumn("weight", weight).where("weight > 0").select("token", "weight", "clean").collect()
    model = ToxicityModel(telling({r["token"]: r["weight"] for r in marked}))
    if not marked:
        return model
    held = np.array([[r["weight"], (r["clean"] + 0.5) / (clean * 100)] for r in marked if r["token"] in model.weights])
    # The extreme-value law needs scores that fall on average over clean text. Common words with a little weight
    # add up, the more so the more texts there are to tell it by, and then other tokens have to cost more.
    common = min(0.9, held[:, 1].sum())
    model.drift = max(DRIFT, 2 * float(held[:, 0] @ held[:, 1]) / (1 - common))
    low, high = 0.0, 20.0
    for _ in range(60):
        model.decay = (low + high) / 2
        gain = (held[:, 1] * np.expm1(model.decay * held[:, 0])).sum() + (1 - common) * math.expm1(-model.decay * model.drift)
        low, high = (low, model.decay) if gain > 0 else (model.decay, high)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([math.log1p(model.surprise(t)) for t in batch["text"].to_pylist()], pa.float64()), batch["toxic"]], names=["x", "toxic"])

    seen = rows.mapInArrow(measure, "x double, toxic int").groupBy(F.round("x", 2).alias("x")).agg(F.count("x").alias("n"), F.sum("toxic").alias("toxic")).toPandas()
    x, n, y = (seen[c].to_numpy(float) for c in ("x", "n", "toxic"))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(at[0] + at[1] * x)))
        slope = np.array([(y - n * p).sum(), ((y - n * p) * x).sum()]) - 0.1 * at
        w = n * p * (1 - p)
        bend = np.array([[w.sum(), (w * x).sum()], [(w * x).sum(), (w * x * x).sum()]]) + 0.1 * np.eye(2)
        at = np.clip(at + np.clip(np.linalg.solve(bend, slope), -2, 2), [-20, 0], [5, 20])
    model.bias, model.slope = map(float, at)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity (0 to 1) of each document; null and empty texts get the lowest value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.probability(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], names=["doc_id", "toxicity"])

    return documents.select("doc_id", "text").mapInArrow(run, documents.select("doc_id").schema.add("toxicity", "double"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents below the threshold, all their columns as they were."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.probability(t) < threshold for t in batch["text"].to_pylist()], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def toxic_passages(text: str, model: ToxicityModel) -> list[str]:
    """The text of every significant segment, in order."""
    spans = [m.span() for m in TOKEN.finditer(text.lower())]
    found, n = model.segments(text)
    return [text[spans[a][0] : spans[b][1]] for score, a, b in found if model.decay * score > math.log(n + 1)]
