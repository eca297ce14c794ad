"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads windows of bytes forwards and backwards, gives every position a probability for each
language, and a text gets the mean over its positions. It is trained in numpy by backpropagation through
time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each language that train the network, by a seeded hash of the text; bytes of each.
FIT_TEXTS, FIT_BYTES = 400, 640
WINDOW, WIDTH, BATCH = 64, 8, 2048


class ByteNetwork:
    """Weights for both directions side by side: gates z and r and the candidate, each WIDTH wide."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng, h = np.random.default_rng(seed), WIDTH
        self.languages = languages
        shapes = {"read": (2, 257, 3 * h), "gate": (2, h, 2 * h), "carry": (2, h, h), "out": (2 * h, len(languages)), "bias": (1, len(languages))}
        self.p = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}

    def states(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States (step, direction, row, width) for byte windows x (step, direction, row); direction 1 is reversed."""
        h, n = WIDTH, x.shape[2]
        out, trace, state = np.empty((len(x), 2, n, h), np.float32), [], np.zeros((2, n, h), np.float32)
        side = np.arange(2)[:, None]
        for t, at in enumerate(x):
            given = self.p["read"][side, at]
            gates = np.tanh((given[..., : 2 * h] + state @ self.p["gate"]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            z, r = gates[..., :h], gates[..., h:]
            new = np.tanh(given[..., 2 * h :] + (r * state) @ self.p["carry"])
            if n <= 512:
                trace.append((state, z, r, new))
            state = state + z * (new - state)
            out[t] = state
        return out, trace

    def chances(self, states: np.ndarray) -> np.ndarray:
        """Each position's language probabilities (step, row, language)."""
        both = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        s = both @ self.p["out"] + self.p["bias"]
        s = np.exp(s - s.max(-1, keepdims=True))
        return s / s.sum(-1, keepdims=True)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss over the positions of windows x (step, row), none of which is padding."""
        h, both_ways = WIDTH, np.stack([x, x[::-1]], 1)
        states, trace = self.states(both_ways)
        d = self.chances(states)
        d[:, np.arange(len(label)), label] -= 1
        d /= d.shape[0] * d.shape[1]
        both = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        g = {k: np.zeros_like(w) for k, w in self.p.items()}
        g["out"], g["bias"] = np.einsum("tnh,tnl->hl", both, d), d.sum((0, 1))[None]
        back = d @ self.p["out"].T
        seen, carried = np.stack([back[..., :h], back[::-1, :, h:]], 1), np.zeros_like(trace[0][0])
        turn = lambda w: w.transpose(0, 2, 1)
        for t in range(len(x) - 1, -1, -1):
            state, z, r, new = trace[t]
            ds = seen[t] + carried
            dn = ds * z * (1 - new * new)
            dk = dn @ turn(self.p["carry"])
            dg = np.concatenate([ds * (new - state) * z * (1 - z), dk * state * r * (1 - r)], -1)
            g["carry"] += turn(r * state) @ dn
            g["gate"] += turn(state) @ dg
            for side in range(2):
                np.add.at(g["read"][side], both_ways[t, side], np.concatenate([dg, dn], -1)[side])
            carried = ds * (1 - z) + dk * r + dg @ turn(self.p["gate"])
        return g

    def fit(self, x: np.ndarray, label: np.ndarray, steps: int = 250, batch: int = 128, rate: float = 0.02, seed: int = 2) -> ByteNetwork:
        rng, m, v = np.random.default_rng(seed), dict.fromkeys(self.p, 0.0), dict.fromkeys(self.p, 0.0)
        for t in range(1, steps + 1):
            at = rng.integers(0, len(x), batch)
            for k, g in self.gradients(x[at].T, label[at]).items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                self.p[k] = (self.p[k] - rate * (1 - t / (steps + 1)) * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each text; every text has at least one byte.

        What is left of a text's last window holds the text again from its start, as in training, and does not count.
        """
        sizes = np.array([len(t) for t in texts])
        windows = -(-sizes // WINDOW)
        flat, real = np.empty(windows.sum() * WINDOW, np.int16), np.zeros(windows.sum() * WINDOW, np.float32)
        starts = np.cumsum(windows) - windows
        for text, start, count in zip(texts, starts * WINDOW, windows * WINDOW, strict=True):
            flat[start : start + count] = np.resize(np.frombuffer(text, np.uint8), count)
            real[start : start + len(text)] = 1
        x, real, owner = flat.reshape(-1, WINDOW), real.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), windows)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(x), BATCH):
            part = x[i : i + BATCH].T
            chances = self.chances(self.states(np.stack([part, part[::-1]], 1))[0])
            np.add.at(total, owner[i : i + BATCH], np.einsum("tnl,tn->nl", chances, real[i : i + BATCH].T))
        return total / sizes[:, None]


def fit_language_network(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> ByteNetwork | None:
    """Train on rows (text, lang); null languages and texts without a letter don't count. None without any row."""
    # Numbering within a language is bounded before the shuffle by the group limit below.
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", F.substr("text", F.lit(1), F.lit(FIT_BYTES)).alias("start"), F.xxhash64("text").alias("draw"))
    sample = rows.withColumn("n", F.expr("row_number() over (partition by lang order by draw, start)")).where(F.col("n") <= fit_texts).select("lang", "start").collect()
    if not sample:
        return None
    languages = sorted({r["lang"] for r in sample})
    x, label = [], []
    for row in sorted(sample):
        text = row["start"].encode()
        text = text * (-(-WINDOW // len(text)))
        for i in range(0, len(text) - WINDOW + 1, WINDOW):
            x.append(np.frombuffer(text[i : i + WINDOW], np.uint8))
            label.append(languages.index(row["lang"]))
    order = np.random.default_rng(0).permutation(len(x))
    label_of = np.array(label)
    each = min(np.bincount(label_of).max(), 2000)
    even = np.concatenate([np.resize(order[label_of[order] == k], each) for k in range(len(languages))])
    return ByteNetwork(languages).fit(np.array(x)[even].astype(np.int64), label_of[even])


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score of each document, from its whole text.

    Null texts and those without a letter are und with score 0, as all are without a network. Repeated
    rows and ids stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = batch["text"].to_pylist()
                known = [i for i, t in enumerate(texts) if network and t and any(map(str.isalpha, t))]
                name, score = ["und"] * len(texts), [0.0] * len(texts)
                if known:
                    found = network.predict([texts[i].encode() for i in known])
                    for i, best, p in zip(known, found.argmax(1), found.max(1), strict=True):
                        name[i], score[i] = network.languages[best], min(1.0, float(p))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(name), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
