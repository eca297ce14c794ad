"""The network's gradients against differences, and held-out accuracy on made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from oncoframe.llm.language_id import ByteNetwork, fit_language_network, identify_languages


def test_gradients():
    rng, net = np.random.default_rng(1), ByteNetwork(["a", "b", "c"])
    net.p = {k: w.astype(float) for k, w in net.p.items()}
    x, label = rng.integers(97, 100, (7, 5)), rng.integers(0, 3, 5)
    loss = lambda: -np.log(net.chances(net.states(np.stack([x, x[::-1]], 1))[0])[:, np.arange(5), label]).mean()
    for name, g in net.gradients(x, label).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        net.p[name][at] += 1e-2
        up = loss()
        net.p[name][at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(g[at], rel=0.02), name
        net.p[name][at] += 1e-2


def test_held_out_accuracy(spark, odd_documents, no_documents):
    rng, parts = random.Random(1), {"xa": ["th", "ing", "er", "on"], "xb": ["él", "oux", "er", "on"], "xc": ["sch", "ung", "er", "än"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(4, 80))), lang) for i, lang in enumerate(list(parts) * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = fit_language_network(docs.where("doc_id % 4 < 3"))
    held = identify_languages(docs, network).join(docs.where("doc_id % 4 = 3"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    # Short texts fill only part of a window, which must not mislead.
    short = docs.selectExpr("doc_id", "substr(text, 1, 14) as text", "lang").where("doc_id % 4 = 3")
    cut = identify_languages(short, network).join(short, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in cut) >= 0.9 * len(cut)
    signs = spark.createDataFrame([(1, "½ ² ① Ⅷ 42 _"), (2, "½ a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify_languages(signs, network).orderBy("doc_id").collect()] == [True, False]
    odd = {r.doc_id: r for r in identify_languages(odd_documents, network).collect()}
    assert len(odd) > 50 and odd[44 * 3].lang_pred == "und" and all(0 <= r.score <= 1 for r in odd.values())
    assert fit_language_network(no_documents) is None
    assert identify_languages(odd_documents, None).where("lang_pred <> 'und'").count() == 0
