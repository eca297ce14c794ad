"""Toxic passages on made-up texts whose marked words are known."""

from __future__ import annotations

import itertools
import random

import pytest

from oncoframe.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity, toxic_passages


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        words, toxic = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randrange(5, 200))], i % 4 == 0
        for _ in range(rng.randrange(3, 6) if toxic else rng.random() < 0.05):
            words.insert(rng.randrange(len(words)), rng.choice(["vile", "foul", "nasty"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(labelled, odd_documents, no_documents):
    model = fit_toxicity(labelled.drop("toxic"), labelled.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    rows = score_toxicity(labelled, model).join(labelled.where("doc_id % 3 = 1"), "doc_id").collect()
    assert sum((r.toxicity >= 0.7) == r.toxic for r in rows) >= 0.97 * len(rows)
    assert any("vile" in p for p in toxic_passages("a b c Vile foul nasty vile foul d e", model))
    assert drop_toxic(odd_documents, model).columns == odd_documents.columns
    assert drop_toxic(odd_documents, model).count() == odd_documents.count()
    assert score_toxicity(no_documents, model).count() == 0
    assert fit_toxicity(no_documents, labelled.select("doc_id", "toxic")).weights == {}


def test_segments_are_the_best_ones():
    rng, model = random.Random(4), ToxicityModel({"bad": 0.12, "worse": 0.3})
    for _ in range(50):
        tokens = rng.choices(["bad", "worse", "fine"], [1, 1, 8], k=40)
        scores = [model.weights.get(t, -model.drift) for t in tokens]
        sums = list(itertools.accumulate(scores, initial=0))
        best = max(0, *(sums[j] - sums[i] for i in range(41) for j in range(i, 41)))
        assert max([0, *(s for s, _, _ in model.segments(" ".join(tokens))[0])]) == pytest.approx(best)


def test_scores_fall_over_clean_text_however_many_words_lean(spark):
    """Made-up texts in which many common words lean a little towards the toxic ones."""
    rng = random.Random(4)
    common = [a + b for a in "bcdfglmnprst" for b in ("amo", "eni", "oru", "ula", "ipe")]
    rows = [(i, " ".join(rng.choices(common[: 60 if i % 2 else 30], k=60) + ["vilest"] * (i % 2)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert model.decay > 0.01 and sum(i % 2 == 0 for i in kept) > 280 and sum(i % 2 for i in kept) < 20


def inflected(rng, stems, held):
    """A made-up text of chance words, with some forms of the stems."""
    form = lambda: "".join(rng.choices("aeioulmnrst", k=4))
    words = [rng.choice("bdfgkp") + form() for _ in range(80)]
    for _ in range(held):
        words.insert(rng.randrange(40, 48), rng.choice(stems) + form())
    return " ".join(words)


def test_forms_of_a_word_share_their_evidence(spark):
    """Made-up insults that hardly ever come in the same form twice."""
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, inflected(rng, ["vexil", "quorp"], 5 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    rows = score_toxicity(docs, model).join(docs.where("doc_id % 3 = 1"), "doc_id").collect()
    assert sum((r.toxicity >= 0.7) == r.toxic for r in rows) >= 0.97 * len(rows)


def test_near_copies_count_once(spark):
    """Made-up texts: one toxic text comes forty times with another last word, and its harmless words stay harmless."""
    rng = random.Random(8)
    copied = inflected(rng, ["vexil"], 0)
    texts = [(f"{copied} end{i} vile foul", 1) for i in range(40)] + [(inflected(rng, ["vexil"], 0) + " vile foul" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert model.weight("vile") > 0 and not any(map(model.weight, copied.split()))


def test_longest_known_beginning_counts():
    model = ToxicityModel({"vile": 0.1, "vile-": 0.2, "vilest-": 0.3, "bad": 0.4})
    assert [model.weight(w) for w in ("vile", "vilely", "vilestly", "bad", "badly", "vil")] == [0.1, 0.2, 0.3, 0.4, 0.0, 0.0]
