"""Small document tables that the tests of this folder build for themselves."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeghinorst", k=rng.randint(1, 8))) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up texts: usual ones, copies, near copies, nulls, empty and long ones, repeated rows and ids."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[2].upper(), None, "", "   \n\t", "a", "\u2581 \U0001f600 \u00e9\u00e9", "x" * 5000, prose(rng, 6000)]
    rows = [(i * 3, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (3, "another text with an id in use", "en", "s1", None, None), (None, "no id", None, None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
