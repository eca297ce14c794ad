"""Sketch likeness against sets of pieces, and the edited texts against plain slicing."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from oncoframe.llm.fingerprints import fingerprint_edits, likeness


def test_peeled_likeness_is_exact():
    rng = np.random.default_rng(3)
    ours = [rng.integers(-(2**62), 2**62, n) for n in (0, 0, 1, 5, 50, 3000)]
    theirs = [np.concatenate([x[: len(x) // 2], rng.integers(-(2**62), 2**62, k)]) for x, k in zip(ours, (0, 3, 1, 0, 9, 2000), strict=True)]
    for x, y, got in zip(ours, theirs, likeness(ours, theirs), strict=True):
        assert got == pytest.approx(len({*x} & {*y}) / len({*x} | {*y}) if len(x) + len(y) else 1)


def test_edits_and_neighbours(odd_documents, odd_rows):
    rows = sorted(((-(2**62) if r[0] is None else r[0], r[1] or "") for r in odd_rows), key=lambda r: (-r[0], r[1].encode()))
    expected = []
    for i, (_, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(i + 1) % len(rows)][1]
        edited = text[: len(text) - half] + following[:half]
        expected.append((len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprint_edits(odd_documents).collect()
    assert sorted((r.n_chars, r.edited_sha256) for r in got) == sorted(expected)
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in got)
    assert len({r.fingerprint for r in got if r.n_chars == 0}) == 1
    long = [r for r in got if r.n_chars > 200]
    assert np.mean([r.near_edited for r in long]) > 0.2 > np.mean([r.near_next for r in long])


def test_no_documents(no_documents):
    assert fingerprint_edits(no_documents).count() == 0
