"""Piece ids against a plain search over all paths through whole texts, and exact round trips."""

from __future__ import annotations

import re

import pytest

from oncoframe.llm.piece_codec import SPACE, UNKNOWN, PieceCodec, word_pattern

#: Made-up texts in which pieces lie across punctuation, brackets, spaces and signs, and one with long runs.
JOINED = [
    'He said: "No." ("Yes," she wrote.) See https://example.org/a/../b?x=1&y=[2]; done...',
    "if (a[i] != b->c) { return f('x', \"y\"); }  // 3.14%\n\n\t<div class=\"k\">&amp;</div>",
    "数据获取一个。Привет, мир! 10\u00b2. \x00 \u2581\u2581 caf\u00e9\u2026) " + "=" * 70 + " " * 40 + "Ab9/" * 60 + "internationalisation" * 40,
]


def best_score(codec, text):
    """The best sum of scores over all ways to cut the whole text into pieces."""
    score = {p: s for p, i, s in codec.pieces if i not in codec.bytes.values()}
    text, sums = text.replace(SPACE, "\x00").replace(" ", SPACE), [0.0]
    for stop in range(1, len(text) + 1):
        sums.append(max(sums[start] + score.get(text[start:stop], UNKNOWN if stop == start + 1 else float("-inf")) for start in range(max(0, stop - 16), stop)))
    return sums[-1]


def path_score(codec, row):
    """The score of the ids; the bytes of a character without a piece count once."""
    worth, of_id = {i: s for _, i, s in codec.pieces}, {i: b for b, i in codec.bytes.items()}
    return sum((UNKNOWN if of_id[i] & 0xC0 != 0x80 else 0) if i in of_id else worth[i] for i in row.ids)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_round_trip_and_best_paths(spark, odd_documents, odd_rows, frequent):
    codec = PieceCodec(spark, frequent=frequent)
    extra = spark.createDataFrame([(1000 + i, t, "en", "s", 1, "") for i, t in enumerate(JOINED)], odd_documents.schema)
    rows = codec.encode(odd_documents.union(extra)).collect()
    assert sorted(r.decoded for r in rows) == sorted([r[1] or "" for r in odd_rows] + JOINED)
    for row in rows:
        assert path_score(codec, row) == pytest.approx(best_score(codec, row.decoded))


def test_no_piece_lies_across_a_cut(spark):
    codec = PieceCodec(spark)
    pieces = [p.replace(SPACE, " ") for p, i, _ in codec.pieces if i not in codec.bytes.values()]
    for before in ("", "a", ".", " ", "7"):
        for piece in pieces:
            cuts, at = set(), 0
            for word in re.findall(codec.pattern, before + piece):
                at += len(word)
                cuts.add(at)
            assert not cuts & set(range(len(before) + 1, len(before + piece))), (before, piece)


def test_cuts_follow_the_vocabulary():
    # A made-up vocabulary whose pieces join letters to the punctuation and the space behind them.
    pattern = word_pattern([(p, i, 0.0) for i, p in enumerate(["s,", f",{SPACE}", "12", "a"])])
    assert re.findall(pattern, "as, 12b, c") == ["a", "s, 12b", ", c"]


def test_no_documents(spark, no_documents):
    assert PieceCodec(spark).encode(no_documents).count() == 0
