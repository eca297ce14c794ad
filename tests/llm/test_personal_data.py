"""Spans of personal data against Python's regular expressions and plain checksums. All data here is made up for the test."""

from __future__ import annotations

import hashlib
import re

from oncoframe.llm.personal_data import find_personal_data, mask_personal_data
from oncoframe.llm.queries import personal_data_spans


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def count(hit: str) -> int:
    return len(re.sub("[^0-9]", "", hit))


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: max(map(int, hit.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 16 <= count(hit) <= 19 and luhn(re.sub("[^0-9]", "", hit))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 8 <= count(hit) <= 15),
}
TEXTS = [
    "Write to a.b+c@mail-1.example.com, or x@y@z.org.", "é\U0001f600 a@b.c_d@e.f..g@h.i.", "no@dot and @home and ...@a.b", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 5", "4111  1111 1111 1111 and 44111111111111111 0000000000000000", "+1 (017) 555-7713 +49 30 1234567890123456 +12 +1.2.3.4.5.6.7.8", "+1+15550001111 - +4 4111111111111111 ",
    "", None, "9" * 5000, "a" * 5000 + "@" + "b." * 3000 + "c", "1 " * 5000, "1.1.1.1 " * 300, "+1" + " " * 5000, "x@a.b" * 200,
]


def expected(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, check) in BASE.items() for m in re.finditer(pattern, text or "") if check(m[0])]


def test_base_spans_equal_plain_matches(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[0], (None, "a@b.c")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data_spans(spark, str(tmp_path)).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        want = expected(TEXTS[row.doc_id]) if row.doc_id is not None else ["email:0:5"]
        assert [s for s in row.spans.split(",") if s.split(":")[0] in BASE] == want
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(kind) for s in want) for kind in BASE]


def test_checksums_and_words_nearby_decide_on_other_kinds(spark):
    texts = {
        "Konto DE89 3704 0044 0532 0130 00 bitte": ["iban"], "GB82WEST12345698765432": ["iban"], "GB83WEST12345698765432": [],
        "ssn 078-05-1120": ["ssn"], "part 078-05-1120": [], "ssn 078-05-1120, an example": [], "amex 3782 822463 10005": ["amex"], "3782 822463 10006": [],
    }
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert {t: [s.kind for s in spans] for t, spans in found.items()} == texts
    scores = {r.doc_id: r.spans[0].score for r in find_personal_data(spark.createDataFrame([(t, t) for t in ("mail a@b.c", "a@b.c", "dummy a@b.c")], "doc_id string, text string")).collect()}
    assert scores == {"mail a@b.c": 0.9, "a@b.c": 0.6, "dummy a@b.c": 0.3}


def test_masking_keeps_all_else(spark, no_documents):
    docs = spark.createDataFrame([(1, "é a@b.c, +1, 4111111111111111 end", "x"), (2, None, "y"), (3, "plain", "z"), (3, "plain", "z")], "doc_id long, text string, spans string")
    assert sorted(tuple(r) for r in mask_personal_data(docs).collect()) == [(1, "é [email], +1, [card] end", "x"), (2, None, "y"), (3, "plain", "z"), (3, "plain", "z")]
    assert mask_personal_data(no_documents).count() == find_personal_data(no_documents).count() == 0
