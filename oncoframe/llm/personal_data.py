"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

A rule's matches are taken leftmost first and do not overlap; one that its check refuses is dropped and not
tried again. Rules are independent of each other, so spans of different kinds may overlap. All of this is
column expressions over one text at a time: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import text_of

SPANS = "array<struct<kind:string,start:int,stop:int,score:double>>"
#: How many characters before and behind a span are read for words that speak for or against it.
BEFORE, BEHIND = 40, 20
#: What such words add to or take from the score.
SHIFT = 0.3
DOUBTS = "example|sample|dummy|version|serial|invoice|order no"


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def small_parts(hit: Column) -> Column:
    """Whether each number between dots is at most 255."""
    return ~F.exists(F.split(hit, r"\."), lambda part: ~part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def mod97(hit: Column) -> Column:
    """ISO 7064: the first four characters moved to the end, letters as 10 to 35, the remainder is 1."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char).cast("long")
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(moved, F.lit(0).cast("long"), add) == 1


@dataclass(frozen=True)
class Rule:
    """A kind of personal data.

    Every match holds the text ``hint`` or, where there is none, a digit. Matches that pass ``check`` start at ``score``;
    ``words`` nearby raise it. ``always`` lists them whatever their score.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    words: str
    score: float = 0.6
    hint: str = ""
    always: bool = False


# Look-behinds and possessive quantifiers keep long runs of letters or digits linear; they change no match.
_NOT_INSIDE = r"(?<![0-9])(?<![0-9][\x20-])"
_ENDS = r"(?![\x20-]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"
RULES = (
    Rule("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda hit: F.lit(True), "mail|contact|write", hint="@", always=True),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", small_parts, "address|host|server|login", always=True),
    Rule("card", rf"{_NOT_INSIDE}[0-9](?:[\x20-]?[0-9]){{15,18}}+{_ENDS}", lambda hit: F.call_function("luhn_check", digits(hit)), "card|visa|credit|karte|carte|tarjeta", always=True),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(digits(hit)).between(8, 15), "phone|call|mobile|tel", hint="+", always=True),
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", mod97, "iban|account|konto|compte|cuenta", score=0.9),
    Rule("amex", rf"{_NOT_INSIDE}3[47](?:[\x20-]?[0-9]){{13}}+{_ENDS}", lambda hit: F.call_function("luhn_check", digits(hit)), "card|amex|american express|credit"),
    Rule("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda hit: F.lit(True), "social security|ssn|tax", score=0.3),
)


def spans_of(text: Column, rule: Rule, least: float) -> Column:
    """The rule's spans in order of their start, in code points, stop exclusive.

    Splitting at the pattern gives the gaps between matches: their lengths sum up to the places, and
    their ends are what stands near a match.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(found.alias("hit"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), F.slice(gaps, F.lit(2), F.size(found)).alias("next"))
    none = F.array().cast(SPANS)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        stop = start + F.length(part["hit"])
        near = F.lower(F.concat_ws(" ", F.right(part["gap"], F.lit(BEFORE)), F.left(part["next"], F.lit(BEHIND))))
        shift = F.when(near.rlike(rf"\b(?:{rule.words})"), SHIFT).otherwise(0.0) - F.when(near.rlike(rf"\b(?:{DOUBTS})"), SHIFT).otherwise(0.0)
        score = F.round(F.least(F.lit(1.0), F.lit(rule.score) + shift), 2)
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), stop.alias("stop"), score.alias("score"))
        holds = rule.check(part["hit"]) & (F.lit(rule.always) | (score >= least))
        return F.struct(stop.alias("at"), F.when(holds, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    holds = text.contains(rule.hint) if rule.hint else text.rlike(rule.pattern)
    return F.when(holds, F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(none)


def personal_spans(text: Column, rules: Sequence[Rule] = RULES, least: float = 0.5) -> Column:
    """All spans as structs (kind, start, stop, score), by the order of the rules, then by start."""
    # Most texts hold no sign of any kind, so one look at them is enough.
    signs = "|".join(sorted({re.escape(rule.hint) or "[0-9]" for rule in rules}))
    return F.when(text.rlike(signs), F.concat(*[spans_of(text, rule, least) for rule in rules])).otherwise(F.array().cast(SPANS))


def find_personal_data(documents: DataFrame, rules: Sequence[Rule] = RULES, least: float = 0.5) -> DataFrame:
    """doc_id and spans for each row.

    Null texts are empty ones and have no spans. Null ids and repeated rows stay as they are, other
    columns are ignored, and an empty table gives an empty result. A spaced account number right before
    another word of capitals is read together with it and missed.
    """
    return documents.select("doc_id", personal_spans(text_of(), rules, least).alias("spans"))


def mask_personal_data(documents: DataFrame, rules: Sequence[Rule] = RULES, least: float = 0.5) -> DataFrame:
    """The documents with [kind] in place of each span; a null text stays null.

    A span that starts inside an earlier one goes with it, and the mark names the first of them.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), out.alias("out"))

    by_start = F.array_sort(F.transform(personal_spans(text, rules, least), lambda s: F.struct(s["start"].alias("start"), (-s["stop"]).alias("wide"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    masked = F.aggregate(by_start, start, cut, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text))))
    return documents.withColumn("text", masked)
