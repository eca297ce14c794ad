"""Secret scans over every stored version of a text, each distinct text scanned once per rule version.

A version is a row (path, text). Its blob is the SHA-256 of its text; the ledger is a table of
(blob, rule_version, spans) that says which blobs were scanned by which rules and what they hold. A run
scans only pairs of blob and rule version that the ledger lacks and joins its spans to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import stored, text_of

LEDGER_SCHEMA = "blob binary, rule_version string, spans array<struct<start:int,place:int,kind:string,stop:int>>"


@dataclass(frozen=True)
class Rule:
    """kind, pattern, the least length of the given group, and a plain hint that every match holds."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""


#: Rules of one version, in the order in which spans with one start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?s:.*?)(?:-----END [A-Z ]*PRIVATE KEY-----|\z)", hint="PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint=".eyJ"),
)
RULE_VERSION = "2027-01-10"


def spans_of(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, place, kind, stop) in code points, stop exclusive.

    Splitting at the pattern gives the gaps between matches, so their lengths sum up to the places.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(found.alias("hit"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
                         F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,place:int,kind:string,stop:int>>").alias("spans"))
    start = start.withField("spans", F.array().cast("array<struct<start:int,place:int,kind:string,stop:int>>"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        stop = begin + F.length(part["hit"])
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(F.length(part["secret"]) >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    holds = text.contains(rule.hint) if rule.hint else text.rlike(rule.pattern)
    return F.when(holds, F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(start["spans"])


def scan_blobs(blobs: DataFrame, rules=RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows for blobs (blob, text): all spans by start, then by the rules' order."""
    spans = F.array_sort(F.concat(*[spans_of(F.col("text"), r, i) for i, r in enumerate(rules)]))
    return blobs.select("blob", F.lit(rule_version).alias("rule_version"), spans.alias("spans"))


def scan_versions(versions: DataFrame, path: str = "doc_id", ledger: DataFrame | None = None, rules=RULES,
                  rule_version: str = RULE_VERSION) -> tuple[DataFrame, DataFrame]:
    """The spans of every version and the ledger rows that this run adds.

    Returns (rows with path, blob and spans; new ledger rows), the second already stored. Null texts
    are empty ones and have no spans. Repeated rows and null paths stay as they are. An empty table
    gives two empty results. Append the new rows to the ledger to skip their blobs next time.
    """
    seen = versions.select(F.col(path).alias("path"), text_of().alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    fresh = seen.select("blob", "text")
    if ledger is not None:
        fresh = fresh.join(ledger.where(F.col("rule_version") == rule_version).select("blob"), "blob", "left_anti")
    # first() runs before the shuffle too, so a text with many copies leaves each task once.
    fresh = fresh.groupBy("blob").agg(F.first("text").alias("text"))
    added = stored(scan_blobs(fresh, rules, rule_version), "secret-ledger")
    known = added if ledger is None else added.unionByName(ledger.where(F.col("rule_version") == rule_version).select(*added.columns))
    clean = F.array().cast(added.schema["spans"].dataType)
    held = known.where(F.size("spans") > 0).select("blob", "spans")
    found = seen.select("path", "blob").join(held, "blob", "left").select("path", "blob", F.coalesce("spans", clean).alias("spans"))
    return found.withColumnRenamed("path", path), added


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact_secrets(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The documents with each secret span replaced by [kind]; rows without one are unchanged.

    Spans that lie in an earlier, wider one go with it. A null text stays null.
    """
    keep, text = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), F.col("row.text")

    def cut(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), out.alias("out"))

    _, added = scan_versions(documents, ledger=ledger)
    known = added if ledger is None else added.unionByName(ledger.where(F.col("rule_version") == RULE_VERSION).select(*added.columns))
    held = known.where(F.size("spans") > 0).select("blob", "spans")
    rest = lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text)))
    # Whole rows travel as one column, so that no name of theirs can clash with one here.
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.unhex(F.sha2("text", 256)).alias("blob")).join(held, "blob", "left")
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", keep, cut, rest))
    return rows.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
