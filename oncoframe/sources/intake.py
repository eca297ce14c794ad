"""Raw intake CSV files, stored one row per line, parsed into typed raw rows.

Each file is a CSV whose first line is its header. Headers vary per file in
spelling, case, order and extra columns, so fields are mapped to the raw
columns by normalised header name, per file. Lines that cannot be parsed are
not dropped silently: they go to a quarantine with a reason.

Splitting uses built-in regular expressions (no Python per line): a line is
well formed when it matches ``FIELD (, FIELD)*`` where a field is either
double-quoted with doubled inner quotes, or unquoted text without commas that
does not start with a quote. The quantifiers are possessive so long quoted
notes neither backtrack nor recurse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe import spec

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# Every field of ",<line>" is a comma followed by one field, so no match is empty.
FIELD_AFTER_COMMA = f",({_QUOTED}|{_PLAIN})"
BOM = "﻿"

# \z, not $, which also matches before a final line end.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def unquote(field: Column) -> Column:
    """Outer quotes removed and doubled quotes undone; unquoted text as it is."""
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of unquoted fields, or NULL when the line's quoting is malformed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    return F.when(line.rlike(WELL_FORMED), F.transform(raw, unquote))


def normalize_name(name: Column) -> Column:
    """Outer white space stripped, lower-cased, each single space turned into '_'."""
    stripped = F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.regexp_replace(F.lower(stripped), " ", "_")


def header_line(line: Column) -> Column:
    """The header text without a leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: raw header names and their normalised column names."""
    h = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(header_line(F.col("line"))).alias("raw_names"))
    return h.withColumn("names", F.transform("raw_names", normalize_name))


def normalized_headers(lines: DataFrame) -> DataFrame:
    """One row per file and header position, with collision flags (no shuffle)."""
    h = headers(lines).withColumn("collides", F.transform(
        "names", lambda n: F.size(F.filter("names", lambda m: m == n)) > 1))
    z = h.select("file_name", F.posexplode(F.arrays_zip("raw_names", "names", "collides"))
                 .alias("pos", "z"))
    return z.select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("z.raw_names").alias("raw_name"), F.col("z.names").alias("column_name"),
                    F.col("z.collides").alias("collides"))


def _kind(name: str) -> int:
    """0 for text columns, 1 for decimal columns, 2 for whole-number columns."""
    return 0 if name in spec.STRING_FIELDS else (1 if name in spec.DOUBLE_FIELDS else 2)


def _value(text: Column, name: str) -> Column:
    """The typed value; NULL where the text is no number of the column's kind or beyond its range."""
    kind = _kind(name)
    if kind == 0:
        return text
    if kind == 1:
        number = text.try_cast("double")
        return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed raw columns and ``reason`` (NULL when parsed).

    Each raw column's position is resolved once per file on the header side
    (one row per file), then joined to the data lines on ``file_name``; a file
    holds a bounded number of lines, so the join has no hot key. Without a header
    a line's field count cannot match it (``field_count``). Fields are
    then read by position with plain expressions that stay in generated code.
    The split and the field texts sit behind a one-row generator so that
    filters on ``reason`` do not copy the regular expressions into every column.
    """
    h = headers(lines).select(
        "file_name", F.size("names").alias("_width"),
        *[F.array_position("names", n).cast("int").alias(f"_p_{n}") for n in spec.RAW_FIELDS])
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(h, "file_name", "left").select(
        "file_name", "line_no", "_width", *[f"_p_{n}" for n in spec.RAW_FIELDS],
        split_fields(F.col("line")).alias("_fields"))

    def text(n):
        pos = F.col(f"_p_{n}")
        t = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        return F.when(~t.isin(*spec.MISSING_TOKENS), t).alias(f"_t_{n}")
    staged = joined.select("file_name", "line_no", F.inline(F.array(F.struct(
        "_width", F.col("_fields"), *[text(n) for n in spec.RAW_FIELDS]))))
    bad = F.lit(False)
    for n in spec.RAW_FIELDS:
        t = F.col(f"_t_{n}")
        bad = bad | (t.isNotNull() & _value(t, n).isNull())
    reason = (F.when(F.col("_fields").isNull(), F.lit("malformed"))
               .when(~F.size("_fields").eqNullSafe(F.col("_width")), F.lit("field_count"))
               .when(bad, F.lit("bad_number")))
    cols = [_value(F.col(f"_t_{n}"), n).alias(n) for n in spec.RAW_FIELDS]
    return staged.select("file_name", "line_no", *cols, reason.alias("reason"))


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Typed raw rows of the lines that parse, in the raw column order."""
    p = parse_lines(lines)
    return p.where(F.col("reason").isNull()).drop("reason")


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that do not parse, with the first reason."""
    p = parse_lines(lines)
    return p.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def read_csv_lines(spark, path: str) -> DataFrame:
    """CSV files under ``path`` as (line_id, file_name, line_no, line) rows, ready for parsing.

    Each file is read whole (one row per file; an intake file is bounded in
    size) and split into lines, so line numbers are exact without a global
    sort. Line ends are ``\\n`` or ``\\r\\n``; a final empty line after the last
    line end is not a line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(
        F.split(F.regexp_replace("value", r"(\r?\n)$", ""), r"\r?\n")).alias("pos", "line"))
    return lines.select(
        F.xxhash64("file_name", "pos").alias("line_id"), "file_name",
        (F.col("pos") + 1).cast("long").alias("line_no"), "line")
