"""Intake CSV parsing against a plain-Python reading of the same rules; CSV export round trip."""

from __future__ import annotations

import csv
import io
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from oncoframe import spec
from oncoframe.plans import cleaning_queries as cq
from oncoframe.plans import jobs
from oncoframe.sources import intake, tables


def split_line(line):
    """Fields of a CSV line, or None when quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            if j == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def norm(name):
    return name.strip().lower().replace(" ", "_")


def parse_value(text, name):
    if text is None or text in spec.MISSING_TOKENS:
        return None, False
    if name in spec.STRING_FIELDS:
        return text, False
    if name in spec.DOUBLE_FIELDS:
        ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        return (float(text), False) if ok else (None, True)
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", text)
    return (int(m.group(1)), False) if m else (None, True)


def plain_parse(path):
    t = pq.read_table(path).to_pylist()
    headers = {r["file_name"]: [norm(x) for x in split_line(r["line"].lstrip("﻿"))]
               for r in t if r["line_no"] == 1}
    out = {}
    for r in t:
        if r["line_no"] == 1 or r["line"] == "":
            continue
        names = headers[r["file_name"]]
        f = split_line(r["line"])
        key = (r["file_name"], r["line_no"])
        if f is None:
            out[key] = ("malformed", None)
            continue
        if len(f) != len(names):
            out[key] = ("field_count", None)
            continue
        vals, bad = {}, False
        for c in spec.RAW_FIELDS:
            text = f[names.index(c)] if c in names else None
            v, b = parse_value(text, c)
            vals[c], bad = v, bad or b
        out[key] = ("bad_number", None) if bad else (None, vals)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intake_parse_matches_plain_reading(spark, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = plain_parse(tables.table_path(sf_dir, "intake_lines"))
    got = intake.parse_lines(tables.intake_lines(spark, sf_dir)).collect()
    assert len(got) == len(expected)
    for r in got:
        reason, vals = expected[(r["file_name"], r["line_no"])]
        assert r["reason"] == reason, (r["file_name"], r["line_no"])
        if vals:
            for c in spec.RAW_FIELDS:
                a, b = r[c], vals[c]
                assert (a == b) or (isinstance(a, float) and math.isclose(a, b)), (c, a, b)


def test_normalized_headers_flag_collisions(spark):
    lines = spark.createDataFrame(
        [(1, "f1", 1, '﻿Patient ID," Bmi ","patient id",Patient  ID'), (2, "f1", 2, "1,2,3,4")],
        tables.INTAKE_LINES)
    rows = intake.normalized_headers(lines).orderBy("position").collect()
    assert [r["column_name"] for r in rows] == ["patient_id", "bmi", "patient_id", "patient__id"]
    assert [r["collides"] for r in rows] == [True, False, True, False]
    assert rows[1]["raw_name"] == " Bmi "


def test_export_round_trip(spark, sf01):
    lines = jobs.export_feature_csv(spark, sf01)
    header = ",".join(spec.FEATURE_COLUMNS[1:])
    text = header + "\n" + "\n".join(r["line"] for r in lines.collect())
    parsed = list(csv.reader(io.StringIO(text)))[1:]
    feats = cq.feature_rows(spark, sf01).drop(spec.ORDER_COL)
    types = {f.name: f.dataType.simpleString() for f in feats.schema.fields}

    def render(v, t):
        if v is None:
            return ""
        return repr(float(v)) if t == "double" else str(v)
    expected = sorted(tuple(render(r[c], types[c]) for c in feats.columns) for r in feats.collect())
    got = sorted(tuple(x) for x in parsed)
    assert got == expected
    raw_lines = [r["line"] for r in lines.collect()]
    assert any('," Lung",' in x for x in raw_lines)
    assert len(raw_lines) == len(expected) and header not in raw_lines


def test_csv_files_read_as_lines(spark, tmp_path):
    # A made-up intake file: BOM header, a quoted label with a comma, a missing token.
    text = '﻿Patient ID,Cancer Type,Age\r\n1,"Lung, left",NA\r\n\r\n2,Skin,40\r\n'
    (tmp_path / "a.csv").write_text(text, encoding="utf-8")
    lines = intake.read_csv_lines(spark, str(tmp_path))
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]
    rows = intake.parsed_rows(lines).orderBy("line_no").collect()
    assert [(r["patient_id"], r["cancer_type"], r["age"]) for r in rows] == \
        [(1, "Lung, left", None), (2, "Skin", 40)]


def test_intake_file_summary_adds_up(spark, sf01):
    s = jobs.intake_file_summary(spark, sf01).collect()
    for r in s:
        assert r["data_lines"] == r["parsed"] + r["malformed"] + r["field_count"] + r["bad_number"]
    assert sum(r["parsed"] for r in s) == intake.parsed_rows(tables.intake_lines(spark, sf01)).count()
