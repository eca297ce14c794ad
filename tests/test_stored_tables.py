"""Jobs store what they return, leave earlier runs alone and work on tables without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oncoframe.plans import cleaning_queries as cq
from oncoframe.plans import jobs
from oncoframe.plans import request_queries as sq
from oncoframe.sources import intake, tables
from oncoframe.sources.store import latest_run, output_root, read_committed

STORED = [
    (cq.clean_patient_records, "cleaned"),
    (cq.derive_feature_table, "features"),
    (cq.removed_rows_by_rule, "quarantine"),
    (jobs.build_feature_table, "features"),
    (jobs.build_features_from_intake_files, "features"),
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in tables.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query,table", STORED, ids=[q.__name__ for q, _ in STORED])
def test_returned_rows_are_the_stored_ones(spark, odd, no_rows, query, table):
    base = f"{output_root(spark)}/{query.__name__}"
    rows = query(spark, odd)
    first = latest_run(spark, base)
    stored = read_committed(spark, base, table)
    assert rows.count() > 0 and rows.exceptAll(stored).isEmpty() and stored.exceptAll(rows).isEmpty()
    empty = query(spark, no_rows)
    assert empty.columns == rows.columns and empty.count() == 0
    assert latest_run(spark, base) > first and rows.count() == stored.count()


def test_cleaning_reports_its_rows(spark, odd):
    n = cq.clean_patient_records(spark, odd).count()
    report = read_committed(spark, output_root(spark) + "/clean_patient_records", "report")
    assert [tuple(r) for r in report.collect()] == [(n,)]


@pytest.mark.parametrize("query", [jobs.ingest_intake_files, sq.validate_scoring_requests])
def test_partitioned_tables_without_rows(spark, odd, no_rows, query):
    rows, empty = query(spark, odd), query(spark, no_rows)
    assert rows.count() > 0 and empty.count() == 0 and empty.schema == rows.schema


def test_ingested_rows_are_those_that_parse(spark, odd):
    rows = jobs.ingest_intake_files(spark, odd)
    expected = intake.parsed_rows(tables.intake_lines(spark, odd)).select(rows.columns)
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()


def test_files_without_header_or_lines(spark, tmp_path):
    # Made-up intake lines: a usual file, one with only a header, one whose header is missing.
    lines = [(1, "a", 1, "Age,BMI"), (2, "a", 2, "40,21.5"), (3, "b", 1, "Age"), (4, "c", 2, "40,21.5")]
    spark.createDataFrame(lines, tables.INTAKE_LINES).write.parquet(f"{tmp_path}/intake_lines.parquet")
    assert [tuple(r) for r in jobs.intake_quarantine(spark, str(tmp_path)).collect()] == [("c", 2, "field_count")]
    summary = jobs.intake_file_summary(spark, str(tmp_path)).orderBy("file_name").collect()
    assert [tuple(r) for r in summary] == [("a", 1, 1, 0, 0, 0), ("b", 0, 0, 0, 0, 0), ("c", 1, 0, 0, 1, 0)]


def test_data_checks_count_all_rows(spark, odd, no_rows):
    checks = {r.check: r for r in jobs.run_data_checks(spark, odd).collect()}
    assert checks["raw_not_empty"].observed == tables.patient_records(spark, odd).count()
    assert checks["cleaned_not_empty"].observed == cq.cleaned(spark, odd).count()
    blank = cq.cleaned(spark, odd).where(F.col("cancer_type").isNull()).count()
    assert checks["no_null_label"].observed == blank == 0 and checks["no_null_label"].passed
    empty = {r.check: r.passed for r in jobs.run_data_checks(spark, no_rows).collect()}
    assert not empty["raw_not_empty"] and not empty["cleaned_not_empty"] and not empty["over_1000_rows"]
