"""Monitoring queries against SQL, a plain loop and brute-force distances."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.operators.running import running_totals, with_previous
from oncoframe.plans import monitoring_queries as mq
from oncoframe.plans import request_queries as rq
from oncoframe.plans.cleaning_queries import feature_rows

from compare import assert_same, duck

CASES = [
    (mq.late_record_share, mq.LATE_RECORD_SHARE_SQL),
    (mq.request_latency_by_channel, mq.REQUEST_LATENCY_BY_CHANNEL_SQL),
    (mq.confidence_calibration, mq.CONFIDENCE_CALIBRATION_SQL),
    (mq.accuracy_by_patient_group, mq.ACCURACY_BY_PATIENT_GROUP_SQL),
    (mq.repeat_record_differences, mq.REPEAT_RECORD_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, sf_dir), duck(sf_dir, sql))


def test_drift_equals_plain_distances(spark, odd):
    sides = [feature_rows(spark, odd).toPandas(), rq.derive_scoring_features(spark, odd).toPandas()]
    found = {r.feature: r for r in mq.scoring_input_drift(spark, odd).collect()}
    assert set(found) == set(spec.MODEL_INPUTS)
    for name, row in found.items():
        a, b = (side[name].dropna().astype(float) for side in sides)
        assert (row.training_values, row.request_values) == (len(a), len(b))
        assert row.training_mean == pytest.approx(a.mean()) and row.request_mean == pytest.approx(b.mean())
        assert row.distance == pytest.approx(max(abs((a <= x).mean() - (b <= x).mean()) for x in {*a, *b}), abs=1e-12)


def test_running_totals_over_negative_huge_and_missing(spark):
    values = [-5e300, -2.5, -1e-9, 0.0, 1e-9, 0.5, 0.5000001, 7.0, 5e300]
    rows = [(g, v, i + 1) for g in ("a", "", None) for i, v in enumerate(values)]
    found = running_totals(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", ["n"]).collect()
    assert {(r.g, r.v): r.n for r in found} == {(g, v): n * (n + 1) // 2 for g, v, n in rows}


def test_previous_rows_in_any_number_of_ranges(spark):
    rows = [(i**3, None if i % 5 == 0 else i) for i in range(-40, 60)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    found = {r.k: r.p for r in with_previous(df.withColumn("x", F.lit(1)), "k", "v", "p").collect()}
    assert found == {k: (rows[i - 1][1] if i else None) for i, (k, _) in enumerate(rows)}
    assert with_previous(df.limit(0), "k", "v", "p").count() == 0
