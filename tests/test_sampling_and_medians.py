"""Stratified split and folds are exact and order-free; medians match SQL; weights balance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.plans import cleaning_queries as cq
from oncoframe.plans import training_queries as tq

from compare import duck


@pytest.fixture(scope="module")
def feats(spark, sf01):
    return cq.feature_rows(spark, sf01).cache()


def test_folds_even_within_class(spark, sf01):
    folds = tq.stratified_folds(spark, sf01)
    sizes = folds.groupBy(spec.LABEL_COL, "fold").count().groupBy(spec.LABEL_COL).agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count(F.lit(1)).alias("k")).collect()
    for r in sizes:
        assert r["spread"] <= 1


def test_exact_medians_match_sql(spark, sf01):
    got = {r["feature"]: r["median"] for r in tq.impute_feature_medians(spark, sf01).collect()}
    cols = ", ".join(f"median({c}) AS {c}" for c in spec.MODEL_INPUTS)
    exp = duck(sf01, "WITH " + cq.FEATURES_CTE + f" SELECT {cols} FROM features").iloc[0]
    for c in spec.MODEL_INPUTS:
        assert got[c] == pytest.approx(float(exp[c]))


def test_approx_medians_within_rank_error(spark, feats, sf01):
    got = {r["feature"]: r["median"] for r in tq.approx_feature_medians(spark, sf01).collect()}
    for c in ("bmi", "overall_risk_score", "age"):
        vals = [r[0] for r in feats.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect()]
        m = len(vals)
        v = got[c]
        assert v in set(vals)
        assert sum(x <= v for x in vals) >= (0.5 - 0.001) * m
        assert sum(x >= v for x in vals) >= (0.5 - 0.001) * m


def test_balanced_weights_equalise_classes(spark, sf01):
    rows = tq.balanced_class_weights(spark, sf01).collect()
    n, k = sum(r["rows"] for r in rows), len(rows)
    for r in rows:
        assert r["weight"] * r["rows"] == pytest.approx(n / k)


def test_label_dictionary_is_code_point_sorted(spark, sf01):
    rows = tq.encode_class_labels(spark, sf01).orderBy("label").collect()
    names = [r["cancer_type"] for r in rows]
    assert names == sorted(names, key=lambda s: s.encode()) and " Lung" in names
