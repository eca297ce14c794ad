"""Evaluation queries over the prediction log agree with brute-force SQL."""

from __future__ import annotations

import os

import pytest

from oncoframe.plans import prediction_queries as pq

from compare import assert_same, duck

CASES = [
    (pq.prediction_accuracy, pq.PREDICTION_ACCURACY_SQL),
    (pq.weighted_f1, pq.WEIGHTED_F1_SQL),
    (pq.classification_report, pq.CLASSIFICATION_REPORT_SQL),
    (pq.confusion_matrix_counts, pq.CONFUSION_MATRIX_COUNTS_SQL),
    (pq.roc_auc_ovr, pq.ROC_AUC_OVR_SQL),
    (pq.select_best_model_version, pq.SELECT_BEST_MODEL_VERSION_SQL),
    (pq.run_metric_log, pq.RUN_METRIC_LOG_SQL),
    (pq.rank_predicted_classes, pq.RANK_PREDICTED_CLASSES_SQL),
    (pq.run_param_log, pq.RUN_PARAM_LOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, sf_dir), duck(sf_dir, sql))


def test_binned_auc_within_tolerance_of_exact(spark, sf01):
    exact = {r[0]: r[1] for r in duck(sf01, pq.ROC_AUC_OVR_SQL.replace(
        "CAST(round(CAST(auc AS DECIMAL(28,12)), 4) AS DOUBLE)", "auc")).itertuples(index=False)}
    got = {r["model_version"]: r["roc_auc_ovr"] for r in pq.roc_auc_binned(spark, sf01).collect()}
    assert set(got) == set(exact)
    for v, a in got.items():
        assert abs(a - exact[v]) <= 0.005


def test_model_info_matches_parts(spark, sf01):
    info = pq.model_info_report(spark, sf01).collect()
    assert len(info) == 1
    row = info[0]
    best = pq.select_best_model_version(spark, sf01).first()
    assert row["model_version"] == best["model_version"]
    assert row["f1_weighted"] == best["f1_weighted"]
    assert row["classes"] == sorted(row["classes"])
    acc = {r["model_version"]: r for r in pq.prediction_accuracy(spark, sf01).collect()}
    assert row["accuracy"] == acc[row["model_version"]]["accuracy"]
    assert sum(sum(r) for r in row["confusion"]) == acc[row["model_version"]]["n"]
    assert sum(row["confusion"][i][i] for i in range(len(row["classes"]))) == \
        acc[row["model_version"]]["correct"]


def test_golden_confusion_matrix_reproduces_published_report(spark):
    # The published 5x5 matrix (actual in rows) expanded to 400 labelled rows.
    from oncoframe.operators import evaluation as ev
    names = ["Breast", "Colon", "Lung", "Prostate", "Skin"]
    matrix = [[67, 12, 7, 1, 5], [3, 65, 6, 4, 6], [4, 4, 93, 1, 3], [0, 2, 7, 49, 3],
              [8, 2, 5, 7, 36]]
    rows = [("m", names[i], names[j]) for i in range(5) for j in range(5)
            for _ in range(matrix[i][j])]
    df = spark.createDataFrame(rows, "g string, a string, p string")
    grid = ev.confusion_counts(df, ["g"], "a", "p")
    s = ev.summary(ev.per_class(grid, ["g"]), ["g"]).first()
    assert s["accuracy"] == pytest.approx(0.775, abs=1e-12)
    assert s["f1_weighted"] == pytest.approx(0.7731692057555825, abs=1e-12)


def test_small_auc_case_with_ties(spark):
    from oncoframe.operators import evaluation as ev
    rows = [(0, [0.6, 0.3, 0.1]), (0, [0.4, 0.4, 0.2]), (0, [0.2, 0.5, 0.3]),
            (1, [0.4, 0.5, 0.1]), (1, [0.1, 0.7, 0.2]), (2, [0.2, 0.2, 0.6])]
    df = spark.createDataFrame([("g", str(a), p) for a, p in rows],
                               "g string, a string, p array<double>")
    scores = ev.class_scores(df, ["g"], "a", "p", ["0", "1", "2"])
    per_cls, weighted = ev.roc_auc_exact(scores, ["g"], buckets=4)
    aucs = {r["cls"]: r["auc"] for r in per_cls.collect()}
    assert aucs == pytest.approx({"0": 7 / 9, "1": 15 / 16, "2": 1.0})
    assert round(weighted.first()["roc_auc_ovr"], 4) == 0.8681


def test_auc_of_a_version_with_one_actual_class_is_null(spark):
    from oncoframe.operators import evaluation as ev
    df = spark.createDataFrame([("one", "0", [0.6, 0.4]), ("one", "0", [0.3, 0.7]),
                                ("two", "0", [0.6, 0.4]), ("two", "1", [0.3, 0.7])],
                               "g string, a string, p array<double>")
    scores = ev.class_scores(df, ["g"], "a", "p", ["0", "1"])
    for weighted in (ev.roc_auc_exact(scores, ["g"])[1], ev.roc_auc_binned(scores, ["g"])):
        assert {r["g"]: r["roc_auc_ovr"] for r in weighted.collect()} == {"one": None, "two": 1.0}


def test_accuracy_by_month_matches_sql(spark, sf01):
    assert_same(pq.accuracy_by_month(spark, sf01), duck(sf01, pq.ACCURACY_BY_MONTH_SQL))
    total = pq.accuracy_by_month(spark, sf01).groupBy("model_version").sum("n").collect()
    per_version = {r["model_version"]: r["n"] for r in pq.prediction_accuracy(spark, sf01).collect()}
    assert {r["model_version"]: r["sum(n)"] for r in total} == per_version
