"""Training, selection, run log and stored bundle, on the smallest tables with small candidates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from oncoframe.plans import training_queries as tq


@pytest.fixture(scope="module")
def small_candidates(spark, sf001, tmp_path_factory):
    """The usual patient records beside a registry of two candidates that fit quickly."""
    folder = tmp_path_factory.mktemp("tables")
    os.symlink(f"{sf001}/patient_records.parquet", folder / "patient_records.parquet")
    registry = spark.read.parquet(f"{sf001}/model_candidates.parquet")
    first = registry.groupBy("family").agg(F.min("candidate_order").alias("candidate_order"))
    small = registry.join(first, ["family", "candidate_order"]).select(registry.columns)
    small.withColumns({"n_trees": F.lit(4), "max_depth": F.lit(3)}).write.parquet(f"{folder}/model_candidates.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def selected(spark, small_candidates):
    return {r.model_version: r for r in tq.train_and_select_model(spark, small_candidates).collect()}


def test_best_candidate_is_selected(spark, small_candidates, selected):
    best = max(selected.values(), key=lambda r: (r.f1_weighted, -r.candidate_order))
    assert [v for v, r in selected.items() if r.selected] == [best.model_version]
    # Cross-validation is only reported: without it the same model is served.
    _, alone = tq._select_model(spark, small_candidates, "selection_alone", {})
    assert {v: r.summary()["f1_weighted"] for v, r in alone.items()} == {v: r.f1_weighted for v, r in selected.items()}
    folds = tq.cross_validate_candidates(spark, small_candidates).groupBy("model_version").agg(F.avg("f1_weighted").alias("mean"), F.count("fold").alias("n")).collect()
    assert all(r.n == 5 and abs(r["mean"] - selected[r.model_version].cv_f1_mean) < 1e-3 for r in folds)


def test_report_is_stored_with_the_model(spark, small_candidates, selected):
    served = next(r for r in selected.values() if r.selected)
    report = sorted(tq.served_model_class_report(spark, small_candidates).collect(), key=lambda r: r.label)
    _, split = tq._split(spark, small_candidates)
    held_out = {r.cancer_type: r.n for r in split.where("is_test").groupBy("cancer_type").agg(F.count("is_test").alias("n")).collect()}
    assert {r.cancer_type: r.support for r in report if r.support} == held_out
    n = sum(held_out.values())
    for r in report:
        right, guessed = r.predicted_counts[r.label], sum(o.predicted_counts[r.label] for o in report)
        assert r.model_version == served.model_version and sum(r.predicted_counts) == r.support
        assert r.precision == (right / guessed if guessed else 0) and r.recall == (right / r.support if r.support else 0)
    assert round(sum(r.f1 * r.support for r in report) / n, 4) == served.f1_weighted
    assert round(sum(r.predicted_counts[r.label] for r in report) / n, 4) == served.accuracy


def test_repeated_trainings_are_runs_of_their_own(spark, small_candidates, selected):
    first = [tuple(r) for r in tq.log_training_runs(spark, small_candidates).collect()]
    second = [tuple(r) for r in tq.log_training_runs(spark, small_candidates).collect()]
    runs = [{r[1] for r in rows} for rows in (first, second)]
    assert len(runs[0]) == len(runs[1]) == len(selected) and not runs[0] & runs[1]
    log = [tuple(r) for r in spark.read.parquet(tq.run_log(spark, "metrics")).collect()]
    assert sorted(r for r in log if r[1] in runs[0]) == sorted(first)
    kinds = {version: {r[3:5] for r in second if r[2] == version} for version in selected}
    assert len(set(map(frozenset, kinds.values()))) == 1 and ("cv_f1", 5) in kinds[next(iter(selected))]
    assert all(0 <= r[5] <= 1 for r in log)
    assert {r.run_id for r in spark.read.parquet(tq.run_log(spark, "params")).collect()} >= runs[0] | runs[1]


def test_held_out_metrics(spark, small_candidates, selected):
    row = tq.evaluate_held_out(spark, small_candidates).first()
    first = min(selected.values(), key=lambda r: r.candidate_order)
    assert (row.accuracy, row.f1_weighted, row.roc_auc_ovr) == (first.accuracy, first.f1_weighted, first.roc_auc_ovr)
