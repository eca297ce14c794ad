"""Training queries: label dictionary, medians, input matrix, split, folds, fits and selection.

Fits are the expensive part, so a session keeps the fits it has made for a
given table folder and candidate (the same split and seed always give the
same model); a query that needs a fit another query already made reuses it.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.models import prep, training
from oncoframe.operators import sampling
from oncoframe.plans.cleaning_queries import feature_rows
from oncoframe.plans.prediction_queries import labelled_matrix_lines, param_records
from oncoframe.operators import evaluation as ev
from oncoframe.sources import tables
from oncoframe.sources.store import JobOutput, checkpointed, latest_run, new_run_id, output_root

KEY = spec.ORDER_COL
CONCURRENT_FITS = 8
EXPERIMENT = "cancer-type-classifier"
RUN_METRICS = "experiment string, run_id string, model_version string, metric string, step int, value double"
_FITS: dict = {}
_SPLITS: dict = {}


def _tag(sf_dir: str) -> str:
    return hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:12]


# --- label dictionary, medians, matrix ---------------------------------------
def encode_class_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct class names sorted by code point, with their 0-based index."""
    classes = prep.label_dictionary(feature_rows(spark, sf_dir))
    return prep.label_table(spark, classes)


def impute_feature_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact median of each of the 24 model inputs over the feature rows."""
    return prep.median_table(feature_rows(spark, sf_dir), exact=True)


def approx_feature_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median (rank error at most 1/10,000) of each model input."""
    return prep.median_table(feature_rows(spark, sf_dir), exact=False)


def model_input_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label index and the 24-value input array of every feature row, NULLs as medians."""
    feats = feature_rows(spark, sf_dir)
    return prep.input_matrix(feats, prep.label_dictionary(feats), prep.medians(feats))


# --- split, folds, weights ---------------------------------------------------
def stratified_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """80/20 split per class, seed 42, exact quotas."""
    split = sampling.split_and_folds(checkpointed(feature_rows(spark, sf_dir)), spec.LABEL_COL, KEY,
                                     spec.TRAINING.seed, spec.TRAINING.test_fraction,
                                     spec.TRAINING.folds)
    return split.select(KEY, spec.LABEL_COL, "is_test")


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five folds per class over all feature rows, seed 42."""
    folds = sampling.assign_folds(feature_rows(spark, sf_dir), spec.LABEL_COL, KEY,
                                  spec.TRAINING.seed, spec.TRAINING.folds)
    return folds.select(KEY, spec.LABEL_COL, "fold")


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sampling.balanced_weights(feature_rows(spark, sf_dir), spec.LABEL_COL).select(
        spec.LABEL_COL, "rows", "weight")


# --- fits ----------------------------------------------------------------------
def _split(spark, sf_dir):
    key = (spark.sparkContext.applicationId, _tag(sf_dir))
    if key not in _SPLITS:
        feats = feature_rows(spark, sf_dir)
        _SPLITS[key] = (prep.label_dictionary(feats), training.prepared(feats))
    return _SPLITS[key]


def _fit(spark, sf_dir, cand: training.Candidate, fold=None) -> training.Fitted:
    key = (spark.sparkContext.applicationId, _tag(sf_dir), cand.model_version, fold)
    if key not in _FITS:
        classes, split = _split(spark, sf_dir)
        train = split.where(~F.col("is_test"))
        if fold is not None:
            train = train.where(F.col("fold") != fold)
        _FITS[key] = training.fit_candidate(train, classes, cand)
    return _FITS[key]


def _candidates(spark, sf_dir, family=None):
    cands = training.candidates(tables.model_candidates(spark, sf_dir))
    return [c for c in cands if family is None or c.family == family]


def _fit_all(spark, sf_dir, cands) -> None:
    """Fit the given candidates on the training part as concurrent jobs (cached per session)."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        for f in [pool.submit(_fit, spark, sf_dir, c) for c in cands]:
            f.result()


def _test_predictions(spark, sf_dir, family) -> DataFrame:
    classes, split = _split(spark, sf_dir)
    test = split.where(F.col("is_test"))
    out = None
    _fit_all(spark, sf_dir, _candidates(spark, sf_dir, family))
    for cand in _candidates(spark, sf_dir, family):
        pred = training.predict_rows(_fit(spark, sf_dir, cand), test).select(
            F.lit(cand.model_version).alias("model_version"), KEY,
            F.col("predicted").alias("predicted_cancer_type"), "probabilities")
        out = pred if out is None else out.unionByName(pred)
    return out


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every forest candidate fitted on the training part, predicting the test part."""
    return _test_predictions(spark, sf_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every boosted candidate fitted on the training part, predicting the test part."""
    return _test_predictions(spark, sf_dir, "boosted_trees")


def boosting_loss_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training log loss after each round of every boosted candidate."""
    rows = []
    _fit_all(spark, sf_dir, _candidates(spark, sf_dir, "boosted_trees"))
    for cand in _candidates(spark, sf_dir, "boosted_trees"):
        curve = _fit(spark, sf_dir, cand).boosted.loss_curve
        rows += [(cand.model_version, i + 1, float(v)) for i, v in enumerate(curve)]
    return spark.createDataFrame(rows, "model_version string, round int, train_log_loss double")


def cross_validate_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five-fold cross-validated weighted F1 of every candidate on the training part."""
    rows = [(c.model_version, k + 1, round(v, 4)) for c, scores in _cv_scores(spark, sf_dir)
            for k, v in enumerate(scores)]
    records = spark.createDataFrame(rows, "model_version string, fold int, f1_weighted double")
    records.select("model_version", F.lit("cv_f1").alias("metric"), F.col("fold").alias("step"),
                   F.col("f1_weighted").alias("value")) \
        .write.mode("append").parquet(output_root(spark) + "/run_log/metrics")
    return records


def _cv_scores(spark, sf_dir, with_final: bool = False):
    """Fold scores of every candidate (and optionally the final fits), all fitted concurrently.

    Every (candidate, fold) fit and every final fit is independent, so they
    are submitted together to one thread pool as concurrent Spark jobs; the
    wall time approaches that of the slowest candidate rather than the sum.
    """
    classes, split = _split(spark, sf_dir)
    train = split.where(~F.col("is_test"))
    cands = _candidates(spark, sf_dir)
    folds = spec.TRAINING.folds
    # Most expensive first, so the longest chain of rounds starts at once.
    by_cost = sorted(cands, key=lambda c: (c.family != "boosted_trees", -c.n_trees * 2 ** c.max_depth))
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        pending = {}
        for cand in by_cost:
            key = (spark.sparkContext.applicationId, _tag(sf_dir), cand.model_version, "cv")
            if key not in _FITS:
                pending[key] = [pool.submit(training.fold_score, train, classes, cand, k)
                                for k in range(1, folds + 1)]
        finals = [pool.submit(_fit, spark, sf_dir, cand) for cand in by_cost if with_final]
        for future in finals:
            future.result()
        for key, futures in pending.items():
            _FITS[key] = [f.result() for f in futures]
    return [(c, _FITS[(spark.sparkContext.applicationId, _tag(sf_dir), c.model_version, "cv")]) for c in cands]


# --- evaluation, selection, bundle ------------------------------------------
@dataclass
class Evaluated:
    """A fitted candidate, its per-class report on the held-out part, and its fold scores where it has any."""

    fitted: training.Fitted
    report: list
    roc_auc: float | None
    folds: list

    def summary(self) -> dict:
        """Headline metrics, rounded to 4 places; those that do not exist are None."""
        found = {"accuracy": training.accuracy(self.report), "f1_weighted": training.weighted_f1(self.report), "roc_auc_ovr": self.roc_auc,
                 "cv_f1_mean": sum(self.folds) / len(self.folds) if self.folds else None,
                 "cv_f1_std": training.population_std(self.folds) if self.folds else None}
        return {name: None if value is None else round(value, 4) for name, value in found.items()}

    def records(self) -> list[tuple]:
        """(metric, step, value): summary and per-class metrics at step 0, fold scores at steps from 1."""
        per_class = [(f"{c['cancer_type']}_{m}", 0, round(c[m], 4)) for c in self.report for m in ("precision", "recall", "f1")]
        return ([(m, 0, v) for m, v in self.summary().items() if v is not None] + per_class
                + [("cv_f1", k + 1, round(v, 4)) for k, v in enumerate(self.folds)])


def _evaluate(spark, sf_dir, cand, folds=()) -> Evaluated:
    """Held-out results of a candidate. Its predictions are stored first, so that later jobs don't carry the model."""
    classes, split = _split(spark, sf_dir)
    fitted = _fit(spark, sf_dir, cand)
    pred = checkpointed(training.predict_rows(fitted, split.where(F.col("is_test"))).select(
        F.lit(cand.model_version).alias("model_version"), "actual", "predicted", "probabilities"))
    _, auc = ev.roc_auc_exact(ev.class_scores(pred, ["model_version"], "actual", "probabilities", classes), ["model_version"])
    found = auc.first()
    return Evaluated(fitted, training.class_report(pred, classes), found and found["roc_auc_ovr"], list(folds))


def evaluate_held_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out metrics of the first registered candidate fitted on the training part."""
    found = _evaluate(spark, sf_dir, _candidates(spark, sf_dir)[0])
    s = found.summary()
    row = (sum(c["support"] for c in found.report), found.fitted.classes, s["accuracy"], s["f1_weighted"], s["roc_auc_ovr"])
    return spark.createDataFrame([row], "n_test long, classes array<string>, accuracy double, f1_weighted double, roc_auc_ovr double")


def train_and_select_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, cross-validate and evaluate every candidate; save the best as the served model.

    Writes the selected bundle and a labelled confusion matrix CSV per candidate as one committed run, and
    appends the parameters and metrics of every candidate to the run log.
    """
    return _train_and_log(spark, sf_dir)[0]


def _train_and_log(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    cv = {c.model_version: s for c, s in _cv_scores(spark, sf_dir, with_final=True)}
    table, results = _select_model(spark, sf_dir, "train_and_select_model", cv)
    return table, append_runs(spark, {v: r.records() for v, r in results.items()}, param_records(tables.model_candidates(spark, sf_dir)))


def append_runs(spark: SparkSession, records: dict[str, list[tuple]], params: DataFrame) -> list[str]:
    """Append one identified run for each model version to the run log; returns the new run ids.

    The log's tables only ever grow by new files: earlier runs keep their records.
    """
    ids = {version: new_run_id() for version in records}
    runs = spark.createDataFrame([(EXPERIMENT, run, version) for version, run in ids.items()], "experiment string, run_id string, model_version string")
    rows = [(EXPERIMENT, ids[version], version, *record) for version, found in records.items() for record in found]
    runs.join(params, "model_version").select("experiment", "run_id", "model_version", "param", "value").coalesce(1).write.mode("append").parquet(run_log(spark, "params"))
    spark.createDataFrame(rows, RUN_METRICS).coalesce(1).write.mode("append").parquet(run_log(spark, "metrics"))
    return list(ids.values())


def run_log(spark: SparkSession, table: str) -> str:
    return f"{output_root(spark)}/training_runs/{table}"


def log_training_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train every candidate as a run of its own; the metric records that this training adds to the run log.

    Run ids belong to one training each, so repeated trainings can be told apart and compared in the log.
    """
    _, ids = _train_and_log(spark, sf_dir)
    return spark.read.schema(RUN_METRICS).parquet(run_log(spark, "metrics")).where(F.col("run_id").isin(ids))


def _select_model(spark: SparkSession, sf_dir: str, job: str, cv: dict) -> tuple[DataFrame, dict[str, Evaluated]]:
    """Evaluate every candidate on the held-out part and commit the best; ``cv`` is only reported."""
    out = JobOutput(spark, f"{output_root(spark)}/{job}/{_tag(sf_dir)}")
    cands = _candidates(spark, sf_dir)
    _fit_all(spark, sf_dir, cands)
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        found = list(pool.map(lambda c: _evaluate(spark, sf_dir, c, cv.get(c.model_version, ())), cands))
    results = {c.model_version: r for c, r in zip(cands, found, strict=True)}
    best = min(cands, key=lambda c: (-results[c.model_version].summary()["f1_weighted"], c.candidate_order)).model_version
    rows = []
    for c in cands:
        s = results[c.model_version].summary()
        rows.append((c.model_version, c.candidate_order, s["cv_f1_mean"], s["cv_f1_std"], s["accuracy"], s["f1_weighted"], s["roc_auc_ovr"], c.model_version == best))
    cells = [(v, c["cancer_type"], p, n) for v, r in results.items() for c in r.report for p, n in zip(r.fitted.classes, c["predicted_counts"], strict=True)]
    lines = labelled_matrix_lines(spark.createDataFrame(cells, "model_version string, actual string, predicted string, count long"))
    lines.repartition("model_version").sortWithinPartitions("model_version", "line_order", "k") \
        .select("model_version", "line").write.partitionBy("model_version").text(
            out.path("confusion_matrix_csv"))
    out.tables.append("confusion_matrix_csv")
    training.save_bundle(spark, results[best].fitted, out.path("bundle"), results[best].summary(), results[best].report)
    out.tables.append("bundle")
    out.write(spark.createDataFrame(rows, "model_version string, candidate_order int, cv_f1_mean double, cv_f1_std double, "
                                    "accuracy double, f1_weighted double, roc_auc_ovr double, selected boolean"), "candidates")
    out.commit()
    return spark.read.parquet(out.path("candidates")), results


def served_bundle(spark: SparkSession, sf_dir: str):
    """The latest committed selected model for these tables, training one if none exists.

    Selection looks at the held-out part alone, so a model to serve needs no cross-validation.
    """
    for job in ("train_and_select_model", "select_served_model"):
        base = f"{output_root(spark)}/{job}/{_tag(sf_dir)}"
        run = latest_run(spark, base)
        if run is not None:
            break
    else:
        _select_model(spark, sf_dir, job, {})
        run = latest_run(spark, base)
    return training.load_bundle(spark, f"{base}/run={run}/bundle")


def served_model_class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the served model recognises each class on held-out patients, as stored with the model."""
    _, manifest = served_bundle(spark, sf_dir)
    rows = [(manifest["model_version"], *[c[k] for k in ("label", "cancer_type", "precision", "recall", "f1", "support", "predicted_counts")])
            for c in manifest["report"]]
    return spark.createDataFrame(rows, "model_version string, label int, cancer_type string, precision double, recall double, "
                                 "f1 double, support long, predicted_counts array<long>")


def save_and_reload_bundle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the served bundle to a new location, load it back, and score the held-out rows.

    One row per test row: the version, the key, the probabilities of the served
    model and of the reloaded copy, and whether they agree (within 1e-12).
    """
    fitted, manifest = served_bundle(spark, sf_dir)
    out = JobOutput(spark, f"{output_root(spark)}/save_and_reload_bundle/{_tag(sf_dir)}")
    training.save_bundle(spark, fitted, out.path("bundle"), manifest["metrics"], manifest["report"])
    out.tables.append("bundle")
    out.commit()
    reloaded, _ = training.load_bundle(spark, out.path("bundle"))
    _, split = _split(spark, sf_dir)
    test = split.where(F.col("is_test"))
    a = training.predict_rows(fitted, test).select(KEY, "probabilities")
    b = training.predict_rows(reloaded, test).select(KEY, F.col("probabilities").alias("p_reloaded"))
    same = F.forall(F.zip_with("probabilities", "p_reloaded", lambda x, y: F.abs(x - y) <= 1e-12),
                    lambda ok: ok)
    return a.join(b, KEY).select(F.lit(manifest["model_version"]).alias("model_version"), KEY,
                                 "probabilities", "p_reloaded", same.alias("same"))
