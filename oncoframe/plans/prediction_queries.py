"""Quality of served predictions, per model version, from ``prediction_log``.

The log can hold the same prediction twice (identical rows); every metric
counts each ``pred_id`` once. ``*_SQL`` constants state the exact metrics in
DuckDB SQL, the AUC as a brute-force comparison of all positive-negative pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.functions import columns as C
from oncoframe.operators import evaluation as ev
from oncoframe.sources import tables
from oncoframe.sources.store import JobOutput, checkpointed, output_root

GROUP = ["model_version"]


def _r(expr: str, digits: int = 4) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,12)), {digits}) AS DOUBLE)"


_CLASS_LIST_SQL = "[" + ", ".join(f"'{c}'" for c in spec.CLASS_NAMES) + "]"

CONFIRMED_CTE = """p AS (
  SELECT DISTINCT * FROM prediction_log
  WHERE actual_type IS NOT NULL AND predicted_type IS NOT NULL
), counts AS (
  SELECT model_version, actual_type AS a, predicted_type AS b, count(*) AS c FROM p GROUP BY ALL
), cls AS (
  SELECT model_version, a AS cls FROM counts UNION SELECT model_version, b FROM counts
), pc AS (
  SELECT model_version, cls,
    count(*) FILTER (WHERE actual_type = cls AND predicted_type = cls) AS tp,
    count(*) FILTER (WHERE predicted_type = cls) AS pn,
    count(*) FILTER (WHERE actual_type = cls) AS support
  FROM cls JOIN p USING (model_version) GROUP BY ALL
), prf AS (
  SELECT *, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM pc
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
    ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM prf
)"""

SCORED_CTE = f"""s AS (
  SELECT DISTINCT pred_id, model_version, actual_type, probabilities FROM prediction_log
  WHERE actual_type IS NOT NULL AND probabilities IS NOT NULL
), e AS (
  SELECT model_version, {_CLASS_LIST_SQL}[i] AS cls, probabilities[i] AS score,
    actual_type = {_CLASS_LIST_SQL}[i] AS is_pos
  FROM s CROSS JOIN range(1, {len(spec.CLASS_NAMES) + 1}) t(i)
), pairs AS (
  SELECT x.model_version, x.cls,
    sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM e x JOIN e y ON x.model_version = y.model_version AND x.cls = y.cls
    AND x.is_pos AND NOT y.is_pos
  GROUP BY ALL
), pn AS (
  SELECT model_version, cls, count(*) FILTER (WHERE is_pos) AS npos,
    count(*) FILTER (WHERE NOT is_pos) AS nneg FROM e GROUP BY ALL
), auc AS (
  SELECT pn.model_version, sum(pairs.wins / nneg) / sum(npos) FILTER (WHERE nneg > 0) AS auc
  FROM pn LEFT JOIN pairs USING (model_version, cls) GROUP BY ALL
)"""


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.prediction_log(spark, sf_dir)


def confirmed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions with both an outcome and a served class, each pred_id once."""
    log = _log(spark, sf_dir).select("pred_id", "model_version", "actual_type", "predicted_type")
    return (log.where(F.col("actual_type").isNotNull() & F.col("predicted_type").isNotNull())
               .dropDuplicates(["pred_id"]))


def scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions with an outcome and logged probabilities, each pred_id once."""
    log = _log(spark, sf_dir).select("pred_id", "model_version", "actual_type", "probabilities")
    return (log.where(F.col("actual_type").isNotNull() & F.col("probabilities").isNotNull())
               .dropDuplicates(["pred_id"]))


def _per_class(spark, sf_dir):
    """The confusion grid, materialised once, and the per-class metrics derived from it.

    The grid has versions x classes^2 rows however large the log is; the
    checkpoint makes the reports that branch off it (per class, macro,
    weighted, summary) read that small table instead of re-scanning the log.
    """
    grid = checkpointed(ev.confusion_counts(confirmed(spark, sf_dir), GROUP,
                                            "actual_type", "predicted_type"))
    return grid, ev.per_class(grid, GROUP)


# --- prediction_accuracy -----------------------------------------------------
PREDICTION_ACCURACY_SQL = f"""WITH p AS (
  SELECT DISTINCT * FROM prediction_log WHERE actual_type IS NOT NULL AND predicted_type IS NOT NULL)
SELECT model_version, count(*) AS n, count(*) FILTER (WHERE predicted_type = actual_type) AS correct,
  {_r("count(*) FILTER (WHERE predicted_type = actual_type) / count(*)")} AS accuracy
FROM p GROUP BY model_version"""


def prediction_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version: confirmed predictions, correct ones, and their share."""
    p = confirmed(spark, sf_dir)
    return p.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_type") == F.col("actual_type")).alias("correct")) \
        .withColumn("accuracy", C.round_half_up(F.col("correct") / F.col("n"), 4))


# --- weighted_f1 -------------------------------------------------------------
WEIGHTED_F1_SQL = "WITH " + CONFIRMED_CTE + f"""
SELECT model_version, {_r("sum(f1 * support) / sum(support)")} AS f1_weighted FROM f GROUP BY ALL"""


def weighted_f1_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, pc = _per_class(spark, sf_dir)
    return ev.summary(pc, GROUP).select(
        "model_version", C.round_half_up("f1_weighted", 4).alias("f1_weighted"))


def weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version: support-weighted F1 over the version's classes."""
    return weighted_f1_table(spark, sf_dir)


# --- classification_report ---------------------------------------------------
CLASSIFICATION_REPORT_SQL = "WITH " + CONFIRMED_CTE + """
SELECT model_version, cls AS class, precision, recall, f1, support FROM f
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY ALL
UNION ALL
SELECT model_version, 'weighted avg', sum(precision * support) / sum(support),
  sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
FROM f GROUP BY ALL"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, pc = _per_class(spark, sf_dir)
    return ev.report(pc, GROUP)


# --- confusion_matrix_counts -------------------------------------------------
CONFUSION_MATRIX_COUNTS_SQL = "WITH " + CONFIRMED_CTE + """
SELECT x.model_version, x.cls AS actual_type, y.cls AS predicted_type, coalesce(c.c, 0) AS count
FROM cls x JOIN cls y USING (model_version)
LEFT JOIN counts c ON c.model_version = x.model_version AND c.a = x.cls AND c.b = y.cls"""


def labelled_matrix_lines(grid: DataFrame, group=GROUP) -> DataFrame:
    """CSV lines of each group's matrix: a header of class names, then one line per actual class.

    ``line_order`` 0 is the header; lines are keyed by the group so a writer
    partitioned by it produces one ordered file per group.
    """
    def quote(c):
        return F.when(F.col(c).rlike('[",]|^ | $'),
                      F.concat(F.lit('"'), F.regexp_replace(F.col(c), '"', '""'), F.lit('"'))) \
            .otherwise(F.col(c))
    g = list(group)
    q = grid.withColumn("qa", quote("actual")).withColumn("qp", quote("predicted"))
    rows = q.groupBy(*g, "actual", "qa").agg(
        F.sort_array(F.collect_list(F.struct("predicted", "count"))).alias("cells"))
    body = rows.select(*g, F.col("actual").alias("k"), F.lit(1).alias("line_order"),
                       F.concat_ws(",", F.col("qa"), F.concat_ws(",", F.transform(
                           "cells", lambda s: s["count"].cast("string")))).alias("line"))
    header = q.select(*g, "predicted", "qp").distinct().groupBy(*g).agg(
        F.sort_array(F.collect_list(F.struct("predicted", "qp"))).alias("h")) \
        .select(*g, F.lit("").alias("k"), F.lit(0).alias("line_order"),
                F.concat(F.lit(","), F.concat_ws(",", F.transform("h", lambda s: s["qp"])))
                .alias("line"))
    return header.unionByName(body)


def write_labelled_matrices(grid: DataFrame, out: JobOutput, table: str = "confusion_matrix_csv") -> str:
    """One CSV file per group (the matrix is K x K, so one small task per group)."""
    lines = labelled_matrix_lines(grid)
    ordered = (lines.repartition(*GROUP).sortWithinPartitions(*GROUP, "line_order", "k")
               .select(*GROUP, "line"))
    p = out.path(table)
    ordered.write.mode("errorifexists").partitionBy(*GROUP).text(p)
    out.tables.append(table)
    return p


def confusion_matrix_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version, the full actual-by-predicted grid; also writes one labelled CSV per version."""
    grid, _ = _per_class(spark, sf_dir)
    grid = grid.select("model_version", "actual", "predicted", "count")
    out = JobOutput(spark, output_root(spark) + "/confusion_matrix_counts")
    write_labelled_matrices(grid, out)
    out.commit()
    return grid.select("model_version", F.col("actual").alias("actual_type"),
                       F.col("predicted").alias("predicted_type"), "count")


# --- roc_auc_ovr -------------------------------------------------------------
ROC_AUC_OVR_SQL = "WITH " + SCORED_CTE + f"""
SELECT model_version, {_r("auc")} AS roc_auc_ovr FROM auc"""


def _scores(spark, sf_dir):
    return ev.class_scores(scored(spark, sf_dir), GROUP, "actual_type", "probabilities",
                           spec.CLASS_NAMES)


def roc_auc_ovr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version: exact one-vs-rest ROC-AUC weighted by class support."""
    _, weighted = ev.roc_auc_exact(_scores(spark, sf_dir), GROUP)
    return weighted.select("model_version", C.round_half_up("roc_auc_ovr", 4).alias("roc_auc_ovr"))


# --- roc_auc_binned ----------------------------------------------------------
def roc_auc_binned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version: weighted one-vs-rest ROC-AUC over 10,000 score bins."""
    return ev.roc_auc_binned(_scores(spark, sf_dir), GROUP, bins=10000)


# --- select_best_model_version -----------------------------------------------
SELECT_BEST_MODEL_VERSION_SQL = "WITH " + CONFIRMED_CTE + f""",
w AS (SELECT model_version, {_r("sum(f1 * support) / sum(support)")} AS f1_weighted FROM f GROUP BY ALL)
SELECT w.model_version, w.f1_weighted FROM w LEFT JOIN model_candidates m USING (model_version)
ORDER BY w.f1_weighted DESC, m.candidate_order ASC NULLS LAST, w.model_version LIMIT 1"""


def rank_versions(f1: DataFrame, candidates: DataFrame, metric: str = "f1_weighted") -> DataFrame:
    """Versions by metric descending, then candidate order, unlisted versions last by name."""
    return (f1.join(candidates.select("model_version", "candidate_order"), "model_version", "left")
              .orderBy(F.col(metric).desc_nulls_last(), F.col("candidate_order").asc_nulls_last(),
                       F.col("model_version").asc()))


def select_best_model_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    ranked = rank_versions(weighted_f1_table(spark, sf_dir), tables.model_candidates(spark, sf_dir))
    return ranked.limit(1).select("model_version", "f1_weighted")


# --- run_metric_log ----------------------------------------------------------
RUN_METRIC_LOG_SQL = "WITH " + CONFIRMED_CTE + ", " + SCORED_CTE + f"""
SELECT model_version, 'accuracy' AS metric, 0 AS step, {_r("sum(tp) / sum(support)")} AS value
FROM f GROUP BY ALL
UNION ALL SELECT model_version, 'f1_weighted', 0, {_r("sum(f1 * support) / sum(support)")}
FROM f GROUP BY ALL
UNION ALL SELECT model_version, 'roc_auc_ovr', 0, {_r("auc")} FROM auc WHERE auc IS NOT NULL
UNION ALL SELECT model_version, cls || '_precision', 0, {_r("precision")} FROM f
UNION ALL SELECT model_version, cls || '_recall', 0, {_r("recall")} FROM f
UNION ALL SELECT model_version, cls || '_f1', 0, {_r("f1")} FROM f"""


def metric_records(summary: DataFrame, auc: DataFrame, per_cls: DataFrame, group=GROUP,
                   step: int = 0) -> DataFrame:
    """Long-format run records (group, metric, step, value), values rounded to 4."""
    g = list(group)

    def rec(df, metric, value):
        return df.select(*g, metric.alias("metric"), F.lit(step).cast("int").alias("step"),
                         C.round_half_up(value, 4).alias("value"))
    parts = [rec(summary, F.lit("accuracy"), F.col("accuracy")),
             rec(summary, F.lit("f1_weighted"), F.col("f1_weighted")),
             rec(auc, F.lit("roc_auc_ovr"), F.col("roc_auc_ovr"))]
    for m in ("precision", "recall", "f1"):
        parts.append(rec(per_cls, F.concat(F.col("cls"), F.lit("_" + m)), F.col(m)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def run_metric_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-version metrics as run records; also appended to the run log table."""
    _, pc = _per_class(spark, sf_dir)
    _, auc = ev.roc_auc_exact(_scores(spark, sf_dir), GROUP)
    records = metric_records(ev.summary(pc, GROUP), auc, pc)
    records.write.mode("append").parquet(output_root(spark) + "/run_log/metrics")
    return records


# --- model_info_report -------------------------------------------------------
def model_info_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The served (best) version: family, classes, headline metrics and confusion matrix."""
    grid, pc = _per_class(spark, sf_dir)
    summ = ev.summary(pc, GROUP)
    _, auc = ev.roc_auc_exact(_scores(spark, sf_dir), GROUP)
    cands = tables.model_candidates(spark, sf_dir)
    best = select_best_model_version(spark, sf_dir).select("model_version")
    rows = grid.join(best, "model_version").groupBy("model_version", "actual").agg(
        F.sort_array(F.collect_list(F.struct("predicted", "count"))).alias("cells"))
    matrix = rows.groupBy("model_version").agg(
        F.sort_array(F.collect_list(F.struct(
            "actual", F.transform("cells", lambda s: s["count"]).alias("counts")))).alias("m"))
    return (best.join(cands.select("model_version", "family"), "model_version", "left")
            .join(matrix, "model_version")
            .join(summ, "model_version")
            .join(auc, "model_version", "left")
            .select("model_version", "family",
                    F.transform("m", lambda s: s["actual"]).alias("classes"),
                    C.round_half_up("accuracy", 4).alias("accuracy"),
                    C.round_half_up("f1_weighted", 4).alias("f1_weighted"),
                    C.round_half_up("roc_auc_ovr", 4).alias("roc_auc_ovr"),
                    F.transform("m", lambda s: s["counts"]).alias("confusion")))


# --- rank_predicted_classes --------------------------------------------------
RANK_PREDICTED_CLASSES_SQL = f"""WITH s AS (
  SELECT DISTINCT pred_id, probabilities FROM prediction_log WHERE probabilities IS NOT NULL
), e AS (
  SELECT pred_id, {_CLASS_LIST_SQL}[i] AS class_name, probabilities[i] AS probability, i
  FROM s CROSS JOIN range(1, {len(spec.CLASS_NAMES) + 1}) t(i)
)
SELECT pred_id, CAST(row_number() OVER (PARTITION BY pred_id ORDER BY probability DESC, i) AS INTEGER)
  AS rank, class_name, probability FROM e"""


def rank_predicted_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each logged prediction's classes by probability, highest first (sorted inside the row)."""
    log = (_log(spark, sf_dir).select("pred_id", "probabilities")
           .where(F.col("probabilities").isNotNull()).dropDuplicates(["pred_id"]))
    ranked = log.select("pred_id", F.inline(ev.ranked_classes("probabilities", spec.CLASS_NAMES)))
    return ranked.select("pred_id", "rank", "class_name", "probability")


# --- run_param_log -----------------------------------------------------------
PARAM_COLUMNS = ("n_trees", "max_depth", "learning_rate", "row_sample", "col_sample",
                 "min_rows_per_leaf", "class_weighting", "seed")
RUN_PARAM_LOG_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT model_version, '{p}' AS param, CAST({p} AS VARCHAR) AS value FROM model_candidates"
    for p in PARAM_COLUMNS) + ") WHERE value IS NOT NULL"


def param_records(candidates: DataFrame) -> DataFrame:
    """One (model_version, param, value-as-text) row per non-NULL parameter."""
    fields = {f.name: f.dataType.typeName() for f in candidates.schema.fields}

    def text(p):
        return C.shortest_double_text(p) if fields[p] == "double" else F.col(p).cast("string")
    stacked = candidates.select("model_version", F.explode(F.array(*[
        F.struct(F.lit(p).alias("param"), text(p).alias("value")) for p in PARAM_COLUMNS])).alias("kv"))
    return stacked.select("model_version", "kv.param", "kv.value").where(F.col("value").isNotNull())


def run_param_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each candidate's training parameters as run records; also appended to the run log table."""
    records = param_records(tables.model_candidates(spark, sf_dir))
    records.write.mode("append").parquet(output_root(spark) + "/run_log/params")
    return records


# --- accuracy_by_month ---------------------------------------------------------
ACCURACY_BY_MONTH_SQL = f"""WITH p AS (
  SELECT DISTINCT * FROM prediction_log WHERE actual_type IS NOT NULL AND predicted_type IS NOT NULL)
SELECT model_version, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS n, count(*) FILTER (WHERE predicted_type = actual_type) AS correct,
  {_r("count(*) FILTER (WHERE predicted_type = actual_type) / count(*)")} AS accuracy
FROM p GROUP BY ALL"""


def accuracy_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version and calendar month (UTC) of scoring: confirmed predictions and accuracy.

    A served model's accuracy drifting month over month is the first sign that
    the incoming records no longer look like its training data.
    """
    log = _log(spark, sf_dir).select("pred_id", "model_version", "scored_at", "actual_type",
                                     "predicted_type")
    p = (log.where(F.col("actual_type").isNotNull() & F.col("predicted_type").isNotNull())
            .dropDuplicates(["pred_id"]))
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp(F.col("scored_at"), F.current_timezone())))
    return p.groupBy("model_version", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_type") == F.col("actual_type")).alias("correct")) \
        .withColumn("accuracy", C.round_half_up(F.col("correct") / F.col("n"), 4))
