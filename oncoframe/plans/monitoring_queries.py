"""Watches what arrives and how the served models do on it: late records, slow requests, drift, weak groups.

``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.functions import columns as C
from oncoframe.operators import features
from oncoframe.operators.running import running_totals, with_previous
from oncoframe.plans import prediction_queries as pq
from oncoframe.plans import request_queries as rq
from oncoframe.plans.cleaning_queries import FEATURES_CTE, feature_rows
from oncoframe.plans.report_queries import _AGE_GROUP_SQL
from oncoframe.sources import tables
from oncoframe.sources.store import checkpointed

DAY_US = 86_400_000_000
PERCENTILES = (50, 95, 99)

# --- late_record_share -------------------------------------------------------
LATE_RECORD_SHARE_SQL = """WITH r AS (
  SELECT source_file, recorded_at, lag(recorded_at) OVER (ORDER BY ingest_seq) AS previous FROM patient_records)
SELECT source_file, count(*) AS records,
  count(*) FILTER (WHERE recorded_at < previous - INTERVAL 24 HOUR) AS late_records,
  count(*) FILTER (WHERE recorded_at < previous - INTERVAL 24 HOUR) / count(*) AS late_share
FROM r GROUP BY source_file"""


def late_record_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source file, the share of records taken more than a day before the record loaded just before them."""
    records = tables.patient_records(spark, sf_dir).select("source_file", spec.ORDER_COL, F.unix_micros("recorded_at").alias("at"))
    late = F.count_if(F.col("at") < F.col("previous") - DAY_US)
    found = with_previous(records, spec.ORDER_COL, "at", "previous").groupBy("source_file").agg(F.count(F.lit(1)).alias("records"), late.alias("late_records"))
    return found.withColumn("late_share", F.col("late_records") / F.col("records"))


# --- request_latency_by_channel ----------------------------------------------
REQUEST_LATENCY_BY_CHANNEL_SQL = """WITH r AS (
  SELECT DISTINCT request_id, channel, epoch_us(received_at) - epoch_us(sent_at) AS us FROM scoring_requests
), o AS (SELECT channel, us, row_number() OVER (PARTITION BY channel ORDER BY us) AS k, count(*) OVER (PARTITION BY channel) AS n FROM r)
SELECT channel, count(*) AS requests, """ + ", ".join(f"min(us) FILTER (WHERE k * 100 >= n * {p}) AS p{p}_us" for p in PERCENTILES) + """, max(us) AS max_us
FROM o GROUP BY channel"""


def request_latency_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel, observed percentiles of the time from sending to receiving, to size how long a stream must wait."""
    latency = (F.unix_micros("received_at") - F.unix_micros("sent_at")).alias("us")
    counts = rq.distinct_requests(spark, sf_dir).select("channel", latency).groupBy("channel", "us").agg(F.count("us").alias("n"))
    upto = running_totals(counts, ["channel"], "us", ["n"])
    totals = upto.groupBy("channel").agg(F.max("n").alias("requests"))
    joined = upto.join(totals.withColumnRenamed("channel", "_channel"), F.col("channel").eqNullSafe(F.col("_channel")))
    found = joined.groupBy("channel").agg(F.max("requests").alias("requests"), *[F.min(F.when(F.col("n") * 100 >= F.col("requests") * p, F.col("us"))).alias(f"p{p}_us") for p in PERCENTILES], F.max("us").alias("max_us"))
    return found


# --- confidence_calibration --------------------------------------------------
CONFIDENCE_CALIBRATION_SQL = """WITH p AS (
  SELECT DISTINCT pred_id, model_version, predicted_type = actual_type AS correct, list_max(probabilities) AS c FROM prediction_log
  WHERE actual_type IS NOT NULL AND predicted_type IS NOT NULL AND probabilities IS NOT NULL)
SELECT model_version, CAST(len(list_filter([0.1::DOUBLE, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda t: t <= c)) AS INTEGER) AS bin, count(*) AS n,
  count(*) FILTER (WHERE correct) AS correct, avg(c) AS mean_confidence, count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM p GROUP BY ALL"""


def confidence_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version and tenth of confidence, how often confirmed predictions were right."""
    log = tables.prediction_log(spark, sf_dir).where("actual_type is not null and predicted_type is not null and probabilities is not null")
    bounds = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    p = log.dropDuplicates(["pred_id"]).select("model_version", (F.col("predicted_type") == F.col("actual_type")).alias("right"), F.array_max("probabilities").alias("confidence"))
    binned = p.withColumn("bin", F.size(F.filter(bounds, lambda t: t <= F.col("confidence"))))
    found = binned.groupBy("model_version", "bin").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("correct"), F.avg("confidence").alias("mean_confidence"))
    return found.withColumn("accuracy", F.col("correct") / F.col("n"))


# --- accuracy_by_patient_group -----------------------------------------------
ACCURACY_BY_PATIENT_GROUP_SQL = "WITH " + FEATURES_CTE + f""", p AS (
  SELECT DISTINCT pred_id, model_version, patient_id, predicted_type = actual_type AS correct FROM prediction_log
  WHERE actual_type IS NOT NULL AND predicted_type IS NOT NULL
), g AS (SELECT patient_id, {_AGE_GROUP_SQL} AS age_group, gender FROM features WHERE patient_id <> {spec.PLACEHOLDER_PATIENT})
SELECT model_version, age_group, gender, count(*) AS n, count(*) FILTER (WHERE correct) AS correct,
  {pq._r("count(*) FILTER (WHERE correct) / count(*)")} AS accuracy
FROM p LEFT JOIN g USING (patient_id) GROUP BY ALL"""


def accuracy_by_patient_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model version, age group and gender, the accuracy of confirmed predictions.

    Predictions without a known patient count with both NULL. They don't take part in the join, where the
    placeholder id and missing ids would all meet in one task.
    """
    log = tables.prediction_log(spark, sf_dir).where("actual_type is not null and predicted_type is not null").dropDuplicates(["pred_id"])
    p = log.select("model_version", "patient_id", (F.col("predicted_type") == F.col("actual_type")).alias("right"))
    known = F.coalesce(F.col("patient_id") != spec.PLACEHOLDER_PATIENT, F.lit(False))
    groups = feature_rows(spark, sf_dir).where(known).select("patient_id", features.age_group().alias("age_group"), "gender")
    matched = p.where(known).join(groups, "patient_id", "left").drop("patient_id")
    rest = p.where(~known).select("model_version", "right", F.lit(None).cast("string").alias("age_group"), F.lit(None).cast("long").alias("gender"))
    found = matched.unionByName(rest).groupBy("model_version", "age_group", "gender").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("correct"))
    return found.withColumn("accuracy", C.round_half_up(F.col("correct") / F.col("n"), 4))


# --- scoring_input_drift -----------------------------------------------------
def _values(rows: DataFrame, side: str) -> DataFrame:
    """(feature, value, count on this side): NULL and NaN are not values."""
    one = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in spec.MODEL_INPUTS]
    long = rows.select(F.inline(F.array(*one))).where("value is not null")
    return long.groupBy("feature", "value").agg(F.count("value").alias("n")).withColumn("side", F.lit(side))


def scoring_input_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model input, how far the values in scoring requests lie from those of training patients.

    distance is the largest difference between the two shares of values up to any number (the
    Kolmogorov-Smirnov statistic), over all values without binning.
    """
    both = _values(feature_rows(spark, sf_dir), "training").unionByName(_values(rq.derive_scoring_features(spark, sf_dir), "request"))
    sides = ("training", "request")
    counts = checkpointed(both.groupBy("feature", "value").agg(*[F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(s) for s in sides]))
    totals = counts.groupBy("feature").agg(*[F.sum(s).alias(f"{s}_values") for s in sides],
                                           *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides])
    # Two dozen rows, one per model input.
    shares = running_totals(counts, ["feature"], "value", sides).join(F.broadcast(totals), "feature")
    apart = F.abs(F.try_divide("training", "training_values") - F.try_divide("request", "request_values"))
    distances = shares.groupBy("feature").agg(F.max(apart).alias("distance"))
    names = spark.createDataFrame([(c,) for c in spec.MODEL_INPUTS], "feature string")
    found = names.join(totals, "feature", "left").join(distances, "feature", "left")
    return found.select("feature", *[F.coalesce(f"{s}_values", F.lit(0).cast("long")).alias(f"{s}_values") for s in sides], *[f"{s}_mean" for s in sides], "distance")


# --- repeat_record_differences -----------------------------------------------
COMPARED = tuple(c for c in tables.PATIENT_RECORDS.names if c not in (spec.ORDER_COL, "source_file", "recorded_at", spec.KEY_COL, "intake_note"))


def _present_sql(c: str) -> str:
    return "CASE WHEN trim(cancer_type, ' ') <> '' THEN cancer_type END" if c == spec.LABEL_COL else c


REPEAT_RECORD_DIFFERENCES_SQL = f"""WITH r AS (
  SELECT ingest_seq, patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY ingest_seq) AS k, count(*) OVER (PARTITION BY patient_id) AS n,
    {", ".join(f"{_present_sql(c)} AS {c}" for c in COMPARED)}
  FROM patient_records WHERE patient_id <> {spec.PLACEHOLDER_PATIENT}
), f AS (SELECT * FROM r WHERE k = 1 AND n > 1), l AS (SELECT * FROM r WHERE k > 1)
""" + " UNION ALL ".join(f"""SELECT '{c}' AS field, (SELECT count(*) FROM f) AS patients,
  count(DISTINCT f.patient_id) FILTER (WHERE f.{c} <> l.{c}) AS contradicted,
  count(DISTINCT f.patient_id) FILTER (WHERE f.{c} IS NULL AND l.{c} IS NOT NULL) AS completed FROM f JOIN l USING (patient_id)""" for c in COMPARED)


def repeat_record_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per field, how often a patient's later records contradict or complete the first, the only one that cleaning keeps.

    One aggregation by patient: all of a patient's values equal the first one exactly when both the least and
    the greatest do.
    """
    kinds = {f.name: f.dataType.typeName() for f in tables.PATIENT_RECORDS}

    def present(c: str):
        if c == spec.LABEL_COL:
            return F.when(F.trim(c) != "", F.col(c))
        return F.nanvl(F.col(c), F.lit(None)) if kinds[c] == "double" else F.col(c)

    records = tables.patient_records(spark, sf_dir).where(F.col(spec.KEY_COL) != spec.PLACEHOLDER_PATIENT)
    values = records.select(spec.KEY_COL, spec.ORDER_COL, *[present(c).alias(c) for c in COMPARED])
    ends = [f(c).alias(f"{n}_{c}") for c in COMPARED for n, f in (("least", F.min), ("most", F.max))]
    patients = values.groupBy(spec.KEY_COL).agg(F.count(F.lit(1)).alias("records"), F.min_by(F.struct(*COMPARED), spec.ORDER_COL).alias("first"), *ends).where("records > 1")
    first = lambda c: F.col("first")[c]
    counts = patients.agg(F.count(F.lit(1)).alias("patients"), F.array(*[F.struct(
        F.lit(c).alias("field"), F.count_if((F.col(f"least_{c}") != first(c)) | (F.col(f"most_{c}") != first(c))).alias("contradicted"),
        F.count_if(first(c).isNull() & F.col(f"most_{c}").isNotNull()).alias("completed")) for c in COMPARED]).alias("fields"))
    return counts.select("patients", F.inline("fields")).select("field", "patients", "contradicted", "completed")
