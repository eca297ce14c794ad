"""Scoring-request queries: redelivery dedup, parsing, validation, scoring-time features.

Redelivered requests are identical copies, so every query counts each
``request_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.operators import features
from oncoframe.sources import requests as rq
from oncoframe.sources import tables
from oncoframe.sources.store import JobOutput, output_root


def distinct_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.scoring_requests(spark, sf_dir).dropDuplicates(["request_id"])


# --- dedupe_request_redeliveries ---------------------------------------------
DEDUPE_REQUEST_REDELIVERIES_SQL = """SELECT request_id, any_value(sent_at) AS sent_at,
  any_value(received_at) AS received_at, any_value(channel) AS channel,
  any_value(payload) AS payload, count(*) AS deliveries
FROM scoring_requests GROUP BY request_id"""


def dedupe_request_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per request id with its delivery count (copies are identical)."""
    r = tables.scoring_requests(spark, sf_dir)
    return r.groupBy("request_id").agg(
        F.first("sent_at").alias("sent_at"), F.first("received_at").alias("received_at"),
        F.first("channel").alias("channel"), F.first("payload").alias("payload"),
        F.count(F.lit(1)).alias("deliveries"))


# --- parse_request_payloads --------------------------------------------------
def parse_request_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct request's body as the 19 numeric fields plus its unknown keys."""
    return rq.parse_requests(distinct_requests(spark, sf_dir))


def validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rq.validate(parse_request_payloads(spark, sf_dir))


# --- validate_scoring_requests -----------------------------------------------
def validate_scoring_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct request with ``accepted`` and the violated fields in contract order.

    Validation runs once; the accepted and rejected requests are the two
    partitions (``accepted=true|false``) of one committed write.
    """
    v = validated(spark, sf_dir)
    out = JobOutput(spark, output_root(spark) + "/validate_scoring_requests")
    out.write(v.select("request_id", "errors", *spec.REQUEST_FIELD_NAMES, "accepted"),
              "requests", partition_by="accepted")
    out.commit()
    return out.read("requests").select("request_id", "accepted", "errors")


# --- request_rejection_summary -----------------------------------------------
def request_rejection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected requests per violated field (a request counts once under each of its errors)."""
    v = validated(spark, sf_dir).where(~F.col("accepted"))
    return (v.select("request_id", F.explode("errors").alias("field"))
             .groupBy("field").agg(F.count(F.lit(1)).alias("rejected_requests")))


# --- derive_scoring_features -------------------------------------------------
def derive_scoring_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted requests in model types with the five scoring-time derived features."""
    v = validated(spark, sf_dir).where("accepted")
    typed = v.select("request_id", *rq.typed_request_fields())
    return features.derive_for_scoring(typed)


_DEC = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_KNOWN_SQL = ", ".join(f"'{n}'" for n in spec.REQUEST_FIELD_NAMES)


def _field_sql(n: str) -> str:
    t = f"(payload ->> '$.\"{n}\"')"
    return (f"CASE WHEN is_object AND regexp_matches({t}, '{_DEC}') "
            f"THEN TRY_CAST({t} AS DOUBLE) END AS {n}")


PARSED_CTE = """r AS (SELECT DISTINCT request_id, payload FROM scoring_requests),
j AS (
  SELECT request_id, payload,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM r
), parsed AS (
  SELECT request_id, is_object, """ + ", ".join(_field_sql(n) for n in spec.REQUEST_FIELD_NAMES) + f""",
    CASE WHEN is_object THEN list_sort(list_distinct(list_filter(json_keys(payload),
      lambda k: k NOT IN ({_KNOWN_SQL})))) END AS unknown_keys
  FROM j
)"""

PARSE_REQUEST_PAYLOADS_SQL = "WITH " + PARSED_CTE + " SELECT * FROM parsed"


def _error_sql(name, whole, lo, hi) -> str:
    bad = f"{name} IS NULL OR {name} < {lo} OR {name} > {hi}"
    if whole:
        bad += f" OR {name} <> floor({name})"
    return f"CASE WHEN {bad} THEN '{name}' END"


VALIDATED_CTE = PARSED_CTE + """,
v AS (
  SELECT request_id, CASE WHEN NOT is_object THEN ['payload'] ELSE list_filter([""" + \
    ", ".join(_error_sql(*f) for f in spec.REQUEST_FIELDS) + """], lambda x: x IS NOT NULL) END AS errors,
    * EXCLUDE (request_id)
  FROM parsed
)"""

VALIDATE_SCORING_REQUESTS_SQL = "WITH " + VALIDATED_CTE + \
    " SELECT request_id, len(errors) = 0 AS accepted, errors FROM v"

REQUEST_REJECTION_SUMMARY_SQL = "WITH " + VALIDATED_CTE + """
SELECT field, count(*) AS rejected_requests FROM (SELECT unnest(errors) AS field FROM v)
GROUP BY field"""

DERIVE_SCORING_FEATURES_SQL = "WITH " + VALIDATED_CTE + """,
a AS (SELECT request_id, """ + ", ".join(
    f"CAST({n} AS {'INTEGER' if n == 'risk_level_encoded' else ('BIGINT' if w else 'DOUBLE')}) AS {n}"
    for n, w, _, _ in spec.REQUEST_FIELDS) + """ FROM v WHERE len(errors) = 0)
SELECT *, smoking + alcohol_use + diet_red_meat + diet_salted_processed AS lifestyle_burden,
  fruit_veg_intake + physical_activity AS protective_score,
  air_pollution + occupational_hazards AS env_exposure,
  CAST(CASE WHEN bmi < 18.5 THEN 0 WHEN bmi < 25 THEN 1 WHEN bmi < 30 THEN 2 ELSE 3 END AS INTEGER)
    AS bmi_category,
  CAST(CASE WHEN age >= 65 THEN 1 ELSE 0 END AS INTEGER) AS is_senior
FROM a"""
