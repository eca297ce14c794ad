"""Readers for the stored input tables, each with its declared schema.

Reading with the declared schema (rather than whatever the files say) makes a
drifted file fail at the scan instead of deep inside a job, and lets Catalyst
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_RECORDS = _schema(
    ("ingest_seq", L), ("source_file", S), ("recorded_at", TS), ("patient_id", L),
    ("cancer_type", S), ("age", L), ("gender", L), ("bmi", D), ("smoking", L),
    ("alcohol_use", L), ("physical_activity", L), ("fruit_veg_intake", L),
    ("air_pollution", L), ("occupational_hazards", L), ("obesity", L),
    ("diet_red_meat", L), ("diet_salted_processed", L), ("calcium_intake", L),
    ("physical_activity_level", L), ("family_history", L), ("brca_mutation", L),
    ("h_pylori_infection", L), ("overall_risk_score", D), ("risk_level", S),
    ("intake_note", S),
)

INTAKE_LINES = _schema(("line_id", L), ("file_name", S), ("line_no", L), ("line", S))

SCORING_REQUESTS = _schema(
    ("request_id", L), ("sent_at", TS), ("received_at", TS), ("channel", S), ("payload", S))

PREDICTION_LOG = _schema(
    ("pred_id", L), ("scored_at", TS), ("model_version", S), ("patient_id", L),
    ("actual_type", S), ("predicted_type", S), ("probabilities", T.ArrayType(D, True)),
)

MODEL_CANDIDATES = _schema(
    ("model_version", S), ("candidate_order", I), ("family", S), ("n_trees", I),
    ("max_depth", I), ("learning_rate", D), ("row_sample", D), ("col_sample", D),
    ("min_rows_per_leaf", I), ("class_weighting", S), ("seed", L), ("registered_at", TS),
)

SCHEMAS = {
    "patient_records": PATIENT_RECORDS,
    "intake_lines": INTAKE_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "model_candidates": MODEL_CANDIDATES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def patient_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patient_records")


def intake_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_lines")


def scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_requests")


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def model_candidates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_candidates")
