"""Row-level cleaning and derivation queries over ``patient_records``.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; those that store a table return the stored rows. The ``*_SQL`` constants state the same results in plain SQL
(DuckDB dialect, tables as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.functions import columns as C
from oncoframe.operators import cleaning, features
from oncoframe.sources import tables
from oncoframe.sources.store import JobOutput, output_root

RAW_COLUMNS = [f.name for f in tables.PATIENT_RECORDS.fields]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _clamp_sql(c: str) -> str:
    return f"CASE WHEN {c} < 0 THEN 0 WHEN {c} > 10 THEN 10 ELSE {c} END AS {c}"


# Shared SQL: first row per patient, the cleaned table, the feature table.
FIRSTS_CTE = """firsts AS (
  SELECT * FROM patient_records
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingest_seq) = 1
)"""

CLEANED_CTE = FIRSTS_CTE + """,
cleaned AS (
  SELECT * REPLACE (""" + ", ".join(_clamp_sql(c) for c in spec.CLAMPED_SCORES) + f"""),
    CAST(CASE translate(risk_level, '{_UPPER}', '{_LOWER}')
         WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS INTEGER)
      AS risk_level_encoded
  FROM firsts
  WHERE cancer_type IS NOT NULL AND trim(cancer_type, ' ') <> ''
    AND (age IS NULL OR age BETWEEN 18 AND 110)
    AND (bmi IS NULL OR bmi BETWEEN 10 AND 70)
)"""

FEATURES_CTE = CLEANED_CTE + """,
features AS (
  SELECT ingest_seq, patient_id, cancer_type, age, gender, bmi, smoking, alcohol_use,
    physical_activity, fruit_veg_intake, diet_red_meat, diet_salted_processed,
    air_pollution, occupational_hazards, obesity, family_history, brca_mutation,
    h_pylori_infection, calcium_intake, physical_activity_level, overall_risk_score,
    risk_level_encoded,
    smoking + alcohol_use + diet_red_meat + diet_salted_processed AS lifestyle_burden,
    fruit_veg_intake + physical_activity AS protective_score,
    air_pollution + occupational_hazards AS env_exposure,
    CAST(CASE WHEN bmi < 18.5 THEN 0 WHEN bmi >= 18.5 AND bmi <= 24.9 THEN 1
              WHEN bmi >= 25.0 AND bmi <= 29.9 THEN 2 ELSE 3 END AS INTEGER) AS bmi_category,
    CAST(CASE WHEN age >= 65 THEN 1 ELSE 0 END AS INTEGER) AS is_senior
  FROM cleaned
)"""


def raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.patient_records(spark, sf_dir)


def cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_records(raw(spark, sf_dir))


def feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features.derive_features(cleaned(spark, sf_dir))


def _stored(rows: DataFrame, job: str, table: str) -> DataFrame:
    """Write the rows as the one table of a committed run and read them back."""
    out = JobOutput(rows.sparkSession, output_root(rows.sparkSession) + "/" + job)
    out.write(rows, table)
    out.commit()
    return out.read(table)


# --- dedup_first_per_patient -------------------------------------------------
DEDUP_FIRST_PER_PATIENT_SQL = "WITH " + FIRSTS_CTE + " SELECT * FROM firsts"


def dedup_first_per_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first raw record (lowest load order) of every patient id."""
    return cleaning.dedup_first(raw(spark, sf_dir), [spec.KEY_COL], spec.ORDER_COL)


# --- drop_blank_labels -------------------------------------------------------
DROP_BLANK_LABELS_SQL = """SELECT * FROM patient_records
WHERE cancer_type IS NOT NULL AND trim(cancer_type, ' ') <> ''"""


def drop_blank_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw records whose label is neither NULL nor made of spaces only."""
    return cleaning.drop_blank(raw(spark, sf_dir), spec.LABEL_COL)


# --- drop_out_of_range -------------------------------------------------------
DROP_OUT_OF_RANGE_SQL = """SELECT * FROM patient_records
WHERE (age IS NULL OR age BETWEEN 18 AND 110) AND (bmi IS NULL OR bmi BETWEEN 10 AND 70)"""


def drop_out_of_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw records with a plausible (or missing) age and BMI."""
    return cleaning.drop_out_of_range(raw(spark, sf_dir))


# --- clamp_scores ------------------------------------------------------------
CLAMP_SCORES_SQL = "SELECT * REPLACE (" + ", ".join(
    _clamp_sql(c) for c in spec.CLAMPED_SCORES) + ") FROM patient_records"


def clamp_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw records with the seven 0-10 scores capped to their range."""
    return cleaning.clamp(raw(spark, sf_dir))


# --- encode_risk_level -------------------------------------------------------
ENCODE_RISK_LEVEL_SQL = f"""SELECT ingest_seq, risk_level,
  CAST(CASE translate(risk_level, '{_UPPER}', '{_LOWER}')
       WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS INTEGER) AS risk_level_encoded
FROM patient_records"""


def encode_risk_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal code of each raw risk level, NULL for anything but low, medium, high."""
    return cleaning.encode_ordinal(raw(spark, sf_dir)).select(
        spec.ORDER_COL, "risk_level", "risk_level_encoded")


# --- lifestyle_sums ----------------------------------------------------------
LIFESTYLE_SUMS_SQL = """SELECT ingest_seq,
  smoking + alcohol_use + diet_red_meat + diet_salted_processed AS lifestyle_burden,
  fruit_veg_intake + physical_activity AS protective_score,
  air_pollution + occupational_hazards AS env_exposure
FROM patient_records"""


def lifestyle_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three additive risk features over raw, unclamped records."""
    return features.add_sums(raw(spark, sf_dir)).select(
        spec.ORDER_COL, *[out for out, _ in spec.SUM_FEATURES])


# --- bmi_category_training ---------------------------------------------------
BMI_CATEGORY_TRAINING_SQL = """SELECT ingest_seq, bmi,
  CAST(CASE WHEN bmi < 18.5 THEN 0 WHEN bmi >= 18.5 AND bmi <= 24.9 THEN 1
            WHEN bmi >= 25.0 AND bmi <= 29.9 THEN 2 ELSE 3 END AS INTEGER) AS bmi_category
FROM patient_records"""


def bmi_category_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training-time BMI category of every raw record, gaps and NULL to 3."""
    return features.bucketize(raw(spark, sf_dir)).select(spec.ORDER_COL, "bmi", "bmi_category")


# --- senior_flag -------------------------------------------------------------
SENIOR_FLAG_SQL = """SELECT ingest_seq, age,
  CAST(CASE WHEN age >= 65 THEN 1 ELSE 0 END AS INTEGER) AS is_senior FROM patient_records"""


def senior_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features.flag_at_least(raw(spark, sf_dir)).select(spec.ORDER_COL, "age", "is_senior")


# --- clean_patient_records ---------------------------------------------------
CLEAN_PATIENT_RECORDS_SQL = "WITH " + CLEANED_CTE + " SELECT * FROM cleaned"


def clean_patient_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dedup, label and range filters, clamping and risk-level encoding, stored as table ``cleaned``.

    The run's table ``report`` holds the number of rows after cleaning, counted while they are written.
    """
    counted = Observation()
    rows = cleaned(spark, sf_dir).observe(counted, F.count(F.lit(1)).alias("rows_after_cleaning"))
    out = JobOutput(spark, output_root(spark) + "/clean_patient_records")
    out.write(rows, "cleaned")
    out.write(spark.createDataFrame([(counted.get["rows_after_cleaning"],)], "rows_after_cleaning long"), "report")
    out.commit()
    return out.read("cleaned")


# --- derive_feature_table ----------------------------------------------------
DERIVE_FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + " SELECT * FROM features"


def derive_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned rows projected to the model columns plus the five derived features, stored as ``features``."""
    return _stored(feature_rows(spark, sf_dir), "derive_feature_table", "features")


# --- cleaned_row_count -------------------------------------------------------
CLEANED_ROW_COUNT_SQL = "WITH " + CLEANED_CTE + " SELECT count(*) AS rows_after_cleaning FROM cleaned"


def cleaned_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaned(spark, sf_dir).agg(F.count(F.lit(1)).alias("rows_after_cleaning"))


# --- removed_rows_by_rule ----------------------------------------------------
REMOVED_ROWS_BY_RULE_SQL = """WITH firsts AS (
  SELECT patient_id, min(ingest_seq) AS first_seq FROM patient_records GROUP BY patient_id
), ruled AS (
  SELECT r.ingest_seq, r.patient_id,
    CASE WHEN r.ingest_seq <> f.first_seq THEN 'duplicate_key'
         WHEN r.cancer_type IS NULL OR trim(r.cancer_type, ' ') = '' THEN 'blank_label'
         WHEN r.age < 18 OR r.age > 110 THEN 'age_out_of_range'
         WHEN r.bmi < 10 OR r.bmi > 70 THEN 'bmi_out_of_range' END AS rule
  FROM patient_records r JOIN firsts f ON r.patient_id IS NOT DISTINCT FROM f.patient_id
)
SELECT * FROM ruled WHERE rule IS NOT NULL"""


def removed_rows_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw record cleaning removes, with the first rule that removes it, stored as ``quarantine``."""
    return _stored(cleaning.removed_rows(raw(spark, sf_dir)), "removed_rows_by_rule", "quarantine")


# --- cleaning_funnel ---------------------------------------------------------
CLEANING_FUNNEL_SQL = """WITH firsts AS (
  SELECT patient_id, min(ingest_seq) AS first_seq FROM patient_records GROUP BY patient_id
), f AS (
  SELECT r.*, (r.ingest_seq = f.first_seq) AS d FROM patient_records r
  JOIN firsts f ON r.patient_id IS NOT DISTINCT FROM f.patient_id
), s AS (
  SELECT *, d AND cancer_type IS NOT NULL AND trim(cancer_type, ' ') <> '' AS l FROM f
), t AS (
  SELECT *, l AND (age IS NULL OR age BETWEEN 18 AND 110) AS a FROM s
), u AS (
  SELECT *, a AND (bmi IS NULL OR bmi BETWEEN 10 AND 70) AS b FROM t
)
SELECT * FROM (
  SELECT 1::INTEGER AS step_order, 'raw' AS step, count(*)::BIGINT AS rows FROM u
  UNION ALL SELECT 2, 'dedup', count(*) FILTER (WHERE d) FROM u
  UNION ALL SELECT 3, 'label', count(*) FILTER (WHERE l) FROM u
  UNION ALL SELECT 4, 'age', count(*) FILTER (WHERE a) FROM u
  UNION ALL SELECT 5, 'bmi', count(*) FILTER (WHERE b) FROM u)"""


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows left after each cleaning step, raw to cleaned."""
    return cleaning.cleaning_funnel(raw(spark, sf_dir))


# --- bmi_bin_disagreement ----------------------------------------------------
BMI_BIN_DISAGREEMENT_SQL = "WITH " + FEATURES_CTE + """,
scored AS (
  SELECT ingest_seq, bmi, bmi_category AS training_category,
    CAST(CASE WHEN bmi < 18.5 THEN 0 WHEN bmi < 25 THEN 1 WHEN bmi < 30 THEN 2 ELSE 3 END
         AS INTEGER) AS scoring_category
  FROM features WHERE bmi IS NOT NULL
)
SELECT * FROM scored WHERE training_category <> scoring_category"""


def bmi_bin_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows whose training and scoring BMI categories differ."""
    f = feature_rows(spark, sf_dir).where(F.col("bmi").isNotNull())
    return (f.select(spec.ORDER_COL, "bmi", F.col("bmi_category").alias("training_category"),
                     C.bucketize_edges("bmi", spec.SCORING_BMI_EDGES).alias("scoring_category"))
             .where(F.col("training_category") != F.col("scoring_category")))
