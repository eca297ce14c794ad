"""Profiling and report queries over the raw and feature tables.

Raw profiles describe the table before cleaning; the route reports describe
the feature table. ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncoframe import spec
from oncoframe.operators import profile
from oncoframe.plans.cleaning_queries import FEATURES_CTE, feature_rows, raw


def _r(expr: str, digits: int) -> str:
    """SQL rounding half away from zero on the shortest decimal form of a double."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28,12)), {digits}) AS DOUBLE)"


_AGE_GROUP_SQL = """CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 54 THEN '40-54'
       WHEN age BETWEEN 55 AND 69 THEN '55-69' ELSE '70+' END"""


# --- raw_row_count -----------------------------------------------------------
RAW_ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM patient_records"


def raw_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.row_count(raw(spark, sf_dir), "total_rows")


# --- raw_label_distribution --------------------------------------------------
RAW_LABEL_DISTRIBUTION_SQL = f"""SELECT cancer_type, count(*) AS count,
  {_r("count(*) * 100.0 / (SELECT count(*) FROM patient_records)", 2)} AS pct
FROM patient_records GROUP BY cancer_type ORDER BY count DESC, cancer_type ASC NULLS FIRST"""


def raw_label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per raw label value (exact text, NULL a group) and its percentage."""
    return profile.distribution(raw(spark, sf_dir), spec.LABEL_COL)


# --- raw_null_profile --------------------------------------------------------
NULL_PROFILE_COLUMNS = (
    ("patient_id", "null_patient_id"), ("cancer_type", "null_cancer_type"), ("age", "null_age"),
    ("gender", "null_gender"), ("smoking", "null_smoking"), ("bmi", "null_bmi"),
    ("overall_risk_score", "null_risk_score"),
)
RAW_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {o}" for c, o in NULL_PROFILE_COLUMNS
) + " FROM patient_records"


def raw_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL counts of seven key raw columns, one scan."""
    return profile.null_profile(raw(spark, sf_dir), NULL_PROFILE_COLUMNS)


# --- raw_numeric_summary -----------------------------------------------------
NUMERIC_SUMMARY_STATS = (
    ("avg", "age", "avg_age", 2), ("min", "age", "min_age", None), ("max", "age", "max_age", None),
    ("avg", "bmi", "avg_bmi", 2), ("avg", "overall_risk_score", "avg_risk_score", 4),
    ("avg", "smoking", "avg_smoking", 2),
)
RAW_NUMERIC_SUMMARY_SQL = f"""SELECT {_r("avg(age)", 2)} AS avg_age, min(age) AS min_age,
  max(age) AS max_age, {_r("avg(bmi)", 2)} AS avg_bmi,
  {_r("avg(overall_risk_score)", 4)} AS avg_risk_score, {_r("avg(smoking)", 2)} AS avg_smoking
FROM patient_records"""


def raw_numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.numeric_summary(raw(spark, sf_dir), NUMERIC_SUMMARY_STATS)


# --- label_gender_counts -----------------------------------------------------
LABEL_GENDER_COUNTS_SQL = """SELECT cancer_type, gender, count(*) AS count FROM patient_records
GROUP BY cancer_type, gender ORDER BY cancer_type ASC NULLS FIRST, gender ASC NULLS FIRST"""


def label_gender_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.cross_counts(raw(spark, sf_dir), [spec.LABEL_COL, "gender"])


# --- raw_age_group_counts ----------------------------------------------------
RAW_AGE_GROUP_COUNTS_SQL = f"""SELECT {_AGE_GROUP_SQL} AS age_group, count(*) AS count
FROM patient_records GROUP BY age_group ORDER BY count DESC, age_group ASC"""


def raw_age_group_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.bucket_counts(raw(spark, sf_dir), "age")


# --- duplicate_patient_ids ---------------------------------------------------
DUPLICATE_PATIENT_IDS_SQL = """SELECT patient_id, count(*) AS occurrences FROM patient_records
GROUP BY patient_id HAVING count(*) > 1"""


def duplicate_patient_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.duplicate_keys(raw(spark, sf_dir), [spec.KEY_COL])


# --- raw_risk_level_counts ---------------------------------------------------
RAW_RISK_LEVEL_COUNTS_SQL = "SELECT risk_level, count(*) AS count FROM patient_records GROUP BY risk_level"


def raw_risk_level_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.value_counts(raw(spark, sf_dir), "risk_level")


# --- feature_summary ---------------------------------------------------------
FEATURE_SUMMARY_SQL = "WITH " + FEATURES_CTE + f"""
SELECT {_r("avg(lifestyle_burden)", 2)} AS avg_lifestyle_burden,
  {_r("avg(protective_score)", 2)} AS avg_protective_score,
  {_r("avg(env_exposure)", 2)} AS avg_env_exposure,
  count(*) FILTER (WHERE is_senior = 1) AS senior_patients
FROM features"""


def feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.feature_summary(feature_rows(spark, sf_dir))


# --- class_profile -----------------------------------------------------------
CLASS_PROFILE_MEANS = (
    ("age", "avg_age", 1), ("smoking", "avg_smoking", 2),
    ("lifestyle_burden", "avg_lifestyle_burden", 2), ("overall_risk_score", "avg_risk_score", 4),
)
CLASS_PROFILE_SQL = "WITH " + FEATURES_CTE + f"""
SELECT cancer_type, {_r("avg(age)", 1)} AS avg_age, {_r("avg(smoking)", 2)} AS avg_smoking,
  {_r("avg(lifestyle_burden)", 2)} AS avg_lifestyle_burden,
  {_r("avg(overall_risk_score)", 4)} AS avg_risk_score, count(*) AS n
FROM features GROUP BY cancer_type ORDER BY avg_risk_score DESC NULLS LAST, cancer_type"""


def class_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.group_means(feature_rows(spark, sf_dir), spec.LABEL_COL, CLASS_PROFILE_MEANS,
                               count_as="n", order_by="avg_risk_score")


# --- risk_by_cancer_type -----------------------------------------------------
RISK_MEANS = (
    ("overall_risk_score", "avg_risk", 4), ("smoking", "avg_smoking", 2),
    ("lifestyle_burden", "avg_lifestyle_burden", 2),
)
RISK_BY_CANCER_TYPE_SQL = "WITH " + FEATURES_CTE + f"""
SELECT cancer_type, {_r("avg(overall_risk_score)", 4)} AS avg_risk,
  {_r("avg(smoking)", 2)} AS avg_smoking, {_r("avg(lifestyle_burden)", 2)} AS avg_lifestyle_burden,
  count(*) AS n
FROM features GROUP BY cancer_type ORDER BY avg_risk DESC NULLS LAST, cancer_type"""


def risk_by_cancer_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per class: mean risk, smoking and lifestyle burden, highest risk first."""
    return profile.group_means(feature_rows(spark, sf_dir), spec.LABEL_COL, RISK_MEANS,
                               count_as="n", order_by="avg_risk")


# --- feature_averages_by_type ------------------------------------------------
FEATURE_AVERAGE_MEANS = (
    ("age", "avg_age", 1), ("bmi", "avg_bmi", 2), ("protective_score", "avg_protective", 2),
    ("env_exposure", "avg_env_exposure", 2),
)
FEATURE_AVERAGES_BY_TYPE_SQL = "WITH " + FEATURES_CTE + f"""
SELECT cancer_type, {_r("avg(age)", 1)} AS avg_age, {_r("avg(bmi)", 2)} AS avg_bmi,
  {_r("avg(protective_score)", 2)} AS avg_protective,
  {_r("avg(env_exposure)", 2)} AS avg_env_exposure
FROM features GROUP BY cancer_type"""


def feature_averages_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.group_means(feature_rows(spark, sf_dir), spec.LABEL_COL, FEATURE_AVERAGE_MEANS)


# --- cancer_type_distribution ------------------------------------------------
CANCER_TYPE_DISTRIBUTION_SQL = "WITH " + FEATURES_CTE + """
SELECT cancer_type, count(*) AS count FROM features GROUP BY cancer_type
ORDER BY count DESC, cancer_type"""


def cancer_type_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.distribution(feature_rows(spark, sf_dir), spec.LABEL_COL, with_pct=False)


# --- age_group_distribution --------------------------------------------------
AGE_GROUP_DISTRIBUTION_SQL = "WITH " + FEATURES_CTE + f"""
SELECT {_AGE_GROUP_SQL} AS age_group, count(*) AS count FROM features
GROUP BY age_group ORDER BY count DESC, age_group"""


def age_group_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.bucket_counts(feature_rows(spark, sf_dir), "age")


# --- distinct_cancer_types ---------------------------------------------------
DISTINCT_CANCER_TYPES_SQL = "WITH " + FEATURES_CTE + " SELECT DISTINCT cancer_type FROM features"


def distinct_cancer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.distinct_values(feature_rows(spark, sf_dir), spec.LABEL_COL)


# --- cleaned_sample ----------------------------------------------------------
CLEANED_SAMPLE_SQL = "WITH " + FEATURES_CTE + " SELECT * FROM features ORDER BY ingest_seq LIMIT 20"


def cleaned_sample(spark: SparkSession, sf_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` feature rows in load order (negative: all rows)."""
    return profile.head(feature_rows(spark, sf_dir), spec.ORDER_COL, limit)
