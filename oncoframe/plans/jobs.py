"""Full-refresh jobs that write tables: the feature build, the intake build, exports, checks.

Every job writes all its outputs into one new run folder and commits the run
only after the last write, so readers see either the previous complete
outputs or the new ones, never a mix or a partial table; a failing step
raises and nothing after it is written or committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe import spec
from oncoframe.operators import cleaning, features, profile
from oncoframe.sources import csv_export, intake, tables
from oncoframe.sources.store import JobOutput, output_root, read_committed

EXPORT_COLUMNS = list(spec.FEATURE_COLUMNS[1:])


def build_features(spark: SparkSession, raw: DataFrame, base: str) -> JobOutput:
    """Profile, clean, derive, store and export one raw table as a committed run."""
    out = JobOutput(spark, base)
    out.write(profile.raw_profile(raw), "raw_profile")
    cleaned_path = out.write(cleaning.clean_records(raw), "cleaned")
    cleaned = spark.read.parquet(cleaned_path)
    feats_path = out.write(features.derive_features(cleaned), "features")
    csv_export.write_csv(spark.read.parquet(feats_path), out.path("features_csv"), EXPORT_COLUMNS)
    out.tables.append("features_csv")
    out.commit()
    return out


def build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full refresh from ``patient_records``; returns the stored feature rows."""
    base = output_root(spark) + "/build_feature_table"
    out = build_features(spark, tables.patient_records(spark, sf_dir), base)
    return spark.read.parquet(out.path("features"))


def explore_raw_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw-table profile in one long table (report, group_key, metric, value)."""
    return profile.raw_profile(tables.patient_records(spark, sf_dir))


def export_feature_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feature table as CSV and return the written data lines."""
    feats = features.derive_features(cleaning.clean_records(tables.patient_records(spark, sf_dir)))
    out = JobOutput(spark, output_root(spark) + "/export_feature_csv")
    header = csv_export.write_csv(feats, out.path("features_csv"), EXPORT_COLUMNS)
    out.tables.append("features_csv")
    out.commit()
    written = spark.read.text(out.path("features_csv"))
    return written.where(F.col("value") != header).select(F.col("value").alias("line"))


# --- intake files ------------------------------------------------------------
INTAKE_ORDER = ["file_name", "line_no"]


def _write_parsed(out: JobOutput, lines: DataFrame) -> DataFrame:
    """Parse once; one write holds both outcomes as partitions ``outcome=parsed|quarantined``.

    Returns the stored rows that parsed.
    """
    parsed = intake.parse_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "parsed").otherwise("quarantined"))
    out.write(parsed, "intake_rows", partition_by="outcome")
    return out.read("intake_rows").where(F.col("outcome") == "parsed").drop("reason", "outcome")


def ingest_intake_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse intake CSV lines into typed raw rows and a quarantine, written once and committed.

    The typed raw table is the ``outcome=parsed`` partition and the quarantine
    (file_name, line_no, reason) the ``outcome=quarantined`` partition.
    """
    out = JobOutput(spark, output_root(spark) + "/ingest_intake_files")
    parsed = _write_parsed(out, tables.intake_lines(spark, sf_dir))
    out.commit()
    return parsed


def intake_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Intake data lines that cannot be parsed, with the reason."""
    return intake.quarantine(tables.intake_lines(spark, sf_dir))


def normalized_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every intake file's header names, normalised, with collision flags."""
    return intake.normalized_headers(tables.intake_lines(spark, sf_dir))


def build_features_from_intake_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full refresh from intake CSV lines to the feature table, keyed by (file_name, line_no)."""
    lines = tables.intake_lines(spark, sf_dir)
    out = JobOutput(spark, output_root(spark) + "/build_features_from_intake_files")
    raw = _write_parsed(out, lines)
    cleaned_path = out.write(cleaning.clean_records(raw, order=INTAKE_ORDER), "cleaned")
    feats = features.derive_features(spark.read.parquet(cleaned_path), keys=INTAKE_ORDER)
    feats_path = out.write(feats, "features")
    csv_export.write_csv(spark.read.parquet(feats_path), out.path("features_csv"), EXPORT_COLUMNS)
    out.tables.append("features_csv")
    out.commit()
    return spark.read.parquet(feats_path)


# --- data checks -------------------------------------------------------------
def data_checks(raw: DataFrame, cleaned: DataFrame, feats: DataFrame) -> DataFrame:
    """The data assertions as rows (check, observed, passed); a failure is reported, not raised."""
    present = sum(1 for c in spec.DERIVED_COLUMNS if c in feats.columns)
    terms = dict(spec.SUM_FEATURES)["lifestyle_burden"]
    all_terms = F.lit(True)
    for t in terms:
        all_terms = all_terms & F.col(t).isNotNull()
    parts = F.lit(0)
    for t in terms:
        parts = parts + F.col(t)
    f = feats.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.LABEL_COL).isNull()).alias("null_label"),
        F.count_if((F.col("smoking") < 0) | (F.col("smoking") > 10) |
                   (F.col("alcohol_use") < 0) | (F.col("alcohol_use") > 10)).alias("out_of_range"),
        F.count_distinct(F.col(spec.LABEL_COL)).alias("classes"),
        F.count_if(all_terms & (F.col("lifestyle_burden") != parts)).alias("sum_breaks"))
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    c = cleaned.agg(F.count(F.lit(1)).alias("cleaned_rows"))
    one = f.crossJoin(r).crossJoin(c)

    def check(name, observed, passed):
        return F.struct(F.lit(name).alias("check"), observed.cast("long").alias("observed"),
                        passed.alias("passed"))
    return one.select(F.inline(F.array(
        check("raw_not_empty", F.col("raw_rows"), F.col("raw_rows") > 0),
        check("cleaned_not_empty", F.col("cleaned_rows"), F.col("cleaned_rows") > 0),
        check("derived_columns_present", F.lit(present), F.lit(present == 5)),
        check("no_null_label", F.col("null_label"), F.col("null_label") == 0),
        check("scores_in_range", F.col("out_of_range"), F.col("out_of_range") == 0),
        check("five_classes", F.col("classes"), F.col("classes") == 5),
        check("lifestyle_sum_holds", F.col("sum_breaks"), F.col("sum_breaks") == 0),
        check("over_1000_rows", F.col("rows"), F.col("rows") > 1000))))


def run_data_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = tables.patient_records(spark, sf_dir)
    cleaned = cleaning.clean_records(raw)
    return data_checks(raw, cleaned, features.derive_features(cleaned))


def latest_features(spark: SparkSession, job: str = "build_feature_table") -> DataFrame:
    """The feature table of a job's newest committed run."""
    return read_committed(spark, output_root(spark) + "/" + job, "features")


# --- intake_file_summary -----------------------------------------------------
def intake_file_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per intake file: non-empty data lines, parsed rows, and quarantined lines by reason.

    A file that has only a header, or only empty lines, has a row of zeros.
    """
    lines = tables.intake_lines(spark, sf_dir)
    p = intake.parse_lines(lines).select("file_name", "reason", F.lit(1).alias("line"))
    files = lines.select("file_name").distinct().select("file_name", F.lit(None).cast("string").alias("reason"), F.lit(None).cast("int").alias("line"))
    return p.union(files).groupBy("file_name").agg(
        F.count("line").alias("data_lines"),
        F.count_if(F.col("line").isNotNull() & F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "field_count").alias("field_count"),
        F.count_if(F.col("reason") == "bad_number").alias("bad_number"))
