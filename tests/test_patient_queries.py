"""Cleaning, derivation and report queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from oncoframe.plans import cleaning_queries as cq
from oncoframe.plans import report_queries as rq

from compare import assert_same, duck

CASES = [
    (cq.dedup_first_per_patient, cq.DEDUP_FIRST_PER_PATIENT_SQL, False),
    (cq.drop_blank_labels, cq.DROP_BLANK_LABELS_SQL, False),
    (cq.drop_out_of_range, cq.DROP_OUT_OF_RANGE_SQL, False),
    (cq.clamp_scores, cq.CLAMP_SCORES_SQL, False),
    (cq.encode_risk_level, cq.ENCODE_RISK_LEVEL_SQL, False),
    (cq.lifestyle_sums, cq.LIFESTYLE_SUMS_SQL, False),
    (cq.bmi_category_training, cq.BMI_CATEGORY_TRAINING_SQL, False),
    (cq.senior_flag, cq.SENIOR_FLAG_SQL, False),
    (cq.clean_patient_records, cq.CLEAN_PATIENT_RECORDS_SQL, False),
    (cq.derive_feature_table, cq.DERIVE_FEATURE_TABLE_SQL, False),
    (cq.cleaned_row_count, cq.CLEANED_ROW_COUNT_SQL, False),
    (cq.removed_rows_by_rule, cq.REMOVED_ROWS_BY_RULE_SQL, False),
    (cq.cleaning_funnel, cq.CLEANING_FUNNEL_SQL, False),
    (cq.bmi_bin_disagreement, cq.BMI_BIN_DISAGREEMENT_SQL, False),
    (rq.raw_row_count, rq.RAW_ROW_COUNT_SQL, False),
    (rq.raw_label_distribution, rq.RAW_LABEL_DISTRIBUTION_SQL, True),
    (rq.raw_null_profile, rq.RAW_NULL_PROFILE_SQL, False),
    (rq.raw_numeric_summary, rq.RAW_NUMERIC_SUMMARY_SQL, False),
    (rq.label_gender_counts, rq.LABEL_GENDER_COUNTS_SQL, True),
    (rq.raw_age_group_counts, rq.RAW_AGE_GROUP_COUNTS_SQL, True),
    (rq.duplicate_patient_ids, rq.DUPLICATE_PATIENT_IDS_SQL, False),
    (rq.raw_risk_level_counts, rq.RAW_RISK_LEVEL_COUNTS_SQL, False),
    (rq.feature_summary, rq.FEATURE_SUMMARY_SQL, False),
    (rq.class_profile, rq.CLASS_PROFILE_SQL, True),
    (rq.risk_by_cancer_type, rq.RISK_BY_CANCER_TYPE_SQL, True),
    (rq.feature_averages_by_type, rq.FEATURE_AVERAGES_BY_TYPE_SQL, False),
    (rq.cancer_type_distribution, rq.CANCER_TYPE_DISTRIBUTION_SQL, True),
    (rq.age_group_distribution, rq.AGE_GROUP_DISTRIBUTION_SQL, True),
    (rq.distinct_cancer_types, rq.DISTINCT_CANCER_TYPES_SQL, False),
    (rq.cleaned_sample, rq.CLEANED_SAMPLE_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, ordered, folder):
    import os
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, sf_dir), duck(sf_dir, sql), ordered=ordered)
