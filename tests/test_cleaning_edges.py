"""Hand-derived edge cases of cleaning and derivation (independent of any SQL statement)."""

from __future__ import annotations

import datetime as dt

import pytest

from oncoframe.operators import cleaning, features, profile
from oncoframe.sources import tables

# A made-up record that cleaning leaves as it is.
BASE = dict(source_file="f.csv", recorded_at=dt.datetime(2025, 1, 1), cancer_type="Lung",
            age=71, gender=0, bmi=27.8, smoking=2, alcohol_use=5, physical_activity=7,
            fruit_veg_intake=3, air_pollution=1, occupational_hazards=6, obesity=4,
            diet_red_meat=9, diet_salted_processed=1, calcium_intake=8,
            physical_activity_level=6, family_history=1, brca_mutation=0, h_pylori_infection=1,
            overall_risk_score=0.31, risk_level="Medium", intake_note=None)

# (seq, patient_id, change) -> expected survivor values (None = dropped).
EDGES = [
    (1, 1, {}, dict(lifestyle_burden=2 + 5 + 9 + 1, bmi_category=2, is_senior=1, risk_level_encoded=1)),
    (2, 1, dict(smoking=0), None),
    (3, 2, dict(age=17), None),
    (4, 2, {}, None),
    (5, None, {}, dict()),
    (6, None, {}, None),
    (7, 3, dict(cancer_type=None), None),
    (8, 4, dict(cancer_type="  "), None),
    (9, 5, dict(cancer_type=" Lung"), dict(cancer_type=" Lung")),
    (10, 6, dict(age=18, bmi=10.0), dict(bmi_category=0, age_group="Under 40")),
    (11, 7, dict(age=110, bmi=70.0), dict(bmi_category=3, age_group="70+")),
    (12, 8, dict(age=111), None),
    (13, 9, dict(bmi=9.9), None),
    (14, 10, dict(bmi=70.1), None),
    (15, 11, dict(age=None, bmi=None), dict(bmi_category=3, is_senior=0, age_group="70+")),
    (16, 12, dict(smoking=15, alcohol_use=-2), dict(smoking=10, alcohol_use=0, lifestyle_burden=10 + 0 + 9 + 1)),
    (17, 13, dict(smoking=None), dict(smoking=None, lifestyle_burden=None)),
    (18, 14, dict(diet_red_meat=15), dict(lifestyle_burden=2 + 5 + 15 + 1)),
    (19, 15, dict(bmi=24.95), dict(bmi_category=3)),
    (20, 16, dict(bmi=29.95), dict(bmi_category=3)),
    (21, 17, dict(risk_level="HIGH"), dict(risk_level_encoded=2)),
    (22, 18, dict(risk_level=" low"), dict(risk_level_encoded=None)),
    (23, 19, dict(age=64, bmi=18.5), dict(bmi_category=1, is_senior=0, age_group="55-69")),
    (24, 20, dict(cancer_type="\t"), dict(cancer_type="\t")),
]


@pytest.fixture(scope="module")
def edge_rows(spark):
    rows = []
    for seq, pid, change, _ in EDGES:
        r = dict(BASE, ingest_seq=seq, patient_id=pid)
        r.update(change)
        rows.append(tuple(r[f.name] for f in tables.PATIENT_RECORDS.fields))
    return spark.createDataFrame(rows, tables.PATIENT_RECORDS)


def test_edge_rows_survive_as_derived(spark, edge_rows):
    feats = features.derive_features(cleaning.clean_records(edge_rows))
    feats = feats.withColumn("age_group", features.age_group("age"))
    got = {r["ingest_seq"]: r.asDict() for r in feats.collect()}
    expected = {seq: exp for seq, _, _, exp in EDGES if exp is not None}
    assert set(got) == set(expected)
    for seq, exp in expected.items():
        for k, v in exp.items():
            assert got[seq][k] == v, (seq, k, got[seq][k], v)


def test_scoring_bins_close_the_training_gaps(spark, edge_rows):
    out = features.derive_for_scoring(edge_rows).collect()
    cat = {r["ingest_seq"]: r["bmi_category"] for r in out}
    assert cat[19] == 1 and cat[20] == 2 and cat[10] == 0 and cat[11] == 3


def test_removed_rows_and_funnel_agree(spark, edge_rows):
    removed = {r["ingest_seq"]: r["rule"] for r in cleaning.removed_rows(edge_rows).collect()}
    assert removed == {2: "duplicate_key", 3: "age_out_of_range", 4: "duplicate_key",
                       6: "duplicate_key", 7: "blank_label", 8: "blank_label",
                       12: "age_out_of_range", 13: "bmi_out_of_range", 14: "bmi_out_of_range"}
    funnel = [r["rows"] for r in cleaning.cleaning_funnel(edge_rows).orderBy("step_order").collect()]
    assert funnel == [24, 21, 19, 17, 15]


def test_cleaning_is_idempotent_on_survivors(spark, edge_rows):
    once = cleaning.clean_records(edge_rows)
    twice = cleaning.clean_records(once.drop("risk_level_encoded"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_dedup_is_independent_of_partitioning(spark, edge_rows):
    a = cleaning.dedup_first(edge_rows).collect()
    b = cleaning.dedup_first(edge_rows.repartition(7).sortWithinPartitions("cancer_type")).collect()
    assert sorted(a) == sorted(b)


def test_head_limits(spark, edge_rows):
    assert profile.head(edge_rows, limit=0).count() == 0
    assert profile.head(edge_rows, limit=-1).count() == 24
    assert profile.head(edge_rows, limit=100).count() == 24
    assert [r["ingest_seq"] for r in profile.head(edge_rows, limit=3).collect()] == [1, 2, 3]
