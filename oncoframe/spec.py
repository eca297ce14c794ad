"""The preset: column names, bounds, bins and the scoring contract.

Every operator takes its columns and constants as arguments; this module is the
one place that names the patient risk-factor data set's columns and rules, so a
job for another table only needs another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Load-order column of the raw table: "first" always means lowest value.
ORDER_COL = "ingest_seq"
KEY_COL = "patient_id"
# Stands for many people whose id is unknown.
PLACEHOLDER_PATIENT = 9_000_000_000_000
LABEL_COL = "cancer_type"

# The five class names, sorted by code point (also the probability order of
# logged predictions).
CLASS_NAMES = ("Breast", "Colon", "Lung", "Prostate", "Skin")

# The 21 raw data columns an intake file carries, in their canonical order.
RAW_FIELDS = (
    "patient_id", "cancer_type", "age", "gender", "bmi", "smoking", "alcohol_use",
    "physical_activity", "fruit_veg_intake", "diet_red_meat", "diet_salted_processed",
    "air_pollution", "occupational_hazards", "obesity", "family_history",
    "brca_mutation", "h_pylori_infection", "calcium_intake", "physical_activity_level",
    "overall_risk_score", "risk_level",
)
STRING_FIELDS = ("cancer_type", "risk_level")
DOUBLE_FIELDS = ("bmi", "overall_risk_score")

# Scores capped to [0, 10] by cleaning; the other four 0-10 scores are left alone.
CLAMPED_SCORES = (
    "smoking", "alcohol_use", "obesity", "air_pollution", "occupational_hazards",
    "fruit_veg_intake", "physical_activity",
)
SCORE_RANGE = (0, 10)

# Inclusive plausibility bounds; a NULL value is kept.
RANGE_BOUNDS = (("age", 18, 110), ("bmi", 10.0, 70.0))

# risk_level text (ASCII lower-cased, not trimmed) to its ordinal code.
RISK_LEVELS = (("low", 0), ("medium", 1), ("high", 2))

# Additive features: output column and the terms summed into it.
SUM_FEATURES = (
    ("lifestyle_burden", ("smoking", "alcohol_use", "diet_red_meat", "diet_salted_processed")),
    ("protective_score", ("fruit_veg_intake", "physical_activity")),
    ("env_exposure", ("air_pollution", "occupational_hazards")),
)

# BMI bins at training time: (lower, upper) inclusive intervals, first match
# wins, anything else (gaps, NULL) is category 3.
TRAINING_BMI_BINS = ((None, 18.5, 0, False), (18.5, 24.9, 1, True), (25.0, 29.9, 2, True))
TRAINING_BMI_DEFAULT = 3
# BMI bins at scoring time: half-open upper edges 18.5, 25, 30.
SCORING_BMI_EDGES = (18.5, 25.0, 30.0)

SENIOR_AGE = 65

# Age groups of the reports: label and inclusive upper bound; the last label
# takes everything else, NULL age included.
AGE_GROUPS = (("Under 40", None, 40), ("40-54", 40, 54), ("55-69", 55, 69))
AGE_GROUP_DEFAULT = "70+"

# Model inputs, in the order the feature vector uses.
MODEL_INPUTS = (
    "age", "gender", "bmi", "smoking", "alcohol_use", "physical_activity",
    "fruit_veg_intake", "diet_red_meat", "diet_salted_processed", "air_pollution",
    "occupational_hazards", "obesity", "family_history", "brca_mutation",
    "h_pylori_infection", "calcium_intake", "physical_activity_level",
    "overall_risk_score", "risk_level_encoded", "lifestyle_burden",
    "protective_score", "env_exposure", "bmi_category", "is_senior",
)
DERIVED_COLUMNS = ("lifestyle_burden", "protective_score", "env_exposure", "bmi_category", "is_senior")

# Feature table columns, in order.
FEATURE_COLUMNS = (
    "ingest_seq", "patient_id", "cancer_type", "age", "gender", "bmi", "smoking",
    "alcohol_use", "physical_activity", "fruit_veg_intake", "diet_red_meat",
    "diet_salted_processed", "air_pollution", "occupational_hazards", "obesity",
    "family_history", "brca_mutation", "h_pylori_infection", "calcium_intake",
    "physical_activity_level", "overall_risk_score", "risk_level_encoded",
    "lifestyle_burden", "protective_score", "env_exposure", "bmi_category", "is_senior",
)

# The scoring request contract: field, whether it must be a whole number, and
# its inclusive range.
REQUEST_FIELDS = (
    ("age", True, 18, 110),
    ("gender", True, 0, 1),
    ("bmi", False, 10.0, 70.0),
    ("smoking", True, 0, 10),
    ("alcohol_use", True, 0, 10),
    ("physical_activity", True, 0, 10),
    ("fruit_veg_intake", True, 0, 10),
    ("diet_red_meat", True, 0, 10),
    ("diet_salted_processed", True, 0, 10),
    ("air_pollution", True, 0, 10),
    ("occupational_hazards", True, 0, 10),
    ("obesity", True, 0, 10),
    ("family_history", True, 0, 1),
    ("brca_mutation", True, 0, 1),
    ("h_pylori_infection", True, 0, 1),
    ("calcium_intake", True, 0, 10),
    ("physical_activity_level", True, 0, 10),
    ("overall_risk_score", False, 0.0, 1.0),
    ("risk_level_encoded", True, 0, 2),
)
REQUEST_FIELD_NAMES = tuple(f[0] for f in REQUEST_FIELDS)

# Text read as a missing value in intake CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")


@dataclass(frozen=True)
class TrainingSpec:
    """Split, cross-validation and imputation settings of the training job."""

    label_col: str = LABEL_COL
    key_col: str = ORDER_COL
    inputs: tuple[str, ...] = MODEL_INPUTS
    test_fraction: float = 0.2
    folds: int = 5
    seed: int = 42
    forest_features_per_split: str = "4"
    metric_digits: int = 4
    extra: dict = field(default_factory=dict)


TRAINING = TrainingSpec()
