"""Feature derivation: additive scores, BMI bins, the senior flag, the feature table.

Training and scoring bin BMI differently (training has gaps that fall to the
catch-all category; scoring uses half-open bins). Both rules are kept so that
stored features and served predictions stay reproducible; pass one bin set to
both to remove the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oncoframe import spec
from oncoframe.functions import columns as C


def add_sums(df: DataFrame, groups=spec.SUM_FEATURES) -> DataFrame:
    """Add each sum column; NULL when any of its terms is NULL."""
    return df.withColumns({out: C.null_sum(terms) for out, terms in groups})


def bucketize(df: DataFrame, col: str = "bmi", bins=spec.TRAINING_BMI_BINS,
              default: int = spec.TRAINING_BMI_DEFAULT, out: str = "bmi_category") -> DataFrame:
    """Interval bins, first match wins, everything else (NULL too) to ``default``."""
    return df.withColumn(out, C.bucketize_intervals(col, bins, default))


def flag_at_least(df: DataFrame, col: str = "age", threshold=spec.SENIOR_AGE,
                  out: str = "is_senior") -> DataFrame:
    return df.withColumn(out, C.flag_at_least(col, threshold))


def derive_features(cleaned: DataFrame, keys=(spec.ORDER_COL,)) -> DataFrame:
    """Project cleaned rows to the feature table and add the five training-time features.

    ``keys`` are the row-identifying columns carried in front (the load order).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    base = keys + [c for c in spec.FEATURE_COLUMNS[1:] if c not in spec.DERIVED_COLUMNS]
    out = cleaned.select(*base)
    out = add_sums(out)
    out = bucketize(out)
    out = flag_at_least(out)
    return out.select(*keys, *spec.FEATURE_COLUMNS[1:])


def derive_for_scoring(df: DataFrame) -> DataFrame:
    """The five derived features as the scoring route computes them (half-open BMI bins)."""
    out = add_sums(df)
    out = out.withColumn("bmi_category", C.bucketize_edges("bmi", spec.SCORING_BMI_EDGES))
    return flag_at_least(out)


def age_group(col: str = "age"):
    """Report age group label; NULL and fractional gap values fall to the last group."""
    return C.labelled_bins(col, spec.AGE_GROUPS, spec.AGE_GROUP_DEFAULT)
