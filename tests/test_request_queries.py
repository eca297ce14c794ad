"""Scoring-request parsing and validation agree with SQL and with hand-made requests."""

from __future__ import annotations

import json
import os

import pytest

from oncoframe.plans import request_queries as q

from compare import assert_same, duck

CASES = [
    (q.dedupe_request_redeliveries, q.DEDUPE_REQUEST_REDELIVERIES_SQL),
    (q.parse_request_payloads, q.PARSE_REQUEST_PAYLOADS_SQL),
    (q.validate_scoring_requests, q.VALIDATE_SCORING_REQUESTS_SQL),
    (q.request_rejection_summary, q.REQUEST_REJECTION_SUMMARY_SQL),
    (q.derive_scoring_features, q.DERIVE_SCORING_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, sf_dir), duck(sf_dir, sql))


# A record made up for the test: every field is in range.
REQUEST_A = {"age": 47, "gender": 0, "bmi": 31.2, "smoking": 2, "alcohol_use": 9,
             "physical_activity": 1, "fruit_veg_intake": 8, "diet_red_meat": 3,
             "diet_salted_processed": 7, "air_pollution": 2, "occupational_hazards": 0,
             "obesity": 10, "family_history": 1, "brca_mutation": 0, "h_pylori_infection": 1,
             "calcium_intake": 9, "physical_activity_level": 2, "overall_risk_score": 0.37,
             "risk_level_encoded": 0}
