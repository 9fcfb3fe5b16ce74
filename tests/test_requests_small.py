"""Requests, gates and decision records on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlab.operators import decisions as dec
from offerlab.operators import policies as pol
from offerlab.operators.offers import Catalog, eligibility

REQUEST_DDL = ("request_id long, requested_at timestamp, client_event_id string, age int, contact string, "
               "poutcome string, previously_contacted int, euribor3m double, default string, loan string, "
               "job string, marital string, education string")
CATALOG_DDL = ("offer_id string, arm_order int, name string, category string, margin double, base_logit double, "
               "context_weights string, requires_no_default boolean, requires_no_loan boolean, min_age int, "
               "suitability_tier string")
T0 = dt.datetime(2025, 1, 6, 12, 0)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("CARD", 0, "Card", "card", 120.0, -2.7, '{"young": 0.9, "cellular": 0.5, "age_norm": -0.3}', True, False,
             None, "standard"),
            ("LOAN", 1, "Loan", "credit", 300.0, -3.1, '{"previously_contacted": 0.7, "low_rates": 0.6}', True, True,
             None, "restricted"),
            ("FUND", 2, "Fund", "invest", 180.0, -2.9, '{"senior": 0.7, "prev_success": 0.9}', False, False, 25,
             "restricted"),
            ("OFF_NONE", 3, "No offer", "control", 0.0, -99.0, "{}", False, False, None, "standard")]
    return Catalog.from_df(spark.createDataFrame(rows, CATALOG_DDL))


def requests(spark, rows):
    return spark.createDataFrame([(i + 1, T0, *r) for i, r in enumerate(rows)], REQUEST_DDL)


def test_gates_default_loan_and_minimum_age(spark, catalog):
    df = spark.createDataFrame([(24, "yes", "no"), (25, "yes", "no"), (25, " No ", "YES"), (None, "unknown", None)],
                               "age int, default string, loan string")
    gates = eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))
    got = [[catalog.arms[i].offer_id for i, g in enumerate(r) if g] for r in df.select(*gates).collect()]
    assert got == [["OFF_NONE"], ["FUND", "OFF_NONE"], ["CARD", "FUND", "OFF_NONE"],
                   ["CARD", "LOAN", "FUND", "OFF_NONE"]]


def test_records_flag_filtering_and_control_fallback(spark, catalog):
    resolved = spark.createDataFrame(
        [(7, T0, "c7", 30, "cellular", "nonexistent", 0, 1.0, "yes", "yes", 1.5),
         (8, T0, "c8", 24, "cellular", "nonexistent", 0, 1.0, "yes", "no", 1.5)],
        "request_id long, requested_at timestamp, client_event_id string, age int, contact string, "
        "poutcome string, previously_contacted int, euribor3m double, default string, loan string, rate_median double")
    state = {a.offer_id: {"offer_id": a.offer_id, "n": 0.0, "estimate": 0.15 if a.offer_id != "FUND" else -1.0}
             for a in catalog.arms}
    out = {r.decision_id: r for r in dec.decision_records(
        resolved, catalog, pol.Greedy(), pol.literal_params(state, catalog), "greedy", "v0").collect()}
    r7, r8 = out["dec_00000007"], out["dec_00000008"]
    # FUND's estimate is negative here, so the zero-margin control wins.
    assert r7.arm_id == "OFF_NONE" and r7.eligible_arms == ["FUND", "OFF_NONE"]
    assert "ELIGIBILITY_FILTERED" in r7.reason_codes and r7.reason_codes[-1] == "CONTROL_FALLBACK"
    assert [e.arm_id for e in r7.estimates] == ["FUND", "OFF_NONE"]
    assert r8.eligible_arms == ["OFF_NONE"] and r8.arm_id == "OFF_NONE"
    assert r8.reason_codes == ["BASELINE_GREEDY", "NO_EXPLORATION", "MARGIN_WEIGHTED", "ELIGIBILITY_FILTERED",
                               "SUITABILITY_OK", "CONTROL_FALLBACK"]
    assert [x.code for x in r8.reasons] == r8.reason_codes and r8.expected_reward == 0.0
