"""Evaluation cases against the fitted policy, and explanations of served decisions."""

import pytest
from pyspark.sql import functions as F

from offerlab.operators import golden as gold
from offerlab.operators import policies as pol
from offerlab.plans import golden, policies, retrieval
from offerlab.plans.base import Inputs
from offerlab.sources.cases import parse_cases


def test_adversarial_cases_pass_and_rates_add_up(spark, tables_dir):
    checked = golden.golden_check(spark, tables_dir).collect()
    assert all(r.passed for r in checked if r.category == "adversarial")
    assert all(r.passed == (r.eligibility_ok and r.reason_ok and r.assertion_ok and r.reward_floor_ok) for r in checked)
    rates = {r.category: r for r in golden.golden_evaluation(spark, tables_dir).collect()}
    for category, r in rates.items():
        rows = [c for c in checked if category in ("all", c.category)]
        assert (r.cases, r.passed) == (len(rows), sum(c.passed for c in rows))
        assert r.failed_cases == sorted(c.case_id for c in rows if not c.passed)


def test_unknown_assertion_type_fails_the_job(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    cases = parse_cases(inp.t.golden_case_lines).withColumn("assertion_type", F.lit("guess"))
    checked = gold.check(cases, inp.catalog, inp.median, pol.LinUCB(), policies.linucb_params(inp))
    with pytest.raises(Exception, match="unknown assertion type"):
        checked.collect()


def test_explanations_cite_the_best_passages(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    served = inp.t.decision_audit.dropDuplicates(["decision_id", "service_instance", "ts"])
    rows = retrieval.explain_decisions(spark, tables_dir).collect()
    assert len(rows) == served.count()
    explored = {(r.decision_id, r.service_instance, r.ts): r.explored for r in served.collect()}
    for r in rows:
        assert r.mode == ("exploration" if explored[(r.decision_id, r.service_instance, r.ts)] else "exploitation")
        assert len(r.citations) <= 3 and len(r.reasons) <= 4 and r.arm_name in r.answer and r.policy_line in r.answer
        assert [c.score for c in r.citations] == sorted((c.score for c in r.citations), reverse=True)
    texts = retrieval.decision_explanations(spark, tables_dir)
    assert texts.where(F.size("sources") > 0).count() == sum(bool(r.citations) for r in rows)
