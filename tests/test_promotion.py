"""The promotion gate against NumPy, and the history of active versions."""

import datetime as dt

import numpy as np
import pytest

from offerlab.functions.keyed import keyed_uniform_py
from offerlab.operators.evaluation import holdout_rows
from offerlab.plans import promotion
from offerlab.plans.base import Inputs
from offerlab.plans.policies import load_state, logged_contexts, two_versions


@pytest.fixture(scope="module")
def registry(spark, tables_dir):
    return two_versions(Inputs(spark, tables_dir))


def test_gate_matches_numpy(spark, tables_dir, registry):
    gate = {r.criterion: r for r in promotion.promotion_gate(spark, tables_dir, registry).collect()}
    inp = Inputs(spark, tables_dir)
    arms = inp.catalog.arms
    rows = (holdout_rows(inp.t.offer_events, inp.t.conversion_feed, inp.catalog, dt.datetime(2025, 3, 6))
            .select("event_id", "offer_id", "propensity", "reward").join(logged_contexts(inp), "event_id")
            .select("*", *[g.alias(f"g{i}") for i, g in enumerate(inp.gates())]).toPandas())
    x = rows[[f"x{i}" for i in range(8)]].to_numpy(float)
    open_to = rows[[f"g{i}" for i in range(len(arms))]].fillna(False).to_numpy(bool)
    ids, margins = np.array([a.offer_id for a in arms]), np.array([a.margin for a in arms])
    names = ["bias", "prev_success", "cellular", "age_norm", "previously_contacted", "low_rates", "young", "senior"]
    weights = np.array([[(a.weights or {}).get(n, 0.0) if i else 0.0 for i, n in enumerate(names)] for a in arms], float)
    worth = margins / (1 + np.exp(-(np.array([a.base_logit for a in arms]) + x @ weights.T)))
    for version, column in (("v2", "candidate"), ("v1", "active")):
        state = {r.offer_id: r for r in load_state(spark, registry, version).collect()}
        score = np.full(open_to.shape, -np.inf)
        for k, a in enumerate(arms):
            inverse = np.linalg.inv(np.array(state[a.offer_id].a_matrix).reshape(8, 8))
            s = a.margin * (x @ state[a.offer_id].theta + 0.6 * np.sqrt(np.einsum("ni,ij,nj->n", x, inverse, x)))
            score[:, k] = np.where(open_to[:, k], s, -np.inf)
        k = score.argmax(1)
        hit = ids[k] == rows.offer_id
        assert gate["value"][column] == pytest.approx((hit * rows.reward / rows.propensity).mean())
        best = np.where(open_to, worth, -np.inf).max(1)
        assert gate["regret_ratio"][column] == pytest.approx((best - worth[np.arange(len(k)), k]).sum() / best.sum())
        if version == "v2":
            chance = rows.propensity.min() / rows.propensity
            totals = [rows.reward[hit & (rows.event_id.map(lambda e: keyed_uniform_py(s, "replay", e)) < chance)].sum()
                      for s in (1, 7, 21, 42, 123)]
            assert gate["reward_cv"].candidate == pytest.approx(np.std(totals) / np.mean(totals))
    assert {r.verdict for r in gate.values()} == {"review" if all(r.passed for r in gate.values()) else "reject"}


def test_history_of_active_versions(spark, tables_dir, registry, monkeypatch):
    verdict = lambda v: lambda *_: spark.createDataFrame([(v,)], "verdict string")
    assert promotion.active_version(spark, registry) is None
    with pytest.raises(ValueError):
        promotion.activate(spark, tables_dir, registry, "v1", "", "2025-03-07")
    with pytest.raises(ValueError):
        promotion.activate(spark, tables_dir, registry, "v9", "A. Approver", "2025-03-07")
    assert promotion.activate(spark, tables_dir, registry, "v1", "A. Approver", "2025-03-07") == "v1"
    monkeypatch.setattr(promotion, "promotion_gate", verdict("reject"))
    assert promotion.activate(spark, tables_dir, registry, "v2", "A. Approver", "2025-03-08") == "v1"
    monkeypatch.setattr(promotion, "promotion_gate", verdict("review"))
    assert promotion.activate(spark, tables_dir, registry, "v2", "A. Approver", "2025-03-09") == "v2"
    assert promotion.roll_back(spark, registry, "A. Approver", "2025-03-10") == "v1" == promotion.active_version(spark, registry)
    with pytest.raises(ValueError):
        promotion.roll_back(spark, registry, "A. Approver", "2025-03-11")
    assert [(e["action"], e["version"]) for e in promotion.history(spark, registry)] == [
        ("activate", "v1"), ("activate", "v2"), ("roll_back", "v1")]
