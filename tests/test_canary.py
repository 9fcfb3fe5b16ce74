"""Gradual rollout: against plain Python, on simulated traffic, and in service with a stop and a restart."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlab.functions.keyed import keyed_uniform_py
from offerlab.operators.evaluation import holdout_rows
from offerlab.operators.decisions import RECORD_SCHEMA
from offerlab.plans import promotion, rollout
from offerlab.plans.base import Inputs
from offerlab.plans.policies import load_state, logged_contexts, two_versions
from offerlab.session import new_run_dir
from offerlab.sources import audit
from offerlab.sources.tables import stored_schema
from offerlab.streaming import jobs


@pytest.fixture(scope="module")
def inp(spark, tables_dir):
    return Inputs(spark, tables_dir)


@pytest.fixture(scope="module")
def registry(inp):
    return two_versions(inp)


def test_rollout_matches_plain_python(spark, tables_dir, inp, registry):
    arms = inp.catalog.arms
    rows = (holdout_rows(inp.t.offer_events, inp.t.conversion_feed, inp.catalog, dt.datetime(2025, 3, 6))
            .select("event_id", "offer_id", "propensity", "impression_ts", "first_conversion_ts").join(logged_contexts(inp), "event_id")
            .select("*", *[g.alias(f"g{i}") for i, g in enumerate(inp.gates())]).toPandas())
    x = rows[[f"x{i}" for i in range(8)]].to_numpy(float)
    best = {}
    for version in ("v1", "v2"):
        state, score = {r.offer_id: r for r in load_state(spark, registry, version).collect()}, np.full((len(rows), len(arms)), -np.inf)
        for k, a in enumerate(arms):
            inverse = np.linalg.inv(np.array(state[a.offer_id].a_matrix).reshape(8, 8))
            s = a.margin * (x @ state[a.offer_id].theta + 0.6 * np.sqrt(np.einsum("ni,ij,nj->n", x, inverse, x)))
            score[:, k] = np.where(rows[f"g{k}"].fillna(False).to_numpy(bool), s, -np.inf)
        best[version] = score.argmax(1)
    canary = np.array([keyed_uniform_py(42, "canary", e) < 0.1 for e in rows.event_id])
    chosen = np.array([a.offer_id for a in arms])[np.where(canary, best["v2"], best["v1"])]
    margin = rows.offer_id.map({a.offer_id: a.margin for a in arms})
    same_day = rows.first_conversion_ts.dt.date == rows.impression_ts.dt.date
    credit = np.where((chosen == rows.offer_id) & same_day, margin / rows.propensity, 0.0)
    most = max(a.margin for a in arms) / rows.propensity.min()
    got, evidence = sorted(rollout.canary_rollout(spark, tables_dir).collect(), key=lambda r: r.day), 0.0
    dates = sorted(set(rows.impression_ts.dt.date))
    for day, r in zip(dates, got):
        on = (rows.impression_ts.dt.date == day).to_numpy()
        evidence += np.log(np.where(canary, 1 - 0.9 * credit / most, 1 + 0.1 * credit / most))[on].sum()
        assert (r.day, r.canary_rows, r.active_rows) == (day, (on & canary).sum(), (on & ~canary).sum())
        assert (r.canary_credit, r.active_credit, r.evidence) == pytest.approx((credit[on & canary].sum(), credit[on & ~canary].sum(), evidence))
        assert r.status == ("rollback" if evidence >= math.log(20) else "full" if day == dates[-1] else "canary")
    assert len(got) == len(dates) or got[-1].status == "rollback"


def simulated(spark, trials, rate, canary_rate):
    """Made-up traffic: 40 days of 500 impressions for each trial, credit 0 or 1."""
    u = lambda tag: (F.pmod(F.xxhash64(F.lit(tag), "id"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    number = F.expr(f"id div {trials}")
    rows = spark.range(trials * 20000).select(
        (F.col("id") % trials).alias("trial"), F.date_add(F.lit(dt.date(2025, 1, 1)), (number % 40).cast("int")).alias("day"),
        (u("side") < 0.1).alias("canary"), u("luck").alias("luck"))
    good = F.col("luck") < F.when(F.col("canary"), canary_rate).otherwise(rate)
    return rows.select("trial", "day", "canary", F.when(good, 1.0).otherwise(0.0).alias("credit"))


def ends(spark, *rates):
    by_trial = {}
    for r in rollout.daily_evidence(simulated(spark, 60, *rates), 10.0, keys=("trial", "day")).collect():
        by_trial.setdefault(r.trial, []).append(r.asDict())
    return [rollout.judged(days, dt.date(2025, 2, 9))[-1]["status"] for days in by_trial.values()]


def test_equal_versions_seldom_roll_back_and_a_drop_does(spark):
    assert ends(spark, 0.2, 0.2).count("rollback") <= 3
    assert ends(spark, 0.2, 0.1).count("rollback") >= 57


def test_a_trial_in_service_goes_on_after_a_stop(spark, inp, registry, monkeypatch):
    promotion.put_in_force(spark, registry, "v1", "A. Approver", "2025-03-07")
    rows = simulated(spark, 1, 0.2, 0.05)
    with pytest.raises(ValueError):
        rollout.start(spark, registry, "v9", 1.0, dt.date(2025, 2, 9), "A. Approver", "2025-03-07")
    rollout.start(spark, registry, "v2", 10.0, dt.date(2025, 2, 9), "A. Approver", "2025-03-07")
    folder = new_run_dir(spark, "canary_stream")
    requests = inp.t.decision_requests

    def serve(part):
        requests.where(F.col("request_id") % 2 == part).write.mode("append").parquet(f"{folder}/in")
        jobs.decide_stream(spark, f"{folder}/in", stored_schema("decision_requests"), inp.snapshot, inp.median, inp.catalog, None, None,
                           f"{folder}/audit", f"{folder}/checkpoint", decide=rollout.canary_decisions(inp, registry, "v2"))
        return {r.decision_id: r.policy_version for r in audit.read(spark, f"{folder}/audit", RECORD_SCHEMA).collect()}

    first = serve(0)
    tried = lambda i: keyed_uniform_py(42, "canary", int(i.removeprefix("dec_"))) < 0.1
    assert "v2" in first.values() and all(v == ("v2" if tried(i) else "v1") for i, v in first.items())

    assert rollout.advance(spark, registry, "v2", rows, dt.date(2025, 1, 3)) == "canary"
    whole = rollout.judged([r.asDict() for r in rollout.daily_evidence(rows, 10.0).collect()], dt.date(2025, 2, 9))
    assert rollout.advance(spark, registry, "v2", rows, dt.date(2025, 2, 9)) == "rollback" == whole[-1]["status"]
    assert rollout.advance(spark, registry, "v2", rows, dt.date(2025, 2, 9)) == "rollback"
    kept = sorted(rollout._read(spark, f"{registry}/canaries/v2/days"), key=lambda d: d["day"])
    assert [d["day"] for d in kept] == [str(d["day"]) for d in whole] and kept[-1]["evidence"] == pytest.approx(whole[-1]["evidence"])
    assert promotion.active_version(spark, registry) == "v1"
    second = serve(1)
    assert len(second) > len(first) and all(v == "v1" for i, v in second.items() if i not in first)


def test_a_candidate_that_lasts_comes_into_force_once(spark, inp):
    registry = two_versions(inp)
    promotion.put_in_force(spark, registry, "v1", "A. Approver", "2025-03-07")
    rollout.start(spark, registry, "v2", 10.0, dt.date(2025, 2, 9), "A. Approver", "2025-03-07")
    rows = simulated(spark, 1, 0.1, 0.2)
    assert [rollout.advance(spark, registry, "v2", rows, dt.date(2025, 2, d)) for d in (1, 9, 9)] == ["canary", "full", "full"]
    assert [e["version"] for e in promotion.history(spark, registry)] == ["v1", "v2"]
