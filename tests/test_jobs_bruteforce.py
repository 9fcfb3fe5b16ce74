"""Policy fitting, rankings, fairness and profiles against NumPy/pandas versions."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest

from offerlab.plans import policies, profiling
from offerlab.plans.base import Inputs


def test_versioned_scoring_matches_linucb_at_its_cutoff(spark, tables_dir):
    v1 = {r.client_event_id: r for r in policies.versioned_scoring(spark, tables_dir).collect()}
    ref = {r.client_event_id: r for r in policies.linucb_decide(spark, tables_dir, cutoff=dt.datetime(2025, 2, 6)).collect()}
    assert v1.keys() == ref.keys()
    assert all(v1[k].offer_id == ref[k].offer_id and v1[k].score == pytest.approx(ref[k].score) for k in ref)
    assert len({r.state_hash for r in v1.values()}) == 1


def test_column_profile(spark, tables_dir):
    p = profiling.processed(spark, tables_dir).toPandas()
    got = {r.column_name: r for r in profiling.column_profile(spark, tables_dir).collect()}
    assert list(got) == list(p.columns)
    for c in p.columns:
        s = p[c]
        r = got[c]
        assert r.missing == int(s.isna().sum())
        assert r.distinct == int(s.dropna().nunique())
        if r.data_type in ("int", "bigint", "double"):
            v = s.dropna().astype(float)
            assert r.min == pytest.approx(round(v.min(), 3)) and r.max == pytest.approx(round(v.max(), 3))
            assert r.mean == pytest.approx(round(v.mean(), 3), abs=1e-3)
            assert r.std == pytest.approx(round(v.std(ddof=1), 3), abs=1e-3)


def test_golden_build(spark, tables_dir):
    from offerlab.plans import golden
    inp = Inputs(spark, tables_dir)
    m = inp.median
    cases = golden.cases_jsonl(spark, tables_dir).collect()
    got = {r.case_id: r for r in golden.golden_build(spark, tables_dir).collect()}
    feats = ["prev_success", "cellular", "age_norm", "previously_contacted", "low_rates", "young", "senior"]
    for c in cases:
        ctx = c.context
        age = 40 if ctx.age is None else ctx.age
        e = m if ctx.euribor3m is None else ctx.euribor3m
        x = {"prev_success": float((ctx.poutcome or "").strip().lower() == "success"),
             "cellular": float(ctx.contact is None or ctx.contact.strip().lower() == "cellular"),
             "age_norm": min(max((age - 40) / 15, -2), 3), "previously_contacted": float(ctx.previously_contacted or 0),
             "low_rates": float(e < m), "young": float(age < 30), "senior": float(age > 60)}
        vals = []
        for a in inp.catalog.arms:
            if not a.is_control and ((a.requires_no_default and (ctx.default or "").strip().lower() == "yes")
                                     or (a.requires_no_loan and (ctx.loan or "").strip().lower() == "yes")
                                     or (a.min_age is not None and age < a.min_age)):
                continue
            z = a.base_logit + sum(a.weights.get(f, 0.0) * x[f] for f in feats)
            vals.append((-(a.margin / (1 + np.exp(-z))), a.arm_order, a.offer_id))
        vals.sort()
        best = -vals[0][0]
        r = got[c.case_id]
        assert [t.arm for t in r.top3] == [v[2] for v in vals[:3]]
        want_floor = {"choose_one_of": 0.55 * best, "eligible_only": 0.45 * best}.get(c.assertion_type, 0.0)
        assert r.expected_reward_min == pytest.approx(round(want_floor, 2))
        if c.assertion_type == "choose_one_of":
            assert r.arm_ids == [v[2] for v in vals[:len(c.arm_ids)]]
    assert json.dumps(sorted(got)) == json.dumps(sorted(c.case_id for c in cases))


def test_fused_statistics_equal_separate_fits(spark, tables_dir):
    from offerlab.operators import policies as pol
    inp = Inputs(spark, tables_dir)
    fb, cat = inp.feedback(), inp.catalog
    fused = pol.arm_statistics(fb, inp.contexts(), cat)
    plain = pol.arm_statistics(fb, None, cat)
    beta = {r.offer_id: r for r in pol.beta_posterior(fb, cat).collect()}
    mom = {r.offer_id: r for r in pol.arm_moments(fb, cat).collect()}
    gre = {r.offer_id: r for r in pol.greedy_state(fb, cat).collect()}
    lin = {r.offer_id: r for r in pol.linucb_fit(fb, inp.contexts(), cat).collect()}
    for k in beta:
        for st in (fused[k], plain[k]):
            assert (st["n"], st["alpha"], st["beta"]) == (beta[k].n, beta[k].alpha, beta[k].beta)
            assert st["mean"] == pytest.approx(mom[k].mean) and st["variance"] == pytest.approx(mom[k].variance)
            assert st["estimate"] == pytest.approx(gre[k].estimate)
        assert fused[k]["ln"] == lin[k].n
        assert np.allclose(fused[k]["a_matrix"], lin[k].a_matrix) and np.allclose(fused[k]["theta"], lin[k].theta)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_holdout_policy_value(spark, request, which):
    from offerlab.sources.tables import read
    root = request.getfixturevalue(which)
    cut = pd.Timestamp("2025-03-06")
    cat = read(spark, root, "offer_catalog").toPandas().set_index("offer_id")
    ev = read(spark, root, "offer_events").toPandas().drop_duplicates("event_id")
    known = set(read(spark, root, "contacts").toPandas().client_event_id)
    t = ev[(ev.impression_ts > cut) & ev.offer_id.isin(cat.index) & (ev.propensity > 0)
           & ev.client_event_id.isin(known)]
    cv = read(spark, root, "conversion_feed").toPandas()
    j = t[["event_id", "impression_ts"]].merge(cv[["event_id", "conversion_ts"]], on="event_id")
    ok = (j.conversion_ts >= j.impression_ts) & (j.conversion_ts <= j.impression_ts + pd.Timedelta(days=30))
    converted = set(j[ok].event_id)
    t = t.assign(reward=[cat.margin[o] * (e in converted) for o, e in zip(t.offer_id, t.event_id)])
    got = {r.policy: r for r in policies.holdout_policy_value(spark, root).collect()}
    for name, job in [("linucb", policies.linucb_decide), ("greedy", policies.greedy_decide)]:
        choice = {r.client_event_id: r.offer_id for r in job(spark, root).collect()}
        m = t[[choice.get(c) == o for c, o in zip(t.client_event_id, t.offer_id)]]
        r = got[name]
        assert r.test_rows == len(t) and r.matches == len(m)
        assert r.match_rate == pytest.approx(round(len(m) / len(t), 4))
        wr = (m.reward / m.propensity).sum()
        assert r.ips == pytest.approx(round(wr / len(t), 3), abs=1e-9)
        assert r.snips == pytest.approx(round(wr / (1 / m.propensity).sum(), 3), abs=1e-9)
