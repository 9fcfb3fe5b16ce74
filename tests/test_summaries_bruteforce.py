"""Replay trace invariants and its summaries against pandas."""

import numpy as np
import pandas as pd
import pytest

from offerlab.functions.keyed import keyed_uniform_py
from offerlab.operators import summaries as summ
from offerlab.plans.base import Inputs
from offerlab.plans.evaluation import DETERMINISTIC, replay_trace
from offerlab.sources.tables import read


@pytest.fixture(scope="module")
def trace(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    tr = replay_trace(inp, DETERMINISTIC, [42, 7])
    return inp, tr, tr.toPandas()


def test_trace_invariants(spark, tables_dir, trace):
    inp, _, pdf = trace
    ev = read(spark, tables_dir, "offer_events").dropDuplicates(["event_id"]).toPandas().set_index("event_id")
    p_min = ev.loc[ev.propensity > 0, "propensity"].min()
    j = pdf.join(ev, on="event_id")
    assert (j.arm_id == j.offer_id).all()
    assert all(keyed_uniform_py(s, "replay", e) < p_min / p for s, e, p in zip(j.seed, j.event_id, j.propensity))
    for (pol, seed), g in j.groupby(["policy", "seed"]):
        g = g.sort_values("round")
        assert list(g["round"]) == list(range(len(g)))
        key = list(zip(g.impression_ts, g.event_id))
        assert key == sorted(key)
    sizes = pdf.groupby(["seed", "policy"]).size()
    for seed in (42, 7):
        assert sizes[seed].nunique() == 1


def test_summaries(trace):
    inp, tr, pdf = trace
    pdf = pdf.assign(regret=pdf.expected_oracle - pdf.expected_chosen)
    got = {(r.policy, r.seed): r for r in summ.run_summary(tr).collect()}
    for (pol, seed), g in pdf.groupby(["policy", "seed"]):
        r = got[(pol, seed)]
        n = len(g)
        assert r.rounds == n
        assert r.total_reward == pytest.approx(round(g.realized_reward.sum(), 2))
        assert r.reward_per_1k == pytest.approx(round(g.realized_reward.sum() / n * 1000, 2))
        assert r.total_regret == pytest.approx(round(g.regret.sum(), 2), abs=0.011)
        assert r.regret_ratio == pytest.approx(round(g.regret.sum() / g.expected_oracle.sum(), 4), abs=1e-4)
        assert r.conversion_rate == pytest.approx(round(g.converted.mean(), 4))
        assert r.exploration_rate == pytest.approx(round(g.explored.mean(), 4))


def test_pulls_curves_and_sensitivity(trace):
    inp, tr, pdf = trace
    pulls = {(r.policy, r.seed, r.offer_id): r for r in summ.arm_pulls(tr, inp.catalog).collect()}
    assert len(pulls) == len(inp.catalog) * pdf.groupby(["policy", "seed"]).ngroups
    for (pol, seed), g in pdf.groupby(["policy", "seed"]):
        for a in inp.catalog.arms:
            r = pulls[(pol, seed, a.offer_id)]
            assert r.pulls == int((g.arm_id == a.offer_id).sum())
            assert r.share == pytest.approx(r.pulls / len(g))
    curves = summ.cumulative_curves(tr).toPandas().set_index(["policy", "seed", "round"]).sort_index()
    for (pol, seed), g in pdf.groupby(["policy", "seed"]):
        g = g.sort_values("round")
        c = curves.loc[(pol, seed)]
        assert np.allclose(c.cum_reward.values, g.realized_reward.cumsum().values)
        assert np.allclose(c.cum_regret.values, (g.expected_oracle - g.expected_chosen).cumsum().values)
        assert np.allclose(c.conv_rate.values, g.converted.cumsum().values / np.arange(1, len(g) + 1))
    lift = summ.lift_curve(summ.cumulative_curves(tr)).toPandas()
    assert set(lift.policy) == set(DETERMINISTIC) - {"greedy"}
    pts = summ.downsample(summ.cumulative_curves(tr)).toPandas()
    for (pol, seed), g in pts.groupby(["policy", "seed"]):
        n = int((pdf.policy == pol).values[(pdf.seed == seed).values].sum())
        m = min(50, n)
        assert list(g.sort_values("point")["round"]) == [i * (n - 1) // (m - 1) for i in range(m)]
    sens = {r.policy: r for r in summ.seed_sensitivity(tr).collect()}
    tot = pdf.groupby(["policy", "seed"]).realized_reward.sum().unstack()
    for pol in DETERMINISTIC:
        assert sens[pol].mean_reward == pytest.approx(round(tot.loc[pol].mean(), 1))
        assert sens[pol].std_reward == pytest.approx(round(tot.loc[pol].std(ddof=0), 1))


def test_policy_comparison(trace):
    inp, tr, pdf = trace
    summary = summ.run_summary(tr.where("seed = 42"))
    rows = summ.policy_comparison(summary).collect()
    s = {r.policy: r for r in summary.collect()}
    base = s["greedy"].total_reward
    assert [r.policy for r in rows] == sorted(s, key=lambda p: (-s[p].total_reward, p))
    for r in rows:
        assert r.lift_pct == pytest.approx(round(100 * (s[r.policy].total_reward - base) / base, 2))
    assert sum(r.is_best for r in rows) == 1 and sum(r.is_worst for r in rows) == 1
    assert pd.Series([r.reward_scaled for r in rows]).max() == pytest.approx(100.0)
