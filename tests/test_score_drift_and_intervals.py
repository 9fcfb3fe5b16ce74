"""Drift of served scores and bootstrap intervals against NumPy versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlab.operators import drift
from offerlab.operators.evaluation import resampled_sums
from offerlab.plans import monitoring, policies
from offerlab.plans.base import Inputs
from offerlab.sources.tables import read
from tests.test_drift_bruteforce import ks_np, psi_np


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_score_drift(spark, request, which):
    root = request.getfixturevalue(which)
    log = (read(spark, root, "decision_audit").dropDuplicates(["decision_id", "service_instance", "ts"])
           .select("policy_name", "policy_version", F.to_date("ts").alias("day"), "score").where(~F.isnan("score")).toPandas())
    want = {}
    for policy, rows in log.groupby("policy_name"):
        for day in rows.day.unique():
            before = rows[(rows.day < day) & (rows.day >= day - dt.timedelta(days=30))].score
            want[policy, "day", str(day)] = before.to_numpy(), rows[rows.day == day].score.to_numpy()
        names = sorted(rows.policy_version.unique())
        for old, new in zip(names, names[1:]):
            want[policy, "version", new] = rows[rows.policy_version == old].score.to_numpy(), rows[rows.policy_version == new].score.to_numpy()
    want = {k: v for k, v in want.items() if len(v[0])}
    got = {(r.policy_name, r.comparison, r.current): r for r in monitoring.score_drift(spark, root).collect()}
    assert set(got) == set(want) and {k[1] for k in got} == {"day", "version"}
    for k, (ref, cur) in want.items():
        r = got[k]
        assert (r.reference_rows, r.current_rows) == (len(ref), len(cur))
        assert r.psi == pytest.approx(psi_np(ref, cur), abs=1e-6) and r.ks_stat == pytest.approx(ks_np(ref, cur)[0])
        assert r.alert == (r.psi >= 0.25) and r.band == ("significant" if r.psi >= 0.25 else "moderate" if r.psi >= 0.1 else "stable")


def test_intervals_agree_with_drawing_customers(spark, tables_dir):
    rows = policies.logged_context_choices(Inputs(spark, tables_dir), policies.DEFAULT_CUTOFF, "unit").toPandas()
    got = {r.policy: r for r in policies.policy_value_intervals(spark, tables_dir).collect()}
    segment = {r.policy: r for r in policies.ips_by_segment(spark, tables_dir).where("segment = 'all'").collect()}
    assert set(got) == {"greedy", "linucb", "ucb1", "ucbv"}
    draw = np.random.default_rng(9)
    for policy, part in rows.groupby("policy"):
        hit = part.n * (part.chosen == part.offer_id)
        units = (part.assign(hits=hit, r=part.n * part.reward, wr=hit * part.reward / part.propensity, w=hit / part.propensity)
                 .groupby("unit")[["n", "hits", "r", "wr", "w"]].sum().to_numpy(float))
        g = got[policy]
        assert (g.test_rows, g.customers, g.matches) == (units[:, 0].sum(), len(units), units[:, 1].sum())
        assert round(g.ips, 3) == segment[policy].ips and round(g.gain, 3) == pytest.approx(segment[policy].gain, abs=1.1e-3)
        sums = np.array([draw.multinomial(len(units), np.full(len(units), 1 / len(units))) @ units for _ in range(4000)])
        for name, values in (("ips", sums[:, 3] / sums[:, 0]), ("gain", (sums[:, 3] / sums[:, 4] - sums[:, 2] / sums[:, 0])[sums[:, 1] > 0])):
            low, high = np.quantile(values, [0.025, 0.975])
            assert abs(g[f"{name}_low"] - low) < 0.15 * (high - low) and abs(g[f"{name}_high"] - high) < 0.15 * (high - low)


def test_intervals_cover_the_true_value_at_their_rate(spark):
    """Made-up logs of 150 customers with 1 to 9 alike impressions each: the true mean is 1."""
    draw, covered = np.random.default_rng(3), 0
    sizes = draw.integers(1, 10, (60, 150))
    values = draw.exponential(1.0, (60, 150)) * sizes
    columns = [c for i in range(60) for c in (f"n{i}", f"v{i}")]
    rows = [(j, *[float(x) for i in range(60) for x in (sizes[i, j], values[i, j])]) for j in range(150)]
    sums = resampled_sums(spark.createDataFrame(rows, ["unit", *columns]).repartition(5), "unit", columns).toPandas()
    assert len(sums) == 1000
    for i in range(60):
        low, high = np.quantile(sums[f"v{i}"] / sums[f"n{i}"], [0.025, 0.975])
        covered += low <= 1 <= high
    assert covered >= 51


def test_scores_are_not_copied_into_the_windows_they_belong_to(spark, tables_dir):
    """One row per kind of comparison, however many days a score is a reference for."""
    summary = drift.score_summary(Inputs(spark, tables_dir).t.decision_audit)
    assert drift.compared_scores(summary).count() <= 2 * summary.count()
