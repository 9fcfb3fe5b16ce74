"""Drift jobs against NumPy versions written from their definitions."""

import math

import numpy as np
import pytest

from offerlab.plans import monitoring


def windows(spark, root):
    rows = [r for r in monitoring.drift_samples(spark, root).collect() for _ in range(r.n)]
    out = {}
    for r in rows:
        out.setdefault(r.feature, {"reference": [], "current": []})[r.side].append(r.value)
    return {f: {k: np.array(v) for k, v in d.items()} for f, d in out.items()}


def psi_np(ref, cur):
    q = np.round(np.quantile(ref, np.linspace(0, 1, 11)), 9)
    edges = np.unique(q)
    if len(edges) < 3:
        both = np.concatenate([ref, cur])
        edges = np.round(np.linspace(both.min(), both.max(), 11), 9)

    def shares(x):
        x = np.round(x, 9)
        counts = []
        for i in range(len(edges) - 1):
            lo, hi = edges[i], edges[i + 1]
            last = i == len(edges) - 2
            counts.append(np.sum((x >= lo) & ((x <= hi) if last else (x < hi))))
        return np.array(counts) / len(x) + 1e-6
    r, c = shares(ref), shares(cur)
    return float(np.sum((c - r) * np.log(c / r)))


def ks_np(ref, cur):
    vals = np.unique(np.concatenate([ref, cur]))
    fr = np.searchsorted(np.sort(ref), vals, side="right") / len(ref)
    fc = np.searchsorted(np.sort(cur), vals, side="right") / len(cur)
    d = float(np.max(np.abs(fr - fc)))
    s = d * math.sqrt(len(ref) * len(cur) / (len(ref) + len(cur)))
    p = 1.0 if s < 0.2 else min(max(2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * s * s) for k in range(1, 101)), 0), 1)
    return d, p


@pytest.fixture(params=["tables_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_psi_and_ks(spark, root):
    w = windows(spark, root)
    psi = {r.feature: r for r in monitoring.psi(spark, root).collect()}
    ks = {r.feature: r for r in monitoring.ks_test(spark, root).collect()}
    assert set(psi) == set(w) == set(ks)
    for f, d in w.items():
        assert psi[f].psi == pytest.approx(round(psi_np(d["reference"], d["current"]), 4), abs=1e-4), f
        stat, p = ks_np(d["reference"], d["current"])
        assert ks[f].ks_stat == pytest.approx(round(stat, 4), abs=1e-9), f
        assert ks[f].p_value == pytest.approx(round(p, 4), abs=1e-4), f
        assert ks[f].drift == (p < 0.05)


def test_histograms(spark, root):
    w = windows(spark, root)
    psi = sorted(((-psi_np(d["reference"], d["current"]), f) for f, d in w.items()))[:3]
    rows = monitoring.drift_histograms(spark, root).collect()
    assert {r.feature for r in rows} == {f for _, f in psi}
    for _, f in psi:
        both = np.concatenate([w[f]["reference"], w[f]["current"]])
        lo, hi = both.min(), both.max()
        width = (hi - lo) / 20 if hi > lo else 1.0
        for side in ("reference", "current"):
            x = w[f][side]
            idx = np.minimum(np.floor((x - lo) / width).astype(int), 19 if hi > lo else 0)
            got = {r.bin: r for r in rows if r.feature == f and r.side == side}
            assert len(got) == (20 if hi > lo else 1)
            for b, r in got.items():
                assert r["count"] == int(np.sum(idx == b))
                assert r.density == pytest.approx(r["count"] / (len(x) * width))
