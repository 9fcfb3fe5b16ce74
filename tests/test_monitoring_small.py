"""PSI, KS and reward-health cases with hand-checked values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlab.operators import drift
from offerlab.streaming import jobs


def samples(spark, ref, cur):
    rows = [("f", "reference", float(v)) for v in ref] + [("f", "current", float(v)) for v in cur]
    return spark.createDataFrame(rows, "feature string, side string, value double").withColumn("n", F.lit(1))


def test_psi_shifted_range(spark):
    r = drift.psi(samples(spark, range(1, 101), range(51, 151))).first()
    assert r.psi == pytest.approx(5.7565, abs=1e-4) and r.band == "significant"


def test_psi_fallback_bins(spark):
    r = drift.psi(samples(spark, [0] * 95 + [1] * 5, [0] * 50 + [1] * 50)).first()
    assert r.psi == pytest.approx(1.3250, abs=1e-4)


def test_psi_constant_samples_is_zero(spark):
    assert drift.psi(samples(spark, [3.0] * 10, [3.0] * 7)).first().psi == 0.0


def test_ks_statistic(spark):
    r = drift.ks_test(samples(spark, range(1, 101), range(51, 151))).first()
    assert r.ks_stat == 0.5 and r.drift


def test_reward_health_alert_and_not_ready(spark):
    rows = [("k", f"e{i:04d}", i, 2.0) for i in range(600)] + [("solo", "x", 0, 2.0)]
    df = (spark.createDataFrame(rows, "key string, event_id string, sec int, reward double")
          .withColumn("impression_ts", F.timestamp_seconds(F.col("sec") * 60)))
    ref = spark.createDataFrame([("k", 11.0, 8.0), ("solo", 11.0, 8.0)], "key string, ref_mean double, ref_std double")
    out = {(r.key, r.event_id): r for r in drift.reward_health(df, ref, block=128).collect()}
    last = out[("k", "e0599")]
    assert (last.n, last.z, last.status, last.action) == (500, -25.16, "alert", "rollback/review")
    assert out[("k", "e0048")].status == "not_ready" and out[("k", "e0049")].n == 50
    assert out[("solo", "x")].status == "not_ready"


def test_psi_undefined_when_a_window_is_empty(spark):
    rows = [("f", "reference", float(v)) for v in range(10)] + [("g", "reference", 1.0), ("g", "current", 1.0)]
    out = {r.feature: r for r in drift.psi(spark.createDataFrame(rows, "feature string, side string, value double").withColumn("n", F.lit(1))).collect()}
    assert out["f"].psi is None and out["f"].band is None
    assert out["g"].psi == 0.0 and out["g"].band == "stable"


def test_drift_report_alerts_and_recommends_retraining(spark):
    calm, moved = samples(spark, range(100), range(100)), samples(spark, range(1, 101), range(51, 151))
    both = calm.replace("f", "g", "feature").unionByName(moved)
    out = {r.feature: r for r in drift.drift_report(drift.psi(both), drift.ks_test(both)).collect()}
    assert (out["f"].alert, out["g"].alert) == (True, False) and out["f"].drift and not out["g"].drift
    assert out["f"].retrain_recommended and out["g"].retrain_recommended
    assert not drift.drift_report(drift.psi(calm), drift.ks_test(calm)).first().retrain_recommended


class State:
    """Stands in for a stream's state of one key."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_window_sums_survive_any_batching():
    rng = np.random.default_rng(5)
    units = rng.integers(0, 9, 300)
    rows = pd.DataFrame({"event_id": [f"e{i:03}" for i in range(300)], "impression_ts": np.arange(300), "units": units})
    for cuts in ([], [1, 2, 150], list(range(0, 300, 7))):
        state, update, out = State(), jobs.window_sums(20), []
        for part in np.split(np.arange(300), cuts):
            out += list(update(("k",), iter([rows.iloc[rng.permutation(part)]]), state)) if len(part) else []
        out = pd.concat(out)
        assert out["total"].tolist() == [units[max(i - 19, 0):i + 1].sum() for i in range(300)]
        assert out["n"].tolist() == [min(i + 1, 20) for i in range(300)] and out["event_id"].is_monotonic_increasing


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    data = {"few": rng.integers(0, 4, 501).astype(float), "wide": np.append(rng.normal(size=400), 1e12), "one": np.array([2.5]),
            "tiny": rng.random(300) * 1e-12}
    rows = [(k, float(v), 1) for k, values in data.items() for v in values]
    counts = spark.createDataFrame(rows, "feature string, value double, n int").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    for r in drift.quantiles(counts, [0, 0.1, 0.33, 0.5, 1]).collect():
        np.testing.assert_allclose(r.q, np.quantile(data[r.feature], [0, 0.1, 0.33, 0.5, 1]), rtol=1e-9)
