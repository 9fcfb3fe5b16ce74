"""Drift monitoring of contact features and reward health of recent feedback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators import drift
from offerlab.operators.feedback import DEFAULT_CUTOFF, ts_lit
from offerlab.plans.base import Inputs
from offerlab.session import stored

DRIFT_FEATURES = ["age", "campaign", "previous", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m",
                  "nr_employed"]
SPLIT_DATE = "2025-02-20"
REWARD_REFERENCE_END = dt.datetime(2025, 2, 6)


def drift_samples(spark: SparkSession, root: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Counted feature values of the reference window (before ``split_date``) and the current one.

    All drift measures are taken from this table, so the contacts are read once.
    """
    side = F.when(F.col("contact_date") < F.lit(split_date).cast("date"), "reference").otherwise("current")
    return stored(drift.value_counts(Inputs(spark, root).t.contacts, side, DRIFT_FEATURES), "feature_values")


def psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI and stability band of every contact feature."""
    return drift.psi(drift_samples(spark, root)).select("feature", "psi", "band")


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample KS statistic and p-value of every contact feature."""
    return drift.ks_test(drift_samples(spark, root))


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """PSI and KS per feature with alerts and one retraining recommendation."""
    s = drift_samples(spark, root)
    return drift.drift_report(drift.psi(s), drift.ks_test(s))


def drift_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Density histograms of both windows for the three most drifted features."""
    s = drift_samples(spark, root)
    return drift.histograms(s, drift.psi(s))


def reward_health(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF,
                  reference_end=REWARD_REFERENCE_END) -> DataFrame:
    """Rolling reward health of every offer over its last 500 feedback rows."""
    inp = Inputs(spark, root)
    fb = inp.feedback(cutoff).select(F.col("offer_id").alias("key"), "event_id", "impression_ts", "reward")
    ref = (fb.where(F.col("impression_ts") < ts_lit(reference_end)).groupBy("key")
           .agg(F.avg("reward").alias("ref_mean"), F.stddev_pop("reward").alias("ref_std")))
    return drift.reward_health(fb, ref).withColumnRenamed("key", "offer_id")


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Shifts of the served scores from one day to the next and from one version to the next, per policy.

    The log is read once, into counts of each score per day, policy and version.
    """
    summary = stored(drift.score_summary(Inputs(spark, root).t.decision_audit), "score_summary")
    shifts = drift.score_shifts(stored(drift.compared_scores(summary), "compared_scores"))
    return shifts.select("policy_name", "comparison", "current", F.col("n").alias("reference_rows"), F.col("m").alias("current_rows"),
                         "psi", "band", F.col("d").alias("ks_stat"), (F.col("psi") >= 0.25).alias("alert"))


def drift_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring run: per-feature drift with the latest reward status of every offer.

    One row per feature from the drift report, then one row per offer with its
    newest reward-health status, as a single report table.
    """
    rep = drift_report(spark, root).select(
        F.lit("feature_drift").alias("section"), F.col("feature").alias("name"), F.col("psi").alias("value"),
        F.col("band").alias("status"),
        F.when(F.col("retrain_recommended"), F.lit("retrain")).otherwise(F.lit("ok")).alias("action"))
    inp = Inputs(spark, root)
    fb = inp.feedback().select("event_id", "impression_ts")
    health = reward_health(spark, root).join(fb, "event_id")
    latest = health.groupBy("offer_id").agg(F.max_by(F.struct("z", "status", "action"), F.struct("impression_ts", "event_id")).alias("h"))
    hl = latest.select(F.lit("reward_health").alias("section"), F.col("offer_id").alias("name"),
                       F.col("h.z").alias("value"), F.col("h.status").alias("status"), F.col("h.action").alias("action"))
    return rep.unionByName(hl)
