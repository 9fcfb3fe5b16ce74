"""Off-policy evaluation on logged impressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.operators.feedback import HORIZON_DAYS, attributed_impressions, ts_lit
from offerlab.operators.offers import Catalog


def holdout_rows(events: DataFrame, conversions: DataFrame, catalog: Catalog,
                 cutoff: dt.datetime | str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Impressions after ``cutoff`` usable for evaluation, with their final outcome.

    Distinct by event_id, catalog offer, positive propensity; converted if any
    conversion falls within the horizon.
    """
    c = ts_lit(cutoff)
    kept = events.where((F.col("impression_ts") > c) & catalog.contains(F.col("offer_id"))
                        & F.col("propensity").isNotNull() & (F.col("propensity") > 0))
    imps = attributed_impressions(kept, conversions, horizon_days)
    return (imps
            .withColumn("converted", F.col("first_conversion_ts").isNotNull().cast("int"))
            .withColumn("reward", catalog.margin_of(F.col("offer_id")) * F.col("converted")))


def logged_weights(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per key and logged offer: rows, sum of reward / propensity and sum of 1 / propensity.

    Reducing to these sums first keeps a customer with a large share of the log
    from landing in one task when it is joined to that customer's decision.
    """
    return rows.groupBy(*key_cols, "offer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("reward") / F.col("propensity")).alias("wr"),
        F.sum(F.lit(1.0) / F.col("propensity")).alias("w"))


def off_policy_value(weights: DataFrame, policies: list[str] | None = None) -> DataFrame:
    """IPS, SNIPS and match rate per policy from (policy, offer_id, chosen, n, wr, w) rows.

    With ``policies`` given, every one of them gets a row, zeros when it has no test rows.
    """
    match = F.col("chosen") == F.col("offer_id")
    agg = weights.groupBy("policy").agg(
        F.sum("n").cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(match, F.col("n"))), F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.sum(F.when(match, F.col("wr"))), F.lit(0.0)).alias("_wr"),
        F.coalesce(F.sum(F.when(match, F.col("w"))), F.lit(0.0)).alias("_w"))
    if policies:
        names = weights.sparkSession.range(1).select(F.explode(F.array(*[F.lit(p) for p in policies])).alias("policy"))
        agg = names.join(agg, "policy", "left").select(
            "policy", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("test_rows", "matches")],
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("_wr", "_w")])
    has = F.col("matches") > 0
    return agg.select(
        "policy", "test_rows", "matches",
        F.round(F.when(F.col("test_rows") > 0, F.col("matches") / F.col("test_rows")).otherwise(0.0), 4).alias("match_rate"),
        F.round(F.when(has, F.col("_wr") / F.col("test_rows")).otherwise(0.0), 3).alias("ips"),
        F.round(F.when(has, F.col("_wr") / F.col("_w")).otherwise(0.0), 3).alias("snips"))


def resampled_sums(units: DataFrame, key: str, columns: list[str], resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Sums of ``columns`` in each of ``resamples`` bootstrap samples of ``units``, as (resample, *columns).

    Drawing as many units as there are, with replacement, takes each about Poisson(1) times.
    These numbers are drawn per unit from its key, so all resamples come from one reading
    of the units, in any partitioning, and each task returns one row per resample.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((resamples, len(columns)))
        for batch in batches:
            values = batch[columns].to_numpy(float)
            for i in range(0, len(batch), 512):
                draws = [np.random.Generator(np.random.Philox(key=k)).poisson(1.0, resamples) for k in batch["draw"].iloc[i:i + 512].to_numpy().view(np.uint64)]
                total += np.stack(draws, axis=1) @ values[i:i + 512]
        yield pd.DataFrame(total, columns=columns).assign(resample=np.arange(resamples))

    parts = units.select(F.xxhash64(F.lit(seed), key).alias("draw"), *columns).mapInPandas(
        sums, ", ".join([f"{c} double" for c in columns] + ["resample int"]))
    return parts.groupBy("resample").agg(*[F.sum(c).alias(c) for c in columns])
