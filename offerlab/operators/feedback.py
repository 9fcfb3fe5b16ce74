"""Feedback from the impression log and the late-arriving conversion feed.

An impression's reward is known only once its conversion has been reported, so
the feedback a policy may learn from depends on a cutoff. Everything here is
keyed by ``event_id``: impressions are de-duplicated by a hash shuffle on it and
the joins to conversions reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.operators.offers import Catalog

HORIZON_DAYS = 30
DEFAULT_CUTOFF = dt.datetime(2025, 3, 6)


def ts_lit(t: dt.datetime | str) -> Column:
    return F.lit(t if isinstance(t, str) else t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def days(n: int | Column) -> Column:
    return F.make_dt_interval(days=n if isinstance(n, Column) else F.lit(n))


def distinct_impressions(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; repeated deliveries are exact copies."""
    return events.dropDuplicates(["event_id"])


def attributed_impressions(events: DataFrame, conversions: DataFrame, horizon_days: int = HORIZON_DAYS,
                           cutoff: Column | None = None) -> DataFrame:
    """Distinct impressions with ``first_conversion_ts``, in one join and one aggregation.

    Repeated deliveries are exact copies, so de-duplicating by event_id and
    finding the earliest conversion within the horizon (and by ``cutoff``) are
    the same grouping: the conversion feed is joined to the raw log and one
    aggregation keeps each impression with the minimum. Copies agree in every column,
    so all of them are keys: Spark then groups by hashing, where texts kept beside the
    key would make it sort the log twice. Partial aggregation collapses copies before
    the shuffle.
    """
    conv = conversions.select(F.col("event_id").alias("_conv_event"), F.col("conversion_ts").alias("_conv_ts"))
    if cutoff is not None:
        conv = conv.where(F.col("_conv_ts") <= cutoff)
    j = events.join(conv, F.col("event_id") == F.col("_conv_event"), "left")
    inside = ((F.col("_conv_ts") >= F.col("impression_ts"))
              & (F.col("_conv_ts") <= F.col("impression_ts") + days(horizon_days)))
    others = [F.col(f"`{c}`") for c in events.columns if c != "event_id"]
    return j.groupBy("event_id", *others).agg(F.min(F.when(inside, F.col("_conv_ts"))).alias("first_conversion_ts"))


def with_outcome(impressions: DataFrame, firsts: DataFrame | None, catalog: Catalog) -> DataFrame:
    """Attach converted, reward, the immediate/delayed flags and delay_days."""
    conv_ts = F.col("first_conversion_ts")
    converted = conv_ts.isNotNull().cast("int")
    delay = F.datediff(F.to_date(conv_ts), F.to_date(F.col("impression_ts")))
    base = impressions if firsts is None else impressions.join(firsts, "event_id", "left")
    return (base
            .withColumn("converted", converted)
            .withColumn("delay_days", F.when(conv_ts.isNotNull(), delay).otherwise(0).cast("int"))
            .withColumn("reward", catalog.margin_of(F.col("offer_id")) * F.col("converted"))
            .withColumn("reward_observed_immediately", ((F.col("converted") == 1) & (F.col("delay_days") == 0)).cast("int"))
            .withColumn("reward_is_delayed", ((F.col("converted") == 1) & (F.col("delay_days") > 0)).cast("int")))


FEEDBACK_COLUMNS = ["event_id", "client_event_id", "offer_id", "impression_ts", "propensity", "converted", "reward",
                    "reward_observed_immediately", "reward_is_delayed", "delay_days"]


def matured_at(events: DataFrame, conversions: DataFrame, catalog: Catalog, cutoff: dt.datetime | str = DEFAULT_CUTOFF,
               horizon_days: int = HORIZON_DAYS, negative_wait_days: int = 0) -> DataFrame:
    """Feedback known at ``cutoff``.

    Counted impressions have ``impression_ts <= cutoff`` and a catalog offer. One
    is converted if a conversion with impression_ts <= conversion_ts <=
    min(cutoff, impression_ts + horizon) exists; an unconverted one appears only
    once ``negative_wait_days`` have passed by the cutoff.
    """
    c = ts_lit(cutoff)
    # Copies of an impression are identical, so filtering before de-duplication is
    # equivalent and lets the filters reach the Parquet scan.
    kept = events.where((F.col("impression_ts") <= c) & catalog.contains(F.col("offer_id")))
    out = with_outcome(attributed_impressions(kept, conversions, horizon_days, c), None, catalog)
    if negative_wait_days:
        out = out.where((F.col("converted") == 1) | (F.col("impression_ts") + days(negative_wait_days) <= c))
    return out.select(*FEEDBACK_COLUMNS)


def quarantined_impressions(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Distinct impressions whose offer is not in the catalog."""
    return distinct_impressions(events).where(~F.coalesce(catalog.contains(F.col("offer_id")), F.lit(False)))


def orphan_conversions(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Distinct conversion rows naming no known impression."""
    return (conversions.dropDuplicates(["conversion_id"])
            .join(events.select("event_id"), "event_id", "left_anti"))


def matured_by_cutoffs(events: DataFrame, conversions: DataFrame, catalog: Catalog, cutoffs: list[dt.datetime],
                       horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Feedback as of each cutoff: one row per (cutoff, counted impression).

    Each impression expands to the
    cutoffs at or after it with a generator on its own row (a range join without
    a join), and is converted at a cutoff once its first conversion is at or
    before it.
    """
    imps = attributed_impressions(events.where(catalog.contains(F.col("offer_id")))
                                  .select("event_id", "offer_id", "impression_ts"), conversions, horizon_days)
    arr = F.array(*[ts_lit(t) for t in sorted(cutoffs)])
    conv_ts = F.col("first_conversion_ts")
    return (imps
            .select("*", F.explode(F.filter(arr, lambda t: t >= F.col("impression_ts"))).alias("cutoff"))
            .select("cutoff", "event_id", "offer_id",
                    F.coalesce(conv_ts <= F.col("cutoff"), F.lit(False)).cast("int").alias("converted"),
                    F.when(conv_ts <= F.col("cutoff"),
                           F.datediff(F.to_date(conv_ts), F.to_date(F.col("impression_ts")))).otherwise(0)
                    .cast("int").alias("delay_days")))
