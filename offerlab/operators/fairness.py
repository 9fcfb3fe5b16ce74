"""Exposure fairness of decisions across customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.text import tidy
from offerlab.operators.prepare import age_band

DIMENSIONS = ["age_band", "prior_success", "channel"]


def with_segments(df: DataFrame) -> DataFrame:
    """Add age_band, prior_success and channel from age, poutcome and contact."""
    return df.select("*", age_band(F.col("age")).alias("age_band"),
                     F.when(tidy("poutcome") == "success", "yes").otherwise("no").alias("prior_success"),
                     tidy("contact").alias("channel"))


def by_dimension(df: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """One row per (input row, dimension) with that dimension's segment; null is a segment."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dims])
    return df.select("*", F.explode(pairs).alias("_d")).select("*", "_d.dimension", "_d.segment").drop("_d")


def exposure_disparity(decided: DataFrame, review_above: float = 0.25) -> DataFrame:
    """Share of each segment given a real offer, disparity per dimension and a global flag.

    ``decided`` has one row per customer with the segment columns and ``offered``.
    """
    seg = by_dimension(decided).groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.round(F.avg(F.col("offered").cast("double")), 4).alias("exposure"))
    w = Window.partitionBy("dimension")
    seg = seg.withColumn("disparity", F.round(F.max("exposure").over(w) - F.min("exposure").over(w), 4))
    worst = F.max("disparity").over(Window.partitionBy())
    return seg.withColumn("flag", F.when(worst > review_above, F.lit("review")).otherwise(F.lit("ok")))


def worst_disparity(decided: DataFrame) -> DataFrame:
    """One row with the largest gap in exposure between two segments of a dimension, unrounded."""
    exposure = by_dimension(decided).groupBy("dimension", "segment").agg(F.avg(F.col("offered").cast("double")).alias("e"))
    return exposure.groupBy("dimension").agg((F.max("e") - F.min("e")).alias("d")).agg(F.max("d").alias("disparity"))


def offer_mix(decided: DataFrame) -> DataFrame:
    """Share of each chosen offer within each segment (offers never chosen give no row)."""
    d = by_dimension(decided)
    counts = d.groupBy("dimension", "segment", "offer_id").agg(F.count(F.lit(1)).cast("long").alias("decisions"))
    total = F.sum("decisions").over(Window.partitionBy("dimension", "segment"))
    return counts.withColumn("share", F.round(F.col("decisions") / total, 3))
