"""Inputs shared by the jobs of one tables folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators import features as feat
from offerlab.operators.feedback import DEFAULT_CUTOFF, matured_at
from offerlab.operators.offers import Catalog, eligibility
from offerlab.operators.policies import arm_statistics
from offerlab.session import new_run_dir, prepare
from offerlab.sources.tables import Tables


class Inputs:
    """Tables of one folder plus the derived pieces most jobs need."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root
        self.t = Tables(spark, root)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_df(self.t.offer_catalog)

    @cached_property
    def median(self) -> float:
        return feat.rate_median(self.t.contacts)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Newest features per customer, written once to the shared folder for this job.

        Several branches of a job read the snapshot (fitting, scoring, gating); the
        written table spares them the aggregation over all contacts and cuts the
        lineage.
        """
        path = f"{new_run_dir(self.spark, 'features')}/snapshot"
        feat.feature_snapshot(self.t.contacts).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def contexts(self) -> DataFrame:
        """Feature snapshot rows with x0..x7."""
        return feat.with_context(self.snapshot, self.median)

    def gates(self):
        return eligibility(self.catalog, F.col("age"), F.col("default"), F.col("loan"))

    def feedback(self, cutoff: dt.datetime | str = DEFAULT_CUTOFF, negative_wait_days: int = 0) -> DataFrame:
        return matured_at(self.t.offer_events, self.t.conversion_feed, self.catalog, cutoff,
                          negative_wait_days=negative_wait_days)

    def arm_statistics(self, cutoff: dt.datetime | str = DEFAULT_CUTOFF, contextual: bool = True) -> dict:
        """Policies' per-offer state at ``cutoff``, fitted once and kept for this job.

        ``contextual`` adds LinUCB's context sums, which need a join to the
        customer contexts; the other policies only need per-offer counts.
        """
        cache = self.__dict__.setdefault("_stats", {})
        full = (str(cutoff), True)
        if full in cache:
            return cache[full]
        key = (str(cutoff), contextual)
        if key not in cache:
            cache[key] = arm_statistics(self.feedback(cutoff), self.contexts() if contextual else None, self.catalog)
        return cache[key]
