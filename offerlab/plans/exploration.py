"""Offers for every customer under an exploration floor and a value floor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators import features as feat
from offerlab.operators import policies as pol
from offerlab.operators.feedback import DEFAULT_CUTOFF
from offerlab.operators.floors import assign_with_floor
from offerlab.plans.base import Inputs
from offerlab.plans.policies import linucb_params
from offerlab.session import stored


def exploration_floor(spark: SparkSession, root: str, floor: float = 0.02, value_floor: float = 0.0,
                      cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """LinUCB's offer for every customer, changed where an offer would get less than ``floor`` of all customers.

    A policy that stops showing an offer stops learning about it. The changes are those
    that cost the least score in sum. Offers whose score doesn't exceed ``value_floor``
    are closed, except the control.
    """
    inp = Inputs(spark, root)
    key, arms = F.col("client_event_id"), inp.catalog.arms
    ctx, scored = pol.score_columns(inp.contexts(), pol.LinUCB(), inp.catalog, linucb_params(inp, cutoff), feat.x_cols(), key, "_")
    choice = pol.choose(pol.LinUCB(), inp.catalog, None, inp.gates(), feat.x_cols(), key, scored)["offer_id"]
    opened = [F.when(gate & (F.lit(arm.is_control) | (score > value_floor)), score) for arm, gate, (score, _) in zip(arms, inp.gates(), scored)]
    customers = stored(ctx.select("client_event_id", choice.alias("policy_offer_id"), F.array(*opened).alias("scores")), "scores")
    k = F.col("arm_index")
    control = F.element_at(F.array(*[F.lit(a.is_control) for a in arms]), k + 1)
    return (assign_with_floor(customers, floor).withColumn("offer_id", inp.catalog.at(k, "offer_id"))
            .select("client_event_id", "offer_id", F.element_at("scores", k + 1).alias("score"), "policy_offer_id",
                    F.array_compact(F.array(F.when(~F.col("offer_id").eqNullSafe(F.col("policy_offer_id")), "EXPLORATION_FLOOR_APPLIED"),
                                            F.when(~control, "VALUE_FLOOR_OK"))).alias("reason_codes")))
