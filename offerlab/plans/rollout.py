"""Gradual rollout: a candidate version on a share of the traffic, taken back as soon as it earns less.

``start`` opens a trial, ``advance`` judges each day of it once, ``canary_decisions`` lets
the right version decide each request. Everything lies in the policy registry as one small file
per day, so a trial goes on after a stop where it was.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.functions.keyed import keyed_uniform
from offerlab.operators import decisions as dec
from offerlab.operators import features as feat
from offerlab.operators import policies as pol
from offerlab.operators.evaluation import holdout_rows
from offerlab.operators.feedback import DEFAULT_CUTOFF
from offerlab.plans import promotion
from offerlab.plans.base import Inputs
from offerlab.plans.policies import logged_contexts, two_versions, version_params
from offerlab.session import exists, stored, write_text

#: share of the traffic on trial, and how often at most a candidate as good as the active version is taken back
SHARE, FALSE_ALARMS = 0.1, 0.05
DAYS = "day date, canary_rows long, canary_credit double, active_rows long, active_credit double, evidence double, status string"


def in_canary(key: Column, share: float = SHARE, seed: int = 42) -> Column:
    """Whether a row belongs to the traffic on trial; its key alone decides."""
    return keyed_uniform(seed, "canary", key) < share


def daily_evidence(rows: DataFrame, most: float, share: float = SHARE, keys: tuple[str, ...] = ("day",)) -> DataFrame:
    """Per day: rows and credit of either side, and what they add to the evidence against the candidate.

    ``rows`` has canary and credit, between 0 and ``most``. The evidence is the logarithm
    of a wager that loses with the candidate's credit and gains with the active version's.
    If both earn the same, its expected value stays 1 whatever the days bring, so it
    seldom grows large, however often one looks (Ville's inequality).
    """
    part = F.col("credit") / most
    wager = F.when(F.col("canary"), F.log(1 - (1 - share) * part)).otherwise(F.log(1 + share * part))
    side = lambda canary, value: F.coalesce(F.sum(F.when(F.col("canary") == canary, value)), F.lit(0))
    return rows.groupBy(*keys).agg(
        side(True, F.lit(1)).alias("canary_rows"), side(True, F.col("credit")).cast("double").alias("canary_credit"),
        side(False, F.lit(1)).alias("active_rows"), side(False, F.col("credit")).cast("double").alias("active_credit"), F.sum(wager).alias("gain"))


def judged(days: list[dict], last_day: dt.date, evidence: float = 0.0) -> list[dict]:
    """The days up to the one that ends the trial, each with the evidence so far and the status after it."""
    results = []
    for day in sorted(days, key=lambda d: d["day"]):
        evidence += day["gain"]
        status = "rollback" if evidence >= -math.log(FALSE_ALARMS) else "full" if day["day"] >= last_day else "canary"
        results.append({k: v for k, v in day.items() if k != "gain"} | {"evidence": evidence, "status": status})
        if status != "canary":
            break
    return results


def trial_rows(inp: Inputs, registry: str, candidate: str, active: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Held-out impressions as a trial would have seen them: day, canary, propensity and credit.

    The credit is margin / propensity if the deciding version chooses the logged offer and
    a conversion follows on the same day, else 0.
    """
    x, gates = feat.x_cols(), inp.gates()
    rows = holdout_rows(inp.t.offer_events, inp.t.conversion_feed, inp.catalog, cutoff)
    rows = rows.select("event_id", "offer_id", "propensity", "impression_ts", "first_conversion_ts").join(logged_contexts(inp), "event_id")
    chosen = {}
    for version in (candidate, active):
        rows, scored = pol.score_columns(rows, pol.LinUCB(), inp.catalog, version_params(inp, registry, version), x, F.col("event_id"), f"_{len(chosen)}")
        chosen[version] = pol.choose(pol.LinUCB(), inp.catalog, None, gates, x, F.col("event_id"), scored)["offer_id"]
    canary = in_canary(F.col("event_id"))
    hit = F.when(canary, chosen[candidate]).otherwise(chosen[active]) == F.col("offer_id")
    at_once = F.to_date("first_conversion_ts") == F.to_date("impression_ts")
    return stored(rows.select(
        F.to_date("impression_ts").alias("day"), canary.alias("canary"), "propensity",
        F.when(hit & at_once, inp.catalog.margin_of(F.col("offer_id")) / F.col("propensity")).otherwise(0.0).alias("credit")), "trial_rows")


def canary_rollout(spark: SparkSession, root: str) -> DataFrame:
    """The trial of LinUCB as of 2025-03-06 against the version of a month before, day by day on the hold-out log."""
    inp = Inputs(spark, root)
    rows = trial_rows(inp, two_versions(inp), "v2", "v1")
    ends = rows.agg(F.min("propensity"), F.max("day")).first()
    if ends[1] is None:
        return spark.createDataFrame([], DAYS)
    most = max(a.margin for a in inp.catalog.arms) / ends[0]
    days = judged([r.asDict() for r in daily_evidence(rows, most).collect()], ends[1])  # one row per day
    return spark.createDataFrame([tuple(d[f.split()[0]] for f in DAYS.split(", ")) for d in days], DAYS)


# ---------------------------------------------------------------- a trial in service


def start(spark: SparkSession, registry: str, candidate: str, most: float, last_day: dt.date, approved_by: str, approved_on: str) -> None:
    """Open a trial of ``candidate`` against the version in force, until ``last_day``.

    ``most`` bounds the credit of an impression: the largest margin by the least propensity.
    """
    active = promotion.active_version(spark, registry)
    if active is None or not exists(spark, f"{registry}/state/policy_version={candidate}"):
        raise ValueError("a trial needs a version in force and a registered candidate")
    if not approved_by or not approved_on:
        raise ValueError("a trial needs the name and date of an approval")
    terms = {"active": active, "most": most, "last_day": last_day.isoformat(), "approved_by": approved_by, "approved_on": approved_on}
    write_text(spark, f"{registry}/canaries/{candidate}/terms/terms.json", json.dumps(terms), overwrite=False)


def _read(spark: SparkSession, folder: str) -> list[dict]:
    return [json.loads(r[0]) for r in spark.read.text(folder).collect()] if exists(spark, folder) else []


def status(spark: SparkSession, registry: str, candidate: str) -> str:
    """'canary' while the trial runs, then 'full' or 'rollback'."""
    days = sorted(_read(spark, f"{registry}/canaries/{candidate}/days"), key=lambda d: d["day"])
    return days[-1]["status"] if days else "canary"


def advance(spark: SparkSession, registry: str, candidate: str, rows: DataFrame, through: dt.date) -> str:
    """Judge the days up to ``through`` that were not judged yet, and return the trial's status.

    ``rows`` has day, canary and credit. Each day is recorded once and never counted again.
    A candidate that lasts to the end comes into force under the trial's approval; after a
    roll-back the active version keeps all traffic.
    """
    folder = f"{registry}/canaries/{candidate}"
    terms = _read(spark, f"{folder}/terms")[0]
    done = sorted(_read(spark, f"{folder}/days"), key=lambda d: d["day"])
    state, last = (done[-1]["status"], done[-1]["day"]) if done else ("canary", None)
    if state == "canary":
        fresh = rows.where((F.col("day") <= F.lit(through)) & (F.col("day") > F.lit(last).cast("date") if last else F.lit(True)))
        days = judged([r.asDict() for r in daily_evidence(fresh, terms["most"]).collect()], dt.date.fromisoformat(terms["last_day"]),
                      done[-1]["evidence"] if done else 0.0)
        for day in days:
            write_text(spark, f"{folder}/days/{day['day']}.json", json.dumps(day | {"day": str(day["day"])}), overwrite=False)
            state = day["status"]
    if state == "full" and promotion.active_version(spark, registry) == terms["active"]:  # also after a stop just before this
        promotion.put_in_force(spark, registry, candidate, terms["approved_by"], terms["approved_on"])
    return state


def canary_decisions(inp: Inputs, registry: str, candidate: str) -> Callable[[DataFrame], DataFrame]:
    """Function that decides resolved requests, each under the version that the trial's status gives it.

    For ``decide_stream``: the status is read anew for every micro-batch.
    """
    def decide(resolved: DataFrame) -> DataFrame:
        active = promotion.active_version(inp.spark, registry)
        records = lambda rows, version: dec.decision_records(rows, inp.catalog, pol.LinUCB(), version_params(inp, registry, version), "linucb", version)
        if active == candidate or status(inp.spark, registry, candidate) != "canary":
            return records(resolved, active)
        tried = in_canary(F.col("request_id"))
        return records(resolved.where(tried), candidate).unionByName(records(resolved.where(~tried), active))

    return decide
