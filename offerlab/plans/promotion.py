"""Promotion of policy versions: the gate a candidate must pass, approved activation and roll-back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.functions.keyed import keyed_uniform
from offerlab.operators import fairness as fair
from offerlab.operators import features as feat
from offerlab.operators import golden as gold
from offerlab.operators import policies as pol
from offerlab.operators.evaluation import holdout_rows
from offerlab.operators.feedback import DEFAULT_CUTOFF
from offerlab.operators.offers import best_value, value
from offerlab.plans.base import Inputs
from offerlab.plans.evaluation import SEEDS
from offerlab.plans.policies import logged_contexts, two_versions, version_params
from offerlab.session import exists, stored, write_text
from offerlab.sources.cases import parse_cases

#: least pass rates, and the most disparity and spread over replay seeds, of a version fit for customers
MIN_GOLDEN, MIN_ADVERSARIAL, MAX_DISPARITY, MAX_REWARD_CV = 0.95, 1.0, 0.25, 0.05
GATE = "criterion string, candidate double, active double, passed boolean, verdict string"


def hold_out_metrics(inp: Inputs, params: dict[str, pol.Param], cutoff=DEFAULT_CUTOFF) -> dict[str, dict]:
    """Per version: IPS value, regret ratio and the reward's variation over replay seeds, on the logged contexts after ``cutoff``."""
    cat, x = inp.catalog, feat.x_cols()
    gates = inp.gates()
    test = holdout_rows(inp.t.offer_events, inp.t.conversion_feed, cat, cutoff)
    rows = test.select("event_id", "offer_id", "propensity", "reward").join(logged_contexts(inp), "event_id")
    values = F.array(*[value(a, x) for a in cat.arms])
    choices = []
    for version, p in params.items():
        k = pol.choose(pol.LinUCB(), cat, p, gates, x, F.col("event_id"))["arm_index"]
        k = F.coalesce(k, F.raise_error(F.lit("an impression has no eligible offer")).cast("int"))
        choices.append(F.struct(F.lit(version).alias("version"), k.alias("k")))
    decided = stored(rows.select("event_id", "offer_id", "propensity", "reward", best_value(cat, gates, x).alias("best"),
                                 values.alias("values"), F.explode(F.array(*choices)).alias("c"))
                     .select("event_id", "offer_id", "propensity", "reward", "best", "c.version",
                             cat.at(F.col("c.k"), "offer_id").alias("chosen"), F.element_at("values", F.col("c.k") + 1).alias("value")),
                     "hold_out_choices")
    p_min = decided.agg(F.min("propensity")).first()[0]
    hit = F.col("chosen") == F.col("offer_id")
    kept = [F.sum(F.when(hit & (keyed_uniform(s, "replay", F.col("event_id")) < F.lit(p_min) / F.col("propensity")), F.col("reward"))
                  .otherwise(0.0)) for s in SEEDS]
    sums = decided.groupBy("version").agg(
        (F.sum(F.when(hit, F.col("reward") / F.col("propensity")).otherwise(0.0)) / F.count(F.lit(1))).alias("value"),
        F.try_divide(F.sum(F.col("best") - F.col("value")), F.sum("best")).alias("regret_ratio"), F.array(*kept).alias("rewards"))
    spread = sums.select("version", "value", "regret_ratio", F.explode("rewards").alias("r")).groupBy("version").agg(
        F.first("value").alias("value"), F.first("regret_ratio").alias("regret_ratio"),
        F.try_divide(F.stddev_pop("r"), F.avg("r")).alias("reward_cv"))
    return {r["version"]: r.asDict() for r in spread.collect()}


def promotion_gate(spark: SparkSession, root: str, registry: str | None = None, candidate: str = "v2",
                   active: str = "v1") -> DataFrame:
    """Whether ``candidate`` may replace ``active``: one row per criterion, with one verdict for all.

    Both are read from ``registry`` as stored and never refitted; without a registry, a
    fresh one gets the states of two dates. A criterion without a value fails. The verdict
    'review' means that a person may approve the candidate (see :func:`activate`).
    """
    inp = Inputs(spark, root)
    registry = registry or two_versions(inp)
    params = {v: version_params(inp, registry, v) for v in dict.fromkeys([candidate, active])}

    checked = gold.check(parse_cases(inp.t.golden_case_lines), inp.catalog, inp.median, pol.LinUCB(), params[candidate])
    passed = F.col("passed").cast("double")
    golden = checked.agg(F.avg(passed).alias("all"), F.avg(F.when(F.col("category") == "adversarial", passed)).alias("adversarial")).first()

    k = pol.choose(pol.LinUCB(), inp.catalog, params[candidate], inp.gates(), feat.x_cols(), F.col("client_event_id"))["arm_index"]
    offered = F.element_at(F.array(*[F.lit(not a.is_control) for a in inp.catalog.arms]), k + 1)
    disparity = fair.worst_disparity(fair.with_segments(inp.contexts()).select(*fair.DIMENSIONS, offered.alias("offered"))).first()[0]

    metrics = hold_out_metrics(inp, params)
    new, old = metrics.get(candidate, {}), metrics.get(active, {})
    rows = [("golden_pass_rate", golden["all"], None, lambda v, _: v >= MIN_GOLDEN),
            ("adversarial_pass_rate", golden["adversarial"], None, lambda v, _: v >= MIN_ADVERSARIAL),
            ("value", new.get("value"), old.get("value"), lambda v, limit: v >= limit),
            ("regret_ratio", new.get("regret_ratio"), old.get("regret_ratio"), lambda v, limit: v <= limit),
            ("exposure_disparity", disparity, None, lambda v, _: v <= MAX_DISPARITY),
            ("reward_cv", new.get("reward_cv"), None, lambda v, _: v <= MAX_REWARD_CV)]
    judged = [(name, v, limit, v is not None and test(v, limit)) for name, v, limit, test in rows]
    verdict = "review" if all(r[3] for r in judged) else "reject"
    return spark.createDataFrame([(*r, verdict) for r in judged], GATE)


# ---------------------------------------------------------------- active version


def history(spark: SparkSession, registry: str) -> list[dict]:
    """Every activation and roll-back of ``registry``, oldest first."""
    if not exists(spark, f"{registry}/activations"):
        return []
    return sorted((json.loads(r[0]) for r in spark.read.text(f"{registry}/activations").collect()), key=lambda e: e["step"])


def _standing(events: list[dict]) -> list[str]:
    """The versions in force one after another, without those that were rolled back."""
    versions: list[str] = []
    for e in events:
        if e["action"] == "activate":
            versions.append(e["version"])
        else:
            versions.pop()
    return versions


def active_version(spark: SparkSession, registry: str) -> str | None:
    """The version in force, if any was activated."""
    return (_standing(history(spark, registry)) or [None])[-1]


def _record(spark: SparkSession, registry: str, step: int, action: str, version: str, by: str, on: str) -> None:
    """Append one event; of two writers of the same step, the second fails."""
    if not by or not on:
        raise ValueError("an approval needs a name and a date")
    event = {"step": step, "action": action, "version": version, "approved_by": by, "approved_on": on}
    write_text(spark, f"{registry}/activations/{step:08d}.json", json.dumps(event, sort_keys=True), overwrite=False)


def activate(spark: SparkSession, root: str, registry: str, version: str, approved_by: str, approved_on: str) -> str:
    """Put ``version`` in force if the promotion gate allows it; returns the version then in force.

    A rejected candidate leaves the active version in place. The first version of a
    registry passes no gate, as there is nothing to compare it with.
    """
    events = history(spark, registry)
    current = (_standing(events) or [None])[-1]
    if not exists(spark, f"{registry}/state/policy_version={version}"):
        raise ValueError(f"policy version {version!r} is not registered")
    if current is not None and promotion_gate(spark, root, registry, version, current).first()["verdict"] != "review":
        return current
    _record(spark, registry, len(events), "activate", version, approved_by, approved_on)
    return version


def put_in_force(spark: SparkSession, registry: str, version: str, approved_by: str, approved_on: str) -> None:
    """Put ``version`` in force without the gate, after a trial in service has been its test."""
    _record(spark, registry, len(history(spark, registry)), "activate", version, approved_by, approved_on)


def roll_back(spark: SparkSession, registry: str, approved_by: str, approved_on: str) -> str:
    """Put the version before the active one back in force and return it."""
    events = history(spark, registry)
    versions = _standing(events)
    if len(versions) < 2:
        raise ValueError("there is no earlier version to return to")
    _record(spark, registry, len(events), "roll_back", versions[-2], approved_by, approved_on)
    return versions[-2]
