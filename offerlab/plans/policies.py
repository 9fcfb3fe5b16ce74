"""Policy fitting, deciding, versioned registration and held-out value."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.functions.text import tidy
from offerlab.operators import features as feat
from offerlab.operators import policies as pol
from offerlab.operators.evaluation import holdout_rows, logged_weights, off_policy_value, resampled_sums
from offerlab.operators.feedback import DEFAULT_CUTOFF
from offerlab.operators.prepare import age_band
from offerlab.plans.base import Inputs
from offerlab.plans.features import _CONTEXT_CTES
from offerlab.plans.feedback import FEEDBACK_AT_DEFAULT_CUTOFF_SQL
from offerlab.session import exists, new_run_dir, shared_root, stored, write_text

# Per-offer statistics of the feedback at the default cutoff (DuckDB dialect).
_FEEDBACK_STATS_CTES = "fb AS (" + FEEDBACK_AT_DEFAULT_CUTOFF_SQL + """),
st AS (SELECT c.offer_id, c.arm_order, c.margin, count(fb.event_id) AS n,
         coalesce(sum(least(greatest(fb.converted, 0), 1)), 0) AS s, coalesce(sum(fb.converted), 0) AS s1,
         coalesce(sum(fb.converted * fb.converted), 0) AS s2
       FROM offer_catalog c LEFT JOIN fb USING (offer_id) GROUP BY c.offer_id, c.arm_order, c.margin)"""

BETA_POSTERIOR_SQL = "WITH " + _FEEDBACK_STATS_CTES + """
SELECT offer_id, n, 1.0 + s AS alpha, 1.0 + n - s AS beta, (1.0 + s) / (2.0 + n) AS estimate FROM st
"""

ARM_MOMENTS_SQL = "WITH " + _FEEDBACK_STATS_CTES + """
SELECT offer_id, n, CASE WHEN n > 0 THEN s1 / n ELSE 0.0 END AS mean,
  CASE WHEN n > 1 THEN greatest(s2 / n - (s1 / n) * (s1 / n), 0.0) ELSE 0.0 END AS variance FROM st
"""

GREEDY_DECIDE_SQL = "WITH " + _FEEDBACK_STATS_CTES + ", " + _CONTEXT_CTES + """,
sc AS (SELECT p.client_event_id, p.offer_id, p.arm_order, (0.15 + st.s) / (1.0 + st.n) AS estimate,
         (0.15 + st.s) / (1.0 + st.n) * p.margin AS score
       FROM pairs p JOIN st USING (offer_id))
SELECT client_event_id, arg_max(offer_id, (score, -arm_order)) AS offer_id, max(score) AS score,
  arg_max(estimate, (score, -arm_order)) AS estimate, false AS explored,
  ['BASELINE_GREEDY', 'NO_EXPLORATION'] AS reason_codes
FROM sc GROUP BY client_event_id
"""


_UCB_SQL = "WITH " + _FEEDBACK_STATS_CTES + ", " + _CONTEXT_CTES + """,
mom AS (SELECT offer_id, arm_order, margin, n, CASE WHEN n > 0 THEN s1 / n ELSE 0.0 END AS mean,
          CASE WHEN n > 1 THEN greatest(s2 / n - (s1 / n) * (s1 / n), 0.0) ELSE 0.0 END AS var FROM st),
tt AS (SELECT ln(greatest(sum(n) + 1, 2)) AS big_l FROM st),
sc AS (SELECT p.client_event_id, p.offer_id, p.arm_order, m.margin, m.n, m.mean,
         CASE WHEN m.n > 0 THEN ({index}) * m.margin END AS score
       FROM pairs p JOIN mom m USING (offer_id), tt),
cold AS (SELECT client_event_id, arg_max(offer_id, (margin, -arm_order)) AS cold_offer, max(margin) AS cold_score
         FROM sc WHERE n = 0 GROUP BY client_event_id),
warm AS (SELECT client_event_id, arg_max(offer_id, (score, -arm_order)) AS offer_id, max(score) AS score,
           arg_max(mean, (score, -arm_order)) AS estimate, arg_max(offer_id, (mean * margin, -arm_order)) AS exploit
         FROM sc WHERE n > 0 GROUP BY client_event_id),
who AS (SELECT DISTINCT client_event_id FROM pairs)
SELECT who.client_event_id, coalesce(c.cold_offer, w.offer_id) AS offer_id, coalesce(c.cold_score, w.score) AS score,
  CASE WHEN c.cold_offer IS NOT NULL THEN 0.0 ELSE w.estimate END AS estimate,
  CASE WHEN c.cold_offer IS NOT NULL THEN true ELSE w.offer_id <> w.exploit END AS explored,
  CASE WHEN c.cold_offer IS NOT NULL THEN ['NILOS_UCB', 'COLD_START_PULL']
       WHEN w.offer_id <> w.exploit THEN ['NILOS_UCB', 'EXPLORATION'] ELSE ['NILOS_UCB', 'EXPLOITATION'] END
    AS reason_codes
FROM who LEFT JOIN warm w USING (client_event_id) LEFT JOIN cold c USING (client_event_id)
"""

# Variance-aware UCB choice per customer with cold-start pulls (DuckDB dialect).
UCBV_DECIDE_SQL = _UCB_SQL.replace("{index}", "m.mean + sqrt(2.0 * m.var * big_l / m.n) + 3.0 * big_l / m.n")

# UCB1 choice per customer with cold-start pulls (DuckDB dialect).
UCB1_DECIDE_SQL = _UCB_SQL.replace("{index}", "m.mean + 1.0 * sqrt(2.0 * big_l / m.n)")


#: the customer key of anonymous traffic, which stands for many people
WALK_IN = "ce_000000000000"

DECISION_COLUMNS = ["client_event_id", "offer_id", "score", "estimate", "explored", "reason_codes"]


def _decide(inp: Inputs, ctx: DataFrame, scorer: pol.Scorer, p: pol.Param) -> DataFrame:
    key = F.col("client_event_id")
    ctx, scored = pol.score_columns(ctx, scorer, inp.catalog, p, feat.x_cols(), key, "_")
    d = pol.choose(scorer, inp.catalog, p, inp.gates(), feat.x_cols(), key, scored)
    return ctx.select(*[d[c].alias(c) if c in d else F.col(c) for c in DECISION_COLUMNS])


def greedy_params(inp: Inputs, cutoff=DEFAULT_CUTOFF) -> pol.Param:
    return pol.literal_params(pol.policy_state(inp.arm_statistics(cutoff, contextual=False), "greedy"), inp.catalog)


def linucb_params(inp: Inputs, cutoff=DEFAULT_CUTOFF) -> pol.Param:
    return pol.literal_params(pol.policy_state(inp.arm_statistics(cutoff), "linucb"), inp.catalog)


def linucb_choices(inp: Inputs, ctx: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """``ctx`` with ``chosen_offer``: LinUCB's choice for each row."""
    d = pol.choose(pol.LinUCB(), inp.catalog, linucb_params(inp, cutoff), inp.gates(), feat.x_cols(),
                   F.col("client_event_id"))
    return ctx.select("*", d["offer_id"].alias("chosen_offer"))


def greedy_decide(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Optimistic greedy choice for every customer."""
    inp = Inputs(spark, root)
    return _decide(inp, inp.contexts(), pol.Greedy(), greedy_params(inp, cutoff))


def beta_posterior(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per-offer Beta posterior of the conversion rate."""
    inp = Inputs(spark, root)
    return pol.beta_posterior(inp.feedback(cutoff), inp.catalog).select("offer_id", "n", "alpha", "beta", "estimate")


def thompson_decide(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, seed: int = 42) -> DataFrame:
    """Thompson-sampling choice for every customer."""
    inp = Inputs(spark, root)
    st = pol.policy_state(inp.arm_statistics(cutoff, contextual=False), "thompson")
    return _decide(inp, inp.contexts(), pol.Thompson(seed), pol.literal_params(st, inp.catalog))


def arm_moments(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per-offer count, mean and population variance of rewards."""
    inp = Inputs(spark, root)
    return pol.arm_moments(inp.feedback(cutoff), inp.catalog).select("offer_id", "n", "mean", "variance")


def _ucb(spark: SparkSession, root: str, variant: str, cutoff) -> DataFrame:
    inp = Inputs(spark, root)
    st = pol.policy_state(inp.arm_statistics(cutoff, contextual=False), "ucb")
    t = sum(int(r["n"]) for r in st.values()) + 1
    return _decide(inp, inp.contexts(), pol.UCB(F.lit(t), variant), pol.literal_params(st, inp.catalog))


def ucbv_decide(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Variance-aware UCB choice for every customer, with cold-start pulls."""
    return _ucb(spark, root, "nilos", cutoff)


def ucb1_decide(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """UCB1 choice for every customer, with cold-start pulls."""
    return _ucb(spark, root, "ucb1", cutoff)


def linucb_decide(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """LinUCB choice for every customer."""
    inp = Inputs(spark, root)
    return _decide(inp, inp.contexts(), pol.LinUCB(), linucb_params(inp, cutoff))


# ---------------------------------------------------------------- registry

STATE_COLUMNS = ["policy_name", "policy_version", "offer_id", "arm_order", "n", "a_matrix", "b_vector", "theta",
                 "state_hash"]


def register_linucb(inp: Inputs, registry: str, version: str, cutoff, alpha: float = pol.LINUCB_ALPHA) -> str:
    """Fit LinUCB at ``cutoff`` and add it to ``registry`` as ``version``; returns the state hash.

    The state table is partitioned by version; an existing version is never
    overwritten. Name, version, configuration and hash are stored beside it.
    """
    part = f"{registry}/state/policy_version={version}"
    if exists(inp.spark, part):
        raise FileExistsError(f"policy version {version!r} is already registered")
    rows = pol.policy_state(inp.arm_statistics(cutoff), "linucb")
    for r in rows.values():
        r["n"] = int(r["n"])
    canon = [{"offer_id": r["offer_id"], "n": int(r["n"]), "a_matrix": r["a_matrix"], "b_vector": r["b_vector"]}
             for r in rows.values()]
    h = pol.state_hash(canon, "linucb")
    table = (inp.spark.createDataFrame([(r["offer_id"], r["arm_order"], r["n"], r["a_matrix"], r["b_vector"],
                                         r["theta"], r["a_inverse"]) for r in rows.values()],
                                       "offer_id string, arm_order int, n long, a_matrix array<double>, "
                                       "b_vector array<double>, theta array<double>, a_inverse array<double>")
             .withColumn("policy_name", F.lit("linucb")).withColumn("state_hash", F.lit(h))
             .withColumn("policy_version", F.lit(version)))
    table.write.mode("append").partitionBy("policy_version").parquet(f"{registry}/state")
    meta = {"policy_name": "linucb", "policy_version": version, "state_hash": h,
            "config": {"alpha": alpha, "cutoff": str(cutoff), "dim": feat.DIM}}
    write_text(inp.spark, f"{registry}/versions/{version}.json", json.dumps(meta, sort_keys=True))
    return h


def load_state(spark: SparkSession, registry: str, version: str) -> DataFrame:
    """The stored state rows of one version (partition pruning reads only that folder)."""
    return spark.read.parquet(f"{registry}/state").where(F.col("policy_version") == version)


def policy_training(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, version: str = "v1",
                    registry: str | None = None) -> DataFrame:
    """Fit LinUCB at the cutoff, register it as ``version`` and return the stored state.

    ``registry`` is the folder that later jobs score from; without one a fresh folder is used.
    """
    inp = Inputs(spark, root)
    registry = registry or new_run_dir(spark, "policy_registry")
    register_linucb(inp, registry, version, cutoff)
    return load_state(spark, registry, version).select(*STATE_COLUMNS)


POLICY_STATE = ("policy_name string, offer_id string, arm_order int, n long, estimate double, alpha double, beta double, "
                "variance double, a_matrix array<double>, b_vector array<double>, theta array<double>")
POLICY_FIELDS = {"greedy": {"estimate": "estimate"}, "thompson": {"alpha": "alpha", "beta": "beta"},
                 "ucbv": {"estimate": "mean", "variance": "variance"}, "ucb1": {"estimate": "mean", "variance": "variance"},
                 "linucb": {"a_matrix": "a_matrix", "b_vector": "b_vector", "theta": "theta"}}


def policy_training_all(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, version: str = "v1",
                        registry: str | None = None) -> DataFrame:
    """Fit greedy, Thompson, UCB and LinUCB and register their states together under one version and hash.

    An existing version is never overwritten. :func:`load_policy` reads one policy's
    state back from the registry folder.
    """
    inp = Inputs(spark, root)
    registry = registry or new_run_dir(spark, "policy_registry")
    if exists(spark, f"{registry}/policies/policy_version={version}"):
        raise FileExistsError(f"policy version {version!r} is already registered")
    rows = []
    for r in inp.arm_statistics(cutoff).values():
        for policy, fields in POLICY_FIELDS.items():
            row = {"policy_name": policy, "offer_id": r["offer_id"], "arm_order": r["arm_order"],
                   "n": int(r["ln" if policy == "linucb" else "n"]), **{k: r[v] for k, v in fields.items()}}
            if policy == "thompson":
                row["estimate"] = row["alpha"] / (row["alpha"] + row["beta"])
            rows.append(row)
    h = pol.state_hash(sorted(rows, key=lambda r: (r["policy_name"], r["offer_id"])), "all")
    names = [f.split()[0] for f in POLICY_STATE.split(", ")]
    (spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], POLICY_STATE)
     .withColumn("state_hash", F.lit(h)).withColumn("policy_version", F.lit(version))
     .write.mode("append").partitionBy("policy_version").parquet(f"{registry}/policies"))
    meta = {"policy_version": version, "state_hash": h, "config": {
        "cutoff": str(cutoff), "greedy_prior": pol.GREEDY_PRIOR, "ucb_c": pol.UCB_C, "linucb_alpha": pol.LINUCB_ALPHA}}
    write_text(spark, f"{registry}/policy_versions/{version}.json", json.dumps(meta, sort_keys=True))
    stored = spark.read.parquet(f"{registry}/policies").where(F.col("policy_version") == version)
    return stored.select("policy_name", "policy_version", *names[1:], "state_hash")


def load_policy(spark: SparkSession, registry: str, version: str, policy: str) -> DataFrame:
    """The stored state of one policy of a version that :func:`policy_training_all` registered."""
    return (spark.read.parquet(f"{registry}/policies")
            .where((F.col("policy_version") == version) & (F.col("policy_name") == policy)))


def version_params(inp: Inputs, registry: str, version: str) -> pol.Param:
    """Per-offer parameters of a registered LinUCB version, as stored."""
    return pol.literal_params(pol.collect_state(load_state(inp.spark, registry, version), inp.catalog), inp.catalog)


def score_version(inp: Inputs, registry: str, version: str, ctx: DataFrame) -> DataFrame:
    """LinUCB decisions from a registered version's stored state; nothing is refitted."""
    stored = load_state(inp.spark, registry, version)
    rows = pol.collect_state(stored, inp.catalog)
    h = next(iter(rows.values()))["state_hash"] if rows else None
    d = pol.choose(pol.LinUCB(), inp.catalog, pol.literal_params(rows, inp.catalog), inp.gates(), feat.x_cols(),
                   F.col("client_event_id"))
    return ctx.select("client_event_id", F.lit(version).alias("policy_version"), d["offer_id"].alias("offer_id"),
                      d["score"].alias("score"), d["estimate"].alias("estimate"), d["explored"].alias("explored"),
                      F.lit(h).alias("state_hash"))


def two_versions(inp: Inputs) -> str:
    """A fresh registry folder with LinUCB as of 2025-02-06 (v1) and 2025-03-06 (v2)."""
    registry = new_run_dir(inp.spark, "policy_registry")
    register_linucb(inp, registry, "v1", dt.datetime(2025, 2, 6))
    register_linucb(inp, registry, "v2", dt.datetime(2025, 3, 6))
    return registry


def versioned_scoring(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Register versions v1 and v2, then score every customer under ``version``."""
    inp = Inputs(spark, root)
    return score_version(inp, two_versions(inp), version, inp.contexts())


def holdout_policy_value(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """IPS and SNIPS of LinUCB and greedy, trained by the cutoff, on the impressions after it.

    Both policies are deterministic given a customer's context, so each decides
    once per customer; the held-out log is reduced per (customer, logged offer)
    before it meets those decisions.
    """
    inp = Inputs(spark, root)
    test = holdout_rows(inp.t.offer_events, inp.t.conversion_feed, inp.catalog, cutoff)
    weights = logged_weights(test, ["client_event_id"])
    gates, x, key = inp.gates(), feat.x_cols(), F.col("client_event_id")
    lin = pol.choose(pol.LinUCB(), inp.catalog, linucb_params(inp, cutoff), gates, x, key)
    gre = pol.choose(pol.Greedy(), inp.catalog, greedy_params(inp, cutoff), gates, x, key)
    decisions = inp.contexts().select("client_event_id", lin["offer_id"].alias("linucb"), gre["offer_id"].alias("greedy"))
    joined = weights.join(decisions, "client_event_id")  # drops customers without a contact record
    long = joined.select("offer_id", "n", "wr", "w", F.explode(F.array(
        F.struct(F.lit("linucb").alias("policy"), F.col("linucb").alias("chosen")),
        F.struct(F.lit("greedy").alias("policy"), F.col("greedy").alias("chosen")))).alias("d"))
    return off_policy_value(long.select("d.policy", "offer_id", "d.chosen", "n", "wr", "w"), ["linucb", "greedy"])


def logged_contexts(inp: Inputs) -> DataFrame:
    """The encoded context logged with each impression; copies agree in every column, so whole rows are compared, by hashing."""
    return feat.with_context(inp.t.impression_contexts.distinct(), inp.median)


def logged_context_choices(inp: Inputs, cutoff, *by: str) -> DataFrame:
    """Held-out impressions with the offer each policy chooses in the context logged with them.

    Impressions that agree in context, segment, logged offer, propensity and reward are
    one row with their number n, so every policy decides once for each of those; ``by``
    names columns of the impressions that keep them apart. The
    policies are fitted at ``cutoff``, LinUCB on the logged contexts. Adds q_logged and
    q_chosen: margin times LinUCB's estimate, clipped to [0, 1]. Fails if an impression
    has no eligible offer.
    """
    logged = logged_contexts(inp)
    by_event = lambda df: df.withColumn("client_event_id", F.col("event_id"))  # contexts belong to impressions here
    stats = pol.arm_statistics(by_event(inp.feedback(cutoff)), by_event(logged), inp.catalog)
    state = lambda policy: pol.literal_params(pol.policy_state(stats, policy), inp.catalog)
    t = F.lit(int(sum(r["n"] for r in stats.values())) + 1)
    scorers = {"greedy": (pol.Greedy(), state("greedy")), "ucbv": (pol.UCB(t), state("ucb")),
               "ucb1": (pol.UCB(t, "ucb1"), state("ucb")), "linucb": (pol.LinUCB(), state("linucb"))}

    test = holdout_rows(inp.t.offer_events, inp.t.conversion_feed, inp.catalog, cutoff)
    unit = F.when(F.col("client_event_id") == WALK_IN, F.col("event_id")).otherwise(F.col("client_event_id"))
    rows = test.select("event_id", "offer_id", "propensity", "reward", unit.alias("unit")).join(logged, "event_id")
    gates = [f"g{a.index}" for a in inp.catalog.arms]
    segments = {"age_band": age_band(F.col("age")), "channel": tidy("contact"),
                "prior_success": F.when(tidy("poutcome") == "success", "yes").otherwise("no")}
    keys = [c.alias(n) for n, c in segments.items()] + [g.alias(n) for n, g in zip(gates, inp.gates())]
    groups = rows.groupBy(*by, "offer_id", "propensity", "reward", *feat.x_cols(), *keys).agg(F.count(F.lit(1)).alias("n"))
    p, x = state("linucb"), feat.x_cols()
    q = F.create_map(*[c for a in inp.catalog.arms for c in (F.lit(a.offer_id), F.lit(a.margin) * F.least(F.greatest(
        sum((p(a.index, f"theta{i}") * x[i] for i in range(feat.DIM)), F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))])
    chosen = []
    for name, (scorer, params) in scorers.items():
        offer = pol.choose(scorer, inp.catalog, params, [F.col(g) for g in gates], x, F.lit(0))["offer_id"]
        chosen.append(F.struct(F.lit(name).alias("policy"), F.coalesce(
            offer, F.raise_error(F.lit("an impression has no eligible offer")).cast("string")).alias("chosen")))
    return (groups.select(*by, "offer_id", "propensity", "reward", "n", *segments, q.alias("q"), F.explode(F.array(*chosen)).alias("c"))
            .select(*by, "offer_id", "propensity", "reward", "n", *segments, "c.policy", "c.chosen",
                    F.element_at("q", F.col("offer_id")).alias("q_logged"), F.element_at("q", F.col("c.chosen")).alias("q_chosen")))


def ips_by_segment(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Hold-out value of each policy per customer segment, to see where it gains or loses against the log."""
    rows = logged_context_choices(Inputs(spark, root), cutoff)
    places = F.array(F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
                     *[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("segment"))
                       for n in ("age_band", "channel", "prior_success")])
    n, hit = F.col("n"), F.when(F.col("chosen") == F.col("offer_id"), F.col("n")).otherwise(0)
    sums = (rows.withColumn("s", F.explode(places)).groupBy("s.dimension", "s.segment", "policy")
            .agg(F.sum(n).alias("test_rows"), F.sum(hit).alias("matches"), F.sum(n * F.col("reward")).alias("r"),
                 F.sum(hit * F.col("reward") / F.col("propensity")).alias("wr"), F.sum(hit / F.col("propensity")).alias("w")))
    snips, log_value = F.when(F.col("matches") > 0, F.col("wr") / F.col("w")), F.col("r") / F.col("test_rows")
    return sums.select("dimension", "segment", "policy", "test_rows", "matches",
                       F.round(F.col("wr") / F.col("test_rows"), 3).alias("ips"),
                       F.round(F.coalesce(snips, F.lit(0.0)), 3).alias("snips"), F.round(log_value, 3).alias("log_value"),
                       F.round(snips - log_value, 3).alias("gain"))


def policy_value_intervals(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, resamples: int = 1000) -> DataFrame:
    """Hold-out value of each policy and its gain over the log, with 95% bootstrap intervals over customers.

    One customer's impressions are alike, so whole customers are drawn. Each walk-in
    impression is a customer of its own.
    """
    rows = logged_context_choices(Inputs(spark, root), cutoff, "unit")
    policies = ["greedy", "linucb", "ucb1", "ucbv"]
    hit, only = F.when(F.col("chosen") == F.col("offer_id"), F.col("n")).otherwise(0), lambda p, c: F.sum(F.when(F.col("policy") == p, c).otherwise(0))
    sums = {"rows": only("greedy", F.col("n")), "r": only("greedy", F.col("n") * F.col("reward"))}
    for p in policies:
        sums |= {f"{p}_hits": only(p, hit), f"{p}_wr": only(p, hit * F.col("reward") / F.col("propensity")), f"{p}_w": only(p, hit / F.col("propensity"))}
    units = stored(rows.groupBy("unit").agg(*[c.cast("double").alias(name) for name, c in sums.items()]), "customer_sums")
    each = lambda df: df.select("*", F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), *[F.col(f"{p}_{c}").alias(c) for c in ("hits", "wr", "w")])
                                                         for p in policies])).alias("p")).select("*", "p.*")
    ips = F.try_divide("wr", "rows")
    gain = F.when(F.col("hits") > 0, F.col("wr") / F.col("w") - F.col("r") / F.col("rows"))
    ends = [F.percentile(c, F.lit(q)).alias(f"{name}_{end}") for name, c in (("ips", ips), ("gain", gain)) for end, q in (("low", 0.025), ("high", 0.975))]
    spread = each(resampled_sums(units, "unit", list(sums), resamples)).groupBy("policy").agg(*ends)
    whole = each(units.agg(F.count(F.lit(1)).alias("customers"), *[F.sum(c).alias(c) for c in sums])).where("customers > 0")
    return whole.join(spread, "policy").select(
        "policy", F.col("rows").cast("long").alias("test_rows"), "customers", F.col("hits").cast("long").alias("matches"), ips.alias("ips"),
        "ips_low", "ips_high", gain.alias("gain"), "gain_low", "gain_high")


def doubly_robust_value(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Doubly robust hold-out value of each policy, its standard error and whether it beats the log beyond chance.

    The value is the model's for the chosen offer, corrected by the weighted error of the
    model where the log shows the same offer (Dudik, Langford and Li, 2011).
    """
    rows = logged_context_choices(Inputs(spark, root), cutoff)
    fix = F.when(F.col("chosen") == F.col("offer_id"), (F.col("reward") - F.col("q_logged")) / F.col("propensity")).otherwise(0.0)
    rows = rows.withColumn("term", F.col("q_chosen") + fix).withColumn("over", F.col("term") - F.col("reward"))
    mean = lambda c: F.sum(F.col("n") * F.col(c)) / F.sum("n")
    means = rows.groupBy("policy").agg(F.sum("n").alias("test_rows"), mean("q_chosen").alias("direct_value"),
                                       mean("term").alias("dr_value"), mean("reward").alias("log_value"), mean("over").alias("gain"))
    spread = lambda c, m: F.sum(F.col("n") * F.pow(F.col(c) - F.col(m), 2))
    squares = rows.join(means, "policy").groupBy("policy").agg(spread("term", "dr_value").alias("t2"), spread("over", "gain").alias("g2"))
    size = F.col("test_rows")
    error = lambda c: F.when(size > 1, F.sqrt(F.col(c) / (size - 1) / size))
    verdict = (F.when(F.col("gain") - 1.96 * F.col("gain_error") > 0, "better")
               .when(F.col("gain") + 1.96 * F.col("gain_error") < 0, "worse").otherwise("unclear"))
    return (means.join(squares, "policy").withColumn("std_error", error("t2")).withColumn("gain_error", error("g2"))
            .select("policy", "test_rows", "direct_value", "dr_value", "std_error", "log_value", "gain", "gain_error",
                    verdict.alias("verdict")))


def neural_fit(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Train the neural policy on all matured contextual feedback; one row per layer.

    Spark reduces the feedback to weighted distinct (context, offer, outcome)
    rows, on which one task trains.
    """
    from offerlab.operators import neural
    inp = Inputs(spark, root)
    rows = neural.training_rows(inp.feedback(cutoff), inp.contexts(), inp.catalog)
    return neural.layers_frame(spark, neural.fit(rows, len(inp.catalog)))


def neural_decide(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Neural choice for every customer, with dropout-on scores and dropout-off estimates."""
    from offerlab.operators import neural
    inp = Inputs(spark, root)
    rows = neural.training_rows(inp.feedback(cutoff), inp.contexts(), inp.catalog)
    layers = neural.fit(rows, len(inp.catalog))
    return neural.decide(inp.contexts(), inp.gates(), inp.catalog, layers)
