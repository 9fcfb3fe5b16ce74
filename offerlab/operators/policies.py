"""Bandit policies: fitting is an aggregation, deciding is a per-row argmax.

Greedy, Thompson, UCB and LinUCB keep only mergeable per-offer statistics, so a
fit is one ``groupBy(offer)`` with partial aggregation (seven keys or a million
rows per key cost the same) and yields one small row per offer. Deciding reads
those rows as parameters of per-offer column expressions and picks the winner
with ``greatest`` over (score, -arm_order) structs, inside the customer's row.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.functions.keyed import with_gamma_draws
from offerlab.operators.features import CONTEXT_UNITS, DIM, whole_context
from offerlab.operators.offers import Arm, Catalog

GREEDY_PRIOR = 0.15
LINUCB_ALPHA = 0.6
UCB_C = 1.0
THOMPSON_SEED = 42
Param = Callable[[int, str], Column]

_PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]


def _catalog_frame(catalog: Catalog) -> DataFrame:
    return catalog.df.select("offer_id", "arm_order")


def _with_catalog(catalog: Catalog, stats: DataFrame) -> DataFrame:
    """Every catalog offer with its statistics; offers without feedback get nulls."""
    return _catalog_frame(catalog).join(F.broadcast(stats), "offer_id", "left")


def reward_sums(feedback: DataFrame, reward: Column | None = None) -> DataFrame:
    """Per offer: n, sum of r and sum of r squared, r clipped to [0, 1] by default."""
    r = reward if reward is not None else F.least(F.greatest(F.col("converted").cast("double"), F.lit(0.0)), F.lit(1.0))
    return feedback.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("s2"))


def greedy_state(feedback: DataFrame, catalog: Catalog, prior: float = GREEDY_PRIOR) -> DataFrame:
    """Optimistic greedy estimate (prior + s) / (1 + n) per offer."""
    st = _with_catalog(catalog, reward_sums(feedback))
    n, s = F.coalesce(F.col("n"), F.lit(0)).cast("long"), F.coalesce(F.col("s"), F.lit(0.0))
    return st.select("offer_id", "arm_order", n.alias("n"), s.alias("s"),
                     ((F.lit(prior) + s) / (F.lit(1.0) + n)).alias("estimate"))


def beta_posterior(feedback: DataFrame, catalog: Catalog, prior_alpha: float = 1.0, prior_beta: float = 1.0) -> DataFrame:
    """Beta posterior of each offer's conversion rate."""
    st = _with_catalog(catalog, reward_sums(feedback))
    n, s = F.coalesce(F.col("n"), F.lit(0)).cast("long"), F.coalesce(F.col("s"), F.lit(0.0))
    alpha = F.lit(prior_alpha) + s
    beta = F.lit(prior_beta) + (n.cast("double") - s)
    return st.select("offer_id", "arm_order", n.alias("n"), alpha.alias("alpha"), beta.alias("beta"),
                     (alpha / (alpha + beta)).alias("estimate"))


def arm_moments(feedback: DataFrame, catalog: Catalog) -> DataFrame:
    """Count, mean and population variance of rewards per offer (0 for n <= 1)."""
    st = _with_catalog(catalog, reward_sums(feedback, F.col("converted").cast("double")))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    mean = F.when(n > 0, F.col("s") / n).otherwise(F.lit(0.0))
    var = F.when(n > 1, F.greatest(F.col("s2") / n - mean * mean, F.lit(0.0))).otherwise(F.lit(0.0))
    return st.select("offer_id", "arm_order", n.alias("n"), mean.alias("mean"), var.alias("variance"))


def moments_from_sums(n: Column, s: Column, s2: Column) -> tuple[Column, Column]:
    mean = F.when(n > 0, s / n).otherwise(F.lit(0.0))
    var = F.when(n > 1, F.greatest(s2 / n - mean * mean, F.lit(0.0))).otherwise(F.lit(0.0))
    return mean, var


# ---------------------------------------------------------------- LinUCB fitting

def linucb_sums(feedback: DataFrame, contexts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per offer (and ``group_cols``): n, the 36 upper-triangle sums of x x' and the 8 sums of r x.

    Feedback is first reduced to one row per (customer, offer) with its count and
    reward sum, so a customer with millions of impressions becomes a handful of
    rows before the join to its context.
    """
    g = list(group_cols or [])
    per = feedback.groupBy("client_event_id", "offer_id", *g).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col("converted").cast("double")).alias("_r"))
    j = per.join(contexts.select("client_event_id", *[f"x{i}" for i in range(DIM)]), "client_event_id")
    x = [F.col(f"x{i}") for i in range(DIM)]
    aggs = [F.sum("_c").alias("n")]
    aggs += [F.sum(F.col("_c") * x[i] * x[k]).alias(f"a{i}{k}") for i, k in _PAIRS]
    aggs += [F.sum(F.col("_r") * x[i]).alias(f"b{i}") for i in range(DIM)]
    return j.groupBy("offer_id", *g).agg(*aggs)


LINUCB_STATE = T.StructType([
    T.StructField("offer_id", T.StringType()), T.StructField("arm_order", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("a_matrix", T.ArrayType(T.DoubleType())),
    T.StructField("b_vector", T.ArrayType(T.DoubleType())), T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("a_inverse", T.ArrayType(T.DoubleType())),
])


def _solve_batches(batches):
    for pdf in batches:
        a_list, b_list, th_list, inv_list = [], [], [], []
        for _, r in pdf.iterrows():
            a = np.eye(DIM)
            for i, k in _PAIRS:
                v = r[f"a{i}{k}"]
                v = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
                a[i, k] += v
                if i != k:
                    a[k, i] += v
            b = np.array([0.0 if pd.isna(r[f"b{i}"]) else float(r[f"b{i}"]) for i in range(DIM)])
            a_list.append(a.reshape(-1).tolist())
            b_list.append(b.tolist())
            th_list.append(np.linalg.solve(a, b).tolist())
            inv_list.append(np.linalg.inv(a).reshape(-1).tolist())
        out = pd.DataFrame({
            "offer_id": pdf["offer_id"], "arm_order": pdf["arm_order"].astype("int32"),
            "n": pdf["n"].fillna(0).astype("int64"), "a_matrix": a_list, "b_vector": b_list,
            "theta": th_list, "a_inverse": inv_list})
        extra = [c for c in pdf.columns if c.startswith("g_")]
        for c in extra:
            out[c] = pdf[c].values
        yield out


def linucb_fit(feedback: DataFrame, contexts: DataFrame, catalog: Catalog) -> DataFrame:
    """Per-offer ridge regression: A = I + sum x x', b = sum r x, theta = A^-1 b.

    The solve runs in ``mapInPandas`` on the one reduced row per offer.
    """
    sums = _with_catalog(catalog, linucb_sums(feedback, contexts))
    return sums.mapInPandas(_solve_batches, LINUCB_STATE)


def arm_statistics(feedback: DataFrame, contexts: DataFrame | None, catalog: Catalog) -> dict[str, dict]:
    """Every policy's per-offer state from one pass over the feedback.

    Feedback is reduced per (customer, offer), left-joined to contexts, and
    summed per offer: counts and conversions over all rows (greedy, Beta, moments)
    and x x', r x over rows with a context (LinUCB; skipped when ``contexts`` is
    None). Contexts are summed as whole numbers in their units, so the state does
    not depend on how rows are spread over tasks. The K summed rows are
    collected and the 8x8 systems solved with NumPy. Returns offer -> fields
    (n, s, estimate, alpha, beta, mean, variance, a_matrix, b_vector, theta,
    a_inverse, ln).
    """
    if contexts is None:
        # Without contexts only the per-offer counts are needed: no join at all.
        j = feedback.select("offer_id", F.lit(1).alias("_c"), F.col("converted").cast("long").alias("_r"),
                            F.lit(None).cast("long").alias("_h"),
                            *[F.lit(None).cast("double").alias(f"x{i}") for i in range(DIM)])
    else:
        per = feedback.groupBy("client_event_id", "offer_id").agg(
            F.count(F.lit(1)).alias("_c"), F.sum(F.col("converted").cast("long")).alias("_r"))
        ctx = contexts.select("client_event_id", F.lit(1).alias("_h"), *[f"x{i}" for i in range(DIM)])
        j = per.join(ctx, "client_event_id", "left")
    h = F.coalesce(F.col("_h"), F.lit(0))
    x = whole_context()
    sums = j.groupBy("offer_id").agg(
        F.sum("_c").alias("n"), F.sum("_r").alias("s"), F.sum(F.col("_c") * h).alias("ln"),
        *[F.sum(F.col("_c") * h * x[i] * x[k]).alias(f"a{i}{k}") for i, k in _PAIRS],
        *[F.sum(F.col("_r") * h * x[i]).alias(f"b{i}") for i in range(DIM)])
    rows = {r["offer_id"]: r.asDict() for r in sums.where(catalog.contains(F.col("offer_id")))
            .limit(len(catalog) + 1).collect()}
    out = {}
    for a in catalog.arms:
        r = rows.get(a.offer_id, {})
        n, s_ = float(r.get("n") or 0), float(r.get("s") or 0)
        amat = np.eye(DIM)
        for i, k in _PAIRS:
            v = float(r.get(f"a{i}{k}") or 0) / (CONTEXT_UNITS[i] * CONTEXT_UNITS[k])
            amat[i, k] += v
            if i != k:
                amat[k, i] += v
        b = np.array([float(r.get(f"b{i}") or 0) / CONTEXT_UNITS[i] for i in range(DIM)])
        mean = s_ / n if n > 0 else 0.0
        out[a.offer_id] = {
            "offer_id": a.offer_id, "arm_order": a.arm_order, "n": n, "s": s_, "ln": float(r.get("ln") or 0),
            "estimate": (GREEDY_PRIOR + s_) / (1.0 + n), "alpha": 1.0 + s_, "beta": 1.0 + n - s_,
            "mean": mean, "variance": max(s_ / n - mean * mean, 0.0) if n > 1 else 0.0,
            "a_matrix": amat.reshape(-1).tolist(), "b_vector": b.tolist(),
            "theta": np.linalg.solve(amat, b).tolist(), "a_inverse": np.linalg.inv(amat).reshape(-1).tolist()}
    return out


def policy_state(stats: dict[str, dict], policy: str) -> dict[str, dict]:
    """The fields one policy reads from :func:`arm_statistics` (LinUCB counts only rows with a context)."""
    keys = {"greedy": ["n", "s", "estimate"], "thompson": ["n", "alpha", "beta"],
            "ucb": ["n", "mean", "variance"], "linucb": ["ln", "a_matrix", "b_vector", "theta", "a_inverse"]}[policy]
    out = {}
    for offer, r in stats.items():
        d = {"offer_id": offer, "arm_order": r["arm_order"], **{k: r[k] for k in keys}}
        if policy == "linucb":
            d["n"] = d.pop("ln")
        out[offer] = d
    return out


def state_hash(rows: list[dict], policy_name: str) -> str:
    """16 hex digits of SHA-256 over the canonical JSON of a state; equal states hash equally."""
    canon = json.dumps({"policy": policy_name, "arms": sorted(rows, key=lambda r: r["offer_id"])},
                       sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(canon.encode("utf-8")).hexdigest()[:16]


def collect_state(state: DataFrame, catalog: Catalog) -> dict[str, dict]:
    """The fitted per-offer rows on the driver: at most one per catalog offer."""
    rows = state.limit(len(catalog) + 1).collect()
    if len(rows) > len(catalog):
        raise ValueError("state has more rows than the catalog has offers")
    return {r["offer_id"]: r.asDict() for r in rows}


def literal_params(state: dict[str, dict], catalog: Catalog, defaults: dict[str, float] | None = None) -> Param:
    """Parameters of a collected state as literal columns: ``p(k, 'theta3')``, ``p(k, 'n')``."""
    flat: dict[tuple[int, str], float] = {}
    for a in catalog.arms:
        row = state.get(a.offer_id, {})
        for key, v in row.items():
            if isinstance(v, (list, tuple)):
                name = {"theta": "theta", "a_inverse": "ainv"}.get(key)
                if name:
                    for i, e in enumerate(v):
                        flat[(a.index, f"{name}{i}")] = float(e)
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                flat[(a.index, key)] = float(v)

    def p(k: int, name: str) -> Column:
        if (k, name) in flat:
            return F.lit(flat[(k, name)])
        if defaults and name in defaults:
            return F.lit(defaults[name])
        raise KeyError(name)
    return p


def column_params(prefix: str = "s") -> Param:
    """Parameters stored as columns ``{prefix}{k}_{name}`` of a joined wide state row."""
    return lambda k, name: F.col(f"{prefix}{k}_{name}")


# ---------------------------------------------------------------- scorers

class Scorer:
    """A policy's per-offer score and estimate as columns, plus its reason codes."""
    name = ""
    codes: list[str] = []
    explores = True
    cold_start = False

    def score(self, arm: Arm, p: Param, x: list[Column], key: Column) -> tuple[Column, Column]:
        raise NotImplementedError

    def prepare(self, df: DataFrame, catalog: Catalog, p: Param, key: Column) -> DataFrame:
        """Add any per-row helper columns the scores read (random draws); none by default."""
        return df

    def cold(self, arm: Arm, p: Param) -> Column:
        return F.lit(False)


class Greedy(Scorer):
    name, codes, explores = "greedy", ["BASELINE_GREEDY", "NO_EXPLORATION"], False

    def score(self, arm, p, x, key):
        est = p(arm.index, "estimate")
        return est * F.lit(arm.margin), est


class Thompson(Scorer):
    name, codes = "thompson", ["THOMPSON_SAMPLE"]

    def __init__(self, seed: int = THOMPSON_SEED, tag: str = "thompson"):
        self.seed, self.tag = seed, tag

    def _cols(self, arm: Arm) -> tuple[str, str]:
        return f"_{self.tag}_g{arm.index}a", f"_{self.tag}_g{arm.index}b"

    def prepare(self, df, catalog, p, key):
        shapes = {}
        for a in catalog.arms:
            ga, gb = self._cols(a)
            shapes[ga], shapes[gb] = p(a.index, "alpha"), p(a.index, "beta")
        return with_gamma_draws(df, shapes, self.seed, self.tag, [key])

    def score(self, arm, p, x, key):
        a, b = p(arm.index, "alpha"), p(arm.index, "beta")
        ga, gb = self._cols(arm)
        draw = F.col(ga) / (F.col(ga) + F.col(gb))
        return draw * F.lit(arm.margin), a / (a + b)


class UCB(Scorer):
    """UCB-V ('nilos') or UCB1 on the conversion rate, with cold-start pulls."""
    codes, cold_start = ["NILOS_UCB"], True

    def __init__(self, t: Column, variant: str = "nilos", c: float = UCB_C):
        self.t, self.variant, self.c = t, variant, c
        self.name = "ucbv" if variant == "nilos" else "ucb1"

    def cold(self, arm, p):
        return p(arm.index, "n") == 0

    def score(self, arm, p, x, key):
        n, mean, var = p(arm.index, "n"), p(arm.index, "mean"), p(arm.index, "variance")
        big_l = F.log(F.greatest(self.t.cast("double"), F.lit(2.0)))
        nn = F.when(n > 0, n.cast("double"))
        if self.variant == "nilos":
            idx = mean + F.sqrt(F.lit(2.0) * var * big_l / nn) + F.lit(3.0 * self.c) * big_l / nn
        else:
            idx = mean + F.lit(self.c) * F.sqrt(F.lit(2.0) * big_l / nn)
        return idx * F.lit(arm.margin), mean


class LinUCB(Scorer):
    name, codes = "linucb", ["LINUCB", "CONTEXTUAL"]

    def __init__(self, alpha: float = LINUCB_ALPHA):
        self.alpha = alpha

    def score(self, arm, p, x, key):
        k = arm.index
        est = sum((p(k, f"theta{i}") * x[i] for i in range(DIM)), F.lit(0.0))
        quad = F.lit(0.0)
        for i, j in _PAIRS:
            coef = p(k, f"ainv{i * DIM + j}") * (F.lit(1.0) if i == j else F.lit(2.0))
            quad = quad + coef * x[i] * x[j]
        bonus = F.lit(self.alpha) * F.sqrt(F.greatest(quad, F.lit(0.0)))
        return (est + bonus) * F.lit(arm.margin), est


def _best(items: list[tuple[Column, Column, Arm]]) -> Column:
    """Argmax over eligible offers by (value, -arm_order): a struct with field ``k``."""
    return F.greatest(*[F.when(g, F.struct(v.alias("v"), F.lit(-a.arm_order).alias("o"), F.lit(a.index).alias("k")))
                        for g, v, a in items])


def score_columns(df: DataFrame, scorer: Scorer, catalog: Catalog, p: Param, x: list[Column], key: Column,
                  prefix: str) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Add each offer's score and estimate as columns ``{prefix}s{k}``, ``{prefix}e{k}``.

    Giving every offer its own output column keeps each generated method small
    when many offers or policies are scored in one stage.
    """
    df = scorer.prepare(df, catalog, p, key)
    cols = []
    for a in catalog.arms:
        sc, est = scorer.score(a, p, x, key)
        cols += [sc.alias(f"{prefix}s{a.index}"), est.alias(f"{prefix}e{a.index}")]
    out = df.select("*", *cols)
    return out, [(F.col(f"{prefix}s{a.index}"), F.col(f"{prefix}e{a.index}")) for a in catalog.arms]


def choose(scorer: Scorer, catalog: Catalog, p: Param, gates: list[Column], x: list[Column], key: Column,
           scored: list[tuple[Column, Column]] | None = None) -> dict[str, Column]:
    """Columns of one decision per row: arm index, offer, score, estimate, explored, reason codes.

    ``estimates`` holds every offer's estimate (null where not eligible), in catalog order.
    ``scored`` takes per-offer (score, estimate) columns made by :func:`score_columns`.
    """
    if scored is None:
        scored = [scorer.score(a, p, x, key) for a in catalog.arms]
    best = _best([(g, s, a) for g, (s, _), a in zip(gates, scored, catalog.arms)])
    exploit = _best([(g, e * F.lit(a.margin), a) for g, (_, e), a in zip(gates, scored, catalog.arms)])
    k = best["k"]
    score = best["v"]
    explored = (k != exploit["k"]) if scorer.explores else F.lit(False)
    mode = F.when(explored, F.lit("EXPLORATION")).otherwise(F.lit("EXPLOITATION"))
    codes = F.array(*[F.lit(c) for c in scorer.codes], mode) if scorer.explores else F.array(*[F.lit(c) for c in scorer.codes])
    if scorer.cold_start:
        colds = [scorer.cold(a, p) for a in catalog.arms]
        cold_best = _best([(g & c, F.lit(a.margin), a) for g, c, a in zip(gates, colds, catalog.arms)])
        is_cold = cold_best.isNotNull()
        k = F.when(is_cold, cold_best["k"]).otherwise(k)
        score = F.when(is_cold, cold_best["v"]).otherwise(score)
        explored = F.when(is_cold, F.lit(True)).otherwise(explored)
        codes = F.when(is_cold, F.array(*[F.lit(c) for c in scorer.codes], F.lit("COLD_START_PULL"))).otherwise(codes)
    estimates = [F.when(g, e) for g, (_, e) in zip(gates, scored)]
    estimate = F.element_at(F.array(*[e for _, e in scored]), k + 1)
    return {"arm_index": k, "offer_id": catalog.at(k, "offer_id"), "score": score, "estimate": estimate,
            "explored": explored, "reason_codes": codes, "estimates": F.array(*estimates)}
