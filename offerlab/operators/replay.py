"""Walk-forward replay of policies over a logged impression stream.

Every UTC day is scored with the policy state fitted on the feedback matured by
that day's midnight. Instead of refitting per day, each impression adds to the
state from the first midnight at or after it (its count and context), and its
conversion from the first midnight at or after the conversion. Increments are
summed per (day, offer), turned into running totals over a days-by-offers grid
(a few hundred rows), solved per day, and joined to the day's impressions.
Rows whose replayed choice equals the logged offer are kept with probability
p_min / propensity (Li, Chu, Langford and Wang, WSDM 2011), which makes the kept
rows an unbiased sample of the policy's own traffic.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.keyed import keyed_uniform
from offerlab.operators import policies as pol
from offerlab.operators.features import CONTEXT_UNITS, DIM, whole_context, x_cols
from offerlab.operators.offers import Catalog, best_value, eligibility, value
from offerlab.session import stored

_PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]


def next_midnight(ts: Column) -> Column:
    """The first midnight at or after ``ts`` as a date."""
    d = F.to_date(ts)
    return F.when(F.date_trunc("day", ts) == ts, d).otherwise(F.date_add(d, 1))


def daily_increments(feedback_rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """Per (day, offer) additions to every statistic.

    ``feedback_rows`` has (client_event_id, offer_id, impression_ts,
    first_conversion_ts): every counted impression with its earliest conversion
    within the horizon. Rows are reduced per (customer, offer, day) before the
    join to contexts, so heavy customers collapse map-side.
    """
    counted = feedback_rows.select("client_event_id", "offer_id", next_midnight(F.col("impression_ts")).alias("day"),
                                   F.lit(1).alias("_c"), F.lit(0).alias("_r"))
    conv = (feedback_rows.where(F.col("first_conversion_ts").isNotNull())
            .select("client_event_id", "offer_id", next_midnight(F.col("first_conversion_ts")).alias("day"),
                    F.lit(0).alias("_c"), F.lit(1).alias("_r")))
    per = counted.unionByName(conv).groupBy("client_event_id", "offer_id", "day").agg(
        F.sum("_c").alias("c"), F.sum("_r").alias("r"))
    ctx = contexts.select("client_event_id", F.lit(1).alias("_h"), *[f"x{i}" for i in range(DIM)])
    x, u = whole_context(), CONTEXT_UNITS
    c, r = F.col("c") * F.col("_h"), F.col("r") * F.col("_h")  # null, so left out of the sums, without a context
    return per.join(ctx, "client_event_id", "left").groupBy("day", "offer_id").agg(
        F.sum("c").alias("n"), F.sum("r").alias("s"), F.sum(c).alias("ln"),
        *[(F.sum(c * x[i] * x[j]) / (u[i] * u[j])).alias(f"a{i}{j}") for i, j in _PAIRS],
        *[(F.sum(r * x[i]) / u[i]).alias(f"b{i}") for i in range(DIM)])


def with_situation(contexts: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``situation``: one number for all customers with the same context and eligible offers.

    No policy tells such customers apart. The encoding of the context bounds how many
    situations there are, however many customers.
    """
    gates = F.array(*[F.coalesce(g, F.lit(False)) for g in eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))])
    key = F.concat_ws(",", *[x.cast("string") for x in x_cols()], gates.cast("array<string>"))
    keyed = contexts.withColumn("_situation", key)
    numbers = stored(keyed.select("_situation").distinct().withColumn("situation", F.monotonically_increasing_id()), "situations")
    return keyed.join(F.broadcast(numbers), "_situation").drop("_situation")


def situations(contexts: DataFrame) -> DataFrame:
    """One customer's context for each situation, under the situation's number as its key."""
    shown = ["age", "default", "loan", *[f"x{i}" for i in range(DIM)]]
    one = contexts.groupBy("situation").agg(F.min(F.struct(*shown)).alias("_c"))
    return stored(one.select(F.col("situation").alias("client_event_id"), "_c.*"), "situation_contexts")


def cumulative_state(increments: DataFrame, catalog: Catalog, first_day, last_day) -> DataFrame:
    """Running totals per offer at every day from ``first_day`` to ``last_day``.

    Increments dated before ``first_day`` seed the totals of that day. The grid
    has one row per (day, offer), however many impressions there are.
    """
    spark = increments.sparkSession
    arms = F.array(*[F.struct(F.lit(a.offer_id).alias("offer_id"), F.lit(a.index).alias("arm_index"))
                     for a in catalog.arms])
    grid = (spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
            .select("day", F.explode(arms).alias("_a")).select("day", "_a.offer_id", "_a.arm_index"))
    stats = ["n", "s", "ln"] + [f"a{i}{j}" for i, j in _PAIRS] + [f"b{i}" for i in range(DIM)]
    inc = (increments.select(F.greatest(F.col("day"), F.lit(first_day)).alias("day"), "offer_id",
                             *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in stats])
           .where(F.col("day") <= F.lit(last_day))
           .groupBy("day", "offer_id").agg(*[F.sum(c).alias(c) for c in stats]))
    j = grid.join(inc, ["day", "offer_id"], "left")
    w = Window.partitionBy("offer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("day", "offer_id", "arm_index",
                    *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(w).alias(c) for c in stats])


def daily_params(cum: DataFrame, catalog: Catalog, prior: float = pol.GREEDY_PRIOR) -> DataFrame:
    """One row per day with every policy's per-offer parameters as columns ``s{k}_{name}``.

    NumPy solves the offers of many days at once in each task; the table is
    written once, and joins broadcast it if it is small.
    """
    import numpy as np
    import pandas as pd
    names = ["n", "estimate", "mean", "variance", "alpha", "beta"] + [f"theta{i}" for i in range(DIM)] \
        + [f"ainv{i * DIM + j}" for i, j in _PAIRS]

    def solve(batches):
        for rows in batches:
            n, s_ = rows["n"].to_numpy(float), rows["s"].to_numpy(float)
            mean = np.where(n > 0, s_ / np.where(n > 0, n, 1), 0.0)
            var = np.where(n > 1, np.maximum(mean - mean * mean, 0.0), 0.0)
            m = np.tile(np.eye(DIM), (len(rows), 1, 1))
            for i, j in _PAIRS:
                m[:, i, j] += rows[f"a{i}{j}"]
                if i != j:
                    m[:, j, i] += rows[f"a{i}{j}"]
            b = rows[[f"b{i}" for i in range(DIM)]].to_numpy(float)
            inv = np.linalg.inv(m)
            theta = np.linalg.solve(m, b[:, :, None])[:, :, 0]
            values = np.column_stack([n, (prior + s_) / (1.0 + n), mean, var, 1.0 + s_, 1.0 + n - s_, theta,
                                      *[inv[:, i, j] for i, j in _PAIRS]])
            yield pd.DataFrame({"day": rows["day"], "arm_index": rows["arm_index"], "n": n, "parameters": list(values)})

    solved = cum.mapInPandas(solve, "day date, arm_index int, n double, parameters array<double>")
    days = solved.groupBy("day").agg(
        (F.sum("n") + 1.0).alias("t"), F.map_from_entries(F.collect_list(F.struct("arm_index", "parameters"))).alias("offers"))
    days = days.select("day", "t", *[F.col("offers")[a.index].alias(f"o{a.index}") for a in catalog.arms])
    return stored(days.select("day", "t", *[F.col(f"o{a.index}")[i].alias(f"s{a.index}_{name}")
                                            for a in catalog.arms for i, name in enumerate(names)]), "daily_policy_state")


def scorer_for(name: str, seed: int = 42) -> pol.Scorer:
    if name == "greedy":
        return pol.Greedy()
    if name in ("ucbv", "ucb1"):
        return pol.UCB(F.col("t"), "nilos" if name == "ucbv" else "ucb1")
    if name == "linucb":
        return pol.LinUCB()
    if name == "thompson":
        return pol.Thompson(seed, "replay-thompson")
    raise ValueError(f"unknown policy {name!r}")


def replay_decisions(candidates: DataFrame, contexts: DataFrame, params_by_day: DataFrame, catalog: Catalog,
                     policies: list[str], neural_layers: dict | None = None,
                     sample: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every policy's decision for every candidate under its day's state.

    ``candidates`` has event_id, client_event_id, offer_id, impression_ts,
    propensity, converted and ``day``. Decisions are made once per (customer,
    day), which collapses customers with many impressions on a day; stochastic
    policies draw per impression instead. Adds policy, chosen, expected_chosen,
    expected_oracle and explored.

    ``sample`` picks candidates and adds their ``seed``. With it, candidates whose logged
    offer no policy chose may be missing: they are left out before the sample is drawn
    where that spares draws.
    """
    deterministic = [p for p in policies if p not in ("thompson", "neural")]
    state = params_by_day
    ctx = contexts.select("client_event_id", "age", "default", "loan", *[f"x{i}" for i in range(DIM)])
    x = x_cols()
    gates = eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))
    p = pol.column_params("s")

    def decided(df: DataFrame, name: str, key: Column) -> tuple[DataFrame, dict[str, Column]]:
        sc = scorer_for(name)
        df, scored = pol.score_columns(df, sc, catalog, p, x, key, f"_{name}_")
        return df, pol.choose(sc, catalog, p, gates, x, key, scored)

    def decision(name: str, k: Column, explored: Column) -> Column:
        return F.struct(F.lit(name).alias("policy"), k.alias("k"), explored.alias("explored"))

    parts = []
    columns = [*candidates.columns, "seed"] if sample else candidates.columns
    if deterministic:
        pairs = candidates.select("client_event_id", "day").distinct()
        # The join back to candidates needs this partitioning anyway; shuffling
        # before the per-day state is attached (a broadcast join, which needs no
        # co-partitioning) keeps the wide state out of the shuffle, and ending the
        # stage here keeps the scoring stage's generated code small.
        dec = (pairs.join(ctx, "client_event_id").repartition("client_event_id", "day")
               .join(state, "day"))
        choices = []
        for name in deterministic:
            dec, d = decided(dec, name, F.col("client_event_id"))
            choices += [d["arm_index"].cast("byte").alias(f"{name}_k"), d["explored"].alias(f"{name}_explored")]
        # A written table of a few bytes per customer and day, so that Spark can broadcast it or
        # split a day of a customer with many impressions; the policies are told apart after the join.
        dec = stored(dec.select("client_event_id", "day", *choices), "replay_decisions")
        each = F.array(*[decision(name, F.col(f"{name}_k").cast("int"), F.col(f"{name}_explored")) for name in deterministic])
        rows = candidates.join(dec, ["client_event_id", "day"])
        if sample:
            rows = sample(rows.where(reduce(or_, [catalog.at(F.col(f"{name}_k").cast("int"), "offer_id") == F.col("offer_id")
                                                  for name in deterministic])))
        parts.append(rows.select(*columns, F.explode(each).alias("_d")))
    if sample and len(deterministic) < len(policies):
        candidates = sample(candidates)
    if "thompson" in policies:
        dec, d = decided(candidates.join(ctx, "client_event_id").join(state, "day"), "thompson", F.col("event_id"))
        # Exploding a named column would let Spark filter on it first, with every draw written out
        # wherever it is used; planning that takes minutes.
        each = F.array(decision("thompson", d["arm_index"], d["explored"]))
        parts.append(dec.select(*columns, F.explode(each).alias("_d")))
    if "neural" in policies:
        from offerlab.operators import neural
        rows = candidates.join(ctx, "client_event_id").select(
            *columns, *[f"x{i}" for i in range(DIM)], *[g.alias(f"_g{i}") for i, g in enumerate(gates)])
        chosen = neural.choose_by_day(rows, catalog, neural_layers, keep=columns)
        parts.append(chosen.select(*columns, decision("neural", F.col("k"), F.col("explored")).alias("_d")))
    scored = parts[0]
    for extra in parts[1:]:
        scored = scored.unionByName(extra)
    # The expected values depend on the customer alone, not on the day or the policy.
    worth = stored(ctx.select("client_event_id", best_value(catalog, gates, x).alias("expected_oracle"),
                              F.array(*[value(a, x) for a in catalog.arms]).alias("_vals")), "expected_values")
    return scored.join(worth, "client_event_id").select(
        *columns, F.col("_d.policy").alias("policy"), catalog.at(F.col("_d.k"), "offer_id").alias("chosen"),
        F.element_at("_vals", F.col("_d.k") + 1).alias("expected_chosen"), "expected_oracle",
        F.col("_d.explored").alias("explored"))


def numbered_rounds(kept: DataFrame) -> DataFrame:
    """Add ``round``, the place in (impression_ts, event_id) order per policy and seed, up to the shortest policy's count.

    The runs are cut into hours. A table of one row per run and hour has the rounds before
    the hour and, where the run ends within it, its last row. So only a reader of the rounds
    pays for sorting; totals need no more than this table.
    """
    hour = ["policy", "seed", "_hour"]
    rows = kept.withColumn("_hour", F.date_trunc("hour", "impression_ts"))
    order = [F.col("impression_ts"), F.col("event_id")]
    place = F.row_number().over(Window.partitionBy(*hour).orderBy(*order))
    counts = stored(rows.groupBy(*hour).agg(F.count(F.lit(1)).alias("_n")), "rounds_by_hour")
    length = (counts.groupBy("policy", "seed").agg(F.sum("_n").alias("_length"))
              .groupBy("seed").agg(F.min("_length").alias("_length")))
    before = F.sum("_n").over(Window.partitionBy("policy", "seed").orderBy("_hour")) - F.col("_n")
    hours = counts.withColumn("_before", before).join(F.broadcast(length), "seed").where("_before < _length")
    ending = rows.join(F.broadcast(hours.where("_before + _n > _length")), hour).withColumn("_place", place)
    last = ending.where("_before + _place = _length").select(*hour, F.struct(*order).alias("_last"))
    hours = stored(hours.join(F.broadcast(last), hour, "left").select(*hour, "_before", "_last"), "run_hours")
    within = rows.join(F.broadcast(hours), hour).where(F.col("_last").isNull() | (F.struct(*order) <= F.col("_last")))
    return within.withColumn("round", F.col("_before") + place - 1).drop("_hour", "_before", "_last")


def replay(candidates: DataFrame, contexts: DataFrame, params_by_day: DataFrame, catalog: Catalog,
           policies: list[str], seeds: list[int], p_min: float, neural_layers: dict | None = None) -> DataFrame:
    """Replay trace rows (policy, seed, round, event_id, arm_id, rewards, explored, converted).

    A decision is kept when it equals the logged offer and the keyed uniform of
    the impression is below p_min / propensity; kept rows are numbered per
    policy and seed in (impression_ts, event_id) order and cut to the smallest
    count across policies. The uniform does not depend on the decision, so it is drawn
    once per impression and seed, and only where it can matter.
    """
    def sample(rows: DataFrame) -> DataFrame:
        seeded = rows.select("*", F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"))
        drawn = [F.when(F.col("seed") == s, keyed_uniform(s, "replay", F.col("event_id")) < F.lit(p_min) / F.col("propensity"))
                 for s in seeds]
        return seeded.where(F.coalesce(*drawn))

    scored = replay_decisions(candidates, contexts, params_by_day, catalog, policies, neural_layers, sample)
    seeded = scored.where(F.col("chosen") == F.col("offer_id"))
    kept = stored(seeded.select("policy", "seed", "event_id", "offer_id", "impression_ts", "expected_chosen", "expected_oracle",
                                "explored", "converted"), "kept_impressions")
    return numbered_rounds(kept).select(
        "policy", F.col("seed").cast("int").alias("seed"), F.col("round").cast("long").alias("round"),
        "event_id", F.col("offer_id").alias("arm_id"),
        (catalog.margin_of(F.col("offer_id")) * F.col("converted")).alias("realized_reward"),
        "expected_chosen", "expected_oracle", "explored", F.col("converted").cast("int").alias("converted"))
