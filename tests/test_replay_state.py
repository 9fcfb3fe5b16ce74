"""The replay's incremental daily state equals refitting from scratch at each day's midnight."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlab.operators import policies as pol
from offerlab.operators import replay as rp
from offerlab.operators.features import x_cols
from offerlab.operators.feedback import matured_at
from offerlab.operators.offers import eligibility
from offerlab.plans.base import Inputs
from offerlab.plans.evaluation import DETERMINISTIC, replay_inputs

DAYS = [dt.date(2025, 1, 6), dt.date(2025, 2, 10), dt.date(2025, 3, 21)]


@pytest.fixture(scope="module")
def replayed(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return inp, replay_inputs(inp, DETERMINISTIC)


@pytest.fixture(scope="module")
def setup(replayed):
    inp, (candidates, contexts, params, _, _) = replayed
    dec = rp.replay_decisions(candidates.where(F.col("day").isin(DAYS)), contexts, params, inp.catalog, DETERMINISTIC)
    got = {(r.event_id, r.policy): (r.chosen, r.explored, r.expected_chosen, r.expected_oracle) for r in dec.collect()}
    return inp, candidates, contexts, got


@pytest.mark.parametrize("day", DAYS)
def test_decisions_equal_refit_at_midnight(setup, day):
    inp, candidates, contexts, got = setup
    cat = inp.catalog
    cutoff = dt.datetime(day.year, day.month, day.day)
    fb = matured_at(inp.t.offer_events, inp.t.conversion_feed, cat, cutoff)
    greedy = pol.collect_state(pol.greedy_state(fb, cat), cat)
    moments = pol.collect_state(pol.arm_moments(fb, cat), cat)
    lin = pol.collect_state(pol.linucb_fit(fb, contexts, cat), cat)
    t = sum(int(r["n"]) for r in moments.values()) + 1
    scorers = {"greedy": (pol.Greedy(), greedy), "ucbv": (pol.UCB(F.lit(t), "nilos"), moments),
               "ucb1": (pol.UCB(F.lit(t), "ucb1"), moments), "linucb": (pol.LinUCB(), lin)}
    rows = candidates.where(F.col("day") == F.lit(day)).join(contexts, "client_event_id")
    gates = eligibility(cat, F.col("age"), F.col("default"), F.col("loan"))
    checked = 0
    for name, (scorer, state) in scorers.items():
        d = pol.choose(scorer, cat, pol.literal_params(state, cat), gates, x_cols(), F.col("client_event_id"))
        for r in rows.select("event_id", d["offer_id"].alias("c"), d["explored"].alias("e")).collect():
            assert got[(r.event_id, name)][:2] == (r.c, r.e), (name, r.event_id)
            checked += 1
    assert checked > 0


def test_rounds_end_with_the_shortest_run_and_totals_need_no_sort(spark):
    start = dt.datetime(2025, 3, 1)
    rows = [(policy, 42, f"e{i:03}", start + dt.timedelta(minutes=7 * (i // 2))) for policy, n in (("a", 90), ("b", 61)) for i in range(n)]
    kept = spark.createDataFrame(rows[::-1], "policy string, seed int, event_id string, impression_ts timestamp")
    numbered = rp.numbered_rounds(kept)
    got = {(r.policy, r.round): r.event_id for r in numbered.collect()}
    assert got == {(policy, i): f"e{i:03}" for policy in "ab" for i in range(61)}
    totals = numbered.groupBy("policy").count()
    assert "Window" not in totals._jdf.queryExecution().optimizedPlan().toString()
    assert {r["count"] for r in totals.collect()} == {61}


def test_seeds_are_drawn_only_where_a_policy_chose_the_logged_offer(replayed, setup):
    inp, (candidates, contexts, params, _, _) = replayed
    got, given = setup[3], []

    def sample(rows):
        given.append(rows)
        return rows.withColumn("seed", F.lit(1))
    day = candidates.where(F.col("day") == F.lit(DAYS[1]))
    logged = {r.event_id: r.offer_id for r in day.collect()}
    sampled = rp.replay_decisions(day, contexts, params, inp.catalog, DETERMINISTIC, sample=sample)
    agreed = {(e, p) for (e, p), decision in got.items() if e in logged and decision[0] == logged[e]}
    assert {r.event_id for r in given[0].select("event_id").collect()} == {e for e, _ in agreed} < set(logged)
    assert {(r.event_id, r.policy) for r in sampled.where("chosen = offer_id").collect()} == agreed
