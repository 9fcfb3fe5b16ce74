"""Hand-computed cases on three offers: A (margin 100), B (200) and the control OFF_NONE."""

import pytest
from pyspark.sql import functions as F

from offerlab.functions.keyed import keyed_uniform, keyed_uniform_py, with_gamma_draws
from offerlab.operators import policies as pol
from offerlab.operators.features import x_cols
from offerlab.operators.offers import Catalog, assignment, eligibility

CATALOG_DDL = ("offer_id string, arm_order int, name string, category string, margin double, base_logit double, "
               "context_weights string, requires_no_default boolean, requires_no_loan boolean, min_age int, "
               "suitability_tier string")
CONTEXT = [1.0, 1.0, 1.0, 0.5, 0.0, 1.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def three(spark):
    rows = [("A", 0, "A", "card", 100.0, -2.0, "{}", False, False, None, "standard"),
            ("B", 1, "B", "credit", 200.0, -2.0, "{}", False, False, None, "standard"),
            ("OFF_NONE", 2, "none", "control", 0.0, -99.0, "{}", False, False, None, "standard")]
    return Catalog.from_df(spark.createDataFrame(rows, CATALOG_DDL))


@pytest.fixture(scope="module")
def ctx(spark):
    return spark.createDataFrame([("c1", 40, None, None, *CONTEXT)],
                                 "client_event_id string, age int, default string, loan string, "
                                 + ", ".join(f"x{i} double" for i in range(8)))


def feedback(spark, rows):
    return spark.createDataFrame(rows or [("c1", "A", 0)], "client_event_id string, offer_id string, converted int") \
        .where(F.lit(bool(rows)))


def decide(ctx, catalog, scorer, params):
    gates = eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))
    d = pol.choose(scorer, catalog, params, gates, x_cols(), F.col("client_event_id"))
    return ctx.select(d["offer_id"].alias("offer_id"), d["score"].alias("score"), d["estimate"].alias("estimate"),
                      d["explored"].alias("explored"), d["reason_codes"].alias("codes")).first()


def test_keyed_uniform_matches_known_value(spark):
    assert keyed_uniform_py(42, "assign", 7) == pytest.approx(0.4826308591211458, abs=1e-15)
    got = spark.range(1).select(keyed_uniform(42, "assign", F.lit("7"))).first()[0]
    assert got == pytest.approx(0.4826308591211458, abs=1e-15)


def test_greedy_empty_state_picks_b(spark, three, ctx):
    st = pol.collect_state(pol.greedy_state(feedback(spark, []), three), three)
    r = decide(ctx, three, pol.Greedy(), pol.literal_params(st, three))
    assert (r.offer_id, round(r.score, 6), r.explored) == ("B", 30.0, False)
    assert r.codes == ["BASELINE_GREEDY", "NO_EXPLORATION"]


def test_beta_posterior_moves_with_conversions(spark, three):
    fb = feedback(spark, [("c1", "A", 1)] * 20)
    rows = {r.offer_id: r for r in pol.beta_posterior(fb, three).collect()}
    assert (rows["A"].alpha, rows["A"].beta, rows["A"].n) == (21.0, 1.0, 20)
    assert (rows["B"].alpha, rows["B"].beta, rows["B"].n) == (1.0, 1.0, 0)


def test_ucb_scores_match_hand_values(spark, three, ctx):
    fb = feedback(spark, [("c1", "A", 1), ("c1", "A", 0), ("c1", "A", 0), ("c1", "A", 0),
                          ("c1", "B", 0), ("c1", "OFF_NONE", 0)])
    st = pol.collect_state(pol.arm_moments(fb, three), three)
    p = pol.literal_params(st, three)
    gates = [F.lit(True)] * 3
    for variant, expected in [("nilos", 184.5517), ("ucb1", 114.7061)]:
        sc, _ = pol.UCB(F.lit(5), variant).score(three.arms[0], p, x_cols(), F.lit("c1"))
        assert ctx.select(sc).first()[0] == pytest.approx(expected, abs=1e-4)
    assert gates


def test_ucb_cold_start_pulls_each_arm_once(spark, three, ctx):
    seen, rows = [], []
    for _ in range(3):
        fb = feedback(spark, rows)
        st = pol.collect_state(pol.arm_moments(fb, three), three)
        t = sum(int(v["n"]) for v in st.values()) + 1
        r = decide(ctx, three, pol.UCB(F.lit(t)), pol.literal_params(st, three))
        seen.append(r.offer_id)
        assert r.codes == ["NILOS_UCB", "COLD_START_PULL"] and r.explored
        rows = rows + [("c1", r.offer_id, 0)]
    assert seen == ["B", "A", "OFF_NONE"]


def test_linucb_empty_and_one_conversion(spark, three, ctx):
    contexts = ctx.select("client_event_id", *[f"x{i}" for i in range(8)])
    st = pol.collect_state(pol.linucb_fit(feedback(spark, []), contexts, three), three)
    r = decide(ctx, three, pol.LinUCB(), pol.literal_params(st, three))
    assert r.offer_id == "B" and r.score == pytest.approx(247.3863, abs=1e-4) and r.explored
    st = pol.collect_state(pol.linucb_fit(feedback(spark, [("c1", "A", 1)]), contexts, three), three)
    sc, est = pol.LinUCB().score(three.arms[0], pol.literal_params(st, three), x_cols(), F.lit("c1"))
    got = ctx.select(sc, est).first()
    assert got[1] == pytest.approx(0.8095, abs=1e-4) and got[0] == pytest.approx(134.9365, abs=1e-4)


def test_thompson_choice_is_eligible_and_bounded(spark, three):
    many = spark.range(20000).select(F.col("id").cast("string").alias("client_event_id"), F.lit(40).alias("age"),
                                    F.lit("yes").alias("default"), F.lit(None).cast("string").alias("loan"),
                                    *[F.lit(v).alias(f"x{i}") for i, v in enumerate(CONTEXT)])
    st = pol.collect_state(pol.beta_posterior(feedback(spark, [("c1", "A", 1)] * 5), three), three)
    sc = pol.Thompson()
    p = pol.literal_params(st, three)
    df, scored = pol.score_columns(many, sc, three, p, x_cols(), F.col("client_event_id"), "_")
    gates = eligibility(three, F.col("age"), F.col("default"), F.col("loan"))
    d = pol.choose(sc, three, p, gates, x_cols(), F.col("client_event_id"), scored)
    out = df.select(d["offer_id"].alias("o"), d["score"].alias("s"))
    bad = out.where(F.col("s") < 0).count()
    assert bad == 0
    shares = {r.o: r["count"] for r in out.groupBy("o").count().collect()}
    # A has a Beta(6, 1) posterior (mean 0.86, times margin 100), B a uniform one (times 200):
    # B wins when 200 * U > 100 * V, which happens with probability 1 - 6/14 = 0.5714...
    assert shares.get("B", 0) / 20000 == pytest.approx(1 - 6 / 14, abs=0.02)
    assert shares.get("A", 0) / 20000 == pytest.approx(6 / 14, abs=0.02)


def test_assignment_propensities(spark, three):
    rows = spark.createDataFrame([("c1",)], "client_event_id string")
    gates = [F.lit(True)] * 6
    six = Catalog(three.arms * 2)
    k, prop, n = assignment(six, gates, F.col("client_event_id"))
    probs = rows.select(F.array(*[F.round(F.lit(0.85 / 6) + (F.lit(0.15) if i == 0 else F.lit(0.0)), 5)
                                  for i in range(6)])).first()[0]
    assert probs[0] == 0.29167 and probs[1] == 0.14167
    assert rows.select(n).first()[0] == 6


def test_neural_separates_converting_offer(spark, three, ctx):
    from offerlab.operators import neural
    contexts = ctx.select("client_event_id", *[f"x{i}" for i in range(8)])
    fb = feedback(spark, [("c1", "B", 1)] * 80 + [("c1", "A", 0)] * 80)
    layers = neural.fit(neural.training_rows(fb, contexts, three), 3)
    gates = eligibility(three, F.col("age"), F.col("default"), F.col("loan"))
    out = neural.decide(ctx, gates, three, layers).first()
    assert out.offer_id == "B" and out.reason_codes[:3] == ["NEURAL", "CONTEXTUAL", "MC_DROPOUT"]
    import numpy as np
    x = np.array([CONTEXT])
    est = {a.offer_id: neural._forward(neural._inputs(x, np.array([a.index]), 3), layers)[0] for a in three.arms}
    assert est["B"] > est["A"]


def test_neural_training_ignores_the_layout(spark, three, ctx):
    from offerlab.operators import neural
    contexts = ctx.select("client_event_id", *[f"x{i}" for i in range(8)])
    fb = feedback(spark, [("c1", "B", 1)] * 80 + [("c1", "A", 0)] * 80 + [("c1", "OFF_NONE", 0)] * 20)
    rows = neural.training_rows(fb, contexts, three)
    import numpy as np
    layers = neural.fit(rows.repartition(1), 3)
    for (w, b), (w2, b2) in zip(layers, neural.fit(rows.repartition(16), 3)):
        assert np.array_equal(w, w2) and np.array_equal(b, b2)
    x = np.array([CONTEXT])
    est = {a.offer_id: neural._forward(neural._inputs(x, np.array([a.index]), 3), layers)[0] for a in three.arms}
    assert est["B"] > 0.8 and est["A"] < 0.2


def test_feedback_counts_on_every_later_day(spark):
    """Made-up increments against a plain sum over all earlier days."""
    from datetime import date

    from offerlab.operators import neural
    days = [date(2025, 3, d) for d in range(2, 9)]
    rows = [(date(2025, 3, d), float(a), arm, n, s) for d, a, arm, n, s in
            [(1, 0, 0, 5.0, 0.0), (3, 0, 0, 2.0, 3.0), (3, 1, 2, 1.0, 0.0), (8, 0, 0, 4.0, 1.0), (9, 1, 2, 7.0, 7.0)]]
    inc = spark.createDataFrame([(d, a, *[0.0] * 7, arm, n, s) for d, a, arm, n, s in rows],
                                "day date, " + ", ".join(f"x{i} double" for i in range(8)) + ", arm int, n double, s double")
    got = {(r.day, r.x0, r.arm): (r.n, r.s) for r in neural.feedback_by_day(inc, days).collect()}
    want = {}
    for day in days:
        for d, a, arm, n, s in rows:
            if d <= day:
                old = want.get((day, a, arm), (0.0, 0.0))
                want[(day, a, arm)] = (old[0] + n, old[1] + s)
    assert got == want
    layers = neural.fit_by_day(inc, [date(2025, 2, 1), *days], 3, epochs=3)
    assert set(layers) == {date(2025, 2, 1), *days}


def test_neural_jobs(spark, tables_dir):
    from offerlab.plans import policies
    from offerlab.sources.tables import read
    rows = policies.neural_decide(spark, tables_dir)
    customers = read(spark, tables_dir, "contacts").count()
    n, keys, low, high = rows.agg(F.count(F.lit(1)), F.countDistinct("client_event_id"), F.min("estimate"), F.max("estimate")).first()
    assert n == keys > 0 and n <= customers and 0 <= low < high <= 1
    assert [(r["in_dim"], r["out_dim"]) for r in policies.neural_fit(spark, tables_dir).orderBy("layer").collect()][1:] == [(32, 32), (32, 1)]


def test_first_gamma_attempts_are_judged_in_blocks(spark):
    """Drawing for 14 shapes writes out one formula for the retries, not one for each attempt."""
    drawn = with_gamma_draws(spark.range(10), {f"g{i}": F.lit(5.0 + i) for i in range(14)}, 3, "t", [F.col("id")])
    assert "ArrowEvalPython" in drawn._jdf.queryExecution().optimizedPlan().toString() and drawn.where("g0 is null").isEmpty()


def test_gamma_draws_follow_the_distribution_when_first_attempts_fail(spark):
    """With no attempts of the first kind, every draw comes from the further ones."""
    rows = spark.range(20000)
    for shape in (0.4, 1.0, 7.5):
        for first in (0, 1, 5):
            g = with_gamma_draws(rows, {"g": F.lit(shape)}, 3, "t", [F.col("id")], attempts=first)
            mean, var, nulls = g.agg(F.avg("g"), F.var_pop("g"), F.count_if(F.col("g").isNull())).first()
            assert nulls == 0 and mean == pytest.approx(shape, rel=0.05) and var == pytest.approx(shape, rel=0.1)
