"""Summaries and curves of replay traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.ordering import running_sums
from offerlab.operators.offers import Catalog

RUN = ["policy", "seed"]


def run_totals(trace: DataFrame) -> DataFrame:
    """Unrounded per-run totals."""
    return trace.groupBy(*RUN).agg(
        F.count(F.lit(1)).cast("long").alias("rounds"),
        F.sum("realized_reward").alias("total_reward"),
        F.sum(F.col("expected_oracle") - F.col("expected_chosen")).alias("total_regret"),
        F.sum("expected_oracle").alias("oracle_total"),
        F.avg(F.col("converted").cast("double")).alias("conversion_rate"),
        F.avg(F.col("explored").cast("double")).alias("exploration_rate"))


def _per_thousand(c: str):
    return F.round(F.col(c) / F.col("rounds") * 1000, 2)


def run_summary(trace: DataFrame) -> DataFrame:
    """Rounds, reward and regret (total and per 1,000 rounds), regret ratio, conversion and exploration."""
    t = run_totals(trace)
    return t.select(*RUN, "rounds", F.round("total_reward", 2).alias("total_reward"),
                    _per_thousand("total_reward").alias("reward_per_1k"),
                    F.round("total_regret", 2).alias("total_regret"), _per_thousand("total_regret").alias("regret_per_1k"),
                    F.when(F.col("oracle_total") != 0, F.round(F.col("total_regret") / F.col("oracle_total"), 4)).alias("regret_ratio"),
                    F.round("conversion_rate", 4).alias("conversion_rate"),
                    F.round("exploration_rate", 4).alias("exploration_rate"))


def arm_pulls(trace: DataFrame, catalog: Catalog) -> DataFrame:
    """Pulls and share of every catalog offer in every run, zeros included."""
    runs = trace.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rounds"))
    offers = F.explode(F.array(*[F.lit(a.offer_id) for a in catalog.arms]))
    grid = runs.select(*RUN, "rounds", offers.alias("offer_id"))
    pulls = trace.groupBy(*RUN, F.col("arm_id").alias("offer_id")).agg(F.count(F.lit(1)).alias("pulls"))
    return (grid.join(pulls, [*RUN, "offer_id"], "left")
            .select(*RUN, "offer_id", F.coalesce("pulls", F.lit(0)).cast("long").alias("pulls"))
            .join(runs, RUN).select(*RUN, "offer_id", "pulls", (F.col("pulls") / F.col("rounds")).alias("share")))


def policy_comparison(summary: DataFrame, baseline: str = "greedy") -> DataFrame:
    """Leaderboard of one seed's runs with lift over ``baseline`` and metrics scaled to their maximum."""
    all_rows = Window.partitionBy()
    base = F.max(F.when(F.col("policy") == baseline, F.col("total_reward"))).over(all_rows)
    s = summary.withColumn("lift_pct", F.when(base.isNotNull() & (base != 0),
                                              F.round(100 * (F.col("total_reward") - base) / base, 2)))
    best = F.first("policy").over(Window.orderBy(F.col("total_reward").desc(), F.col("policy").asc())
                                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    worst = F.first("policy").over(Window.orderBy(F.col("total_reward").asc(), F.col("policy").asc())
                                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def scaled(c):
        m = F.max(c).over(all_rows)
        return 100 * F.col(c) / F.when(m == 0, F.lit(1.0)).otherwise(m)
    return (s.select("policy", "total_reward", "lift_pct", (F.col("policy") == best).alias("is_best"),
                     (F.col("policy") == worst).alias("is_worst"),
                     scaled("conversion_rate").alias("conversion_scaled"), scaled("reward_per_1k").alias("reward_scaled"),
                     scaled("exploration_rate").alias("exploration_scaled"), scaled("lift_pct").alias("lift_scaled"))
            .orderBy(F.col("total_reward").desc(), "policy"))


def seed_sensitivity(trace: DataFrame) -> DataFrame:
    """Mean and population deviation of reward and regret over seeds, and the reward's CV."""
    t = run_totals(trace)
    g = t.groupBy("policy").agg(F.avg("total_reward").alias("mr"), F.stddev_pop("total_reward").alias("sr"),
                                F.avg("total_regret").alias("mg"), F.stddev_pop("total_regret").alias("sg"))
    return g.select("policy", F.round("mr", 1).alias("mean_reward"), F.round("sr", 1).alias("std_reward"),
                    F.round("mg", 1).alias("mean_regret"), F.round("sg", 1).alias("std_regret"),
                    F.when(F.col("mr") != 0, F.round(F.col("sr") / F.col("mr"), 4)).alias("reward_cv"))


def cumulative_curves(trace: DataFrame, bucket_rounds: int = 1 << 14) -> DataFrame:
    """Running reward, regret and conversion rate of each run, round by round."""
    r = running_sums(trace, RUN, "round", F.floor(F.col("round") / bucket_rounds),
                     {"cum_reward": F.col("realized_reward"),
                      "cum_regret": F.col("expected_oracle") - F.col("expected_chosen"),
                      "_conv": F.col("converted").cast("double")})
    return r.select(*RUN, "round", "cum_reward", "cum_regret",
                    (F.col("_conv") / (F.col("round") + 1)).alias("conv_rate"))


def lift_curve(curves: DataFrame, baseline: str = "greedy") -> DataFrame:
    """Each policy's running reward minus the baseline's at the same seed and round."""
    # One shuffle brings the policies of a round together; a join would compute the curves twice.
    base = F.max(F.when(F.col("policy") == baseline, F.col("cum_reward"))).over(Window.partitionBy("seed", "round"))
    return (curves.withColumn("_b", base).where((F.col("policy") != baseline) & F.col("_b").isNotNull())
            .select("policy", "seed", "round", (F.col("cum_reward") - F.col("_b")).alias("lift")))


def downsample(curves: DataFrame, points: int = 50) -> DataFrame:
    """``min(points, n)`` evenly spaced rounds of each run: floor(i * (n - 1) / (m - 1))."""
    n = curves.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"))
    m = F.least(F.lit(points), F.col("n"))
    picks = n.select(*RUN, "n", F.explode(F.sequence(F.lit(0), m - 1)).alias("point"), m.alias("m")).select(
        *RUN, F.col("point").cast("int").alias("point"),
        F.when(F.col("m") == 1, F.lit(0)).otherwise(F.floor(F.col("point") * (F.col("n") - 1) / (F.col("m") - 1)))
        .cast("long").alias("round"))
    return picks.join(curves, [*RUN, "round"]).select(*RUN, "point", "round", "cum_regret")
