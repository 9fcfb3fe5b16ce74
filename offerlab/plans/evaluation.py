"""Offline evaluation: replay backtests, their summaries and curves, and fairness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators import fairness as fair
from offerlab.operators import replay as rp
from offerlab.operators import summaries as summ
from offerlab.operators.features import DIM
from offerlab.operators.feedback import attributed_impressions
from offerlab.operators.offers import assignment
from offerlab.plans.base import Inputs
from offerlab.plans.features import ASSIGN_OFFERS_SQL, FEATURE_SNAPSHOT_SQL
from offerlab.plans.policies import linucb_choices
from offerlab.session import hashed_joins, stored

# Exposure of each segment under the logging assignment, disparity per dimension and flag (DuckDB dialect).
EXPOSURE_DISPARITY_SQL = "WITH a AS (" + ASSIGN_OFFERS_SQL + "), snap AS (" + FEATURE_SNAPSHOT_SQL + """),
d AS (
  SELECT CASE WHEN s.age > 17 AND s.age <= 30 THEN '<=30' WHEN s.age > 30 AND s.age <= 45 THEN '31-45'
              WHEN s.age > 45 AND s.age <= 60 THEN '46-60' WHEN s.age > 60 AND s.age <= 100 THEN '60+'
              ELSE 'unknown' END AS age_band,
    CASE WHEN s.poutcome = 'success' THEN 'yes' ELSE 'no' END AS prior_success, s.contact AS channel,
    c.category <> 'control' AS offered
  FROM a JOIN snap s USING (client_event_id) JOIN offer_catalog c USING (offer_id)),
long AS (SELECT 'age_band' AS dimension, age_band AS segment, offered FROM d
         UNION ALL SELECT 'prior_success', prior_success, offered FROM d
         UNION ALL SELECT 'channel', channel, offered FROM d),
seg AS (SELECT dimension, segment, count(*) AS customers, round(avg(CAST(offered AS DOUBLE)), 4) AS exposure
        FROM long GROUP BY ALL),
dis AS (SELECT *, round(max(exposure) OVER (PARTITION BY dimension) - min(exposure) OVER (PARTITION BY dimension), 4)
          AS disparity FROM seg)
SELECT dimension, segment, customers, exposure, disparity,
  CASE WHEN max(disparity) OVER () > 0.25 THEN 'review' ELSE 'ok' END AS flag
FROM dis
"""

_DISTINCT_CATALOG_IMPRESSIONS = """
imps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM offer_events)
         WHERE rn = 1 AND offer_id IN (SELECT offer_id FROM offer_catalog))"""

# Daily impressions, conversions within the horizon, reward and conversion rate per offer (DuckDB dialect).
OFFER_DAILY_KPIS_SQL = "WITH " + _DISTINCT_CATALOG_IMPRESSIONS + """,
firsts AS (SELECT i.event_id, min(c.conversion_ts) AS first_ts FROM imps i JOIN conversion_feed c
             ON c.event_id = i.event_id AND c.conversion_ts >= i.impression_ts
            AND c.conversion_ts <= i.impression_ts + INTERVAL 30 DAY GROUP BY i.event_id),
agg AS (SELECT CAST(i.impression_ts AS DATE) AS day, i.offer_id, count(*) AS impressions,
          count(f.first_ts) AS conversions
        FROM imps i LEFT JOIN firsts f USING (event_id) GROUP BY ALL)
SELECT day, offer_id, impressions, conversions, cat.margin * conversions AS reward,
  round(conversions / impressions, 4) AS conversion_rate
FROM agg JOIN offer_catalog cat USING (offer_id)
"""

# Conversion delays per offer with shares and cumulative shares (DuckDB dialect).
CONVERSION_DELAY_PROFILE_SQL = "WITH " + _DISTINCT_CATALOG_IMPRESSIONS + """,
f AS (SELECT i.event_id, i.offer_id, i.impression_ts, 
             coalesce(min(c.conversion_ts) FILTER (c.conversion_ts >= i.impression_ts), min(c.conversion_ts)) AS conv_ts
      FROM imps i JOIN conversion_feed c USING (event_id) GROUP BY ALL),
d AS (SELECT offer_id, CAST(CASE WHEN conv_ts < impression_ts THEN -1
        ELSE date_diff('day', CAST(impression_ts AS DATE), CAST(conv_ts AS DATE)) END AS INTEGER) AS delay_days
      FROM f),
k AS (SELECT offer_id, delay_days, count(*) AS conversions FROM d GROUP BY ALL)
SELECT offer_id, delay_days, conversions, conversions / sum(conversions) OVER (PARTITION BY offer_id) AS share,
  sum(conversions) OVER (PARTITION BY offer_id ORDER BY delay_days ROWS UNBOUNDED PRECEDING)
    / sum(conversions) OVER (PARTITION BY offer_id) AS cumulative_share
FROM k
"""

DETERMINISTIC = ["greedy", "ucbv", "ucb1", "linucb"]
STOCHASTIC = ["thompson", "neural"]
SEEDS = [1, 7, 21, 42, 123]


class NoCandidates(ValueError):
    """The impression log holds no impression the replay can use."""


def replay_inputs(inp: Inputs, policies: list[str], customers: bool = True):
    """(candidates, contexts, per-day parameters, neural weights by day, p_min) of a replay.

    Without ``customers`` the candidates carry their situation but not their customer's key.
    """
    cat = inp.catalog
    log = inp.t.offer_events.where(cat.contains(F.col("offer_id"))).select(
        "event_id", "client_event_id", "offer_id", "impression_ts", "propensity")
    contexts = stored(rp.with_situation(inp.contexts(), cat).select(
        "client_event_id", "situation", "age", "default", "loan", *[f"x{i}" for i in range(DIM)]), "replay_contexts")
    # Every branch below re-reads the de-duplicated log with its outcomes and situations, so it is written once.
    # The situation comes first: it is shorter than the key it replaces in the shuffle by event.
    placed = log.join(contexts.select("client_event_id", "situation"), "client_event_id", "left")
    with hashed_joins(inp.spark):
        rows = stored(attributed_impressions(placed if customers else placed.drop("client_event_id"), inp.t.conversion_feed),
                      "replay_impressions", "zstd")
    who = ["client_event_id"] if customers else []
    # A replay decides for customers with a contact record only.
    candidates = (rows.where((F.col("propensity") > 0) & F.col("situation").isNotNull())
                  .select("event_id", *who, "situation", "offer_id", "impression_ts", "propensity",
                          F.col("first_conversion_ts").isNotNull().cast("int").alias("converted"),
                          F.to_date("impression_ts").alias("day")))
    span = candidates.agg(F.min("day"), F.max("day"), F.min("propensity")).first()
    if span[0] is None:
        raise NoCandidates("no replay candidates")
    known = rp.situations(contexts)
    feedback = rows.select(F.col("situation").alias("client_event_id"), "offer_id", "impression_ts", "first_conversion_ts")
    params = rp.daily_params(rp.cumulative_state(rp.daily_increments(feedback, known), cat, span[0], span[1]), cat)
    layers = None
    if "neural" in policies:
        from offerlab.operators import neural
        nin = neural.daily_increments(feedback, known, cat, rp.next_midnight)
        days = [span[0] + dt.timedelta(days=i) for i in range((span[1] - span[0]).days + 1)]
        layers = neural.fit_by_day(nin, days, len(cat))
    return candidates, contexts, params, layers, float(span[2])


TRACE_SCHEMA = ("policy string, seed int, round bigint, event_id string, arm_id string, realized_reward double, "
                "expected_chosen double, expected_oracle double, explored boolean, converted int")


REPLAY_TABLES = ["offer_events", "conversion_feed", "contacts", "offer_catalog"]


def input_signature(spark: SparkSession, root: str, names: list[str]) -> tuple:
    """(modification time, bytes) of each input table, read from the file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        out.append((name, fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()))
    return tuple(out)


def replay_trace(inp: Inputs, policies: list[str], seeds: list[int]) -> DataFrame:
    """The replay trace of ``policies`` under each seed (empty when the log has no candidates).

    The kept impressions lie in the shared folder, and the trace over them is
    known for the life of the Spark context, keyed by the tables folder, policies, seeds and the input files' modification times
    and sizes, so the summaries built on one replay do not recompute it and a
    changed input is always replayed again.
    """
    key = (inp.root, tuple(policies), tuple(seeds), input_signature(inp.spark, inp.root, REPLAY_TABLES))
    kept = inp.spark.sparkContext.__dict__.setdefault("_offerlab_replays", {})
    if key not in kept:
        kept[key] = _replay_trace(inp, policies, seeds)
    return kept[key]


def _replay_trace(inp: Inputs, policies: list[str], seeds: list[int]) -> DataFrame:
    try:
        candidates, contexts, params, layers, p_min = replay_inputs(inp, policies, customers=False)
    except NoCandidates:
        return inp.spark.createDataFrame([], TRACE_SCHEMA)
    candidates = candidates.withColumnRenamed("situation", "client_event_id")
    return rp.replay(candidates, rp.situations(contexts), params, inp.catalog, policies, seeds, p_min, neural_layers=layers)


def replay_backtest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Walk-forward replay trace of greedy, UCB-V, UCB1 and LinUCB."""
    return replay_trace(Inputs(spark, root), DETERMINISTIC, [seed])


def stochastic_policy_backtest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Walk-forward replay trace of Thompson sampling and the neural policy.

    Both draw per impression (Beta samples, dropout masks) from keyed random
    numbers; each day has its own network, trained on the feedback matured by then.
    """
    return replay_trace(Inputs(spark, root), STOCHASTIC, [seed])


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run reward, regret, conversion and exploration of the replay backtest."""
    return summ.run_summary(replay_backtest(spark, root))


def arm_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Pulls and share of every offer in every backtest run."""
    inp = Inputs(spark, root)
    return summ.arm_pulls(replay_trace(inp, DETERMINISTIC, [42]), inp.catalog)


def policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of the backtested policies with lift over greedy."""
    return summ.policy_comparison(summ.run_summary(replay_backtest(spark, root)))


def seed_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Spread of each policy's backtest reward and regret over five replay seeds."""
    return summ.seed_sensitivity(replay_trace(Inputs(spark, root), DETERMINISTIC, SEEDS))


def cumulative_curves(spark: SparkSession, root: str) -> DataFrame:
    """Running reward, regret and conversion rate of each run."""
    rounds = replay_backtest(spark, root).drop("event_id", "arm_id", "explored")
    return summ.cumulative_curves(stored(rounds, "rounds"))  # read twice, numbered once


def lift_curve(spark: SparkSession, root: str) -> DataFrame:
    """Running reward of each policy minus greedy's."""
    return summ.lift_curve(cumulative_curves(spark, root))


def curve_downsample(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    """Evenly spaced regret-curve points of each run."""
    return summ.downsample(cumulative_curves(spark, root), points)


def exposure_disparity(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exposure of each segment under the logging-style assignment, with disparity and flag."""
    inp = Inputs(spark, root)
    k, _, _ = assignment(inp.catalog, inp.gates(), F.col("client_event_id"), seed)
    control = F.array(*[F.lit(a.is_control) for a in inp.catalog.arms])
    decided = fair.with_segments(inp.snapshot).select(
        *fair.DIMENSIONS, (~F.element_at(control, k + 1)).alias("offered"))
    return fair.exposure_disparity(decided).select("dimension", "segment", "customers", "exposure", "disparity", "flag")


def offer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each LinUCB-chosen offer within each segment."""
    inp = Inputs(spark, root)
    chosen = linucb_choices(inp, fair.with_segments(inp.contexts()))
    return fair.offer_mix(chosen.withColumnRenamed("chosen_offer", "offer_id").select(*fair.DIMENSIONS, "offer_id")).select(
        "dimension", "segment", "offer_id", "decisions", "share")


def offline_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """The evaluation run as one long report: golden pass rates, policy leaderboard and exposure fairness.

    Rows are (section, item, metric, value); the report is also written as JSON
    lines to a run folder under the shared root.
    """
    from offerlab.plans.golden import golden_evaluation
    from offerlab.session import new_run_dir

    def long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                             for m in metrics])).alias("m")).select("section", "item", "m.*")
    gold = long(golden_evaluation(spark, root), "golden", "category", ["cases", "passed", "pass_rate"])
    board = long(policy_comparison(spark, root), "policy_comparison", "policy", ["total_reward", "lift_pct"])
    expo = exposure_disparity(spark, root).select(
        F.lit("exposure").alias("section"), F.concat_ws("=", "dimension", F.coalesce("segment", F.lit("null"))).alias("item"),
        F.explode(F.array(F.struct(F.lit("exposure").alias("metric"), F.col("exposure").alias("value")),
                          F.struct(F.lit("disparity").alias("metric"), F.col("disparity").alias("value")))).alias("m")
    ).select("section", "item", "m.*")
    report = gold.unionByName(board).unionByName(expo)
    out = f"{new_run_dir(spark, 'offline_evaluation')}/report"
    report.repartition(1).write.mode("overwrite").json(out)
    return spark.read.schema(report.schema).json(out)


def conversion_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """How long conversions take per offer: counts, shares and cumulative shares by delay in days."""
    from offerlab.operators.audits import conversion_delays
    inp = Inputs(spark, root)
    return conversion_delays(inp.t.offer_events, inp.t.conversion_feed, inp.catalog)


def logging_propensity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per logging policy, impressions whose logged propensity breaks the logging rule."""
    from offerlab.operators.audits import propensity_audit
    inp = Inputs(spark, root)
    return propensity_audit(inp.t.offer_events, inp.catalog)


def feature_skew(spark: SparkSession, root: str) -> DataFrame:
    """How far the features served at each impression differ from those stored now."""
    from offerlab.operators import audits
    inp = Inputs(spark, root)
    return audits.feature_skew(inp.t.offer_events, inp.t.impression_contexts, inp.snapshot, inp.catalog)


def offer_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, conversions, reward and conversion rate per offer, for the operations trend view."""
    from offerlab.operators.audits import daily_kpis
    inp = Inputs(spark, root)
    return daily_kpis(inp.t.offer_events, inp.t.conversion_feed, inp.catalog)
