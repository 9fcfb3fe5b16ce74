"""Registered states, hold-out value by segment and large catalogs."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlab.operators import features as feat
from offerlab.operators import policies as pol
from offerlab.operators.offers import Catalog, eligible_pairs
from offerlab.plans import  policies
from offerlab.plans.base import Inputs
from offerlab.session import new_run_dir


def test_state_and_hash_do_not_depend_on_the_layout(spark, tables_dir):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append([policies.policy_training(spark, tables_dir).orderBy("offer_id").collect(),
                      policies.policy_training_all(spark, tables_dir).orderBy("policy_name", "offer_id").collect()])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_all_policies_under_one_version(spark, tables_dir):
    registry = new_run_dir(spark, "registry_test")
    rows = policies.policy_training_all(spark, tables_dir, registry=registry).collect()
    assert len({r.state_hash for r in rows}) == 1 and len(rows) == 5 * 7
    with pytest.raises(FileExistsError):
        policies.policy_training_all(spark, tables_dir, "2025-02-06 00:00:00", registry=registry)
    beta = {r.offer_id: r for r in policies.beta_posterior(spark, tables_dir).collect()}
    for r in policies.load_policy(spark, registry, "v1", "thompson").collect():
        b = beta[r.offer_id]
        assert (r.n, r.alpha, r.beta, r.a_matrix) == (b.n, b.alpha, b.beta, None) and r.estimate == pytest.approx(b.estimate)


def test_a_later_job_scores_from_the_registry(spark, tables_dir):
    registry = new_run_dir(spark, "registry_test")
    policies.policy_training(spark, tables_dir, version="spring", registry=registry)
    inp = Inputs(spark, tables_dir)
    later = policies.score_version(inp, registry, "spring", inp.contexts()).select("client_event_id", "offer_id")
    assert later.exceptAll(policies.linucb_decide(spark, tables_dir).select("client_event_id", "offer_id")).isEmpty()


def test_value_by_segment_adds_up_and_matches_pandas(spark, tables_dir):
    out = policies.ips_by_segment(spark, tables_dir).toPandas()
    total = out[out.dimension == "all"].set_index("policy")
    for _, part in out.groupby("dimension"):
        sums = part.groupby("policy")[["test_rows", "matches"]].sum()
        pd.testing.assert_frame_equal(sums, total[["test_rows", "matches"]].sort_index(), check_names=False)
    inp = Inputs(spark, tables_dir)
    ev = inp.t.offer_events.toPandas().drop_duplicates("event_id")
    ev = ev[(ev.impression_ts > dt.datetime(2025, 3, 6)) & ev.offer_id.isin(inp.catalog.ids) & (ev.propensity > 0)]
    ctx = inp.t.impression_contexts.toPandas().drop_duplicates("event_id")
    ev = ev.merge(ctx, on="event_id").merge(inp.t.conversion_feed.toPandas()[["event_id", "conversion_ts"]], on="event_id", how="left")
    inside = (ev.conversion_ts >= ev.impression_ts) & (ev.conversion_ts <= ev.impression_ts + pd.Timedelta(days=30))
    ev = ev.assign(hit=inside).groupby("event_id").agg(hit=("hit", "max"), offer=("offer_id", "first"), p=("propensity", "first"),
                                                      age=("age", "first"), default=("default", "first"), loan=("loan", "first"))
    margin = {a.offer_id: a.margin for a in inp.catalog.arms}
    reward = ev.hit * ev.offer.map(margin)
    assert (total.test_rows == len(ev)).all() and total.log_value.iloc[0] == pytest.approx(reward.mean(), abs=6e-4)
    robust = policies.doubly_robust_value(spark, tables_dir).toPandas().set_index("policy")
    assert (robust.test_rows == len(ev)).all() and robust.log_value.to_numpy() == pytest.approx(reward.mean())
    # greedy needs no context beyond the gates
    est = {o: r["estimate"] for o, r in inp.arm_statistics(contextual=False).items()}
    order = sorted(inp.catalog.arms, key=lambda a: (-est[a.offer_id] * a.margin, a.arm_order))
    yes = lambda v: isinstance(v, str) and v.strip(" \t\r\n").lower() == "yes"

    def choice(r):
        return next(a.offer_id for a in order if a.is_control or not (
            a.requires_no_default and yes(r.default) or a.requires_no_loan and yes(r.loan)
            or a.min_age is not None and (40 if pd.isna(r.age) else r.age) < a.min_age))

    match = ev.apply(choice, axis=1) == ev.offer
    assert total.matches["greedy"] == match.sum()
    assert total.ips["greedy"] == pytest.approx((reward / ev.p)[match].sum() / len(ev), abs=6e-4)


def test_catalog_of_300_offers(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    rows = inp.t.offer_catalog.where("category <> 'control'").limit(1)
    large = Catalog.from_df(rows.select(F.explode(F.sequence(F.lit(1), F.lit(300))).alias("i"), "*")
                            .withColumn("offer_id", F.format_string("o%03d", "i")).withColumn("arm_order", F.col("i")).drop("i"))
    few = inp.contexts().where("coalesce(`default`, 'no') <> 'yes' and coalesce(loan, 'no') <> 'yes' and age > 30").limit(5)
    assert eligible_pairs(few, large, ["client_event_id"]).count() == 5 * 300
