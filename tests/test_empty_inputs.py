"""Jobs on a log with no impressions after the cutoff and none the replay can use."""

import os

from offerlab.plans import evaluation, policies

TABLES = ["contacts", "offer_catalog", "conversion_feed", "decision_requests", "decision_audit", "golden_case_lines",
          "policy_docs"]


def test_empty_log(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = str(tmp_path / "tables")
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    spark.read.parquet(f"{src}/offer_events.parquet").where("impression_ts < '2025-01-01'") \
        .write.parquet(f"{root}/offer_events.parquet")
    rows = {r.policy: r for r in policies.holdout_policy_value(spark, root).collect()}
    assert set(rows) == {"linucb", "greedy"}
    assert all((r.test_rows, r.matches, r.ips, r.snips) == (0, 0, 0.0, 0.0) for r in rows.values())
    assert evaluation.replay_backtest(spark, root).count() == 0
    assert evaluation.run_summary(spark, root).count() == 0
    assert policies.linucb_decide(spark, root).count() > 0
