"""Reward windows of a stream equal those of the whole table."""

import datetime as dt

from offerlab.operators import drift
from offerlab.session import new_run_dir
from offerlab.streaming import jobs


def test_reward_windows_reach_back_over_restarts(spark):
    """The rewards are made up for the test."""
    run = new_run_dir(spark, "health_test")
    schema = "offer_id string, event_id string, impression_ts timestamp, reward double"
    rows = [("AB"[i % 3 == 0], f"e{i:04}", dt.datetime(2025, 1, 6) + dt.timedelta(minutes=i), float(i % 7)) for i in range(400)]
    whole = spark.createDataFrame(rows, schema)
    reference = spark.createDataFrame([("A", 3.0, 2.0), ("B", 3.0, 2.0)], "key string, ref_mean double, ref_std double")
    for cut in ((0, 130), (130, 131), (131, 400)):
        spark.createDataFrame(rows[slice(*cut)], schema).write.mode("append").parquet(f"{run}/in")
        jobs.reward_health_stream(spark, f"{run}/in", whole.schema, reference, f"{run}/out", f"{run}/checkpoint", window=60)
    expected = drift.reward_health(whole.withColumnRenamed("offer_id", "key"), reference, 60)
    got = spark.read.parquet(f"{run}/out").drop("batch")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
