"""Joins of a long log with a short table."""

from pyspark.sql import functions as F

from offerlab.session import hashed_joins


def test_a_long_log_is_not_sorted_to_join_a_short_table(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = spark.range(5000).select(F.col("id").cast("string").alias("k"))
        joined = log.join(spark.range(50).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v")), "k", "left")
        with hashed_joins(spark):
            assert sum(r.v or 0 for r in joined.collect()) == 50
        final = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in final and "Sort " not in final
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", None) in (None, "0b", "0")
