"""The decision stream on request files made up for the test."""

from pyspark.sql import functions as F

from offerlab.operators.decisions import RECORD_SCHEMA
from offerlab.plans.base import Inputs
from offerlab.plans.policies import linucb_params
from offerlab.session import new_run_dir
from offerlab.sources import audit
from offerlab.sources.tables import stored_schema
from offerlab.streaming import jobs


def test_late_requests_are_decided_and_retries_dropped(spark, tables_dir):
    inp, run = Inputs(spark, tables_dir), new_run_dir(spark, "late_requests")
    schema = stored_schema("decision_requests")

    def arrive(*requests):
        rows = spark.createDataFrame(list(requests), "request_id long, requested_at string, age int")
        full = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in schema.fields])
        full.coalesce(1).write.mode("append").parquet(f"{run}/in")
        jobs.decide_stream(spark, f"{run}/in", schema, inp.snapshot, inp.median, inp.catalog, linucb_params(inp), "v1",
                           f"{run}/audit", f"{run}/checkpoint")

    arrive((1, "2025-03-20 10:00:00", 30), (1, "2025-03-20 10:00:00", 30))
    arrive((2, "2025-03-30 10:00:00", 40), (3, "2025-03-12 10:00:00", 50))  # 3 comes 8 days behind the newest
    arrive((1, "2025-03-20 10:00:00", 30), (4, "2025-01-02 00:00:00", 60))
    log = audit.read(spark, f"{run}/audit", RECORD_SCHEMA)
    assert sorted(r.decision_id for r in log.collect()) == [f"dec_{i:08d}" for i in (1, 2, 3, 4)]


def test_the_log_gets_few_files_however_many_days_arrive(spark, tables_dir):
    inp, run = Inputs(spark, tables_dir), new_run_dir(spark, "many_days")
    schema = stored_schema("decision_requests")
    rows = spark.range(400).select(F.col("id").alias("request_id"), F.lit(30).alias("age"), F.timestamp_seconds(
        F.lit(1741000000) + F.col("id") * 1800).alias("requested_at"))  # every half hour of eight days
    rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in schema.fields]).write.parquet(f"{run}/in")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # as with so many requests that every task has some
    try:
        jobs.decide_stream(spark, f"{run}/in", schema, inp.snapshot, inp.median, inp.catalog, linucb_params(inp), "v1",
                           f"{run}/audit", f"{run}/checkpoint")
    finally:
        spark.conf.unset(key)
    tasks = jobs.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    log = audit.read(spark, f"{run}/audit", RECORD_SCHEMA)
    assert log.count() == 400
    assert len(spark.read.text(f"{run}/audit/data").inputFiles()) <= tasks + 9
