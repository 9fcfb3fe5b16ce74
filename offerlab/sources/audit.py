"""The decision audit log: JSON lines partitioned by day, exactly once per batch.

Each append writes under ``log_date=<day>/batch_id=<id>/attempt=<uuid>`` and
then records ``<id> -> <uuid>`` as a commit marker. A batch whose marker exists
is skipped, so re-running it appends nothing; an attempt that died before its
marker stays invisible to readers. Nothing already written is rewritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.session import exists, write_text
from offerlab.sources.tables import logical_schema

AUDIT_SCHEMA = logical_schema("decision_audit")
# Microsecond timestamps with an explicit offset, so lines round-trip exactly.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append(spark: SparkSession, records: DataFrame, log_dir: str, batch_id: str) -> bool:
    """Append ``records`` as batch ``batch_id``; False if that batch was already committed."""
    marker = f"{log_dir}/_commits/{batch_id}"
    if exists(spark, marker):
        return False
    attempt = uuid.uuid4().hex
    (records.withColumn("log_date", F.to_date("ts"))
     .withColumn("batch_id", F.lit(str(batch_id))).withColumn("attempt", F.lit(attempt))
     .write.mode("append").option("timestampFormat", TS_FORMAT)
     .partitionBy("log_date", "batch_id", "attempt").json(f"{log_dir}/data"))
    write_text(spark, marker, attempt)
    return True


def commits(spark: SparkSession, log_dir: str) -> DataFrame:
    """The committed batches: batch_id and attempt."""
    return (spark.read.text(f"{log_dir}/_commits")
            .select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("batch_id"), F.col("value").alias("attempt")))


def committed(spark: SparkSession, log_dir: str, schema: T.StructType = AUDIT_SCHEMA) -> DataFrame:
    """All committed records under ``schema``, archived ones included, plus log_date, batch_id and attempt."""
    full = T.StructType(schema.fields + [T.StructField("log_date", T.DateType()), T.StructField("batch_id", T.StringType()),
                                         T.StructField("attempt", T.StringType())])
    data = spark.read.schema(full).option("timestampFormat", TS_FORMAT).json(f"{log_dir}/data")
    return data.join(commits(spark, log_dir), ["batch_id", "attempt"], "left_semi").select(full.fieldNames())


def manifests(spark: SparkSession, log_dir: str) -> list[dict]:
    """The retention runs recorded for a log, oldest first."""
    if not exists(spark, f"{log_dir}/_retention"):
        return []
    return sorted((json.loads(r[0]) for r in spark.read.text(f"{log_dir}/_retention").collect()), key=lambda m: m["step"])


def archived(spark: SparkSession, log_dir: str, rows: DataFrame, runs: list[dict]) -> DataFrame:
    """``rows`` of the log (with log_date and attempt) with ``gone``: whether the last of ``runs`` left them in the archive."""
    if not runs:
        return rows.withColumn("gone", F.lit(False))
    covered = spark.read.parquet(f"{log_dir}/archive/{runs[-1]['folder']}/attempts").withColumn("covered", F.lit(True))
    gone = (F.col("log_date") < F.lit(runs[-1]["before"]).cast("date")) & F.coalesce("covered", F.lit(False))
    return rows.join(covered, "attempt", "left").withColumn("gone", gone).drop("covered")


def read(spark: SparkSession, log_dir: str, schema: T.StructType = AUDIT_SCHEMA) -> DataFrame:
    """Committed records under ``schema`` plus ``log_date``, without those that retention has archived."""
    rows = committed(spark, log_dir, schema)
    return archived(spark, log_dir, rows, manifests(spark, log_dir)).where("not gone").select(*schema.fieldNames(), "log_date")
