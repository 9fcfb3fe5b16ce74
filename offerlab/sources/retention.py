"""Retention of the decision audit log: an archive without customer keys for the days that have expired.

The log is partitioned by day, so a day expires as a whole and nothing that stays is
rewritten. A run copies the expired days, without their customer keys, into a fresh
archive folder and then records one manifest. Until that single write, readers see the
log as it was; from then on they skip the archived rows. A run that stops before it
leaves only an unlisted folder, and its repeat starts afresh.

The library deletes nothing: ``expired_folders`` lists what the log's owner may delete.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.session import write_text
from offerlab.sources import audit


def apply_retention(spark: SparkSession, log_dir: str, run_date: dt.date | str, months: int = 12) -> bool:
    """Archive the decisions of the days more than ``months`` calendar months before ``run_date``.

    False if there was nothing to do. A later run with an earlier date archives nothing
    back. Decisions that were appended for a day after it was archived stay in the active
    log until the next run. Of two runs at once, the second to finish fails.
    """
    before = spark.range(1).select(F.add_months(F.lit(str(run_date)).cast("date"), -months)).first()[0].isoformat()
    runs = audit.manifests(spark, log_dir)
    before = max([before, *(m["before"] for m in runs)])
    rows = audit.archived(spark, log_dir, audit.committed(spark, log_dir), runs)
    expired = rows.where((F.col("log_date") < F.lit(before).cast("date")) & ~F.col("gone")).drop("gone")
    if expired.isEmpty():
        return False
    folder = uuid.uuid4().hex
    attempts = audit.commits(spark, log_dir).select("attempt")
    attempts.write.parquet(f"{log_dir}/archive/{folder}/attempts")
    # a batch committed meanwhile is not in the list, so it waits for the next run as a whole
    listed = spark.read.parquet(f"{log_dir}/archive/{folder}/attempts")
    (expired.join(listed, "attempt", "left_semi").withColumn("client_event_id", F.lit(None).cast("string"))
     .drop("batch_id", "attempt").write.parquet(f"{log_dir}/archive/{folder}/decisions"))
    manifest = {"step": len(runs), "before": before, "folder": folder}
    write_text(spark, f"{log_dir}/_retention/{len(runs):08d}.json", json.dumps(manifest), overwrite=False)
    return True


def read_archive(spark: SparkSession, log_dir: str) -> DataFrame:
    """The archived decisions, all without their customer key."""
    folders = [f"{log_dir}/archive/{m['folder']}/decisions" for m in audit.manifests(spark, log_dir)]
    columns = [*audit.AUDIT_SCHEMA.fieldNames(), "log_date"]
    if not folders:
        return spark.createDataFrame([], audit.AUDIT_SCHEMA).withColumn("log_date", F.to_date("ts"))
    return spark.read.parquet(*folders).select(columns)


def expired_folders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Folders of the log (log_date, batch_id, attempt) that only hold archived decisions, customer keys included."""
    rows = audit.archived(spark, log_dir, audit.committed(spark, log_dir), audit.manifests(spark, log_dir))
    return rows.where("gone").select("log_date", "batch_id", "attempt").distinct()
