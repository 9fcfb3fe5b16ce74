"""Streaming jobs over file sources.

All jobs run with ``trigger(availableNow=True)``: they process every file
present, in micro-batches, and stop; running them again later picks up only the
new files from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.operators import decisions as dec
from offerlab.operators import drift
from offerlab.operators import policies as pol
from offerlab.operators import requests as req
from offerlab.operators.features import DIM
from offerlab.operators.offers import Catalog
from offerlab.session import exists, new_run_dir, write_text
from offerlab.sources import audit
from offerlab.sources.tables import as_utc

_PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]


#: join state on the executors' disks, written to the checkpoint as changes: it can outgrow their memory
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1500",
    # old state goes with the next input: a batch of its own would read the whole state once more for no rows
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


#: tasks per core for joins of a whole micro-batch, so that one task's share of it stays small
TASKS_PER_CORE = 8


def _join_tasks(spark: SparkSession) -> int:
    return TASKS_PER_CORE * max(spark.sparkContext.defaultParallelism, 1)


def _run(writer, checkpoint: str, spark: SparkSession | None = None, settings: dict[str, str] | None = None) -> None:
    """Start a stream over the files present and wait for it.

    A stream's state is split into as many partitions as shuffles use when it
    first starts, and that count is kept in its checkpoint. It is set here to
    the cluster's default parallelism while the query starts (the running query
    keeps its own copy of the settings), like any further ``settings``; then the
    session's own are restored.
    """
    spark = spark or SparkSession.getActiveSession()
    wanted = {"spark.sql.shuffle.partitions": str(max(spark.sparkContext.defaultParallelism, 1)), **(settings or {})}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    q.awaitTermination()


def _files(spark: SparkSession, schema: T.StructType, folder: str, max_files: int | None) -> DataFrame:
    """A stream of the Parquet files in ``folder``, ``max_files`` per micro-batch or all that are there."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


# ---------------------------------------------------------------- decisions


def decide_stream(spark: SparkSession, source: str, schema: T.StructType, snapshot: DataFrame, median: float,
                  catalog: Catalog, params: pol.Param | None, version: str | None, log_dir: str, checkpoint: str,
                  max_files: int | None = None, decide: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Decide and audit requests as their files arrive.

    Retries (exact copies) are dropped within a micro-batch and, however late they
    come, by comparing with the log's records of the same days; a late request that
    is new gets its decision. Each micro-batch is appended to the audit log under
    its batch id, which makes a replayed batch a no-op. ``decide`` makes records of resolved
    requests; without it, LinUCB with ``params`` decides as ``version``.
    """
    decide = decide or (lambda rows: dec.decision_records(rows, catalog, pol.LinUCB(), params, "linucb", version))
    stream = as_utc(_files(spark, schema, source, max_files))
    # The customer features are fixed when the stream starts: written once to the
    # shared folder and read by every micro-batch instead of being recomputed.
    fixed = f"{new_run_dir(spark, 'stream_features')}/features"
    snapshot.write.mode("overwrite").parquet(fixed)
    snapshot = spark.read.parquet(fixed)

    def batch(df: DataFrame, batch_id: int) -> None:
        valid = req.violations(df.dropDuplicates(["request_id", "requested_at"])).where("valid").drop("valid", "violations")
        resolved = req.resolve(valid, snapshot, median).where(F.col("feature_source") != "not_found")
        if exists(spark, f"{log_dir}/_commits"):
            days = [d for d, in df.select(F.to_date("requested_at")).distinct().collect()]
            known = audit.read(spark, log_dir, dec.RECORD_SCHEMA).where(F.col("log_date").isin(days))
            made = (dec.decision_id(F.col("request_id")) == known["decision_id"]) & (F.col("requested_at") == known["ts"])
            resolved = resolved.join(known.select("decision_id", "ts"), made, "left_anti")
        # The log has a folder per day: a task that decides a short stretch of time writes one or two files, not one per day.
        resolved = resolved.repartitionByRange(_join_tasks(spark), "requested_at")
        audit.append(spark, decide(resolved), log_dir, str(batch_id))

    # No state is kept between batches, so nothing ties the number of tasks to the cores.
    _run(stream.writeStream.foreachBatch(batch), checkpoint, spark, {"spark.sql.shuffle.partitions": str(_join_tasks(spark))})


# ---------------------------------------------------------------- attribution


def attribution_stream(spark: SparkSession, impressions_src: str, conversions_src: str, imp_schema: T.StructType,
                       conv_schema: T.StructType, out: str, checkpoint: str, horizon_days: int = 30,
                       lateness: str = "14 days", max_files: int | None = None) -> None:
    """Join arriving conversions to their impressions within the horizon.

    Both sides carry an event-time watermark ``lateness`` behind, so join state
    older than the horizon plus the lateness is evicted; it lies on disk. Repeated
    deliveries of either side show up as repeated conversions of the result and are
    dropped there, so that no second state holds every impression.
    """
    imps = (_files(spark, imp_schema, impressions_src, max_files)
            .select("event_id", "client_event_id", "offer_id", "propensity",
                    F.col("impression_ts").cast("timestamp").alias("impression_ts"))
            .withWatermark("impression_ts", lateness))
    convs = (_files(spark, conv_schema, conversions_src, max_files)
             .select("conversion_id", F.col("event_id").alias("c_event_id"),
                     F.col("conversion_ts").cast("timestamp").alias("conversion_ts"))
             .withWatermark("conversion_ts", lateness))
    joined = imps.join(convs, F.expr(
        f"c_event_id = event_id AND conversion_ts >= impression_ts AND "
        f"conversion_ts <= impression_ts + INTERVAL {horizon_days} DAYS"))
    # Recomputed, the impression's time carries no watermark: the rows below have one event time, the conversion's.
    impression_ts = F.timestamp_micros(F.unix_micros("impression_ts")).alias("impression_ts")
    rows = joined.select("conversion_id", "event_id", "client_event_id", "offer_id", impression_ts, "conversion_ts",
                         F.datediff(F.to_date("conversion_ts"), F.to_date("impression_ts")).cast("int").alias("delay_days"),
                         "propensity").dropDuplicates(["conversion_id", "conversion_ts"])
    _run(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, spark, STATE_ON_DISK)


# ---------------------------------------------------------------- policy state

STATE_SUMS = ["n", "s", "s2", "ln"] + [f"a{i}{j}" for i, j in _PAIRS] + [f"b{i}" for i in range(DIM)]


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of each batch as one row with their number n."""
    for batch in batches:
        keys = batch.schema.names
        groups = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
        yield from groups.select([*keys, "count_all"]).rename_columns([*keys, "n"]).to_batches()


def policy_state_stream(spark: SparkSession, source: str, schema: T.StructType, contexts: DataFrame, out: str,
                        checkpoint: str, max_files: int | None = None) -> None:
    """Keep per-offer sums current: counts and reward moments, and LinUCB's x x' and r x.

    The aggregation state lives in the checkpoint; every micro-batch writes the
    complete table as a snapshot folder named by its batch id, committed by a
    marker, so a replayed batch rewrites nothing. Equal outcomes of a customer are
    counted before they meet its context, so a customer with much of the log is no
    hot key. The join has more tasks than the state has partitions, because it sorts
    the whole micro-batch while the state has one row per offer.
    """
    stream = _files(spark, schema, source, max_files).select("client_event_id", "offer_id", "converted").mapInArrow(
        counted, "client_event_id string, offer_id string, converted int, n long")
    ctx = contexts.select("client_event_id", F.lit(True).alias("_has"), *[f"x{i}" for i in range(DIM)])
    j = stream.repartition(_join_tasks(spark), "client_event_id").join(ctx, "client_event_id", "left")
    n, r = F.col("n"), F.col("converted").cast("double")
    has = F.coalesce(F.col("_has"), F.lit(False))
    x = [F.when(has, F.col(f"x{i}")).otherwise(F.lit(0.0)) for i in range(DIM)]
    agg = j.groupBy("offer_id").agg(
        F.sum(n).alias("n"), F.sum(n * F.least(F.greatest(r, F.lit(0.0)), F.lit(1.0))).alias("s"),
        F.sum(n * r * r).alias("s2"), F.sum(n * r).alias("sr"), F.sum(n * has.cast("long")).alias("ln"),
        *[F.sum(n * x[i] * x[k]).alias(f"a{i}{k}") for i, k in _PAIRS],
        *[F.sum(n * r * x[i]).alias(f"b{i}") for i in range(DIM)])

    def batch(df: DataFrame, batch_id: int) -> None:
        marker = f"{out}/_commits/{batch_id}"
        if exists(spark, marker):
            return
        df.write.mode("overwrite").parquet(f"{out}/snapshots/batch={batch_id}")
        write_text(spark, marker, str(batch_id))

    _run(agg.writeStream.outputMode("complete").foreachBatch(batch), checkpoint, spark)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def latest_state(spark: SparkSession, out: str, catalog: Catalog) -> DataFrame:
    """The newest committed snapshot as per-offer statistics, offers without feedback included."""
    commits = spark.read.text(f"{out}/_commits").select(F.max(F.col("value").cast("long")).alias("b")).first()["b"]
    snap = spark.read.parquet(f"{out}/snapshots/batch={commits}")
    base = catalog.df.select("offer_id").join(snap, "offer_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    mean, var = pol.moments_from_sums(n, _zero("sr"), _zero("s2"))
    a = F.array(*[_zero(f"a{min(i, k)}{max(i, k)}") + F.lit(1.0 if i == k else 0.0) for i in range(DIM) for k in range(DIM)])
    return base.select("offer_id", n.alias("n"), (F.lit(1.0) + _zero("s")).alias("alpha"),
                       (F.lit(1.0) + n - _zero("s")).alias("beta"), mean.alias("mean"), var.alias("variance"),
                       a.alias("a_matrix"), F.array(*[_zero(f"b{i}") for i in range(DIM)]).alias("b_vector"))


# ---------------------------------------------------------------- reward health

def window_sums(window: int = 500) -> Callable:
    """The state function of one key: keeps its newest ``window`` rewards and sums the window of each new one.

    For ``applyInPandasWithState``, where a key's rows of a micro-batch fit in a task.
    """
    def update(key, batches, state):
        frames = list(batches)
        if not frames:
            return
        new = pd.concat(frames, ignore_index=True).sort_values(["impression_ts", "event_id"])
        recent = np.array(state.get[0] if state.exists else [], dtype=np.int64)
        units = np.concatenate((recent, new["units"].to_numpy(np.int64)))
        running = np.concatenate(([0], np.cumsum(units)))
        ends = np.arange(len(recent), len(units)) + 1
        starts = np.maximum(ends - window, 0)
        state.update((units[-window:].tolist(),))
        yield pd.DataFrame({"key": key[0], "event_id": new["event_id"].to_numpy(), "n": ends - starts,
                            "total": running[ends] - running[starts]})
    return update


def reward_health_stream(spark: SparkSession, source: str, schema: T.StructType, reference: DataFrame, out: str,
                         checkpoint: str, max_files: int | None = None, window: int = 500) -> None:
    """Count-window reward health per offer; the newest rewards per offer are the stream state.

    ``reference`` has one row per offer: (key, ref_mean, ref_std). Each micro-batch is put
    behind the ``window`` newest rewards of the batches before it and its windows are summed
    in blocks, so an offer with many rewards is spread over tasks. Rows and state are folders
    named by the batch id, committed by a marker, so a replayed batch rewrites nothing.
    """
    rows = _files(spark, schema, source, max_files).select(
        F.col("offer_id").alias("key"), "event_id", "impression_ts", drift.money_units(F.col("reward")).alias("units"))
    newest = Window.partitionBy("key").orderBy(F.col("impression_ts").desc(), F.col("event_id").desc())

    def batch(df: DataFrame, batch_id: int) -> None:
        marker = f"{out}/_commits/{batch_id}"
        if exists(spark, marker):
            return
        seen = df.withColumn("new", F.lit(True))
        if exists(spark, f"{out}/_newest/batch={batch_id - 1}"):
            before = spark.read.parquet(f"{out}/_newest/batch={batch_id - 1}")
            seen = seen.unionByName(before.withColumn("new", F.lit(False)))
        summed = drift.count_windows(seen, window).where("new")
        rated = drift.health(summed, reference).withColumnRenamed("key", "offer_id")
        rated.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        (seen.drop("new").withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= window).drop("_place")
         .write.mode("overwrite").parquet(f"{out}/_newest/batch={batch_id}"))
        write_text(spark, marker, str(batch_id))

    _run(rows.writeStream.foreachBatch(batch), checkpoint, spark)
