"""Session settings and the shared folder jobs write into."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Timestamps in the tables are UTC instants, so the session zone is UTC; AQE
    re-plans joins and coalesces small shuffles at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (as ``--py-files`` would), once per context.

    The archive is built in memory and written to the shared folder, so every
    executor can fetch it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_offerlab_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{new_run_dir(spark, 'pyfiles')}/offerlab.zip"
    write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    sc._offerlab_shipped = True


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local-mode
    session without it gets a private folder, so tests run anywhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="offerlab-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/offerlab/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later reads then repeat no work, a lost executor costs one read, and Spark knows
    the table's real size when it chooses a join. ``compression`` "zstd" suits a long log: it
    takes less disk, but makes a table look smaller than it is in memory.
    """
    path = f"{new_run_dir(df.sparkSession, 'tables')}/{name}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def hashed_joins(spark: SparkSession) -> Iterator[None]:
    """Within it, a join of two shuffled tables hashes the smaller one if each task's part of it is small.

    Sorting a long log on both sides of every join takes time, memory and, past that, disk.
    """
    key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "64m")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_bytes(spark: SparkSession, path: str, data: bytes, overwrite: bool = True) -> None:
    """Write one small file through Hadoop, so any shared file system works; fails on an existing one if told to keep it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, overwrite)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write one small text file (a manifest or metadata)."""
    write_bytes(spark, path, text.encode("utf-8"), overwrite)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())


__all__ = ["prepare", "shared_root", "new_run_dir", "stored", "hashed_joins", "exists", "write_bytes", "write_text", "read_text"]
