"""Reading of the corpus tables and writing of intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlab.session import prepare, stored

__all__ = ["corpus_table", "stored"]


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``, in a session with this package on its executors."""
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")
