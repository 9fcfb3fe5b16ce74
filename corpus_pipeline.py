"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept, with the same columns, and the
folder of the other tables. Every result is written before the next stage reads it. Lists of
documents grow with the corpus, so they are merged with it and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm.contamination import find_leaks
from offerlab.llm.lines import drop_recurring_lines
from offerlab.llm.mixture import mix_sources
from offerlab.llm.simhash import simhash_groups
from offerlab.llm.store import corpus_table, stored
from offerlab.llm.toxicity import toxicity_scores


def keyed(docs: DataFrame) -> DataFrame:
    """Add row_key, equal only for rows of the same id, text and source: ids may be missing or repeat."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text", "source"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return toxicity_scores(rows, corpus_table(spark, tables_dir, "labels")).where("predicted = 0").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many different documents share."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of lowest id, of each SimHash group."""
    rows = keyed(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    groups = simhash_groups(rows.select(order.alias("row"), "text"), id_col="row")
    copies = groups.where("row.row_key <> component_id.row_key").select("row.row_key").distinct()
    kept = rows.join(stored(copies, "copies").hint("merge"), "row_key", "left_anti")
    return kept.dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = keyed(docs)
    leaks = find_leaks(rows, corpus_table(spark, tables_dir, "benchmark"), id_col="row_key").select("row_key").distinct()
    return rows.join(stored(leaks, "leaking_documents").hint("merge"), "row_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix, with copies: how often each is used."""
    rows = keyed(docs.drop("size", "copies"))
    taken = mix_sources(rows, [5, 2, 1], 1.5, id_col="row_key").where("copies > 0").select("row_key", "size", "copies").distinct()
    return rows.join(stored(taken, "mix").hint("merge"), "row_key").drop("row_key")


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_boilerplate), ("simhash_near_dedup", drop_near_copies),
          ("benchmark_decontamination", drop_benchmark_leaks), ("source_mix", mix)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
