"""Dealing of documents into shards of equal size."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.functions.ordering import ordered_index
from offerlab.llm.store import corpus_table, stored

MOST_ITEMS = 1 << 16  # groups, and bundles of smaller groups, that are scheduled one by one
SLOT_BUCKETS = 4096


def longest_first(sizes: Iterable[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of every item of (size, key): largest first, each to the shard with the least so far; ties by key and shard."""
    loads = [(0, shard) for shard in range(shards)]
    places = {}
    for size, key in sorted(sizes, key=lambda item: (-item[0], item[1])):
        load, shard = loads[0]
        places[key] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return places


def balanced_shards(docs: DataFrame, shards: int = 16, carry: Sequence[str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal size, equal texts together.

    Returns one row per row of ``docs``: the columns ``carry`` (all by default), size (UTF-8
    bytes of the text, plus one), shard and slot, a gapless number within the shard from 0.
    Carried columns named size, shard or slot are replaced. A null text counts as an empty
    one. Without rows the result is empty.

    Groups that hold at least one part in ``MOST_ITEMS`` of all bytes are scheduled on their
    own; the smaller ones are bundled by hash, so the schedule has at most twice as many
    items, however many groups there are. A shard exceeds another by one such part at most,
    unless a single group is larger than a shard's share. Reruns agree.
    """
    docs = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    carried = [c for c in carry or docs.columns if c not in ("size", "shard", "slot")]
    rows = stored(docs.select(F.struct(*carried).alias("row"), F.xxhash64(text_col).alias("group"),
                              F.xxhash64(id_col, text_col).alias("draw"),
                              (F.octet_length(text_col) + 1).cast("long").alias("size")), "sized_documents")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "text_groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * MOST_ITEMS >= total
    bundle = F.pmod("group", F.lit(MOST_ITEMS))
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))
    places = longest_first(((r["size"], (r["large"], r["item"])) for r in items.toLocalIterator()), shards)
    schedule = rows.sparkSession.createDataFrame([(*key, shard) for key, shard in places.items()],
                                                 "large boolean, item long, shard int")
    own = schedule.where("large").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    shared = schedule.where("not large").select(F.col("item").alias("bundle"), F.col("shard").alias("shared"))
    # at most MOST_ITEMS rows in either table
    dealt = (rows.withColumn("bundle", bundle).join(F.broadcast(own), "group", "left")
             .join(F.broadcast(shared), "bundle", "left").select("row", "size", "draw", F.coalesce("own", "shared").alias("shard")))
    slots = ordered_index(dealt, ["shard"], ["draw"], F.pmod("draw", F.lit(SLOT_BUCKETS)), "slot")
    return slots.select("row.*", "size", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all columns of ``docs`` with their slot, as Parquet in one folder shard=N for each shard."""
    (balanced_shards(docs, shards, id_col=id_col, text_col=text_col).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, by bytes."""
    docs = corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return balanced_shards(docs, carry=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
