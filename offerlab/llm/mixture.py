"""Mixing of sources to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from offerlab.functions.ordering import ordered_index
from offerlab.llm.store import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS, LEVELS = 10, 5


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target of each source: ``share`` of all words, dealt by weight, at most ``most`` times the source's size.

    ``sizes`` has source and size. Sources take the weights in turn by code point, null
    last. What a source cannot take is dealt again by weight among the others.
    """
    deck = F.array(*[F.lit(float(w)) for w in weights])
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    start = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce(F.left("source", F.lit(2)), F.lit("")))
    totals = stored(ordered_index(totals, [], [F.col("source").asc_nulls_last()], start, "place")
                    .withColumn("weight", F.get(deck, (F.col("place") % len(weights)).cast("int")))
                    .withColumn("limit", F.col("source_size") * float(most)), "source_weights")
    budget, rate, filled = None, 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * rate
        row = totals.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("filled"),
                         F.sum(F.when(full, F.col("limit")).otherwise(0.0)).alias("given"),
                         F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        budget = (row["all"] or 0) * share
        if not row["weights"] or row["filled"] == filled:
            break
        filled, rate = row["filled"], (budget - row["given"]) / row["weights"]
    return totals.select("source", "source_size", F.least("limit", F.col("weight") * rate).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """How often each document enters a mix in which every source's words meet its target.

    Returns per document: id, size (words), source, source_size, target, copies and taken
    (copies times size). A source gives whole passes over its documents and then those
    whose hash lies below a threshold. The threshold comes from sums of words per hash
    bucket; only the bucket that holds the budget's edge is split further, so nothing is
    sorted. The hash depends on id, text and seed alone, so reruns agree and rows equal
    in both stay together. Null and empty texts have size 0; a null source is a source.
    """
    top = 1 << (LEVEL_BITS * LEVELS)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - LEVEL_BITS * LEVELS)
    sized = stored(docs.select(F.col(id_col), F.col(source_col).alias("source"), draw.alias("draw"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "sized_documents")
    edge = (source_targets(sized, weights, share, most)
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumn("low", F.lit(0).cast("long")))
    width = top
    for level in range(LEVELS):  # [low, low + width) holds the edge of each source's budget, left is what low still lacks
        width >>= LEVEL_BITS
        edge = stored(edge, f"edges_{level}")
        inside = (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("low") + (width << LEVEL_BITS))
        sums = (sized.join(edge.select(F.col("source").alias("s"), "low"), F.col("source").eqNullSafe(F.col("s")))
                .where(inside).groupBy("source", (F.col("draw") - F.col("draw") % width).alias("start"))
                .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(W.partitionBy("source").orderBy("start"))
        found = (sums.withColumn("upto", upto).join(edge.select(F.col("source").alias("s"), "left"),
                                                    F.col("source").eqNullSafe(F.col("s")))
                 .groupBy("source").agg(F.min(F.when(F.col("upto") > F.col("left"),
                                                     F.struct("start", (F.col("upto") - F.col("words")).alias("before"), "words")))
                                        .alias("at")).select(F.col("source").alias("s"), "at"))
        edge = (edge.join(found, F.col("source").eqNullSafe(F.col("s")), "left")
                .withColumn("left", F.col("left") - F.coalesce("at.before", F.lit(0)))
                .withColumn("low", F.coalesce("at.start", "low")).withColumn("words", F.coalesce("at.words", F.lit(0)))
                .drop("s", "at"))
    # the last bucket, a document or a few of one hash, goes in if that brings the source nearer to its target
    edge = edge.withColumn("low", F.col("low") + F.when(2 * F.col("left") > F.col("words"), 1).otherwise(0))
    edge = stored(edge.select(F.col("source").alias("s"), "source_size", "target", "passes", "low"), "thresholds")
    copies = F.col("passes") + F.when((F.col("draw") < F.col("low")) & (F.col("passes") < most), 1).otherwise(0)
    return (sized.join(edge, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies)
            .select(id_col, "size", "source", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: 150% of the corpus, sources weighted 5, 2, 1 in turn, no document more than twice."""
    return (mix_sources(corpus_table(spark, tables_dir, "documents"), [5, 2, 1], 1.5)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))
