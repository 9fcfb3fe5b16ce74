"""Removal of lines whose template recurs across documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerlab.llm.contamination import mixed
from offerlab.llm.simhash import BITS, HASHES_AT_ONCE, fingerprint_groups
from offerlab.llm.store import corpus_table, stored

LEADING_TOKENS, COPY_BITS = 3, 4


def content_print(text: str | None) -> int:
    """SimHash of a text as a signed 64-bit number, each word counting with what follows it, 16 bytes in all."""
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").lower() + bytes(16), np.uint8)
    starts = np.flatnonzero((data[1:] > 32) & (data[:-1] <= 32)) + 1
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        at = starts[i:i + HASHES_AT_ONCE]
        hashes = mixed(mixed(eight[at].view(np.uint64)[:, 0]) + eight[at + 8].view(np.uint64)[:, 0])
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def recurring(rows: DataFrame, key: str, source: str, min_docs: int) -> DataFrame:
    """Values of ``key`` that occur with at least ``min_docs`` values of ``source``."""
    return (rows.select(key, source).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("sources"))
            .where(F.col("sources") >= min_docs).select(key))


def line_templates(seen: DataFrame, min_docs: int) -> DataFrame:
    """Template of each kind of line, as (kind, template); kinds that follow none are left out.

    ``seen`` has kind (a number for each different line), leaf, tokens and group (of
    documents). A token behind the leading ones is fixed if ``min_docs`` groups have it in
    this place of this leaf; the others are variable fields. A template may have one field,
    or one for every four tokens, and must have as many fixed tokens behind the leading ones.
    """
    tail = F.posexplode(F.expr(f"slice(tokens, {LEADING_TOKENS + 1}, size(tokens))")).alias("place", "token")
    word = F.xxhash64("leaf", "place", "token").alias("word")
    fixed = stored(recurring(seen.select("leaf", "group", tail).select(word, "group"), "word", "group", min_docs), "fixed_tokens")
    kinds = seen.select("kind", "leaf", F.size("tokens").alias("size"), "tokens").dropDuplicates(["kind"])
    known = (kinds.select("kind", "leaf", tail).select("kind", word).join(fixed, "word", "left_semi")
             .groupBy("kind").agg(F.bit_xor("word").alias("words"), F.count(F.lit(1)).alias("fixed")))
    fields = F.greatest(F.col("size") - LEADING_TOKENS, F.lit(0)) - F.coalesce("fixed", F.lit(0))
    allowed = (fields == 0) | ((fields <= F.greatest(F.lit(1), F.floor(F.col("size") / 4))) & (fields <= F.col("fixed")))
    return kinds.join(known, "kind", "left").where(allowed).select("kind", F.xxhash64("leaf", "words").alias("template"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose template occurs in at least ``min_docs`` different documents.

    Adds n_lines and n_dropped; the remaining lines stay as they are. A tree of fixed depth
    sorts lines by token count and leading tokens, tokens with a digit being variable; within
    a leaf that recurs, ``line_templates`` learns which other tokens vary. Copies of
    a document do not make its lines recur: exact and near copies, by the SimHash of
    the whole text, count as one document, however many there are. Blank lines stay. Null and empty texts pass
    unchanged, with no line dropped. Rows equal in id and text are treated alike.
    """
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    docs = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    line = F.split("text", "\n")
    even = lambda x: F.btrim(F.when(F.contains(x, F.lit("  ")) | F.contains(x, F.lit("\t")), F.regexp_replace(x, r"\s+", " ")).otherwise(x))
    masked = lambda x: F.when(x.rlike(r"\d"), F.regexp_replace(x, r"\S*\d\S*", "<*>")).otherwise(x)  # most lines have none
    spaces = lambda x: F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit("")))
    leaf = lambda x: F.xxhash64(spaces(x), masked(F.substring_index(x, " ", LEADING_TOKENS)))
    code = pandas_udf(lambda texts: pd.Series([content_print(t) for t in texts], dtype="int64"), "long")
    texts = docs.where("text <> ''").select(F.col("doc").alias("id"), "text", F.xxhash64("text").alias("print"))
    leaves = texts.select("print", F.explode(F.array_distinct(F.transform(F.transform(line, even), leaf))).alias("leaf"))
    common = stored(recurring(leaves, "leaf", "print", min_docs), "leaves")
    # the fingerprint is a column of the whole document, so its text goes to Python once, not with every line
    lines = (texts.withColumn("fingerprint", code("text"))
             .select("id", "print", "fingerprint", F.posexplode(line).alias("at", "line"))
             .select("id", "print", "fingerprint", "at", even(F.col("line")).alias("line")).where("line <> ''")
             .withColumn("leaf", leaf(F.col("line"))))
    lines = stored(lines.join(common, "leaf").withColumn("tokens", F.split(masked(F.col("line")), " ")).drop("line")
                   .withColumn("kind", F.xxhash64("leaf", "tokens")), "lines")
    copies = stored(fingerprint_groups(stored(lines.select("fingerprint").distinct(), "fingerprints"), COPY_BITS), "copies")
    seen = stored(lines.select("kind", "leaf", "tokens", "fingerprint").dropDuplicates(["kind", "fingerprint"])
                  .join(copies, "fingerprint").dropDuplicates(["kind", "group"]).drop("fingerprint"), "line_kinds")
    kinds = stored(line_templates(seen, min_docs), "templates")
    common = recurring(seen.join(kinds, "kind").select("template", "group"), "template", "group", min_docs)
    gone = stored(kinds.join(common, "template", "left_semi").select("kind"), "recurring_kinds")
    drops = stored(lines.select("id", "print", "at", "kind").join(gone, "kind", "left_semi")
                   .groupBy("id", "print").agg(F.collect_set("at").alias("drops")), "drops")
    same = F.col("doc").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("print"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), "drops")
    text = F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(line, i)), "\n"))
    # the list of dropped lines grows with the corpus, so it is never broadcast
    return docs.join(drops.hint("merge"), same, "left").select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
        F.when(F.col("text") != "", F.size(line)).otherwise(0).alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many others share."""
    return (drop_recurring_lines(corpus_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", "text"))
