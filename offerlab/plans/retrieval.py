"""Policy corpus retrieval and decision explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.functions.reasons import describe
from offerlab.operators import retrieval as rt
from offerlab.operators.semantic import semantic_search
from offerlab.plans.base import Inputs
from offerlab.session import stored


# Markdown files of the corpus with their file names (DuckDB dialect).
CORPUS_SCAN_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS source, text FROM policy_docs WHERE suffix(path, '.md')
"""


def corpus_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every markdown file of the policy corpus, whole, with its file name."""
    return rt.markdown_files(Inputs(spark, root).t.policy_docs)


def chunk_rows(inp: Inputs) -> DataFrame:
    return rt.chunks(rt.markdown_files(inp.t.policy_docs))


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Heading-led chunks of at most 500 characters."""
    return chunk_rows(Inputs(spark, root))


def tfidf_index(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF postings (chunk, term, weight) of the policy corpus."""
    postings, _ = rt.tfidf(chunk_rows(Inputs(spark, root)))
    return postings


def _offer_queries(inp: Inputs) -> DataFrame:
    return inp.t.offer_catalog.select("offer_id", rt.offer_query(F.col("name")).alias("query"))


def retrieve_topk(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three policy chunks most similar to each offer's explanation query."""
    inp = Inputs(spark, root)
    postings, idf = rt.tfidf(chunk_rows(inp))
    q = _offer_queries(inp).withColumnRenamed("offer_id", "query_id")
    return rt.search(q, postings, idf, k).select(F.col("query_id").alias("offer_id"), "rank", "path", "chunk_no", "score")


def semantic_retrieval(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three policy chunks closest in meaning to each offer's explanation query, even without a shared word."""
    inp = Inputs(spark, root)
    postings, idf = rt.tfidf(chunk_rows(inp))
    found = semantic_search(_offer_queries(inp).withColumnRenamed("offer_id", "query_id"), postings, idf, k)
    return found.select(F.col("query_id").alias("offer_id"), "rank", "path", "chunk_no", "score")


def clean_snippets(spark: SparkSession, root: str) -> DataFrame:
    """Plain-prose snippets of every chunk."""
    return rt.snippets(chunk_rows(Inputs(spark, root)))


def explained(inp: Inputs, k: int = 3) -> DataFrame:
    """Audit rows (copies collapsed) with mode, reasons, best policy passage and citations."""
    audit = inp.t.decision_audit.dropDuplicates(["decision_id", "service_instance", "ts"])
    names = inp.catalog.lookup(F.col("arm_id"), "name")
    audit = audit.withColumn("query", rt.offer_query(F.coalesce(names, F.col("arm_name"))))
    chunks = chunk_rows(inp)
    postings, idf = rt.tfidf(chunks)
    queries = audit.select(F.col("query").alias("query_id"), F.col("query")).distinct()
    top = rt.search(queries, postings, idf, k)
    snip = rt.snippets(chunks).join(chunks.select("path", "chunk_no", "source"), ["path", "chunk_no"])
    cites = (top.join(snip, ["path", "chunk_no"])
             .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(
                 "rank", "source", "score", F.col("first_two").alias("text"), "first_sentence"))).alias("_c")))
    cites = stored(cites, "citations")  # few rows, so Spark broadcasts them instead of moving the log by query
    j = audit.join(cites, audit["query"] == cites["query_id"], "left")
    reasons = F.slice(F.transform(F.coalesce("reason_codes", F.array().cast("array<string>")), describe), 1, 4)
    mode = F.when(F.coalesce(F.col("explored"), F.lit(False)), F.lit("exploration")).otherwise(F.lit("exploitation"))
    line = F.coalesce(F.col("_c")[0]["first_sentence"], F.lit(rt.EMPTY))
    citations = F.coalesce(F.transform("_c", lambda c: F.struct(c["source"].alias("source"), c["score"].alias("score"),
                                                                c["text"].alias("text"))),
                           F.array().cast("array<struct<source:string,score:double,text:string>>"))
    out = j.select("decision_id", "service_instance", "ts", "arm_name",
                   F.concat_ws("@", "policy_name", "policy_version").alias("policy_ref"), mode.alias("mode"),
                   "expected_reward", reasons.alias("reasons"), line.alias("policy_line"), citations.alias("citations"))
    answer = F.format_string(
        "Offer %s was chosen by %s in %s mode with expected reward %s. Reasons: %s. Policy: %s",
        F.col("arm_name"), F.col("policy_ref"), F.col("mode"),
        F.coalesce(F.col("expected_reward").cast("string"), F.lit("unknown")),
        F.array_join(F.col("reasons"), "; "), F.col("policy_line"))
    return out.withColumn("answer", answer)


def explain_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Structured explanation of every served decision."""
    return explained(Inputs(spark, root))


def decision_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Text explanation and cited sources of every served decision."""
    e = explained(Inputs(spark, root))
    return e.select("decision_id", "service_instance", "ts", "answer",
                    F.transform("citations", lambda c: c["source"]).alias("sources"))
