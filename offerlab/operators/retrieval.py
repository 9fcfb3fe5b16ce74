"""Policy-text retrieval: chunking, TF-IDF postings, top-k search and snippets.

The index is a postings table (chunk, term, weight). A search joins query terms
to postings on the term and sums weight products per chunk, which is the cosine
of two unit vectors. Tokenising follows the usual scikit-learn defaults: Unicode
lower-casing, tokens of two or more word characters, unigrams and bigrams, and a
smoothed idf ln((1 + N) / (1 + df)) + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlab.session import stored

MAX_CHARS = 500
TOKEN = r"(?U)\b\w\w+\b"
EMPTY = "—"


def markdown_files(docs: DataFrame) -> DataFrame:
    """Rows whose path ends in '.md' (case-sensitive), with ``source`` the file name."""
    return docs.where(F.col("path").endswith(".md")).select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("source"), "text")


def _blank(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\s", "") == ""


def chunks(files: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Heading-led chunks of at most ``max_chars`` code points, numbered per file.

    Line ends are normalised to LF, the text is split before every line that
    starts with '#', blocks are trimmed and cut every ``max_chars`` characters,
    and blank pieces are dropped. All of it happens inside each file's row.
    """
    text = F.regexp_replace(F.col("text"), r"\r\n|\r", "\n")
    blocks = F.split(text, r"\n(?=#)")
    trimmed = F.transform(blocks, lambda b: F.regexp_replace(b, r"(?U)^\s+|\s+$", ""))

    def pieces(b: Column) -> Column:
        n = F.ceil(F.length(b) / F.lit(max_chars)).cast("int")
        return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1),
                                         lambda i: F.substring(b, i * max_chars + 1, max_chars))
                      ).otherwise(F.array().cast("array<string>"))
    flat = F.filter(F.flatten(F.transform(trimmed, pieces)), lambda p: ~_blank(p))
    return files.select("path", "source", F.posexplode(flat).alias("chunk_no", "chunk")).select(
        "path", "source", F.col("chunk_no").cast("int").alias("chunk_no"), "chunk")


def terms(text: Column) -> Column:
    """Unigram and bigram terms of ``text`` as an array, in order."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    bigrams = F.when(F.size(toks) >= 2, F.transform(F.sequence(F.lit(1), F.size(toks) - 1),
                                                     lambda i: F.concat(toks[i - 1], F.lit(" "), toks[i]))
                     ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)


def term_counts(docs: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    return (docs.select(*keys, F.explode(terms(F.col(text_col))).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")))


def document_frequency(tf: DataFrame, n_docs: int) -> DataFrame:
    """idf of every term of the corpus."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def normalised(tf: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """tf * idf divided by the document's Euclidean norm."""
    w = tf.join(idf, "term").withColumn("_raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*keys)))
    return w.select(*keys, "term", (F.col("_raw") / norm).alias("weight"))


def tfidf(chunk_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postings, idf) of a chunk table.

    Term counts and idf are read several times, so they are written once.
    """
    n = chunk_rows.count()
    tf = stored(term_counts(chunk_rows, ["path", "chunk_no"], "chunk"), "term_counts")
    idf = stored(document_frequency(tf, n), "idf")
    return normalised(tf, idf, ["path", "chunk_no"]), idf


def search(queries: DataFrame, postings: DataFrame, idf: DataFrame, k: int = 3) -> DataFrame:
    """Top-k chunks per ``query_id`` by cosine (score > 0), ties by path then chunk_no.

    Query terms outside the vocabulary are dropped before the query is
    normalised. Query vectors are small, so they are joined to the postings on
    the term; the postings are never replicated.
    """
    qtf = term_counts(queries, ["query_id"], "query")
    qw = normalised(qtf.join(idf.select("term"), "term", "left_semi"), idf, ["query_id"])
    scores = (qw.withColumnRenamed("weight", "_wq").join(postings, "term")
              .groupBy("query_id", "path", "chunk_no").agg(F.sum(F.col("_wq") * F.col("weight")).alias("_s"))
              .where(F.col("_s") > 0))
    w = Window.partitionBy("query_id").orderBy(F.col("_s").desc(), F.col("path"), F.col("chunk_no"))
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "path", "chunk_no",
                    F.round("_s", 4).alias("score"), F.col("_s").alias("raw_score")))


def offer_query(name: Column) -> Column:
    """The explanation query of an offer."""
    return F.concat(F.lit("offer "), name, F.lit(" eligibility margin suitability"))


def clean_text(chunk: Column) -> Column:
    """Markdown marks removed: backticks, line-leading '#', '>', '-', '*' and space, then '*'; spaces collapsed."""
    t = F.regexp_replace(chunk, "`", "")
    t = F.regexp_replace(t, r"(?mdU)^[#>\-*\s]+", "")
    t = F.regexp_replace(t, r"\*", "")
    return F.regexp_replace(F.regexp_replace(t, r"(?U)\s+", " "), r"^ | $", "")


def snippets(chunk_rows: DataFrame) -> DataFrame:
    """clean_text, first sentence and first two sentences ('—' when empty) of every chunk."""
    c = clean_text(F.col("chunk"))
    s = F.split(F.col("clean_text"), r"(?U)(?<=[.!?])\s+")
    first = F.coalesce(s[0], F.lit(""))
    two = F.array_join(F.slice(s, 1, 2), " ")
    return chunk_rows.select("path", "chunk_no", c.alias("clean_text")).select(
        "path", "chunk_no", "clean_text",
        F.when(first == "", F.lit(EMPTY)).otherwise(first).alias("first_sentence"),
        F.when(two == "", F.lit(EMPTY)).otherwise(two).alias("first_two"))
