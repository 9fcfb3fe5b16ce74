"""URL filtering by host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm.store import corpus_table, stored

#: host, path and verdict of each rule
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty for null or text without ``://``."""
    rest = f"coalesce(substring({url}, length(substring_index({url}, '://', 1)) + 4), '')"
    place = f"substring_index(substring_index({rest}, '?', 1), '#', 1)"
    host = f"substring_index({place}, '/', 1)"
    return F.translate(F.expr(host), UPPER, LOWER), F.expr(f"substring({place}, length({host}) + 1)")


def rule_index(rules: DataFrame) -> DataFrame:
    """Rules by the first 32 bits of their SHA-256 digest, with the full digests to confirm a match.

    Of equal rules with different verdicts, blocking wins.
    """
    one = (rules.withColumn("host", F.translate("host", UPPER, LOWER)).groupBy("host", "path")
           .agg(F.max("verdict").alias("verdict")).withColumn("rule", F.concat("host", "path"))
           .withColumn("digest", F.sha2("rule", 256)))
    entry = F.struct(F.length("rule").alias("length"), F.length("host").alias("host_length"), "rule", "verdict", "digest")
    return one.groupBy(F.left("digest", F.lit(8)).alias("short")).agg(F.collect_list(entry).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Verdict of every page's URL under the longest rule that fits it.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. Each URL is expanded into
    the host suffixes and path prefixes that some rule could have, these meet the rules
    by a short hash, and full digests confirm. No fitting rule: rule is null and the
    verdict ``default``. Null, empty and malformed URLs have an empty host and path.
    Repeated rows stay repeated.
    """
    shapes = (rules.select(F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("chars"))
              .distinct().where("labels is not null and chars is not null").sort("labels", "chars").collect())
    host, path = host_and_path(f"`{url_col}`")
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    fits = [F.when((F.size(F.split("host", "\\.")) >= s.labels) & (F.length("path") >= s.chars),
                   F.concat(F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.chars)))) for s in shapes]
    # the leading null stands for the URL itself: it keeps and counts the rows without any match
    expressions = F.concat(F.array(F.lit(None).cast("string")), F.array_compact(F.array(*fits)))
    digests = (urls.withColumn("expression", F.explode(expressions)).withColumn("digest", F.sha2("expression", 256))
               .withColumn("short", F.left("digest", F.lit(8))))
    index = stored(rule_index(rules), "url_rules")
    match = F.filter("rules", lambda r: r["digest"] == F.col("digest"))
    judged = (digests.join(index, "short", "left").groupBy(id_col, "host", "path")
              .agg(F.max(F.get(match, F.lit(0))).alias("best"),
                   F.count_if(F.col("expression").isNull()).alias("copies")))
    return (judged.withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def crawl_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the URL rules of the crawl."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(corpus_table(spark, tables_dir, "pages"), rules)
