"""The evaluation-case file: one JSON object per line, with blank and comment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTEXT = T.StructType([T.StructField(n, t) for n, t in [
    ("age", T.IntegerType()), ("contact", T.StringType()), ("poutcome", T.StringType()),
    ("previously_contacted", T.IntegerType()), ("euribor3m", T.DoubleType()), ("default", T.StringType()),
    ("loan", T.StringType()), ("marital", T.StringType()), ("job", T.StringType()), ("education", T.StringType())]])
CASE = T.StructType([
    T.StructField("case_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("context", CONTEXT),
    T.StructField("assertion", T.StructType([T.StructField("type", T.StringType()),
                                             T.StructField("arm_ids", T.ArrayType(T.StringType()))])),
    T.StructField("expected_reward_min", T.DoubleType()), T.StructField("justification", T.StringType())])


def parse_cases(lines: DataFrame, line_col: str = "line", number_col: str = "line_no") -> DataFrame:
    """Typed case rows; blank lines and lines starting with '//' (after trimming) are skipped."""
    t = F.trim(F.regexp_replace(F.col(line_col), r"^\s+|\s+$", ""))
    kept = lines.where((F.length(t) > 0) & ~t.startswith("//"))
    c = F.from_json(F.col(line_col), CASE)
    return kept.select(F.col(number_col).alias("line_no"), c.alias("c")).select(
        "line_no", "c.case_id", "c.category", F.coalesce("c.description", F.lit("")).alias("description"),
        "c.context", F.col("c.assertion.type").alias("assertion_type"),
        F.coalesce("c.assertion.arm_ids", F.array().cast("array<string>")).alias("arm_ids"),
        F.coalesce("c.expected_reward_min", F.lit(0.0)).alias("expected_reward_min"),
        F.coalesce("c.justification", F.lit("")).alias("justification"))


