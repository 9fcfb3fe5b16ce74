"""Data-quality profiles of a table: whole-table, per-column, top values, target rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _c(name: str):
    return F.col(f"`{name}`")


def table_profile(df: DataFrame, target: str = "subscribed", ignore_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, columns, duplicate rows (ignoring ``ignore_cols``), positive rate and imbalance."""
    others = [c for c in df.columns if c not in set(ignore_cols)]
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*[_c(c) for c in others])).alias("_distinct"),
                 F.avg(_c(target).cast("double")).alias("_r"))
    r = F.col("_r")
    return agg.select(
        F.col("rows").cast("long").alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicates"),
        F.round(r, 4).alias("positive_rate"),
        F.when(r.isNull() | (r == 0), None).otherwise(F.round((F.lit(1.0) - r) / r, 2)).alias("imbalance"))


def value_pairs(df: DataFrame) -> DataFrame:
    """(pos, column_name, value): every value of every column as text, which keeps different values different."""
    text = lambda f: ((_c(f.name) + 0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else _c(f.name)).cast("string")
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), text(f).alias("value"))
        for i, f in enumerate(df.schema.fields)])).alias("p")).select("p.*")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, missing, missing_pct, distinct and numeric summaries.

    The summaries of all columns are one aggregation. Distinct values are counted from
    (column, value) pairs, of which each task keeps one before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = _c(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"m{i}"))
        if isinstance(f.dataType, NUMERIC):
            v = c.cast("double")
            aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.avg(v).alias(f"mu{i}"),
                     F.stddev_samp(v).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    rows = F.col("_rows")
    items = []
    for i, f in enumerate(df.schema.fields):
        num = isinstance(f.dataType, NUMERIC)
        stat = (lambda p: F.round(F.col(f"{p}{i}"), 3)) if num else (lambda p: F.lit(None).cast("double"))
        items.append(F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"m{i}").cast("long").alias("missing"),
            F.when(rows > 0, F.round(F.lit(100.0) * F.col(f"m{i}") / rows, 2)).otherwise(F.lit(0.0)).alias("missing_pct"),
            stat("lo").alias("min"), stat("hi").alias("max"), stat("mu").alias("mean"), stat("sd").alias("std")))
    distinct = (value_pairs(df).where(F.col("value").isNotNull()).select("pos", "value").distinct()
                .groupBy("pos").agg(F.count(F.lit(1)).alias("distinct")))
    return (wide.select(F.explode(F.array(*items)).alias("p")).select("p.*").join(distinct, "pos", "left")
            .select("column_name", "data_type", "missing", "missing_pct", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                    "min", "max", "mean", "std"))


def distinct_profile_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact null count and HyperLogLog++ distinct estimate (relative error ``rsd``) per column.

    Rows are unpivoted to (column, value as text) so each column keeps one sketch
    as the state of its own group; text keeps values distinct exactly as stored.
    """
    return (value_pairs(df).groupBy("pos", "column_name")
            .agg(F.count(F.when(F.col("value").isNull(), 1)).cast("long").alias("missing"),
                 F.approx_count_distinct("value", rsd).cast("long").alias("distinct_approx"))
            .orderBy("pos").drop("pos"))


def top_values(df: DataFrame, k: int = 3, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of each string column (ties by value).

    ``row_number() <= k`` lets Spark keep only k rows per column in each task
    before the final shuffle, however many distinct values a column has.
    """
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                       if isinstance(f.dataType, T.StringType)]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).alias("value"))
                                         for c in cols])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("count").cast("long").alias("count")))


def target_rate_by(df: DataFrame, by: str = "job", target: str = "subscribed") -> DataFrame:
    """Target rate and volume per group value, highest rate first; null groups dropped."""
    return (df.where(_c(by).isNotNull()).groupBy(_c(by).alias("group_value"))
            .agg(F.round(F.avg(_c(target).cast("double")), 4).alias("subscription_rate"),
                 F.count(_c(target)).cast("long").alias("n"))
            .orderBy(F.col("subscription_rate").desc_nulls_last()))
