"""Positions and running totals in a global order without a single-task window.

A window ordered over a whole group puts that group in one task. Here rows are
cut into buckets of a column that rises with the order (an hour, a seq range, a
round range); each bucket is numbered or summed on its own, and the totals of
the earlier buckets, a table of one row per bucket, are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_index(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                  bucket: Column, name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group, in ``order_cols`` order.

    ``bucket`` must never decrease along the order within a group.
    """
    g = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy(*g).orderBy("_bucket")) - F.col("_n")
    ).drop("_n")
    within = Window.partitionBy(*g, "_bucket").orderBy(*order_cols)
    numbered = b.withColumn("_pos", F.row_number().over(within) - 1)
    return (numbered.join(offsets, [*g, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_bucket", "_offset", "_pos"))


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, bucket: Column,
                 values: dict[str, Column]) -> DataFrame:
    """Add a running sum (rows from the first to the current) for each of ``values``."""
    g = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    for out, expr in values.items():
        b = b.withColumn(f"_v_{out}", expr)
    totals = b.groupBy(*g, "_bucket").agg(*[F.sum(f"_v_{o}").alias(f"_t_{o}") for o in values])
    prefix = Window.partitionBy(*g).orderBy("_bucket")
    for o in values:
        totals = totals.withColumn(f"_o_{o}", F.sum(f"_t_{o}").over(prefix) - F.col(f"_t_{o}"))
    totals = totals.drop(*[f"_t_{o}" for o in values])
    within = Window.partitionBy(*g, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for o in values:
        b = b.withColumn(f"_w_{o}", F.sum(f"_v_{o}").over(within))
    out = b.join(totals, [*g, "_bucket"])
    for o in values:
        out = out.withColumn(o, F.col(f"_w_{o}") + F.col(f"_o_{o}"))
    return out.drop("_bucket", *[f"_{p}_{o}" for o in values for p in ("v", "w", "o")])
