"""Cleaning of raw contact records and the segments used by fairness reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.functions.ordering import ordered_index
from offerlab.functions.text import tidy

NEVER_CONTACTED = 999
LEAKING_COLUMNS = ("duration",)


def clean_contacts(raw: DataFrame, order_col: str = "seq", seq_bucket_bits: int = 16, numbered: bool = True) -> DataFrame:
    """Processed contacts from raw records.

    Drops the outcome-leaking ``duration``; replaces ``pdays`` by
    ``previously_contacted`` and ``pdays_since``; replaces ``y`` by ``subscribed``;
    trims and lower-cases every string; numbers rows in ``order_col`` order as
    ``surrogate_id`` unless ``numbered`` is False, which saves a second reading. A step
    whose column is absent is skipped.
    """
    names = raw.columns
    cols = []
    for f in raw.schema.fields:
        if f.name in LEAKING_COLUMNS or f.name in ("pdays", "y"):
            continue
        c = F.col(f"`{f.name}`")
        cols.append((tidy(c) if isinstance(f.dataType, T.StringType) else c).alias(f.name))
    if "pdays" in names:
        pdays = F.col("pdays")
        cols.append(F.when(pdays.isNull(), None).otherwise((pdays != NEVER_CONTACTED).cast("int")).alias("previously_contacted"))
        cols.append(F.when(pdays == NEVER_CONTACTED, 0).otherwise(pdays).cast("int").alias("pdays_since"))
    if "y" in names:
        y = tidy("y")
        cols.append(F.when(y.isNull(), None).otherwise((y == "yes").cast("int")).alias("subscribed"))
    out = raw.select(*cols)
    if numbered and order_col in names:
        out = ordered_index(out, [], [F.col(order_col)], F.shiftright(F.col(order_col), seq_bucket_bits), "_rank")
        out = out.withColumn("surrogate_id", F.format_string("ce_%07d", F.col("_rank"))).drop("_rank")
        lead = [order_col, "client_event_id", "surrogate_id"] if "client_event_id" in names else [order_col, "surrogate_id"]
        out = out.select(*lead, *[c for c in out.columns if c not in lead])
    return out


def band_labels(edges: Sequence[int]) -> list[str]:
    """Labels of right-closed bands: '<=30', '31-45', '46-60', '60+' for 17, 30, 45, 60, 100."""
    e = list(edges)
    labels = []
    for i in range(len(e) - 1):
        if i == 0:
            labels.append(f"<={e[1]}")
        elif i == len(e) - 2:
            labels.append(f"{e[i]}+")
        else:
            labels.append(f"{e[i] + 1}-{e[i + 1]}")
    return labels


def age_band(age, edges: Sequence[int] = (17, 30, 45, 60, 100)):
    """Right-closed age band; null or out-of-range ages are 'unknown'."""
    e = list(edges)
    expr = F.lit("unknown")
    for lo, hi, label in reversed(list(zip(e[:-1], e[1:], band_labels(e)))):
        expr = F.when((age > lo) & (age <= hi), F.lit(label)).otherwise(expr)
    return expr


def segments(processed: DataFrame, edges: Sequence[int] = (17, 30, 45, 60, 100)) -> DataFrame:
    """Age band, prior-success flag and channel of each processed contact."""
    return processed.select(
        "seq", "client_event_id",
        age_band(F.col("age"), edges).alias("age_band"),
        F.when(tidy("poutcome") == "success", "yes").otherwise("no").alias("prior_success"),
        tidy("contact").alias("channel"),
    )
