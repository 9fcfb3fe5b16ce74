"""Customer feature view, rate median and the eight-value context vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.text import tidy

# Context features in vector order; the bias comes first.
FEATURES = ["bias", "prev_success", "cellular", "age_norm", "previously_contacted", "low_rates", "young", "senior"]
DIM = len(FEATURES)
# Each context value times its unit is a whole number, so sums of contexts are exact in any order.
CONTEXT_UNITS = [1, 1, 1, 15, 1, 1, 1, 1]
DEFAULT_AGE = 40
DEFAULT_RATE = 2.5
VIEW_COLUMNS = ["age", "contact", "poutcome", "previously_contacted", "euribor3m", "default", "loan",
                "job", "marital", "education"]
_TEXT = ["contact", "poutcome", "default", "loan", "job", "marital", "education"]


def feature_snapshot(contacts: DataFrame, keys: tuple[str, ...] = ("client_event_id",)) -> DataFrame:
    """One row per customer key (or other ``keys``) from its newest (highest ``seq``) contact record.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key before
    the shuffle, so a key that holds a large share of the rows costs no more than
    any other.
    """
    newest = contacts.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in
                            ["seq", "age", "contact", "poutcome", "pdays", "euribor3m", "default", "loan",
                             "job", "marital", "education"]]), F.col("seq")).alias("r"))
    cols = [*keys, F.col("r.seq").alias("source_seq"), F.col("r.age").alias("age")]
    for c in ["contact", "poutcome"]:
        cols.append(tidy(F.col(f"r.{c}")).alias(c))
    cols.append(F.when(F.col("r.pdays").isNull(), None)
                .otherwise((F.col("r.pdays") != 999).cast("int")).alias("previously_contacted"))
    cols.append(F.col("r.euribor3m").alias("euribor3m"))
    for c in ["default", "loan", "job", "marital", "education"]:
        cols.append(tidy(F.col(f"r.`{c}`")).alias(c))
    return newest.select(*cols)


def features_as_of(contacts: DataFrame, days: DataFrame, time_to_live: int) -> DataFrame:
    """Features of each customer as they stood before each of the wanted ``days`` (client_event_id, day).

    The newest contact record of the ``time_to_live`` days before the day counts, never one
    of the day itself or later. Adds feature_status: 'fresh' if there is such a record,
    'expired' if all are older, 'unknown' without any; features are null unless fresh.

    Time is cut into buckets of ``time_to_live`` days. A record can only serve its own
    bucket and the next, so customers are joined bucket by bucket, after reducing their
    records to one a day: the work for a customer grows with the days, not with its rows.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / time_to_live)
    daily = contacts.groupBy("client_event_id", "contact_date").agg(F.max_by(F.struct(*contacts.columns), "seq").alias("r")).select("r.*")
    served = daily.withColumn("bucket", F.explode(F.array(bucket("contact_date"), bucket("contact_date") + 1)))
    age = F.datediff("day", "contact_date")
    near = days.withColumn("bucket", bucket("day")).join(served, ["client_event_id", "bucket"]).where(age.between(1, time_to_live))
    first = contacts.groupBy("client_event_id").agg(F.min("contact_date").alias("first_date"))
    status = (F.when(F.col("source_seq").isNotNull(), "fresh").when(F.col("first_date") < F.col("day"), "expired").otherwise("unknown"))
    return (days.join(first, "client_event_id", "left").join(feature_snapshot(near, ("client_event_id", "day")), ["client_event_id", "day"], "left")
            .select("client_event_id", "day", status.alias("feature_status"), "source_seq", *VIEW_COLUMNS))


def rate_median_column(contacts: DataFrame) -> DataFrame:
    """One row: the exact interpolated median of ``euribor3m``, 2.5 if there is none.

    Spark's exact percentile keeps one counter per distinct value, not per row, and
    merges them map-side; rates have few distinct values. For a column with very
    many distinct values use :func:`rate_median_approx`.
    """
    return contacts.agg(F.coalesce(F.percentile(F.col("euribor3m"), F.lit(0.5)), F.lit(DEFAULT_RATE)).alias("rate_median"))


def rate_median(contacts: DataFrame) -> float:
    return float(rate_median_column(contacts).first()[0])


def rate_median_approx(contacts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median from a quantile sketch: rank error at most 1 / accuracy of the count."""
    return contacts.agg(F.coalesce(F.percentile_approx(F.col("euribor3m"), F.lit(0.5), F.lit(accuracy)),
                                   F.lit(DEFAULT_RATE)).alias("rate_median"))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1.0).otherwise(0.0)


def context_columns(age: Column, poutcome: Column, contact: Column, previously_contacted: Column,
                    euribor3m: Column, median: Column | float) -> list[Column]:
    """The context vector as eight double columns.

    x = [1, poutcome is success, contact is cellular (null counts as cellular),
    clip((age - 40) / 15, -2, 3), previously contacted, rate below median, age < 30, age > 60],
    with age 40 and the median standing in for nulls.
    """
    m = median if isinstance(median, Column) else F.lit(float(median))
    a = F.coalesce(age.cast("double"), F.lit(float(DEFAULT_AGE)))
    e = F.coalesce(euribor3m, m)
    return [
        F.lit(1.0),
        _flag(F.coalesce(tidy(poutcome) == "success", F.lit(False))),
        _flag(F.coalesce(tidy(contact) == "cellular", F.lit(True))),
        F.least(F.greatest((a - F.lit(float(DEFAULT_AGE))) / F.lit(15.0), F.lit(-2.0)), F.lit(3.0)),
        F.coalesce(previously_contacted.cast("double"), F.lit(0.0)),
        _flag(e < m),
        _flag(a < 30),
        _flag(a > 60),
    ]


def with_context(df: DataFrame, median: Column | float, prefix: str = "x") -> DataFrame:
    """Add x0..x7 computed from the feature columns of ``df``."""
    xs = context_columns(F.col("age"), F.col("poutcome"), F.col("contact"), F.col("previously_contacted"),
                         F.col("euribor3m"), median)
    return df.select("*", *[c.alias(f"{prefix}{i}") for i, c in enumerate(xs)])


def x_cols(prefix: str = "x") -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in range(DIM)]


def whole_context(prefix: str = "x") -> list[Column]:
    """The context columns in their units, as whole numbers; 0 for nulls."""
    return [F.coalesce(F.round(F.col(f"{prefix}{i}") * u), F.lit(0)).cast("long") for i, u in enumerate(CONTEXT_UNITS)]


def context_vector(snapshot: DataFrame, median: float) -> DataFrame:
    """client_event_id and its context vector as array<double>."""
    return with_context(snapshot, median).select("client_event_id", F.array(*x_cols()).alias("x"))
