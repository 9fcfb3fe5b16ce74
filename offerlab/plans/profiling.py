"""Quality profiling of the contact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlab.operators import features as feat
from offerlab.operators import profile as prof
from offerlab.operators.prepare import clean_contacts
from offerlab.plans.base import Inputs
from offerlab.plans.ingest import PROCESSED_CONTACTS_SQL


# Table-level profile of the processed contacts, ignoring seq and surrogate_id for duplicates (DuckDB dialect).
TABLE_PROFILE_SQL = "WITH p AS (" + PROCESSED_CONTACTS_SQL + """)
SELECT count(*) AS rows, 25 AS columns,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq, surrogate_id) FROM p)) AS duplicates,
  round(avg(subscribed), 4) AS positive_rate,
  CASE WHEN avg(subscribed) IS NULL OR avg(subscribed) = 0 THEN NULL
       ELSE round((1 - avg(subscribed)) / avg(subscribed), 2) END AS imbalance
FROM p
"""

# Three most frequent values of each string column of the processed contacts (DuckDB dialect).
TOP_VALUES_SQL = "WITH p AS (" + PROCESSED_CONTACTS_SQL + """),
long AS (UNPIVOT (SELECT client_event_id, surrogate_id, job, marital, education, "default", housing, loan, contact,
                         month, day_of_week, poutcome FROM p)
         ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL)
SELECT column_name, rank, value, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""

# Subscription rate and volume per job (DuckDB dialect).
TARGET_RATE_BY_JOB_SQL = "WITH p AS (" + PROCESSED_CONTACTS_SQL + """)
SELECT job AS group_value, round(avg(subscribed), 4) AS subscription_rate, count(subscribed) AS n
FROM p WHERE job IS NOT NULL GROUP BY job
"""


def processed(spark: SparkSession, root: str) -> DataFrame:
    return clean_contacts(Inputs(spark, root).t.contacts)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, duplicates, positive rate and imbalance of the processed contacts."""
    return prof.table_profile(processed(spark, root), "subscribed", ["seq", "surrogate_id"])


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column type, missing values, distinct values and numeric summaries."""
    return prof.column_profile(processed(spark, root))


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per-column exact missing counts and sketched distinct counts of the raw contacts."""
    return prof.distinct_profile_approx(Inputs(spark, root).t.contacts)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """Three most frequent values of every string column."""
    return prof.top_values(processed(spark, root))


def target_rate_by(spark: SparkSession, root: str, by: str = "job") -> DataFrame:
    """Subscription rate per value of ``by``."""
    return prof.target_rate_by(processed(spark, root), by)


def rate_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median of euribor3m (rank error within 0.01% of the count)."""
    return feat.rate_median_approx(Inputs(spark, root).t.contacts)
