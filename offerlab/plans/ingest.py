"""Ingest jobs: the processed contact layer, Parquet layers and their manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators.feedback import DEFAULT_CUTOFF
from offerlab.operators.prepare import clean_contacts
from offerlab.plans.base import Inputs
from offerlab.session import new_run_dir
from offerlab.sources import layers
from offerlab.sources.tables import stored_schema


# Processed contacts: tidied text, leak dropped, pdays and y replaced, numbered in seq order (DuckDB dialect).
PROCESSED_CONTACTS_SQL = r"""
SELECT seq, lower(regexp_replace(client_event_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS client_event_id,
  format('ce_{:07d}', row_number() OVER (ORDER BY seq) - 1) AS surrogate_id, contact_date, age,
  lower(regexp_replace(job, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS job,
  lower(regexp_replace(marital, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS marital,
  lower(regexp_replace(education, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS education,
  lower(regexp_replace("default", '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS "default",
  lower(regexp_replace(housing, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS housing,
  lower(regexp_replace(loan, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS loan,
  lower(regexp_replace(contact, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS contact,
  lower(regexp_replace(month, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS month,
  lower(regexp_replace(day_of_week, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS day_of_week,
  campaign, previous,
  lower(regexp_replace(poutcome, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS poutcome,
  emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed,
  CASE WHEN pdays IS NULL THEN NULL WHEN pdays <> 999 THEN 1 ELSE 0 END AS previously_contacted,
  CASE WHEN pdays = 999 THEN 0 ELSE pdays END AS pdays_since,
  CASE WHEN y IS NULL THEN NULL
       WHEN lower(regexp_replace(y, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS subscribed
FROM contacts
"""


def contacts_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean and number the raw contacts, overwrite the processed layer and write its manifest."""
    inp = Inputs(spark, root)
    out = new_run_dir(spark, "contacts_ingest")
    processed = layers.write_layer(clean_contacts(inp.t.contacts), f"{out}/processed_contacts")
    source = f"{root.rstrip('/')}/contacts.parquet"
    files = layers.file_row_counts(spark, source, stored_schema("contacts"))
    layers.write_manifest(spark, f"{out}/processed_contacts.manifest.json",
                          layers.provenance(spark, source, processed, files))
    return processed


def parquet_layers(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Write the four layers twice with overwrite, reload them and report whether they round-trip."""
    inp = Inputs(spark, root)
    out = new_run_dir(spark, "parquet_layers")
    sources = {
        "processed_contacts": clean_contacts(inp.t.contacts),
        "offer_catalog": inp.t.offer_catalog,
        "impressions": inp.t.offer_events,
        "delayed_rewards": inp.feedback(cutoff).where(F.col("reward_is_delayed") == 1),
    }
    report = []
    for name, df in sources.items():
        layers.write_layer(df, f"{out}/{name}")
        back = layers.write_layer(df, f"{out}/{name}")
        a, b = (layers.parse_catalog_weights(df), layers.parse_catalog_weights(back)) if name == "offer_catalog" else (df, back)
        report.append((name, back.count(), len(back.columns), layers.same_rows(a, b)))
    return spark.createDataFrame(report, "layer string, rows bigint, columns int, identical boolean")
