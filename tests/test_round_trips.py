"""Writers that must give back exactly what they were given."""

from offerlab.plans import ingest
from offerlab.session import new_run_dir
from offerlab.sources import audit
from offerlab.sources.tables import read


def test_audit_append_is_idempotent_per_batch(spark, tables_dir):
    rows = read(spark, tables_dir, "decision_audit").limit(20)
    log = new_run_dir(spark, "audit_test")
    assert audit.append(spark, rows, log, "b1") is True
    assert audit.append(spark, rows, log, "b1") is False
    assert audit.append(spark, rows, log, "b2") is True
    assert audit.read(spark, log).count() == 40


def test_parquet_layers_round_trip(spark, odd_dir):
    out = {r.layer: r for r in ingest.parquet_layers(spark, odd_dir).collect()}
    assert set(out) == {"processed_contacts", "offer_catalog", "impressions", "delayed_rewards"}
    assert all(r.identical for r in out.values())
    assert out["impressions"].rows == read(spark, odd_dir, "offer_events").count()
