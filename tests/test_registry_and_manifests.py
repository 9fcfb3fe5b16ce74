"""Registered policy versions, manifests and stored metadata."""

import json

import pytest
from pyspark.sql import functions as F

from offerlab.plans import ingest, policies
from offerlab.plans.base import Inputs
from offerlab.session import new_run_dir, read_text


def test_registry_refuses_to_overwrite_a_version(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    reg = new_run_dir(spark, "registry_test")
    h1 = policies.register_linucb(inp, reg, "v1", "2025-02-06 00:00:00")
    with pytest.raises(FileExistsError):
        policies.register_linucb(inp, reg, "v1", "2025-03-06 00:00:00")
    h2 = policies.register_linucb(inp, reg, "v2", "2025-03-06 00:00:00")
    assert h1 != h2 and len(h1) == 16
    meta = json.loads(read_text(spark, f"{reg}/versions/v1.json"))
    assert meta["state_hash"] == h1 and meta["policy_name"] == "linucb" and meta["config"]["alpha"] == 0.6
    stored = policies.load_state(spark, reg, "v1")
    assert stored.select("state_hash").distinct().collect()[0][0] == h1
    again = policies.register_linucb(inp, new_run_dir(spark, "registry_test"), "v1", "2025-02-06 00:00:00")
    assert again == h1


def test_contacts_ingest_writes_manifest(spark, tables_dir):
    out = ingest.contacts_ingest(spark, tables_dir)
    path = out.inputFiles()[0].rsplit("/processed_contacts/", 1)[0]
    manifest = json.loads(read_text(spark, f"{path}/processed_contacts.manifest.json"))
    assert manifest["rows"] == out.count() == sum(f["rows"] for f in manifest["files"])
    assert manifest["columns"] == len(out.columns) == 25
    assert manifest["column_types"]["surrogate_id"] == "string" and "duration" not in manifest["column_types"]
