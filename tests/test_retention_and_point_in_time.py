"""Retention of the audit log, and customer features as of each impression."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlab.operators.features import features_as_of
from offerlab.session import new_run_dir
from offerlab.sources import audit, retention
from offerlab.sources.tables import read


def test_features_expire_and_never_come_from_the_day_or_later(spark):
    day = lambda n: dt.date(2025, 3, 1) + dt.timedelta(days=n)
    contact = lambda seq, who, n, age: (seq, who, day(n), age, " Cellular", None, 999, 1.5, "no", "no", "x", "y", "z")
    contacts = spark.createDataFrame(
        [contact(1, "a", 0, 31), contact(3, "a", 2, None), contact(2, "a", 4, 33), contact(4, "a", 40, 34), contact(5, "b", 9, 50)],
        "seq long, client_event_id string, contact_date date, age int, contact string, poutcome string, pdays int, euribor3m double, "
        "default string, loan string, job string, marital string, education string")
    asked = [("a", 0), ("a", 1), ("a", 5), ("a", 32), ("a", 34), ("a", 35), ("a", 41), ("b", 9), ("b", 10), ("c", 5), ("A", 5)]
    days = spark.createDataFrame([(who, day(n)) for who, n in asked], "client_event_id string, day date")
    got = {(r.client_event_id, (r.day - day(0)).days): (r.feature_status, r.source_seq, r.age) for r in features_as_of(contacts, days, 30).collect()}
    assert got == {("a", 0): ("unknown", None, None), ("a", 1): ("fresh", 1, 31), ("a", 5): ("fresh", 3, None), ("a", 32): ("fresh", 3, None),
                   ("a", 34): ("fresh", 2, 33), ("a", 35): ("expired", None, None), ("a", 41): ("fresh", 4, 34),
                   ("b", 9): ("unknown", None, None), ("b", 10): ("fresh", 5, 50), ("c", 5): ("unknown", None, None), ("A", 5): ("unknown", None, None)}


def rows(df):
    return sorted((str(r.asDict(recursive=True)) for r in df.drop("log_date").collect()))


@pytest.fixture
def log(spark, tables_dir):
    folder = new_run_dir(spark, "test_retention")
    source = read(spark, tables_dir, "decision_audit")
    audit.append(spark, source, folder, "first")
    return folder, source


def test_expired_days_move_to_the_archive_without_keys(spark, log):
    folder, source = log
    retention.apply_retention(spark, folder, "2026-01-20")
    assert retention.apply_retention(spark, folder, "2026-02-20") and not retention.apply_retention(spark, folder, "2026-02-20")
    assert not retention.apply_retention(spark, folder, "2026-01-31")
    edge = F.col("ts") < F.lit("2025-02-20").cast("timestamp")
    assert rows(audit.read(spark, folder)) == rows(source.where(~edge))
    assert rows(retention.read_archive(spark, folder)) == rows(source.where(edge).withColumn("client_event_id", F.lit(None).cast("string")))
    assert {r.log_date for r in retention.expired_folders(spark, folder).collect()} == {
        r[0] for r in source.where(edge).select(F.to_date("ts")).distinct().collect()}


def test_a_stopped_run_and_late_decisions_lose_nothing(spark, log, monkeypatch):
    folder, source = log

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(retention, "write_text", stop)
    with pytest.raises(RuntimeError):
        retention.apply_retention(spark, folder, "2026-02-20")
    assert rows(audit.read(spark, folder)) == rows(source) and retention.read_archive(spark, folder).count() == 0
    monkeypatch.undo()
    retention.apply_retention(spark, folder, "2026-02-20")
    late = source.orderBy("ts").limit(5)
    active = audit.read(spark, folder).count()
    audit.append(spark, late, folder, "late")
    assert audit.read(spark, folder).count() == active + 5
    assert retention.apply_retention(spark, folder, "2026-02-20")
    assert audit.read(spark, folder).count() == active and retention.read_archive(spark, folder).count() == source.count() - active + 5
