"""Repeated deliveries of impressions and conversions count once."""

import datetime as dt

from offerlab.session import new_run_dir
from offerlab.sources.tables import stored_schema
from offerlab.streaming import jobs


def test_repeated_deliveries_give_one_attribution(spark):
    """The rows are made up for the test: an impression and a conversion, each delivered twice."""
    run = new_run_dir(spark, "attribution_test")
    t = dt.datetime(2025, 1, 6, 12)
    imp = ("e1", "c1", t, "A", 0.5, 2, 0, "log", t)
    conv = (1, "e1", "c1", "A", t + dt.timedelta(days=2), t + dt.timedelta(days=2), 1.0)
    late = (2, "e1", "c1", "A", t + dt.timedelta(days=31), t + dt.timedelta(days=31), 1.0)
    for name, rows in {"offer_events": [[imp], [imp]], "conversion_feed": [[conv, late], [conv]]}.items():
        for part in rows:
            spark.createDataFrame(part, stored_schema(name)).write.mode("append").parquet(f"{run}/{name}")
    jobs.attribution_stream(spark, f"{run}/offer_events", f"{run}/conversion_feed", stored_schema("offer_events"),
                            stored_schema("conversion_feed"), f"{run}/out", f"{run}/checkpoint")
    assert [(r.conversion_id, r.delay_days) for r in spark.read.parquet(f"{run}/out").collect()] == [(1, 2)]
