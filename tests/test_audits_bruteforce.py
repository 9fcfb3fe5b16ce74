"""Log audits against pandas versions."""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from offerlab.plans import evaluation
from offerlab.sources.tables import read


@pytest.fixture(params=["tables_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_conversion_delay_profile(spark, root):
    cat = read(spark, root, "offer_catalog").toPandas()
    ev = read(spark, root, "offer_events").toPandas().drop_duplicates("event_id")
    ev = ev[ev.offer_id.isin(cat.offer_id)]
    cv = read(spark, root, "conversion_feed").toPandas()
    j = cv[["event_id", "conversion_ts"]].merge(ev[["event_id", "offer_id", "impression_ts"]], on="event_id")
    j = j.assign(early=j.conversion_ts < j.impression_ts).sort_values(["early", "conversion_ts"])
    f = j.groupby(["event_id", "offer_id", "impression_ts"], as_index=False).conversion_ts.first()
    d = (f.conversion_ts.dt.normalize() - f.impression_ts.dt.normalize()).dt.days
    f["delay_days"] = d.where(f.conversion_ts >= f.impression_ts, -1)
    want = f.groupby(["offer_id", "delay_days"]).size()
    got = {(r.offer_id, r.delay_days): r for r in evaluation.conversion_delay_profile(spark, root).collect()}
    assert len(got) == len(want)
    for (o, dd), n in want.items():
        r = got[(o, dd)]
        tot = want[o].sum()
        assert r.conversions == n and r.share == pytest.approx(n / tot)
        assert r.cumulative_share == pytest.approx(want[o][want[o].index <= dd].sum() / tot)


def test_log_follows_its_rule(spark, root):
    for r in evaluation.logging_propensity_audit(spark, root).collect():
        assert r.impressions > 0 and r.propensity_mismatch == r.impossible_n_eligible == 0


def test_offer_daily_kpis(spark, root):
    cat = read(spark, root, "offer_catalog").toPandas().set_index("offer_id")
    ev = read(spark, root, "offer_events").toPandas().drop_duplicates("event_id")
    ev = ev[ev.offer_id.isin(cat.index)]
    cv = read(spark, root, "conversion_feed").toPandas()
    j = ev[["event_id", "impression_ts"]].merge(cv[["event_id", "conversion_ts"]], on="event_id")
    ok = (j.conversion_ts >= j.impression_ts) & (j.conversion_ts <= j.impression_ts + pd.Timedelta(days=30))
    conv = set(j[ok].event_id)
    ev = ev.assign(day=ev.impression_ts.dt.date, c=ev.event_id.isin(conv).astype(int))
    want = ev.groupby(["day", "offer_id"]).agg(impressions=("event_id", "size"), conversions=("c", "sum"))
    got = {(r.day, r.offer_id): r for r in evaluation.offer_daily_kpis(spark, root).collect()}
    assert len(got) == len(want)
    for (d, o), w in want.iterrows():
        r = got[(d, o)]
        assert (r.impressions, r.conversions) == (w.impressions, w.conversions)
        assert r.reward == pytest.approx(cat.margin[o] * w.conversions)
        rate = Decimal(repr(float(w.conversions / w.impressions))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert r.conversion_rate == pytest.approx(float(rate))
