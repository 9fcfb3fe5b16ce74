"""Feature drift between two windows (PSI, two-sample KS) and reward health."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.ordering import ordered_index, running_sums
from offerlab.session import stored

PSI_EPS = 1e-6
QUANTILES = [i / 10 for i in range(11)]
SIDE_NAMES = ("reference", "current")


def sides():
    return F.array(*[F.lit(s) for s in SIDE_NAMES])


def psi_band(psi: Column) -> Column:
    """'stable' below 0.10, 'moderate' below 0.25, else 'significant'; null when PSI is undefined."""
    return (F.when(psi.isNull(), F.lit(None).cast("string")).when(psi < 0.10, F.lit("stable"))
            .when(psi < 0.25, F.lit("moderate")).otherwise(F.lit("significant")))


def value_counts(rows: DataFrame, side: Column, features: Sequence[str]) -> DataFrame:
    """(feature, side, value, n): how often each non-null value occurs in each window, from one reading of ``rows``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("value")) for f in features])
    return (rows.select(side.alias("side"), F.explode(pairs).alias("p")).select("p.feature", "side", "p.value")
            .where(F.col("value").isNotNull()).groupBy("feature", "side", "value").agg(F.count(F.lit(1)).alias("n")))


def ascending(counts: DataFrame, totals: dict[str, Column], sums: dict[str, Column], buckets: int = 128) -> DataFrame:
    """Per feature ``totals`` and running ``sums`` over its values in rising order.

    ``counts`` has one row per feature and value. Sums are taken per bucket of values with
    those of earlier buckets added back, so no feature sits in one task. The buckets hold
    about equally many values, whatever their spread: their edges come from a quantile sketch.
    """
    edges = F.percentile_approx("value", [i / buckets for i in range(1, buckets)], 4 * buckets)
    stats = counts.groupBy("feature").agg(edges.alias("_edges"), *[c.alias(name) for name, c in totals.items()])
    bucket = F.size(F.filter("_edges", lambda e: e <= F.col("value")))
    return running_sums(counts.join(F.broadcast(stats), "feature"), ["feature"], "value", bucket, sums).drop("_edges")


def between(low: str, high: str, place: Column) -> Column:
    """The value at ``place``, interpolated linearly between those of the ranks around it."""
    part = place - F.floor(place)
    return F.when(F.col(low) == F.col(high), F.col(low)).otherwise((1 - part) * F.col(low) + part * F.col(high))


def quantiles(counts: DataFrame, at: Sequence[float]) -> DataFrame:
    """(feature, q): exact quantiles of the values counted in (feature, value, n), interpolated linearly."""
    rows = ascending(counts, {"size": F.sum("n")}, {"upto": F.col("n")})
    place = lambda q: F.lit(float(q)) * (F.col("size") - 1)
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), place(q).alias("place"), end(place(q)).alias("rank"))
                       for i, q in enumerate(at) for end in (F.floor, F.ceil)])
    held = F.filter(wanted, lambda w: (w["rank"] < F.col("upto")) & (w["rank"] >= F.col("upto") - F.col("n")))
    ends = (rows.select("feature", "value", F.explode(held).alias("w")).groupBy("feature", "w.i")
            .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.first("w.place").alias("place")))
    value = between("low", "high", F.col("place"))
    return (ends.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("i", value.alias("v")))).alias("q"))
            .select("feature", F.col("q.v").alias("q")))


def bin_edges(deciles: Column, digits: int | None) -> Column:
    """The distinct deciles, or if there are under three, 11 equal-width edges from ``_lo`` to ``_hi``; rounded if told."""
    rounded = lambda edges: edges if digits is None else F.transform(edges, lambda e: F.round(e, digits))
    q = F.array_distinct(F.coalesce(rounded(deciles), F.array()))
    step = (F.col("_hi") - F.col("_lo")) / 10.0
    equal = F.concat(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.col("_lo") + i * step), F.array("_hi"))
    return F.when(F.size(q) >= 3, q).otherwise(rounded(equal))


def psi_sum(ref: Column, cur: Column) -> Column:
    return F.sum((cur - ref) * F.log(cur / ref))


def psi_edges(samples: DataFrame, digits: int | None = None) -> DataFrame:
    """Bin edges per feature: distinct reference deciles, else 11 equal-width edges over both sides; rounded if told."""
    deciles = quantiles(samples.where("side = 'reference'").select("feature", "value", "n"), QUANTILES)
    stats = samples.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).join(deciles, "feature", "left")
    return stats.select("feature", bin_edges(F.col("q"), digits).alias("edges"))


def bin_index(value: Column, edges: Column) -> Column:
    """Bin of ``value`` among [e_i, e_i+1), the last closed; null outside all bins."""
    last = F.element_at(edges, -1)
    below = F.size(F.filter(edges, lambda e: e <= value)) - 1
    nbins = F.size(edges) - 1
    return (F.when((value < F.element_at(edges, 1)) | (value > last), None)
            .when(value == last, nbins - 1).otherwise(below))


def psi(samples: DataFrame, digits: int | None = None) -> DataFrame:
    """PSI per feature with its band, from :func:`value_counts`; shares are count / size + 1e-6 over every bin."""
    edges = psi_edges(samples, digits)
    sizes = samples.groupBy("feature", "side").agg(F.sum("n").alias("n"))
    binned = samples.join(F.broadcast(edges), "feature").withColumn("bin", bin_index(F.col("value"), F.col("edges")))
    counts = binned.where(F.col("bin").isNotNull()).groupBy("feature", "side", "bin").agg(F.sum("n").alias("c"))
    grid = (edges.select("feature", F.explode(F.sequence(F.lit(0), F.size("edges") - 2)).alias("bin"))
            .withColumn("side", F.explode(sides())))
    shares = (grid.join(counts, ["feature", "side", "bin"], "left").join(sizes, ["feature", "side"], "left")
              .withColumn("share", F.coalesce(F.col("c"), F.lit(0)) / F.col("n") + F.lit(PSI_EPS)))
    wide = shares.groupBy("feature", "bin").agg(
        F.max(F.when(F.col("side") == "reference", F.col("share"))).alias("ref"),
        F.max(F.when(F.col("side") == "current", F.col("share"))).alias("cur"))
    out = wide.groupBy("feature").agg(psi_sum(F.col("ref"), F.col("cur")).alias("psi_raw"))
    return out.select("feature", F.round("psi_raw", 4).alias("psi"), psi_band(F.col("psi_raw")).alias("band"), "psi_raw")


def ks_pvalue(stat: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided KS p-value: 2 sum (-1)^(k-1) exp(-2 k^2 s^2), clipped; 1 for s < 0.2."""
    s = stat * F.sqrt(n * m / (n + m))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
                         lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
                         * F.exp(F.lit(-2.0) * k * k * s * s))
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(s < 0.2, F.lit(1.0)).otherwise(p)


def ks_statistic(samples: DataFrame) -> DataFrame:
    """Largest gap d between the windows' distribution functions, and their sizes n and m, per feature that has both."""
    counts = samples.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "reference", F.col("n"))), F.lit(0)).alias("r"),
        F.coalesce(F.sum(F.when(F.col("side") == "current", F.col("n"))), F.lit(0)).alias("c"))
    cum = ascending(counts, {"n": F.sum("r"), "m": F.sum("c")}, {"cr": F.col("r"), "cc": F.col("c")})
    gap = F.abs(F.try_divide(F.col("cr"), F.col("n")) - F.try_divide(F.col("cc"), F.col("m")))
    return (cum.where((F.col("n") > 0) & (F.col("m") > 0)).groupBy("feature")
            .agg(F.max(gap).alias("d"), F.first("n").alias("n"), F.first("m").alias("m")))


def ks_test(samples: DataFrame) -> DataFrame:
    """Two-sample KS statistic, p-value and drift flag per feature, from the counts of each value."""
    stat = ks_statistic(samples)
    p = ks_pvalue(F.col("d"), F.col("n").cast("double"), F.col("m").cast("double"))
    return stat.select("feature", F.round("d", 4).alias("ks_stat"), F.round(p, 4).alias("p_value"), (p < 0.05).alias("drift"))


def drift_report(psi_rows: DataFrame, ks_rows: DataFrame, alert_at: float = 0.25) -> DataFrame:
    """PSI and KS per feature, an alert at PSI >= ``alert_at`` and one retraining flag."""
    j = psi_rows.join(ks_rows, "feature")
    alert = F.col("psi_raw") >= alert_at
    return j.select("feature", "psi", "band", "ks_stat", "p_value", "drift", alert.alias("alert"),
                    F.max(alert.cast("int")).over(Window.partitionBy()).cast("boolean").alias("retrain_recommended"))


def score_summary(decisions: DataFrame) -> DataFrame:
    """How often each score was served per day, policy and version: mergeable, and enough to compare any two windows."""
    rows = decisions.dropDuplicates(["decision_id", "service_instance", "ts"]).where(~F.isnan("score"))
    return (rows.groupBy("policy_name", "policy_version", F.to_date("ts").alias("day"), F.col("score").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def compared_scores(summary: DataFrame, reference_days: int = 30, blocks: int = 128) -> DataFrame:
    """Scores (policy_name, comparison, place, current, reach, block, value, n), once per kind of comparison.

    place is the day's number or the version's rank, and a sample's reference is the ``reach``
    places before it: days for 'day', the version before for 'version'. Blocks cut a policy's
    scores in rising order, so that no policy lies in one task.
    """
    ranks = summary.select("policy_name", "policy_version").distinct().withColumn(
        "_rank", F.row_number().over(Window.partitionBy("policy_name").orderBy("policy_version")))
    edges = summary.groupBy("policy_name").agg(
        F.percentile_approx("value", [i / blocks for i in range(1, blocks)], 4 * blocks).alias("_edges"))
    rows = summary.join(F.broadcast(ranks), ["policy_name", "policy_version"]).join(F.broadcast(edges), "policy_name")
    kinds = F.array(*[F.struct(F.lit(kind).alias("comparison"), place.alias("place"), current.alias("current"), F.lit(reach).alias("reach"))
                      for kind, place, current, reach in (
                          ("day", F.unix_date("day"), F.date_format("day", "yyyy-MM-dd"), reference_days),
                          ("version", F.col("_rank"), F.col("policy_version"), 1))])
    return (rows.select("policy_name", F.size(F.filter("_edges", lambda e: e <= F.col("value"))).alias("block"), "value", "n",
                        F.explode(kinds).alias("k")).select("policy_name", "k.*", "block", "value", "n")
            .groupBy("policy_name", "comparison", "place", "current", "reach", "block", "value").agg(F.sum("n").alias("n")))


def _running_counts(rows: pd.DataFrame, places: pd.DataFrame, cells: int = 1 << 20) -> Iterator[tuple]:
    """For some of a block's values at a time, in rising order: the values, and per place how many scores of
    its sample and of its reference are no higher. ``places`` has each place's count ``before`` the block."""
    at, reach = places["place"].to_numpy(), int(places["reach"].iloc[0])
    first, end = np.searchsorted(at, at - reach), np.arange(len(at))
    values, row = np.unique(rows["value"].to_numpy(float), return_inverse=True)
    column, n = np.searchsorted(at, rows["place"].to_numpy()), rows["n"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, n = row[order], column[order], n[order]
    current, step = places["before"].to_numpy(), max(cells // len(at), 1)
    for start in range(0, len(values), step):
        part = slice(*np.searchsorted(row, [start, start + step]))
        counts = np.zeros((len(values[start:start + step]) + 1, len(at)), dtype=np.int64)
        counts[0] = current
        np.add.at(counts, (row[part] - start + 1, column[part]), n[part])
        counts = counts.cumsum(0)
        current = counts[-1]
        earlier = np.pad(counts.cumsum(1), ((0, 0), (1, 0)))
        yield values[start:start + step], counts, earlier[:, end] - earlier[:, first]


def _gaps_and_ranks(key: tuple, rows: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """Per place: the block's largest gap of the distribution functions, its range, and the reference deciles' neighbours in it."""
    out = []
    if len(rows):
        places = places.sort_values("place")
        m, n = places["m"].to_numpy(), places["n"].to_numpy()
        both = np.flatnonzero((n > 0) & (m > 0))
        for values, current, reference in _running_counts(rows, places):
            for j in both:
                c, r = current[:, j], reference[:, j]
                seen = np.flatnonzero((np.diff(c) > 0) | (np.diff(r) > 0))
                if not len(seen):
                    continue
                gap = np.abs(c[1:] / m[j] - r[1:] / n[j]).max()
                spots = np.array(QUANTILES) * (n[j] - 1)
                found = [(i, values[np.searchsorted(r, rank, "right") - 1]) for i, spot in enumerate(spots)
                         for rank in (np.floor(spot), np.ceil(spot)) if r[0] <= rank < r[-1]]
                out.append((*key[:2], places["place"].iloc[j], gap, values[seen[0]], values[seen[-1]],
                            [{"i": i, "value": v} for i, v in found]))
    return pd.DataFrame(out, columns=["policy_name", "comparison", "place", "gap", "low", "high", "ranks"])


def _bin_counts(key: tuple, rows: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """Per place and bin: the block's scores of its sample and of its reference."""
    out = []
    if len(rows):
        places = places.sort_values("place")
        for values, current, reference in _running_counts(rows, places):
            for j, edges in enumerate(places["edges"]):
                if edges is None:
                    continue
                ends = np.searchsorted(values, edges)
                ends[-1] = np.searchsorted(values, edges[-1], "right")
                c, r = np.diff(current[ends, j]), np.diff(reference[ends, j])
                out += [(*key[:2], places["place"].iloc[j], b, c[b], r[b]) for b in np.flatnonzero((c > 0) | (r > 0))]
    return pd.DataFrame(out, columns=["policy_name", "comparison", "place", "bin", "c", "r"])


def score_shifts(scores: DataFrame, digits: int = 9) -> DataFrame:
    """PSI and KS statistic of every place of :func:`compared_scores` against the places before it.

    Each score is read where it lies, for all samples that it belongs to, instead of being
    copied into each. Only places with a reference have a row.
    """
    run = ["policy_name", "comparison"]
    cell = [*run, "place"]
    counts = stored(scores.groupBy(*cell, "current", "reach", "block").agg(F.sum("n").alias("n")), "block_sizes")
    sizes = counts.groupBy(*cell, "current", "reach").agg(F.sum("n").alias("m"))
    # places may lie apart, so the reference is found by number and not by row
    other = sizes.select(*run, F.col("place").alias("_p"), F.col("m").alias("_m"))
    near = F.col("_p").between(F.col("place") - F.col("reach"), F.col("place") - 1)
    reference = sizes.join(other, run).where(near).groupBy(*cell).agg(F.sum("_m").alias("n"))
    sizes = sizes.join(reference, cell, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    grid = counts.select(*run, "block").distinct().join(sizes, run)
    upto = Window.partitionBy(*cell).orderBy("block")
    here = F.coalesce(F.col("_n"), F.lit(0))
    places = stored(grid.join(counts.select(*cell, "block", F.col("n").alias("_n")), [*cell, "block"], "left")
                    .withColumn("before", F.sum(here).over(upto) - here).drop("_n"), "block_offsets")

    blocks = scores.groupBy(*run, "block")
    found = stored(blocks.cogroup(places.groupBy(*run, "block")).applyInPandas(
        _gaps_and_ranks, "policy_name string, comparison string, place int, gap double, low double, high double, "
                         "ranks array<struct<i:int,value:double>>"), "score_gaps")
    ks = found.groupBy(*cell).agg(F.max("gap").alias("d"), F.min("low").alias("_lo"), F.max("high").alias("_hi"))
    ends = (found.select(*cell, F.explode("ranks").alias("r")).groupBy(*cell, "r.i").agg(F.min("r.value").alias("low"), F.max("r.value").alias("high"))
            .join(sizes.select(*cell, "n"), cell))
    spot = F.element_at(F.array(*[F.lit(float(q)) for q in QUANTILES]), F.col("i") + 1) * (F.col("n") - 1)
    deciles = ends.groupBy(*cell).agg(F.array_sort(F.collect_list(F.struct("i", between("low", "high", spot).alias("v")))).alias("q"))
    edges = stored(ks.join(deciles, cell).select(*cell, "d", bin_edges(F.col("q.v"), digits).alias("edges")), "score_bins")

    binned = blocks.cogroup(places.join(F.broadcast(edges), cell, "left").groupBy(*run, "block")).applyInPandas(
        _bin_counts, "policy_name string, comparison string, place int, bin int, c long, r long")
    filled = binned.groupBy(*cell, "bin").agg(F.sum("c").alias("c"), F.sum("r").alias("r"))
    bins = edges.select(*cell, F.explode(F.sequence(F.lit(0), F.size("edges") - 2)).alias("bin")).join(filled, [*cell, "bin"], "left").join(sizes, cell)
    share = lambda part, whole: F.coalesce(F.col(part), F.lit(0)) / F.col(whole) + F.lit(PSI_EPS)
    psi_ = bins.groupBy(*cell).agg(psi_sum(share("r", "n"), share("c", "m")).alias("psi"))
    return sizes.join(edges, cell).join(psi_, cell).select(*run, "current", "n", "m", "psi", psi_band(F.col("psi")).alias("band"), "d")


def histograms(samples: DataFrame, psi_rows: DataFrame, top: int = 3, bins: int = 20) -> DataFrame:
    """Density histograms of both windows for the ``top`` features with the highest PSI."""
    w = Window.orderBy(F.col("psi_raw").desc(), F.col("feature").asc())
    chosen = psi_rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).select("feature")
    s = samples.join(F.broadcast(chosen), "feature")
    rng = s.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    rng = rng.select("feature", "lo", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins)
                     .otherwise(F.lit(1.0)).alias("w"),
                     F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1)).alias("nb"))
    b = s.join(F.broadcast(rng), "feature").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"), F.col("nb") - 1))
    counts = b.groupBy("feature", "side", "bin").agg(F.sum("n").alias("count"))
    sizes = s.groupBy("feature", "side").agg(F.sum("n").alias("size"))
    grid = (rng.select("feature", "lo", "w", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
            .withColumn("side", F.explode(sides())))
    out = (grid.join(counts, ["feature", "side", "bin"], "left").join(sizes, ["feature", "side"], "left")
           .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))
    return out.select("feature", "side", F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"), "count",
                      F.when(F.col("size") > 0, F.col("count") / (F.col("size") * F.col("w"))).otherwise(F.lit(0.0)).alias("density"))


#: rewards are money: they are summed as whole millionths, so running sums and their differences are exact
MONEY_UNITS = 1_000_000


def money_units(reward: Column) -> Column:
    return F.coalesce(F.round(reward * MONEY_UNITS).cast("long"), F.lit(0))


def health(windows: DataFrame, reference: DataFrame, min_ready: int = 50, z_alert: float = -3.0) -> DataFrame:
    """Mean, z-score, status and action of each count window.

    ``windows`` has (key, event_id, n, total): the window's size and its sum of
    :func:`money_units`. ``reference`` has one row per key: (key, ref_mean, ref_std).
    """
    n, ready = F.col("n"), F.col("n") >= min_ready
    mean = F.col("total") / MONEY_UNITS / n
    div = F.when(F.col("ref_std") == 0, F.lit(1e-9)).otherwise(F.col("ref_std") / F.sqrt(n.cast("double")))
    z = (mean - F.col("ref_mean")) / div
    status = F.when(~ready, F.lit("not_ready")).when(z < z_alert, F.lit("alert")).otherwise(F.lit("ok"))
    return windows.join(F.broadcast(reference), "key", "left").select(
        "key", "event_id", n.cast("int").alias("n"), F.when(ready, F.round(mean, 3)).alias("current_mean"),
        F.when(ready, F.round(z, 2)).alias("z"), status.alias("status"),
        F.when(status == "alert", F.lit("rollback/review")).otherwise(F.lit("ok")).alias("action"))


def count_windows(rewards: DataFrame, window: int = 500, block: int = 1 << 16) -> DataFrame:
    """Add n and total to each reward: the size of its key's last ``window`` rewards and their sum.

    ``rewards`` has (key, event_id, impression_ts, units) and may have further columns.
    Rows are numbered per key in (impression_ts, event_id) order and cut into blocks of
    ``block`` rows; each row is also copied, as context only, into the later blocks its
    window reaches, so every count window is whole inside one block and no key sits in a
    single task. A window's sum is the block's running sum less its value ``window`` rows
    earlier.
    """
    idx = ordered_index(rewards, ["key"],
                        [F.col("impression_ts"), F.col("event_id")], F.date_trunc("minute", F.col("impression_ts")), "idx")
    idx = idx.withColumn("blk", F.floor(F.col("idx") / block).cast("long"))
    reach = F.floor((F.col("idx") + (window - 1)) / block).cast("long")
    carry = (idx.where(reach > F.col("blk"))
             .withColumn("blk", F.explode(F.sequence(F.col("blk") + 1, reach))).withColumn("_ctx", F.lit(True)))
    both = idx.withColumn("_ctx", F.lit(False)).unionByName(carry)
    w = Window.partitionBy("key", "blk").orderBy("idx")
    running = both.withColumn("_sum", F.sum("units").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    total = F.col("_sum") - F.lag("_sum", window, 0).over(w)
    rolled = running.withColumn("total", total).where(~F.col("_ctx"))
    return rolled.select(*rewards.columns, F.least(F.col("idx") + 1, F.lit(window)).alias("n"), "total")


def reward_health(rewards: DataFrame, reference: DataFrame, window: int = 500, min_ready: int = 50,
                  z_alert: float = -3.0, block: int = 1 << 16) -> DataFrame:
    """Health of each key's last ``window`` rewards against its reference mean and deviation.

    ``rewards`` has (key, event_id, impression_ts, reward); ``reference`` has
    (key, ref_mean, ref_std).
    """
    units = rewards.select("key", "event_id", "impression_ts", money_units(F.col("reward")).alias("units"))
    return health(count_windows(units, window, block), reference, min_ready, z_alert)
