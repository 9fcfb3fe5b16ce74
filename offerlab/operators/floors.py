"""Assignment of offers with a least share for every offer, at the least loss of score."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.ordering import ordered_index


def best_assignment(counts: np.ndarray, scores: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How many customers of each kind (row) get each offer (column), so that the sum of scores is largest.

    ``scores`` is -inf where an offer is closed to a kind; every offer gets at least
    ``least``. Everyone starts with their best offer. While an offer lacks customers, the
    cheapest chain of exchanges that ends there moves some along, starting at an offer
    that has more than it needs: successive shortest paths, on a graph of the offers only.
    """
    kinds, offers = scores.shape
    if not np.isfinite(scores).any(axis=1).all():
        raise ValueError("a customer has no open offer")
    given = np.zeros((kinds, offers), np.int64)
    given[np.arange(kinds), scores.argmax(axis=1)] = counts
    while len(short := np.flatnonzero(given.sum(axis=0) < least)):
        totals = given.sum(axis=0)
        loss = np.full((offers, offers), np.inf)  # of moving one customer from offer a to offer b
        mover = np.zeros((offers, offers), int)
        for a in range(offers):
            held = np.flatnonzero(given[:, a])
            if len(held):
                each = scores[held, a][:, None] - scores[held]
                mover[a], loss[a] = held[each.argmin(axis=0)], each.min(axis=0)
        np.fill_diagonal(loss, np.inf)
        cost = np.where(totals > least, 0.0, np.inf)
        before = np.full(offers, -1)
        for _ in range(offers - 1):
            through = cost[:, None] + loss
            nearer = through.min(axis=0) < cost - 1e-12
            before[nearer], cost[nearer] = through.argmin(axis=0)[nearer], through.min(axis=0)[nearer]
        end = short[cost[short].argmin()]
        if not np.isfinite(cost[end]):
            raise ValueError("no assignment gives every offer its least share")
        steps, b = [], end
        while before[b] >= 0:
            steps.append((mover[before[b], b], before[b], b))
            b = before[b]
        moved = min(least[end] - totals[end], totals[b] - least[b], *(given[kind, a] for kind, a, _ in steps))
        for kind, a, to in steps:
            given[kind, a] -= moved
            given[kind, to] += moved
    return given


def assign_with_floor(customers: DataFrame, share: float, key: str = "client_event_id") -> DataFrame:
    """Add arm_index: the offer of each customer, every offer getting at least ``share`` of all customers.

    ``customers`` has scores, an array with one score per offer, null where closed. An offer
    that is open to fewer customers gets all of them if need be. Fails if no assignment
    meets all floors.

    Customers with equal scores are one kind. There are only as many kinds as different
    encoded contexts, so the choice is made on a table of kinds; their customers are then
    told apart by a hash where a kind is shared out between offers.
    """
    rows = customers.withColumn("kind", F.xxhash64("scores")).withColumn("draw", F.xxhash64(key))
    kinds = rows.groupBy("kind").agg(F.any_value("scores").alias("scores"), F.count(F.lit(1)).alias("n")).orderBy("kind").collect()
    if not kinds:
        return customers.withColumn("arm_index", F.lit(None).cast("int"))
    counts = np.array([r["n"] for r in kinds])
    scores = np.array([[-np.inf if s is None else s for s in r["scores"]] for r in kinds])
    open_to = (np.isfinite(scores) * counts[:, None]).sum(axis=0)
    given = best_assignment(counts, scores, np.minimum(int(Fraction(str(share)) * int(counts.sum())), open_to))
    upto = given.cumsum(axis=1)
    shares = [(r["kind"], [(int(upto[i, k]), int(k)) for k in np.flatnonzero(given[i])]) for i, r in enumerate(kinds)]
    plan = customers.sparkSession.createDataFrame(shares, "kind long, shares array<struct<upto: long, arm: int>>")
    dealt = rows.join(F.broadcast(plan), "kind")  # one row per encoded context
    whole = dealt.where(F.size("shares") == 1).withColumn("arm_index", F.col("shares")[0]["arm"])
    split = ordered_index(dealt.where(F.size("shares") > 1), ["kind"], ["draw", key], F.shiftrightunsigned("draw", 54), "place")
    split = split.withColumn("arm_index", F.filter("shares", lambda s: F.col("place") < s["upto"])[0]["arm"])
    return whole.select(*customers.columns, "arm_index").unionByName(split.select(*customers.columns, "arm_index"))
