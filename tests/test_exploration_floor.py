"""Least shares of offers: against every possible assignment, and on the tables."""

import itertools
import random

import numpy as np
import pytest

from offerlab.operators.floors import assign_with_floor, best_assignment
from offerlab.plans import exploration, policies


def exhaustive(scores, least):
    """Largest sum of scores over all assignments of single customers that give every offer its least number."""
    best = None
    for choice in itertools.product(range(scores.shape[1]), repeat=len(scores)):
        total = sum(scores[i, k] for i, k in enumerate(choice))
        if np.isfinite(total) and all(choice.count(k) >= n for k, n in enumerate(least)):
            best = total if best is None else max(best, total)
    return best


def test_best_assignment_equals_an_exhaustive_search():
    draw, feasible = random.Random(2), 0
    for _ in range(250):
        offers = draw.randrange(2, 5)
        counts = np.array([draw.randrange(1, 4) for _ in range(draw.randrange(1, 4))])
        scores = np.array([[draw.choice([-np.inf, 0, 1, 2.5, draw.random() * 9]) for _ in range(offers - 1)] + [0.0] for _ in counts])
        least = np.array([draw.randrange(3) for _ in range(offers)])
        want = exhaustive(np.repeat(scores, counts, axis=0), least)
        if want is None:
            with pytest.raises(ValueError):
                best_assignment(counts, scores, least)
            continue
        feasible += 1
        given = best_assignment(counts, scores, least)
        assert (given.sum(axis=1) == counts).all() and (given.sum(axis=0) >= least).all() and (given >= 0).all()
        assert (given * np.where(given > 0, scores, 0)).sum() == pytest.approx(want)
    assert feasible > 100


def test_one_kind_is_shared_out_and_narrow_offers_get_all_they_can(spark):
    rows = [(f"c{i}", [5.0, 1.0, None, 0.0]) for i in range(90)] + [(f"d{i}", [5.0, None, 2.0, 0.0]) for i in range(3)]
    got = assign_with_floor(spark.createDataFrame(rows, "client_event_id string, scores array<double>"), 0.1).collect()
    count = [sum(r.arm_index == k for r in got) for k in range(4)]
    assert count == [72, 9, 3, 9] and all(r.scores[r.arm_index] is not None for r in got)
    empty = spark.createDataFrame([], "client_event_id string, scores array<double>")
    assert assign_with_floor(empty, 0.1).collect() == []


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_every_offer_gets_its_share_of_the_customers(spark, request, which):
    root = request.getfixturevalue(which)
    got = exploration.exploration_floor(spark, root).toPandas()
    policy = policies.linucb_decide(spark, root).toPandas().set_index("client_event_id")
    assert len(got) == len(policy) and (got.policy_offer_id.to_numpy() == policy.loc[got.client_event_id].offer_id.to_numpy()).all()
    least = int(0.02 * len(got))
    assert got.offer_id.nunique() == 7 and got.offer_id.value_counts().min() >= least
    changed = got[got.offer_id != got.policy_offer_id]
    assert (changed.reason_codes.str[0] == "EXPLORATION_FLOOR_APPLIED").all() and len(changed) > 0
    assert got.score.sum() < policy.score.sum()
    free = exploration.exploration_floor(spark, root, floor=0.0).toPandas()
    assert free.score.sum() == pytest.approx(policy.score.sum())
