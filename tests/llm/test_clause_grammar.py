"""The clause grammar of toxicity scores, on insults made up for the tests."""

import random

import numpy as np
import pytest

from offerlab.llm.toxicity import ADDRESS, CLAUSES, MARKS, NEGATION, QUOTATION, clause_features

INSULTS = {"grum": 3.0}
KINDS = ["insult", "aimed", "denied", "quoted", "violence", "threat"]


@pytest.mark.parametrize("text, wanted", [
    ("a grumpfish swims", {"insult": 3}),
    ("you grumpfish", {"aimed": 3}),
    ("Grumpfish, all of you!", {"aimed": 3}),
    ("a grumpfish. You swim", {"insult": 3}),
    ("you are not a grumpfish", {"denied": 3}),
    ("not one of the many grumpfish", {"insult": 3}),
    ("she wrote: you grumpfish. You grumpfish", {"quoted": 3, "aimed": 3}),
    ("I will hurt you", {"threat": 1}),
    ("I will never hurt you", {}),
    ("falls hurt", {"violence": 1}),
    ("", {}), (None, {}),
])
def test_clauses_count_by_what_they_do(text, wanted):
    got = np.expm1(clause_features(text, INSULTS))
    assert dict(zip(KINDS, got.round(6))) == {k: wanted.get(k, 0) for k in KINDS}


def test_composed_table_equals_the_machines_in_turn():
    draw = random.Random(3)
    marks = sorted({"word", "insult", *MARKS.values()})
    states, state = [0, 0, 0], 0
    for mark in draw.choices(marks, k=5000):
        wanted = mark
        for i, machine in enumerate((NEGATION, QUOTATION, ADDRESS)):
            states[i], wanted = machine.get((states[i], wanted), (states[i], wanted))
        state, got = CLAUSES[state][mark]
        assert got == wanted and got not in ("target", "report", "not", "colon")
