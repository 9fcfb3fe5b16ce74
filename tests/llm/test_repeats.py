"""Removal of repeated byte strings against a set of all strings seen."""

import random

import pytest

from offerlab.llm.repeats import remove_repeats


def reference(rows, length):
    seen, found = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - length + 1):
            if raw[k:k + length] in seen:
                gone[k:k + length] = [True] * length
            seen.add(raw[k:k + length])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found[i] = len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)
    return found


@pytest.mark.parametrize("length", [40, 100])
def test_removed_bytes_equal_brute_force(documents, length):
    draw = random.Random(length)
    words = ["a", "bé", "the", "xy zw", "ü", "0", "ab"] + [f"w{i}" for i in range(60)]
    passages = [" ".join(draw.choices(words, k=draw.choice([20, 40, 80]))) for _ in range(12)]
    rows = [(5000, None), (5001, ""), (5002, "a" * 1000), (5003, "ab" * 400), (5004, "a" * 99), (5005, "x" + "a" * 100)]
    for i in range(200):
        parts = []
        for _ in range(draw.randint(0, 6)):
            part = draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choices(words, k=30))
            start = draw.randrange(len(part)) if draw.random() < 0.4 else 0
            parts.append(part[start:start + draw.randint(50, 300)])
        rows.append((i * 3 - 20, draw.choice(["", " ", "\0"]).join(parts)))
    rows.append((6000, rows[-1][1]))
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(documents(rows).repartition(7), length).collect()}
    assert got == reference(rows, length)


def test_no_documents(documents):
    assert remove_repeats(documents([])).count() == 0
