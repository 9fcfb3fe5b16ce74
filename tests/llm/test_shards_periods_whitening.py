"""Sharding, periodic runs and whitening against plain versions on small rows."""

import random

import numpy as np
import pytest

from offerlab.llm.periods import document_runs, periodic_runs, run_digests
from offerlab.llm.shards import balanced_shards, document_shards, longest_first, write_shards
from offerlab.llm.whitening import whiten, whitened_components


def loads(rows, shards):
    return sorted(sum(r.size for r in rows if r.shard == s) for s in range(shards))


def test_longest_first_gives_each_item_to_the_least_loaded_shard():
    sizes = [(random.Random(3).randrange(1, 50), k) for k in range(40)]
    want, load = {}, [0, 0, 0]
    for size, key in sorted(sizes, key=lambda x: (-x[0], x[1])):
        shard = load.index(min(load))
        want[key], load[shard] = shard, load[shard] + size
    got = longest_first(sizes, 3)
    assert sorted(sum(s for s, k in sizes if got[k] == i) for i in range(3)) == sorted(load)


def test_shards_are_even_keep_copies_together_and_number_their_rows(documents):
    texts = [("word " * (1 + 7 * i % 40)) + str(i) for i in range(60)]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(100 + i, texts[5]) for i in range(30)] + [(200, None), (201, ""), (5, texts[5])])
    rows = balanced_shards(docs, 4).collect()
    assert len(rows) == 93 and rows[0].source == "s" and rows[0].score == 1.5
    assert len({r.shard for r in rows if r.text == texts[5]}) == 1
    assert len({r.shard for r in rows if not r.text}) == 1 and {r.size for r in rows if not r.text} == {1}
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    groups = {}
    for r in rows:
        groups[r.text] = groups.get(r.text, 0) + r.size
    places = longest_first([(size, text or "") for text, size in groups.items()], 4)
    assert loads(rows, 4) == sorted(sum(n for t, n in groups.items() if places[t or ""] == s) for s in range(4))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, balanced_shards(docs.repartition(7), 4).collect()))


def test_shards_of_a_table_without_rows_and_of_a_dominant_text(documents, tmp_path):
    assert balanced_shards(documents([]), 4).collect() == []
    docs = documents([(i, "the same long text " * 20) for i in range(50)] + [(100 + i, f"text {i}") for i in range(50)])
    rows = balanced_shards(docs, 3).collect()
    assert loads(rows, 3)[2] == 50 * 381 and loads(rows, 3)[1] - loads(rows, 3)[0] <= 8
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3


def plain_runs(words, min_words, min_periods):
    """Every maximal stretch of every period, kept if no shorter period fits it."""
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(min_words, min_periods * q) and all(part[d:] != part[:-d] for d in range(1, q)):
                found.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw):
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 9])) for _ in range(draw.randrange(110))]
    for _ in range(draw.randrange(4) if words else 0):
        start, period = draw.randrange(len(words)), draw.randrange(1, 15)
        for i in range(start + period, draw.randrange(start, len(words)) + 1):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least", [(24, 3), (6, 3), (10, 4), (26, 3)])
def test_periodic_runs_equal_a_search_of_every_period(least):
    draw, total = random.Random(5), 0
    for _ in range(700):
        words = repetitive(draw)
        want = plain_runs(words, *least)
        assert periodic_runs(words, *least) == want
        total += len(want)
    assert total > 100


def test_document_runs_and_collapsed_text(documents):
    row = "one two three"
    texts = [None, "", " \n", f"start {' '.join([row] * 9)} one end", "again " * 50000, "plain words\tof no  repetition"]
    got = {r.doc_id: r for r in document_runs(documents(list(enumerate(texts)))).collect()}
    assert [len(got[i].runs) for i in range(6)] == [0, 0, 0, 1, 1, 0]
    assert tuple(got[3].runs[0]) == (1, 28, 3) and got[3].collapsed == "start one two three end"
    assert tuple(got[4].runs[0]) == (0, 50000, 1) and got[4].collapsed == "again"
    assert got[5].collapsed == "plain words of no repetition" and got[0].collapsed == ""
    assert document_runs(documents([])).collect() == []
    digests = {r.doc_id: r for r in run_digests(documents(list(enumerate(texts)))).collect()}
    assert (digests[3].start, digests[3].length, digests[3].period, digests[3].exponent_milli) == (1, 28, 3, 9333)
    assert digests[0].n_runs == 0 and digests[0].start is None and digests[0].runs_sha256 == digests[1].collapsed_sha256


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<double>, row int, values double")


def test_whitening_equals_a_local_eigendecomposition(spark):
    x = np.random.default_rng(4).normal(size=(3000, 6)) @ np.random.default_rng(5).normal(size=(6, 6)) * 50 + 1e5
    odd = [(9001, None), (9002, []), (9003, [1.0] * 5 + [None]), (9004, [float("nan")] * 6), (9005, [float("inf")] * 6), (9006, [1.0])]
    white, fit = whiten(vectors(spark, list(enumerate(x.tolist())) + odd), 4)
    rows = sorted(white.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(3000)) and fit.rows == 3000 and fit.identity_error < 1e-9
    c = x - x.mean(0)
    e, u = np.linalg.eigh(c.T @ c / len(x))
    want = (c @ u / np.sqrt(e))[:, ::-1][:, :4]
    got = np.array([r.whitened for r in rows])
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-8
    assert fit.explained == pytest.approx(e[::-1][:4] / e.sum())


def test_whitening_without_variance_or_rows(spark):
    white, fit = whiten(vectors(spark, [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [3.0, 4.0])]), 2)
    assert sorted((r.vec_id, r.whitened) for r in white.collect()) == [(1, []), (1, []), (2, [])] and fit.rows == 3
    assert whiten(vectors(spark, [(1, None)]), 2)[1] is None
    assert whitened_components(vectors(spark, [])).collect() == []
    rows = whitened_components(vectors(spark, [(i, [float(i), 5.0]) for i in range(4)])).collect()
    assert {r.component for r in rows} == {1} and {r.vec_id: r.deviation for r in rows} == {0: 36, 1: 4, 2: 4, 3: 36}
