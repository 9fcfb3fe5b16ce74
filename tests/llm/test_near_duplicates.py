"""Near-duplicate operators against brute force over all pairs."""

import itertools
import random

import numpy as np
import xxhash

from offerlab.llm.embeddings import close_pairs, embedding_groups
from offerlab.llm.graph import components
from offerlab.llm.simhash import simhash_groups


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def reference_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(documents):
    draw = random.Random(3)
    base = [" ".join(draw.choices(["Ab", "cé", "d e", "f", "G1", "hh"], k=400)) for _ in range(6)]
    rows = [(9, None), (8, ""), (7, " \n "), (6, "one"), (5, "ONE")]
    for text in base:
        for _ in range(12):
            words = text.split(" ")
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = draw.choice(["neu", "x"])
            rows.append((len(rows) + 100, draw.choice([" ", "\n"]).join(words)))
    rows += [(900 + i, base[0]) for i in range(30)]
    want = {i: reference_fingerprint(t) for i, t in rows}
    near = [(a, b) for a, b in itertools.combinations(want, 2) if (want[a] ^ want[b]).bit_count() <= 4]
    root = smallest_reachable(want, near)
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash_groups(documents(rows)).collect()}
    assert got == {i: (want[i], root[i]) for i in want}
    assert len({root[i] for i in want}) > 3
    assert simhash_groups(documents([])).count() == 0


def test_embedding_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(15, 24))
    vectors = [(int(i), (centres[i % 15] + rng.normal(size=24) * 0.25).tolist(), int(i % 2) if i % 11 else None) for i in range(260)]
    vectors += [(1000 + i, vectors[1][1], 1) for i in range(5)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 0.0]]
    rows = vectors + [(2000 + i, v, 1) for i, v in enumerate(odd)]
    links = []
    for (a, x, la), (b, y, lb) in itertools.combinations(vectors, 2):
        x32, y32 = np.float32(x).astype(float), np.float32(y).astype(float)
        if la is not None and la == lb and x32 @ y32 / np.linalg.norm(x32) / np.linalg.norm(y32) >= 0.93:
            links.append((a, b))
    root = smallest_reachable([r[0] for r in rows], links)
    counts = {r[0]: sum(r[0] in link for link in links) for r in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_groups(df).collect()}
    assert len(links) > 50
    assert got == {i: (counts[i], root[i], root[i] == i) for i in root}
    assert embedding_groups(df.limit(0)).count() == 0


def test_quantisation_loses_no_pair_at_the_threshold():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    exact = x @ x.T
    threshold = float(np.sort(exact[np.triu_indices(900, 1)])[-2000])
    got = set(zip(*close_pairs(x, x, threshold - 1e-12)))
    assert {(a, b) for a, b in got if a < b} == {(a, b) for a, b in zip(*np.nonzero(exact >= threshold - 1e-12)) if a < b}
