"""Text jobs against plain-Python versions written from their definitions."""

import math
import re
from collections import Counter

import pytest

from offerlab.plans import retrieval
from offerlab.sources.tables import read

MAX = 500


def chunk_py(text):
    lines = re.split(r"\r\n|\r|\n", text)
    blocks, cur = [], []
    for ln in lines:
        if ln.startswith("#") and cur:
            blocks.append(cur)
            cur = []
        cur.append(ln)
    if cur:
        blocks.append(cur)
    out = []
    for b in blocks:
        t = "\n".join(b).strip()
        for i in range(0, len(t), MAX):
            piece = t[i:i + MAX]
            if piece.strip():
                out.append(piece)
    return out


def corpus_chunks(spark, root):
    docs = read(spark, root, "policy_docs").collect()
    out = {}
    for d in docs:
        if d.path.endswith(".md"):
            for i, c in enumerate(chunk_py(d.text)):
                out[(d.path, i)] = c
    return out


def terms_py(text):
    toks = re.findall(r"(?u)\b\w\w+\b", text.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def tfidf_py(chunks):
    n = len(chunks)
    tf = {k: Counter(terms_py(c)) for k, c in chunks.items()}
    df = Counter(t for c in tf.values() for t in c)
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}
    out = {}
    for k, c in tf.items():
        raw = {t: f * idf[t] for t, f in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            out[(k[0], k[1], t)] = v / norm
    return out, idf


def clean_py(chunk):
    t = chunk.replace("`", "")
    t = re.sub(r"(?m)^[#>\-*\s]+", "", t)
    t = t.replace("*", "")
    t = re.sub(r"\s+", " ", t).strip()
    s = re.split(r"(?<=[.!?])\s+", t)
    first = s[0] if s and s[0] else "—"
    two = " ".join(s[:2]) or "—"
    return t, first, two


@pytest.fixture(params=["tables_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_chunks(spark, root):
    want = corpus_chunks(spark, root)
    got = {(r.path, r.chunk_no): r.chunk for r in retrieval.chunk_documents(spark, root).collect()}
    assert got == want


def test_snippets(spark, root):
    want = {k: clean_py(c) for k, c in corpus_chunks(spark, root).items()}
    got = {(r.path, r.chunk_no): (r.clean_text, r.first_sentence, r.first_two)
           for r in retrieval.clean_snippets(spark, root).collect()}
    assert got == want


def test_tfidf(spark, root):
    want, _ = tfidf_py(corpus_chunks(spark, root))
    got = {(r.path, r.chunk_no, r.term): r.weight for r in retrieval.tfidf_index(spark, root).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in want)


def test_retrieve_topk(spark, root):
    chunks = corpus_chunks(spark, root)
    weights, idf = tfidf_py(chunks)
    by_chunk = {}
    for (p, c, t), w in weights.items():
        by_chunk.setdefault((p, c), {})[t] = w
    got = {}
    for r in retrieval.retrieve_topk(spark, root).collect():
        got.setdefault(r.offer_id, []).append((r.rank, r.path, r.chunk_no, r.score))
    for offer in read(spark, root, "offer_catalog").collect():
        q = Counter(t for t in terms_py(f"offer {offer.name} eligibility margin suitability") if t in idf)
        raw = {t: f * idf[t] for t, f in q.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        qv = {t: v / norm for t, v in raw.items()}
        scores = [(-sum(qv[t] * w.get(t, 0.0) for t in qv), k[0], k[1]) for k, w in by_chunk.items()]
        top = sorted(s for s in scores if -s[0] > 0)[:3]
        want = [(i + 1, p, c, round(-s, 4)) for i, (s, p, c) in enumerate(top)]
        assert sorted(got.get(offer.offer_id, [])) == want
