"""Retrieval by meaning against a whole singular value decomposition of the same weights."""

import numpy as np
import pytest

from offerlab.operators.retrieval import normalised, term_counts, tfidf
from offerlab.operators.semantic import semantic_search
from offerlab.plans import retrieval
from offerlab.plans.base import Inputs


@pytest.mark.parametrize("root", ["tables_dir", "odd_dir"])
def test_semantic_retrieval_equals_the_whole_decomposition(spark, request, root):
    root = request.getfixturevalue(root)
    inp = Inputs(spark, root)
    postings, idf = tfidf(retrieval.chunk_rows(inp))
    rows = postings.toPandas()
    chunks, terms = sorted(set(zip(rows["path"], rows["chunk_no"]))), sorted(set(rows["term"]))
    at, column = {c: i for i, c in enumerate(chunks)}, {t: i for i, t in enumerate(terms)}
    w = np.zeros((len(chunks), len(terms)))
    w[[at[c] for c in zip(rows["path"], rows["chunk_no"])], [column[t] for t in rows["term"]]] = rows["weight"]
    _, s, vt = np.linalg.svd(w, full_matrices=False)
    space = vt[:min(100, int((s > 1e-9 * s[0]).sum()))].T
    projected = w @ space
    queries = retrieval._offer_queries(inp).withColumnRenamed("offer_id", "query_id")
    counts = term_counts(queries, ["query_id"], "query").join(idf.select("term"), "term", "left_semi")
    asked = {}
    for r in normalised(counts, idf, ["query_id"]).collect():
        asked.setdefault(r["query_id"], np.zeros(len(terms)))[column[r["term"]]] = r["weight"]
    got = {}
    for r in retrieval.semantic_retrieval(spark, root).collect():
        got.setdefault(r["offer_id"], {})[r["rank"]] = r
    assert set(got) == set(asked)
    for offer, q in asked.items():
        q = q @ space
        scores = projected @ q / np.maximum(np.linalg.norm(projected, axis=1) * np.linalg.norm(q), 1e-300)
        top = np.sort(scores)[::-1][:3]
        assert [got[offer][i + 1]["score"] for i in range(3)] == pytest.approx(list(top), abs=1e-4)
        for r in got[offer].values():
            assert scores[at[(r["path"], r["chunk_no"])]] == pytest.approx(r["score"], abs=1e-4)


def test_chunks_without_a_shared_word_are_found(spark):
    """Made-up chunks: 'loan' and 'credit' occur in the same surroundings, so a query for one finds the other."""
    texts = ["loan rates monthly", "credit rates monthly", "loan rates yearly", "credit rates yearly", "garden flowers bloom",
             "garden roses bloom"]
    chunks = spark.createDataFrame([("a.md", i, t) for i, t in enumerate(texts)], "path string, chunk_no int, chunk string")
    queries = spark.createDataFrame([("q", "loan"), ("none", "unknown words")], "query_id string, query string")
    found = semantic_search(queries, *tfidf(chunks), k=4, concepts=2).collect()
    assert {r["query_id"] for r in found} == {"q"} and {r["chunk_no"] for r in found} == {0, 1, 2, 3}
    assert semantic_search(queries, *tfidf(chunks.limit(0))).collect() == []
