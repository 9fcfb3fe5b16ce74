"""Retrieval by meaning: chunks and queries compared in the space of the corpus's main concepts.

The concepts are the right singular vectors of the TF-IDF matrix for its largest
singular values (latent semantic analysis). MLlib multiplies the distributed matrix;
the driver and every Python worker hold one vector per concept, 800 bytes a term for
100 concepts, so the vocabulary and not the number of chunks bounds the memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.ordering import ordered_index
from offerlab.operators.retrieval import normalised, term_counts
from offerlab.session import stored

CONCEPTS = 100
#: singular values below this share of the largest one count as zero
ZERO = 1e-4


def vectors(weights: DataFrame, columns: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with its terms' matrix columns, in order, and their weights."""
    entries = F.sort_array(F.collect_list(F.struct("column", "weight")))
    return (weights.join(columns, "term").groupBy(*keys).agg(entries.alias("_e"))
            .select(*keys, F.col("_e.column").alias("columns"), F.col("_e.weight").alias("weights")))


def concept_vectors(rows: DataFrame, n_terms: int, k: int = CONCEPTS) -> np.ndarray:
    """The right singular vectors of the ``k`` largest non-zero singular values, one column each."""
    sparse = F.udf(lambda columns, weights: Vectors.sparse(n_terms, columns, weights), VectorUDT())
    matrix = rows.select(sparse("columns", "weights").alias("row")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return RowMatrix(matrix, 0, n_terms).computeSVD(min(k, n_terms), rCond=ZERO).V.toArray()
    finally:
        matrix.unpersist()


def semantic_search(queries: DataFrame, postings: DataFrame, idf: DataFrame, k: int = 3, concepts: int = CONCEPTS) -> DataFrame:
    """Top-k chunks per ``query_id`` by the cosine of their concept projections (score > 0), ties by path then chunk_no.

    Every chunk is compared with every query, so the result is exact. Queries are few
    and short; they are weighted as in the text index. Rows without a known term, or
    whose projection has no length, match nothing.
    """
    order = F.xxhash64("term")
    columns = stored(ordered_index(idf.select("term"), [], [order, "term"], F.shiftright(order, 52), "column")
                     .select("term", F.col("column").cast("int").alias("column")), "term_columns")
    n_terms = columns.count()
    chunks = stored(vectors(postings, columns, ["path", "chunk_no"]), "chunk_vectors")
    counts = term_counts(queries, ["query_id"], "query").join(idf.select("term"), "term", "left_semi")
    asked = vectors(normalised(counts, idf, ["query_id"]), columns, ["query_id"]).orderBy("query_id").collect() if n_terms else []
    schema = queries.select("query_id").schema.add("path", "string").add("chunk_no", "integer").add("score", "double")
    if not asked:
        return queries.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0))
    space = concept_vectors(chunks, n_terms, concepts)
    projected = np.array([np.asarray(q["weights"]) @ space[q["columns"]] for q in asked])
    length = np.linalg.norm(projected, axis=1)
    ids, directions = np.array([q["query_id"] for q in asked])[length > 0], (projected / np.where(length, length, 1)[:, None])[length > 0]
    shared = queries.sparkSession.sparkContext.broadcast(space)

    def compare(batches):
        for pdf in batches:
            rows = np.array([w @ shared.value[c] for c, w in zip(pdf["columns"], pdf["weights"])]).reshape(len(pdf), -1)
            norm = np.linalg.norm(rows, axis=1)
            scores = rows @ directions.T / np.where(norm, norm, 1)[:, None]
            at, query = np.nonzero(scores > 0)
            yield pd.DataFrame({"query_id": ids[query], "path": pdf["path"].to_numpy()[at],
                                "chunk_no": pdf["chunk_no"].to_numpy()[at], "score": scores[at, query]})

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "path", "chunk_no")
    return chunks.mapInPandas(compare, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
