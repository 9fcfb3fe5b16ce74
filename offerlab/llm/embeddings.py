"""Near-duplicate embeddings by cosine similarity within a label."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm.graph import components, local_roots
from offerlab.llm.store import corpus_table, stored

BLOCK_ROWS, TILE_ROWS, PAIRS_AT_ONCE = 2048, 512, 1 << 15


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 values q, scales s and two norms per vector: of s*q and of the error x - s*q."""
    scale = np.abs(vectors).max(axis=1) / 127
    values = np.rint(vectors / scale[:, None]).astype(np.int8)
    near = values * scale[:, None]
    return values, scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with <x[i], y[j]> >= threshold, for unit vectors in double precision.

    Tiles of int8 products come first. <x, y> is off by at most |ex| |y| + |sx qx| |ey|, so
    only pairs that reach the threshold with this bound are computed in full.
    """
    (qx, sx, nx, ex), (qy, sy, _, ey) = quantised(x), quantised(y)
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds every int8 product sum
    rows, cols = [], []
    for i in range(0, len(x), TILE_ROWS):
        t = slice(i, i + TILE_ROWS)
        most = (qx[t].astype(exact) @ qy.astype(exact).T) * sx[t, None] * sy + ex[t, None] + nx[t, None] * ey
        a, b = np.nonzero(most >= threshold - 1e-9)
        for k in range(0, len(a), PAIRS_AT_ONCE):
            u, v = a[k:k + PAIRS_AT_ONCE] + i, b[k:k + PAIRS_AT_ONCE]
            hit = np.einsum("ij,ij->i", x[u], y[v]) >= threshold
            rows.append(u[hit].astype(np.int32)), cols.append(v[hit].astype(np.int32))
    return (np.concatenate(rows), np.concatenate(cols)) if rows else (np.empty(0, np.int32),) * 2


def tile_links(threshold: float):
    """applyInPandas function over one pair of blocks: links counted per vector, and links that join the same vectors."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("side", kind="stable")
        x = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, copies = tile["first"].to_numpy(), tile["copies"].to_numpy()
        cut = int((tile["side"] == 0).sum())
        if cut == len(tile) and tile["i"].iloc[0] == tile["j"].iloc[0]:
            a, b = close_pairs(x, x, threshold)
            a, b = a[a < b], b[a < b]
        else:
            a, b = close_pairs(x[:cut], x[cut:], threshold) if 0 < cut < len(tile) else (np.empty(0, int),) * 2
            b = b + cut
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root, some = local_roots(len(ids), a, b), links > 0
        return pd.DataFrame({"a": ids[some], "b": ids[root[some]], "links": links[some].astype(np.int64)})

    return run


def embedding_groups(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: id, n_links (other vectors linked directly),
    component_id (smallest id reachable, itself included) and kept (id is component_id).
    Vectors that are null, empty, all zero or hold null or non-finite values, and those
    without a label, link with nothing; nor do vectors of different lengths. Equal
    vectors of a label are merged and counted, so copies are compared once. The others
    are dealt into blocks and every pair of blocks of a label is one task's group.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col), F.col(label_col).alias("label"), v.alias("embedding"), usable.alias("usable"))
    distinct = stored(rows.where("usable").groupBy("label", "embedding")
                      .agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    kind = ["label", F.size("embedding").alias("length")]
    blocks = stored(distinct.groupBy(*kind).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")), "blocks")
    dealt = (distinct.withColumn("length", F.size("embedding")).join(blocks, ["label", "length"])
             .withColumn("block", F.pmod(F.xxhash64("first"), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    tiles = dealt.select("label", "length", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"), "first", "copies", "embedding")
    links = stored(tiles.groupBy("label", "length", "i", "j")
                   .applyInPandas(tile_links(threshold), "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = (distinct.join(counts, "first", "left")
              .join(components(links.select("a", "b")).withColumnRenamed("node", "first"), "first", "left"))
    groups = stored(groups.select(
        F.col("label").alias("l"), F.col("embedding").alias("e"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("group")), "groups")
    same = F.col("usable") & (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))
    return (rows.join(groups, same, "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within their labels."""
    return embedding_groups(corpus_table(spark, tables_dir, "embeddings"))
