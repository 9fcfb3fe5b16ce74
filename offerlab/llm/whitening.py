"""Whitening of embeddings with distributed block matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.ordering import ordered_index
from offerlab.llm.store import stored

BLOCK_ROWS, BLOCKS_PER_TASK, INDEX_BUCKETS = 1024, 8, 4096


@dataclass
class Whitening:
    """What ``whiten`` fitted: numbers of the input and one direction (column) per component, by falling variance."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def product(a: BlockMatrix, b: BlockMatrix, tasks: int) -> BlockMatrix:
    """a times b, the blocks of the inner dimension shared among ``tasks`` tasks (PySpark's own method gives them all to one)."""
    java = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(java, a.rowsPerBlock, b.colsPerBlock)


def centred_blocks(rows: DataFrame, centre: np.ndarray) -> DataFrame:
    """Rows (row, values) less ``centre``, ``BLOCK_ROWS`` to a block, written once for all products."""

    def blocks(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row")
        values = np.stack(part["values"].to_numpy()) - centre
        return pd.DataFrame({"block": [part["row"].iloc[0] // BLOCK_ROWS], "height": [len(part)], "values": [values.ravel()]})

    return stored(rows.groupBy(F.expr(f"row div {BLOCK_ROWS}").alias("block"))
                  .applyInPandas(blocks, "block long, height int, values array<double>"), "blocks")


def block_matrix(blocks: DataFrame, width: int, stripes: int = 1) -> BlockMatrix:
    """The matrix of ``blocks``; block i stands in column i mod ``stripes``."""
    return BlockMatrix(blocks.rdd.map(lambda b: ((b.block, b.block % stripes), DenseMatrix(b.height, width, b["values"], True))),
                       BLOCK_ROWS, width)


def covariance(blocks: DataFrame, width: int, count: int) -> np.ndarray:
    """Covariance, with divisor ``count``, of the columns of centred blocks."""
    x = block_matrix(blocks, width)
    tasks = -(-count // (BLOCK_ROWS * BLOCKS_PER_TASK))
    return product(x.transpose(), x, tasks).toLocalMatrix().toArray() / count


def projected(blocks: DataFrame, count: int, onto: np.ndarray) -> DataFrame:
    """Centred blocks times the small matrix ``onto``, as (row, values)."""
    stripes = int(np.ceil(np.sqrt(count / BLOCK_ROWS)))  # copies of the small matrix, so that as many tasks share each part
    height, width = onto.shape
    small = blocks.sparkSession.sparkContext.parallelize(
        [((i, 0), DenseMatrix(height, width, onto.ravel(order="F"))) for i in range(stripes)], 1)
    result = product(block_matrix(blocks, height, stripes), BlockMatrix(small, height, width), stripes)

    def lines(block) -> Iterator[tuple[int, list[float]]]:
        (i, _), values = block
        return ((i * BLOCK_ROWS + k, line) for k, line in enumerate(values.toArray().tolist()))

    return blocks.sparkSession.createDataFrame(result.blocks.flatMap(lines), "row long, values array<double>")


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """Project vectors onto their first principal components, each scaled to variance 1.

    Returns (id, vector, whitened: one double per component) for every usable vector, and the
    fit. Null and empty vectors and those that hold null or non-finite values are left out;
    so are those of another length than most have. Components without variance are left
    out too, so equal vectors get an empty list. Repeated ids are kept. Without usable
    vectors the table is empty and there is no fit.

    Only sums and the covariance, whose size is that of one vector squared, reach the driver.
    """
    v = F.col(vector_col)
    usable = vectors.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0))
    usable = usable.select(F.col(id_col).alias("id"), v.alias("vector"), F.transform(v, lambda x: x.cast("double")).alias("values"))
    sizes = usable.groupBy(F.size("values").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    none = usable.select(F.col("id").alias(id_col), "vector", F.array().cast("array<double>").alias("whitened")).limit(0)
    if sizes is None:
        return none, None
    draw = F.xxhash64("id", "values")
    rows = stored(ordered_index(usable.where(F.size("values") == sizes["size"]).withColumn("draw", draw), [], ["draw"],
                                F.pmod("draw", F.lit(INDEX_BUCKETS)), "row").drop("draw"), "vectors")
    count = sizes["n"]
    sums = np.array([r["total"] for r in rows.select(F.posexplode("values").alias("at", "value")).groupBy("at")
                     .agg(F.sum("value").alias("total")).orderBy("at").collect()])
    blocks = centred_blocks(rows, sums / count)
    variances, directions = np.linalg.eigh(covariance(blocks, len(sums), count))
    total = variances.sum()
    firm = variances > len(variances) * np.finfo(float).eps * variances.max()
    keep = np.flatnonzero(firm)[::-1][:components]
    variances, directions = variances[keep], directions[:, keep]
    if not len(keep):
        return (rows.select(F.col("id").alias(id_col), "vector", F.array().cast("array<double>").alias("whitened")),
                Whitening(count, sums, variances, directions, variances, 0.0))
    white = stored(projected(blocks, count, directions / np.sqrt(variances)), "whitened")
    again = covariance(centred_blocks(white, np.zeros(len(keep))), len(keep), count)
    error = np.abs(again - np.eye(len(keep))).max()
    return (rows.join(white.withColumnRenamed("values", "whitened"), "row").select(F.col("id").alias(id_col), "vector", "whitened"),
            Whitening(count, sums, variances, directions, variances / total, float(error)))


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector of whole numbers and component, with the figures by which to check the fit.

    deviation is the vector's squared distance from the mean, times the number of vectors squared.
    """
    white, fit = whiten(vectors, components)
    if fit is None:
        fit = Whitening(0, np.empty(0), *[np.empty(0)] * 3, 0.0)
    sums = F.array(*[F.lit(int(s)) for s in fit.sums]).cast("array<bigint>")
    gaps = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: F.lit(fit.rows) * x - s)
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    return (white.withColumn("deviation", F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap * gap))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
