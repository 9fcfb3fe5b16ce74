"""Neural contextual policy: an MLP on the context plus a one-hot offer.

Two ReLU layers of ``hidden`` units with dropout, one logit, cross-entropy loss
and Adam. Spark reduces the feedback to weighted distinct (context, offer,
outcome) rows and keeps them in blocks. In every step each task computes the
gradient of its blocks and Spark adds them up. The walk-forward replay trains one
network per day, the days in parallel. Scoring is a vectorised forward pass per
Arrow batch, with dropout masks keyed by (customer, offer) so a re-run gives the
same choices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.operators.features import DIM
from offerlab.operators.offers import Catalog
from offerlab.session import stored

HIDDEN = 32
DROPOUT = 0.1
LEARNING_RATE = 0.04
EPOCHS = 80
#: blocks of training rows: at least so many, and more once they would exceed so many rows
MIN_BLOCKS, BLOCK_ROWS = 16, 50_000
#: gradients are added as whole multiples of 1 / GRADIENT_UNITS, so their sum does not depend on the order
GRADIENT_UNITS = 2.0 ** 44
XS = [f"x{i}" for i in range(DIM)]


def training_rows(feedback: DataFrame, contexts: DataFrame, catalog: Catalog) -> DataFrame:
    """Weighted distinct (x, offer index, converted) rows of all feedback with a known context."""
    idx = F.create_map(*[x for a in catalog.arms for x in (F.lit(a.offer_id), F.lit(a.index))])
    per = feedback.groupBy("client_event_id", "offer_id", "converted").agg(F.count(F.lit(1)).alias("n"))
    xs = [f"x{i}" for i in range(DIM)]
    return (per.join(contexts.select("client_event_id", *xs), "client_event_id")
            .groupBy(*xs, F.element_at(idx, F.col("offer_id")).alias("arm"), F.col("converted").cast("double").alias("y"))
            .agg(F.sum("n").cast("double").alias("w")))


def _inputs(x: np.ndarray, arm: np.ndarray, k: int) -> np.ndarray:
    onehot = np.zeros((len(arm), k))
    onehot[np.arange(len(arm)), arm] = 1.0
    return np.hstack([x, onehot])


class Adam:
    """Weights of the network as one vector, and their steps along gradients."""

    def __init__(self, n_in: int, hidden: int = HIDDEN, lr: float = LEARNING_RATE, seed: int = 42):
        rng = np.random.default_rng(seed)
        layers = []
        for a, b in [(n_in, hidden), (hidden, hidden), (hidden, 1)]:
            bound = np.sqrt(6.0 / (a + b))
            layers.append((rng.uniform(-bound, bound, (a, b)), np.zeros(b)))
        self.n_in, self.hidden, self.lr, self.t = n_in, hidden, lr, 0
        self.params = _flatten(layers)
        self.m, self.v = np.zeros_like(self.params), np.zeros_like(self.params)

    def step(self, gradient: np.ndarray) -> None:
        self.t += 1
        self.m = 0.9 * self.m + 0.1 * gradient
        self.v = 0.999 * self.v + 0.001 * gradient ** 2
        self.params = self.params - self.lr * (self.m / (1 - 0.9 ** self.t)) / (np.sqrt(self.v / (1 - 0.999 ** self.t)) + 1e-8)

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return _unflatten(self.params, self.n_in, self.hidden)


def _gradient(params: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, rng: np.random.Generator,
              hidden: int = HIDDEN, dropout: float = DROPOUT) -> np.ndarray:
    """Gradient of the weighted cross-entropy of some rows, with dropout."""
    (w1, c1), (w2, c2), (w3, c3) = _unflatten(params, x.shape[1], hidden)
    m1, m2 = ((rng.random((len(y), hidden)) >= dropout) / (1 - dropout) for _ in range(2))
    h1 = np.maximum(x @ w1 + c1, 0)
    d1 = h1 * m1
    h2 = np.maximum(d1 @ w2 + c2, 0)
    d2 = h2 * m2
    g = ((1 / (1 + np.exp(-(d2 @ w3 + c3)[:, 0])) - y) * w)[:, None]
    g2 = (g @ w3.T) * m2 * (h2 > 0)
    g1 = (g2 @ w2.T) * m1 * (h1 > 0)
    return _flatten([(x.T @ g1, g1.sum(0)), (d1.T @ g2, g2.sum(0)), (d2.T @ g, g.sum(0))])


def _flatten(layers) -> np.ndarray:
    return np.concatenate([np.concatenate([w.reshape(-1), b]) for w, b in layers])


def _unflatten(vec: np.ndarray, n_in: int, hidden: int) -> list[tuple[np.ndarray, np.ndarray]]:
    out, i = [], 0
    for a, b in [(n_in, hidden), (hidden, hidden), (hidden, 1)]:
        w = vec[i:i + a * b].reshape(a, b)
        i += a * b
        out.append((w, vec[i:i + b].copy()))
        i += b
    return out


def fit(rows: DataFrame, n_arms: int, epochs: int = EPOCHS, seed: int = 42) -> list[tuple[np.ndarray, np.ndarray]]:
    """Train on weighted distinct rows by full-batch gradients, computed where the rows lie.

    A row's values decide its block, blocks are sorted, and gradients are added in whole
    units, so the network depends neither on the layout of the rows nor on the number of
    tasks. The driver holds the weights and one gradient per task. Without rows the
    network keeps its first weights.
    """
    net = Adam(DIM + n_arms, seed=seed)
    n, total = rows.agg(F.count(F.lit(1)), F.sum("w")).first()
    if not n or total <= 0:
        return net.layers()

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*XS, "arm", "y"])
        x = _inputs(pdf[XS].to_numpy(float), pdf["arm"].to_numpy(int), n_arms)
        table = np.column_stack([x, pdf["y"].to_numpy(float), pdf["w"].to_numpy(float) / total])
        return pd.DataFrame({"block": [key[0]], "data": [table.tobytes()]})

    count = max(MIN_BLOCKS, -(-n // BLOCK_ROWS))
    packed = stored(rows.groupBy(F.pmod(F.xxhash64(*XS, "arm", "y"), F.lit(count)).alias("block"))
                    .applyInPandas(pack, "block long, data binary"), "training_blocks")
    width = DIM + n_arms + 2
    sc = rows.sparkSession.sparkContext
    tasks = min(count, sc.defaultParallelism)
    blocks = (packed.rdd.map(lambda r: (r["block"], np.frombuffer(r["data"]).reshape(-1, width)))
              .repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        for epoch in range(epochs):
            weights = sc.broadcast(net.params)

            def gradient(item, weights=weights, epoch=epoch):
                block, table = item
                rng = np.random.default_rng([seed, epoch, block])
                g = _gradient(weights.value, table[:, :-2], table[:, -2], table[:, -1], rng)
                return np.rint(g * GRADIENT_UNITS).astype(np.int64)

            net.step(blocks.map(gradient).reduce(np.add) / GRADIENT_UNITS)
            weights.destroy()
    finally:
        blocks.unpersist()
    return net.layers()


def layers_frame(spark, layers, name: str = "neural") -> DataFrame:
    """The network as one row per layer: shape, row-major weights and bias."""
    rows = [(name, i + 1, int(wt.shape[0]), int(wt.shape[1]), wt.reshape(-1).tolist(), bt.tolist())
            for i, (wt, bt) in enumerate(layers)]
    return spark.createDataFrame(rows, "policy_name string, layer int, in_dim int, out_dim int, "
                                       "weights array<double>, bias array<double>")


def _key_hashes(keys: pd.Series) -> np.ndarray:
    return pd.util.hash_pandas_object(keys.astype(object), index=False, categorize=False).to_numpy(np.uint64)


def _masks(keys: np.ndarray, arm: int, n: int, layer: int, seed: int, dropout: float) -> np.ndarray:
    """Dropout masks from keyed uniforms: splitmix64 of (row key hash, offer, layer, unit), one per unit."""
    units = np.arange(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        z = keys[:, None] ^ (np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
                             + np.uint64(arm * 1000003 + layer * 7919) + units[None, :])
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z ^= z >> np.uint64(shift)
            z *= np.uint64(factor)
        z ^= z >> np.uint64(31)
    z >>= np.uint64(11)
    return (z >= np.uint64(math.ceil(dropout * (1 << 53)))) / (1 - dropout)


DECISION = T.StructType([T.StructField("client_event_id", T.StringType()), T.StructField("offer_id", T.StringType()),
                         T.StructField("score", T.DoubleType()), T.StructField("estimate", T.DoubleType()),
                         T.StructField("explored", T.BooleanType()),
                         T.StructField("reason_codes", T.ArrayType(T.StringType()))])


def decide(contexts: DataFrame, gates: list, catalog: Catalog, layers, dropout: float = DROPOUT, seed: int = 42) -> DataFrame:
    """Neural choice per row: score from a dropout-on pass, estimate from the dropout-off pass."""
    k = len(catalog)
    ids = [a.offer_id for a in catalog.arms]
    margins = np.array([a.margin for a in catalog.arms])
    (w1, c1), (w2, c2), (w3, c3) = layers
    df = contexts.select("client_event_id", *[f"x{i}" for i in range(DIM)],
                         *[g.alias(f"_g{i}") for i, g in enumerate(gates)])

    def run(batches):
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(DIM)]].to_numpy(float)
            elig = pdf[[f"_g{i}" for i in range(k)]].to_numpy(bool)
            keys = _key_hashes(pdf["client_event_id"])
            scores = np.full((len(pdf), k), -np.inf)
            ests = np.zeros((len(pdf), k))
            for a in range(k):
                inp = _inputs(x, np.full(len(pdf), a), k)
                h1 = np.maximum(inp @ w1 + c1, 0)
                h2 = np.maximum(h1 @ w2 + c2, 0)
                ests[:, a] = 1 / (1 + np.exp(-(h2 @ w3 + c3)[:, 0]))
                m1 = _masks(keys, a, h1.shape[1], 1, seed, dropout)
                g1 = h1 * m1
                g2 = np.maximum(g1 @ w2 + c2, 0)
                m2 = _masks(keys, a, g2.shape[1], 2, seed, dropout)
                p = 1 / (1 + np.exp(-((g2 * m2) @ w3 + c3)[:, 0]))
                scores[:, a] = np.where(elig[:, a], p * margins[a], -np.inf)
            best = scores.argmax(1)
            exploit = np.where(elig, ests * margins, -np.inf).argmax(1)
            explored = best != exploit
            yield pd.DataFrame({
                "client_event_id": pdf["client_event_id"], "offer_id": [ids[i] for i in best],
                "score": scores[np.arange(len(pdf)), best], "estimate": ests[np.arange(len(pdf)), best],
                "explored": explored,
                "reason_codes": [["NEURAL", "CONTEXTUAL", "MC_DROPOUT", "EXPLORATION" if e else "EXPLOITATION"]
                                 for e in explored]})
    return df.mapInPandas(run, DECISION)


def daily_increments(feedback_rows: DataFrame, contexts: DataFrame, catalog: Catalog, day_of) -> DataFrame:
    """Per (day, context, offer): impressions counted and conversions matured from that day on.

    ``day_of`` maps a timestamp column to the first day it counts for. The result
    is bounded by days times the context encoding times offers.
    """
    idx = F.create_map(*[x for a in catalog.arms for x in (F.lit(a.offer_id), F.lit(a.index))])
    counted = feedback_rows.select("client_event_id", "offer_id", day_of(F.col("impression_ts")).alias("day"),
                                   F.lit(1).alias("c"), F.lit(0).alias("r"))
    conv = (feedback_rows.where(F.col("first_conversion_ts").isNotNull())
            .select("client_event_id", "offer_id", day_of(F.col("first_conversion_ts")).alias("day"),
                    F.lit(0).alias("c"), F.lit(1).alias("r")))
    per = counted.unionByName(conv).groupBy("client_event_id", "offer_id", "day").agg(F.sum("c").alias("c"),
                                                                                      F.sum("r").alias("r"))
    xs = [f"x{i}" for i in range(DIM)]
    return (per.join(contexts.select("client_event_id", *xs), "client_event_id")
            .groupBy("day", *xs, F.element_at(idx, F.col("offer_id")).alias("arm"))
            .agg(F.sum("c").cast("double").alias("n"), F.sum("r").cast("double").alias("s")))


def feedback_by_day(increments: DataFrame, days: list) -> DataFrame:
    """Impressions and conversions per (day, context, offer) that count by each of ``days``.

    Running sums stay valid until the next change, so a day without feedback has those of the day before.
    """
    changes = Window.partitionBy(*XS, "arm").orderBy("day")
    upto = changes.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.array(*[F.lit(d) for d in days])
    return (increments.select(*XS, "arm", F.col("day").alias("start"), F.lead("day").over(changes).alias("end"),
                              F.sum("n").over(upto).alias("n"), F.sum("s").over(upto).alias("s"))
            .withColumn("day", F.explode(F.filter(wanted, lambda d: (d >= F.col("start")) & (F.col("end").isNull() | (d < F.col("end"))))))
            .drop("start", "end"))


def fit_by_day(increments: DataFrame, days: list, n_arms: int, epochs: int = EPOCHS, seed: int = 42) -> dict:
    """Network weights at each day's start, each trained on all feedback matured by that day.

    The days train in parallel. One day's rows are bounded by the context encoding.
    """
    def train(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*XS, "arm"])
        x = _inputs(pdf[XS].to_numpy(float), pdf["arm"].to_numpy(int), n_arms)
        s, n = pdf["s"].to_numpy(float), pdf["n"].to_numpy(float)
        w = np.maximum(n, s)
        y = s / np.where(w > 0, w, 1)  # a row's conversions and other impressions have one gradient together
        net, rng = Adam(DIM + n_arms, seed=seed), np.random.default_rng(seed)
        for _ in range(epochs if w.sum() > 0 else 0):
            net.step(_gradient(net.params, x, y, w / w.sum(), rng))
        return pd.DataFrame({"day": [key[0]], "params": [net.params.tolist()]})

    # an explicit number keeps Spark from joining these small but costly partitions
    rows = feedback_by_day(increments, days).repartition(len(days), "day")
    got = rows.groupBy("day").applyInPandas(train, "day date, params array<double>").collect()
    first = Adam(DIM + n_arms, seed=seed).layers()
    return dict.fromkeys(days, first) | {r["day"]: _unflatten(np.asarray(r["params"]), DIM + n_arms, HIDDEN) for r in got}


#: impressions decided at once in a task: enough that each day has many, few enough for its memory
DECIDED_ROWS = 100_000


def _in_tables(batches: Iterator[pa.RecordBatch], rows: int = DECIDED_ROWS) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``rows`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _places(values: np.ndarray) -> Iterator[tuple]:
    """Each distinct value with the places where it stands."""
    order = np.argsort(values, kind="stable")
    found, starts = np.unique(values[order], return_index=True)
    return zip(found, np.split(order, starts[1:]))


def _forward(x: np.ndarray, layers) -> np.ndarray:
    return _upper(np.maximum(x @ layers[0][0] + layers[0][1], 0), layers)


def _upper(hidden: np.ndarray, layers, mask: np.ndarray | float = 1.0) -> np.ndarray:
    """The network's answer from its first hidden layer on; ``mask`` drops units of the second."""
    _, (w2, c2), (w3, c3) = layers
    return 1 / (1 + np.exp(-((np.maximum(hidden @ w2 + c2, 0) * mask) @ w3 + c3)[:, 0]))


def choose_by_day(rows: DataFrame, catalog: Catalog, layers_by_day: dict, keep: Sequence[str] = ("event_id",),
                  key_col: str = "event_id", dropout: float = DROPOUT, seed: int = 42) -> DataFrame:
    """The columns ``keep`` with the chosen arm index k and explored, for rows with ``day``, x0..x7 and gates ``_g{k}``.

    Each row uses the weights of its own day; dropout masks are keyed by (row key, offer).
    """
    k = len(catalog)
    margins = np.array([a.margin for a in catalog.arms])
    layers_of = {np.datetime64(day, "D"): layers for day, layers in layers_by_day.items()}

    def decide_day(x: np.ndarray, elig: np.ndarray, keys: np.ndarray, layers) -> tuple[np.ndarray, np.ndarray]:
        w1, c1 = layers[0]
        scores, exploit = np.full((len(x), k), -np.inf), np.full((len(x), k), -np.inf)
        for a in range(k):
            on = np.flatnonzero(elig[:, a])
            h1 = np.maximum(_inputs(x[on], np.full(len(on), a), k) @ w1 + c1, 0)
            m1, m2 = (_masks(keys[on], a, h1.shape[1], layer, seed, dropout) for layer in (1, 2))
            exploit[on, a] = _upper(h1, layers) * margins[a]
            scores[on, a] = _upper(h1 * m1, layers, m2) * margins[a]
        best = scores.argmax(1)
        return best, best != exploit.argmax(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_tables(batches):
            x = np.column_stack([table[c].to_numpy() for c in XS])
            elig = np.column_stack([table[f"_g{i}"].to_numpy() for i in range(k)]).astype(bool)
            keys = _key_hashes(table[key_col].to_pandas())
            chosen, explored = np.zeros(len(x), dtype=np.int32), np.zeros(len(x), dtype=bool)
            for day, idx in _places(table["day"].to_numpy().astype("datetime64[D]")):
                chosen[idx], explored[idx] = decide_day(x[idx], elig[idx], keys[idx], layers_of[day])
            yield from (table.select(list(keep)).append_column("k", pa.array(chosen)).append_column("explored", pa.array(explored))
                        .combine_chunks().to_batches())
    schema = T.StructType([*[rows.schema[c] for c in keep], T.StructField("k", T.IntegerType()), T.StructField("explored", T.BooleanType())])
    return rows.mapInArrow(run, schema)
