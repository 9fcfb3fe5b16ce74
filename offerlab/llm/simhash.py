"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerlab.llm.graph import components, local_roots
from offerlab.llm.runs import whole_runs
from offerlab.llm.store import corpus_table, stored

BITS, HASH_SEED, HASHES_AT_ONCE, PAIRS_AT_ONCE = 64, 42, 1 << 16, 1 << 21


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number: a bit is 1 if set in over half the hashes.

    Words are runs without ASCII white space, A-Z lower-cased; repeated shingles count
    each time. A text of fewer words is one shingle; without words the result is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    starts, ends = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in
                           zip(starts[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])], np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def wildcard_keys(max_bits: int) -> F.Column:
    """Keys of a fingerprint column: one per bit, the bit's segment without that bit.

    The bits are cut into just so many segments that fingerprints within ``max_bits``
    agree on one segment but for one bit at most, so they share a key.
    """
    segments = max_bits // 2 + 1
    keys = []
    for s in range(segments):
        low, high = s * BITS // segments, (s + 1) * BITS // segments
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            mask -= (mask >> 63) << 64
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("rest")))
    return F.explode(F.array(*keys))


def close_links(max_bits: int):
    """mapInPandas function over rows sorted by key: links that join what lies within ``max_bits`` under a key."""

    def links(bit: np.ndarray, rest: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        ends = np.flatnonzero(np.r_[(bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1]), True]) + 1
        last = np.repeat(ends, np.diff(np.r_[0, ends]))  # where each row's key ends
        a, b, held = [], [], 0
        rows, step = np.arange(len(prints)), 1
        while len(rows := rows[rows + step < last[rows]]):
            near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
            a.append(near), b.append(near + step)
            held, step = held + len(near), step + 1
            if held > PAIRS_AT_ONCE:  # keep only what joins the same rows
                root = local_roots(len(prints), np.concatenate(a), np.concatenate(b))
                moved = np.flatnonzero(root != np.arange(len(root)))
                a, b, held = [moved], [root[moved]], 0
        if not a:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        root = local_roots(len(prints), np.concatenate(a), np.concatenate(b))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[root[moved]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, ["bit", "rest"]):
            yield links(*(rows[c].to_numpy() for c in ("bit", "rest")), rows["fingerprint"].to_numpy().view(np.uint64))

    return run


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add group to rows of different fingerprints: equal for those joined by steps of at most ``max_bits`` bits."""
    keyed = prints.select("fingerprint", wildcard_keys(max_bits).alias("key")).select("key.bit", "key.rest", "fingerprint")
    links = (keyed.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
             .mapInPandas(close_links(max_bits), "a long, b long"))
    return prints.join(components(links), prints["fingerprint"] == F.col("node"), "left").select(
        *prints.columns, F.coalesce("component", "fingerprint").alias("group"))


def simhash_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of documents joined by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per document: id, fingerprint (long) and component_id, the smallest
    id reachable. Equal fingerprints are merged first, so copies cost nothing further.
    Null and empty texts share the fingerprint 0 and are linked like any other. Rows
    with a null id get the group of their fingerprint.
    """
    code = pandas_udf(lambda texts: pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64"), "long")
    prints = stored(docs.select(F.col(id_col), code(F.col(text_col)).alias("fingerprint")), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct_fingerprints")
    grouped = fingerprint_groups(firsts, max_bits)
    least = stored(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group_ids")
    groups = stored(grouped.join(least, "group").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash_groups(corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
