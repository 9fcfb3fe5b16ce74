"""Documents that hold passages of an evaluation benchmark."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm.store import corpus_table, stored

SHINGLE_WORDS, MAX_BITS, ITEMS_AT_ONCE = 5, 24, 2000
#: ASCII punctuation counts as white space
BARE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(BARE).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash values with every bit depending on every bit of the input (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(ids: np.ndarray) -> np.ndarray:
    """Hash of each run of ``SHINGLE_WORDS`` word numbers."""
    n = len(ids) - SHINGLE_WORDS + 1
    h = np.zeros(max(n, 0), np.uint64)
    for i in range(SHINGLE_WORDS if n > 0 else 0):
        h = mixed(h + ids[i:i + n].astype(np.uint64) + np.uint64(1))
    return h


def window_prints(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` consecutive shingles."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    total = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (total[width:] - total[:-width]) > width, axis=1)


class ItemIndex:
    """Benchmark items by length, with their fingerprints in blocks of one byte.

    Fingerprints within ``MAX_BITS`` differ by at most ``MAX_BITS // 8`` bits in one of
    the eight bytes, so looking up every byte with that tolerance finds all of them.
    """

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [i for i, _ in items]  # may repeat, so items go by their position
        words = [words_of(text) for _, text in items]
        self.numbers = {w: n for n, w in enumerate(sorted({w for ws in words for w in ws}), 1)}
        self.by_length = defaultdict(list)
        for i, ws in enumerate(words):
            if len(ws) >= SHINGLE_WORDS:
                hashes = shingles(self.of(ws))
                self.by_length[len(hashes)].append((i, Counter(hashes.tolist()), window_prints(hashes, len(hashes))[0]))
        self.known = np.unique(np.array([h for group in self.by_length.values() for _, c, _ in group for h in c], np.uint64))
        flips = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= MAX_BITS // 8
        self.blocks = {n: flips[:, np.array([p for _, _, p in group])] for n, group in self.by_length.items()}

    def of(self, words: list[bytes]) -> np.ndarray:
        get = self.numbers.get
        return np.array([get(w, 0) for w in words], np.int64)

    def matches(self, text: str | None, threshold: float) -> Iterator[tuple[int | None, float, int, int]]:
        """Best window for each item found: item, similarity, first word, words."""
        hashes = shingles(self.of(words_of(text)))
        where = np.searchsorted(self.known, hashes)
        shared = np.flatnonzero(self.known[np.minimum(where, len(self.known) - 1)] == hashes) if len(self.known) else []
        if not len(shared):  # without a common shingle no window is similar at all
            return
        for width, group in self.by_length.items():
            if width > len(hashes):  # the whole text is the only window
                if len(shared) >= threshold * width:
                    words = Counter(hashes.tolist())
                    for i, wanted, _ in group:
                        both = sum((wanted & words).values())
                        score = both / (width + len(hashes) - both)
                        if score >= threshold:
                            yield self.ids[i], score, 0, len(hashes) + SHINGLE_WORDS - 1
                continue
            common = np.concatenate(([0], np.cumsum(np.bincount(shared, minlength=len(hashes)))))
            starts = np.flatnonzero(common[width:] - common[:-width] >= threshold * width)  # fewer cannot reach it
            best: dict[int, tuple[float, int]] = {}
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
                part = hashes[run[0]:run[-1] + width]
                prints = window_prints(part, width)
                for k, item in zip(*np.nonzero(self.blocks[width][prints, :, np.arange(8)].any(axis=1))):
                    i, wanted, code = group[item]
                    if np.bitwise_count(prints[k] ^ code).sum() > MAX_BITS:
                        continue
                    both = sum((wanted & Counter(part[k:k + width].tolist())).values())
                    score = both / (2 * width - both)
                    if score >= threshold and score > best.get(i, (0.0, 0))[0]:
                        best[i] = score, int(run[0] + k)
            for i, (score, start) in best.items():
                yield self.ids[i], score, start, width + SHINGLE_WORDS - 1


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of documents that match a benchmark item.

    Every window of an item's length, or the whole of a shorter text, is compared with it: by SimHash fingerprint first,
    then by the Jaccard similarity of their five-word shingles, repeats weighing as often
    as they occur. Returns the best window for each document row and item found: id,
    item_id, similarity, first_word (from 0) and n_words. Case and ASCII punctuation do
    not count. Items may share an id or have none; those equal in id and text are one. Items of fewer than five words, null and empty texts match nothing. Items
    are taken in blocks, one reading of the documents each, so a large benchmark needs
    no more memory.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    dealt = stored(texts.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), "items")
    kind = docs.schema[id_col].dataType.simpleString()
    found = None
    for block in range(blocks):
        index = spark.sparkContext.broadcast(ItemIndex([(r["item"], r["text"]) for r in dealt.where(F.col("block") == block).collect()]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(i, *m) for i, t in zip(batch["id"], batch["text"]) for m in index.value.matches(t, threshold)]
                found = pd.DataFrame(rows, columns=["id", "item_id", "similarity", "first_word", "n_words"], dtype=object)
                yield found.astype({"similarity": float, "first_word": int, "n_words": int})

        part = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
            search, f"id {kind}, item_id long, similarity double, first_word long, n_words int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the corpus."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
