"""Removal of long byte strings that already occurred earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm.runs import whole_runs
from offerlab.llm.store import corpus_table, stored

GRAM, INDEX_BYTES = 32, 1 << 20


def slide(pick, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    done = 1
    while 2 * done <= width:
        x, done = pick(x[:-done], x[done:]), 2 * done
    return pick(x[:len(x) - width + done], x[width - done:]) if width > done else x


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every run of ``GRAM`` bytes."""
    h, base, done = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while done < GRAM:
        h, base, done = h[:-done] * np.uint64(base) + h[done:], base * base % (1 << 64), 2 * done
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of grams that are the lowest in some string of ``length`` bytes.

    Equal strings have equal lowest grams at equal places, so they share an anchor.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h, width = gram_hashes(data), length - GRAM + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = slide(np.maximum, np.concatenate((edge, slide(np.minimum, h, width), edge)), width)
    at = np.flatnonzero(chosen == h)
    return at, h[at]


def surroundings(at: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Range of bytes around each anchor that strings of ``length`` bytes holding it can reach."""
    return np.maximum(at - length + GRAM, 0), np.minimum(at + length, size)


def find_anchors(length: int):
    """mapInPandas function: an anchor's gram, surroundings (hash), document and place; known if it repeats in the batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            parts = []
            for doc, print_, text in zip(batch["doc"], batch["print"], batch["text"]):
                raw = text.encode("utf-8", "surrogatepass")
                at, grams = anchors(np.frombuffer(raw, np.uint8), length)
                low, high = surroundings(at, len(raw), length)
                around = [xxhash.xxh3_64_intdigest(raw[a:b], seed=p - a) for p, a, b in zip(at.tolist(), low.tolist(), high.tolist())]
                parts.append((np.full(len(at), doc), np.full(len(at), print_), at, grams, np.array(around, np.uint64)))
            doc, print_, at, gram, around = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((at, print_, doc, around, gram))
            doc, print_, at, gram, around = (x[order] for x in (doc, print_, at, gram, around))
            known = np.r_[False, (gram[1:] == gram[:-1]) & (around[1:] == around[:-1])][:len(gram)]
            gram = np.where(known, around + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + doc.astype(np.uint64), gram)
            yield pd.DataFrame({"gram": gram.view(np.int64), "around": around.view(np.int64), "doc": doc, "print": print_,
                                "at": at, "known": known})

    return run


def compare_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors that repeat: known if their whole surroundings occurred earlier, else to be compared byte by byte."""
    for rows in whole_runs(batches, ["gram"], 1 << 16):
        gram, around, known = (rows[c].to_numpy() for c in ("gram", "around", "known"))
        order = np.lexsort((np.arange(len(gram)), around, gram))  # rows come by document and place within a gram
        again = np.zeros(len(gram), bool)
        again[order[1:]] = (gram[order[1:]] == gram[order[:-1]]) & (around[order[1:]] == around[order[:-1]])
        again |= known
        _, group = np.unique(gram, return_inverse=True)
        open_ = ~again & (np.bincount(group, ~again)[group] > 1)
        keep = again | open_
        yield rows.loc[keep, ["gram", "doc", "print", "at"]].assign(known=again[keep])


def cut_surroundings(length: int):
    """mapInPandas function over documents with anchors to compare: the bytes around each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, print_, text, places in zip(batch["doc"], batch["print"], batch["text"], batch["places"]):
                raw = text.encode("utf-8", "surrogatepass")
                at = np.array([p["at"] for p in places], np.int64)
                low, high = surroundings(at, len(raw), length)
                rows += [(p["gram"], doc, print_, a, p["at"] - a, raw[a:b]) for p, a, b in zip(places, low.tolist(), high.tolist())]
            yield pd.DataFrame(rows, columns=["gram", "doc", "print", "start", "anchor", "bytes"])

    return run


class RunLengthIndex:
    """Burrows-Wheeler transform of a text in runs, with its suffixes in order of their first ``length`` symbols.

    Symbols are numbers up to 256, so that 0 can end the pieces of a text of bytes.
    """

    def __init__(self, text: np.ndarray, length: int):
        n = len(text)
        padded = np.concatenate((text, np.zeros(length + 7, np.int64)))
        key = np.zeros(n + length, np.int64)
        for i in range(7):
            key = key * 512 + padded[i:i + n + length]
        rank, depth = np.unique(key, return_inverse=True)[1], 7
        pair = lambda shift: rank[:n] * (int(rank.max()) + 1) + rank[shift:shift + n]
        while 2 * depth < length:
            rank = np.concatenate((np.unique(pair(depth), return_inverse=True)[1] + 1, np.zeros(length, np.int64)))
            depth *= 2
        whole = pair(length - depth)
        self.rows = np.argsort(whole)  # text position of each row
        self.row_of = np.empty(n, np.int64)
        self.row_of[self.rows] = np.arange(n)
        self.full = self.groups(whole)
        self.short = self.groups(pair(length - 1 - depth))
        last = text[self.rows - 1]
        starts = np.flatnonzero(np.r_[True, last[1:] != last[:-1]])
        heads, sizes = last[starts], np.diff(np.r_[starts, n])
        order = np.argsort(heads, kind="stable")
        self.n, self.heads, self.starts, self.sizes = n, heads[order], starts[order], sizes[order]
        self.keys = self.heads * (n + 1) + self.starts
        self.before = np.cumsum(self.sizes) - self.sizes  # rows of the first column before each run's

    def groups(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows that are equal in ``keys``, for each row."""
        k = keys[self.rows]
        starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
        ends = np.r_[starts[1:], len(k)]
        return np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row to which ``row`` moves when ``symbol`` is put before the matched string."""
        run = np.searchsorted(self.keys, symbol * (self.n + 1) + row) - 1
        inside = (run >= 0) & (self.heads[run] == symbol)
        first = np.searchsorted(self.heads, symbol)
        return np.where(inside, self.before[run] + np.minimum(self.sizes[run], row - self.starts[run]),
                        self.before[np.minimum(first, len(self.before) - 1)])


def repeated_strings(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Strings of ``length`` bytes within ``pieces`` that also start earlier, as ranges of their documents.

    The pieces (doc, print, start, bytes) are indexed together. Each is then streamed
    through the index from its end: one step puts the next byte before the matched string,
    and the rows it leads to are all places of the string. The earliest is kept per row group.
    """
    sizes = np.array([len(b) for b in pieces["bytes"]], np.int64)
    first, end = np.cumsum(sizes + 1) - sizes - 1, np.cumsum(sizes + 1) - 1
    text = np.frombuffer(b"\0".join(pieces["bytes"]) + b"\0", np.uint8).astype(np.int64) + 1
    text[end] = 0
    index = RunLengthIndex(text, length)
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    doc, print_, start = (pieces[c].to_numpy() for c in ("doc", "print", "start"))
    order = np.lexsort((print_, doc))
    rank = np.empty(len(doc), np.int64)  # of each piece's document
    rank[order] = np.cumsum(np.r_[0, (np.diff(doc[order]) != 0) | (np.diff(print_[order]) != 0)])
    place = start[piece] + np.arange(len(text)) - first[piece]
    age = (rank[piece] << 32) + place  # equal for one place of a document that lies in several pieces
    inside = np.arange(len(text)) + length <= end[piece]
    group_starts = np.flatnonzero(index.full[0] == np.arange(len(text)))
    earliest = np.zeros(len(text), np.int64)
    earliest[group_starts] = np.minimum.reduceat(np.where(inside, age, np.iinfo(np.int64).max)[index.rows], group_starts)
    at = end - length  # the last string of each piece
    low = index.full[0][index.row_of[at]]
    found = []
    while len(at):
        found.append(at[earliest[low] < age[at]])
        go = at > first
        at, first, low = at[go] - 1, first[go], low[go]
        low = index.full[0][index.step(text[at], index.short[0][low])]
    hits = np.sort(np.concatenate(found))
    cuts = np.flatnonzero(np.r_[True, np.diff(hits) != 1]) if len(hits) else np.empty(0, np.int64)
    a, b = hits[cuts], hits[np.r_[cuts[1:], len(hits)] - 1] if len(hits) else hits
    p = piece[a]
    return pd.DataFrame({"doc": doc[p], "print": print_[p], "low": place[a], "high": place[b] + length})


def shared_parts(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """The pieces that may share a string of ``length`` bytes with another of the same gram, cut to where it can lie.

    Such a string has some bytes before the gram and the rest behind it. By the number
    before it, in four steps, the strings all hold one fixed part around the gram; a
    piece whose part no other piece has can't match there.
    """
    rest, gram = length - GRAM, pieces["gram"].to_numpy()
    step = -(-rest // 4)
    low, high = pieces["anchor"].to_numpy(), np.zeros(len(pieces), np.int64)
    anchor, size = low.copy(), np.array([len(b) for b in pieces["bytes"]], np.int64)
    for before in range(0, rest, step):
        behind = GRAM + max(rest - before - step, 0)
        whole = (anchor >= before) & (anchor + behind <= size)
        codes = np.array([hash(b[a - before:a + behind]) for a, b in zip(anchor.tolist(), pieces["bytes"])], np.int64)
        same = np.zeros(len(pieces), bool)
        same[whole] = pd.DataFrame({"gram": gram[whole], "code": codes[whole]}).duplicated(keep=False).to_numpy()
        low = np.where(same, np.minimum(low, anchor - before - step), low)
        high = np.where(same, np.maximum(high, anchor + length - before), high)
    some, low = high > 0, np.maximum(low, 0)
    parts = [b[i:j] for b, i, j in zip(pieces["bytes"][some], low[some].tolist(), high[some].tolist())]
    return pieces[some].assign(start=pieces["start"][some] + low[some], bytes=parts)


def match_pieces(length: int):
    """mapInPandas function over pieces sorted by gram: the repeated ranges among them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, ["gram"], INDEX_BYTES // (2 * length)):
            rows = shared_parts(rows, length)
            if len(rows):
                yield repeated_strings(rows, length)

    return run


def cut_ranges(text: str | None, ranges: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes removed, maximal runs removed, and the bytes left.

    Each range holds its first byte in the upper half of a 64-bit number and its end in the lower.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    if ranges is None or not len(ranges):
        return len(raw), 0, 0, raw
    low, high = ranges >> 32, np.minimum(ranges & 0xFFFFFFFF, len(raw))
    change = np.bincount(low, minlength=len(raw) + 1) - np.bincount(high, minlength=len(raw) + 1)
    gone = np.cumsum(change)[:-1] > 0
    left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return len(raw), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum()), left


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller id or before in the same one; overlaps count
    and all strings are judged on the input. Returns per row: id, n_bytes, n_removed,
    n_spans and kept (the remaining bytes, binary). Null and empty texts have 0 bytes.
    A null id comes first; rows equal in id and text count as one document.

    Strings are first matched by anchors, of which every string holds one. Where all that
    an anchor's strings can reach is the same, the later one is covered. Otherwise the bytes
    around the anchors go into run-length indexes, one for the anchors of some grams.
    """
    first = -(1 << 63)
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(first)).alias("doc"),
                        F.shiftright(F.xxhash64(F.col(text_col)), 32).cast("int").alias("print"), F.coalesce(text_col, F.lit("")).alias("text"))
    place = "doc long, print int, at int"
    seen = texts.where(F.octet_length("text") >= length).mapInPandas(
        find_anchors(length), f"gram long, around long, {place}, known boolean")
    repeated = stored(seen.repartition("gram").sortWithinPartitions("gram", "doc", "print", "at")
                      .mapInPandas(compare_anchors, f"gram long, {place}, known boolean"), "repeated_anchors")
    key = ["doc", "print"]
    places = repeated.where("not known").groupBy(*key).agg(F.collect_list(F.struct("gram", "at")).alias("places"))
    pieces = texts.join(places, key).mapInPandas(cut_surroundings(length), "gram long, doc long, print int, start int, anchor int, bytes binary")
    matched = (pieces.repartition("gram").sortWithinPartitions("gram")
               .mapInPandas(match_pieces(length), "doc long, print int, low int, high int"))
    whole = repeated.where("known").select(*key, F.greatest(F.col("at") - length + GRAM, F.lit(0)).alias("low"),
                                           (F.col("at") + length).alias("high"))
    ranges = whole.unionByName(matched).groupBy(*key).agg(F.collect_list(F.shiftleft(F.col("low").cast("long"), 32) + F.col("high")).alias("ranges"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *cut_ranges(t, r)) for doc, t, r in zip(batch["doc"], batch["text"], batch["ranges"])]
            yield pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(ranges, key, "left").select("doc", "text", "ranges")
            .mapInPandas(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.nullif("doc", F.lit(first)).cast(kind).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occurred before, as counts and a digest."""
    return (remove_repeats(corpus_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
