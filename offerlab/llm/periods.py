"""Periodic runs of words: stretches that repeat themselves at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

RUNS = "starts array<long>, lengths array<long>, periods array<long>, text string"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of every state, and the state of every prefix.

    States count from 2; 1 is the empty string, to which links are given as 0.
    """
    length, link, moves, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(length)
        length.append(length[last] + 1), link.append(1), moves.append({})
        at = last
        while at and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at:
            old = moves[at][word]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(length)
                length.append(length[at] + 1), link.append(link[old]), moves.append(moves[old].copy())
                link[old] = link[new] = copy
                while at and moves[at].get(word) == old:
                    moves[at][word] = copy
                    at = link[at]
        prefixes.append(new)
        last = new
    return length, [0 if up == 1 else up for up in link], prefixes


def repetitions(words: list[int]) -> dict[tuple[int, int], int]:
    """End of every maximal repetition of at least two periods, by start and smallest period.

    The suffix links form a tree in which the path from a prefix to the root holds all
    strings that end there. The tree is kept as link-cut paths of splay trees, each path
    coloured with the last place where its strings ended. Access to the next prefix
    recolours its path to the root. Where it meets a path of colour e, the longest string
    met is the longest that ends both here and at e: if it is no shorter than the distance,
    the two form a square, and with its full length a repetition up to here.
    """
    length, up, prefixes = suffix_automaton(words)
    left, right, colour = [0] * len(up), [0] * len(up), [0] * len(up)  # the root of a path's tree holds its colour

    def rotate(x: int) -> None:
        p, g = up[x], up[up[x]]
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            colour[x] = colour[p]
        if left[p] == x:
            left[p], right[x] = right[x], p
            moved = left[p]
        else:
            right[p], left[x] = left[x], p
            moved = right[p]
        if moved:
            up[moved] = p
        up[p], up[x] = x, g

    def splay(x: int) -> None:
        while x in (left[p := up[x]], right[p]):
            if p in (left[g := up[p]], right[g]):
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)

    found: dict[tuple[int, int], int] = {}
    for end, node in enumerate(prefixes, 1):
        below = 0
        while node:
            splay(node)
            if before := colour[node]:
                period = end - before
                if period <= length[node]:
                    found[end - length[node] - period, period] = end
                colour[right[node]] = before
            right[node] = below
            below, node = node, up[node]
        colour[below] = end
    return found


def repeated_stretches(words: list[bytes], size: int) -> list[tuple[int, int]]:
    """Stretches (start, end) in which every ``size`` words in a row occur twice or more."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    open_, found = [(0, len(words))], []
    while open_:
        start, end = open_.pop()
        if end - start <= size:
            continue
        grams = np.zeros(end - start - size + 1, np.uint64)
        for i in range(size):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[start + i:start + i + len(grams)]
        ordered = np.sort(grams)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            continue
        hits = np.isin(grams, repeated)
        if hits.all():
            found.append((start, end))
            continue
        edges = np.flatnonzero(np.diff(np.r_[False, hits, False]))
        open_ += [(start + a, start + b - 1 + size) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return found


def periodic_runs(words: list[bytes], min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """Runs (start, length, smallest period) by start and period: see ``document_runs``.

    In a run every few words in a row occur again one period before or after, so the
    automaton is built only for stretches in which this holds.
    """
    periods = min_words // min_periods
    size = 1 + min(min_words - 2 * periods, (min_periods - 2) * (periods + 1))
    runs = []
    for start, end in repeated_stretches(words, size):
        numbers: dict[bytes, int] = {}
        ends = repetitions([numbers.setdefault(w, len(numbers)) for w in words[start:end]])
        runs += [(start + first, last - first, period) for (first, period), last in ends.items()
                 if last - first >= max(min_words, min_periods * period)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def document_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every document and the text without their repetitions.

    A run is a stretch of words that repeats with a smallest period, is at least
    ``min_words`` words and ``min_periods`` (3 or more) periods long, and that no
    neighbouring word continues. Words are what ASCII white space separates.

    Returns one row per row of ``docs``: id, runs (array of start, length and period in
    words, by start and period) and collapsed, the words that no run holds after its first
    period, joined by one space. Null and empty texts have no runs and an empty text.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")

    @pandas_udf(RUNS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = periodic_runs(words, min_words, min_periods)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            rows.append(([r[0] for r in runs], [r[1] for r in runs], [r[2] for r in runs],
                         b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])

    found = docs.select(F.col(id_col), find(text_col).alias("found"))
    return found.select(id_col, F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                                             F.col("found.periods").alias("period")).alias("runs"),
                        F.col("found.text").alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one of most periods, and digests of all runs and of the collapsed text."""
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return document_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.first")).alias("start"),
        F.col("most.length").alias("length"), (-F.col("most.short")).alias("period"),
        F.expr("1000 * most.length div -most.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
