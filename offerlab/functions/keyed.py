"""Keyed pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so a re-run on another cluster
would assign other offers. Every draw here is a pure function of a seed, a tag
and a row key, so re-runs, retries and lost executors give the same values.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def keyed_uniform(seed: int, tag: str, key: Column) -> Column:
    """u = (h + 0.5) / 2^52, h = first 13 hex digits of md5('<seed>:<tag>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_52)


def keyed_uniform_py(seed: int, tag: str, key: object) -> float:
    """The same uniform computed in plain Python, for checks."""
    h = int(hashlib.md5(f"{seed}:{tag}:{key}".encode("utf-8")).hexdigest()[:13], 16)
    return (h + 0.5) / TWO_52


def fast_uniform(seed: int, tag: str | Column, *keys: Column) -> Column:
    """A uniform in (0, 1) from xxhash64 of (seed, tag, keys): cheap enough for many draws per row."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    bits = F.shiftrightunsigned(h, 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(TWO_52)


def _normal(u1: Column, u2: Column) -> Column:
    """A standard normal from two uniforms (Box and Muller)."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def with_gamma_draws(df: DataFrame, shapes: dict[str, Column], seed: int, tag: str, keys: list[Column],
                     attempts: int = 5, further: int = 60) -> DataFrame:
    """Add one Gamma(shape, 1) column per entry of ``shapes`` by Marsaglia and Tsang (2000).

    Each attempt is a candidate from its own keyed uniforms; the first accepted one wins.
    For shape >= 1 an attempt is accepted with probability above 0.95. NumPy judges the
    first one for many rows at once; the rest of the ``attempts``, and then the ``further``
    ones, are only computed where all before them fail. That all 65 fail has a probability
    below 1e-80; the draw would then be null. Shapes below 1 use the boost
    Gamma(a) = Gamma(a + 1) * U^(1/a). Beta(a, b) is then G1 / (G1 + G2).
    """
    names = list(shapes)

    def first_attempts(*columns: pd.Series) -> pd.DataFrame:
        out = {}
        for i, name in enumerate(names):
            a, u1, u2, u3 = (c.to_numpy(float) for c in columns[4 * i:4 * i + 4])
            d = np.where(a < 1, a + 1, a) - 1.0 / 3.0
            z = np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * math.pi * u2)
            v = (1.0 + 1.0 / np.sqrt(9.0 * d) * z) ** 3
            ok = (v > 0) & (np.log(u3) < 0.5 * z * z + d - d * v + d * np.log(np.where(v > 0, v, 1.0)))
            out[name] = np.where(ok, d * v, np.nan)  # null in the result: rejected
        return pd.DataFrame(out)

    def uniform(name: str, part: str, *more: Column) -> Column:
        return fast_uniform(seed, f"{tag}:{name}:{part}", *more, *keys)

    def retried(name: str, start: int, end: int, of) -> Column:
        d = F.when(shapes[name] < 1, shapes[name] + 1).otherwise(shapes[name]).cast("double") - F.lit(1.0 / 3.0)

        def attempt(i: Column) -> Column:
            u1, u2, u3 = (of(part, i) for part in ("n1", "n2", "acc"))
            z = _normal(u1, u2)
            v = F.pow(F.lit(1.0) + F.lit(1.0) / F.sqrt(F.lit(9.0) * d) * z, 3)
            ok = (v > 0) & (F.log(u3) < F.lit(0.5) * z * z + d - d * v + d * F.log(F.when(v > 0, v)))
            return F.when(ok, d * v)
        return F.get(F.array_compact(F.transform(F.sequence(F.lit(start), F.lit(end - 1)), attempt)), F.lit(0))

    drawn = df
    if attempts:
        judged = F.pandas_udf(first_attempts, ", ".join(f"`{name}` double" for name in names))
        drawn = df.select("*", judged(*[c for name, a in shapes.items() for c in (
            a.cast("double"), *[uniform(name, f"{part}:0") for part in ("n1", "n2", "acc")])]).alias("_first"))
    out = []
    for name, a in shapes.items():
        tries = [F.col("_first")[name]] if attempts else []
        if attempts > 1:
            text = lambda part, i, name=name: fast_uniform(seed, F.concat(F.lit(f"{tag}:{name}:{part}:"), i.cast("string")), *keys)
            tries.append(retried(name, 1, attempts, text))
        tries.append(retried(name, attempts, attempts + further, lambda part, i, name=name: uniform(name, part, i)))
        boost = F.when(a < 1, F.pow(uniform(name, "boost"), F.lit(1.0) / a)).otherwise(F.lit(1.0))
        out.append((F.coalesce(*tries) * boost).alias(name))
    return drawn.select("*", *out).drop("_first")
