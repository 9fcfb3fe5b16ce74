"""The offer catalog as per-arm column expressions: gates, response model, assignment.

The catalog is a small dimension (a bank has tens of offers, not millions), so it
is read once, and every per-offer rule is
unrolled into a column expression over the customer row. Gating, valuing and
choosing then stay inside one generated-code stage with no join and no shuffle;
the pairs an operator must list are produced with ``explode`` on the same row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.keyed import keyed_uniform
from offerlab.functions.text import tidy
from offerlab.operators.features import DEFAULT_AGE, FEATURES

CONTROL_CATEGORY = "control"


@dataclass(frozen=True)
class Arm:
    index: int
    offer_id: str
    arm_order: int
    name: str
    category: str
    margin: float
    base_logit: float
    weights: dict | None
    requires_no_default: bool
    requires_no_loan: bool
    min_age: int | None
    suitability_tier: str

    @property
    def is_control(self) -> bool:
        return self.category == CONTROL_CATEGORY


def parse_weights(text: str | None) -> dict | None:
    """Feature weights from the catalog's JSON text; None unless it is a JSON object.

    Keys that are not context features, the bias included, are ignored.
    """
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if k in FEATURES[1:] and isinstance(v, (int, float)) and not isinstance(v, bool):
            out[k] = float(v)
    return out


class Catalog:
    """The offers in catalog order (``arm_order``, then ``offer_id``)."""

    def __init__(self, arms: list[Arm], df: DataFrame | None = None):
        self.arms = arms
        self.df = df

    @classmethod
    def from_df(cls, df: DataFrame) -> "Catalog":
        rows = sorted(df.collect(), key=lambda r: (r["arm_order"], r["offer_id"]))
        arms = [Arm(i, r["offer_id"], int(r["arm_order"]), r["name"], r["category"], float(r["margin"]),
                    float(r["base_logit"]), parse_weights(r["context_weights"]), bool(r["requires_no_default"]),
                    bool(r["requires_no_loan"]), None if r["min_age"] is None else int(r["min_age"]),
                    r["suitability_tier"]) for i, r in enumerate(rows)]
        return cls(arms, df)

    def __len__(self) -> int:
        return len(self.arms)

    @property
    def ids(self) -> list[str]:
        return [a.offer_id for a in self.arms]

    def contains(self, offer_id: Column) -> Column:
        return offer_id.isin(self.ids)

    def lookup(self, offer_id: Column, attr: str) -> Column:
        """A per-offer attribute looked up from a literal map."""
        pairs = [x for a in self.arms for x in (F.lit(a.offer_id), F.lit(getattr(a, attr)))]
        return F.try_element_at(F.create_map(*pairs), offer_id)

    def margin_of(self, offer_id: Column) -> Column:
        return self.lookup(offer_id, "margin")

    def at(self, index: Column, attr: str) -> Column:
        """Attribute of the arm at 0-based ``index``."""
        return F.element_at(F.array(*[F.lit(getattr(a, attr)) for a in self.arms]), index + 1)



def eligible(arm: Arm, age: Column, default: Column, loan: Column) -> Column:
    """Whether ``arm`` may be shown: gates on default, loan and minimum age; control always passes.

    Text is compared after trimming and lower-casing, so 'unknown' and null pass;
    a missing age counts as 40.
    """
    if arm.is_control:
        return F.lit(True)
    cond = F.lit(True)
    if arm.requires_no_default:
        cond = cond & ~F.coalesce(tidy(default) == "yes", F.lit(False))
    if arm.requires_no_loan:
        cond = cond & ~F.coalesce(tidy(loan) == "yes", F.lit(False))
    if arm.min_age is not None:
        cond = cond & (F.coalesce(age, F.lit(DEFAULT_AGE)) >= F.lit(arm.min_age))
    return cond


def eligibility(catalog: Catalog, age: Column, default: Column, loan: Column) -> list[Column]:
    return [eligible(a, age, default, loan) for a in catalog.arms]


def logit(arm: Arm, x: list[Column]) -> Column | None:
    if arm.weights is None:
        return None
    z = F.lit(arm.base_logit)
    for j, f in enumerate(FEATURES):
        w = arm.weights.get(f)
        if w:
            z = z + F.lit(w) * x[j]
    return z


def probability(arm: Arm, x: list[Column]) -> Column:
    """Conversion probability of the catalog's logistic response model; null without a model."""
    z = logit(arm, x)
    if z is None:
        return F.lit(None).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def value(arm: Arm, x: list[Column]) -> Column:
    """Expected value: probability times margin."""
    return probability(arm, x) * F.lit(arm.margin)


def eligible_pairs(df: DataFrame, catalog: Catalog, keep: list[str], x: list[Column] | None = None) -> DataFrame:
    """One row per eligible (row, offer) pair, in catalog order, with ``n_eligible``.

    With ``x`` given, each pair also carries the response model's probability and value.
    """
    gates = eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))
    items = []
    for a, g in zip(catalog.arms, gates):
        fields = [F.lit(a.offer_id).alias("offer_id"), F.lit(a.arm_order).alias("arm_order"), F.lit(a.index).alias("arm_index")]
        if x is not None:
            fields += [probability(a, x).alias("probability"), value(a, x).alias("value")]
        items.append(F.when(g, F.struct(*fields)))
    arr = F.array_compact(F.array(*items))
    return (df.select(*[F.col(f"`{c}`") for c in keep], arr.alias("_pairs"))
            .select(*[F.col(f"`{c}`") for c in keep], F.size("_pairs").alias("n_eligible"), F.explode("_pairs").alias("_p"))
            .select(*[F.col(f"`{c}`") for c in keep], "_p.*", "n_eligible"))


def ranked_offers(df: DataFrame, catalog: Catalog, keep: list[str], x: list[Column], k: int | None = None) -> DataFrame:
    """Eligible offers of each row ranked by expected value (desc, nulls last, ties by arm_order).

    The sort happens inside each row on an array of at most ``len(catalog)``
    entries, so ranking needs no window and no shuffle.
    """
    gates = eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))
    items = []
    for a, g in zip(catalog.arms, gates):
        v = value(a, x)
        items.append(F.when(g, F.struct(v.isNull().alias("_null"), (-v).alias("_neg"), F.lit(a.arm_order).alias("arm_order"),
                                         F.lit(a.offer_id).alias("offer_id"), v.alias("value"), F.lit(a.index).alias("arm_index"))))
    arr = F.sort_array(F.array_compact(F.array(*items)))
    if k is not None:
        arr = F.slice(arr, 1, k)
    return (df.select(*[F.col(f"`{c}`") for c in keep], F.posexplode(arr).alias("_pos", "_r"))
            .select(*[F.col(f"`{c}`") for c in keep], (F.col("_pos") + 1).alias("rank"), "_r.offer_id", "_r.arm_order",
                    "_r.value", "_r.arm_index"))


def best_value(catalog: Catalog, gates: list[Column], x: list[Column]) -> Column:
    """The highest expected value among eligible offers (the regret benchmark)."""
    return F.greatest(*[F.when(g, value(a, x)) for a, g in zip(catalog.arms, gates)])


def assignment(catalog: Catalog, gates: list[Column], key: Column, seed: int = 42, epsilon: float = 0.85,
               tag: str = "assign") -> tuple[Column, Column, Column]:
    """Epsilon-style logging policy: (chosen arm index, propensity, n_eligible).

    Each of the n eligible offers gets epsilon / n and the first gets 1 - epsilon
    more. The choice is the first offer, in catalog order, whose running sum of
    probabilities exceeds the keyed uniform; the last eligible one if rounding
    leaves none.
    """
    n = sum((g.cast("int") for g in gates), F.lit(0))
    share = F.lit(epsilon) / n.cast("double")
    u = keyed_uniform(seed, tag, key)
    before = F.lit(0)
    cum = None
    probs, cums = [], []
    for g in gates:
        p = F.when(g, F.when(before == 0, share + F.lit(1.0 - epsilon)).otherwise(share)).otherwise(F.lit(0.0))
        cum = p if cum is None else cum + p
        probs.append(p)
        cums.append(cum)
        before = before + g.cast("int")
    first = F.coalesce(*[F.when(g & (c > u), F.lit(i)) for i, (g, c) in enumerate(zip(gates, cums))],
                       *[F.when(g, F.lit(i)) for i, g in reversed(list(enumerate(gates)))])
    prop = F.round(F.element_at(F.array(*probs), first + 1), 5)
    return first, prop, n

