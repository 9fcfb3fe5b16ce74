"""Reason codes attached to decisions and their descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 17 reason codes in dictionary order, each with its description.
REASON_CODES: dict[str, str] = {
    "BASELINE_GREEDY": "Chosen by the greedy baseline on estimated conversion.",
    "THOMPSON_SAMPLE": "Chosen by a Thompson sample from the offer's Beta posterior.",
    "NILOS_UCB": "Chosen by the variance-aware upper confidence bound.",
    "LINUCB": "Chosen by the linear upper confidence bound on the customer context.",
    "NEURAL": "Chosen by the neural contextual policy.",
    "MC_DROPOUT": "Uncertainty estimated with dropout left on at prediction time.",
    "CONTEXTUAL": "The customer's context features shaped the choice.",
    "EXPLORATION": "The offer was tried to learn more about it.",
    "EXPLOITATION": "The offer has the best estimated value.",
    "NO_EXPLORATION": "The policy does not explore.",
    "COLD_START_PULL": "The offer has no feedback yet and is tried first.",
    "EXPLORATION_FLOOR_APPLIED": "A minimum exploration rate was enforced.",
    "SUITABILITY_OK": "The offer passed the suitability checks.",
    "ELIGIBILITY_FILTERED": "Some offers were removed by eligibility rules.",
    "CONTROL_FALLBACK": "No offer beat the control, so no offer is made.",
    "MARGIN_WEIGHTED": "Scores are weighted by the offer's margin.",
    "VALUE_FLOOR_OK": "The expected value is above the floor.",
}


def description_map() -> Column:
    """The dictionary as a literal map column."""
    return F.create_map(*[x for k, v in REASON_CODES.items() for x in (F.lit(k), F.lit(v))])


def describe(code: Column) -> Column:
    """Description of ``code``; an unknown code describes itself."""
    return F.coalesce(F.try_element_at(description_map(), code), code)


def is_known(code: Column) -> Column:
    return F.coalesce(code.isin(list(REASON_CODES)), F.lit(False))


def with_descriptions(codes: Column) -> Column:
    """array<string> of codes to array<struct<code, description>> in order."""
    return F.transform(codes, lambda c: F.struct(c.alias("code"), describe(c).alias("description")))
