"""Golden evaluation cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlab.operators import golden as gold
from offerlab.operators import policies as pol
from offerlab.plans.base import Inputs
from offerlab.plans.policies import linucb_params
from offerlab.sources.cases import parse_cases


def cases_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Typed evaluation cases parsed from the case-file lines."""
    return parse_cases(Inputs(spark, root).t.golden_case_lines)


def golden_build(spark: SparkSession, root: str) -> DataFrame:
    """Expectations of every case from the catalog's response model."""
    inp = Inputs(spark, root)
    return gold.build(parse_cases(inp.t.golden_case_lines), inp.catalog, inp.median)


def golden_check(spark: SparkSession, root: str) -> DataFrame:
    """Every case checked against the fitted LinUCB policy."""
    inp = Inputs(spark, root)
    return gold.check(parse_cases(inp.t.golden_case_lines), inp.catalog, inp.median, pol.LinUCB(), linucb_params(inp))


def golden_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates of the golden cases per category and overall."""
    return gold.pass_rates(golden_check(spark, root))
