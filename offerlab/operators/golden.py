"""Golden evaluation cases: expectations from the response model and checks of a policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.operators.features import context_columns
from offerlab.operators.offers import Catalog, eligibility, value
from offerlab.operators.policies import Param, Scorer, choose

ASSERTIONS = ["choose_one_of", "not_choose", "eligible_only"]


def _field(name: str) -> Column:
    return F.col(f"context.`{name}`")


def case_inputs(cases: DataFrame, catalog: Catalog, median: float):
    """Cases with x columns, plus the x, gate and value columns of each case context."""
    x = context_columns(_field("age"), _field("poutcome"), _field("contact"), _field("previously_contacted"),
                        _field("euribor3m"), median)
    df = cases.select("*", *[e.alias(f"_x{i}") for i, e in enumerate(x)])
    xs = [F.col(f"_x{i}") for i in range(len(x))]
    gates = eligibility(catalog, _field("age"), _field("default"), _field("loan"))
    values = [value(a, xs) for a in catalog.arms]
    return df, xs, gates, values


def build(cases: DataFrame, catalog: Catalog, median: float) -> DataFrame:
    """Required offers, reward floor and stored top three of each case."""
    df, _, gates, values = case_inputs(cases, catalog, median)
    items = [F.when(g, F.struct(v.isNull().alias("_null"), (-v).alias("_neg"), F.lit(a.arm_order).alias("_o"), F.lit(a.offer_id).alias("arm"),
                                v.alias("v")))
             for a, g, v in zip(catalog.arms, gates, values)]
    ranked = F.sort_array(F.array_compact(F.array(*items)))
    df = df.select("case_id", "assertion_type", "arm_ids", ranked.alias("_r"))
    best = F.col("_r")[0]["v"]
    t = F.col("assertion_type")
    top_k = F.transform(F.slice("_r", 1, F.greatest(F.size("arm_ids"), F.lit(1))), lambda e: e["arm"])
    arm_ids = (F.when(t == "choose_one_of", F.when(F.size("arm_ids") > 0, top_k).otherwise(F.array().cast("array<string>")))
               .when(t == "eligible_only", F.array().cast("array<string>")).otherwise(F.col("arm_ids")))
    floor = (F.when(t == "choose_one_of", 0.55 * best).when(t == "eligible_only", 0.45 * best).otherwise(F.lit(0.0)))
    top3 = F.transform(F.slice("_r", 1, 3), lambda e: F.struct(e["arm"].alias("arm"), F.round(e["v"], 2).alias("exp_reward")))
    return df.select("case_id", "assertion_type", arm_ids.alias("arm_ids"),
                     F.round(F.coalesce(floor, F.lit(0.0)), 2).alias("expected_reward_min"), top3.alias("top3"))


def check(cases: DataFrame, catalog: Catalog, median: float, scorer: Scorer, params: Param) -> DataFrame:
    """Pass/fail of every case against a policy; an unknown assertion type fails the job."""
    df, xs, gates, values = case_inputs(cases, catalog, median)
    d = choose(scorer, catalog, params, gates, xs, F.col("case_id"))
    k = d["arm_index"]
    chosen = d["offer_id"]
    eligible_ids = F.array_compact(F.array(*[F.when(g, F.lit(a.offer_id)) for a, g in zip(catalog.arms, gates)]))
    elig_ok = F.coalesce(F.array_contains(eligible_ids, chosen), F.lit(False))
    t = F.col("assertion_type")
    assertion = (F.when(t == "choose_one_of", F.array_contains(F.col("arm_ids"), chosen))
                 .when(t == "not_choose", ~F.array_contains(F.col("arm_ids"), chosen))
                 .when(t == "eligible_only", elig_ok)
                 .otherwise(F.raise_error(F.concat(F.lit("unknown assertion type: "), F.coalesce(t, F.lit("null"))))))
    v = F.element_at(F.array(*values), k + 1)
    out = df.select("case_id", "category", chosen.alias("chosen"), F.round(v, 2).alias("expected_reward_chosen"),
                    elig_ok.alias("eligibility_ok"), (F.size(d["reason_codes"]) > 0).alias("reason_ok"),
                    F.coalesce(assertion, F.lit(False)).alias("assertion_ok"),
                    F.coalesce(v >= F.col("expected_reward_min"), F.lit(False)).alias("reward_floor_ok"))
    return out.withColumn("passed", F.col("eligibility_ok") & F.col("reason_ok") & F.col("assertion_ok")
                          & F.col("reward_floor_ok"))


def pass_rates(checked: DataFrame) -> DataFrame:
    """Cases, passes, pass rate and sorted failing ids per category and overall ('all')."""
    agg = checked.rollup("category").agg(
        F.count(F.lit(1)).cast("long").alias("cases"), F.sum(F.col("passed").cast("long")).cast("long").alias("passed"),
        F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("case_id")))).alias("failed_cases"),
        F.grouping_id().alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("category")).alias("category"), "cases",
                      F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
                      F.when(F.col("cases") > 0, F.round(F.col("passed") / F.col("cases"), 4)).otherwise(F.lit(0.0)).alias("pass_rate"),
                      "failed_cases")
