"""Audited decision records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.functions.reasons import describe, is_known, with_descriptions
from offerlab.operators.features import context_columns
from offerlab.operators.offers import Catalog, eligibility, value
from offerlab.operators.policies import Param, Scorer, choose
from offerlab.sources.tables import ESTIMATE, REASON

RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("decision_id", T.StringType()), ("ts", T.TimestampType()), ("client_event_id", T.StringType()),
    ("arm_id", T.StringType()), ("arm_name", T.StringType()), ("score", T.DoubleType()),
    ("expected_reward", T.DoubleType()), ("explored", T.BooleanType()), ("policy_name", T.StringType()),
    ("policy_version", T.StringType()), ("eligible_arms", T.ArrayType(T.StringType())),
    ("reason_codes", T.ArrayType(T.StringType())), ("reasons", T.ArrayType(REASON)),
    ("estimates", T.ArrayType(ESTIMATE))]])
RECORD_COLUMNS = ["decision_id", "ts", "client_event_id", "arm_id", "arm_name", "score", "expected_reward", "explored",
                  "policy_name", "policy_version", "eligible_arms", "reason_codes", "reasons", "estimates"]


def decision_id(request_id: Column) -> Column:
    return F.format_string("dec_%08d", request_id)


def decision_records(resolved: DataFrame, catalog: Catalog, scorer: Scorer, params: Param, policy_name: str,
                     policy_version: str, id_col: str = "request_id", ts_col: str = "requested_at") -> DataFrame:
    """One record per resolved request: choice, rounded scores, reasons and estimates.

    The record's expected reward comes from the catalog's response model for the
    chosen offer. After the policy's own codes come MARGIN_WEIGHTED,
    ELIGIBILITY_FILTERED (if any offer was barred), SUITABILITY_OK and
    CONTROL_FALLBACK (if the control offer won).
    """
    x = context_columns(F.col("age"), F.col("poutcome"), F.col("contact"), F.col("previously_contacted"),
                        F.col("euribor3m"), F.col("rate_median"))
    xs = [F.col(f"_x{i}") for i in range(len(x))]
    df = resolved.select("*", *[c.alias(f"_x{i}") for i, c in enumerate(x)])
    gates = eligibility(catalog, F.col("age"), F.col("default"), F.col("loan"))
    d = choose(scorer, catalog, params, gates, xs, F.col("client_event_id"))
    k = d["arm_index"]
    values = F.array(*[value(a, xs) for a in catalog.arms])
    n_elig = sum((g.cast("int") for g in gates), F.lit(0))
    eligible_ids = F.array_compact(F.array(*[F.when(g, F.lit(a.offer_id)) for a, g in zip(catalog.arms, gates)]))
    estimates = F.array_compact(F.array(*[
        F.when(g, F.struct(F.lit(a.offer_id).alias("arm_id"), F.round(e, 4).alias("value")))
        for a, g, e in zip(catalog.arms, gates, [d["estimates"][i] for i in range(len(catalog))])]))
    control = F.array(*[F.lit(a.is_control) for a in catalog.arms])
    codes = F.concat(d["reason_codes"], F.array_compact(F.array(
        F.lit("MARGIN_WEIGHTED"),
        F.when(n_elig < F.lit(len(catalog)), F.lit("ELIGIBILITY_FILTERED")),
        F.lit("SUITABILITY_OK"),
        F.when(F.element_at(control, k + 1), F.lit("CONTROL_FALLBACK")))))
    out = df.select(
        decision_id(F.col(id_col)).alias("decision_id"),
        F.col(ts_col).alias("ts"),
        F.col("client_event_id"),
        d["offer_id"].alias("arm_id"),
        catalog.at(k, "name").alias("arm_name"),
        F.round(d["score"], 4).alias("score"),
        F.round(F.element_at(values, k + 1), 3).alias("expected_reward"),
        d["explored"].alias("explored"),
        F.lit(policy_name).alias("policy_name"),
        F.lit(policy_version).alias("policy_version"),
        eligible_ids.alias("eligible_arms"),
        codes.alias("reason_codes"),
        estimates.alias("estimates"),
    )
    return out.withColumn("reasons", with_descriptions(F.col("reason_codes"))).select(*RECORD_COLUMNS)


def reason_rows(audit: DataFrame) -> DataFrame:
    """One row per (audit row, position) of its reason codes, with descriptions."""
    return (audit.select("decision_id", "service_instance", "ts", F.posexplode("reason_codes").alias("_p", "code"))
            .select("decision_id", "service_instance", "ts", (F.col("_p") + 1).cast("int").alias("position"), "code",
                    describe(F.col("code")).alias("description"), is_known(F.col("code")).alias("known")))


def latest(audit: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` newest audit rows, position 1 first: a distributed top-k, not a sort of the log."""
    top = audit.orderBy(F.col("ts").desc(), F.col("decision_id").desc()).limit(n)
    w = Window.orderBy(F.col("ts").desc(), F.col("decision_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      F.date_format("ts", "HH:mm:ss").alias("time_of_day"), F.col("arm_name").alias("offer"),
                      F.coalesce(F.col("explored"), F.lit(False)).alias("explored"),
                      F.col("expected_reward").alias("value"))
