"""Declared schemas of the input tables and a reader that applies them.

Tables are read with their schema stated, never inferred. Timestamps are stored
as zone-less UTC instants; they are read as such and turned into session-zone
(UTC) timestamps so watermarks and date arithmetic work on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_NTZ, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REASON = T.StructType([T.StructField("code", _S), T.StructField("description", _S)])
ESTIMATE = T.StructType([T.StructField("arm_id", _S), T.StructField("value", _D)])

SCHEMAS: dict[str, T.StructType] = {
    "contacts": _schema(
        ("seq", _L), ("client_event_id", _S), ("contact_date", _DATE), ("age", _I), ("job", _S),
        ("marital", _S), ("education", _S), ("default", _S), ("housing", _S), ("loan", _S),
        ("contact", _S), ("month", _S), ("day_of_week", _S), ("duration", _I), ("campaign", _I),
        ("pdays", _I), ("previous", _I), ("poutcome", _S), ("emp_var_rate", _D),
        ("cons_price_idx", _D), ("cons_conf_idx", _D), ("euribor3m", _D), ("nr_employed", _D),
        ("y", _S),
    ),
    "offer_catalog": _schema(
        ("offer_id", _S), ("arm_order", _I), ("name", _S), ("category", _S), ("margin", _D),
        ("base_logit", _D), ("context_weights", _S), ("requires_no_default", _B),
        ("requires_no_loan", _B), ("min_age", _I), ("suitability_tier", _S),
    ),
    "offer_events": _schema(
        ("event_id", _S), ("client_event_id", _S), ("impression_ts", _NTZ), ("offer_id", _S),
        ("propensity", _D), ("n_eligible", _I), ("clicked", _I), ("logging_policy", _S),
        ("logged_at", _NTZ),
    ),
    "impression_contexts": _schema(
        ("event_id", _S), ("age", _I), ("contact", _S), ("poutcome", _S), ("previously_contacted", _I),
        ("euribor3m", _D), ("default", _S), ("loan", _S),
    ),
    "conversion_feed": _schema(
        ("conversion_id", _L), ("event_id", _S), ("client_event_id", _S), ("offer_id", _S),
        ("conversion_ts", _NTZ), ("received_at", _NTZ), ("realized_reward", _D),
    ),
    "decision_requests": _schema(
        ("request_id", _L), ("requested_at", _NTZ), ("client_event_id", _S), ("age", _I),
        ("contact", _S), ("poutcome", _S), ("previously_contacted", _I), ("euribor3m", _D),
        ("default", _S), ("loan", _S), ("job", _S), ("marital", _S), ("education", _S),
    ),
    "decision_audit": _schema(
        ("decision_id", _S), ("ts", _NTZ), ("service_instance", _S), ("client_event_id", _S),
        ("arm_id", _S), ("arm_name", _S), ("score", _D), ("expected_reward", _D),
        ("explored", _B), ("policy_name", _S), ("policy_version", _S),
        ("eligible_arms", T.ArrayType(_S)), ("reason_codes", T.ArrayType(_S)),
        ("reasons", T.ArrayType(REASON)), ("estimates", T.ArrayType(ESTIMATE)),
    ),
    "golden_case_lines": _schema(("line_no", _I), ("line", _S)),
    "policy_docs": _schema(("path", _S), ("text", _S), ("modified_at", _NTZ)),
}


def as_utc(df: DataFrame) -> DataFrame:
    """Turn every zone-less timestamp column into a UTC timestamp."""
    cols = [
        F.col(f"`{f.name}`").cast(T.TimestampType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def stored_schema(name: str) -> T.StructType:
    return SCHEMAS[name]


def logical_schema(name: str) -> T.StructType:
    """The schema a table has after :func:`read`, timestamps as UTC instants."""
    return T.StructType([
        T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType, True)
        for f in SCHEMAS[name].fields
    ])


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema."""
    return as_utc(spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).contacts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read(self.spark, self.root, name)
        raise AttributeError(name)
