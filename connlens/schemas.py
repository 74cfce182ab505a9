"""Schemas of the connection tables and column validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The processed connections layout: 18 columns in this order.
CONNECTION_SCHEMA = StructType(
    [
        StructField("uid", StringType()),
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("src", StringType()),
        StructField("src_port", IntegerType()),
        StructField("orig_ip_bytes", LongType()),
        StructField("is_local_src", BooleanType()),
        StructField("rating_src", StringType()),
        StructField("country_src", StringType()),
        StructField("dst", StringType()),
        StructField("dst_port", IntegerType()),
        StructField("resp_ip_bytes", LongType()),
        StructField("is_local_dst", BooleanType()),
        StructField("rating_dst", StringType()),
        StructField("country_dst", StringType()),
        StructField("protocol", StringType()),
        StructField("conn_state", StringType()),
        StructField("history", StringType()),
    ]
)
CONNECTION_COLUMNS = [f.name for f in CONNECTION_SCHEMA.fields]

# Typed sensor records: the fields a connection log must provide.
RECORD_SCHEMA = StructType(
    [
        StructField("ts", DoubleType()),
        StructField("uid", StringType()),
        StructField("id_orig_h", StringType()),
        StructField("id_orig_p", IntegerType()),
        StructField("id_resp_h", StringType()),
        StructField("id_resp_p", IntegerType()),
        StructField("proto", StringType()),
        StructField("conn_state", StringType()),
        StructField("local_orig", BooleanType()),
        StructField("local_resp", BooleanType()),
        StructField("history", StringType()),
        StructField("orig_ip_bytes", LongType()),
        StructField("resp_ip_bytes", LongType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

REPUTATION_SCHEMA = StructType(
    [
        StructField("ip", StringType()),
        StructField("country", StringType()),
        StructField("rating", StringType()),
    ]
)
REPUTATION_COLUMNS = [f.name for f in REPUTATION_SCHEMA.fields]

RESPONSE_SCHEMA = StructType(
    [
        StructField("ip", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

FEATURE_COLUMNS = [
    "syn_count",
    "ack_count",
    "syn_ack_ratio",
    "request_freq",
    "suspicious_ip",
    "unfound_country",
]


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early, naming every missing column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks column(s) {', '.join(missing)}; it has {', '.join(df.columns)}")
