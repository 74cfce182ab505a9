"""Projection of typed sensor records into the processed connections layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.functions import time as T
from connlens.schemas import CONNECTION_COLUMNS, CONNECTION_SCHEMA, RECORD_COLUMNS, require_columns

_TYPES = {f.name: f.dataType for f in CONNECTION_SCHEMA.fields}


def connection_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 18 connection columns plus ``ts``, the start time in epoch seconds.

    ``raw`` holds typed sensor records (``ts``, ``uid``, ``id_orig_h``,
    ``id_orig_p``, ``id_resp_h``, ``id_resp_p``, ``proto``, ``conn_state``,
    ``local_orig``, ``local_resp``, ``history``, ``orig_ip_bytes``,
    ``resp_ip_bytes``); other columns are dropped unless named in ``keep``.  ``date`` is 'dd.MM.yy' and
    ``time`` 'HH:mm:ss' of the whole start second in UTC.  The four enrichment
    columns start out NULL.  Operators that bucket by time read ``ts``.
    """
    require_columns(raw, RECORD_COLUMNS, "connection records")
    sec = T.epoch_second(F.col("ts"))
    exprs = {
        "uid": F.col("uid"),
        "date": T.date_label(sec),
        "time": T.time_label(sec, "sec"),
        "src": F.col("id_orig_h"),
        "src_port": F.col("id_orig_p"),
        "orig_ip_bytes": F.col("orig_ip_bytes"),
        "is_local_src": F.col("local_orig"),
        "rating_src": F.lit(None),
        "country_src": F.lit(None),
        "dst": F.col("id_resp_h"),
        "dst_port": F.col("id_resp_p"),
        "resp_ip_bytes": F.col("resp_ip_bytes"),
        "is_local_dst": F.col("local_resp"),
        "rating_dst": F.lit(None),
        "country_dst": F.lit(None),
        "protocol": F.col("proto"),
        "conn_state": F.col("conn_state"),
        "history": F.col("history"),
    }
    cols = [exprs[c].cast(_TYPES[c]).alias(c) for c in CONNECTION_COLUMNS]
    return raw.select(*cols, F.col("ts").cast("double").alias("ts"), *[F.col(k) for k in keep])


def normalize_connections(raw: DataFrame) -> DataFrame:
    """Typed sensor records in the fixed 18-column connections layout."""
    return connection_records(raw).select(*CONNECTION_COLUMNS)


def with_start_time(conn: DataFrame) -> DataFrame:
    """Add ``ts`` rebuilt from the 'dd.MM.yy' and 'HH:mm:ss' labels if it is absent.

    Processed exports keep only the two labels, so their start times are whole
    seconds.
    """
    if "ts" in conn.columns:
        return conn
    return conn.withColumn("ts", T.epoch_from_labels(F.col("date"), F.col("time")).cast("double"))
