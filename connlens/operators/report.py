"""Labelled connections and the views built on them: the connection table,
the anomaly timeline, per-source anomaly counts, search and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import time as T
from connlens.functions.text import search_words, text_form
from connlens.schemas import CONNECTION_COLUMNS

ANOMALY = "ANOMALY"
NORMAL = "NORMAL"
DEFAULT_THRESHOLD = 0.6
THRESHOLD_RANGE = (0.1, 1.0)
PAGE_SIZES = (5, 10, 15, 20)


def label_anomalies(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``is_anomaly``: ANOMALY when the unrounded score is strictly above
    the threshold, else NORMAL.  No refit; raising the threshold never adds
    anomalies."""
    lo, hi = THRESHOLD_RANGE
    if not lo <= threshold <= hi:
        raise ValueError(f"threshold {threshold} is outside [{lo}, {hi}]")
    label = F.when(F.col("anomaly_score") > F.lit(float(threshold)), F.lit(ANOMALY)).otherwise(F.lit(NORMAL))
    return scored.withColumn("is_anomaly", label)


def connection_table(labelled: DataFrame) -> DataFrame:
    """All connection columns but ``uid``, the score rounded to three places
    (halves to even) and the label of the unrounded score."""
    cols = [c for c in CONNECTION_COLUMNS if c != "uid"]
    return labelled.select(*cols, F.bround("anomaly_score", 3).alias("anomaly_score"), "is_anomaly")


def anomaly_timeline(labelled: DataFrame) -> DataFrame:
    """One point per connection by time of day, with its score and label."""
    sec = T.epoch_second(F.col("ts"))
    return labelled.select(
        T.time_label(sec, "sec").alias("time"),
        "src",
        "anomaly_score",
        F.bround("anomaly_score", 2).alias("score_rounded"),
        "is_anomaly",
    )


def anomalies_by_source(labelled: DataFrame) -> DataFrame:
    """Per source: connections, those labelled anomalous, and the largest score."""
    return labelled.groupBy("src").agg(
        F.count("*").alias("connections"),
        F.count_if(F.col("is_anomaly") == F.lit(ANOMALY)).alias("anomalies"),
        F.max("anomaly_score").alias("max_score"),
    )


def search_connections(conn: DataFrame, text: str | None) -> DataFrame:
    """Keep rows in which every word of ``text`` occurs, ignoring case, in the
    text form of at least one of the 17 connection columns other than uid.

    Integers read in decimal and booleans as 'true'/'false'; NULL matches
    nothing.  An empty text keeps every row.
    """
    words = search_words(text)
    if not words:
        return conn
    types = {f.name: f.dataType for f in conn.schema.fields}
    forms = [F.lower(text_form(F.col(c), types[c])) for c in CONNECTION_COLUMNS if c != "uid"]
    cond = None
    for w in words:
        any_col = None
        for form in forms:
            hit = F.coalesce(form.contains(F.lit(w)), F.lit(False))
            any_col = hit if any_col is None else any_col | hit
        cond = any_col if cond is None else cond & any_col
    return conn.where(cond)


def page_connections(
    conn: DataFrame,
    order_by: str = "resp_ip_bytes",
    descending: bool = True,
    page: int = 0,
    size: int = 5,
) -> DataFrame:
    """One page of connections sorted by a column (NULLs last), then by uid and
    the other columns, numbered by position from 1.

    Spark keeps only the best ``(page + 1) * size`` rows per partition before
    merging, so no task sorts the whole table.
    """
    if size not in PAGE_SIZES:
        raise ValueError(f"page size {size} is not one of {PAGE_SIZES}")
    if page < 0:
        raise ValueError("page must be 0 or more")
    first = F.desc_nulls_last(order_by) if descending else F.asc_nulls_last(order_by)
    names = [c for c in ["uid", *CONNECTION_COLUMNS[1:]] if c != order_by]
    rest = [F.asc_nulls_last(c) for c in names]
    ordering = [first, *rest]
    chosen = conn.select(*CONNECTION_COLUMNS).orderBy(*ordering).offset(page * size).limit(size)
    # The window below sees at most ``size`` rows.
    number = (F.row_number().over(Window.orderBy(*ordering)) + F.lit(page * size)).cast("bigint")
    return chosen.select(number.alias("row_number"), *CONNECTION_COLUMNS)
