"""The lasting table of all connections ever saved, each once.

Earlier sessions saved their connections as exports, and the sensor's log repeats some of
them.  Loads are merged one after another: a connection that the table has already stays
as it was first saved, so adding a log or an export again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators.reputation import enrich_connections
from connlens.plans import sql_fragments as F_
from connlens.plans.inputs import records, reputation, table
from connlens.schemas import CONNECTION_COLUMNS
from connlens.session import fresh_work_dir
from connlens.sources import connections_store as store
from connlens.sources.exports import parse_exports

REJECT_NO_UID = "no_uid"


def first_saved(rows: DataFrame) -> DataFrame:
    """One whole row per ``uid``: that of the smallest ``source_file``, then the first by its columns, NULLs last."""
    rest = [c for c in CONNECTION_COLUMNS if c != "uid"]
    order = F.struct("source_file", *[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in rest])
    first = rows.groupBy("uid").agg(F.min(order).alias("_first"))
    values = {c: F.col(f"_first.{c}.value").alias(c) for c in rest}
    return first.select(*[values.get(c, c) for c in CONNECTION_COLUMNS], "_first.source_file")


def fill_reputation(conn: DataFrame, rep: DataFrame) -> DataFrame:
    """Give every end without a rating its rating and country; ends that have a rating keep both."""
    ends = ("src", "dst")
    saved = {f"_saved_{end}": F.struct(f"rating_{end}", f"country_{end}") for end in ends}
    found = enrich_connections(conn.withColumns(saved), rep)
    chosen = {
        f"{what}_{end}": F.when(F.col(f"_saved_{end}.rating_{end}").isNotNull(), F.col(f"_saved_{end}.{what}_{end}")).otherwise(F.col(f"{what}_{end}"))
        for end in ends
        for what in ("rating", "country")
    }
    return found.withColumns(chosen).drop(*saved)


def add_to_history(rows: DataFrame, rep: DataFrame, table_dir: str) -> DataFrame:
    """Merge connections (18 columns and ``source_file``) into the history at ``table_dir`` and return it.

    A load counts once it is complete, so it can be repeated after a stop.  Rows without a ``uid`` are set
    aside with the refused lines of the table.
    """
    spark = rows.sparkSession
    known = store.read_loaded(spark, table_dir).select("uid")
    new = first_saved(rows.where(F.col("uid").isNotNull()).join(known, "uid", "left_anti"))
    nameless = rows.where(F.col("uid").isNull()).withColumn("reason", F.lit(REJECT_NO_UID))
    load = fill_reputation(new, rep).unionByName(nameless, allowMissingColumns=True).withColumn("line_no", F.lit(None).cast("bigint"))
    store.append_loaded(load, rows.select(F.col("source_file").alias("file")), table_dir)
    return store.read_loaded(spark, table_dir)


def connection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: merge the saved exports and then the current log into a new history; each connection once."""
    folder, rep = fresh_work_dir(spark, "history"), reputation(spark, data_dir)
    exports = parse_exports(table(spark, data_dir, "processed_exports")).rows.withColumnRenamed("file", "source_file")
    log = records(spark, data_dir).drop("ts").withColumn("source_file", F.lit("conn_log"))
    add_to_history(exports, rep, folder)
    return add_to_history(log, rep, folder).select(*CONNECTION_COLUMNS)


def _filled(end: str, what: str) -> str:
    return (
        f"CASE WHEN f.rating_{end} IS NOT NULL THEN f.{what}_{end} WHEN f.is_local_{end} THEN 'local' "
        f"ELSE r_{end}.{what} END AS {what}_{end}"
    )


_COLUMN_SQL = {f"{what}_{end}": _filled(end, what) for end in ("src", "dst") for what in ("rating", "country")}
CONNECTION_HISTORY_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}, {F_.EXPORT_CTES},
saved AS (
  SELECT 0 AS load, file, {F_.CONNECTION_COLUMNS_SQL} FROM typed_exports WHERE NOT bad
  UNION ALL
  SELECT 1, 'conn_log', {F_.CONNECTION_COLUMNS_SQL} FROM enriched),
firsts AS (
  SELECT * FROM saved WHERE uid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY load, file, {", ".join(f"{c} NULLS LAST" for c in CONNECTION_COLUMNS)}) = 1)
SELECT {", ".join(_COLUMN_SQL.get(c, f"f.{c}") for c in CONNECTION_COLUMNS)}
FROM firsts f LEFT JOIN reputation r_src ON r_src.ip = f.src LEFT JOIN reputation r_dst ON r_dst.ip = f.dst"""
