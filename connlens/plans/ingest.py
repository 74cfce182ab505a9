"""Ingestion jobs: raw Zeek log text and processed CSV exports into the
connections table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators.connections import connection_records
from connlens.operators.reputation import enrich_connections
from connlens.plans import sql_fragments as F_
from connlens.plans.inputs import reputation, table
from connlens.schemas import CONNECTION_COLUMNS
from connlens.session import fresh_work_dir, use_utc
from connlens.sources import connections_store as store
from connlens.sources.exports import EXPORT_SUFFIX, parse_exports
from connlens.sources.zeek import REJECT_EXTENSION, parse_log_lines


@dataclass
class LoadResult:
    """What a load produced: the committed table, this load's rejections and its id."""

    table: DataFrame
    rejects: DataFrame
    load_id: str | None


def log_connections(lines: DataFrame, rep: DataFrame) -> DataFrame:
    """Enriched connections (18 columns, ``ts``, ``source_file``, ``line_no``) of ``(file, line_no, line)`` rows,
    and among them the refused files and lines, which have a ``reason``."""
    parsed = parse_log_lines(lines).lines.withColumnRenamed("file", "source_file")
    return enrich_connections(connection_records(parsed, keep=("source_file", "line_no", "reason")), rep)


def load_logs(lines: DataFrame, rep: DataFrame, table_dir: str) -> LoadResult:
    """Load every file of ``lines`` not yet committed to the table at ``table_dir``.

    Files already in the table's ledger are skipped, so a rerun after a stop
    loads no file twice and ends with the same table.  Every line is parsed
    once; refused ones are stored beside the connections, and refused files
    are not tried again.
    """
    spark = lines.sparkSession
    done = store.loaded_files(spark, table_dir).select("file")
    todo = lines.join(done, "file", "left_anti")
    rows = log_connections(todo, rep).drop("ts")
    load_id = store.append_loaded(rows, todo.select("file"), table_dir)
    return LoadResult(
        table=store.read_loaded(spark, table_dir), rejects=store.read_rejects(spark, table_dir), load_id=load_id
    )


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log file or data line that ingestion refuses, with the reason."""
    return parse_log_lines(table(spark, data_dir, "log_lines")).rejects


def ingest_zeek_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: parse, validate and enrich the log files, append them to a
    connections table partitioned by date, and return the committed table."""
    use_utc(spark)
    table_dir = fresh_work_dir(spark, "connections")
    result = load_logs(table(spark, data_dir, "log_lines"), reputation(spark, data_dir), table_dir)
    return result.table.select(*CONNECTION_COLUMNS)


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of processed CSV exports in the typed 18-column layout, with their
    file; rows with unreadable values are set aside with file and reason."""
    parsed = parse_exports(table(spark, data_dir, "processed_exports")).lines
    folder = fresh_work_dir(spark, "exports-read")
    store.write_parts(parsed.withColumnRenamed("file", "source_file").withColumn("line_no", F.lit(None).cast("bigint")), folder)
    return store.read_accepted(spark, folder).select(F.col("source_file").alias("file"), *CONNECTION_COLUMNS)


def upload_connections(lines: DataFrame, exports: DataFrame, rep: DataFrame) -> DataFrame:
    """Route uploads by their last extension and return one connections table.

    ``.log`` files of ``lines`` are parsed and enriched; ``.csv`` exports are
    read as they are, with no new enrichment.  Any other ending (case
    matters) is refused.  Besides the 18 columns there are ``source_file``,
    ``line_no`` and ``reason``, which is set for refused files, lines and rows.
    """
    is_export = F.col("file").endswith(EXPORT_SUFFIX)
    rows = parse_exports(exports.where(is_export)).lines
    others = exports.where(~is_export).select("file", F.lit(REJECT_EXTENSION).alias("reason")).distinct()
    exported = rows.unionByName(others, allowMissingColumns=True).withColumnRenamed("file", "source_file")
    return log_connections(lines, rep).drop("ts").unionByName(exported, allowMissingColumns=True)


def store_uploads(lines: DataFrame, exports: DataFrame, rep: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read uploads once, write what was accepted and refused to ``folder`` and return both:
    the connections with ``source_file``, and ``(file, line_no, reason)``."""
    store.write_parts(upload_connections(lines, exports, rep), folder)
    return store.read_accepted(lines.sparkSession, folder), store.read_refused(lines.sparkSession, folder)


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point over uploaded log files and CSV exports: one connections table."""
    use_utc(spark)
    lines, exports = table(spark, data_dir, "log_lines"), table(spark, data_dir, "processed_exports")
    rows, _ = store_uploads(lines, exports, reputation(spark, data_dir), fresh_work_dir(spark, "uploads"))
    return rows.select("source_file", *CONNECTION_COLUMNS)


# DuckDB statements stating the same results over the raw tables.
LOG_LINE_REJECTS_SQL = f"""
WITH {F_.LOG_PARSE_CTES}
SELECT file, line_no, reason FROM log_rejects"""

READ_CONNECTIONS_SQL = f"""
WITH {F_.EXPORT_CTES}
SELECT file, {F_.CONNECTION_COLUMNS_SQL} FROM typed_exports WHERE NOT bad"""

INGEST_ZEEK_LOGS_SQL = f"""
WITH {F_.LOG_PARSE_CTES}, {F_.REPUTATION_CTES}, {F_.enriched_cte("parsed_logs")}
SELECT {F_.CONNECTION_COLUMNS_SQL} FROM enriched"""

INGEST_UPLOADS_SQL = f"""
WITH {F_.LOG_PARSE_CTES}, {F_.REPUTATION_CTES}, {F_.enriched_cte("parsed_logs", ", c.source_file")},
     {F_.EXPORT_CTES}
SELECT source_file, {F_.CONNECTION_COLUMNS_SQL} FROM enriched WHERE suffix(source_file, '.log')
UNION ALL
SELECT file AS source_file, {F_.CONNECTION_COLUMNS_SQL} FROM typed_exports WHERE NOT bad AND suffix(file, '.csv')"""


def write_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the enriched connections as a CSV export partitioned by date and
    return the rows read back from it."""
    from connlens.plans.inputs import enriched

    out = fresh_work_dir(spark, "exports")
    path = store.write_connections(enriched(spark, data_dir), out)
    return store.read_connections_csv(spark, path)


WRITE_CONNECTIONS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}
SELECT {F_.CONNECTION_COLUMNS_SQL} FROM enriched"""


def ingest_files(
    spark: SparkSession, log_paths: list[str], export_paths: list[str], rep: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read uploaded files from storage and route them by their last extension.

    ``log_paths`` are read as raw text (each file numbered by line) and
    ``export_paths`` as CSV exports; ``.log`` and ``.csv`` endings are
    accepted, anything else is refused with reason ``extension``.  Returns
    the connections with ``source_file`` and the refused files and lines.
    """
    from connlens.sources.exports import read_export_files
    from connlens.sources.zeek import read_log_files

    lines = read_log_files(spark, log_paths) if log_paths else spark.createDataFrame(
        [], "file string, line_no bigint, line string"
    )
    exports = read_export_files(spark, export_paths) if export_paths else None
    if exports is None:
        from connlens.schemas import CONNECTION_COLUMNS as cols

        exports = spark.createDataFrame([], ", ".join(["file string"] + [f"{c} string" for c in cols]))
    return store_uploads(lines, exports, rep, fresh_work_dir(spark, "uploads"))
