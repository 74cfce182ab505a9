"""Zeek connection logs as text: one row per line of each log file.

A log file is tab-separated.  ``#`` lines are metadata; the first line that
starts with ``#fields`` names the columns of that file, so files with other
layouts (extra, missing or reordered fields) are read each by its own header.
``-`` is an unset value, ``(empty)`` an empty set and ``T``/``F`` booleans.

``parse_log_lines`` turns ``(file, line_no, line)`` rows into typed sensor
records and rejections, side by side in one table, so that a job that stores
both parses every line once.  Files are joined to their header on the file
name.  ``read_log_files`` produces such rows from raw files, which Spark reads
in splits: no file needs to fit in one task, and nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.schemas import RECORD_COLUMNS
from connlens.session import fresh_work_dir

# Log fields a file must name, and the record columns they become.
REQUIRED_FIELDS = {
    "ts": "ts",
    "uid": "uid",
    "id.orig_h": "id_orig_h",
    "id.orig_p": "id_orig_p",
    "id.resp_h": "id_resp_h",
    "id.resp_p": "id_resp_p",
    "proto": "proto",
    "conn_state": "conn_state",
    "local_orig": "local_orig",
    "local_resp": "local_resp",
    "history": "history",
    "orig_ip_bytes": "orig_ip_bytes",
    "resp_ip_bytes": "resp_ip_bytes",
}
LOG_EXTENSION = ".log"
UNSET = "-"
HEADER_PREFIX = "#fields"
FIELD_SEPARATOR = "\t"

# Rejection reasons.
REJECT_EXTENSION = "extension"
REJECT_MISSING_FIELD = "missing_field"
REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_VALUE = "bad_value"

_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_INTEGER = r"^-?[0-9]+$"
_KIND = {
    "ts": "decimal",
    "id.orig_p": "int",
    "id.resp_p": "int",
    "orig_ip_bytes": "bigint",
    "resp_ip_bytes": "bigint",
    "local_orig": "bool",
    "local_resp": "bool",
}


@dataclass
class ParsedLog:
    """Data lines and refused files as one table: ``file, line_no, reason`` and the record columns.

    ``reason`` is NULL for accepted lines; refused ones have no record.  To use both parts, store
    ``lines`` and read them back; each of ``records`` and ``rejects`` parses the lines anew.
    """

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """One typed record per accepted line, with ``file`` and ``line_no``."""
        return self.lines.where(F.col("reason").isNull()).drop("reason")

    @property
    def rejects(self) -> DataFrame:
        """``(file, line_no, reason)`` per refused file (without a line number) or line."""
        return self.lines.where(F.col("reason").isNotNull()).select("file", "line_no", "reason")


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log files as ``(file, line_no, line)`` rows, numbered from 1 within each file.

    Large files are read in splits.  A first pass counts the lines of every split, so a line's number is
    its place in its split plus the lines before the split.  Both passes must cut the files alike; if the
    cluster's size changes in between and small files are packed otherwise, the job stops with an error
    instead of misnumbering lines (``spark.sql.files.minPartitionNum`` fixes the packing).
    """
    split = ["file", "_start", "_length", "_part"]
    rows = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_block_length").alias("_length"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    # One row per split, written so that its size is known when the join is planned.
    counts = f"{fresh_work_dir(spark, 'log-splits')}/counts"
    rows.groupBy(*split).agg(F.count("*").alias("_n"), F.min("_row").alias("_first")).write.parquet(counts)
    before = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = spark.read.parquet(counts).select(
        *split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    changed = F.raise_error(F.lit("the log files were split differently when their lines were counted; run the job again"))
    number = F.col("_row") + F.coalesce("_shift", changed.cast("bigint"))
    return rows.join(shifts, split, "left").select("file", number.alias("line_no"), "line")


def _is_log(file_col):
    return file_col.endswith(LOG_EXTENSION)


def file_headers(lines: DataFrame) -> DataFrame:
    """Every file with the field names of its first ``#fields`` line (NULL if none).

    Only header lines are aggregated (the filter reaches the scan), and the
    list of files is a one-column distinct, so no data line is sorted.
    """
    header_lines = lines.where(F.col("line").startswith(HEADER_PREFIX))
    first = header_lines.groupBy("file").agg(F.min(F.struct("line_no", "line")).alias("_header"))
    names = F.split(F.col("_header.line"), FIELD_SEPARATOR, -1)
    fields = F.slice(names, F.lit(2), F.size(names))
    files = lines.select("file").distinct()
    return files.join(first.select("file", fields.alias("fields")), "file", "left")


def _missing_required(fields):
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | ~F.array_contains(fields, F.lit(name))
    return F.coalesce(missing, F.lit(True))


def _value_ok(kind: str, v):
    """True when a value is unset (NULL) or reads as its kind."""
    if kind == "decimal":
        test = v.rlike(_DECIMAL) & v.try_cast("double").isNotNull()
    elif kind in ("int", "bigint"):
        test = v.rlike(_INTEGER) & v.try_cast(kind).isNotNull()
    elif kind == "bool":
        test = v.isin("T", "F")
    else:
        return F.lit(True)
    return v.isNull() | test


def _typed(kind: str, v):
    if kind == "decimal":
        return v.try_cast("double")
    if kind in ("int", "bigint"):
        return v.try_cast(kind)
    if kind == "bool":
        return v == F.lit("T")
    return v


def parse_log_lines(lines: DataFrame) -> ParsedLog:
    """Parse log lines into typed records and rejections.

    * A file whose name does not end in ``.log`` (case matters) is rejected
      whole with reason ``extension``.
    * A ``.log`` file whose header lacks a required field (or that has no
      header) is rejected whole with ``missing_field``.
    * In other files every data line (not ``#``, not empty) with a field count
      other than the header's is rejected with ``field_count``; one whose
      required value does not parse (``ts`` a decimal, ports and byte counts
      integers, locality ``T``/``F``; ``-`` is NULL) with ``bad_value``.

    Accepted lines give one record each, repeated lines included.
    """
    files = file_headers(lines)
    is_log = _is_log(F.col("file"))
    missing = _missing_required(F.col("fields"))
    file_rejects = files.where(~is_log | missing).select(
        "file",
        F.lit(None).cast("bigint").alias("line_no"),
        F.when(~is_log, F.lit(REJECT_EXTENSION)).otherwise(F.lit(REJECT_MISSING_FIELD)).alias("reason"),
    )
    # Per file: the number of fields and the position of each required field
    # in its header, so each line only indexes its split values.
    positions = {
        name: F.array_position(F.col("fields"), F.lit(name)).cast("int").alias(f"_pos_{i}")
        for i, name in enumerate(REQUIRED_FIELDS)
    }
    good_files = files.where(is_log & ~missing).select(
        "file", F.size("fields").alias("_n_fields"), *positions.values()
    )

    # Lines are split once, before the join, so the checks below (which the
    # optimizer may evaluate inside the join) read the split values.
    data = lines.where(is_log & ~F.col("line").startswith("#") & (F.col("line") != F.lit(""))).select(
        "file", "line_no", F.split(F.col("line"), FIELD_SEPARATOR, -1).alias("_values")
    )
    joined = data.join(good_files, "file", "inner")
    count_ok = F.size("_values") == F.col("_n_fields")

    # Each required value is picked by its position in the file's own header.
    raw_values = {
        name: F.try_element_at(F.col("_values"), F.col(f"_pos_{i}")) for i, name in enumerate(REQUIRED_FIELDS)
    }
    values = {name: F.when(v != F.lit(UNSET), v) for name, v in raw_values.items()}
    checks = [_value_ok(_KIND[name], values[name]) for name in REQUIRED_FIELDS if name in _KIND]
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    reason = F.when(~count_ok, F.lit(REJECT_FIELD_COUNT)).when(~all_ok, F.lit(REJECT_BAD_VALUE))
    checked = joined.withColumn("_reason", reason)

    accepted = F.col("_reason").isNull()
    typed = {
        column: F.when(accepted, _typed(_KIND.get(name, "string"), values[name])).alias(column)
        for name, column in REQUIRED_FIELDS.items()
    }
    parsed = checked.select("file", "line_no", F.col("_reason").alias("reason"), *[typed[c] for c in RECORD_COLUMNS])
    return ParsedLog(parsed.unionByName(file_rejects, allowMissingColumns=True))
