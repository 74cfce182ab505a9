"""The connections table on storage.

Two forms:

* ``write_connections`` / ``read_connections_csv``: the processed CSV export,
  with a header, under ``<yyyy-MM-dd_HH-mm-ss>_processed_data`` and
  partitioned by ``date``.  CSV readers cannot tell an empty field from an
  empty text, so each row also carries ``null_mask``, a bit per column that
  is NULL.  With it NULL, ``''`` and the country code ``NA`` all survive a
  round trip.  Line breaks in texts are written as ``\\n`` and ``\\r`` and
  backslashes doubled; other values are written as they are.
* ``append_loaded`` / ``read_loaded``: the Parquet table that log ingestion
  appends to: accepted rows and refused lines as two parts, each partitioned
  by ``date``.  Each load carries a ``load_id`` and is
  committed by one row per file in the ``_loaded_files`` ledger, written after
  the data.  Readers keep only committed loads, so a load that stopped half
  way is invisible and its files are loaded again on the next run; a
  committed file is never loaded twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from connlens.schemas import CONNECTION_COLUMNS, CONNECTION_SCHEMA
from connlens.sources.storage import complete_folders, has_data_files

EXPORT_NAME_FORMAT = "%Y-%m-%d_%H-%M-%S"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(when: dt.datetime | None = None) -> str:
    """``<yyyy-MM-dd_HH-mm-ss>_processed_data`` for a time (now, UTC, by default)."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return f"{when.strftime(EXPORT_NAME_FORMAT)}_processed_data"


NULL_MASK = "null_mask"


def _null_mask():
    mask = F.lit(0).cast("bigint")
    for i, name in enumerate(CONNECTION_COLUMNS):
        mask = mask + F.when(F.col(name).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    return mask.alias(NULL_MASK)


def _one_line(text: Column) -> Column:
    """The text with line breaks written as ``\\n`` and ``\\r``, and backslashes doubled."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _with_breaks(text: Column) -> Column:
    """The text that ``_one_line`` was given."""
    breaks = lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")


def write_connections(conn: DataFrame, out_dir: str, when: dt.datetime | None = None) -> str:
    """Write connections as a CSV export partitioned by ``date``; return its path."""
    path = f"{out_dir.rstrip('/')}/{export_name(when)}"
    texts = {f.name for f in CONNECTION_SCHEMA.fields if isinstance(f.dataType, StringType)} - {"date"}
    columns = [_one_line(F.col(c)).alias(c) if c in texts else F.col(c) for c in CONNECTION_COLUMNS]
    rows = conn.select(*columns, _null_mask())
    # Each date goes to few tasks, so it gets few files; a large date is still split.
    writer = rows.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date")
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return path


def read_connections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export written by ``write_connections`` with its exact types."""
    data_fields = [f for f in CONNECTION_SCHEMA.fields if f.name != "date"]
    schema = StructType(
        data_fields + [StructField(NULL_MASK, LongType()), StructField("date", CONNECTION_SCHEMA["date"].dataType)]
    )
    reader = spark.read.schema(schema)
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, value)
    raw = reader.csv(path)
    types = {f.name: f.dataType for f in CONNECTION_SCHEMA.fields}
    cols = []
    for i, name in enumerate(CONNECTION_COLUMNS):
        is_null = F.shiftright(F.col(NULL_MASK), i).bitwiseAND(F.lit(1)) == 1
        value = F.col(name)
        if isinstance(types[name], StringType):
            value = F.coalesce(value if name == "date" else _with_breaks(value), F.lit(""))
        cols.append(F.when(is_null, F.lit(None).cast(types[name])).otherwise(value).alias(name))
    return raw.select(*cols)


def _ledger(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_loaded_files"


def _data(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/connections"


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(file, load_id)`` of every committed file.

    Each load lists its files in a folder of its own, which counts once it is complete: a load
    that stopped while writing the list is not committed at all.
    """
    lists = complete_folders(spark, _ledger(table_dir))
    if not lists:
        return spark.createDataFrame([], "file string, load_id string")
    return spark.read.parquet(*lists).select("file", "load_id")


ACCEPTED, REFUSED = "accepted", "refused"


def write_parts(rows: DataFrame, folder: str) -> None:
    """Append accepted and refused rows in one pass, as two parts of a table.

    ``rows`` has the 18 columns, ``source_file`` and, unless nothing was refused, ``line_no`` and ``reason``.
    """
    if "reason" not in rows.columns:
        rows = rows.withColumns({"line_no": F.lit(None).cast("bigint"), "reason": F.lit(None).cast("string")})
    part = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REFUSED))
    rows.withColumn("part", part).hint("rebalance", "date").write.mode("append").partitionBy("part", "date").parquet(folder)


def _part(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # The dates are partition values, which a schema keeps from being read as numbers.
    fields = [*CONNECTION_SCHEMA.fields, *(StructField(n, StringType()) for n in ("source_file", "reason", "part", "load_id"))]
    schema = StructType([*fields, StructField("line_no", LongType())])
    return spark.read.schema(schema).parquet(folder).where(F.col("part") == name)


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted rows of ``write_parts``: 18 columns and ``source_file``."""
    return _part(spark, folder, ACCEPTED).select(*CONNECTION_COLUMNS, "source_file")


def read_refused(spark: SparkSession, folder: str) -> DataFrame:
    """The refused rows of ``write_parts`` as ``(file, line_no, reason)``."""
    return _part(spark, folder, REFUSED).select(F.col("source_file").alias("file"), "line_no", "reason")


def append_loaded(rows: DataFrame, files: DataFrame, table_dir: str) -> str:
    """Append one load: its rows, accepted and refused, then the ledger rows that commit it.

    ``rows`` is what ``write_parts`` takes; ``files`` names every file the load covers (accepted or
    refused), so none is tried again.
    """
    load_id = uuid.uuid4().hex
    write_parts(rows.withColumn("load_id", F.lit(load_id)), _data(table_dir))
    files.select("file").distinct().withColumn("load_id", F.lit(load_id)).write.parquet(f"{_ledger(table_dir)}/{load_id}")
    return load_id


def _committed(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    if not has_data_files(spark, _data(table_dir)):
        schema = StructType([*CONNECTION_SCHEMA.fields, *(StructField(n, StringType()) for n in ("source_file", "reason"))])
        return spark.createDataFrame([], schema.add("line_no", LongType()))
    committed = loaded_files(spark, table_dir).select("load_id").distinct()
    return _part(spark, _data(table_dir), name).join(committed, "load_id", "left_semi")


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the ingestion table (18 columns and ``source_file``)."""
    return _committed(spark, table_dir, ACCEPTED).select(*CONNECTION_COLUMNS, "source_file")


def read_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The refused files and lines of every committed load."""
    return _committed(spark, table_dir, REFUSED).select(F.col("source_file").alias("file"), "line_no", "reason")

