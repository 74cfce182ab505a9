"""Processed connection exports: CSV files in the 18-column layout.

Earlier sessions saved their enriched connections as CSV.  Missing values were
written as ``NA`` -- which is also Namibia's country code -- booleans as
``TRUE``/``FALSE`` and round numbers sometimes as ``1e+05``.  Reading them
back therefore starts from text: ``NA`` is NULL in every column but the two
country columns, where it stays the code ``NA``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.schemas import CONNECTION_COLUMNS, CONNECTION_SCHEMA, require_columns

MISSING = "NA"
COUNTRY_COLUMNS = ("country_src", "country_dst")
EXPORT_SUFFIX = ".csv"
REJECT_BAD_VALUE = "bad_value"

_INTEGER = r"^-?[0-9]+$"
# Plain or scientific notation of a number, as R writes it.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


@dataclass
class ParsedExports:
    """Export rows in the connections layout with ``file`` and ``reason``, which is NULL for accepted rows."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.lines.where(F.col("reason").isNull()).drop("reason")

    @property
    def rejects(self) -> DataFrame:
        """``(file, uid, reason)`` of the refused rows."""
        return self.lines.where(F.col("reason").isNotNull()).select("file", "uid", "reason")


def read_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw export files as text columns, with the file name in ``file``."""
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .csv(paths)
    )
    return raw.select(F.col("_metadata.file_path").alias("file"), *raw.columns)


def _whole_number(text, type_name: str):
    """An integer column from text, accepting forms like '1e+05'; NULL when unreadable."""
    plain = F.when(text.rlike(_INTEGER), text.try_cast(type_name))
    # Decided from the written digits, since a cast to decimal rounds: 1e-12 is no whole number.
    digits = F.regexp_replace(F.regexp_extract(text, "^[^eE]*", 0), "[^0-9]", "")
    significant = F.rtrim(digits, F.lit("0"))
    places = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.when(text.rlike("[eE]"), F.regexp_extract(text, "[eE](.*)$", 1).try_cast("int")).otherwise(0)
    whole = (significant == "") | (places - exponent <= F.length(digits) - F.length(significant))
    scientific = F.when(text.rlike(_NUMBER) & whole, F.floor(text.try_cast("decimal(38,10)")).try_cast(type_name))
    return F.coalesce(plain, scientific)


def _boolean(text):
    return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False))


def parse_exports(rows: DataFrame) -> ParsedExports:
    """Type the text columns of export rows.

    Ports become ``int``, byte counts ``bigint`` and the locality flags
    ``boolean``.  A row whose value cannot be read as its type is refused
    with reason ``bad_value``.
    """
    require_columns(rows, CONNECTION_COLUMNS, "processed export")
    types = {f.name: f.dataType.simpleString() for f in CONNECTION_SCHEMA.fields}
    typed, bad = [], []
    for name in CONNECTION_COLUMNS:
        text = F.col(name).cast("string")
        present = text.isNotNull() & (text != F.lit(MISSING))
        if name in COUNTRY_COLUMNS:
            typed.append(text.alias(name))
            continue
        value = F.when(present, text)
        if types[name] in ("int", "bigint"):
            parsed = _whole_number(value, types[name])
        elif types[name] == "boolean":
            parsed = _boolean(value)
        else:
            typed.append(value.alias(name))
            continue
        typed.append(parsed.alias(name))
        bad.append(present & parsed.isNull())
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    return ParsedExports(rows.select("file", F.when(any_bad, F.lit(REJECT_BAD_VALUE)).alias("reason"), *typed))
