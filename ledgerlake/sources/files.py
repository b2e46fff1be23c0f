"""CSV and JSON-lines readers and the CSV report writer.

Readers take an explicit schema: typed CSV is read as text and conformed,
so missing-value markers and loosely written numbers are handled the same
way for every source; no reader pays for a schema-inference pass unless it
asks for one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.functions import MISSING_TOKENS
from ledgerlake.sources.conform import conform_schema

#: Stands for an empty cell without quotes while a file is read; no text of a table should equal it.
_NO_CELL = "\x00no cell\x00"


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
    null_tokens=MISSING_TOKENS,
) -> DataFrame:
    """A headed CSV with ``sep`` as separator, conformed to ``schema``.

    Columns are taken by position.  Every cell is read as text (so a postcode
    keeps its leading zeros), markers become NULL and values are cast; a
    value that does not fit its type becomes NULL.
    """
    text = (
        spark.read.schema(_as_text(schema))
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return conform_schema(text, schema, null_tokens)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A headed CSV with types inferred by Spark (one extra pass over the file)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def bulk_load_csv(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
    null_tokens=(),
) -> DataFrame:
    """A headed CSV loaded strictly: a malformed row or a value of the wrong type fails the load.

    Text stays byte for byte.  A cell in quotes may hold separators, line
    breaks and doubled quotes; ``""`` is an empty text and an empty cell without
    quotes is NULL, as are ``null_tokens``.  The returned frame raises when an
    action reads a bad row.  Quoted line breaks keep a file from being split,
    so a large delivery should consist of several files in one folder.
    """
    text = (
        spark.read.schema(_as_text(schema))
        .options(header=True, sep=sep, encoding="UTF-8", mode="FAILFAST", multiLine=True, escape='"')
        .options(nullValue=_NO_CELL, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    return conform_schema(text, schema, null_tokens, strict=True)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a folder of headed CSV files that :func:`bulk_load_csv` reads back unchanged."""
    (
        df.write.options(header=True, sep=sep, encoding="UTF-8", escape='"', nullValue="", emptyValue='""')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def append_csv(
    spark: SparkSession, path: str, table: str, sep: str = ",", null_tokens=()
) -> None:
    """Load a headed CSV strictly into the existing catalog table ``table``.

    The file is read to the end before the first row is written, so a bad row
    leaves the table as it was.
    """
    rows = bulk_load_csv(spark, path, spark.table(table).schema, sep, null_tokens)
    rows.write.format("noop").mode("overwrite").save()
    rows.write.insertInto(table)


def report_name(name: str, run_ts: dt.datetime) -> str:
    """``<yyyyMMdd_HHmmss>_<name>``."""
    return f"{run_ts:%Y%m%d_%H%M%S}_{name}"


def export_report(df: DataFrame, folder: str, name: str, run_ts: dt.datetime) -> str:
    """Write ``df`` as headed UTF-8 CSV under ``folder``/<timestamp>_<name>; returns that path.

    A report of the same name and timestamp is never replaced: writing it
    again fails.
    """
    path = f"{folder.rstrip('/')}/{report_name(name, run_ts)}"
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)
    return path
