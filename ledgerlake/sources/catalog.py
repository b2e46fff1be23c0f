"""Catalog tables: create, append, store a query, replace whole, drop, list, run SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
    if_not_exists: bool = True,
) -> None:
    """A typed, empty Parquet table (kept if it exists and ``if_not_exists``)."""
    if if_not_exists and spark.catalog.tableExists(name):
        return
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def append_rows(df: DataFrame, name: str) -> None:
    """Insert ``df``'s rows into table ``name``, matching columns by name."""
    target = spark_columns(df.sparkSession, name)
    df.select(*target).write.insertInto(name, overwrite=False)


def create_table_as(df: DataFrame, name: str, location: str | None = None) -> None:
    """Store a query result as a new Parquet table; an existing table of that name is an error."""
    writer = df.write.format("parquet").mode("errorifexists")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def truncate_reload(df: DataFrame, name: str) -> None:
    """Replace the rows of catalog table ``name`` with ``df``'s, so a rerun adds no duplicates.

    This is the one writer that removes data, and only the rows of the table
    the caller names for replacement.
    """
    target = spark_columns(df.sparkSession, name)
    df.select(*target).write.insertInto(name, overwrite=True)


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop each named table that exists (its files too, for a managed table)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of a database as a DataFrame (SHOW TABLES)."""
    return spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")


def list_databases(spark: SparkSession) -> DataFrame:
    """Databases of the catalog as a DataFrame (SHOW DATABASES)."""
    return spark.sql("SHOW DATABASES")


def spark_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name)]


def run_sql(
    spark: SparkSession, text_or_file: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL string, or the text of a ``.sql`` file, with named parameters (``:name``)."""
    text = text_or_file
    if text_or_file.endswith(".sql") and Path(text_or_file).is_file():
        text = Path(text_or_file).read_text(encoding="utf-8")
    return spark.sql(text, args=dict(args or {}))
