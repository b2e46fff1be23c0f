"""Reading the raw Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads always pass the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` of folder ``base`` with its declared schema."""
    declared = schema if schema is not None else RAW_SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table."""
    return spark.table(name)
