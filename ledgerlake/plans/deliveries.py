"""Loading deliveries from other systems into existing tables, completely or not at all.

A delivery covers several tables.  All of it is read strictly and written before
any table changes; then one record makes the new rows of all tables current.  A
bad field anywhere leaves every table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources import (
    bulk_load_csv,
    current_versions,
    publish,
    read_documents,
    read_tables,
    read_versions,
    replace_tables,
    write_data,
)


def load_csv_deliveries(spark: SparkSession, deliveries: dict[str, tuple[str, str]], root: str) -> dict[str, DataFrame]:
    """Replace the rows of existing tables under ``root`` by those of headed CSV files.

    ``deliveries`` gives each table's path and separator.  The tables' own
    columns and types decide what fits.  Every row is loaded, repeats included,
    and text stays byte for byte.
    """
    tables = read_tables(spark, root, deliveries)
    return replace_tables({name: bulk_load_csv(spark, path, tables[name].schema, sep) for name, (path, sep) in deliveries.items()}, root)


def load_exported_documents(spark: SparkSession, exports: dict[str, tuple[str, T.StructType]], root: str) -> dict[str, DataFrame]:
    """Replace or create tables under ``root`` from JSON-lines exports of document collections.

    ``exports`` gives each collection's path and schema.
    """
    return replace_tables({name: read_documents(spark, path, schema) for name, (path, schema) in exports.items()}, root)


def merge_delivery(spark: SparkSession, delivery: DataFrame, name: str, root: str, key: str, label: str) -> dict[str, DataFrame]:
    """Bring the existing table ``name`` under ``root`` up to date with a delivery of new and corrected rows.

    Repeated rows count once.  A row with a new ``key`` is added, one with a
    known key replaces the old row.  A key with several different rows is in
    conflict: the table keeps what it had, and the rows go to the table
    ``<name>_set_aside`` with ``label`` as their delivery.  Both tables change
    together, and the same delivery applied again changes neither.

    Each delivery adds a version with its rows to the table.  Of the older ones,
    only those are written again that hold a row to replace.
    """
    root, set_aside = root.rstrip("/"), f"{name}_set_aside"
    versions = current_versions(spark, root, [name, set_aside])
    table, aside = (read_versions(spark, f"{root}/{part}", versions[part]) for part in (name, set_aside))
    rows = delivery.select(table.columns).distinct()
    several = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key)
    good = rows.join(several, key, "left_anti").select(table.columns)
    added = write_data(good, f"{root}/{name}")
    good = read_versions(spark, f"{root}/{name}", [added], table.schema)
    holder = F.regexp_extract("_metadata.file_path", "/version=([^/]+)/[^/]+$", 1).alias("_version")
    replaced = {row[0] for row in table.select(key, holder).join(good, key, "left_semi").select("_version").distinct().collect()}
    parts = [version for version in versions[name] if version not in replaced] + [added]
    if replaced:
        left = read_versions(spark, f"{root}/{name}", replaced, table.schema).join(good, key, "left_anti").select(table.columns)
        parts.append(write_data(left, f"{root}/{name}"))
    conflicts = rows.join(several, key, "left_semi").withColumn("delivery", F.lit(label)).select(aside.columns)
    current = {name: parts, set_aside: [write_data(aside.unionByName(conflicts).distinct(), f"{root}/{set_aside}")]}
    publish(spark, root, current)
    return {part: read_versions(spark, f"{root}/{part}", current[part], df.schema) for part, df in ((name, table), (set_aside, aside))}


def create_merged_table(rows: DataFrame, name: str, root: str) -> None:
    """Start table ``name`` with ``rows`` and an empty table for rows set aside."""
    replace_tables({name: rows, f"{name}_set_aside": rows.limit(0).withColumn("delivery", F.lit(""))}, root)
