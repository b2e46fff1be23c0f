"""Versioned tables: replace tables whole, together, without deleting anything.

Each write of a table goes to a new folder ``<root>/<table>/version=<stamp>``.
It becomes current only by a record in ``<root>/commits``, written after the
data is complete.  One record file may name versions of several tables, and a
single file appears whole or not at all, so these tables change together.  It may
also name several versions of one table, which then holds the rows of them all:
a change to a few rows need not write the others again.
Readers follow the records: a version whose write was interrupted is never
read, whatever its label, and no earlier data is removed by the writer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "stamp string, table_name string, version string"


def new_version() -> str:
    """A version label that sorts by creation time: UTC timestamp plus a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _split(table_path: str) -> tuple[str, str]:
    root, _, name = table_path.rstrip("/").rpartition("/")
    return root, name


def write_data(df: DataFrame, table_path: str, version: str | None = None) -> str:
    """Write ``df`` as a version of a table that is not current yet; returns the version's label."""
    version = version or new_version()
    df.write.mode("errorifexists").parquet(f"{table_path.rstrip('/')}/version={version}")
    return version


def publish(spark: SparkSession, root: str, versions: dict[str, str | list[str]]) -> None:
    """Make finished versions of tables under ``root`` current, all at once; a table may consist of several."""
    stamp = new_version()
    rows = [(stamp, name, part) for name, version in versions.items() for part in ([version] if isinstance(version, str) else version)]
    append_record(spark.createDataFrame(rows, _COMMITS), f"{root.rstrip('/')}/commits")


def append_record(rows: DataFrame, path: str) -> None:
    """Add a few ``rows`` to the table at ``path`` as one file, which appears whole or not at all."""
    rows.coalesce(1).write.mode("append").parquet(path)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty if nothing was ever written there, an error if it can't be read."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_version(df: DataFrame, table_path: str, version: str | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``table_path``; returns the version's path."""
    version = write_data(df, table_path, version)
    root, name = _split(table_path)
    publish(df.sparkSession, root, {name: version})
    return f"{table_path.rstrip('/')}/version={version}"


def replace_tables(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace tables under ``root`` by new rows, all at once, and return them as stored.

    If writing any of them fails, every table keeps its old rows.
    """
    root = root.rstrip("/")
    versions = {name: write_data(df, f"{root}/{name}") for name, df in frames.items()}
    spark = next(iter(frames.values())).sparkSession
    publish(spark, root, versions)
    return {name: spark.read.schema(frames[name].schema).parquet(f"{root}/{name}/version={version}") for name, version in versions.items()}


def _recorded_versions(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, list[str]]:
    commits = read_records(spark, f"{root}/commits", _COMMITS).where(F.col("table_name").isin(list(names)))
    records = commits.groupBy("table_name", "stamp").agg(F.sort_array(F.collect_list("version")).alias("versions"))
    return dict(records.groupBy("table_name").agg(F.max_by("versions", "stamp")).collect())


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The label of the table's current version, the newest if it consists of several, or None."""
    root, name = _split(table_path)
    return max(_recorded_versions(spark, root, [name]).get(name, []), default=None)


def current_versions(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, list[str]]:
    """The labels of the versions that each of several tables under ``root`` consists of, as of one moment."""
    root, names = root.rstrip("/"), list(names)
    versions = _recorded_versions(spark, root, names)
    for name in names:
        if name not in versions:
            raise FileNotFoundError(f"no finished version of {root}/{name}")
    return versions


def read_versions(spark: SparkSession, table_path: str, versions: Iterable[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of some versions of the table at ``table_path``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[f"{table_path.rstrip('/')}/version={version}" for version in versions])


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The current rows of several tables under ``root``, as of one moment."""
    root, names = root.rstrip("/"), list(names)
    versions = current_versions(spark, root, names)
    return {name: read_versions(spark, f"{root}/{name}", versions[name]) for name in names}


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of the table at ``table_path``."""
    root, name = _split(table_path)
    return read_tables(spark, root, [name])[name]
