"""Writing frames to a relational database over JDBC and reading them back in parallel.

The write runs at most ``num_partitions`` connections; the read splits the key range
into ``num_partitions`` strides, each read by its own task.  The key bounds
come from one aggregate over the frame being written, so the strides cover
the data actually sent.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Driver classes that a URL needs by name; for all others Spark finds the driver that accepts the URL.
DRIVERS = {"jdbc:derby:memory:": "org.apache.derby.jdbc.EmbeddedDriver"}


def driver_for(url: str) -> str | None:
    """The driver class to name for ``url``, or None to let Spark find it."""
    return next((driver for prefix, driver in DRIVERS.items() if url.startswith(prefix)), None)


def embedded_url(spark: SparkSession) -> str:
    """An in-memory Derby database inside this JVM, for local-mode sessions only.

    Every executor must reach the same database; on a cluster each executor
    is its own JVM, so an in-process database would silently split the
    data.  Cluster jobs pass the URL of a shared database instead.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("an in-process database is only valid in local mode; pass a JDBC url")
    return f"jdbc:derby:memory:ledgerlake_{uuid.uuid4().hex[:10]};create=true"


def write_jdbc(df: DataFrame, url: str, table: str, driver: str | None = None,
               mode: str = "errorifexists", batch_size: int = 10000, num_partitions: int = 8) -> None:
    """Write ``df`` to database table ``table``; by default an existing table is an error."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size).option("numPartitions", num_partitions)
    if driver := driver or driver_for(url):
        writer = writer.option("driver", driver)
    writer.mode(mode).save()


def read_jdbc(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
    num_partitions: int, driver: str | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", num_partitions)
    )
    if driver := driver or driver_for(url):
        reader = reader.option("driver", driver)
    return reader.load()


def jdbc_transfer(
    df: DataFrame, url: str, table: str, key: str, num_partitions: int = 8,
    driver: str | None = None,
) -> DataFrame:
    """Write ``df`` to ``table`` and return it read back with a partitioned read on ``key``."""
    write_jdbc(df, url, table, driver, num_partitions=num_partitions)
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    lo = int(bounds["lo"]) if bounds["lo"] is not None else 0
    hi = int(bounds["hi"]) if bounds["hi"] is not None else 0
    return read_jdbc(df.sparkSession, url, table, key, lo, hi + 1, num_partitions, driver)
