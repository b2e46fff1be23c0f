"""Running totals kept current while rows arrive as a stream.

Each query is a Structured Streaming aggregation in update mode, with its
state in the checkpoint folder (RocksDB state store, so state larger than
memory spills to local disk and is snapshotted to the checkpoint).  No
watermark is set: late rows, however old, still count, so state grows with
the number of distinct keys and never expires.

Results are written exactly once without a transactional table format and
without deleting anything.  Every attempt at a micro-batch writes the rows it
changed to a new folder ``updates/batch_id=<n>/attempt=<id>`` and then adds a
record of itself to ``commits``.  Readers follow the records, so an attempt
that was interrupted is never read, and of several finished attempts at one
batch, which hold the same rows, one is.  The current result is the latest row
per key.  :func:`write_result` stores it with the batch that last changed each
row, so the next result reads only what came after.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import line_revenue, truncate_decimal
from ledgerlake.schemas import FILM_COMMENTS, ORDER_HEADERS, ORDER_LINES
from ledgerlake.session import scratch_dir
from ledgerlake.sources import (
    append_record,
    current_version,
    read_current,
    read_records,
    read_table,
    table_path,
    write_version,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_COMMITS = "batch_id long, attempt string"


def table_stream(
    spark: SparkSession, base: str, name: str, schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in folder ``base``.

    A table stored as a folder of files is streamed file by file; a table
    stored as a single local file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def daily_online_counts(orders: DataFrame) -> DataFrame:
    """Per order_date, distinct approved online order_ids and distinct customer_ids.

    Both distinct counts come from one stateful dedupe of (date, kind, key)
    rows, so a repeated order row adds nothing; a following aggregation
    counts first appearances.  State is one entry per distinct order and
    per distinct (day, customer).
    """
    chosen = orders.where((F.col("order_status") == "Approved") & F.col("online_order"))
    keys = chosen.select(
        "order_date", F.lit("order").alias("kind"), F.col("order_id").alias("key")
    ).unionByName(
        chosen.select("order_date", F.lit("customer").alias("kind"), F.col("customer_id").alias("key"))
    )
    return (
        keys.dropDuplicates(["order_date", "kind", "key"])
        .groupBy("order_date")
        .agg(
            F.count_if(F.col("kind") == "order").alias("orders_cnt"),
            F.count_if(F.col("kind") == "customer").alias("uq_customers_cnt"),
        )
    )


def order_spend_totals(lines: DataFrame) -> DataFrame:
    """Per order_id, the exact sum of line revenue of streamed lines.

    Repeated line rows are dropped by a stateful dedupe.  Orders are not
    joined here, so a micro-batch costs as much as its own lines.
    """
    return lines.dropDuplicates().groupBy("order_id").agg(
        F.sum(line_revenue("quantity", "item_list_price_at_sale")).alias("amount")
    )


def customer_spend_totals(order_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer_id, the sum of its orders' totals, any status; totals of unknown orders drop."""
    order_customer = orders.select("order_id", "customer_id").distinct()
    return order_totals.join(order_customer, "order_id").groupBy("customer_id").agg(F.sum("amount").alias("amount"))


def comment_counts_per_movie(comments: DataFrame) -> DataFrame:
    """Per movie_id (unknown movies included), the number of comment rows."""
    return comments.groupBy("movie_id").agg(F.count(F.lit(1)).alias("comments"))


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{out_dir}/updates/batch_id={batch_id}/attempt={attempt}")
        record = batch.sparkSession.createDataFrame([(batch_id, attempt)], _COMMITS)
        append_record(record, f"{out_dir}/commits")

    return write


def run_updates(aggregated: DataFrame, out_dir: str, available_now: bool = True):
    """Start ``aggregated`` in update mode writing batch folders under ``out_dir``.

    With ``available_now`` the query processes what is there and stops; the
    same ``out_dir`` resumes from its checkpoint on the next run.  Returns
    the streaming query.
    """
    spark = aggregated.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """For each key its latest row, with the batch that wrote it: the stored result and later batches."""
    versioned = f"{schema}, batch_id long"
    stored = spark.createDataFrame([], versioned)
    has_result = current_version(spark, f"{out_dir}/result") is not None
    if has_result:
        stored = read_current(spark, f"{out_dir}/result")
    last = stored.agg(F.max("batch_id")).first()[0]
    commits = read_records(spark, f"{out_dir}/commits", _COMMITS).where(F.col("batch_id") > (-1 if last is None else last))
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    if batches := chosen.count():
        updates = spark.read.schema(f"{versioned}, attempt string").parquet(f"{out_dir}/updates")
        updates = updates.where(F.col("batch_id") > (-1 if last is None else last))
        stored = stored.unionByName(updates.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt"))
    values = [c for c in stored.columns if c not in keys]
    if has_result + batches <= 1:  # a result or a batch has one row for each key, so none is older than another
        return stored.select(*keys, *values)
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_result(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current result: for each key, its row from the latest batch that changed it."""
    return _latest(spark, out_dir, keys, schema).drop("batch_id")


def write_result(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Store the current result as a new version of the table ``result`` and return it.

    Storing again after a replayed or repeated run gives the same rows.
    """
    path = write_version(_latest(spark, out_dir, keys, schema), f"{out_dir}/result")
    return spark.read.parquet(path).drop("batch_id")


def _run(spark: SparkSession, aggregated: DataFrame, out_dir: str) -> None:
    query = run_updates(aggregated, out_dir)
    query.awaitTermination()


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def stream_daily_online_orders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order headers of ``base`` to completion and return the per-day counts."""
    out_dir = out_dir or scratch_dir(spark, "stream_daily_online_orders")
    _run(spark, daily_online_counts(table_stream(spark, base, "order_headers", ORDER_HEADERS)), out_dir)
    return write_result(
        spark, out_dir, ["order_date"], "order_date date, orders_cnt bigint, uq_customers_cnt bigint"
    ).orderBy("order_date")


def stream_customer_spend(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order lines of ``base`` and sum the order totals per customer."""
    out_dir = out_dir or scratch_dir(spark, "stream_customer_spend")
    _run(spark, order_spend_totals(table_stream(spark, base, "order_lines", ORDER_LINES)), out_dir)
    totals = write_result(spark, out_dir, ["order_id"], "order_id bigint, amount decimal(38,2)")
    spend = customer_spend_totals(totals, read_table(spark, base, "order_headers"))
    return spend.select("customer_id", truncate_decimal("amount").alias("amount"))


def stream_comment_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the comments of ``base`` to completion and return per-movie counts."""
    out_dir = out_dir or scratch_dir(spark, "stream_comment_counts")
    _run(spark, comment_counts_per_movie(table_stream(spark, base, "film_comments", FILM_COMMENTS)), out_dir)
    return write_result(spark, out_dir, ["movie_id"], "movie_id string, comments bigint")
