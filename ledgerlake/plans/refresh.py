"""Daily full reload of the retail tables and export of two reports.

Every input is validated before anything is written: required columns, the
text length limit, and keys held by several different rows.  Rows that fail are
set aside in quarantine tables with the names of the checks they fail; all
others become new versions of the four typed tables.  One commit makes all of
them current together, so a stop at any point leaves the old tables whole, and
a rerun on the same target adds nothing.  If a table would be empty, nothing is
replaced.

The spend-extremes and top-per-segment reports are computed from the new tables
and written as headed UTF-8 CSV named ``<yyyyMMdd_HHmmss>_<report>``.  Only the
manifest, one row per check, table and report, reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import distinct_rows
from ledgerlake.plans import retail
from ledgerlake.plans.loading import RETAIL_INPUTS, typed_retail_tables
from ledgerlake.plans.retail_inputs import customer_spend
from ledgerlake.schemas import RETAIL_KEYS, REQUIRED_COLUMNS, TEXT_LIMIT
from ledgerlake.session import scratch_dir, work_root
from ledgerlake.sources import export_report, new_version, publish, read_table, write_data

MANIFEST = "item string, kind string, rows bigint, ok boolean"
# Which stored table replaces which raw input.
STORED_NAMES = {
    "shoppers": "retail_customer",
    "order_headers": "retail_orders",
    "order_lines": "retail_order_items",
    "product_catalog": "retail_product",
}


def checked_rows(df: DataFrame, name: str) -> DataFrame:
    """The distinct rows of input ``name`` with ``failed``, the checks that each row fails.

    'not_null': a required column is NULL; 'length': a text is over the limit;
    'key': the key is held by several different rows, all of which fail.
    The rows are checkpointed.
    """
    work_root(df.sparkSession)
    rows = distinct_rows(df)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[name]])
    long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > TEXT_LIMIT, F.lit(False)) for c in texts], F.lit(False))
    repeated, kept = F.lit(False), []
    if name in RETAIL_KEYS:
        key = RETAIL_KEYS[name]
        rows = rows.persist(StorageLevel.DISK_ONLY)
        several = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").persist(StorageLevel.DISK_ONLY)
        several.count()  # now Spark knows their size: it shuffles the rows to join them only if they are too many to broadcast
        kept = [rows, several]
        rows = rows.join(several, F.col(key).eqNullSafe(F.col("_key")), "left")
        repeated = F.col("_n").isNotNull()
    failed = F.array_compact(
        F.array(F.when(missing, "not_null"), F.when(long, "length"), F.when(repeated, "key"))
    )
    checked = rows.select(*df.columns, failed.alias("failed")).checkpoint()
    for part in kept:
        part.unpersist()
    return checked


def _checks(name: str) -> list[str]:
    return ["not_null", "length", *(["key"] if name in RETAIL_KEYS else [])]


def refresh_and_report(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    table_dir: str,
    report_dir: str,
    run_ts: dt.datetime,
    fail_on_empty: bool = False,
) -> DataFrame:
    """Validate, reload and report; returns the manifest (item, kind, rows, ok).

    Quarantined rows are stored as tables ``quarantine_<input>``.
    """
    checked = {name: checked_rows(raw[name], name) for name in RETAIL_INPUTS}
    manifest = []
    for name, rows in checked.items():
        counts = rows.agg(*[F.count_if(F.array_contains("failed", check)).alias(check) for check in _checks(name)]).first()
        manifest += [(f"{name}:{check}", "check", counts[check], counts[check] == 0) for check in _checks(name)]

    good = {name: rows.where(F.size("failed") == 0).drop("failed") for name, rows in checked.items()}
    typed = typed_retail_tables(good, unique_keys=True)
    version = new_version()
    stored = {}
    for name, target in STORED_NAMES.items():
        write_data(typed[target], f"{table_dir}/{target}", version)
        stored[name] = spark.read.parquet(f"{table_dir}/{target}/version={version}")
        rows = stored[name].count()
        manifest.append((name, "table", rows, rows > 0))
    if not all(ok for _, kind, _, ok in manifest if kind == "table"):
        return spark.createDataFrame(manifest, MANIFEST)
    for name, rows in checked.items():
        write_data(rows.where(F.size("failed") > 0), f"{table_dir}/quarantine_{name}", version)
    publish(spark, table_dir, {t: version for t in [*STORED_NAMES.values(), *(f"quarantine_{n}" for n in checked)]})

    sheets = stored["shoppers"], stored["order_headers"], stored["order_lines"]
    # both reports start from these sums, and Spark finds them in their plans
    spend = customer_spend(*sheets[1:]).persist(StorageLevel.DISK_ONLY)
    try:
        reports = {
            "spend_extremes": retail.spend_extremes(*sheets),
            "top_customers_per_segment": retail.top_customers_per_segment(*sheets),
        }
        for name, report in reports.items():
            path = export_report(report, report_dir, name, run_ts)
            rows = spark.read.option("header", True).csv(path).count()
            manifest.append((name, "report", rows, rows > 0))
            if fail_on_empty and rows == 0:
                raise RuntimeError(f"report {name} is empty")
    finally:
        spend.unpersist()
    return spark.createDataFrame(manifest, MANIFEST)


def refresh_and_report_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Reload from the raw tables of ``base`` into ``out_dir``, reports timestamped now.

    Without ``out_dir`` the tables and reports go to a new folder.
    """
    raw = {name: read_table(spark, base, name) for name in RETAIL_INPUTS}
    root = out_dir or scratch_dir(spark, "refresh")
    return refresh_and_report(
        spark, raw, f"{root}/tables", f"{root}/reports", dt.datetime.now(dt.timezone.utc)
    )
