"""Loading jobs: typed retail tables, the product table, film documents, JDBC transfer.

Each job writes Parquet tables under an output folder, each write a new
version of its table, and returns a small summary read back from what it
wrote, so the counts describe the stored tables rather than the plan that
produced them.  The registered entry points write to a fresh folder under
the session's shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans.retail_inputs import best_products
from ledgerlake.schemas import (
    RETAIL_CUSTOMER,
    RETAIL_KEYS,
    RETAIL_ORDER_ITEMS,
    RETAIL_ORDERS,
    RETAIL_PRODUCT,
)
from ledgerlake.session import scratch_dir, work_root
from ledgerlake.sources import conform_schema, embedded_url, jdbc_transfer, read_table, replace_tables, write_version

RETAIL_INPUTS = ("shoppers", "order_headers", "order_lines", "product_catalog")


def write_table(df: DataFrame, folder: str, name: str, version: str | None = None) -> str:
    """Write a new version of table ``name`` under ``folder``; returns the version's path.

    The table's current content is its newest version (``read_current``),
    so rewriting a table replaces it whole without deleting earlier data.
    """
    return write_version(df, f"{folder.rstrip('/')}/{name}", version)


def _counts(tables: dict[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def typed_retail_tables(raw: dict[str, DataFrame], unique_keys: bool = False) -> dict[str, DataFrame]:
    """The five typed retail tables from the four raw inputs.

    Text keeps its bytes except the markers '', 'n/a' and 'NaN', which
    become NULL; money becomes exact cents rounded half up; quantity a
    whole number.  Repeated rows are removed after conversion, so the
    stored tables hold none.  ``retail_product_cor`` keeps one listing per
    product, chosen on the raw values.

    With ``unique_keys`` every row has a key of its own (``RETAIL_KEYS``).  Such
    rows can't become equal, so they are not shuffled to look for repeats.
    """

    def typed(name: str, schema: T.StructType) -> DataFrame:
        rows, key = conform_schema(raw[name], schema), RETAIL_KEYS.get(name)
        # '1' and '01' are two keys as texts, but one as numbers
        stays_unique = unique_keys and key is not None and raw[name].schema[key].dataType == schema[key].dataType
        return rows if stays_unique else rows.dropDuplicates()

    return {
        "retail_customer": typed("shoppers", RETAIL_CUSTOMER),
        "retail_orders": typed("order_headers", RETAIL_ORDERS),
        "retail_order_items": typed("order_lines", RETAIL_ORDER_ITEMS),
        "retail_product": typed("product_catalog", RETAIL_PRODUCT),
        "retail_product_cor": conform_schema(best_products(raw["product_catalog"]), RETAIL_PRODUCT),
    }


def load_retail_tables(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the typed retail tables under ``out_dir``, all at once; one row per table with its row count."""
    return _counts(replace_tables(typed_retail_tables(raw), out_dir), "table_name", "rows")


def dedupe_products(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the one-row-per-product table and return it as stored."""
    path = write_table(best_products(catalog), out_dir, "product_cor")
    return spark.read.parquet(path)


def load_film_documents(collections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store each document collection as a table, all at once; one row per collection with its document count."""
    return _counts(replace_tables(collections, out_dir), "collection", "documents")


def jdbc_round_trip(
    spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], url: str, num_partitions: int = 8
) -> DataFrame:
    """Write each (frame, key) to the database and read it back in parallel ranges of the key.

    One row per table: rows written, rows read back, and whether the read
    equals the written rows as a multiset (checked with two ``exceptAll``).
    """
    rows = []
    work_root(spark)
    for name, (df, key) in tables.items():
        # written, bounded, compared and counted: materialize the frame once
        df = df.checkpoint()
        back = jdbc_transfer(df, url, name.upper(), key, num_partitions)
        back = back.toDF(*df.columns)
        missing = df.exceptAll(back).count()
        extra = back.exceptAll(df).count()
        rows.append((name, df.count(), back.count(), missing == 0 and extra == 0))
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read bigint, identical boolean"
    )


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def load_retail_tables_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    raw = {name: read_table(spark, base, name) for name in RETAIL_INPUTS}
    return load_retail_tables(raw, out_dir or scratch_dir(spark, "retail_tables"))


def dedupe_products_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return dedupe_products(spark, read_table(spark, base, "product_catalog"), out_dir or scratch_dir(spark, "products"))


def load_film_documents_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    collections = {name: read_table(spark, base, name) for name in ("films", "film_comments", "cinemas")}
    return load_film_documents(collections, out_dir or scratch_dir(spark, "film_documents"))


def jdbc_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers and order headers through a database; the URL comes from ``ledgerlake.jdbc.url``.

    Without that setting a local-mode session uses an in-process database.
    """
    url = spark.conf.get("ledgerlake.jdbc.url", None) or embedded_url(spark)
    tables = {
        "shoppers": (read_table(spark, base, "shoppers").dropDuplicates(), "customer_id"),
        "order_headers": (read_table(spark, base, "order_headers").dropDuplicates(), "order_id"),
    }
    return jdbc_round_trip(spark, tables, url)
