"""The wide sales table: every order line with its order, customer and product.

It is stored in buckets of customers, so a report that groups or joins by
customer reads it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import line_revenue
from ledgerlake.plans.retail_inputs import best_products, read_catalog, read_lines, read_orders, read_shoppers
from ledgerlake.session import scratch_dir
from ledgerlake.sources import new_version


def unambiguous(rows: DataFrame, key: str) -> DataFrame:
    """The rows of keys that only one row has; ``rows`` hold no repeats."""
    values = F.struct(*[c for c in rows.columns if c != key])
    single = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.first(values).alias("_row")).where("_n = 1")
    return single.select(key, "_row.*")


def by_customer(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` dealt out by bucket of customers.

    Several tasks share a bucket, so a customer with many lines is not written by one task.
    """
    return rows.repartition(F.pmod(F.hash("customer_id"), F.lit(buckets)), F.pmod(F.hash("order_id"), F.lit(8)))


def sales_facts(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, catalog: DataFrame, buckets: int = 64) -> DataFrame:
    """One row per distinct order line, none lost or multiplied, with what is known about its sale.

    An order_id or customer_id that matches no row, or several different ones,
    leaves NULL what would come from there; the revenue stays.  The rows are
    dealt out by customer for :func:`write_sales_table`.
    """
    customers = unambiguous(shoppers.select("customer_id", "job_industry_category", "wealth_segment", "state"), "customer_id")
    headers = unambiguous(orders, "order_id").join(customers, "customer_id", "left")
    products = best_products(catalog).select("product_id", "brand", "product_line")

    def total(price: str) -> Column:
        return line_revenue("quantity", price)

    # prices take less room in the shuffle than the exact amounts, which are computed after it
    sold = lines.join(headers, "order_id", "left").join(products, "product_id", "left")
    return by_customer(sold, buckets).select(
        "order_item_id", "order_id", "order_date", "online_order", "order_status", "customer_id", "job_industry_category",
        "wealth_segment", "state", "product_id", "brand", "product_line", "quantity",
        total("item_list_price_at_sale").alias("revenue"), total("item_standard_cost_at_sale").alias("cost"),
    )


def write_sales_table(facts: DataFrame, name: str = "sales", buckets: int = 64) -> DataFrame:
    """Replace the sales table ``name`` whole and return it as stored.

    Rows are written to a new catalog table in buckets of customers; then the
    view ``name`` is pointed at it.  Readers see either all old or all new rows,
    and no earlier data is removed.  Each task writes a file for every bucket
    that it has rows of, so ``facts`` should come from :func:`by_customer`.
    """
    spark = facts.sparkSession
    version = f"{name}_{new_version().replace('-', '_')}"
    writer = facts.write.format("parquet").option("path", scratch_dir(spark, name))
    writer.bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


def sales_fact_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Join the retail tables of ``base`` into the stored sales table."""
    facts = sales_facts(read_shoppers(spark, base), read_orders(spark, base), read_lines(spark, base), read_catalog(spark, base))
    return write_sales_table(facts)
