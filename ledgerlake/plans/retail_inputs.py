"""Retail inputs and the spend building blocks every retail query shares.

Rules common to the retail queries:

* exact repeated rows of an input count once (whole-row dedupe);
* line revenue is the whole quantity times the sale price rounded half up
  to cents, as an exact decimal;
* the product table holds one row per product: the listing with the
  highest list price, ties going to the row smallest in (brand,
  product_line, product_class, product_size, standard_cost), nulls last.

Repeats are removed by an aggregation that first collapses copies on the
map side, so a row copied many times never lands whole in one task.  Lines
are then summed per order before they meet orders or customers: an order
has a handful of lines, and a customer holding a large share of all orders
only adds order-level rows to the customer-level aggregation, which also
combines partially on the map side.  Customers are joined after that
aggregation, one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import line_revenue, truncate_decimal
from ledgerlake.operators import distinct_rows, keep_first_per_key, sort_key
from ledgerlake.sources import read_table

APPROVED = "Approved"


def read_shoppers(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "shoppers"))


def read_orders(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "order_headers"))


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "order_lines"))


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_catalog")


def best_products(catalog: DataFrame) -> DataFrame:
    """One row per product_id: the highest-priced listing, ties broken by attributes.

    Every output row is an input row, unchanged.  Exact repeats need no
    separate dedupe: they tie on every column and one of them is kept.
    """
    order = [
        -F.col("list_price"),
        *sort_key("brand"),
        *sort_key("product_line"),
        *sort_key("product_class"),
        *sort_key("product_size"),
        *sort_key("standard_cost"),
    ]
    return keep_first_per_key(catalog, ["product_id"], order)


def approved(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == APPROVED)


def online(orders: DataFrame) -> DataFrame:
    """Online orders; a NULL flag is not online."""
    return orders.where(F.col("online_order"))


def with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", line_revenue("quantity", "item_list_price_at_sale"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: summed line revenue, its largest and smallest line, line count."""
    return (
        with_revenue(lines)
        .groupBy("order_id")
        .agg(
            F.sum("revenue").alias("order_revenue"),
            F.max("revenue").alias("max_line"),
            F.min("revenue").alias("min_line"),
            F.count("revenue").alias("n_lines"),
        )
    )


def customer_spend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer_id with at least one line: ``amount``, any order status.

    Orders are joined to their lines on order_id; the sum is truncated
    toward zero at cents.  Customer ids unknown to the customer sheet stay.
    """
    per_order = order_totals(lines).select("order_id", "order_revenue")
    return (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(truncate_decimal(F.sum("order_revenue")).alias("amount"))
    )
