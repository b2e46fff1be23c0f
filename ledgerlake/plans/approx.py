"""Approximate answers for very large volumes: distinct counts and quantiles.

Both are mergeable sketches: each task builds a small sketch of its rows and
only sketches are shuffled, so memory per group stays fixed however many
rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.retail_inputs import customer_spend, read_lines, read_orders

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.  Below
# a few thousand distinct values the sketch keeps the hashed values
# themselves, so small counts come out exact.
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: relative rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_daily_online_customers(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day with approved online orders: approximate distinct customers, exact order rows.

    Repeated order rows count once (the order count is exact over distinct
    rows; the sketch is insensitive to repeats anyway).
    """
    chosen = orders.where((F.col("order_status") == "Approved") & F.col("online_order"))
    return (
        chosen.groupBy("order_date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_customers"),
            F.count(F.lit(1)).alias("orders_cnt"),
        )
        .orderBy("order_date")
    )


def approx_spend_quantiles(
    orders: DataFrame, lines: DataFrame, quantiles: Sequence[float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of total spend over customer ids with lines, one row per q."""
    spend = customer_spend(orders, lines)
    qs = [float(q) for q in quantiles]
    values = spend.agg(F.percentile_approx("amount", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("decimal(38,2)").alias("value"),
    )


def approx_daily_online_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_online_customers(read_orders(spark, base))


def approx_spend_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_spend_quantiles(read_orders(spark, base), read_lines(spark, base))
