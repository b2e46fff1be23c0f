"""What products sell: which are bought together, which earn the most, how many will sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import pairs_within, running_total
from ledgerlake.plans.retail_inputs import approved, read_catalog, read_lines, read_orders, with_revenue
from ledgerlake.schemas import MONEY_SUM
from ledgerlake.session import work_root
from ledgerlake.sources import read_table


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products in one order, with how often and how much more often than by chance.

    An order holds a product if a line has both; quantities and repeated lines
    don't matter.  ``lift`` above 1 means that orders with one product hold the
    other more often than orders do in general.  Rare pairs stay.
    """
    work_root(lines.sparkSession)
    # counted three ways: computed once
    held = lines.select("order_id", "product_id").distinct().checkpoint()
    pairs = pairs_within(held, "order_id", "product_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    first, second = (orders.select(F.col("product_id").alias(c), F.col("orders").alias(f"orders_{c}")) for c in ("a", "b"))
    everything = held.agg(F.count_distinct("order_id")).scalar()
    return pairs.join(first, "a").join(second, "b").select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("together").alias("orders_together"),
        (F.col("together") / F.col("orders_a")).alias("confidence_a_to_b"),
        (F.col("together") / F.col("orders_b")).alias("confidence_b_to_a"),
        (F.col("together") * everything / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


def product_abc_classes(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every product with its approved revenue and class: A earn the first 80 %, B the next 15 %, C the rest.

    Products stand in order of revenue.  ``cumulative_share`` is the percentage
    that a product and all before it earn; the share reached before a product
    decides its class, and one that earns nothing is always C.
    """
    counted = with_revenue(lines).join(approved(orders).select("order_id").distinct(), "order_id", "left_semi")
    earned = counted.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    products = catalog.select("product_id").unionByName(counted.select("product_id")).distinct()
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue")
    listed = running_total(
        products.join(earned, "product_id", "left").select("product_id", revenue), [F.col("revenue").desc(), F.col("product_id")], "revenue", "_before"
    )
    total = earned.agg(F.sum("revenue").cast("double")).scalar()
    share = lambda amount: F.when(total != 0, 100 * amount.cast("double") / total)
    first = F.col("_before") == 0
    before = F.when(first, F.lit(0.0)).otherwise(share(F.col("_before")))
    grade = F.when(F.col("revenue") <= 0, "C").when(before < 80, "A").when(before < 95, "B").otherwise("C")
    return listed.select("product_id", "revenue", share(F.col("_before") + F.col("revenue")).alias("cumulative_share"), grade.alias("class"))


def product_demand_forecast(orders: DataFrame, lines: DataFrame, months: int = 12) -> DataFrame:
    """Units of each product expected in the latest month L and in the month after, with those really sold in L.

    A line counts from the month of its order's first approved date.  The
    forecast is the product's mean over the ``months`` before the month in
    question, or since its first sale if that is later, and never negative; a
    single odd month moves it little.  Products first sold in L have no rows.
    """
    dated = approved(orders).groupBy("order_id").agg(F.min("order_date").alias("day"))
    number = (F.year("day") * 12 + F.month("day") - 1).alias("sold")
    work_root(orders.sparkSession)
    monthly = lines.join(dated, "order_id").groupBy("product_id", number).agg(F.sum("quantity").alias("units")).checkpoint()
    last = monthly.agg(F.max("sold")).scalar()
    units = F.col("units")

    def expected(month: Column) -> Column:
        recent = (F.col("sold") < month) & (F.col("sold") >= month - months)
        since = F.least(month - F.min("sold"), F.lit(months))
        return F.greatest(F.coalesce(F.sum(F.when(recent, units)), F.lit(0.0)) / since, F.lit(0.0))

    known = monthly.withColumn("last", last).groupBy("product_id", "last").agg(
        F.min("sold").alias("first"),
        F.array(
            F.struct(F.lit(0).alias("ahead"), F.when(F.min("sold") < F.col("last"), expected(F.col("last"))).alias("forecast_units"),
                     F.coalesce(F.sum(F.when(F.col("sold") == F.col("last"), units)), F.lit(0.0)).alias("actual_units")),
            F.struct(F.lit(1).alias("ahead"), expected(F.col("last") + 1).alias("forecast_units"), F.lit(None).cast("double").alias("actual_units")),
        ).alias("rows"),
    )
    spread = known.where("first < last").select("product_id", "last", F.explode("rows").alias("r"))
    month = F.col("last") + F.col("r.ahead")
    first_day = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return spread.select("product_id", first_day.alias("month"), "r.forecast_units", "r.actual_units")


def products_bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    return products_bought_together(read_table(spark, base, "order_lines"))


def product_abc_classes_job(spark: SparkSession, base: str) -> DataFrame:
    return product_abc_classes(read_orders(spark, base), read_lines(spark, base), read_catalog(spark, base))


def product_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return product_demand_forecast(read_orders(spark, base), read_lines(spark, base))
