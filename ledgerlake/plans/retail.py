"""Retail queries over customers, orders, order lines and products.

Each query is a function of DataFrames with its thresholds, dates and labels
as parameters; each ``*_job(spark, base)`` reads the raw tables of a folder
and runs the query with the default parameters.  ``as_of`` defaults to the
day after the order log ends, so reruns give the same answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import (
    age_years,
    minus_one_year,
    na_label,
    null_if_tokens,
    ratio_half_up,
    truncate_decimal,
    truncated_mean,
)
from ledgerlake.operators import (
    above_group_average,
    extremes_with_ranks,
    nth_per_group,
    top_k,
    top_k_per_group,
)
from ledgerlake.plans.retail_inputs import (
    approved,
    best_products,
    customer_spend,
    online,
    order_totals,
    read_catalog,
    read_lines,
    read_orders,
    read_shoppers,
    with_revenue,
)
from ledgerlake.session import work_root
from ledgerlake.sources import read_table

DEFAULT_AS_OF = "2019-01-01"
DEFAULT_BRANDS = ("Alder Bikes", "Corvo Cycles", "Fennic Wheels")


def _date(value: str | dt.date) -> F.Column:
    return F.lit(str(value)).cast("date")


def _industry() -> F.Column:
    """Job industry with the sheet's 'n/a' marker read as missing."""
    return null_if_tokens("job_industry_category", ["n/a"])


# --------------------------------------------------------------------------
# Spend rankings
# --------------------------------------------------------------------------


def top_customers_per_segment(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 5,
    include_inactive: bool = False,
) -> DataFrame:
    """Top ``k`` customers by total spend within each wealth segment.

    Spend is any-status revenue.  By default only customers with a positive
    amount rank; ``include_inactive`` ranks every customer, those without
    lines at zero.  Ties go to the smaller customer_id.
    """
    spend = customer_spend(orders, lines)
    if include_inactive:
        ranked = shoppers.join(spend, "customer_id", "left").withColumn(
            "amount", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,2)"))
        )
    else:
        ranked = shoppers.join(spend.where(F.col("amount") > 0), "customer_id")
    order = [F.col("amount").desc(), F.col("customer_id").asc()]
    # two sheet rows of one customer_id always rank in the same order
    order += [F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last()]
    top = top_k_per_group(ranked, ["wealth_segment"], order, k)
    return top.select(
        "first_name",
        na_label("last_name").alias("last_name"),
        "wealth_segment",
        "amount",
        F.col("rn").cast("int").alias("rn"),
    )


def spend_extremes(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 3,
    include_inactive: bool = False,
) -> DataFrame:
    """Customers with the ``k`` lowest and ``k`` highest total spend, ties included.

    Ranks have gaps after ties.  By default the population is every
    customer id with lines (unknown ids too, so they use up ranks) and only
    ids on the customer sheet are shown.  ``include_inactive`` ranks the
    customer sheet's ids instead, those without lines at zero.
    """
    spend = customer_spend(orders, lines)
    if include_inactive:
        ids = shoppers.select("customer_id").distinct()
        spend = ids.join(spend, "customer_id", "left").withColumn(
            "amount", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,2)"))
        )
    ext = extremes_with_ranks(spend, "amount", k, "top3_min_amount", "top3_max_amount")
    return ext.join(shoppers.select("customer_id", "first_name", "last_name"), "customer_id").select(
        "first_name",
        na_label("last_name").alias("last_name"),
        "amount",
        "top3_min_amount",
        "top3_max_amount",
    )


# --------------------------------------------------------------------------
# Revenue statistics
# --------------------------------------------------------------------------

_STATS_COLS = ["customer_id", "sum_revenue", "max_revenue", "min_revenue", "num_orders", "avg_revenue"]


def _line_stats_per_customer(
    orders: DataFrame, lines: DataFrame, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Per customer_id, statistics of truncated line revenue over its joined rows.

    A joined row is a line of one of its orders, or an order without lines.
    Summed per order first, then per customer, so both steps combine on the
    map side.  Also returns, per order, how many joined rows it makes.  With
    ``materialize`` the order-level rows are checkpointed to the shared work
    folder once, so callers that use them several times do not rerun the
    line dedupe for each use.
    """
    per_order = order_totals(lines)
    order_rows = orders.select("order_id", "customer_id").join(per_order, "order_id", "left")
    order_rows = order_rows.withColumn("rows", F.greatest(F.coalesce("n_lines", F.lit(0)), F.lit(1)))
    if materialize:
        work_root(order_rows.sparkSession)
        order_rows = order_rows.checkpoint()
    stats = order_rows.groupBy("customer_id").agg(
        truncate_decimal(F.sum("order_revenue")).alias("sum_revenue"),
        truncate_decimal(F.max("max_line")).alias("max_revenue"),
        truncate_decimal(F.min("min_line")).alias("min_revenue"),
        F.sum("rows").cast("bigint").alias("num_orders"),
        truncated_mean(F.sum("order_revenue"), F.sum("n_lines")).cast("decimal(38,2)").alias("avg_revenue"),
    )
    return stats, order_rows.select("customer_id", "rows")


def customer_line_revenue_stats(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per customer: sum, max, min and mean of truncated line revenue, and row count.

    Any status.  ``num_orders`` counts lines plus orders without lines; a
    customer without orders has NULL statistics and 0.
    """
    ids = shoppers.select("customer_id").distinct()
    stats, _ = _line_stats_per_customer(orders, lines)
    return (
        ids.join(stats, "customer_id", "left")
        .withColumn("num_orders", F.coalesce("num_orders", F.lit(0).cast("bigint")))
        .select(*_STATS_COLS)
    )


def customer_revenue_stats(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The per-customer line statistics repeated on every joined row of the customer.

    Rows are customers left-joined to their orders and those to their lines;
    a customer without orders gives one row.  Sorted by sum_revenue
    descending with NULLs first, then num_orders descending.

    The rows are rebuilt from per-order row counts instead of re-reading the
    lines: each order expands to its own number of rows, a bounded count.
    The order-level rows feed three branches, so they are checkpointed once.
    """
    ids = shoppers.select("customer_id").distinct()
    stats, order_rows = _line_stats_per_customer(orders, lines, materialize=True)
    known = ids.join(stats, "customer_id")
    with_orders = (
        order_rows.join(known, "customer_id")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
        .select(*_STATS_COLS)
    )
    without_orders = ids.join(stats, "customer_id", "left_anti").select(
        "customer_id",
        *[F.lit(None).cast("decimal(38,2)").alias(c) for c in ("sum_revenue", "max_revenue", "min_revenue")],
        F.lit(0).cast("bigint").alias("num_orders"),
        F.lit(None).cast("decimal(38,2)").alias("avg_revenue"),
    )
    return with_orders.unionByName(without_orders).orderBy(
        F.col("sum_revenue").desc_nulls_first(), F.col("num_orders").desc()
    )


def order_revenue_stats(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer, statistics over whole orders.

    An order's amount is its truncated line revenue, NULL without lines.
    sum, max and min run over non-null amounts; ``num_orders`` counts every
    order; the mean divides the sum by the count of non-null amounts.
    """
    per_order = order_totals(lines).select(
        "order_id", truncate_decimal("order_revenue").alias("order_amount")
    )
    stats = (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("order_amount").alias("_sum"),
            F.max("order_amount").alias("max_revenue"),
            F.min("order_amount").alias("min_revenue"),
            F.count(F.lit(1)).alias("num_orders"),
            F.count("order_amount").alias("_n"),
        )
    )
    ids = shoppers.select("customer_id").distinct()
    return (
        ids.join(stats, "customer_id", "left")
        .select(
            "customer_id",
            truncate_decimal("_sum").alias("sum_revenue"),
            F.col("max_revenue").cast("decimal(38,2)").alias("max_revenue"),
            F.col("min_revenue").cast("decimal(38,2)").alias("min_revenue"),
            F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders"),
            truncated_mean("_sum", "_n").alias("avg_revenue"),
        )
    )


def monthly_revenue_by_industry(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approved revenue per (year, month) of order_date and customer industry.

    Orders keep all rows through both joins: an order without lines adds no
    revenue and an unknown customer counts as missing industry.  Missing
    industry, from any cause, forms one group labelled ``n\\a``.  Revenue is
    NULL for a group without lines.  Orders are summed per customer and
    month before meeting the customer sheet.
    """
    per_order = order_totals(lines).select("order_id", "order_revenue")
    monthly = (
        approved(orders)
        .select("order_id", "customer_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .join(per_order, "order_id", "left")
        .groupBy("customer_id", "year", "month")
        .agg(F.sum("order_revenue").alias("revenue"))
    )
    industry = shoppers.select("customer_id", _industry().alias("industry"))
    return (
        monthly.join(industry, "customer_id", "left")
        .groupBy("industry", "year", "month")
        .agg(truncate_decimal(F.sum("revenue")).alias("revenue"))
        .select(
            na_label("industry").alias("job_industry_category"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "revenue",
        )
        .orderBy("year", "month", "job_industry_category")
    )


# --------------------------------------------------------------------------
# Customer lists
# --------------------------------------------------------------------------


def customers_by_industry(shoppers: DataFrame) -> DataFrame:
    """Customers per job industry, missing ones (NULL or 'n/a') as ``n\\a``; largest first."""
    return (
        shoppers.groupBy(_industry().alias("industry"))
        .agg(F.count(F.lit(1)).alias("num_customers"))
        .select(na_label("industry").alias("job_industry_category"), "num_customers")
        .orderBy(F.col("num_customers").desc(), "job_industry_category")
    )


def senior_job_titles(
    shoppers: DataFrame, min_age: int = 35, as_of: str = DEFAULT_AS_OF,
    cohorts: Sequence[tuple[str, str]] = (("IT", "Senior"), ("Financial Services", "Lead")),
) -> DataFrame:
    """Job titles of customers older than ``min_age`` in the given (industry, title prefix) cohorts.

    One row per qualifying customer, so titles repeat.  Prefix tests are
    case-sensitive; a NULL birth date or title drops the customer.
    """
    in_cohort = None
    for industry, prefix in cohorts:
        test = (F.col("job_industry_category") == industry) & F.col("job_title").startswith(prefix)
        in_cohort = test if in_cohort is None else in_cohort | test
    return shoppers.where(
        in_cohort & F.col("DOB").isNotNull() & (age_years("DOB", _date(as_of)) > min_age)
    ).select("job_title")


def lapsed_online_customers(shoppers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Car owners outside the mass segment, once per recent online order not approved.

    Recent means on or after ``as_of`` minus one calendar year.
    """
    target = shoppers.where(
        (F.col("owns_car") == "Yes") & (F.col("wealth_segment") != "Mass Customer")
    ).select(F.col("customer_id").alias("id"), "first_name", "last_name")
    recent = online(orders).where(
        (F.col("order_date") >= minus_one_year(_date(as_of)))
        & (F.col("order_status").isNull() | (F.col("order_status") != "Approved"))
    )
    return target.join(recent.select(F.col("customer_id").alias("id")), "id").select(
        "id", "first_name", "last_name"
    )


def one_per_customer(shoppers: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per customer_id with its ``names``: of several different rows the first in order, NULLs last."""
    order = F.struct(*[x for name in names for x in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    chosen = shoppers.groupBy("customer_id").agg(F.min(order).alias("_first"))
    return chosen.select("customer_id", *[F.col(f"_first.{name}").alias(name) for name in names])


def online_customers_without_approved(
    shoppers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Car owners outside the mass segment with no approved online order in the last year.

    Customers without any orders are included.
    """
    target = shoppers.where(
        (F.col("owns_car") == "Yes") & (F.col("wealth_segment") != "Mass Customer")
    )
    recent = approved(online(orders)).where(F.col("order_date") >= minus_one_year(_date(as_of)))
    # distinct ids first: a customer with many orders becomes one row before the anti-join
    buyers = recent.select("customer_id").distinct()
    named = one_per_customer(target, ["first_name", "last_name"])
    return named.join(buyers, "customer_id", "left_anti").select(
        F.col("customer_id").alias("id"), "first_name", "last_name"
    )


def repeat_customer_order(shoppers: DataFrame, orders: DataFrame, n: int = 1) -> DataFrame:
    """For each known customer with two or more orders, the ``n``-th in (order_date, order_id) order.

    With ``n = 1`` this is a plain aggregate (the smallest order per
    customer), which combines on the map side however many orders one
    customer holds; for larger ``n`` a per-customer row limit is applied on
    each map partition before the shuffle.  Unknown customers are dropped
    after that, when each customer is down to one row.
    """
    cols = ["order_id", "customer_id", "order_date", "online_order", "order_status"]
    tie_break = [
        F.col("order_date").asc(), F.col("order_id").asc(),
        F.col("online_order").asc_nulls_last(), F.col("order_status").asc_nulls_last(),
    ]
    if n == 1:
        ordering = F.struct(
            "order_date", "order_id",
            F.col("online_order").isNull(), "online_order",
            F.col("order_status").isNull(), "order_status",
        )
        first = orders.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(F.struct("order_id", "order_date", "online_order", "order_status"), ordering).alias("_o"),
        )
        picked = first.where(F.col("_n") >= 2).select(
            F.col("_o.order_id").alias("order_id"),
            "customer_id",
            F.col("_o.order_date").alias("order_date"),
            F.col("_o.online_order").alias("online_order"),
            F.col("_o.order_status").alias("order_status"),
        )
    else:
        picked = nth_per_group(orders, ["customer_id"], tie_break, n).select(*cols)
    known = shoppers.select("customer_id").distinct()
    picked = picked.join(known, "customer_id", "left_semi")
    return picked.select(*cols).orderBy("order_id")


def second_customer_order(shoppers: DataFrame, orders: DataFrame, n: int = 2) -> DataFrame:
    """Every known customer's ``n``-th order, for customers with at least ``n`` orders."""
    return repeat_customer_order(shoppers, orders, n=n)


def _max_gap_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer with two or more different orders, the longest gap in days.

    Orders are reduced to the set of each customer's dates before they are
    shuffled.  So a customer's share is bounded by the number of days in the log,
    not by the number of its orders, and repeated rows need no step of their own:
    a customer has several orders if not all of its rows have one hash.  Orders
    on one day give a gap of 0.
    """
    rows = orders.select("customer_id", "order_date", F.xxhash64(*orders.columns).alias("_row"))
    dates = F.sort_array(F.collect_set("order_date")).alias("_dates")
    held = rows.groupBy("customer_id").agg(dates, F.min("_row").alias("_least"), F.max("_row").alias("_most"))
    following = F.slice("_dates", 2, F.size("_dates"))
    gap = F.array_max(F.zip_with("_dates", following, lambda day, later: F.datediff(later, day)))
    return held.where("_least < _most").select("customer_id", F.coalesce(gap, F.lit(0)).cast("int").alias("max_interval_days"))


def max_order_gap(shoppers: DataFrame, orders: DataFrame, by_id: bool = False) -> DataFrame:
    """Longest gap in days between consecutive orders, any status.

    Groups are (first_name, last_name, job_title) as stored, so namesakes
    with one title merge; ``by_id`` keeps one row per customer instead.
    NULL last names and titles print as ``n\\a`` after grouping.  Longest
    first.  Repeated rows of either table count once.
    """
    names = ["first_name", "last_name", "job_title"]
    known = one_per_customer(shoppers, names) if by_id else shoppers.select("customer_id", *names).distinct()
    named = _max_gap_per_customer(orders).join(known, "customer_id")
    if by_id:
        out = named.select(
            "customer_id",
            "first_name",
            na_label("last_name").alias("last_name"),
            na_label("job_title").alias("job_title"),
            "max_interval_days",
        )
    else:
        out = (
            named.groupBy("first_name", "last_name", "job_title")
            .agg(F.max("max_interval_days").alias("max_interval_days"))
            .select(
                "first_name",
                na_label("last_name").alias("last_name"),
                na_label("job_title").alias("job_title"),
                "max_interval_days",
            )
        )
    return out.orderBy(F.col("max_interval_days").desc())


def max_order_gap_by_customer(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Longest gap in days between consecutive orders, one row per customer."""
    return max_order_gap(shoppers, orders, by_id=True)


# --------------------------------------------------------------------------
# Brand and product queries
# --------------------------------------------------------------------------


def premium_brands(
    orders: DataFrame, lines: DataFrame, products: DataFrame,
    min_cost: float = 1500, min_units: float = 1000, units: str = "costly",
) -> DataFrame:
    """Brands whose approved units pass ``min_units``.

    ``units="costly"`` (default): only lines of products with
    ``standard_cost > min_cost`` count, and the total must exceed
    ``min_units``.  ``units="all"``: the brand needs one costly product,
    and all its approved units must reach ``min_units``.  A NULL brand is
    one group.
    """
    sold = (
        lines.select("order_id", "product_id", F.col("quantity").cast("bigint").alias("quantity"))
        .join(approved(orders).select("order_id"), "order_id")
        .join(products.select("product_id", "brand", "standard_cost"), "product_id")
    )
    if units == "costly":
        return (
            sold.where(F.col("standard_cost") > min_cost)
            .groupBy("brand")
            .agg(F.sum("quantity").alias("_units"))
            .where(F.col("_units") > min_units)
            .select("brand")
        )
    totals = sold.groupBy("brand").agg(F.sum("quantity").alias("_units"))
    costly = products.where(F.col("standard_cost") > min_cost).select(F.col("brand").alias("_b")).distinct()
    return (
        totals.join(costly, totals["brand"].eqNullSafe(costly["_b"]), "left_semi")
        .where(F.col("_units") >= min_units)
        .select("brand")
    )


def premium_brands_all_units(orders: DataFrame, lines: DataFrame, products: DataFrame,
                             min_cost: float = 1500, min_units: float = 1000) -> DataFrame:
    """Brands with a costly product and at least ``min_units`` approved units overall."""
    return premium_brands(orders, lines, products, min_cost, min_units, units="all")


def daily_online_orders(
    orders: DataFrame, start: str = "2017-04-01", end: str = "2017-04-09", fill_days: bool = False
) -> DataFrame:
    """Per day in [start, end]: approved online orders and their distinct customers.

    Days without any are absent unless ``fill_days``, which lists every day
    of the range with zeros.
    """
    daily = (
        approved(online(orders))
        .where(F.col("order_date").between(_date(start), _date(end)))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders_cnt"),
            F.count_distinct("customer_id").alias("uq_customers_cnt"),
        )
    )
    if fill_days:
        spine = orders.sparkSession.range(1).select(
            F.explode(F.sequence(_date(start), _date(end))).alias("order_date")
        )
        daily = spine.join(daily, "order_date", "left").select(
            "order_date",
            F.coalesce("orders_cnt", F.lit(0)).cast("bigint").alias("orders_cnt"),
            F.coalesce("uq_customers_cnt", F.lit(0)).cast("bigint").alias("uq_customers_cnt"),
        )
    return daily.orderBy("order_date")


def daily_online_orders_filled(orders: DataFrame, start: str = "2017-04-01", end: str = "2017-04-09") -> DataFrame:
    """Every day of [start, end] with approved online orders and distinct customers, zeros included."""
    return daily_online_orders(orders, start, end, fill_days=True)


def exclusive_brands(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
    bought_by: str = "Financial Services", not_by: str = "IT",
) -> DataFrame:
    """Brands in approved orders of ``bought_by`` customers and in none of ``not_by``'s.

    Each order is reduced to its distinct brands and each customer to the
    distinct brands it bought before the customer sheet is joined.
    """
    order_brands = (
        lines.select("order_id", "product_id")
        .join(products.select("product_id", "brand"), "product_id")
        .select("order_id", "brand")
        .distinct()
    )
    customer_brands = (
        approved(orders).select("order_id", "customer_id")
        .join(order_brands, "order_id")
        .select("customer_id", "brand")
        .distinct()
    )
    industries = shoppers.where(F.col("job_industry_category").isin(bought_by, not_by)).select(
        "customer_id", "job_industry_category"
    )
    buyers = customer_brands.join(industries, "customer_id").groupBy("brand").agg(
        F.bool_or(F.col("job_industry_category") == bought_by).alias("_bought"),
        F.bool_or(F.col("job_industry_category") == not_by).alias("_excluded"),
    )
    return buyers.where(F.col("_bought") & ~F.col("_excluded")).select("brand")


def _eligible_buyers(shoppers: DataFrame) -> DataFrame:
    """Living customers whose property valuation is above their state's mean."""
    return above_group_average(shoppers, ["state"], "property_valuation").where(
        F.col("deceased_indicator") == "N"
    )


def top_online_brand_buyers(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
    brands: Sequence[str] = DEFAULT_BRANDS, k: int = 10, rank_by: str = "products",
) -> DataFrame:
    """Top ``k`` eligible customers by approved online purchases of ``brands``.

    ``rank_by="products"`` scores distinct products bought; ``"orders"``
    scores distinct orders holding such a product.  Eligible: alive and
    above the state mean of property valuation.  Score 0 never ranks; ties
    go to the smaller customer_id.
    """
    chosen = products.where(F.col("brand").isin(list(brands))).select("product_id")
    hits = lines.select("order_id", "product_id").join(chosen, "product_id", "left_semi")
    buys = approved(online(orders)).select("order_id", "customer_id").join(hits, "order_id")
    item = "product_id" if rank_by == "products" else "order_id"
    scores = buys.select("customer_id", item).distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_score")
    )
    ranked = one_per_customer(_eligible_buyers(shoppers), ["first_name", "last_name"]).join(scores, "customer_id")
    return top_k(ranked, [F.col("_score").desc(), F.col("customer_id").asc()], k).select(
        "customer_id", "first_name", "last_name"
    )


def top_online_brand_buyers_by_orders(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
    brands: Sequence[str] = DEFAULT_BRANDS, k: int = 10,
) -> DataFrame:
    """Top ``k`` eligible customers by approved online orders holding ``brands``."""
    return top_online_brand_buyers(shoppers, orders, lines, products, brands, k, rank_by="orders")


def top_product_buyers(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
    industry: str = "IT", line: str = "Road", top: int = 5, at_least: int = 2,
) -> DataFrame:
    """Customers of ``industry`` whose approved orders hold ``at_least`` of the ``top`` dearest ``line`` products.

    The top products are a bounded list of ``top`` rows, broadcast to the
    line scan.  Sorted by id.
    """
    dearest = top_k(
        products.where(F.col("product_line") == line),
        [F.col("list_price").desc(), F.col("product_id").asc()],
        top,
    ).select("product_id")
    hits = lines.select("order_id", "product_id").join(F.broadcast(dearest), "product_id")
    bought = (
        approved(orders).select("order_id", "customer_id")
        .join(hits, "order_id")
        .select("customer_id", "product_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= at_least)
    )
    buyers = one_per_customer(shoppers.where(F.col("job_industry_category") == industry), ["first_name", "last_name"])
    return (
        buyers.join(bought, "customer_id")
        .select(F.col("customer_id").alias("id"), "first_name", "last_name")
        .orderBy("id")
    )


def high_value_customers(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
    industries: Sequence[str] = ("IT", "Health"),
    start: str = "2017-01-01", end: str = "2017-03-01",
    min_orders: int = 3, min_revenue: float = 10000,
) -> DataFrame:
    """Customers of ``industries`` with many approved orders and high revenue in [start, end).

    Only orders with at least one line count.  Orders are totalled first, so
    the customer aggregation sees one row per order; an order on several rows
    of a customer adds its revenue once.
    """
    per_order = order_totals(lines).select("order_id", "order_revenue")
    counted = (
        approved(orders)
        .where((F.col("order_date") >= _date(start)) & (F.col("order_date") < _date(end)))
        .select("order_id", "customer_id")
        .distinct()
        .join(per_order, "order_id")
    )
    totals = counted.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("_orders"), F.sum("order_revenue").alias("_revenue")
    )
    names = ["first_name", "last_name", "job_industry_category"]
    return (
        one_per_customer(shoppers.where(F.col("job_industry_category").isin(list(industries))), names)
        .join(totals, "customer_id")
        .where((F.col("_orders") >= min_orders) & (F.col("_revenue") > min_revenue))
        .select("customer_id", "first_name", "last_name", "job_industry_category")
    )


def brand_online_orders(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
    industry: str = "IT", distinct: bool = False,
) -> DataFrame:
    """Per product brand (NULL included), approved online order lines of ``industry`` customers.

    Every brand of the product table appears, with 0 when none.  With
    ``distinct`` the count is of distinct orders instead of lines.  Largest
    first.
    """
    customers = shoppers.where(F.col("job_industry_category") == industry).select("customer_id")
    qualifying_orders = approved(online(orders)).join(customers, "customer_id", "left_semi").select("order_id")
    qualifying = (
        lines.select("order_id", "product_id")
        .join(qualifying_orders.distinct(), "order_id", "left_semi")
        .join(products.select("product_id", "brand"), "product_id")
    )
    count = F.count_distinct("order_id") if distinct else F.count(F.lit(1))
    counts = qualifying.groupBy("brand").agg(count.alias("_n"))
    brands = products.select("brand").distinct()
    return (
        brands.join(counts, brands["brand"].eqNullSafe(counts["brand"]), "left")
        .select(brands["brand"], F.coalesce(counts["_n"], F.lit(0)).cast("bigint").alias("num_orders"))
        .orderBy(F.col("num_orders").desc(), F.col("brand").asc_nulls_last())
    )


def brand_online_distinct_orders(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                                 products: DataFrame, industry: str = "IT") -> DataFrame:
    """Per product brand, distinct approved online orders of ``industry`` customers containing it."""
    return brand_online_orders(shoppers, orders, lines, products, industry, distinct=True)


def state_valuation_summary(shoppers: DataFrame) -> DataFrame:
    """Per state and wealth segment: customers and their property valuation statistics.

    The state means are what the brand-buyer eligibility rule compares
    against; the mean is rounded half up to 3 places from the exact sum and
    count.  Sorted by state, then segment.
    """
    return (
        shoppers.groupBy("state", "wealth_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            ratio_half_up(F.sum("property_valuation"), F.count("property_valuation"), 3).alias("mean_valuation"),
            F.min("property_valuation").alias("min_valuation"),
            F.max("property_valuation").alias("max_valuation"),
        )
        .orderBy("state", "wealth_segment")
    )


def order_status_shares(orders: DataFrame) -> DataFrame:
    """Per (year, month) of order_date: orders, the percentage cancelled, and the same among online orders.

    Percentages are rounded half up to 3 places from exact counts; the online
    share is NULL in a month without online orders.  Sorted by year, month.
    """
    cancelled = F.col("order_status") == "Cancelled"
    is_online = F.coalesce(F.col("online_order"), F.lit(False))
    return (
        orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(cancelled).alias("_c"),
            F.count_if(is_online).alias("online_orders"),
            F.count_if(is_online & cancelled).alias("_oc"),
        )
        .select(
            F.col("year").cast("int"), F.col("month").cast("int"), "orders",
            ratio_half_up(F.col("_c") * 100, F.col("orders"), 3).alias("cancelled_share"),
            "online_orders",
            ratio_half_up(F.col("_oc") * 100, F.col("online_orders"), 3).alias("online_cancelled_share"),
        )
        .orderBy("year", "month")
    )


def monthly_brand_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Approved revenue and units per (year, month) of order_date and product brand.

    One row per month and brand with at least one approved line; a NULL
    brand is one group.  Revenue is truncated toward zero at cents after
    summing.  Sorted by year, month, brand.
    """
    sold = (
        approved(orders)
        .select("order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .join(with_revenue(lines).select("order_id", "product_id", "quantity", "revenue"), "order_id")
        .join(products.select("product_id", "brand"), "product_id")
    )
    return (
        sold.groupBy("year", "month", "brand")
        .agg(
            truncate_decimal(F.sum("revenue")).alias("revenue"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
        )
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "brand", "revenue", "units")
        .orderBy("year", "month", F.col("brand").asc_nulls_last())
    )


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def _customers_orders_lines(spark: SparkSession, base: str):
    return read_shoppers(spark, base), read_orders(spark, base), read_lines(spark, base)


def _products(spark: SparkSession, base: str) -> DataFrame:
    return best_products(read_catalog(spark, base))


def top_customers_per_segment_job(spark: SparkSession, base: str) -> DataFrame:
    return top_customers_per_segment(*_customers_orders_lines(spark, base))


def top_customers_per_segment_with_inactive_job(spark: SparkSession, base: str) -> DataFrame:
    """Top five spenders per wealth segment, customers without purchases counted at zero."""
    return top_customers_per_segment(*_customers_orders_lines(spark, base), include_inactive=True)


def spend_extremes_job(spark: SparkSession, base: str) -> DataFrame:
    return spend_extremes(*_customers_orders_lines(spark, base))


def spend_extremes_with_inactive_job(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest spenders with ties, customers without purchases counted at zero."""
    return spend_extremes(*_customers_orders_lines(spark, base), include_inactive=True)


def customer_revenue_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_revenue_stats(*_customers_orders_lines(spark, base))


def customer_line_revenue_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_line_revenue_stats(*_customers_orders_lines(spark, base))


def order_revenue_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return order_revenue_stats(*_customers_orders_lines(spark, base))


def monthly_revenue_by_industry_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_by_industry(*_customers_orders_lines(spark, base))


def customers_by_industry_job(spark: SparkSession, base: str) -> DataFrame:
    return customers_by_industry(read_shoppers(spark, base))


def senior_job_titles_job(spark: SparkSession, base: str) -> DataFrame:
    return senior_job_titles(read_shoppers(spark, base))


def lapsed_online_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return lapsed_online_customers(read_shoppers(spark, base), read_orders(spark, base))


def online_customers_without_approved_job(spark: SparkSession, base: str) -> DataFrame:
    return online_customers_without_approved(read_shoppers(spark, base), read_orders(spark, base))


def repeat_customer_order_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_customer_order(read_shoppers(spark, base), read_orders(spark, base))


def second_customer_order_job(spark: SparkSession, base: str) -> DataFrame:
    return second_customer_order(read_shoppers(spark, base), read_orders(spark, base))


def max_order_gap_job(spark: SparkSession, base: str) -> DataFrame:
    return max_order_gap(read_table(spark, base, "shoppers"), read_table(spark, base, "order_headers"))


def max_order_gap_by_customer_job(spark: SparkSession, base: str) -> DataFrame:
    return max_order_gap_by_customer(read_table(spark, base, "shoppers"), read_table(spark, base, "order_headers"))


def premium_brands_job(spark: SparkSession, base: str) -> DataFrame:
    return premium_brands(read_orders(spark, base), read_lines(spark, base), _products(spark, base))


def premium_brands_all_units_job(spark: SparkSession, base: str) -> DataFrame:
    return premium_brands_all_units(read_orders(spark, base), read_lines(spark, base), _products(spark, base))


def daily_online_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_online_orders(read_orders(spark, base))


def daily_online_orders_filled_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_online_orders_filled(read_orders(spark, base))


def exclusive_brands_job(spark: SparkSession, base: str) -> DataFrame:
    return exclusive_brands(*_customers_orders_lines(spark, base), _products(spark, base))


def top_online_brand_buyers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_online_brand_buyers(*_customers_orders_lines(spark, base), _products(spark, base))


def top_online_brand_buyers_by_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return top_online_brand_buyers_by_orders(*_customers_orders_lines(spark, base), _products(spark, base))


def top_product_buyers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_product_buyers(*_customers_orders_lines(spark, base), _products(spark, base))


def high_value_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return high_value_customers(*_customers_orders_lines(spark, base))


def brand_online_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return brand_online_orders(*_customers_orders_lines(spark, base), _products(spark, base))


def state_valuation_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return state_valuation_summary(read_shoppers(spark, base))


def order_status_shares_job(spark: SparkSession, base: str) -> DataFrame:
    return order_status_shares(read_orders(spark, base))


def monthly_brand_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_brand_revenue(read_orders(spark, base), read_lines(spark, base), _products(spark, base))


def brand_online_distinct_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return brand_online_distinct_orders(*_customers_orders_lines(spark, base), _products(spark, base))



