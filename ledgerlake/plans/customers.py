"""Who the customers are worth addressing: scores, rankings, cohorts.

Orders are reduced to one row per customer and order before anything else, so
a customer with a large share of all orders adds little rows and no task ever
orders one customer's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import join_counted, rank_scores, rank_values
from ledgerlake.plans.retail_inputs import approved, customer_spend, order_totals, read_lines, read_orders
from ledgerlake.schemas import MONEY_SUM
from ledgerlake.session import scratch_dir, work_root
from ledgerlake.sources import read_table, replace_tables


def customer_rfm_scores(orders: DataFrame, lines: DataFrame, scores: int = 5) -> DataFrame:
    """Each buying customer's recency, frequency and spend, with a score from 1 to ``scores`` for each.

    Only approved orders count.  An order_id counts once per customer, with the
    revenue of all its lines.  The best have the highest score; equal values
    share one.
    """
    per_order = approved(orders).groupBy("customer_id", "order_id").agg(F.max("order_date").alias("last"))
    spent = per_order.join(order_totals(lines).select("order_id", "order_revenue"), "order_id", "left")
    buyers = spent.groupBy("customer_id").agg(
        F.max("last").alias("last"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_revenue"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
    )
    latest = approved(orders).agg(F.max("order_date")).scalar()
    work_root(orders.sparkSession)
    # ranked and returned: computed once
    buyers = buyers.withColumn("recency_days", F.datediff(latest, "last")).drop("last").checkpoint()
    ranked = buyers.select(
        (-F.col("recency_days")).cast(MONEY_SUM).alias("recency"), F.col("orders").cast(MONEY_SUM).alias("frequency"), F.col("amount").alias("monetary")
    )
    score = rank_scores(ranked, ["recency", "frequency", "monetary"], scores)
    named = buyers.withColumns({"recency": -F.col("recency_days"), "frequency": F.col("orders"), "monetary": F.col("amount")})
    return named.select(
        "customer_id", "recency_days", "orders", "amount", *[score[name].alias(f"{name}_score") for name in ("recency", "frequency", "monetary")]
    )


def customer_spend_ranking(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every customer_id with purchases: its spend and its rank from the highest and from the lowest.

    Ranks leave gaps after ties.
    """
    spend = customer_spend(orders, lines)
    work_root(orders.sparkSession)
    spend = spend.checkpoint()
    ranks = rank_values(spend, ["amount"]).select(F.col("value").alias("amount"), "ties", "below")
    total = spend.agg(F.count(F.lit(1))).scalar()
    return join_counted(spend, ranks, "amount", "ties").select(
        "customer_id",
        "amount",
        (total - F.col("below") - F.col("ties") + 1).alias("rank_from_top"),
        (F.col("below") + 1).alias("rank_from_bottom"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month in which customers first ordered: how many of them order again in each later month.

    Only approved orders count.  Each cohort has a row for every month up to
    the last order of all, with 0 where none of it ordered.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    # at most one entry per month: a customer's set stays small however much it orders
    active = approved(orders).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    cohort = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    work_root(orders.sparkSession)
    counts = cohort.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")).checkpoint()
    last = counts.agg(F.max("month")).scalar()
    sizes = counts.where("month = cohort").select("cohort", F.col("active").alias("size"))
    grid = sizes.withColumn("month", F.explode(F.sequence(F.col("cohort"), last)))
    found = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        F.col("size").alias("cohort_customers"),
        found.alias("active_customers"),
        (100 * found / F.col("size")).alias("retention"),
    )


#: Columns of the customer sheet that may be missing.
_OPTIONAL = ("last_name", "DOB", "job_title", "job_industry_category")
#: Characters that Unicode counts as white space.
_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_GENDERS = {"f": "Female", "femal": "Female", "female": "Female", "m": "Male", "male": "Male"}
_STATES = {"Northern": "NRT", "Southern": "STH"}


def cleaned_customers(sheet: DataFrame) -> DataFrame:
    """The distinct rows of the customer sheet in one spelling, without markers for missing values.

    White space around texts goes, then '' and 'n/a' become NULL; gender is
    Female, Male or U; state names are codes; birth dates before 1900 are NULL.
    """
    cleaned = []
    for field in sheet.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            value = F.regexp_replace(value, f"^{_SPACE}+|{_SPACE}+$", "")
            value = F.when(~F.lower(value).isin("", "n/a"), value)
        if field.name == "gender":
            value = F.coalesce(*[F.when(F.lower(value) == text, F.lit(label)) for text, label in _GENDERS.items()], F.lit("U"))
        elif field.name == "state":
            value = F.coalesce(*[F.when(value == text, F.lit(code)) for text, code in _STATES.items()], value)
        elif field.name == "DOB":
            value = F.when(value >= "1900-01-01", value)
        cleaned.append(value.alias(field.name))
    return sheet.select(*cleaned).distinct()


def checked_customers(sheet: DataFrame) -> DataFrame:
    """:func:`cleaned_customers` with ``reasons``, why a row can't be trusted; empty for accepted rows.

    A required value may be missing, or the customer_id may stand on other,
    different rows; then all rows of that id are rejected.
    """
    rows = cleaned_customers(sheet)
    repeated = rows.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in rows.columns if c not in _OPTIONAL]
    reasons = F.array_compact(F.array(*missing, F.when(F.col("_rows") > 1, F.lit("several rows for one customer_id"))))
    return rows.join(repeated, "customer_id", "left").withColumn("reasons", reasons).drop("_rows").select(*rows.columns, "reasons")


def clean_customer_sheet(sheet: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store accepted rows as table ``customers`` and the others, with their reasons, as ``rejected_customers``."""
    work_root(sheet.sparkSession)
    rows = checked_customers(sheet).checkpoint()
    accepted = F.size("reasons") == 0
    return replace_tables({"customers": rows.where(accepted).drop("reasons"), "rejected_customers": rows.where(~accepted)}, root)


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def customer_rfm_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_rfm_scores(read_orders(spark, base), read_lines(spark, base))


def customer_spend_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_spend_ranking(read_orders(spark, base), read_lines(spark, base))


def customer_cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_cohort_retention(read_orders(spark, base))


def clean_customer_sheet_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean and store the customer sheet of ``base``; returns the accepted rows."""
    return clean_customer_sheet(read_table(spark, base, "shoppers"), scratch_dir(spark, "clean-customers"))["customers"]
