"""Normalizing the flat customer and transaction sheets into related tables.

Every lookup table gets dense surrogate ids 1..n in ascending order of the
smallest sheet key (customer_id or transaction_id) carrying its value; NULL
is a value like any other and gets an id, and matching treats NULL as equal
to NULL.  Parent tables are written before the tables that point at them.

Ids come from :func:`ledgerlake.operators.assign_dense_ids`, which numbers
rows by range partitions and per-partition offsets; no step orders a whole
table in one task.  All tables of a sheet become current together.  The first-seen key of a value is an ordinary ``min``
aggregate, combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import null_if_tokens
from ledgerlake.operators import assign_dense_ids, distinct_rows, encode_foreign_key
from ledgerlake.session import scratch_dir, work_root
from ledgerlake.sources import publish, read_table, write_data

CUSTOMER_TABLES = ("countries", "wealth_segments", "states", "address", "jobs", "prosperities", "customers")
TRANSACTION_TABLES = (
    "statuses", "brands", "product_lines", "product_classes", "product_sizes", "products", "transactions",
)


def extract_dimension(
    sheet: DataFrame, cols: Sequence[str], order_key: str, id_col: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct values of ``cols`` with dense ids in first-seen order of ``order_key``.

    Ties on the first key (a key carrying two values) are broken by the
    values themselves, NULL last.  ``names`` renames the value columns.
    """
    firsts = sheet.groupBy(*cols).agg(F.min(order_key).alias("_first"))
    numbered = assign_dense_ids(firsts, ["_first", *[F.col(c).asc_nulls_last() for c in cols]], id_col)
    out_names = list(names) if names else list(cols)
    return numbered.select(
        F.col(id_col).cast("bigint").alias(id_col),
        *[F.col(c).alias(n) for c, n in zip(cols, out_names)],
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared work folder.

    Each lookup table is written by its own job; without this, every job
    would redo the sheet's dedupe and id joins from the raw input.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def _write(df: DataFrame, out_dir: str, name: str, versions: dict[str, str]) -> DataFrame:
    """Write a table and return it as stored, so later steps read the stored ids; ``versions`` notes it for the commit."""
    path = f"{out_dir.rstrip('/')}/{name}"
    versions[name] = write_data(df, path)
    return df.sparkSession.read.parquet(f"{path}/version={versions[name]}")


def normalize_customers(sheet: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Split the customer sheet into seven tables written under ``out_dir``.

    countries, wealth_segments, states (per state and country), address (per
    address, postcode and state), jobs (per title and industry, with the
    sheet's 'n/a' industry as NULL), prosperities (per car ownership,
    valuation and wealth segment) and customers pointing at address, job and
    prosperity.  Repeated sheet rows count once.
    """
    versions: dict[str, str] = {}
    sheet = _materialize(distinct_rows(
        sheet.withColumn("job_industry_category", null_if_tokens("job_industry_category", ["n/a"]))
    ))
    k = "customer_id"
    countries = _write(extract_dimension(sheet, ["country"], k, "country_id", ["country_name"]), out_dir, "countries", versions)
    segments = _write(extract_dimension(sheet, ["wealth_segment"], k, "wealth_segment_id"), out_dir, "wealth_segments", versions)
    coded = encode_foreign_key(
        sheet, countries.withColumnRenamed("country_name", "country"), ["country"], "country_id", keep_values=True
    )
    coded = encode_foreign_key(coded, segments, ["wealth_segment"], "wealth_segment_id", keep_values=True)
    states = _write(
        extract_dimension(coded, ["state", "country_id"], k, "state_id", ["state_name", "country_id"]),
        out_dir, "states", versions,
    )
    coded = _materialize(encode_foreign_key(
        coded, states.withColumnRenamed("state_name", "state"), ["state", "country_id"], "state_id", keep_values=True
    ))
    address_cols = ["address", "postcode", "state_id"]
    job_cols = ["job_title", "job_industry_category"]
    prosperity_cols = ["owns_car", "property_valuation", "wealth_segment_id"]
    address = _write(extract_dimension(coded, address_cols, k, "address_id"), out_dir, "address", versions)
    jobs = _write(extract_dimension(coded, job_cols, k, "job_id"), out_dir, "jobs", versions)
    prosperities = _write(extract_dimension(coded, prosperity_cols, k, "prosperity_id"), out_dir, "prosperities", versions)

    customers = encode_foreign_key(coded, address, address_cols, "address_id")
    customers = encode_foreign_key(customers, jobs, job_cols, "job_id")
    customers = encode_foreign_key(customers, prosperities, prosperity_cols, "prosperity_id")
    customers = _write(
        customers.select(
            k, "first_name", "last_name", "gender", "DOB", "deceased_indicator",
            "address_id", "job_id", "prosperity_id",
        ),
        out_dir, "customers", versions,
    )
    publish(sheet.sparkSession, out_dir, versions)
    return {
        "countries": countries, "wealth_segments": segments, "states": states, "address": address,
        "jobs": jobs, "prosperities": prosperities, "customers": customers,
    }


def normalize_transactions(sheet: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Split the transaction sheet into seven tables written under ``out_dir``.

    statuses, brands, product_lines, product_classes, product_sizes, products
    (per distinct tuple of the four attribute ids, list price and standard
    cost; the sheet's product_id is replaced by a new id) and transactions.
    Repeated sheet rows count once.
    """
    versions: dict[str, str] = {}
    sheet = _materialize(distinct_rows(sheet))
    k = "transaction_id"
    dims = {
        "statuses": ("order_status", "status_id", "status"),
        "brands": ("brand", "brand_id", "brand"),
        "product_lines": ("product_line", "product_line_id", "product_line"),
        "product_classes": ("product_class", "product_class_id", "product_class"),
        "product_sizes": ("product_size", "product_size_id", "product_size"),
    }
    tables: dict[str, DataFrame] = {}
    coded = sheet
    for table, (col, id_col, name) in dims.items():
        tables[table] = _write(extract_dimension(sheet, [col], k, id_col, [name]), out_dir, table, versions)
        coded = encode_foreign_key(coded, tables[table].withColumnRenamed(name, col), [col], id_col)
    coded = _materialize(coded.withColumnRenamed("status_id", "order_status_id"))
    attrs = ["brand_id", "product_line_id", "product_class_id", "product_size_id", "list_price", "standard_cost"]
    tables["products"] = _write(
        extract_dimension(coded, attrs, k, "new_product_id").withColumnRenamed("new_product_id", "product_id"),
        out_dir, "products", versions,
    )
    transactions = encode_foreign_key(
        coded.drop("product_id"),
        tables["products"].withColumnRenamed("product_id", "new_product_id"),
        attrs, "new_product_id",
    ).select(
        k, "customer_id", F.to_date("transaction_date").alias("transaction_date"), "online_order",
        "order_status_id", F.col("new_product_id").alias("product_id"),
    )
    tables["transactions"] = _write(transactions, out_dir, "transactions", versions)
    publish(sheet.sparkSession, out_dir, versions)
    return tables


def rebuild_customer_sheet(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the seven customer tables back into the fifteen sheet columns (NULL ids match NULL ids)."""
    c, a, s = tables["customers"], tables["address"], tables["states"]
    co, j, p, w = tables["countries"], tables["jobs"], tables["prosperities"], tables["wealth_segments"]
    rows = (
        c.join(a, c["address_id"].eqNullSafe(a["address_id"]), "left")
        .join(s, a["state_id"].eqNullSafe(s["state_id"]), "left")
        .join(co, s["country_id"].eqNullSafe(co["country_id"]), "left")
        .join(j, c["job_id"].eqNullSafe(j["job_id"]), "left")
        .join(p, c["prosperity_id"].eqNullSafe(p["prosperity_id"]), "left")
        .join(w, p["wealth_segment_id"].eqNullSafe(w["wealth_segment_id"]), "left")
    )
    return rows.select(
        c["customer_id"], c["first_name"], c["last_name"], c["gender"], c["DOB"], j["job_title"],
        j["job_industry_category"], w["wealth_segment"], c["deceased_indicator"], p["owns_car"],
        a["address"], a["postcode"], s["state_name"].alias("state"), co["country_name"].alias("country"),
        p["property_valuation"],
    )


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def normalize_customer_sheet_job(spark: SparkSession, base: str) -> DataFrame:
    """Split the customer sheet into seven tables with surrogate ids; returns the customers table."""
    tables = normalize_customers(read_table(spark, base, "shoppers"), scratch_dir(spark, "customer_sheet"))
    return tables["customers"]


def normalize_transaction_sheet_job(spark: SparkSession, base: str) -> DataFrame:
    """Split the transaction sheet into seven tables with surrogate ids; returns the transactions table."""
    tables = normalize_transactions(
        read_table(spark, base, "flat_transactions"), scratch_dir(spark, "transaction_sheet")
    )
    return tables["transactions"]


def normalized_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    """Normalize the customer sheet and join the seven tables back into the sheet's rows."""
    tables = normalize_customers(read_table(spark, base, "shoppers"), scratch_dir(spark, "customer_round_trip"))
    return rebuild_customer_sheet(tables)
