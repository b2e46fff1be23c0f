"""Data-quality checks: keys, required columns, text limits, references, profiles.

A relational database enforces these constraints while loading; Parquet
tables do not, so the checks run as table-wide aggregations that return the
violations instead of rejecting rows.  Every check is one aggregation pass
per table (plus one anti-join for references); none collects rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import REQUIRED_COLUMNS, TEXT_LIMIT
from ledgerlake.sources import read_table

# Primary keys checked in the raw tables.
PRIMARY_KEYS: dict[str, str] = {
    "shoppers": "customer_id",
    "order_headers": "order_id",
    "order_lines": "order_item_id",
    "product_catalog": "product_id",
    "stay_bookings": "ID",
}

# Foreign keys of the data: (child table, child column, parent table, parent column).
RELATIONS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "product_catalog", "product_id"),
    ("flat_transactions", "customer_id", "shoppers", "customer_id"),
    ("flat_transactions", "product_id", "product_catalog", "product_id"),
    ("film_comments", "movie_id", "films", "_id"),
]

PROFILED_TABLES = (
    "product_catalog", "shoppers", "order_headers", "order_lines", "flat_transactions",
    "films", "film_comments", "cinemas", "stay_bookings",
)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or occur on more than one row.

    ``copies`` counts rows with the value (exact repeats included) and
    ``distinct_rows`` the different whole rows among them.  Keys are counted
    first; whole rows are compared only for the keys found, and combined
    before the shuffle, so a key holding a large share of the rows is no burden.
    """
    found = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("copies"))
    found = found.where(F.col("_key").isNull() | (F.col("copies") > 1))
    same = F.col(key).eqNullSafe(F.col("_key"))
    rows = df.join(found.select("_key"), same, "left_semi").distinct()
    rows = rows.groupBy(F.col(key).alias("_row_key")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return found.join(rows, F.col("_key").eqNullSafe(F.col("_row_key"))).select(
        F.lit(table_name).alias("table_name"),
        F.col("_key").cast("string").alias("key_value"),
        "copies",
        "distinct_rows",
    )


def key_violations(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Key values breaking primary-key rules, per table."""
    return _union(check_unique(tables[name], key, name) for name, key in keys.items())


def check_columns(
    df: DataFrame, table_name: str, not_null: Sequence[str], max_len: int = TEXT_LIMIT
) -> DataFrame:
    """Per (column, rule), the number of breaches above zero, in one pass over ``df``.

    ``not_null`` counts NULL cells of required columns; ``max_length``
    counts text values longer than ``max_len`` characters (not bytes).
    """
    rules: list[tuple[str, str, Column]] = [
        (c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null
    ]
    rules += [
        (f.name, "max_length", F.count_if(F.length(F.col(f.name)) > max_len))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    ]
    counts = df.agg(*[expr.alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                    F.col(f"r{i}").alias("violations"),
                )
                for i, (c, rule, _) in enumerate(rules)
            ]
        )
    ).alias("v")
    return (
        counts.select(stacked)
        .select(F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", "v.violations")
        .where(F.col("violations") > 0)
    )


def column_violations(
    tables: dict[str, DataFrame], required: dict[str, list[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """NOT NULL and length breaches per column of the retail inputs."""
    return _union(check_columns(tables[name], name, cols) for name, cols in required.items())


def check_references(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str
) -> DataFrame:
    """One row: child rows whose non-null key has no parent, and the number of such keys.

    Child rows are first counted per key, which combines a hot key on the
    map side; only distinct keys then meet the parent's distinct keys in the
    anti-join.
    """
    per_key = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("_k")).distinct()
    orphans = per_key.join(parents, "_k", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def orphan_references(
    tables: dict[str, DataFrame], relations: Sequence[tuple[str, str, str, str]] = RELATIONS
) -> DataFrame:
    """Orphan child rows and keys for each foreign-key relation; one row per relation."""
    return _union(
        check_references(tables[c], cc, tables[p], pc, f"{c}.{cc}->{p}.{pc}")
        for c, cc, p, pc in relations
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: Spark type, the table's row count and the non-null count.

    One aggregation pass; a struct counts as non-null when the struct
    itself is not NULL.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("p")
    return counts.select(F.col("_rows").alias("rows"), stacked).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "p.data_type", "rows", "p.non_null"
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of every column of every table given."""
    return _union(profile_table(df, name) for name, df in tables.items())


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def _read(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return key_violations(_read(spark, base, PRIMARY_KEYS))


def column_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return column_violations(_read(spark, base, REQUIRED_COLUMNS))


def orphan_references_job(spark: SparkSession, base: str) -> DataFrame:
    names = {t for rel in RELATIONS for t in (rel[0], rel[2])}
    return orphan_references(_read(spark, base, names))


def profile_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return profile_tables(_read(spark, base, PROFILED_TABLES))

