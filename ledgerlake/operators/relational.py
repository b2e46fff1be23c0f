"""Relational building blocks: group comparisons, shares, pivots, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above_group_average(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of their group.

    The means are one row per group, computed with partial aggregation and
    joined back; a window over the group would sort a hot group in one task.
    """
    means = df.groupBy(*group).agg(F.avg(value).alias("_group_mean"))
    return (
        df.join(means, on=list(group), how="inner")
        .where(F.col(value) > F.col("_group_mean"))
        .drop("_group_mean")
    )


def pivot_table(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    values: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    """One output column per (category, aggregate) with the categories given.

    Passing ``values`` spares Spark the extra job that would discover them.
    With one aggregate the columns are named after the categories; with
    several, ``<category>_<name>``.
    """
    named = [a.alias(n) for n, a in aggs.items()]
    return df.groupBy(*rows).pivot(column, list(values)).agg(*named)


def lookup_nested(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    name: str,
    fields: Sequence[str],
) -> DataFrame:
    """Attach to each left row the array of matching right rows as structs.

    Arrays are sorted by the first of ``fields``; an unmatched left row gets
    an empty array, never NULL.  Matches are grouped before the join with a
    partially combined ``collect_list``, so the join is one row per key.
    """
    grouped = right.groupBy(F.col(right_key).alias("_lookup_key")).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(name)
    )
    empty = F.array().cast(grouped.schema[name].dataType)
    return (
        left.join(grouped, left[left_key] == grouped["_lookup_key"], "left")
        .drop("_lookup_key")
        .withColumn(name, F.coalesce(F.col(name), empty))
    )


def encode_foreign_key(
    df: DataFrame, dim: DataFrame, cols: Sequence[str], id_col: str, keep_values: bool = False
) -> DataFrame:
    """Add the id of the ``dim`` row matching ``cols`` (NULL equals NULL).

    A value missing from ``dim`` gives a NULL id.  The value columns are
    dropped unless ``keep_values``.  Small dimensions become broadcast joins
    at run time; large ones (one row per customer) are shuffle joins.
    """
    d = dim.select(id_col, *[F.col(c).alias(f"_dim_{c}") for c in cols])
    cond = None
    for c in cols:
        part = df[c].eqNullSafe(d[f"_dim_{c}"])
        cond = part if cond is None else cond & part
    joined = df.join(d, cond, "left").drop(*[f"_dim_{c}" for c in cols])
    return joined if keep_values else joined.drop(*cols)


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined to ``counted``, which has one row per ``key`` with the number of ``rows`` that carry it.

    Keys of more than a thousandth of all rows would each fill one task.  There
    are at most a thousand of them, so they are broadcast; all others are
    joined as usual.
    """
    limit = counted.agg(F.sum(count) / 1000).scalar()
    busy = F.broadcast(counted.where(F.col(count) > limit))
    usual = rows.join(busy.select(key), key, "left_anti").join(counted, key)
    return rows.join(busy, key).unionByName(usual)


def pairs_within(rows: DataFrame, group: str, item: str, limit: int = 1000) -> DataFrame:
    """(group, a, b): every two items a < b of one group, for distinct (group, item) ``rows``.

    A group of n items has n * n / 2 pairs.  One of over ``limit`` items is cut
    by a hash of the items into parts of about that size, and each item meets one
    part at a time, so a task never expands a large group whole.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("_parts")).where("_parts > 1")
    sized = rows.join(sizes, group, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    part = F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")
    left = sized.select(group, part.alias("_part"), F.col(item).alias("a"))
    right = sized.select(group, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col(item).alias("b"))
    return left.join(right, [group, "_part"]).where("a < b").select(group, "a", "b")
