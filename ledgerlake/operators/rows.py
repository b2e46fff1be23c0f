"""Row-level building blocks: whole-row dedupe and one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows.

    Planned as a two-step aggregation on all columns: each map task first
    collapses the copies it holds, so even a row repeated across a third of
    the table ships one copy per task into the shuffle.
    """
    return df.dropDuplicates()


def sort_key(c: str, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Struct fields that order ``c`` as asked when compared ascending.

    Struct comparison puts NULL first, so NULLs are moved last by leading
    with an is-null flag; numeric descending order is negation.
    """
    value = F.col(c)
    fields = []
    if nulls_last:
        fields.append(value.isNull())
    fields.append(-value if descending else value)
    return fields


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """One row per key: the row that sorts first under ``order``.

    ``order`` is a list of Columns compared as one ascending struct (build
    them with :func:`sort_key`).  ``min_by`` is an ordinary aggregate, so it
    combines partially on the map side: a key holding a large share of the
    rows costs no more than any other, unlike a window that would sort the
    whole key in one task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    best = F.min_by(F.struct(*[F.col(c) for c in value_cols]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]
    ).select(*df.columns)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; NULL equals NULL."""
    return a.subtract(b)
