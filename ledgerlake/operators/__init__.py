"""Reusable relational operators built from DataFrame operations."""

from ledgerlake.operators.ranking import (
    assign_dense_ids,
    extremes_with_ranks,
    nth_per_group,
    rank_scores,
    rank_values,
    running_total,
    top_k,
    top_k_per_group,
)
from ledgerlake.operators.relational import (
    above_group_average,
    encode_foreign_key,
    join_counted,
    lookup_nested,
    pairs_within,
    pivot_table,
)
from ledgerlake.operators.rows import (
    distinct_rows,
    except_distinct,
    keep_first_per_key,
    sort_key,
)

__all__ = [
    "above_group_average",
    "assign_dense_ids",
    "distinct_rows",
    "encode_foreign_key",
    "except_distinct",
    "extremes_with_ranks",
    "join_counted",
    "keep_first_per_key",
    "lookup_nested",
    "nth_per_group",
    "pairs_within",
    "pivot_table",
    "rank_scores",
    "rank_values",
    "running_total",
    "sort_key",
    "top_k",
    "top_k_per_group",
]
