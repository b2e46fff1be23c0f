"""Ordering operators that stay distributed.

A window without PARTITION BY runs in a single task, which does not scale.
These operators get global answers (top-k, ranks of the extremes, dense ids)
from per-partition work plus small, size-bounded summaries instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import work_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Sort followed by limit plans as a per-partition top-k merged from at most
    ``k`` rows per partition, never as a full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rn_col: str = "rn",
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``rn_col``.

    Spark applies the ``rn <= k`` filter partially before the shuffle (a
    group limit on each map partition), so even a group holding a third of
    all rows ships only ``k`` rows per map partition.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rn_col, F.row_number().over(w)).where(F.col(rn_col) <= k)


def nth_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """The ``n``-th row of each group under ``order``; groups with fewer rows vanish."""
    ranked = top_k_per_group(df, partition, order, n, rn_col="_rn")
    return ranked.where(F.col("_rn") == n).drop("_rn")


def extremes_with_ranks(
    df: DataFrame,
    value: str,
    k: int,
    asc_col: str = "rank_asc",
    desc_col: str = "rank_desc",
) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k`` in either direction.

    Ranks leave gaps after ties (1, 1, 3) and are computed over all rows of
    ``df``.  Both ranks are returned for every kept row.

    Plan: count rows per distinct value, take the ``k`` smallest and the
    ``k`` largest distinct values (each a distributed top-k), and rank those
    at most 2k values with cumulative counts.  The opposite rank of a value
    follows from the total N: ``N - rank - ties + 2``.  The at most 2k
    ranked values are broadcast and joined back to the rows, so no step puts
    unbounded data into one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    # N from the per-value counts, so every branch shares one aggregation of df
    total = counts.agg(F.sum("_ties")).scalar()

    def ranked(side: DataFrame, ascending: bool) -> DataFrame:
        key = F.col(value).asc() if ascending else F.col(value).desc()
        w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        near = side.withColumn("_near", F.sum("_ties").over(w) - F.col("_ties") + 1)
        far = total - F.col("_near") - F.col("_ties") + 2
        if ascending:
            return near.select(value, F.col("_near").alias(asc_col), far.alias(desc_col))
        return near.select(value, far.alias(asc_col), F.col("_near").alias(desc_col))

    low = ranked(top_k(counts, [F.col(value).asc()], k), ascending=True)
    high = ranked(top_k(counts, [F.col(value).desc()], k), ascending=False)
    extremes = (
        low.unionByName(high)
        .dropDuplicates([value])
        .where((F.col(asc_col) <= k) | (F.col(desc_col) <= k))
        .select(
            value,
            F.col(asc_col).cast("int").alias(asc_col),
            F.col(desc_col).cast("int").alias(desc_col),
        )
    )
    return df.join(F.broadcast(extremes), on=value, how="inner")


def assign_dense_ids(
    df: DataFrame, order: Sequence[Column | str], id_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ascending ``order``.

    ``order`` must be a total order (no two rows equal on it).  The rows are
    range-partitioned on ``order`` and sorted within partitions; each row's
    id is its position within its partition plus the number of rows in all
    earlier partitions.  Only one count per partition is combined centrally,
    so the table may be of any size.  The tagged rows are checkpointed to
    the shared work folder so that both uses see the same partitioning.
    """
    work_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), on="_pid")
        .withColumn(id_col, F.col("_offset") + position + 1)
        .drop("_pid", "_mid", "_offset")
    )


def running_total(
    df: DataFrame, order: Sequence[Column | str], amount: str, out: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows before this one in ``order``, within ``group``.

    ``order`` must be a total order within the group.  A window over the whole
    group would sort it in one task.  Here rows are range-partitioned on group
    and order, each partition sums its own part, and only the sums of whole
    parts are added up in order: one number per partition and group.  So one
    group may hold all rows.
    """
    work_root(df.sparkSession)
    # checkpointed, so that both uses see the same partitions
    tagged = df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    earlier = Window.partitionBy(*[f"_of_{g}" for g in group]).orderBy("_of_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy(F.col("_pid").alias("_of_pid"), *[F.col(g).alias(f"_of_{g}") for g in group])
    offsets = parts.agg(F.sum(amount).alias("_part")).withColumn("_offset", F.sum("_part").over(earlier))
    same = F.col("_pid") == F.col("_of_pid")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    joined = summed.join(offsets.where("_offset IS NOT NULL"), same, "left")
    return joined.withColumn(out, F.col("_inside") + F.coalesce("_offset", F.lit(0))).select(*df.columns, out)


def rank_values(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """(name, value, ties, below): for each distinct value of each column, its rows and the rows with a smaller one.

    All columns in ``values`` have one type and are ranked in one pass.  A value's
    rank among all rows is ``below + 1``, with gaps after ties.  NULLs are left out.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).alias("value")) for v in values]))
    counts = df.select(pairs.alias("p")).where("p.value IS NOT NULL").groupBy("p.name", "p.value").agg(F.count(F.lit(1)).alias("ties"))
    return running_total(counts, ["value"], "ties", "below", group=["name"])


def rank_scores(df: DataFrame, values: Sequence[str], scores: int = 5) -> dict[str, Column]:
    """For each column in ``values`` an expression that scores it from 1 to ``scores`` (highest).

    A score is 1 + floor(scores * smaller / all), counting the rows of ``df``
    with a smaller value; so equal values share a score.  As scores rise with
    the value, the lowest value of each score is all that the expression
    needs: no row is joined to its rank.
    """
    ranked = rank_values(df, values)
    # whole-number division is exact
    scaled = F.col("below") * scores
    ranked = ranked.join(ranked.groupBy("name").agg(F.sum("ties").alias("all")), "name")
    score = (1 + (scaled - F.pmod(scaled, F.col("all"))) / F.col("all")).cast("int")
    lows = ranked.groupBy("name", score.alias("score")).agg(F.min("value").alias("low")).collect()
    found = {}
    for name in values:
        steps = sorted((row.score, row.low) for row in lows if row.name == name)
        expression = F.lit(None).cast("int")
        for number, low in steps:
            expression = F.when(F.col(name) >= F.lit(low), F.lit(number)).otherwise(expression)
        found[name] = expression
    return found
