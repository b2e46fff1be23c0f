"""Mixing sources to target weights by Sainte-Laguë apportionment.

Texts are measured in words and handed out in blocks of equal size.  Seats,
one per block, go to the highest quotients votes / (2 k + 1), first among the
sources by their targets, then among the shards of each source by their words.
The result is an integer quota for every shard.  A shard's documents stand in
an order drawn from the seed; its quota takes whole rounds through all of them
and then the first blocks of that order.

A large source has more shards, so none holds more rows than a small source's.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WHITE, read_corpus, stored

_WORD = WHITE.replace("[", "[^") + "+"


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 where it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to its ``count``-th word, white space unchanged."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"{WHITE}*{_WORD}"), F.lit(0)), 1, count), "")


def source_targets(sources: DataFrame, source: str, size: str, weights: int = 3, most: int = 3) -> DataFrame:
    """``sources`` (one row each) with ``target``, its share of the sum of ``size``.

    Sources in code point order, NULL last, weigh 1 to ``weights``, repeating.
    No target passes ``most`` times its source's size; what is cut off is
    shared by weight among the others until none is above.  The level that
    this reaches is found in one pass over the sources, ordered by the level at
    which each is full.
    """
    named = Window.orderBy(F.col(source).asc_nulls_last())
    weighed = sources.withColumn("mix_weight", (F.row_number().over(named) - 1) % weights + 1)
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col(size) / F.col("mix_weight"), F.col(source).asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum(size).over(everything) - F.coalesce(most * F.sum(size).over(before), F.lit(0))
    open_weight = F.sum("mix_weight").over(everything) - F.coalesce(F.sum("mix_weight").over(before), F.lit(0))
    levels = weighed.withColumn("mix_level", left / open_weight)
    full = most * F.col(size) <= F.col("mix_level") * F.col("mix_weight")
    level = F.max(F.when(~full, F.col("mix_level"))).over(everything)
    target = F.when(full, F.col(size) * F.lit(float(most))).otherwise(level * F.col("mix_weight"))
    return levels.withColumn("target", target.cast("double")).drop("mix_weight", "mix_level")


def apportion(rows: DataFrame, group: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """(group, key, quota): the ``seats`` of each group shared by the highest quotients.

    Ties go to the smaller key.  Seats that a row has under any divisor near
    the right one are granted at once; only the last few quotients are ranked,
    so the work does not depend on the number of seats.
    """
    whole = Window.partitionBy(*group)
    total, count = F.sum(votes).over(whole), F.count(F.lit(1)).over(whole)

    def at(shift: Column) -> Column:
        share = F.when(total > 0, F.col(votes) * F.greatest(F.col(seats) + shift, F.lit(0.0)) / total).otherwise(0.0)
        return F.floor(share + 0.5)

    bounds = rows.select(*group, key, votes, seats, at(-count / 2).alias("mix_low"), at(count / 2).alias("mix_high"))
    bounds = bounds.withColumn("mix_open", F.col(seats) - F.sum("mix_low").over(whole))
    bids = bounds.withColumn("mix_k", F.explode(F.sequence(F.col("mix_low"), F.col("mix_high") + 1)))
    ranked = Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (2 * F.col("mix_k") + 1)), F.col(key).asc_nulls_last(), "mix_k")
    bids = bids.withColumn("mix_won", ((F.row_number().over(ranked) <= F.col("mix_open")) & (F.col(votes) > 0)).cast("long"))
    return bids.groupBy(*group, key).agg((F.first("mix_low") + F.sum("mix_won")).alias("quota"))


def mix_sources(
    rows: DataFrame,
    source: str = "source",
    size: str = "size",
    key: str = "doc_id",
    seed: int = 7,
    block: int = 64,
    most: int = 3,
    shard_rows: int = 2000,
) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each row.

    ``taken`` counts repeats and never passes ``most`` times the row's size.
    Each source's sum comes within about a block per shard of its target.  Rows
    without words, and all rows of a source without words, give nothing.  A
    NULL source is a source; rows that repeat a key are taken on their own, and
    reruns over the same rows agree.  An empty table gives no rows.
    """
    sources = rows.groupBy(F.col(source).alias("mix_source")).agg(
        F.sum(size).alias("source_size"), F.ceil(F.count(F.lit(1)) / shard_rows).alias("mix_shards")
    )
    sources = source_targets(sources, "mix_source", "source_size", most=most)
    place = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last()))
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block).cast("long")
    sources = stored(sources.withColumns({"mix_place": place, "mix_seats": blocks, "mix_all": F.lit(0)}), "mix-sources")
    seats = apportion(sources, ["mix_all"], "mix_place", "target", "mix_seats").select("mix_place", "quota")

    dealt = rows.join(F.broadcast(sources) if sources.count() <= 10_000 else sources, F.col(source).eqNullSafe(F.col("mix_source")))
    dealt = dealt.withColumn("mix_shard", F.pmod(F.xxhash64(key, F.lit(seed)), F.col("mix_shards")))
    shards = dealt.groupBy("mix_place", "mix_shard").agg(F.sum(size).alias("mix_words")).join(seats, "mix_place")
    quotas = apportion(shards, ["mix_place"], "mix_shard", "mix_words", "quota")
    words = F.least(F.col("quota") * block, F.col("mix_words") * most)
    quotas = stored(
        shards.drop("quota").join(quotas, ["mix_place", "mix_shard"]).select(
            "mix_place",
            "mix_shard",
            F.when(F.col("mix_words") > 0, F.floor(words / F.col("mix_words"))).otherwise(0).alias("mix_rounds"),
            F.when(F.col("mix_words") > 0, words % F.col("mix_words")).otherwise(0).alias("mix_rest"),
        ),
        "mix-quotas",
    )
    order = Window.partitionBy("mix_place", "mix_shard").orderBy(F.xxhash64(key, F.lit(seed + 1)), key, size)
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.least(F.col("mix_rest") - F.col("mix_before"), F.col(size)), F.lit(0))
    return (
        dealt.withColumn("mix_before", before)
        .join(quotas, ["mix_place", "mix_shard"])
        .withColumn("taken", (F.col("mix_rounds") * F.col(size) + part).cast("long"))
        .select(*rows.columns, "source_size", "target", "taken")
    )


def mixed_texts(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken several times stands there as often; where a quota ends
    within a document, its last copy holds the words taken and no more.
    ``length_col``, if there is one, is the number of characters of each copy.
    """
    rows = docs.withColumn("__words", word_count(F.col(text_col)))
    taken = mix_sources(rows, size="__words", **options).where("taken > 0")
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("__words")) - 1)
    taken = taken.withColumn("__copy", F.explode(copies))
    left = F.col("taken") - F.col("__copy") * F.col("__words")
    text = F.when(left >= F.col("__words"), F.col(text_col)).otherwise(first_words(F.col(text_col), left.cast("int")))
    mixed = taken.withColumn(text_col, text)
    if length_col in docs.columns:
        mixed = mixed.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return mixed.select(docs.columns)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """What the mix takes of every document of ``base``."""
    docs = read_corpus(spark, base, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
