"""Dealing documents to shards by jump consistent hashing.

A document's shard depends on its key and the number of shards alone, without
a ring table; when a shard is appended, only the share of keys that the new
shard takes moves, and it moves nowhere else.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_corpus

_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard 0..shards-1 of each 64-bit key.

    Each key draws its next jump from a linear congruential generator; the
    last place before the jump passes ``shards`` is its shard.
    """
    keys = keys.astype(np.int64).view(np.uint64).copy()
    place = np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while going.size:
        keys[going] = keys[going] * _MULTIPLIER + np.uint64(1)
        draw = (keys[going] >> np.uint64(33)).astype(np.float64) + 1
        target = ((place[going] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        going = going[inside]
        place[going] = target[inside]
    return place.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, a column of any type; NULL keys share one shard."""

    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return F.pandas_udf(assign, "int")(F.xxhash64(key))


def deal_to_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", slots_per_task: int = 50_000
) -> DataFrame:
    """One row per document: id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus one (NULL text: one), ``slot`` the
    gapless place within the shard, ``grown_shard`` the shard with one more
    shard.  Slots are numbered in parallel: each shard is cut by a hash of the
    key into parts of about ``slots_per_task`` rows, which are numbered on
    their own and start where the parts before them end.  Rows that repeat a
    key lie in one shard with a slot each; an empty table gives no rows.
    """
    parts = max(1, -(-docs.count() // (shards * slots_per_task)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    dealt = docs.select(
        F.col(id_col).alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        shard_of(F.col(id_col), shards).alias("shard"),
        shard_of(F.col(id_col), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("part")), F.lit(parts)).alias("part"),
    )
    in_part = Window.partitionBy("shard", "part").orderBy("key", "text_crc32", "size")
    numbered = dealt.withColumn("place", F.row_number().over(in_part))
    if parts > 1:
        keys = docs.select(F.col(id_col).alias("key"))
        sizes = (
            keys.select(
                shard_of(F.col("key"), shards).alias("shard"),
                F.pmod(F.xxhash64("key", F.lit("part")), F.lit(parts)).alias("part"),
            )
            .groupBy("shard", "part")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
        numbered = numbered.join(starts, ["shard", "part"])
    else:
        numbered = numbered.withColumn("start", F.lit(0))
    return numbered.select(
        F.col("key").alias(id_col),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("start") + F.col("place") - 1).cast("long").alias("slot"),
        "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id") -> None:
    """Write ``docs`` under ``path`` as one folder per shard, several files where a shard is large."""
    docs.withColumn("shard", shard_of(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents of ``base`` dealt to sixteen shards."""
    return deal_to_shards(read_corpus(spark, base, "documents"))
