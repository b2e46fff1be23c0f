"""From raw documents to training windows, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  Toxic documents go,
then exact and near copies; what is left is mixed to the sources' target
weights and packed into windows of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import exact_dedup, mixing, packing, simhash, toxicity
from ledgerlake.llm.tables import read_corpus, stored


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the model learns from the labels of ``base``."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_corpus(spark, base, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group linked by near fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents taken, and repeated, so that sources have their target shares."""
    return mixing.mixed_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The places of all documents' tokens in training windows."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``."""
    docs = read_corpus(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
