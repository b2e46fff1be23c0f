"""Reading the corpus tables, storing intermediate tables, and white space rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import scratch_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = r"[\x20\x09-\x0D]"
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read back.

    This cuts the lineage: an executor lost later never repeats the work
    before this point, and a task that ran twice is read once.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def squeeze(text: bytes) -> bytes:
    """UTF-8 ``text`` with each run of white space as one space; the ends are not trimmed."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text
