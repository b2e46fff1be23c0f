"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint of 64 bits is cut into eight segments on a ring.  If two
fingerprints differ in at most three bits, then from some segment on every
chain of l consecutive segments differs in at most 3 l / 8 bits.  So the first
two segments of that chain are equal, and of the next three at least two are:
four equal segments, 32 bits, name the bucket in which the pair meets.  There
the budgets of the longer chains prune pairs before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.linking import by_cell, cell_bounds, cells, connected, deal_buckets, forest, near_rows
from ledgerlake.llm.tables import read_corpus, stored

DISTANCE, SEGMENTS, WIDTH = 3, 8, 8
#: The most bits that a chain of 2, 5 and 7 segments may differ in; chains between them follow.
_BUDGETS = [(length, DISTANCE * length // SEGMENTS) for length in (2, 5, 7)]


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of UTF-8 ``text``: A-Z in lower case, shingles of ``words`` words, repeats counted.

    A bit is set if it is set in over half of the shingles' XXH64 hashes with
    seed 42.  A text of fewer words is one shingle; without words it is zero.
    """
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
    starts, ends = [0, *(gap + 1 for gap in gaps)], [*gaps, len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], 42) for a, b in zip(starts, ends[words - 1 :])] or [digest(text, 42)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over = 2 * bits.sum(0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(over, bitorder="little").view("<i8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = (fingerprint(text or b"", words) for text in batch.column(1).cast(pa.binary()).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64()), batch.column(2)], names=["id", "print", "text_key"])

    return run


def _buckets(bits: Column) -> Column:
    """The 24 buckets of a fingerprint: chain start, the segment left out, and four segments."""
    found = []
    for start in range(SEGMENTS):
        for left_out in (2, 3, 4):
            key = F.lit(3 * start + left_out).cast("long")
            for step in sorted({0, 1, 2, 3, 4} - {left_out}):
                segment = F.shiftrightunsigned(bits, (start + step) % SEGMENTS * WIDTH).bitwiseAND(F.lit(255))
                key = F.shiftleft(key, WIDTH).bitwiseOR(segment)
            found.append(key)
    return F.array(*found)


def _near(a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which pairs keep the budgets of every chain from segment ``start`` on, the full ring last."""
    apart = a ^ b
    shift = (start * WIDTH).astype(np.uint64)
    ring = (apart >> shift) | (apart << ((np.uint64(64) - shift) % np.uint64(64)))
    near = np.ones(ring.shape, bool)
    for length, budget in _BUDGETS:
        near &= np.bitwise_count(ring & np.uint64((1 << length * WIDTH) - 1)) <= budget
    near[near] = np.bitwise_count(apart[near]) <= DISTANCE
    return near


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each cell, enough to connect what is connected."""
    for table in cells(batches):
        prints = table.column("print").to_numpy()
        bits = prints.view(np.uint64)
        start = ((table.column("bucket").to_numpy() >> 4 * WIDTH) - 2) // 3
        left, right = near_rows(table, lambda a, b: _near(bits[a], bits[b], start[a]))
        found = [(prints[left], prints[right])]
        for first, last in cell_bounds(table):
            own = bits[first:last]
            root = forest(len(own), lambda rows: _near(own[rows, None], own[None], start[first : first + 1]))
            found.append((prints[first:last], prints[first:last][root]))
        a, b = (np.concatenate(column) for column in zip(*found))
        yield pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def _components(docs: DataFrame, words: int, id_col: str, text_col: str, bucket_rows: int) -> DataFrame:
    """(id, text_key, print, component_id) of each document; ``text_key`` tells rows apart that repeat an id."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    prints = stored(texts.mapInArrow(_fingerprints(words), "id long, print long, text_key long"), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    keys = classes.select("print", F.explode(_buckets(F.col("print"))).alias("bucket"))
    dealt = deal_buckets(keys, "bucket", "print", bucket_rows).select("bucket", "low", "high", "print")
    roots = connected(by_cell(dealt, "bucket").mapInArrow(_link, "a long, b long"), "fingerprint-links")
    members = classes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = members.join(named, "root").select("print", "component_id")
    return prints.join(components, "print").select("id", "text_key", "print", "component_id")


def near_duplicates(
    docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 2048
) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    Documents are linked where their fingerprints differ in at most three
    bits; ``component_id`` is the smallest id that links reach.  A NULL text
    counts as empty; documents without words have fingerprint zero and are
    linked like any other.  A NULL id never becomes a component's id unless
    all ids of the component are NULL.  An empty table gives no rows.
    """
    found = _components(docs, words, id_col, text_col, bucket_rows)
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 2048
) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns.

    Documents without an id stay, since no other row can be told to stand for
    them.  Rows that repeat an id are told apart by their texts.
    """
    found = _components(docs, words, id_col, text_col, bucket_rows)
    copies = found.where("id <> component_id").select(F.col("id").alias("__id"), F.col("text_key").alias("__key"))
    same = (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__key"))
    return docs.join(copies, same, "left_anti")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash groups of all documents of ``base``; one row per document."""
    return near_duplicates(read_corpus(spark, base, "documents"))
