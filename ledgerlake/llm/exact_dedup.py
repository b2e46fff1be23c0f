"""Exact deduplication of documents by Grace hashing.

Records are partitioned by a hash of their text until each bucket fits a hash
table that compares complete texts:

1. Each task first merges the copies it sees in one Arrow batch, so a text
   copied across a third of the corpus is shuffled about once per batch, not
   once per document.  The merged heads are written to the shared work folder.
2. Heads are shuffled by a hash of their text.  Each task keeps an
   open-addressing table keyed by the complete text.  Once the table holds
   ``table_bytes`` of text, texts it does not know yet are written out again.
3. What was written out is partitioned anew with another hash, level by
   level, until nothing is left over.  A text is either wholly in a table or
   wholly passed on, so no copy is missed.

The spill files are Spark shuffles and committed tables in the shared folder;
no task depends on files of another machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WHITE, read_corpus, squeeze, stored

_HEADS = "id long, head long, is_head boolean, text binary, copies long"
_GROUPS = "head long, keep_head long, keep_id long, group_size long, text_sha256 string, text binary, id long, copies long"


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the head of its batch's copies; the head carries text and count."""
    serial = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        heads: dict[bytes, list] = {}
        groups = []
        for row, text in enumerate(texts):
            text = squeeze(text) if text else b""
            group = heads.get(text)
            if group is None:
                group = heads[text] = [serial, row, 0, text]
                serial += 1
            elif ids[row] is not None and (ids[group[1]] is None or ids[row] < ids[group[1]]):
                group[1] = row
            group[2] += 1
            groups.append(group)
        leads = [group[1] == row for row, group in enumerate(groups)]
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array([group[0] for group in groups], pa.int64()),
                pa.array(leads, pa.bool_()),
                pa.array([g[3] if lead else None for g, lead in zip(groups, leads)], pa.binary()),
                pa.array([g[2] if lead else None for g, lead in zip(groups, leads)], pa.int64()),
            ],
            names=["id", "head", "is_head", "text", "copies"],
        )


def _match_bucket(table_bytes: int):
    """A function that groups the heads of one bucket by complete text within ``table_bytes``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            heads, ids, texts, copies = (batch.column(i).to_pylist() for i in range(4))
            passed = []
            for row, text in enumerate(texts):
                members = table.get(text)
                if members is None:
                    if held and held + len(text) > table_bytes:
                        passed.append(row)
                        continue
                    members = table[text] = []
                    held += len(text)
                members.append((ids[row] is None, ids[row] or 0, heads[row], copies[row]))
            if passed:
                yield _groups([(heads[r], None, None, None, None, texts[r], ids[r], copies[r]) for r in passed])
        rows: list[tuple] = []
        for text, members in table.items():
            no_id, keep_id, keep_head, _ = min(members)
            size = sum(member[3] for member in members)
            digest = hashlib.sha256(text).hexdigest()
            rows += [(m[2], keep_head, None if no_id else keep_id, size, digest, None, None, None) for m in members]
            if len(rows) >= 10_000:
                yield _groups(rows)
                rows = []
        if rows:
            yield _groups(rows)

    return match


def _groups(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in _GROUPS.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 48 << 20
) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after each run of white space became one
    space; a NULL text counts as empty.  Of equal texts the row with the
    smallest id stays (NULL ids last); of rows that repeat that id too, one
    stays.  An empty table gives no rows; other columns are ignored.
    """
    rows = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_merge_batches, _HEADS),
        "document-heads",
    )
    left = rows.where("is_head").select("head", "id", "text", "copies")
    levels = []
    while True:
        bucketed = left.repartition(F.xxhash64("text", F.lit(len(levels))))
        level = stored(bucketed.mapInArrow(_match_bucket(table_bytes), _GROUPS), "document-groups")
        levels.append(level.where("keep_head IS NOT NULL").select("head", "keep_head", "keep_id", "group_size", "text_sha256"))
        left = level.where("keep_head IS NULL").select("head", "id", "text", "copies")
        if left.select("head").isEmpty():
            break
    groups = levels[0]
    for level in levels[1:]:
        groups = groups.unionByName(level)
    return rows.select("id", "head", "is_head").join(groups, "head").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("is_head") & (F.col("head") == F.col("keep_head"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Of rows that repeat an id with one text, one stays.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    chosen = kept.select(name.alias("__id"), F.col("text_sha256").alias("__sha"))
    digest = F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), f"{WHITE}+", " "), 256)
    named = docs.withColumns({"__id": name, "__sha": digest})
    return named.join(chosen, ["__id", "__sha"], "left_semi").dropDuplicates(["__id", "__sha"]).drop("__id", "__sha")


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all documents of ``base``; one row per document."""
    return exact_duplicates(read_corpus(spark, base, "documents"))
