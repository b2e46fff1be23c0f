"""Near-duplicate vectors by binary codes of randomly rotated directions.

A unit vector is rotated at random and stored as the signs of its coordinates,
with one correction factor: how well the signs point in its direction.  The
factor makes the inner product of a code with another rotated vector an
unbiased estimate of the two vectors' cosine, and bounds its error.  A pair is
dropped where even the upper bound stays below the threshold; all others are
computed exactly, in double precision.

Which pairs meet at all is decided by the same signs: several rotations give
bands of signs, and vectors that share a band fall into one bucket.  The
number of signs in a band grows with the logarithm of the number of vectors,
so buckets stay small, and the number of bands is what a pair just at the
threshold needs to meet with the probability ``recall``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.linking import by_cell, cell_bounds, cells, connected, deal_buckets, forest, near_rows
from ledgerlake.llm.tables import read_corpus, stored

#: Width of the error bound in standard deviations: about one pair in 10,000 beyond it.
_SPREAD = 4.0
#: Numbers from here on stand for vectors without an id while groups are formed.
_NO_ID = 1 << 62


def band_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """(signs per band, bands) for so many vectors."""
    signs = max(6, min(30, math.ceil(math.log2(max(vectors, 1) / 8 + 1))))
    shared = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - shared))


def rotations(dimension: int, count: int, seed: int) -> np.ndarray:
    """``count`` random rotations side by side: a matrix of dimension x (count * dimension)."""
    draw = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(draw.standard_normal((dimension, dimension)))[0] for _ in range(count)])


def _bands(signs: int, bands: int, seed: int):
    """A function giving each vector its unit length form and its band numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, copies = batch.column(0), batch.column(1)
            lengths = np.array([len(v) for v in batch.column(2).to_pylist()], int)
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                vectors = np.array(batch.column(2).take(pa.array(rows)).to_pylist(), np.float64)
                vectors /= np.abs(vectors).max(1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                if size not in turn:
                    turn[size] = rotations(size, -(-signs * bands // size), seed)
                bits = (vectors @ turn[size])[:, : signs * bands] > 0
                keys = bits.reshape(len(rows), bands, signs) @ (1 << np.arange(signs, dtype=np.int64))
                keys = keys.astype("<i4") ^ np.int32(size % 64 << 24)
                yield pa.record_batch(
                    [
                        ids.take(pa.array(rows)),
                        copies.take(pa.array(rows)),
                        pa.array([v.tobytes() for v in vectors], pa.binary()),
                        pa.array([k.tobytes() for k in keys], pa.binary()),
                        pa.array(list(keys.astype(np.int64) | np.arange(bands, dtype=np.int64) << 32), pa.list_(pa.int64())),
                    ],
                    names=["id", "copies", "unit", "bands", "buckets"],
                )

    return run


class _Cell:
    """The vectors of a table of cells, and which of their pairs are links."""

    def __init__(self, table: pa.Table, threshold: float, seed: int):
        self.ids, self.copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        self.chunk = table.column("chunk").to_numpy()
        self.across = table.column("low").to_numpy() != table.column("high").to_numpy()
        self.band = table.column("bucket").to_numpy() >> 32
        units = table.column("unit").to_pylist()
        self.length = np.array([len(unit) for unit in units])
        size = int(self.length.max())
        self.unit = np.frombuffer(b"".join(u.ljust(size, b"\0") for u in units), "<f8").reshape(len(units), -1)
        self.keys = np.frombuffer(b"".join(table.column("bands").to_pylist()), "<i4").reshape(len(units), -1)
        self.threshold = threshold
        dimension = self.unit.shape[1]
        self.turned = (self.unit @ rotations(dimension, 1, seed)).astype(np.float32)
        self.code = np.where(self.turned > 0, 1, -1).astype(np.int8)
        factor = np.abs(self.turned).sum(1) / math.sqrt(dimension)
        self.scale = 1 / (factor * math.sqrt(dimension))
        self.error = _SPREAD * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(dimension - 1, 1))

    def first_meeting(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the pairs share no band before the one of their bucket, so each pair counts once."""
        shared = self.keys[a] == self.keys[b]
        return shared.argmax(1) == self.band[a]

    def rows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Links among single pairs of rows."""
        estimate = np.einsum("ij,ij->i", self.code[a], self.turned[b], dtype=np.float32) * self.scale[a]
        near = estimate + self.error[a] >= self.threshold
        near[near] = np.einsum("ij,ij->i", self.unit[a[near]], self.unit[b[near]]) >= self.threshold
        near &= self.length[a] == self.length[b]
        return near & (~self.across[a] | (self.chunk[a] != self.chunk[b]))

    def block(self, rows: slice, cell: slice) -> np.ndarray:
        """Links of some rows of a cell to all its rows, as a matrix."""
        estimate = self.code[rows].astype(np.float32) @ self.turned[cell].T * self.scale[rows, None]
        near = estimate + self.error[rows, None] >= self.threshold
        a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        exact = self.unit[rows][a] @ self.unit[cell][b].T >= self.threshold
        near[np.ix_(a, b)] &= exact
        near &= self.length[rows, None] == self.length[None, cell]
        if self.across[rows.start]:
            near &= self.chunk[rows, None] != self.chunk[None, cell]
        return near


def _link(threshold: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells(batches):
            cell = _Cell(table, threshold, seed)
            links = np.zeros(len(cell.ids), np.int64)
            a, b = near_rows(table, cell.rows)
            tied = np.arange(len(cell.ids))
            tied[b] = a
            extra = cell.ids[a], cell.ids[b]
            new = cell.first_meeting(a, b)
            np.add.at(links, a[new], cell.copies[b[new]])
            np.add.at(links, b[new], cell.copies[a[new]])
            for first, last in cell_bounds(table):
                whole = slice(first, last)

                def near(rows: slice) -> np.ndarray:
                    rows = slice(first + rows.start, min(first + rows.stop, last))
                    found = cell.block(rows, whole)
                    x, y = np.nonzero(found)
                    x, y = x + rows.start, y + first
                    new = (x != y) & cell.first_meeting(x, y)
                    np.add.at(links, x[new], cell.copies[y[new]])
                    return found

                tied[whole] = first + forest(last - first, near, 256)
            told = np.flatnonzero((links > 0) | (tied != np.arange(len(tied))))
            ids = np.concatenate([cell.ids[told], extra[1]])
            roots = np.concatenate([cell.ids[tied[told]], extra[0]])
            counts = np.concatenate([links[told], np.zeros(len(extra[0]), np.int64)])
            yield pa.record_batch([pa.array(ids), pa.array(roots), pa.array(counts)], names=["id", "root", "links"])

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bucket_rows: int = 2048,
) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Vectors are linked where their cosine is at least ``threshold``; none below
    it is linked, and a pair just at it is found with probability ``recall``,
    closer ones almost surely.  ``component_id`` is the smallest id that links
    reach; its vector is ``kept``.  Equal vectors are compared once and all
    counted.  A vector that is NULL, empty or zero, or holds a NULL, NaN or
    infinite component, links with nothing; so do vectors of different length.
    An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.exists("vector", lambda x: x != 0) & ~odd, F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    stand_in = F.shiftrightunsigned(F.xxhash64("vector"), 2) + F.lit(_NO_ID)
    classes = stored(classes.withColumn("first_id", F.coalesce("first_id", stand_in)), "vector-classes")
    signs, bands = band_plan(classes.count(), threshold, recall)
    coded = classes.select("first_id", "copies", "vector").mapInArrow(
        _bands(signs, bands, seed), "id long, copies long, unit binary, bands binary, buckets array<long>"
    )
    coded = stored(coded, "vector-codes")
    met = coded.select(F.explode("buckets").alias("bucket"), "id", "copies", "unit", "bands")
    dealt = deal_buckets(met, "bucket", "id", bucket_rows).select("bucket", "low", "high", "chunk", "id", "copies", "unit", "bands")
    found = stored(by_cell(dealt, "bucket").mapInArrow(_link(threshold, seed), "id long, root long, links long"), "vector-links")
    roots = connected(found.where("id <> root").select("id", "root"), "vector-groups")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, F.col("first_id") == F.col("id"), "left")
        .drop("id")
        .join(roots, F.col("first_id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("same"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "first_id").alias("root"),
        )
    )
    named = named.withColumn("component_id", F.when(F.col("root") < _NO_ID, F.col("root")))
    return rows.join(named, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of ``base``; one row per vector."""
    return near_duplicate_vectors(read_corpus(spark, base, "embeddings"))
