"""Linking similar items: buckets of bounded size and connected groups of links.

Candidates for similarity meet in buckets.  A bucket may hold a large share of
all items, so none is handled whole: :func:`deal_buckets` cuts it into chunks
and forms one cell per pair of chunks, each small enough for one task.  Inside
a cell links are found in blocks and only a spanning forest of them is kept,
never all pairs.  :func:`connected` then joins the forests of all cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

#: Cells of up to so many rows are compared together, larger ones each on their own.
SMALL = 48


def deal_buckets(rows: DataFrame, bucket: str, item: str, limit: int) -> DataFrame:
    """``rows`` with columns ``low``, ``high`` and ``chunk``: the cell and the row's chunk of its bucket.

    A bucket of up to ``limit`` rows is one cell (0, 0).  A larger one is cut
    by a hash of ``item`` into chunks, and each row goes to the cells of its
    chunk with every chunk; links are looked for between the two chunks of a
    cell, or within the chunk where both are the same.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    hot = stored(sizes.select(bucket, F.ceil(F.col("n") / limit).cast("int").alias("chunks")), "hot-buckets")
    if hot.isEmpty():
        zero = F.lit(0)
        return rows.withColumns({"low": zero, "high": zero, "chunk": zero})
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = rows.join(hot, bucket, "left").withColumn("chunk", F.pmod(F.xxhash64(item, F.lit("chunk")), chunks).cast("int"))
    others = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    return others.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("chunks", "other")


def by_cell(rows: DataFrame, bucket: str) -> DataFrame:
    """``rows`` with the rows of each cell in one partition, next to each other."""
    cell = [bucket, "low", "high"]
    return rows.repartition(*cell).sortWithinPartitions(*cell)


def cells(batches: Iterator[pa.RecordBatch], keys: int = 3) -> Iterator[pa.Table]:
    """Tables of whole cells from sorted batches; the first ``keys`` columns name the cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.flatnonzero(_changes(batch, keys))
        if held and _key(held[-1], -1, keys) != _key(batch, 0, keys):
            yield pa.Table.from_batches(held)
            held = []
        if changes.size:
            last = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _key(batch: pa.RecordBatch, row: int, keys: int) -> tuple:
    row %= batch.num_rows
    return tuple(batch.column(k)[row].as_py() for k in range(keys))


def _changes(batch: pa.RecordBatch | pa.Table, keys: int) -> np.ndarray:
    """Whether the cell changes after each row but the last."""
    changed = np.zeros(batch.num_rows - 1, bool)
    for k in range(keys):
        column = batch.column(k).to_numpy() if isinstance(batch, pa.Table) else batch.column(k).to_numpy(zero_copy_only=False)
        changed |= column[1:] != column[:-1]
    return changed


def _cell_of_rows(table: pa.Table, keys: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(_changes(table, keys))]) if table.num_rows else np.zeros(0, int)


def cell_bounds(table: pa.Table, keys: int = 3) -> Iterator[tuple[int, int]]:
    """First and last-plus-one row of each cell of more than ``SMALL`` rows."""
    sizes = np.bincount(_cell_of_rows(table, keys))
    ends = np.cumsum(sizes)
    for at in np.flatnonzero(sizes > SMALL):
        yield int(ends[at] - sizes[at]), int(ends[at])


def near_rows(
    table: pa.Table, near: Callable[[np.ndarray, np.ndarray], np.ndarray], keys: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that ``near`` accepts within each cell of up to ``SMALL`` rows.

    All small cells are handled together: each row meets the next one of its
    cell, then the one after that, and so on.
    """
    cell = _cell_of_rows(table, keys)
    sizes = np.bincount(cell, minlength=1)
    rows = np.flatnonzero((sizes[cell] > 1) & (sizes[cell] <= SMALL))
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for step in range(1, SMALL):
        rows = rows[rows + step < len(cell)]
        rows = rows[cell[rows] == cell[rows + step]]
        if not rows.size:
            break
        linked = rows[near(rows, rows + step)]
        left.append(linked)
        right.append(linked + step)
    return np.concatenate(left), np.concatenate(right)


def forest(count: int, near: Callable[[slice], np.ndarray], block: int = 1024) -> np.ndarray:
    """For each of ``count`` items the first item of its connected group.

    ``near`` gives, for a slice of the items, a boolean matrix of their links
    to all items; it is asked for one block of rows at a time.
    """
    root = np.arange(count)
    for first in range(0, count, block):
        rows, others = np.nonzero(near(slice(first, first + block)))
        if rows.size:
            root = _merge(root, rows + first, others)
    return root


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of each pair (a, b); roots are the smallest members."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of links as stars around the smallest node of its groups."""
    for batch in batches:
        a, b = (batch.column(k).to_numpy() for k in range(2))
        nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = _merge(np.arange(len(nodes)), places[: len(a)], places[len(a) :])
        leaf = root != np.arange(len(nodes))
        yield pa.record_batch([pa.array(nodes[leaf]), pa.array(nodes[root[leaf]])], names=["a", "b"])


def connected(links: DataFrame, label: str = "links", contract: bool = True) -> DataFrame:
    """(node, root): the smallest node that each node with a link reaches; roots are left out.

    ``links`` has two long columns.  With ``contract``, tasks first turn their
    own links into stars; all else is DataFrame operations.  Then links move alternately to the smallest neighbour of all nodes
    (large star) and of the smaller ones (small star), until every node hangs
    on one root; each step halves long chains or better.  Minima are combined
    before the shuffle, and no node's neighbours are gathered in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    links = links.mapInArrow(_contract, "a long, b long") if contract else links
    links = stored(links.distinct(), label)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), label)
        lowest = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
        hung = large.join(lowest, F.col("a") == F.col("hub"))
        small = hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("hub").alias("a"), F.col("low").alias("b"))
        )
        links = stored(small.distinct(), label)
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 OR up + down > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
