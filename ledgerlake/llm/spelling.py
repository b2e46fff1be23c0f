"""Spelling variants: words one edit away from a much more frequent word.

Two words differ by one inserted, deleted or replaced code point exactly when
their common prefix and suffix together reach the longer length minus one.  The
longer length is cut into four stretches; the edit lies in one of them, so such
words agree on all that stands before and after that stretch.  These agreeing
parts name the groups in which words meet.  Inside a group, words are rows of
padded code-point matrices, and tiles of rows are compared at once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linking import by_cell, cell_bounds, cells, deal_buckets, near_rows
from ledgerlake.llm.tables import stored

LETTERS = r"A-Za-zÀ-ÿ"
STRETCHES = 4
#: Code points compared at once, and rows of a tile.
_AT_ONCE, _TILE = 1 << 21, 256
_PAIRS = "word string, near string, near_n long"


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 7) -> DataFrame:
    """(word, n): the longest runs of ``letters`` with ``min_length`` code points or more, A-Z in lower case."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.explode(runs).alias("run")).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))


def _kept(longer: int, stretch: int) -> tuple[int, int]:
    """Code points before and after a stretch of a word of ``longer`` code points."""
    return longer * stretch // STRETCHES, longer - longer * (stretch + 1) // STRETCHES


def _groups() -> Column:
    """The groups of a word, once as the longer and once as the shorter word of a pair."""
    found = []
    for extra in (0, 1):
        longer = F.length("word") + extra
        for stretch in range(STRETCHES):
            before = F.floor(longer * stretch / STRETCHES).cast("int")
            after = (longer - F.floor(longer * (stretch + 1) / STRETCHES)).cast("int")
            bucket = F.xxhash64(longer, F.lit(stretch), F.substring("word", F.lit(1), before), F.right("word", after))
            found.append(F.struct(bucket.alias("bucket"), longer.alias("longer"), F.lit(stretch).alias("stretch")))
    return F.explode(F.array(*found))


def common_ends(left: np.ndarray, right: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the common prefix and suffix of each pair of rows of zero-padded code points."""
    differ = left != right
    prefix = np.where(differ.any(1), differ.argmax(1), left.shape[1])
    column = np.arange(left.shape[1])
    # the same words with their ends aligned; what is left of a word's start never agrees
    back_left, back_right = (
        np.where(column < n[:, None], np.take_along_axis(m, np.maximum(n[:, None] - 1 - column, 0), 1), fill)
        for m, n, fill in ((left, lengths[0], 0), (right, lengths[1], 1))
    )
    differ = back_left != back_right
    suffix = np.where(differ.any(1), differ.argmax(1), left.shape[1])
    return np.minimum(prefix, np.minimum(*lengths)), suffix


def _single_edits(table: pa.Table, longer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that are one edit apart; ``table`` holds whole groups for one longer length."""
    words = np.array(table.column("word").to_pylist(), dtype=f"U{longer}")
    points = words.view(np.uint32).reshape(len(words), longer)
    lengths = np.char.str_len(words)
    low, high, chunk, stretch = (table.column(c).to_numpy() for c in ("low", "high", "chunk", "stretch"))
    step = max(1, _AT_ONCE // longer)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        good = [np.zeros(0, bool)]
        for first in range(0, len(a), step):
            x, y = a[first : first + step], b[first : first + step]
            prefix, suffix = common_ends(points[x], points[y], (lengths[x], lengths[y]))
            found = (prefix + suffix >= longer - 1) & (np.maximum(lengths[x], lengths[y]) == longer)
            found &= (low[x] == high[x]) | (chunk[x] != chunk[y])
            # a pair may meet in several groups; only the first one counts it
            meets = np.full(len(x), STRETCHES)
            for k in reversed(range(STRETCHES)):
                before, after = _kept(longer, k)
                meets[(before <= prefix) & (after <= suffix)] = k
            good.append(found & (meets == stretch[x]))
        return np.concatenate(good)

    yield near_rows(table, near)
    for start, end in cell_bounds(table):
        for a in range(start, end, _TILE):
            for b in range(a, end, _TILE):
                x, y = (m.ravel() for m in np.mgrid[a : min(a + _TILE, end), b : min(b + _TILE, end)])
                x, y = x[x < y], y[x < y]
                linked = near(x, y)
                yield x[linked], y[linked]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in cells(batches):
        lengths = table.column("longer").to_numpy()
        for longer in np.unique(lengths).tolist():
            part = table.filter(pa.array(lengths == longer))
            word, n = part.column("word").combine_chunks(), part.column("n").combine_chunks()
            for a, b in _single_edits(part, longer):
                if a.size:
                    left, right = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
                    yield pa.record_batch([word.take(left), word.take(right), n.take(right)], names=["word", "near", "near_n"])


def near_words(words: DataFrame, tile_rows: int = 2048) -> DataFrame:
    """(word, near, near_n): every pair of ``words`` (word, n) one edit apart, in both directions."""
    placed = words.select("word", "n", _groups().alias("g")).select("g.*", "word", "n")
    dealt = deal_buckets(placed, "bucket", "word", tile_rows)
    columns = ["bucket", "low", "high", "chunk", "longer", "stretch", "word", "n"]
    return by_cell(dealt.select(*columns), "bucket").mapInArrow(_compare, _PAIRS)


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached by going from ``word`` to its ``form`` again and again.

    Each step doubles the way covered, so a chain of n forms takes log2(n) steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = longer.select("word", "root")
        if longer.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """One row per word of all texts: word, form, root, n, n_near, form_n.

    A word occurs ``min_count`` times or more (``n``) and has ``n_near``
    words one edit away.  ``form`` is the most frequent of these, the
    smallest in code point order on a tie, if it is at least ``ratio`` times
    as frequent as the word; else it is NULL, and so is its count ``form_n``.
    ``root`` is reached by following forms to the last; a word without a form
    is its own root.

    Repeated documents count as often as they occur.  NULL and empty texts
    have no words, an empty table gives no rows, other columns are ignored.
    """
    words = stored(count_words(docs, text_col, letters, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
