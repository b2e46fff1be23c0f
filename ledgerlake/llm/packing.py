"""Packing tokenized documents into training windows by Karmarkar-Karp differencing.

A document longer than a window fills whole windows first; what remains of
each document is cut into pieces that are balanced over windows.  Multiway
differencing keeps partial partitions, each a vector of window loads, and
merges the two with the largest imbalance in opposing order, so that their
differences cancel.  The result is a set of nearly equal windows; when one of
them passes the capacity, the window count rises and the pieces are balanced
again.

Everything happens where the documents are read: a block of pieces is packed
as soon as it is full, so texts and token ids are never shuffled or gathered.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_corpus

_PIECES = (
    "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long"
)
#: White space before a space, and white space outside ASCII: the tokenizer may join such runs.
_RUNS = ("  ", "\t ", "\n ", "\v ", "\f ", "\r ")
_WIDE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _has_runs(text: str) -> bool:
    return any(run in text for run in _RUNS) or not text.isascii() and _WIDE.search(text) is not None


#: How byte-level vocabularies of this family cut a text before merging bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary by its bytes: it writes printable bytes as they are, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(byte): byte for byte in plain}
    letters.update((chr(256 + place), byte) for place, byte in enumerate(sorted(set(range(256)) - plain)))
    return {bytes(letters[letter] for letter in token): rank for token, rank in vocabulary.items()}


#: Bytes that a remembered word takes besides its letters and ids.
_ENTRY = 150


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, remembering about ``remembered`` bytes of words already seen.

    Texts that hold the string of a special token go to the tokenizer itself,
    all others to a faster encoder of the same vocabulary; the ids are the same.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 64 << 20):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        description = json.loads(tokenizer_json)
        self.special = [token["content"] for token in description["added_tokens"]]
        vocabulary = {t: i for t, i in description["model"]["vocab"].items() if t not in self.special}
        ranks = byte_ranks(vocabulary)
        self.fast = tiktoken.Encoding("words", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.remembered, self.held = remembered, 0
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words, each with the space before it, encoded as one text."""
        special = [word for word in new if any(token in word for token in self.special)]
        self.words.update((word, self._ids(" " + word).tobytes()) for word in special)
        words = list(new.difference(special))
        ids = self._ids(" " + " ".join(words)) if words else np.zeros(0, "<u4")
        ends = np.cumsum(self.token_bytes[ids])
        lengths = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        cuts = ((np.searchsorted(ends, np.cumsum(lengths + 1)) + 1) * 4).tolist()
        data = ids.tobytes()
        self.words.update((word, data[a:b]) for word, a, b in zip(words, [0, *cuts], cuts))
        self.held += len(data) + int(lengths.sum()) + _ENTRY * len(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.

        The tokenizer joins nothing across single spaces, so words are looked up
        one by one; texts with longer runs of white space are encoded whole.
        """
        split = [None if _has_runs(text) else text.split(" ") for text in texts]
        if self.held > self.remembered:
            self.words.clear()
            self.held = 0
        if new := set().union(*filter(None, split)).difference(self.words, [""]):
            self._learn(new)
        self.words[""] = self._ids(" ").tobytes()
        known = self.words.__getitem__
        return [
            self._ids(text).tobytes() if words is None
            else self._ids(words[0]).tobytes() + b"".join(map(known, islice(words, 1, None)))
            for text, words in zip(texts, split)
        ]


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window 0..windows-1 of each size, with nearly equal sums, by multiway differencing."""
    if windows == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    parent = np.arange(len(sizes))
    heap = []
    for item, size in enumerate(sizes.tolist()):
        loads = np.zeros(windows, np.int32)
        loads[0] = size
        lead = np.full(windows, -1, np.int32)
        lead[0] = item
        heap.append((-size, item, loads, lead))
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, loads, lead = heapq.heappop(heap)
        _, _, other, other_lead = heap[0]
        loads = loads + other[::-1]
        other_lead = other_lead[::-1]
        both = (lead >= 0) & (other_lead >= 0)
        parent[other_lead[both]] = lead[both]
        lead = np.where(lead >= 0, lead, other_lead)
        loads -= loads.min()
        order = np.argsort(-loads)
        loads = loads[order]
        heapq.heapreplace(heap, (-int(loads[0]), serial, loads, lead[order]))
        serial += 1
    lead = heap[0][3]
    while True:
        above = parent[parent]
        if (above == parent).all():
            break
        parent = above
    place = np.zeros(len(sizes), np.int64)
    place[lead[lead >= 0]] = np.flatnonzero(lead >= 0)
    return place[parent]


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size so that no window passes ``capacity``; every size fits alone.

    Where one does, the count rises until the mean leaves room for as much imbalance.
    """
    total = int(sizes.sum())
    windows = max(1, -(-total // capacity))
    while True:
        place = balance(sizes, windows)
        most = np.bincount(place, sizes, windows).max(initial=0)
        if most <= capacity:
            return place
        room = capacity - (most - total / windows)
        windows = max(windows + 1, int(np.ceil(total / room)) if room > capacity / 2 else 0)


_ENCODERS: dict[int, WordEncoder] = {}


def _packer(tokenizer_json, window: int, piece: int, end_id: int, block: int):
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer_json.value)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(tokenizer_json.value))
        sequence = TaskContext.get().partitionId() << 33
        full: list[tuple] = []
        waiting: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence, full, waiting
            sizes = np.array([piece[2] for piece in waiting], np.int64)
            rows, fill = full, {}
            for piece, place in zip(waiting, pack(sizes, window).tolist()):
                offset = fill.get(place, 0)
                rows.append((*piece, sequence + place, offset))
                fill[place] = offset + piece[2]
            sequence += max(fill, default=-1) + 1
            full, waiting = [], []
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names=names)

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for first in range(0, len(ids), 500):
                part = [text or "" for text in texts.slice(first, 500).to_pylist()]
                for doc_id, tokens in zip(ids[first : first + 500], encoder.encode(part)):
                    tokens = memoryview(tokens + end)
                    total, start = len(tokens) // 4, 0
                    while start < total:
                        left = total - start
                        length = window if left >= window else min(left, piece)
                        crc = zlib.crc32(tokens[4 * start : 4 * (start + length)])
                        row = (doc_id, start, length, crc, total)
                        if length == window:
                            full.append((*row, sequence, 0))
                            sequence += 1
                        else:
                            waiting.append(row)
                        start += length
                    if len(waiting) >= block:
                        yield flush()
        if full or waiting:
            yield flush()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    piece: int = 1024,
    end_id: int = 1,
    block: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``tokenizer_file`` is a tokenizer description of the tokenizers library.
    Each document is its token ids and ``end_id``; a NULL or empty text is
    ``end_id`` alone.  Whole windows are cut first, the rest into pieces of at
    most ``piece`` tokens, balanced ``block`` pieces at a time.  Rows that
    repeat an id are documents of their own; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = rows.mapInArrow(_packer(tokenizer_json, window, piece, end_id, block), _PIECES)
    return packed.withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents of ``base`` packed into sequences of at most 2048 tokens."""
    return pack_documents(read_corpus(spark, base, "documents"), default_tokenizer())
