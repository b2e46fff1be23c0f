"""Scoring texts with a language model of all word triples of the corpus.

The probability of a word c after a b mixes three estimates, each weighed by how
often its context was seen:

    P(c | a b) = (count(a b c) + TRIPLE * P(c | b)) / (count(a b) + TRIPLE)
    P(c | b)   = (count(b c) + PAIR * P(c)) / (count(b) + PAIR)

A logarithm turns the first line into a term for the pair b c and a term for the
pair a b.  So each pair of words, with all words seen before it, can be handled
by itself: texts send their pairs to shards, a shard counts the pairs of the
texts to learn from, builds the trie of its part of the model, looks up all its
pairs, and answers with one sum per text.  No task needs the whole model.

Frequent words, of which there can be no more than ``frequent``, are known to
every task.  Pairs after a frequent word are spread over shards; pairs after any
other word go to the shard of that word, which counts it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.ngram_trie import NgramTrie, quantised
from ledgerlake.llm.tables import read_corpus, stored

#: How many sightings of a context the estimate by shorter contexts weighs as much as.
PAIR, TRIPLE = 5000.0, 10.0
#: Text handled at once, in bytes.
_BLOCK = 8 << 20
#: Words are numbered by frequency, or else by a hash with the sign bit; so is the end of a text.
_SIGN = np.int64(-(1 << 63))
_END = np.int64(xxhash.xxh64_intdigest(b"\n") >> 1) | _SIGN
#: In place of a word: no word before, and an entry for a single word.
_NONE, _ALONE = np.int64((1 << 62) + 1), np.int64((1 << 62) + 2)
_SCORES = "row long, id long, learned boolean, tokens long, known long, base double, score double"


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes], bool, bool]]:
    """Rows and texts of up to ``_BLOCK`` bytes together; whether the first goes on and the last is unfinished.

    A longer text is cut at white space.
    """
    rows: list[int] = []
    texts: list[bytes] = []
    held = 0
    for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
        text = (text or b"").lower()
        goes_on = False
        while len(text) > _BLOCK:
            cut = next((i for i in range(_BLOCK, len(text)) if text[i] in b" \t\n\v\f\r"), len(text))
            if cut == len(text):
                break
            if texts:
                yield rows, texts, False, False
                rows, texts, held = [], [], 0
            yield [row], [text[:cut]], goes_on, True
            text, goes_on = text[cut:], True
        if goes_on or held + len(text) > _BLOCK:
            if texts:
                yield rows, texts, False, False
                rows, texts, held = [], [], 0
            if goes_on:
                yield [row], [text], True, False
                continue
        rows.append(row)
        texts.append(text)
        held += len(text)
    if texts:
        yield rows, texts, False, False


def _words(texts: list[bytes], unfinished: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text and word, and the codes of the words; every finished text ends with the end token."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.binary()).view(pa.string())))
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    encoded = flat.dictionary_encode()
    text = np.repeat(np.arange(len(texts)), sizes)[filled]
    word = encoded.indices.to_numpy()[filled].astype(np.int64)
    digest = xxhash.xxh64_intdigest
    codes = np.array([digest(w) >> 1 for w in encoded.dictionary.cast(pa.binary()).to_pylist()] + [0], np.int64) | _SIGN
    codes[-1] = _END
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))[: len(texts) - unfinished]
    return np.insert(text, ends, np.arange(len(ends))), np.insert(word, ends, len(codes) - 1), codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts to learn from, and under the code ``_NONE`` the tokens of the others."""
    for batch in batches:
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        for rows, texts, _, unfinished in _pieces(batch):
            text, word, codes = _words(texts, unfinished)
            taught = learn[rows][text]
            counts = np.append(np.bincount(word[taught], minlength=len(codes)), (~taught).sum())
            seen = counts > 0
            yield pa.record_batch([pa.array(np.append(codes, _NONE)[seen]), pa.array(counts[seen])], names=["code", "n"])


class Frequent:
    """The words that make up at least a given share of all tokens, by code, and the totals of all words."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, tokens: int, words: int):
        order = np.argsort(codes)
        self.codes, self.counts = codes[order], counts[order]
        self.tokens, self.words = tokens, words
        # all other words, unknown ones among them, share what is left evenly
        left = (tokens - int(self.counts.sum()) + 1) / (words - len(codes) + 1)
        self.chance = np.append(self.counts, left) / (tokens + 1)

    def numbered(self, codes: np.ndarray) -> np.ndarray:
        """Codes with frequent words replaced by their number."""
        if not len(self.codes):
            return codes
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, codes)


def _shard(before: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each pair: by both words after a frequent one, by the single word of an entry of its own, else by the first."""
    key = np.where(before == _ALONE, word, np.where(before < 0, before, before * np.int64(1_000_003) ^ word))
    mixed = key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(shards)).astype(np.int32)


def _send(frequent, shards: int):
    """A function that turns texts into packets of their pairs for each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Frequent = frequent.value
        block = row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, learn = batch.column("id"), batch.column("learn").to_numpy(zero_copy_only=False)
            last = (_NONE, _END)
            for rows, texts, goes_on, unfinished in _pieces(batch):
                text, word, codes = _words(texts, unfinished)
                if not len(word):
                    continue
                codes = known.numbered(codes)
                end = codes[-1]
                order = np.argsort(codes)
                codes, word = codes[order], np.argsort(order)[word]
                first = np.append(True, text[1:] != text[:-1])
                first[0] = not goes_on
                # places of words before, among the codes and these others
                others = np.array([end, _NONE, _ALONE, *last])
                the_end, none, alone, second_last, just_before = range(len(codes), len(codes) + 5)
                before = np.where(first, the_end, np.append(just_before, word[:-1]))
                earlier = np.where(first, none, np.append(second_last, before[:-1]))
                names = np.concatenate([codes, others])
                last = (names[before[-1]], codes[word[-1]])

                usual = codes >= 0
                rare = np.flatnonzero(~usual[word])
                # frequent words need no shard for this: their counts are known here
                logs = np.zeros(len(codes))
                logs[usual] = np.log10(known.counts[codes[usual]] + 1)
                about = pa.record_batch(
                    {
                        "row": np.array(rows) + row,
                        "id": ids.take(pa.array(rows)),
                        "learned": learn[rows],
                        "tokens": np.bincount(text, minlength=len(rows)),
                        "known": np.bincount(text[usual[word]], minlength=len(rows)),
                        "base": np.bincount(text, logs[word], len(rows)),
                    }
                )
                single = np.full(len(rare), alone)
                columns = [np.concatenate(c) for c in ((before, single), (word, word[rare]), (earlier, single), (text, text[rare]))]
                yield _packets(block, columns, names, learn[rows], about, shards)
                block += 1
            row += batch.num_rows

    return run


def _packets(block: int, columns: list[np.ndarray], names: np.ndarray, learn: np.ndarray, about: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """A packet per shard of the distinct (before, word, earlier, text), which stand in order of text, with their counts."""
    before, word, earlier, text = columns
    key = (before * len(names) + word) * len(names) + earlier  # at most 2**21 names in a block, since texts are cut
    order = np.argsort(key, kind="stable")
    key, text = key[order], text[order]
    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])))
    times = np.diff(np.append(new, len(key))).astype(np.int32)
    order, text = order[new], text[new]
    columns = [names[c[order]] for c in (before, word, earlier)]
    shard = _shard(columns[0], columns[1], shards)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = [c[order] for c in (*columns, (text * 2 + learn[text]).astype(np.int32), times)]
    found = np.flatnonzero(np.diff(bounds))
    packets = [_packed([c[bounds[n] : bounds[n + 1]] for c in columns]) for n in found.tolist()]
    texts = [_written(about)] + [None] * (len(found) - 1)  # goes along with the first
    blocks = np.full(len(found), block)
    return pa.record_batch([pa.array(found.astype(np.int32)), pa.array(blocks), pa.array(packets, pa.binary()), pa.array(texts, pa.binary())], names=["shard", "block", "packet", "texts"])


def _written(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _packed(columns: list[np.ndarray]) -> bytes:
    return _written(pa.record_batch([pa.array(c) for c in columns], names=[str(i) for i in range(len(columns))]))


def _unpacked(packets: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of all packets, and for each row the number of its packet."""
    parts = [pa.ipc.open_stream(pa.BufferReader(p)).read_all().combine_chunks() for p in packets]
    columns = [np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(parts[0].num_columns)]
    return columns, np.repeat(np.arange(len(parts)), [p.num_rows for p in parts])


def build_trie(words: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, triples: np.ndarray, triple_counts: np.ndarray, known: Frequent) -> NgramTrie:
    """The trie of one shard; ``words`` are its codes, rising.

    Pairs (b c) are numbers b * words + c and triples (a b c) numbers pair * words +
    a, of places in ``words`` and ``pairs``.  Those not counted stay out.  Level 0
    holds first words with the weight left to single words, level 1 pairs with
    P(c | b) and their divisor as a context, level 2 triples.
    """
    size = len(words)
    learnt = np.flatnonzero((pair_counts > 0) & (words[pairs // size] != _ALONE))
    place = np.full(len(pairs), -1)
    place[learnt] = np.arange(len(learnt))
    seen = pair_counts[learnt]
    starts, start = np.unique(pairs[learnt] // size, return_inverse=True)
    count = np.bincount(start, seen, len(starts))
    usual = words[starts] >= 0
    count[usual] = known.counts[words[starts][usual]]
    word = pairs[learnt] % size
    chance = (seen + PAIR * _chance(words[word], known)) / (count[start] + PAIR)
    whole = np.flatnonzero((triple_counts > 0) & (place[triples // size] >= 0) & (words[triples % size] != _NONE))
    pair = place[triples[whole] // size]
    levels = [
        (starts, [quantised(np.log10(PAIR / (count + PAIR)))]),
        (start * size + word, [quantised(np.log10(chance)), quantised(np.log10(seen + TRIPLE), up=True)]),
        (pair * size + triples[whole] % size, [quantised(np.log10(triple_counts[whole] + TRIPLE * chance[pair]))]),
    ]
    return NgramTrie(NgramTrie.pack(size, levels))


def _chance(word: np.ndarray, known: Frequent) -> np.ndarray:
    """P(c) of each word."""
    return known.chance[np.where(word >= 0, word, len(known.counts))]


def look_up(trie: NgramTrie, words: np.ndarray, before: np.ndarray, word: np.ndarray, earlier: np.ndarray, known: Frequent) -> np.ndarray:
    """Each triple's term of the score: P(c | a b) without its divisor, and the divisor of the next word."""
    chance = _chance(words[word], known)
    start = trie.successors(0, np.zeros(len(word), np.int64), before)
    pair = trie.successors(1, start, word)
    triple = trie.successors(2, pair, earlier)
    single = trie.value(1, 0, pair, np.log10(chance) + trie.value(0, 0, start, 0.0))
    whole = trie.value(2, 0, triple, single + np.log10(TRIPLE))
    end = known.numbered(np.array([_END]))[0]
    return np.where(words[earlier] == _NONE, single, whole) - np.where(words[word] == end, 0.0, trie.value(1, 1, pair, np.log10(TRIPLE)))


def _score(frequent):
    """A function that learns and applies one shard's part of the model; it answers each packet with sums per text."""

    def run(table: pa.Table) -> pa.Table:
        known: Frequent = frequent.value
        (before, word, earlier, text, times), packet = _unpacked(table.column("packet").to_pylist())
        count, taught = len(word), times * (text & 1)
        words, place = np.unique(np.concatenate([before, word, earlier]), return_inverse=True)
        size = len(words)
        pairs, pair = np.unique(place[:count] * size + place[count : 2 * count], return_inverse=True)
        triples, triple = np.unique(pair * size + place[2 * count :], return_inverse=True)
        pair_counts = np.bincount(pair, taught, len(pairs))
        trie = build_trie(words, pairs, pair_counts, triples, np.bincount(triple, taught, len(triples)), known)
        of = triples // size
        score = look_up(trie, words, pairs[of] // size, pairs[of] % size, triples % size, known)
        # entries of single words have exact counts instead
        alone = words[pairs[of] // size] == _ALONE
        base = np.where(alone, np.log10(pair_counts[of] + 1), 0.0)
        seen = alone & (pair_counts[of] > 0)
        score[alone] = 0

        touched, slot = np.unique(packet.astype(np.int64) << 32 | text >> 1, return_inverse=True)
        sums = [np.bincount(slot, v[triple] * times, len(touched)).astype(np.float32) for v in (seen, base, score)]
        bounds = np.searchsorted(touched >> 32, np.arange(table.num_rows + 1))
        answers = [
            _packed([(touched[a:b] & 0xFFFFFFFF).astype(np.int32), *(v[a:b] for v in sums)]) for a, b in zip(bounds[:-1], bounds[1:])
        ]
        return pa.table([table.column("block"), pa.array(answers, pa.binary()), table.column("texts")], names=["block", "answer", "texts"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The texts of one block with the sums of all shards' answers."""
    (about,) = (t for t in table.column("texts").to_pylist() if t is not None)
    texts = pa.ipc.open_stream(pa.BufferReader(about)).read_all()
    (place, *sums), _ = _unpacked(table.column("answer").to_pylist())
    known, base, score = (np.bincount(place, v, texts.num_rows) for v in sums)
    return pa.table(
        [
            *(texts.column(c) for c in ("row", "id", "learned", "tokens")),
            pa.array(texts.column("known").to_numpy() + known.astype(np.int64)),
            pa.array(texts.column("base").to_numpy() + base),
            pa.array(score),
        ],
        names=[c.split()[0] for c in _SCORES.split(", ")],
    )


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = 1 << 20, shard_tokens: int = 1_000_000
) -> DataFrame:
    """One row per document: its id, learned, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``learn`` holds and scores all.  A
    text's tokens are its words, A-Z in lower case, and one end.  ``n_known`` of
    them occur in the texts to learn from, which have ``train_tokens``.  Scores are
    log10 probabilities of the whole text: ``score`` by the model,
    ``base_score`` by single words with one added to each count.

    NULL and empty texts consist of their end.  Repeated rows count as often as
    they occur and get equal scores; ``learn`` counts as false where it is NULL.
    An empty table gives no rows, and without texts to learn from every word is
    unknown.  ``frequent`` bounds the words sent to every task,
    ``shard_tokens`` the part of the corpus that one task holds.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = rows.select("text", "learn").mapInArrow(_count, "code long, n long")
    words = stored(words.groupBy("code").agg(F.sum("n").alias("n")), "word-counts")
    others = words.where(F.col("code") == int(_NONE)).agg(F.sum("n")).first()[0] or 0
    words = words.where(F.col("code") != int(_NONE))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.where(F.col("n") * frequent >= tokens).toArrow()  # at most ``frequent`` rows, as their shares add up to one
    known = spark.sparkContext.broadcast(Frequent(top.column("code").to_numpy(), top.column("n").to_numpy(), tokens, kinds))

    packets = rows.mapInArrow(_send(known, (tokens + others) // shard_tokens + 1), "shard int, block long, packet binary, texts binary")
    answers = packets.groupBy("shard").applyInArrow(_score(known), "block long, answer binary, texts binary")
    pieces = answers.groupBy("block").applyInArrow(_add_up, _SCORES)
    whole = pieces.groupBy("row").agg(F.first("id").alias(id_col), F.first("learned").alias("learned"), *(F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")))
    return whole.select(
        id_col,
        "learned",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * F.lit(float(np.log10(tokens + kinds + 1)))).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents of ``base`` by a model of six sevenths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_corpus(spark, base, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
