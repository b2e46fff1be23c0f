"""Toxic documents and the words that make them so, by a linear-chain CRF.

Labels are given per document, so token labels are derived first: words and
word beginnings that occur in far more toxic documents than chance allows mark
the tokens of toxic documents; every token of a clean document is clean.  A
conditional random field with two states learns from these tokens which words
are toxic in which company.  For any text, the forward-backward algorithm gives
each token's marginal probability.  Their sum, their largest value and the
text's length make the document's score; tokens at 0.5 or more are the
offending spans.

The model is fitted on a bounded sample of labelled documents.  Scoring reads
every whole text where it lies and shuffles nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_corpus

_TOKEN = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the whole word.
_STARTS = (4, 5, 6, 7)
#: Standard errors by which a feature must be more frequent in toxic documents.
_SURE = 6.0
#: Words of each text that the field learns from; the document score learns from all.
_LONG = 1000
#: The largest number of word scores a task remembers.
_REMEMBERED = 200_000
_SCORES = "id long, score double, spans array<struct<start:int,end:int,probability:double>>"


def features(word: str) -> list[str]:
    """The whole word, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:length] for length in _STARTS if len(word) >= length)]


@dataclass
class ToxicityModel:
    """Weights of the field and of the document score."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray  # transition factors between clean (0) and toxic (1)
    document: np.ndarray

    def word_factor(self, word: str) -> float:
        """How much likelier the toxic state is for ``word`` on its own."""
        known = [self.weights[f] for f in features(word) if f in self.weights]
        return float(np.exp(np.clip(self.bias + sum(known), -30, 30)))


def marginals(factors: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """The probability of the toxic state of each token, one array per document.

    Documents advance together: the tokens at one place of all documents that
    reach it lie next to each other, the longest document first.
    """
    lengths = np.array([len(f) for f in factors], int)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    alive = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1] if len(lengths) else np.zeros(0, int)
    starts = np.concatenate([[0], np.cumsum(alive)]).astype(int)
    places = [starts[: len(f)] + rank[i] for i, f in enumerate(factors)]
    packed = np.empty(starts[-1])
    for place, factor in zip(places, factors):
        packed[place] = factor
    (cc, ct), (tc, tt) = moves
    ahead = np.empty_like(packed)
    state = np.full(alive[0] if len(alive) else 0, 0.5)
    for t, count in enumerate(alive.tolist()):
        state = state[:count]
        toxic = ((1 - state) * ct + state * tt) * packed[starts[t] : starts[t] + count]
        state = toxic / (toxic + (1 - state) * cc + state * tc)
        ahead[starts[t] : starts[t] + count] = state
    back = np.full(0, 0.5)
    for t in range(len(alive) - 1, -1, -1):
        count, first = alive[t], starts[t]
        if len(back) < count:
            back = np.concatenate([back, np.full(count - len(back), 0.5)])
        here = ahead[first : first + count]
        both = here * back
        ahead[first : first + count] = both / (both + (1 - here) * (1 - back))
        later = back * packed[first : first + count]
        clean, toxic = (1 - back) * cc + later * ct, (1 - back) * tc + later * tt
        back = toxic / (clean + toxic)
    return [ahead[place] for place in places]


def _summary(chances: list[np.ndarray]) -> np.ndarray:
    """What the document score sees: sum, largest value and density of the marginals, and length.

    Squares are summed, so that many words with next to no chance add nothing.
    """
    rows = [((p * p).sum(), p.max(initial=0), len(p)) for p in chances]
    total, most, count = np.array(rows, float).reshape(-1, 3).T
    dense = np.log1p(100 * total / np.maximum(count, 1))
    return np.column_stack([np.ones(len(rows)), np.log1p(total), most, dense, np.log1p(count) / 10])


def _fit_document(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _stretch(ids: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """The words of a text or, of a long one, the stretch with the most marked words."""
    if len(ids) <= _LONG:
        return ids
    starts = np.arange(0, len(ids), _LONG)
    first = starts[np.add.reduceat(marked[ids].astype(int), starts).argmax()]
    return ids[first : first + _LONG]


def fit(texts: list[str], toxic: np.ndarray, steps: int = 40) -> ToxicityModel | None:
    """The model of labelled ``texts``; None unless both labels occur."""
    texts, places = np.unique(np.array(texts, object), return_index=True) if texts else ([], np.zeros(0, int))
    toxic = np.asarray(toxic, bool)[places]
    if not toxic.any() or toxic.all():
        return None
    vocabulary: dict[str, int] = {}
    everything = []
    for text in texts:
        words = _TOKEN.findall(text.lower())
        everything.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int32, len(words)))
    known = list(vocabulary)
    clean, bad = Counter(), Counter()
    for ids, is_toxic in zip(everything, toxic):
        (bad if is_toxic else clean).update({f for i in np.unique(ids).tolist() for f in features(known[i])})
    n, m = int((~toxic).sum()), int(toxic.sum())
    sure = set()
    for feature, c in bad.items():
        p = (c + clean[feature]) / (n + m)
        if c >= 3 and c / m - clean[feature] / n > _SURE * np.sqrt(p * (1 - p) * (1 / n + 1 / m)):
            sure.add(feature)
    marked = np.array([not sure.isdisjoint(features(word)) for word in known], bool)
    found = {f for i in np.flatnonzero(marked).tolist() for f in features(known[i]) if bad[f] + clean[f] >= 3}
    names = sorted(sure | found)
    index = {name: i for i, name in enumerate(names)}
    pairs = np.array([(i, index[f]) for i, word in enumerate(known) for f in features(word) if f in index], int).reshape(-1, 2)

    tokens = [_stretch(ids, marked) for ids in everything]
    truth = [marked[t] & is_toxic for t, is_toxic in zip(tokens, toxic)]
    flat, states = np.concatenate(tokens), np.concatenate(truth)
    follow = [np.stack([s[:-1], s[1:]]).astype(int) for s in truth if len(s) > 1]
    moves = np.ones((2, 2))
    for a, b in follow:
        np.add.at(moves, (a, b), 1)
    moves /= moves.sum(1, keepdims=True)

    weights, bias, size = np.zeros(len(names)), -2.0, np.zeros(len(names) + 1)
    for _ in range(steps):
        score = np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(known)) + bias
        factor = np.exp(np.clip(score, -30, 30))
        gap = states - np.concatenate(marginals([factor[t] for t in tokens], moves))
        by_word = np.bincount(flat, gap, len(known))
        slope = np.append(np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(names)) - 0.1 * weights, by_word.sum())
        size += slope**2
        step = slope / np.sqrt(size + 1e-9)
        weights += step[:-1]
        bias += step[-1]
    model = ToxicityModel(dict(zip(names, weights.tolist())), float(bias), moves, np.zeros(5))
    factor = np.exp(np.clip(np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(known)) + bias, -30, 30))
    model.document = _fit_document(_summary(marginals([factor[t] for t in everything], moves)), toxic.astype(float))
    return model


class _Factors(dict):
    """Word factors, computed when first asked for."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > _REMEMBERED:
            self.clear()
        value = self[word] = self.model.word_factor(word)
        return value


def _chances(texts: pa.Array, model: ToxicityModel, factor: _Factors) -> list[np.ndarray]:
    """The marginals of each text of a batch."""
    factors = []
    for text in texts:
        words = _TOKEN.findall((text.as_py() or "").lower())
        factors.append(np.fromiter(map(factor.__getitem__, words), float, len(words)))
    return marginals(factors, model.moves)


def _parts(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``most`` bytes, which bounds a task's memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, most))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _score(chances: list[np.ndarray], model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_summary(chances) @ model.document, -30, 30)))


def _scorer(model: ToxicityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = _Factors(model) if model else None
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        for batch in _parts(batches):
            scores, spans = np.zeros(batch.num_rows), [[]] * batch.num_rows
            if model:
                texts = batch.column(1)
                chances = _chances(texts, model, factor)
                scores = _score(chances, model)
                spans = [_spans(texts[i], p) if (p >= 0.5).any() else [] for i, p in enumerate(chances)]
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array(spans, kind)], names=["id", "score", "spans"])

    return run


def _spans(text: pa.StringScalar, chances: np.ndarray) -> list[dict]:
    """Where the tokens at 0.5 or more lie in the text, in characters."""
    whole = text.as_py()
    lower = whole.lower()
    found = [(m.start(), m.end(), p) for m, p in zip(_TOKEN.finditer(lower), chances.tolist()) if p >= 0.5]
    if len(lower) != len(whole):  # some capitals become several characters in lower case
        place = [i for i, character in enumerate(whole) for _ in character.lower()]
        found = [(place[start], place[end - 1] + 1, p) for start, end, p in found]
    return [{"start": start, "end": end, "probability": p} for start, end, p in found]


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1500, clean_docs: int = 3000) -> ToxicityModel | None:
    """Fit on labelled documents that are not held out.

    At most ``toxic_docs`` and ``clean_docs`` labelled documents are used, those
    whose ids have the smallest hashes.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order, "doc_id").limit(toxic_docs).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(clean_docs)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    rows = texts.select("text", "toxic").toArrow()
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, score from 0 to 1, and the offending spans.

    A NULL text counts as empty; a text without words gets the score of an
    empty text.  Without a model (no labels of both kinds) every score is 0.
    Repeated rows are scored alike; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scorer(model), _SCORES).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; without a model, all."""
    if model is None:
        return docs
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = _Factors(model)
        for batch in _parts(batches):
            yield batch.filter(pa.array(_score(_chances(batch.column(place), model, factor), model) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document of ``base``, learned from its labels; 1 is predicted from 0.7 on."""
    docs = read_corpus(spark, base, "documents")
    scores = score_toxicity(docs, train(docs, read_corpus(spark, base, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )
