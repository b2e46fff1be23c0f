"""What one task does to link films and to score them for people.

Films are numbered from 0 by falling number of fans, so that the numbers of all
fans fit into a short list (:class:`Fame`).  A task counts the common fans of its
films with all others by adding up the lists of those fans, one part of all
films at a time, and never holds or sends a pair that is not among the strongest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NONE = np.zeros(0, np.int64)


class Fame(NamedTuple):
    """Each number of fans that occurs, falling, and how many films have at least that many."""

    fans: np.ndarray
    ends: np.ndarray

    def of(self, films: np.ndarray) -> np.ndarray:
        """The number of fans of each film."""
        return self.fans[np.searchsorted(self.ends, films, side="right")]

    @property
    def films(self) -> int:
        return int(self.ends[-1]) if self.ends.size else 0


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(part, people, films of each) from rows sorted by part."""
    part, people, films = None, [], []
    for batch in batches:
        parts = batch["part"].to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]):
            if start == end:
                continue
            if people and parts[start] != part:
                yield part, np.concatenate(people), films
                people, films = [], []
            part = parts[start]
            rows = batch.slice(start, end - start)
            people.append(rows["person"].to_numpy())
            films += _lists(rows["films"])
    if people:
        yield part, np.concatenate(people), films


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(column.value_lengths().to_numpy())
    return np.split(column.flatten().to_numpy().astype(np.int64), ends[:-1])


def _first(values: np.ndarray, films: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest values, highest first; ties go to the smaller film."""
    places = np.arange(len(values))
    if len(values) > k:
        places = np.flatnonzero(values >= np.partition(values, -k)[-k])
    return places[np.lexsort((films[places], -values[places]))][:k]


def _common(films: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``films``, all below ``width``, and how often each occurs."""
    if len(films) * 16 < width:
        return np.unique(films, return_counts=True)
    both = np.bincount(films)
    near = np.flatnonzero(both)
    return near, both[near]


def strongest_links(batches: Iterator[pa.RecordBatch], fame: Fame, neighbours: int, damping: float, blocks: int) -> Iterator[pa.RecordBatch]:
    """The strongest links of the films of one block: one row of (films, others, both) for each block of the others.

    Part -1 comes first and holds the block's own films of each person; the
    others hold all films of these people.  A part whose films have too few
    fans to be among a film's strongest is not counted for it.
    """
    own, best = NONE, []
    for part, people, films in _parts(batches):
        if part < 0:
            fans_order = np.argsort(people)
            everyone = people[fans_order]
            flat = np.concatenate(films)
            owner = np.repeat(np.searchsorted(everyone, people), [len(f) for f in films])
            by_film = np.argsort(flat, kind="stable")
            own, starts = np.unique(flat[by_film], return_index=True)
            fans = np.split(owner[by_film], starts[1:])
            sizes = fame.of(own)
            best = [(np.zeros(0), NONE, NONE)] * len(own)
            least = np.full(len(own), np.finfo(float).tiny)
            continue
        first, last = min(f[0] for f in films), max(f[-1] for f in films)
        weights = fame.of(np.arange(first, last + 1)) ** -damping
        lists = [NONE] * len(everyone)
        for person, known in zip(np.searchsorted(everyone, people), films):
            lists[person] = known - first
        most = np.minimum(sizes, fame.of(first)) * max(weights[0], weights[-1])
        for at in np.flatnonzero(most * (1 + 1e-9) >= least):
            near, both = _common(np.concatenate([lists[person] for person in fans[at]]), len(weights))
            strength = both * weights[near]
            rows = np.flatnonzero((strength >= least[at]) & (near != own[at] - first))
            if not rows.size:
                continue
            rows = rows[_first(strength[rows], near[rows], neighbours)]
            found = [np.concatenate(c) for c in zip(best[at], (strength[rows], near[rows] + first, both[rows]))]
            kept = _first(found[0], found[1], neighbours)
            best[at] = tuple(c[kept] for c in found)
            if len(kept) == neighbours:
                least[at] = best[at][0][-1]
    if not best:
        return
    film = np.repeat(own, [len(b[0]) for b in best])
    other, both = (np.concatenate([b[c] for b in best]) for c in (1, 2))
    for block in range(blocks):
        here = other % blocks == block
        if here.any():
            columns = [pa.array([c[here].astype(np.int32)], pa.list_(pa.int32())) for c in (film, other, both)]
            yield pa.record_batch([pa.array([block], pa.int32()), *columns], names=["block", "films", "others", "both"])


def best_films(
    batches: Iterator[pa.RecordBatch], fame: Fame, neighbours: int, damping: float, blocks: int, k: int
) -> Iterator[pa.RecordBatch]:
    """(person, film, score): each person's ``k`` best new films of one block.

    Rows without a person come first and hold the links to the block's films.
    The films that most people know have a small score for everybody.
    """
    links, film = [[], [], []], None
    usual = np.arange(min(neighbours, fame.films))
    usual_score = fame.of(usual) / (1 + np.sum(fame.fans * np.diff(fame.ends, prepend=0))) * 1e-6
    for batch in batches:
        found = []
        rows = zip(batch["block"].to_pylist(), batch["person"].to_pylist(), batch["named"].to_pylist(), _lists(batch["films"]))
        for row, (block, person, named, films) in enumerate(rows):
            if person is None:
                for held, column in zip(links, (films, *(batch[c][row].values.to_numpy() for c in ("others", "both")))):
                    held.append(column)
                continue
            if film is None:
                film, other, both = (np.concatenate([NONE, *held]) for held in links)
                order = np.argsort(film, kind="stable")
                film, other = film[order], other[order]
                strength = both[order] / (fame.of(film) * fame.of(other).astype(float)) ** damping
                here = usual % blocks == block
            starts, ends = (np.searchsorted(film, films, side=side) for side in ("left", "right"))
            counts = ends - starts
            at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            score = np.bincount(other[at] // blocks, weights=strength[at], minlength=fame.films // blocks + 1).astype(float)
            score[usual[here] // blocks] += usual_score[here]
            if named:
                score[films[films % blocks == block] // blocks] = 0
            new = np.flatnonzero(score)
            new = new[_first(score[new], new, k)]
            found.append((np.full(len(new), person), new * blocks + block, score[new]))
        if found:
            yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names=["person", "film", "score"])
