from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm.vector_dedup import near_duplicate_vectors, rotations

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def vectors(seed: int) -> list[np.ndarray]:
    """Random directions, and families around some of them with cosines on both sides of 0.9."""
    draw = np.random.default_rng(seed)
    found = list(draw.standard_normal((150, 24)))
    for centre in draw.standard_normal((6, 24)):
        found += [centre + draw.standard_normal(24) * spread for spread in draw.uniform(0.02, 0.5, 25)]
    return found + [found[3]] * 70 + [found[3] * 5]


@pytest.mark.parametrize("bucket_rows", [2048, 20])
def test_links_agree_with_all_pairs(table, bucket_rows):
    rows = vectors(5)
    unit = np.array([v / np.linalg.norm(v) for v in rows])
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(links | np.eye(len(rows), dtype=bool), group[None], len(rows)).min(1)
    docs = table([(i, v.tolist(), 0, "x") for i, v in enumerate(rows)], SCHEMA)
    found = {r.vec_id: r for r in near_duplicate_vectors(docs, recall=0.9999, bucket_rows=bucket_rows).collect()}
    assert [found[i].n_links for i in range(len(rows))] == links.sum(1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(found[i].kept == (group[i] == i) for i in found)


def test_odd_vectors_link_with_nothing(table):
    one = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, float("nan"), 3.0], [1.0, float("inf"), 3.0], [*one, 0.0]]
    rows = [(i, v, 0, "") for i, v in enumerate(odd)] + [(10, one, 0, ""), (11, [2.0, 4.0, 6.0], None, None), (None, one, 0, "")]
    found = near_duplicate_vectors(table(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        **{i: (0, i, True) for i in range(len(odd))}, 10: (2, 10, True), 11: (2, 10, False), None: (2, 10, False)
    }
    assert near_duplicate_vectors(table([], SCHEMA)).count() == 0


def test_code_estimates_are_unbiased():
    draw = np.random.default_rng(2)
    a, b = draw.standard_normal((2, 64))
    a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
    b = 0.8 * a + 0.6 * (b - (a @ b) * a) / np.linalg.norm(b - (a @ b) * a)
    estimates = []
    for seed in range(300):
        turn = rotations(64, 1, seed)
        x, y = a @ turn, b @ turn
        estimates.append(np.sign(x) @ y / np.abs(x).sum())
    assert abs(np.mean(estimates) - 0.8) < 0.01
