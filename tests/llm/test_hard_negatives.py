"""Hard negatives against a full scan; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from rosterflow.llm import hard_negatives

COLUMNS = "vec_id long, label int, vector array<long>, tag string"


def plain(rows, anchors, positives=5, negatives=3):
    out = []
    for own, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != own)
        for positive, i, _ in [s for s in scored if s[2] == label][:positives]:
            p = -positive
            fits = [(-n, j) for n, j, other in scored if other != label and 50 * p <= -100 * n <= 95 * p]
            out += [(own, i, rank, j, p, n) for rank, (n, j) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("width, spread, blocks", [(6, 9, 8192), (3, 2, 50), (12, 200, 64)])
def test_negatives_equal_those_of_a_full_scan(spark, monkeypatch, width, spread, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", blocks)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks // 4)
    pick = np.random.default_rng(width)
    grid = pick.integers(-spread, spread, (700, width))
    grid[50:90] = grid[0]
    grid[20] = 0
    rows = [(i, int(pick.integers(0, 3)), v.tolist()) for i, v in enumerate(grid)] + [(900, 7, [1] * width)]
    odd = [(None, 1, [1] * width), (901, None, [1] * width), (902, 1, None), rows[3], rows[5]]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], COLUMNS).repartition(3)
    found = hard_negatives.hard_negatives(table.where("vec_id % 20 = 0"), table).collect()
    assert sorted(map(tuple, found)) == plain(rows, [r for r in rows if r[0] % 20 == 0])


def test_reading_stops_before_the_end_of_the_lists():
    pick = np.random.default_rng(0)
    vectors = np.concatenate([pick.integers(0, 5, (5000, 3)), [[90, 90, 90]] * 4])

    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, key):
            found = super().__getitem__(key)
            Counting.read += found.size
            return found

    lists = hard_negatives.SortedLists(np.arange(5004), vectors)
    lists.rows = lists.rows.view(Counting)
    ((ids, scores),) = lists.first_in_windows(np.array([1, 2, 0]), np.ones(5004, bool), [(0, 1000)], 3)
    assert ids.tolist() == [5000, 5001, 5002] and scores.tolist() == [270] * 3
    assert Counting.read < 500


def test_no_vectors_have_no_negatives(spark):
    table = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.hard_negatives(table, table).collect() == []
