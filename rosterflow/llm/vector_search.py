"""Exact top-k search by inner product with vector-approximation files.

Each candidate vector is also kept as cells: a few bits per component that say in which
interval it lies. A query first scans the cells, which bound every candidate's score from
above and below. It then reads exact vectors from the best bound on, until no unread
candidate can reach the k-th best score. Integer components make every score exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors searched together; queries and candidates meet block by block.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
# Intervals per component, at quantiles of the block's values.
CELLS = 16
# Exact vectors read at a time.
_READ = 64


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    grid = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)), np.int64)
    grid[np.arange(grid.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return grid


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer a @ b.T; floating point does it where no sum can lose a bit."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class ApproximationFile:
    """A block of vectors with their cells, ready for searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: int = CELLS) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        marks = np.quantile(self.vectors, np.linspace(0, 1, cells + 1), axis=0, method="nearest")
        # Cell c of a component holds the values from marks[c] to marks[c + 1].
        self.low, self.high = marks[:-1].astype(np.float64), marks[1:].astype(np.float64)
        self.cell = np.zeros(self.vectors.shape, np.uint8)
        for c in range(1, cells):
            self.cell += self.vectors > marks[c]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query row its k best (row, ids, scores) among vectors that aren't its ``own`` id."""
        columns = np.arange(self.vectors.shape[1])
        low, high = self.low[self.cell, columns], self.high[self.cell, columns]
        for first in range(0, len(queries), 256):
            part = queries[first : first + 256].astype(np.float64)
            up, down = np.maximum(part, 0), np.minimum(part, 0)
            most = up @ high.T + down @ low.T
            least = up @ low.T + down @ high.T
            # Sums beyond 2**53 are rounded; widen the bounds by more than that can amount to.
            slack = np.where(np.abs(most) + np.abs(least) < 2**52, 0, 1e-9 * (up - down).sum(axis=1, keepdims=True) * np.abs(self.vectors).max(initial=0))
            most, least = most + slack, least - slack
            for i in range(len(part)):
                others = np.flatnonzero(self.ids != own[first + i])
                if len(others) > k:
                    # At least k candidates reach this score, so those bound below it are out.
                    reached = np.partition(least[i, others], len(others) - k)[len(others) - k]
                    others = others[most[i, others] >= reached]
                others = others[np.argsort(-most[i, others], kind="stable")]
                scores, read = np.zeros(0, np.int64), 0
                while read < len(others):
                    if read >= k and most[i, others[read]] < np.partition(scores, read - k)[read - k]:
                        break
                    step = others[read : read + _READ]
                    scores = np.concatenate([scores, _products(queries[first + i : first + i + 1], self.vectors[step])[0]])
                    read += len(step)
                seen = others[:read]
                best = np.lexsort((self.ids[seen], -scores))[:k]
                yield first + i, self.ids[seen[best]], scores[best]


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x); vectors that are null or hold a
    null or non-finite component are left out."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("wide", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select("vec_id", wide.alias("wide"))
        .where("wide is not null")
        .where(~bad)
        .select("vec_id", F.transform("wide", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query by inner product: query_id, rank, vec_id, score.

    Both sides are (vec_id, vector of integers) with unique ids; a query never finds its own
    id. Equal scores go to the smaller vec_id; with fewer candidates, all are returned. Both
    sides are dealt into blocks, and each pair of blocks is one small search whose k best per
    query are merged, so no task sees more than a block of either side.
    """
    query_blocks = queries.count() // QUERY_BLOCK + 1
    candidate_blocks = candidates.count() // CANDIDATE_BLOCK + 1
    q = queries.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("qb"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(candidate_blocks - 1).cast("long"))).alias("cb"),
        "vec_id",
        "vector",
    )
    c = candidates.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("qb"),
        F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(candidate_blocks)).alias("cb"),
        "vec_id",
        "vector",
    )

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        parts = []
        if len(asked) and len(stored):
            both = _matrix(pa.concat_arrays([*asked["vector"].chunks, *stored["vector"].chunks]))
            own = asked["vec_id"].to_numpy()
            block = ApproximationFile(stored["vec_id"].to_numpy(), both[len(own) :])
            for i, ids, scores in block.search(both[: len(own)], own, k):
                parts.append(pd.DataFrame({"query_id": own[i], "vec_id": ids, "score": scores}))
        kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        return pa.Table.from_pandas(pd.concat(parts), kinds, preserve_index=False) if parts else kinds.empty_table()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        q.groupBy("qb", "cb")
        .cogroup(c.groupBy("qb", "cb"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
