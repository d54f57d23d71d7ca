"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Candidates are searched with Fagin's threshold algorithm. A block of them keeps one list per
dimension, sorted by value. An anchor reads every list from the end that its own sign favours,
scores each row as soon as it shows up in any list, and adds up what the next entries could
give at best. It stops once that threshold lies strictly below the last score it still needs.
Integer components make every score exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import stored

# Anchors and candidates that meet in one task.
ANCHOR_BLOCK = 4096
CANDIDATE_BLOCK = 8192
# Entries read from each list at first; every further read takes twice as many.
_DEPTH = 64

_ANY_SCORE = (-(2**63), 2**63 - 1)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    grid = np.zeros((len(sizes), width), np.int64)
    grid[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return grid


class SortedLists:
    """A block of vectors with the rows of each dimension sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def first_in_windows(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score) the first ``k`` ``allowed`` ids in it, and their scores."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unread = allowed.copy()
        ids, scores = self.ids[:0], np.zeros(0, np.int64)
        depth = 0
        while depth < n:
            end = min(n, 2 * depth + _DEPTH)
            shown = np.zeros(n, bool)
            shown[self.rows[n - end : n - depth, up]] = True
            shown[self.rows[depth:end, down]] = True
            if not len(up) and not len(down):  # no list tells anything apart
                shown[:], end = True, n
            new = np.flatnonzero(shown & unread)
            unread[new] = False
            ids, scores = np.concatenate([ids, self.ids[new]]), np.concatenate([scores, self.vectors[new] @ anchor])
            threshold = anchor[up] @ self.values[n - end, up] + anchor[down] @ self.values[end - 1, down]
            depth = end
            if all(threshold < self._needed(scores, window, k) for window in windows):
                break
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            yield ids[best], scores[best]

    @staticmethod
    def _needed(scores: np.ndarray, window: tuple[int, int], k: int) -> int:
        """The score that an unread row must reach to matter for a window."""
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return window[0] if len(inside) < k else int(np.partition(inside, len(inside) - k)[len(inside) - k])


def _search(asked: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` candidates in each window of each asked row: query_id, tag, rank, vec_id, score.

    ``asked`` is (vec_id, label, vector, windows of (tag, low, high)). Candidates have the asked
    row's label, or any other. They are dealt into blocks, those of equal labels by label, and
    each pair of blocks is one small search, so no task sees more than a block of either side.
    """
    group = F.col("label") if same_label else F.lit(0)
    asked, candidates = asked.withColumn("group", group), candidates.withColumn("group", group)
    blocks = (
        candidates.groupBy("group")
        .agg(F.ceil(F.count(F.lit(1)) / CANDIDATE_BLOCK).alias("candidate_blocks"))
        .join(asked.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / ANCHOR_BLOCK).alias("anchor_blocks")), "group")
    )
    blocks = stored(blocks, "search-blocks")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    keys = ["group", "ab", "cb"]
    a = asked.join(blocks, "group").select("group", place("anchor_blocks").alias("ab"), each("candidate_blocks").alias("cb"), "vec_id", "label", "vector", "windows")
    c = candidates.join(blocks, "group").select("group", each("anchor_blocks").alias("ab"), place("candidate_blocks").alias("cb"), "vec_id", "label", "vector")

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(anchors) and len(rows):
            width = max(max(len(v) for v in t["vector"]) for t in (anchors, rows))
            lists = SortedLists(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
            labels = rows["label"].to_numpy()
            asked_for = zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], width), anchors["windows"].to_pylist())
            for own, label, vector, windows in asked_for:
                allowed = (lists.ids != own) & ((labels == label) == same_label)
                results = lists.first_in_windows(vector, allowed, [(w["low"], w["high"]) for w in windows], k)
                for window, (ids, scores) in zip(windows, results):
                    for column, values in zip(found, (np.full(len(ids), own), np.full(len(ids), window["tag"]), ids, scores)):
                        column.append(values)
        return pa.table([np.concatenate(column) for column in found], names=["query_id", "tag", "vec_id", "score"])

    best = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    met = a.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInArrow(meet, "query_id long, tag long, vec_id long, score long")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _one_per_id(table: DataFrame) -> DataFrame:
    usable = table.where("vec_id is not null and label is not null and vector is not null")
    row = F.min(F.struct("label", "vector")).alias("row")
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives that aren't suspiciously close.

    Both tables are (vec_id, label, vector of integers). A row's score is its inner product
    with the anchor; equal scores go to the smaller vec_id. An anchor's positives are its first
    ``positives`` rows of the same label. A negative has another label and scores between
    ``least_percent`` and ``most_percent`` of the positive's score, so there is none for a
    positive below zero. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; where fewer rows qualify, all are returned. Rows without an id or a label
    take no part. Of rows with the same id the one with the smallest label, then vector, counts.
    """
    anchors, rows = _one_per_id(anchors), _one_per_id(rows)
    low, high = (F.lit(end).cast("long") for end in _ANY_SCORE)
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("tag"), low.alias("low"), high.alias("high")))
    found = _search(anchors.withColumn("windows", anywhere), rows, positives, same_label=True)
    found = stored(found.select("query_id", F.col("vec_id").alias("tag"), F.col("score").alias("positive_score")), "positives")

    # Whole scores from the least share, rounded up, to the largest, rounded down.
    low, high = F.expr(f"(positive_score * {least_percent} + 99) div 100"), F.expr(f"(positive_score * {most_percent}) div 100")
    window = F.struct("tag", low.alias("low"), high.alias("high"))
    windows = found.where("positive_score >= 0").groupBy(F.col("query_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    return (
        _search(anchors.join(windows, "vec_id"), rows, negatives, same_label=False)
        .join(found, ["query_id", "tag"])
        .select(
            F.col("query_id").alias("anchor_id"),
            F.col("tag").alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
