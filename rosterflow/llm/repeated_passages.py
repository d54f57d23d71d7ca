"""Removal of long passages that occurred before, byte by byte, with a family of sorted suffix indexes.

A passage repeats where a string of ``LENGTH`` bytes has an earlier start. Indexing every
suffix would take many times the text, so only *anchors* are indexed: in each window of
``LENGTH`` bytes, the position whose next ``PREFIX`` bytes hash lowest. Equal windows choose
equal anchors, so nothing is missed. Neighbouring windows mostly share their anchor and are
indexed as one suffix entry, sorted by the hash of its prefix.

New batches are scanned in one merge with the existing levels of the index. An entry whose
whole content came before is a repeat. Where only the prefix came before, the few windows
around it are compared one by one. Levels of equal size are merged, so n batches leave about
log n levels. A whole table is added in batches that double the index, so all its scans
together read less than twice the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import words as W
from rosterflow.session import release_shuffles, stored

LENGTH = 100
PREFIX = 32
# Bytes of a text taken at a time; places within them must fit the low bits of a hash.
_PLACE_BITS = 20
_PART = 1 << _PLACE_BITS

ENTRY_SCHEMA = "doc_id long, prefix long, content long, first long, last long"


def _sums(raw: np.ndarray) -> np.ndarray:
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * W.powers(_PART)[0][: len(raw)], out=total[1:])
    return total


def window_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on; ``raw`` has at most ``_PART`` bytes."""
    total = _sums(raw)
    n = max(0, len(raw) - size + 1)
    return W.mix((total[size : size + n] - total[:n]) * W.powers(_PART)[1][:n])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    n, have = len(values) - width + 1, 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:n], values[width - have : width - have + n])


def entries(raw: np.ndarray) -> np.ndarray:
    """Index entries of one text as columns prefix, content, first, last.

    ``first`` and ``last`` are the starts of the first and last window of an entry.
    """
    parts = []
    low = np.uint64(_PART - 1)
    for begin in range(0, len(raw) - LENGTH + 1, _PART - LENGTH + 1):
        part = raw[begin : begin + _PART]
        prefix = window_hashes(part, PREFIX)
        ranked = (prefix & ~low) | np.arange(len(prefix), dtype=np.uint64)
        anchor = (_sliding_least(ranked, LENGTH - PREFIX + 1) & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:] - 1, [len(anchor) - 1]])
        total, down = _sums(part), W.powers(_PART)[1]
        content = W.mix((total[last + LENGTH] - total[first]) * down[first] + (last - first).astype(np.uint64))
        parts.append(np.stack([prefix[anchor[first]].view(np.int64), content.view(np.int64), first + begin, last + begin]))
    return np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), np.int64)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def suffix_entries(documents: DataFrame) -> DataFrame:
    """The index entries of all ``documents`` (doc_id, text)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = W.text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for begin in range(0, len(ids), 256):
                end = min(begin + 256, len(ids))
                found = [entries(raw[bounds[i] : bounds[i + 1]]) for i in range(begin, end)]
                owner = np.repeat(ids[begin:end], [f.shape[1] for f in found])
                columns = [owner, *np.concatenate(found, axis=1)]
                names = ["doc_id", "prefix", "content", "first", "last"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return _texts(documents).where("doc_id is not null").mapInArrow(index, ENTRY_SCHEMA)


class PassageIndex:
    """Levels of sorted suffix entries that grow batch by batch."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.texts: DataFrame | None = None
        self.pending: tuple[int, DataFrame] | None = None
        self.batches = 0

    def _settle(self) -> None:
        """Store the last batch as a level of its own, and merge levels of equal size."""
        if self.pending is None:
            return
        rank, level = self.pending
        while self.levels and self.levels[-1][0] == rank:
            level = level.union(self.levels.pop()[1])
            rank += 1
        self.levels.append((rank, stored(level.repartition("prefix").sortWithinPartitions("prefix"), "suffix-level")))
        self.pending = None
        release_shuffles(level.sparkSession)

    def add(self, documents: DataFrame, rank: int = 0) -> DataFrame:
        """Index a batch and return its repeated stretches: doc_id, start, end (bytes, end exclusive).

        Earlier batches come before later ones, and within a batch smaller doc_ids first.
        doc_ids must be unique over all batches; the stretches may overlap. A batch of ``rank`` r
        is about 2^r times as large as the smallest ones, and becomes a level of that size.
        """
        self._settle()
        new = suffix_entries(documents).withColumn("batch", F.lit(self.batches))
        self.pending, self.batches = (rank, new), self.batches + 1
        texts = _texts(documents).withColumn("batch", F.lit(self.batches - 1))
        self.texts = texts if self.texts is None else self.texts.union(texts)
        everything = new
        for _, level in self.levels:
            everything = everything.union(level)
        alike = Window.partitionBy("prefix").orderBy("content", "batch", "doc_id", "first")
        merged = everything.select(
            "*",
            F.lag("content").over(alike).alias("before"),
            F.min("content").over(Window.partitionBy("prefix")).alias("least"),
            F.max("content").over(Window.partitionBy("prefix")).alias("most"),
            F.max("batch").over(Window.partitionBy("prefix")).alias("latest"),
        )
        # What earlier batches share among themselves was found when they were added.
        merged = merged.where(F.col("latest") == self.batches - 1)
        repeat = F.coalesce(F.col("before") == F.col("content"), F.lit(False))
        found = stored(
            merged.where(repeat | (F.col("least") != F.col("most"))).select("batch", "doc_id", "first", "last", repeat.alias("repeat")),
            "suffix-matches",
        )
        release_shuffles(documents.sparkSession)
        whole = found.where("repeat").select("batch", "doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
        partly = self._compare_windows(found.where("not repeat"))
        repeats = stored(whole.union(partly).where(F.col("batch") == self.batches - 1).drop("batch"), "repeats")
        release_shuffles(documents.sparkSession)
        return repeats

    def _compare_windows(self, found: DataFrame) -> DataFrame:
        """Repeats among the single windows of entries that only share their prefix with earlier ones."""

        def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw, bounds = W.text_bytes(batch.column(2))
                spans = batch.column(3)
                for i in range(len(batch)):
                    text = raw[bounds[i] : bounds[i + 1]]
                    first, last = (spans[i].values.field(k).to_numpy() for k in range(2))
                    value = [window_hashes(text[a : b + LENGTH], LENGTH) for a, b in zip(first, last)]
                    start = [np.arange(a, b + 1) for a, b in zip(first, last)]
                    n = sum(map(len, start))
                    columns = [
                        pa.array(np.full(n, batch.column(0)[i].as_py()), pa.int32()),
                        pa.array(np.full(n, batch.column(1)[i].as_py()), pa.int64()),
                        pa.array(np.concatenate(value).view(np.int64)),
                        pa.array(np.concatenate(start), pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["batch", "doc_id", "hash", "start"])

        spans = found.groupBy("batch", "doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        rows = self.texts.join(spans, ["batch", "doc_id"]).select("batch", "doc_id", "text", "spans")
        windows = rows.mapInArrow(hashes, "batch int, doc_id long, hash long, start long")
        order = Window.partitionBy("hash").orderBy("batch", "doc_id", "start")
        again = windows.withColumn("nth", F.row_number().over(order)).where("nth > 1")
        return again.select("batch", "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def remove_stretches(documents: DataFrame, stretches: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without the given byte stretches.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the
    remaining bytes. They are binary, as a cut may fall inside a character.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = W.text_bytes(batch.column(1))
            for begin in range(0, len(batch), 1024):
                rows = range(begin, min(begin + 1024, len(batch)))
                out = [_without(raw[bounds[i] : bounds[i + 1]], batch.column(2)[i]) for i in rows]
                counts = [pa.array([o[k] for o in out], pa.int64()) for k in range(3)]
                columns = [batch.column(0).slice(begin, len(out)), *counts, pa.array([o[3] for o in out], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = _texts(documents).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(raw: np.ndarray, spans: pa.ListScalar) -> tuple[int, int, int, bytes]:
    if not spans.is_valid:
        return len(raw), 0, 0, raw.tobytes()
    start, end = (spans.values.field(k).to_numpy() for k in range(2))
    depth = np.zeros(len(raw) + 1, np.int32)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    gone = np.cumsum(depth)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(raw), int(gone.sum()), runs, raw[~gone].tobytes()


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """All documents without the passages of ``LENGTH`` or more bytes that start earlier.

    The table is added to a new ``PassageIndex`` in three ranges of doc_id: two quarters, which
    merge into one level, and the other half. See ``remove_stretches`` for the columns. Matches
    never cross documents. Null texts are empty; shorter texts stay whole. Rows without a
    doc_id are neither searched nor cut.
    """
    rows, key = _texts(documents), F.col("doc_id")
    quarter, half = rows.agg(F.percentile_approx("doc_id", [0.25, 0.5])).first()[0] or (0, 0)
    index = PassageIndex()
    found = index.add(rows.where(key <= quarter))
    found = found.union(index.add(rows.where((key > quarter) & (key <= half))))
    found = found.union(index.add(rows.where(key > half), rank=1))
    return remove_stretches(documents, found)
