"""Packing tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how pieces are combined, and it has one entry per
length however large the corpus is. All patterns of up to three pieces that fill a sequence
exactly are enumerated, non-negative least squares fits how often each is repeated, and the
counts are rounded. What the rounded patterns leave over is packed by best fit, longest first.
Spark then deals the pieces of each length to their places in the plan.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.text_encoder import encoder
from rosterflow.session import stored

# Steps of the least-squares fit; whatever it misses is left to the best-fit packing.
_STEPS = 600
# Shares of the fitted repeats that are tried. With few pieces rounding errs much, and leaving more
# to the best-fit packing can save a sequence.
_SHARES = (1.0, 0.9, 0.75, 0.5)
# Ranks of pieces within a length take fewer bits than this.
_RANK_BITS = 48


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of ``documents`` (doc_id, text), cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before the piece), length and
    ids (little-endian unsigned 32-bit integers). Every document ends with ``end_id``; a null
    text counts as empty. Only documents that are too long are cut, and then all pieces but
    the first are full. Repeated rows and rows without an id are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encoder(tokenizer).encode(batch.column(1))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(batch)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # The first piece takes what full ones leave over.
            ends = sizes[doc] - capacity * (pieces[doc] - 1 - number)
            starts = np.maximum(ends - capacity, 0)
            cuts = np.append(bounds[doc] + starts, len(ids)).astype(np.int64) * 4
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
            columns = [batch.column(0).take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(starts), pa.array(ends - starts), data.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def exact_patterns(capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with one to three pieces, as rows of lengths; 0 stands for no piece."""
    low, middle = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1))
    low, middle = low.ravel(), middle.ravel()
    high = capacity - low - middle
    fits = (low <= middle) & (middle <= high) & ((low > 0) | (middle >= 0))
    return np.stack([low[fits], middle[fits], high[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that it uses up ``counts`` best: non-negative least squares.

    Accelerated projected gradient steps; lengths without a piece are held at zero by the fit.
    """
    scale = max(float(counts.max()), 1.0)
    wanted = counts / scale
    usable = ((counts[patterns] > 0) | (patterns == 0)).all(axis=1)
    used = patterns[usable]
    repeats = np.zeros(len(patterns))
    if not len(used):
        return repeats
    flat = used.ravel()
    # No eigenvalue of the normal equations exceeds the product of the largest row and column sums.
    step = 1 / (3.0 * np.bincount(flat, minlength=len(counts))[1:].max())
    x = ahead = np.zeros(len(used))
    momentum = 1.0
    for _ in range(_STEPS):
        error = np.bincount(flat, np.repeat(ahead, 3), len(counts)) - wanted
        error[0] = 0.0
        new = np.maximum(ahead - step * error[used].sum(axis=1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    repeats[usable] = x * scale
    return repeats


@dataclass
class Pattern:
    """Sequences with the same pieces: ``pieces`` maps each length to its number in one sequence."""

    pieces: dict[int, int]
    repeats: int


def _rounded(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> list[Pattern]:
    """Whole repeats whose running sum follows that of ``repeats``, as far as ``left`` has the pieces; it is lowered."""
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    chosen = []
    for k in np.flatnonzero(whole).tolist():
        pieces: dict[int, int] = {}
        for length in patterns[k].tolist():
            if length:
                pieces[length] = pieces.get(length, 0) + 1
        n = min(int(whole[k]), *(int(left[length]) // times for length, times in pieces.items()))
        if n:
            chosen.append(Pattern(pieces, n))
            for length, times in pieces.items():
                left[length] -= n * times
    return chosen


def _best_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit packing of the pieces in ``left``, longest first; equal sequences are handled together."""
    # Sequences by free room; the rooms that occur are also kept in order.
    open_by_room: dict[int, list[Pattern]] = {capacity: []}
    rooms = [capacity]

    def place(pattern: Pattern, room: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        open_by_room[room].append(pattern)

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = rooms[bisect_left(rooms, length)]
            waiting = open_by_room[room]
            fitting = room // length
            old = waiting.pop() if waiting else Pattern({}, count)
            # As many sequences as the pieces fill up, or one that takes the rest.
            times, n = (fitting, min(old.repeats, count // fitting)) if count >= fitting else (count, 1)
            if old.pieces and n < old.repeats:
                waiting.append(Pattern(old.pieces, old.repeats - n))
            if not waiting and room != capacity:
                rooms.remove(room)
                del open_by_room[room]
            place(Pattern({**old.pieces, length: times}, n), room - times * length)
            count -= n * times
    return [p for patterns in open_by_room.values() for p in patterns]


def plan(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that hold exactly ``counts[n]`` pieces of each length n from 1 to ``capacity``."""
    patterns = exact_patterns(capacity)
    repeats = fit_repeats(patterns, counts)
    tried = []
    for share in _SHARES:
        left = counts.astype(np.int64).copy()
        chosen = _rounded(patterns, share * repeats, left)
        tried.append(chosen + _best_fit(left, capacity))
    return min(tried, key=lambda chosen: sum(p.repeats for p in chosen))


@dataclass
class Places:
    """The plan as a lookup: for each length, runs of ranks and the sequences they go to."""

    run: np.ndarray  # length << _RANK_BITS | first rank, ascending
    sequence: np.ndarray
    offset: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, patterns: list[Pattern]) -> Places:
        ranks: dict[int, int] = {}
        rows, sequence = [], 0
        for pattern in patterns:
            offset = 0
            for length, times in pattern.pieces.items():
                rank = ranks.get(length, 0)
                rows.append((length << _RANK_BITS | rank, sequence, offset, times))
                ranks[length] = rank + times * pattern.repeats
                offset += length * times
            sequence += pattern.repeats
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with the given lengths and ranks."""
        key = (length << _RANK_BITS) | rank
        run = np.searchsorted(self.run, key, "right") - 1
        nth, slot = np.divmod(key - self.run[run], self.times[run])
        return self.sequence[run] + nth, self.offset[run] + slot * length


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (length from 1 to ``capacity``, and any other columns) with their ``sequence_id`` and ``offset``.

    The pieces of a sequence lie side by side from offset 0. The rows are written to the shared
    scratch folder once, so pass only the columns to keep; columns named like the two new ones
    are replaced. Pieces of one length are numbered within each written part and moved up by
    those of earlier parts, so no task ever holds all pieces of a common length.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("at")), "pieces"
    ).withColumn("part", F.shiftright("at", 33))
    sizes = stored(rows.groupBy("length", "part").count(), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    places = Places.of(plan(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    ranked = rows.withColumn("nth", nth).join(before, ["length", "part"]).select("row", "length", (F.col("before") + F.col("nth")).alias("rank"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)], names=["row", "sequence_id", "offset"])

    kind = ranked.select("row", F.col("rank").alias("sequence_id"), F.col("rank").alias("offset")).schema
    return ranked.mapInArrow(deal, kind).select("row.*", "sequence_id", "offset")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence of ``packed`` (sequence_id, offset, ids), joined: sequence_id, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda joined, p: F.concat(joined, p["ids"])).alias("ids"))
