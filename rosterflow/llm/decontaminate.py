"""Removal of benchmark passages from training documents.

Every run of ``WIDTH`` consecutive words of a benchmark item is a window; an item with fewer
words is one window. The windows' hashes are broadcast, training texts are scanned in one
pass, and each hash hit is verified word by word. The benchmark is taken in blocks of bounded
size, one scan each, so what is broadcast never grows with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.llm import words as W
from rosterflow.session import stored

WIDTH = 10
# Benchmark text that is broadcast at a time.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 20

_SPANS = T.ArrayType(T.ArrayType(T.LongType()))
_ITEMS = T.ArrayType(T.StringType())


def spelling(raw: np.ndarray, found: W.Words, first: int, size: int) -> bytes:
    """``size`` words from word ``first`` on, lower-cased and joined by spaces."""
    return b" ".join(W.LOWER[raw[found.start[k] : found.end[k]]].tobytes() for k in range(first, first + size))


class WindowSet:
    """The windows of some benchmark items, looked up by the hash of their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int) -> None:
        self.width = width
        self.by_size: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        raw, bounds = W.text_bytes(pa.array([text for _, text in items], pa.string()))
        found = W.hash_words(raw, bounds)
        counts = np.diff(found.first)
        for size in sorted({min(width, int(n)) for n in counts if n}):
            hashes, whole = W.windows(found, size)
            known = self.by_size.setdefault(size, {})
            for i in np.flatnonzero(np.minimum(counts, width) == size):
                for k in range(found.first[i], found.first[i + 1] - size + 1):
                    names = known.setdefault(int(hashes[k]), {}).setdefault(spelling(raw, found, k, size), set())
                    if items[i][0] is not None:
                        names.add(items[i][0])

    def hits(self, raw: np.ndarray, found: W.Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every verified window in ``raw``, in order of size and place."""
        for size, known in self.by_size.items():
            values = np.sort(np.fromiter(known, np.uint64, len(known)))
            coarse = np.zeros(1 << _FILTER_BITS, bool)
            coarse[values >> np.uint64(64 - _FILTER_BITS)] = True
            hashes, whole = W.windows(found, size)
            maybe = np.flatnonzero(coarse[hashes >> np.uint64(64 - _FILTER_BITS)] & whole)
            at = np.minimum(np.searchsorted(values, hashes[maybe]), len(values) - 1)
            for k in maybe[values[at] == hashes[maybe]].tolist():
                names = known[int(hashes[k])].get(spelling(raw, found, k, size))
                if names is not None:
                    yield k, k + size, names


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans with overlapping and touching ones made one."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def _scan(known: Broadcast):
    """Adds the hits of one benchmark block to the text's ``hit_spans`` and ``hit_items``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: WindowSet = known.value
        for batch in batches:
            names = batch.schema.names
            raw, bounds = W.text_bytes(batch.column(names.index("text")))
            for first, last in W.blocks(bounds):
                part = raw[bounds[first] : bounds[last]]
                found = W.hash_words(part, bounds[first : last + 1] - bounds[first])
                new = batch.slice(first, last - first)
                spans = new.column(names.index("hit_spans")).to_pylist()
                items = new.column(names.index("hit_items")).to_pylist()
                for k, end, hit in windows.hits(part, found):
                    doc = int(np.searchsorted(found.first, k, "right")) - 1
                    at = int(found.first[doc])
                    spans[doc].append([k - at, end - at])
                    items[doc].extend(hit)
                columns = dict(zip(names, new.columns)) | {
                    "n_words": pa.array(np.diff(found.first), pa.int64()),
                    "hit_spans": pa.array([_joined(s) for s in spans], pa.list_(pa.list_(pa.int64()))),
                    "hit_items": pa.array([sorted(set(i)) for i in items], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return scan


def find_passages(
    documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``documents`` (with a ``text``) plus what they share with ``benchmark`` (item_id, text).

    Adds ``n_words``, ``hit_spans`` (word ranges [first, end) inside benchmark windows, merged
    and in order) and ``hit_items`` (ids of the items hit, as sorted strings); columns of these
    names are replaced. Null and empty texts have no words and hit nothing; an item without
    words is ignored; equal items all count. The words of an item without an id are hit like any
    others, only ``hit_items`` can't name it. Every row is judged on its own, so repeated rows
    and null keys are kept as they are.
    """
    spark = documents.sparkSession
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    added = {"n_words": F.lit(0).cast("long"), "hit_spans": F.lit(None).cast(_SPANS), "hit_items": F.lit(None).cast(_ITEMS)}
    state = documents.drop(*added).withColumns(added | {"hit_spans": F.array().cast(_SPANS), "hit_items": F.array().cast(_ITEMS)})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])
    for k in range(blocks):
        items = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        windows = WindowSet([(r["item_id"], r["text"]) for r in items], width)
        state = (state if k == 0 else stored(state, "decontaminate")).mapInArrow(_scan(spark.sparkContext.broadcast(windows)), schema)
    return state


def without_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return find_passages(rows, benchmark, width).where(F.size("hit_spans") == 0).select("document.*")


def without_passages(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """All documents, with the words inside benchmark windows cut out of their texts.

    A cut runs from the first hit word to the last; the text around it stays as it is.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts = batch.column(names.index("text"))
            spans = batch.column(names.index("hit_spans")).to_pylist()
            kept = []
            for i, ranges in enumerate(spans):
                if not ranges:
                    kept.append(texts[i].as_py())
                    continue
                raw, bounds = W.text_bytes(texts.slice(i, 1))
                found, at, parts = W.hash_words(raw, bounds), 0, []
                for first, end in ranges:
                    parts.append(raw[at : found.start[first]].tobytes())
                    at = int(found.end[end - 1])
                kept.append(b"".join([*parts, raw[at:].tobytes()]).decode())
            columns = dict(zip(names, batch.columns)) | {"text": pa.array(kept, pa.string())}
            del columns["hit_spans"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    found = find_passages(documents, benchmark, width).select(*documents.columns, "hit_spans")
    return found.mapInArrow(cut, T.StructType([f for f in found.schema if f.name != "hit_spans"]))
