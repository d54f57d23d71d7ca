"""Token ids of documents in compact binary files.

A file row holds the ids of some consecutive documents as *patched frame-of-reference*
blocks. Each block of ``BLOCK`` ids subtracts its minimum and packs the differences at a bit
width that fits most of them; the few that don't fit are listed apart with their places. An
index gives the byte at which each block starts, so any id can be read without unpacking what
comes before it.

Layout of ``data`` (little-endian): ``u32`` number of ids, ``u32`` number of blocks, a
``u32`` start per block, then the blocks. A block is ``u32`` minimum, ``u8`` width, ``u8``
unused, ``u16`` exceptions, ``width`` 64-bit words per 64 ids, then a ``u16`` place and a
``u32`` difference for each exception.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.text_encoder import encoder
from rosterflow.session import stored

# Ids in a block; a multiple of 64.
BLOCK = 512
# Share of a block's ids that its bit width must fit.
FITTING = 0.95
# Ids after which a file row ends; a longer document gets a row of its own.
ROW_IDS = 1 << 18
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])

FILE_SCHEMA = "part string, row int, n_ids long, doc_ids array<long>, n_tokens array<long>, data binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as patched frame-of-reference blocks with their index."""
    ids = np.ascontiguousarray(ids, np.uint32)
    n_blocks = -(-len(ids) // BLOCK)
    # The last block is filled up with its last id, which costs no width.
    filled = np.concatenate([ids, np.full(n_blocks * BLOCK - len(ids), ids[-1] if len(ids) else 0, np.uint32)])
    grid = filled.reshape(n_blocks, BLOCK)
    least = grid.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    rest = (grid - least[:, None]).astype(np.uint64)
    fitted = np.partition(rest, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1] if n_blocks else least
    widths = np.array([int(x).bit_length() for x in fitted], np.int64)
    parts: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        packed = _pack(rest[chosen], int(width))
        for k, words in zip(chosen.tolist(), packed):
            out = np.flatnonzero(rest[k] >> np.uint64(width))
            head = np.array([(least[k], width, 0, len(out))], _HEAD)
            apart = np.zeros(len(out), _EXCEPTION)
            apart["place"], apart["value"] = out, rest[k][out]
            parts[k] = head.tobytes() + words.tobytes() + apart.tobytes()
    starts = 8 + 4 * n_blocks + np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]]) if parts else []
    return np.array([len(ids), n_blocks, *starts], "<u4").tobytes() + b"".join(parts)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value; every 64 values of a row fill ``width`` words."""
    values = (values & np.uint64((1 << width) - 1)).reshape(len(values), -1, 64)
    words = np.zeros((*values.shape[:2], width + 1), "<u8")
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        words[:, :, word] |= values[:, :, i] << np.uint64(bit)
        if bit + width > 64:
            words[:, :, word + 1] |= values[:, :, i] >> np.uint64(64 - bit)
    return np.ascontiguousarray(words[:, :, :width]).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_pack`` packed, for several blocks at once."""
    words = words.reshape(len(words), BLOCK // 64, width)
    values = np.zeros((*words.shape[:2], 64), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        values[:, :, i] = words[:, :, word] >> np.uint64(bit)
        if bit + width > 64:
            values[:, :, i] |= words[:, :, word + 1] << np.uint64(64 - bit)
        values[:, :, i] &= mask
    return values.reshape(len(words), BLOCK)


def decode_ids(data: bytes) -> np.ndarray:
    """All ids of ``encode_ids``' result."""
    n_ids, n_blocks = np.frombuffer(data, "<u4", 2).tolist()
    starts = np.frombuffer(data, "<u4", n_blocks, 8).astype(np.int64)
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD)[:, 0] if n_blocks else np.zeros(0, _HEAD)
    grid = np.empty((n_blocks, BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        chosen = np.flatnonzero(heads["width"] == width)
        size = BLOCK // 8 * width
        packed = raw[(starts[chosen] + _HEAD.itemsize)[:, None] + np.arange(size)].copy().view("<u8")
        grid[chosen] = _unpack(packed.reshape(len(chosen), -1), width).astype(np.uint32)
    for k in np.flatnonzero(heads["exceptions"]).tolist():
        at = int(starts[k]) + _HEAD.itemsize + BLOCK // 8 * int(heads["width"][k])
        apart = np.frombuffer(data, _EXCEPTION, int(heads["exceptions"][k]), at)
        grid[k, apart["place"]] = apart["value"]
    return (grid + heads["least"][:, None]).reshape(-1)[:n_ids]


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with the number of ``tokens`` of each whole text in place of ``text``, stored; null counts as empty.

    ``tokenizer`` is a path as for ``write_token_files``; end ids are not counted.
    """
    at = documents.columns.index("text")
    schema = documents.withColumn("text", F.lit(0).cast("long")).withColumnRenamed("text", "tokens").schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array(encoder(tokenizer).count(columns[at]), pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return stored(documents.mapInArrow(count, schema), "token-counts")


def write_token_files(
    documents: DataFrame, tokenizer: str, end_id: int, order: Sequence[str] = ("doc_id",), name: str = "token-files"
) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text) in ascending ``order``; returns the stored rows.

    ``tokenizer`` is the path of a byte-level BPE definition that every executor can read.
    Each document, also a null or empty one, ends with ``end_id``. Files hold ranges of the
    order columns, so file order is document order; nulls come first, and rows that are equal
    in the order are neighbours in no fixed order. Without order columns the documents keep the
    order of the stored files they are read from, and their texts aren't moved. See the module's
    description for the format.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            parts = batch.column(2).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            for begin, stop in zip(cuts[:-1], cuts[1:]):
                docs, texts = (batch.column(k).slice(begin, stop - begin) for k in range(2))
                for packed in _packed_rows(docs, *encoder(tokenizer).encode(texts), end_id):
                    columns = [pa.array([parts[begin]], pa.string()), pa.array([row], pa.int32()), *packed]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "row", "n_ids", "doc_ids", "n_tokens", "data"])
                    row += 1

    places = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order)]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *places)
    part = F.lpad(F.spark_partition_id().cast("string"), 10, "0")
    if order:
        names = [f"_order{i}" for i in range(len(order))]
        rows = rows.repartitionByRange(*names).sortWithinPartitions(*names)
    else:
        part = F.concat(F.input_file_name(), F.lpad(F.input_file_block_start().cast("string"), 20, "0"), part)
    return stored(rows.select("doc_id", "text", part.alias("part")).mapInArrow(encode, FILE_SCHEMA), name)


def _packed_rows(docs: pa.Array, ids: np.ndarray, bounds: np.ndarray, end_id: int) -> Iterator[list[pa.Array]]:
    """File rows (n_ids, doc_ids, n_tokens, data) of some documents with their ids between ``bounds``."""
    ends = bounds[1:] + np.arange(1, len(bounds))
    ids = np.insert(ids, bounds[1:], end_id)
    first = 0
    while first < len(docs):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + ROW_IDS, "right")))
        yield [
            pa.array([ends[last - 1] - start], pa.int64()),
            pa.array([docs.slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
            pa.array([np.diff(ends[first:last], prepend=start)], pa.list_(pa.int64())),
            pa.array([encode_ids(ids[start : ends[last - 1]])], pa.binary()),
        ]
        first = last


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of ``write_token_files``' result, from the stored ids.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (checksum of the ids as little-endian unsigned 32-bit integers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, sizes, data in zip(*[batch.column(k) for k in range(4)]):
                raw = decode_ids(data.as_py()).astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy(zero_copy_only=False))
                begins = ends - sizes.values.to_numpy(zero_copy_only=False)
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(begins + start.as_py()), sizes.values, pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = stored(parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")), "token-parts")
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = files.select("part", "row", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("earlier"))
    starts = stored(rows.join(parts, "part").select("part", "row", (F.col("before") + F.col("earlier")).alias("start")), "token-rows")
    return (
        files.join(starts, ["part", "row"])
        .select("start", "doc_ids", "n_tokens", "data")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
