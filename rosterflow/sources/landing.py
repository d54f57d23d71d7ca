"""Landing-folder sources: roster CSV files as records, headers, lines and checksums.

Files are read as lines with Spark's splittable text source, so a large file is read by many
tasks, and each line is then parsed with the fixed nine-string schema. Reading lines rather
than CSV keeps every record: the CSV source drops lines of spaces only and takes the first
line that isn't blank for the header.

``file_path`` is reported without scheme or URL encoding, relative to ``root`` when given
(so ``<root>/landing/inbound/x.csv`` is reported as ``/landing/inbound/x.csv``). Spark's file
sources skip names that start with ``_`` or ``.``, which mark files still being written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators.joins import attach_lookup
from rosterflow.schemas import FEED_FIELDS, RAW_SCHEMA_DDL

# How files are cut into lines; a carriage return before the line feed is removed later.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# How a line is cut into fields: RFC-4180 quoting with a doubled quote as escape, spaces kept,
# blank and quoted-empty fields NULL, short rows padded and long rows cut.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")


def plain_path(uri: Column, root: str | None = None, encoded: bool = True) -> Column:
    """A file URI as a plain path: URL-decoded (when ``encoded``), no scheme, relative to
    ``root`` when given. ``_metadata.file_path`` is URL-encoded; ``binaryFile`` paths are not."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))) if encoded else uri
    path = _strip_scheme(decoded)
    if root:
        prefix = _strip_root(root)
        path = F.when(path.startswith(prefix + "/"), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return path


def _strip_root(root: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "", root).rstrip("/")


def _line(value: Column) -> Column:
    """A text row without the carriage return of a ``\\r\\n`` line end."""
    return F.regexp_replace(value, r"\r\z", "")


def _pick(headers: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps only the first line of each file, or all but the first.

    A task reads its splits one after the other, so a header is the first row of a split that
    starts at byte 0.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if len(batch) == 0:
                continue
            paths, starts = batch.column("file_path"), batch.column("start").to_numpy()
            other = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False) | (starts[1:] != starts[:-1])
            first = np.concatenate([[(paths[0].as_py(), starts[0]) != before], other]) & (starts == 0)
            before = (paths[-1].as_py(), starts[-1])
            yield batch.filter(pa.array(first if headers else ~first))

    return pick


def _text_lines(text: DataFrame) -> DataFrame:
    return text.select(
        _line(F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
    )


def parse_records(text: DataFrame, root: str | None = None) -> DataFrame:
    """Records of a batch or streaming text source: nine strings, ``file_path``, ``arrival_time``.

    Each file's first line is skipped whatever it says; every further non-empty line is a record.
    """
    lines = _text_lines(text)
    lines = lines.mapInArrow(_pick(headers=False), lines.schema).where(F.col("line") != "")
    parsed = lines.withColumn("fields", F.from_csv("line", RAW_SCHEMA_DDL, CSV_OPTIONS))
    values = {c: F.nullif(F.col(f"fields.{c}"), F.lit("")) for c in FEED_FIELDS}
    # The parser gives nothing for a line of white space, which is a record with one field.
    values[FEED_FIELDS[0]] = F.when(F.col("line").rlike(r"\A\s+\z"), F.col("line")).otherwise(values[FEED_FIELDS[0]])
    return parsed.select(
        *[value.alias(c) for c, value in values.items()], plain_path(F.col("file_path"), root).alias("file_path"), "arrival_time"
    )


def csv_scan(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Records of the given CSV files (or folder), nine strings plus ``file_path``."""
    return parse_records(spark.read.options(**TEXT_OPTIONS).text(paths), root).drop("arrival_time")


def file_manifest(
    spark: SparkSession, paths: str | list[str], root: str | None = None, with_uri: bool = False
) -> DataFrame:
    """One row per file: path, name and the lower-case hex MD5 of its bytes (hashed on the
    executors). ``with_uri`` adds the file's full ``uri`` for reading it later."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    # Spark lists files without bytes but gives no row for them.
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")
    listed = listed.select(F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("uri"))
    with_bytes = files.select(_strip_scheme(F.col("path")).alias("plain"))
    empty = listed.withColumn("plain", _strip_scheme(F.col("uri"))).join(with_bytes, "plain", "left_anti")
    hashed = files.select(F.col("path").alias("uri"), F.md5("content").alias("checksum"))
    hashed = hashed.unionByName(empty.select("uri", F.md5(F.lit(b"")).alias("checksum")))
    path = plain_path(F.col("uri"), root, encoded=False)
    columns = [path.alias("file_path"), F.substring_index(path, "/", -1).alias("file_name"), "checksum"]
    return hashed.select(*columns, *(["uri"] if with_uri else []))


def file_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Every line of every file: ``file_path``, 1-based ``line_number``, ``line`` without its
    line end (``\n`` or ``\r\n``).

    Read with the splittable text source, so a large file is spread over many tasks (no
    per-file size limit). A line's number is its split's offset within the file (lines in
    earlier splits, from a small per-split count) plus its position within the split, which
    ``monotonically_increasing_id`` gives as consecutive ids in read order.
    """
    raw = spark.read.options(**TEXT_OPTIONS).text(paths).select(
        plain_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        _line(F.col("value")).alias("line"),
    )
    splits = raw.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    lines = attach_lookup(raw, splits, ["file_path", "_block"], how="inner")
    number = F.col("_offset") + F.col("_id") - F.col("_first") + F.lit(1)
    return lines.select("file_path", number.cast("int").alias("line_number"), "line")


def field_count(line: Column) -> Column:
    """Fields of a line; commas after an opening quote count only once the quote has closed."""
    return F.size(F.split(F.regexp_replace(line, r'"[^"]*("|\z)', ""), ","))


def header_names(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Each file's header: ``file_path`` and ``names`` (trimmed, lower-cased)."""
    lines = _text_lines(spark.read.options(**TEXT_OPTIONS).text(paths)).where(F.col("start") == 0)
    names = F.transform(F.split("line", ","), lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", "")))
    headers = lines.mapInArrow(_pick(headers=True), lines.schema)
    return headers.select(plain_path(F.col("file_path"), root).alias("file_path"), names.alias("names"))
