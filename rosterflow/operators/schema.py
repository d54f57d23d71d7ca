"""Header-level checks of landing files against the registered nine-column schema, and a
scan that binds fields by header name so new columns are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.joins import attach_lookup
from rosterflow.schemas import FEED_FIELDS
from rosterflow.sources.landing import CSV_OPTIONS, field_count, file_lines


def _registered():
    return F.array(*[F.lit(c) for c in FEED_FIELDS])


def schema_drift(headers: DataFrame) -> DataFrame:
    """Per file: header names ``added`` (not registered), ``missing`` (registered, absent) and
    ``moved`` (in both, at another position). ``headers``: ``file_path``, ``names``."""
    reg = _registered()
    names = F.col("names")
    moved = F.filter(
        reg, lambda x: F.array_contains(names, x) & (F.array_position(names, x) != F.array_position(reg, x))
    )
    per_file = headers.select(
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.array_except(names, reg).alias("added"),
        F.array_except(reg, names).alias("missing"),
        moved.alias("moved"),
    )
    changes = [
        F.transform(kind, lambda name: F.struct(name.alias("column_name"), F.lit(kind).alias("change")))
        for kind in ("added", "missing", "moved")
    ]
    return per_file.select("file_name", F.inline(F.concat(*changes)))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty record lines whose field count differs from their header's.

    ``lines``: ``file_path``, ``line_number``, ``line`` (as ``file_lines`` gives them).
    """
    expected = lines.where(F.col("line_number") == 1).select(
        "file_path", field_count(F.col("line")).cast("int").alias("expected")
    )
    records = lines.where((F.col("line_number") > 1) & (F.col("line") != "")).withColumn(
        "fields", field_count(F.col("line")).cast("int")
    )
    return (
        attach_lookup(records, expected, ["file_path"], how="inner")
        .where(F.col("fields") != F.col("expected"))
        .select("file_path", "line_number", "fields", "expected", "line")
    )


def evolve_schema(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """Records bound to columns by header name (trimmed, lower-cased) instead of position.

    Output: the nine registered columns, then every other header name in order of first
    appearance over files sorted by path, then ``file_path``; all strings. Files lacking a
    column give NULL there; fields beyond a file's header are dropped.
    """
    lines = file_lines(spark, paths, root)
    headers = lines.where(F.col("line_number") == 1).select(
        "file_path",
        F.transform(F.split("line", ","), lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", ""))).alias("header"),
    )
    # The output schema depends on the headers present: gather the distinct header names
    # with their first appearance (a small aggregate, one row per name) to build it.
    seen = (
        headers.select("file_path", F.posexplode("header").alias("pos", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("file_path", "pos")).alias("first"), F.max("pos").alias("max_pos"))
        .collect()
    )
    ordered = sorted(seen, key=lambda r: (r["first"]["file_path"], r["first"]["pos"]))
    extra = [r["name"] for r in ordered if r["name"] not in FEED_FIELDS]
    width = max([r["max_pos"] for r in seen], default=0) + 1
    wide_schema = ", ".join(f"c{i} string" for i in range(width))
    records = lines.where((F.col("line_number") > 1) & (F.col("line") != ""))
    records = attach_lookup(records, headers, ["file_path"], how="inner")
    parsed = records.withColumn("f", F.from_csv(F.col("line"), wide_schema, CSV_OPTIONS))
    fields = F.array(*[F.col(f"f.c{i}") for i in range(width)])
    out = []
    for name in FEED_FIELDS + extra:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        out.append(F.when(idx > 0, F.try_element_at(fields, idx)).cast("string").alias(name))
    return parsed.select(*out, "file_path")
