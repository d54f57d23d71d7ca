"""Roster files of clients whose systems export in different shapes.

A settings table has one row per client: ``client_id``, ``folder`` (of this client alone),
``delimiter`` (one character), ``has_header`` and ``fields`` (for each field of a line the feed
column it holds; other names are ignored). A new client needs a new row and no code.

Values in double quotes may hold delimiters, line ends and doubled quotes, so a file is read
by one task. Lines end with ``\\n``; in files with ``\\r\\n`` the last field must be quoted.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.joins import attach_lookup
from rosterflow.schemas import FEED_FIELDS
from rosterflow.session import stored
from rosterflow.sources.fs import path_exists
from rosterflow.sources.landing import CSV_OPTIONS, file_manifest, plain_path


def folder_of(path: Column) -> Column:
    """A file's path up to its last '/'."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def _source(uri: Column) -> Column:
    """A file's URI in one form: Spark lists local files as ``file:///`` but calls them ``file:/`` in their rows."""
    return F.replace(uri, F.lit(":///"), F.lit(":/"))


def with_shape(files: DataFrame, settings: DataFrame, root: str | None = None) -> DataFrame:
    """``files`` (with file_path) that lie in a client's folder, with the shape that its settings name."""
    folder = F.regexp_replace(plain_path(F.col("folder"), root, encoded=False), r"/+\z", "")
    shapes = settings.select(folder.alias("_folder"), "delimiter", "has_header", "fields")
    return attach_lookup(files.withColumn("_folder", folder_of(F.col("file_path"))), shapes, ["_folder"], how="inner").drop("_folder")


def client_manifest(spark: SparkSession, settings: DataFrame, root: str | None = None) -> DataFrame | None:
    """Path, name, checksum and uri of every file in the clients' folders; None if no folder exists yet."""
    folders = [r["folder"] for r in settings.select("folder").distinct().collect() if path_exists(spark, r["folder"])]
    return file_manifest(spark, folders, root, with_uri=True) if folders else None


def read_client_files(spark: SparkSession, files: DataFrame, settings: DataFrame, root: str | None = None) -> DataFrame | None:
    """Records of ``files`` (file_path, uri) as nine strings and file_path, each read in its client's shape.

    Values come back as they were, but for empty ones, which are NULL like columns that a client
    doesn't send. Returns None if no file lies in a client's folder.
    """
    uris = defaultdict(list)
    width = 1
    for f in with_shape(files, settings, root).select("uri", "delimiter", "has_header", F.size("fields").alias("width")).collect():
        uris[f["delimiter"], f["has_header"]].append(f["uri"])
        width = max(width, f["width"])
    names = [f"field_{i}" for i in range(width)]
    lines = None
    for (delimiter, has_header), paths in uris.items():
        options = {**CSV_OPTIONS, "sep": delimiter, "header": has_header, "multiLine": True, "lineSep": "\n"}
        part = spark.read.schema(", ".join(f"{n} string" for n in names)).options(**options).csv(paths)
        part = part.select(F.array(*names).alias("values"), _source(F.col("_metadata.file_path")).alias("source"))
        lines = part if lines is None else lines.union(part)
    if lines is None:
        return None
    # Paths and shapes are worked out once per file, not for each of its rows.
    sources = spark.createDataFrame([(source,) for source in lines.inputFiles()], "source string")
    sources = with_shape(sources.withColumn("file_path", plain_path(F.col("source"), root)), settings, root)
    places = F.array(*[(F.array_position("fields", F.lit(c)) - 1).cast("int") for c in FEED_FIELDS])
    sources = stored(sources.select(_source(F.col("source")).alias("source"), "file_path", places.alias("places")), "client-sources")
    held = [F.nullif(F.get("values", F.get("places", F.lit(i))), F.lit("")).alias(c) for i, c in enumerate(FEED_FIELDS)]
    return attach_lookup(lines, sources, ["source"], how="inner").select(*held, "file_path")
