"""Ingest of roster files that every client exports in its own shape.

Works like the batch ingest, but finds and reads the files by the clients' stored settings (see
``sources.client_files``), validates them like the feed and keeps failing rows in quarantine.
Files whose name and checksum the ledger holds are skipped, so a repeated run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions import client_id_of
from rosterflow.operators.audit import count_files
from rosterflow.operators.quality import FeedSplit, split_feed
from rosterflow.operators.upsert import scd1_upsert
from rosterflow.plans import versioned
from rosterflow.plans.batch_ingest import BatchIngestResult, new_files
from rosterflow.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA_DDL, MEMBER_COLUMNS
from rosterflow.session import stored
from rosterflow.sources.client_files import client_manifest, read_client_files, with_shape


def configured_ingest(
    spark: SparkSession,
    settings: DataFrame,
    state_dir: str,
    base_members: DataFrame,
    run_time: dt.datetime,
    run_id: str,
    root: str | None = None,
) -> BatchIngestResult:
    """Merge the new files of all clients in ``settings`` into the member table under ``state_dir``.

    ``base_members`` is the table before the first run. Each run with new files writes a version of
    ``members``, ``quarantine`` and, last, ``ledger``, with a row for every file, also for one
    without records.
    """
    done = versioned.complete_versions(spark, f"{state_dir}/ledger")
    version = (done[-1] if done else 0) + 1
    # A run that failed before its ledger was written is repeated from the state before it.
    current = versioned.read_latest(spark, f"{state_dir}/members", below=version)
    members = (current if current is not None else base_members).select(*MEMBER_COLUMNS)
    nothing = BatchIngestResult(members, spark.createDataFrame([], LEDGER_SCHEMA_DDL), None)

    found = client_manifest(spark, settings, root)
    if found is None:
        return nothing
    manifest = stored(with_shape(found, settings, root).select(*found.columns), "manifest")
    fresh = new_files(manifest, versioned.read_all(spark, f"{state_dir}/ledger", LEDGER_SCHEMA_DDL))
    records = read_client_files(spark, manifest.join(fresh.select("file_path"), "file_path", "left_semi"), settings, root)
    if records is None:
        return nothing

    # Validated once; the quarantine, the members and the counts read the stored result.
    tagged = stored(split_feed(records, run_time).tagged, "client-records")
    split = FeedSplit(tagged, tagged)
    counts = count_files(split.tagged, run_time, run_id).select("file_path", "total_rows", "valid_count", "invalid_count")
    audited = fresh.join(counts, "file_path", "left").select(
        client_id_of("file_name").alias("client_id"),
        "file_name",
        "checksum",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_rows", "valid_count", "invalid_count")],
        F.lit(run_time).cast("timestamp").alias("ingestion_time"),
        F.lit(run_id).alias("run_id"),
    )
    versioned.write_version(split.quarantine, f"{state_dir}/quarantine", version)
    versioned.write_version(scd1_upsert(members, split.valid), f"{state_dir}/members", version)
    versioned.write_version(audited, f"{state_dir}/ledger", version)
    return BatchIngestResult(
        versioned.read_version(spark, f"{state_dir}/members", version).select(*MEMBER_COLUMNS),
        versioned.read_version(spark, f"{state_dir}/ledger", version).select(*LEDGER_COLUMNS),
        version,
    )
