"""Streaming ingest: validate, quarantine, upsert members and audit, per micro-batch.

State under ``state_dir``:

* ``members/v=<batch>``: the member table after the batch (a full snapshot), with what the
  batch did to each row;
* ``quarantine/v=<batch>``, ``audit/v=<batch>``, ``stats/v=<batch>``, ``alerts/v=<batch>``:
  the batch's appended rows;
* ``changes/v=<batch>``: the member table's change feed for the batch (inserts and
  update pre/post images), as commit version ``batch + 1`` over the starting table.

Batch ``n`` reads the newest complete member snapshot below ``n`` (or the base table), so
a retry of ``n`` sees the same input. Within a batch, files are applied in arrival order
(modification time, then path), so how files are grouped into batches does not change the
member table. Rewriting the whole member table per batch is this layout's cost; a table
format with MERGE would write only the changed files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.audit import count_files
from rosterflow.operators.monitoring import DEFAULT_MAX_INVALID_PCT, quality_alerts
from rosterflow.operators.quality import FEED_FIELDS, tag_with_time, valid_rows_by_file
from rosterflow.operators.upsert import changes_in, merge
from rosterflow.plans import versioned
from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_SCHEMA_DDL
from rosterflow.sources.landing import TEXT_OPTIONS, parse_records

QUARANTINE_DDL = (
    "member_id int, first_name string, last_name string, dob date, gender string, phone string, "
    "email string, zip5 int, plan_id string, file_path string, quarantine_reason array<string>, "
    "ingestion_time timestamp"
)
AUDIT_DDL = (
    "client_id string, file_name string, file_path string, total_rows bigint, valid_count bigint, "
    "invalid_count bigint, quarantined_count bigint, duplicate_count bigint, ingestion_time timestamp, "
    "run_id string"
)
STATS_DDL = "client_id string, files bigint, records bigint, valid_rows bigint, quarantined bigint"
ALERT_DDL = "client_id string, file_name string, error_rate double, threshold double"
CHANGES_DDL = MEMBER_SCHEMA_DDL + ", _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def landing_stream(spark: SparkSession, landing_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw records with ``file_path`` and ``arrival_time``.

    ``maxFileAge`` is lifted so a restart never skips old-dated but unseen files.
    """
    reader = spark.readStream.options(**TEXT_OPTIONS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_records(reader.text(landing_dir), root)


class StreamIngest:
    """The per-batch work of the streaming ingest (the ``foreachBatch`` callback)."""

    def __init__(
        self,
        state_dir: str,
        base_members: DataFrame,
        run_time: dt.datetime,
        run_id: str,
        registry: DataFrame | None = None,
        default_pct: float = DEFAULT_MAX_INVALID_PCT,
    ) -> None:
        self.state_dir = state_dir
        self.base_members = base_members.select(*MEMBER_COLUMNS)
        self.run_time = run_time
        self.run_id = run_id
        self.registry = registry
        self.default_pct = default_pct

    def _dir(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def members_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        before = versioned.read_latest(spark, self._dir("members"), below=batch_id)
        return self.base_members if before is None else before.select(*MEMBER_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = tag_with_time(batch, self.run_time, keep=["arrival_time"]).persist()
        try:
            quarantine = tagged.where(F.size("quarantine_reason") > 0).select(
                *FEED_FIELDS, "file_path", "quarantine_reason", "ingestion_time"
            )
            valid = valid_rows_by_file(tagged, ["file_path", "arrival_time"])
            before = self.members_before(spark, batch_id)
            order = ["arrival_time", "file_path"]
            audit = count_files(tagged, self.run_time, self.run_id)
            versioned.write_version(quarantine, self._dir("quarantine"), batch_id)
            # Matched once: the stored rows tell what changed.
            merged = spark.read.parquet(versioned.write_version(merge(before, valid, order), self._dir("members"), batch_id))
            changes = changes_in(merged, MEMBER_COLUMNS).select(
                "*",
                F.lit(batch_id + 1).cast("bigint").alias("_commit_version"),
                F.lit(self.run_time).cast("timestamp").alias("_commit_timestamp"),
            )
            versioned.write_version(changes, self._dir("changes"), batch_id)
            versioned.write_version(client_stats(audit), self._dir("stats"), batch_id)
            if self.registry is not None:
                alerts = quality_alerts(audit, self.registry, self.default_pct).drop("ingestion_time")
                versioned.write_version(alerts, self._dir("alerts"), batch_id)
            versioned.write_version(audit, self._dir("audit"), batch_id)
        finally:
            tagged.unpersist()

    # Results -----------------------------------------------------------------------

    def members(self, spark: SparkSession) -> DataFrame:
        latest = versioned.read_latest(spark, self._dir("members"))
        return (latest if latest is not None else self.base_members).select(*MEMBER_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return versioned.read_all(spark, self._dir("quarantine"), QUARANTINE_DDL)

    def audit(self, spark: SparkSession) -> DataFrame:
        return versioned.read_all(spark, self._dir("audit"), AUDIT_DDL)

    def stats(self, spark: SparkSession) -> DataFrame:
        inc = versioned.read_all(spark, self._dir("stats"), STATS_DDL)
        return inc.groupBy("client_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("files", "records", "valid_rows", "quarantined")])

    def alerts(self, spark: SparkSession) -> DataFrame:
        return versioned.read_all(spark, self._dir("alerts"), ALERT_DDL)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The member table's change feed, one commit version per processed micro-batch."""
        return versioned.read_all(spark, self._dir("changes"), CHANGES_DDL)


def client_stats(audit: DataFrame) -> DataFrame:
    """Per-client intake increments of one batch (files with records, records, valid, quarantined)."""
    return audit.groupBy("client_id").agg(
        F.count_if(F.col("total_rows") > 0).cast("bigint").alias("files"),
        F.sum("total_rows").cast("bigint").alias("records"),
        F.sum("valid_count").cast("bigint").alias("valid_rows"),
        F.sum("quarantined_count").cast("bigint").alias("quarantined"),
    )


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    job: StreamIngest,
    root: str | None = None,
    query_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file not yet in the checkpoint, then stop (``availableNow``).

    Query names must be unique among a session's active queries, so each run gets its own
    unless one is given.
    """
    query_name = query_name or f"member_feed_stream_{uuid.uuid4().hex[:8]}"
    query = (
        landing_stream(spark, landing_dir, root, max_files_per_trigger)
        .writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(job)
        .start()
    )
    query.awaitTermination()


def run_scan(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, root: str | None = None) -> None:
    """Copy every newly landed file's records to Parquet under ``out_dir`` (the file sink
    commits exactly once per batch through its own log)."""
    query = (
        landing_stream(spark, landing_dir, root)
        .drop("arrival_time")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
