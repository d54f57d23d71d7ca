"""Job entry points over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the job's result as a DataFrame. Jobs that
write tables (the member table, the ledger, the gold table) do so under a fresh folder of
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from pyspark.sql import functions as F

from rosterflow import defaults
from rosterflow.functions import client_id_of, file_name_of
from rosterflow.operators import (
    approx,
    audit,
    backlog,
    changelog,
    history,
    identity,
    monitoring,
    privacy,
    profiling,
    quality,
    reports,
    rules,
    transforms,
    upsert,
)
from rosterflow.plans import maintenance, member_table, versioned
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources import views
from rosterflow.sources.tables import read_table
from rosterflow.session import new_work_dir

# Monitoring clock for the freshness check.
FRESHNESS_NOW = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Business dates before this are a backfill.
BACKFILL_BEFORE = "2025-01-01"
# Change-log version the point-in-time view is rebuilt at.
AS_OF_VERSION = 60
# Change-log version up to which a downstream copy is brought from there.
SYNC_VERSION = 120


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "enrollment_rows")


def _split(spark: SparkSession, tables_dir: str) -> quality.FeedSplit:
    return quality.split_feed(_feed(spark, tables_dir), defaults.RUN_TIME)


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_master")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_ledger")


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_registry")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_changes")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir).valid


# --- feed validation -------------------------------------------------------------------


def normalize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw roster record, typed and standardized."""
    return quality.normalize_feed(_feed(spark, tables_dir))


def tag_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized record with the list of rules it fails (empty when valid)."""
    return quality.tag_reasons(quality.normalize_feed(_feed(spark, tables_dir)))


def clean_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the feed, exact repeats collapsed, with their file's record count.

    The failing rows are stored with their reasons in a quarantine table of the run.
    """
    split = _split(spark, tables_dir)
    versioned.write_version(split.quarantine, new_work_dir(spark, "quarantine"), 1)
    return split.valid


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing record with its normalized values and ordered reasons."""
    return _split(spark, tables_dir).quarantine


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each file delivered, before any validation."""
    return quality.rows_per_file(_feed(spark, tables_dir))


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file audit: received, valid, quarantined, collapsed duplicates, invalid."""
    return audit.audit_counts(_feed(spark, tables_dir), defaults.RUN_TIME, defaults.RUN_ID)


# --- upsert ----------------------------------------------------------------------------


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts and update pre/post images the upsert of the valid feed makes."""
    return upsert.change_feed(_members(spark, tables_dir), _split(spark, tables_dir).valid)


def match_to_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid-feed key, how many member-table rows it matches NULL-safely."""
    return upsert.match_counts(_split(spark, tables_dir).valid, _members(spark, tables_dir))


def ignored_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, valid rows of known members that the strictly-newer rule leaves unapplied."""
    return upsert.ignored_updates(_split(spark, tables_dir).valid, _members(spark, tables_dir))


# --- reports ---------------------------------------------------------------------------


def members_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct member ids per client, with the sorted id list."""
    return reports.members_per_client(_members(spark, tables_dir))


def top_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five ZIP codes with the most distinct members."""
    return reports.top_zips(_members(spark, tables_dir))


def ingestion_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger row, the percentage of records that did not become valid rows."""
    return reports.ingestion_error_rate(_ledger(spark, tables_dir))


def plan_mix_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members per client and plan."""
    return reports.plan_mix_by_client(_members(spark, tables_dir))


def age_gender_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows per client, gender and age band at year end."""
    return reports.age_gender_mix(_members(spark, tables_dir))


def master_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member keys held by more than one member-table row."""
    return reports.master_key_duplicates(_members(spark, tables_dir))


# --- member table writes ---------------------------------------------------------------


def scd1_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid feed into the member table and store the new table."""
    merged = upsert.scd1_upsert(_members(spark, tables_dir), _valid(spark, tables_dir))
    return member_table.store(merged, new_work_dir(spark, "members"))


def silver_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the member table from the valid feed: one row per member key."""
    # With no target every key is an insert, so the load is the collapsed source alone.
    loaded = upsert.collapse_source(_valid(spark, tables_dir).select(*MEMBER_COLUMNS))
    return member_table.store(loaded, new_work_dir(spark, "members"))


def backfill_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay feed rows of business dates before 2025 into the member table."""
    valid = _valid(spark, tables_dir).where(F.col("creation_date") < F.lit(BACKFILL_BEFORE).cast("date"))
    merged = upsert.scd1_upsert(_members(spark, tables_dir), valid)
    return member_table.store(merged, new_work_dir(spark, "members"))


# --- feed profiling --------------------------------------------------------------------


def client_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, records, valid rows and members per client and business date."""
    split = _split(spark, tables_dir)
    return profiling.client_daily_volume(split.tagged, split.valid)


def client_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-date layouts each client uses, and how many parse."""
    return profiling.client_format_profile(_raw_with_client(spark, tables_dir))


def _raw_with_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.withColumn("client_id", client_id_of(file_name_of("file_path")))


def dob_layout_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered clients whose records mostly use another birth-date layout than configured."""
    profile = profiling.client_format_profile(_raw_with_client(spark, tables_dir))
    return profiling.dob_layout_mismatch(profile, _registry(spark, tables_dir))


def cross_client_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids that arrive from more than one client."""
    return profiling.cross_client_members(_valid(spark, tables_dir))


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids with conflicting rows inside one file."""
    return profiling.key_conflicts(_valid(spark, tables_dir))


def future_dob_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows born after their file's business date."""
    return profiling.future_dob_members(_valid(spark, tables_dir))


def plan_membership_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members per plan and business month."""
    return profiling.plan_membership_by_month(_valid(spark, tables_dir))


def shared_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers shared by several member ids."""
    return profiling.shared_contacts(_valid(spark, tables_dir))


def suspect_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids carried by many different people (placeholders)."""
    return profiling.suspect_member_ids(_valid(spark, tables_dir))


def name_variant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member keys that differ only in name case or surrounding spaces."""
    return profiling.name_variant_keys(_valid(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per client, file and reason."""
    return profiling.quarantine_reason_counts(_split(spark, tables_dir).quarantine)


def client_rules_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing their client's configured rules."""
    return rules.client_rules_check(_feed(spark, tables_dir), read_table(spark, tables_dir, "client_rules"))


# --- history and identity --------------------------------------------------------------


def member_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 versions of each key's contact and plan values."""
    return history.member_scd2_history(_valid(spark, tables_dir))


def plan_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan switches between consecutive history versions."""
    return history.plan_transitions(history.member_scd2_history(_valid(spark, tables_dir)))


def member_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member keys grouped into likely-same-person clusters."""
    return identity.member_identity_clusters(_valid(spark, tables_dir))


# --- ledger and landing monitoring -----------------------------------------------------


def error_rate_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and overall invalid share per client."""
    return monitoring.error_rate_by_client(_ledger(spark, tables_dir))


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows above their client's invalid-share threshold."""
    return monitoring.quality_alerts(_ledger(spark, tables_dir), _registry(spark, tables_dir))


def freshness_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active clients overdue for a file."""
    return monitoring.freshness_alerts(_ledger(spark, tables_dir), _registry(spark, tables_dir), FRESHNESS_NOW)


def invalid_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files far above their client's usual invalid share."""
    return monitoring.invalid_rate_anomalies(_ledger(spark, tables_dir))


def ledger_duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows written more than once."""
    return monitoring.ledger_duplicate_runs(_ledger(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries more than two days after their business date."""
    return monitoring.late_arrivals(read_table(spark, tables_dir, "landing_files"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing paths delivered more than once."""
    return monitoring.redelivered_files(read_table(spark, tables_dir, "landing_files"))


def missing_file_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business days in 2025 on which an active client sent no file."""
    paths = (
        _feed(spark, tables_dir)
        .select("file_path")
        .unionByName(read_table(spark, tables_dir, "landing_files").select("file_path"))
    )
    return monitoring.missing_file_days(_registry(spark, tables_dir), paths)


# --- change log ------------------------------------------------------------------------


def commit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit: time and counts of inserts, updates and deletes."""
    return changelog.commit_summary(_changes(spark, tables_dir))


def membership_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows added and removed per client and month."""
    return changelog.membership_churn(_changes(spark, tables_dir))


def members_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table as of change-log version 60."""
    return changelog.members_as_of(_members(spark, tables_dir), _changes(spark, tables_dir), AS_OF_VERSION)


# --- privacy ---------------------------------------------------------------------------


def member_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable surrogate token per member id."""
    return privacy.member_tokens(_members(spark, tables_dir), defaults.SALT)


def protect_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table as the analyst role may see it."""
    return privacy.protect_pii(
        _members(spark, tables_dir), read_table(spark, tables_dir, "access_policy"), "analyst", defaults.SALT
    )


# --- approximate -----------------------------------------------------------------------


def approx_members_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per client in the valid feed."""
    return approx.approx_members_per_client(_valid(spark, tables_dir))


def approx_top_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP codes with the most (estimated) distinct members in the valid feed."""
    return approx.approx_top_zips(_valid(spark, tables_dir))


def approx_dob_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate birth-date quartiles per client."""
    return approx.approx_dob_quantiles(_members(spark, tables_dir))


def sample_quarantine_per_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 random quarantined rows per reason."""
    return approx.sample_per_reason(_split(spark, tables_dir).quarantine, k=100)


# --- member-table maintenance ----------------------------------------------------------


def partitioned_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the member table partitioned by business date and client, and read it back."""
    path = new_work_dir(spark, "members-partitioned")
    maintenance.write_partitioned(_members(spark, tables_dir), path)
    return maintenance.read_partitioned(spark, path)


def migrate_zip_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the member table and its change log with ZIP codes as text; returns the member table."""
    work = new_work_dir(spark, "zip-as-text")
    maintenance.zip_as_text(_changes(spark, tables_dir)).write.parquet(f"{work}/member_changes")
    return member_table.store(maintenance.zip_as_text(_members(spark, tables_dir)), f"{work}/members")


def purge_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the largest client's rows and store the rewritten member table."""
    members = _members(spark, tables_dir)
    client = maintenance.largest_client(members)
    return member_table.store(maintenance.purge_client(members, client), new_work_dir(spark, "members"))


def erase_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove one member id (the smallest in both the table and its log) from the member
    table and the change log, storing both rewritten."""
    members, changes = _members(spark, tables_dir), _changes(spark, tables_dir)
    member_id = maintenance.smallest_shared_member(members, changes)
    work = new_work_dir(spark, "erase")
    maintenance.erase_member(changes, member_id).write.parquet(f"{work}/member_changes")
    return member_table.store(maintenance.erase_member(members, member_id), f"{work}/members")


def incremental_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members per client, kept current by applying the change log to a stored
    gold state instead of reading the member table again."""
    gold_dir = new_work_dir(spark, "gold")
    maintenance.start_gold(_members(spark, tables_dir), gold_dir)
    return maintenance.gold_members(maintenance.update_gold(spark, gold_dir, _changes(spark, tables_dir)))


def member_counts_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct member ids per client without the id list (for very large clients)."""
    return reports.member_counts_per_client(_members(spark, tables_dir))


def reason_share_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and validation rule: failing records and their share of the client's records."""
    return profiling.reason_share_by_client(quality.tag_reasons(quality.normalize_feed(_feed(spark, tables_dir))))


def stale_members_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: member rows not refreshed by any file in the 180 days before 2026-01-01."""
    return reports.stale_members_by_client(_members(spark, tables_dir))


def audit_quarantine_by_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, validation rule and business week: records and how many failed the rule."""
    return profiling.quarantine_trend(quality.tag_reasons(quality.normalize_feed(_feed(spark, tables_dir))), quality.REASONS)


def unaudited_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing deliveries without any ledger row a day after they arrived."""
    landing = read_table(spark, tables_dir, "landing_files")
    return monitoring.unaudited_landings(landing, _ledger(spark, tables_dir), FRESHNESS_NOW)


def deidentified_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generalized member rows that at least five member ids share, for development and test."""
    return privacy.deidentified_extract(_members(spark, tables_dir))


def net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows to add and remove to bring a copy from change-log version 60 to 120."""
    return changelog.net_changes(_changes(spark, tables_dir), AS_OF_VERSION, SYNC_VERSION)


# Members, audited files and the latest ingestion of every client that either table knows.
CLIENT_OVERVIEW_SQL = """
SELECT client_id,
       coalesce(m.members, 0) AS members,
       coalesce(a.files, 0) AS files,
       a.last_ingestion
FROM (SELECT client_id, count(DISTINCT member_id) AS members FROM members GROUP BY client_id) m
FULL JOIN (
    SELECT client_id, count(DISTINCT file_name) AS files, max(ingestion_time) AS last_ingestion
    FROM audit_log GROUP BY client_id
) a USING (client_id)
"""


def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad hoc SQL over the member table and the audit ledger: an overview per client."""
    return views.query(_members(spark, tables_dir), _ledger(spark, tables_dir), CLIENT_OVERVIEW_SQL)


# --- client configuration and quarantine -----------------------------------------------


def _configured(spark: SparkSession, tables_dir: str, raw: DataFrame) -> quality.FeedSplit:
    settings = [read_table(spark, tables_dir, name) for name in ("client_transforms", "client_rules")]
    return transforms.configured_split(raw, *settings, defaults.RUN_TIME)


def configured_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the feed after each client's own transforms and rules; failing rows are stored with all reasons."""
    split = _configured(spark, tables_dir, _feed(spark, tables_dir))
    versioned.write_version(split.quarantine, new_work_dir(spark, "quarantine"), 1)
    return split.valid


def quarantine_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records that no valid record of the same member has corrected since.

    All quarantined records are stored as the run's version of the quarantine table, which a
    retried run replaces.
    """
    split = _split(spark, tables_dir)
    versioned.write_version(split.quarantine, new_work_dir(spark, "quarantine"), 1)
    return backlog.uncorrected(split)


def quarantine_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table after quarantined records were run again under their clients' present settings.

    The quarantine keeps the records' original text. Its next version holds only those that
    still fail, so a second run finds nothing to recover.
    """
    work = new_work_dir(spark, "reprocess")
    members = member_table.store(upsert.scd1_upsert(_members(spark, tables_dir), _valid(spark, tables_dir)), f"{work}/before")
    versioned.write_version(quality.rejected(_feed(spark, tables_dir)), f"{work}/quarantine", 1)
    again = _configured(spark, tables_dir, versioned.read_latest(spark, f"{work}/quarantine"))
    failing = transforms.still_failing(again)
    versioned.write_version(failing, f"{work}/quarantine", 2)
    return member_table.store(upsert.scd1_upsert(members, again.valid), f"{work}/members")


def retract_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table as if the file with the most valid rows had never arrived.

    The quarantine and the ledger rows of the run are stored without that file too, so a
    corrected file of the same name counts as new.
    """
    feed, work = _feed(spark, tables_dir), new_work_dir(spark, "retract")
    largest = _valid(spark, tables_dir).groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()
    others = feed if largest is None else feed.where(file_name_of("file_path") != largest["file_name"])
    audit.audit_counts(others, defaults.RUN_TIME, defaults.RUN_ID).write.parquet(f"{work}/ledger")
    return member_table.load(quality.split_feed(others, defaults.RUN_TIME), _members(spark, tables_dir), work)
