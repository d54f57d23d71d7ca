"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

# The nine fields of a roster record, in file order.
FEED_FIELDS = [
    "member_id",
    "first_name",
    "last_name",
    "dob",
    "gender",
    "phone",
    "email",
    "zip5",
    "plan_id",
]

# Fixed all-string schema applied to landing CSV files; fields bind by position.
RAW_SCHEMA_DDL = ", ".join(f"{name} string" for name in FEED_FIELDS)

# Member-table key: a member is identified by id and both names, NULL matching NULL.
MEMBER_KEY = ["member_id", "first_name", "last_name"]

# Columns an upsert may overwrite when a strictly newer file arrives.
UPDATABLE_COLUMNS = ["phone", "email", "zip5", "plan_id", "creation_date", "ingestion_time"]

# Columns that keep the value of the first file a member arrived in.
FIXED_COLUMNS = ["dob", "gender", "file_name", "client_id"]

# Current-state member table, in stored column order.
MEMBER_COLUMNS = [
    "member_id",
    "first_name",
    "last_name",
    "dob",
    "gender",
    "phone",
    "email",
    "zip5",
    "plan_id",
    "file_name",
    "client_id",
    "creation_date",
    "ingestion_time",
]

MEMBER_SCHEMA_DDL = (
    "member_id int, first_name string, last_name string, dob date, gender string, "
    "phone string, email string, zip5 int, plan_id string, file_name string, "
    "client_id string, creation_date date, ingestion_time timestamp"
)

# Per-file audit ledger, in stored column order (checksum is NULL for streamed files).
LEDGER_COLUMNS = [
    "client_id",
    "file_name",
    "checksum",
    "total_rows",
    "valid_count",
    "invalid_count",
    "ingestion_time",
    "run_id",
]

LEDGER_SCHEMA_DDL = (
    "client_id string, file_name string, checksum string, total_rows bigint, "
    "valid_count bigint, invalid_count bigint, ingestion_time timestamp, run_id string"
)

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
