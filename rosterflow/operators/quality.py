"""Normalization, validation rules, and the valid / quarantine split of a roster feed.

A raw feed has the nine roster fields as strings plus ``file_path``. Normalizing types
the id, ZIP and birth date, standardizes gender and phone, and derives the client and
business date from the file name. Validation lists, per row, every rule it fails, in rule
order; a row with no failure is valid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import (
    client_id_of,
    creation_date_of,
    file_name_of,
    member_id_int,
    normalize_gender,
    normalize_phone,
    normalize_zip,
    parse_dob,
)
from rosterflow.operators.joins import attach_lookup
from rosterflow.schemas import FEED_FIELDS
from rosterflow.session import stored

# Quarantine reason texts, in rule order. They are output data and must stay verbatim.
REASON_ID_OR_PLAN = "Missing or invalid member_id/plan_id"
REASON_ID_FORMAT = "Invalid member_id format (cannot cast to int)"
REASON_DOB = "Invalid or unparsable dob"
REASON_FILE_DATE = "Invalid file name date"
REASONS = [REASON_ID_OR_PLAN, REASON_ID_FORMAT, REASON_DOB, REASON_FILE_DATE]

NORMALIZED_COLUMNS = FEED_FIELDS + ["file_path", "file_name", "client_id", "creation_date"]

# Columns of a valid row, as the member table and the audit see them.
VALID_COLUMNS = [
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


def normalize_feed(raw: DataFrame, dob_parser=parse_dob) -> DataFrame:
    """Type and standardize every raw record; one output row per input row."""
    return _normalize_keep(raw, [], dob_parser)


def eligible(member_id: Column, plan_id: Column) -> Column:
    """Id present and plan present and starting with 'PLN' (case and spaces matter); never NULL."""
    return member_id.isNotNull() & plan_id.isNotNull() & F.coalesce(plan_id.startswith("PLN"), F.lit(False))


def reasons_column() -> Column:
    """Failed rules of a normalized row, in rule order; an empty array when the row is valid."""
    checks = [
        (~eligible(F.col("member_id"), F.col("plan_id")), REASON_ID_OR_PLAN),
        (F.col("member_id").isNull(), REASON_ID_FORMAT),
        (F.col("dob").isNull(), REASON_DOB),
        (F.col("creation_date").isNull(), REASON_FILE_DATE),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, text in checks]))


def rejected(raw: DataFrame, dob_parser=parse_dob) -> DataFrame:
    """The raw records that fail a rule, with their original text values."""
    whole = raw.select("*", F.struct(*raw.columns).alias("record"))
    return tag_reasons(_normalize_keep(whole, ["record"], dob_parser)).where(F.size("quarantine_reason") > 0).select("record.*")


def tag_with_time(raw: DataFrame, run_time: dt.datetime, dob_parser=parse_dob, keep: list[str] | None = None) -> DataFrame:
    """Normalize, tag reasons and stamp the run time; ``keep`` carries raw columns through."""
    norm = _normalize_keep(raw, keep or [], dob_parser)
    return tag_reasons(norm).withColumn("ingestion_time", _run_time_col(run_time))


def _normalize_keep(raw: DataFrame, keep: list[str], dob_parser, business_date: Column | None = None) -> DataFrame:
    file_name = file_name_of("file_path")
    date = creation_date_of(file_name) if business_date is None else business_date
    renamed = raw.select(*FEED_FIELDS, "file_path", date.alias("_date"), *[F.col(c).alias(f"_keep_{c}") for c in keep])
    return renamed.select(
        member_id_int("member_id").alias("member_id"),
        "first_name",
        "last_name",
        dob_parser("dob").alias("dob"),
        normalize_gender("gender").alias("gender"),
        normalize_phone("phone").alias("phone"),
        "email",
        normalize_zip("zip5").alias("zip5"),
        "plan_id",
        "file_path",
        file_name.alias("file_name"),
        client_id_of(file_name).alias("client_id"),
        F.col("_date").alias("creation_date"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def tag_reasons(normalized: DataFrame) -> DataFrame:
    """Add ``quarantine_reason`` to a normalized feed."""
    return normalized.withColumn("quarantine_reason", reasons_column())


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Records each file delivered, counted before any filter or de-duplication."""
    return raw.groupBy("file_path").agg(F.count(F.lit(1)).alias("total_rows"))


class FeedSplit:
    """The outcome of validating one feed: tagged rows, valid rows and quarantined rows.

    ``valid`` is built on first use: it needs the per-file totals (a Spark job) that jobs
    reading only the tagged or quarantined rows should not pay for.
    """

    def __init__(self, raw: DataFrame, tagged: DataFrame, extra: Sequence[str] = ()) -> None:
        self.raw = raw
        self.tagged = tagged
        self.extra = list(extra)
        self._valid: DataFrame | None = None

    @property
    def quarantine(self) -> DataFrame:
        failing = self.tagged.where(F.size("quarantine_reason") > 0)
        return failing.select(*FEED_FIELDS, *self.extra, "file_path", "quarantine_reason", "ingestion_time")

    @property
    def valid(self) -> DataFrame:
        if self._valid is None:
            # The totals are written first: with their real size known, Spark sends them to the
            # feed instead of moving the feed by file, where one file may hold most rows.
            totals = stored(rows_per_file(self.raw), "file-totals")
            passing = self.tagged.where(F.size("quarantine_reason") == 0)
            self._valid = (
                attach_lookup(passing, totals, ["file_path"]).select(*VALID_COLUMNS, *self.extra, "total_rows").distinct()
            )
        return self._valid


def _run_time_col(run_time: dt.datetime) -> Column:
    return F.lit(run_time).cast("timestamp")


def valid_rows_by_file(tagged: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct valid rows per file, keeping ``extra`` per-file columns (such as the path
    and arrival time a stream needs to order files)."""
    return tagged.where(F.size("quarantine_reason") == 0).select(*VALID_COLUMNS, *extra).distinct()


def split_feed(
    raw: DataFrame,
    run_time: dt.datetime,
    dob_parser=parse_dob,
    extra: Sequence[str] = (),
    business_date: Column | None = None,
    found_reasons: str | None = None,
    keep: Sequence[str] = (),
) -> FeedSplit:
    """Validate a raw feed and split it.

    ``valid``: one row per distinct valid row over ``VALID_COLUMNS``, ``extra`` and
    ``total_rows``; exact repeats inside a file collapse while equal rows of different files
    stay apart. ``quarantine``: every failing row, repeats kept, with its reasons and the run
    time. ``extra`` names further raw columns to carry along as sent. ``business_date`` dates
    each record by an expression over the raw columns instead of by its file's name.
    ``found_reasons`` names a raw column that lists reasons found by earlier checks. The raw
    columns in ``keep`` stay with the tagged rows only.
    """
    carried = [*extra, *keep, *([found_reasons] if found_reasons else [])]
    tagged = tag_reasons(_normalize_keep(raw, carried, dob_parser, business_date)).withColumn("ingestion_time", _run_time_col(run_time))
    if found_reasons:
        tagged = tagged.withColumn("quarantine_reason", F.concat("quarantine_reason", found_reasons)).drop(found_reasons)
    return FeedSplit(raw, tagged, extra)
