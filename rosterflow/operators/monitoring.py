"""Monitoring over the audit ledger and the landing log: quality and freshness alerts,
anomalies, retried ledger writes, late and re-delivered files, days without a file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import client_id_of, creation_date_of, file_name_of
from rosterflow.operators.joins import attach_lookup
from rosterflow.operators.reports import error_rate_expr
from rosterflow.schemas import LEDGER_COLUMNS

DEFAULT_MAX_INVALID_PCT = 5.0


def _rate() -> Column:
    return F.lit(100.0) * F.col("invalid_count") / F.col("total_rows")


def _rounded_rate() -> Column:
    return error_rate_expr().cast("double")


def error_rate_by_client(ledger: DataFrame) -> DataFrame:
    """Per client: distinct ledger rows, record totals and overall invalid share."""
    agg = ledger.distinct().groupBy("client_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("total_rows").alias("total_rows"),
        F.sum("invalid_count").alias("invalid_rows"),
    )
    return agg.select(
        "client_id",
        "files",
        "total_rows",
        "invalid_rows",
        F.when(F.col("total_rows") != 0, F.lit(100.0) * F.col("invalid_rows") / F.col("total_rows"))
        .cast("double")
        .alias("error_rate"),
    )


def _thresholds(registry: DataFrame, default_pct: float) -> DataFrame:
    return registry.select(
        "client_id", F.coalesce(F.col("max_invalid_pct"), F.lit(default_pct)).cast("double").alias("threshold")
    )


def quality_alerts(ledger: DataFrame, registry: DataFrame, default_pct: float = DEFAULT_MAX_INVALID_PCT) -> DataFrame:
    """Ledger rows whose invalid share is strictly above the client's threshold."""
    rows = ledger.distinct().where(F.col("total_rows") > 0)
    joined = attach_lookup(rows, _thresholds(registry, default_pct), ["client_id"])
    joined = joined.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(default_pct)))
    return joined.where(_rate() > F.col("threshold")).select(
        "client_id", "file_name", "ingestion_time", _rounded_rate().alias("error_rate"), "threshold"
    )


def freshness_alerts(ledger: DataFrame, registry: DataFrame, now: dt.datetime) -> DataFrame:
    """Active, onboarded clients with no ingestion within their expected interval, or never."""
    now_ts = F.lit(now).cast("timestamp")
    today = F.lit(now.astimezone(dt.timezone.utc).date())
    clients = registry.where(F.col("active") & (F.col("onboarded_on") <= today)).select(
        "client_id", "expected_every_hours"
    )
    last = (
        ledger.where(F.col("ingestion_time") <= now_ts)
        .groupBy("client_id")
        .agg(F.max("ingestion_time").alias("last_ingestion"))
    )
    hours = (F.unix_micros(now_ts) - F.unix_micros("last_ingestion")) / F.lit(3_600_000_000.0)
    joined = clients.join(last, ["client_id"], "left").withColumn("hours_since", hours.cast("double"))
    return joined.where(
        F.col("last_ingestion").isNull() | (F.col("hours_since") > F.col("expected_every_hours"))
    ).select("client_id", "last_ingestion", "hours_since")


def invalid_rate_anomalies(ledger: DataFrame, min_files: int = 6, sigmas: float = 2.0) -> DataFrame:
    """Files whose invalid share exceeds their client's mean by more than ``sigmas`` population
    standard deviations, for clients with at least ``min_files`` non-empty ledger rows."""
    rows = ledger.distinct().where(F.col("total_rows") > 0).withColumn("rate", _rate().cast("double"))
    stats = (
        rows.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rate").alias("mean"), F.stddev_pop("rate").alias("stddev"))
        .where((F.col("n") >= min_files) & (F.col("stddev") > 0))
    )
    joined = attach_lookup(rows, stats, ["client_id"], how="inner")
    return joined.where(F.col("rate") > F.col("mean") + F.lit(sigmas) * F.col("stddev")).select(
        "client_id", "file_name", "ingestion_time", "rate", "mean", "stddev"
    )


def ledger_duplicate_runs(ledger: DataFrame) -> DataFrame:
    """Ledger rows written more than once (all columns equal, NULL equal to NULL)."""
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arrivals(landing: DataFrame, max_hours: float = 48.0) -> DataFrame:
    """Deliveries arriving more than ``max_hours`` after their business date's midnight (UTC)."""
    deliveries = landing.select("file_path", "arrival_time").distinct()
    name = file_name_of("file_path")
    dated = deliveries.select(
        "file_path",
        client_id_of(name).alias("client_id"),
        creation_date_of(name).alias("creation_date"),
        "arrival_time",
    ).where(F.col("creation_date").isNotNull())
    # Midnight UTC of the business date, in microseconds, independent of the session time zone.
    midnight_us = F.unix_date("creation_date").cast("bigint") * F.lit(86_400_000_000)
    hours = (F.unix_micros("arrival_time") - midnight_us) / F.lit(3_600_000_000.0)
    return dated.withColumn("hours_late", hours.cast("double")).where(F.col("hours_late") > max_hours)


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Paths delivered more than once, with how many distinct contents they carried."""
    # Contents are compared by SHA-256 so only 64 characters per delivery are shuffled.
    digest = F.sha2(F.col("content"), 256)
    return (
        landing.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(digest).alias("contents"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .where(F.col("deliveries") > 1)
    )


def missing_file_days(
    registry: DataFrame,
    paths: DataFrame,
    start: str = "2025-01-01",
    end: str = "2025-12-31",
) -> DataFrame:
    """Days in ``[max(start, onboarded_on), end]`` on which an active client sent no file.

    ``paths`` holds one ``file_path`` column; a day is covered when some path's name gives
    that client and business date.
    """
    first = F.greatest(F.lit(start).cast("date"), F.col("onboarded_on"))
    # A sequence would count backwards for clients that start after the period.
    days = registry.where(F.col("active") & (first <= F.lit(end).cast("date"))).select(
        "client_id", F.explode(F.sequence(first, F.lit(end).cast("date"))).alias("missing_date")
    )
    name = file_name_of("file_path")
    covered = (
        paths.select(client_id_of(name).alias("client_id"), creation_date_of(name).alias("missing_date"))
        .where(F.col("missing_date").isNotNull())
        .distinct()
    )
    return days.join(covered, ["client_id", "missing_date"], "left_anti")


def unaudited_landings(landing: DataFrame, ledger: DataFrame, now: dt.datetime, min_hours: float = 24.0) -> DataFrame:
    """Deliveries that arrived at least ``min_hours`` before ``now`` and whose file name has no ledger row."""
    waiting = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("arrival_time").cast("timestamp"))) / F.lit(3.6e9)
    deliveries = landing.select("file_path", "arrival_time").distinct().select(
        "file_path", "arrival_time", file_name_of("file_path").alias("file_name"), waiting.alias("hours_waiting")
    )
    unseen = deliveries.where(F.col("hours_waiting") >= min_hours).join(ledger.select("file_name"), "file_name", "left_anti")
    return unseen.select("file_path", "arrival_time", "file_name", client_id_of("file_name").alias("client_id"), "hours_waiting")
