"""Per-file audit counts: what each delivered file contributed and lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import client_id_of, file_name_of
from rosterflow.operators.quality import VALID_COLUMNS, split_feed


def audit_counts(raw: DataFrame, run_time: dt.datetime, run_id: str) -> DataFrame:
    """One audit row per file path, including files where no row is valid.

    ``valid_count`` counts distinct valid rows, ``quarantined_count`` failing rows (repeats
    kept), ``duplicate_count`` the collapsed exact repeats, and ``invalid_count`` is
    ``total_rows - valid_count`` (so it includes the collapsed repeats).
    """
    return count_files(split_feed(raw, run_time).tagged, run_time, run_id)


def count_files(tagged: DataFrame, run_time: dt.datetime, run_id: str) -> DataFrame:
    """The audit rows of records that already carry their ``quarantine_reason``; see ``audit_counts``."""
    is_valid = F.size("quarantine_reason") == 0
    # One aggregation over (file, row values) gives each distinct row's multiplicity; a
    # second, tiny one per file then sums them. No window, no join back to the feed.
    per_row = tagged.groupBy("file_path", *VALID_COLUMNS, is_valid.alias("is_valid")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = per_row.groupBy("file_path").agg(
        F.sum("n").alias("total_rows"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.coalesce(F.sum(F.when(~F.col("is_valid"), F.col("n"))), F.lit(0)).alias("quarantined_count"),
    )
    file_name = file_name_of("file_path")
    return per_file.select(
        client_id_of(file_name).alias("client_id"),
        file_name.alias("file_name"),
        "file_path",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("valid_count").cast("bigint").alias("valid_count"),
        (F.col("total_rows") - F.col("valid_count")).cast("bigint").alias("invalid_count"),
        F.col("quarantined_count").cast("bigint").alias("quarantined_count"),
        (F.col("total_rows") - F.col("valid_count") - F.col("quarantined_count")).cast("bigint").alias("duplicate_count"),
        F.lit(run_time).cast("timestamp").alias("ingestion_time"),
        F.lit(run_id).alias("run_id"),
    )
