"""Storing the member table as Parquet.

A new table state is always written to a new folder and then read back; a folder that is
being read is never overwritten in place (Spark would read files it is deleting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterflow.operators.quality import FeedSplit
from rosterflow.operators.upsert import MEMBERS, UpsertSpec, scd1_upsert
from rosterflow.schemas import MEMBER_COLUMNS


def store(df: DataFrame, path: str, partition_by: list[str] | None = None, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Write the member table to ``path`` (a new folder) and return it read back."""
    writer = df.select(*columns).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*columns)


def load(split: FeedSplit, members: DataFrame, path: str, spec: UpsertSpec = MEMBERS) -> DataFrame:
    """Merge a feed's valid rows into ``members``; returns the new table, stored with the feed's quarantine.

    Both go to new folders under ``path``: ``quarantine`` first, then ``members``.
    """
    split.quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
    return store(scd1_upsert(members, split.valid, spec=spec), f"{path}/members", columns=spec.columns)
