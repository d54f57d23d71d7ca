"""Quarantined records that no later valid record of the same member has corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.quality import FeedSplit
from rosterflow.schemas import MEMBER_KEY


def uncorrected(split: FeedSplit) -> DataFrame:
    """Every quarantined record, repeats kept, without a valid row of the same client and member dated on or after it.

    An undated record is corrected by any valid row of its client and member. NULL names equal
    NULL, and a record without an integer member id is never corrected.
    """
    key = ["client_id", *MEMBER_KEY]
    latest = split.valid.groupBy(*[F.col(c).alias(f"v_{c}") for c in key]).agg(F.max("creation_date").alias("latest"))
    failing = split.tagged.where(F.size("quarantine_reason") > 0)
    # Without an id there is nothing to look up, and a placeholder key to gather such rows under.
    known = failing.where("member_id is not null").join(latest, [F.col(c).eqNullSafe(F.col(f"v_{c}")) for c in key], "left")
    open_ones = known.where("latest is null or latest < creation_date")
    columns = ["file_path", "client_id", "creation_date", *MEMBER_KEY, "quarantine_reason"]
    return open_ones.select(*columns).unionByName(failing.where("member_id is null").select(*columns))
