"""Time-zone-independent date helpers (results do not depend on the session time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column | str, earlier_micros: Column) -> Column:
    """Fractional hours from an instant given in epoch microseconds to ``later``."""
    return ((F.unix_micros(_col(later)) - earlier_micros) / F.lit(float(MICROS_PER_HOUR))).cast("double")


def utc_midnight_micros(d: Column | str) -> Column:
    """Epoch microseconds of a date's midnight in UTC."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY)
