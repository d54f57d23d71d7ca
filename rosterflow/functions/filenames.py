"""File-name parsing: landing files are named ``{client_id}_{yyyy-MM-dd}[_1|_2].csv``.

The name is the only source of the client and the business (creation) date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def client_id_of(file_name: Column | str) -> Column:
    """File name before its first '_', or the whole name when there is none."""
    return F.substring_index(_col(file_name), "_", 1)


def creation_date_of(file_name: Column | str) -> Column:
    """First ten characters of the second '_'-separated part as yyyy-MM-dd, else NULL."""
    second = F.try_element_at(F.split(_col(file_name), "_"), F.lit(2))
    return F.try_to_date(F.substring(second, 1, 10), "yyyy-MM-dd")
