"""Bringing columns that clients newly send into the member table.

Records are bound to their files' header names first (``schema.evolve_schema``). A new column
behaves like the birth date: an inserted member takes it from the first row of its key, and
later files never overwrite it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.normalize import exact_date
from rosterflow.operators.quality import FeedSplit, split_feed
from rosterflow.operators.upsert import MEMBERS
from rosterflow.plans import member_table
from rosterflow.schemas import FEED_FIELDS, MEMBER_KEY
from rosterflow.session import stored

# The column that dates each record of a historical file.
DATE_COLUMN = "creation_date"


def with_columns(table: DataFrame, columns: Sequence[str], data_type: str = "string") -> DataFrame:
    """``table`` with every one of ``columns`` that it lacks, NULL in all rows."""
    missing = [c for c in columns if c not in table.columns]
    return table.select("*", *[F.lit(None).cast(data_type).alias(c) for c in missing])


def bound_feed(records: DataFrame, extra: Sequence[str], run_time: dt.datetime, dated_by_column: bool = False) -> FeedSplit:
    """Validated ``records`` (named columns and file_path) with the ``extra`` columns as sent.

    Other columns are ignored, and empty fields are NULL. With ``dated_by_column`` the business
    date is the record's own ``DATE_COLUMN``; a record without a real date there is invalid,
    whatever its file is called.
    """
    wanted = [*FEED_FIELDS, *extra, *([DATE_COLUMN] if dated_by_column else [])]
    named = with_columns(records, wanted).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in wanted], "file_path")
    # Stored, so that totals, valid and failing rows don't each parse the files again.
    named = stored(named, "bound-records")
    date: Column | None = exact_date(DATE_COLUMN) if dated_by_column else None
    return split_feed(named, run_time, extra=extra, business_date=date)


def load_new_columns(feed: FeedSplit, members: DataFrame, path: str) -> DataFrame:
    """Merge a ``bound_feed`` into the member table, widened by the feed's extra columns, and store it.

    Rows already in ``members`` keep what they have, or get NULL in columns that are new there.
    """
    spec = replace(MEMBERS, columns=(*MEMBERS.columns, *feed.extra))
    return member_table.load(feed, with_columns(members, feed.extra), path, spec)


def fill_column(members: DataFrame, sources: Sequence[FeedSplit], column: str) -> DataFrame:
    """``members`` with ``column`` filled from the latest valid record of each member that has a value.

    Of several values on the latest date the smallest counts. Members without any get NULL, no
    member is added, and a later record without a value erases nothing.
    """
    found = None
    for source in sources:
        rows = source.valid.where(F.col(column).isNotNull()).select(*MEMBER_KEY, "creation_date", column)
        found = rows if found is None else found.unionByName(rows)
    latest = F.min(F.struct((-F.unix_date("creation_date")).alias("age"), F.col(column).alias("value")))
    values = found.groupBy(*[F.col(k).alias(f"s_{k}") for k in MEMBER_KEY]).agg(latest["value"].alias("found"))
    kept = [c for c in members.columns if c != column]
    same = [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in MEMBER_KEY]
    return members.select(*kept).join(values, same, "left").select(*kept, F.col("found").alias(column))


def infer_columns(records: Sequence[DataFrame], headers: Sequence[DataFrame], members: DataFrame) -> DataFrame:
    """A proposed type for every column that files carry and ``members`` lacks.

    ``records`` are bound to header names, ``headers`` are (file_path, names) of the same files.
    Returns column_name, data_type (``int``, ``date`` or ``string`` over all values as sent;
    NULL without values), files, records and filled (records with a value).
    """
    carried = values = counts = None
    for bound, names in zip(records, headers):
        bound = stored(bound.select(*[c for c in bound.columns if c]), "bound-records")
        named = names.select("file_path", F.explode(F.array_distinct("names")).alias("column_name"))
        named = named.where((F.col("column_name") != "") & ~F.col("column_name").isin(members.columns))
        extra = [c for c in bound.columns if c not in (*members.columns, "file_path", "")]
        pair = lambda c: F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(f"`{c}`"), F.lit("")).alias("value"))
        pairs = bound.select(F.inline(F.array(*[pair(c) for c in extra]))) if extra else None
        per_file = bound.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
        carried = named if carried is None else carried.union(named)
        counts = per_file if counts is None else counts.union(per_file)
        values = pairs if values is None else values if pairs is None else values.union(pairs)
    per_column = carried.join(counts, "file_path", "left").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
    )
    if values is None:
        return per_column.select("column_name", F.lit(None).cast("string").alias("data_type"), "files", "records", F.lit(0).cast("long").alias("filled"))
    value = F.col("value")
    plain = value.rlike(r"\A(0|-?[1-9][0-9]*)\z") & value.try_cast("int").isNotNull()
    types = values.where("value is not null").groupBy("column_name").agg(
        F.when(F.bool_and(plain), "int").when(F.bool_and(exact_date("value").isNotNull()), "date").otherwise("string").alias("data_type"),
        F.count(F.lit(1)).alias("filled"),
    )
    joined = per_column.join(types, "column_name", "left")
    return joined.select("column_name", "data_type", "files", "records", F.coalesce("filled", F.lit(0)).alias("filled"))
