"""Reconciling the member table's schema with the columns landing files carry.

The approved registry is the registered nine-field feed schema plus any extra header
columns an operator approved. The reconciliation reports, per column, where it appears and
what to do: approved columns that the member table lacks are additions (nullable, NULL for
existing rows); other extra columns found in landing headers are only proposed; registered
columns missing from some files, or found at other positions, are flagged for review.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.schemas import FEED_FIELDS


def reconcile(headers: DataFrame, members: DataFrame, approved: list[str] | None = None) -> DataFrame:
    """Per header or registered column: files carrying it, files total and the action.

    ``headers``: ``file_path``, ``names`` (one row per landing file). ``approved``: extra
    columns already approved; other extras are proposed (``propose``), never added.
    """
    approved = approved or []
    registry = FEED_FIELDS + approved
    reg = F.array(*[F.lit(c) for c in registry])
    per_file = headers.select(
        "file_path", F.posexplode("names").alias("pos", "column_name")
    ).withColumn("registered_pos", F.array_position(reg, F.col("column_name")) - 1)
    files_total = headers.count()
    seen = per_file.groupBy("column_name").agg(
        F.count_distinct("file_path").alias("files_with_column"),
        F.count_if((F.col("registered_pos") >= 0) & (F.col("pos") != F.col("registered_pos"))).alias("files_moved"),
    )
    all_cols = seen.select("column_name").unionByName(
        headers.sparkSession.createDataFrame([(c,) for c in registry], "column_name string")
    ).distinct()
    member_cols = headers.sparkSession.createDataFrame([(c,) for c in members.columns], "column_name string").withColumn(
        "in_member_table", F.lit(True)
    )
    out = (
        all_cols.join(seen, ["column_name"], "left")
        .join(member_cols, ["column_name"], "left")
        .withColumn("files_total", F.lit(files_total))
    )
    in_registry = F.array_contains(reg, F.col("column_name"))
    files_with = F.coalesce(F.col("files_with_column"), F.lit(0))
    action = (
        F.when(in_registry & F.col("in_member_table").isNull(), F.lit("add"))
        .when(~in_registry, F.lit("propose"))
        .when(files_with < F.col("files_total"), F.lit("flag_missing"))
        .when(F.coalesce(F.col("files_moved"), F.lit(0)) > 0, F.lit("flag_moved"))
        .otherwise(F.lit("keep"))
    )
    return out.select(
        "column_name",
        in_registry.alias("in_registry"),
        F.coalesce(F.col("in_member_table"), F.lit(False)).alias("in_member_table"),
        files_with.cast("bigint").alias("files_with_column"),
        F.col("files_total").cast("bigint").alias("files_total"),
        action.alias("action"),
    )


def apply_additions(members: DataFrame, report: DataFrame) -> DataFrame:
    """The member table with every ``add`` column appended as a nullable string (NULL)."""
    adds = [r["column_name"] for r in report.where(F.col("action") == "add").select("column_name").collect()]
    for c in adds:
        if c not in members.columns:
            members = members.withColumn(c, F.lit(None).cast("string"))
    return members


def approvals(registry: DataFrame, headers: DataFrame, members: DataFrame, run_date: dt.date) -> DataFrame:
    """What the stored approved schema asks to change: column_name, action, data_type, files.

    ``registry`` is (column_name, data_type, approved_on); an approval counts from its day on.
    ``headers`` is (file_path, names) of all files. Names compare trimmed and in lower case, and
    of several approvals of one name the latest counts, then the smallest type. Actions: ``add``
    an approved column that ``members`` lacks, ``breaking`` for one of its columns that is not
    approved with its type, ``propose`` for a column that only files carry. ``files`` counts the
    files that carry the name. Columns that need no action are left out.
    """
    name = lambda c: F.lower(F.trim(c))
    latest = F.min(F.struct(-F.unix_date("approved_on"), "data_type"))["data_type"]
    approved = registry.where(F.col("approved_on") <= F.lit(run_date)).groupBy(name("column_name").alias("column_name")).agg(latest.alias("data_type"))
    known = {"integer": "int"}
    stored_types = [(f.name.lower(), known.get(f.dataType.typeName(), f.dataType.simpleString())) for f in members.schema.fields]
    stored_columns = headers.sparkSession.createDataFrame(stored_types, "column_name string, stored_type string")
    carried = headers.select("file_path", F.explode(F.transform("names", name)).alias("column_name")).where("column_name <> ''")
    files = carried.groupBy("column_name").agg(F.count_distinct("file_path").alias("files"))
    joined = approved.join(stored_columns, "column_name", "full").join(files, "column_name", "full")
    action = (
        F.when(F.col("stored_type").isNull() & F.col("data_type").isNotNull(), "add")
        .when(F.col("stored_type").isNotNull() & ~F.col("stored_type").eqNullSafe(F.col("data_type")), "breaking")
        .when(F.col("stored_type").isNull(), "propose")
    )
    return joined.select("column_name", action.alias("action"), "data_type", F.coalesce("files", F.lit(0)).alias("files")).where("action is not null")


def add_approved(members: DataFrame, report: DataFrame) -> DataFrame:
    """``members`` with every column that ``report`` (see ``approvals``) adds, NULL and of the approved type.

    Existing columns stay as they are, so a second reconciliation adds nothing.
    """
    added = report.where("action = 'add'").select("column_name", "data_type").orderBy("column_name").collect()
    return members.select("*", *[F.lit(None).cast(r["data_type"]).alias(r["column_name"]) for r in added])


class SchemaConflictError(ValueError):
    """A column exists on both sides with different types (a breaking change)."""


def align_schemas(target: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both frames the union of their columns before an upsert or append.

    New columns are accepted and are NULL on the side lacking them (old rows); a column
    whose type differs between the two sides is rejected. The target's column order comes
    first, then new columns in the incoming order.
    """
    t_types = {f.name: f.dataType for f in target.schema.fields}
    i_types = {f.name: f.dataType for f in incoming.schema.fields}
    clashes = sorted(c for c in t_types.keys() & i_types.keys() if t_types[c] != i_types[c])
    if clashes:
        raise SchemaConflictError(
            "type changes are not accepted: "
            + ", ".join(f"{c} {t_types[c].simpleString()} -> {i_types[c].simpleString()}" for c in clashes)
        )
    order = list(t_types) + [c for c in i_types if c not in t_types]

    def widen(df: DataFrame, types: dict) -> DataFrame:
        all_types = {**i_types, **t_types}
        return df.select(*[F.col(c) if c in types else F.lit(None).cast(all_types[c]).alias(c) for c in order])

    return widen(target, t_types), widen(incoming, i_types)
