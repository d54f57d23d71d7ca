"""SCD type-1 upsert of valid feed rows into the member table, and what it changes.

Matching is on ``MEMBER_KEY`` with NULL equal to NULL. Source rows of one key behave as if
their files were applied one at a time in ``(creation_date, file_name)`` order:

* the key's *first* row (earliest date, then file name) gives the fixed columns
  ``dob, gender, file_name, client_id``;
* its *newest* row (latest date, then earliest file name) gives the updatable columns
  ``phone, email, zip5, plan_id, creation_date, ingestion_time``;
* remaining ties go to the smallest ``(phone, email, zip5, plan_id, dob, gender)``, NULL first.

A target row takes the newest values only when that date is strictly later than its own;
it is judged alone, so repeated target keys stay repeated. Source keys absent from the
target are inserted. Nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import null_safe_match
from rosterflow.session import checkpoint_root
from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_KEY, UPDATABLE_COLUMNS

_TIE_BREAK = ["phone", "email", "zip5", "plan_id", "dob", "gender"]



@dataclass(frozen=True)
class UpsertSpec:
    """What an SCD type-1 upsert matches on and may change; defaults describe the member table.

    ``key``: match columns (NULL equals NULL). ``version``: a row is replaced only by a
    strictly greater value of it. ``updatable``: columns replaced then (the version among
    them). Every other column of ``columns`` is fixed at insert. ``order``: the order
    source files are applied in. ``tie_break``: remaining ties go to the smallest of these,
    NULL first.
    """

    key: tuple[str, ...] = tuple(MEMBER_KEY)
    version: str = "creation_date"
    updatable: tuple[str, ...] = tuple(UPDATABLE_COLUMNS)
    columns: tuple[str, ...] = tuple(MEMBER_COLUMNS)
    order: tuple[str, ...] = ("creation_date", "file_name")
    tie_break: tuple[str, ...] = tuple(_TIE_BREAK)

    @property
    def fixed(self) -> list[str]:
        return [c for c in self.columns if c not in self.key and c not in self.updatable]


MEMBERS = UpsertSpec()


def _descending(c: str, dtype: str) -> Column:
    """A value that sorts ascending in the reverse order of ``c``."""
    if dtype == "date":
        return -F.unix_date(F.col(c))
    if dtype.startswith("timestamp"):
        return -F.unix_micros(F.col(c))
    return -F.col(c)


def collapse_source(
    source: DataFrame,
    order: list[str] | None = None,
    extra_fixed: list[str] | None = None,
    spec: UpsertSpec = MEMBERS,
) -> DataFrame:
    """One row per key: fixed columns from the first row, updatable ones from the newest.

    The first row comes first in file application order (``order``, default
    ``spec.order``; a stream passes its arrival order). The newest row has the greatest
    version, then comes first in that order. ``extra_fixed`` columns travel with the first
    row. Uses ``min`` over structs (partial aggregation, so a key holding a large share of
    the rows never lands whole in one task). Struct ordering puts NULL fields first.
    """
    order = list(order or spec.order)
    extra_fixed = extra_fixed or []
    key = list(spec.key)
    ranked = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    ranked += [F.col(c).alias(f"t{i}") for i, c in enumerate(spec.tie_break)]
    first = F.min(F.struct(*ranked, *[F.col(c).alias(f"x_{c}") for c in spec.fixed + extra_fixed])).alias("first")
    version_type = dict(source.dtypes)[spec.version]
    newest = F.min(
        F.struct(
            _descending(spec.version, version_type).alias("d"),
            *ranked,
            *[F.col(c).alias(f"x_{c}") for c in spec.updatable],
        )
    ).alias("newest")
    agg = source.groupBy(*key).agg(first, newest)
    out = []
    for c in spec.columns:
        if c in key:
            out.append(F.col(c))
        elif c in spec.updatable:
            out.append(F.col(f"newest.x_{c}").alias(c))
        else:
            out.append(F.col(f"first.x_{c}").alias(c))
    return agg.select(*out, *[F.col(f"first.x_{c}").alias(c) for c in extra_fixed])


def collapse_once(
    source: DataFrame,
    order: list[str] | None = None,
    extra_fixed: list[str] | None = None,
    spec: UpsertSpec = MEMBERS,
) -> DataFrame:
    """``collapse_source``, computed once and stored as a reliable checkpoint.

    The upsert reads the collapsed source twice (updates and inserts) with different
    column needs, so Spark would otherwise validate and aggregate the feed twice.
    """
    checkpoint_root(source.sparkSession)
    return collapse_source(source, order, extra_fixed, spec).checkpoint()


def _match_target(target: DataFrame, collapsed: DataFrame, spec: UpsertSpec = MEMBERS) -> DataFrame:
    """Every target row with the collapsed source row of its key (or NULLs), plus a flag
    telling whether the source is strictly newer."""
    src = collapsed.select(
        *[F.col(k).alias(f"s_{k}") for k in spec.key],
        *[F.col(c).alias(f"s_{c}") for c in spec.updatable],
        F.lit(True).alias("s_present"),
    )
    cond = [target[k].eqNullSafe(src[f"s_{k}"]) for k in spec.key]
    joined = target.join(src, cond, "left")
    newer = F.coalesce(
        F.col("s_present") & (F.col(f"s_{spec.version}") > F.col(spec.version)), F.lit(False)
    )
    return joined.withColumn("_newer", newer)


def _apply(columns: list[str], spec: UpsertSpec = MEMBERS) -> list[Column]:
    out = []
    for c in columns:
        if c in spec.updatable:
            out.append(F.when(F.col("_newer"), F.col(f"s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def inserted_rows(
    target: DataFrame, collapsed: DataFrame, columns: list[str], spec: UpsertSpec = MEMBERS
) -> DataFrame:
    """Collapsed source rows whose key the target lacks."""
    key = list(spec.key)
    keys = target.select(*key)
    # Distinct keys, so a key repeated many times in the target is one build-side row.
    keys = keys.distinct()
    return collapsed.join(keys, null_safe_match(collapsed, keys, key), "left_anti").select(*columns)


def updated_rows(target: DataFrame, collapsed: DataFrame, spec: UpsertSpec = MEMBERS) -> DataFrame:
    """Target rows that strictly newer source rows would change, with those rows' updatable values as ``s_`` columns."""
    return _match_target(target, collapsed, spec).where("_newer")


def merge(
    target: DataFrame,
    source: DataFrame,
    order: list[str] | None = None,
    extra_fixed: list[str] | None = None,
    spec: UpsertSpec = MEMBERS,
) -> DataFrame:
    """The table after merging ``source`` rows into ``target``, telling what happened to each row.

    ``_change`` is ``insert``, ``update`` or NULL, and ``_before`` an updated row's former
    values. A job that stores these columns can read its changes back with ``changes_in``
    instead of matching again. ``order``: file application order (see ``collapse_source``).
    ``extra_fixed``: further columns both sides carry, set on insert and never updated.
    """
    extra_fixed = extra_fixed or []
    columns = list(spec.columns) + extra_fixed
    order = list(order or spec.order)
    target = target.select(*columns)
    collapsed = collapse_once(source.select(*dict.fromkeys(columns + order)), order, extra_fixed, spec)
    matched = _match_target(target, collapsed, spec).select(
        *_apply(columns, spec),
        F.when(F.col("_newer"), F.lit("update")).alias("_change"),
        F.when(F.col("_newer"), F.struct(*columns)).alias("_before"),
    )
    inserted = inserted_rows(target, collapsed, columns, spec).withColumn("_change", F.lit("insert"))
    return matched.unionByName(inserted, allowMissingColumns=True)


def changes_in(merged: DataFrame, columns: list[str]) -> DataFrame:
    """The row-level changes that a result of ``merge`` tells of, as ``change_feed`` returns them."""
    after = F.struct(*columns, F.when(F.col("_change") == "insert", "insert").otherwise("update_postimage").alias("_change_type"))
    before = F.struct(*[F.col(f"_before.{c}") for c in columns], F.lit("update_preimage").alias("_change_type"))
    images = F.when(F.col("_change") == "insert", F.array(after)).otherwise(F.array(before, after))
    return merged.where("_change is not null").select(F.inline(images))


def scd1_upsert(
    target: DataFrame,
    source: DataFrame,
    order: list[str] | None = None,
    extra_fixed: list[str] | None = None,
    spec: UpsertSpec = MEMBERS,
) -> DataFrame:
    """The table after merging ``source`` rows into ``target`` (the member table by default); see ``merge``."""
    return merge(target, source, order, extra_fixed, spec).select(*spec.columns, *(extra_fixed or []))


def change_feed(
    target: DataFrame, source: DataFrame, order: list[str] | None = None, spec: UpsertSpec = MEMBERS
) -> DataFrame:
    """Row-level changes ``scd1_upsert`` makes: an ``insert`` row per inserted key, and an
    ``update_preimage`` / ``update_postimage`` pair per target row it updates."""
    return changes_in(merge(target, source, order, spec=spec), list(spec.columns))


def match_counts(keys: DataFrame, target: DataFrame) -> DataFrame:
    """For each distinct key of ``keys``, how many target rows equal it NULL-safely (0 if none)."""
    k = keys.select(*MEMBER_KEY).distinct()
    # Pre-aggregate the target per key so the join sees one row per key on both sides.
    t = target.groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("master_rows"))
    t = t.select(*[F.col(c).alias(f"t_{c}") for c in MEMBER_KEY], "master_rows")
    cond = [k[c].eqNullSafe(t[f"t_{c}"]) for c in MEMBER_KEY]
    return k.join(t, cond, "left").select(
        *MEMBER_KEY, F.coalesce(F.col("master_rows"), F.lit(0)).cast("bigint").alias("master_rows")
    )


def ignored_updates(valid: DataFrame, target: DataFrame) -> DataFrame:
    """Per file, valid rows of keys already in the target that the strictly-newer rule skips:
    the key exists and no target row of it is older than the row's creation date."""
    t = target.groupBy(*MEMBER_KEY).agg(F.min("creation_date").alias("t_min_date"))
    t = t.select(*[F.col(c).alias(f"t_{c}") for c in MEMBER_KEY], "t_min_date")
    cond = [valid[c].eqNullSafe(t[f"t_{c}"]) for c in MEMBER_KEY]
    hit = valid.join(t, cond, "inner").where(~(F.col("t_min_date") < F.col("creation_date")))
    return hit.groupBy("client_id", "file_name").agg(F.count(F.lit(1)).alias("ignored"))
