"""Per-client validation rules kept as configuration rows.

A rule names a raw column and a check: ``required``, ``prefix``, ``pattern`` (the whole
value must match), ``max_length`` or ``one_of`` (a '|'-separated list). Each client's
enabled rules are gathered into one small array and broadcast; every record is then checked
against its client's array with higher-order functions, so the feed is read once and never
shuffled or exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import client_id_of, file_name_of
from rosterflow.operators.joins import attach_lookup
from rosterflow.schemas import FEED_FIELDS


def _failed(rule: Column, value: Column) -> Column:
    kind, arg = rule["check_kind"], rule["argument"]
    return (
        F.when(kind == "required", value.isNull() | F.regexp_like(value, F.lit(r"^\s*$")))
        .when(kind == "prefix", value.isNull() | ~value.startswith(arg))
        .when(kind == "pattern", value.isNull() | ~F.regexp_like(value, F.concat(F.lit(r"\A(?:"), arg, F.lit(r")\z"))))
        .when(kind == "max_length", F.coalesce(F.length(value) > arg.try_cast("int"), F.lit(False)))
        .when(kind == "one_of", value.isNull() | ~F.array_contains(F.split(arg, r"\|"), value))
        .otherwise(F.lit(False))
    )


def rules_by_client(rules: DataFrame) -> DataFrame:
    """Enabled rules per client as an array ordered by rule id."""
    rule = F.struct("rule_id", "column_name", "check_kind", "argument", "reason")
    return (
        rules.where(F.col("enabled"))
        .groupBy("client_id")
        .agg(F.array_sort(F.collect_list(rule)).alias("_rules"))
    )


def failed_rules(raw: DataFrame, rules: DataFrame, how: str = "left") -> DataFrame:
    """``raw`` with ``failed``: the rules of its client that each record fails, in rule-id order.

    Records of clients without rules have NULL, or are left out where ``how`` is ``inner``.
    """
    with_client = raw.withColumn("_client", client_id_of(file_name_of("file_path")))
    per_client = rules_by_client(rules).withColumnRenamed("client_id", "_client")
    joined = attach_lookup(with_client, per_client, ["_client"], how=how)
    values = F.map_from_arrays(
        F.array(*[F.lit(c) for c in FEED_FIELDS]), F.array(*[F.col(c) for c in FEED_FIELDS])
    )
    failed = F.filter("_rules", lambda r: _failed(r, F.try_element_at(values, r["column_name"])))
    return joined.withColumn("failed", failed).drop("_client", "_rules")


def client_rules_check(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Records failing at least one of their client's rules, with the failed rule ids and
    reasons in rule-id order; repeated records stay repeated."""
    out = failed_rules(raw.select(*FEED_FIELDS, "file_path"), rules, how="inner").where(F.size("failed") > 0)
    return out.select(
        *FEED_FIELDS,
        "file_path",
        F.transform("failed", lambda r: r["rule_id"]).alias("failed_rules"),
        F.transform("failed", lambda r: r["reason"]).alias("reasons"),
    )
