"""Per-client changes to raw feed values, kept as configuration rows.

A transform names a raw column and an action: ``trim`` (spaces at both ends), ``upper``,
``strip_suffix`` (once, from the end) or ``replace`` (where the whole value equals the
argument). A client's enabled transforms are folded over each of its records in order, so a new
client or a corrected setting needs no code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import client_id_of, file_name_of
from rosterflow.operators.joins import attach_lookup
from rosterflow.operators.quality import FeedSplit, split_feed
from rosterflow.operators.rules import failed_rules
from rosterflow.schemas import FEED_FIELDS


def _changed(value: Column, transform: Column) -> Column:
    action, argument = transform["action"], transform["argument"]
    kept = F.substring(value, F.lit(1), F.length(value) - F.length(argument))
    return (
        F.when(action == "trim", F.trim(value))
        .when(action == "upper", F.upper(value))
        .when((action == "strip_suffix") & value.endswith(argument), kept)
        .when((action == "replace") & (value == argument), transform["replacement"])
        .otherwise(value)
    )


def apply_transforms(raw: DataFrame, transforms: DataFrame) -> DataFrame:
    """``raw`` after its clients' enabled ``transforms``, each seeing the result of the one before.

    Transforms apply in the order of step, then transform_id. NULL values stay NULL; unknown
    actions and column names do nothing, and records of other clients pass unchanged.
    """
    one = F.struct("step", "transform_id", "column_name", "action", "argument", "replacement")
    per_client = transforms.where("enabled").groupBy(F.col("client_id").alias("_client")).agg(F.array_sort(F.collect_list(one)).alias("_transforms"))
    joined = attach_lookup(raw.withColumn("_client", client_id_of(file_name_of("file_path"))), per_client, ["_client"])

    def after(column: str) -> Column:
        own = F.filter("_transforms", lambda t: t["column_name"] == column)
        return F.when(F.size(own) > 0, F.aggregate(own, F.col(column), _changed)).otherwise(F.col(column))

    return joined.select(*[after(c).alias(c) if c in FEED_FIELDS else c for c in raw.columns])


def configured_split(raw: DataFrame, transforms: DataFrame, rules: DataFrame, run_time: dt.datetime) -> FeedSplit:
    """The feed split as each client's settings say: its transforms, then its rules and the common ones.

    Quarantined rows list the common rules they fail, then their client's. Clients without
    settings get what ``split_feed`` gives them.
    """
    original = F.struct(*FEED_FIELDS, "file_path").alias("original")
    checked = failed_rules(apply_transforms(raw.select(*FEED_FIELDS, "file_path", original), transforms), rules)
    reasons = F.coalesce(F.transform("failed", lambda r: r["reason"]), F.array().cast("array<string>"))
    return split_feed(checked.withColumn("rule_reasons", reasons).drop("failed"), run_time, found_reasons="rule_reasons", keep=["original"])


def still_failing(split: FeedSplit) -> DataFrame:
    """The original text values of the records that a ``configured_split`` quarantines."""
    return split.tagged.where(F.size("quarantine_reason") > 0).select("original.*")
