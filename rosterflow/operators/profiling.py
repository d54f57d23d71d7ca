"""Feed profiling: volumes, birth-date layouts, identifier collisions and conflicts.

All of these read the validated feed (or the raw one) and aggregate; repeated and hot
member ids (placeholders such as a single id shared by many people) are de-duplicated
before the final group so no group is collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions import DOB_LAYOUTS, client_id_of, dob_layout, file_name_of, parse_dob
from rosterflow.schemas import MEMBER_KEY


def client_daily_volume(normalized: DataFrame, valid: DataFrame) -> DataFrame:
    """Per (client, business date): files, records, valid rows and distinct valid members."""
    received = normalized.groupBy("client_id", "creation_date").agg(
        F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("records")
    )
    kept = valid.groupBy("client_id", "creation_date").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.count_distinct("member_id").alias("members")
    )
    kept = kept.select(
        F.col("client_id").alias("k_client"), F.col("creation_date").alias("k_date"), "valid_rows", "members"
    )
    cond = [received["client_id"].eqNullSafe(kept["k_client"]), received["creation_date"].eqNullSafe(kept["k_date"])]
    return received.join(kept, cond, "left").select(
        "client_id",
        "creation_date",
        F.col("files").cast("bigint").alias("files"),
        F.col("records").cast("bigint").alias("records"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )


def client_format_profile(raw_with_client: DataFrame) -> DataFrame:
    """Per (client, birth-date layout): records and how many of them parse."""
    return raw_with_client.groupBy("client_id", dob_layout("dob").alias("layout")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(parse_dob("dob")).alias("parsed")
    )


def dob_layout_mismatch(profile: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered clients whose dominant observed layout differs from the configured one."""
    known = profile.where(F.col("layout").isin([layout for _, layout in DOB_LAYOUTS]))
    dominant = known.groupBy("client_id").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("layout").alias("layout"))).alias("top"),
        F.sum("rows").alias("known_rows"),
    )
    joined = registry.select("client_id", "dob_layout").join(dominant, ["client_id"], "inner")
    return joined.where(F.col("top.layout") != F.col("dob_layout")).select(
        "client_id",
        F.col("dob_layout").alias("configured"),
        F.col("top.layout").alias("observed"),
        (-F.col("top.neg_rows") / F.col("known_rows")).cast("double").alias("share"),
    )


def cross_client_members(valid: DataFrame) -> DataFrame:
    """Member ids arriving from more than one client, with those clients in order."""
    pairs = valid.select("member_id", "client_id").distinct()
    return (
        pairs.groupBy("member_id")
        .agg(F.sort_array(F.collect_list("client_id")).alias("clients"), F.count(F.lit(1)).alias("client_count"))
        .where(F.col("client_count") > 1)
    )


def key_conflicts(valid: DataFrame) -> DataFrame:
    """(member id, file) pairs with more than one distinct valid row."""
    return (
        valid.groupBy("member_id", "file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def future_dob_members(valid: DataFrame) -> DataFrame:
    """Valid rows born after their file's business date (validation lets them through)."""
    return (
        valid.where(F.col("dob") > F.col("creation_date"))
        .select("member_id", "first_name", "last_name", "dob", "file_name")
        .distinct()
    )


def plan_membership_by_month(valid: DataFrame) -> DataFrame:
    """Distinct members per plan and business month."""
    month = F.trunc("creation_date", "month")
    return (
        valid.select("plan_id", month.alias("month"), "member_id")
        .distinct()
        .groupBy("plan_id", "month")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def shared_contacts(valid: DataFrame) -> DataFrame:
    """Normalized phone numbers held by more than one member id."""
    return (
        valid.where(F.col("phone").isNotNull())
        .select("phone", "member_id")
        .distinct()
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
    )


def suspect_member_ids(valid: DataFrame, min_names: int = 5) -> DataFrame:
    """Member ids carried by more than ``min_names`` distinct (first, last) name pairs."""
    names = (
        valid.select("member_id", "first_name", "last_name")
        .distinct()
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("name_pairs"))
        .where(F.col("name_pairs") > min_names)
    )
    rows = valid.groupBy("member_id").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(rows, ["member_id"], "inner").select("member_id", "name_pairs", "rows")


def name_variant_keys(valid: DataFrame) -> DataFrame:
    """Member keys equal once names are trimmed of spaces and lower-cased."""
    keys = valid.select(*MEMBER_KEY).distinct()
    folded = keys.select(
        "member_id",
        F.lower(F.trim("first_name")).alias("first_folded"),
        F.lower(F.trim("last_name")).alias("last_folded"),
    )
    return (
        folded.groupBy("member_id", "first_folded", "last_folded")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def quarantine_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Per (client, file, reason): quarantined rows carrying that reason."""
    name = file_name_of("file_path")
    return (
        quarantine.select(
            client_id_of(name).alias("client_id"),
            name.alias("file_name"),
            F.explode("quarantine_reason").alias("reason"),
        )
        .groupBy("client_id", "file_name", "reason")
        .agg(F.count(F.lit(1)).alias("quarantined"))
    )


__all__ = [
    "client_daily_volume",
    "client_format_profile",
    "cross_client_members",
    "dob_layout_mismatch",
    "future_dob_members",
    "key_conflicts",
    "name_variant_keys",
    "plan_membership_by_month",
    "quarantine_reason_counts",
    "shared_contacts",
    "suspect_member_ids",
]


def reason_share_by_client(normalized_tagged: DataFrame) -> DataFrame:
    """Per (client, reason): records failing that rule and their share (percent) of all the
    client's records, for upstream data-quality follow-up."""
    per_client = normalized_tagged.groupBy("client_id").agg(F.count(F.lit(1)).alias("records"))
    failing = (
        normalized_tagged.select("client_id", F.explode("quarantine_reason").alias("reason"))
        .groupBy("client_id", "reason")
        .agg(F.count(F.lit(1)).alias("failing"))
    )
    return failing.join(per_client, ["client_id"]).select(
        "client_id",
        "reason",
        "failing",
        "records",
        (F.lit(100.0) * F.col("failing") / F.col("records")).alias("share_pct"),
    )


def quarantine_trend(tagged: DataFrame, reasons: list[str]) -> DataFrame:
    """Per (client, reason, business week): records and how many of them failed that rule.

    Weeks without that failure are listed too, so a fault that was mended shows; rules that no
    record of the client ever failed are not.
    """
    week = F.trunc("creation_date", "week").alias("week_start")
    failing = [F.count_if(F.array_contains("quarantine_reason", r)).alias(f"failing_{i}") for i, r in enumerate(reasons)]
    weeks = tagged.groupBy("client_id", week).agg(F.count(F.lit(1)).alias("records"), *failing)
    by_reason = F.array(
        *[F.struct(F.lit(r).alias("reason"), F.col(f"failing_{i}").alias("quarantined")) for i, r in enumerate(reasons)]
    )
    rows = weeks.select("client_id", "week_start", "records", F.inline(by_reason))
    ever = F.sum("quarantined").over(Window.partitionBy("client_id", "reason"))
    share = F.lit(100.0) * F.col("quarantined") / F.col("records")
    return rows.withColumn("ever", ever).where(F.col("ever") > 0).select(
        "client_id", "reason", "week_start", "records", "quarantined", share.alias("invalid_pct")
    )
