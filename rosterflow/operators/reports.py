"""Reports over the member table and the audit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def members_per_client(members: DataFrame) -> DataFrame:
    """Per client: distinct member ids and their ascending list.

    Pairs are de-duplicated first (a shuffle on both columns, so no client holds a hot
    partition while counting); only the final id list of a client is gathered in one row,
    as the report's shape requires. ``member_counts_per_client`` is the count-only form.
    """
    pairs = members.select("client_id", "member_id").where(F.col("member_id").isNotNull()).distinct()
    ids = pairs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_members"),
        F.sort_array(F.collect_list("member_id")).alias("unique_members"),
    )
    clients = members.select("client_id").distinct()
    return clients.join(ids, ["client_id"], "left").select(
        "client_id",
        F.coalesce(F.col("total_members"), F.lit(0)).cast("bigint").alias("total_members"),
        F.coalesce(F.col("unique_members"), F.array().cast("array<int>")).alias("unique_members"),
    )


def member_counts_per_client(members: DataFrame) -> DataFrame:
    """Per client, the number of distinct member ids (the report without the id list)."""
    return members.groupBy("client_id").agg(F.count_distinct("member_id").alias("members"))


def top_zips(members: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ZIP codes with the most distinct members; ties go to the smaller ZIP."""
    per_zip = (
        members.where(F.col("zip5").isNotNull())
        .select("zip5", "member_id")
        .distinct()
        .groupBy("zip5")
        .agg(F.count("member_id").alias("members"))
    )
    return per_zip.orderBy(F.desc("members"), F.asc("zip5")).limit(k)


def error_rate_expr(invalid: str = "invalid_count", total: str = "total_rows"):
    """100 * invalid / total in exact decimal arithmetic, rounded half up to two places;
    NULL when total is 0."""
    return F.round(F.try_divide(F.lit(100).cast("decimal(3,0)") * F.col(invalid), F.col(total)), 2).cast("decimal(29,2)")


def ingestion_error_rate(ledger: DataFrame) -> DataFrame:
    """Per ledger row (repeats kept): the share of the file's records that did not become valid."""
    return ledger.select("file_name", "client_id", error_rate_expr().alias("ingestion_error_rate"))


def plan_mix_by_client(members: DataFrame) -> DataFrame:
    """Gold aggregate: distinct members per (client, plan)."""
    return (
        members.select("client_id", "plan_id", "member_id")
        .distinct()
        .groupBy("client_id", "plan_id")
        .agg(F.count("member_id").alias("members"))
    )


def age_gender_mix(members: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Per (client, gender, age band) row counts; age in whole years completed on ``as_of``."""
    ref = F.lit(as_of).cast("date")
    dob = F.col("dob")
    years = F.year(ref) - F.year(dob)
    birthday_later = (F.month(dob) > F.month(ref)) | (
        (F.month(dob) == F.month(ref)) & (F.dayofmonth(dob) > F.dayofmonth(ref))
    )
    age = years - F.when(birthday_later, 1).otherwise(0)
    band = (
        F.when(dob.isNull(), "unknown")
        .when(dob > ref, "future")
        .when(age < 18, "0-17")
        .when(age < 35, "18-34")
        .when(age < 50, "35-49")
        .when(age < 65, "50-64")
        .otherwise("65+")
    )
    return members.groupBy("client_id", "gender", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def master_key_duplicates(members: DataFrame) -> DataFrame:
    """Member keys held by more than one row (NULL equal to NULL in grouping)."""
    return (
        members.groupBy("member_id", "first_name", "last_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def stale_members_by_client(members: DataFrame, as_of: str = "2026-01-01", max_age_days: int = 180) -> DataFrame:
    """Per client: member rows whose latest file (``creation_date``) is more than
    ``max_age_days`` before ``as_of``, next to all of the client's rows."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("creation_date"))
    return members.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(age > max_age_days).alias("stale_rows"),
    )
