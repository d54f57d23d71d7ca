"""Expose the member table and the audit ledger to ad hoc SQL as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEMBERS_VIEW = "members"
AUDIT_VIEW = "audit_log"


def register_views(spark: SparkSession, members: DataFrame, audit: DataFrame) -> None:
    members.createOrReplaceTempView(MEMBERS_VIEW)
    audit.createOrReplaceTempView(AUDIT_VIEW)


def query(members: DataFrame, audit: DataFrame, statement: str) -> DataFrame:
    """The result of any SQL ``statement`` over the two tables, named ``members`` and ``audit_log``."""
    register_views(members.sparkSession, members, audit)
    return members.sparkSession.sql(statement)
