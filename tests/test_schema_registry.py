"""Which columns a reconciliation adds to the member table, and which it only proposes."""

from __future__ import annotations

from rosterflow.plans import schema_registry
from rosterflow.schemas import FEED_FIELDS, MEMBER_SCHEMA_DDL


def test_only_approved_columns_are_added(spark):
    members = spark.createDataFrame([], MEMBER_SCHEMA_DDL)
    # Made-up headers: an approved extra column, one nobody approved, and a missing last column.
    headers = [("/a.csv", [*FEED_FIELDS, "middle_name", "junk"]), ("/b.csv", FEED_FIELDS[:-1])]
    headers = spark.createDataFrame(headers, "file_path string, names array<string>")
    report = schema_registry.reconcile(headers, members, approved=["middle_name"])
    actions = {r.column_name: r.action for r in report.collect()}
    assert actions["middle_name"] == "add"
    assert actions["junk"] == "propose"
    assert actions[FEED_FIELDS[-1]] == "flag_missing"
    assert actions[FEED_FIELDS[0]] == "keep"
    widened = schema_registry.apply_additions(members, report)
    assert widened.columns == [*members.columns, "middle_name"]
