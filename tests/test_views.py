"""The member table and the audit ledger answer SQL through their views."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rosterflow.sources import views
from rosterflow.sources.tables import read_table


def test_sql_over_both_views(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    members, ledger = read_table(spark, tables, "member_master"), read_table(spark, tables, "ingest_ledger")
    views.register_views(spark, members, ledger)
    got = spark.sql(
        f"WITH files AS (SELECT client_id, count(*) AS files FROM {views.AUDIT_VIEW} GROUP BY client_id) "
        f"SELECT client_id, files, count(*) AS members FROM {views.MEMBERS_VIEW} JOIN files USING (client_id) GROUP BY ALL"
    )
    files = {r.client_id: r["count"] for r in ledger.groupBy("client_id").count().collect()}
    rows = {r.client_id: r["count"] for r in members.groupBy("client_id").count().collect()}
    assert {tuple(r) for r in got.collect()} == {(c, files[c], n) for c, n in rows.items() if c in files}
