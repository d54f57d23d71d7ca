"""Partitioned layout, pruning, and stored rewrites of the member table."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from rosterflow.plans import maintenance
from rosterflow.session import new_work_dir
from rosterflow.sources.tables import read_table


def test_partitioned_layout_and_client_pruning(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    members = read_table(spark, d, "member_master")
    path = new_work_dir(spark, "partitioned")
    maintenance.write_partitioned(members, path)
    folders = glob.glob(os.path.join(path, "creation_date=*", "client_id=*"))
    pairs = {(r.creation_date.isoformat(), r.client_id) for r in members.select("creation_date", "client_id").distinct().collect()}
    assert {(f.split("creation_date=")[1].split("/")[0], f.rsplit("client_id=", 1)[1]) for f in folders} == pairs
    client = members.select("client_id").orderBy("client_id").first()[0]
    one = maintenance.read_partitioned(spark, path, client)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(client_id" in plan
    assert one.where(F.col("client_id") != client).count() == 0
    assert one.count() == members.where(F.col("client_id") == client).count()


def test_purge_and_erase_keep_other_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    members, changes = read_table(spark, d, "member_master"), read_table(spark, d, "member_changes")
    client = maintenance.largest_client(members)
    purged = maintenance.purge_client(members, client)
    assert purged.where(F.col("client_id") == client).count() == 0
    assert purged.count() == members.count() - members.where(F.col("client_id") == client).count()
    m = maintenance.smallest_shared_member(members, changes)
    assert maintenance.erase_member(changes, m).where(F.col("member_id") == m).count() == 0
    assert maintenance.erase_member(members, m).count() == members.where(F.col("member_id") != m).count()
