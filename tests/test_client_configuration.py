"""Per-client transforms and rules, and jobs on quarantined or retracted records, against plain Python and SQL."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterflow import defaults, jobs, reference_sql
from rosterflow.operators import quality, transforms
from tests.compare import FEED, canon, duck, spark_rows, with_feed

FOLDERS = ["sf0.001", "odd"]


def feed_rows(con):
    return [dict(zip(FEED, r)) for r in con.execute(f"SELECT {', '.join(FEED)} FROM enrollment_rows").fetchall()]


def changed(record, settings):
    """One record after its client's transforms, one after the other."""
    record = dict(record)
    client = record["file_path"].split("/")[-1].split("_")[0]
    for owner, column, action, argument, replacement in settings:
        value = record.get(column)
        if owner != client or column not in FEED[:9] or value is None:
            continue
        if action == "trim":
            value = value.strip(" ")
        elif action == "upper":
            value = value.upper()
        elif action == "strip_suffix" and value.endswith(argument):
            value = value[: len(value) - len(argument)]
        elif action == "replace" and value == argument:
            value = replacement
        record[column] = value
    return record


def configured(tables_dir, records):
    """The stored tables with ``records`` changed and without those that fail a client's rule, and how many rows each file had."""
    con = duck(tables_dir)
    order = "SELECT client_id, column_name, action, argument, replacement FROM client_transforms WHERE enabled ORDER BY step, transform_id"
    records = [changed(r, con.execute(order).fetchall()) for r in records]
    failing = with_feed(tables_dir, records).execute(reference_sql.compose("client_rules_check")).fetchall()
    failing = {tuple(r[:10]) for r in failing}
    passing = [r for r in records if tuple(r[c] for c in FEED) not in failing]
    return with_feed(tables_dir, passing), Counter(r["file_path"].split("/")[-1] for r in records)


@pytest.mark.parametrize("folder", FOLDERS)
def test_configured_rows_are_changed_before_they_are_judged(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con, totals = configured(d, feed_rows(duck(d)))
    want = [(*r[:13], totals[r[9]]) for r in con.execute(reference_sql.compose("clean_and_split")).fetchall()]
    assert spark_rows(jobs.configured_clean(spark, d)) == canon(want)


def test_transforms_follow_their_order_and_keep_missing_values(spark):
    # Made-up records and settings.
    rows = [("A_2025-01-01.csv", " 12-x-x ", None), ("B_2025-01-01.csv", " 12-x-x ", "n/a"), ("A_2025-01-01.csv", "12", "n/a")]
    raw = spark.createDataFrame([(i, None, None, None, None, None, None, None, p, f) for f, i, p in rows], ", ".join(f"{c} string" for c in FEED))
    settings = [(1, "A", "member_id", 2, "strip_suffix", "-x", None), (2, "A", "member_id", 1, "trim", None, None), (3, "A", "plan_id", 1, "replace", "n/a", None)]
    settings += [(4, "A", "member_id", 3, "unknown", "12", "99"), (5, "A", "file_path", 1, "upper", None, None)]
    kinds = "transform_id long, client_id string, column_name string, step int, action string, argument string, replacement string"
    table = spark.createDataFrame(settings, kinds).withColumn("enabled", F.lit(True))
    found = transforms.apply_transforms(raw, table).select("member_id", "plan_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([("12-x", None), (" 12-x-x ", "n/a"), ("12", None)], key=repr)


def test_the_feed_is_not_moved_by_file_to_attach_totals(spark, small_dir):
    """With a static limit far below the feed's size, only the stored totals travel."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(64 * 1024))
    try:
        raw = spark.read.parquet(os.path.join(small_dir, "enrollment_rows.parquet"))
        plan = quality.split_feed(raw, defaults.RUN_TIME).valid._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
