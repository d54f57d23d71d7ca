"""Client rules and monitoring alerts on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosterflow.operators import monitoring, rules
from rosterflow.schemas import LEDGER_SCHEMA_DDL, RAW_SCHEMA_DDL

UTC = dt.timezone.utc


def test_client_rules_each_kind(spark):
    # Made-up roster records and per-client rules.
    path = "/x/clientA_2025-01-01.csv"
    feed = spark.createDataFrame(
        [
            ("1", " ", "Lee", None, "F", None, None, "12345", "PLN100", path),
            ("2", "Ann", "Lee", None, "Q", None, None, "123456", "PLN300", path),
            ("3", "Ann", "Lee", None, "M", None, None, "1234", "PLN100", "/x/clientB_2025-01-01.csv"),
        ],
        RAW_SCHEMA_DDL + ", file_path string",
    )
    client_rules = spark.createDataFrame(
        [
            (1, "clientA", "first_name", "required", None, "Missing first name", True),
            (2, "clientA", "plan_id", "prefix", "PLN1", "Plan not offered", True),
            (3, "clientA", "zip5", "pattern", "[0-9]{5}", "Bad ZIP", True),
            (4, "clientA", "zip5", "max_length", "5", "ZIP too long", True),
            (5, "clientA", "gender", "one_of", "F|M", "Unknown gender", True),
            (6, "clientA", "last_name", "required", None, "never applied", False),
        ],
        "rule_id bigint, client_id string, column_name string, check_kind string, argument string, reason string, enabled boolean",
    )
    got = {r.member_id: (r.failed_rules, r.reasons) for r in rules.client_rules_check(feed, client_rules).collect()}
    assert got == {
        "1": ([1], ["Missing first name"]),
        "2": ([2, 3, 4, 5], ["Plan not offered", "Bad ZIP", "ZIP too long", "Unknown gender"]),
    }


def test_quality_alert_boundary_and_default_threshold(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    ledger = spark.createDataFrame(
        [
            ("clientA", "a1.csv", None, 100, 95, 5, t, "r"),  # exactly 5 %: no alert
            ("clientA", "a2.csv", None, 100, 94, 6, t, "r"),  # 6 % > 5 % default
            ("clientA", "a2.csv", None, 100, 94, 6, t, "r"),  # retried write: once
            ("clientB", "b1.csv", None, 3, 2, 1, t, "r"),  # 33.33 % <= 40 % threshold
            ("clientC", "c1.csv", None, 0, 0, 0, t, "r"),  # header-only: skipped
        ],
        LEDGER_SCHEMA_DDL,
    )
    registry = spark.createDataFrame(
        [("clientA", None), ("clientB", 40.0)], "client_id string, max_invalid_pct double"
    )
    got = [(r.file_name, r.error_rate, r.threshold) for r in monitoring.quality_alerts(ledger, registry).collect()]
    assert got == [("a2.csv", 6.0, 5.0)]


def test_freshness_alerts(spark):
    now = dt.datetime(2026, 1, 1, tzinfo=UTC)
    ledger = spark.createDataFrame(
        [
            ("clientA", "a.csv", None, 1, 1, 0, now - dt.timedelta(hours=30), "r"),
            ("clientB", "b.csv", None, 1, 1, 0, now - dt.timedelta(hours=10), "r"),
            ("clientB", "b2.csv", None, 1, 1, 0, now + dt.timedelta(hours=1), "r"),  # after now: ignored
        ],
        LEDGER_SCHEMA_DDL,
    )
    registry = spark.createDataFrame(
        [
            ("clientA", True, 24, dt.date(2020, 1, 1)),
            ("clientB", True, 24, dt.date(2020, 1, 1)),
            ("clientC", True, 24, dt.date(2020, 1, 1)),  # never ingested
            ("clientD", False, 24, dt.date(2020, 1, 1)),  # inactive
            ("clientE", True, 24, dt.date(2026, 2, 1)),  # not onboarded yet
        ],
        "client_id string, active boolean, expected_every_hours int, onboarded_on date",
    )
    got = {r.client_id: r.hours_since for r in monitoring.freshness_alerts(ledger, registry, now).collect()}
    assert got == {"clientA": 30.0, "clientC": None}


def test_pattern_rules_match_the_whole_value_with_its_line_end(spark):
    value = F.struct(*[F.lit(x).alias(n) for x, n in (("pattern", "check_kind"), ("[0-9]{5}", "argument"))])
    rows = spark.createDataFrame([("12345",), ("12345\n",)], "zip5 string")
    assert [r[0] for r in rows.select(rules._failed(value, F.col("zip5"))).collect()] == [False, True]


def test_clients_that_start_after_the_period_miss_no_day(spark):
    registry = spark.createDataFrame(
        [("late", True, dt.date(2026, 1, 3)), ("new", True, dt.date(2025, 12, 30))], "client_id string, active boolean, onboarded_on date"
    )
    paths = spark.createDataFrame([("/in/new_2025-12-31.csv",)], "file_path string")
    got = [tuple(r) for r in monitoring.missing_file_days(registry, paths).collect()]
    assert got == [("new", dt.date(2025, 12, 30))]
