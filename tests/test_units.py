"""Unit tests of normalizers, validation rules and the upsert on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosterflow.operators import quality, upsert
from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_SCHEMA_DDL, RAW_SCHEMA_DDL

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA_DDL + ", file_path string")


def test_normalizers(spark):
    # Made-up roster records: one odd shape of each value per row.
    rows = [
        ("  77", "Ona", "Reyk", "11/02/1962", "F", "202-330-9981", None, "00417", "PLN300", "/in/north_2025-06-30.csv"),
        ("0045", "Ivo", "Tam", "1971/09/04", "Male", "(413) 208 7765", None, "88310-0042", "PLN450", "/in/south_2025-07-01_1.csv"),
        ("n.a.", "Uwe", "Lind", "17 Nov 1999", "U", "", None, "7", None, "/in/south_members_20250701.csv"),
        ("-3", None, "Quist", "31/31/2001", None, None, None, "none", "PLN200", "/in/east_2025-13-01.csv"),
    ]
    got = quality.normalize_feed(raw(spark, rows)).collect()
    assert [r.member_id for r in got] == [77, 45, None, -3]
    assert [r.gender for r in got][:2] == ["FEMALE", "MALE"]
    assert [r.phone for r in got][:2] == ["2023309981", "4132087765"]
    assert [r.zip5 for r in got] == [417, 88310, 7, None]
    assert [r.dob for r in got] == [dt.date(1962, 11, 2), dt.date(1971, 4, 9), dt.date(1999, 11, 17), None]
    assert [r.client_id for r in got] == ["north", "south", "south", "east"]
    assert [r.creation_date for r in got] == [dt.date(2025, 6, 30), dt.date(2025, 7, 1), None, None]


def test_reasons_in_rule_order(spark):
    # Made-up records: missing id, bad plan, bad date, undated file name.
    rows = [
        (None, "A", "B", "03/20/1985", "M", None, None, None, "PLN1", "/x/c_2024-01-01.csv"),
        ("5", "A", "B", "03/20/1985", "M", None, None, None, "BAD100", "/x/c_2024-01-01.csv"),
        ("abcd", "A", "B", "13-99-2025", "M", None, None, None, None, "/x/c_members.csv"),
        ("6", "A", "B", "03/20/1985", "M", None, None, None, "PLN1", "/x/c_2024-01-01.csv"),
    ]
    got = [r.quarantine_reason for r in quality.tag_reasons(quality.normalize_feed(raw(spark, rows))).collect()]
    assert got == [
        [quality.REASON_ID_OR_PLAN, quality.REASON_ID_FORMAT],
        [quality.REASON_ID_OR_PLAN],
        [quality.REASON_ID_OR_PLAN, quality.REASON_ID_FORMAT, quality.REASON_DOB, quality.REASON_FILE_DATE],
        [],
    ]


def test_split_counts_and_dedup(spark):
    # Made-up file with an exact repeat, a conflicting row and a bad row.
    f = "/x/clientA_2024-01-10.csv"
    good = ("101", "A", "B", "03/20/1985", "M", "1", "e", "12345", "PLN1", f)
    rows = [good, good, ("101", "A", "B", "03/20/1985", "M", "2", "e", "12345", "PLN1", f), (None,) * 9 + (f,)]
    split = quality.split_feed(raw(spark, rows), RUN)
    valid = split.valid.collect()
    assert len(valid) == 2 and {r.total_rows for r in valid} == {4}
    assert split.quarantine.count() == 1


def _members(spark, rows):
    return spark.createDataFrame(rows, MEMBER_SCHEMA_DDL)


def _row(mid, first, last, phone, date, file_name="c_x.csv", dob=dt.date(1990, 1, 1), gender="MALE"):
    t = dt.datetime(2025, 1, 1)
    return (mid, first, last, dob, gender, phone, "e", 1, "PLN1", file_name, "c", date, t)


def test_upsert_cases(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    target = _members(spark, [_row(1, "A", "B", "111", d2), _row(2, None, None, "222", d2), _row(3, "C", "D", "333", d2)])
    source = _members(
        spark,
        [
            _row(1, "A", "B", None, d3, "c_new.csv", dob=dt.date(2000, 1, 1)),  # newer, NULL phone overwrites
            _row(2, None, None, "999", d1),  # older: no change; NULL names match
            _row(3, "c", "D", "444", d3),  # other case: a new key
            _row(4, "E", "F", "555", d1, "c_b.csv"),  # same key twice: one row
            _row(4, "E", "F", "666", d3, "c_a.csv"),
        ],
    )
    out = {(r.member_id, r.first_name): r for r in upsert.scd1_upsert(target, source).collect()}
    assert len(out) == 5
    assert out[(1, "A")].phone is None and out[(1, "A")].creation_date == d3
    assert out[(1, "A")].dob == dt.date(1990, 1, 1) and out[(1, "A")].file_name == "c_x.csv"
    assert out[(2, None)].phone == "222"
    assert out[(3, "c")].phone == "444" and out[(3, "C")].phone == "333"
    assert out[(4, "E")].phone == "666" and out[(4, "E")].file_name == "c_b.csv"
    again = upsert.scd1_upsert(upsert.scd1_upsert(target, source), source)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(
        map(tuple, upsert.scd1_upsert(target, source).collect()), key=repr
    )


def test_change_feed_reconciles(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    target = _members(spark, [_row(1, "A", "B", "1", d1), _row(2, "A", "B", "2", d2)])
    source = _members(spark, [_row(1, "A", "B", "9", d2), _row(3, "Z", "Z", "3", d1)])
    feed = upsert.change_feed(target, source)
    kinds = sorted(r._change_type for r in feed.collect())
    assert kinds == ["insert", "update_postimage", "update_preimage"]
    before = {tuple(r) for r in target.collect()}
    pre = {tuple(r)[:-1] for r in feed.where(F.col("_change_type") == "update_preimage").collect()}
    post = {tuple(r)[:-1] for r in feed.where(F.col("_change_type") != "update_preimage").collect()}
    after = {tuple(r) for r in upsert.scd1_upsert(target, source).select(*MEMBER_COLUMNS).collect()}
    assert (before - pre) | post == after


def test_upsert_spec_for_another_table(spark):
    # A made-up price list keyed by sku, versioned by a timestamp.
    spec = upsert.UpsertSpec(
        key=("sku",),
        version="updated_at",
        updatable=("price", "updated_at"),
        columns=("sku", "name", "price", "updated_at"),
        order=("updated_at",),
        tie_break=("price",),
    )
    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    schema = "sku string, name string, price int, updated_at timestamp"
    target = spark.createDataFrame([("a", "apple", 1, t2), ("b", "bean", 2, t2)], schema)
    source = spark.createDataFrame(
        [("a", "APPLE", 5, t3), ("a", "apple2", 4, t3), ("b", "bean", 9, t1), ("c", "corn", 7, t1), ("c", "CORN", 8, t2)],
        schema,
    )
    out = {r.sku: tuple(r) for r in upsert.scd1_upsert(target, source, spec=spec).collect()}
    assert out["a"] == ("a", "apple", 4, t3)  # newer: price and time replaced, name kept
    assert out["b"] == ("b", "bean", 2, t2)  # older source: unchanged
    assert out["c"] == ("c", "corn", 8, t2)  # inserted: name from the first, price from the newest


def test_protect_pii_actions(spark):
    import hashlib

    from rosterflow.operators import privacy

    # Made-up member row and access policy for the test.
    members = _members(spark, [_row(7, "Ann", "Lee", "5551234567", dt.date(2025, 1, 1), dob=dt.date(1980, 5, 6))])
    members = members.withColumn("zip5", F.lit(2706))
    policy = spark.createDataFrame(
        [
            ("support", "member_id", "hash"),
            ("support", "first_name", "keep"),
            ("support", "last_name", "drop"),
            ("support", "phone", "mask"),
            ("support", "dob", "year"),
            ("support", "zip5", "zip3"),
            ("support", "EMAIL", "keep"),  # wrong case: ignored, so email is withheld
            ("other", "email", "keep"),
        ],
        "role string, column_name string, action string",
    )
    out = privacy.protect_pii(members, policy, "support", "s3")
    assert out.columns == ["member_id", "first_name", "dob", "phone", "zip5"]
    row = out.collect()[0]
    assert row.member_id == hashlib.sha256(b"s37").hexdigest()
    assert row.first_name == "Ann" and row.dob == 1980
    assert row.phone == "******4567" and row.zip5 == "027"
