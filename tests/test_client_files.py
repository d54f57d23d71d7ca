"""Roster files in client-specific shapes: exact values, and an ingest driven by settings alone."""

from __future__ import annotations

import csv
import datetime as dt
import random
from rosterflow.plans.configured_ingest import configured_ingest
from rosterflow.schemas import FEED_FIELDS
from rosterflow.sources.client_files import client_manifest, read_client_files

SETTINGS_DDL = "client_id string, folder string, delimiter string, has_header boolean, fields array<string>"
RUN_TIME = dt.datetime(2026, 1, 1)
# Made up for the test: values that a reader could easily change.
ODD = ["a", " a ", "\ta", 'say "x"', '"', '""', "a,b;c|d\te", "line\nbreak", "line\r\nbreak", "\r", "back\\slash", "\\", "#x", " ", "", "é"]


def write_client(folder, name, rows, delimiter, has_header, fields):
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / name, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, delimiter=delimiter, quoting=csv.QUOTE_ALL, lineterminator="\n")
        if has_header:
            writer.writerow(fields)
        writer.writerows([row.get(f, "ignored") for f in fields] for row in rows)


def test_values_come_back_in_every_shape(spark, tmp_path):
    pick = random.Random(5)
    settings, wanted = [], []
    for i in range(8):
        client, folder = f"client{i}", tmp_path / f"drop {i}"
        delimiter, has_header = ",;|\t"[i % 4], i >= 4
        fields = pick.sample([*FEED_FIELDS, "internal_note"], 10)
        rows = [{f: pick.choice(ODD) for f in FEED_FIELDS} for _ in range(40)]
        rows += [dict.fromkeys(FEED_FIELDS, ""), rows[0]]
        write_client(folder, f"{client}_2025-01-01.csv", rows, delimiter, has_header, fields)
        settings.append((client, str(folder), delimiter, has_header, fields))
        wanted += [(*[r[f] or None for f in FEED_FIELDS], f"/drop {i}/{client}_2025-01-01.csv") for r in rows]
    table = spark.createDataFrame(settings, SETTINGS_DDL)
    files = client_manifest(spark, table, str(tmp_path))
    found = read_client_files(spark, files, table, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def member(number, **changed):
    row = dict(zip(FEED_FIELDS, [str(number), "Ann", "Lee", "1990-01-02", "F", "5550100200", "a@example.org", "12345", "PLN1"]))
    return row | changed


def test_paths_are_worked_out_per_file_and_not_per_record(spark, tmp_path):
    write_client(tmp_path / "north", "north_2025-01-01.csv", [member(1), member(2)], ";", False, FEED_FIELDS)
    table = spark.createDataFrame([("north", str(tmp_path / "north"), ";", False, FEED_FIELDS)], SETTINGS_DDL)
    records = read_client_files(spark, client_manifest(spark, table), table)
    assert records.count() == 2
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "url_decode" not in plan.lower() and "UrlCodec" not in plan
