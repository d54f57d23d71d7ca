"""Line numbering and CSV scanning of landing files split across many tasks."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from rosterflow.operators import schema
from rosterflow.sources import landing


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up roster files: a long one with CRLF line ends, quoting and blank lines.
    lines = ["member_id,first_name,last_name"]
    for i in range(300):
        lines.append(f'{i},"N, {i}",L{i}' if i % 7 else "")
    _write(folder, "clientA_2025-01-01.csv", "\r\n".join(lines) + "\r\n")
    _write(folder, "clientB_2025-01-02.csv", "a,b\n1,2\n3,4,5\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = landing.file_lines(spark, folder, folder).collect()
        bad = schema.malformed_lines(landing.file_lines(spark, folder, folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = sorted((r.line_number, r.line) for r in got if r.file_path.endswith("clientA_2025-01-01.csv"))
    assert a == list(enumerate(lines, start=1))
    b = sorted((r.line_number, r.line) for r in got if r.file_path.endswith("clientB_2025-01-02.csv"))
    assert b == [(1, "a,b"), (2, "1,2"), (3, "3,4,5")]
    assert [(r.file_path, r.line_number, r.fields, r.expected) for r in bad] == [("/clientB_2025-01-02.csv", 3, 3, 2)]


def test_csv_scan_across_splits_matches_python_csv(spark):
    import csv
    import io

    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up roster file: quoted commas, doubled quotes, short and long rows, blank lines.
    header = "member_id,first_name,last_name,dob,gender,phone,email,zip5,plan_id"
    body = []
    for i in range(2000):
        if i % 97 == 0:
            body.append("")
        elif i % 13 == 0:
            body.append(f'{i},"Doe, Jr.","O""Neil",01/02/1990,M')
        else:
            body.append(f"{i}, pad ,L{i},1990-01-02,F,555-0100,e{i}@x.org,0{i % 9999:04d},PLN100,extra")
    _write(folder, "clientC_2025-03-01.csv", header + "\r\n" + "\r\n".join(body) + "\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((tuple(r) for r in landing.csv_scan(spark, folder, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = []
    for line in body:
        if not line:
            continue
        fields = [None if f == "" else f for f in next(csv.reader(io.StringIO(line)))]
        want.append(tuple((fields + [None] * 9)[:9]) + ("/clientC_2025-03-01.csv",))
    assert got == sorted(want, key=repr)


def test_evolve_schema_binds_by_name_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up files: one with swapped names and an extra column, one with the plain header.
    swapped = "MEMBER_ID,last_name,first_name,dob,gender,phone,email,zip5,plan_id,middle_name"
    rows = [f"{i},Last{i},First{i},,,,,,PLN1,M{i}" for i in range(600)]
    _write(folder, "clientS_2025-01-01.csv", swapped + "\n" + "\n".join(rows) + "\n")
    _write(folder, "clientT_2025-01-01.csv", "member_id,first_name,last_name\n1,A,B\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = schema.evolve_schema(spark, folder, folder)
        got = {(r.member_id, r.file_path): r for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert df.columns[-2:] == ["middle_name", "file_path"]
    assert len(got) == 601
    r = got[("17", "/clientS_2025-01-01.csv")]
    assert (r.first_name, r.last_name, r.middle_name, r.plan_id) == ("First17", "Last17", "M17", "PLN1")
    t = got[("1", "/clientT_2025-01-01.csv")]
    assert (t.first_name, t.last_name, t.middle_name, t.plan_id) == ("A", "B", None, None)


def test_records_are_all_lines_after_the_first(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(folder, "a"))
    os.makedirs(os.path.join(folder, "b"))
    # Made-up files: a blank first line, a line of spaces, an unclosed quote, no bytes at all.
    _write(folder, "a/clientA_2025-01-01.csv", "\n1,Ann\r\n   \n\n2,\"Bo, B\n")
    _write(folder, "b/clientA_2025-01-01.csv", "member_id,first_name\n3,\"\"")
    _write(folder, "b/clientB_2025-01-01.csv", "")
    got = {(r.file_path, r.member_id, r.first_name) for r in landing.csv_scan(spark, folder, folder).collect()}
    a, b = "/a/clientA_2025-01-01.csv", "/b/clientA_2025-01-01.csv"
    assert got == {(a, "1", "Ann"), (a, "   ", None), (a, "2", "Bo, B"), (b, "3", None)}
    manifest = {r.file_path: r.checksum for r in landing.file_manifest(spark, folder, folder).collect()}
    assert manifest.keys() == {a, b, "/b/clientB_2025-01-01.csv"}
    for path, checksum in manifest.items():
        with open(folder + path, "rb") as file:
            assert checksum == hashlib.md5(file.read()).hexdigest()
    headers = {r.file_path: r.names for r in landing.header_names(spark, folder, folder).collect()}
    assert headers == {a: [""], b: ["member_id", "first_name"]}


def test_field_count_reads_quotes_from_the_left(spark):
    lines = ['1,2,"3', '"a""b,c",d', 'a"b,c"d', "", ",", '1,"2,3']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(landing.field_count(F.col("line"))).collect()
    assert [r[0] for r in got] == [3, 2, 1, 1, 2, 2]
