"""Helpers to compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from rosterflow.schemas import FEED_FIELDS

TABLES = [
    "enrollment_rows",
    "landing_files",
    "member_master",
    "member_changes",
    "ingest_ledger",
    "client_registry",
    "client_rules",
    "access_policy",
    "client_transforms",
    "schema_registry",
    "history_files",
]

FEED = [*FEED_FIELDS, "file_path"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def canon(rows) -> list:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list:
    return canon([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return canon(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert spark_df.columns == columns
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} reference={len(want)}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )


def with_feed(tables_dir, records, columns=FEED):
    """The stored tables with ``records`` in place of the feed."""
    con = duck(tables_dir)
    frame = pd.DataFrame([[r.get(c) for c in columns] for r in records], columns=columns, dtype=object)
    con.register("own_feed", frame)
    con.execute(f"CREATE OR REPLACE TEMP VIEW enrollment_rows AS SELECT {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in columns)} FROM own_feed")
    return con
