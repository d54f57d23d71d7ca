"""Point-in-time state and incremental gold against a brute-force replay of the change log."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from rosterflow import jobs
from rosterflow.plans import maintenance
from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_SCHEMA_DDL

FIXED = ["dob", "gender", "file_name", "client_id"]


def _rows(pdf):
    vals = pdf[MEMBER_COLUMNS].astype(object).where(pdf[MEMBER_COLUMNS].notna(), None)
    return [tuple(_plain(x) for x in r) for r in vals.itertuples(index=False, name=None)]


def _plain(x):
    if isinstance(x, pd.Timestamp):
        return x.tz_convert("UTC").tz_localize(None).to_pydatetime() if x.tzinfo else x.to_pydatetime()
    if hasattr(x, "item"):
        return x.item()
    return x


def brute_as_of(tables_dir, version):
    master = pd.read_parquet(os.path.join(tables_dir, "member_master.parquet"))
    changes = pd.read_parquet(os.path.join(tables_dir, "member_changes.parquet")).drop_duplicates()
    state = Counter(_rows(master))
    changes = changes[changes["_commit_version"] <= version]
    for v in sorted(changes["_commit_version"].unique()):
        at = changes[changes["_commit_version"] == v]
        for key, g in at.groupby(["member_id", "first_name", "last_name"], dropna=False):
            pres = _rows(g[g["_change_type"] == "update_preimage"])
            posts = _rows(g[g["_change_type"] == "update_postimage"])
            fixed = [MEMBER_COLUMNS.index(c) for c in FIXED]
            for pre in pres:
                if not posts:
                    break
                post = next((p for p in posts if all(p[i] == pre[i] for i in fixed)), posts[0])
                n = state.pop(pre, 0)
                state[post] += n
        for r in _rows(at[at["_change_type"] == "delete"]):
            state.pop(r, None)
        for r in _rows(at[at["_change_type"] == "insert"]):
            state[r] += 1
    return +state


def spark_counter(df):
    return Counter(tuple(r) for r in df.select(*MEMBER_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_members_as_of_matches_brute_force_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert spark_counter(jobs.members_as_of(spark, d)) == brute_as_of(d, jobs.AS_OF_VERSION)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_gold_equals_recount(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    final = brute_as_of(d, 10**9)
    want = {}
    for row, n in final.items():
        want.setdefault(row[MEMBER_COLUMNS.index("client_id")], set()).add(row[0])
    got = {r["client_id"]: r["members"] for r in jobs.incremental_gold(spark, d).collect()}
    assert got == {c: len(ids) for c, ids in want.items()}


def test_gold_follows_the_log_without_the_member_table(spark, tmp_path):
    # Made-up rows: a repeated member row that is updated, a deleted one and one that returns.
    import datetime as dt

    t, d = dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)
    a = (1, "A", None, d, "F", "1", "a@x", 1, "PLN1", "c_2024-01-01.csv", "c", d, t)
    a2 = a[:5] + ("2",) + a[6:]
    b = (2, "B", "B", d, "M", None, "b@x", 2, "PLN2", "c_2024-01-01.csv", "c", d, t)
    log_ddl = f"{MEMBER_SCHEMA_DDL}, _change_type string, _commit_version bigint, _commit_timestamp timestamp"
    first = [a + ("update_preimage", 0, t), a2 + ("update_postimage", 0, t), b + ("delete", 1, t)]
    second = [a2 + ("delete", 2, t), b + ("insert", 3, t)]
    gold = str(tmp_path / "gold")
    maintenance.start_gold(spark.createDataFrame([a, a, b], MEMBER_SCHEMA_DDL), gold)

    def members(rows):
        state = maintenance.update_gold(spark, gold, spark.createDataFrame(rows, log_ddl))
        return {r["client_id"]: r["members"] for r in maintenance.gold_members(state).collect()}, sum(r["rows"] for r in state.collect())

    assert members(first) == ({"c": 1}, 2)
    assert members(first + second) == ({"c": 1}, 1)
    assert members(first + second) == ({"c": 1}, 1)
    assert members([b + ("delete", 4, t)]) == ({}, 0)
