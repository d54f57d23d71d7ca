"""Property test: the upsert equals a plain-Python application of its rule on random tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterflow.operators import upsert
from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_SCHEMA_DDL

T0 = dt.datetime(2025, 1, 1)
DATES = [dt.date(2025, 1, d) for d in (1, 2, 3)]

key = st.tuples(st.sampled_from([1, 2]), st.sampled_from(["A", None]), st.sampled_from(["B", "b"]))
small = st.sampled_from([None, "x", "y"])


@st.composite
def member_row(draw):
    mid, first, last = draw(key)
    date = draw(st.sampled_from(DATES))
    fname = draw(st.sampled_from(["c_1.csv", "c_2.csv"]))
    return (
        mid, first, last, draw(st.sampled_from([None, dt.date(1990, 1, 1)])), draw(small), draw(small),
        draw(small), draw(st.sampled_from([None, 1, 2])), draw(st.sampled_from(["PLN1", "PLN2"])),
        fname, "c", date, T0,
    )


def _nulls_first(values):
    return tuple((v is not None, v) for v in values)


def brute(target, source):
    idx = {c: i for i, c in enumerate(MEMBER_COLUMNS)}
    tie = [idx[c] for c in ("phone", "email", "zip5", "plan_id", "dob", "gender")]
    by_key = {}
    for r in source:
        by_key.setdefault(r[:3], []).append(r)
    collapsed = {}
    for k, rows in by_key.items():
        first = min(rows, key=lambda r: (r[idx["creation_date"]], r[idx["file_name"]], _nulls_first([r[i] for i in tie])))
        newest = min(rows, key=lambda r: (-r[idx["creation_date"]].toordinal(), r[idx["file_name"]], _nulls_first([r[i] for i in tie])))
        row = list(first)
        for c in ("phone", "email", "zip5", "plan_id", "creation_date", "ingestion_time"):
            row[idx[c]] = newest[idx[c]]
        collapsed[k] = tuple(row)
    out = []
    for r in target:
        s = collapsed.get(r[:3])
        if s is not None and s[idx["creation_date"]] > r[idx["creation_date"]]:
            r = list(r)
            for c in ("phone", "email", "zip5", "plan_id", "creation_date", "ingestion_time"):
                r[idx[c]] = s[idx[c]]
            r = tuple(r)
        out.append(r)
    keys = {r[:3] for r in target}
    out += [s for k, s in collapsed.items() if k not in keys]
    return Counter(out)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(member_row(), max_size=5), st.lists(member_row(), min_size=1, max_size=8))
def test_upsert_matches_python_rule(spark, target, source):
    t = spark.createDataFrame(target, MEMBER_SCHEMA_DDL)
    s = spark.createDataFrame(source, MEMBER_SCHEMA_DDL)
    got = Counter(tuple(r) for r in upsert.scd1_upsert(t, s).collect())
    assert got == brute(target, source)
