"""Identity clusters against union-find; approximate queries within their stated error."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from rosterflow import jobs, reference_sql
from rosterflow.operators import identity
from tests.compare import duck

FOLDERS = ["sf0.001", "odd"]


def valid_rows(tables_dir):
    con = duck(tables_dir)
    return con.execute(reference_sql.compose("clean_and_split")).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = valid_rows(d)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    owners = defaultdict(list)
    for r in rows:
        key = (r[0], r[1], r[2])
        find(key)
        email = r[6].strip().lower() if r[6] is not None else None
        if email:
            owners[("e", email)].append(key)
        if r[3] is not None and r[5] is not None:
            owners[("p", r[3], r[5])].append(key)
    for keys in owners.values():
        for k in keys[1:]:
            union(keys[0], k)
    comps = defaultdict(list)
    for k in parent:
        comps[find(k)].append(k)
    want = set()
    for members in comps.values():
        ids = [k[0] for k in members if k[0] is not None]
        for k in members:
            want.add(k + (min(ids) if ids else None, len(members)))
    got = set(tuple(r) for r in jobs.member_identity_clusters(spark, d).collect())
    assert got == want


def test_long_chains_and_single_nodes_get_their_smallest_node(spark):
    # Nodes 0 to 199 share an attribute with the next one; 200 has one of its own and 201 none.
    edges = [(n, f"a{k}") for k in range(199) for n in (k, k + 1)] + [(200, "own")]
    nodes = spark.range(202).withColumnRenamed("id", "node")
    labels = identity.connected_labels(nodes, spark.createDataFrame(edges, "node long, attr string")).collect()
    assert {r.node: r.label for r in labels} == dict.fromkeys(range(200), 0) | {200: 200, 201: 201}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_members_per_client_within_5_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = defaultdict(set)
    for r in valid_rows(d):
        exact[r[10]].add(r[0])
    got = {r["client_id"]: r["members_estimate"] for r in jobs.approx_members_per_client(spark, d).collect()}
    assert set(got) == set(exact)
    for c, ids in exact.items():
        n = len(ids)
        if n <= 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_zips_heavy_hitters(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    per_zip = defaultdict(set)
    for r in valid_rows(d):
        if r[7] is not None:
            per_zip[r[7]].add(r[0])
    c = {z: len(ids) for z, ids in per_zip.items()}
    ranked = sorted(c.values(), reverse=True)
    t = ranked[19] if len(ranked) >= 20 else ranked[-1]
    got = {r["zip5"]: r["members_estimate"] for r in jobs.approx_top_zips(spark, d).collect()}
    assert len(got) == min(20, len(c))
    for z, n in c.items():
        if n >= 1.1 * t:
            assert z in got
    for z, est in got.items():
        assert c[z] >= t / 1.1
        assert abs(est - c[z]) <= 0.05 * c[z]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_dob_quantiles_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    dobs = defaultdict(list)
    for client, dob in con.execute("SELECT client_id, dob FROM member_master WHERE dob IS NOT NULL").fetchall():
        dobs[client].append(dob)
    got = {r["client_id"]: r for r in jobs.approx_dob_quantiles(spark, d).collect()}
    assert set(got) == set(dobs)
    for client, values in dobs.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got[client][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank r with values[r] == v must lie within tol of q * n.
            assert lo - tol <= q * n <= hi + tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_per_reason_counts_and_membership(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    quarantined = Counter()
    per_reason = Counter()
    q = jobs.quarantine_rows(spark, d).collect()
    for r in q:
        quarantined[tuple(r[:10])] += 1
        for reason in r["quarantine_reason"]:
            per_reason[reason] += 1
    got = jobs.sample_quarantine_per_reason(spark, d).collect()
    counts = Counter(r["reason"] for r in got)
    assert counts == {reason: min(100, n) for reason, n in per_reason.items()}
    for r in got:
        assert r["reason"] in r["quarantine_reason"]
        assert tuple(r[1:11]) in quarantined
