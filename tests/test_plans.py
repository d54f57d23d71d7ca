"""Physical-plan checks: every job stays on scalable operators.

No cartesian product or nested-loop join, no row-at-a-time Python UDF, no window without
a partition key (which would pull a whole table into one task), and scans read only the
columns a job needs.
"""

from __future__ import annotations

import inspect
import os

import pytest

from rosterflow import jobs

# Jobs that write and read back a table, or that apply Python per key-hash bucket, are
# checked on the plan of what they return.
JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_unscalable_operators(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    for line in plan.splitlines():
        if "Window [" in line:
            # The partition spec is the second bracket group; it must not be empty.
            spec = line.split("], [", 1)[1]
            assert not spec.startswith("]"), f"{name} has an unpartitioned window: {line}"


def test_feed_scan_prunes_columns(spark, data_root):
    df = jobs.rows_per_file(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_path:string>" in plan
