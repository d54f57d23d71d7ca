"""Every job with a reference SQL file must return exactly the rows that SQL returns."""

from __future__ import annotations

import os

import pytest

from rosterflow import jobs, reference_sql
from tests.compare import assert_same, duck

NAMES = [n for n in reference_sql.available() if hasattr(jobs, n)]
# These write tables; the SQL states the rows the written table must hold.


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duck(tables_dir)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, con, reference_sql.compose(name))
