"""Schema alignment before an upsert: new columns accepted, type changes rejected."""

from __future__ import annotations

import pytest

from rosterflow.plans.schema_registry import SchemaConflictError, align_schemas


def test_new_columns_are_null_on_old_rows(spark):
    old = spark.createDataFrame([(1, "a")], "member_id int, phone string")
    new = spark.createDataFrame([(2, "b", "m")], "member_id int, phone string, middle_name string")
    t, i = align_schemas(old, new)
    assert t.columns == i.columns == ["member_id", "phone", "middle_name"]
    assert t.collect()[0]["middle_name"] is None
    assert t.unionByName(i).count() == 2


def test_type_change_is_rejected(spark):
    old = spark.createDataFrame([(1, 12345)], "member_id int, zip5 int")
    new = spark.createDataFrame([(2, "12345")], "member_id int, zip5 string")
    with pytest.raises(SchemaConflictError):
        align_schemas(old, new)
