"""Property tests: the Spark normalizers agree with plain-Python versions on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterflow.functions import member_id_int, normalize_gender, normalize_phone, normalize_zip, parse_dob

ASCII = st.text(alphabet=" ()-+.0123456789aAfFmMxX\t", max_size=14)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
INT_TEXT = re.compile(r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*")


def py_int(s):
    if s is None:
        return None
    m = INT_TEXT.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def py_gender(s):
    if s is None:
        return None
    return {"F": "FEMALE", "f": "FEMALE", "M": "MALE", "m": "MALE"}.get(s, s.upper())


def py_phone(s):
    return None if s is None else re.sub(r"[()\-\t\n\x0b\f\r ]", "", s)


def py_zip(s):
    return None if s is None else py_int(s.strip(" ")[:5])


LAYOUTS = [
    (re.compile(r"\d{2}/\d{2}/\d{4}"), "%m/%d/%Y"),
    (re.compile(r"\d{4}/\d{2}/\d{2}"), "%Y/%d/%m"),
    (None, "%d %b %Y"),
    (re.compile(r"\d{4}-\d{2}-\d{2}"), "%Y-%m-%d"),
]
FULL = {
    "%m/%d/%Y": re.compile(r"\d{2}/\d{2}/\d{4}"),
    "%Y/%d/%m": re.compile(r"\d{4}/\d{2}/\d{2}"),
    "%d %b %Y": re.compile(r"\d{2} [A-Za-z]{3} \d{4}"),
    "%Y-%m-%d": re.compile(r"\d{4}-\d{2}-\d{2}"),
}


def py_dob(s):
    if s is None:
        return None
    for shape, fmt in LAYOUTS:
        if (shape is None and " " in s) or (shape is not None and shape.search(s)):
            if not FULL[fmt].fullmatch(s):
                return None
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), ASCII), min_size=1, max_size=30))
def test_member_id_gender_phone_zip(spark, values):
    assert run(spark, member_id_int, values) == [py_int(v) for v in values]
    assert run(spark, normalize_gender, values) == [py_gender(v) for v in values]
    assert run(spark, normalize_phone, values) == [py_phone(v) for v in values]
    assert run(spark, normalize_zip, values) == [py_zip(v) for v in values]


MONTHS = ["Jan", "feb", "MAR", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]


@st.composite
def dob_text(draw):
    y = draw(st.integers(1001, 2999))
    m = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    kind = draw(st.integers(0, 4))
    text = [
        f"{m:02d}/{d:02d}/{y:04d}",
        f"{y:04d}/{d:02d}/{m:02d}",
        f"{d:02d} {MONTHS[min(m, 12)]} {y:04d}",
        f"{y:04d}-{m:02d}-{d:02d}",
        draw(st.text(alphabet="0123456789/- ", max_size=12)),
    ][kind]
    pad = draw(st.sampled_from(["", " ", "x"]))
    return draw(st.sampled_from([text, pad + text, text + pad]))


@SETTINGS
@given(st.lists(st.one_of(st.none(), dob_text()), min_size=1, max_size=30))
def test_parse_dob(spark, values):
    assert run(spark, parse_dob, values) == [py_dob(v) for v in values]
