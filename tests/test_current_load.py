"""The load of current incidents, on a small drop made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blotter.operators import current
from blotter.plans import feed
from blotter.schemas import FEED_FIELDS, FILE_SCHEMA
from tests.conftest import data_root
from tests.helpers import assert_same, duck


def _line(**fields):
    return ",".join(str(fields.get(name, "")) for name in FEED_FIELDS)


def _drop(spark, *contents):
    rows = [(f"f{i}", dt.datetime(2020, 1, 1 + i), content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def _day(n):
    return f"01/{n:02d}/2015 01:00:00 PM"


FILES = [
    "\n".join([",".join(FEED_FIELDS), _line(id=1, updated_on=_day(2), iucr="0110"), "", _line(id=2, iucr="9"), "1,2"]),
    "\r\n".join([_line(id=1, updated_on=_day(1), iucr="0110"), _line(), _line(id=2, ward="x"), _line(id=2), _line(id=2)]),
    "",
    _line(id=1, updated_on=_day(2), iucr="0110", ward="  ") + "\n",
]


def test_every_line_has_one_outcome(spark, tmp_path):
    codes = spark.createDataFrame([("0110", True), ("0110", False)], "code string, is_index boolean")
    out = str(tmp_path / "load")
    for files in (FILES[:1], FILES):  # the second run replaces the first
        account = current.load_current(_drop(spark, *files), codes, out)
    # data, malformed, no id, current, superseded, unknown code
    assert {r[0]: tuple(r)[1:] for r in account.collect()} == {
        "f0": (3, 1, 0, 0, 2, 0),
        "f1": (5, 1, 1, 1, 2, 1),
        "f2": (0, 0, 0, 0, 0, 0),
        "f3": (1, 0, 0, 1, 0, 0),
    }
    rows = current.read_current_incidents(spark, out).collect()
    assert {(r["id"], r["file_path"], r["line_number"], r["code_known"]) for r in rows} == {
        ("1", "f3", 1, True),
        ("2", "f1", 5, False),
    }
    malformed = {tuple(r) for r in current.read_malformed_lines(spark, out).collect()}
    assert malformed == {("f0", 5, "1,2"), ("f1", 3, _line(id=2, ward="x"))}


def test_spaces_are_no_number_and_no_fault(spark, tmp_path):
    lines = [_line(id=1, ward="  ", latitude=" "), _line(id=2, ward=" 7 ", latitude=" 1.5"), _line(id=3, ward="7 7"), _line(id=4, date=" ")]
    _drop(spark, "\n".join(lines)).write.parquet(str(tmp_path / "incident_files.parquet"))
    found = feed.parse_numerics(spark, str(tmp_path)).orderBy("line_number").collect()
    assert [(r["ward"], r["latitude"], r["is_valid"]) for r in found] == [
        (None, None, True),
        (7, 1.5, True),
        (None, None, False),
        (None, None, True),
    ]
    reasons = feed.quarantine_reason_summary(spark, str(tmp_path)).collect()
    assert {(r["reason"], r["n_lines"]) for r in reasons} == {("bad_integer", 1), ("bad_date", 1)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_load_matches_result_sql(spark, which):
    folder = os.path.join(data_root(), which)
    assert_same(feed.current_incident_load(spark, folder), duck(folder), feed.CURRENT_INCIDENT_LOAD_SQL)
