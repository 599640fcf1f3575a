"""Sequence file archives, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from blotter.operators import archive
from blotter.plans import exports
from blotter.plans.common import incidents

SCHEMA = "id string, `odd name` string, at timestamp_ntz, n int, x double, flag boolean"
ROWS = [
    ("1", "a, \"b\"\r\nc é😀\\ ", dt.datetime(2017, 3, 12, 2, 30, 0, 1), 1, 0.1 + 0.2, True),
    ("1", "", dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -1, float("inf"), False),
    ("", None, None, None, None, None),
    (None, " x ", dt.datetime(2001, 1, 1), 0, float("-inf"), None),
    ("5", "NaN", None, 0, 5e-324, None),
    ("6", "null", None, 0, 41.84179546422172, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_every_value_comes_back(spark, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([*ROWS, ROWS[0]], SCHEMA)
        archive.write_archive(df, str(tmp_path), "id")
        back = archive.read_archive(spark, str(tmp_path))
        assert back.schema == df.schema
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    records = spark.sparkContext.sequenceFile(f"{tmp_path}/version=00000000/records").collect()
    assert len(records) == 7 and all(key == (json.loads(value).get("id") or "") for key, value in records)


def test_a_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no archive"):
        archive.read_archive(spark, path)
    archive.write_archive(spark.range(5), path, "id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|division"):
        archive.write_archive(spark.range(5).selectExpr("1 / (id - 3) AS id"), path, "id")
    assert archive.read_archive(spark, path).count() == 5
    archive.write_archive(spark.range(2), path, "id")
    assert archive.read_archive(spark, path).count() == 2
    archive.write_archive(spark.range(0), path, "id")
    assert archive.read_archive(spark, path).count() == 0


def test_incidents_come_back(spark, sf_mid):
    rows, back = incidents(spark, sf_mid), exports.keyed_incident_archive(spark, sf_mid)
    assert back.dtypes == rows.dtypes
    assert rows.exceptAll(back).count() == 0 and back.exceptAll(rows).count() == 0
