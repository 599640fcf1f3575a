"""Exports to a chosen number of files in time order, on rows made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from blotter.operators import layout
from blotter.plans import exports


def _ranges(spark, df, path, files):
    layout.write_in_order(df, path, "at", files)
    return layout.file_ranges(spark, path, "at").orderBy("file_number").collect()


@pytest.mark.parametrize("rows", [30, 31, 47, 1000, 40_000])
@pytest.mark.parametrize("shared", [0, 2, 1])
def test_files_are_even_and_in_order(spark, tmp_path, rows, shared):
    """``shared``: 2 gives half of all rows one time, 1 all of them."""
    at = F.when(F.col("id") % shared == 0, rows // 3).otherwise((F.col("id") * 7919) % rows) if shared else F.col("id") % 97
    df = spark.range(rows, numPartitions=5).select("id", at.alias("at"), F.lit("taken").alias("_place"))
    found = _ranges(spark, df, str(tmp_path / "out"), 30)
    assert [r["file_number"] for r in found] == list(range(1, 31))
    assert sum(r["n_rows"] for r in found) == rows
    assert max(r["n_rows"] for r in found) <= 2 * math.ceil(rows / 30) and min(r["n_rows"] for r in found) > 0
    assert all(a["last"] <= b["first"] for a, b in zip(found, found[1:]))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.columns == df.columns and back.exceptAll(df).count() == 0 and back.count() == rows


def test_few_rows_and_reruns(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.range(50).select("id", F.col("id").alias("at"))
    assert len(_ranges(spark, df, path, 8)) == 8
    assert [r["n_rows"] for r in _ranges(spark, df.where("id < 5"), path, 8)] == [1] * 5
    assert _ranges(spark, df.limit(0), path, 8) == []


def test_incident_export(spark, sf_mid):
    found = exports.time_ordered_export(spark, sf_mid).orderBy("file_number").collect()
    assert len(found) == 30 and found[0]["first_occurred"].year == 2001
