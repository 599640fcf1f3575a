"""CSV readers and format round trips on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators import files as file_ops
from blotter.operators import relational
from blotter.plans.common import incidents
from blotter.sources import csv as csv_source


def test_code_table_csv(spark, tmp_path):
    # Made-up code rows: quoted comma, doubled quote, letter suffix, odd flags.
    path = os.path.join(tmp_path, "codes.csv")
    with open(path, "w") as f:
        f.write('110,HOMICIDE,FIRST DEGREE,I\n031A,ROBBERY,"ARMED, HANDGUN",INDEX\n486,"SAY ""HI""",SIMPLE ,N\n1 A,X,Y,\n')
    rows = [tuple(r) for r in csv_source.read_codes_csv(spark, path).collect()]
    assert rows == [
        ("0110", "HOMICIDE", "FIRST DEGREE", True),
        ("031A", "ROBBERY", "ARMED, HANDGUN", True),
        ("0486", 'SAY "HI"', "SIMPLE ", False),
        ("010A", "X", "Y", False),
    ]


def test_code_table_csv_rejects_short_rows(spark, tmp_path):
    path = os.path.join(tmp_path, "bad.csv")
    with open(path, "w") as f:
        f.write("110,HOMICIDE,FIRST DEGREE\n")
    with pytest.raises(Exception):
        csv_source.read_raw_codes_csv(spark, path).collect()


def test_incident_dir(spark, tmp_path):
    root = os.path.join(tmp_path, "crimes")
    os.makedirs(os.path.join(root, "a"))
    line = '1,HX1,03/18/2015 07:44:00 PM,A ST,0110,HOMICIDE,FIRST DEGREE,STREET,true,false,0111,001,42,32,01A,1170000,1890000,2015,02/10/2016 03:50:01 PM,41.85,-87.65,"(41.85, -87.65)"'
    with open(os.path.join(root, "a", "one.csv"), "w") as f:
        f.write(line + "\n\nbroken,line\n")
    with open(os.path.join(root, "two.csv"), "w") as f:
        f.write(line.replace("1,HX1", "2,HX2", 1) + "\r\n")
    got = csv_source.read_incident_dir(spark, root)
    assert sorted(r["id"] for r in got.collect()) == ["1", "2"]
    assert sorted(r["file_path"] for r in got.collect()) == ["a/one.csv", "two.csv"]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_format_round_trip(spark, sf_small, tmp_path, fmt):
    inc = incidents(spark, sf_small)
    path = os.path.join(tmp_path, fmt)
    file_ops.write_format(inc, path, fmt)
    back = file_ops.read_format(spark, path, inc.schema, fmt)
    assert inc.exceptAll(back).count() == 0 and back.exceptAll(inc).count() == 0


def test_sum_by_key_and_reduce(spark, sf_small):
    inc = incidents(spark, sf_small).withColumn("one", F.lit(1))
    sums = relational.sum_by_key(inc, "district", "one")
    assert sums.agg(F.sum("total")).first()[0] == inc.count()
    [row] = relational.global_reduce(inc, F.max("ward"), F.sum("one")).collect()
    assert row[1] == inc.count()


def test_repartition_and_checkpoint(spark, sf_small):
    inc = incidents(spark, sf_small)
    assert relational.repartition_rows(inc, 5).rdd.getNumPartitions() == 5
    assert relational.repartition_rows(inc.repartition(6), 2, False).rdd.getNumPartitions() == 2
    cut = relational.checkpoint_table(inc)
    assert cut.count() == inc.count()
