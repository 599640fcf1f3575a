"""Column expressions on small hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from blotter.functions import (
    code_key,
    csv_raw_fields,
    csv_unquote,
    haversine_km,
    index_flag_is_set,
    is_located,
    parse_double,
    parse_int,
    parse_us_date,
    prefix_flag,
    ring_of,
)


def _one_col(spark, values, expr_fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_code_key_pads_and_never_truncates(spark):
    got = _one_col(spark, ["676", "78B", "1 A", "", "12345", "0110", None], code_key)
    assert got == ["0676", "078B", "010A", "0000", "12345", "0110", None]


def test_index_flag_needs_capital_i(spark):
    got = _one_col(spark, ["I", "INDEX", "i", "N", "n", "", None], index_flag_is_set)
    assert got == [True, True, False, False, False, False, False]


def test_prefix_flag_rule(spark):
    got = _one_col(spark, ["true", "t", "True", "Y", "false", ""], prefix_flag)
    assert got == [True, True, False, False, False, None]


def test_us_dates(spark):
    got = _one_col(
        spark,
        ["03/18/2015 07:44:00 PM", "01/01/2015 12:30:00 AM", "02/29/2016 12:00:00 PM", "02/30/2015 01:00:00 AM", "", "2015-01-01"],
        parse_us_date,
    )
    assert got == [dt.date(2015, 3, 18), dt.date(2015, 1, 1), dt.date(2016, 2, 29), None, None, None]


def test_integers_and_doubles(spark):
    ints = _one_col(spark, [" 7", "+7", "-3", "7.0", "x", "99999999999", ""], parse_int)
    assert ints == [7, 7, -3, None, None, None, None]
    doubles = _one_col(spark, [" 41.9", "nan", "NaN", "-Infinity", "inf", "1.0E-5", "1d", "0x10", "", "4e"], parse_double)
    assert doubles[0] == 41.9 and math.isnan(doubles[1]) and math.isnan(doubles[2])
    assert doubles[3] == -math.inf and doubles[4] is None and doubles[5] == 1e-5
    assert doubles[6:] == [None, None, None, None]


def test_csv_fields_are_split_and_unquoted(spark):
    lines = ['a,"x, y",,"d""e",', ",a", "", 'x,"ab"c,y', '"only"']
    got = _one_col(spark, lines, lambda c: F.transform(csv_raw_fields(c), csv_unquote))
    assert got == [["a", "x, y", "", 'd"e', ""], ["", "a"], [""], ["x", '"ab"c', "y"], ["only"]]


def test_located_and_distance(spark):
    rows = [(41.86, -87.65), (41.85, -87.60), (None, -87.6), (float("nan"), 1.0), (45.0, None), (float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    flags = [r[0] for r in df.select(is_located("lat", "lng")).collect()]
    assert flags == [True, True, False, False, False, False]
    km = df.where(is_located("lat", "lng")).select(
        haversine_km("lat", "lng", F.lit(41.85), F.lit(-87.65)).alias("km")
    )
    got = [round(r[0], 6) for r in km.collect()]
    assert got == [1.111532, 4.139866]
    rings = df.where(is_located("lat", "lng")).select(
        ring_of(haversine_km("lat", "lng", F.lit(41.85), F.lit(-87.65)))
    )
    assert [r[0] for r in rings.collect()] == [1, 4]
