"""Promises that hold for any input: nothing lost, nothing left over, no time zone in the result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.feed import failed, parse_double, parse_us_date
from blotter.operators import profiling, revisions, sinks
from blotter.operators.clustering import kmeans
from blotter.streaming import jobs


def test_busy_positions_do_not_reduce_the_clusters(spark):
    # Made-up positions, each of them a hundred times.
    rows = [(40.0 + i % 4, -80.0 - i // 4) for i in range(12)] * 100
    found = kmeans(spark.createDataFrame(rows, "latitude double, longitude double"), 8).collect()
    assert len(found) == 8 and sum(r["n"] for r in found) == 1200 and all(r["n"] for r in found)


def test_fewer_positions_than_clusters(spark):
    rows = spark.createDataFrame([(1.0, 2.0)] * 5 + [(3.0, 4.0)], "latitude double, longitude double")
    assert sorted(r["n"] for r in kmeans(rows, 8).collect()) == [1, 5]
    assert kmeans(rows.limit(0), 8).count() == 0


def test_outbox_keeps_equal_rows_and_replaces_a_retry(spark, tmp_path):
    rows = spark.createDataFrame([(7,), (7,)], "id int").repartition(2)
    rows = spark.createDataFrame(rows.rdd.repartition(2), rows.schema)
    box = str(tmp_path / "box")
    for _ in range(2):
        sinks.deliver(rows, box, "sevens")
    assert spark.read.schema("id int").json(f"{box}/*").count() == 2


def test_attempts_that_fail_or_come_second_are_not_delivered(spark, tmp_path):
    rows = spark.range(40, numPartitions=4)
    box = str(tmp_path / "box")
    folder = f"file://{box}/attempts"

    def stopping():
        yield rows_of_one
        raise RuntimeError("lost")

    rows_of_one = rows.first()
    with pytest.raises(RuntimeError):
        sinks.JsonFiles(folder).send(stopping())
    # A driver that stopped before publishing left its files; the next run delivers everything once.
    assert len(sinks.foreach_partition(rows, lambda: sinks.JsonFiles(f"file://{box}/_ids-old/attempts"))) == 4
    sent = sinks.deliver(rows, box, "ids")
    # A copy of a task that ends after the delivery changes nothing.
    assert sinks.JsonFiles(folder).send(iter(rows.collect())) is not None
    assert sorted(r["id"] for r in spark.read.json(sent).collect()) == list(range(40))
    assert sinks.JsonFiles(folder).send(iter([])) is None
    assert spark.read.schema("id long").json(sinks.deliver(rows.limit(0), box, "none")).count() == 0


@pytest.mark.parametrize(
    ("text", "value", "bad"),
    [("1e999", None, True), ("  ", None, False), (" 41.9", 41.9, False), ("-Infinity", float("-inf"), False),
     ("inf", None, True), ("", None, False)],
)
def test_decimal_texts(spark, text, value, bad):
    df = spark.createDataFrame([(text,)], "t string")
    parsed = parse_double("t")
    assert tuple(df.select(parsed, failed("t", parsed, trimmed=True)).first()) == (value, bad)


def test_dates_need_a_capital_marker(spark):
    texts = ["01/02/2015 01:00:00 PM", "01/02/2015 01:00:00 pm", "02/30/2015 01:00:00 AM", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_us_date("t")).collect()] == [dt.date(2015, 1, 2), None, None, None]


def test_sharp_s_is_no_double_s(spark):
    df = spark.createDataFrame([("straße",), ("STRASSE",), ("Straße ",)], "primary_type string")
    found = {r["primary_type"] for r in profiling.category_text_variants(df).collect()}
    assert found == {"straße", "Straße "}


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Europe/Berlin"])
def test_daily_counts_name_the_same_days_everywhere(spark, tmp_path, zone):
    # One made-up line of the feed.
    line = '1,HX1,03/18/2015 11:44:00 PM,A ST,0110,THEFT,SMALL,HOME,false,false,0111,001,42,32,06,1,1,2015,03/19/2015 01:00:00 AM,41.8,-87.6,"(41.8, -87.6)"'
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text(line + "\n")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = jobs.daily_counts(spark, str(tmp_path / "drop"), str(tmp_path / "out"), str(tmp_path / "ck"))
        assert [tuple(r) for r in days.collect()] == [(dt.date(2015, 3, 18), 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_version_changes(spark):
    rows = [("a", 1, "x", None), ("a", 1, "x", None), ("a", 2, "x", 5), ("a", 3, "x", 5), ("b", 1, "y", 1)]
    df = spark.createDataFrame(rows, "id string, updated_at int, text string, n int").withColumn("nan", F.lit(float("nan")))
    found = revisions.version_changes(df, shown=("n",)).orderBy("updated_at").collect()
    assert [tuple(r) for r in found] == [("a", 1, 2, ["n"], None, 5), ("a", 2, 3, [], 5, 5)]
