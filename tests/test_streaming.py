"""Streaming jobs over an invented landing folder, stopped and restarted between deliveries.

The files below are made up for the test: they mix headers, CRLF line ends,
blank lines, malformed lines, revisions of one id and a re-delivered copy.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from blotter.sources import feed
from blotter.sources.codes import type_codes
from blotter.streaming import jobs
from blotter.streaming.source import read_drop

HEADER = "id,case_number,date,block,iucr,primary_type,description,location_description,arrest,domestic,beat,district,ward,community_area,fbi_code,x_coordinate,y_coordinate,year,updated_on,latitude,longitude,location"


def _line(i, code, updated, lat="41.85", lng="-87.65", day="03/18/2015 07:44:00 PM", arrest="false"):
    return (
        f'{i},HX{i},{day},A ST,{code},THEFT,SMALL,"SCHOOL, PUBLIC",{arrest},false,0111,001,42,32,06,'
        f'1170000,1890000,2015,{updated},{lat},{lng},"({lat}, {lng})"'
    )


FILES = {
    "drop/2015/f1.csv": HEADER + "\r\n" + "\r\n".join(
        [_line(1, "0110", "03/19/2015 01:00:00 AM"), _line(2, "0820", "03/19/2015 01:00:00 AM", "41.86")]
    ) + "\r\n",
    "drop/2015/f2.csv": "\n".join(
        [_line(3, "9999", "03/20/2015 01:00:00 AM"), "", "bad,line", _line(1, "0110", "04/01/2015 01:00:00 AM", arrest="true")]
    ),
    "drop/2016/f3.csv": "\n".join([_line(4, "031A", "01/02/2016 01:00:00 AM", "41.85", "-87.60", day="01/01/2016 10:00:00 AM"), ""]),
    "drop/2016/f4.csv": "\n".join([_line(5, "", "01/03/2016 01:00:00 AM"), _line(2, "0820", "", "41.86")]) + "\n",
    "drop/2016/f5.csv": HEADER + "\r\n" + "\r\n".join(
        [_line(1, "0110", "03/19/2015 01:00:00 AM"), _line(2, "0820", "03/19/2015 01:00:00 AM", "41.86")]
    ) + "\r\n",
}
CODES = [("110", "HOMICIDE", "FIRST", "I"), ("820", "THEFT", "SMALL", "I"), ("31A", "ROBBERY", "ARMED", "N")]


def _deliver(root, names, start):
    for k, name in enumerate(names):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(FILES[name])
        when = start + k
        os.utime(path, (when, when))


@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "landing")
    os.makedirs(root)
    return root, str(tmp_path / "state")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _two_phases(spark, root, run):
    names = sorted(FILES)
    _deliver(root, names[:2], time.time() - 1000)
    run()
    _deliver(root, names[2:], time.time() - 500)
    return run()


def test_ingest_survives_a_restart(spark, landing):
    root, state = landing

    def run():
        return jobs.ingest(spark, root, f"{state}/out", f"{state}/ck", files_per_batch=1)

    got = _two_phases(spark, root, run)
    expected = feed.ingest_files(read_drop(spark, root))
    assert _rows(got) == _rows(expected)
    assert got.count() == 9
    quarantine = jobs.read_stream_quarantine(spark, f"{state}/out").collect()
    assert [(r["line"], r["n_fields"]) for r in quarantine] == [("bad,line", 2)]


def test_upsert_keeps_the_latest_version(spark, landing):
    root, state = landing

    def run():
        return jobs.upsert(spark, root, f"{state}/t", f"{state}/q", f"{state}/ck", files_per_batch=2)

    got = {r["id"]: r for r in _two_phases(spark, root, run).collect()}
    assert sorted(got) == ["1", "2", "3", "4", "5"]
    assert got["1"]["arrest"] is True
    assert got["2"]["updated_on"] is not None


def test_code_counts_and_centroid_and_density(spark, landing):
    root, state = landing
    codes = type_codes(spark.createDataFrame(CODES, "code string, primary_desc string, secondary_desc string, index_flag string"))

    def run():
        counts = jobs.code_counts(spark, root, f"{state}/counts", f"{state}/ck1", files_per_batch=1)
        centre = jobs.centroid(spark, root, f"{state}/centre", f"{state}/ck2", files_per_batch=1)
        density = jobs.radial_density(spark, root, codes, f"{state}/density", f"{state}/ck3", files_per_batch=1)
        orphans = jobs.orphan_monitor(spark, root, codes, f"{state}/orphans", f"{state}/ck4", files_per_batch=1)
        return counts, centre, density, orphans

    counts, centre, density, orphans = _two_phases(spark, root, run)
    typed = feed.ingest_files(read_drop(spark, root))
    assert _rows(counts) == _rows(typed.groupBy("iucr").agg(F.count(F.lit(1)).alias("n")))
    [c] = centre.collect()
    assert c["n"] == 9
    from blotter.operators import spatial

    batch_density = spatial.radial_density(feed.feed_as_incidents(typed), codes)
    assert [(r[0], r[1]) for r in density.collect()] == [(r[0], r[1]) for r in batch_density.collect()]
    assert sorted(r["iucr"] or "" for r in orphans.collect()) == ["", "9999"]


def test_daily_counts_drop_late_lines(spark, landing):
    root, state = landing
    got = _two_phases(
        spark,
        root,
        lambda: jobs.daily_counts(spark, root, f"{state}/daily", f"{state}/ck", files_per_batch=1, watermark="1 day"),
    )
    days = {r["day"].isoformat(): r["n"] for r in got.collect()}
    assert days["2016-01-01"] == 1
    # The four 2015 lines delivered before any 2016 line are on time and all count.
    # Four more arrive after the watermark passed 2015; Spark guarantees only that
    # on-time lines count, and drops late ones once the window has left its state.
    assert 4 <= days["2015-03-18"] < 8
