"""The analysis job on ten invented feed lines and five codes, with hand-computed answers.

All names, codes and positions below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blotter.plans import job

CODES = [
    ("110", "HOMICIDE", "FIRST DEGREE", "I"),
    ("820", "THEFT", "SMALL", "I"),
    ("486", "BATTERY", "SIMPLE", "N"),
    ("031A", "ROBBERY", "ARMED, HANDGUN", "I"),
    ("1310", "DAMAGE", "TO PROPERTY", "N"),
]

LINES_A = [
    '1,HX1,03/18/2015 07:44:00 PM,A ST,0110,HOMICIDE,FIRST DEGREE,STREET,true,false,0111,001,42,32,01A,1170000,1890000,2015,02/10/2016 03:50:01 PM,41.85,-87.65,"(41.85, -87.65)"',
    '2,HX2,01/01/2015 12:00:00 AM,B ST,0820,THEFT,SMALL,"SCHOOL, PUBLIC",false,false,0111,001,42,32,06,1170000,1893000,2015,02/10/2016 03:50:01 PM,41.86,-87.65,"(41.86, -87.65)"',
    '3,HX3,12/31/2015 11:59:59 PM,C ST,0820,THEFT,SMALL,STREET,True,,0111,001,,,06,1170000,1887000,2015,02/10/2016 03:50:01 PM,41.84,-87.65,"(41.84, -87.65)"',
    '4,HX4,02/29/2016 12:00:00 PM,D ST,031A,ROBBERY,"ARMED, HANDGUN",ALLEY,true,false,0212,002,3,35,03,1183000,1890000,2016,03/10/2016 03:50:01 PM,41.85,-87.60,"(41.85, -87.60)"',
    '5,HX5,06/01/2016 09:00:00 AM,E ST,0486,BATTERY,SIMPLE,HOME,false,true,1123,011,28,27,08B,1156000,1900000,2016,06/10/2016 03:50:01 PM,41.88,-87.70,"(41.88, -87.70)"',
]
LINES_B = [
    '6,HX6,06/02/2016 09:00:00 AM,F ST,9999,OTHER,UNKNOWN A,STREET,false,false,0923,009,11,60,26,1170000,1880000,2016,06/10/2016 03:50:01 PM,41.82,-87.65,"(41.82, -87.65)"',
    "7,HX7,06/03/2016 09:00:00 AM,G ST,9999,OTHER,UNKNOWN B,STREET,false,false,0923,009,11,60,26,,,2016,06/10/2016 03:50:01 PM,,,",
    "8,HX8,06/04/2016 09:00:00 AM,H ST,9999,OTHER,UNKNOWN A,STREET,false,false,0923,009,11,60,26,,,2016,06/10/2016 03:50:01 PM,,,",
    "9,HX9,,,,OTHER,NO CODE,,,,,,,,,,,,,,,",
    "10,HX10,06/05/2016 09:00:00 AM,J ST,0820,THEFT,SMALL,STREET,false,false,0111,001,42,32,06,,,2016,06/10/2016 03:50:01 PM,45.0,,",
]
# Odd rows of the drop: a header, CRLF line ends, a blank line and malformed lines.
HEADER = "id,case_number,date,block,iucr,primary_type,description,location_description,arrest,domestic,beat,district,ward,community_area,fbi_code,x_coordinate,y_coordinate,year,updated_on,latitude,longitude,location"
MALFORMED = [
    "11,HX11,02/30/2015 01:00:00 AM,K ST,0820,THEFT,SMALL,STREET,false,false,0111,001,42,32,06,1,1,2015,02/10/2016 03:50:01 PM,41.85,-87.65,x",
    "12,HX12,01/01/2015 12:00:00 AM,K ST,0820,THEFT,SMALL,STREET,false,false,0111,001,x,32,06,1,1,2015,02/10/2016 03:50:01 PM,41.85,-87.65,x",
    "13,HX13,01/01/2015 12:00:00 AM,K ST,0820,THEFT,SMALL,STREET,false,false,0111,001,42,32,06,1,1,2015,02/10/2016 03:50:01 PM,41.85,-87.65",
]


@pytest.fixture(scope="module")
def golden(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "golden")
    files = [
        ("drop/a.csv", dt.datetime(2016, 7, 1), HEADER + "\r\n" + "\r\n".join(LINES_A) + "\r\n"),
        ("drop/b.csv", dt.datetime(2016, 7, 2), "\n".join(LINES_B[:2]) + "\n\n" + "\n".join(MALFORMED) + "\n" + "\n".join(LINES_B[2:])),
    ]
    spark.createDataFrame(files, "file_path string, modified_at timestamp_ntz, content string").write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "incident_files.parquet"))
    spark.createDataFrame(CODES, "code string, primary_desc string, secondary_desc string, index_flag string").write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "offence_codes.parquet"))
    out = os.path.join(scratch_dir, "golden-out")
    paths = job.run_job(
        spark, os.path.join(folder, "incident_files.parquet"), os.path.join(folder, "offence_codes.parquet"), out
    )
    return paths


def _rows(spark, paths, name):
    return [tuple(r) for r in job.read_report(spark, paths, name).collect()]


def test_profile_and_coverage(spark, golden):
    assert _rows(spark, golden, "dataset_profile") == [(10, 5, 3)]
    assert _rows(spark, golden, "join_coverage") == [(6,)]


def test_missing_codes_and_candidates(spark, golden):
    assert _rows(spark, golden, "missing_code_audit") == [(None, 1), ("9999", 3)]
    got = sorted(_rows(spark, golden, "missing_code_candidates"), key=str)
    assert got == sorted(
        [("9999", "OTHER", "UNKNOWN A", False), ("9999", "OTHER", "UNKNOWN B", False), (None, "OTHER", "NO CODE", False)],
        key=str,
    )


def test_centroid(spark, golden):
    [(lat, lng, n, url)] = _rows(spark, golden, "incident_centroid")
    assert n == 6 and round(lat, 9) == 41.85 and round(lng, 9) == -87.65
    assert url == "https://www.google.com/maps/search/41.850000,-87.650000"


def test_radial_density(spark, golden):
    got = [(r, n, round(d, 6)) for r, n, d in _rows(spark, golden, "radial_density")]
    assert got == [(0, 1, 0.31831), (1, 2, 0.212207), (4, 1, 0.035368)]


def test_quarantine_holds_the_malformed_lines(spark, golden):
    from blotter.sources.feed import read_quarantine

    q = read_quarantine(spark, golden["ingest"]).collect()
    assert sorted((r["file_path"], r["n_fields"]) for r in q) == [("drop/b.csv", 21), ("drop/b.csv", 22), ("drop/b.csv", 22)]


def test_rerun_replaces_outputs(spark, golden, scratch_dir):
    folder = os.path.join(scratch_dir, "golden")
    job.run_job(
        spark,
        os.path.join(folder, "incident_files.parquet"),
        os.path.join(folder, "offence_codes.parquet"),
        os.path.join(scratch_dir, "golden-out"),
    )
    assert _rows(spark, golden, "join_coverage") == [(6,)]
    assert len(_rows(spark, golden, "radial_density")) == 3


def test_missing_input_fails_with_message(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="incident files"):
        job.run_job(spark, os.path.join(scratch_dir, "nope.parquet"), "x", os.path.join(scratch_dir, "o"))


def test_csv_files_give_the_same_figures(spark, golden, scratch_dir):
    folder = os.path.join(scratch_dir, "golden")
    root = os.path.join(scratch_dir, "golden-csv")
    os.makedirs(root)
    for row in spark.read.parquet(os.path.join(folder, "incident_files.parquet")).collect():
        with open(os.path.join(root, os.path.basename(row["file_path"])), "w", newline="") as f:
            f.write(row["content"])
    codes = os.path.join(scratch_dir, "golden-codes")
    spark.read.parquet(os.path.join(folder, "offence_codes.parquet")).coalesce(1).write.option("escape", '"').csv(codes)
    report = job.csv_analysis_report(spark, root, codes, os.path.join(scratch_dir, "golden-csv-out"))
    [row] = report.collect()
    assert tuple(row)[:5] == (10, 5, 3, 6, 2) and row["n_located"] == 6
    assert row["map_url"] == "https://www.google.com/maps/search/41.850000,-87.650000"
