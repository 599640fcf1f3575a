"""One large CSV file read in many ranges, made up for the test."""

from __future__ import annotations

import pytest

from blotter.operators import export_load
from blotter.schemas import FEED_FIELDS


def _text(n):
    """Data lines of very different length among blank, header and malformed ones."""
    for i in range(1, n + 1):
        if i % 7 == 0:
            yield ""
        elif i % 11 == 0:
            yield ",".join(FEED_FIELDS)
        elif i % 13 == 0:
            yield f"{i},too,short"
        else:
            yield f'{i},,,"{"a, b" * (i * 37 % 200)}",,,,,,,,,,,,,,,,,,'


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_numbers_do_not_depend_on_ranges(spark, tmp_path, end):
    lines = [*_text(300)]
    (tmp_path / "export.csv").write_bytes((end.join(lines) + end).encode())
    found = []
    for size in ("1g", "16k", "3k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            typed = export_load.load_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "load"))
            ranges = spark.read.parquet(str(tmp_path / "load" / "ranges")).select("range_start").distinct().count()
            faults = export_load.read_faults(spark, str(tmp_path / "load")).collect()
            found.append((ranges, typed.collect(), {tuple(r) for r in faults}))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0][0] < found[1][0] < found[2][0]
    good = {i for i in range(1, 301) if i % 7 and i % 11 and i % 13}
    for _, typed, faults in found:
        assert len(typed) == len(good) and {r["line_number"] for r in typed} == good
        assert all(r["id"] == str(r["line_number"]) for r in typed)
        assert faults == {(i, lines[i - 1]) for i in range(1, 301) if i % 7 and i % 11 and i % 13 == 0}


def test_missing_and_empty_files(spark, tmp_path):
    for path in (tmp_path / "none.csv", tmp_path):
        with pytest.raises(FileNotFoundError, match="no export file"):
            export_load.load_export(spark, str(path), str(tmp_path / "load"))
    (tmp_path / "empty.csv").write_text("")
    assert export_load.load_export(spark, str(tmp_path / "empty.csv"), str(tmp_path / "load")).count() == 0
