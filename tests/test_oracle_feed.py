"""Parsing of the raw CSV drop equals the DuckDB result statements."""

from __future__ import annotations

import os

import pytest

from blotter.plans import feed as pf
from tests.conftest import data_root
from tests.helpers import assert_same, duck

CASES = {
    "split_csv_lines": (pf.split_csv_lines, pf.SPLIT_CSV_LINES_SQL),
    "blank_to_null": (pf.blank_to_null, pf.BLANK_TO_NULL_SQL),
    "parse_prefix_flags": (pf.parse_prefix_flags, pf.PARSE_PREFIX_FLAGS_SQL),
    "parse_us_dates": (pf.parse_us_dates, pf.PARSE_US_DATES_SQL),
    "parse_numerics": (pf.parse_numerics, pf.PARSE_NUMERICS_SQL),
    "ingest_incident_files": (pf.ingest_incident_files, pf.INGEST_INCIDENT_FILES_SQL),
    "malformed_line_quarantine": (pf.malformed_line_quarantine, pf.MALFORMED_LINE_QUARANTINE_SQL),
    "incident_file_validation": (pf.incident_file_validation, pf.INCIDENT_FILE_VALIDATION_SQL),
    "redelivered_files": (pf.redelivered_files, pf.REDELIVERED_FILES_SQL),
    "ingest_offence_codes": (pf.ingest_offence_codes, pf.INGEST_OFFENCE_CODES_SQL),
    "quarantine_reason_summary": (pf.quarantine_reason_summary, pf.QUARANTINE_REASON_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_result_sql(spark, name, which):
    folder = os.path.join(data_root(), which)
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), duck(folder), sql)


def test_analysis_job_matches_result_sql(spark):
    from blotter.plans import job

    folder = os.path.join(data_root(), "sf0.001")
    assert_same(job.incident_analysis_job(spark, folder), duck(folder), job.INCIDENT_ANALYSIS_JOB_SQL)
