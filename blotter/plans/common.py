"""Loading helpers shared by the named analyses.

``folder`` is a directory holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.codes import type_codes
from blotter.sources.tables import read_incident_files, read_incidents, read_offence_codes


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The typed incident extract."""
    return read_incidents(spark, folder)


def raw_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The offence-code table as delivered."""
    return read_offence_codes(spark, folder)


def codes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed code dimension (padded key, boolean index flag)."""
    return type_codes(read_offence_codes(spark, folder))


def files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV drop, one row per delivered file."""
    return read_incident_files(spark, folder)


# SQL fragments shared by the result statements (DuckDB dialect, tables as views).
SQL_CODE_KEY = (
    "replace(CASE WHEN length(code) >= 4 THEN code ELSE lpad(code, 4, '0') END, ' ', '0')"
)
SQL_LOCATED = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)"
)
SQL_CODES = f"SELECT {SQL_CODE_KEY} AS code, primary_desc, secondary_desc, starts_with(index_flag, 'I') AS is_index FROM offence_codes"
