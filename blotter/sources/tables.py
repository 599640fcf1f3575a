"""Readers for the published Parquet tables.

Each reader returns a lazy DataFrame; column pruning and filters written later
reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter import fs

INCIDENTS = "incidents"
OFFENCE_CODES = "offence_codes"
INCIDENT_FILES = "incident_files"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; fail with a clear message when it is absent."""
    path = table_path(folder, name)
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"input table {name!r} not found at {path}")
    return spark.read.parquet(path)


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The typed incident extract: one row per version of an incident report."""
    return read_table(spark, folder, INCIDENTS)


def read_offence_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw offence-code table (code, primary_desc, secondary_desc, index_flag)."""
    return read_table(spark, folder, OFFENCE_CODES)


def read_incident_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV drop: one row per delivered file (file_path, modified_at, content)."""
    return read_table(spark, folder, INCIDENT_FILES)
