"""Readers for the portal's CSV files on a file system.

The code table and the incident feed are also delivered as plain CSV files
without a header.  These readers use Spark's own CSV and text sources, so the
files split across tasks and columns are typed by the same rules as the
Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import RAW_CODE_SCHEMA
from blotter.sources import feed
from blotter.sources.codes import type_codes
from blotter.streaming.source import read_drop


def read_raw_codes_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The raw code table from a headerless 4-column CSV file (code, primary, secondary, index flag).

    Quoted fields may hold commas and doubled quotes; a row with another
    number of fields fails the read.  Codes stay text, so leading zeros and
    letter suffixes are kept as written.
    """
    return (
        spark.read.schema(RAW_CODE_SCHEMA)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_codes_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The typed code dimension from a headerless code-table CSV file."""
    return type_codes(read_raw_codes_csv(spark, path, header))


def read_incident_dir(spark: SparkSession, root: str) -> DataFrame:
    """Typed incident rows from every CSV file below ``root`` (one row per well-formed line).

    Files are read whole, one row per file, and parsed like the drop table:
    blank and header lines are skipped and malformed lines left out.
    """
    return feed.ingest_files(read_drop(spark, root))
