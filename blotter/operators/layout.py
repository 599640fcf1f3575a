"""Tables written to a chosen number of files in a chosen order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_in_order(df: DataFrame, path: str, by: str, files: int) -> None:
    """Write ``df`` to ``files`` Parquet files in the order of ``by``, replacing ``path``.

    With fewer rows than that, each row gets a file.  Spark samples the rows to place the
    borders.  A running number after ``by`` lets a border fall between equal values, so a
    value that half of all rows share is spread over half of the files.  Rows are sorted
    inside each file too, so a range of ``by`` also skips parts of files.
    """
    order = "_place"
    while order in df.columns:
        order += "_"
    parts = max(1, min(files, df.count()))
    placed = df.withColumn(order, F.monotonically_increasing_id()).repartitionByRange(parts, by, order)
    placed.sortWithinPartitions(by, order).drop(order).write.mode("overwrite").parquet(path)


def file_ranges(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Per file of a folder written by :func:`write_in_order`: its number, rows, first and last ``by``."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int") + 1
    return (
        spark.read.parquet(path)
        .groupBy(number.alias("file_number"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(by).alias("first"), F.max(by).alias("last"))
    )
