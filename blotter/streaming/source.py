"""The CSV drop as a stream: a landing folder where the portal delivers files.

Spark's file source lists the folder, takes new files oldest first (by
modification time) and records each batch's file list in the checkpoint's
offset log before the batch runs, so a restarted query replays exactly the
files of an unfinished batch and never skips or repeats one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import fs
from blotter.schemas import FILE_SCHEMA

# Files taken per micro-batch unless the caller says otherwise: all that have arrived.
DEFAULT_FILES_PER_BATCH = None


def _relative_path(path: Column, root: str) -> Column:
    """The file's path below ``root`` (as delivered), whatever URI scheme the listing adds."""
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://?", "/", root).rstrip("/")
    bare = re.sub(r"^/+", "/", bare)
    rel = F.regexp_extract(path, "^.*?" + re.escape(bare) + "/(.*)$", 1)
    return F.when(rel != "", rel).otherwise(path)


def _files(df: DataFrame, root: str) -> DataFrame:
    return df.select(
        _relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_drop_stream(
    spark: SparkSession, root: str, files_per_batch: int | None = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Streaming DataFrame of delivered files (file_path, modified_at, content), oldest first.

    ``file_path`` is the path below ``root``; ``modified_at`` is the file's
    modification time as a wall-clock timestamp in the session time zone.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _files(reader.load(root), root)


def read_drop(spark: SparkSession, root: str) -> DataFrame:
    """The same files read once as a batch table (one row per file)."""
    df = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(root)
    return _files(df, root)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming DataFrame of a drop kept as a Parquet table, whose files arrive over time.

    ``path`` is the table's folder, or its only file.
    """
    reader = spark.readStream.schema(FILE_SCHEMA)
    if not fs.is_folder(spark, path):
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)
