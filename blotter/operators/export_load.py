"""Loading one CSV file of any size, with the number of every line.

Spark reads a large text file in byte ranges, many at a time, so no task knows how many
lines come before its own.  Each range is therefore loaded with places of its own.  Running
totals over the ranges, a small table, then turn places into line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import fs
from blotter.schemas import FEED_FIELDS, FEED_SCHEMA
from blotter.sources import feed

SKIPPED = "skipped"
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_number", T.LongType()),
        *FEED_SCHEMA,
        T.StructField("line", T.StringType()),
        T.StructField("line_status", T.StringType()),
    ]
)


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file: ``range_start`` in bytes, rising ``place`` in that range, ``line``."""
    if not fs.exists(spark, path) or fs.is_folder(spark, path):
        raise FileNotFoundError(f"no export file at {path}")
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``range_start`` and ``place`` by ``line_number``, from 1 in the order of the file.

    ``lines`` must hold every line of the file and come from a written table: reading the
    file again could cut it into other ranges.
    """
    ranges = lines.groupBy("range_start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per range of the file, which is all that this window sees.
    earlier = Window.orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("range_start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    # Lines stay where they are: only the small table of ranges is sent around.
    return lines.join(F.broadcast(before), "range_start").select(number.alias("line_number"), *lines.drop("range_start", "place").columns)


def load_export(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the CSV file at ``path`` into tables below ``out``, replacing them.

    Lines, fields and types are those of the drop (see ``blotter.sources.feed``); blank and
    header lines may stand anywhere.  Returns the typed incidents, one per well-formed line,
    with ``line_number``.  :func:`read_faults` gives the other data lines.
    """
    classified = feed.parse_records(feed.classify_lines(read_ranges(spark, path)))
    status = (
        F.when(F.col("is_blank") | F.col("is_header"), SKIPPED)
        .when(F.col("well_formed"), feed.TYPED)
        .otherwise(feed.QUARANTINED)
    )
    fault = F.when(status == feed.QUARANTINED, F.col("line")).alias("line")
    staged = classified.select("range_start", "place", *FEED_FIELDS, fault, status.alias("line_status"))
    staged.write.mode("overwrite").parquet(f"{out}/ranges")

    numbered = with_line_numbers(spark.read.schema(staged.schema).parquet(f"{out}/ranges"))
    kept = numbered.where(F.col("line_status") != SKIPPED)
    kept.write.mode("overwrite").partitionBy("line_status").parquet(f"{out}/lines")
    return _read(spark, out, feed.TYPED).select("line_number", *FEED_FIELDS)


def read_faults(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines of a load, with line number and text, for repair."""
    return _read(spark, out, feed.QUARANTINED).select("line_number", "line")


def _read(spark: SparkSession, out: str, status: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").where(F.col("line_status") == status)
