"""One clean table of current incidents from the raw drop, with an account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import join_codes
from blotter.operators.revisions import latest_per_key
from blotter.schemas import FEED_FIELDS
from blotter.sources import feed

LINES, CURRENT, ACCOUNT = "lines", "current", "account"

# What decides which line of an id is current; a null date loses to any other.
LATEST = ["updated_on", "modified_at", "file_path", "line_number"]


def load_current(files: DataFrame, codes: DataFrame, out: str) -> DataFrame:
    """Load the drop into tables below ``out``, replacing them, and return the account.

    * ``current``: the latest line of each id, typed; ``code_known`` says whether the code
      table lists its code.
    * ``lines``: every data line, typed, in one partition for well-formed lines and one with
      text and place of the malformed ones.
    * ``account``: per file, how its data lines end: malformed, without an id, current, or
      superseded by another line.  Each line has exactly one of these ends.

    The drop is parsed once; all else reads the written lines.  The order of files in time
    decides which line is current, not the order of processing, so a rerun gives the same.
    """
    spark = files.sparkSession
    status = F.when(F.col("well_formed"), feed.TYPED).otherwise(feed.QUARANTINED)
    parsed = feed.parse_feed(files).select(
        *feed.TYPED_LINE_COLUMNS,
        "modified_at",
        F.when(~F.col("well_formed"), F.col("line")).alias("line"),
        status.alias("line_status"),
    )
    parsed.write.mode("overwrite").partitionBy("line_status").parquet(f"{out}/{LINES}")
    lines = spark.read.schema(parsed.schema).parquet(f"{out}/{LINES}")
    typed = F.col("line_status") == feed.TYPED

    latest = latest_per_key(lines.where(typed).drop("line", "line_status"), "id", LATEST)
    known = codes.select("code").distinct()
    current = join_codes(latest, known, "left").withColumn("code_known", F.col("code").isNotNull())
    current.select(*FEED_FIELDS, "code_known", "file_path", "line_number").write.mode("overwrite").parquet(
        f"{out}/{CURRENT}"
    )

    delivered = files.select("file_path")
    of_lines = lines.select(
        "file_path",
        F.lit(1).alias("data"),
        (~typed).cast("int").alias("malformed"),
        (typed & F.col("id").isNull()).cast("int").alias("no_id"),
        F.lit(0).alias("current"),
        F.lit(0).alias("unknown_code"),
    )
    nothing = [F.lit(0)] * 3
    of_current = spark.read.parquet(f"{out}/{CURRENT}").select(
        "file_path", *nothing, F.lit(1), (~F.col("code_known")).cast("int")
    )
    counted = of_lines.union(of_current).union(delivered.select("file_path", *nothing, F.lit(0), F.lit(0)))
    n = lambda name: F.sum(name).cast("bigint").alias(f"n_{name}")
    account = counted.groupBy("file_path").agg(
        n("data"), n("malformed"), n("no_id"), n("current"), n("unknown_code")
    )
    superseded = F.col("n_data") - F.col("n_malformed") - F.col("n_no_id") - F.col("n_current")
    account.select(
        "file_path", "n_data", "n_malformed", "n_no_id", "n_current", superseded.alias("n_superseded"), "n_unknown_code"
    ).write.mode("overwrite").parquet(f"{out}/{ACCOUNT}")
    return spark.read.parquet(f"{out}/{ACCOUNT}")


def read_current_incidents(spark: SparkSession, out: str) -> DataFrame:
    """The current incidents of a folder written by :func:`load_current`."""
    return spark.read.parquet(f"{out}/{CURRENT}")


def read_malformed_lines(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines of such a folder, with file, line number and text."""
    lines = spark.read.parquet(f"{out}/{LINES}").where(F.col("line_status") == feed.QUARANTINED)
    return lines.select("file_path", "line_number", "line")
