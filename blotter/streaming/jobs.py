"""Structured Streaming jobs over the CSV drop.

Each job reads the landing folder with :func:`read_drop_stream`, parses lines
exactly as the batch ingest does, and keeps its progress (and any state) in
a checkpoint folder, so it can be stopped and restarted at any point.  Sinks
are exactly-once:

* file sinks (``format("parquet")``) commit files through their own log;
* ``foreachBatch`` writers put each micro-batch under ``batch_id=<n>`` with
  overwrite, or merge it idempotently, so a replayed batch replaces its own
  output instead of adding to it.

``start_*`` functions return the running ``StreamingQuery``; the plain
functions run until every file present has been processed (``availableNow``)
and return the output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter import fs
from blotter.functions.geo import is_located, ring_area, ring_of
from blotter.operators import revisions, spatial
from blotter.schemas import FEED_FIELDS, FEED_SCHEMA
from blotter.sources import feed
from blotter.streaming.source import DEFAULT_FILES_PER_BATCH, read_drop_stream

AVAILABLE_NOW = "available_now"


def _start(writer, trigger: str) -> StreamingQuery:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _parsed(spark: SparkSession, root: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    """Typed lines of a landing folder, or of a stream of delivered files."""
    files = root if isinstance(root, DataFrame) else read_drop_stream(spark, root, files_per_batch)
    return feed.parse_feed(files)


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id:010d}"


# ---------------------------------------------------------------------------
# Ingest: typed rows appended exactly once, malformed lines quarantined.


def start_ingest(
    spark: SparkSession,
    root: str | DataFrame,
    out: str,
    checkpoint: str,
    *,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each batch's typed rows and quarantined lines under ``out/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        feed.write_ingest(batch, _batch_dir(out, batch_id))

    writer = _parsed(spark, root, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, trigger)


def read_stream_ingest(spark: SparkSession, out: str) -> DataFrame:
    """Typed rows written by the ingest stream (empty before the first batch)."""
    if not fs.exists(spark, out):
        return spark.createDataFrame([], feed_typed_schema())
    return feed.read_ingested(spark, out)


def read_stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines written by the ingest stream."""
    return feed.read_quarantine(spark, out)


def feed_typed_schema() -> T.StructType:
    """Schema of typed feed rows with their file and line number."""
    return T.StructType(
        [T.StructField("file_path", T.StringType()), T.StructField("line_number", T.IntegerType()), *FEED_SCHEMA.fields]
    )


def ingest(spark: SparkSession, root: str | DataFrame, out: str, checkpoint: str, **kw) -> DataFrame:
    """Run the ingest stream over every delivered file and return the typed rows."""
    _run(start_ingest(spark, root, out, checkpoint, **kw))
    return read_stream_ingest(spark, out)


# ---------------------------------------------------------------------------
# Current-state table: latest version per id.

# Winner order of a line among the versions of one id.
UPSERT_ORDER = ["updated_on", "modified_at", "file_path", "line_number"]


def start_upsert(
    spark: SparkSession,
    root: str | DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    *,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Merge each batch's typed lines into a current-state table keyed by id.

    The winner per id has the latest ``updated_on`` (null loses), then the
    later file ``modified_at``, the greater ``file_path`` and line number.
    Merging is a max over that order, so a replayed batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            feed.quarantined_lines(batch).write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
            typed = batch.where("well_formed").where(F.col("id").isNotNull())
            rows = typed.select(*FEED_FIELDS, "modified_at", "file_path", "line_number")
            revisions.merge_latest(spark, target, rows, key="id", order=UPSERT_ORDER)
        finally:
            batch.unpersist()

    writer = _parsed(spark, root, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, trigger)


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table's rows (the 22 typed fields)."""
    current = revisions.read_current(spark, target, key="id", order=UPSERT_ORDER)
    if current is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return current.select(*FEED_FIELDS)


def upsert(spark: SparkSession, root: str | DataFrame, target: str, quarantine: str, checkpoint: str, **kw) -> DataFrame:
    """Run the upsert stream over every delivered file and return the current state."""
    _run(start_upsert(spark, root, target, quarantine, checkpoint, **kw))
    return read_current_state(spark, target)


# ---------------------------------------------------------------------------
# Running aggregates kept in the checkpoint's state store.


def _overwrite(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def start_code_counts(
    spark: SparkSession,
    root: str | DataFrame,
    out: str,
    checkpoint: str,
    *,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Running count of well-formed lines per reported code; the output table is replaced each batch."""
    typed = feed.typed_lines(_parsed(spark, root, files_per_batch))
    counts = typed.groupBy("iucr").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(out))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def code_counts(spark: SparkSession, root: str | DataFrame, out: str, checkpoint: str, **kw) -> DataFrame:
    """Run the code-count stream over every delivered file and return the counts."""
    _run(start_code_counts(spark, root, out, checkpoint, **kw))
    if not fs.exists(spark, out):
        return spark.createDataFrame([], "iucr string, n bigint")
    return spark.read.parquet(out)


def start_centroid(
    spark: SparkSession,
    root: str | DataFrame,
    out: str,
    checkpoint: str,
    *,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Running mean position of located well-formed lines; the output row is replaced each batch."""
    typed = feed.typed_lines(_parsed(spark, root, files_per_batch))
    located = typed.where(is_located("latitude", "longitude"))
    running = located.agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count(F.lit(1)).alias("n")
    )
    writer = (
        running.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(out))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_centroid(spark: SparkSession, out: str) -> DataFrame:
    """One row: the running centroid, or nulls and n = 0 before any located line."""
    if fs.exists(spark, out):
        rows = spark.read.parquet(out)
    else:
        rows = spark.createDataFrame([], "latitude double, longitude double, n bigint")
    return rows.agg(
        F.first("latitude").alias("latitude"),
        F.first("longitude").alias("longitude"),
        F.coalesce(F.first("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def centroid(spark: SparkSession, root: str | DataFrame, out: str, checkpoint: str, **kw) -> DataFrame:
    """Run the centroid stream over every delivered file and return the running centroid."""
    _run(start_centroid(spark, root, out, checkpoint, **kw))
    return read_centroid(spark, out)


# ---------------------------------------------------------------------------
# Orphan monitor: stream-static anti join into an exactly-once file sink.


def start_orphan_monitor(
    spark: SparkSession,
    root: str | DataFrame,
    codes: DataFrame,
    out: str,
    checkpoint: str,
    *,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append every well-formed line whose code is not a code key (or is null) to ``out``."""
    typed = feed.typed_lines(_parsed(spark, root, files_per_batch))
    keys = codes.select(F.col("code").alias("_key")).distinct()
    orphans = typed.join(keys, typed["iucr"] == keys["_key"], "left_anti").select(
        "file_path", "line_number", "id", "iucr", "primary_type", "description"
    )
    writer = (
        orphans.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def orphan_monitor(spark: SparkSession, root: str | DataFrame, codes: DataFrame, out: str, checkpoint: str, **kw) -> DataFrame:
    """Run the orphan monitor over every delivered file and return the flagged lines."""
    _run(start_orphan_monitor(spark, root, codes, out, checkpoint, **kw))
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Radial density kept current.


def start_radial_density(
    spark: SparkSession,
    root: str | DataFrame,
    codes: DataFrame,
    out: str,
    checkpoint: str,
    *,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the radial density of indexed lines current as files arrive.

    The centre moves with every batch, so rings cannot be updated in place.
    Each batch instead adds its located lines, counted per exact position
    (all lines, and lines paired with indexed code rows), to a position table
    in the checkpoint folder; the density is then recomputed from that
    compact table and the output replaced.  Replayed batches overwrite their
    own slice of the position table.
    """
    positions = f"{checkpoint}/positions"
    indexed = (
        codes.where(F.col("is_index"))
        .groupBy(F.col("code").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_mult"))
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        located = feed.typed_lines(batch).where(is_located("latitude", "longitude"))
        with_mult = located.join(indexed, located["iucr"] == indexed["_key"], "left")
        per_position = with_mult.groupBy("latitude", "longitude").agg(
            F.count(F.lit(1)).alias("n_located"),
            F.coalesce(F.sum("_mult"), F.lit(0)).cast("bigint").alias("n_counted"),
        )
        per_position.write.mode("overwrite").parquet(_batch_dir(positions, batch_id))
        density_from_positions(spark.read.parquet(positions)).write.mode("overwrite").parquet(out)

    writer = _parsed(spark, root, files_per_batch).writeStream.foreachBatch(update).option(
        "checkpointLocation", f"{checkpoint}/progress"
    )
    return _start(writer, trigger)


def density_from_positions(positions: DataFrame) -> DataFrame:
    """Radial density from positions with counts: centre weighted by located lines, rings by counted lines."""
    total = positions.select(
        F.struct(
            (F.sum(F.col("latitude") * F.col("n_located")) / F.sum("n_located")).alias("lat0"),
            (F.sum(F.col("longitude") * F.col("n_located")) / F.sum("n_located")).alias("lng0"),
        )
    ).scalar()
    counted = positions.where(F.col("n_counted") > 0)
    with_km = spatial.with_distance(counted, (total["lat0"], total["lng0"]))
    agg = with_km.groupBy(ring_of("km").alias("ring")).agg(F.sum("n_counted").cast("bigint").alias("n"))
    return agg.select("ring", "n", (F.col("n") / ring_area("ring")).alias("density"))


def radial_density(
    spark: SparkSession, root: str | DataFrame, codes: DataFrame, out: str, checkpoint: str, **kw
) -> DataFrame:
    """Run the density stream over every delivered file and return the rings, ordered."""
    _run(start_radial_density(spark, root, codes, out, checkpoint, **kw))
    if not fs.exists(spark, out):
        return spark.createDataFrame([], "ring int, n bigint, density double")
    return spark.read.parquet(out).orderBy("ring")


# ---------------------------------------------------------------------------
# Daily counts on event time with a watermark.

# How far event time may lag the newest event seen before a line is dropped.
DEFAULT_WATERMARK = "30 days"


def start_daily_counts(
    spark: SparkSession,
    root: str | DataFrame,
    out: str,
    checkpoint: str,
    *,
    watermark: str = DEFAULT_WATERMARK,
    trigger: str = AVAILABLE_NOW,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Incident lines per calendar day of occurrence, over 1-day event-time windows.

    Lines whose day is older than the newest day seen minus ``watermark`` are
    late and dropped; windows behind the watermark are evicted from state.
    Each batch's updated windows are merged into the output table, keyed by
    day, with the newest batch winning.
    """
    typed = feed.typed_lines(_parsed(spark, root, files_per_batch)).where(F.col("date").isNotNull())
    # Days count as UTC days from here on and back, whatever the session's time zone.
    events = typed.select(F.timestamp_seconds(F.unix_date("date").cast("long") * 86400).alias("event_time"))
    daily = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.date_from_unix_date((F.unix_seconds("window.start") / 86400).cast("int")).alias("day"), "n")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        revisions.merge_latest(spark, out, batch.withColumn("batch_id", F.lit(batch_id)), key="day", order=["batch_id"])

    writer = daily.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def daily_counts(spark: SparkSession, root: str | DataFrame, out: str, checkpoint: str, **kw) -> DataFrame:
    """Run the daily-count stream over every delivered file and return day, n."""
    _run(start_daily_counts(spark, root, out, checkpoint, **kw))
    current = revisions.read_current(spark, out, key="day", order=["batch_id"])
    if current is None:
        return spark.createDataFrame([], "day date, n bigint")
    return current.select("day", "n").orderBy("day")
