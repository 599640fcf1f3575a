"""Named file round trips, sinks and per-partition code over the incident extract.

Written folders live below the session's shared folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import archive
from blotter.operators import files as file_ops
from blotter.operators import joins, layout, sinks
from blotter.plans.common import codes, incidents
from blotter.session import run_path
from blotter.schemas import FEED_FIELDS
from blotter.sources.feed import TYPED_LINE_COLUMNS


def partitioned_incident_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the incidents partitioned by year into a fresh folder and read them back."""
    out = run_path(spark, "partitioned_incident_export")
    file_ops.write_partitioned(incidents(spark, folder), out, "incident_year")
    return file_ops.read_partitioned(spark, out, "incident_year")


PARTITIONED_INCIDENT_EXPORT_SQL = "SELECT * FROM incidents"


def incident_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write incidents as feed-format CSV lines into a fresh folder and read them back typed."""
    out = run_path(spark, "incident_text_export")
    file_ops.write_text_lines(file_ops.incident_feed_lines(incidents(spark, folder)), out)
    typed = file_ops.typed_text_lines(file_ops.read_text_lines(spark, out))
    return typed.select(*TYPED_LINE_COLUMNS[2:])


def _text_export_sql() -> str:
    from blotter.schemas import INCIDENT_SCHEMA

    types = {f.name: f.dataType.simpleString() for f in INCIDENT_SCHEMA.fields}
    source = {"date": "CAST(occurred_at AS DATE)", "updated_on": "CAST(updated_at AS DATE)", "year": "incident_year"}
    cols = []
    for name in FEED_FIELDS:
        if name in source:
            cols.append(f"{source[name]} AS {name}")
        elif types[name] == "string":
            cols.append(f"nullif({name}, '') AS {name}")
        else:
            cols.append(name)
    return "SELECT " + ", ".join(cols) + " FROM incidents"


# Result SQL (DuckDB): the typed rows read back equal the incidents' own values.
INCIDENT_TEXT_EXPORT_SQL = _text_export_sql()


def per_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One digest row per partition of the incident extract, computed by per-partition code."""
    return sinks.partition_summary(incidents(spark, folder))


def orphan_alert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Send every orphan incident to an alert outbox, once per row, and read the outbox back.

    The outbox is a folder of JSON-lines batches below the shared folder; each run has its
    own, so the returned rows are this run's alerts.
    """
    outbox = run_path(spark, "orphan_alert_sink")
    orphans = joins.orphans(incidents(spark, folder), codes(spark, folder)).select(
        "id", "updated_at", "iucr", "primary_type", "description", "district", "occurred_at"
    )
    alerts = orphans.withColumn("alert_key", F.sha2(F.concat_ws("|", "id", F.col("updated_at").cast("string")), 256))
    sent = sinks.deliver(alerts, outbox, "alerts")
    return spark.read.schema(alerts.schema).json(sent).select(*alerts.columns)


def time_ordered_export(spark: SparkSession, folder: str, files: int = 30) -> DataFrame:
    """Write the incidents to evenly filled files in time order, and list each file's time range."""
    out = run_path(spark, "time_ordered_export")
    layout.write_in_order(incidents(spark, folder), out, "occurred_at", files)
    ranges = layout.file_ranges(spark, out, "occurred_at")
    return ranges.withColumnsRenamed({"first": "first_occurred", "last": "last_occurred"})


def keyed_incident_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the incidents as sequence files keyed by id, and read them back."""
    out = run_path(spark, "keyed_incident_archive")
    archive.write_archive(incidents(spark, folder), out, "id")
    return archive.read_archive(spark, out)


KEYED_INCIDENT_ARCHIVE_SQL = "SELECT * FROM incidents"
