"""File round trips, per-partition code, sinks and current-state merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.operators import files as file_ops
from blotter.operators import joins, revisions, sinks
from blotter.plans import exports, extract
from blotter.plans.common import codes, incidents
from blotter.schemas import FEED_FIELDS


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioned_export_round_trip(spark, sf_mid):
    inc = incidents(spark, sf_mid)
    back = exports.partitioned_incident_export(spark, sf_mid)
    assert back.columns == inc.columns
    assert _same_multiset(inc, back)
    year = back.where(F.col("incident_year") == 2010)
    assert "PartitionFilters: [isnotnull(incident_year" in year._jdf.queryExecution().executedPlan().toString()
    assert _same_multiset(year, inc.where(F.col("incident_year") == 2010))


def test_partitioned_export_overwrites(spark, sf_small):
    first = exports.partitioned_incident_export(spark, sf_small).count()
    assert exports.partitioned_incident_export(spark, sf_small).count() == first


def test_text_export_round_trip(spark, sf_mid):
    inc = incidents(spark, sf_mid)
    back = exports.incident_text_export(spark, sf_mid)
    expected = inc.select(
        *[
            (
                F.to_date("occurred_at").alias(n)
                if n == "date"
                else F.to_date("updated_at").alias(n)
                if n == "updated_on"
                else F.col("incident_year").alias(n)
                if n == "year"
                else F.nullif(F.col(n), F.lit("")).alias(n)
                if dict(inc.dtypes).get(n) == "string"
                else F.col(n)
            )
            for n in FEED_FIELDS
        ]
    )
    assert back.count() == inc.count()
    assert _same_multiset(back, expected)


def test_lines_written_for_export_are_well_formed(spark, sf_mid):
    lines = file_ops.incident_feed_lines(incidents(spark, sf_mid)).withColumnRenamed("value", "line")
    typed = file_ops.typed_text_lines(lines)
    assert typed.where(~F.col("well_formed")).count() == 0


def test_partition_summary_digest_is_order_free(spark, sf_mid):
    inc = incidents(spark, sf_mid)
    summary = sinks.partition_summary(inc.repartition(5)).collect()
    assert sum(r["n_rows"] for r in summary) == inc.count()
    total = inc.agg(F.sum(F.xxhash64(*inc.columns).cast("decimal(38,0)"))).first()[0]
    # Sums wrap at 64 bits; two copies of a row count twice.
    assert (sum(r["digest"] for r in summary) - int(total)) % (1 << 64) == 0
    assert len(summary) == 5


def test_alert_sink_sends_each_orphan_once_and_retries_are_idempotent(spark, sf_mid, scratch_dir):
    alerts = exports.orphan_alert_sink(spark, sf_mid)
    orphans = joins.orphans(incidents(spark, sf_mid), codes(spark, sf_mid))
    assert alerts.count() == orphans.count()
    outbox = os.path.join(scratch_dir, "outbox")
    rows = orphans.select("id", "iucr").repartition(3)
    sinks.deliver(rows, outbox, "first")
    sinks.deliver(rows, outbox, "first")
    assert spark.read.json(f"{outbox}/*").count() == orphans.count()


def test_merge_is_order_free_and_idempotent(spark, sf_mid, scratch_dir):
    inc = incidents(spark, sf_mid)
    first = inc.where(F.col("incident_year") < 2009)
    second = inc.where((F.col("incident_year") >= 2009) | F.col("incident_year").isNull())
    t1, t2 = os.path.join(scratch_dir, "state1"), os.path.join(scratch_dir, "state2")
    revisions.merge_latest(spark, t1, first)
    a = revisions.merge_latest(spark, t1, second)
    revisions.merge_latest(spark, t2, second)
    revisions.merge_latest(spark, t2, first)
    b = revisions.merge_latest(spark, t2, first)
    assert _same_multiset(a, b)
    assert a.count() == inc.select("id").distinct().count()
    assert _same_multiset(a, extract.upsert_incident_revisions(spark, sf_mid))


def test_small_merges_write_only_their_own_rows(spark, tmp_path):
    target = str(tmp_path / "state")
    state = {}
    revisions.merge_latest(spark, target, spark.createDataFrame([], "id long, updated_at int, v int"))
    for n in range(12):
        batch = [(i, n if i % 2 else -n, n) for i in range(n, 3 * n + 1)]
        for i, at, v in batch:
            state[i] = max(state.get(i, (-99, 0)), (at, v))
        found = revisions.merge_latest(
            spark, target, spark.createDataFrame(batch, "id long, updated_at int, v int"), most_deltas=4
        )
        assert {r["id"]: (r["updated_at"], r["v"]) for r in found.collect()} == state
    kinds = [name.split("=")[0] for _, name in sorted((f.split("=")[1], f) for f in os.listdir(target))]
    assert kinds == (["snapshot"] + ["delta"] * 4) * 2 + ["snapshot"] + ["delta"] * 2
    assert spark.read.parquet(f"{target}/delta=00000012").count() == len(batch)
    # A merge that stopped halfway is not part of the table; the next one replaces it.
    os.remove(f"{target}/delta=00000012/_SUCCESS")
    assert revisions.read_current(spark, target).where("v = 11").count() == 0
    revisions.merge_latest(spark, target, spark.createDataFrame(batch, "id long, updated_at int, v int"), most_deltas=4)
    assert {r["id"]: (r["updated_at"], r["v"]) for r in revisions.read_current(spark, target).collect()} == state


def test_redelivered_files_on_made_up_drop(spark):
    # Made-up deliveries: b repeats a, d repeats a with CRLF line ends, c repeats a after b.
    rows = [
        ("a", "2020-01-01 00:00:00", "x\ny\n"),
        ("b", "2020-01-02 00:00:00", "x\ny\n"),
        ("c", "2020-01-03 00:00:00", "x\ny\n"),
        ("d", "2020-01-01 00:00:00", "x\r\ny\r\n"),
        ("e", "2020-01-01 00:00:00", "z\n"),
    ]
    files = spark.createDataFrame(rows, "file_path string, modified_at string, content string").withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz")
    )
    got = sorted((r["file_path"], r["original_path"]) for r in file_ops.redelivered(files).collect())
    assert got == [("b", "a"), ("c", "a")]
