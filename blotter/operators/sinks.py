"""Side-effecting sinks and per-partition user code.

``foreach_partition`` hands every partition's rows to a sink object made on
the executor.  Tasks can run more than once, also at the same time, so a sink
writes under a name of its own and returns it.  Only the names of the attempts
that counted come back, and ``deliver`` publishes those files in one step.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import fs


def foreach_partition(df: DataFrame, make_sink: Callable[[], object]) -> list:
    """Send every row to a sink, one sink per partition, on the executors.

    ``make_sink()`` runs on the executor and returns an object with
    ``send(rows: Iterator[Row])`` and ``close()``; rows stream through, so a
    partition never has to fit in Python memory.  The result lists what ``send``
    returned, once for each partition however many attempts it took; None is left out.
    """

    def run(rows: Iterable[Row]) -> Iterator:
        sink = make_sink()
        try:
            receipt = sink.send(iter(rows))
        finally:
            sink.close()
        if receipt is not None:
            yield receipt

    return df.rdd.mapPartitions(run).collect()


class JsonFiles:
    """Sink that writes a partition's rows as one JSON-lines file under a new name.

    ``folder`` is a full address with its scheme.  ``send`` returns the name, or None
    without rows.  An attempt that fails or comes second leaves a file that nobody reads.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, rows: Iterator[Row]) -> str | None:
        from pyarrow import fs as pafs

        first = next(rows, None)
        if first is None:
            return None
        filesystem, base = pafs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.json"
        with filesystem.open_output_stream(f"{base}/{name}") as out:
            for row in (r for part in ((first,), rows) for r in part):
                line = json.dumps(row.asDict(recursive=True), default=str, sort_keys=True)
                out.write(f"{line}\n".encode())
        return name

    def close(self) -> None:
        return None


def deliver(df: DataFrame, outbox: str, batch: str) -> str:
    """Put all rows of ``df`` into folder ``batch`` of an outbox, once, and return its path.

    The folder appears with all its files at once.  If it is there already, the batch was
    delivered before and nothing is sent, so a job that failed can run again.  Whatever
    ends early, a task, its copy or the driver, leaves only a folder whose name starts with
    ``_``, which readers skip.
    """
    spark = df.sparkSession
    final = f"{fs.qualified(spark, outbox)}/{batch}"
    if fs.exists(spark, final):
        return final
    staging = f"{fs.qualified(spark, outbox)}/_{batch}-{uuid.uuid4().hex}"
    names = foreach_partition(df, lambda: JsonFiles(f"{staging}/attempts"))
    fs.make_folder(spark, f"{staging}/ready")
    for number, name in enumerate(names):
        fs.rename(spark, f"{staging}/attempts/{name}", f"{staging}/ready/part-{number:05d}.json")
    fs.rename(spark, f"{staging}/ready", final)
    return final


# ---------------------------------------------------------------------------
# Per-partition digest

PARTITION_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_located", T.LongType()),
        T.StructField("first_updated", T.TimestampNTZType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("digest", T.LongType()),
    ]
)


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold one partition's batches to one summary row (runs once per partition)."""
    from pyspark import TaskContext

    n = located = 0
    digest = np.uint64(0)
    first = last = None
    for b in batches:
        n += b.num_rows
        located += int(np.asarray(b.column("_located").to_numpy(zero_copy_only=False)).sum())
        h = b.column("_hash").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        if h.size:
            digest = np.add.reduce(np.append(h, digest))
        ts = b.column("updated_at").drop_null()
        if len(ts):
            lo, hi = pc.min(ts).as_py(), pc.max(ts).as_py()
            first = lo if first is None or lo < first else first
            last = hi if last is None or hi > last else last
    ctx = TaskContext.get()
    yield pa.RecordBatch.from_pydict(
        {
            "partition_id": [ctx.partitionId() if ctx else 0],
            "n_rows": [n],
            "n_located": [located],
            "first_updated": [first],
            "last_updated": [last],
            "digest": [int(digest.view(np.int64))],
        },
        schema=pa.schema(
            [
                ("partition_id", pa.int32()),
                ("n_rows", pa.int64()),
                ("n_located", pa.int64()),
                ("first_updated", pa.timestamp("us")),
                ("last_updated", pa.timestamp("us")),
                ("digest", pa.int64()),
            ]
        ),
    )


def partition_summary(incidents: DataFrame) -> DataFrame:
    """One summary row per partition: rows, located rows, update span and an order-free digest.

    Row hashes are computed JVM-side (``xxhash64`` over all columns); the
    per-partition fold runs once per partition on Arrow batches.  The wrapping sum
    of all partition digests equals that of all row hashes, whatever the
    partitioning, so it checks that a copy of the table holds the same rows, each
    as often.
    """
    from blotter.functions.geo import is_located

    prepared = incidents.select(
        "updated_at",
        is_located("latitude", "longitude").cast("int").alias("_located"),
        F.xxhash64(*[F.col(c) for c in incidents.columns]).alias("_hash"),
    )
    return prepared.mapInArrow(_summarize_partition, PARTITION_SUMMARY_SCHEMA)
