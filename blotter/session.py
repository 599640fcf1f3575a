"""Where jobs keep checkpoints and outputs.

On a cluster, ``spark.checkpoint.dir`` names a shared folder (HDFS, object
store) that every executor and the driver can reach; jobs put their
checkpoints, streaming state and written tables below it.  Only when the
session has none (a local run or a test) is a fresh local folder made.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and outputs, set up on the session if it had none."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        parent = os.path.dirname(current.rstrip("/"))
        return re.sub(r"^file:(//)?", "", parent)
    # No shared folder configured (a local run): make one on this machine.  The
    # context's checkpoint folder is a fresh sub-folder of it, so later calls
    # find it through getCheckpointDir().
    local = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(local)
    return local


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``output_path(spark, "exports", "incidents")``."""
    base = shared_dir(spark)
    return "/".join([base, "blotter", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A folder below the shared folder that no earlier run has used."""
    return output_path(spark, name, uuid.uuid4().hex)
