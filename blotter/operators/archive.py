"""Tables as Hadoop sequence files: binary key-value records that most cluster tools read."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import fs

_VERSION = re.compile(r"^version=(\d+)$")
# Microseconds, and no time zone.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m[1]) for m in map(_VERSION.match, fs.list_names(spark, path)) if m)


def _version_path(path: str, number: int) -> str:
    return f"{path}/version={number:08d}"


def write_archive(df: DataFrame, path: str, key: str) -> None:
    """Write every row as one record: ``key`` as text, and the whole row as JSON.

    The JSON keeps nulls apart from empty texts, all digits of doubles, and NaN and infinite
    ones.  A null key becomes empty text.  Column types must be those that Spark's JSON can
    express; timestamps must be without time zone.

    Each call writes a version of its own, which replaces the one before for readers once it
    is complete; a failed call leaves that one in place.  Spark's tasks write in parallel,
    and its commit keeps the files of one attempt each.
    """
    spark = df.sparkSession
    folder = _version_path(path, max(_versions(spark, path), default=-1) + 1)
    row = F.to_json(F.struct(*[F.col(f"`{name}`") for name in df.columns]), _JSON)
    records = df.select(F.coalesce(F.col(key).cast("string"), F.lit("")), row)
    if not records.isEmpty():  # Spark can't tell the record types of an empty table
        records.rdd.map(tuple).saveAsSequenceFile(f"{folder}/records")
    # Written last, so it also marks the version as complete.
    spark.range(1).select(F.lit(df.schema.json())).write.text(f"{folder}/schema")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete version below ``path``, with their columns and types."""
    complete = [n for n in _versions(spark, path) if fs.exists(spark, f"{_version_path(path, n)}/schema/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no archive at {path}")
    folder = _version_path(path, complete[-1])
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{folder}/schema").first()[0]))
    if not fs.exists(spark, f"{folder}/records"):
        return spark.createDataFrame([], schema)
    records = spark.createDataFrame(spark.sparkContext.sequenceFile(f"{folder}/records"), "key string, value string")
    return records.select(F.from_json("value", schema, _JSON).alias("row")).select("row.*")
