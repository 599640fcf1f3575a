"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from blotter.session import output_path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    Later steps then start from files that every executor reaches.  Each call
    takes its own folder, so runs never see each other's data.
    """
    path = output_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
