"""Sums over all vectors of a table, added up inside each task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], like: np.ndarray) -> np.ndarray:
    """Sum of ``part`` over blocks of rows, in the shape and number type of ``like``.

    ``vectors`` has one column of equally long arrays without nulls.  ``part`` turns a block,
    one row per vector, into an array shaped like ``like``.  A task returns as many numbers
    as ``like`` holds, however many vectors it reads.
    """
    kind = "long" if like.dtype.kind == "i" else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros_like(like)
        for batch in batches:
            if batch.num_rows:
                flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                held = held + part(flat.reshape(batch.num_rows, -1))
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held.ravel()[places])], ["place", "value"])

    parts = vectors.mapInArrow(add, f"place long, value {kind}")
    table = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros_like(like)
    result.ravel()[table["place"].to_numpy()] = table["value"].to_numpy()
    return result
