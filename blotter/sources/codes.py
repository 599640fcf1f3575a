"""Typing of the offence-code table into the code dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import code_key, index_flag_is_set


def type_codes(raw: DataFrame) -> DataFrame:
    """Code dimension from the raw table, one row per raw row (repeats kept).

    ``code`` becomes the canonical padded key, descriptions stay exactly as
    stored (missing ones become ``""``), and ``is_index`` is true iff the flag
    starts with a capital ``I``.
    """
    return raw.select(
        code_key(F.coalesce("code", F.lit(""))).alias("code"),
        F.coalesce("primary_desc", F.lit("")).alias("primary_desc"),
        F.coalesce("secondary_desc", F.lit("")).alias("secondary_desc"),
        index_flag_is_set("index_flag").alias("is_index"),
    )


def normalized_codes(raw: DataFrame) -> DataFrame:
    """Each raw code next to its canonical key: (raw_code, code)."""
    return raw.select(F.col("code").alias("raw_code"), code_key("code").alias("code"))


def indexed_codes(codes: DataFrame) -> DataFrame:
    """Rows of a typed code dimension whose index flag is set."""
    return codes.where(F.col("is_index"))


def write_codes(codes: DataFrame, path: str) -> None:
    """Write the typed code dimension, replacing what is at ``path``."""
    codes.write.mode("overwrite").parquet(path)
