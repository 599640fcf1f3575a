"""Joins of incidents to the code dimension on the skewed offence-code key.

One code can carry a third of all incidents, so a plain shuffle join would put
that third into one task.  Two strategies return the same rows:

``"auto"``
    Let Catalyst choose.  It broadcasts the code side when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (a bound from file
    statistics) and otherwise sort-merge joins, where adaptive execution splits
    skewed partitions of the incident side.
``"salted"``
    Replicate each code row once per salt and give each incident one salt
    derived from a hash of its own values, so a hot key spreads over
    ``salt_factor`` join keys.  A merge hint keeps the join a shuffle join.

Semantics follow SQL equality: incident codes compare as stored, a null key
matches nothing, and a code listed twice matches twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salts per key used by the salted strategy.
SALT_FACTOR = 10

STRATEGIES = ("auto", "salted")
_HOWS = ("inner", "left", "left_anti", "left_semi")


def row_salt(df: DataFrame, factor: int = SALT_FACTOR, columns: list[str] | None = None) -> Column:
    """Salt in ``0..factor-1`` from a hash of the row's own values.

    Deterministic, so reruns and retried tasks give the same salt, and it
    depends on all columns, not on the join key alone.
    """
    cols = columns if columns is not None else df.columns
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(factor)).cast("int")


def salt_rows(df: DataFrame, factor: int = SALT_FACTOR, name: str = "salt") -> DataFrame:
    """Add a ``salt`` column in ``0..factor-1`` that spreads rows of one key over ``factor`` keys."""
    return df.withColumn(name, row_salt(df, factor))


def replicate_rows(df: DataFrame, factor: int = SALT_FACTOR, name: str = "salt") -> DataFrame:
    """Emit every row ``factor`` times, with ``salt`` 0 to ``factor - 1``."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(factor - 1))))


def join_codes(
    facts: DataFrame,
    codes: DataFrame,
    how: str = "inner",
    *,
    strategy: str = "auto",
    fact_key: str = "iucr",
    code_key: str = "code",
    salt_factor: int = SALT_FACTOR,
) -> DataFrame:
    """Join facts to a code dimension on ``facts[fact_key] == codes[code_key]``.

    ``how`` is ``inner``, ``left``, ``left_anti`` or ``left_semi``.  Output
    columns are the fact columns followed by the code columns (none for anti
    and semi joins).  Column names of the two sides must differ.
    """
    if how not in _HOWS:
        raise ValueError(f"unsupported join type {how!r}; use one of {_HOWS}")
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    clash = set(facts.columns) & set(codes.columns)
    if clash:
        raise ValueError(f"fact and code columns overlap: {sorted(clash)}")

    if strategy == "auto":
        return facts.join(codes, facts[fact_key] == codes[code_key], how)

    salt = "_salt"
    salted_facts = salt_rows(facts, salt_factor, salt)
    salted_codes = replicate_rows(codes, salt_factor, "_code_salt").hint("merge")
    cond = (salted_facts[fact_key] == salted_codes[code_key]) & (
        salted_facts[salt] == salted_codes["_code_salt"]
    )
    joined = salted_facts.join(salted_codes, cond, how)
    keep = facts.columns + ([] if how in ("left_anti", "left_semi") else codes.columns)
    return joined.select(*keep)


def with_codes(facts: DataFrame, codes: DataFrame, **kw) -> DataFrame:
    """Incidents with their code attributes; incidents without a code are dropped."""
    return join_codes(facts, codes, "inner", **kw)


def left_codes(facts: DataFrame, codes: DataFrame, **kw) -> DataFrame:
    """Every incident, with code attributes where a code matches and nulls otherwise."""
    return join_codes(facts, codes, "left", **kw)


def orphans(facts: DataFrame, codes: DataFrame, **kw) -> DataFrame:
    """Incidents whose code matches no code row, null codes included; fact columns only."""
    return join_codes(facts, codes, "left_anti", **kw)


def indexed_facts(facts: DataFrame, codes: DataFrame, **kw) -> DataFrame:
    """Incidents paired with each matching indexed code row, fact columns only.

    An inner join, not a semi-join: an indexed code listed twice keeps its
    incidents twice.
    """
    indexed = codes.where(F.col("is_index")).select("code")
    return join_codes(facts, indexed, "inner", **kw).select(*facts.columns)
