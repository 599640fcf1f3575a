"""Suggest known offence codes for orphan incidents.

The model is learned from incidents whose code matches the code table and
is made of three rules, tried in order:

1. ``padded_code``: the orphan's code, padded to the canonical key, is a
   known code (the feed drops leading zeros, so ``676`` means ``0676``).
2. ``type_and_description``: the most frequent known code among matched
   incidents with the same category and detail texts (trimmed, upper-cased).
3. ``type``: the most frequent known code among matched incidents of the
   same category.

Training is two aggregates over the matched incidents, so the model tables
have one row per distinct text pair or category; applying them is a join of
the orphans with these small tables.  ``confidence`` is the share of the
training rows of that text group that carry the suggested code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import code_key
from blotter.operators.joins import join_codes


def _norm(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def _top_code(counts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key group: the most frequent code (ties to the smaller code) and its share of the group."""
    best = F.min_by("code", F.struct((-F.col("n")).alias("neg_n"), F.col("code")))
    return counts.groupBy(*keys).agg(
        best.alias(f"{prefix}_code"),
        (F.max("n") / F.sum("n")).alias(f"{prefix}_confidence"),
    )


def train(matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model tables from matched incidents (columns primary_type, description, code)."""
    keyed = matched.select(_norm("primary_type").alias("_t"), _norm("description").alias("_d"), "code")
    pair_counts = keyed.groupBy("_t", "_d", "code").agg(F.count(F.lit(1)).alias("n"))
    type_counts = pair_counts.groupBy("_t", "code").agg(F.sum("n").alias("n"))
    return _top_code(pair_counts, ["_t", "_d"], "pair"), _top_code(type_counts, ["_t"], "type")


def suggest(orphans: DataFrame, codes: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per orphan incident: its texts, the suggested code, the rule used and a confidence."""
    by_pair, by_type = train(matched)
    known = codes.select(F.col("code").alias("_known")).distinct()
    o = orphans.select(
        "id",
        "updated_at",
        "iucr",
        "primary_type",
        "description",
        _norm("primary_type").alias("_t"),
        _norm("description").alias("_d"),
        code_key("iucr").alias("_padded"),
    )
    o = o.join(known, o["_padded"] == known["_known"], "left")
    o = o.join(by_pair, ["_t", "_d"], "left").join(by_type, ["_t"], "left")
    suggested = F.coalesce(F.col("_known"), F.col("pair_code"), F.col("type_code"))
    basis = (
        F.when(F.col("_known").isNotNull(), F.lit("padded_code"))
        .when(F.col("pair_code").isNotNull(), F.lit("type_and_description"))
        .when(F.col("type_code").isNotNull(), F.lit("type"))
        .otherwise(F.lit("none"))
    )
    confidence = (
        F.when(F.col("_known").isNotNull(), F.lit(1.0))
        .when(F.col("pair_code").isNotNull(), F.col("pair_confidence"))
        .when(F.col("type_code").isNotNull(), F.col("type_confidence"))
    )
    return o.select(
        "id",
        "updated_at",
        "iucr",
        "primary_type",
        "description",
        suggested.alias("suggested_code"),
        basis.alias("basis"),
        confidence.alias("confidence"),
    )


def suggest_for_incidents(incidents: DataFrame, codes: DataFrame, strategy: str = "auto") -> DataFrame:
    """Train on the incidents that match the code table and suggest codes for the others."""
    facts = incidents.select("id", "updated_at", "iucr", "primary_type", "description")
    matched = join_codes(facts, codes.select("code"), "inner", strategy=strategy)
    orphans = join_codes(facts, codes.select("code"), "left_anti", strategy=strategy)
    return suggest(orphans, codes, matched.select("primary_type", "description", "code"))
