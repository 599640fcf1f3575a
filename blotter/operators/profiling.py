"""Profiles and audits of the incident extract and the code table.

Counts are hash aggregates with a partial (map-side) step, so a hot key is
combined inside each task before the shuffle and only one row per key and task
moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import code_key, index_flag_is_set
from blotter.functions.geo import is_located
from blotter.operators.joins import join_codes


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per value of ``column``, null as one group, by ascending count then value (null first)."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).asc(), F.col(column).asc_nulls_first())
    )


def dataset_profile(incidents: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """One row: incident rows, code rows and code rows whose index flag is set.

    The code-table counts enter as a scalar subquery, so no join is planned.
    """
    code_counts = raw_codes.select(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.count_if(index_flag_is_set("index_flag")).alias("n_indexed")
        )
    ).scalar()
    return incidents.agg(F.count(F.lit(1)).alias("n_incidents")).select(
        "n_incidents",
        code_counts["n"].alias("n_codes"),
        code_counts["n_indexed"].alias("n_indexed_codes"),
    )


def join_coverage(incidents: DataFrame, codes: DataFrame, *, strategy: str = "auto") -> DataFrame:
    """One row: the number of (incident, code row) pairs that join on the code key."""
    counts = incidents.groupBy("iucr").agg(F.count(F.lit(1)).alias("n"))
    joined = join_codes(counts, codes.select("code"), "inner", strategy=strategy)
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_joined"))


def orphan_groups(incidents: DataFrame, codes: DataFrame, *, strategy: str = "auto") -> DataFrame:
    """Orphan rows counted per (iucr, primary_type, description).

    Both the missing-code audit and the candidate rows derive from this small
    aggregate.  Incidents are counted before the anti-join, so a hot code is a few
    rows per task when it is shuffled.
    """
    groups = incidents.groupBy("iucr", "primary_type", "description").agg(F.count(F.lit(1)).alias("n"))
    return join_codes(groups, codes.select("code"), "left_anti", strategy=strategy)


def missing_code_audit(groups: DataFrame) -> DataFrame:
    """Unknown codes with their number of incidents, by ascending count then code (null first)."""
    agg = groups.groupBy("iucr").agg(F.sum("n").cast("bigint").alias("n"))
    return agg.orderBy(F.col("n").asc(), F.col("iucr").asc_nulls_first())


def missing_code_candidates(groups: DataFrame) -> DataFrame:
    """Proposed code rows for unknown codes: one per distinct (code, category, detail) triple."""
    return groups.select(
        F.col("iucr").alias("code"),
        F.col("primary_type").alias("primary_desc"),
        F.col("description").alias("secondary_desc"),
        F.lit(False).alias("is_index"),
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, n_rows and n_null (NaN and empty text are not null).

    One aggregate pass computes every column's null count; ``unpivot`` then
    turns the single wide row into one row per column.
    """
    wide = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = wide.unpivot("_n_rows", df.columns, "column_name", "n_null")
    return long.select("column_name", F.col("_n_rows").alias("n_rows"), "n_null")


def category_text_variants(df: DataFrame, column: str = "primary_type") -> DataFrame:
    """Stored category texts whose trimmed upper-case form is shared by another stored text.

    Counts are aggregated per stored text first; the window then runs over
    one small row per distinct text.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # Characters whose upper-case form is longer (sharp s) stay as they are.
    letters = F.split(F.trim(F.col(column)), "")
    upper = F.transform(letters, lambda c: F.when(F.length(F.upper(c)) <= 1, F.upper(c)).otherwise(c))
    canon = counts.withColumn("canonical", F.array_join(upper, ""))
    w = Window.partitionBy("canonical")
    return canon.withColumn("_variants", F.count(F.lit(1)).over(w)).where("_variants >= 2").select(
        "canonical", column, "n"
    )


def duplicate_incident_audit(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row measuring exact repeats and multi-version report ids.

    Rows are told apart by (id, updated_at, a 64-bit hash of all columns), so
    only three narrow columns are shuffled instead of whole rows; the hash
    treats null as null and every NaN alike.  Rows equal in id and updated_at
    are copies in this table, so the hash only separates rows that would
    break that rule.  Partial aggregates collapse repeats inside each task.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    rows = df.groupBy(key, version, h.alias("_h")).agg(F.count(F.lit(1)).alias("_copies"))
    versions = rows.groupBy(key, version).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_id = versions.groupBy(key).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_distinct").alias("_distinct"),
        F.count(version).alias("_versions"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.coalesce(F.sum("_rows") - F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.count(key).alias("n_ids"),
        F.count_if(F.col("_versions") >= 2).alias("n_revised_ids"),
        F.coalesce(F.max("_versions"), F.lit(0)).cast("bigint").alias("max_versions"),
    )


def code_table_audit(raw_codes: DataFrame) -> DataFrame:
    """Code-table rows whose normalized code repeats or whose index flag is not exactly I or N.

    The code table is a small dimension, so the per-code window is cheap.
    """
    typed = raw_codes.select(
        code_key("code").alias("code"),
        "primary_desc",
        "secondary_desc",
        "index_flag",
        index_flag_is_set("index_flag").alias("is_index"),
    )
    w = Window.partitionBy("code")
    counted = typed.withColumn("n_same_code", F.count(F.lit(1)).over(w))
    flagged = counted.where((F.col("n_same_code") > 1) | ~F.coalesce(F.col("index_flag").isin("I", "N"), F.lit(False)))
    return flagged.select("code", "primary_desc", "secondary_desc", "index_flag", "n_same_code", "is_index")


def located_share(df: DataFrame, by: str = "incident_year") -> DataFrame:
    """Per group: all rows, located rows and their share."""
    loc = is_located("latitude", "longitude")
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.count_if(loc).alias("n_located"))
    return agg.select(by, "n", "n_located", (F.col("n_located") / F.col("n")).alias("located_share")).orderBy(by)


def time_span_summary(df: DataFrame) -> DataFrame:
    """One row folding the table to its time span and totals (a global reduce)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("occurred_at").alias("first_occurred"),
        F.max("occurred_at").alias("last_occurred"),
        F.max("updated_at").alias("last_updated"),
        F.count_if(F.coalesce(F.col("arrest"), F.lit(False))).alias("n_arrests"),
        F.count_if(F.coalesce(F.col("domestic"), F.lit(False))).alias("n_domestic"),
    )


def word_counts(df: DataFrame, column: str = "description") -> DataFrame:
    """Occurrences of each word of ``column`` split on single spaces; empty pieces dropped."""
    words = df.select(F.explode(F.split(F.col(column), " ", -1)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
