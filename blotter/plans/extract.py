"""Named analyses of the incident extract: profiles, repeats, revisions and time folds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import profiling, relational, revisions
from blotter.plans.common import SQL_LOCATED, incidents
from blotter.schemas import INCIDENT_COLUMNS
from blotter.schemas import INCIDENT_COLUMNS
from blotter.session import run_path

# Moment used by the as-of view when none is given.
DEFAULT_AS_OF = dt.datetime(2015, 1, 1)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the incident extract."""
    return profiling.column_null_profile(incidents(spark, folder))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM incidents"
    for c in INCIDENT_COLUMNS
)


def category_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category texts that differ only in letter case or surrounding spaces."""
    return profiling.category_text_variants(incidents(spark, folder), "primary_type")


CATEGORY_TEXT_VARIANTS_SQL = """
WITH c AS (SELECT primary_type, count(*) AS n, upper(trim(primary_type, ' ')) AS canonical
           FROM incidents WHERE primary_type IS NOT NULL GROUP BY primary_type)
SELECT canonical, primary_type, n FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""


def distinct_incident_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with exact repeated rows removed; revisions stay."""
    return incidents(spark, folder).distinct()


DISTINCT_INCIDENT_ROWS_SQL = "SELECT DISTINCT * FROM incidents"


def duplicate_incident_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and multi-version report ids, in one row."""
    return profiling.duplicate_incident_audit(incidents(spark, folder))


DUPLICATE_INCIDENT_AUDIT_SQL = """
WITH v AS (SELECT id, count(DISTINCT updated_at) AS versions FROM incidents GROUP BY id),
t AS (SELECT (SELECT count(*) FROM incidents) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS n_distinct_rows,
             (SELECT count(DISTINCT id) FROM incidents) AS n_ids,
             (SELECT count(*) FROM v WHERE versions >= 2) AS n_revised_ids,
             (SELECT coalesce(max(versions), 0) FROM v) AS max_versions)
SELECT n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_exact_repeats, n_ids, n_revised_ids, max_versions FROM t
"""


def latest_updated_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recently updated report versions, ranked."""
    inc = incidents(spark, folder)
    return relational.top_k(inc, 20, [F.col("updated_at").desc(), F.col("id").asc()])


LATEST_UPDATED_INCIDENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, id) AS INTEGER) AS rank, *
FROM incidents ORDER BY updated_at DESC, id LIMIT 20
"""


def description_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word of the offence descriptions."""
    return profiling.word_counts(incidents(spark, folder), "description")


DESCRIPTION_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(description, ' ')) AS word FROM incidents)
WHERE word <> '' GROUP BY word
"""


def time_span_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The whole extract folded to its time span and totals."""
    return profiling.time_span_summary(incidents(spark, folder))


TIME_SPAN_SUMMARY_SQL = """
SELECT count(*) AS n_rows, min(occurred_at) AS first_occurred, max(occurred_at) AS last_occurred,
       max(updated_at) AS last_updated, count(*) FILTER (WHERE arrest) AS n_arrests,
       count(*) FILTER (WHERE domestic) AS n_domestic
FROM incidents
"""


def located_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, incidents with a usable position and their share."""
    return profiling.located_share(incidents(spark, folder), "incident_year")


LOCATED_SHARE_BY_YEAR_SQL = f"""
SELECT incident_year, count(*) AS n, count(*) FILTER (WHERE {SQL_LOCATED}) AS n_located,
       n_located / n AS located_share
FROM incidents GROUP BY incident_year ORDER BY incident_year
"""


def incidents_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every report as known at ``as_of``: its latest version updated by then."""
    return revisions.as_of(incidents(spark, folder), as_of)


INCIDENTS_AS_OF_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS k
  FROM incidents WHERE updated_at <= TIMESTAMP '2015-01-01 00:00:00' AND id IS NOT NULL)
WHERE k = 1
"""


def incident_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per report id: rows, versions, first and last update, and whether the arrest flag changed."""
    return revisions.revision_summary(incidents(spark, folder))


INCIDENT_REVISION_SUMMARY_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT updated_at) AS n_versions,
       min(updated_at) AS first_updated, max(updated_at) AS last_updated,
       coalesce(bool_or(arrest) AND bool_or(NOT arrest), false) AS arrest_changed
FROM incidents GROUP BY id
"""


def case_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Case numbers shared by more than one report id, with those ids."""
    return revisions.shared_groups(incidents(spark, folder), "case_number", "id").select(
        "case_number", "n_ids", "ids"
    )


CASE_NUMBER_COLLISIONS_SQL = """
SELECT case_number, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM incidents WHERE case_number IS NOT NULL AND id IS NOT NULL
GROUP BY case_number HAVING count(DISTINCT id) >= 2
"""


def upsert_incident_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every report: the latest version per id, merged into a keyed table.

    The table is new in each run, so it holds this extract's ids only.  To keep one
    up to date over many extracts, pass its path to ``revisions.merge_latest``.
    """
    target = run_path(spark, "upsert_incident_revisions")
    return revisions.merge_latest(spark, target, incidents(spark, folder))


UPSERT_INCIDENT_REVISIONS_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS k FROM incidents WHERE id IS NOT NULL)
WHERE k = 1
"""


def location_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Place-kind texts that differ only in letter case or surrounding spaces (STREET, Street, street )."""
    return profiling.category_text_variants(incidents(spark, folder), "location_description")


LOCATION_TEXT_VARIANTS_SQL = """
WITH c AS (SELECT location_description, count(*) AS n, upper(trim(location_description, ' ')) AS canonical
           FROM incidents WHERE location_description IS NOT NULL GROUP BY location_description)
SELECT canonical, location_description, n FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""


def beat_district_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """(beat, district) pairs whose beat's first two digits name another district, with their incidents.

    A patrol beat's first two digits give its district, so a mismatch marks a
    miscoded beat or district.
    """
    inc = incidents(spark, folder).where(F.col("beat").isNotNull() & F.col("district").isNotNull())
    prefix = F.substring("beat", 1, 2).try_cast("int")
    mismatched = inc.where(prefix.isNull() | (prefix != F.col("district").try_cast("int")))
    return mismatched.groupBy("beat", "district").agg(F.count(F.lit(1)).alias("n"))


BEAT_DISTRICT_MISMATCH_SQL = """
SELECT beat, district, count(*) AS n FROM incidents
WHERE beat IS NOT NULL AND district IS NOT NULL
  AND (TRY_CAST(substr(beat, 1, 2) AS INTEGER) IS NULL
       OR TRY_CAST(substr(beat, 1, 2) AS INTEGER) IS DISTINCT FROM TRY_CAST(district AS INTEGER))
GROUP BY beat, district
"""


def incident_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For each revised report, what changed from one version to the next."""
    return revisions.version_changes(incidents(spark, folder), shown=("arrest", "description", "iucr"))


def _revision_diff_sql() -> str:
    compared = [c for c in INCIDENT_COLUMNS if c not in ("id", "updated_at")]
    changes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in compared)
    previous = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in ["updated_at", *compared])
    shown = ", ".join(f"p_{c} AS {c}_before, {c} AS {c}_after" for c in ("arrest", "description", "iucr"))
    return f"""
WITH v AS (SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at) AS k FROM incidents) WHERE k = 1),
d AS (SELECT *, {previous} FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at))
SELECT id, p_updated_at AS previous_updated_at, updated_at,
       list_filter([{changes}], lambda c: c IS NOT NULL) AS changed_columns, {shown}
FROM d WHERE p_updated_at IS NOT NULL
"""


INCIDENT_REVISION_DIFF_SQL = _revision_diff_sql()


def annual_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and arrests by year, district and national offence class, with all subtotals.

    Each report counts once, in its latest version.
    """
    columns = ["id", "updated_at", "incident_year", "district", "fbi_code", "arrest"]
    reports = revisions.latest_per_key(incidents(spark, folder).select(*columns))
    inside = lambda c: F.grouping(c) == 0
    return reports.cube("incident_year", "district", "fbi_code").agg(
        inside("incident_year").alias("by_year"),
        inside("district").alias("by_district"),
        inside("fbi_code").alias("by_class"),
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if("arrest").alias("n_arrests"),
    ).select("by_year", "by_district", "by_class", "incident_year", "district", "fbi_code", "n_reports", "n_arrests")


ANNUAL_STATISTICS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS k
                          FROM incidents) WHERE k = 1)
SELECT grouping(incident_year) = 0 AS by_year, grouping(district) = 0 AS by_district,
       grouping(fbi_code) = 0 AS by_class, incident_year, district, fbi_code,
       count(*) AS n_reports, count(*) FILTER (arrest) AS n_arrests
FROM r GROUP BY CUBE (incident_year, district, fbi_code)
"""
