"""Named analyses of incidents against the offence-code table.

Join semantics everywhere: an incident's code compares as stored with the
code table's canonical key (padded to 4 with '0', spaces to '0', never
truncated); a null code matches nothing; a code listed twice matches twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import code_stats, joins, profiling, relational
from blotter.plans.common import SQL_CODE_KEY, SQL_CODES, codes, incidents, raw_codes
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources import codes as code_source

_INC = ", ".join(f"i.{c}" for c in INCIDENT_COLUMNS)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incident rows, code rows and indexed code rows."""
    return profiling.dataset_profile(incidents(spark, folder), raw_codes(spark, folder))


DATASET_PROFILE_SQL = """
SELECT (SELECT count(*) FROM incidents) AS n_incidents,
       (SELECT count(*) FROM offence_codes) AS n_codes,
       (SELECT count(*) FROM offence_codes WHERE starts_with(index_flag, 'I')) AS n_indexed_codes
"""


def code_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per reported code, null included, by ascending count."""
    return profiling.value_counts(incidents(spark, folder), "iucr")


CODE_FREQUENCIES_SQL = "SELECT iucr, count(*) AS n FROM incidents GROUP BY iucr ORDER BY n, iucr NULLS FIRST"


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Number of incident-code pairs that join on the canonical code key."""
    return profiling.join_coverage(incidents(spark, folder), codes(spark, folder))


JOIN_COVERAGE_SQL = f"SELECT count(*) AS n_joined FROM incidents i JOIN ({SQL_CODES}) k ON i.iucr = k.code"

_SQL_ORPHANS = f"SELECT * FROM incidents i WHERE NOT EXISTS (SELECT 1 FROM ({SQL_CODES}) k WHERE k.code = i.iucr)"


def missing_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Incident codes absent from the code table, with their number of incidents."""
    groups = profiling.orphan_groups(incidents(spark, folder), codes(spark, folder))
    return profiling.missing_code_audit(groups)


MISSING_CODE_AUDIT_SQL = f"SELECT iucr, count(*) AS n FROM ({_SQL_ORPHANS}) GROUP BY iucr ORDER BY n, iucr NULLS FIRST"


def missing_code_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed code rows for unknown codes from the orphan incidents' own texts."""
    groups = profiling.orphan_groups(incidents(spark, folder), codes(spark, folder))
    return profiling.missing_code_candidates(groups)


MISSING_CODE_CANDIDATES_SQL = f"""
SELECT DISTINCT iucr AS code, primary_type AS primary_desc, description AS secondary_desc, false AS is_index
FROM ({_SQL_ORPHANS})
"""


def indexed_code_list(spark: SparkSession, folder: str) -> DataFrame:
    """The indexed offence codes as typed code rows, repeats kept."""
    return code_source.indexed_codes(codes(spark, folder))


INDEXED_CODE_LIST_SQL = f"SELECT * FROM ({SQL_CODES}) WHERE is_index"


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored code next to its canonical 4-character join key."""
    return code_source.normalized_codes(raw_codes(spark, folder))


NORMALIZE_CODES_SQL = f"SELECT code AS raw_code, {SQL_CODE_KEY} AS code FROM offence_codes"


def code_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Code rows that repeat a normalized code or carry a non-canonical index flag."""
    return profiling.code_table_audit(raw_codes(spark, folder))


CODE_TABLE_AUDIT_SQL = f"""
WITH t AS (SELECT {SQL_CODE_KEY} AS code, primary_desc, secondary_desc, index_flag,
                  coalesce(starts_with(index_flag, 'I'), false) AS is_index FROM offence_codes),
c AS (SELECT *, count(*) OVER (PARTITION BY code) AS n_same_code FROM t)
SELECT code, primary_desc, secondary_desc, index_flag, n_same_code, is_index FROM c
WHERE n_same_code > 1 OR index_flag IS NULL OR index_flag NOT IN ('I', 'N')
"""


def salted_code_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Typed code rows replicated once per salt 0..9."""
    return joins.replicate_rows(codes(spark, folder), joins.SALT_FACTOR, "salt")


SALTED_CODE_DIMENSION_SQL = f"SELECT k.*, s.salt FROM ({SQL_CODES}) k, (SELECT CAST(range AS INTEGER) AS salt FROM range(10)) s"


def salted_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with a salt 0..9 from a hash of each row's own values."""
    return joins.salt_rows(incidents(spark, folder), joins.SALT_FACTOR, "salt")


def incidents_with_codes(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    """Incidents with their code attributes; incidents without a code are dropped."""
    return joins.with_codes(incidents(spark, folder), codes(spark, folder), strategy=strategy)


INCIDENTS_WITH_CODES_SQL = f"SELECT {_INC}, k.code, k.primary_desc, k.secondary_desc, k.is_index FROM incidents i JOIN ({SQL_CODES}) k ON i.iucr = k.code"


def incidents_left_codes(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    """Every incident with code attributes where a code matches, nulls otherwise."""
    return joins.left_codes(incidents(spark, folder), codes(spark, folder), strategy=strategy)


INCIDENTS_LEFT_CODES_SQL = f"SELECT {_INC}, k.code, k.primary_desc, k.secondary_desc, k.is_index FROM incidents i LEFT JOIN ({SQL_CODES}) k ON i.iucr = k.code"


def orphan_incidents(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    """Incidents whose code is missing from the code table, null codes included."""
    return joins.orphans(incidents(spark, folder), codes(spark, folder), strategy=strategy)


ORPHAN_INCIDENTS_SQL = _SQL_ORPHANS


def indexed_incidents(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    """Incidents once per matching indexed code row, incident columns only."""
    return joins.indexed_facts(incidents(spark, folder), codes(spark, folder), strategy=strategy)


INDEXED_INCIDENTS_SQL = f"SELECT {_INC} FROM incidents i JOIN ({SQL_CODES}) k ON i.iucr = k.code WHERE k.is_index"


def orphan_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of incidents per year whose code is missing from the code table."""
    return code_stats.orphan_rate(incidents(spark, folder), codes(spark, folder), "incident_year")


ORPHAN_RATE_BY_YEAR_SQL = f"""
SELECT incident_year, count(*) AS n,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ({SQL_CODES}) k WHERE k.code = i.iucr)) AS n_orphan,
       n_orphan / n AS orphan_share
FROM incidents i GROUP BY incident_year ORDER BY incident_year
"""


def arrest_rate_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest share per known code row, with its descriptions."""
    return code_stats.arrest_rate_by_code(incidents(spark, folder), codes(spark, folder))


ARREST_RATE_BY_CODE_SQL = f"""
WITH k AS (SELECT row_number() OVER () AS code_row, * FROM ({SQL_CODES}))
SELECT k.code, k.primary_desc, k.secondary_desc, count(*) AS n,
       count(*) FILTER (WHERE i.arrest) AS n_arrest, n_arrest / n AS arrest_share
FROM k JOIN incidents i ON i.iucr = k.code
GROUP BY k.code_row, k.code, k.primary_desc, k.secondary_desc
"""


def indexed_incidents_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of indexed incidents and their arrests."""
    return code_stats.indexed_by_month(incidents(spark, folder), codes(spark, folder))


INDEXED_INCIDENTS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', i.occurred_at) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE i.arrest) AS n_arrest
FROM incidents i JOIN ({SQL_CODES}) k ON i.iucr = k.code WHERE k.is_index
GROUP BY 1 ORDER BY 1
"""


def district_code_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Incident counts for every district and every indexed code, zeros included."""
    return code_stats.district_code_matrix(incidents(spark, folder), codes(spark, folder))


DISTRICT_CODE_MATRIX_SQL = f"""
WITH d AS (SELECT DISTINCT district FROM incidents WHERE district IS NOT NULL),
k AS (SELECT DISTINCT code FROM ({SQL_CODES}) WHERE is_index)
SELECT d.district, k.code,
       (SELECT count(*) FROM incidents i WHERE i.district = d.district AND i.iucr = k.code) AS n
FROM d, k ORDER BY 1, 2
"""


def code_frequency_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per (district, reported code), nulls as their own groups."""
    return code_stats.code_frequency_by_group(incidents(spark, folder), "district")


CODE_FREQUENCY_BY_DISTRICT_SQL = "SELECT district, iucr, count(*) AS n FROM incidents GROUP BY district, iucr"


def top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent reported codes, ranked 1..10 (ties by code)."""
    counts = incidents(spark, folder).where(F.col("iucr").isNotNull()).groupBy("iucr").agg(
        F.count(F.lit(1)).alias("n")
    )
    return relational.top_k(counts, 10, [F.col("n").desc(), F.col("iucr").asc()]).select("rank", "iucr", "n")


TOP_CODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, iucr) AS INTEGER) AS rank, iucr, n
FROM (SELECT iucr, count(*) AS n FROM incidents WHERE iucr IS NOT NULL GROUP BY iucr)
ORDER BY rank LIMIT 10
"""


def top_codes_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent reported codes in each district."""
    inc = incidents(spark, folder).where(F.col("district").isNotNull() & F.col("iucr").isNotNull())
    counts = inc.groupBy("district", "iucr").agg(F.count(F.lit(1)).alias("n"))
    top = relational.top_k_per_group(counts, "district", 3, [F.col("n").desc(), F.col("iucr").asc()])
    return top.select("district", "rank", "iucr", "n").orderBy("district", "rank")


TOP_CODES_PER_DISTRICT_SQL = """
SELECT district, rank, iucr, n FROM (
  SELECT district, iucr, n, CAST(row_number() OVER (PARTITION BY district ORDER BY n DESC, iucr) AS INTEGER) AS rank
  FROM (SELECT district, iucr, count(*) AS n FROM incidents
        WHERE district IS NOT NULL AND iucr IS NOT NULL GROUP BY district, iucr))
WHERE rank <= 3 ORDER BY district, rank
"""


def code_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """For every code key among arrests or the code table: arrest ids and code descriptions."""
    arrests = incidents(spark, folder).where(F.coalesce(F.col("arrest"), F.lit(False)))
    return relational.cogroup_values(
        arrests,
        codes(spark, folder),
        "iucr",
        "id",
        "code",
        "secondary_desc",
        key_name="code_key",
        left_name="arrest_ids",
        right_name="secondary_descs",
    )


CODE_COGROUP_SQL = f"""
WITH l AS (SELECT iucr AS k, list_sort(list(id)) AS arrest_ids FROM incidents WHERE arrest GROUP BY iucr),
r AS (SELECT code AS k, list_sort(list(secondary_desc)) AS secondary_descs FROM ({SQL_CODES}) GROUP BY code)
SELECT coalesce(l.k, r.k) AS code_key, coalesce(l.arrest_ids, []) AS arrest_ids,
       coalesce(r.secondary_descs, []) AS secondary_descs
FROM l FULL JOIN r ON l.k IS NOT DISTINCT FROM r.k
"""


def incident_ids_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """All incident ids per reported code, sorted, with their number."""
    grouped = relational.group_values(incidents(spark, folder), "iucr", "id", "ids")
    return grouped.select("iucr", "ids", "n")


INCIDENT_IDS_BY_CODE_SQL = "SELECT iucr, list_sort(list(id)) AS ids, count(*) AS n FROM incidents GROUP BY iucr"


def arrest_domestic_code_union(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of arrest incidents followed by codes of domestic incidents, duplicates kept."""
    inc = incidents(spark, folder)
    arrests = inc.where(F.coalesce(F.col("arrest"), F.lit(False))).select("iucr")
    domestic = inc.where(F.coalesce(F.col("domestic"), F.lit(False))).select("iucr")
    return relational.union_all(arrests, domestic)


ARREST_DOMESTIC_CODE_UNION_SQL = """
SELECT iucr FROM incidents WHERE arrest UNION ALL SELECT iucr FROM incidents WHERE domestic
"""


def arrest_domestic_code_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Codes occurring both among arrest and among domestic incidents, once each."""
    inc = incidents(spark, folder)
    arrests = inc.where(F.coalesce(F.col("arrest"), F.lit(False))).select("iucr")
    domestic = inc.where(F.coalesce(F.col("domestic"), F.lit(False))).select("iucr")
    return relational.intersect_distinct(arrests, domestic)


ARREST_DOMESTIC_CODE_INTERSECTION_SQL = """
SELECT iucr FROM incidents WHERE arrest INTERSECT SELECT iucr FROM incidents WHERE domestic
"""


def code_usage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per code table row and year, zeros included, to see codes fall out of use."""
    return code_stats.usage_by_year(incidents(spark, folder), codes(spark, folder))


CODE_USAGE_BY_YEAR_SQL = f"""
WITH k AS ({SQL_CODES}), y AS (SELECT DISTINCT incident_year FROM incidents),
n AS (SELECT iucr, incident_year, count(*) AS n FROM incidents GROUP BY ALL)
SELECT k.code, primary_desc, secondary_desc, y.incident_year, coalesce(n.n, 0) AS n
FROM k CROSS JOIN y LEFT JOIN n ON n.iucr = k.code AND n.incident_year = y.incident_year
"""
