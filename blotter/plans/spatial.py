"""Named spatial analyses: centroid, distances, rings and radial densities.

Each function takes (spark, folder) and returns a lazy DataFrame.  The SQL
constants state the same results for DuckDB over the tables as views; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import hotspots, spatial
from blotter.plans.common import SQL_CODES, SQL_LOCATED, codes, incidents

_SQL_CENTER = f"SELECT avg(latitude) AS lat0, avg(longitude) AS lng0 FROM incidents WHERE {SQL_LOCATED}"
_SQL_KM = (
    "2 * 6368.607e0 * atan2(sqrt(a), sqrt(1 - a))"
)
_SQL_A = (
    "least(pow(sin(radians(i.latitude - c.lat0) / 2), 2) + cos(radians(c.lat0)) * cos(radians(i.latitude))"
    " * pow(sin(radians(i.longitude - c.lng0) / 2), 2), 1e0)"
)


def incident_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position of all located incidents, their number and a map-search link."""
    return spatial.centroid_report(incidents(spark, folder))


INCIDENT_CENTROID_SQL = f"""
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n,
       CASE WHEN count(*) > 0 THEN 'https://www.google.com/maps/search/'
            || printf('%.6f', round(avg(latitude)::DECIMAL(38, 18), 6)) || ','
            || printf('%.6f', round(avg(longitude)::DECIMAL(38, 18), 6)) END AS map_url
FROM incidents WHERE {SQL_LOCATED}
"""


def located_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with a usable position, all columns, repeats kept."""
    return spatial.located(incidents(spark, folder))


LOCATED_INCIDENTS_SQL = f"SELECT * FROM incidents WHERE {SQL_LOCATED}"


def incident_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance in km of each located incident from the centroid of all located incidents."""
    return spatial.distances(incidents(spark, folder))


INCIDENT_DISTANCES_SQL = f"""
WITH c AS ({_SQL_CENTER}),
a AS (SELECT i.id, i.updated_at, i.latitude, i.longitude, {_SQL_A} AS a
      FROM incidents i, c WHERE {SQL_LOCATED.replace('latitude', 'i.latitude').replace('longitude', 'i.longitude')})
SELECT id, updated_at, latitude, longitude, {_SQL_KM} AS km FROM a
"""


def incident_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Each located incident's 1-km ring around the centroid, weighted by the ring's inverse area."""
    return spatial.rings(incidents(spark, folder))


INCIDENT_RINGS_SQL = f"""
WITH d AS ({INCIDENT_DISTANCES_SQL})
SELECT id, updated_at, CAST(floor(km) AS INTEGER) AS ring,
       1 / (pi() * (2 * CAST(floor(km) AS INTEGER) + 1)) AS weight FROM d
"""


def radial_density(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed incidents per km² in 1-km rings around the incident centroid."""
    return spatial.radial_density(incidents(spark, folder), codes(spark, folder))


def _sql_counted(extra: str = "") -> str:
    return f"""
WITH c AS ({_SQL_CENTER}),
k AS (SELECT * FROM ({SQL_CODES}) WHERE is_index),
a AS (SELECT {extra} {_SQL_A} AS a
      FROM incidents i JOIN k ON i.iucr = k.code, c
      WHERE {SQL_LOCATED.replace('latitude', 'i.latitude').replace('longitude', 'i.longitude')}),
d AS (SELECT *, CAST(floor({_SQL_KM}) AS INTEGER) AS ring FROM a)
"""


RADIAL_DENSITY_SQL = (
    _sql_counted()
    + "SELECT ring, count(*) AS n, count(*) / (pi() * (2 * ring + 1)) AS density FROM d GROUP BY ring ORDER BY ring"
)


def radial_density_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Radial density of indexed incidents around the overall centroid, per incident year."""
    return spatial.radial_density(incidents(spark, folder), codes(spark, folder), group_by=["incident_year"])


RADIAL_DENSITY_BY_YEAR_SQL = (
    _sql_counted("i.incident_year,")
    + "SELECT incident_year, ring, count(*) AS n, count(*) / (pi() * (2 * ring + 1)) AS density"
    " FROM d GROUP BY incident_year, ring ORDER BY incident_year, ring"
)


def radial_density_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Radial density of indexed incidents around the overall centroid, per code category."""
    return spatial.radial_density(incidents(spark, folder), codes(spark, folder), group_by=["primary_desc"])


RADIAL_DENSITY_BY_TYPE_SQL = (
    _sql_counted("k.primary_desc,")
    + "SELECT primary_desc, ring, count(*) AS n, count(*) / (pi() * (2 * ring + 1)) AS density"
    " FROM d GROUP BY primary_desc, ring ORDER BY primary_desc, ring"
)


def radial_cumulative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of indexed located incidents within each ring of the centroid."""
    return spatial.cumulative_share(radial_density(spark, folder))


RADIAL_CUMULATIVE_SHARE_SQL = f"""
WITH r AS ({RADIAL_DENSITY_SQL})
SELECT ring, n, CAST(sum(n) OVER (ORDER BY ring) AS BIGINT) AS cum_n,
       sum(n) OVER (ORDER BY ring) / sum(n) OVER () AS cum_share
FROM r ORDER BY ring
"""


def centroid_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incident position per year."""
    return spatial.centroid(incidents(spark, folder), group_by=["incident_year"]).select(
        "incident_year", "latitude", "longitude", "n"
    ).orderBy("incident_year")


CENTROID_BY_YEAR_SQL = f"""
SELECT incident_year, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n
FROM incidents WHERE {SQL_LOCATED} GROUP BY incident_year ORDER BY incident_year
"""


def centroid_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incident position per police district, null district as one group."""
    return spatial.centroid(incidents(spark, folder), group_by=["district"]).select(
        "district", "latitude", "longitude", "n"
    ).orderBy(F.col("district").asc_nulls_first())


CENTROID_BY_DISTRICT_SQL = f"""
SELECT district, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n
FROM incidents WHERE {SQL_LOCATED} GROUP BY district ORDER BY district NULLS FIRST
"""


# Distance from the centroid beyond which a position is reported as distant, in km.
DISTANT_KM = 50.0


def distant_location_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of located incidents more than 50 km from the centroid, with their incident counts.

    Such points (a fixed wrong point among them) distort densities and
    clusters; listing them per position lets them be quarantined.
    """
    d = spatial.distances(incidents(spark, folder), keep=[])
    far = d.where(F.col("km") > DISTANT_KM)
    return far.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.first("km").alias("km"))


DISTANT_LOCATION_AUDIT_SQL = f"""
WITH d AS ({INCIDENT_DISTANCES_SQL})
SELECT latitude, longitude, count(*) AS n, first(km) AS km FROM d WHERE km > 50e0 GROUP BY latitude, longitude
"""


def near_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence code, how many reports another of the code follows within 14 days and 400 m."""
    return hotspots.near_repeats(incidents(spark, folder), km=0.4, days=14)


# Pairs reports of a code directly: right, but only fit for small tables.
NEAR_REPEAT_RATE_SQL = f"""
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
r AS (SELECT id, iucr, occurred_at, latitude, longitude FROM latest WHERE iucr IS NOT NULL AND {SQL_LOCATED}),
p AS (SELECT a.id, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
             * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS a
      FROM r a JOIN r b ON a.iucr = b.iucr AND b.occurred_at > a.occurred_at
                       AND b.occurred_at <= a.occurred_at + INTERVAL 336 HOURS),
f AS (SELECT DISTINCT id FROM p WHERE {_SQL_KM} <= 0.4)
SELECT iucr, count(*) AS n_reports, count(f.id) AS n_followed, count(f.id) / count(*) AS followed_share
FROM r LEFT JOIN f ON r.id = f.id GROUP BY iucr
"""


def significant_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Getis-Ord Gi* score of every occupied 0.01-degree cell of indexed incidents."""
    return hotspots.significant_cells(incidents(spark, folder), codes(spark, folder))


SIGNIFICANT_HOT_CELLS_SQL = f"""
WITH c AS (SELECT CAST(floor(100e0 * latitude) AS BIGINT) AS lat_cell,
                  CAST(floor(100e0 * longitude) AS BIGINT) AS lng_cell, count(*) AS n
           FROM incidents JOIN ({SQL_CODES}) codes ON iucr = code
           WHERE is_index AND {SQL_LOCATED} GROUP BY ALL),
g AS (SELECT count(*) AS k, sum(n) AS s, sum(n * n) AS q FROM c),
w AS (SELECT a.lat_cell, a.lng_cell, a.n, count(*) AS w, sum(b.n) AS t
      FROM c a JOIN c b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lng_cell - b.lng_cell) <= 1 GROUP BY ALL)
SELECT lat_cell, lng_cell, n,
       CASE WHEN k > 1 AND k * q - s * s > 0 AND k > w
            THEN (k * t - s * w) / sqrt(CAST(k * q - s * s AS DOUBLE) * w * (k - w) / (k - 1)) END AS z
FROM w, g
"""
