"""Named learned summaries: incident hotspots and code suggestions for orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import clustering, suggest
from blotter.plans.common import codes, incidents

# Number of hotspots looked for.
HOTSPOTS = 8


def hotspot_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Eight incident hotspots: converged k-means of located positions (degrees)."""
    return clustering.kmeans(incidents(spark, folder), HOTSPOTS)


def orphan_code_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """A known code suggested for each orphan incident, learned from matched incidents."""
    return suggest.suggest_for_incidents(incidents(spark, folder), codes(spark, folder))
