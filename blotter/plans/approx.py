"""Named approximate summaries: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which aggregate partially inside
each task, so their cost is one pass with a tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import spatial
from blotter.plans.common import codes, incidents

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
# Share of all coded incidents that makes a code a heavy hitter.
HEAVY_SHARE = 0.01


def approx_distinct_blocks_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct address blocks per district."""
    inc = incidents(spark, folder).where(F.col("district").isNotNull())
    return inc.groupBy("district").agg(
        F.approx_count_distinct("block", rsd=DISTINCT_RSD).cast("bigint").alias("approx_blocks")
    )


def _quantile_columns(c: str) -> list[F.Column]:
    q = F.percentile_approx(c, QUANTILES, QUANTILE_ACCURACY)
    return [q[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail distances (km) of indexed located incidents from the centroid."""
    counted = spatial.counted_rows(incidents(spark, folder), codes(spark, folder))
    return counted.agg(F.count(F.lit(1)).alias("n"), *_quantile_columns("km"))


def update_lag_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, quantiles of days between the incident and each version's update."""
    lag = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("updated_at")) / F.lit(86_400_000_000.0)
    inc = incidents(spark, folder).select("incident_year", lag.alias("lag_days"))
    return inc.groupBy("incident_year").agg(F.count(F.lit(1)).alias("n"), *_quantile_columns("lag_days")).orderBy(
        "incident_year"
    )


def heavy_hitter_codes_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Codes carrying at least 1% of coded incidents, with their counts.

    Counts per code are exact: a partial aggregate per task leaves at most one
    row per distinct code to shuffle, which is as small as a sketch for a
    code table of this kind.  The total comes in as a scalar subquery.
    """
    coded = incidents(spark, folder).where(F.col("iucr").isNotNull())
    counts = coded.groupBy("iucr").agg(F.count(F.lit(1)).alias("n_est"))
    total = coded.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_est") >= F.lit(HEAVY_SHARE) * total)
