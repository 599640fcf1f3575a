"""Per-code and per-period statistics that combine incidents with the code table.

Each statistic first aggregates the incidents per (group, reported code) with
a partial aggregate, which collapses a hot code inside every task, and only
then joins the small aggregate to the code table.  The join therefore sees
one row per group and code instead of one per incident, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.relational import dense_counts




def _arrests() -> F.Column:
    return F.count_if(F.coalesce(F.col("arrest"), F.lit(False)))


def orphan_rate(incidents: DataFrame, codes: DataFrame, by: str = "incident_year") -> DataFrame:
    """Per group: rows, orphan rows (code absent from the table, or null) and their share."""
    per_code = incidents.groupBy(by, "iucr").agg(F.count(F.lit(1)).alias("_n"))
    keys = codes.select(F.col("code").alias("_key")).distinct().withColumn("_known", F.lit(True))
    flagged = per_code.join(keys, per_code["iucr"] == keys["_key"], "left")
    orphan_n = F.when(F.col("_known").isNull(), F.col("_n")).otherwise(F.lit(0))
    agg = flagged.groupBy(by).agg(
        F.sum("_n").cast("bigint").alias("n"), F.sum(orphan_n).cast("bigint").alias("n_orphan")
    )
    return agg.select(by, "n", "n_orphan", (F.col("n_orphan") / F.col("n")).alias("orphan_share")).orderBy(by)


def arrest_rate_by_code(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Per matched code row: incidents, arrests and the arrest share; a code listed twice gives two rows."""
    per_code = incidents.where(F.col("iucr").isNotNull()).groupBy("iucr").agg(
        F.count(F.lit(1)).alias("n"), _arrests().alias("n_arrest")
    )
    joined = codes.join(per_code, codes["code"] == per_code["iucr"], "inner")
    return joined.select(
        "code",
        "primary_desc",
        "secondary_desc",
        "n",
        "n_arrest",
        (F.col("n_arrest") / F.col("n")).alias("arrest_share"),
    )


def indexed_by_month(incidents: DataFrame, codes: DataFrame, time: str = "occurred_at") -> DataFrame:
    """Monthly counts of incidents matching an indexed code row, once per matching row."""
    month = F.trunc(F.to_date(F.col(time)), "month")
    per_code = incidents.where(F.col("iucr").isNotNull()).groupBy(month.alias("month"), "iucr").agg(
        F.count(F.lit(1)).alias("_n"), _arrests().alias("_a")
    )
    mult = codes.where(F.col("is_index")).groupBy(F.col("code").alias("_key")).agg(F.count(F.lit(1)).alias("_m"))
    joined = per_code.join(mult, per_code["iucr"] == mult["_key"], "inner")
    agg = joined.groupBy("month").agg(
        F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("n"),
        F.sum(F.col("_a") * F.col("_m")).cast("bigint").alias("n_arrest"),
    )
    return agg.orderBy("month")


def district_code_matrix(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incident counts for every (district, indexed code key) pair, zeros included.

    Counts per (district, code) are aggregated first; the district list comes
    from that aggregate, whose shuffle Spark reuses for both branches.
    """
    per = (
        incidents.where(F.col("district").isNotNull())
        .groupBy("district", F.col("iucr").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = codes.where(F.col("is_index")).select("code").distinct()
    counts = per.join(keys, "code", "left_semi")
    return dense_counts(counts, per, keys, "district", "code", "n").orderBy("district", "code")


def code_frequency_by_group(incidents: DataFrame, by: str = "district") -> DataFrame:
    """Rows per (group, reported code), nulls as their own groups."""
    return incidents.groupBy(by, "iucr").agg(F.count(F.lit(1)).alias("n"))


def usage_by_year(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents per code row and year of the table; a code without incidents has zeros.

    The years, a few dozen, are one array that every code row explodes.
    """
    counts = incidents.groupBy("iucr", "incident_year").agg(F.count(F.lit(1)).alias("n"))
    years = counts.agg(F.collect_set("incident_year").alias("years")).scalar()
    rows = codes.select("code", "primary_desc", "secondary_desc", F.explode(years).alias("incident_year"))
    used = counts.select(F.col("iucr").alias("code"), "incident_year", "n").where("code IS NOT NULL")
    return rows.join(used, ["code", "incident_year"], "left").select(
        "code", "primary_desc", "secondary_desc", "incident_year", F.coalesce("n", F.lit(0)).alias("n")
    )
