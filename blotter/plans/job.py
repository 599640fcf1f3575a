"""The incident analysis job: from the raw drop and the code table to written reports.

Steps, each a Spark job over columnar data:

1. Parse the drop once and write the typed incident rows and the quarantined
   lines in one pass (two partitions of one folder).
2. Read the typed rows back from that folder.  Later steps scan only the
   columns they use, and the written table cuts the lineage, so a lost
   executor never forces the text to be parsed again.
3. Write the dataset profile, the code frequencies, the join coverage, the missing-code audit and
   its candidate rows (both from one small orphan aggregate, cached), the
   centroid with its map link and the radial density, as concurrent jobs.

Every output folder is replaced on a rerun; nothing is appended.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import fs
from blotter.operators import profiling, spatial
from blotter.session import run_path
from blotter.sources import feed
from blotter.sources.codes import type_codes
from blotter.sources.csv import read_raw_codes_csv
from blotter.sources.tables import INCIDENT_FILES, OFFENCE_CODES, table_path
from blotter.streaming.source import read_drop

REPORTS = (
    "dataset_profile",
    "code_frequencies",
    "join_coverage",
    "missing_code_audit",
    "missing_code_candidates",
    "incident_centroid",
    "radial_density",
)


def _require(spark: SparkSession, path: str, what: str) -> None:
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"input {what} not found at {path}")


def run_job(
    spark: SparkSession, files_path: str, codes_path: str, out: str, *, strategy: str = "auto"
) -> dict[str, str]:
    """Run the analysis job and return the folder of every written output.

    ``files_path`` holds the drop (file_path, modified_at, content) and
    ``codes_path`` the raw code table, both as Parquet.
    """
    _require(spark, files_path, "incident files")
    _require(spark, codes_path, "offence codes")
    return analyse(spark.read.parquet(files_path), spark.read.parquet(codes_path), out, strategy=strategy)


def run_csv_job(
    spark: SparkSession, incident_dir: str, codes_csv: str, out: str, *, strategy: str = "auto"
) -> dict[str, str]:
    """Run the analysis job on the portal's own files: a folder of incident CSV files and a code file."""
    _require(spark, incident_dir, "incident files")
    _require(spark, codes_csv, "offence codes")
    return analyse(read_drop(spark, incident_dir), read_raw_codes_csv(spark, codes_csv), out, strategy=strategy)


def analyse(files: DataFrame, raw_codes: DataFrame, out: str, *, strategy: str = "auto") -> dict[str, str]:
    """Parse ``files``, write typed and malformed lines and every report below ``out``."""
    spark = files.sparkSession
    codes = type_codes(raw_codes)

    ingest_dir = f"{out}/ingest"
    feed.write_ingest(feed.parse_feed(files), ingest_dir)
    incidents = feed.feed_as_incidents(feed.read_ingested(spark, ingest_dir))

    paths = {"ingest": ingest_dir}
    groups = profiling.orphan_groups(incidents, codes, strategy=strategy).persist(StorageLevel.MEMORY_AND_DISK)
    reports = {
        "dataset_profile": profiling.dataset_profile(incidents, raw_codes),
        "code_frequencies": profiling.value_counts(incidents, "iucr"),
        "join_coverage": profiling.join_coverage(incidents, codes, strategy=strategy),
        "missing_code_audit": profiling.missing_code_audit(groups),
        "missing_code_candidates": profiling.missing_code_candidates(groups),
        "incident_centroid": spatial.centroid_report(incidents),
        "radial_density": spatial.radial_density(incidents, codes, strategy=strategy),
    }

    def write(name: str) -> str:
        path = f"{out}/{name}"
        reports[name].write.mode("overwrite").parquet(path)
        return path

    # The reports are independent Spark jobs over the written typed table; submitting
    # them together lets the scheduler fill the cluster with the small ones.
    try:
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            futures = {name: pool.submit(write, name) for name in reports}
            for name, future in futures.items():
                paths[name] = future.result()
    finally:
        groups.unpersist()
    return paths


def read_report(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    """A written report; ordered ones are re-sorted on read."""
    df = spark.read.parquet(paths[name])
    if name == "radial_density":
        return df.orderBy("ring")
    if name in ("missing_code_audit", "code_frequencies"):
        return df.orderBy(F.col("n"), F.col("iucr").asc_nulls_first())
    return df


def csv_analysis_report(spark: SparkSession, incident_dir: str, codes_csv: str, out: str) -> DataFrame:
    """Run the job on the portal's CSV files and return its key figures as one row."""
    paths = run_csv_job(spark, incident_dir, codes_csv, out)
    profile = read_report(spark, paths, "dataset_profile")
    missing = read_report(spark, paths, "missing_code_audit").agg(F.count(F.lit(1)))
    return read_report(spark, paths, "incident_centroid").select(
        *[profile.select(name).scalar().alias(name) for name in profile.columns],
        read_report(spark, paths, "join_coverage").scalar().alias("n_joined"),
        missing.scalar().alias("n_missing_codes"),
        "latitude",
        "longitude",
        F.col("n").alias("n_located"),
        "map_url",
    )


def incident_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on ``folder``'s drop and code table; return the written radial density.

    Outputs go into a fresh folder below the session's shared folder.
    """
    out = run_path(spark, "incident_analysis_job")
    paths = run_job(
        spark,
        table_path(folder, INCIDENT_FILES),
        table_path(folder, OFFENCE_CODES),
        out,
    )
    return read_report(spark, paths, "radial_density")


def _job_sql() -> str:
    from blotter.plans.feed import INGEST_INCIDENT_FILES_SQL
    from blotter.plans.spatial import RADIAL_DENSITY_SQL

    typed = f"incidents AS (SELECT iucr, latitude, longitude FROM ({INGEST_INCIDENT_FILES_SQL}))"
    body = RADIAL_DENSITY_SQL.strip()
    assert body.startswith("WITH ")
    return f"WITH {typed},\n{body[len('WITH '):]}"


# Result SQL (DuckDB): radial density over the typed lines of the drop.
INCIDENT_ANALYSIS_JOB_SQL = _job_sql()


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m blotter.plans.job FILES_PARQUET CODES_PARQUET OUT_DIR``."""
    import sys

    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print("usage: python -m blotter.plans.job FILES_PARQUET CODES_PARQUET OUT_DIR", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("incident-analysis").getOrCreate()
    try:
        paths = run_job(spark, args[0], args[1], args[2])
        for name in REPORTS:
            print(f"{name}: {paths[name]}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
