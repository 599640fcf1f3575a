"""Per-file audits of the CSV drop and file round trips of the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.feed import US_TIMESTAMP_FORMAT, csv_raw_fields
from blotter.operators.relational import checkpoint_table
from blotter.schemas import FEED_FIELDS, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.feed import classify_lines, file_lines, parse_records


def file_validation(files: DataFrame) -> DataFrame:
    """Per delivered file: line counts by kind (blank, header, malformed, data), header and CRLF flags.

    Lines are exploded and classified inside the task that read their file,
    so the partial aggregate emits one row per file and task before the
    shuffle.  Files without lines keep one all-null line row and count zeros.
    """
    lines = parse_records(classify_lines(file_lines(files, keep_empty_files=True)))
    present = F.col("line").isNotNull()
    blank = present & F.col("is_blank")
    header = present & ~F.col("is_blank") & F.col("is_header")
    good = present & ~F.col("is_blank") & ~F.col("is_header") & F.coalesce(F.col("well_formed"), F.lit(False))
    agg = lines.groupBy("file_path", "modified_at").agg(
        F.count("line").cast("int").alias("n_lines"),
        F.count_if(blank).cast("int").alias("n_blank"),
        F.count_if(header).cast("int").alias("n_header"),
        F.count_if(good).cast("int").alias("n_rows"),
        F.coalesce(F.bool_or((F.col("line_number") == 1) & header), F.lit(False)).alias("has_header"),
        F.coalesce(F.bool_or(F.col("crlf")), F.lit(False)).alias("crlf"),
    )
    return agg.select(
        "file_path",
        "modified_at",
        "n_lines",
        "n_blank",
        "n_header",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_header") - F.col("n_rows")).alias("n_malformed"),
        "n_rows",
        "has_header",
        "crlf",
    )


def redelivered(files: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier delivery, with the path of the earliest one.

    Files are ordered by (modified_at, file_path).  Contents are compared by
    SHA-256 digest and length, so only digests shuffle, never the text.  The
    digests are computed in one scan and checkpointed (the text is read once);
    the earliest file per digest comes from a partial ``min`` aggregate, which
    combines copies inside each task, and is joined back on the digest, where
    adaptive execution splits a digest shared by very many files.
    """
    keyed = checkpoint_table(
        files.select(
            "file_path",
            "modified_at",
            F.sha2(F.col("content"), 256).alias("_digest"),
            F.length("content").alias("_len"),
        )
    )
    first = keyed.groupBy("_digest", "_len").agg(
        F.min(F.struct("modified_at", "file_path")).alias("_first")
    )
    joined = keyed.join(first, ["_digest", "_len"], "inner")
    later = F.struct("modified_at", "file_path") != F.col("_first")
    return joined.where(later).select(
        "file_path", "modified_at", F.col("_first.file_path").alias("original_path")
    )


# ---------------------------------------------------------------------------
# Round trips


def _csv_field(c: F.Column) -> F.Column:
    """One CSV field: empty for null, double-quoted (inner quotes doubled) when it holds a comma or quote."""
    text = c.cast("string")
    needs_quotes = text.contains(",") | text.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def incident_feed_lines(incidents: DataFrame) -> DataFrame:
    """Each incident as one feed-format CSV line (column ``value``), fields in feed order.

    Dates are written as ``MM/dd/yyyy hh:mm:ss AM|PM``, flags as true/false
    and doubles in Java's shortest round-trip form, so reading a line back
    gives the row's values exactly.
    """
    source = {
        "date": F.date_format(F.col("occurred_at"), US_TIMESTAMP_FORMAT),
        "updated_on": F.date_format(F.col("updated_at"), US_TIMESTAMP_FORMAT),
        "year": F.col("incident_year"),
    }
    fields = []
    for name in FEED_FIELDS:
        c = source.get(name, F.col(name) if name in incidents.columns else F.lit(None))
        if name == "location":
            fields.append(F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")))
        else:
            fields.append(_csv_field(c))
    return incidents.select(F.concat_ws(",", *fields).alias("value"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row of the single string column, replacing ``path``."""
    lines.write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files back as one row per line (column ``line``)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def typed_text_lines(lines: DataFrame) -> DataFrame:
    """Type feed-format lines (column ``line``) as in the drop's ingest; adds ``well_formed``."""
    records = lines.withColumn("fields", csv_raw_fields("line"))
    records = records.withColumn("n_fields", F.size("fields").cast("int"))
    return parse_records(records)


def write_partitioned(incidents: DataFrame, path: str, by: str = "incident_year") -> None:
    """Write a columnar folder with one sub-folder per value of ``by``, replacing ``path``.

    There is no shuffle before the write: every task writes its own rows into
    the sub-folders it meets, so a year holding a third of the rows is still
    written by all tasks together.
    """
    incidents.write.mode("overwrite").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, by: str = "incident_year") -> DataFrame:
    """Read a folder written by :func:`write_partitioned` with the table's own schema and column order.

    Filters on ``by`` prune sub-folders.
    """
    df = spark.read.schema(INCIDENT_SCHEMA).option("basePath", path).parquet(path)
    return df.select(*INCIDENT_COLUMNS)


def write_format(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` with any Spark file format (parquet, orc, json, csv, avro if installed), replacing ``path``."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def read_format(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a folder written by :func:`write_format` back with a known schema."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)
