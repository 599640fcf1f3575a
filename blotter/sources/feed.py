"""Parsing of the raw CSV drop into typed incident lines.

The drop arrives as one row per delivered file (``file_path``, ``modified_at``,
``content``).  Parsing is a chain of narrow transformations: each file's text is
split into numbered lines with ``posexplode``, each line into CSV fields with a
regular expression, and each field is typed with Spark's own casts.  Nothing
shuffles, so the work spreads over as many tasks as the files table has splits.

Line rules: content is split at ``\\n`` and a trailing ``\\r`` is dropped; an
empty piece after the last line end is not a line; lines are numbered from 1.
Empty lines and header lines (first field exactly ``id``) are skipped.  A data
line is well-formed when it has exactly 22 fields and every typed field parses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.feed import (
    blank_to_null,
    csv_raw_fields,
    csv_unquote,
    failed,
    parse_double,
    parse_int,
    parse_us_date,
    prefix_flag,
)
from blotter.schemas import (
    FEED_DATE_FIELDS,
    FEED_DOUBLE_FIELDS,
    FEED_FIELDS,
    FEED_FLAG_FIELDS,
    FEED_INT_FIELDS,
)

N_FEED_FIELDS = len(FEED_FIELDS)

# Output columns of a typed feed line.
TYPED_LINE_COLUMNS = ["file_path", "line_number", *FEED_FIELDS]
QUARANTINE_COLUMNS = ["file_path", "line_number", "line", "n_fields"]


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is evaluated exactly once per row.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, substituting the whole expression, so a filter on the parse
    result would split and type every line a second time.  The columns are
    computed in an ordinary projection (where code generation shares common
    subexpressions) and then passed through a one-element ``explode_outer``;
    filters on generator outputs cannot be pushed beneath the generator.
    """
    staged = df.select("*", *[c.alias(f"_c_{n}") for n, c in columns.items()])
    packed = F.array(F.struct(*[F.col(f"_c_{n}").alias(n) for n in columns]))
    return staged.select(*[F.col(c) for c in df.columns], F.explode_outer(packed).alias("_once")).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_once.{n}").alias(n) for n in columns]
    )


def file_lines(
    files: DataFrame,
    *,
    path: str = "file_path",
    modified: str = "modified_at",
    content: str = "content",
    keep_empty_files: bool = False,
) -> DataFrame:
    """One row per line of every file: file_path, modified_at, line_number, line, crlf.

    ``line`` has no line end; ``crlf`` tells whether it ended in ``\\r\\n``.
    With ``keep_empty_files`` a file without lines gives one row whose line
    fields are null, so per-file summaries still see it.

    Each file's text is split once: the outer explode keeps Spark from
    inferring a filter that would split it again below the generator, and
    the empty piece after a final line end is dropped after exploding.
    """
    split = files.select(
        F.col(path).alias("file_path"),
        F.col(modified).alias("modified_at"),
        F.split(F.col(content), "\n", -1).alias("_pieces"),
    )
    exploded = split.select(
        "file_path",
        "modified_at",
        F.size("_pieces").alias("_n"),
        F.posexplode_outer("_pieces").alias("_pos", "_piece"),
    )
    trailing = (F.col("_pos") == F.col("_n") - 1) & (F.col("_piece") == "")
    kept = exploded.where(F.col("_piece").isNotNull() & ~trailing)
    if keep_empty_files:
        # A file whose only piece is the trailing one keeps a null line row.
        only_trailing = trailing & (F.col("_n") == 1)
        kept = exploded.where(F.col("_piece").isNull() | ~trailing | only_trailing)
    piece = F.when(~trailing, F.col("_piece"))
    crlf = piece.endswith("\r")
    return kept.select(
        "file_path",
        "modified_at",
        F.when(piece.isNotNull(), (F.col("_pos") + 1).cast("int")).alias("line_number"),
        F.when(crlf, F.substring(piece, F.lit(1), F.length(piece) - 1)).otherwise(piece).alias("line"),
        crlf.alias("crlf"),
    )


def is_header_line(line: Column) -> Column:
    """A header line's first CSV field is exactly ``id`` (quoted or not); never null."""
    return F.coalesce(line.rlike('^(id|"id")(,|$)'), F.lit(False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_blank``, ``is_header``, ``fields`` (CSV fields as written) and ``n_fields`` to every line.

    Blank and header lines are recognised from the line text itself, so
    filters on them run before, not after, the field split.  Fields keep
    their quotes here; :func:`field_text` unquotes the ones used, with plain
    expressions that stay inside whole-stage code generation.
    """
    flagged = lines.select("*", (F.col("line") == "").alias("is_blank"), is_header_line(F.col("line")).alias("is_header"))
    fields = F.when(F.col("line") != "", csv_raw_fields("line"))
    with_fields = computed_once(flagged, {"fields": fields})
    return with_fields.withColumn("n_fields", F.size("fields").cast("int"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty, non-header lines with their CSV fields and field count."""
    kept = lines.where((F.col("line") != "") & ~is_header_line(F.col("line")))
    with_fields = computed_once(kept, {"fields": csv_raw_fields("line")})
    return with_fields.withColumn("n_fields", F.size("fields").cast("int"))


def field_text(fields: Column, name: str) -> Column:
    """Unquoted text of feed field ``name`` from an array of fields as written (null when absent)."""
    return csv_unquote(F.get(fields, FEED_FIELDS.index(name)))


def typed_field(fields: Column, name: str) -> tuple[Column, Column | None]:
    """Typed value of feed field ``name`` and, for fields that can fail, its failure test."""
    text = field_text(fields, name)
    if name in FEED_DATE_FIELDS:
        value = parse_us_date(text)
    elif name in FEED_FLAG_FIELDS:
        return prefix_flag(text), None
    elif name in FEED_INT_FIELDS:
        value = parse_int(text)
    elif name in FEED_DOUBLE_FIELDS:
        value = parse_double(text)
    else:
        return blank_to_null(text), None
    return value, failed(text, value, trimmed=name not in FEED_DATE_FIELDS)


def parse_records(records: DataFrame) -> DataFrame:
    """Type data lines: adds the 22 typed fields and ``well_formed``.

    ``records`` needs ``fields`` and ``n_fields`` as made by :func:`data_lines`.
    Typed values of malformed lines are null.
    """
    fields = F.col("fields")
    typed = {}
    failures = []
    for name in FEED_FIELDS:
        value, failure = typed_field(fields, name)
        typed[name] = value
        if failure is not None:
            failures.append(failure)
    any_failure = failures[0]
    for f in failures[1:]:
        any_failure = any_failure | f
    well_formed = F.coalesce((F.col("n_fields") == N_FEED_FIELDS) & ~any_failure, F.lit(False))
    keep = [c for c in records.columns if c not in FEED_FIELDS]
    staged = computed_once(
        records.select(*keep),
        {"well_formed": well_formed, **{f"_t_{n}": v for n, v in typed.items()}},
    )
    return staged.select(
        *keep,
        "well_formed",
        *[F.when(F.col("well_formed"), F.col(f"_t_{n}")).alias(n) for n in FEED_FIELDS],
    )


def parse_feed(files: DataFrame) -> DataFrame:
    """Every data line of the drop, typed, with its text, field count and ``well_formed`` flag."""
    return parse_records(data_lines(file_lines(files)))


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as typed incident rows (file_path, line_number, 22 fields)."""
    return parsed.where("well_formed").select(*TYPED_LINE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their location, text and field count, for repair."""
    return parsed.where(~F.col("well_formed")).select(*QUARANTINE_COLUMNS)


def ingest_files(files: DataFrame) -> DataFrame:
    """Typed incident rows of the drop: one per well-formed line, repeats kept."""
    return typed_lines(parse_feed(files))


# Partition values of an ingest folder.
TYPED = "typed"
QUARANTINED = "quarantined"


def write_ingest(parsed: DataFrame, out: str) -> None:
    """Write typed and quarantined lines in one pass, replacing ``out``.

    One scan of the drop writes both tables as the two partitions
    ``line_status=typed`` and ``line_status=quarantined`` of ``out``; columns
    that do not apply to a partition are null there and cost nothing in Parquet.
    """
    status = F.when(F.col("well_formed"), F.lit(TYPED)).otherwise(F.lit(QUARANTINED))
    bad = ~F.col("well_formed")
    parsed.select(
        *TYPED_LINE_COLUMNS,
        F.when(bad, F.col("line")).alias("line"),
        F.when(bad, F.col("n_fields")).alias("n_fields"),
        status.alias("line_status"),
    ).write.mode("overwrite").partitionBy("line_status").parquet(out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Typed incident rows of an ingest folder written by :func:`write_ingest`."""
    return spark.read.parquet(out).where(F.col("line_status") == TYPED).select(*TYPED_LINE_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines of an ingest folder written by :func:`write_ingest`."""
    return spark.read.parquet(out).where(F.col("line_status") == QUARANTINED).select(*QUARANTINE_COLUMNS)


def feed_as_incidents(typed: DataFrame) -> DataFrame:
    """Name typed feed columns like the incident extract, for the analyses.

    The feed keeps only dates, so ``occurred_at`` and ``updated_at`` become
    midnight timestamps of those dates.
    """
    renames = {"date": "occurred_at", "year": "incident_year", "updated_on": "updated_at"}
    cols = []
    for name in FEED_FIELDS:
        c = F.col(name)
        if name in ("date", "updated_on"):
            c = c.cast("timestamp_ntz")
        cols.append(c.alias(renames.get(name, name)))
    return typed.select(*cols)
