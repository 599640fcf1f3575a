"""Named analyses of the raw CSV drop: splitting, typing, quarantine and file audits.

Lines and fields follow the drop's rules (see ``blotter.sources.feed``): split
at ``\\n``, a trailing ``\\r`` dropped, numbered from 1, blank and header lines
skipped, CSV fields with double-quoted commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.feed import blank_to_null as null_if_blank
from blotter.functions.feed import failed, parse_double, parse_int, parse_us_date, prefix_flag
from blotter.operators import current
from blotter.operators import files as file_ops
from blotter.plans.common import SQL_CODE_KEY, codes, files, raw_codes
from blotter.schemas import FEED_DOUBLE_FIELDS, FEED_FIELDS, FEED_INT_FIELDS
from blotter.session import run_path
from blotter.sources import codes as code_source
from blotter.sources import feed


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of the drop that hold exactly 22 fields."""
    lines = feed.data_lines(feed.file_lines(files(spark, folder)))
    return lines.where(F.col("n_fields") == feed.N_FEED_FIELDS)


def _text(name: str) -> F.Column:
    return feed.field_text(F.col("fields"), name)


def split_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incident lines as their 22 text fields, quotes removed, nothing typed or trimmed."""
    return _records(spark, folder).select("file_path", "line_number", *[_text(n).alias(n) for n in FEED_FIELDS])


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 text fields with empty text turned into null; spaces stay."""
    return _records(spark, folder).select(
        "file_path", "line_number", *[null_if_blank(_text(n)).alias(n) for n in FEED_FIELDS]
    )


def parse_prefix_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest and domestic flags from their raw text by the prefix rule (``t`` is true, empty is null)."""
    return _records(spark, folder).select(
        "file_path",
        "line_number",
        _text("arrest").alias("arrest_text"),
        prefix_flag(_text("arrest")).alias("arrest"),
        _text("domestic").alias("domestic_text"),
        prefix_flag(_text("domestic")).alias("domestic"),
    )


def parse_us_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dates of the two 12-hour US timestamps, with a validity flag."""
    date, updated = parse_us_date(_text("date")), parse_us_date(_text("updated_on"))
    valid = ~(failed(_text("date"), date) | failed(_text("updated_on"), updated))
    return _records(spark, folder).select(
        "file_path",
        "line_number",
        _text("date").alias("date_text"),
        _text("updated_on").alias("updated_text"),
        date.alias("date"),
        updated.alias("updated_on"),
        valid.alias("is_valid"),
    )


def parse_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Integer and decimal fields typed, with a flag for text that is not a number."""
    values = {n: parse_int(_text(n)) for n in FEED_INT_FIELDS}
    values.update({n: parse_double(_text(n)) for n in FEED_DOUBLE_FIELDS})
    bad = None
    for n, v in values.items():
        f = failed(_text(n), v, trimmed=True)
        bad = f if bad is None else bad | f
    return _records(spark, folder).select(
        "file_path", "line_number", *[v.alias(n) for n, v in values.items()], (~bad).alias("is_valid")
    )


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed data line with its file, line number, text and field count."""
    return feed.quarantined_lines(feed.parse_feed(files(spark, folder)))


def incident_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: counts of data, blank, header and malformed lines, and the line-end style."""
    return file_ops.file_validation(files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose content repeats an earlier delivery, with the earliest path."""
    return file_ops.redelivered(files(spark, folder))


def ingest_incident_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the drop into typed incident rows; write them and the quarantined lines.

    Both tables are written in one pass into a fresh folder below the session's
    shared folder; the typed rows are returned from the written table.
    """
    out = run_path(spark, "ingest_incident_files")
    feed.write_ingest(feed.parse_feed(files(spark, folder)), out)
    return feed.read_ingested(spark, out)


def ingest_offence_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw code table into the code dimension, write it and return the written rows."""
    out = run_path(spark, "ingest_offence_codes")
    code_source.write_codes(code_source.type_codes(raw_codes(spark, folder)), out)
    return spark.read.parquet(out)


# Result SQL (DuckDB).  Lines come from splitting each file at chr(10);
# fields from the same CSV field pattern as the library.
_SQL_LINES = """
WITH f AS (SELECT file_path, modified_at, string_split(content, chr(10)) AS parts FROM incident_files),
p AS (SELECT file_path, modified_at, len(parts) AS n_parts, unnest(parts) AS piece,
             unnest(generate_series(1, len(parts))) AS pos FROM f),
l AS (SELECT file_path, modified_at, CAST(pos AS INTEGER) AS line_number,
             CASE WHEN ends_with(piece, chr(13)) THEN piece[1:-2] ELSE piece END AS line,
             ends_with(piece, chr(13)) AS crlf
      FROM p WHERE NOT (pos = n_parts AND piece = '')),
c AS (SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                 lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                           THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
      FROM l WHERE line <> ''),
d AS (SELECT *, len(fields) AS n_fields FROM c WHERE fields[1] IS DISTINCT FROM 'id')
"""

SPLIT_CSV_LINES_SQL = (
    _SQL_LINES
    + "SELECT file_path, line_number, "
    + ", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(FEED_FIELDS))
    + " FROM d WHERE n_fields = 22"
)

BLANK_TO_NULL_SQL = (
    _SQL_LINES
    + "SELECT file_path, line_number, "
    + ", ".join(f"nullif(fields[{i + 1}], '') AS {n}" for i, n in enumerate(FEED_FIELDS))
    + " FROM d WHERE n_fields = 22"
)


def _sql_flag(i: int) -> str:
    return f"CASE WHEN fields[{i}] = '' THEN NULL ELSE starts_with(fields[{i}], 't') END"


PARSE_PREFIX_FLAGS_SQL = (
    _SQL_LINES
    + f"SELECT file_path, line_number, fields[9] AS arrest_text, {_sql_flag(9)} AS arrest, "
    + f"fields[10] AS domestic_text, {_sql_flag(10)} AS domestic FROM d WHERE n_fields = 22"
)


def _sql_date(i: int) -> str:
    return f"CAST(try_strptime(nullif(fields[{i}], ''), '%m/%d/%Y %I:%M:%S %p') AS DATE)"


PARSE_US_DATES_SQL = (
    _SQL_LINES
    + f"SELECT file_path, line_number, fields[3] AS date_text, fields[19] AS updated_text, "
    + f"{_sql_date(3)} AS date, {_sql_date(19)} AS updated_on, "
    + f"NOT ((fields[3] <> '' AND {_sql_date(3)} IS NULL) OR (fields[19] <> '' AND {_sql_date(19)} IS NULL)) AS is_valid "
    + "FROM d WHERE n_fields = 22"
)

_SQL_INT_RE = "^[+-]?[0-9]+$"
_SQL_DOUBLE_RE = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])$"


def _sql_int(i: int) -> str:
    t = f"trim(fields[{i}], ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_SQL_INT_RE}') THEN TRY_CAST({t} AS INTEGER) END"


def _sql_double(i: int) -> str:
    t = f"trim(fields[{i}], ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_SQL_DOUBLE_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


_NUMERIC_POS = {n: FEED_FIELDS.index(n) + 1 for n in FEED_INT_FIELDS + FEED_DOUBLE_FIELDS}
_SQL_NUMERIC = {
    n: (_sql_int(i) if n in FEED_INT_FIELDS else _sql_double(i)) for n, i in _NUMERIC_POS.items()
}

PARSE_NUMERICS_SQL = (
    _SQL_LINES
    + "SELECT file_path, line_number, "
    + ", ".join(f"{e} AS {n}" for n, e in _SQL_NUMERIC.items())
    + ", NOT ("
    + " OR ".join(f"(trim(fields[{_NUMERIC_POS[n]}], ' ') <> '' AND {e} IS NULL)" for n, e in _SQL_NUMERIC.items())
    + ") AS is_valid FROM d WHERE n_fields = 22"
)


def _sql_typed_columns() -> tuple[str, str]:
    """Typed select list and the well-formed test, over the fields of CTE d."""
    cols, bad = [], []
    for i, n in enumerate(FEED_FIELDS, start=1):
        if n in ("date", "updated_on"):
            e = _sql_date(i)
            bad.append(f"(fields[{i}] <> '' AND {e} IS NULL)")
        elif n in ("arrest", "domestic"):
            e = _sql_flag(i)
        elif n in _SQL_NUMERIC:
            e = _SQL_NUMERIC[n]
            bad.append(f"(trim(fields[{i}], ' ') <> '' AND {e} IS NULL)")
        else:
            e = f"nullif(fields[{i}], '')"
        cols.append(f"{e} AS {n}")
    return ", ".join(cols), "n_fields = 22 AND NOT (" + " OR ".join(bad) + ")"


_SQL_TYPED_COLS, _SQL_WELL_FORMED = _sql_typed_columns()

INGEST_INCIDENT_FILES_SQL = (
    _SQL_LINES + f"SELECT file_path, line_number, {_SQL_TYPED_COLS} FROM d WHERE {_SQL_WELL_FORMED}"
)

MALFORMED_LINE_QUARANTINE_SQL = (
    _SQL_LINES
    + f"SELECT file_path, line_number, line, CAST(n_fields AS INTEGER) AS n_fields FROM d WHERE NOT ({_SQL_WELL_FORMED})"
)

REDELIVERED_FILES_SQL = """
WITH o AS (SELECT file_path, modified_at, content,
                  first_value(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path) AS original_path,
                  row_number() OVER (PARTITION BY content ORDER BY modified_at, file_path) AS k
           FROM incident_files)
SELECT file_path, modified_at, original_path FROM o WHERE k > 1
"""

INCIDENT_FILE_VALIDATION_SQL = (
    _SQL_LINES
    + f""",
k AS (SELECT l.file_path, l.line_number, l.line, l.crlf,
             l.line = '' AS is_blank,
             l.line <> '' AND d.file_path IS NULL AS is_header,
             coalesce({_SQL_WELL_FORMED}, false) AS good
      FROM l LEFT JOIN d ON l.file_path = d.file_path AND l.line_number = d.line_number)
SELECT f.file_path, f.modified_at,
       CAST(count(k.line) AS INTEGER) AS n_lines,
       CAST(count(*) FILTER (WHERE k.is_blank) AS INTEGER) AS n_blank,
       CAST(count(*) FILTER (WHERE k.is_header) AS INTEGER) AS n_header,
       CAST(count(k.line) - count(*) FILTER (WHERE k.is_blank) - count(*) FILTER (WHERE k.is_header)
            - count(*) FILTER (WHERE k.good) AS INTEGER) AS n_malformed,
       CAST(count(*) FILTER (WHERE k.good) AS INTEGER) AS n_rows,
       coalesce(bool_or(k.line_number = 1 AND k.is_header), false) AS has_header,
       coalesce(bool_or(k.crlf), false) AS crlf
FROM incident_files f LEFT JOIN k ON f.file_path = k.file_path
GROUP BY f.file_path, f.modified_at
"""
)

INGEST_OFFENCE_CODES_SQL = """
SELECT replace(CASE WHEN length(code) >= 4 THEN code ELSE lpad(code, 4, '0') END, ' ', '0') AS code,
       primary_desc, secondary_desc, coalesce(starts_with(index_flag, 'I'), false) AS is_index
FROM offence_codes
"""


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data lines per delivered file, counted by reason, for repair work with the portal.

    Reasons: ``field_count`` (not 22 fields), else the first typed group that
    fails: ``bad_date``, ``bad_integer`` or ``bad_decimal``.  A line counts once.
    """
    lines = feed.data_lines(feed.file_lines(files(spark, folder)))
    fields = F.col("fields")

    def any_failed(names, parse, trimmed=True):
        out = None
        for n in names:
            text = feed.field_text(fields, n)
            f = failed(text, parse(text), trimmed)
            out = f if out is None else out | f
        return out

    reason = (
        F.when(F.col("n_fields") != feed.N_FEED_FIELDS, F.lit("field_count"))
        .when(any_failed(["date", "updated_on"], parse_us_date, trimmed=False), F.lit("bad_date"))
        .when(any_failed(FEED_INT_FIELDS, parse_int), F.lit("bad_integer"))
        .when(any_failed(FEED_DOUBLE_FIELDS, parse_double), F.lit("bad_decimal"))
    )
    flagged = feed.computed_once(lines.select("file_path", "fields", "n_fields"), {"reason": reason})
    return flagged.where(F.col("reason").isNotNull()).groupBy("file_path", "reason").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def _quarantine_reason_sql() -> str:
    date_bad = " OR ".join(f"(fields[{i}] <> '' AND {_sql_date(i)} IS NULL)" for i in (3, 19))
    int_bad = " OR ".join(
        f"(trim(fields[{_NUMERIC_POS[n]}], ' ') <> '' AND {_SQL_NUMERIC[n]} IS NULL)" for n in FEED_INT_FIELDS
    )
    dbl_bad = " OR ".join(
        f"(trim(fields[{_NUMERIC_POS[n]}], ' ') <> '' AND {_SQL_NUMERIC[n]} IS NULL)" for n in FEED_DOUBLE_FIELDS
    )
    return (
        _SQL_LINES
        + f""", r AS (SELECT file_path, CASE WHEN n_fields <> 22 THEN 'field_count'
                  WHEN {date_bad} THEN 'bad_date' WHEN {int_bad} THEN 'bad_integer'
                  WHEN {dbl_bad} THEN 'bad_decimal' END AS reason FROM d)
SELECT file_path, reason, count(*) AS n_lines FROM r WHERE reason IS NOT NULL GROUP BY file_path, reason"""
    )


QUARANTINE_REASON_SUMMARY_SQL = _quarantine_reason_sql()


def current_incident_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the drop into one table of current incidents; return what became of each file's lines."""
    return current.load_current(files(spark, folder), codes(spark, folder), run_path(spark, "current_incident_load"))


CURRENT_INCIDENT_LOAD_SQL = (
    _SQL_LINES
    + f""",
t AS (SELECT file_path, modified_at, line_number, coalesce({_SQL_WELL_FORMED}, false) AS good, {_SQL_TYPED_COLS} FROM d),
k AS (SELECT *, good AND id IS NOT NULL AND row_number() OVER (
                   PARTITION BY good, id
                   ORDER BY updated_on DESC NULLS LAST, modified_at DESC, file_path DESC, line_number DESC) = 1 AS latest
      FROM t)
SELECT f.file_path, count(k.good) AS n_data,
       count(*) FILTER (WHERE NOT good) AS n_malformed,
       count(*) FILTER (WHERE good AND id IS NULL) AS n_no_id,
       count(*) FILTER (WHERE latest) AS n_current,
       count(*) FILTER (WHERE good AND id IS NOT NULL AND NOT latest) AS n_superseded,
       count(*) FILTER (WHERE latest AND (iucr IS NULL OR iucr NOT IN (SELECT {SQL_CODE_KEY} FROM offence_codes)))
           AS n_unknown_code
FROM incident_files f LEFT JOIN k ON f.file_path = k.file_path GROUP BY f.file_path
"""
)
