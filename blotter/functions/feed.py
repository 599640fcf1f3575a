"""Column expressions that parse lines of the portal's CSV feed.

All of them are JVM-side Spark expressions, so they run inside whole-stage
codegen and also inside higher-order functions (``F.transform``) over arrays of
lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.util import ColumnOrName, col

# Timestamp pattern of the feed: 12-hour US clock with an AM/PM marker.
US_TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# One CSV field followed by its comma: a double-quoted field (inner quotes
# doubled) or unquoted text.  Lines get a comma appended before matching, so
# every field, including empty leading and trailing ones, ends with a comma.
_CSV_FIELD = r'("(?:[^"]|"")*+"|[^,]*),'

_INT_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"(?i)^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?infinity|nan)$"
_US_TIMESTAMP_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (?:AM|PM)$"


def csv_raw_fields(line: ColumnOrName) -> Column:
    """Array of the line's CSV fields as written, quotes still on.

    Commas inside double quotes do not split; a line with k unquoted commas
    gives k + 1 fields, and the empty line gives one empty field.
    """
    return F.regexp_extract_all(F.concat(col(line), F.lit(",")), F.lit(_CSV_FIELD), 1)


def csv_unquote(field: ColumnOrName) -> Column:
    """Strip enclosing double quotes and turn each doubled quote into one."""
    f = col(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def blank_to_null(text: ColumnOrName) -> Column:
    """Empty text becomes null; nothing is trimmed, so spaces stay."""
    return F.nullif(col(text), F.lit(""))


def prefix_flag(text: ColumnOrName, prefix: str = "t") -> Column:
    """Feed flag rule: null when empty, true iff the text starts with ``prefix`` (case-sensitive)."""
    t = col(text)
    return F.when(t == "", F.lit(None)).otherwise(t.startswith(prefix))


def parse_us_date(text: ColumnOrName) -> Column:
    """Calendar date of a ``MM/dd/yyyy hh:mm:ss AM|PM`` text; null when empty or not a valid date."""
    t = col(text)
    return F.when(
        t.rlike(_US_TIMESTAMP_TEXT), F.to_date(F.try_to_timestamp(t, F.lit(US_TIMESTAMP_FORMAT)))
    )


def parse_int(text: ColumnOrName) -> Column:
    """Integer of a decimal text, surrounding spaces ignored; null when empty, not an integer or out of range."""
    t = F.trim(col(text))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_double(text: ColumnOrName) -> Column:
    """Double of a decimal text in range (``nan`` and ``infinity`` in any case allowed), spaces ignored."""
    t = F.trim(col(text))
    value = t.try_cast("double")
    in_range = (F.abs(value) != float("inf")) | F.lower(t).endswith("infinity")
    return F.when(t.rlike(_DOUBLE_TEXT) & in_range, value)


def failed(text: ColumnOrName, parsed: Column, trimmed: bool = False) -> Column:
    """True when a non-empty text did not parse; ``trimmed`` texts may consist of spaces."""
    t = F.trim(col(text)) if trimmed else col(text)
    return t.isNotNull() & (t != "") & parsed.isNull()
