"""Column expressions: offence-code keys, geodesy and feed parsing."""

from blotter.functions.codes import CODE_WIDTH, code_key, index_flag_is_set
from blotter.functions.feed import (
    blank_to_null,
    csv_raw_fields,
    csv_unquote,
    parse_double,
    parse_int,
    parse_us_date,
    prefix_flag,
)
from blotter.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    is_located,
    ring_area,
    ring_of,
)

__all__ = [
    "CODE_WIDTH",
    "EARTH_RADIUS_KM",
    "blank_to_null",
    "code_key",
    "csv_raw_fields",
    "csv_unquote",
    "haversine_km",
    "index_flag_is_set",
    "is_located",
    "parse_double",
    "parse_int",
    "parse_us_date",
    "prefix_flag",
    "ring_area",
    "ring_of",
]
