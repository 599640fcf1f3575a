"""Column names and types of the incident feed, the typed extract and the code table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 fields of one feed line, in the order the portal writes them.
FEED_FIELDS = [
    "id",
    "case_number",
    "date",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
    "x_coordinate",
    "y_coordinate",
    "year",
    "updated_on",
    "latitude",
    "longitude",
    "location",
]

FEED_DATE_FIELDS = ["date", "updated_on"]
FEED_FLAG_FIELDS = ["arrest", "domestic"]
FEED_INT_FIELDS = ["ward", "community_area", "x_coordinate", "y_coordinate", "year"]
FEED_DOUBLE_FIELDS = ["latitude", "longitude"]

_FEED_TYPES = {
    **{f: T.DateType() for f in FEED_DATE_FIELDS},
    **{f: T.BooleanType() for f in FEED_FLAG_FIELDS},
    **{f: T.IntegerType() for f in FEED_INT_FIELDS},
    **{f: T.DoubleType() for f in FEED_DOUBLE_FIELDS},
}

# Typed feed line: the 22 fields with their Spark types.
FEED_SCHEMA = T.StructType(
    [T.StructField(f, _FEED_TYPES.get(f, T.StringType()), True) for f in FEED_FIELDS]
)

# Typed incident extract as the portal publishes it.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.IntegerType()),
        T.StructField("y_coordinate", T.IntegerType()),
        T.StructField("incident_year", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)
INCIDENT_COLUMNS = INCIDENT_SCHEMA.fieldNames()

# Raw code table as delivered.
RAW_CODE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("primary_desc", T.StringType()),
        T.StructField("secondary_desc", T.StringType()),
        T.StructField("index_flag", T.StringType()),
    ]
)

# Typed code dimension: padded join key and a boolean index flag.
CODE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("primary_desc", T.StringType()),
        T.StructField("secondary_desc", T.StringType()),
        T.StructField("is_index", T.BooleanType()),
    ]
)
CODE_COLUMNS = CODE_SCHEMA.fieldNames()

# Delivered files of the CSV drop: one row per file.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)
