"""Column names and Spark schemas shared by every stage."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six text fields of a bulletin row, in the order the scraper writes them.
RAW_FIELDS = ["datetime", "latitude", "longitude", "depth_km", "magnitude", "relative_location"]

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_FIELDS])

# Typed fields after cleaning, plus the derived province.
CLEAN_SCHEMA = StructType(
    [
        StructField("datetime", TimestampType()),
        StructField("latitude", DecimalType(5, 2)),
        StructField("longitude", DecimalType(5, 2)),
        StructField("depth_km", IntegerType()),
        StructField("magnitude", DecimalType(3, 1)),
        StructField("relative_location", StringType()),
        StructField("province", StringType()),
    ]
)

# The six cleaned fields that identify an event.
CLEAN_KEY = ["datetime", "latitude", "longitude", "depth_km", "magnitude", "relative_location"]

# The catalog table: nine columns plus the month partition column.
CATALOG_FIELDS = [
    "date_time",
    "latitude",
    "longitude",
    "depth",
    "magnitude",
    "relative_location",
    "province",
    "id",
    "location_point",
]
CATALOG_KEY = ["date_time", "latitude", "longitude", "depth", "magnitude", "relative_location"]
PARTITION_COLUMN = "event_month"
CATALOG_COLUMNS = CATALOG_FIELDS + [PARTITION_COLUMN]

CATALOG_SCHEMA = StructType(
    [
        StructField("date_time", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("depth", LongType()),
        StructField("magnitude", DoubleType()),
        StructField("relative_location", StringType()),
        StructField("province", StringType()),
        StructField("id", LongType()),
        StructField("location_point", StringType()),
        StructField(PARTITION_COLUMN, StringType()),
    ]
)

# What the HTML extractor emits: one status row per page (row_seq NULL) and
# one row per <tr> of the event table.
EXTRACT_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("found", BooleanType()),
        StructField("n_tr", IntegerType()),
        StructField("row_seq", IntegerType()),
        StructField("cells", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)

# What a page fetch returns.
FETCH_SCHEMA = StructType(
    [
        StructField("page_seq", LongType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("html", StringType()),
        StructField("error", StringType()),
    ]
)
