"""Table schemas and the Parquet loader.

The schemas are the column names and types of the airport directory export and
the thermostat log. They let the CSV readers skip type inference, which is both
a full extra pass over the data and lossy (``09`` would become the integer 9).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTRIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("wikipedia_link", T.StringType()),
        T.StructField("keywords", T.StringType()),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ident", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude_deg", T.DoubleType()),
        T.StructField("longitude_deg", T.DoubleType()),
        T.StructField("elevation_ft", T.LongType()),
        T.StructField("continent", T.StringType()),
        T.StructField("iso_country", T.StringType()),
        T.StructField("iso_region", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("scheduled_service", T.StringType()),
        T.StructField("gps_code", T.StringType()),
        T.StructField("iata_code", T.StringType()),
        T.StructField("local_code", T.StringType()),
        T.StructField("home_link", T.StringType()),
        T.StructField("wikipedia_link", T.StringType()),
        T.StructField("keywords", T.StringType()),
    ]
)

RUNWAYS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("airport_ref", T.LongType()),
        T.StructField("airport_ident", T.StringType()),
        T.StructField("length_ft", T.LongType()),
        T.StructField("width_ft", T.LongType()),
        T.StructField("lighted", T.LongType()),
        T.StructField("closed", T.LongType()),
        T.StructField("surface", T.StringType()),
        T.StructField("le_ident", T.StringType()),
        T.StructField("le_latitude_deg", T.DoubleType()),
        T.StructField("le_longitude_deg", T.DoubleType()),
        T.StructField("le_heading_degT", T.DoubleType()),
        T.StructField("he_ident", T.StringType()),
        T.StructField("he_heading_degT", T.DoubleType()),
    ]
)

DEVICE_LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

DEVICE_UPLOADS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("uploaded_at", T.LongType()), T.StructField("value", T.StringType())]
)

SCHEMAS = {
    "countries": COUNTRIES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "runways": RUNWAYS_SCHEMA,
    "device_lines": DEVICE_LINES_SCHEMA,
    "device_uploads": DEVICE_UPLOADS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps projection and filter pushdown, so the reports only read the
    columns they touch.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
