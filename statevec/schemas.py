"""Schemas of the tables the pipeline reads and writes."""

from pyspark.sql import types as T

# Columns of one state vector, in the order the feed sends them (longitude
# comes before latitude), with the Spark type each value decodes to.
STATE_VECTOR_FIELDS = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.LongType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.LongType()),
]

VECTOR_LENGTH = len(STATE_VECTOR_FIELDS)

DECODED_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STATE_VECTOR_FIELDS]
    + [T.StructField("snapshot_time", T.LongType())]
)

BRONZE_SCHEMA = T.StructType(
    DECODED_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("altitude_ft", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("velocity_kmh", T.DoubleType()),
        T.StructField("true_track", T.DoubleType()),
        T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# Key of the clean table: one observation per aircraft and contact time.
SILVER_KEY = ["icao24", "event_time"]

# One landed snapshot file per row: its id, path, arrival time and text.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Names of the three metric tables.
GOLD_COUNTRY = "gold_country_traffic"
GOLD_ALTITUDE = "gold_altitude_bands"
GOLD_SNAPSHOT = "gold_traffic_by_snapshot"
GOLD_TABLES = [GOLD_COUNTRY, GOLD_ALTITUDE, GOLD_SNAPSHOT]
