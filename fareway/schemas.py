"""Column names and types of the ride record, the broker envelope and lookups."""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 ride fields in payload order, with the Spark type each is read as.
# Ride times stay text until staging converts them.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ride_id", T.StringType()),
    ("confirmation_number", T.StringType()),
    ("passenger_id", T.StringType()),
    ("driver_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("pickup_location_id", T.StringType()),
    ("dropoff_location_id", T.StringType()),
    ("vehicle_type_id", T.LongType()),
    ("vehicle_make_id", T.LongType()),
    ("payment_method_id", T.LongType()),
    ("ride_status_id", T.LongType()),
    ("pickup_city_id", T.LongType()),
    ("dropoff_city_id", T.LongType()),
    ("cancellation_reason_id", T.LongType()),
    ("passenger_name", T.StringType()),
    ("passenger_email", T.StringType()),
    ("passenger_phone", T.StringType()),
    ("driver_name", T.StringType()),
    ("driver_rating", T.DoubleType()),
    ("driver_phone", T.StringType()),
    ("driver_license", T.StringType()),
    ("vehicle_model", T.StringType()),
    ("vehicle_color", T.StringType()),
    ("license_plate", T.StringType()),
    ("pickup_address", T.StringType()),
    ("pickup_latitude", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("dropoff_address", T.StringType()),
    ("dropoff_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("distance_miles", T.DoubleType()),
    ("duration_minutes", T.LongType()),
    ("booking_timestamp", T.StringType()),
    ("pickup_timestamp", T.StringType()),
    ("dropoff_timestamp", T.StringType()),
    ("base_fare", T.DoubleType()),
    ("distance_fare", T.DoubleType()),
    ("time_fare", T.DoubleType()),
    ("surge_multiplier", T.DoubleType()),
    ("subtotal", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_fare", T.DoubleType()),
    ("rating", T.DoubleType()),
]

RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]
TIMESTAMP_COLUMNS: list[str] = ["booking_timestamp", "pickup_timestamp", "dropoff_timestamp"]

RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# Ride record once staged: the three ride times are timestamps.
TYPED_RIDE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampType() if n in TIMESTAMP_COLUMNS else t, True)
        for n, t in RIDE_FIELDS
    ]
)

# Columns staging adds after the ride fields.
STAGE_EXTRA = ["source", "arrival", "partition", "offset"]
STAGE_COLUMNS = RIDE_COLUMNS + STAGE_EXTRA

# The broker envelope, as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

CHANGE_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]
BACKFILL_SCHEMA = T.StructType(
    list(RIDE_SCHEMA.fields)
    + [
        T.StructField("_change_type", T.StringType(), True),
        T.StructField("_commit_version", T.LongType(), True),
        T.StructField("_commit_timestamp", T.TimestampType(), True),
    ]
)

# The six lookup tables and their key columns.
LOOKUP_KEYS: dict[str, str] = {
    "map_cities": "city_id",
    "map_vehicle_types": "vehicle_type_id",
    "map_vehicle_makes": "vehicle_make_id",
    "map_payment_methods": "payment_method_id",
    "map_ride_statuses": "ride_status_id",
    "map_cancellation_reasons": "cancellation_reason_id",
}
LOOKUP_TABLES: list[str] = list(LOOKUP_KEYS)

# Each ride id column and the lookup it points into.
LOOKUP_ROLES: list[tuple[str, str, str]] = [
    ("cancellation_reason_id", "map_cancellation_reasons", "cancellation_reason_id"),
    ("pickup_city_id", "map_cities", "city_id"),
    ("dropoff_city_id", "map_cities", "city_id"),
    ("payment_method_id", "map_payment_methods", "payment_method_id"),
    ("ride_status_id", "map_ride_statuses", "ride_status_id"),
    ("vehicle_make_id", "map_vehicle_makes", "vehicle_make_id"),
    ("vehicle_type_id", "map_vehicle_types", "vehicle_type_id"),
]

# Ride status and cancellation reason codes the reports rely on.
STATUS_COMPLETED = 1
STATUS_CANCELLED = 2
REASON_NONE = 4
CANCEL_REASONS = (1, 2, 3)

# The landed topic: the envelope plus a text copy of the payload.
LANDED_SCHEMA = T.StructType(list(ENVELOPE_SCHEMA.fields) + [T.StructField("rides", T.StringType(), True)])
# Repaired messages are stored like landed ones, and marked.
REPAIRED_SCHEMA = T.StructType(list(LANDED_SCHEMA.fields) + [T.StructField("repaired", T.BooleanType(), True)])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
