"""Per-ride jobs: repricing, fare and timeline checks, label encoding, text
cleaning, email checks, lookup attachments and JSON publishing.

Most take the first staged row of each ride (the rides of the fact table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.pricing import price
from fareway.functions.rides import (
    capitalize_first,
    email_valid,
    expected_dropoff,
    lead_minutes,
    one_line,
    ride_json,
)
from fareway.operators.joins import lookup_join, role_playing_join
from fareway.operators.scd import pick_by_key, valid_rows
from fareway.plans.model import DIM_PASSENGERS_SQL, WIDE_TABLE_SQL, build_wide_table, dim_passengers_frame
from fareway.workspace import new_run_dir
from fareway.plans.staging import (
    CURRENT_STATE_SQL,
    FIRST_ROWS_SQL,
    STAGE_RIDES_SQL,
    RideTables,
    first_arrival_order,
)

FARES = ["distance_fare", "time_fare", "subtotal", "total_fare"]
_PRICE_INPUTS = ["distance_miles", "duration_minutes", "surge_multiplier", "tip_amount"]


def standard_prices(rides: DataFrame) -> DataFrame:
    """Each ride's fares recomputed at the standard rates."""
    fares = price("distance_miles", "duration_minutes", "surge_multiplier", "tip_amount")
    return rides.select("ride_id", *[fares[f].alias(f) for f in FARES])


def rate_card_prices(rides: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Each ride's fares recomputed with its vehicle type's rate card."""
    rated = lookup_join(rides, vehicle_types, "vehicle_type_id", "vehicle_type_id", ["base_rate", "per_mile", "per_minute"])
    fares = price(
        "distance_miles", "duration_minutes", "surge_multiplier", "tip_amount", "base_rate", "per_mile", "per_minute"
    )
    return rated.select("ride_id", "vehicle_type_id", *[fares[f].alias(f) for f in FARES])


def reprice_standard_rates(spark: SparkSession, root: str) -> DataFrame:
    return standard_prices(RideTables(spark, root).first(*_PRICE_INPUTS))


def reprice_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    t = RideTables(spark, root)
    return rate_card_prices(t.first(*_PRICE_INPUTS, "vehicle_type_id"), t.lookups["map_vehicle_types"])


def fare_discrepancies_frame(first_rows: DataFrame) -> DataFrame:
    """One row per ride and fare whose ingested value is off by 0.005 or more."""
    fares = price("distance_miles", "duration_minutes", "surge_multiplier", "tip_amount")
    checks = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("ingested"), fares[f].alias("expected"))
            for f in FARES
        ]
    )
    rows = first_rows.select("ride_id", F.explode(checks).alias("c")).select("ride_id", "c.*")
    rows = rows.withColumn("difference", F.col("ingested") - F.col("expected"))
    return rows.where(F.abs("difference") >= 0.005)


def fare_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    return fare_discrepancies_frame(RideTables(spark, root).first(*_PRICE_INPUTS, *FARES))


def rate_card_revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per vehicle type at standard rates versus the type's rate card."""
    t = RideTables(spark, root)
    types = t.lookups["map_vehicle_types"]
    rated = t.first(*_PRICE_INPUTS, "vehicle_type_id").join(
        types.select("vehicle_type_id", "base_rate", "per_mile", "per_minute"), "vehicle_type_id", "inner"
    )
    std = price("distance_miles", "duration_minutes", "surge_multiplier", "tip_amount")["total_fare"]
    card = price(
        "distance_miles", "duration_minutes", "surge_multiplier", "tip_amount", "base_rate", "per_mile", "per_minute"
    )["total_fare"]
    # One value holds both fares, so that each is computed once.
    fares = F.explode_outer(F.array(F.struct(std.alias("std"), card.alias("card")))).alias("fares")
    priced = F.col("fares.std").isNotNull() & F.col("fares.card").isNotNull()
    per = rated.select("vehicle_type_id", fares).groupBy("vehicle_type_id").agg(
        F.count(F.when(priced, 1)).alias("rides"),
        F.sum(F.when(priced, F.col("fares.std"))).alias("standard_total"),
        F.sum(F.when(priced, F.col("fares.card"))).alias("rate_card_total"),
    )
    return per.withColumn("gap", F.col("rate_card_total") - F.col("standard_total"))


def trip_timeline_check(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off equals pickup plus duration; booking precedes pickup by 1-10 minutes."""
    rides = RideTables(spark, root).first("booking_timestamp", "pickup_timestamp", "dropoff_timestamp", "duration_minutes")
    exp = expected_dropoff("pickup_timestamp", "duration_minutes")
    lead = lead_minutes("booking_timestamp", "pickup_timestamp")
    return rides.select(
        "ride_id",
        exp.alias("expected_dropoff"),
        (F.col("dropoff_timestamp") == exp).alias("dropoff_ok"),
        lead.alias("lead_minutes"),
        lead.between(1.0, 10.0).alias("lead_ok"),
    )


# Each label column, its lookup, the lookup's label and id columns, and
# whether a null label is a value that maps to an id.
LABELS = [
    ("ride_status", "map_ride_statuses", "ride_status", "ride_status_id", False),
    ("payment_method", "map_payment_methods", "payment_method", "payment_method_id", False),
    ("vehicle_make", "map_vehicle_makes", "vehicle_make", "vehicle_make_id", False),
    ("vehicle_type", "map_vehicle_types", "vehicle_type", "vehicle_type_id", False),
    ("cancellation_reason", "map_cancellation_reasons", "cancellation_reason", "cancellation_reason_id", True),
]


def encode_labels_frame(labelled: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Replace labels by lookup ids: an exact label match, the smallest id if several."""
    df = labelled
    for label_col, table, lk_label, lk_id, null_is_value in LABELS:
        codes = lookups[table].groupBy(F.col(lk_label).alias("_label")).agg(F.min(lk_id).alias(f"_id_{label_col}"))
        cond = df[label_col].eqNullSafe(codes["_label"]) if null_is_value else df[label_col] == codes["_label"]
        df = df.join(codes, cond, "left").drop("_label")
    return df.select("ride_id", *[F.col(f"_id_{lc}").alias(lk_id) for lc, _, _, lk_id, _ in LABELS])


def encode_lookup_labels(spark: SparkSession, root: str) -> DataFrame:
    t = RideTables(spark, root)
    wide = build_wide_table(t)
    labels = [lc for lc, *_ in LABELS]
    first = pick_by_key(valid_rows(wide, ["ride_id"]), ["ride_id"], ["ride_id", *labels], first_arrival_order(), last=False)
    return encode_labels_frame(first, t.lookups)


def clean_ride_text(spark: SparkSession, root: str) -> DataFrame:
    """Addresses on one line and vehicle models capitalised."""
    rides = RideTables(spark, root).first("pickup_address", "dropoff_address", "vehicle_model")
    return rides.select(
        "ride_id",
        one_line("pickup_address").alias("pickup_address"),
        one_line("dropoff_address").alias("dropoff_address"),
        capitalize_first("vehicle_model").alias("vehicle_model"),
    )


def publish_frame(current: DataFrame) -> DataFrame:
    """One JSON message per ride: its 43 fields, nulls kept."""
    return current.select("ride_id", ride_json().alias("value"))


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write messages as a broker sink expects them: binary key and value.

    ``fmt="kafka"`` with its options writes to a topic; a file format
    writes a message folder.
    """
    out = messages.select(F.col("ride_id").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def publish_ride_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON message per ride to a new message folder; return what was written."""
    folder = new_run_dir(spark, "published")
    publish_messages(publish_frame(RideTables(spark, root).current_state), folder)
    written = spark.read.parquet(folder)
    return written.select(F.col("key").cast("string").alias("ride_id"), F.col("value").cast("string").alias("value"))


def passenger_email_check_frame(passengers: DataFrame) -> DataFrame:
    return passengers.select("passenger_id", "passenger_email", email_valid("passenger_email").alias("email_valid"))


def passenger_email_check(spark: SparkSession, root: str) -> DataFrame:
    """Flag well-formed emails in the passenger dimension."""
    return passenger_email_check_frame(dim_passengers_frame(RideTables(spark, root).staged))


def ride_payment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method attributes attached to each staged ride."""
    t = RideTables(spark, root)
    joined = lookup_join(
        t.staged_with("ride_id", "payment_method_id").select("ride_id", "payment_method_id"),
        t.lookups["map_payment_methods"],
        "payment_method_id",
        "payment_method_id",
        ["payment_method", "is_card", "requires_auth"],
    )
    return joined.select("ride_id", "payment_method_id", "payment_method", "is_card", "requires_auth")


def ride_city_roles(spark: SparkSession, root: str) -> DataFrame:
    """The city lookup joined twice per ride: as pickup and as drop-off city."""
    t = RideTables(spark, root)
    fields = ["ride_id", "pickup_city_id", "dropoff_city_id"]
    base = t.staged_with(*fields).select(*fields)
    roles = {
        "pickup": ("pickup_city_id", {"city": "pickup_city_name", "region": "pickup_region"}),
        "dropoff": ("dropoff_city_id", {"city": "dropoff_city_name", "region": "dropoff_region"}),
    }
    joined = role_playing_join(base, t.lookups["map_cities"], "city_id", roles)
    return joined.select(
        "ride_id", "pickup_city_id", "pickup_city_name", "pickup_region", "dropoff_city_id", "dropoff_city_name", "dropoff_region"
    )


# Predicates of the filtered wide table, applied after all joins.
WIDE_TABLE_PREDICATES = ["map_ride_statuses.is_completed = true", "pickup_city.region = 'Coastal'"]


def wide_table_filtered(spark: SparkSession, root: str, predicates: list[str] | None = None) -> DataFrame:
    """The wide table with specification predicates applied after the joins."""
    t = RideTables(spark, root)
    wide = build_wide_table(t, extra_where=WIDE_TABLE_PREDICATES if predicates is None else predicates)
    return wide.select("ride_id", "pickup_city_id", "pickup_region", "ride_status_id", "is_completed", "total_fare")


# Expected-result SQL (DuckDB).


def _duck_price(base: str, mile: str, minute: str) -> str:
    d = "CAST(CAST(distance_miles AS VARCHAR) AS DECIMAL(27,15))"
    m = "CAST(duration_minutes AS DECIMAL(19,0))"
    s = "CAST(CAST(surge_multiplier AS VARCHAR) AS DECIMAL(17,13))"
    tip = "CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(27,15))"
    df = f"round({d} * CAST({mile} AS DECIMAL(11,6)), 2)"
    tf = f"round({m} * CAST({minute} AS DECIMAL(11,6)), 2)"
    sub = f"round(CAST({df} + {tf} + CAST({base} AS DECIMAL(11,6)) AS DECIMAL(20,6)) * {s}, 2)"
    tot = f"round({sub} + {tip}, 2)"
    return (
        f"CAST({df} AS DOUBLE) AS distance_fare, CAST({tf} AS DOUBLE) AS time_fare, "
        f"CAST({sub} AS DOUBLE) AS subtotal, CAST({tot} AS DOUBLE) AS total_fare"
    )


REPRICE_STANDARD_RATES_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL})
SELECT ride_id, {_duck_price("2.50", "1.75", "0.35")} FROM f
"""

REPRICE_BY_VEHICLE_TYPE_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL})
SELECT ride_id, f.vehicle_type_id, {_duck_price("v.base_rate", "v.per_mile", "v.per_minute")}
FROM f LEFT JOIN map_vehicle_types v ON f.vehicle_type_id = v.vehicle_type_id
"""

FARE_DISCREPANCIES_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL}), e AS ({REPRICE_STANDARD_RATES_SQL}),
pairs AS (
  SELECT f.ride_id, x.field, x.ingested, x.expected FROM f JOIN e ON f.ride_id = e.ride_id,
  LATERAL (VALUES ('distance_fare', f.distance_fare, e.distance_fare), ('time_fare', f.time_fare, e.time_fare),
                  ('subtotal', f.subtotal, e.subtotal), ('total_fare', f.total_fare, e.total_fare)) x(field, ingested, expected)
)
SELECT ride_id, field, ingested, expected, ingested - expected AS difference FROM pairs
WHERE ingested IS NOT NULL AND expected IS NOT NULL AND abs(ingested - expected) >= 0.005
"""

RATE_CARD_REVENUE_GAP_SQL = f"""
WITH s AS ({REPRICE_STANDARD_RATES_SQL}), c AS ({REPRICE_BY_VEHICLE_TYPE_SQL})
SELECT c.vehicle_type_id, count(s.total_fare + c.total_fare) AS rides,
       sum(s.total_fare) FILTER (WHERE c.total_fare IS NOT NULL) AS standard_total,
       sum(c.total_fare) FILTER (WHERE s.total_fare IS NOT NULL) AS rate_card_total,
       rate_card_total - standard_total AS gap
FROM s JOIN c ON s.ride_id = c.ride_id
WHERE c.vehicle_type_id IN (SELECT vehicle_type_id FROM map_vehicle_types)
GROUP BY c.vehicle_type_id
"""

TRIP_TIMELINE_CHECK_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL})
SELECT ride_id, pickup_timestamp + duration_minutes * INTERVAL 1 MINUTE AS expected_dropoff,
       dropoff_timestamp = pickup_timestamp + duration_minutes * INTERVAL 1 MINUTE AS dropoff_ok,
       (epoch_us(pickup_timestamp) - epoch_us(booking_timestamp)) / 60e6 AS lead_minutes,
       (epoch_us(pickup_timestamp) - epoch_us(booking_timestamp)) / 60e6 BETWEEN 1 AND 10 AS lead_ok
FROM f
"""

ENCODE_LOOKUP_LABELS_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrival, source = 'live',
      "partition" NULLS FIRST, "offset" NULLS FIRST) AS rn FROM w WHERE ride_id IS NOT NULL) WHERE rn = 1),
rs AS (SELECT ride_status AS l, min(ride_status_id) AS i FROM map_ride_statuses GROUP BY 1),
pm AS (SELECT payment_method AS l, min(payment_method_id) AS i FROM map_payment_methods GROUP BY 1),
vm AS (SELECT vehicle_make AS l, min(vehicle_make_id) AS i FROM map_vehicle_makes GROUP BY 1),
vt AS (SELECT vehicle_type AS l, min(vehicle_type_id) AS i FROM map_vehicle_types GROUP BY 1),
cr AS (SELECT cancellation_reason AS l, min(cancellation_reason_id) AS i FROM map_cancellation_reasons GROUP BY 1)
SELECT f.ride_id, rs.i AS ride_status_id, pm.i AS payment_method_id, vm.i AS vehicle_make_id,
       vt.i AS vehicle_type_id, cr.i AS cancellation_reason_id
FROM f LEFT JOIN rs ON f.ride_status = rs.l LEFT JOIN pm ON f.payment_method = pm.l
LEFT JOIN vm ON f.vehicle_make = vm.l LEFT JOIN vt ON f.vehicle_type = vt.l
LEFT JOIN cr ON f.cancellation_reason IS NOT DISTINCT FROM cr.l
"""

CLEAN_RIDE_TEXT_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL})
SELECT ride_id, replace(pickup_address, chr(10), ', ') AS pickup_address,
       replace(dropoff_address, chr(10), ', ') AS dropoff_address,
       upper(substring(vehicle_model, 1, 1)) || lower(substring(vehicle_model, 2)) AS vehicle_model
FROM f
"""

PASSENGER_EMAIL_CHECK_SQL = f"""
WITH p AS ({DIM_PASSENGERS_SQL})
SELECT passenger_id, passenger_email,
       coalesce(regexp_full_match(passenger_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}\\n?'), false) AS email_valid
FROM p
"""

RIDE_PAYMENT_LOOKUP_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL})
SELECT s.ride_id, s.payment_method_id, p.payment_method, p.is_card, p.requires_auth
FROM s LEFT JOIN map_payment_methods p ON s.payment_method_id = p.payment_method_id
"""

RIDE_CITY_ROLES_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL})
SELECT s.ride_id, s.pickup_city_id, pc.city AS pickup_city_name, pc.region AS pickup_region,
       s.dropoff_city_id, dc.city AS dropoff_city_name, dc.region AS dropoff_region
FROM s LEFT JOIN map_cities pc ON s.pickup_city_id = pc.city_id LEFT JOIN map_cities dc ON s.dropoff_city_id = dc.city_id
"""

WIDE_TABLE_FILTERED_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL})
SELECT ride_id, pickup_city_id, pickup_region, ride_status_id, is_completed, total_fare FROM w
WHERE is_completed = true AND pickup_region = 'Coastal'
"""

PUBLISH_RIDE_MESSAGES_SOURCE_SQL = CURRENT_STATE_SQL
