"""The gold model: the wide table, five dimensions and the ride fact.

Batch definitions of each gold table, shared with the incremental jobs in
``fareway.streaming``.  First-seen tables take, per key, the first row in
arrival order; the location dimension is a type 2 history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.timeparts import month_start, utc_date
from fareway.operators.joins import lookup_join, read_spec, wide_table
from fareway.operators.scd import pick_by_key, scd2, valid_rows
from fareway.plans.staging import (
    FIRST_ROWS_SQL, STAGE_RIDES_SQL, RideTables, first_arrival_order, first_rows_frame, stage_rides_frame,
)

PASSENGER_COLUMNS = ["passenger_id", "passenger_name", "passenger_email", "passenger_phone"]
DRIVER_COLUMNS = ["driver_id", "driver_name", "driver_rating", "driver_phone", "driver_license"]
PAYMENT_COLUMNS = ["payment_method_id", "payment_method", "is_card", "requires_auth"]
BOOKING_COLUMNS = [
    "ride_id",
    "confirmation_number",
    "dropoff_location_id",
    "ride_status_id",
    "dropoff_city_id",
    "cancellation_reason_id",
    "dropoff_address",
    "dropoff_latitude",
    "dropoff_longitude",
    "booking_timestamp",
    "dropoff_timestamp",
    "pickup_address",
    "pickup_latitude",
    "pickup_longitude",
]
FACT_COLUMNS = [
    "ride_id",
    "distance_miles",
    "duration_minutes",
    "base_fare",
    "distance_fare",
    "time_fare",
    "surge_multiplier",
    "total_fare",
    "tip_amount",
    "rating",
    "base_rate",
    "per_mile",
    "per_minute",
]
LOCATION_KEY = "pickup_city_id"
LOCATION_SEQUENCE = "pickup_city_updated_at"
LOCATION_ATTRIBUTES = ["pickup_city_name", "pickup_state", "pickup_region"]


def build_wide_table(t: RideTables, base: DataFrame | None = None, extra_where: list[str] | None = None) -> DataFrame:
    """Staged rides enriched by every lookup of the stored join specification."""
    spec = read_spec(t.table("join_spec"))
    return wide_table(t.staged if base is None else base, spec, t.lookups, extra_where or [])


def first_seen(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per non-null key, ``columns`` from its first row in arrival order."""
    return pick_by_key(valid_rows(rows, [key]), [key], columns, first_arrival_order(), last=False)


def dim_passengers_frame(staged: DataFrame) -> DataFrame:
    return first_seen(staged, "passenger_id", PASSENGER_COLUMNS)


def dim_drivers_frame(staged: DataFrame) -> DataFrame:
    return first_seen(staged, "driver_id", DRIVER_COLUMNS)


def dim_payments_frame(wide: DataFrame) -> DataFrame:
    return first_seen(wide, "payment_method_id", PAYMENT_COLUMNS)


def dim_booking_frame(staged: DataFrame) -> DataFrame:
    return first_seen(staged, "ride_id", BOOKING_COLUMNS)


def fact_rides_frame(wide: DataFrame) -> DataFrame:
    return first_seen(wide, "ride_id", FACT_COLUMNS)


def dim_location_frame(wide: DataFrame) -> DataFrame:
    """Type 2 history of pickup cities as the wide table saw them."""
    versions = wide.select(LOCATION_KEY, LOCATION_SEQUENCE, *LOCATION_ATTRIBUTES).distinct()
    return scd2(versions, [LOCATION_KEY], LOCATION_SEQUENCE, LOCATION_ATTRIBUTES)


def dim_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passenger dimension, type 1, contact details as first seen."""
    return dim_passengers_frame(RideTables(spark, root).staged)


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Driver dimension, type 1, as first seen."""
    return dim_drivers_frame(RideTables(spark, root).staged)


def dim_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods used by at least one staged ride, with lookup attributes."""
    return dim_payments_frame(build_wide_table(RideTables(spark, root)))


def dim_booking(spark: SparkSession, root: str) -> DataFrame:
    """Booking dimension: one row per ride as first seen."""
    return dim_booking_frame(RideTables(spark, root).staged)


def fact_rides(spark: SparkSession, root: str) -> DataFrame:
    """Ride fact: measures as first seen, with the vehicle type's rates."""
    return fact_rides_frame(build_wide_table(RideTables(spark, root)))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Pickup-city dimension, type 2, over the versions the wide table saw."""
    return dim_location_frame(build_wide_table(RideTables(spark, root)))


def with_city_revision(rides: DataFrame, revisions: DataFrame, how: str = "left") -> DataFrame:
    """``rides`` with ``_v``, the city revision each saw: loaded by its arrival, newest in effect.

    For each city, revisions sorted by load time give intervals during which
    one version is the one in effect (the greatest ``updated_at`` loaded so
    far, ties to the greatest ``loaded_at`` then text).  Rides are matched to
    their interval by city and arrival time.  The interval table is as small
    as the revision log, so Catalyst broadcasts it when its size allows, and
    the busiest city's rides never meet in one task.
    """
    cand = F.struct("updated_at", "loaded_at", "city", "state", "region")
    per_load = revisions.groupBy("city_id", "loaded_at").agg(F.max(cand).alias("_v"))
    by_load = Window.partitionBy("city_id").orderBy("loaded_at")
    intervals = per_load.select(
        "city_id",
        F.col("loaded_at").alias("_lo"),
        F.lead("loaded_at").over(by_load).alias("_hi"),
        F.max("_v").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_v"),
    )
    cond = (
        (rides["pickup_city_id"] == intervals["city_id"])
        & (rides["arrival"] >= intervals["_lo"])
        & (intervals["_hi"].isNull() | (rides["arrival"] < intervals["_hi"]))
    )
    return rides.join(intervals, cond, how).drop("city_id", "_lo", "_hi")


def city_versions_seen(rides: DataFrame, revisions: DataFrame) -> DataFrame:
    """The distinct city revisions that rides saw, an aggregation that combines map-side."""
    keyed = rides.where(F.col("pickup_city_id").isNotNull()).select("pickup_city_id", "arrival")
    return with_city_revision(keyed, revisions, "inner").select("pickup_city_id", "_v").distinct().select(
        "pickup_city_id",
        F.col("_v.city").alias("pickup_city_name"),
        F.col("_v.state").alias("pickup_state"),
        F.col("_v.region").alias("pickup_region"),
        F.col("_v.updated_at").alias("updated_at"),
    )


def dim_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Pickup-city type 2 history where each ride sees the lookup loaded when it arrived."""
    t = RideTables(spark, root)
    return location_history_frame(t.staged, t.table("city_revisions"))


def location_history_frame(rides: DataFrame, revisions: DataFrame) -> DataFrame:
    """Type 2 history of the city revisions that rides saw."""
    return scd2(city_versions_seen(rides, revisions), [LOCATION_KEY], "updated_at", LOCATION_ATTRIBUTES)


FACT_KEYS = ["passenger_id", "driver_id", "payment_method_id", "pickup_city_id", "booking_timestamp"]


def fact_rides_keyed_frame(staged: DataFrame, vehicle_types: DataFrame, revisions: DataFrame) -> DataFrame:
    """The ride fact with the keys that join it to every dimension.

    Keys are those of the ride's first row.  ``pickup_city_valid_from`` names
    the city version of :func:`dim_location_history` that holds the revision
    this row saw; it is null for a city without any revision by then.
    """
    measures = [c for c in FACT_COLUMNS if c not in ("ride_id", "base_rate", "per_mile", "per_minute")]
    first = first_rows_frame(staged, [*FACT_KEYS, *measures, "vehicle_type_id", "arrival"])
    first = lookup_join(first, vehicle_types, "vehicle_type_id", "vehicle_type_id", ["base_rate", "per_mile", "per_minute"])
    seen = with_city_revision(first, revisions)
    return with_city_version(seen, location_history_frame(staged, revisions), F.col("_v.updated_at"))


def with_city_version(rides: DataFrame, history: DataFrame, revised_at: Column) -> DataFrame:
    """The keyed fact's columns, with the start of the city version in ``history`` that holds ``revised_at``."""
    versions = history.select(
        F.col(LOCATION_KEY).alias("_city"), F.col("valid_from").alias("pickup_city_valid_from"), "valid_to"
    )
    holds = (
        (F.col(LOCATION_KEY) == F.col("_city"))
        & (revised_at >= F.col("pickup_city_valid_from"))
        & (F.col("valid_to").isNull() | (revised_at < F.col("valid_to")))
    )
    return rides.join(versions, holds, "left").select(
        "ride_id", *FACT_KEYS[:-1], "pickup_city_valid_from", "booking_timestamp", *FACT_COLUMNS[1:]
    )


def fact_rides_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Ride fact with passenger, driver, payment and pickup-city version keys."""
    t = RideTables(spark, root)
    fields = [*FACT_COLUMNS, *FACT_KEYS, "vehicle_type_id"]
    staged = stage_rides_frame(t.messages, t.backfill, names=fields)
    return fact_rides_keyed_frame(staged, t.table("map_vehicle_types"), t.table("city_revisions"))


# Expected-result SQL for the gold tables (DuckDB).

WIDE_TABLE_SQL = f"""
WITH staged AS ({STAGE_RIDES_SQL})
SELECT base.*, r.cancellation_reason,
       pc.city AS pickup_city_name, pc.state AS pickup_state, pc.region AS pickup_region,
       pc.updated_at AS pickup_city_updated_at,
       dc.city AS dropoff_city_name, dc.state AS dropoff_state, dc.region AS dropoff_region,
       dc.updated_at AS dropoff_city_updated_at,
       pm.payment_method, pm.is_card, pm.requires_auth, rs.ride_status, rs.is_completed,
       vm.vehicle_make, vt.vehicle_type, vt.description, vt.base_rate, vt.per_mile, vt.per_minute
FROM staged base
LEFT JOIN map_cancellation_reasons r ON base.cancellation_reason_id = r.cancellation_reason_id
LEFT JOIN map_cities pc ON base.pickup_city_id = pc.city_id
LEFT JOIN map_cities dc ON base.dropoff_city_id = dc.city_id
LEFT JOIN map_payment_methods pm ON base.payment_method_id = pm.payment_method_id
LEFT JOIN map_ride_statuses rs ON base.ride_status_id = rs.ride_status_id
LEFT JOIN map_vehicle_makes vm ON base.vehicle_make_id = vm.vehicle_make_id
LEFT JOIN map_vehicle_types vt ON base.vehicle_type_id = vt.vehicle_type_id
"""

_ORDER = "arrival, source = 'live', \"partition\" NULLS FIRST, \"offset\" NULLS FIRST, ride_id"


def _first_seen_sql(source_sql: str, key: str, columns: list[str]) -> str:
    return f"""
WITH src AS ({source_sql}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_ORDER}) AS rn FROM src WHERE {key} IS NOT NULL)
SELECT {", ".join(columns)} FROM ranked WHERE rn = 1
"""


DIM_PASSENGERS_SQL = _first_seen_sql(STAGE_RIDES_SQL, "passenger_id", PASSENGER_COLUMNS)
DIM_DRIVERS_SQL = _first_seen_sql(STAGE_RIDES_SQL, "driver_id", DRIVER_COLUMNS)
DIM_BOOKING_SQL = _first_seen_sql(STAGE_RIDES_SQL, "ride_id", BOOKING_COLUMNS)
DIM_PAYMENTS_SQL = _first_seen_sql(WIDE_TABLE_SQL, "payment_method_id", PAYMENT_COLUMNS)
FACT_RIDES_SQL = _first_seen_sql(WIDE_TABLE_SQL, "ride_id", FACT_COLUMNS)


def nulls_low(cols: list[str]) -> str:
    """A DuckDB sort tuple over ``cols`` in which nulls rank lowest."""
    return "(" + ", ".join(f"{c} IS NOT NULL, {c}" for c in cols) + ")"


def scd2_sql(source_sql: str, key: str, seq: str, attrs: list[str], out_attrs: list[str] | None = None) -> str:
    """DuckDB SQL of a type 2 history (the rule of :func:`fareway.operators.scd.scd2`)."""
    out_attrs = out_attrs or attrs
    a = ", ".join(attrs)
    picked = ", ".join(f"arg_max_null({x}, {nulls_low(attrs)}) AS {x}" for x in attrs)
    changed = " OR ".join(f"{x} IS DISTINCT FROM lag({x}) OVER w" for x in attrs)
    outs = ", ".join(f"{x} AS {o}" for x, o in zip(attrs, out_attrs))
    return f"""
WITH src AS ({source_sql}),
per_seq AS (
  SELECT {key}, {seq}, {picked} FROM (SELECT DISTINCT {key}, {seq}, {a} FROM src
    WHERE {key} IS NOT NULL AND {seq} IS NOT NULL) GROUP BY {key}, {seq}
),
flagged AS (
  SELECT *, (lag({seq}) OVER w IS NULL) OR {changed} AS opens FROM per_seq
  WINDOW w AS (PARTITION BY {key} ORDER BY {seq})
),
versions AS (SELECT * FROM flagged WHERE opens)
SELECT {key}, {outs}, {seq} AS valid_from, lead({seq}) OVER (PARTITION BY {key} ORDER BY {seq}) AS valid_to,
       lead({seq}) OVER (PARTITION BY {key} ORDER BY {seq}) IS NULL AS is_current
FROM versions
"""


DIM_LOCATION_SQL = scd2_sql(WIDE_TABLE_SQL, LOCATION_KEY, LOCATION_SEQUENCE, LOCATION_ATTRIBUTES)

DIM_LOCATION_HISTORY_SQL = scd2_sql(
    f"""
WITH staged AS ({STAGE_RIDES_SQL}),
seen AS (
  SELECT s.pickup_city_id, arg_max_null(struct_pack(updated_at := c.updated_at, loaded_at := c.loaded_at,
         city := c.city, state := c.state, region := c.region),
         {nulls_low(["c.updated_at", "c.loaded_at", "c.city", "c.state", "c.region"])}) AS v
  FROM staged s JOIN city_revisions c ON s.pickup_city_id = c.city_id AND c.loaded_at <= s.arrival
  GROUP BY s.pickup_city_id, s.arrival
)
SELECT DISTINCT pickup_city_id, v.city AS pickup_city_name, v.state AS pickup_state, v.region AS pickup_region,
       v.updated_at AS updated_at FROM seen
""",
    LOCATION_KEY,
    "updated_at",
    LOCATION_ATTRIBUTES,
)

FACT_RIDES_KEYED_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL}),
history AS ({DIM_LOCATION_HISTORY_SQL}),
seen AS (
  SELECT f.ride_id, max(c.updated_at) AS updated_at
  FROM f JOIN city_revisions c ON f.pickup_city_id = c.city_id AND c.loaded_at <= f.arrival GROUP BY f.ride_id
)
SELECT f.ride_id, {", ".join(f"f.{c}" for c in [*FACT_KEYS, *FACT_COLUMNS[1:-3]])},
       vt.base_rate, vt.per_mile, vt.per_minute,
       (SELECT max(h.valid_from) FROM history h
        WHERE h.pickup_city_id = f.pickup_city_id AND h.valid_from <= s.updated_at) AS pickup_city_valid_from
FROM f LEFT JOIN seen s ON f.ride_id = s.ride_id
LEFT JOIN map_vehicle_types vt ON f.vehicle_type_id = vt.vehicle_type_id
"""


_ROLLUP_GROUPS = ["month", "pickup_region", "pickup_state", "pickup_city_name"]
_ROLLUP_LEVELS = ["month", "region", "state", "city"]


def monthly_revenue_frame(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Rides, passengers and revenue per month and city, with subtotals per state, region and month.

    ``fact`` is the keyed ride fact and ``history`` the city versions it
    points to, so a ride counts under the city's details of its time.  Rides
    are first reduced per passenger, which leaves the subtotals little to do.
    """
    versions = history.select(
        F.col(LOCATION_KEY).alias("_city"), F.col("valid_from").alias("_from"), *LOCATION_ATTRIBUTES
    )
    at_version = (F.col("pickup_city_id") == F.col("_city")) & (F.col("pickup_city_valid_from") == F.col("_from"))
    placed = fact.withColumn("month", month_start(utc_date("booking_timestamp"))).join(versions, at_version, "left")
    per_passenger = placed.groupBy(*_ROLLUP_GROUPS, "passenger_id").agg(
        F.count("*").alias("rides"), F.sum("total_fare").alias("revenue")
    )
    sets = [[F.col(c) for c in _ROLLUP_GROUPS[: n + 1]] for n in range(len(_ROLLUP_GROUPS))]
    totals = per_passenger.groupingSets(sets, *_ROLLUP_GROUPS).agg(
        F.grouping_id().alias("_left_out"),
        F.sum("rides").alias("rides"),
        F.countDistinct("passenger_id").alias("passengers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    # The id has a bit for each group column that a subtotal leaves out, the last column's lowest.
    names = F.create_map(*[x for n, level in enumerate(_ROLLUP_LEVELS) for x in (F.lit(2 ** (3 - n) - 1), F.lit(level))])
    level = F.element_at(names, F.col("_left_out").cast("int")).alias("level")
    return totals.select(level, *_ROLLUP_GROUPS, "rides", "passengers", "revenue")


def monthly_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rides, passengers and revenue per city with subtotals, from the keyed fact and the city history."""
    t = RideTables(spark, root)
    history = location_history_frame(t.staged_with("pickup_city_id"), t.table("city_revisions"))
    return monthly_revenue_frame(fact_rides_keyed(spark, root), history)


MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH fact AS ({FACT_RIDES_KEYED_SQL}), history AS ({DIM_LOCATION_HISTORY_SQL}),
placed AS (
  SELECT CAST(date_trunc('month', f.booking_timestamp) AS DATE) AS month, h.pickup_region, h.pickup_state,
         h.pickup_city_name, f.passenger_id, f.total_fare
  FROM fact f LEFT JOIN history h ON f.pickup_city_id = h.pickup_city_id AND f.pickup_city_valid_from = h.valid_from
)
SELECT CASE GROUPING(month, pickup_region, pickup_state, pickup_city_name)
         WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'month' END AS level,
       month, pickup_region, pickup_state, pickup_city_name,
       count(*) AS rides, count(DISTINCT passenger_id) AS passengers, coalesce(sum(total_fare), 0) AS revenue
FROM placed
GROUP BY GROUPING SETS ((month, pickup_region, pickup_state, pickup_city_name), (month, pickup_region, pickup_state),
                        (month, pickup_region), (month))
"""
