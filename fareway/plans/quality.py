"""Data-quality and delivery checks on the topic, the backfill and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.payload import (
    decode_payload,
    json_fields,
    parse_ride_payloads,
    quarantine_reason,
    read_timestamp,
    with_json_fields,
)
from fareway.functions.timeparts import bucket_of, seconds_between
from fareway.operators.overlaps import overlapping_pairs
from fareway.operators.relational import ranked_top
from fareway.operators.scd import pick_by_key, scd2
from fareway.plans.model import scd2_sql
from fareway.plans.staging import CURRENT_STATE_SQL, STAGE_RIDES_SQL, RideTables, arrival_order, stage_rides_frame
from fareway.schemas import (
    CANCEL_REASONS,
    LOOKUP_ROLES,
    REASON_NONE,
    RIDE_COLUMNS,
    RIDE_FIELDS,
    STATUS_CANCELLED,
    STATUS_COMPLETED,
    TIMESTAMP_COLUMNS,
)
from fareway.workspace import materialize, new_run_dir
from pyspark.sql import types as T

WATERMARK_DELAY_MICROS = 3 * 60 * 1_000_000


QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "reason"]


def quarantine_frame(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages whose payload is not a usable ride, with the first reason and the columns ``keep``."""
    parsed = with_json_fields(messages, decode_payload("value"), "_fields")
    # The filter stays above the generator, so the reason isn't worked out again for it.
    flagged = parsed.select("*", F.explode_outer(F.array(quarantine_reason("value", F.col("_fields")))).alias("reason"))
    return flagged.select(*QUARANTINE_COLUMNS, *keep).where(F.col("reason").isNotNull())


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages set aside as unusable, with partition, offset, time and reason."""
    return quarantine_frame(RideTables(spark, root).messages)


def field_drift_frame(messages: DataFrame) -> DataFrame:
    """Field names beyond the 43 ride fields ('extra') or absent ('missing').

    Only messages holding one JSON object count; names compare exactly.
    """
    names = F.map_keys(json_fields(decode_payload("value")))
    objects = messages.select(F.explode_outer(F.array(names)).alias("keys")).where("keys is not null")
    ride_names = F.array(*[F.lit(c) for c in RIDE_COLUMNS])
    keys = F.col("keys")
    drift = objects.select(
        F.explode(
            F.concat(
                F.transform(F.array_except(keys, ride_names), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("kind"))),
                F.transform(F.array_except(ride_names, keys), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind"))),
            )
        ).alias("d")
    )
    return drift.groupBy("d.field", "d.kind").agg(F.count(F.lit(1)).alias("messages"))


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    return field_drift_frame(RideTables(spark, root).messages)


def offset_gaps_frame(messages: DataFrame, fail_on_missing: bool = True) -> DataFrame:
    """Per topic partition: counts, offset range, missing offsets and repeats.

    With ``fail_on_missing`` the job fails when a partition lacks offsets.
    """
    per = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    if fail_on_missing:
        missing = F.when(
            missing > 0,
            F.raise_error(F.concat(F.lit("offsets missing in partition "), F.col("partition").cast("string"))),
        ).otherwise(missing)
    return per.select(
        "topic",
        "partition",
        "rows",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        missing.cast("bigint").alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        "first_timestamp",
        "last_timestamp",
    )


def partition_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return offset_gaps_frame(RideTables(spark, root).messages)


def _message_ride_ids(messages: DataFrame) -> DataFrame:
    kept = ["value", "partition", "offset", "timestamp"]
    return parse_ride_payloads(messages.select(decode_payload("value").alias("_text"), *kept), "_text", kept, ["ride_id"])


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rides delivered more than once, telling exact repeats from changed resends."""
    rows = _message_ride_ids(RideTables(spark, root).messages).where(F.col("ride_id").isNotNull())
    per = rows.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        # Payloads are compared by SHA-256 digest: 32 bytes per row cross the
        # shuffle instead of the whole payload; equal bytes give equal digests.
        F.count_distinct(F.sha2("value", 256)).alias("distinct_payloads"),
        F.count_distinct("partition", "offset").alias("distinct_positions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per.where(F.col("deliveries") >= 2)


def first_seen_rides_frame(messages: DataFrame) -> DataFrame:
    """Each ride id once, at its first delivery by (timestamp, partition, offset)."""
    rows = _message_ride_ids(messages).where(F.col("ride_id").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    return pick_by_key(rows, ["ride_id"], ["ride_id", "partition", "offset", "timestamp"], order, False, "deliveries")


def first_seen_rides(spark: SparkSession, root: str) -> DataFrame:
    return first_seen_rides_frame(RideTables(spark, root).messages)


def _all_fields_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in RIDE_COLUMNS])


def backfill_live_overlap_frame(staged: DataFrame) -> DataFrame:
    """Rides staged from both the backfill and the topic, and whether all copies agree."""
    rows = staged.where(F.col("ride_id").isNotNull())
    per = rows.groupBy("ride_id").agg(
        F.count(F.when(F.col("source") == "backfill", 1)).alias("backfill_rows"),
        F.count(F.when(F.col("source") == "live", 1)).alias("live_rows"),
        F.min(_all_fields_struct()).alias("_lo"),
        F.max(_all_fields_struct()).alias("_hi"),
    )
    both = per.where((F.col("backfill_rows") > 0) & (F.col("live_rows") > 0))
    return both.select("ride_id", "backfill_rows", "live_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))


def backfill_live_overlap(spark: SparkSession, root: str) -> DataFrame:
    return backfill_live_overlap_frame(RideTables(spark, root).staged)


def corrected_rides_frame(staged: DataFrame) -> DataFrame:
    """Rides whose staged rows are not all equal on the 43 ride fields."""
    rows = staged.where(F.col("ride_id").isNotNull())
    per = rows.groupBy("ride_id").agg(F.min(_all_fields_struct()).alias("_lo"), F.max(_all_fields_struct()).alias("_hi"))
    return per.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("ride_id")


def lookup_miss_frame(staged: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per lookup role: staged rows, null ids, unmatched ids and distinct unmatched ids."""
    spark = staged.sparkSession
    df = staged.select(*[c for c, _, _ in LOOKUP_ROLES])
    for col, table, key in LOOKUP_ROLES:
        known = lookups[table].select(F.col(key).alias(f"_k_{col}")).distinct().withColumn(f"_m_{col}", F.lit(True))
        df = df.join(known, df[col] == known[f"_k_{col}"], "left").drop(f"_k_{col}")
    per_role = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("role"),
                        F.col(col).alias("id"),
                        F.coalesce(F.col(f"_m_{col}"), F.lit(False)).alias("matched"),
                    )
                    for col, _, _ in LOOKUP_ROLES
                ]
            )
        ).alias("r")
    ).select("r.*")
    unmatched = F.col("id").isNotNull() & ~F.col("matched")
    counts = per_role.groupBy("role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(unmatched, 1)).alias("unmatched_ids"),
        F.count_distinct(F.when(unmatched, F.col("id"))).alias("unmatched_values"),
    )
    roles = spark.createDataFrame([(c,) for c, _, _ in LOOKUP_ROLES], "role string")
    out = roles.join(counts, "role", "left")
    return out.select(
        "role", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "null_ids", "unmatched_ids", "unmatched_values"]]
    )


def lookup_miss_report(spark: SparkSession, root: str) -> DataFrame:
    t = RideTables(spark, root)
    return lookup_miss_frame(t.staged_with(*[c for c, _, _ in LOOKUP_ROLES]), t.lookups)


def late_rows_frame(live: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS, bucket_micros: int = 60_000_000) -> DataFrame:
    """Live rows behind the event-time watermark when they arrive.

    The watermark at a row is the greatest booking time of all earlier rows
    (by broker time, partition, offset) minus the delay.  Exact copies of a
    message are collapsed first (a copy cannot move the watermark past its
    own booking time) and expanded again at the end, so a large group of
    copies costs one row.  The running maximum is computed per time bucket
    of broker time, and each bucket starts from the maximum of all earlier
    buckets, taken from a one-row-per-bucket summary.
    """
    cols = ["partition", "offset", "ride_id", "booking_timestamp", "timestamp"]
    rows = (
        live.where(F.col("booking_timestamp").isNotNull())
        .select("partition", "offset", "ride_id", "booking_timestamp", F.col("arrival").alias("timestamp"))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_bucket", bucket_of("timestamp", bucket_micros))
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("timestamp", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_local", F.max("booking_timestamp").over(in_bucket))
    # Taken from the windowed rows, already partitioned by bucket.
    buckets = rows.groupBy("_bucket").agg(F.max("booking_timestamp").alias("_bmax"), F.count("_local").alias("_n"))
    # One row per bucket: a single ordered window over this summary is small.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_bucket", F.max("_bmax").over(before).alias("_carry"))
    joined = rows.join(buckets, "_bucket", "left")
    peak = F.greatest("_local", "_carry")
    watermark = F.timestamp_micros(F.unix_micros(peak) - F.lit(delay_micros))
    flagged = joined.withColumn("watermark", watermark)
    late = flagged.where(F.col("booking_timestamp") < F.col("watermark"))
    expanded = late.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
    return expanded.select(
        "partition",
        "offset",
        "ride_id",
        "booking_timestamp",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("booking_timestamp")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def late_rides(spark: SparkSession, root: str) -> DataFrame:
    return late_rows_frame(RideTables(spark, root).live_with("ride_id", "booking_timestamp"))


def invalid_timestamps_frame(raw_staged: DataFrame) -> DataFrame:
    """Staged rows (ride times still text) with unreadable ride time text."""
    bad = {c: F.col(c).isNotNull() & read_timestamp(c).isNull() for c in TIMESTAMP_COLUMNS}
    any_bad = bad["booking_timestamp"] | bad["pickup_timestamp"] | bad["dropoff_timestamp"]
    names = F.concat_ws(",", *[F.when(cond, F.lit(c)) for c, cond in bad.items()])
    return raw_staged.where(any_bad).select("ride_id", "source", "partition", "offset", names.alias("bad_columns"))


def invalid_ride_timestamps(spark: SparkSession, root: str) -> DataFrame:
    t = RideTables(spark, root)
    return invalid_timestamps_frame(stage_rides_frame(t.messages, t.backfill, timestamps=False))


def status_conflicts_frame(current: DataFrame) -> DataFrame:
    """Rides whose status and cancellation reason disagree."""
    status, reason = F.col("ride_status_id"), F.col("cancellation_reason_id")
    completed_bad = (status == STATUS_COMPLETED) & (reason.isNull() | (reason != REASON_NONE))
    cancelled_bad = (status == STATUS_CANCELLED) & (reason.isNull() | ~reason.isin(*CANCEL_REASONS))
    return current.where(completed_bad | cancelled_bad).select("ride_id", "ride_status_id", "cancellation_reason_id")


def status_reason_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return status_conflicts_frame(RideTables(spark, root).current("ride_status_id", "cancellation_reason_id"))


def ride_preview(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` staged rows by booking time, numbered from 1."""
    staged = RideTables(spark, root).staged_with("ride_id", "booking_timestamp", "pickup_city_id", "total_fare")
    order = [
        F.col("booking_timestamp").asc_nulls_first(),
        F.col("ride_id").asc_nulls_first(),
        F.col("source").asc(),
        F.col("partition").asc_nulls_first(),
        F.col("offset").asc_nulls_first(),
    ]
    cols = ["ride_id", "booking_timestamp", "pickup_city_id", "total_fare", "source", "partition", "offset"]
    return ranked_top(staged.select(*cols), n, order, rank_col="position")


def passengers_latest_frame(staged: DataFrame) -> DataFrame:
    """Latest contact details per passenger by booking time, then arrival."""
    rows = staged.where(F.col("passenger_id").isNotNull() & F.col("booking_timestamp").isNotNull())
    order = F.struct(F.col("booking_timestamp"), arrival_order())
    cols = ["passenger_id", "passenger_name", "passenger_email", "passenger_phone", "booking_timestamp"]
    return pick_by_key(rows, ["passenger_id"], cols, order, last=True).withColumnRenamed("booking_timestamp", "last_booking")


def passengers_latest(spark: SparkSession, root: str) -> DataFrame:
    return passengers_latest_frame(RideTables(spark, root).staged)


def passenger_contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of passenger name, email and phone by booking time."""
    staged = RideTables(spark, root).staged
    return scd2(staged, ["passenger_id"], "booking_timestamp", ["passenger_name", "passenger_email", "passenger_phone"])


def driver_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of driver rating and phone by booking time."""
    staged = RideTables(spark, root).staged
    return scd2(staged, ["driver_id"], "booking_timestamp", ["driver_rating", "driver_phone"])


# Expected-result SQL (DuckDB).

_LIVE_TYPED_SQL = f"SELECT * FROM ({STAGE_RIDES_SQL}) WHERE source = 'live'"

DUPLICATE_DELIVERIES_SQL = f"""
WITH m AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              AND json_type(decode(value), '$.ride_id') = 'VARCHAR'
         THEN json_extract_string(decode(value), '$.ride_id') END AS ride_id,
         value, "partition", "offset", "timestamp"
  FROM ride_messages
)
SELECT ride_id, count(*) AS deliveries, count(DISTINCT value) AS distinct_payloads,
       count(DISTINCT ("partition", "offset")) AS distinct_positions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM m WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) >= 2
"""

FIRST_SEEN_RIDES_SQL = f"""
WITH s AS ({_LIVE_TYPED_SQL})
SELECT ride_id, arg_min_null("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min_null("offset", ("timestamp", "partition", "offset")) AS "offset",
       min(arrival) AS "timestamp", count(*) AS deliveries
FROM (SELECT *, arrival AS "timestamp" FROM s) WHERE ride_id IS NOT NULL GROUP BY ride_id
"""

PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ride_messages GROUP BY ALL
"""

BACKFILL_LIVE_OVERLAP_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL})
SELECT ride_id, count(*) FILTER (WHERE source = 'backfill') AS backfill_rows,
       count(*) FILTER (WHERE source = 'live') AS live_rows,
       count(DISTINCT ({", ".join(RIDE_COLUMNS)})) = 1 AS same_content
FROM s WHERE ride_id IS NOT NULL GROUP BY ride_id
HAVING count(*) FILTER (WHERE source = 'backfill') > 0 AND count(*) FILTER (WHERE source = 'live') > 0
"""

STATUS_REASON_CONFLICTS_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT ride_id, ride_status_id, cancellation_reason_id FROM cs
WHERE (ride_status_id = 1 AND (cancellation_reason_id IS NULL OR cancellation_reason_id <> 4))
   OR (ride_status_id = 2 AND (cancellation_reason_id IS NULL OR cancellation_reason_id NOT IN (1, 2, 3)))
"""

RIDE_PREVIEW_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL})
SELECT CAST(row_number() OVER (ORDER BY booking_timestamp NULLS FIRST, ride_id NULLS FIRST, source,
       "partition" NULLS FIRST, "offset" NULLS FIRST) AS INTEGER) AS position,
       ride_id, booking_timestamp, pickup_city_id, total_fare, source, "partition", "offset"
FROM s QUALIFY position <= 100
"""

PASSENGERS_LATEST_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY booking_timestamp DESC, arrival DESC,
        source = 'live' DESC, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST, ride_id DESC) AS rn
  FROM s WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL
)
SELECT passenger_id, passenger_name, passenger_email, passenger_phone, booking_timestamp AS last_booking
FROM r WHERE rn = 1
"""

PASSENGER_CONTACT_HISTORY_SQL = scd2_sql(
    STAGE_RIDES_SQL, "passenger_id", "booking_timestamp", ["passenger_name", "passenger_email", "passenger_phone"]
)
DRIVER_RATING_HISTORY_SQL = scd2_sql(STAGE_RIDES_SQL, "driver_id", "booking_timestamp", ["driver_rating", "driver_phone"])

LATE_RIDES_SQL = f"""
WITH s AS (SELECT * FROM ({_LIVE_TYPED_SQL}) WHERE booking_timestamp IS NOT NULL),
w AS (
  SELECT *, max(booking_timestamp) OVER (ORDER BY arrival, "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 MINUTE AS watermark
  FROM s
)
SELECT "partition", "offset", ride_id, booking_timestamp, watermark,
       (epoch_us(watermark) - epoch_us(booking_timestamp)) / 1e6 AS lateness_seconds
FROM w WHERE booking_timestamp < watermark
"""

_TS_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _duck_bad(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, '{_TS_PATTERN}') "
        f"AND TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))"
    )


def _invalid_ts_sql() -> str:
    raw = STAGE_RIDES_SQL
    for c in TIMESTAMP_COLUMNS:
        raw = raw.replace(
            f"CASE WHEN regexp_full_match({c}, '{_TS_PATTERN}') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END AS {c}",
            c,
        )
    names = ", ".join(f"CASE WHEN {_duck_bad(c)} THEN '{c}' END" for c in TIMESTAMP_COLUMNS)
    cond = " OR ".join(_duck_bad(c) for c in TIMESTAMP_COLUMNS)
    return f"""
WITH s AS ({raw})
SELECT ride_id, source, "partition", "offset", concat_ws(',', {names}) AS bad_columns FROM s WHERE {cond}
"""


INVALID_RIDE_TIMESTAMPS_SQL = _invalid_ts_sql()


def _duck_fits(name: str, dtype: str) -> str:
    jt = f"json_type(txt, '$.{name}')"
    allowed = {"bigint": "'BIGINT', 'UBIGINT'", "double": "'BIGINT', 'UBIGINT', 'DOUBLE'"}.get(dtype, "'VARCHAR'")
    return f"({jt} IS NULL OR {jt} IN ('NULL', {allowed}))"


def _quarantine_sql() -> str:
    missing = " OR ".join(f"json_type(txt, '$.{n}') IS NULL" for n, _ in RIDE_FIELDS)
    wrong = " OR ".join(f"NOT {_duck_fits(n, t.simpleString())}" for n, t in RIDE_FIELDS)
    return f"""
WITH m AS (SELECT "partition", "offset", "timestamp", value, decode(value) AS txt FROM ride_messages),
r AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN value IS NULL THEN 'null'
         WHEN regexp_full_match(txt, '\\s*') THEN 'empty'
         WHEN NOT json_valid(txt) THEN 'malformed'
         WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
         WHEN {missing} THEN 'missing_field'
         WHEN {wrong} THEN 'wrong_type'
    END AS reason
  FROM m
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


PAYLOAD_QUARANTINE_SQL = _quarantine_sql()

PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH m AS (SELECT decode(value) AS txt FROM ride_messages),
o AS (SELECT list_distinct(json_keys(txt)) AS keys FROM m WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
names AS (SELECT unnest([{", ".join(repr(c) for c in RIDE_COLUMNS)}]) AS field),
extra AS (SELECT k AS field, 'extra' AS kind FROM (SELECT unnest(keys) AS k FROM o)
          WHERE k NOT IN (SELECT field FROM names)),
missing AS (SELECT n.field, 'missing' AS kind FROM o, names n WHERE NOT list_contains(o.keys, n.field))
SELECT field, kind, count(*) AS messages FROM (SELECT * FROM extra UNION ALL SELECT * FROM missing) GROUP BY ALL
"""


def _lookup_miss_sql() -> str:
    parts = []
    for col, table, key in LOOKUP_ROLES:
        parts.append(
            f"""SELECT '{col}' AS role, count(*) AS rows, count(*) FILTER (WHERE {col} IS NULL) AS null_ids,
       count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) AS unmatched_ids,
       count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) AS unmatched_values
FROM s"""
        )
    return f"WITH s AS ({STAGE_RIDES_SQL})\n" + "\nUNION ALL\n".join(parts)


LOOKUP_MISS_REPORT_SQL = _lookup_miss_sql()


def vehicle_driver_frame(staged: DataFrame) -> DataFrame:
    """Drivers staged with more than one vehicle, against the rule that a
    driver keeps one: vehicles, distinct rides and the booking time span."""
    rows = staged.where(F.col("vehicle_id").isNotNull() & F.col("driver_id").isNotNull())
    per = rows.groupBy("driver_id").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("ride_id").alias("rides"),
        F.min("booking_timestamp").alias("first_booking"),
        F.max("booking_timestamp").alias("last_booking"),
    )
    return per.where(F.col("vehicles") > 1)


def vehicle_driver_consistency(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_driver_frame(RideTables(spark, root).staged)


VEHICLE_DRIVER_CONSISTENCY_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL})
SELECT driver_id, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT ride_id) AS rides,
       min(booking_timestamp) AS first_booking, max(booking_timestamp) AS last_booking
FROM s WHERE vehicle_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY driver_id HAVING count(DISTINCT vehicle_id) > 1
"""


def double_booked_frame(rides: DataFrame) -> DataFrame:
    """Pairs of trips that one driver seems to have driven at the same time.

    A trip runs from its pickup up to its drop-off; cancelled rides are no trips.
    Such pairs point to shared accounts or wrong times.
    """
    driven = rides.where(~F.col("ride_status_id").eqNullSafe(STATUS_CANCELLED))
    pairs = overlapping_pairs(driven, "driver_id", "ride_id", "pickup_timestamp", "dropoff_timestamp")
    return pairs.select(
        "driver_id",
        F.col("first_id").alias("first_ride_id"),
        F.col("second_id").alias("second_ride_id"),
        "overlap_start",
        (seconds_between("overlap_end", "overlap_start") / 60).alias("overlap_minutes"),
    )


def double_booked_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping trips of one driver in the rides' current state."""
    rides = RideTables(spark, root).current("driver_id", "pickup_timestamp", "dropoff_timestamp", "ride_status_id")
    # Both sides of the pairing read the reduced rides, so they are reduced once.
    return double_booked_frame(materialize(rides, new_run_dir(spark, "driven-trips")))


DOUBLE_BOOKED_DRIVERS_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
t AS (SELECT driver_id, ride_id, pickup_timestamp AS s, dropoff_timestamp AS e FROM cs
      WHERE driver_id IS NOT NULL AND dropoff_timestamp > pickup_timestamp AND ride_status_id IS DISTINCT FROM 2)
SELECT a.driver_id, a.ride_id AS first_ride_id, b.ride_id AS second_ride_id, b.s AS overlap_start,
       date_diff('microsecond', b.s, least(a.e, b.e)) / 60000000.0 AS overlap_minutes
FROM t a JOIN t b ON a.driver_id = b.driver_id AND (a.s < b.s OR (a.s = b.s AND a.ride_id < b.ride_id)) AND b.s < a.e
"""
