"""Business reports over the current state of every ride.

Each report is one or two hash aggregations with map-side combining, so a
hot key (the busiest passenger or city) is reduced on every executor before
anything is shuffled.  Lookup labels are joined after aggregating, onto a
few rows.  Top-k reports keep each partition's first k rows and merge only
those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.timeparts import iso_weekday, month_start, seconds_between, utc_date, utc_hour
from fareway.operators.joins import lookup_join
from fareway.functions.pricing import exact_amount, exact_sum
from fareway.operators.relational import ranked_top
from fareway.operators.scd import pick_by_key
from fareway.plans.staging import CURRENT_STATE_SQL, STAGE_RIDES_SQL, RideTables, arrival_order, stage_rides_frame
from fareway.schemas import STATUS_CANCELLED, STATUS_COMPLETED



def _status() -> F.Column:
    return F.col("ride_status_id")


def _fare() -> F.Column:
    return F.col("total_fare")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_or_zero(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def revenue_report(rides: DataFrame, cities: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Rides, completed rides and revenue by pickup region and vehicle type.

    A city listed twice in the lookup counts once, with its greatest region.
    """
    regions = cities.groupBy("city_id").agg(F.max("region").alias("pickup_region"))
    df = lookup_join(rides, regions, "pickup_city_id", "city_id", ["pickup_region"])
    df = lookup_join(df, vehicle_types, "vehicle_type_id", "vehicle_type_id", ["vehicle_type"])
    return df.groupBy("pickup_region", "vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"),
        _count_if(_status() == STATUS_COMPLETED).alias("completed_rides"),
        _sum_or_zero(_fare()).alias("revenue"),
        F.avg(_fare()).alias("avg_fare"),
    )


def revenue_by_region_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Headline report: rides and revenue by pickup region and vehicle type."""
    t = RideTables(spark, root)
    return revenue_report(t.current("pickup_city_id", "vehicle_type_id", "ride_status_id", "total_fare"), t.lookups["map_cities"], t.lookups["map_vehicle_types"])


REVENUE_BY_REGION_VEHICLE_TYPE_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
regions AS (SELECT city_id, max(region) AS pickup_region FROM map_cities GROUP BY city_id)
SELECT r.pickup_region, v.vehicle_type, count(*) AS rides,
       count(*) FILTER (WHERE ride_status_id = 1) AS completed_rides,
       coalesce(sum(total_fare), 0) AS revenue, avg(total_fare) AS avg_fare
FROM cs LEFT JOIN regions r ON cs.pickup_city_id = r.city_id
        LEFT JOIN map_vehicle_types v ON cs.vehicle_type_id = v.vehicle_type_id
GROUP BY ALL
"""


def daily_city_rides(spark: SparkSession, root: str) -> DataFrame:
    """Daily rides, cancellations and revenue per pickup city (UTC days)."""
    rides = RideTables(spark, root).current("pickup_timestamp", "pickup_city_id", "ride_status_id", "total_fare").where(F.col("pickup_timestamp").isNotNull())
    return rides.groupBy(utc_date("pickup_timestamp").alias("day"), "pickup_city_id").agg(
        F.count(F.lit(1)).alias("rides"),
        _count_if(_status() == STATUS_CANCELLED).alias("cancelled"),
        _sum_or_zero(_fare()).alias("revenue"),
    )


DAILY_CITY_RIDES_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT CAST(pickup_timestamp AS DATE) AS day, pickup_city_id, count(*) AS rides,
       count(*) FILTER (WHERE ride_status_id = 2) AS cancelled, coalesce(sum(total_fare), 0) AS revenue
FROM cs WHERE pickup_timestamp IS NOT NULL GROUP BY ALL
"""


def cancellation_by_city_reason(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled rides per pickup city and reason, with the city's share."""
    t = RideTables(spark, root)
    per_pair = t.current("pickup_city_id", "cancellation_reason_id", "ride_status_id").groupBy("pickup_city_id", "cancellation_reason_id").agg(
        F.count(F.lit(1)).alias("_all"),
        _count_if(_status() == STATUS_CANCELLED).alias("cancelled"),
    )
    # The window runs over the aggregated pairs: a few rows per city.
    with_city = per_pair.withColumn("city_rides", F.sum("_all").over(Window.partitionBy("pickup_city_id")))
    cancelled = with_city.where(F.col("cancelled") > 0)
    labelled = lookup_join(
        cancelled, t.lookups["map_cancellation_reasons"], "cancellation_reason_id", "cancellation_reason_id",
        ["cancellation_reason"],
    )
    return labelled.select(
        "pickup_city_id",
        "cancellation_reason_id",
        "cancellation_reason",
        "cancelled",
        "city_rides",
        (F.col("cancelled") / F.col("city_rides")).alias("cancel_share"),
    )


CANCELLATION_BY_CITY_REASON_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
pairs AS (
  SELECT pickup_city_id, cancellation_reason_id, count(*) AS n,
         count(*) FILTER (WHERE ride_status_id = 2) AS cancelled
  FROM cs GROUP BY ALL
), city AS (
  SELECT pickup_city_id, sum(n) AS city_rides FROM pairs GROUP BY ALL
)
SELECT p.pickup_city_id, p.cancellation_reason_id, m.cancellation_reason, p.cancelled,
       c.city_rides, p.cancelled / c.city_rides AS cancel_share
FROM pairs p JOIN city c ON p.pickup_city_id IS NOT DISTINCT FROM c.pickup_city_id
LEFT JOIN map_cancellation_reasons m ON p.cancellation_reason_id = m.cancellation_reason_id
WHERE p.cancelled > 0
"""


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of rides, tips and fares per payment method."""
    t = RideTables(spark, root)
    tip = F.col("tip_amount")
    per_method = t.current("payment_method_id", "tip_amount").groupBy("payment_method_id").agg(
        F.count(F.lit(1)).alias("rides"),
        _sum_or_zero(tip).alias("total_tip"),
        F.avg(tip).alias("avg_tip"),
        _count_if(tip > 0).alias("_tipped"),
    )
    # The share divides by a total over the handful of aggregated rows.
    total = F.sum("rides").over(Window.partitionBy())
    labelled = lookup_join(
        per_method, t.lookups["map_payment_methods"], "payment_method_id", "payment_method_id", ["payment_method"]
    )
    return labelled.select(
        "payment_method_id",
        "payment_method",
        "rides",
        (F.col("rides") / total).alias("ride_share"),
        "total_tip",
        "avg_tip",
        (F.col("_tipped") / F.col("rides")).alias("tipped_share"),
    )


PAYMENT_METHOD_MIX_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
m AS (
  SELECT payment_method_id, count(*) AS rides, coalesce(sum(tip_amount), 0) AS total_tip,
         avg(tip_amount) AS avg_tip, count(*) FILTER (WHERE tip_amount > 0) AS tipped
  FROM cs GROUP BY ALL
)
SELECT m.payment_method_id, p.payment_method, rides, rides / sum(rides) OVER () AS ride_share,
       total_tip, avg_tip, tipped / rides AS tipped_share
FROM m LEFT JOIN map_payment_methods p ON m.payment_method_id = p.payment_method_id
"""


def top_drivers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten drivers with the highest revenue from completed rides."""
    rides = RideTables(spark, root).current("driver_id", "ride_status_id", "total_fare").where(
        (_status() == STATUS_COMPLETED) & F.col("driver_id").isNotNull()
    )
    per_driver = rides.groupBy("driver_id").agg(exact_sum(_fare()).alias("revenue"), F.count(F.lit(1)).alias("rides"))
    top = ranked_top(per_driver, 10, [F.col("revenue").desc_nulls_last(), F.col("driver_id").asc()])
    return top.withColumn("revenue", F.col("revenue").cast("double"))


TOP_DRIVERS_BY_REVENUE_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
d AS (SELECT driver_id, sum(total_fare) AS revenue, count(*) AS rides FROM cs
      WHERE ride_status_id = 1 AND driver_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, driver_id) AS INTEGER) AS rank, driver_id, revenue, rides
FROM d QUALIFY rank <= 10
"""


def top_passengers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The twenty passengers who spent the most, with their ride counts."""
    rides = RideTables(spark, root).current("passenger_id", "total_fare").where(F.col("passenger_id").isNotNull())
    per_passenger = rides.groupBy("passenger_id").agg(exact_sum(_fare()).alias("spend"), F.count(F.lit(1)).alias("rides"))
    top = ranked_top(per_passenger, 20, [F.col("spend").desc_nulls_last(), F.col("passenger_id").asc()])
    return top.withColumn("spend", F.col("spend").cast("double"))


TOP_PASSENGERS_BY_SPEND_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
d AS (SELECT passenger_id, sum(total_fare) AS spend, count(*) AS rides FROM cs
      WHERE passenger_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, passenger_id) AS INTEGER) AS rank, passenger_id, spend, rides
FROM d QUALIFY rank <= 20
"""


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and cancellations by UTC weekday (1 = Monday) and hour."""
    rides = RideTables(spark, root).current("booking_timestamp", "ride_status_id").where(F.col("booking_timestamp").isNotNull())
    return rides.groupBy(
        iso_weekday(utc_date("booking_timestamp")).alias("weekday"), utc_hour("booking_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rides"), _count_if(_status() == STATUS_CANCELLED).alias("cancelled"))


HOURLY_DEMAND_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT CAST(isodow(booking_timestamp) AS INTEGER) AS weekday, CAST(hour(booking_timestamp) AS INTEGER) AS hour,
       count(*) AS rides, count(*) FILTER (WHERE ride_status_id = 2) AS cancelled
FROM cs WHERE booking_timestamp IS NOT NULL GROUP BY ALL
"""


def surge_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average and maximum surge, and share of surged rides, by pickup hour."""
    surge = F.col("surge_multiplier")
    rides = RideTables(spark, root).current("pickup_timestamp", "surge_multiplier").where(F.col("pickup_timestamp").isNotNull() & surge.isNotNull())
    return rides.groupBy(utc_hour("pickup_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(surge).alias("avg_surge"),
        (_count_if(surge > 1.0) / F.count(F.lit(1))).alias("surged_share"),
        F.max(surge).alias("max_surge"),
    )


SURGE_BY_HOUR_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT CAST(hour(pickup_timestamp) AS INTEGER) AS hour, count(*) AS rides, avg(surge_multiplier) AS avg_surge,
       count(*) FILTER (WHERE surge_multiplier > 1.0) / count(*) AS surged_share, max(surge_multiplier) AS max_surge
FROM cs WHERE pickup_timestamp IS NOT NULL AND surge_multiplier IS NOT NULL GROUP BY ALL
"""


def rating_by_vehicle_make(spark: SparkSession, root: str) -> DataFrame:
    """Passenger ratings per vehicle make."""
    t = RideTables(spark, root)
    rating = F.col("rating")
    per_make = t.current("vehicle_make_id", "rating").groupBy("vehicle_make_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(rating).alias("rated_rides"),
        F.avg(rating).alias("avg_rating"),
        _count_if(rating == 5).alias("_five"),
    )
    labelled = lookup_join(
        per_make, t.lookups["map_vehicle_makes"], "vehicle_make_id", "vehicle_make_id", ["vehicle_make"]
    )
    return labelled.select(
        "vehicle_make_id",
        "vehicle_make",
        "rides",
        "rated_rides",
        "avg_rating",
        F.when(F.col("rated_rides") > 0, F.col("_five") / F.col("rated_rides")).alias("five_star_share"),
    )


RATING_BY_VEHICLE_MAKE_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
m AS (SELECT vehicle_make_id, count(*) AS rides, count(rating) AS rated_rides, avg(rating) AS avg_rating,
             count(*) FILTER (WHERE rating = 5) AS five FROM cs GROUP BY ALL)
SELECT m.vehicle_make_id, v.vehicle_make, rides, rated_rides, avg_rating,
       CASE WHEN rated_rides > 0 THEN five / rated_rides END AS five_star_share
FROM m LEFT JOIN map_vehicle_makes v ON m.vehicle_make_id = v.vehicle_make_id
"""


def city_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Rides, average distance and duration per pickup and drop-off city pair."""
    rides = RideTables(spark, root).current("pickup_city_id", "dropoff_city_id", "distance_miles", "duration_minutes")
    pairs = rides.groupBy("pickup_city_id", "dropoff_city_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("distance_miles").alias("avg_distance"),
        F.avg("duration_minutes").alias("avg_duration"),
    )
    return pairs.withColumn("same_city", F.col("pickup_city_id") == F.col("dropoff_city_id"))


CITY_PAIR_FLOWS_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT pickup_city_id, dropoff_city_id, count(*) AS rides, avg(distance_miles) AS avg_distance,
       avg(duration_minutes) AS avg_duration, pickup_city_id = dropoff_city_id AS same_city
FROM cs GROUP BY ALL
"""


def driver_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and UTC day: rides, and minutes, miles and earnings of completed rides."""
    rides = RideTables(spark, root).current("driver_id", "pickup_timestamp", "ride_status_id", "duration_minutes", "distance_miles", "total_fare").where(
        F.col("driver_id").isNotNull() & F.col("pickup_timestamp").isNotNull()
    )
    done = _status() == STATUS_COMPLETED
    return rides.groupBy("driver_id", utc_date("pickup_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        _count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("duration_minutes"))), F.lit(0)).cast("bigint").alias("minutes"),
        _sum_or_zero(F.when(done, F.col("distance_miles"))).alias("miles"),
        _sum_or_zero(F.when(done, _fare())).alias("earnings"),
    )


DRIVER_DAILY_ACTIVITY_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT driver_id, CAST(pickup_timestamp AS DATE) AS day, count(*) AS rides,
       count(*) FILTER (WHERE ride_status_id = 1) AS completed,
       coalesce(sum(duration_minutes) FILTER (WHERE ride_status_id = 1), 0) AS minutes,
       coalesce(sum(distance_miles) FILTER (WHERE ride_status_id = 1), 0) AS miles,
       coalesce(sum(total_fare) FILTER (WHERE ride_status_id = 1), 0) AS earnings
FROM cs WHERE driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL GROUP BY ALL
"""


def passenger_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention of each first-ride month's passengers in later months.

    Rides are first reduced to distinct (passenger, month) pairs, so the
    busiest passenger contributes one row per month to the later steps.
    """
    rides = RideTables(spark, root).current("passenger_id", "booking_timestamp").where(
        F.col("passenger_id").isNotNull() & F.col("booking_timestamp").isNotNull()
    )
    active = rides.select("passenger_id", month_start(utc_date("booking_timestamp")).alias("month")).distinct()
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("passenger_id")))
    per_month = with_cohort.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return per_month.select(
        "cohort",
        "month",
        months.cast("int").alias("months_since"),
        "active",
        size.alias("cohort_size"),
        (F.col("active") / size).alias("retention"),
    )


PASSENGER_MONTHLY_COHORTS_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
a AS (SELECT DISTINCT passenger_id, CAST(date_trunc('month', booking_timestamp) AS DATE) AS month
      FROM cs WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL),
c AS (SELECT passenger_id, min(month) AS cohort FROM a GROUP BY ALL),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort, a.month, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS active, sz.cohort_size, count(*) / sz.cohort_size AS retention
FROM a JOIN c USING (passenger_id) JOIN sz USING (cohort)
GROUP BY c.cohort, a.month, sz.cohort_size
"""


def fare_quantiles_by_vehicle_type(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 fare per vehicle type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with a
    rank error of 1/accuracy and returns values that occur in the data.
    """
    rides = RideTables(spark, root).current("vehicle_type_id", "total_fare").where(_fare().isNotNull())
    q = F.percentile_approx(_fare(), [0.5, 0.9, 0.99], accuracy)
    per_type = rides.groupBy("vehicle_type_id").agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
    return per_type.select(
        "vehicle_type_id",
        "rides",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_daily_passengers_by_city(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct passengers per pickup city and UTC day.

    HyperLogLog++ sketches merge map-side, so a day's busiest city never
    gathers its passenger ids in one place.  The estimate is capped at the
    exact ride count, which bounds the distinct count from above.
    """
    rides = RideTables(spark, root).current("passenger_id", "pickup_timestamp", "pickup_city_id").where(
        F.col("passenger_id").isNotNull() & F.col("pickup_timestamp").isNotNull()
    )
    per_day = rides.groupBy(utc_date("pickup_timestamp").alias("day"), "pickup_city_id").agg(
        F.count(F.lit(1)).alias("rides"), F.approx_count_distinct("passenger_id", rsd).alias("_est")
    )
    return per_day.select("day", "pickup_city_id", "rides", F.least("_est", "rides").alias("passengers"))


APPROX_DAILY_PASSENGERS_EXACT_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL})
SELECT CAST(pickup_timestamp AS DATE) AS day, pickup_city_id, count(*) AS rides,
       count(DISTINCT passenger_id) AS passengers
FROM cs WHERE passenger_id IS NOT NULL AND pickup_timestamp IS NOT NULL GROUP BY ALL
"""


def delivery_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Daily delivery lag of the live topic: seconds from booking to broker append."""
    live = RideTables(spark, root).live_with("booking_timestamp").where(F.col("booking_timestamp").isNotNull())
    lag = seconds_between("arrival", "booking_timestamp")
    per_day = live.select(utc_date("arrival").alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q"),
        F.max("lag").alias("max_lag"),
    )
    return per_day.select("day", "messages", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p99_lag"), "max_lag")


DELIVERY_LAG_EXACT_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL})
SELECT CAST(arrival AS DATE) AS day, (epoch_us(arrival) - epoch_us(booking_timestamp)) / 1e6 AS lag
FROM s WHERE source = 'live' AND booking_timestamp IS NOT NULL
"""



SHIFT_GAP_MINUTES = 30


def driver_shifts_frame(rides: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Per driver, shifts of consecutive rides whose pickups are less than
    ``gap_minutes`` apart: first and last pickup, rides, minutes driven and
    earnings from completed rides.

    A shift opens at a driver's first pickup and wherever the previous pickup
    is ``gap_minutes`` or more earlier; shift numbers are a running count of
    openings.  Both the previous pickup and the running count are computed
    per (driver, time bucket) with a small per-bucket carry, so a busy
    driver is never one task's whole input.
    """
    from fareway.operators.neighbours import with_neighbour, with_running_sum

    rows = rides.where(F.col("driver_id").isNotNull() & F.col("pickup_timestamp").isNotNull())
    per_pickup = rows.groupBy("driver_id", "pickup_timestamp").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).alias("minutes"),
        F.coalesce(F.sum(F.when(_status() == STATUS_COMPLETED, _fare())), F.lit(0.0)).alias("earnings"),
    )
    with_prev = with_neighbour(per_pickup, ["driver_id"], "pickup_timestamp", F.col("pickup_timestamp"), "_prev")
    gap = F.lit(gap_minutes * 60_000_000)
    opens = F.col("_prev").isNull() | ((F.unix_micros("pickup_timestamp") - F.unix_micros("_prev")) >= gap)
    numbered = with_running_sum(
        with_prev.withColumn("_opens", opens.cast("long")), ["driver_id"], "pickup_timestamp", "_opens", "shift_number"
    )
    shifts = numbered.groupBy("driver_id", "shift_number").agg(
        F.min("pickup_timestamp").alias("first_pickup"),
        F.max("pickup_timestamp").alias("last_pickup"),
        F.sum("rides").alias("rides"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("earnings").alias("earnings"),
    )
    return shifts.select(
        "driver_id", F.col("shift_number").cast("int"), "first_pickup", "last_pickup", "rides", "minutes", "earnings"
    )


def driver_shift_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Driver shifts: rides grouped into sessions split by 30-minute gaps."""
    rides = RideTables(spark, root).current(
        "driver_id", "pickup_timestamp", "duration_minutes", "ride_status_id", "total_fare"
    )
    return driver_shifts_frame(rides)


DRIVER_SHIFT_SESSIONS_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
p AS (SELECT driver_id, pickup_timestamp, count(*) AS rides, coalesce(sum(duration_minutes), 0) AS minutes,
             coalesce(sum(total_fare) FILTER (WHERE ride_status_id = 1), 0) AS earnings
      FROM cs WHERE driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL GROUP BY ALL),
o AS (SELECT *, CASE WHEN lag(pickup_timestamp) OVER w IS NULL
                       OR pickup_timestamp - lag(pickup_timestamp) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM p WINDOW w AS (PARTITION BY driver_id ORDER BY pickup_timestamp)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY driver_id ORDER BY pickup_timestamp) AS shift_number FROM o)
SELECT driver_id, CAST(shift_number AS INTEGER) AS shift_number, min(pickup_timestamp) AS first_pickup,
       max(pickup_timestamp) AS last_pickup, sum(rides) AS rides, sum(minutes) AS minutes, sum(earnings) AS earnings
FROM n GROUP BY driver_id, shift_number
"""


def trips_in_progress_frame(rides: DataFrame) -> DataFrame:
    """Per pickup city and day, the most trips under way when one of the day's trips starts.

    Every trip adds one at its pickup and takes one away at its drop-off; the
    running sum over a city's moments is the number under way.
    """
    from fareway.operators.neighbours import with_running_sum

    moments = rides.select(
        F.struct("pickup_city_id").alias("city"),  # a struct, so that rides without a city form a group too
        F.explode(F.array(
            F.struct(F.col("pickup_timestamp").alias("moment"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
            F.struct(F.col("dropoff_timestamp").alias("moment"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
        )).alias("_event"),
    )
    per_moment = moments.groupBy("city", F.col("_event.moment").alias("moment")).agg(
        F.sum("_event.starts").alias("starts"), F.sum("_event.change").alias("change")
    )
    under_way = with_running_sum(per_moment, ["city"], "moment", "change", "trips_now").where("starts > 0")
    return under_way.groupBy(utc_date("moment").alias("day"), "city").agg(
        F.sum("starts").alias("trips"),
        F.max("trips_now").alias("peak"),
        F.min_by("moment", F.struct(-F.col("trips_now"), "moment")).alias("peak_at"),
    ).select("day", "city.pickup_city_id", "trips", "peak", "peak_at")


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """Most trips under way at one moment per pickup city and day, to size the fleet."""
    rides = RideTables(spark, root).current("pickup_city_id", "pickup_timestamp", "dropoff_timestamp", "ride_status_id")
    not_cancelled = F.coalesce(_status() != STATUS_CANCELLED, F.lit(True))
    return trips_in_progress_frame(rides.where(not_cancelled & (F.col("dropoff_timestamp") > F.col("pickup_timestamp"))))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH cs AS ({CURRENT_STATE_SQL}),
t AS (SELECT pickup_city_id, pickup_timestamp AS p, dropoff_timestamp AS d FROM cs
      WHERE d > p AND ride_status_id IS DISTINCT FROM 2),
m AS (SELECT DISTINCT pickup_city_id, p AS moment FROM t),
n AS (SELECT m.pickup_city_id, m.moment, count(*) AS under_way, count(*) FILTER (t.p = m.moment) AS starts
      FROM m JOIN t ON t.pickup_city_id IS NOT DISTINCT FROM m.pickup_city_id AND t.p <= m.moment AND t.d > m.moment
      GROUP BY ALL)
SELECT CAST(moment AS DATE) AS day, pickup_city_id, CAST(sum(starts) AS BIGINT) AS trips, max(under_way) AS peak,
       arg_min(moment, (-under_way, moment)) AS peak_at
FROM n GROUP BY ALL
"""


def revenue_revisions_frame(staged: DataFrame) -> DataFrame:
    """How each day's rides, cancellations and revenue changed from one day's end to the next.

    A ride's last row of every arrival date is compared with the one before
    it; what it takes from one day and adds to another is summed per day and
    date.  Only windows over calendar dates remain: per ride, then per day.
    """
    rows = staged.where(F.col("ride_id").isNotNull()).withColumn("as_of", utc_date("arrival"))
    fields = ["ride_id", "as_of", "pickup_timestamp", "total_fare", "ride_status_id"]
    states = pick_by_key(rows, ["ride_id", "as_of"], fields, arrival_order(), last=True)
    part = F.when(F.col("pickup_timestamp").isNotNull(), F.struct(
        utc_date("pickup_timestamp").alias("day"),
        F.coalesce(exact_amount("total_fare"), F.lit(0)).alias("fare"),
        F.coalesce(_status() == STATUS_CANCELLED, F.lit(False)).cast("int").alias("cancelled"),
    ))
    parts = states.select("ride_id", "as_of", part.alias("now"))
    changes = parts.withColumn("before", F.lag("now").over(Window.partitionBy("ride_id").orderBy("as_of"))).where(
        ~F.col("now").eqNullSafe(F.col("before"))
    )
    moved = changes.select("as_of", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("part")),
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("part")),
    )).alias("_c")).where("_c.part is not null").select("as_of", "_c.sign", "_c.part.*")
    per_date = moved.groupBy("day", "as_of").agg(
        F.sum("sign").alias("rides"),
        F.sum(F.col("sign") * F.col("cancelled")).alias("cancelled"),
        F.sum(F.when(F.col("sign") > 0, F.col("fare")).otherwise(-F.col("fare"))).alias("revenue"),
    )
    by_date = Window.partitionBy("day").orderBy("as_of")
    return per_date.select(
        "day", "as_of", F.row_number().over(by_date).alias("revision"),
        *[F.sum(c).over(by_date).cast(t).alias(c) for c, t in
          [("rides", "bigint"), ("cancelled", "bigint"), ("revenue", "double")]],
    )


def daily_revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Revisions of each day's reported rides and revenue, for closing the books."""
    t = RideTables(spark, root)
    return revenue_revisions_frame(
        stage_rides_frame(t.messages, t.backfill, names=["ride_id", "pickup_timestamp", "total_fare", "ride_status_id"])
    )


DAILY_REVENUE_REVISIONS_SQL = f"""
WITH s AS ({STAGE_RIDES_SQL}),
r AS (SELECT ride_id, CAST(arrival AS DATE) AS as_of, CAST(pickup_timestamp AS DATE) AS day,
             coalesce(total_fare, 0) AS fare, coalesce(ride_status_id = 2, false) AS cancelled,
             row_number() OVER (PARTITION BY ride_id, CAST(arrival AS DATE) ORDER BY arrival DESC, source = 'live' DESC,
                                "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn
      FROM s WHERE ride_id IS NOT NULL),
v AS (SELECT *, lead(as_of) OVER w AS until, lag(day) OVER w AS old_day, lag(fare) OVER w AS old_fare,
             lag(cancelled) OVER w AS old_cancelled
      FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY ride_id ORDER BY as_of)),
changed AS (SELECT * FROM v WHERE day IS DISTINCT FROM old_day
            OR (day IS NOT NULL AND (fare <> old_fare OR cancelled <> old_cancelled))),
c AS (SELECT day, as_of FROM changed WHERE day IS NOT NULL
      UNION SELECT old_day, as_of FROM changed WHERE old_day IS NOT NULL),
f AS (SELECT c.day, c.as_of, count(v.ride_id) AS rides, count(*) FILTER (v.cancelled) AS cancelled,
             coalesce(sum(v.fare), 0) AS revenue
      FROM c LEFT JOIN v ON v.day = c.day AND v.as_of <= c.as_of AND (v.until IS NULL OR v.until > c.as_of)
      GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY as_of) AS INTEGER) AS revision FROM f
"""
