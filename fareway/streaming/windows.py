"""Bookings per pickup city in 15-minute event-time windows on the live topic.

The stream parses landed messages and declares a 3-minute watermark on
booking time.  Counts are folded into a keyed table by (window, city) from a
per-micro-batch log of (window, city, ride) counts, so late rows still count
and the final table equals the batch result; the log, not the in-memory
state store, holds what was seen, and a restart resumes from the checkpoint
without counting a micro-batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.plans.staging import STAGE_RIDES_SQL, live_rides
from fareway.schemas import ENVELOPE_SCHEMA, LANDED_SCHEMA
from fareway.streaming.keyed import merge_changes, read_snapshot, write_batch
from fareway.streaming.lakehouse import Inputs, LakehouseLayout, run_landing
from fareway.workspace import new_run_dir

WINDOW = "15 minutes"
WATERMARK = "3 minutes"


def window_changes(live: DataFrame) -> DataFrame:
    """Per window, city and ride: message rows in this micro-batch."""
    rows = live.where(F.col("booking_timestamp").isNotNull() & F.col("pickup_city_id").isNotNull())
    w = F.window("booking_timestamp", WINDOW)
    return rows.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "pickup_city_id", "ride_id").agg(
        F.count(F.lit(1)).alias("messages")
    )


def window_rides(changes: DataFrame) -> DataFrame:
    """Messages per window, city and ride."""
    return changes.groupBy("window_start", "window_end", "pickup_city_id", "ride_id").agg(
        F.sum("messages").cast("bigint").alias("messages")
    )


def window_reduce(changes: DataFrame) -> DataFrame:
    """Total messages and distinct non-null rides per window and city."""
    return changes.groupBy("window_start", "window_end", "pickup_city_id").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.count_distinct("ride_id").alias("bookings")
    )


def windowed_bookings_frame(live: DataFrame) -> DataFrame:
    """The batch definition of the windowed counts."""
    return window_reduce(window_changes(live))


def run_windowed_bookings(spark: SparkSession, layout: LakehouseLayout) -> None:
    """Fold landed messages not yet processed into the windowed table, then stop."""
    landed_schema = LANDED_SCHEMA
    stream = spark.readStream.schema(landed_schema).parquet(layout.landing)
    live = live_rides(stream.select(*[c.name for c in ENVELOPE_SCHEMA.fields])).withWatermark("booking_timestamp", WATERMARK)
    query = (
        live.writeStream.foreachBatch(
            lambda df, bid: write_batch(window_changes(df), layout.changes("windowed_city_bookings"), bid)
        )
        .option("checkpointLocation", layout.checkpoint("windowed_city_bookings"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_changes(
        spark, layout.changes("windowed_city_bookings"), layout.table("windowed_city_bookings"),
        window_rides, ["window_start", "pickup_city_id"], window_reduce,
    )


def windowed_city_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic, then run the windowed counts stream; returns the table."""
    layout = LakehouseLayout(new_run_dir(spark, "windows"))
    run_landing(spark, Inputs.from_folder(root), layout)
    run_windowed_bookings(spark, layout)
    return read_snapshot(spark, layout.table("windowed_city_bookings")).select(
        "window_start", "window_end", "pickup_city_id", "messages", "bookings"
    )


WINDOWED_CITY_BOOKINGS_SQL = """
WITH s AS ({stage})
SELECT time_bucket(INTERVAL 15 MINUTE, booking_timestamp) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, booking_timestamp) + INTERVAL 15 MINUTE AS window_end,
       pickup_city_id, count(*) AS messages, count(DISTINCT ride_id) AS bookings
FROM s WHERE source = 'live' AND booking_timestamp IS NOT NULL AND pickup_city_id IS NOT NULL
GROUP BY ALL
""".format(stage=STAGE_RIDES_SQL)
