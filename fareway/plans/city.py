"""The city lookup's revision log as a change feed, a type 2 history and a
type 1 current lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.scd import change_feed, pick_by_key, scd2, valid_rows
from fareway.plans.model import nulls_low, scd2_sql
from fareway.workspace import read_table

CITY_ATTRIBUTES = ["city", "state", "region"]


def city_change_feed_frame(revisions: DataFrame) -> DataFrame:
    """One row per distinct city version; repeated deliveries collapse."""
    feed = change_feed(revisions, ["city_id"], [*CITY_ATTRIBUTES, "updated_at"], first="loaded_at")
    return feed.select("city_id", *CITY_ATTRIBUTES, "updated_at", "first_loaded_at", "copies")


def city_history_frame(revisions: DataFrame) -> DataFrame:
    """Type 2 city history ordered by effective time (``updated_at``)."""
    return scd2(revisions, ["city_id"], "updated_at", CITY_ATTRIBUTES)


def city_latest_frame(revisions: DataFrame) -> DataFrame:
    """Type 1 current city lookup: the newest version of each city.

    Newest by ``updated_at``; ties go to the greatest ``loaded_at``, then the
    greatest (city, state, region).
    """
    rows = valid_rows(revisions, ["city_id"], ["updated_at"])
    order = F.struct("updated_at", "loaded_at", *CITY_ATTRIBUTES)
    return pick_by_key(rows, ["city_id"], ["city_id", *CITY_ATTRIBUTES, "updated_at"], order, last=True)


def city_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return city_change_feed_frame(read_table(spark, root, "city_revisions"))


def city_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return city_history_frame(read_table(spark, root, "city_revisions"))


def city_lookup_latest(spark: SparkSession, root: str) -> DataFrame:
    return city_latest_frame(read_table(spark, root, "city_revisions"))


CITY_CHANGE_FEED_SQL = """
SELECT city_id, city, state, region, updated_at, min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM city_revisions GROUP BY ALL
"""

CITY_HISTORY_SCD2_SQL = scd2_sql("SELECT * FROM city_revisions", "city_id", "updated_at", CITY_ATTRIBUTES)

_LATEST_ORDER = nulls_low(["updated_at", "loaded_at", "city", "state", "region"])
CITY_LOOKUP_LATEST_SQL = f"""
SELECT city_id, arg_max_null(city, {_LATEST_ORDER}) AS city, arg_max_null(state, {_LATEST_ORDER}) AS state,
       arg_max_null(region, {_LATEST_ORDER}) AS region, max(updated_at) AS updated_at
FROM city_revisions WHERE city_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY city_id
"""


def revision_lag_frame(revisions: DataFrame) -> DataFrame:
    """Per distinct city version: its delay from effective time to first load,
    and whether it was loaded after a newer version of the same city.

    Works on the change feed (one row per version), so repeated deliveries
    count once; the window per city runs over a handful of versions.
    """
    from pyspark.sql import Window

    feed = city_change_feed_frame(valid_rows(revisions, ["city_id"], ["updated_at"]))
    earlier_loads = Window.partitionBy("city_id").orderBy("first_loaded_at", "updated_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    newest_before = F.max("updated_at").over(earlier_loads)
    return feed.select(
        "city_id",
        "updated_at",
        "first_loaded_at",
        ((F.unix_micros("first_loaded_at") - F.unix_micros("updated_at")) / F.lit(1_000_000.0)).alias("lag_seconds"),
        F.coalesce(newest_before > F.col("updated_at"), F.lit(False)).alias("loaded_after_newer"),
    ).distinct()


def city_revision_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delay from each city revision's effective time to its first load."""
    return revision_lag_frame(read_table(spark, root, "city_revisions"))


CITY_REVISION_LAG_SQL = f"""
WITH feed AS ({CITY_CHANGE_FEED_SQL})
SELECT DISTINCT city_id, updated_at, first_loaded_at,
       (epoch_us(first_loaded_at) - epoch_us(updated_at)) / 1e6 AS lag_seconds,
       coalesce(max(updated_at) OVER (PARTITION BY city_id ORDER BY first_loaded_at, updated_at
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > updated_at, false) AS loaded_after_newer
FROM feed
"""
