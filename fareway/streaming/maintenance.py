"""Longer-lived care of a stored lakehouse: weekly runs and full rebuilds."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.timeparts import utc_date
from fareway.operators.relational import row_digest
from fareway.plans import model
from fareway.plans.quality import PAYLOAD_QUARANTINE_SQL
from fareway.plans.staging import SOURCE_BACKFILL, SOURCE_LIVE, STAGE_RIDES_SQL
from fareway.plans.tables import refresh_lookups_into
from fareway.schemas import LOOKUP_TABLES
from fareway.streaming.appended import combine_small_files, table_files
from fareway.streaming.keyed import COMPRESSION, read_if_there, read_note
from fareway.streaming.lakehouse import (
    LANDED, Inputs, LakehouseLayout, reset_derived, run_lakehouse, run_model, table_rows, use_derived,
)
from fareway.workspace import new_run_dir, read_table, table_path

# Derived tables by the name reports use and the one they are stored under.
DERIVED = {
    "stage_rides": "stg_rides",
    "build_wide_table": "silver_obt",
    "dim_passengers": "dim_passengers",
    "dim_drivers": "dim_drivers",
    "dim_payments": "dim_payments",
    "dim_booking": "dim_booking",
    "dim_location": "dim_location",
    "fact_rides": "fact_rides",
}


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of two tables with the same columns, and the rows only one of them holds.

    Repeated rows count as often as they occur; nulls are equal.  Rows are
    compared by their digests, so that only those are shuffled.
    """
    digest = row_digest(before.columns).alias("_row")
    both = before.select(digest, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(digest, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    per_row = both.groupBy("_row.a", "_row.b").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    total = {"rows_before": F.sum("_old"), "rows_after": F.sum("_new"), "rows_changed": F.sum(F.abs(F.col("_old") - F.col("_new")))}
    return per_row.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in total.items()])


def rebuild_derived(spark: SparkSession, inputs: Inputs, layout: LakehouseLayout) -> tuple[LakehouseLayout, DataFrame]:
    """Rebuild every derived table from landed messages, backfill and lookups.

    Returns the layout that later runs continue from, and a report of what
    differs from the tables in ``layout``.  Whoever opens the lakehouse's folder
    from then on gets the rebuilt tables; a rebuild that breaks off leaves the
    old ones in place.
    """
    rebuilt = reset_derived(layout)
    run_model(spark, inputs, rebuilt)
    use_derived(spark, rebuilt)
    report = [
        compare_rows(table_rows(spark, layout, stored), table_rows(spark, rebuilt, stored))
        .select(F.lit(name).alias("table_name"), "*")
        for name, stored in DERIVED.items()
    ]
    return rebuilt, reduce(DataFrame.unionByName, report)


def rebuild_derived_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run a new lakehouse over all input, rebuild its derived tables and report what changed."""
    inputs, layout = Inputs.from_folder(root), LakehouseLayout(new_run_dir(spark, "lakehouse"))
    run_lakehouse(spark, inputs, layout)
    return rebuild_derived(spark, inputs, layout)[1]


def run_totals(spark: SparkSession, layout: LakehouseLayout, earlier: DataFrame | None = None) -> DataFrame:
    """The rows that a lakehouse holds so far, by measure, and the micro-batch that these totals reach.

    Staged and quarantined rows are only ever added, so with the totals of
    ``earlier`` runs only the rows of later micro-batches are counted.
    """
    known = [] if earlier is None else earlier.where("reached is not null").collect()  # a row per run and measure
    since = max((r.reached for r in known), default=None)
    before = {r.measure: r.total for r in known if r.reached == since}
    staged = table_rows(spark, layout, "stg_rides", since)
    added = {
        "backfill_rows": F.count_if(F.col("source") == SOURCE_BACKFILL),
        "live_rows": F.count_if(F.col("source") == SOURCE_LIVE),
    }
    everything = F.count(F.lit(1))
    gold = {"new_rides": "fact_rides", "new_passengers": "dim_passengers", "new_drivers": "dim_drivers"}
    totals = [
        staged.agg(*[(n + F.lit(before.get(m, 0))).alias(m) for m, n in added.items()]),
        table_rows(spark, layout, "quarantine", since).agg((everything + F.lit(before.get("quarantined", 0))).alias("quarantined")),
        *[table_rows(spark, layout, name).agg(everything.alias(m)) for m, name in gold.items()],
    ]
    reached = F.lit(read_note(spark, layout.table("dim_passengers")).reached).cast("bigint")
    by_measure = [t.unpivot([], t.columns, "measure", "total") for t in totals]
    return reduce(DataFrame.unionByName, by_measure).withColumn("reached", reached)


def run_weekly(
    spark: SparkSession,
    root: str,
    base: str,
    tables: list[str] | None = None,
    after_run: Callable[[LakehouseLayout, str], None] | None = None,
) -> LakehouseLayout:
    """Run the lakehouse in ``base`` once for every week in which rows arrived.

    Arrivals are stored by week (from Monday, UTC) first; each run refreshes
    the lookups, reads its own week and goes on from the tables of the runs
    before it.  ``after_run`` gets the tables after each run, and its week.
    """
    layout = LakehouseLayout(f"{base}/lake")
    arrivals = {"ride_messages": "timestamp", "ride_backfill": "_commit_timestamp"}
    weeks = set()
    for name, arrival in arrivals.items():
        rows = read_table(spark, root, name).withColumn("week", F.trunc(utc_date(arrival), "week"))
        rows.write.mode("overwrite").partitionBy("week").parquet(f"{base}/arrivals/{name}", compression=COMPRESSION)
        weeks |= {r.week for r in spark.read.parquet(f"{base}/arrivals/{name}").select("week").distinct().collect()}
    for week in sorted(weeks):
        refresh_lookups_into(spark, root, f"{base}/lookups").collect()
        day = str(week)
        # A pattern, as one of the two may have no rows that week.
        topic, backfill = (f"{base}/arrivals/{name}/week={day[:-1]}[{day[-1]}]" for name in arrivals)
        lookups = {name: f"{base}/lookups/{name}" for name in LOOKUP_TABLES}
        revisions = table_path(root, "city_revisions")
        inputs = Inputs(topic, backfill, lookups, table_path(root, "join_spec"), revisions_path=revisions)
        run_lakehouse(spark, inputs, layout, tables)
        if after_run:
            after_run(layout, day)
    return layout


# Append-only tables by the name reports use and the one they are stored under.
APPENDED = {"land_ride_messages": LANDED, "stage_rides": "stg_rides", "build_wide_table": "silver_obt"}


def compact_tables(spark: SparkSession, layout: LakehouseLayout) -> DataFrame:
    """Combine the small files of each append-only table, and report its files and that no row changed."""
    report = []
    for name, stored in APPENDED.items():
        path = layout.table(stored)
        before, found = table_rows(spark, layout, stored), table_files(spark, path)
        combined = combine_small_files(spark, path, found)
        left = table_files(spark, path) if combined else found
        report.append(
            compare_rows(before, table_rows(spark, layout, stored)).select(
                F.lit(name).alias("table_name"), F.col("rows_after").alias("row_count"), "rows_changed",
                *[F.lit(n).cast("bigint").alias(c) for c, n in
                  (("files_before", found.files), ("files_after", left.files), ("bytes_after", left.size))],
            )
        )
    return reduce(DataFrame.unionByName, report)


def compact_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run a new lakehouse week after week, then combine the small files this left."""
    return compact_tables(spark, run_weekly(spark, root, new_run_dir(spark, "compacted")))


def weekly_report(runs: DataFrame) -> DataFrame:
    """What every run added, from the totals (week, measure, total) after each."""
    columns = ["backfill_rows", "live_rows", "new_rides", "new_passengers", "new_drivers", "quarantined"]
    totals = runs.groupBy("week").pivot("measure", columns).agg(F.first("total"))
    by_week = Window.orderBy("week")  # a row per week
    added = [(F.col(c) - F.coalesce(F.lag(c).over(by_week), F.lit(0))).alias(c) for c in columns]
    report = totals.select(F.col("week").cast("date").alias("week"), *added, F.col("new_rides").alias("fact_rows"))
    # A week of nothing but corrections to the backfill stages no row.
    return report.where("backfill_rows + live_rows > 0")


def keep_totals(spark: SparkSession, folder: str) -> Callable[[LakehouseLayout, str], None]:
    """A step after each weekly run that stores the lakehouse's totals in ``folder``."""

    def keep(layout: LakehouseLayout, week: str) -> None:
        earlier = read_if_there(spark, folder, "measure string, total bigint, reached bigint")
        run_totals(spark, layout, earlier).write.parquet(f"{folder}/week={week}")

    return keep


def weekly_lakehouse_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run a new lakehouse week after week and report what each run added."""
    base = new_run_dir(spark, "weekly")
    run_weekly(spark, root, base, after_run=keep_totals(spark, f"{base}/runs"))
    return weekly_report(spark.read.parquet(f"{base}/runs"))


WEEKLY_LAKEHOUSE_RUNS_SQL = f"""
WITH s AS (SELECT *, CAST(date_trunc('week', CAST(arrival AS DATE)) AS DATE) AS week FROM ({STAGE_RIDES_SQL})),
w AS (SELECT week, count(*) FILTER (source = 'backfill') AS backfill_rows, count(*) FILTER (source = 'live') AS live_rows
      FROM s GROUP BY week),
r AS (SELECT ride_id, min(week) AS week FROM s WHERE ride_id IS NOT NULL GROUP BY ride_id),
p AS (SELECT passenger_id, min(week) AS week FROM s WHERE passenger_id IS NOT NULL GROUP BY passenger_id),
d AS (SELECT driver_id, min(week) AS week FROM s WHERE driver_id IS NOT NULL GROUP BY driver_id),
q AS (SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week FROM ({PAYLOAD_QUARANTINE_SQL}))
SELECT w.*, (SELECT count(*) FROM r WHERE r.week = w.week) AS new_rides,
       (SELECT count(*) FROM p WHERE p.week = w.week) AS new_passengers,
       (SELECT count(*) FROM d WHERE d.week = w.week) AS new_drivers,
       (SELECT count(*) FROM q WHERE q.week = w.week) AS quarantined,
       (SELECT count(*) FROM r WHERE r.week <= w.week) AS fact_rows
FROM w
"""

COMPACTED_ROWS_SQL = f"""
SELECT 'land_ride_messages' AS table_name, count(*) AS row_count, 0 AS rows_changed FROM ride_messages
UNION ALL SELECT 'stage_rides', count(*), 0 FROM ({STAGE_RIDES_SQL})
UNION ALL SELECT 'build_wide_table', count(*), 0 FROM ({model.WIDE_TABLE_SQL})
"""

REBUILD_DERIVED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) AS rows_after, 0 AS rows_changed FROM ({sql})"
    for name, sql in {
        "stage_rides": STAGE_RIDES_SQL,
        "build_wide_table": model.WIDE_TABLE_SQL,
        "dim_passengers": model.DIM_PASSENGERS_SQL,
        "dim_drivers": model.DIM_DRIVERS_SQL,
        "dim_payments": model.DIM_PAYMENTS_SQL,
        "dim_booking": model.DIM_BOOKING_SQL,
        "dim_location": model.DIM_LOCATION_SQL,
        "fact_rides": model.FACT_RIDES_SQL,
    }.items()
)
