"""Run-level checks: gold reconciliation and the data-quality summary.

Both read the staging table several times, so it is written once to the
run's folder (cutting lineage) and every check reads it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.payload import read_timestamps
from fareway.operators.relational import row_digest
from fareway.plans.model import (
    LOCATION_KEY,
    build_wide_table,
    dim_booking_frame,
    dim_drivers_frame,
    dim_location_frame,
    dim_passengers_frame,
    dim_payments_frame,
    fact_rides_frame,
)
from fareway.plans.quality import (
    backfill_live_overlap_frame,
    corrected_rides_frame,
    invalid_timestamps_frame,
    late_rows_frame,
    quarantine_frame,
)
from fareway.plans.rides import fare_discrepancies_frame, passenger_email_check_frame
from fareway.plans.staging import RideTables, first_rows_frame, stage_rides_frame
from fareway.workspace import materialize, new_run_dir


def _scalar(name_col: str, name: str, value: F.Column, df: DataFrame, as_col: str) -> DataFrame:
    return df.agg(value.cast("bigint").alias(as_col)).select(F.lit(name).alias(name_col), as_col)


def reconciliation_frame(staged: DataFrame, gold: dict[str, DataFrame], fail_on_mismatch: bool = True) -> DataFrame:
    """One row per check: expected and actual row counts, and whether they agree."""
    fact, booking = gold["fact_rides"], gold["dim_booking"]
    passengers, drivers, location = gold["dim_passengers"], gold["dim_drivers"], gold["dim_location"]
    one = F.count(F.lit(1))
    expected = [
        _scalar("check_name", "rides_in_fact", F.count_distinct("ride_id"), staged, "expected"),
        _scalar("check_name", "rides_in_booking", one, fact, "expected"),
        _scalar("check_name", "passengers", F.count_distinct("passenger_id"), staged, "expected"),
        _scalar("check_name", "drivers", F.count_distinct("driver_id"), staged, "expected"),
        _scalar("check_name", "open_city_versions", F.count_distinct("pickup_city_id"), location, "expected"),
    ]
    actual = [
        _scalar("check_name", "rides_in_fact", one, fact, "actual"),
        _scalar("check_name", "rides_in_booking", one, booking, "actual"),
        _scalar("check_name", "passengers", one, passengers, "actual"),
        _scalar("check_name", "drivers", one, drivers, "actual"),
        _scalar("check_name", "open_city_versions", F.count(F.when(F.col("is_current"), 1)), location, "actual"),
    ]
    exp = reduce(DataFrame.unionByName, expected)
    act = reduce(DataFrame.unionByName, actual)
    both = exp.join(act, "check_name", "inner")
    ok = F.col("expected") == F.col("actual")
    if fail_on_mismatch:
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("gold check failed: "), F.col("check_name"))))
    return both.select("check_name", "expected", "actual", ok.alias("ok"))


def gold_tables(t: RideTables, staged: DataFrame) -> dict[str, DataFrame]:
    """The batch gold tables built from one staging table."""
    wide = build_wide_table(t, base=staged)
    return {
        "dim_passengers": dim_passengers_frame(staged),
        "dim_drivers": dim_drivers_frame(staged),
        "dim_booking": dim_booking_frame(staged),
        "fact_rides": fact_rides_frame(wide),
        "dim_location": dim_location_frame(wide),
    }


GOLD_KEYS = {
    "dim_passengers": ["passenger_id"],
    "dim_drivers": ["driver_id"],
    "dim_payments": ["payment_method_id"],
    "dim_booking": ["ride_id"],
    "dim_location": [LOCATION_KEY, "valid_from"],
    "fact_rides": ["ride_id"],
}


def damaged_keys(stored: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that a stored table lacks, shouldn't have, repeats or holds with other values than ``expected``.

    ``expected`` has one row for each key.  Nulls are equal.  The other columns
    are compared by their digests, so that only those are shuffled.  Each damaged key
    comes as text by column, with its number of stored rows and of rows that
    differ, and whether it is missing or unexpected.
    """
    rest = [c for c in expected.columns if c not in keys]
    have = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], row_digest(rest).alias("_have"))
    want = expected.select(*keys, row_digest(rest).alias("_want"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    both = want.join(have, same_key, "full")
    per_key = both.groupBy(*[F.coalesce(k, f"_{k}").alias(k) for k in keys]).agg(
        F.count("_have").alias("stored_rows"),
        F.count_if(~F.col("_have").eqNullSafe(F.col("_want")) & F.col("_have").isNotNull() & F.col("_want").isNotNull()).alias("changed_rows"),
        (F.count("_have") == 0).alias("missing"),
        (F.count("_want") == 0).alias("unexpected"),
    )
    damaged = per_key.where("missing or unexpected or stored_rows > 1 or changed_rows > 0")
    key = F.create_map(*[x for k in keys for x in (F.lit(k), F.col(k).cast("string"))])
    return damaged.select(key.alias("key"), "stored_rows", "changed_rows", "missing", "unexpected")


def audit_gold(staged: DataFrame, wide: DataFrame, stored: dict[str, DataFrame], folder: str) -> DataFrame:
    """Compare stored gold tables with what staging and the wide table say they should hold.

    The damaged keys of each table go to ``folder``, for repair; the report
    counts them.  No stored table changes.
    """
    expected = {
        "dim_passengers": dim_passengers_frame(staged),
        "dim_drivers": dim_drivers_frame(staged),
        "dim_payments": dim_payments_frame(wide),
        "dim_booking": dim_booking_frame(staged),
        "dim_location": dim_location_frame(wide),
        "fact_rides": fact_rides_frame(wide),
    }
    report = []
    for name, rows in stored.items():
        found = materialize(damaged_keys(rows, expected[name], GOLD_KEYS[name]), f"{folder}/{name}")
        total = rows.agg(F.count("*").alias("stored_rows"))
        counts = found.agg(
            F.count_if("missing").alias("missing_keys"), F.count_if("unexpected").alias("unexpected_keys"),
            F.count_if(F.col("stored_rows") > 1).alias("repeated_keys"),
            F.coalesce(F.sum("changed_rows"), F.lit(0)).alias("changed_rows"),
        )
        report.append(total.join(counts).select(F.lit(name).alias("table_name"), "*"))  # a row each
    return reduce(DataFrame.unionByName, report)


def gold_reconciliation(spark: SparkSession, root: str, fail_on_mismatch: bool = True) -> DataFrame:
    """Check the gold tables against staging; fails the run when a check is false."""
    t = RideTables(spark, root)
    staged = materialize(t.staged, f"{new_run_dir(spark, 'reconcile')}/staged")
    return reconciliation_frame(staged, gold_tables(t, staged), fail_on_mismatch)


def quality_metrics(messages: DataFrame, raw_staged: DataFrame) -> DataFrame:
    """The data-quality counts of a run, one row per metric."""
    staged = read_timestamps(raw_staged)
    live = staged.where(F.col("source") == "live")
    first = first_rows_frame(staged)
    one = F.count(F.lit(1))
    parts = [
        _scalar("metric", "messages", one, messages, "value"),
        _scalar(
            "metric",
            "landed_twice",
            one - F.count_distinct("topic", "partition", "offset"),
            messages,
            "value",
        ),
        _scalar("metric", "bad_payloads", one, quarantine_frame(messages), "value"),
        _scalar("metric", "null_ride_id", F.count(F.when(F.col("ride_id").isNull(), 1)), staged, "value"),
        _scalar("metric", "invalid_timestamps", one, invalid_timestamps_frame(raw_staged), "value"),
        _scalar("metric", "late_rows", one, late_rows_frame(live), "value"),
        _scalar("metric", "corrected_rides", one, corrected_rides_frame(staged), "value"),
        _scalar(
            "metric",
            "invalid_emails",
            F.count(F.when(~F.col("email_valid"), 1)),
            passenger_email_check_frame(dim_passengers_frame(staged)),
            "value",
        ),
        _scalar("metric", "fare_mismatch_rides", F.count_distinct("ride_id"), fare_discrepancies_frame(first), "value"),
        _scalar("metric", "backfill_overlap", one, backfill_live_overlap_frame(staged), "value"),
    ]
    return reduce(DataFrame.unionByName, parts)


def data_quality_summary_into(spark: SparkSession, root: str, run_dir: str, history: str) -> DataFrame:
    """Compute a run's quality metrics and append them to a history table."""
    t = RideTables(spark, root)
    raw = materialize(stage_rides_frame(t.messages, t.backfill, timestamps=False), f"{run_dir}/staged_text")
    metrics = materialize(quality_metrics(t.messages, raw), f"{run_dir}/metrics")
    metrics.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(history)
    return metrics


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    run_dir = new_run_dir(spark, "quality")
    return data_quality_summary_into(spark, root, run_dir, f"{run_dir}/history")
