"""Weekly runs, publishing, compaction and rebuilds of a stored lakehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.functions.payload import parse_ride_payloads
from fareway.plans import checks, model, staging
from fareway.streaming import keyed, lakehouse, maintenance, publishing
from fareway.streaming.lakehouse import GOLD_TABLES, KEYED_FACT_TABLES, Inputs, LakehouseLayout
from fareway.workspace import new_run_dir
from tests.support import assert_same_rows, duck_connection


@pytest.mark.parametrize("which", ["main", "odd"])
def test_weekly_runs_add_up_to_one_run(spark, root, odd_root, which):
    folder = root if which == "main" else odd_root
    con, base = duck_connection(folder), new_run_dir(spark, "test-weekly")
    totals = maintenance.keep_totals(spark, f"{base}/runs")

    def after_run(layout, week):
        totals(layout, week)
        for _ in range(2):  # the second time has nothing to add
            publishing.publish_changes(spark, layout, week)

    layout = maintenance.run_weekly(spark, folder, base, ["quarantine", *GOLD_TABLES, *KEYED_FACT_TABLES], after_run)
    assert_same_rows(maintenance.weekly_report(spark.read.parquet(f"{base}/runs")), con, maintenance.WEEKLY_LAKEHOUSE_RUNS_SQL)
    for name, sql in [
        ("fact_rides", model.FACT_RIDES_SQL), ("dim_location", model.DIM_LOCATION_SQL),
        ("fact_rides_keyed", model.FACT_RIDES_KEYED_SQL), ("ride_current_state", staging.CURRENT_STATE_SQL),
    ]:
        assert_same_rows(lakehouse.table_rows(spark, layout, name), con, sql)

    messages = publishing.published_messages(spark, layout).withColumn("week", F.col("run").cast("date"))
    assert_same_rows(messages.select("week", "ride_id", "change", "changed_fields"), con, publishing.RIDE_CHANGES_SQL)
    last = messages.groupBy("ride_id").agg(F.max_by("value", "week").alias("value"))
    got = staging.read_timestamps(parse_ride_payloads(last, "value"))
    assert_same_rows(got, con, f"SELECT * EXCLUDE (arrival, deliveries) FROM ({staging.CURRENT_STATE_SQL})")

    assert_same_rows(
        maintenance.compact_tables(spark, layout).select("table_name", "row_count", "rows_changed"), con, maintenance.COMPACTED_ROWS_SQL
    )
    report = maintenance.compact_tables(spark, layout).collect()
    assert all(r.files_before == r.files_after <= 1 + r.bytes_after // 67108864 for r in report)


def test_totals_count_only_rows_of_later_batches(spark, root):
    layout = LakehouseLayout(new_run_dir(spark, "test-totals"))
    lakehouse.run_lakehouse(spark, Inputs.from_folder(root), layout, ["quarantine", "fact_rides", "dim_passengers", "dim_drivers"])
    first = maintenance.run_totals(spark, layout)
    want = {r.measure: r.total for r in first.collect()}
    staged = lakehouse.table_rows(spark, layout, "stg_rides")
    assert want["backfill_rows"] + want["live_rows"] == staged.count() and min(want.values()) > 0

    rows = keyed.read_batch(spark, layout.table("stg_rides"), 0).where("source = 'live'").limit(3)
    keyed.write_batch(rows, layout.table("stg_rides"), 1)
    again = maintenance.run_totals(spark, layout, first)
    assert {r.measure: r.total for r in again.collect()} == want | {"live_rows": want["live_rows"] + 3}
    assert "(batch_id" in again._jdf.queryExecution().executedPlan().toString()


def test_rebuild_restores_damaged_tables(spark, root):
    inputs, folder = Inputs.from_folder(root), new_run_dir(spark, "test-rebuild")
    layout = LakehouseLayout(folder)
    lakehouse.run_lakehouse(spark, inputs, layout)
    staged, wide = (lakehouse.table_rows(spark, layout, n) for n in ("stg_rides", "silver_obt"))

    def audit(name):
        gold = {n: lakehouse.table_rows(spark, layout, n) for n in checks.GOLD_KEYS}
        return {tuple(r)[0]: tuple(r)[2:] for r in checks.audit_gold(staged, wide, gold, f"{folder}/{name}").collect()}

    assert set(audit("before").values()) == {(0, 0, 0, 0)}
    # Damage made up for the test: three drivers stored twice.
    rows = lakehouse.read_snapshot(spark, layout.table("dim_drivers"))
    rows.limit(3).write.mode("append").parquet(rows.inputFiles()[0].rsplit("/", 1)[0])
    assert audit("after") == dict.fromkeys(checks.GOLD_KEYS, (0, 0, 0, 0)) | {"dim_drivers": (0, 0, 3, 0)}
    assert spark.read.parquet(f"{folder}/after/dim_drivers").where("key['driver_id'] is not null and stored_rows = 2").count() == 3

    _, report = maintenance.rebuild_derived(spark, inputs, layout)
    rows = {r.table_name: r for r in report.collect()}
    drivers = rows.pop("dim_drivers")
    assert drivers.rows_changed == 3 == drivers.rows_before - drivers.rows_after
    assert all(r.rows_changed == 0 and r.rows_before == r.rows_after > 0 for r in rows.values())

    # Opened by its folder, the lakehouse goes on from the rebuilt tables.
    reopened = lakehouse.open_lakehouse(spark, folder)
    lakehouse.run_lakehouse(spark, inputs, reopened)
    _, report = maintenance.rebuild_derived(spark, inputs, reopened)
    assert_same_rows(report, duck_connection(root), maintenance.REBUILD_DERIVED_TABLES_SQL)
