"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from fareway.cli import main
from fareway.jobs import JOBS


def test_every_job_is_callable():
    assert len(JOBS) >= 64
    assert all(callable(fn) for fn in JOBS.values())


def test_cli_writes_result(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tmp_path, "revenue")
    main(["revenue_by_region_vehicle_type", root, out])
    written = spark.read.parquet(out)
    assert written.columns == ["pickup_region", "vehicle_type", "rides", "completed_rides", "revenue", "avg_fare"]
    assert written.count() > 0


def test_cli_continues_a_lakehouse(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = []
    for run in range(2):
        out = os.path.join(tmp_path, f"summary-{run}")
        main(["incremental_lakehouse_run", root, out, "--lakehouse", os.path.join(tmp_path, "lake")])
        counts.append({r.table_name: r.row_count for r in spark.read.parquet(out).collect()})
    assert counts[0] == counts[1] and counts[0]["fact_rides"] > 0
    new_rides = []
    for run in range(2):
        out = os.path.join(tmp_path, f"replayed-{run}")
        main(["replay_quarantined_messages", root, out, "--lakehouse", os.path.join(tmp_path, "lake")])
        report = spark.read.parquet(out)
        assert report.count() == counts[0]["quarantine"]
        new_rides.append(report.where("new_ride").count())
    assert new_rides[1] == 0
