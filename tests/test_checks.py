"""Run-level checks, table jobs and the change-feed snapshot."""

from __future__ import annotations

from collections import Counter

import pytest

from fareway.plans import checks, quality, rides, tables
from fareway.plans.staging import RideTables
from fareway.schemas import RIDE_COLUMNS
from fareway.workspace import new_run_dir
from tests.support import assert_same_rows, duck_connection, rows_of_duck


def test_gold_reconciliation_all_ok(spark, root):
    got = {r.check_name: r for r in checks.gold_reconciliation(spark, root).collect()}
    assert set(got) == {"rides_in_fact", "rides_in_booking", "passengers", "drivers", "open_city_versions"}
    assert all(r.ok for r in got.values())


def test_gold_reconciliation_fails_on_mismatch(spark, root):
    t = RideTables(spark, root)
    gold = checks.gold_tables(t, t.staged)
    gold["dim_drivers"] = gold["dim_drivers"].limit(1)
    with pytest.raises(Exception, match="gold check failed"):
        checks.reconciliation_frame(t.staged, gold).collect()


def test_data_quality_summary(spark, root):
    con = duck_connection(root)
    got = {r.metric: r.value for r in checks.data_quality_summary(spark, root).collect()}
    count = lambda sql: rows_of_duck(con, f"SELECT count(*) FROM ({sql})")[0][0]
    assert got["messages"] == count("SELECT * FROM ride_messages")
    assert got["bad_payloads"] == count(quality.PAYLOAD_QUARANTINE_SQL)
    assert got["late_rows"] == count(quality.LATE_RIDES_SQL)
    assert got["invalid_timestamps"] == count(quality.INVALID_RIDE_TIMESTAMPS_SQL)
    assert got["backfill_overlap"] == count(quality.BACKFILL_LIVE_OVERLAP_SQL)
    assert got["invalid_emails"] == count(f"SELECT * FROM ({rides.PASSENGER_EMAIL_CHECK_SQL}) WHERE NOT email_valid")
    assert got["fare_mismatch_rides"] == count(f"SELECT DISTINCT ride_id FROM ({rides.FARE_DISCREPANCIES_SQL})")
    assert len(got) == 10


def _brute_force_snapshot(rows):
    """Apply commits one by one, as the change feed defines them."""
    state = []
    by_version = {}
    for r in rows:
        by_version.setdefault(r["_commit_version"], []).append(r)
    for v in sorted(by_version):
        for r in by_version[v]:
            kind, rid = r["_change_type"], r["ride_id"]
            if kind == "insert":
                state.append((r, v))
            elif kind == "delete":
                state = [(s, sv) for s, sv in state if s["ride_id"] != rid]
        posts = {}
        for r in by_version[v]:
            if r["_change_type"] == "update_postimage":
                posts[r["ride_id"]] = r
        for rid, r in posts.items():
            state = [(s, sv) for s, sv in state if s["ride_id"] != rid] + [(r, v)]
    return Counter(tuple(s[c] for c in RIDE_COLUMNS) + (sv,) for s, sv in state)


@pytest.mark.parametrize("which", ["main", "odd"])
def test_backfill_snapshot_matches_brute_force(spark, root, odd_root, which):
    folder = root if which == "main" else odd_root
    feed = [r.asDict() for r in RideTables(spark, folder).backfill.collect()]
    want = _brute_force_snapshot(feed)
    got = Counter(tuple(r) for r in tables.backfill_snapshot(spark, folder).collect())
    assert got == want
    assert_same_rows(tables.backfill_snapshot(spark, folder), duck_connection(folder), tables.BACKFILL_SNAPSHOT_SQL)


def test_backfill_snapshot_written_once(spark, root, odd_root):
    target = new_run_dir(spark, "test-load-once")
    first = sorted(map(tuple, tables.backfill_snapshot_into(spark, root, target).collect()))
    other = sorted(map(tuple, tables.backfill_snapshot(spark, odd_root).collect()))
    assert first != other
    again = sorted(map(tuple, tables.backfill_snapshot_into(spark, odd_root, target).collect()))
    assert again == first


def test_append_only_feed(spark, root):
    from fareway.plans.staging import backfill_append_only_feed

    assert_same_rows(backfill_append_only_feed(spark, root), duck_connection(root), tables.BACKFILL_APPEND_ONLY_FEED_SQL)


def test_refresh_lookups_twice_identical(spark, root):
    target = new_run_dir(spark, "test-lookups")
    first = sorted(tables.refresh_lookups_into(spark, root, target).collect())
    second = sorted(tables.refresh_lookups_into(spark, root, target).collect())
    assert first == second
    assert_same_rows(tables.refresh_lookups_into(spark, root, target), duck_connection(root), tables.REFRESH_LOOKUPS_SQL)
    cities = spark.read.parquet(f"{target}/map_cities")
    assert cities.where("city_id = 7").count() == 2


@pytest.mark.parametrize("which", ["main", "odd"])
def test_lookup_miss_report(spark, root, odd_root, which):
    folder = root if which == "main" else odd_root
    assert_same_rows(quality.lookup_miss_report(spark, folder), duck_connection(folder), quality.LOOKUP_MISS_REPORT_SQL)
    got = {r.role: r for r in quality.lookup_miss_report(spark, folder).collect()}
    assert len(got) == 7
    assert got["dropoff_city_id"].unmatched_values >= 1
    assert all(r.rows == got["ride_status_id"].rows for r in got.values())
