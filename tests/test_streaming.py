"""Incremental runs: equal to the batch definitions, restart-safe, and
independent of how the input is split into micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.plans import city as city_plans
from fareway.plans import model, quality, staging
from fareway.streaming import city as city_stream
from fareway.streaming import keyed, lakehouse, windows
from fareway.streaming.appended import combine_small_files, read_table_rows, table_files
from fareway.streaming.keyed import added_rows, merge_changes, read_note, read_snapshot, write_batch
from fareway.streaming.lakehouse import EXTRA_TABLES, GOLD_TABLES, KEYED_FACT_TABLES, Inputs, LakehouseLayout
from fareway.workspace import new_run_dir, stream_path, table_path
from tests.support import assert_same_rows, duck_connection

SQL = {
    "dim_passengers": model.DIM_PASSENGERS_SQL,
    "dim_drivers": model.DIM_DRIVERS_SQL,
    "dim_payments": model.DIM_PAYMENTS_SQL,
    "dim_booking": model.DIM_BOOKING_SQL,
    "fact_rides": model.FACT_RIDES_SQL,
    "dim_location": model.DIM_LOCATION_SQL,
    "ride_current_state": staging.CURRENT_STATE_SQL,
    "passengers_latest": quality.PASSENGERS_LATEST_SQL,
    "passenger_contact_history": quality.PASSENGER_CONTACT_HISTORY_SQL,
    "driver_rating_history": quality.DRIVER_RATING_HISTORY_SQL,
    "first_seen_rides": quality.FIRST_SEEN_RIDES_SQL,
    "fact_rides_keyed": model.FACT_RIDES_KEYED_SQL,
    "dim_location_history": model.DIM_LOCATION_HISTORY_SQL,
}
ALL_TABLES = ["quarantine", *GOLD_TABLES, *EXTRA_TABLES, *KEYED_FACT_TABLES]


@pytest.fixture(scope="module")
def full_run(spark, root):
    layout = LakehouseLayout(new_run_dir(spark, "test-full"))
    lakehouse.run_lakehouse(spark, Inputs.from_folder(root), layout, ALL_TABLES)
    return layout


@pytest.mark.parametrize("name", list(SQL))
def test_incremental_tables_match_batch(spark, root, full_run, name):
    assert_same_rows(lakehouse.table_rows(spark, full_run, name), duck_connection(root), SQL[name])


def test_staging_and_quarantine(spark, root, full_run):
    con = duck_connection(root)
    assert_same_rows(read_table_rows(spark, full_run.table("stg_rides")), con, staging.STAGE_RIDES_SQL)
    assert_same_rows(lakehouse.table_rows(spark, full_run, "quarantine"), con, quality.PAYLOAD_QUARANTINE_SQL)


def test_null_keys_go_to_rejects(spark, full_run):
    staged = read_table_rows(spark, full_run.table("stg_rides"))
    rejected = read_table_rows(spark, full_run.rejects("dim_passengers"))
    assert rejected.count() == staged.where(F.col("passenger_id").isNull()).count()


def test_one_pass_finds_the_rows_that_tables_reject(spark, root, monkeypatch):
    passes, layout = [], LakehouseLayout(new_run_dir(spark, "test-rejects"))
    find = lakehouse.rejects
    monkeypatch.setattr(lakehouse, "rejects", lambda rows, *cols: passes.append(rows.inputFiles()[0]) or find(rows, *cols))
    lakehouse.run_lakehouse(spark, Inputs.from_folder(root), layout, ["dim_passengers", "dim_drivers", "dim_booking"])
    assert sum("/stg_rides/" in path for path in passes) == 1
    staged = read_table_rows(spark, layout.table("stg_rides"))
    for name, key in [("dim_passengers", "passenger_id"), ("dim_drivers", "driver_id"), ("dim_booking", "ride_id")]:
        rejected = read_table_rows(spark, layout.rejects(name))
        assert rejected.exceptAll(staged.where(F.col(key).isNull())).count() == 0
        assert rejected.count() == staged.where(F.col(key).isNull()).count() > 0


def test_restart_adds_nothing(spark, root, full_run):
    before = {n: lakehouse.table_rows(spark, full_run, n).count() for n in ["rides_raw", "stg_rides", *GOLD_TABLES]}
    lakehouse.run_lakehouse(spark, Inputs.from_folder(root), full_run, ALL_TABLES)
    after = {n: lakehouse.table_rows(spark, full_run, n).count() for n in before}
    current = lakehouse.table_rows(spark, full_run, "ride_current_state")
    assert current.agg(F.sum("deliveries")).first()[0] == lakehouse.table_rows(spark, full_run, "stg_rides").where(
        F.col("ride_id").isNotNull()
    ).count()
    assert before == after


def _split_topic(spark, root, folder, parts):
    """Write the topic as ``parts`` files in broker-time order, one per slice."""
    msgs = spark.read.parquet(table_path(root, "ride_messages"))
    bounds = msgs.selectExpr(f"percentile_approx(timestamp, array({', '.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("timestamp") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("timestamp") <= F.lit(edges[i + 1]))
        msgs.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice={i}")


def test_sliced_run_equals_one_shot(spark, root):
    base = new_run_dir(spark, "test-sliced")
    topic = f"{base}/topic"
    _split_topic(spark, root, topic, 3)
    one = Inputs.from_folder(root)
    inputs = Inputs(
        topic_path=f"{topic}/*", backfill_path=one.backfill_path,
        lookup_paths=one.lookup_paths, spec_path=one.spec_path, max_files_per_batch=1, revisions_path=one.revisions_path,
    )
    layout = LakehouseLayout(f"{base}/lake")
    order_free = list(SQL)
    lakehouse.run_lakehouse(spark, Inputs(**{**inputs.__dict__, "topic_path": f"{topic}/slice=0"}), layout, order_free)
    lakehouse.run_lakehouse(spark, inputs, layout, order_free)
    batches = spark.read.parquet(layout.table("stg_rides")).select("batch_id").distinct().count()
    assert batches >= 2
    con = duck_connection(root)
    for name in order_free:
        assert_same_rows(lakehouse.table_rows(spark, layout, name), con, SQL[name])


def test_windowed_bookings_match_batch(spark, root):
    got = windows.windowed_city_bookings(spark, root)
    assert_same_rows(got, duck_connection(root), windows.WINDOWED_CITY_BOOKINGS_SQL)


def test_city_tables_split_into_runs(spark, root):
    base = new_run_dir(spark, "test-city")
    revisions = spark.read.parquet(table_path(root, "city_revisions"))
    layout = LakehouseLayout(f"{base}/lake")
    # Deliver the revision log in three runs, newest deliveries first.
    for i, part in enumerate([2, 1, 0]):
        revisions.where(F.pmod(F.col("city_id"), F.lit(3)) == part).coalesce(1).write.parquet(f"{base}/rev/run={i}")
        city_stream.run_city_tables(spark, f"{base}/rev/*", layout, max_files_per_batch=1)
    con = duck_connection(root)
    for name, sql in [
        ("city_history_scd2", city_plans.CITY_HISTORY_SCD2_SQL),
        ("city_change_feed", city_plans.CITY_CHANGE_FEED_SQL),
        ("city_lookup_latest", city_plans.CITY_LOOKUP_LATEST_SQL),
    ]:
        assert_same_rows(city_stream.city_table_rows(spark, layout, name), con, sql)


def _log(spark, base, batch, rows):
    write_batch(spark.createDataFrame(rows, "k string, n long"), f"{base}/log", batch)


def _sums(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_merge_writes_only_changed_buckets(spark):
    base = new_run_dir(spark, "test-merge")
    keys = [f"k{i}" for i in range(200)]

    def stored():
        return {r.k: r.n for r in read_snapshot(spark, f"{base}/t").collect()}

    _log(spark, base, 0, [(k, 1) for k in keys])
    assert len(merge_changes(spark, f"{base}/log", f"{base}/t", _sums, ["k"])) == 16
    assert stored() == dict.fromkeys(keys, 1)
    before = read_note(spark, f"{base}/t").folders
    # A merge that broke off before its note.
    spark.createDataFrame([("k1", 99)], "k string, n long").write.parquet(f"{base}/t/rows/broken/bucket=1")
    for _ in range(2):  # the second write stands for a replayed micro-batch
        _log(spark, base, 1, [("k7", 5), ("k7", 1), ("new", 1)])
    assert stored() == dict.fromkeys(keys, 1)
    written = merge_changes(spark, f"{base}/log", f"{base}/t", _sums, ["k"])
    assert 1 <= len(written) <= 2
    assert stored() == {**dict.fromkeys(keys, 1), "k7": 7, "new": 1}
    after = read_note(spark, f"{base}/t").folders
    assert {b for b in after if after[b] != before.get(b)} == written
    assert merge_changes(spark, f"{base}/log", f"{base}/t", _sums, ["k"]) == set()


def test_versions_are_kept_and_folded_when_read(spark, monkeypatch):
    base = new_run_dir(spark, "test-versions")
    monkeypatch.setattr("fareway.streaming.keyed.MOST_FOLDERS", 2)
    want = {"a": 0, "b": 0}
    for batch, folders in enumerate([1, 2, 1, 2]):  # the third merge folds what is stored
        _log(spark, base, batch, [("a", 1), ("a", 2), ("b", batch)])
        merge_changes(spark, f"{base}/log", f"{base}/t", _sums, ["k"], buckets=1, keep_versions=True)
        want = {"a": want["a"] + 3, "b": want["b"] + batch}
        assert {r.k: r.n for r in read_snapshot(spark, f"{base}/t", _sums).collect()} == want
        assert len(read_note(spark, f"{base}/t").folders[0]) == folders
    _, added, reached = added_rows(spark, f"{base}/t", 2)
    assert sorted(map(tuple, added.collect())) == [("a", 3), ("b", 3)] and reached == 3


def test_first_rows_are_appended_until_an_earlier_one_comes(spark, monkeypatch):
    base = new_run_dir(spark, "test-first")
    first = lambda rows: rows.groupBy("k").agg(F.min("n").alias("n"))

    def merge(batch, rows):
        _log(spark, base, batch, rows)
        merge_changes(spark, f"{base}/log", f"{base}/t", first, ["k"], first_by=F.struct("n"), buckets=1)
        got = read_snapshot(spark, f"{base}/t").collect()
        assert len({r.k for r in got}) == len(got)
        return {r.k: r.n for r in got}, len(read_note(spark, f"{base}/t").folders[0])

    assert merge(0, [("a", 5), ("b", 5)]) == ({"a": 5, "b": 5}, 1)
    assert merge(1, [("a", 6), ("c", 6)]) == ({"a": 5, "b": 5, "c": 6}, 2)
    assert merge(2, [("a", 7)]) == ({"a": 5, "b": 5, "c": 6}, 2)
    assert merge(3, [("b", 1), ("d", 8)]) == ({"a": 5, "b": 1, "c": 6, "d": 8}, 1)
    monkeypatch.setattr("fareway.streaming.keyed.MOST_FOLDERS", 2)
    assert merge(4, [("e", 9)])[1] == 2
    assert merge(5, [("f", 9)]) == ({"a": 5, "b": 1, "c": 6, "d": 8, "e": 9, "f": 9}, 1)


def test_an_earlier_row_replaces_a_first_row_without_reducing_its_bucket(spark):
    base, reduced = new_run_dir(spark, "test-earlier"), []

    def merge(batch, rows):
        _log(spark, base, batch, rows)
        merge_changes(
            spark, f"{base}/log", f"{base}/t", lambda stored: reduced.append(batch) or stored, ["k"],
            first_by=F.struct("n"), buckets=1, changes_of=lambda new: new.groupBy("k").agg(F.min("n").alias("n")),
        )
        return sorted(map(tuple, read_snapshot(spark, f"{base}/t").collect()))

    assert merge(0, [("a", 5), ("b", 5), ("b", 6)]) == [("a", 5), ("b", 5)]
    assert merge(1, [("b", 2), ("b", 1), ("c", 7)]) == [("a", 5), ("b", 1), ("c", 7)]
    assert reduced == []


def test_new_rows_are_reduced_once_to_append_them(spark, monkeypatch):
    base, plans = new_run_dir(spark, "test-once"), []
    write = keyed._write_buckets

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(keyed, "_write_buckets", watched)
    for batch, rows in enumerate([[("a", 5), ("b", 5)], [("a", 4), ("c", 6), (None, 7)], []]):
        _log(spark, base, batch, rows)
        merge_changes(
            spark, f"{base}/log", f"{base}/t", DataFrame.distinct, ["k"], first_by=F.struct("n"), buckets=2,
            changes_of=lambda new: new.where("k is not null and n <> 99"), newest=batch,
        )
        assert read_note(spark, f"{base}/t").reached == batch
    assert plans[1].count("= 99") == 1
    assert sorted(map(tuple, read_snapshot(spark, f"{base}/t").select("k", "n").collect())) == [("a", 4), ("b", 5), ("c", 6)]


def test_history_derives_only_changed_buckets(spark):
    base = new_run_dir(spark, "test-history")
    chain = lambda rows: rows.groupBy("k").agg(F.sort_array(F.collect_list("n")).alias("all"))

    def merge():
        return merge_changes(spark, f"{base}/log", f"{base}/t", lambda rows: rows.distinct(), ["k"], chain)

    _log(spark, base, 0, [])
    assert merge() == set() and read_snapshot(spark, f"{base}/t").columns == ["k", "all"]
    _log(spark, base, 1, [(f"k{i}", 5) for i in range(100)])
    assert len(merge()) == 16
    _log(spark, base, 2, [("k3", 2)])
    assert len(merge()) == 1
    got = {r.k: r["all"] for r in read_snapshot(spark, f"{base}/t").collect()}
    assert got == {f"k{i}": [5] for i in range(100)} | {"k3": [2, 5]}


def test_small_files_are_combined_without_changing_a_row(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'test-combine')}/t"

    def rows():
        return sorted(r.n for r in read_table_rows(spark, path).collect())

    for batch in range(30):
        write_batch(spark.range(batch, batch + 2).selectExpr("id AS n").coalesce(1), path, batch)
    before, found = rows(), table_files(spark, path)
    assert found.newest == 29
    with monkeypatch.context() as patch:  # known files aren't looked up again
        patch.setattr("fareway.streaming.appended.table_files", None)
        assert combine_small_files(spark, path, found)
    assert not combine_small_files(spark, path) and table_files(spark, path).newest == 29
    assert rows() == before and table_files(spark, path)[0] == 1
    for batch in (30, 31):
        write_batch(spark.range(1).selectExpr("id AS n").coalesce(1), path, batch)
    # A copy that broke off before its note.
    spark.range(9).selectExpr("id AS n").write.parquet(f"{path}-combined/broken")
    assert rows() == sorted([*before, 0, 0])
    assert combine_small_files(spark, path) and rows() == sorted([*before, 0, 0])
    assert spark.read.parquet(path).select("batch_id").distinct().count() == 32  # what streams read stays


def test_tables_of_several_files_and_batches_without_changes(spark, root):
    base = new_run_dir(spark, "test-files")
    one = Inputs.from_folder(root)
    for name in ("ride_messages", "ride_backfill", "city_revisions"):
        spark.read.parquet(table_path(root, name)).repartition(1).write.parquet(table_path(base, name))
    # The change feed's commits stay whole; the topic gets a second and third file.
    inputs = Inputs(stream_path(base, "ride_messages"), stream_path(base, "ride_backfill"), one.lookup_paths, one.spec_path, revisions_path=one.revisions_path)
    layout = LakehouseLayout(f"{base}/lake")
    tables = ["quarantine", *SQL]
    lakehouse.run_lakehouse(spark, inputs, layout, tables)
    con = duck_connection(root)
    for name, sql in SQL.items():
        assert_same_rows(lakehouse.table_rows(spark, layout, name), con, sql)

    before = {n: lakehouse.table_rows(spark, layout, n).count() for n in SQL}
    feed = spark.read.parquet(table_path(root, "ride_backfill"))
    updates = feed.where("_change_type like 'update%'").withColumn("_commit_version", F.lit(10**6).cast("long"))
    updates.coalesce(1).write.mode("append").parquet(table_path(base, "ride_backfill"))
    lakehouse.run_lakehouse(spark, inputs, layout, tables)
    bad = spark.read.parquet(table_path(root, "ride_messages")).limit(3).withColumn("value", F.lit(b"[1"))
    bad.coalesce(1).write.mode("append").parquet(table_path(base, "ride_messages"))
    lakehouse.run_lakehouse(spark, inputs, layout, tables)
    assert {n: lakehouse.table_rows(spark, layout, n).count() for n in SQL} == before

    city = city_stream.run_city_tables(spark, stream_path(base, "city_revisions"), LakehouseLayout(f"{base}/cities"))
    assert city is None
    rows = city_stream.city_table_rows(spark, LakehouseLayout(f"{base}/cities"), "city_history_scd2")
    assert_same_rows(rows, con, city_plans.CITY_HISTORY_SCD2_SQL)
