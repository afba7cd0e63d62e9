"""Generic operators against brute-force Python versions on made-up rows,
including one hot key spread over many time buckets and null attributes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fareway.operators.joins import JoinStep, split_select_list, wide_table
from fareway.operators.neighbours import with_neighbour, with_running_sum
from fareway.operators.overlaps import overlapping_pairs
from fareway.operators.relational import row_digest
from fareway.operators.scd import pick_by_key, pick_by_rare_key, scd1, scd2
from fareway.streaming.maintenance import compare_rows

BASE = dt.datetime(2026, 1, 1)


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for key, n in [("hot", 400), ("b", 30), ("c", 1)]:
        offsets = rnd.sample(range(0, 10 * 3600), n)
        for o in offsets:
            rows.append((key, BASE + dt.timedelta(seconds=o), rnd.choice([1, 2, 3])))
    return rows


def test_neighbours_and_running_sum_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long")
    ten_minutes = 600_000_000
    prev = with_neighbour(df, ["k"], "ts", F.col("ts"), "prev_ts", "previous", ten_minutes)
    both = with_neighbour(prev, ["k"], "ts", F.col("ts"), "next_ts", "next", ten_minutes)
    summed = with_running_sum(both, ["k"], "ts", "v", "run", ten_minutes)
    got = {(r.k, r.ts): (r.prev_ts, r.next_ts, r.run) for r in summed.collect()}
    by_key = {}
    for k, ts, v in rows:
        by_key.setdefault(k, []).append((ts, v))
    for k, items in by_key.items():
        items.sort()
        total = 0
        for i, (ts, v) in enumerate(items):
            total += v
            want_prev = items[i - 1][0] if i > 0 else None
            want_next = items[i + 1][0] if i + 1 < len(items) else None
            assert got[(k, ts)] == (want_prev, want_next, total)


def _brute_scd2(rows):
    """Type 2 history by the rule, one key at a time."""
    out = []
    by_key = {}
    for k, seq, a, b in rows:
        if k is None or seq is None:
            continue
        by_key.setdefault(k, {}).setdefault(seq, []).append((a, b))
    nulls_low = lambda t: tuple((x is not None, x) for x in t)
    for k, seqs in by_key.items():
        versions = []
        prev = None
        for seq in sorted(seqs):
            attrs = max(seqs[seq], key=nulls_low)
            if prev is None or attrs != prev:
                versions.append((seq, attrs))
            prev = attrs
        for i, (seq, attrs) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, *attrs, seq, nxt, nxt is None))
    return sorted(out, key=str)


def test_scd2_matches_brute_force(spark):
    t = lambda h: BASE + dt.timedelta(hours=h)
    # Made-up change feed: repeats, a tie on one sequence value, nulls in
    # attributes, a null key and a null sequence, and out-of-order delivery.
    rows = [
        ("k1", t(5), "x", None), ("k1", t(1), "x", None), ("k1", t(2), "x", None), ("k1", t(3), "y", "p"),
        ("k1", t(3), "y", None), ("k1", t(4), "x", None), ("k1", t(4), "x", None), ("k2", t(1), None, None),
        ("k2", t(7), None, None), ("k2", t(9), "z", "q"), (None, t(1), "x", "x"), ("k3", None, "x", "x"),
    ]
    df = spark.createDataFrame(rows, "k string, seq timestamp, a string, b string")
    got = sorted([tuple(r) for r in scd2(df, ["k"], "seq", ["a", "b"], bucket_micros=3_600_000_000).collect()], key=str)
    assert got == _brute_scd2(rows)
    # Any split into slices processed together gives the same history.
    shuffled = spark.createDataFrame(list(reversed(rows)), "k string, seq timestamp, a string, b string")
    assert sorted([tuple(r) for r in scd2(shuffled, ["k"], "seq", ["a", "b"]).collect()], key=str) == got


def test_scd1_first_and_last(spark):
    t = lambda h: BASE + dt.timedelta(hours=h)
    rows = [("k", t(1), "a"), ("k", t(3), None), ("k", t(2), "b"), ("j", t(1), "z")]
    df = spark.createDataFrame(rows, "k string, seq timestamp, v string")
    last = {r.k: r.v for r in scd1(df, ["k"], ["seq"], ["v"], keep="last").collect()}
    first = {r.k: r.v for r in scd1(df, ["k"], ["seq"], ["v"], keep="first").collect()}
    assert last == {"k": None, "j": "z"} and first == {"k": "a", "j": "z"}


def test_rare_keys_are_picked_without_moving_lone_rows(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("concat('k', id % 2900) k", "id n", "if(id % 7 = 0, null, repeat('x', 50)) text")
    for bits in (1 << 25, 1 << 8):  # the small filter is hit by many keys that don't repeat
        monkeypatch.setattr("fareway.operators.scd._FILTER_BITS", bits)
        for last in (True, False):
            want, got = (f(rows, ["k"], ["k", "n", "text"], F.col("n"), last, "rows") for f in (pick_by_key, pick_by_rare_key))
            assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert pick_by_rare_key(rows.limit(0), ["k"], ["k", "n"], F.col("n"), True).count() == 0


def test_select_list_split():
    assert split_select_list("a.x AS y, coalesce(b, 'p,q') AS z, c") == ["a.x AS y", "coalesce(b, 'p,q') AS z", "c"]


def test_wide_table_keeps_unmatched_and_doubles_duplicate_keys(spark):
    base = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id long, city_id long")
    cities = spark.createDataFrame([(10, "A"), (10, "A2"), (12, "C")], "city_id long, name string")
    spec = [
        JoinStep(1, "rides", "*"),
        JoinStep(2, "cities AS pc", "pc.name AS pickup_name", "", "base.city_id = pc.city_id"),
    ]
    got = sorted(tuple(r) for r in wide_table(base, spec, {"cities": cities}).collect())
    assert got == [(1, 10, "A"), (1, 10, "A2"), (2, 11, None), (3, None, None)]
    filtered = wide_table(base, spec, {"cities": cities}, extra_where=["pc.name = 'A'"]).collect()
    assert [tuple(r) for r in filtered] == [(1, 10, "A")]


def test_overlapping_pairs_equal_brute_force(spark):
    """Intervals from a second to centuries long, on bin edges, touching, empty, reversed and null."""
    rnd = random.Random(8)
    rows = []
    for i in range(400):
        start = BASE + dt.timedelta(minutes=rnd.choice([-15, 0, 15, rnd.randrange(-9000, 9000)]))
        length = rnd.choice([0, 1, 900, 901, 3600, 64 * 900, 90 * 86400, -5, 9000 * 86400])
        rows.append((rnd.choice(["hot", "hot", "b", None]), i, start, start + dt.timedelta(seconds=length)))
    rows += [("b", 400, dt.datetime(1930, 1, 1), dt.datetime(2500, 1, 1)), ("b", 401, None, BASE), ("b", 402, BASE, None)]
    df = spark.createDataFrame(rows, "key string, id int, lo timestamp, hi timestamp")
    got = overlapping_pairs(df, "key", "id", "lo", "hi").collect()
    good = sorted((r for r in rows if r[0] and r[2] and r[3] and r[2] < r[3]), key=lambda r: (r[2], r[1]))
    want = [
        (a[0], a[1], b[1], b[2], min(a[3], b[3]))
        for n, a in enumerate(good) for b in good[n + 1:] if a[0] == b[0] and b[2] < a[3]
    ]
    assert len(want) > 1000 and sorted(map(tuple, got)) == sorted(want)


def test_rows_are_compared_by_digests_without_shuffling_their_texts(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", "a", None), ("a", "a", None), (None, None, -0.0)]
    before, after = (spark.createDataFrame(r, "x string, y string, z double") for r in (rows, [*rows[1:], (None, None, 1.0)]))
    assert tuple(compare_rows(before, before).first()) == (5, 5, 0)
    assert tuple(compare_rows(before, after).first()) == (5, 5, 2)
    digests = before.select(row_digest(before.columns).alias("d")).distinct()
    assert digests.count() == 4 and {f.dataType.simpleString() for f in digests.schema["d"].dataType} == {"bigint"}
