"""Repair and replay of quarantined messages, against a plain Python version of the rules."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.functions.payload import with_repaired_payload
from fareway.plans import model, staging
from fareway.schemas import RIDE_FIELDS
from fareway.streaming import lakehouse, maintenance, replay
from fareway.streaming.lakehouse import Inputs, LakehouseLayout
from fareway.workspace import new_run_dir
from tests.support import duck_connection

KINDS = {n: {"bigint": int, "double": float, "string": str}[t.simpleString()] for n, t in RIDE_FIELDS}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fits(value, kind):
    if value is None or isinstance(value, bool):
        return value is None
    if kind is int:
        return isinstance(value, int) and -(2**63) <= value < 2**63
    return isinstance(value, (int, float) if kind is float else str)


def repaired_by_hand(text):
    """The repaired payload as a dict, or None."""
    try:
        ride = json.loads(text, parse_constant=lambda c: {}[c])
    except (KeyError, TypeError, ValueError):
        return None
    if not isinstance(ride, dict):
        return None
    missing = KINDS.keys() - ride.keys()
    spelt = Counter(n.translate(LOWER) for n in ride)
    ride = {low if (low := n.translate(LOWER)) in missing and spelt[low] == 1 else n: v for n, v in ride.items()}
    for name, kind in KINDS.items():
        value = ride.get(name)
        if kind is not str and isinstance(value, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?", value):
            number = json.loads(value)
            if fits(number, kind) and math.isfinite(number):
                ride[name] = number
    return ride if all(n in ride and fits(ride[n], k) for n, k in KINDS.items()) else None


def test_repairs_of_single_payloads(spark):
    # Ride payloads made up for the test, each with its own fault.
    good = {n: {int: 7, float: 1.5, str: "x"}[k] for n, k in KINDS.items()}
    without = {n: v for n, v in good.items() if n != "ride_id"}
    changed = [
        without | {"Ride_ID": "a"}, without | {"Ride_ID": "a", "RIDE_ID": "b"}, without | {"r\u0130de_id": "a"}, without,
        good | {"Ride_ID": "extra"}, without | {"RIDE_ID": 5}, without | {"Ride_ID": None, "rating": "4"},
        *[good | {"duration_minutes": v} for v in ("12", "-0", "012", "1.0", "1e3", " 12", "12\n", "", "9223372036854775808", True, [1])],
        *[good | {"rating": v} for v in ("4.50", "4", "-1.5e-3", "1e999", "NaN", ".5", "5.", "+5", "\u0665", {"a": "1"})],
        {n.upper(): str(v) if KINDS[n] is not str else v for n, v in good.items()},
        good | {"passenger_name": 5}, good | {"passenger_name": "2026-01-01", "rating": "3", "note": {"deep": [1, None, "\u00e9\"\\"]}},
    ]
    texts = [json.dumps(c) for c in changed] + ["", "[]", "5", "null", "{", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.fixed for r in with_repaired_payload(df, "text", "fixed").collect()}
    for i, text in enumerate(texts):
        want = repaired_by_hand(text)
        assert (None if got[i] is None else json.loads(got[i])) == want, text


@pytest.mark.parametrize("which", ["main", "odd"])
def test_replay_stages_repaired_rides_once(spark, root, odd_root, which):
    folder = root if which == "main" else odd_root
    inputs, layout = Inputs.from_folder(folder), LakehouseLayout(new_run_dir(spark, "test-replay"))
    lakehouse.run_lakehouse(spark, inputs, layout)
    names = ["rides_raw", "quarantine", "stg_rides"]
    before = {n: lakehouse.table_rows(spark, layout, n).count() for n in names}
    report = replay.replay_quarantine(spark, inputs, layout).collect()

    con = duck_connection(folder)
    known = {r[0] for r in con.execute(f"SELECT DISTINCT ride_id FROM ({staging.STAGE_RIDES_SQL})").fetchall()}
    payloads = {(r[0], r[1]): r[2] for r in con.execute('SELECT "partition", "offset", value FROM ride_messages').fetchall()}
    rides = []
    for row in report:
        ride = None
        if row.reason in ("missing_field", "wrong_type"):
            ride = repaired_by_hand(payloads[row.partition, row.offset].decode())
        ride_id = ride and ride["ride_id"]
        assert (row.repaired, row.ride_id, row.new_ride) == (ride is not None, ride_id, ride_id is not None and ride_id not in known)
        rides += [ride] if ride else []
    assert len(report) == before["quarantine"] and rides

    after = {n: lakehouse.table_rows(spark, layout, n).count() for n in names}
    assert after == before | {"stg_rides": before["stg_rides"] + len(rides)}
    staged = lakehouse.table_rows(spark, layout, "stg_rides")
    again = Counter(r.ride_id for r in staged.where("source = 'replayed'").collect())
    assert again == Counter(r["ride_id"] for r in rides)

    # The maintained tables are those that staging gives, repaired rows instead of the faulty ones.
    wanted = {
        "ride_current_state": staging.current_state_frame(staged), "dim_passengers": model.dim_passengers_frame(staged),
        "dim_booking": model.dim_booking_frame(staged),
    }
    for name, frame in wanted.items():
        assert maintenance.compare_rows(frame, lakehouse.table_rows(spark, layout, name)).first().rows_changed == 0
    fact = lakehouse.table_rows(spark, layout, "fact_rides")
    new = {r.ride_id for r in report if r.new_ride}
    assert fact.where(F.col("ride_id").isin(*new)).count() == len(new)

    # A second replay stages nothing, and a rebuild keeps the repaired rides.
    second = replay.replay_quarantine(spark, inputs, layout).collect()
    assert sum(r.repaired for r in second) == len(rides) and not any(r.new_ride for r in second)
    assert lakehouse.table_rows(spark, layout, "stg_rides").count() == after["stg_rides"]
    if which == "odd":
        _, rebuilt = maintenance.rebuild_derived(spark, inputs, layout)
        assert {r.table_name: r.rows_changed for r in rebuilt.collect()} == dict.fromkeys(maintenance.DERIVED, 0)
