"""Reading made-up payloads: which texts are rides, and why others are not."""

from __future__ import annotations

import json

import pytest

from fareway.functions.payload import parse_ride_payloads, valid_json
from fareway.plans.quality import field_drift_frame, quarantine_frame
from fareway.schemas import RIDE_FIELDS

FILLED = {"bigint": 7, "double": 1.5, "string": "text"}
RIDE = {name: FILLED[dtype.simpleString()] for name, dtype in RIDE_FIELDS}
GOOD = json.dumps(RIDE)


def changed(**fields):
    return json.dumps(RIDE | fields)


# Made up: payloads with the reason to set them aside, and the ride id and rating that staging reads.
CASES = {
    GOOD: (None, "text", 1.5),
    f" {GOOD}\n": (None, "text", 1.5),
    changed(extra={"a": [1]}, rating=3): (None, "text", 3.0),
    changed(rating=None): (None, "text", None),
    GOOD[:-1] + ', "ride_id": "last"}': (None, "last", 1.5),
    GOOD[:-1] + ', "extra": 1, "extra": 2}': (None, "text", 1.5),
    '{"rating": "x", ' + GOOD[1:]: (None, "text", 1.5),
    GOOD[:-1] + ', "rating": "x"}': ("wrong_type", "text", 1.5),
    changed(ride_id=5): ("wrong_type", None, 1.5),
    changed(duration_minutes=7.0): ("wrong_type", "text", 1.5),
    changed(rating="NaN"): ("wrong_type", "text", None),
    '{"ride_id": "a"}': ("missing_field", "a", None),
    "{}": ("missing_field", None, None),
    GOOD + ',"q":{"b":1}': ("malformed", None, None),
    GOOD + ',"p":{"ride_id":"evil"}': ("malformed", None, None),
    GOOD + ',{"ride_id":"evil"}': ("malformed", None, None),
    GOOD + "]": ("malformed", None, None),
    GOOD + GOOD: ("malformed", None, None),
    GOOD[:-5]: ("malformed", None, None),
    GOOD.replace('"', "'"): ("malformed", None, None),
    changed(rating=float("nan")): ("malformed", None, None),
    f"[{GOOD}]": ("not_object", None, None),
    "5": ("not_object", None, None),
    "null": ("not_object", None, None),
    '"text"': ("not_object", None, None),
    " \n": ("empty", None, None),
    "": ("empty", None, None),
}


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(0, n, text.encode()) for n, text in enumerate(CASES)] + [(1, 0, None), (1, 1, GOOD.encode()[:-2] + b'\xff"}')]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr("*", "timestamp '2026-01-01' AS timestamp")


def test_reasons_to_set_payloads_aside(messages):
    got = {(r.partition, r.offset): r.reason for r in quarantine_frame(messages).collect()}
    want = {(0, n): reason for n, (reason, _, _) in enumerate(CASES.values()) if reason}
    assert got == want | {(1, 0): "null", (1, 1): "malformed"}


def test_fields_that_staging_reads(messages):
    texts = messages.selectExpr("partition", "offset", "cast(value as string) AS t").where("partition = 0")
    got = {r.offset: (r.ride_id, r.rating) for r in parse_ride_payloads(texts, "t", ["offset"], ["ride_id", "rating"]).collect()}
    assert got == {n: tuple(read) for n, (_, *read) in enumerate(CASES.values())}
    valid = {r.offset for r in texts.where(valid_json("t")).collect()}
    assert valid == {n for n, (reason, _, _) in enumerate(CASES.values()) if reason not in ("malformed", "empty")}


def test_drift_counts_every_object_once(messages):
    got = {(r.field, r.kind): r.messages for r in field_drift_frame(messages).collect()}
    assert got.pop(("extra", "extra")) == 2
    assert got.pop(("ride_id", "missing")) == 1
    assert set(got.values()) == {2} and len(got) == len(RIDE_FIELDS) - 1


def test_a_payload_is_parsed_once_for_a_filtered_column(messages):
    texts = messages.selectExpr("cast(value as string) AS t")
    rides = parse_ride_payloads(texts, "t", names=["booking_timestamp"]).where("length(booking_timestamp) > 3")
    plan = rides._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1 and "ride_id" not in plan


def test_a_payload_is_parsed_once_for_its_reason(messages):
    plan = quarantine_frame(messages)._jdf.queryExecution().executedPlan().toString()
    # Texts that are no object are read once more in each of the two parts of valid_json.
    assert plan.count("from_json(") == 3
