"""New payload fields become typed staging columns, however the topic is split into runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fareway.plans.staging import STAGE_RIDES_SQL
from fareway.schemas import ENVELOPE_SCHEMA, STAGE_COLUMNS
from fareway.streaming import grown_staging as grown
from fareway.streaming.lakehouse import Inputs, LakehouseLayout, run_landing
from fareway.workspace import new_run_dir
from tests.support import assert_same_rows, duck_connection

START = dt.datetime(2026, 3, 1)

# Made-up payloads: each text is one message.
FIRST = [
    '{"ride_id": "a", "promo": 5, "Pool": true, "source": "app", "note": null}',
    '{"ride_id": "b", "PROMO": 7, "zone": 12345678901234567890, "steps": 1.0}',
    '{"Ride_Id": "c", "stops": [1, {"x": null}], "é": 1, "É": "two"}',
    "[1]", "no json", '{"ride_id": "d"}', '{"dup": 1, "DUP": null, "dup": 2}',
]
SECOND = ['{"ride_id": "e", "promo": 2.5, "pool": 1}', '{"ride_id": "f", "promo": 9, "stops": "none"}']


def _write(spark, path, texts, offset):
    rows = [(None, t.encode(), "rides", 0, offset + i, START + dt.timedelta(minutes=offset + i), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def two_runs(spark, odd_root):
    """The same messages staged in two runs and in one."""
    base = Inputs.from_folder(odd_root)
    layouts = []
    for parts in ([FIRST, SECOND], [FIRST + SECOND]):
        folder, offset, seen = new_run_dir(spark, "test-grown"), 0, []
        inputs = Inputs(f"{folder}/topic", base.backfill_path, base.lookup_paths, base.spec_path)
        layout = LakehouseLayout(f"{folder}/lakehouse")
        for texts in parts:
            _write(spark, inputs.topic_path, texts, offset)
            offset += len(texts)
            run_landing(spark, inputs, layout)
            grown.run_grown_staging(spark, inputs, layout)
            seen.append({r.field: r.type for r in grown.added_fields(spark, layout).collect()})
        layouts.append((layout, seen))
    return layouts


def test_types_widen_between_runs(two_runs):
    _, (before, after) = two_runs[0]
    assert before == {
        "promo": "bigint", "pool": "boolean", "source": "string", "zone": "double", "steps": "double",
        "stops": "string", "é": "bigint", "É": "string", "dup": "bigint",
    }
    assert after == before | {"promo": "double", "pool": "string"}


def test_splitting_into_runs_changes_nothing(spark, two_runs):
    (split, _), (whole, _) = two_runs
    fields = [sorted(grown.added_fields(spark, layout).collect()) for layout in (split, whole)]
    assert fields[0] == fields[1]
    promo = next(r for r in fields[0] if r.field == "promo")
    assert (promo.messages, promo.first_timestamp) == (4, START)
    rows = [grown.grown_staging(spark, layout) for layout in (split, whole)]
    assert rows[0].columns == rows[1].columns
    assert rows[0].exceptAll(rows[1]).count() == 0 and rows[0].count() == rows[1].count()


def test_earlier_values_are_kept_in_the_wider_type(spark, two_runs):
    rows = grown.grown_staging(spark, two_runs[0][0]).where("source = 'live'")
    by_id = {r.ride_id: r for r in rows.where("ride_id is not null").collect()}
    assert [by_id[i].promo for i in "abdef"] == [5.0, 7.0, None, 2.5, 9.0]
    assert (by_id["a"].pool, by_id["e"].pool, by_id["a"].source_) == ("true", "1", "app")
    third = rows.where("offset = 2").first()
    assert json.loads(third.stops) == [1, {"x": None}] and third.ride_id is None
    assert by_id["f"].stops == "none"
    assert rows.where("offset = 6").first().dup == 2


@pytest.mark.parametrize("which", ["main", "odd"])
def test_given_topic(spark, root, odd_root, which):
    folder = root if which == "main" else odd_root
    layout, inputs = LakehouseLayout(new_run_dir(spark, "test-grown")), Inputs.from_folder(folder)
    run_landing(spark, inputs, layout)
    grown.run_grown_staging(spark, inputs, layout)
    con = duck_connection(folder)
    assert_same_rows(grown.added_fields(spark, layout), con, grown.NEW_PAYLOAD_FIELDS_SQL)
    assert_same_rows(grown.grown_staging(spark, layout).select(*STAGE_COLUMNS), con, STAGE_RIDES_SQL)
