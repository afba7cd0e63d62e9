"""Per-ride jobs: pricing, checks, label encoding, text and lookups."""

from __future__ import annotations

import json
import random

import pytest

from fareway.plans import rides
from fareway.plans.staging import RideTables
from tests.support import assert_same_rows, duck_connection

CASES = [
    (rides.reprice_standard_rates, rides.REPRICE_STANDARD_RATES_SQL),
    (rides.reprice_by_vehicle_type, rides.REPRICE_BY_VEHICLE_TYPE_SQL),
    (rides.fare_discrepancies, rides.FARE_DISCREPANCIES_SQL),
    (rides.rate_card_revenue_gap, rides.RATE_CARD_REVENUE_GAP_SQL),
    (rides.trip_timeline_check, rides.TRIP_TIMELINE_CHECK_SQL),
    (rides.encode_lookup_labels, rides.ENCODE_LOOKUP_LABELS_SQL),
    (rides.clean_ride_text, rides.CLEAN_RIDE_TEXT_SQL),
    (rides.passenger_email_check, rides.PASSENGER_EMAIL_CHECK_SQL),
    (rides.ride_payment_lookup, rides.RIDE_PAYMENT_LOOKUP_SQL),
    (rides.ride_city_roles, rides.RIDE_CITY_ROLES_SQL),
    (rides.wide_table_filtered, rides.WIDE_TABLE_FILTERED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["main", "odd"])
def test_rides_match_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "main" else odd_root
    assert_same_rows(job(spark, folder), duck_connection(folder), sql, abs_tol=1e-6)


def test_half_up_rounding(spark):
    from fareway.functions.pricing import price

    # 1.53 miles x 1.75 = 2.6775 -> 2.68; 0.01 x 1.75 = 0.0175 -> 0.02; a
    # binary double rounding would give 2.67 for 2.675.
    df = spark.createDataFrame([(1.53, 10, 1.0, 0.0), (0.01, 0, 1.0, 0.0), (1.0, 1, 1.5, 2.675)], "d double, m long, s double, t double")
    fares = price("d", "m", "s", "t")
    got = [r.asDict() for r in df.select(*[fares[k].alias(k) for k in rides.FARES]).collect()]
    assert got[0]["distance_fare"] == 2.68 and got[0]["time_fare"] == 3.5
    assert got[1]["distance_fare"] == 0.02
    assert got[2]["total_fare"] == round(round((1.75 + 0.35 + 2.5) * 1.5 + 1e-9, 2) + 2.675 + 1e-9, 2)


def test_fares_use_every_digit(spark):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from fareway.functions.pricing import price

    rng = random.Random(4)
    rides_in = [(2.0028571428571427, 7, 1.0, 0.1 + 0.2, 2.5, 1.75, 0.35), (2.002857142857143, 7, 1.1 * 3, 0.005, 2.5, 1.75, 0.35),
                (1e-7, 0, 1.5, 0.0, 2.5, 1.75, 0.35), (1.2e7, 100, 2.0, -0.005, 2.5, 10.0, 0.35), (-1.5, 1, 1.0, 0.0, 0.0, 1.75, 0.35)]
    rides_in += [(rng.uniform(0, 50), rng.randrange(90), rng.uniform(1, 3), rng.uniform(0, 9), 2.5 * 1.1, rng.random(), rng.random())
                 for _ in range(300)]

    def cents(x):
        return x.quantize(Decimal("0.01"), ROUND_HALF_UP)

    want = []
    with localcontext(prec=100):
        for ride in rides_in:
            distance, minutes, surge, tip, base, per_mile, per_minute = (Decimal(repr(v)) for v in ride)
            by_distance, by_time = cents(distance * per_mile), cents(minutes * per_minute)
            subtotal = cents((by_distance + by_time + base) * surge)
            want.append(tuple(map(float, (by_distance, by_time, subtotal, cents(subtotal + tip)))))
    df = spark.createDataFrame(
        [(k, *ride) for k, ride in enumerate(rides_in)],
        "k int, d double, m long, s double, t double, base double, mile double, minute double",
    )
    fares = price("d", "m", "s", "t", "base", "mile", "minute")
    got = df.select("k", *[fares[f].alias(f) for f in rides.FARES]).orderBy("k").collect()
    assert [tuple(r)[1:] for r in got] == want


def test_published_messages_parse_back(spark, root):
    from fareway.plans.staging import live_rides
    from fareway.schemas import RIDE_COLUMNS

    t = RideTables(spark, root)
    published = rides.publish_frame(t.current_state)
    value = published.select("value").first()[0]
    assert set(json.loads(value)) == set(RIDE_COLUMNS)
    as_messages = published.selectExpr(
        "CAST(value AS BINARY) AS value", "0 AS partition", "CAST(0 AS BIGINT) AS offset", "current_timestamp() AS timestamp"
    )
    back = live_rides(as_messages).select(*RIDE_COLUMNS)
    original = t.current_state.select(*RIDE_COLUMNS)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_email_rule(spark):
    from fareway.functions.rides import email_valid

    # Made-up addresses for the test.
    cases = [
        ("a.b@example.org", True),
        ("no-at.example.org", False),
        ("a@example.o", False),
        ("", False),
        (None, False),
        ("a@example.org\n", True),
        ("a@example.org\r\n", False),
        ("A.B@EXAMPLE.ORG", True),
        ("a b@example.org", False),
        ("é@example.org", False),
    ]
    df = spark.createDataFrame(cases, "e string, want boolean")
    got = df.select(email_valid("e").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_clean_text_is_idempotent(spark):
    from fareway.functions.rides import capitalize_first, one_line

    df = spark.createDataFrame([("1 Main St\nUnit 2\r\n", "tESLA model"), (None, None), ("", "")], "a string, m string")
    once = df.select(one_line("a").alias("a"), capitalize_first("m").alias("m"))
    twice = once.select(one_line("a").alias("a"), capitalize_first("m").alias("m"))
    assert once.collect() == twice.collect()
    assert once.first().a == "1 Main St, Unit 2\r, " and once.first().m == "Tesla model"


def test_publish_writes_one_message_per_ride(spark, root):
    published = rides.publish_ride_messages(spark, root)
    current = RideTables(spark, root).current_state
    assert published.count() == current.count()
    assert published.select("ride_id").distinct().count() == current.count()


def test_strict_timestamps_fail_lenient_null(spark):
    from fareway.functions.payload import read_timestamps

    # Made-up ride times for the test, one of them unreadable.
    df = spark.createDataFrame(
        [("2026-01-13T00:34:48.657695", "2026-01-13 00:35:48", None), ("not a time", "2026-02-30T00:00:00", "2026-01-13T00:34:48+01:00")],
        "booking_timestamp string, pickup_timestamp string, dropoff_timestamp string",
    )
    lenient = read_timestamps(df).collect()
    assert lenient[0].booking_timestamp is not None and lenient[0].pickup_timestamp is not None
    assert lenient[1].booking_timestamp is None and lenient[1].pickup_timestamp is None and lenient[1].dropoff_timestamp is None
    with pytest.raises(Exception, match="unreadable"):
        read_timestamps(df, strict=True).collect()
