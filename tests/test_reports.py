"""Reports over the ride current state, compared with expected-result SQL."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from fareway.plans import reports
from tests.support import assert_same_rows, duck_connection, rows_of_duck

EXACT = [
    (reports.revenue_by_region_vehicle_type, reports.REVENUE_BY_REGION_VEHICLE_TYPE_SQL),
    (reports.daily_city_rides, reports.DAILY_CITY_RIDES_SQL),
    (reports.cancellation_by_city_reason, reports.CANCELLATION_BY_CITY_REASON_SQL),
    (reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    (reports.top_drivers_by_revenue, reports.TOP_DRIVERS_BY_REVENUE_SQL),
    (reports.top_passengers_by_spend, reports.TOP_PASSENGERS_BY_SPEND_SQL),
    (reports.hourly_demand, reports.HOURLY_DEMAND_SQL),
    (reports.surge_by_hour, reports.SURGE_BY_HOUR_SQL),
    (reports.rating_by_vehicle_make, reports.RATING_BY_VEHICLE_MAKE_SQL),
    (reports.city_pair_flows, reports.CITY_PAIR_FLOWS_SQL),
    (reports.driver_daily_activity, reports.DRIVER_DAILY_ACTIVITY_SQL),
    (reports.passenger_monthly_cohorts, reports.PASSENGER_MONTHLY_COHORTS_SQL),
    (reports.driver_shift_sessions, reports.DRIVER_SHIFT_SESSIONS_SQL),
    (reports.peak_trips_in_progress, reports.PEAK_TRIPS_IN_PROGRESS_SQL),
    (reports.daily_revenue_revisions, reports.DAILY_REVENUE_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["main", "odd"])
def test_report_matches_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "main" else odd_root
    assert_same_rows(job(spark, folder), duck_connection(folder), sql, rel=1e-9, abs_tol=1e-6)


def _rank_ok(values, got, q):
    """``got`` is a value whose rank is within 1% of the exact rank ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    lo, hi = max(1, target - slack), min(n, target + slack)
    return any(values[i - 1] == got for i in range(lo, hi + 1))


def test_fare_quantiles_within_rank_error(spark, root):
    con = duck_connection(root)
    from fareway.plans.staging import CURRENT_STATE_SQL

    fares = defaultdict(list)
    for vt, fare in rows_of_duck(con, f"SELECT vehicle_type_id, total_fare FROM ({CURRENT_STATE_SQL}) WHERE total_fare IS NOT NULL"):
        fares[vt].append(fare)
    got = reports.fare_quantiles_by_vehicle_type(spark, root).collect()
    assert {r.vehicle_type_id for r in got} == set(fares)
    for r in got:
        vals = fares[r.vehicle_type_id]
        assert r.rides == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, v, q), (r, q)


def test_delivery_lag_within_rank_error(spark, root):
    con = duck_connection(root)
    lags = defaultdict(list)
    for day, lag in rows_of_duck(con, reports.DELIVERY_LAG_EXACT_SQL):
        lags[day].append(lag)
    got = reports.delivery_lag_quantiles(spark, root).collect()
    assert {r.day for r in got} == set(lags)
    for r in got:
        vals = lags[r.day]
        assert r.messages == len(vals)
        assert math.isclose(r.max_lag, max(vals), abs_tol=1e-6)
        assert _rank_ok(vals, r.p50_lag, 0.5) and _rank_ok(vals, r.p99_lag, 0.99)


def test_approx_passengers_close_to_exact(spark, root):
    con = duck_connection(root)
    exact = {(d, c): (r, p) for d, c, r, p in rows_of_duck(con, reports.APPROX_DAILY_PASSENGERS_EXACT_SQL)}
    got = reports.approx_daily_passengers_by_city(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        rides, passengers = exact[(r.day, r.pickup_city_id)]
        assert r.rides == rides
        assert r.passengers <= r.rides
        assert abs(r.passengers - passengers) <= 0.05 * passengers
