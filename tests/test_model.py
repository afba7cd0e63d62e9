"""Gold tables and city-lookup histories, compared with expected-result SQL."""

from __future__ import annotations

import pytest

from fareway.plans import city, model
from tests.support import assert_same_rows, duck_connection

CASES = [
    (model.dim_passengers, model.DIM_PASSENGERS_SQL),
    (model.dim_drivers, model.DIM_DRIVERS_SQL),
    (model.dim_payments, model.DIM_PAYMENTS_SQL),
    (model.dim_booking, model.DIM_BOOKING_SQL),
    (model.fact_rides, model.FACT_RIDES_SQL),
    (model.dim_location, model.DIM_LOCATION_SQL),
    (model.dim_location_history, model.DIM_LOCATION_HISTORY_SQL),
    (model.fact_rides_keyed, model.FACT_RIDES_KEYED_SQL),
    (model.monthly_revenue_rollup, model.MONTHLY_REVENUE_ROLLUP_SQL),
    (city.city_change_feed, city.CITY_CHANGE_FEED_SQL),
    (city.city_history_scd2, city.CITY_HISTORY_SCD2_SQL),
    (city.city_lookup_latest, city.CITY_LOOKUP_LATEST_SQL),
    (city.city_revision_lag, city.CITY_REVISION_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["main", "odd"])
def test_gold_matches_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "main" else odd_root
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_wide_table_matches_sql(spark, root):
    from fareway.plans.staging import RideTables

    wide = model.build_wide_table(RideTables(spark, root))
    # 43 ride fields, 4 staging columns and 20 lookup columns.
    assert len(wide.columns) == 67
    assert_same_rows(wide, duck_connection(root), model.WIDE_TABLE_SQL)
