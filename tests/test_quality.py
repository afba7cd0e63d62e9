"""Data-quality checks, delivery reports and dimension histories."""

from __future__ import annotations

import pytest

from fareway.plans import quality
from tests.support import assert_same_rows, duck_connection

CASES = [
    (quality.payload_quarantine, quality.PAYLOAD_QUARANTINE_SQL),
    (quality.payload_field_drift, quality.PAYLOAD_FIELD_DRIFT_SQL),
    (quality.partition_offset_gaps, quality.PARTITION_OFFSET_GAPS_SQL),
    (quality.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    (quality.first_seen_rides, quality.FIRST_SEEN_RIDES_SQL),
    (quality.backfill_live_overlap, quality.BACKFILL_LIVE_OVERLAP_SQL),
    (quality.status_reason_conflicts, quality.STATUS_REASON_CONFLICTS_SQL),
    (quality.ride_preview, quality.RIDE_PREVIEW_SQL),
    (quality.passengers_latest, quality.PASSENGERS_LATEST_SQL),
    (quality.passenger_contact_history, quality.PASSENGER_CONTACT_HISTORY_SQL),
    (quality.driver_rating_history, quality.DRIVER_RATING_HISTORY_SQL),
    (quality.late_rides, quality.LATE_RIDES_SQL),
    (quality.invalid_ride_timestamps, quality.INVALID_RIDE_TIMESTAMPS_SQL),
    (quality.double_booked_drivers, quality.DOUBLE_BOOKED_DRIVERS_SQL),
    (quality.vehicle_driver_consistency, quality.VEHICLE_DRIVER_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["main", "odd"])
def test_quality_matches_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "main" else odd_root
    assert_same_rows(job(spark, folder), duck_connection(folder), sql, abs_tol=1e-6)
