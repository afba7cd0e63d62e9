"""Every job by name: a function of (SparkSession, input folder) returning a DataFrame."""

from __future__ import annotations

from fareway.plans import checks, city, learning, model, quality, reports, rides, staging, tables
from fareway.streaming import city as city_stream
from fareway.streaming import grown_staging, lakehouse, maintenance, publishing, replay, windows

JOBS = {
    # Landing, staging and the incremental lakehouse.
    "land_ride_messages": lakehouse.land_ride_messages,
    "stage_rides": lakehouse.stage_rides,
    "stage_new_payload_fields": grown_staging.stage_new_payload_fields,
    "payload_quarantine": lakehouse.payload_quarantine,
    "replay_quarantined_messages": replay.replay_quarantined_messages,
    "incremental_lakehouse_run": lakehouse.incremental_lakehouse_run,
    "weekly_lakehouse_runs": maintenance.weekly_lakehouse_runs,
    "rebuild_derived_tables": maintenance.rebuild_derived_tables,
    "compact_stored_tables": maintenance.compact_stored_tables,
    "publish_ride_changes": publishing.publish_ride_changes,
    "backfill_append_only_feed": staging.backfill_append_only_feed,
    "backfill_snapshot": tables.backfill_snapshot,
    "refresh_lookups": tables.refresh_lookups,
    # Gold tables and histories, maintained incrementally.
    "dim_passengers": lakehouse.dim_passengers,
    "dim_drivers": lakehouse.dim_drivers,
    "dim_payments": lakehouse.dim_payments,
    "dim_booking": lakehouse.dim_booking,
    "fact_rides": lakehouse.fact_rides,
    "dim_location": lakehouse.dim_location,
    "ride_current_state": lakehouse.ride_current_state,
    "passengers_latest": lakehouse.passengers_latest,
    "passenger_contact_history": lakehouse.passenger_contact_history,
    "driver_rating_history": lakehouse.driver_rating_history,
    "first_seen_rides": lakehouse.first_seen_rides,
    "city_change_feed": city_stream.city_change_feed,
    "city_history_scd2": city_stream.city_history_scd2,
    "city_lookup_latest": city_stream.city_lookup_latest,
    "windowed_city_bookings": windows.windowed_city_bookings,
    "dim_location_history": model.dim_location_history,
    "fact_rides_keyed": model.fact_rides_keyed,
    "monthly_revenue_rollup": model.monthly_revenue_rollup,
    # Reports.
    "revenue_by_region_vehicle_type": reports.revenue_by_region_vehicle_type,
    "daily_city_rides": reports.daily_city_rides,
    "cancellation_by_city_reason": reports.cancellation_by_city_reason,
    "payment_method_mix": reports.payment_method_mix,
    "top_drivers_by_revenue": reports.top_drivers_by_revenue,
    "top_passengers_by_spend": reports.top_passengers_by_spend,
    "hourly_demand": reports.hourly_demand,
    "surge_by_hour": reports.surge_by_hour,
    "rating_by_vehicle_make": reports.rating_by_vehicle_make,
    "city_pair_flows": reports.city_pair_flows,
    "driver_daily_activity": reports.driver_daily_activity,
    "passenger_monthly_cohorts": reports.passenger_monthly_cohorts,
    "fare_quantiles_by_vehicle_type": reports.fare_quantiles_by_vehicle_type,
    "approx_daily_passengers_by_city": reports.approx_daily_passengers_by_city,
    "delivery_lag_quantiles": reports.delivery_lag_quantiles,
    "driver_shift_sessions": reports.driver_shift_sessions,
    "peak_trips_in_progress": reports.peak_trips_in_progress,
    "daily_revenue_revisions": reports.daily_revenue_revisions,
    "city_revision_lag": city.city_revision_lag,
    "vehicle_driver_consistency": quality.vehicle_driver_consistency,
    "double_booked_drivers": quality.double_booked_drivers,
    # Data quality.
    "late_rides": quality.late_rides,
    "duplicate_deliveries": quality.duplicate_deliveries,
    "backfill_live_overlap": quality.backfill_live_overlap,
    "ride_preview": quality.ride_preview,
    "payload_field_drift": quality.payload_field_drift,
    "partition_offset_gaps": quality.partition_offset_gaps,
    "status_reason_conflicts": quality.status_reason_conflicts,
    "invalid_ride_timestamps": quality.invalid_ride_timestamps,
    "lookup_miss_report": quality.lookup_miss_report,
    "gold_reconciliation": checks.gold_reconciliation,
    "data_quality_summary": checks.data_quality_summary,
    # Per-ride rules.
    "rate_card_revenue_gap": rides.rate_card_revenue_gap,
    "ride_payment_lookup": rides.ride_payment_lookup,
    "ride_city_roles": rides.ride_city_roles,
    "wide_table_filtered": rides.wide_table_filtered,
    "passenger_email_check": rides.passenger_email_check,
    "reprice_standard_rates": rides.reprice_standard_rates,
    "reprice_by_vehicle_type": rides.reprice_by_vehicle_type,
    "fare_discrepancies": rides.fare_discrepancies,
    "trip_timeline_check": rides.trip_timeline_check,
    "encode_lookup_labels": rides.encode_lookup_labels,
    "clean_ride_text": rides.clean_ride_text,
    "publish_ride_messages": rides.publish_ride_messages,
    # Models.
    "cancellation_risk_model": learning.cancellation_risk_model,
    "fare_estimate_model": learning.fare_estimate_model,
    "pickup_hotspots": learning.pickup_hotspots,
    "city_demand_forecast": learning.city_demand_forecast,
}
