"""Every batch query of the library by name, as a runner (spark, tables_dir).

The runners read the named tables from a folder and return the query's
DataFrame; jobs that write results write under a fresh folder of the
session's shared folder and return what they wrote.  The streaming jobs
live in :mod:`fleetlens.streaming.jobs`; they read landing folders instead.
"""

from __future__ import annotations

from fleetlens.plans import (connections, delays, jobs, models, network, next_stop, quality, reports,
                             trips)

QUERIES = {
    "approx_delay_quantiles_by_type": delays.run_approx_delay_quantiles_by_type,
    "avg_delay_by_type": reports.run_avg_delay_by_type,
    "bearing_movement_agreement": reports.run_bearing_movement_agreement,
    "bunching_events": trips.run_bunching_events,
    "data_quality_summary": quality.run_data_quality_summary,
    "dedupe_repeated_reports": quality.run_dedupe_repeated_reports,
    "delay_by_line": delays.run_delay_by_line,
    "delay_change_per_segment": trips.run_delay_change_per_segment,
    "delay_forecast_model": models.run_delay_forecast_model,
    "delay_histogram_by_type": delays.run_delay_histogram_by_type,
    "delay_outlier_reports": delays.run_delay_outlier_reports,
    "delay_pivot_type_by_hour": delays.run_delay_pivot_type_by_hour,
    "direction_by_type_rollup": reports.run_direction_by_type_rollup,
    "direction_counts_by_bearing": reports.run_direction_counts_by_bearing,
    "direction_counts_by_movement": reports.run_direction_counts_by_movement,
    "direction_counts_last_step": reports.run_direction_counts_last_step,
    "direction_counts_latest_bearing": reports.run_direction_counts_latest_bearing,
    "distance_travelled_per_vehicle_day": trips.run_distance_travelled_per_vehicle_day,
    "distinct_vehicles_by_last_stop": reports.run_distinct_vehicles_by_last_stop,
    "document_schema_drift": jobs.run_document_schema_drift,
    "feed_download_audit": jobs.run_feed_download_audit,
    "feed_latency_by_hour": quality.run_feed_latency_by_hour,
    "flatten_feed_documents": jobs.run_flatten_feed_documents,
    "heading_by_bearing_all_directions": reports.run_heading_by_bearing_all_directions,
    "heading_by_movement_all_directions": reports.run_heading_by_movement_all_directions,
    "headways_at_stop": trips.run_headways_at_stop,
    "hourly_delay_by_type": delays.run_hourly_delay_by_type,
    "idle_vehicles": trips.run_idle_vehicles,
    "inactive_periods": trips.run_inactive_periods,
    "latest_report_per_vehicle": reports.run_latest_report_per_vehicle,
    "line_assignment_history": trips.run_line_assignment_history,
    "load_downloads_into_archive": jobs.run_load_downloads_into_archive,
    "missing_downloads": quality.run_missing_downloads,
    "next_stop_arrival_model": next_stop.run_next_stop_arrival_model,
    "partition_archive_by_day": quality.run_partition_archive_by_day,
    "peak_delay_per_vehicle": reports.run_peak_delay_per_vehicle,
    "position_hotspot_clusters": models.run_position_hotspot_clusters,
    "quarantine_feed_documents": jobs.run_quarantine_feed_documents,
    "report_step_directions": reports.run_report_step_directions,
    "rolling_delay_by_line_30min": delays.run_rolling_delay_by_line_30min,
    "route_stop_sequences": network.run_route_stop_sequences,
    "run_all_reports": jobs.run_all_reports_job,
    "run_reports_on_archive": jobs.run_reports_on_archive_job,
    "snapshot_summary": quality.run_snapshot_summary,
    "southbound_by_bearing": reports.run_southbound_by_bearing,
    "southbound_by_last_step": reports.run_southbound_by_last_step,
    "southbound_by_movement": reports.run_southbound_by_movement,
    "southbound_count_latest": reports.run_southbound_count_latest,
    "speed_anomalies": trips.run_speed_anomalies,
    "stop_network_components": network.run_stop_network_components,
    "stop_dwell_times": trips.run_stop_dwell_times,
    "line_punctuality_by_stop": trips.run_line_punctuality_by_stop,
    "vehicle_utilisation_daily": trips.run_vehicle_utilisation_daily,
    "stop_to_stop_travel_times": trips.run_stop_to_stop_travel_times,
    "stop_transition_pagerank": network.run_stop_transition_pagerank,
    "stop_visits": trips.run_stop_visits,
    "top3_delayed_per_type": delays.run_top3_delayed_per_type,
    "top_delay_reports": reports.run_top_delay_reports,
    "top_delayed_vehicles": reports.run_top_delayed_vehicles,
    "tram_last_stop": reports.run_tram_last_stop,
    "transfer_waits_at_stations": connections.run_transfer_waits_at_stations,
    "travel_time_from_hub": network.run_travel_time_from_hub,
    "upsert_current_positions": jobs.run_upsert_current_positions,
    "validate_vehicle_reports": quality.run_validate_vehicle_reports,
    "vehicle_sessions": trips.run_vehicle_sessions,
    "vehicle_type_classifier": models.run_vehicle_type_classifier,
    "vehicle_type_summary": delays.run_vehicle_type_summary,
    "vehicles_by_last_stop": reports.run_vehicles_by_last_stop,
}
