"""The fleet reports against their reference SQL, on the clean and odd tables."""

from __future__ import annotations

import pytest

from fleetlens.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.run_southbound_by_bearing, R.SOUTHBOUND_BY_BEARING_SQL),
    (R.run_direction_counts_by_bearing, R.DIRECTION_COUNTS_BY_BEARING_SQL),
    (R.run_southbound_count_latest, R.SOUTHBOUND_COUNT_LATEST_SQL),
    (R.run_direction_counts_latest_bearing, R.DIRECTION_COUNTS_LATEST_BEARING_SQL),
    (R.run_heading_by_bearing_all_directions, R.HEADING_BY_BEARING_ALL_DIRECTIONS_SQL),
    (R.run_direction_by_type_rollup, R.DIRECTION_BY_TYPE_ROLLUP_SQL),
    (R.run_report_step_directions, R.REPORT_STEP_DIRECTIONS_SQL),
    (R.run_southbound_by_movement, R.SOUTHBOUND_BY_MOVEMENT_SQL),
    (R.run_direction_counts_by_movement, R.DIRECTION_COUNTS_BY_MOVEMENT_SQL),
    (R.run_southbound_by_last_step, R.SOUTHBOUND_BY_LAST_STEP_SQL),
    (R.run_direction_counts_last_step, R.DIRECTION_COUNTS_LAST_STEP_SQL),
    (R.run_heading_by_movement_all_directions, R.HEADING_BY_MOVEMENT_ALL_DIRECTIONS_SQL),
    (R.run_bearing_movement_agreement, R.BEARING_MOVEMENT_AGREEMENT_SQL),
    (R.run_tram_last_stop, R.TRAM_LAST_STOP_SQL),
    (R.run_peak_delay_per_vehicle, R.PEAK_DELAY_PER_VEHICLE_SQL),
    (R.run_top_delayed_vehicles, R.TOP_DELAYED_VEHICLES_SQL),
    (R.run_top_delay_reports, R.TOP_DELAY_REPORTS_SQL),
    (R.run_vehicles_by_last_stop, R.VEHICLES_BY_LAST_STOP_SQL),
    (R.run_distinct_vehicles_by_last_stop, R.DISTINCT_VEHICLES_BY_LAST_STOP_SQL),
    (R.run_avg_delay_by_type, R.AVG_DELAY_BY_TYPE_SQL),
    (R.run_latest_report_per_vehicle, R.LATEST_REPORT_PER_VEHICLE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, table_sets, run, sql):
    for tables_dir in table_sets:
        assert_same(run(spark, tables_dir), sql, tables_dir)
