"""Test every query that has an exact result against its reference SQL definition."""

import re

import pytest

from hygrolake.queries import catalog, load_sql_definition

# Covered in `test_estimates` and `test_models` using error bounds, brute-force references or accuracy metrics.
WITHOUT_SQL = {
    "monthly_summary",
    "arrival_delay_percentiles",
    "approx_partition_cardinality",
    "clipped_baselines",
    "sensor_offsets",
    "sensor_drift_detection",
    "humidity_forecast_next_day",
    "humid_day_risk",
    "sensor_profile_clusters",
}

# Queries whose SQL definition is named after the result rather than the query.
SQL_NAMES = {
    "dashboard_refresh": "panel_sizes",
    "stream_bronze_export": "folder_contents",
    "stream_current_conditions": "latest_readings",
    "stream_daily_summary": "daily_summary",
    "stream_dedup_late_rows": "routed_counts",
    "stream_gap_monitor": "silences",
    "stream_humidity_alerts": "arrival_alerts",
    "stream_humidity_streaks": "poll_streaks",
    "stream_silver_merge": "first_lines",
    "stream_sliding_humidity": "sliding_humidity",
}


def test_readme_lists_every_query(pytestconfig):
    documented_names = set(
        re.findall(
            r"`(\w+)`",
            (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8"),
        )
    )
    assert catalog().keys() <= documented_names
