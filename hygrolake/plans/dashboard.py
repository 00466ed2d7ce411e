"""Build and write all thirteen dashboard panels for every sensor."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hygrolake.functions.times import timestamp_ntz_literal
from hygrolake.plans import panels
from hygrolake.plans.panels import Resolution
from hygrolake.plans.warehouse import STAGING, Warehouse, table_sizes
from hygrolake.runtime import run_concurrently
from hygrolake.sources.publishing import replace_table
from hygrolake.sources.scratch import materialize

DEFAULT_RANGE = timedelta(days=90)
DASHBOARD_MARTS = (
    "daily_summary",
    "hourly_profile",
    "extreme_days",
    "humidity_streaks",
)

# Sort columns within a sensor for each panel. Entry order determines the panel ID.
PANELS = {
    "current_temperature": [],
    "current_humidity": [],
    "freshness": [],
    "total_readings": [],
    "timeseries": ["point_time"],
    "rolling_averages": ["point_time"],
    "daily_temperature": ["point_time"],
    "daily_humidity": ["point_time"],
    "temperature_heatmap": ["cell_time"],
    "humidity_heatmap": ["cell_time"],
    "coldest_days": ["rank"],
    "most_humid_days": ["rank"],
    "longest_streaks": ["rank"],
}

# Legend labels for the columns of each time series chart.
LABELS = {
    "timeseries": {
        "temperature_f": "Temperature (°F)",
        "humidity_percent": "Humidity (%)",
    },
    "rolling_averages": {
        "temp_f_7d": "7-day avg temp (°F)",
        "temp_f_30d": "30-day avg temp (°F)",
        "humidity_7d": "7-day avg humidity (%)",
        "humidity_30d": "30-day avg humidity (%)",
    },
    "daily_temperature": {
        "temp_f_min": "Min Temp",
        "temp_f_avg": "Avg Temp",
        "temp_f_max": "Max Temp",
    },
    "daily_humidity": {
        "humidity_min": "Min Humidity",
        "humidity_avg": "Avg Humidity",
        "humidity_max": "Max Humidity",
    },
}


def refresh_dashboard(
    warehouse: Warehouse,
    now: datetime,
    path: str,
    range_from: datetime | None = None,
    range_to: datetime | None = None,
) -> DataFrame:
    """Overwrite the tables at `<path>/<panel ID>_<name>` and return their row and sensor counts.

    `range_to` defaults to `now`, and `range_from` defaults to 90 days before `range_to`.
    """
    range_to = range_to or now
    tables = _build_panels(
        warehouse, now, range_from or range_to - DEFAULT_RANGE, range_to
    )
    return table_sizes(_write_panel_tables(tables, path), "panel_id")


def write_labelled_charts(
    warehouse: Warehouse, range_from: datetime, range_to: datetime, path: str
) -> DataFrame:
    """Write the four time series charts with display labels as column names, and return them in long format."""
    charts = {
        name: df.select(
            "sensor_id",
            "point_time",
            *(col(column).alias(label) for column, label in LABELS[name].items()),
        )
        for name, df in _build_charts(warehouse, range_from, range_to).items()
    }
    unpivoted = (
        df.unpivot(["sensor_id", "point_time"], None, "label", "value").withColumn(
            "panel_id", lit(panel_id)
        )
        for panel_id, df in _write_panel_tables(charts, path).items()
    )
    return reduce(DataFrame.union, unpivoted).select(
        "sensor_id", "panel_id", "label", "point_time", "value"
    )


def _write_panel_tables(
    tables: Mapping[str, DataFrame], path: str
) -> dict[int, DataFrame]:
    """Overwrite the given panel tables, each in its sort order, and return them keyed by panel ID."""
    writes = {
        panel_id: partial(
            replace_table,
            tables[name],
            f"{path}/{panel_id:02d}_{name}",
            ["sensor_id", *sort_columns],
        )
        for panel_id, (name, sort_columns) in enumerate(PANELS.items(), 1)
        if name in tables
    }
    return dict(
        zip(
            writes,
            run_concurrently(
                next(iter(tables.values())).sparkSession, *writes.values()
            ),
        )
    )


def _build_charts(
    warehouse: Warehouse, range_from: datetime, range_to: datetime
) -> dict[str, DataFrame]:
    """Build the panels that are filtered by the selected time range."""
    daily = warehouse.model("daily_summary")
    in_range = col("point_time").between(
        timestamp_ntz_literal(range_from), timestamp_ntz_literal(range_to)
    )
    if range_to - range_from <= panels.MAX_RAW_RANGE:
        resolution = Resolution.RAW
        points = panels.raw_points(warehouse.model(STAGING)).where(in_range)
    else:
        resolution = Resolution.DAILY
        points = panels.day_points(daily).where(in_range)
    daily_ranges = panels.format_daily_ranges(daily).where(in_range)
    return {
        "timeseries": panels.format_timeseries(points, resolution, "sensor_id"),
        "rolling_averages": panels.compute_moving_averages(
            points, resolution, "sensor_id"
        ),
        "daily_temperature": daily_ranges.drop(*LABELS["daily_humidity"]),
        "daily_humidity": daily_ranges.drop(*LABELS["daily_temperature"]),
    }


def _build_panels(
    warehouse: Warehouse, now: datetime, range_from: datetime, range_to: datetime
) -> dict[str, DataFrame]:
    """Build all panels, keyed by name. The first four share a single scan of the readings."""
    latest = materialize(panels.latest_readings(warehouse.model(STAGING)))
    conditions = panels.with_colours(latest)
    freshness = panels.with_freshness(
        latest.select("sensor_id", col("read_at_utc").alias("last_read_at")), now
    )
    heatmaps = panels.hour_month_heatmaps(warehouse.model("hourly_profile"))
    extreme_days = warehouse.model("extreme_days")
    return {
        "current_temperature": conditions.select(
            "sensor_id", "read_at_utc", "temperature_f", "temperature_band"
        ),
        "current_humidity": conditions.select(
            "sensor_id", "read_at_utc", "humidity_percent", "humidity_band"
        ),
        "freshness": freshness,
        "total_readings": latest.select("sensor_id", "total_readings"),
        **_build_charts(warehouse, range_from, range_to),
        "temperature_heatmap": heatmaps.drop("humidity_avg"),
        "humidity_heatmap": heatmaps.drop("temp_f_avg"),
        "coldest_days": panels.ranked_days(extreme_days, ("coldest",)),
        "most_humid_days": panels.ranked_days(extreme_days, ("most_humid",)),
        "longest_streaks": panels.longest_streaks(warehouse.model("humidity_streaks")),
    }
