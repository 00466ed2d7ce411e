"""Edge-case test data for a small sensor fleet. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from hygrolake.functions.times import EPOCH, TICK
from hygrolake.queries.snapshot import NOW
from tests.rows import (
    DAY,
    HEADER,
    HOUR,
    MINUTE,
    LoggerFile,
    Poll,
    Reading,
    make_logger_file,
    reading,
)

# New York's 2024 daylight saving time transitions, in UTC.
DST_START = datetime(2024, 3, 10, 7)
DST_END = datetime(2024, 11, 3, 6)

BUSY, SEASONAL, DIRTY, STUCK, NEVER_VALID, WITHOUT_CLOCK, WITHOUT_FAHRENHEIT, LONE = (
    range(1, 9)
)
UNKNOWN_SENSOR_ID = 99


def make_tables() -> dict[str, list[tuple]]:
    """Build all input tables, skewed so that one sensor has over a third of the readings."""
    return {
        "readings": readings(),
        "sensor_polls": make_polls(),
        "bronze_files": make_logger_files(),
        "export_marks": export_marks(),
        "silver_marks": silver_marks(),
        "panel_requests": panel_requests(),
        "mail_outages": mail_outages(),
    }


def make_tables_with_duplicates() -> dict[str, list[tuple]]:
    """Build the input tables with one reading, poll and CSV line each duplicated to about a third of its table."""
    tables = make_tables()
    tables["readings"] += [
        reading(NOW - 3 * DAY, humidity) for humidity in [71.5] * 450 + [40.0] * 80
    ]
    tables["sensor_polls"] += [tables["sensor_polls"][40]] * 150
    tables["bronze_files"].append(
        make_logger_file("2024-11", "echo", *["2024-11-05T12:00:00,20,68,71.5"] * 200)
    )
    return tables


def readings() -> list[Reading]:
    rng = random.Random(7)
    rows = (
        _high_volume_readings(rng)
        + _calendar_boundary_readings(rng)
        + _dirty_readings()
    )
    stuck_hour_offsets = [0, 1, 2, 5, 6, 6, 7, 7.5]
    rows += [
        reading(NOW - DAY + hours * HOUR, 55.0 + (hours > 2), sensor_id=STUCK)
        for hours in stuck_hour_offsets
    ]
    rows += [
        reading(NOW - hours * HOUR, 655.35, sensor_id=NEVER_VALID)
        for hours in (6, 30, 53)
    ]
    rows += [reading(None, sensor_id=WITHOUT_CLOCK)] * 2
    rows += [
        reading(
            NOW - days * DAY, 61.0, sensor_id=WITHOUT_FAHRENHEIT, temperature_f=None
        )
        for days in range(18)
    ]
    rows.append(reading(NOW - 2 * HOUR, 60.0, sensor_id=LONE))
    rng.shuffle(rows)
    return rows


def make_polls() -> list[Poll]:
    rng, rows = random.Random(8), []
    for sensor_id, count in [(BUSY, 200), (SEASONAL, 60), (LONE, 1)]:
        polled_at = NOW
        for index in range(count):
            polled_at += rng.choice([0, 10, 30, 30, 60]) * MINUTE
            humidity = rng.choice(
                [_oscillating_humidity(index, rng)] * 12
                + [None, math.nan, 655.35, 59.995]
            )
            error = rng.choice(
                [None] * 9 + ["", "bus error\nno reply", "Zeitüberschreitung"]
            )
            rows.append(
                Poll(
                    len(rows),
                    sensor_id,
                    polled_at,
                    rng.choice([20.5] * 20 + [None, -45.0]),
                    humidity,
                    error,
                )
            )
    return rows + rng.sample(rows, 20)


def make_logger_files() -> list[LoggerFile]:
    exported = sorted(
        row
        for row in readings()
        if row.sensor_id == BUSY and row.read_at < NOW - 5 * DAY
    )
    lines = [
        f"{row.read_at.isoformat()},{row.temperature_c},,{row.humidity_percent}"
        for row in exported
    ]
    valid_lines = [
        "2024-10-31T20:00:00-04:00,1,2,3",
        "2024-11-01T05:30:00+05:30,1.0,2e0,30E-1",
        "2024-11-01T00:00:00Z,-1.5,nan,",
        "2024-10-05T01:02:03.4,,,",
        "2024-10-05T01:02:03.400000,nan,nan,nan",
        "2024-02-29T23:59:59.999999,0,32,100",
    ]
    malformed_lines = [
        HEADER,
        "2024-02-30T00:00:00,1,2,3",
        "2024-10-05T24:00:00,1,2,3",
        "2024-10-05 01:00:00,1,2,3",
        "2024-10-05T01:00,1,2,3",
        "2024-10-05T01:00:00.1234567,1,2,3",
        "2024-10-05T01:00:00,1,5,2,3",
        "2024-10-05T01:00:00,1,2",
        "2024-10-05T01:00:00,1°C,2,3",
        "2024-10-05T01:00:00,NaN,.5,+3",
        "2024-10-05T01:00:00, 1,2,3",
        '"2024-10-05T01:00:00",1,2,3',
        ",1,2,3",
        " ",
        "x" * 50_000,
    ]
    base_file = make_logger_file("2024-10", "a", *valid_lines)
    invalid_suffixes = [".csv.gz.tmp", ".CSV.GZ", ".csv", "/nested.csv.gz"]
    return [
        make_logger_file("2024-10", "b", *lines[:90], uploaded_at=NOW - 8 * DAY),
        make_logger_file("2024-10", "c", *lines[60:120], uploaded_at=NOW - 7 * DAY),
        make_logger_file("2024-11", "d", *lines[130:], uploaded_at=NOW - 7 * DAY),
        make_logger_file(
            "2024-10",
            "a",
            *valid_lines,
            "",
            *malformed_lines,
            lines[0][:-1] + "9",
            uploaded_at=NOW - 7 * DAY,
        ),
        make_logger_file("2024-09", "z", *valid_lines[3:], uploaded_at=NOW - 2 * DAY),
        base_file._replace(sensor_id=SEASONAL, body="\n".join(valid_lines)),
        base_file._replace(sensor_id=DIRTY, body=""),
        make_logger_file("2024-11", "only header é", sensor_id=DIRTY),
        base_file._replace(sensor_id=UNKNOWN_SENSOR_ID),
        *(
            base_file._replace(
                object_key=base_file.object_key.replace(".csv.gz", suffix)
            )
            for suffix in invalid_suffixes
        ),
    ]


def export_marks() -> list[tuple]:
    field = "last_exported_timestamp"
    return [
        (BUSY, json.dumps({field: "2024-11-04T00:00:00.5"})),
        (SEASONAL, json.dumps({"note": [1], field: DST_START.isoformat()}, indent=2)),
        (STUCK, json.dumps({field: "2024-02-30T00:00:00"})),
        (NEVER_VALID, json.dumps({field: "2024-11-07T00:00:00Z"})),
        (WITHOUT_CLOCK, json.dumps({field: None})),
        (WITHOUT_FAHRENHEIT, json.dumps({field: "2024-11-01T00:00:00"})[:-1]),
        (LONE, json.dumps([{field: "2024-11-01T00:00:00"}])),
        (UNKNOWN_SENSOR_ID, json.dumps({field: "2024-11-01T00:00:00"})),
        (UNKNOWN_SENSOR_ID + 1, ""),
    ]


def silver_marks() -> list[tuple]:
    return [
        (BUSY, json.dumps({"last_key": make_logger_file("2024-10", "b").object_key})),
        (
            SEASONAL,
            json.dumps({"last_key": make_logger_file("2024-10", "a").object_key}),
        ),
        (DIRTY, json.dumps({"last_key": True})),
        (UNKNOWN_SENSOR_ID, json.dumps({"last_key": "z"}) + " and more"),
    ]


def panel_requests() -> list[tuple]:
    time_ranges = [
        (NOW - 30 * DAY, NOW),
        (NOW - 30 * DAY - TICK, NOW),
        (NOW - 365 * DAY, NOW),
        (DST_END - 3 * HOUR, DST_END + 3 * HOUR),
        (DST_END - 2 * HOUR, DST_END + 23 * HOUR),
        (DST_START, DST_START),
        (datetime(2024, 9, 1), datetime(2024, 11, 1)),
        (datetime(2020, 1, 1), datetime(2020, 1, 2)),
        (NOW, NOW - HOUR),
        (None, NOW),
        (NOW - DAY, None),
    ]
    requests = [
        (sensor_id, *bounds)
        for sensor_id in (BUSY, SEASONAL, WITHOUT_FAHRENHEIT, UNKNOWN_SENSOR_ID)
        for bounds in time_ranges
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(requests + requests[:1])
    ]


def mail_outages() -> list[tuple]:
    return [
        (1, NOW - 7 * DAY, NOW - 6 * DAY, "maintenance"),
        (2, NOW - 6 * DAY - 5 * HOUR, NOW - 5 * DAY, None),
        (3, NOW - 53 * HOUR, NOW - 30 * HOUR, "quota"),
        (4, NOW - 20 * HOUR, NOW - 21 * HOUR, "ends before it starts"),
        (5, NOW - 3 * HOUR, None, "still down"),
    ]


def _oscillating_humidity(index: int, rng: random.Random) -> float:
    """Return a humidity that oscillates across 55 and 60, rounded to eighths so sums are exact in every engine."""
    return round(8 * (57 + 12 * math.sin(index / 11) + rng.uniform(-3, 3))) / 8


def _high_volume_readings(rng: random.Random) -> list[Reading]:
    rows, read_at = [], NOW - 10 * DAY
    for index in range(620):
        read_at += (
            rng.choice([0, 1, 5, 30, 30, 40] * 12 + [120, 400]) * MINUTE
            + rng.choice([0, 0, 250]) * TICK
        )
        delay = rng.choice(
            [timedelta(0)] * 20 + [MINUTE, 6 * HOUR, 6 * HOUR + TICK, 2 * DAY]
        )
        rows.append(
            reading(
                read_at,
                _oscillating_humidity(index, rng),
                rng.uniform(5, 38),
                inserted_at=read_at + delay,
            )
        )
    redelivered = [
        row._replace(inserted_at=row.inserted_at + 3 * DAY)
        for row in rng.sample(rows, 5)
    ]
    return rows + rng.sample(rows, 10) + redelivered


def _calendar_boundary_readings(rng: random.Random) -> list[Reading]:
    """Build readings around both DST transitions, a month end and the trailing year's start, plus a daily series."""
    boundaries = [
        DST_START,
        DST_END,
        datetime(2024, 10, 1, 2),
        datetime(2023, 11, 8, 5),
    ]
    timestamps = [
        boundary + step * 30 * MINUTE
        for boundary in boundaries
        for step in range(-8, 9)
    ]
    timestamps += [NOW - days * DAY for days in range(1, 45)]
    rows = [
        reading(read_at, _oscillating_humidity(index, rng), rng.uniform(-20, 5))
        for index, read_at in enumerate(timestamps)
    ]
    return [row._replace(sensor_id=SEASONAL) for row in [*rows, reading(NOW, 99.0)]]


def _dirty_readings() -> list[Reading]:
    invalid_values = [None, math.nan, math.inf, -math.inf]
    overrides = [
        {"humidity_percent": value}
        for value in [
            *invalid_values,
            0.0,
            100.0,
            100.001,
            -0.001,
            59.995,
            64.995,
            -1e300,
        ]
    ]
    overrides += [
        {"temperature_c": value}
        for value in [
            *invalid_values,
            -20.0,
            60.0,
            60.004,
            -20.004,
            2.675,
            -1.005,
            -0.001,
        ]
    ]
    overrides += [
        {"temperature_f": value}
        for value in [
            *invalid_values,
            9999.0,
            999.994,
            999.995,
            -999.99,
            49.995,
            85.0,
            95.0,
        ]
    ]
    rows = [
        reading(NOW - 6 * DAY + 2 * index * HOUR, **override)
        for index, override in enumerate(overrides)
    ]
    bad_timestamps = [
        None,
        EPOCH - HOUR,
        EPOCH,
        EPOCH + MINUTE,
        NOW + 90.5 * MINUTE,
        NOW + 40 * DAY,
    ]
    rows += [
        reading(read_at, 70.0, inserted_at=NOW - 2 * DAY) for read_at in bad_timestamps
    ]
    return [row._replace(sensor_id=DIRTY) for row in [*rows, reading(NOW - DAY)]]
