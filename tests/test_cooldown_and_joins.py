"""Compare the cooldown and join operators with brute-force results, below and above their row limits."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hygrolake import runtime
from hygrolake.functions.times import TICK
from hygrolake.operators import cooldown
from hygrolake.operators.cooldown import apply_cooldown
from hygrolake.operators.joins import hint_join_by_size, range_join, lookup_join
from tests.comparison import assert_same_rows
from tests.rows import DAY, HOUR, MINUTE, NOON, create_df

EVENT_SCHEMA = "key int, time timestamp_ntz, note string"


def reference_cooldown(events, cooldown_period):
    retained_events = []
    for event in sorted(events):
        if (
            not retained_events
            or event[0] != retained_events[-1][0]
            or event[1] >= retained_events[-1][1] + cooldown_period
        ):
            retained_events.append(event)
    return retained_events


def generate_bursty_events(key, count, seed):
    """Yield events separated by random gaps ranging from microseconds to hours."""
    rng, event_time = random.Random(seed), NOON
    for index in range(count):
        event_time += rng.choice(
            [TICK, MINUTE / 60, MINUTE / 7] * 200 + [HOUR / 3, HOUR, 5 * HOUR]
        )
        yield key, event_time, str(index)


def test_retains_event_exactly_at_cooldown_boundary(spark):
    events = [
        (1, NOON + delay, "")
        for delay in (timedelta(0), DAY - TICK, DAY, 2 * DAY - TICK, 5 * DAY)
    ]
    retained_df = apply_cooldown(
        create_df(spark, events, EVENT_SCHEMA), ["key"], "time", DAY
    )
    assert sorted(row.time for row in retained_df.collect()) == [
        NOON,
        NOON + DAY,
        NOON + 5 * DAY,
    ]


def test_zero_cooldown_retains_all_events(spark):
    events = list(generate_bursty_events(1, 10, seed=0))
    assert_same_rows(
        apply_cooldown(
            create_df(spark, events, EVENT_SCHEMA), ["key"], "time", timedelta(0)
        ),
        events,
    )


@pytest.mark.parametrize("limit", [100_000, 1500, 300])
@pytest.mark.parametrize("pause", [HOUR, 7 * MINUTE], ids=["an hour", "minutes"])
def test_pruning_long_series_preserves_cooldown_result(
    session_with, side_by_side, limit, pause
):
    events = [
        *generate_bursty_events(1, 9000, seed=1),
        *generate_bursty_events(2, 2000, seed=2),
        *generate_bursty_events(3, 40, seed=3),
    ]

    def run_cooldown(limit, pause):
        spark = session_with({runtime.COOLDOWN_ROWS_CONF: str(limit)})
        return apply_cooldown(
            create_df(spark, events, EVENT_SCHEMA), ["key"], "time", pause
        ).collect()

    assert_same_rows(side_by_side(run_cooldown), reference_cooldown(events, pause))


def test_reachable_slots_cover_all_retained_events():
    rng = random.Random(14)
    for _ in range(2000):
        cooldown_period = rng.randint(1, 60)
        slot_width = rng.randint(1, cooldown_period)
        times = list(
            accumulate(rng.choice([1, 1, 2, 3, rng.randint(1, 90)]) for _ in range(200))
        )
        slots = [list(slot) for _, slot in groupby(times, slot_width.__rfloordiv__)]
        slot_bounds = pa.table(
            {"first": [slot[0] for slot in slots], "last": [slot[-1] for slot in slots]}
        )

        reachable_slots = {
            first // slot_width
            for first in cooldown._make_reachable_slot_finder(cooldown_period)(
                slot_bounds
            )["first"].to_pylist()
        }

        assert reachable_slots >= {
            time // slot_width
            for _, time in reference_cooldown(
                [(1, time) for time in times], cooldown_period
            )
        }


def test_events_scanned_per_task_stay_within_limit(session_with, monkeypatch):
    monkeypatch.setattr(cooldown, "_walk", lambda events, *_: events)
    spark = session_with({runtime.COOLDOWN_ROWS_CONF: "2000"})
    events_df = spark.range(300_000).selectExpr(
        "1 AS key", f"TIMESTAMP_NTZ '{NOON}' + INTERVAL 0.7 SECONDS * id AS time"
    )
    assert apply_cooldown(events_df, ["key"], "time", DAY).count() <= 2000


@pytest.mark.parametrize(
    ("limit", "operator"), [(50, "BroadcastHashJoin"), (49, "SortMergeJoin")]
)
def test_uses_broadcast_join_only_within_row_limit(
    session_with, capsys, limit, operator
):
    spark = session_with({runtime.BROADCAST_ROWS_CONF: str(limit)})
    spark.range(100).join(hint_join_by_size(spark.range(50)), "id").explain()
    assert operator in capsys.readouterr().out


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "shuffled"])
def test_lookup_join_preserves_all_left_rows(session_with, limit):
    spark = session_with(
        {runtime.BROADCAST_ROWS_CONF: str(limit), runtime.BLOCK_ROWS_CONF: "10"}
    )
    keys = [2] * 100 + [3] * 100 + list(range(20))
    lookup_df = spark.range(0, 40, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(create_df(spark, zip(keys), "key bigint"), lookup_df, "key")
    assert_same_rows(joined_df, [(key, None if key % 2 else -key) for key in keys])


def test_range_join_matches_each_containing_range_once(spark):
    rng = random.Random(5)
    points = [(rng.randrange(3), NOON + rng.randrange(100) * HOUR) for _ in range(150)]
    ranges = [
        (rng.randrange(4), *(NOON + rng.randrange(100) * HOUR for _ in range(2)))
        for _ in range(40)
    ]
    joined_df = range_join(
        create_df(spark, points, "key int, time timestamp_ntz"),
        create_df(
            spark,
            [*ranges, (1, None, NOON), (1, NOON, None)],
            "key int, low timestamp_ntz, high timestamp_ntz",
        ),
        ["key"],
        "time",
        ("low", "high"),
        7 * HOUR,
    )
    pairs = [
        (key, time, low, high)
        for key, time in points
        for range_key, low, high in ranges
        if range_key == key
    ]
    expected = [
        (key, time, low, high) for key, time, low, high in pairs if low <= time <= high
    ]
    assert_same_rows(joined_df, expected)
