"""Test window, run and gap operators against brute-force references across block layouts."""

import random
from collections import namedtuple
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hygrolake import runtime
from hygrolake.functions.times import EPOCH, TICK
from hygrolake.operators import windows
from hygrolake.operators.gaps import gaps
from hygrolake.operators.runs import find_runs
from hygrolake.operators.series import BLOCK_COLUMN, Series
from tests.comparison import assert_same_rows
from tests.rows import DAY, HOUR, MINUTE, NOON, create_df

Event = namedtuple("Event", "key time amount")
SCHEMA = "key int, time timestamp_ntz, amount bigint"


def generate_events():
    """Generate sorted events. Key 1 is a long series with tied timestamps, gaps and a run spanning many blocks."""
    rng, events = random.Random(3), []
    for key, count in [(1, 300), (2, 25), (3, 1)]:
        time = NOON
        for index in range(count):
            time += rng.choice([0, 0, 10, 10, 20, 30, 60, 200]) * MINUTE
            events.append(
                Event(
                    key, time, 7 if 100 < index < 160 else rng.choice([-2, 1, 7, 7, 9])
                )
            )
    return sorted(events)


def make_block_boundaries(step):
    return tuple(
        float((NOON + index * step - EPOCH) // TICK) for index in range(9 * DAY // step)
    )


EVENTS = generate_events()
HOT_TIMESTAMPS = tuple((event.time - EPOCH) // TICK for event in EVENTS[:300:25])
LAYOUTS = {
    "whole": Series("key", "time"),
    "wide blocks": Series("key", "time", (1,), make_block_boundaries(2 * DAY)),
    "narrow and empty blocks": Series(
        "key", "time", (1, 3), make_block_boundaries(HOUR)
    ),
    "crowded": Series(
        "key", "time", (1,), make_block_boundaries(5 * HOUR), HOT_TIMESTAMPS
    ),
    "pooled": Series(None, "time", (0,), make_block_boundaries(3 * HOUR)),
}
parametrize_layouts = pytest.mark.parametrize("series", LAYOUTS.values(), ids=LAYOUTS)


@pytest.fixture(scope="module")
def events(spark):
    return create_df(spark, random.Random(4).sample(EVENTS, len(EVENTS)), SCHEMA)


def group_sorted_events(series):
    """Return the key values and sorted events of each series."""
    if series.key is None:
        return [((), sorted(EVENTS, key=lambda event: event[1:]))]
    return [
        ((key,), list(group)) for key, group in groupby(EVENTS, lambda event: event.key)
    ]


def total(group, time_filter=lambda time: True):
    return sum(event.amount for event in group if time_filter(event.time))


@parametrize_layouts
def test_row_numbers_and_next_times(events, side_by_side, series):
    def compute(series):
        numbered_df = windows.with_row_number(events, series, "number", ["amount"])
        next_time_df = windows.with_next_time(numbered_df, series, "next", ["number"])
        return next_time_df.select(
            *series.keys, "number", "time", "amount", "next"
        ).collect()

    expected = [
        (*key, row_number, event.time, event.amount, next_event and next_event.time)
        for key, group in group_sorted_events(series)
        for row_number, (event, next_event) in enumerate(pairwise([*group, None]), 1)
    ]
    assert_same_rows(side_by_side(compute), expected)


@parametrize_layouts
def test_deduplicate_series_removes_duplicates(events, side_by_side, series):
    def compute(series):
        df = events.select(*series.keys, "time", "amount")
        return (
            windows.deduplicate_series(df, series, ["amount"])
            .drop(BLOCK_COLUMN)
            .collect()
        )

    assert_same_rows(
        side_by_side(compute),
        {
            (*key, *event[1:])
            for key, group in group_sorted_events(series)
            for event in group
        },
    )


@parametrize_layouts
def test_running_sums(events, side_by_side, series):
    def compute(series):
        sums_df = windows.running_sums(
            events.withColumn("here", col("amount")), series, ["amount"], ["here"]
        )
        return sums_df.select(*series.keys, "time", "amount", "here").collect()

    expected = {
        (
            *key,
            event.time,
            total(group, event.time.__ge__),
            total(group, event.time.__eq__),
        )
        for key, group in group_sorted_events(series)
        for event in group
    }
    assert_same_rows(side_by_side(compute), expected)


@parametrize_layouts
@pytest.mark.parametrize(
    "spans", [{"a": HOUR}, {"a": 30 * MINUTE, "b": DAY}], ids=["one span", "two spans"]
)
def test_trailing_sums_exclude_window_lower_bound(events, side_by_side, series, spans):
    def compute(series, spans):
        return (
            windows.trailing_sums(events, series, ["amount"], spans)
            .drop(BLOCK_COLUMN)
            .collect()
        )

    def reference_sums(group, end):
        return [
            sum(event.amount for event in group if end - span < event.time <= end)
            for span in spans.values()
        ]

    expected = {
        (*key, event.time, *reference_sums(group, event.time))
        for key, group in group_sorted_events(series)
        for event in group
    }
    assert_same_rows(side_by_side(compute), expected)


@parametrize_layouts
def test_moving_sums(events, side_by_side, series):
    def compute(series):
        sums_df = windows.moving_sums(
            events, series, ["amount"], {"a": 2, "b": 5}, "number", ["amount"]
        )
        return sums_df.select(*series.keys, "number", "amount_a", "amount_b").collect()

    expected = [
        (
            *key,
            row_number,
            total(group[:row_number][-2:]),
            total(group[:row_number][-5:]),
        )
        for key, group in group_sorted_events(series)
        for row_number in range(1, len(group) + 1)
    ]
    assert_same_rows(side_by_side(compute), expected)


@parametrize_layouts
@pytest.mark.parametrize("max_gap", [None, HOUR], ids=["any gap", "gaps end runs"])
@pytest.mark.parametrize(
    "kinds", [(True, False), (True,)], ids=["high and low", "only high"]
)
def test_runs_are_merged_across_blocks_before_filtering(
    events, side_by_side, series, max_gap, kinds
):
    def compute(series, max_gap, kinds):
        flagged_df = events.withColumn("is_high", col("amount") > 5)
        aggregations = {"size": (F.sum, lit(1)), "peak": (F.max, "amount")}
        kind_filter = col("is_high").isin(*kinds)
        runs_df = find_runs(
            flagged_df,
            series,
            ["is_high"],
            aggregations,
            ["amount"],
            max_gap,
            kind_filter & (col("size") >= 3),
            kind_filter,
        )
        return runs_df.orderBy(*series.keys, "run_order").drop("run_order").collect()

    expected = []
    for key, group in group_sorted_events(series):
        runs = [[group[0]]]
        for previous, event in pairwise(group):
            if (previous.amount > 5) != (event.amount > 5) or (
                max_gap and event.time - previous.time > max_gap
            ):
                runs.append([])
            runs[-1].append(event)
        for run, next_run in pairwise([*runs, None]):
            if len(run) >= 3 and (run[0].amount > 5) in kinds:
                boundaries = (run[0].time, run[-1].time, next_run and next_run[0].time)
                expected.append(
                    (
                        *key,
                        run[0].amount > 5,
                        *boundaries,
                        len(run),
                        max(event.amount for event in run),
                    )
                )
    assert side_by_side(compute) == expected


@pytest.mark.parametrize("open_ended", [False, True])
def test_gaps_are_strictly_longer_than_threshold(events, open_ended):
    expected = []
    for key, group in group_sorted_events(LAYOUTS["whole"]):
        intervals = pairwise(event.time for event in group)
        expected += [
            (*key, start, end, (end - start).total_seconds())
            for start, end in intervals
            if end - start > HOUR
        ]
        if open_ended:
            expected.append((*key, group[-1].time, None, None))
    assert_same_rows(gaps(events, ["key"], "time", HOUR, open_ended), expected)


def create_skewed_df(session_with, seconds_expr):
    """Create 90,000 rows, a third with key 0. The SQL expression `seconds_expr` maps each id to a time offset."""
    spark = session_with({runtime.BLOCK_ROWS_CONF: "1500"})
    return spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, 1 + id % 500) AS key",
        f"TIMESTAMP_NTZ '{NOON}' + INTERVAL 1 SECOND * ({seconds_expr}) AS time",
    )


def get_max_block_size(blocked_df):
    return (
        blocked_df.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
    )


@pytest.mark.parametrize(
    "seconds",
    ["id", "IF(id < 80000, id / 1000, id * 100)", "IF(id % 3 = 0, 0, id)"],
    ids=["even", "burst", "copies"],
)
def test_hot_key_is_split_into_small_blocks(session_with, seconds):
    df = create_skewed_df(session_with, seconds)
    series = Series.of(df, "key", "time")

    assert series.long_keys == (0,)
    assert get_max_block_size(series.in_blocks(df)) < 3000


def test_burst_expiry_from_trailing_window_is_spread_across_blocks(session_with):
    df = create_skewed_df(session_with, "id / 1000")
    series = Series.of(df, "key", "time", spans=[DAY])
    assert get_max_block_size(series.with_block_at(df, BLOCK_COLUMN, DAY)) < 6000


def test_short_series_are_not_split(events):
    assert Series.of(events, "key", "time").is_whole


def test_only_hot_timestamp_block_is_materialized(session_with):
    df = create_skewed_df(session_with, "IF(id % 12 = 0, 0, id)")
    blocked_df = Series.of(df, "key", "time").in_blocks(df)
    assert (
        df.sparkSession.read.parquet(*blocked_df.inputFiles()).count()
        < df.count() / 8
        < blocked_df.count()
    )


def test_block_count_is_capped_regardless_of_block_size_setting(
    session_with, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BLOCKS", 20)
    assert (
        10
        < len(Series.of(create_skewed_df(session_with, "id"), None, "time").cuts)
        < 30
    )
