"""Throttle events so that each retained event suppresses later ones for a cooldown period.

Each decision depends on the previous one, so this needs a sequential scan, not a window function.
Most series are short and are scanned directly. A series too large for one task is first pruned to
candidate events in parallel: events are grouped into time slots, the scan is simulated on each
slot's first and last timestamp, and slots that cannot contain a retained event are dropped. This
repeats with finer slots until the series fits. Dropping an event that would never be retained
affects no other decision, so the result is exact.
"""

import heapq
from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    sort_array,
    struct,
    when,
)

from hygrolake import runtime
from hygrolake.functions.times import (
    from_epoch_micros,
    to_epoch_micros,
    slot,
    to_micros,
)
from hygrolake.operators.joins import hint_join_by_size
from hygrolake.sources.scratch import materialize

# A series' time range bounds its initial slot count, and later passes only subdivide the few remaining slots.
_SLOT_WIDTHS = [
    timedelta(microseconds=width)
    for width in (600_000_000, 60_000_000, 1_000_000, 10_000, 100, 1)
]


def apply_cooldown(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Keep the first event of each series, then each event at least `cooldown` after the last retained one.

    Timestamps must be unique within a series. `events` is read several times and should be materialized.
    """
    if cooldown <= timedelta(0):
        return events
    keys = list(keys)
    max_rows = runtime.get_max_cooldown_rows(events.sparkSession)
    ready, remaining = events.limit(0), events
    for width in (width for width in _SLOT_WIDTHS if width <= cooldown):
        hot_keys = remaining.groupBy(*keys).count().where(col("count") > max_rows)
        if not (hot_key_count := hot_keys.count()):
            break
        hot_keys = hint_join_by_size(hot_keys, hot_key_count)
        ready = ready.unionByName(remaining.join(hot_keys, keys, "left_anti"))
        remaining = _filter_candidate_events(
            remaining.join(hot_keys, keys, "left_semi"), keys, time_col, cooldown, width
        )
    return _walk(ready.unionByName(remaining), keys, time_col, cooldown)


def _walk(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Apply the cooldown sequentially to series of at most `runtime.get_max_cooldown_rows` events."""

    def append_if_due(acc: Column, event: Column) -> Column:
        is_due = event["_at"] >= element_at(acc, -1)["_at"] + to_micros(cooldown)
        return when(is_due, concat(acc, array(event))).otherwise(acc)

    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    return (
        events.groupBy(*keys)
        .agg(
            sort_array(
                collect_list(
                    struct(to_epoch_micros(time_col).alias("_at"), *value_cols)
                )
            ).alias("events")
        )
        .select(
            *keys, inline(aggregate("events", F.slice("events", 1, 1), append_if_due))
        )
        .withColumn(time_col, from_epoch_micros("_at"))
        .select(*events.columns)
    )


def _filter_candidate_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown: timedelta,
    width: timedelta,
) -> DataFrame:
    """Filter to slots that could contain a retained event. A slot no wider than the cooldown contains at most one."""
    slotted = events.withColumn("_slot", slot(time_col, width))
    slots = slotted.groupBy(*keys, "_slot").agg(
        to_epoch_micros(F.min(time_col)).alias("first"),
        to_epoch_micros(F.max(time_col)).alias("last"),
    )
    reachable = slots.groupBy(*keys).applyInArrow(
        _make_reachable_slot_finder(to_micros(cooldown)), slots.schema
    )
    return materialize(
        slotted.join(
            hint_join_by_size(materialize(reachable)), [*keys, "_slot"], "left_semi"
        ).drop("_slot")
    )


def _make_reachable_slot_finder(cooldown_micros: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds a series' reachable slots by propagating time bounds for each retained event."""

    def find_reachable_slots(slots: pa.Table) -> pa.Table:
        slots = slots.sort_by("first")
        first = slots["first"].to_numpy()
        last = slots["last"].to_numpy()
        bounds = {0: (first[0], first[0])}
        pending = [0]
        while pending:
            earliest, latest = (
                ts + cooldown_micros for ts in bounds[heapq.heappop(pending)]
            )
            start, stop = np.searchsorted(last, [earliest, latest])
            for index in range(start, min(stop + 1, len(slots))):
                low = max(first[index], earliest)
                high = first[index] if latest <= first[index] else last[index]
                if index in bounds:
                    low = min(low, bounds[index][0])
                    high = max(high, bounds[index][1])
                else:
                    heapq.heappush(pending, index)
                bounds[index] = (low, high)
        return slots.take(sorted(bounds))

    return find_reachable_slots
