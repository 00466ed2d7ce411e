"""Identify peer sensors, which are exposed to the same weather, by correlating their readings.

Sensor locations are unknown, but nearby sensors have correlated daily humidity changes. The search
is exact, so whether two sensors are peers depends only on their own readings. Sensors are hashed
into blocks, and a task processes one tile (a pair of blocks) at a time. Within a tile, matrix
products prune pairs that cannot be peers, and the remaining candidates are checked day by day.
Only confirmed peers are emitted.

Tile size is bounded, but the number of tiles grows quadratically with the number of sensors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from hygrolake.sources.scratch import materialize

PAIR_KEY = ["sensor_id", "peer_id"]

# Peer thresholds: the minimum number of common days and the approximate minimum correlation of daily changes.
MIN_COMMON_DAYS = 28
MIN_CORRELATION = 0.75

# Approximate maximum number of sensors per block. Affects work distribution only, not results.
_BLOCK_SENSORS = 1024
_TILES_PER_TASK = 2

# Prevents floating-point error in the matrix products from pruning a pair at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def peer_residuals(daily_means: DataFrame) -> DataFrame:
    """Compute `departure`, the sensor's daily mean minus its peer's, for each peer pair and common day.

    `daily_means` has columns `sensor_id`, `day` and `humidity`. Each pair appears once, with the lower id as the peer.
    """
    history = collect_list(struct(unix_date("day").alias("day"), "humidity")).alias(
        "history"
    )
    histories = materialize(
        daily_means.groupBy("sensor_id")
        .agg(history)
        .where(size("history") >= MIN_COMMON_DAYS)
    )

    num_partitions = int(
        daily_means.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(
        math.ceil(histories.count() / _BLOCK_SENSORS),
        math.isqrt(2 * _TILES_PER_TASK * num_partitions),
    )
    return (
        histories.withColumn("block", pmod(xxhash64("sensor_id"), lit(num_blocks)))
        .withColumn("other_block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn(
            "tile",
            least("block", "other_block") * num_blocks
            + greatest("block", "other_block"),
        )
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(
            _residuals_in_tile,
            "sensor_id bigint, peer_id bigint, day date, departure double",
        )
    )


def _residuals_in_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield daily residuals for the peer pairs in a tile, either across two blocks or within one."""
    tile = pa.Table.from_batches(list(batches))
    ids, block, other_block = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("sensor_id", "block", "other_block")
    )
    days, humidity = _pivot_by_day(tile["history"].combine_chunks())

    left = np.flatnonzero(block <= other_block)
    right = np.flatnonzero(block >= other_block)
    candidate_mask = _candidate_peer_mask(humidity[left], humidity[right])
    if block[0] == other_block[0]:
        candidate_mask = np.triu(candidate_mask, 1)
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        i = left[row]
        candidates = right[candidate_mask[row]]
        peers = candidates[_is_correlated(humidity[i], humidity[candidates])]
        peer_idx, day_idx = np.nonzero(~np.isnan(humidity[i] + humidity[peers]))
        if len(day_idx):
            j = peers[peer_idx]
            sensor = np.where(ids[i] > ids[j], i, j)
            peer = np.where(ids[i] > ids[j], j, i)
            columns = [
                ids[sensor],
                ids[peer],
                days.take(day_idx),
                humidity[sensor, day_idx] - humidity[peer, day_idx],
            ]
            yield pa.record_batch(columns, [*PAIR_KEY, "day", "departure"])


def _pivot_by_day(histories: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct days and a sensor-by-day humidity matrix, with NaN for missing values."""
    day, value = (
        field.to_numpy(zero_copy_only=False) for field in histories.flatten().flatten()
    )
    days, day_idx = np.unique(day, return_inverse=True)
    humidity = np.full((len(histories), len(days)), np.nan)
    humidity[histories.value_parent_indices().to_numpy(), day_idx] = value
    return pa.array(days, pa.date32()), humidity


def _candidate_peer_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs that have enough common days and could pass `_is_correlated`.

    Each pair of changes a and b contributes 2ab - r(a^2 + b^2) to a score that must be positive, where r
    is the minimum correlation. Changes between adjacent days are summed exactly. A change across a gap
    contributes at most (1/r - r)a^2, and likewise for b, and each change is bounded by its sensor's range.
    """

    def compute_stats(humidity: np.ndarray) -> tuple[np.ndarray, ...]:
        deltas = np.diff(humidity)
        value_range = np.fmax.reduce(humidity, axis=1) - np.fmin.reduce(
            humidity, axis=1
        )
        return (
            1.0 - np.isnan(humidity),
            1.0 - np.isnan(deltas),
            np.nan_to_num(deltas),
            value_range**2,
        )

    (days_a, steps_a, a, max_sq_a), (days_b, steps_b, b, max_sq_b) = compute_stats(
        left
    ), compute_stats(right)
    common_days = days_a @ days_b.T
    r = MIN_CORRELATION - _ROUNDING_TOLERANCE
    gaps = common_days - 1 - steps_a @ steps_b.T
    score = (
        np.hstack([2 * a, -r * a**2, -r * steps_a]) @ np.hstack([b, steps_b, b**2]).T
    )
    return (common_days >= MIN_COMMON_DAYS) & (
        score + gaps * (1 / r - r) * np.minimum.outer(max_sq_a, max_sq_b) > 0
    )


def _is_correlated(target: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return whether each candidate's changes between consecutive common days correlate with those of `target`."""
    row, day = np.nonzero(~np.isnan(target + candidates))
    a, b = (
        np.diff(values) * (np.diff(row) == 0)
        for values in (target[day], candidates[row, day])
    )
    cross_sum, sum_squares = (
        np.bincount(row[1:], terms, len(candidates))
        for terms in (2 * a * b, a**2 + b**2)
    )
    return cross_sum > MIN_CORRELATION * sum_squares
