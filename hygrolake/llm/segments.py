"""Content-defined segmentation of texts, such that equal byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of the byte n-grams inside it, which depends only
on the window's content. A segment is a run of consecutive windows with the same anchor. Adjacent
segments overlap in bytes, but every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, when, xxhash64
from xxhash import xxh3_64_intdigest

from hygrolake.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_start,
    flatten_bytes,
    mix64,
    concat_ranges,
    text_batch_ranges,
)
from hygrolake.llm.corpus import DOC_KEY
from hygrolake.llm.resources import limit_arrow_batch_size, stored_result

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_COLUMNS = [*_POSITION_COLUMNS, "stop", "anchor", "digest"]
_SCHEMA = (
    ", ".join(f"{name} long" for name in _COLUMNS)
    + ", leads boolean, is_copy boolean, is_shared boolean"
)
_BATCH_BYTES = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 18


@stored_result
def shared_segments(
    stretches: DataFrame, window: int, anchor_bytes: int, examined: int
) -> DataFrame:
    """Return the span and `anchor` of every segment that may contain a repeated window.

    A segment qualifies if it shares its anchor with another segment or contains it twice. Among segments
    with the same anchor and 64-bit digest, all but the first `examined` are flagged `is_copy`.
    `stretches` must have the `DOC_KEY`, `start` and `content` columns.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, count = [], 0
        for batch in batches:
            for start, stop in text_batch_ranges(batch["content"], _BATCH_BYTES):
                buffered.append(
                    _extract_segments(batch[start:stop], window, anchor_bytes)
                )
                if (count := count + len(buffered[-1][0])) >= _SEGMENTS_PER_BATCH:
                    yield _flag_duplicate_segments(
                        examined, *map(np.concatenate, zip(*buffered))
                    )
                    buffered, count = [], 0
        if count:
            yield _flag_duplicate_segments(
                examined, *map(np.concatenate, zip(*buffered))
            )

    segments = limit_arrow_batch_size(
        stretches.select(*_POSITION_COLUMNS, "content")
    ).mapInArrow(segment_batches, _SCHEMA)
    # Each batch contributes one row per anchor to the count, and only its first occurrences to the
    # duplicate ranking. All other rows are salted, so a very common passage does not skew one task.
    salt = xxhash64(*_POSITION_COLUMNS)
    anchor_count = F.count("*").over(
        Window.partitionBy(when(col("leads"), col("anchor")).otherwise(salt))
    )
    shared = segments.withColumn(
        "is_shared", col("is_shared") | (anchor_count > 1)
    ).where("is_shared")
    by_digest = Window.partitionBy(
        "anchor", "digest", when(col("is_copy"), salt)
    ).orderBy(*_POSITION_COLUMNS)
    is_copy = col("is_copy") | (dense_rank().over(by_digest) > examined)
    return shared.select(*_POSITION_COLUMNS, "stop", "anchor", is_copy.alias("is_copy"))


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The two halves being combined may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left >> np.uint64(29)
    hashes ^= left
    hashes *= HASH_MULTIPLIER
    hashes += right
    return hashes


def _extract_segments(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the segments as one array per `_COLUMNS` entry, plus a flag for those containing their anchor twice."""
    data, offsets = flatten_bytes(batch["content"])
    hashes = _sliding_reduce(
        mix64(np.arange(1, 257, dtype=np.uint64)).take(data),
        anchor_bytes,
        _combine_hashes,
    )
    ngrams_per_window = window - anchor_bytes + 1
    anchors = _sliding_reduce(hashes, ngrams_per_window, np.minimum)

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.append(is_run_start(anchors), True)
    is_boundary[np.minimum(np.concatenate((offsets, window_ends)), len(anchors))] = True
    bounds = np.flatnonzero(is_boundary)
    # An anchor that persists after its n-gram leaves the window occurs again, as it must if two windows are equal.
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
    )
    has_repeated_anchor = np.diff(np.searchsorted(repeat_positions, bounds)) > 0
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1

    # Drop runs that cross a text boundary, and split the long runs of periodic text into several segments.
    max_windows = 4 * ngrams_per_window - 3
    counts = -(-np.diff(bounds) // max_windows) * (bounds[:-1] < window_ends[rows])
    runs = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[runs] + max_windows * concat_ranges(np.zeros_like(counts), counts)
    stops = np.minimum(starts + max_windows, bounds[runs + 1]) + window - 1
    contents = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(starts))
    rows = rows[runs]
    shift = batch["start"].to_numpy()[rows] - offsets[rows]
    keys = [batch[name].to_numpy()[rows] for name in DOC_KEY]
    return (
        *keys,
        starts + shift,
        stops + shift,
        anchors[starts].view(np.int64),
        digests.view(np.int64),
        has_repeated_anchor[runs],
    )


def _flag_duplicate_segments(examined: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Drop duplicate rows and compute the `leads`, `is_copy` and `is_shared` flags within one batch."""
    ids, text_hashes, starts, _, anchors, digests, _ = columns
    order = np.argsort(anchors)
    is_group_start = is_run_start(anchors[order])
    shares_anchor = ~(is_group_start & np.roll(is_group_start, -1))
    tied = order[shares_anchor]
    order[shares_anchor] = tied[
        np.lexsort([key[tied] for key in (starts, text_hashes, ids, digests, anchors)])
    ]
    order = order[is_run_start(ids[order], text_hashes[order], starts[order])]
    *span_columns, anchors, digests, has_repeated_anchor = (
        column[order] for column in columns
    )

    is_group_start = is_run_start(anchors)
    rows = np.arange(len(order))
    is_copy = (
        rows - np.maximum.accumulate(rows * is_run_start(anchors, digests)) >= examined
    )
    is_shared = has_repeated_anchor | ~(is_group_start & np.roll(is_group_start, -1))
    flags = {"leads": is_group_start, "is_copy": is_copy, "is_shared": is_shared}
    return pa.record_batch(
        dict(zip(_COLUMNS, [*span_columns, anchors, digests])) | flags
    )
