"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

A suffix array of the whole corpus does not fit in one task, so it is sharded. Texts are split into
segments such that equal windows share an anchor (see `segments`), and an anchor is never split across
shards, so every match is local to one shard. A segment with a unique anchor cannot match, so its
content is never shuffled. Of identical segments, only the first two go to the shard, which detects the
second as a duplicate. Further copies are removed without a search, so that they cannot fill a shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from hygrolake.llm.arrays import (
    is_run_start,
    flatten_bytes,
    batch_ranges,
    rebatch_by_key,
)
from hygrolake.llm.corpus import DOC_KEY, select_text_bytes
from hygrolake.llm.resources import limit_arrow_batch_size, stored_result
from hygrolake.llm.segments import shared_segments
from hygrolake.llm.spans import merge_spans, remove_spans, with_content
from hygrolake.llm.suffix_array import build_plcp_array, build_suffix_array
from hygrolake.operators.joins import hint_join_by_size
from hygrolake.sources.scratch import materialize

_SPAN_COLUMNS = [*DOC_KEY, "start", "stop"]
_WINDOWS_PER_CHUNK = 1 << 18
# Light anchors (each a small fraction of a shard) are co-located if they first occur in one text block of this size.
_PASSAGE_BYTES = 4096
_LIGHT_ANCHORS_PER_SHARD = 128


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return all rows with repeated substrings removed, plus the columns added by `spans.remove_spans`.

    A byte is removed if it lies in a `window`-byte substring that also starts earlier, either under a
    smaller `doc_id` or at a lower offset in the same text. The two occurrences may overlap, and both are
    matched on the original input. Matches never cross document boundaries, so texts that are null or shorter
    than a window are unchanged. Duplicate rows count as one document and get the same result.
    """
    return remove_spans(docs, repeated_spans(docs, window, shard_bytes))


@stored_result
def repeated_spans(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return the merged spans covered by repeated windows.

    `shard_bytes` limits the size of each suffix array and does not affect the result. A phrase that
    appears in very many contexts produces a skewed anchor that exceeds one shard. Its segments are
    re-segmented with the whole window as the anchor, which spreads the load and needs no further search.
    """
    if window < 1:
        raise ValueError("A window must have at least one byte.")
    segments = shared_segments(
        _split_long_texts(docs, window),
        window,
        anchor_bytes=min(32, window // 3 + 1),
        examined=2,
    )
    candidates = segments.where(~col("is_copy")).drop("is_copy")
    anchor_skew = candidates.groupBy("anchor").agg(
        (F.sum(col("stop") - col("start")) > shard_bytes).alias("crowded")
    )
    flagged = candidates.join(
        hint_join_by_size(materialize(anchor_skew.where("crowded"))), "anchor", "left"
    )
    passages = materialize(
        with_content(_route_passages(flagged, window, shard_bytes), docs)
    )

    skewed_segments = shared_segments(
        passages.where("crowded"), window, anchor_bytes=window, examined=1
    )
    by_route = (
        passages.where(isnull("crowded"))
        .repartition("route")
        .sortWithinPartitions("route")
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_spans(shard, window)
            for shard in _iter_shards(batches, shard_bytes)
        )

    matches = limit_arrow_batch_size(by_route).mapInArrow(
        search_shards, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    )
    return merge_spans(
        matches.unionByName(
            segments.unionByName(skewed_segments)
            .where("is_copy")
            .select(*_SPAN_COLUMNS)
        )
    )


def _split_long_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return the texts, splitting very long ones into overlapping chunks so that each window is in exactly one."""
    starts = sequence(
        lit(0), greatest(length("text") - window, lit(0)), lit(_WINDOWS_PER_CHUNK)
    )
    content = substring("text", col("start") + 1, lit(_WINDOWS_PER_CHUNK + window - 1))
    return (
        select_text_bytes(docs)
        .withColumn("start", explode(starts))
        .select(*DOC_KEY, "start", content.alias("content"))
    )


def _route_passages(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Assign one partition key (`route`) per anchor, and merge adjacent segments with the same key.

    A light anchor is keyed by its first occurrence. A passage and its duplicate then reach the same
    shard intact, and the bytes where their segments overlap are sorted once instead of four times.
    """
    start = col("start")
    stop = col("stop")
    route = col("route")
    by_anchor = Window.partitionBy("anchor", when(col("crowded"), xxhash64(*DOC_KEY)))
    is_light = isnull("crowded") & (
        F.sum(stop - start).over(by_anchor) <= shard_bytes / _LIGHT_ANCHORS_PER_SHARD
    )
    first_occurrence = F.min(struct(*DOC_KEY, floor(start / _PASSAGE_BYTES))).over(
        by_anchor
    )
    routed = segments.withColumn(
        "route", when(is_light, xxhash64(first_occurrence)).otherwise(col("anchor"))
    )

    by_doc = Window.partitionBy(*DOC_KEY).orderBy(start)
    extends_previous = (lag(route).over(by_doc) == route) & (
        start + window - 1 <= lag(stop).over(by_doc)
    )
    with_group_starts = routed.withColumn(
        "opens", when(extends_previous, None).otherwise(start)
    )
    grouped = with_group_starts.withColumn("start", F.max("opens").over(by_doc))
    return grouped.groupBy(*DOC_KEY, "start", "route", "crowded").agg(
        F.max(stop).alias("stop")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group passages into shards without splitting a route. The input must be sorted by route."""
    for batch in rebatch_by_key(batches, "route"):
        bounds = np.append(
            np.flatnonzero(is_run_start(batch["route"].to_numpy())), len(batch)
        )
        for start, stop in batch_ranges(
            np.diff(flatten_bytes(batch["content"])[1][bounds]), shard_bytes
        ):
            yield batch[bounds[start] : bounds[stop]]


def _find_repeated_spans(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of windows that duplicate an earlier window.

    Passages are concatenated in corpus order, with 1 as the separator and 0 as the final sentinel, so
    among equal windows the one at the lowest position is the first occurrence.
    """
    shard = shard.sort_by([(name, "ascending") for name in [*DOC_KEY, "start"]])
    data, offsets = flatten_bytes(shard["content"])
    text = np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)
    text[-1] = 0
    offsets = offsets + np.arange(len(offsets))
    separator_distance = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        len(text)
    )

    suffix_array = build_suffix_array(text)
    equals_previous = build_plcp_array(text, suffix_array, separator_distance) >= window
    is_repeat = np.ones(len(text), bool)
    is_repeat[
        np.minimum.reduceat(
            suffix_array, np.flatnonzero(~equals_previous.take(suffix_array))
        )
    ] = False

    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    shift = shard["start"].to_numpy()[rows] - offsets[rows]
    keys = [shard[name].take(rows) for name in DOC_KEY]
    return pa.record_batch(
        [*keys, starts + shift, ends + shift + window - 1], _SPAN_COLUMNS
    )
