"""Extract, merge and remove document spans. A span has `corpus.DOC_KEY` and the byte offsets `start` and `stop`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    least,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from hygrolake.llm.corpus import (
    DOC_KEY,
    select_with_key,
    text_bytes,
    select_text_bytes,
    row_struct,
    unpack_row_with_new_text,
)
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def with_content(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the distinct spans with their bytes as `content`. Each text is shuffled once, not once per span."""
    span_fields = ["start", *spans.drop(*DOC_KEY, "start").columns]
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(struct(*span_fields))).alias("spans")
    )

    def attach_content(text: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "content", _slice_bytes(text, span["start"], span["stop"])
            ),
        )

    joined = (
        select_text_bytes(docs)
        .dropDuplicates(DOC_KEY)
        .join(hint_shuffle_join(spans_by_doc), DOC_KEY)
    )
    return joined.select(*DOC_KEY, inline(_evaluate_once(col("text"), attach_content)))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    by_doc = Window.partitionBy(*DOC_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_doc.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = spans.withColumn(
        "opens", when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    )
    grouped = with_group_starts.select(
        *DOC_KEY, F.max("opens").over(by_doc).alias("start"), "stop"
    )
    return grouped.groupBy(*DOC_KEY, "start").agg(F.max("stop").alias("stop"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return all rows with the spans removed from `text`. Spans may overlap or extend past the end of the text.

    Adds `removed_spans` (the merged spans, in order), `n_removed` (their total length in bytes) and
    `kept_bytes` (all remaining bytes). Partial characters at span boundaries are also dropped from
    the new text, so it stays valid UTF-8. A null text stays null.
    """
    extra_columns = {
        "removed_spans": col("runs"),
        "n_removed": aggregate(
            "runs",
            lit(0).cast("long"),
            lambda total, span: total + span["stop"] - span["start"],
        ),
        "kept_bytes": _concat_remaining_text(_slice_bytes).cast("binary"),
    }
    return unpack_row_with_new_text(_apply_span_removal(docs, spans), extra_columns)


def trim_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Like `remove_spans`, but add no columns and drop rows that the removal leaves blank."""
    trimmed = _apply_span_removal(docs, spans)
    return unpack_row_with_new_text(
        trimmed.where((size("runs") == 0) | col("new_text").rlike(r"\S")), {}
    )


def _apply_span_removal(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each original `row` as a struct, with its merged spans as `runs` and the resulting `new_text`."""
    spans_by_doc = (
        merge_spans(spans)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("runs"))
    )
    clipped = transform(
        "runs",
        lambda span: struct(
            span["start"], least(span["stop"], octet_length("row.text"))
        ),
    )
    text = when(
        size("runs") > 0, _concat_remaining_text(_slice_whole_characters)
    ).otherwise(col("row.text"))
    return (
        select_with_key(docs, row_struct())
        .join(hint_shuffle_join(materialize(spans_by_doc)), DOC_KEY, "left")
        .withColumn(
            "runs", coalesce(clipped.cast(_SPANS_TYPE), array().cast(_SPANS_TYPE))
        )
        .withColumn("new_text", text)
    )


def _concat_remaining_text(
    slice_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Concatenate the slices of a row's text before, between and after its `runs` into a string."""

    def slice_remaining(data: Column) -> Column:
        starts = array_prepend(col("runs.stop"), 0)
        stops = array_append(col("runs.start"), length(data))
        return zip_with(
            starts,
            stops,
            lambda start, stop: slice_fn(data, start, stop).cast("string"),
        )

    return array_join(_evaluate_once(text_bytes("row.text"), slice_remaining), "")


def _evaluate_once(data: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(data)` via a lambda variable, which Spark does not copy on every read as it does a binary column."""
    return transform(array(data), func)[0]


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (stop - start).cast("int"))


def _slice_whole_characters(data: Column, start: Column, stop: Column) -> Column:
    """Like `_slice_bytes`, but narrow the range to UTF-8 character boundaries."""

    def find_char_boundary(position: Column, step: int) -> Column:
        offsets = [position + distance * step for distance in range(4)]
        continuation_flags = [
            _slice_bytes(data, offset, offset + 1).between(b"\x80", b"\xbf")
            for offset in offsets
        ]
        return coalesce(
            *(
                when(~is_continuation, offset)
                for is_continuation, offset in zip(continuation_flags, offsets)
            ),
            position
        )

    return _slice_bytes(
        data, find_char_boundary(start, 1), find_char_boundary(stop, -1)
    )
