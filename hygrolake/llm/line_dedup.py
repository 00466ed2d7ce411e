"""Remove blocks of lines that are repeated across the corpus, such as footers, notices and quoted passages.

Chunk boundaries are set by a rolling hash over the hashes of the last few lines, so inserting or
deleting lines earlier in a document rarely shifts later boundaries. A short repeated block, or the edge
of a long one, can still share a chunk with lines unique to its document. Every sliding window of
`min_lines` lines is therefore compared too, so a repeated block is removed in full at any position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh3_64_intdigest

from hygrolake.llm.corpus import DOC_KEY, select_text_bytes
from hygrolake.llm.resources import limit_arrow_batch_size, stored_result
from hygrolake.llm.spans import remove_spans, with_content
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize

# The rolling hash is a polynomial with this base, modulo a Mersenne prime.
_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


@dataclass(frozen=True)
class LineChunkingConfig:
    """Settings for content-defined chunking of lines.

    On average, one line in `boundary_every` ends a chunk, based on a hash of the last `window` lines.
    Chunks have `min_lines` to `max_lines` lines, and a shorter remainder is merged into the last chunk.
    Lines end at a line feed. Blank lines are not counted, and belong to a chunk only if they lie inside it.
    """

    window: int = 2
    boundary_every: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.window, self.boundary_every, self.min_lines) < 1
            or self.max_lines < self.min_lines
        ):
            raise ValueError(
                "All sizes must be positive, and max_lines at least min_lines."
            )

    def chunks(self, text: bytes) -> list[tuple[int, int]]:
        """Return the start and stop byte offsets of each chunk, excluding its trailing line feed."""
        lines = _non_blank_line_spans(text)
        boundaries = self._boundaries(
            [xxh3_64_intdigest(text[start:stop]) for start, stop in lines]
        )
        return [
            (lines[first][0], lines[end - 1][1]) for first, end in pairwise(boundaries)
        ]

    def blocks(self, text: bytes) -> list[tuple[int, int]]:
        """Return the sorted spans to compare: the chunks and every sliding window of `min_lines` lines."""
        lines = _non_blank_line_spans(text)
        windows = [
            (start, stop)
            for (start, _), (_, stop) in zip(lines, lines[self.min_lines - 1 :])
        ]
        return sorted({*self.chunks(text), *windows})

    def _boundaries(self, hashes: list[int]) -> list[int]:
        boundaries = [0]
        rolling_hash = 0
        outgoing_factor = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        for line_number, (incoming, outgoing) in enumerate(
            zip(hashes, [0] * self.window + hashes), 1
        ):
            rolling_hash = (
                rolling_hash * _HASH_BASE + incoming - outgoing * outgoing_factor
            ) % _HASH_MODULUS
            size = line_number - boundaries[-1]
            if (
                size >= self.max_lines
                or size >= self.min_lines
                and rolling_hash % self.boundary_every == 0
            ):
                boundaries.append(line_number)
        if len(hashes) - boundaries[-1] < self.min_lines:
            boundaries.pop()
        return [*boundaries, len(hashes)]


def remove_repeated_chunks(
    docs: DataFrame, chunking: LineChunkingConfig = LineChunkingConfig()
) -> DataFrame:
    """Remove blocks that occur earlier in the corpus, returning all rows with the columns of `spans.remove_spans`.

    The first occurrence of each line is kept, ordered by `doc_id` and then by offset. Texts that are null,
    empty or shorter than a chunk are unchanged. Identical rows count as one document and get the same result.
    """
    return remove_spans(docs, repeated_chunks(docs, chunking))


@stored_result
def repeated_chunks(
    docs: DataFrame, chunking: LineChunkingConfig = LineChunkingConfig()
) -> DataFrame:
    """Return the spans of blocks that duplicate an earlier block, each including its trailing line feed.

    Spans may overlap. Digests only select candidates; duplicates are confirmed by comparing bytes.
    """
    chunks = materialize(_chunk_documents(docs, chunking))
    duplicate_digests = materialize(
        chunks.groupBy("digest").count().where(col("count") > 1)
    )
    candidates = materialize(
        with_content(
            chunks.join(
                hint_shuffle_join(duplicate_digests), "digest", "left_semi"
            ).drop("digest"),
            docs,
        )
    )
    span_key = [*DOC_KEY, "start", "stop"]
    first_occurrences = (
        candidates.groupBy("content")
        .agg(F.min(struct(*span_key)).alias("first"))
        .select("first.*")
    )
    return (
        candidates.join(hint_shuffle_join(first_occurrences), span_key, "left_anti")
        .select(*span_key)
        .withColumn("stop", col("stop") + 1)
    )


def _non_blank_line_spans(text: bytes) -> list[tuple[int, int]]:
    lines = text.split(b"\n")
    starts = accumulate((len(line) + 1 for line in lines), initial=0)
    return [
        (start, start + len(line)) for start, line in zip(starts, lines) if line.strip()
    ]


def _digest(chunk: bytes) -> int:
    return xxh3_64_intdigest(chunk) >> 1


def _chunk_documents(docs: DataFrame, chunking: LineChunkingConfig) -> DataFrame:
    column_names = [*DOC_KEY, "start", "stop", "digest"]

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (*key, start, stop, _digest(text[start:stop]))
                for *key, text in zip(*batch.to_pydict().values())
                for start, stop in chunking.blocks(text)
            ]
            if rows:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    column_names,
                )

    return limit_arrow_batch_size(select_text_bytes(docs)).mapInArrow(
        hash_blocks, ", ".join(f"{name} long" for name in column_names)
    )
