"""Exact deduplication by comparing chunk manifests: the ordered IDs of a text's chunks.

Chunking is content-defined, so equal texts have equal chunks. The chunk bytes are shuffled once, to
verify that every ID maps to a single byte string. Later stages shuffle only the manifests, which
are about 1% of the size of the text.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    length,
    posexplode,
    size,
    struct,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from hygrolake.llm.arrays import HASH_MULTIPLIER, sliding_uint64
from hygrolake.llm.corpus import DOC_KEY, select_with_key, text_bytes
from hygrolake.llm.ordering import with_unique_id
from hygrolake.llm.resources import limit_arrow_batch_size, stored_result
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize

WHITESPACE = b" \t\n\x0b\x0c\r"

# Limits the collision lookup sent to every task: 8 MB with chunks of at most 8 KB.
_MAX_HASH_COLLISIONS = 1000


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for normalising, chunking and hashing text. Only `ignored`, a set of ASCII characters, affects results.

    Chunk sizes range from a quarter of `mean_bytes` to four times it. `digest_bytes` is the initial digest length.
    """

    ignored: bytes = WHITESPACE
    mean_bytes: int = 2048
    digest_bytes: int = 10

    def normalised(self, text: bytes) -> bytes:
        """Return the text with the ignored characters removed."""
        return text.translate(None, self.ignored)

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """Split the text where the hash of an eight-byte sliding window falls below a threshold."""
        min_size = max(1, self.mean_bytes // 4)
        max_size = 4 * self.mean_bytes
        hashes = sliding_uint64(np.frombuffer(text, np.uint8)) * HASH_MULTIPLIER
        boundaries = [
            *(np.flatnonzero(hashes < (2**64 - 1) // self.mean_bytes) + 8).tolist(),
            len(text),
        ]
        start = 0
        while start < len(text):
            stop = min(
                boundaries[bisect_left(boundaries, min(start + min_size, len(text)))],
                start + max_size,
            )
            yield text[start:stop]
            start = stop

    def digest(self, chunk: bytes) -> bytes:
        """Hash a chunk to `digest_bytes` bytes. Different chunks may collide."""
        seeds = range(0, self.digest_bytes, 16)
        return b"".join(xxh3_128_digest(chunk, seed) for seed in seeds)[
            : self.digest_bytes
        ]


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `n_chunks` and `text_hash` for every row.

    Texts are duplicates if they are identical after normalisation, so null, empty and blank texts form
    one group. `text_sha256` is the checksum of the normalised text. Exactly one row per group is kept,
    even among identical rows: the one with the most code points, with ties broken by smallest `doc_id`.
    Use `corpus.filter_kept_documents` to apply the result.
    """
    while (
        collisions := _find_digest_collisions(docs, chunking)
    ).count() > _MAX_HASH_COLLISIONS:
        chunking = replace(chunking, digest_bytes=2 * chunking.digest_bytes)
    manifests = with_unique_id(
        _build_chunk_manifests(
            docs,
            chunking,
            {bytes(chunk): variant for variant, chunk in collisions.collect()},
        )
    )

    sort_key = struct(-col("code_points"), *DOC_KEY, "serial", "doc_id")
    groups = manifests.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return manifests.join(hint_shuffle_join(materialize(groups)), "recipe").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("best.serial")).alias("kept"),
        "text_sha256",
        size("recipe").alias("n_chunks"),
        "text_hash",
    )


@stored_result
def _find_digest_collisions(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Deduplicate chunks by content and return those that share a digest, each with a `variant` index."""

    def hash_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalised = map(chunking.normalised, batch["text"].to_pylist())
            chunks = list(
                {chunk for text in normalised for chunk in chunking.chunks(text)}
            )
            digests = pa.array(map(chunking.digest, chunks), pa.binary())
            yield pa.record_batch(
                {"digest": digests, "chunk": pa.array(chunks, pa.binary())}
            )

    texts = limit_arrow_batch_size(docs.select(text_bytes().alias("text")))
    chunks = texts.mapInArrow(hash_distinct_chunks, "digest binary, chunk binary")
    collisions = (
        chunks.groupBy("digest")
        .agg(collect_set("chunk").alias("chunks"))
        .where(size("chunks") > 1)
    )
    return collisions.select(posexplode(array_sort("chunks")).alias("variant", "chunk"))


def _build_chunk_manifests(
    docs: DataFrame, chunking: ChunkingConfig, variants: dict[bytes, int]
) -> DataFrame:
    """Build each row's manifest as `recipe`. A chunk ID is its digest plus variant, so equal IDs imply equal bytes."""

    def get_chunk_id(chunk: bytes) -> bytes:
        return chunking.digest(chunk) + variants.get(chunk, 0).to_bytes(2)

    def build_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalised = list(map(chunking.normalised, batch["text"].to_pylist()))
            manifests = [
                list(map(get_chunk_id, chunking.chunks(text))) for text in normalised
            ]
            manifest_batch = batch.drop_columns("text").append_column(
                "recipe", pa.array(manifests, pa.list_(pa.binary()))
            )
            checksums = pa.array(
                [sha256(text).hexdigest() for text in normalised], pa.string()
            )
            yield manifest_batch.append_column("text_sha256", checksums)

    keyed_docs = select_with_key(
        docs,
        "doc_id",
        zeroifnull(length("text")).alias("code_points"),
        text_bytes().alias("text"),
    )
    schema = f"{keyed_docs.drop('text').schema.toDDL()}, recipe array<binary>, text_sha256 string"
    return limit_arrow_batch_size(keyed_docs).mapInArrow(build_manifests, schema)
