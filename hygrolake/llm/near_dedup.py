"""Near-duplicate detection with HyperMinHash: LSH banding, Jaccard estimation, then exact verification.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no further cost.
2. Nodes that match on a band of registers share an LSH bucket.
3. Within buckets, the collision-corrected estimate links nodes into candidate clusters (families).
   Only sketches are shuffled.
4. The texts of each family are co-located once, and links are verified against the actual shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hygrolake.llm.arrays import to_binary_array, flatten_bytes, batch_ranges
from hygrolake.llm.components import with_root
from hygrolake.llm.corpus import DOC_KEY, select_with_key, text_bytes, select_text_bytes
from hygrolake.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_BYTES,
    Sketches,
    compute_registers,
    shingle_hashes,
    split_words,
)
from hygrolake.llm.linking import Test, components_within_groups
from hygrolake.llm.ordering import with_unique_id
from hygrolake.llm.resources import limit_arrow_batch_size, stored_result
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize

_SKETCH_BYTES = NUM_BUCKETS * REGISTER_BYTES
# Probability that banding misses a pair at exactly the threshold. It drops steeply at higher similarity.
_FALSE_NEGATIVE_RATE = 2e-6
# A pair remains a candidate if its estimate is at most this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 5.6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.1 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be from 0.1 to 1, and a shingle at least one word."
            )

    def banding(self) -> tuple[int, int]:
        """Return the registers per band and the minimum number of bands that linked documents almost certainly share."""
        for band_width in (8, 4, 2, 1):
            num_bands, match_prob = (
                NUM_BUCKETS // band_width,
                self.threshold**band_width,
            )
            binomial_pmf = (
                math.comb(num_bands, matches)
                * match_prob**matches
                * (1 - match_prob) ** (num_bands - matches)
                for matches in range(num_bands)
            )
            if min_matches := sum(
                cumulative_prob <= _FALSE_NEGATIVE_RATE
                for cumulative_prob in accumulate(binomial_pmf)
            ):
                break
        return band_width, min_matches

    def estimated(self, batch: pa.RecordBatch) -> Test:
        """Build a test that selects candidates by Jaccard similarity estimated from `registers` and `n_shingles`."""
        cardinalities = batch["n_shingles"].to_numpy()
        sketches = Sketches(
            flatten_bytes(batch["registers"])[0].view("<u2").reshape(-1, NUM_BUCKETS),
            cardinalities,
        )
        variance = max(self.threshold * (1 - self.threshold), 0.05) / NUM_BUCKETS
        min_estimate = self.threshold - _MARGIN_STD_ERRORS * math.sqrt(variance)
        return lambda row, other_rows: other_rows[
            sketches.jaccard(row, other_rows) >= min_estimate
        ]

    def confirmed(self, batch: pa.RecordBatch) -> Test:
        """Build an exact Jaccard test that reads `text` only for pairs that pass the estimated test."""
        filter_by_estimate = self.estimated(batch)
        tiles = batch["tile"].to_numpy()
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        shingle_ids = {}
        id_counter = count()
        shingle_cache = {}

        def get_shingles(row: int) -> set[int]:
            if row not in shingle_cache:
                words = split_words(batch["text"][row].as_py())
                shingles = zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
                shingle_cache[row] = set(
                    map(shingle_ids.setdefault, shingles, id_counter)
                )
            return shingle_cache[row]

        def meets_threshold(left: set[int], right: set[int]) -> bool:
            intersection_size = len(left & right)
            return denominator * intersection_size >= numerator * (
                len(left) + len(right) - intersection_size
            )

        def filter_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
            if shingle_cache and tiles[next(iter(shingle_cache))] != tiles[row]:
                shingle_ids.clear()
                shingle_cache.clear()
            candidates = filter_by_estimate(row, other_rows).tolist()
            return np.array(
                [
                    candidate
                    for candidate in candidates
                    if meets_threshold(get_shingles(row), get_shingles(candidate))
                ],
                np.int64,
            )

        return filter_similar


@stored_result
def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for every row.

    A text shorter than the shingle width is one shingle. Null or blank texts have no shingles and are
    never linked. `component_id` is the smallest `doc_id` in the connected component, or null if all are
    null. Exactly one row with that ID is `kept`, even among identical rows. Use
    `corpus.filter_kept_documents` to apply the result. A task holds two blocks of `block_bytes`; the
    block size does not affect results.
    """
    sketched_docs = with_unique_id(_compute_sketches(docs, similarity.shingle_words))
    has_words = col("n_shingles") > 0
    group_size = F.count("*").alias("size")
    fingerprint_groups = (
        sketched_docs.where(has_words)
        .groupBy("fingerprint")
        .agg(F.min("serial").alias("node"), group_size)
    )
    duplicate_groups = materialize(
        fingerprint_groups.where(col("size") > 1).drop("size")
    )
    doc_nodes = sketched_docs.join(
        hint_shuffle_join(duplicate_groups), "fingerprint", "left"
    ).withColumn("node", coalesce("node", "serial"))

    # A set of n shingles has similarity at most n / (n + 1) to any different set, so very small sets only match identical ones.
    can_link = has_words & (
        col("n_shingles") / (col("n_shingles") + 1) >= similarity.threshold
    )
    nodes = materialize(
        doc_nodes.where(can_link & (col("node") == col("serial"))).drop(
            "fingerprint", "serial"
        )
    )
    sketches = nodes.select("node", "n_shingles", "registers")
    buckets = _find_candidate_buckets(nodes, *similarity.banding())
    families = components_within_groups(
        buckets, sketches, similarity.estimated, block_bytes
    )

    candidates = _join_sketches_and_texts(families, nodes, docs)
    members = materialize(
        candidates.select(
            "group", "node", (octet_length("text") + _SKETCH_BYTES).alias("bytes")
        )
    )
    components = components_within_groups(
        members, candidates.drop("group"), similarity.confirmed, block_bytes
    )

    labelled_docs = materialize(
        with_root(doc_nodes.drop("registers", "fingerprint"), components)
    )
    representatives = materialize(
        labelled_docs.groupBy("root").agg(
            F.min(struct(*DOC_KEY, "serial", "doc_id")).alias("first")
        )
    )
    return labelled_docs.join(hint_shuffle_join(representatives), "root").select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("serial") == col("first.serial")).alias("kept"),
        "text_hash",
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the cardinality, 128-bit fingerprint and registers of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in batch_ranges(
                np.diff(flatten_bytes(batch["text"])[1]) + _SKETCH_BYTES, 1 << 21
            ):
                sub_batch = batch[start:stop]
                shingle_sets = [
                    shingle_hashes(text, shingle_words)
                    for text in sub_batch["text"].to_pylist()
                ]
                yield (
                    sub_batch.drop_columns("text")
                    .append_column(
                        "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                    )
                    .append_column(
                        "fingerprint",
                        pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    )
                    .append_column(
                        "registers",
                        to_binary_array(
                            compute_registers(shingle_sets),
                            NUM_BUCKETS * np.arange(len(shingle_sets) + 1),
                        ),
                    )
                )

    keyed_docs = select_with_key(docs, "doc_id", text_bytes().alias("text"))
    schema = f"{keyed_docs.drop('text').schema.toDDL()}, n_shingles long, fingerprint binary, registers binary"
    return limit_arrow_batch_size(keyed_docs).mapInArrow(sketch_batches, schema)


@stored_result
def _find_candidate_buckets(
    nodes: DataFrame, band_width: int, certain_bands: int, crowd: int = 256
) -> DataFrame:
    """Return the members of the LSH buckets that may contain a similar pair.

    Linked nodes share at least `certain_bands` buckets, so a node in fewer non-singleton buckets is
    dropped. A bucket is hot if it has more than `crowd` members. A node in fewer than `certain_bands`
    hot buckets, e.g. one that only shares boilerplate, also shares a small bucket with each of its
    matches, so it is removed from the hot ones. Buckets with identical members are deduplicated.
    """
    band_bytes = band_width * REGISTER_BYTES
    band_starts = explode(lit(list(range(1, _SKETCH_BYTES, band_bytes))))
    bucket = xxhash64("start", substring("registers", col("start"), lit(band_bytes)))
    bands = nodes.select("node", "registers", band_starts.alias("start")).select(
        "node", bucket.alias("bucket")
    )
    bucket_sizes = materialize(
        bands.groupBy("bucket").agg(F.count("*").alias("size")).where(col("size") > 1)
    )

    is_hot = col("size") > crowd
    node_buckets = bands.join(hint_shuffle_join(bucket_sizes), "bucket").groupBy("node")
    node_buckets = node_buckets.agg(
        collect_list(when(~is_hot, col("bucket"))).alias("quiet"),
        collect_list(when(is_hot, col("bucket"))).alias("crowded"),
    )
    all_buckets = concat("quiet", "crowded")
    required_buckets = when(size("crowded") < certain_bands, col("quiet")).otherwise(
        all_buckets
    )
    candidates = node_buckets.where(size(all_buckets) >= certain_bands)
    assignments = materialize(
        candidates.select("node", explode(required_buckets).alias("group"))
    )

    group_signatures = assignments.groupBy("group").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("roster")
    )
    distinct_groups = (
        group_signatures.where(col("size") > 1)
        .groupBy("size", "roster")
        .agg(F.min("group").alias("group"))
    )
    return assignments.join(hint_shuffle_join(distinct_groups), "group").withColumn(
        "bytes", lit(_SKETCH_BYTES)
    )


@stored_result
def _join_sketches_and_texts(
    families: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the sketch and text of each node in a candidate cluster, with the cluster's root as `group`."""
    root_nodes = families.select(col("root").alias("node"), "root").distinct()
    candidates = nodes.join(hint_shuffle_join(families.unionByName(root_nodes)), "node")
    candidate_docs = (
        select_text_bytes(docs)
        .dropDuplicates(DOC_KEY)
        .join(hint_shuffle_join(candidates), DOC_KEY)
    )
    return candidate_docs.select(
        col("root").alias("group"), "node", "n_shingles", "registers", "text"
    )
