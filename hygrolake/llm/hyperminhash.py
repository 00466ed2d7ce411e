"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The high bits of a shingle's hash select a bucket. Each bucket's register stores its minimum hash in
floating-point form: five bits for the leading-zero count, and ten for the mantissa after the first set bit.

Empty buckets would all match each other in an LSH band, so sketches are densified: each empty bucket
derives its value from the first filled bucket in its own probe sequence. Densified registers have the
top bit set and are excluded from estimates.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from hygrolake.llm.arrays import HASH_MULTIPLIER, mix64

NUM_BUCKETS = 256
REGISTER_BYTES = 2

_VALUE_BITS = 56
_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = 0x8000


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles. A shorter text is one shingle."""
    hashes = np.fromiter(map(xxh3_64_intdigest, split_words(text)), np.uint64)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    shingles = np.full(len(hashes) - width + 1, width, np.uint64)
    for offset in range(width):
        shingles *= HASH_MULTIPLIER
        shingles ^= hashes[offset : offset + len(shingles)]
    shingles = np.sort(mix64(shingles))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def compute_registers(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each result of `shingle_hashes`."""
    bucket_starts = np.arange(NUM_BUCKETS, dtype=np.uint64) << np.uint64(_VALUE_BITS)
    min_hashes = np.full((len(shingle_sets), NUM_BUCKETS), 1 << _VALUE_BITS, np.uint64)
    for row, hashes in enumerate(shingle_sets):
        if len(hashes):
            min_hashes[row] = (
                hashes.take(hashes.searchsorted(bucket_starts), mode="clip")
                ^ bucket_starts
            )
    is_filled = min_hashes < 1 << _VALUE_BITS
    fractions, exponents = np.frexp(
        (min_hashes * is_filled >> np.uint64(_VALUE_BITS - 53) | np.uint64(1)) / 2.0**53
    )
    mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    registers = (
        np.minimum(-exponents, _MAX_LEADING_ZEROS).astype(np.uint16) << _MANTISSA_BITS
        | mantissas
    )
    return _densify(
        np.where(is_filled, registers, np.uint16(_DENSIFIED_FLAG)), is_filled
    ).astype("<u2")


def _densify(registers: np.ndarray, is_filled: np.ndarray) -> np.ndarray:
    probes_by_attempt = (
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
        .reshape(NUM_BUCKETS, NUM_BUCKETS)
        .argsort(axis=0)
    )
    rows, buckets = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in probes_by_attempt:
        if not len(rows):
            break
        is_hit = is_filled[rows, probes[buckets]]
        hit_rows = rows[is_hit]
        source_buckets = probes[buckets[is_hit]]
        fill_hashes = mix64(
            (source_buckets << 16 | registers[hit_rows, source_buckets]).astype(
                np.uint64
            )
        )
        registers[hit_rows, buckets[is_hit]] |= (fill_hashes >> np.uint64(49)).astype(
            np.uint16
        )
        rows, buckets = rows[~is_hit], buckets[~is_hit]
    return registers


class Sketches:
    """HyperMinHash sketches for a batch of non-empty sets with known cardinalities."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self._registers = registers
        self._filled = np.packbits(registers < _DENSIFIED_FLAG, axis=1).view(np.uint64)
        # Probability that a bucket's minimum hash has 0, 1, 2 ... leading zeros.
        limits = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 2) / NUM_BUCKETS
        self._zeros = np.diff(
            np.exp(np.outer(cardinalities, np.log1p(-limits))), axis=1
        ).astype(np.float32)

    def chance_matches(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions if the sets were disjoint."""
        return (
            self._zeros[other_rows]
            @ self._zeros[row]
            * (NUM_BUCKETS / (1 << _MANTISSA_BITS))
        )

    def jaccard(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of filled buckets that match, corrected for expected collisions."""
        match_bits = np.packbits(
            self._registers[other_rows] == self._registers[row], axis=1
        ).view(np.uint64)
        match_counts = np.bitwise_count(match_bits & self._filled[row]).sum(axis=1)
        filled_counts = np.bitwise_count(
            self._filled[other_rows] | self._filled[row]
        ).sum(axis=1)
        return (match_counts - self.chance_matches(row, other_rows)) / filled_counts
