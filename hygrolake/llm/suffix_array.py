"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

Induced sorting (SA-IS) follows Nong, Zhang and Chan (2009), and PLCP follows Kärkkäinen, Manzini
and Puglisi (2009). A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is
larger. An S-type suffix preceded by an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes
are sorted, two scans induce the order of all the others.
"""

import numpy as np

from hygrolake.llm.arrays import is_run_start, sliding_uint64

# Below this many suffixes a scan uses a scalar loop, since NumPy's call overhead would dominate.
_MIN_VECTORISED_SCAN = 48
_MAX_SCAN_LENGTH = 1 << 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. `text` must hold small integers and end in a unique 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    text = text.astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from LMS suffixes ordered by first symbol alone is enough to sort the LMS substrings.
    _, s_suffixes = _induced_sort(
        text, is_s_type, lms_positions[_stable_argsort(text[lms_positions])]
    )
    sorted_lms = s_suffixes.compress(is_lms.take(s_suffixes))
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1).take(sorted_lms)
    ranks = _rank_substrings(
        text,
        sorted_lms,
        np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1,
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty_like(ranks)
        reduced[lms_indices] = ranks
        sorted_lms = lms_positions.take(build_suffix_array(reduced))

    l_suffixes, s_suffixes = _induced_sort(text, is_s_type, sorted_lms)
    counts = np.bincount(2 * text + is_s_type)
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    suffix_array = np.empty(len(text), np.int32)
    suffix_array[~is_s_slot], suffix_array[is_s_slot] = l_suffixes, s_suffixes
    return suffix_array


def build_plcp_array(
    text: np.ndarray, suffix_array: np.ndarray, separator_distance: np.ndarray
) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and that suffix's predecessor in `suffix_array`.

    `text` holds 16-bit symbols. `separator_distance` is each position's distance to the next separator,
    which caps the length. Most values are one less than at the previous position, so only the
    remaining (irreducible) ones are computed by comparison.
    """
    previous = np.empty(len(text), np.int32)
    previous[suffix_array] = np.roll(suffix_array, 1)
    starts = np.flatnonzero(
        (np.roll(text, 1) != text.take(previous - 1))
        | (np.roll(separator_distance, 1) <= 1)
    )
    words = sliding_uint64(np.append(text, [0, 0, 0]).astype("<u2")).copy()
    match_ends = np.zeros(len(text), np.int64)
    positions = starts
    prev_positions = previous[starts]
    limits = starts + separator_distance[starts]
    while len(starts):
        difference = words.take(positions) ^ words.take(prev_positions)
        equal_symbols = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 4
        match_ends[starts] = np.minimum(positions + equal_symbols, limits)
        active = np.flatnonzero((difference == 0) & (positions + 4 < limits))
        starts = starts[active]
        positions = positions[active] + 4
        prev_positions = prev_positions[active] + 4
        limits = limits[active]
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols is classified by the symbol that follows it."""
    starts = np.flatnonzero(is_run_start(text))
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    keys = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    keys.sort()
    return keys & 0xFFFFFFFF


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense ranks of already sorted substrings."""
    is_new = is_run_start(lengths)
    tied, offset = np.flatnonzero(~is_new), 0
    while len(tied):
        differs = text.take(starts[tied] + offset) != text.take(
            starts[tied - 1] + offset
        )
        is_new[tied] = differs
        offset += 1
        tied = tied.compress(~differs & (lengths[tied] > offset))
    return np.cumsum(is_new, dtype=np.int32) - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted L-type and sorted S-type suffixes, induced from the LMS `seeds`.

    The right-to-left scan is implemented as a left-to-right scan over the reversed alphabet.
    """
    l_suffixes = _induce(text, ~is_s_type, seeds)
    is_target = np.append(is_s_type[:-1], False)
    s_suffixes = _induce(
        text.max() - text,
        is_target,
        l_suffixes.compress(is_target.take(l_suffixes - 1))[::-1],
    )
    return l_suffixes, np.append(np.int32(len(text) - 1), s_suffixes[::-1])


def _induce(text: np.ndarray, is_target: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Induce the order of the suffixes selected by `is_target` from the sorted `seeds`.

    Each symbol's bucket has slots for its target suffixes, followed by its seeds. For each suffix it
    visits, the scan inserts the preceding suffix at the head of that suffix's bucket. All entries up to
    the next empty slot are already known, so they are processed as one batch.
    """
    target_counts = np.bincount(text.compress(is_target), minlength=text.max() + 1)
    seed_symbols = text.take(seeds)
    bucket_sizes = target_counts + np.bincount(
        seed_symbols, minlength=len(target_counts)
    )
    heads = np.cumsum(bucket_sizes) - bucket_sizes
    slots = np.full(bucket_sizes.sum(), -1, np.int32)
    slots[np.cumsum(target_counts).take(seed_symbols) + np.arange(len(seeds))] = seeds
    is_target_slot = slots < 0
    predecessor_bucket = np.roll((text + 1) * is_target - 1, 1)

    views = [memoryview(array) for array in (slots, heads, predecessor_bucket)]
    cursor, lookahead = 0, _MAX_SCAN_LENGTH
    while cursor < len(slots):
        block = slots[cursor : cursor + lookahead]
        gap = int(block.argmin())
        count = gap if block[gap] < 0 else len(block)
        if count < _MIN_VECTORISED_SCAN:
            count = min(2 * _MIN_VECTORISED_SCAN, len(slots) - cursor)
            _place_suffixes_scalar(*views, range(cursor, cursor + count))
        else:
            _place_suffixes_vectorised(slots, heads, predecessor_bucket, block[:count])
        cursor = cursor + count
        lookahead = min(4 * count + 4096, _MAX_SCAN_LENGTH)
    return slots[is_target_slot]


def _place_suffixes_scalar(
    slots: memoryview,
    heads: memoryview,
    predecessor_bucket: memoryview,
    scan_range: range,
) -> None:
    for i in scan_range:
        if (bucket := predecessor_bucket[slots[i]]) >= 0:
            slots[heads[bucket]] = slots[i] - 1
            heads[bucket] += 1


def _place_suffixes_vectorised(
    slots: np.ndarray,
    heads: np.ndarray,
    predecessor_bucket: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    keys = predecessor_bucket.take(suffixes).astype(np.int64) << 32 | np.arange(
        len(suffixes)
    )
    keys = keys.compress(keys >= 0)
    keys.sort()
    buckets = keys >> 32
    offsets = np.arange(len(keys))
    offsets[1:] -= np.maximum.accumulate(offsets[1:] * (buckets[1:] != buckets[:-1]))
    destinations = heads[buckets] + offsets
    slots[destinations] = suffixes[keys & 0xFFFFFFFF] - 1
    heads[buckets] = destinations + 1
