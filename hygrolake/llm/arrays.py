"""Moving between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio. Multiplying by it moves every bit of a word into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. None may be null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive offsets, as binary values."""
    ends = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(items: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each item, as one number, for as long as eight are left."""
    count = max(0, (items.nbytes - 8) // items.itemsize + 1)
    return np.ndarray(count, "<u8", np.ascontiguousarray(items), strides=items.itemsize)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return begins


def batch_ranges(sizes: np.ndarray, target: int) -> Iterator[tuple[int, int]]:
    """Start and stop of consecutive items that amount to about `target`, and at most to that and one item."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // target))
    return pairwise([*starts.tolist(), len(sizes)])


def text_batch_ranges(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """`portions` of texts by their bytes."""
    return batch_ranges(np.diff(flatten_bytes(texts)[1]) + 1, target_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by `key`, cut anew so that no key is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or held and held[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
