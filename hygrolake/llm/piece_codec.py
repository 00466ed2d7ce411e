"""Vectorised SentencePiece encoding and decoding for BPE models.

The distinct words of a batch are concatenated into one symbol array. Each round merges the leftmost
lowest-rank pair of every word at once. The array is then compacted, dropping words with no mergeable
pair. The sentencepiece library is only used to read the model file.
"""

import heapq
import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from hygrolake.llm.arrays import (
    is_run_start,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    batch_ranges,
    concat_ranges,
    text_batch_ranges,
)
from hygrolake.llm.corpus import sanitize_utf8
from hygrolake.llm.resources import limit_arrow_batch_size

_SPACE_MARKER = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 1 << 20
# Each merge in a word costs one vectorised round, so longer words use the heap-based algorithm.
_MAX_VECTORISED_WORD_LENGTH = 256
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model. A symbol is a piece id, or the vocabulary size plus an unknown code point."""

    letters: dict[int, int]
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_results: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model. It must use byte fallback, add a leading space and apply no other normalisation."""
        processor = SentencePieceProcessor(model_file=path)
        _validate_model(processor)
        ids = range(processor.vocab_size())
        reserved_ids = {
            i
            for i in ids
            if processor.is_byte(i)
            or processor.is_control(i)
            or processor.is_unknown(i)
        }
        vocab = {processor.id_to_piece(i): i for i in ids if i not in reserved_ids}
        if _SPACE_MARKER not in vocab or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
        ):
            raise ValueError(
                "The model must have a piece for a space, and none that spans two words."
            )
        symbols = {
            char: len(ids) + ord(char) for piece in vocab for char in piece
        } | vocab
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        ranks = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)[
            1
        ]
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        surfaces = {
            i: piece.replace(_SPACE_MARKER, " ").encode() for piece, i in vocab.items()
        }
        surfaces |= {i: bytes([value]) for value, i in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        return cls(
            letters={
                ord(piece.replace(_SPACE_MARKER, " ")): i
                for piece, i in vocab.items()
                if len(piece) == 1
            },
            pairs=pd.Index(list(merges), dtype=np.int64),
            pair_ranks=np.append(ranks[list(merges.values())], _NO_MERGE).astype(
                np.int32
            ),
            pair_results=np.array(list(merges.values()), np.int32),
            surfaces=pa.array([surfaces.get(i, b"") for i in ids]),
            opens_word=np.isin(
                ids,
                [i for piece, i in vocab.items() if piece.startswith(_SPACE_MARKER)],
            ),
            byte_ids=np.array(byte_ids, np.int32),
            unknown_id=processor.unk_id(),
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
        )

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the merge table, or -1 (whose rank is `_NO_MERGE`) if it is absent."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )


def encode(
    df: DataFrame, model: PieceModel, framed: bool = True, packed: bool = False
) -> DataFrame:
    """Encode `text` into an `ids` column: an array, or a binary of little-endian 32-bit integers if `packed`.

    If `framed`, each text is wrapped in BOS and EOS ids. Null is treated as empty and produces no other ids.
    Each row is encoded independently, regardless of its other columns.
    """

    @arrow_udf("binary" if packed else "array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        batches = [
            _encode(model, texts[start:stop], framed)
            for start, stop in text_batch_ranges(texts, _BATCH_BYTES)
        ]
        if packed:
            return pa.concat_arrays(
                [
                    to_binary_array(ids.astype("<i4"), offsets)
                    for ids, offsets in batches
                ]
            )
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids) for ids, offsets in batches]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream Python UDF that reads the ids.
    return limit_arrow_batch_size(df).withColumn(
        "ids", encode_udf.asNondeterministic()(sanitize_utf8())
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids`, in either format produced by `encode`, into a `decoded` text column.

    Null `ids` decode to null. A null or out-of-vocabulary element decodes as the unknown piece,
    and each invalid UTF-8 byte as a replacement character.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        if pa.types.is_nested(id_lists.type):
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        else:
            data, offsets = flatten_bytes(id_lists.fill_null(b""))
            ids, offsets = data.view("<i4"), offsets // 4
        texts = []
        for start, stop in batch_ranges(np.diff(offsets) + 1, _BATCH_BYTES):
            texts += _decode(
                model,
                ids[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return limit_arrow_batch_size(df).withColumn("decoded", decode_udf("ids"))


def _validate_model(processor: SentencePieceProcessor) -> None:
    probe = " A  ﬁ①\t\n "
    ids = range(processor.vocab_size())
    if processor.normalize(probe) != _SPACE_MARKER + probe.replace(" ", _SPACE_MARKER):
        raise ValueError(
            "The model must add a leading space and otherwise leave text as it is."
        )
    if sum(map(processor.is_byte, ids)) != 256 or any(map(processor.is_unused, ids)):
        raise ValueError("The model must fall back on bytes and have no unused pieces.")
    if not all(processor.get_score(i).is_integer() for i in ids):
        raise ValueError("The model must be a BPE model, whose scores are ranks.")


def _encode(
    model: PieceModel, texts: pa.Array, framed: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    normalised = [
        " " + text.replace(_SPACE_MARKER, " ") if text else ""
        for text in texts.to_pylist()
    ]
    data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
    is_word_start = (data == ord(" ")) & is_run_start(data)
    is_word_start[offsets[offsets < len(data)]] = True
    word_starts = np.flatnonzero(is_word_start)
    words = to_binary_array(data, np.append(word_starts, len(data))).dictionary_encode()

    ids, word_ids = _with_byte_fallback(
        model, *_apply_bpe_merges(model, words.dictionary.cast(pa.string()))
    )
    counts = np.bincount(word_ids, minlength=len(words.dictionary))
    dict_indices = words.indices.to_numpy()
    ids = ids[
        concat_ranges(lengths_to_offsets(counts)[dict_indices], counts[dict_indices])
    ]
    offsets = lengths_to_offsets(counts[dict_indices])[
        np.searchsorted(word_starts, offsets)
    ]
    if not framed:
        return ids, offsets
    bos_eos_ids = np.tile([model.begin_id, model.end_id], len(texts))
    return np.insert(
        ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids
    ), offsets + 2 * np.arange(len(offsets))


def _apply_bpe_merges(
    model: PieceModel, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges and return the resulting symbols in order, with the word id of each."""
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    symbol_lookup = np.arange(
        len(model.surfaces), len(model.surfaces) + sys.maxunicode + 1, dtype=np.int32
    )
    symbol_lookup[list(model.letters)] = list(model.letters.values())
    lengths = pc.utf8_length(words).to_numpy()
    symbols = symbol_lookup[code_points]
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    is_long = lengths > _MAX_VECTORISED_WORD_LENGTH
    offsets = lengths_to_offsets(lengths)

    in_short_word = ~is_long[word_ids]
    finished = _merge_in_rounds(model, symbols[in_short_word], word_ids[in_short_word])
    if is_long.any():
        merge_table = dict(
            zip(
                model.pairs.tolist(),
                zip(model.pair_ranks.tolist(), model.pair_results.tolist()),
            )
        )
        for word_id in np.flatnonzero(is_long):
            merged = _merge_with_heap(
                merge_table, symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            finished.append(
                (np.array(merged, np.int32), np.full(len(merged), word_id, np.int32))
            )
    symbols, word_ids = map(np.concatenate, zip(*finished))
    order = np.argsort(word_ids, kind="stable")
    return symbols[order], word_ids[order]


def _merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, word_ids: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run vectorised merge rounds and return the (symbols, word ids) of the words that finished in each round."""
    finished = [(symbols[:0], word_ids[:0])]
    pairs = np.full(len(symbols), -1, np.int32)
    is_stale = np.ones(len(symbols), bool)
    while len(symbols):
        is_word_start = is_run_start(word_ids)
        stale_indices = np.flatnonzero(is_stale[:-1] & ~is_word_start[1:])
        pairs[stale_indices] = model.find_pairs(
            symbols[stale_indices], symbols[stale_indices + 1]
        )

        # With rank in the high bits and position in the low bits, a word's minimum is its leftmost lowest-rank pair.
        word_starts = np.flatnonzero(is_word_start)
        best = np.minimum.reduceat(
            model.pair_ranks[pairs].astype(np.int64) << 32 | np.arange(len(pairs)),
            word_starts,
        )
        has_merge = best >> 32 != _NO_MERGE
        is_active = np.repeat(has_merge, np.diff(word_starts, append=len(symbols)))
        finished.append((symbols[~is_active], word_ids[~is_active]))

        left = best[has_merge] & 0xFFFFFFFF
        symbols[left], pairs[left], is_active[left + 1] = (
            model.pair_results[pairs[left]],
            -1,
            False,
        )
        is_stale = np.zeros(len(symbols), bool)
        is_stale[left] = is_stale[left - 1] = True
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        word_ids = word_ids[active]
        pairs = pairs[active]
        is_stale = is_stale[active]
    return finished


def _merge_with_heap(
    merge_table: dict[int, tuple[int, int]], symbols: list[int]
) -> list[int]:
    """Merge one long word using a heap, in the same order as `_merge_in_rounds`. Removed symbols are marked -1."""
    symbols = [-1, *symbols, -1]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    heap = []

    def lookup_merge(left: int) -> tuple[int, int]:
        return merge_table.get(
            symbols[left] << 32 | symbols[next_pos[left]], (_NO_MERGE, -1)
        )

    def push_candidate(left: int) -> None:
        if (rank := lookup_merge(left)[0]) != _NO_MERGE:
            heapq.heappush(heap, rank << 32 | left)

    for position in range(1, len(symbols) - 2):
        push_candidate(position)
    while heap:
        queued_rank, left = divmod(heapq.heappop(heap), 1 << 32)
        rank, merged = lookup_merge(left)
        if rank == queued_rank:
            right = next_pos[left]
            symbols[left], symbols[right], next_pos[left], prev_pos[next_pos[right]] = (
                merged,
                -1,
                next_pos[right],
                left,
            )
            push_candidate(prev_pos[left])
            push_candidate(left)
    return [symbol for symbol in symbols if symbol >= 0]


def _with_byte_fallback(
    model: PieceModel, symbols: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
    is_unknown = symbols >= len(model.surfaces)
    code_points = symbols[is_unknown] - len(model.surfaces)
    widths = np.ones(len(symbols), np.int64)
    widths[is_unknown] += np.digitize(code_points, [0x80, 0x800, 0x10000])
    utf8_bytes = np.frombuffer(
        code_points.astype("<i4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids = np.repeat(symbols, widths)
    ids[np.repeat(is_unknown, widths)] = model.byte_ids[utf8_bytes]
    return ids, np.repeat(word_ids, widths)


def _decode(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    # Control pieces decode to empty strings, but a multi-byte character must not span one.
    boundaries = byte_offsets[:-1][np.diff(byte_offsets) == 0]
    data, texts = data.tobytes(), []
    for start, stop in pairwise(byte_offsets[offsets].tolist()):
        if (
            start < stop
            and model.opens_word[ids[byte_offsets.searchsorted(start, "right") - 1]]
        ):
            start += 1
        splits = boundaries[
            boundaries.searchsorted(start, "right") : boundaries.searchsorted(stop)
        ].tolist()
        texts.append(
            "".join(
                _decode_utf8(data[low:high])
                for low, high in pairwise([start, *splits, stop])
            )
        )
    return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
