"""Tokenize documents and split their token ids into pieces that fit the sequence length.

Tokenization is by far the slowest step. If a probe shows that the tokenizer encodes words
independently, each worker encodes a word once and caches it. Otherwise, texts are encoded whole.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hygrolake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    text_batch_ranges,
)
from hygrolake.llm.corpus import sanitize_utf8
from hygrolake.llm.resources import limit_arrow_batch_size

_WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_WORD_BATCH_BYTES = 1 << 22
_TEXT_BATCH_BYTES = 1 << 18
# Probe text for detecting whether whitespace, or context across it, affects the token ids.
_WHITESPACE_PROBE = " It's  the 12 th\tÉnd,\r\n\u0301of a\x0bline.\x0cNew York of the "
# Most words are Latin letters plus optional punctuation. The probes check that these are only remapped and split.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,]?)")
_PLAIN_WORD_CHARS = [
    char for char in map(chr, range(256)) if _PLAIN_WORD_PATTERN.fullmatch(char)
]
_PLAIN_WORD_PROBES = [
    "a",
    "I,",
    "The",
    "QUICK.",
    "brownFox",
    "Éléphant,",
    "größer",
    ".",
    "".join(_PLAIN_WORD_CHARS[2:]),
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the ids into pieces of `capacity`. The last may be shorter.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, `length`, and `ids` as
    little-endian 32-bit integers. A null or empty text yields only `eos_id`. Each row is processed
    independently, even if it is a duplicate or has a null id. `tokenizer_file` is only needed on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    use_word_cache = _ignores_whitespace(tokenizer)
    char_map = _build_plain_char_map(tokenizer)
    # Workers retain broadcast values between tasks, so the word cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json, "words": {}}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = _load_tokenizer(state["definition"])
        encode_word = partial(_encode_word, state["tokenizer"], char_map)
        for batch in batches:
            for start, stop in text_batch_ranges(
                batch["text"],
                _WORD_BATCH_BYTES if use_word_cache else _TEXT_BATCH_BYTES,
            ):
                texts = batch["text"][start:stop]
                if use_word_cache:
                    ids, offsets = _encode_with_word_cache(
                        encode_word, texts, state["words"]
                    )
                else:
                    ids, offsets = _encode_texts(state["tokenizer"], texts.to_pylist())
                yield _build_piece_batch(
                    batch["doc_id"][start:stop],
                    np.insert(ids, offsets[1:], eos_id),
                    offsets,
                    capacity,
                )

    sanitized = limit_arrow_batch_size(
        docs.select("doc_id", sanitize_utf8().alias("text"))
    )
    return sanitized.mapInArrow(
        tokenize_batches,
        f"{sanitized.drop('text').schema.toDDL()}, piece int, start long, length long, ids binary",
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    ids_match = np.array_equal(
        _encode_texts(tokenizer, [_WHITESPACE_PROBE])[0],
        _encode_texts(tokenizer, _WHITESPACE_PROBE.split())[0],
    )
    return ids_match and all(token.split() == [token] for token in added_tokens)


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map plain-word characters to their normalized, pre-tokenized form, or return {} if such a map is insufficient."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
    ):
        return {}
    pre_tokenized = map(
        tokenizer.pre_tokenizer.pre_tokenize_str,
        map(tokenizer.normalizer.normalize_str, _PLAIN_WORD_CHARS),
    )
    char_map = {
        ord(char): "".join(part for part, _ in parts)
        for char, parts in zip(_PLAIN_WORD_CHARS, pre_tokenized)
    }
    ids_match = all(
        _encode_word(tokenizer, char_map, word) == _encode_text(tokenizer, word)
        for word in _PLAIN_WORD_PROBES
    )
    return char_map if ids_match else {}


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_word(
    tokenizer: Tokenizer, spelling: dict[int, str], word: str
) -> list[int]:
    """Encode a word. Plain words go directly to the tokenizer's model, which is much faster than the full pipeline."""
    if plain_match := spelling and _PLAIN_WORD_PATTERN.fullmatch(word):
        parts = [part.translate(spelling) for part in plain_match.groups() if part]
        return [token.id for part in parts for token in tokenizer.model.tokenize(part)]
    return _encode_text(tokenizer, word)


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the texts and their offsets."""
    encoded = [_encode_text(tokenizer, text) for text in texts]
    return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
        list(map(len, encoded))
    )


def _encode_with_word_cache(
    encode_word: Callable[[str], list[int]], texts: pa.Array, cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_encode_texts`, but only tokenize words that are missing from `cache`."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    unique_words = (
        words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    )
    encoded = list(map(cache.get, unique_words))
    for i in [i for i, ids in enumerate(encoded) if ids is None]:
        encoded[i] = np.array(encode_word(unique_words[i].decode()), "<u4").tobytes()
        if len(unique_words[i]) <= _MAX_CACHED_WORD_LENGTH:
            cache[unique_words[i]] = encoded[i]
    # Frequent words tend to be cached early, so evict the newest entries first.
    while len(cache) > _WORD_CACHE_SIZE:
        cache.popitem()
    data, offsets = flatten_bytes(
        pa.array(encoded, pa.large_binary()).take(words.indices)
    )
    return data.view("<u4"), offsets[word_lists.offsets.to_numpy()] // 4


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Build one row per piece. `ids` includes each document's trailing EOS token, which `offsets` does not count."""
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
    position_columns = {
        "doc_id": doc_ids.take(rows),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
    }
    return pa.record_batch(
        position_columns
        | {"length": lengths, "ids": to_binary_array(ids, lengths_to_offsets(lengths))}
    )
