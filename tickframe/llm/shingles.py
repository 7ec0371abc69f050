"""64-bit hashing of words and word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's words in order, lower-casing A-Z and splitting on ASCII whitespace. Null yields no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    end_offsets = np.cumsum(
        np.bincount(
            pc.list_parent_indices(token_lists).to_numpy()[is_word],
            minlength=len(texts),
        )
    )
    return np.split(hashes[encoded.indices.to_numpy()[is_word]], end_offsets)[:-1]


def build_shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. Shorter input yields one shingle, or none if empty."""
    width = min(width, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        shingles = (
            shingles + word_hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    return sorted_distinct(shingles.view(np.int64))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Equivalent to ``np.unique``, but several times faster on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
