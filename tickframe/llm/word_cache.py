"""Word-level token cache. Tokenising each distinct word once is several times faster than tokenising the full text."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tickframe.llm.batches import to_binary_array, flatten_bytes

_WORD_CACHE_SIZE = 400_000


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a local tokenizer file to the executors. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
    )


class WordCache:
    """Splits texts into words and caches each word's token IDs.

    ``can_split[a, b]`` must be true only if splitting any text between bytes ``a`` and ``b`` preserves its token IDs.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        can_split: np.ndarray,
    ):
        self._encode_words = encode_words
        self._may_cut = can_split.ravel()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[text_offsets] = True
        word_starts = np.flatnonzero(is_start)
        words = to_binary_array(data, word_starts).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
                words.indices
            )
        )
        return (
            ids.view(np.int32),
            id_offsets[word_starts.searchsorted(text_offsets)] // 4,
        )

    def _ids_of(self, words: np.ndarray) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        packed_ids = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        if miss_indices:
            for index, ids in zip(
                miss_indices,
                self._encode_words([word.decode() for word in words[miss_indices]]),
            ):
                packed_ids[index] = self._known[words[index]] = array(
                    "i", ids
                ).tobytes()
        return pa.array(packed_ids, pa.large_binary())
