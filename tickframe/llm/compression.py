"""Compression-based toxicity classification using a toxic and a non-toxic zstandard dictionary.

Toxic documents differ from non-toxic ones in only a few words, so differences between dictionaries trained on
whole documents are just noise. The same applies to long windows. The toxic dictionary is therefore trained on
discriminative excerpts of toxic documents, and a window is a single word with its surrounding spaces.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import zstandard

Windows = Sequence[str]

# Longer runs, as in scripts without spaces, are split into windows of this many characters.
_MAX_WINDOW_LENGTH = 24

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# At two bytes per character, even a short word saves more than the three bytes needed to encode a match.
_ENCODING = "utf-16-le"
_MIN_MATCH_BYTES = 6

# zstandard skips match search in the last bytes of its input, and stores a block raw unless it compresses well.
_PADDING = b"\x01" * 32

_TOXIC_DICTIONARY_BYTES = 16 << 10
_NON_TOXIC_DICTIONARY_BYTES = 4 << 10

_STEM_LENGTHS = range(3, 9)
_MAX_TERM_COUNT_PER_DOCUMENT = 8

# Toxic to non-toxic ratio thresholds: by relative frequency for a stem, and by count for a window with that stem.
_MIN_ENRICHMENT = 20
_MIN_EXCESS_COUNT = 5

# How many frequent non-toxic windows to scan, and how many false positives to add to the non-toxic dictionary.
_MAX_FREQUENT_WINDOWS = 30_000
_MAX_HARD_NEGATIVES = 1_500


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the toxic and non-toxic (``ordinary``) dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gain(self) -> Callable[[str], int]:
        """Return a function that scores a window by the bytes the toxic dictionary saves over the non-toxic one."""
        if not self.toxic:
            return lambda window: 0
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress

        def compute_gain(window: str) -> int:
            data = f" {window} ".encode(_ENCODING) + _PADDING
            return len(compress_non_toxic(data)) - len(compress_toxic(data))

        return compute_gain


def split_into_windows(text: str | None) -> list[str]:
    """Split text into lowercase windows on whitespace and ASCII punctuation."""
    normalized = (text or "").lower().encode().translate(_SEPARATORS_TO_SPACES).decode()
    words = normalized.split()
    if max(map(len, words), default=0) <= _MAX_WINDOW_LENGTH:
        return words
    return re.findall(rf"\S{{1,{_MAX_WINDOW_LENGTH}}}", normalized)


def train_dictionary_pair(
    toxic: Sequence[Windows], non_toxic: Sequence[Windows]
) -> DictionaryPair:
    """Train the dictionaries on the windows of sampled toxic and non-toxic documents."""
    non_toxic_counts = Counter(itertools.chain.from_iterable(non_toxic))
    excerpt_counts = Counter(
        itertools.chain.from_iterable(_select_discriminative_windows(toxic, non_toxic))
    )
    toxic_windows = [
        window
        for window, n in excerpt_counts.items()
        if n > _MIN_EXCESS_COUNT * non_toxic_counts[window]
    ]
    # Pad the toxic dictionary so that match offsets are comparable in both and do not bias the compressed size.
    padding = b"\x02" * (_NON_TOXIC_DICTIONARY_BYTES // 2) if toxic_windows else b""
    initial_pair = DictionaryPair(
        _train_dictionary([sorted(toxic_windows)], _TOXIC_DICTIONARY_BYTES) + padding,
        _train_dictionary(non_toxic, _NON_TOXIC_DICTIONARY_BYTES),
    )
    gain = initial_pair.gain()
    frequent = (
        window for window, _ in non_toxic_counts.most_common(_MAX_FREQUENT_WINDOWS)
    )
    hard_negatives = list(
        itertools.islice(
            (window for window in frequent if gain(window) > 0), _MAX_HARD_NEGATIVES
        )
    )
    # Matches near the end of a dictionary are the cheapest to encode, so put the most frequent windows last.
    return DictionaryPair(
        initial_pair.toxic,
        initial_pair.ordinary + _encode_windows(reversed(hard_negatives)),
    )


def _select_discriminative_windows(
    toxic: Sequence[Windows], non_toxic: Sequence[Windows]
) -> list[Windows]:
    """For each toxic document, return the windows whose full text or stem is strongly overrepresented in toxic text."""
    toxic_counts = _count_terms(toxic)
    non_toxic_counts = _count_terms(non_toxic)
    if not toxic_counts or not non_toxic_counts:
        return []
    toxic_prior = toxic_counts.total() / (
        toxic_counts.total() + non_toxic_counts.total()
    )

    def is_discriminative(toxic_count: int, non_toxic_count: int) -> bool:
        if toxic_count / toxic_prior <= _MIN_ENRICHMENT * non_toxic_count / (
            1 - toxic_prior
        ):
            return False
        class_stats = ((toxic_count, toxic_prior), (non_toxic_count, 1 - toxic_prior))
        log_likelihood_ratio = sum(
            n * math.log(n / (toxic_count + non_toxic_count) / p)
            for n, p in class_stats
            if n
        )
        return log_likelihood_ratio > math.log(len(toxic_counts))

    toxic_terms = {
        term
        for term, count in toxic_counts.items()
        if is_discriminative(count, non_toxic_counts[term])
    }
    return [
        [
            window
            for window in document
            if not toxic_terms.isdisjoint(_expand_with_stems(window))
        ]
        for document in toxic
    ]


def _expand_with_stems(window: str) -> tuple[str, ...]:
    """Return the window followed by its prefix stems."""
    return window, *(
        window[:length] + "-" for length in _STEM_LENGTHS if length < len(window)
    )


def _count_terms(documents: Sequence[Windows]) -> Counter[str]:
    """Count windows and stems, deduplicating repeated passages by trigram and capping each term per document."""
    term_counts: Counter[str] = Counter()
    seen_trigrams: set[tuple[str, str, str]] = set()
    for document in documents:
        new_trigrams = (
            set(zip(["", *document], document, [*document[1:], ""])) - seen_trigrams
        )
        seen_trigrams |= new_trigrams
        document_counts = Counter(
            term for _, window, _ in new_trigrams for term in _expand_with_stems(window)
        )
        term_counts.update(
            {
                term: min(count, _MAX_TERM_COUNT_PER_DOCUMENT)
                for term, count in document_counts.items()
            }
        )
    return term_counts


def _train_dictionary(documents: Sequence[Windows], size: int) -> bytes:
    """Train a dictionary and return its content, or the concatenated samples if there is too little training data."""
    samples = [
        _encode_windows(windows[start : start + 64])
        for windows in documents
        for start in range(0, len(windows), 64)
    ]
    if len(samples) < 8 or sum(map(len, samples)) <= 2 * size:
        return b"".join(samples)
    dictionary = zstandard.train_dictionary(
        size, samples, k=64, d=8, split_point=1.0
    ).as_bytes()
    # Strip the magic number and ID so the dictionary is read as raw content. Its entropy tables would only add noise.
    return dictionary[8:]


def _encode_windows(windows: Iterable[str]) -> bytes:
    return f" {' '.join(windows)} ".encode(_ENCODING)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=_MIN_MATCH_BYTES,
        window_log=18,
        hash_log=18,
        chain_log=18,
        search_log=8,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
