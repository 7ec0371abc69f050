"""Word-level caching for ``tokenizers`` tokenizers whose configuration supports it."""

from __future__ import annotations

import re
import string

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickframe.llm.word_cache import WordCache

# Final UTF-8 bytes of the non-ASCII whitespace characters.
_WHITESPACE_END_BYTES = [*range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]

# Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# An optional space followed by Latin letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")


def get_cached_tokenizer(tokenizer_json: bytes) -> WordCache:
    """Build a cached tokenizer that returns the same token IDs as the library, without adding special tokens.

    Plain byte-level BPE is applied per word. Any other tokenizer encodes whole texts.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    supports_per_word = _supports_per_word_encoding(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if supports_per_word and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in tokenize(
                    text.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return WordCache(
        lambda texts: map(encode, texts),
        _build_word_boundary_table(tokenizer) & supports_per_word,
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.normalizer is not None or tokenizer.truncation or tokenizer.padding:
        return False
    if any(
        t.lstrip
        or t.rstrip
        or t.single_word
        or _PLAIN_WORD_PATTERN.fullmatch(t.content)
        for t in added_tokens
    ):
        return False
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always treats as a word boundary."""
    is_boundary = np.zeros((256, 256), bool)
    word_end_bytes = [
        byte
        for byte in (*range(0x21, 0x7F), *range(0x80, 0xC0))
        if byte not in _WHITESPACE_END_BYTES
    ]
    is_boundary[np.ix_(word_end_bytes, list(b" \n"))] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary
