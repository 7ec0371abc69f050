import functools
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import made_up
from tests.llm.tables import read_table_rows, with_extra_columns
from tickframe.llm import jobs
from tickframe.llm.piece_lattice import PieceLattice, find_best_path_states, max_plus
from tickframe.llm.sentence_pieces import DEFAULT_MODEL, decode_pieces, encode_pieces

FRAGMENTS = [
    "a",
    "b",
    "the",
    "tion",
    " ",
    "     ",
    "\n",
    "=",
    "-----",
    "é",
    "長",
    "𝔘",
    "\x00",
    "▁",
    "1",
    "<s>",
]


@functools.cache
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@functools.cache
def unigram_model() -> bytes:
    """Return a synthetic unigram model over a two-letter alphabet, serialised as a protocol buffer."""

    def serialise_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        payload = (
            bytes([10, len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type])
        )
        return bytes([10, len(payload)]) + payload

    rng = random.Random(6)
    vocabulary = {
        "a",
        "b",
        "▁",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("ab", k=rng.randint(2, 5)))
            for _ in range(40)
        ),
    }
    return serialise_piece("<unk>", 0, piece_type=2) + b"".join(
        serialise_piece(text, -rng.uniform(2, 9)) for text in sorted(vocabulary)
    )


get_reference_processor = functools.cache(
    lambda model: SentencePieceProcessor(model_proto=model)
)
get_lattice = functools.cache(PieceLattice)


def encode_in_chunks(model: bytes, text: str) -> list[int]:
    lattice = get_lattice(model)
    chunks = lattice.split(lattice.normalise(text), 1)
    states = find_best_path_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    return lattice.words.encode(
        pa.array(map(lattice.own_text, chunks, states, states[1:]))
    )[0].tolist()


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(st.lists(st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 60)), max_size=14))
def test_chunked_bpe_encoding_matches_full_text_encoding(runs):
    text = "".join(fragment * count for fragment, count in runs)
    assert encode_in_chunks(bpe_model(), text) == get_reference_processor(
        bpe_model()
    ).encode(text)


@pytest.mark.parametrize("alphabet", ["ab", "aaab", "ababab "])
def test_chunked_encoding_finds_optimal_unigram_segmentation(alphabet):
    text = "".join(random.Random(7).choices(alphabet, k=900))
    processor = get_reference_processor(unigram_model())
    ids = encode_in_chunks(unigram_model(), text)
    assert processor.decode(ids) == processor.decode(processor.encode(text))
    assert sum(map(processor.get_score, ids)) == pytest.approx(
        sum(map(processor.get_score, processor.encode(text)))
    )


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(8).choice([-np.inf, -1, -2, -5], (3, 4, 4))
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


def test_edge_case_rows_match_full_text_encoding_and_round_trip(spark):
    rng = random.Random(9)
    long_text = made_up.generate_text(rng, 3_000)
    texts = [None, "", " ", "  two  spaces ", "𝔘\x00\t長<s>", long_text, long_text]
    texts += ["a" * 3_001, "".join(made_up.words(rng, 900)), "x" * 500]
    rows = [*enumerate(texts), (5, long_text), (None, long_text), (1, "")]
    documents_df = with_extra_columns(
        spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA),
        "carried chunk document ids n_chunks",
    )
    encoded_df = encode_pieces(
        documents_df.selectExpr("*", "text AS original"), chunk_chars=500
    )
    result = decode_pieces(encoded_df).collect()
    assert sorted((row.doc_id or 0, row.original or "") for row in result) == sorted(
        (doc_id or 0, text or "") for doc_id, text in rows
    )
    for row in result:
        assert row.ids == (
            None
            if row.original is None
            else get_reference_processor(bpe_model()).encode(row.original)
        )
        assert (row.text, row.chunk, row.n_chunks > 1) == (
            row.original,
            "extra",
            len(row.original or "") > 500,
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(10)
    valid_id_lists = [
        [
            rng.choice([rng.randrange(300), rng.randrange(32_000)])
            for _ in range(rng.randrange(6))
        ]
        for _ in range(400)
    ]
    valid_id_lists += [[1, 415, 0, 2], [415, 0, 1, 415]]
    invalid_id_lists = [None, [5, None], [32_000], [-1]]
    decoded_df = decode_pieces(
        spark.createDataFrame(
            [(ids,) for ids in valid_id_lists + invalid_id_lists], "ids ARRAY<INT>"
        )
    )
    assert [row.text for row in decoded_df.collect()] == [
        get_reference_processor(bpe_model()).decode(ids) or "" for ids in valid_id_lists
    ] + [None] * 4


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(spark.createDataFrame([], made_up.DOCUMENT_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.usefixtures("sound_plans")
def test_job_matches_sentencepiece(spark, sample):
    result = {
        row.doc_id: (row.ids, row.restored)
        for row in jobs.sentence_piece_ids(spark, sample.folder).collect()
    }
    documents = read_table_rows(sample, "documents", "doc_id", "text")
    assert result == {
        doc_id: (get_reference_processor(bpe_model()).encode(text), True)
        for doc_id, text in documents
    }
