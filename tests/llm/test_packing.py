import functools
import itertools
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import made_up
from tests.llm.tables import assert_rows, read_table_rows, with_extra_columns
from tickframe.llm import jobs
from tickframe.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    tokenise_into_pieces,
)
from tickframe.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_linear_groups,
    plan_sequences,
)


@functools.cache
def tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def expected_pieces(rows, capacity, file=DEFAULT_TOKENIZER):
    for doc_id, text in rows:
        token_ids = [
            *tokenizer(file).encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for piece_index, (start, end) in enumerate(
            itertools.pairwise([0, *range(len(token_ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, piece_index, start, end - start, struct.pack(
                f"<{end - start}I", *token_ids[start:end]
            )


def validate_and_count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenisation(spark, file):
    rng = random.Random(11)
    fragments = [*"a'l \n\t\u00a0\u2003éà.!7長", "It", "'s", "  ", "<|endoftext|>"]
    texts = [
        None,
        "",
        " x" * 15,
        " x" * 16,
        " x" * 31,
        made_up.generate_text(rng, 2_000),
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id"), (2, texts[2])]
    documents_df = with_extra_columns(
        spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA), "piece length ids"
    )
    assert_rows(
        tokenise_into_pieces(documents_df, file, capacity=16),
        expected_pieces(rows, 16, file),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.sampled_from([1, 2, 7, 50, 10**10])),
    st.sampled_from([1, 5, 40]),
)
def test_plan_assigns_every_piece_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for length_counts, num_sequences in plan_sequences(histogram, 60, num_groups, 0.15):
        assert 0 < sum(length_counts.elements()) <= 60
        assigned_counts.update(
            {length: count * num_sequences for length, count in length_counts.items()}
        )
    assert assigned_counts == histogram


def test_linear_groups_have_equal_cardinality_and_round_sizes_up():
    groups = build_linear_groups({90: 1, 80: 3, 70: 1, 60: 1}, 2)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
    }


def test_plan_uses_fewer_sequences_on_best_fit_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert (
        sum(run.sequences for run in pack_best_fit_decreasing([], histogram, 1000))
        == 1100
    )
    assert sum(run.sequences for run in plan_sequences(histogram, 1000, 5, 0.2)) == 900


def test_sequence_assembly_is_independent_of_partitioning(spark):
    rng = random.Random(12)
    rows = [
        (
            doc_id,
            (
                made_up.generate_text(rng, rng.randint(0, 5))
                if doc_id % 3
                else "a common length"
            ),
        )
        for doc_id in range(300)
    ]
    rows += [rows[1], (None, None)]
    pieces_df = tokenise_into_pieces(
        spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA), capacity=64
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "row number first shard offset sequence_id"),
        capacity=64,
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected_pieces(rows, 64))
    assert {row.number for row in packed_rows} == {"extra"}
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(
            pack_pieces(pieces_df.repartition(5), 64)
        ).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert_rows(
        jobs.build_packing_manifest(spark.createDataFrame([], made_up.DOCUMENT_SCHEMA)),
        [],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 2000), (2, 0, None)], "doc_id BIGINT, piece INT, length BIGINT"
            )
        )


@pytest.mark.usefixtures("sound_plans")
def test_job_packing_overhead_is_within_one_percent(spark, sample):
    packed_rows = jobs.packed_sequences(spark, sample.folder).collect()
    expected = expected_pieces(
        read_table_rows(sample, "documents", "doc_id", "text"), 1024
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        validate_and_count_sequences(packed_rows, 1024)
        <= 1.01 * sum(row.length for row in packed_rows) / 1024
    )
