import random

import pytest

from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, read_table_rows, with_extra_columns
from tickframe.llm import jobs
from tickframe.llm.jaccard_join import (
    find_optimal_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from tickframe.llm.joins import BROADCAST_BYTES_SETTING


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(2)
    shared_prefix = made_up.words(rng, 60)
    long_doc_words = made_up.words(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b",
        "a\u00a0b",
        "a b c",
        "a b c d",
    ]
    texts += ["x x x x x x x", "x x x x"]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:29_000] + made_up.words(rng, 500)),
        " ".join(long_doc_words[:15_000]),
    ]
    for length in (5, 9, 14, 25, 40, 80, 150, 400):
        original = made_up.words(rng, length)
        texts += [
            " ".join(
                made_up.apply_random_edits(
                    rng, original, rng.randint(0, 1 + length // 30)
                )
            )
            for _ in range(14)
        ]
    texts += [
        " ".join(shared_prefix + made_up.words(rng, rng.randint(1, 30)))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    return [*rows, rows[40], rows[0], (None, texts[50]), (rows[60][0], texts[90])]


@pytest.mark.parametrize(
    ("words", "threshold", "options", "broadcast_bytes"),
    [
        (3, 0.9, {}, 1 << 20),
        (5, 0.8, {"boundary": 0, "tile_shingles": 4_000}, 0),
        (3, 0.5, {"boundary": 70, "tile_shingles": 4_000}, 1 << 20),
    ],
)
def test_join_matches_brute_force_across_boundaries_and_tile_sizes(
    spark, settings, words, threshold, options, broadcast_bytes
):
    rows = make_edge_case_documents()
    documents_df = with_extra_columns(
        spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA),
        "size prefix digest class_id text_hash",
    )
    with settings({BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert_rows(
            jaccard_join(documents_df, words, threshold, **options),
            brute_force.jaccard_join(rows, words, threshold),
        )


@pytest.mark.usefixtures("sound_plans")
def test_job_matches_brute_force(spark, sample):
    expected = brute_force.jaccard_join(
        read_table_rows(sample, "documents", "doc_id", "text"), 3, 0.9
    )
    assert_rows(jobs.near_duplicate_documents(spark, sample.folder), expected)


def test_keeps_one_of_transitive_duplicates_at_exact_threshold(spark):
    rows = [
        (3, "a b c d"),
        (2, "a b c d e"),
        (1, "b c d e"),
        (4, "a b c x"),
        (None, "a b c d"),
        (5, None),
        (6, None),
    ]
    documents_df = with_extra_columns(
        spark.createDataFrame(rows + rows[:4], made_up.DOCUMENT_SCHEMA), "identity"
    )
    deduped_df = drop_near_duplicates(
        documents_df.select("identity", "doc_id", "text"), words=1, threshold=0.8
    )
    assert_rows(deduped_df, [("extra", *row) for row in rows[2:]])


def test_size_boundary_minimises_total_cost(spark):
    costs = [
        (4, 1.0, 9.0),
        (20, 12.0, 10.0),
        (50, 10.0, 30.0),
        (400, 900.0, 40.0),
        (900, 10.0, 50.0),
    ]
    costs_df = spark.createDataFrame(
        costs, "size BIGINT, light_cost DOUBLE, heavy_cost DOUBLE"
    )
    assert find_optimal_size_boundary(costs_df) == 51
    assert find_optimal_size_boundary(costs_df.where("size > 50")) == 0


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard_join(spark.createDataFrame([], made_up.DOCUMENT_SCHEMA)), [])
