import numpy as np
import pytest

from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, read_table_rows, with_extra_columns
from tickframe.llm import jobs
from tickframe.llm.embedding_dedup import QuantisedVectors, find_embedding_duplicates
from tickframe.llm.nearest_neighbours import (
    _ShardSearch,
    build_index,
    chi_square_quantile,
    search,
)
from tickframe.llm.vectors import normalise_rows


def recall(actual, expected):
    scores_by_pair = {
        (query_id, vec_id): score for query_id, _, vec_id, score in actual
    }
    return np.mean(
        [
            scores_by_pair.get((query_id, vec_id)) == score
            for query_id, _, vec_id, score in expected
        ]
    )


@pytest.mark.parametrize("block_rows", [40, 8_192])
def test_embedding_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(13)
    centres = rng.standard_normal((12, 16))[np.minimum(rng.geometric(0.35, 330), 11)]
    vectors = made_up.to_float32_rows(
        (centres + 0.22 * rng.standard_normal(centres.shape))
        * rng.uniform(0.01, 90, (330, 1))
    )
    vectors += [
        *vectors[:1] * 30,
        *made_up.make_invalid_vectors(16) * 2,
        [1.0, 2.0],
        [2.0, 4.0],
        [3.0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[5], (None, vectors[0])]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, made_up.VECTOR_SCHEMA),
        "digest block dimension kept",
    )
    assert_rows(
        find_embedding_duplicates(vectors_df, block_rows=block_rows),
        brute_force.embedding_duplicates(rows, 0.95),
    )


@pytest.mark.parametrize("dimension", [2, 64, 1_500])
def test_quantised_prefilter_has_no_false_negatives_and_few_false_positives(dimension):
    rng = np.random.default_rng(14)
    unit_vectors = normalise_rows(
        rng.standard_normal(dimension) + 0.25 * rng.standard_t(3, (300, dimension))
    )
    cosines = unit_vectors @ unit_vectors.T
    quantised = QuantisedVectors.of(unit_vectors)
    threshold = float(np.median(cosines))
    candidate_mask = np.vstack(
        [mask for _, mask in quantised.possible_links(quantised, threshold)]
    )
    assert candidate_mask[cosines >= threshold].all()
    assert not candidate_mask[cosines < threshold - 5 * quantised.errors.max()].any()


def test_search_has_high_recall_across_shards_and_vector_norms(spark):
    rng = np.random.default_rng(15)
    rows = list(
        enumerate(
            made_up.to_float32_rows(
                rng.standard_normal((2_000, 24)) * rng.lognormal(0, 0.4, (2_000, 1))
            )
        )
    )
    vectors_df = spark.createDataFrame(rows, made_up.VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df, shard_rows=700, leaf_rows=32),
        vectors_df.where("vec_id % 50 = 0"),
        10,
        batch_rows=15,
    )
    assert (
        recall(
            result_df.collect(),
            brute_force.find_nearest_neighbors(rows, rows[::50], 10),
        )
        >= 0.95
    )


@pytest.mark.parametrize("neighbours", [3, 50])
def test_search_handles_ties_duplicates_and_invalid_vectors(spark, neighbours):
    vectors = [[1.0, 2.0, 3.0]] * 12 + [
        [-1.0, -2.0, -3.0],
        [1.0, 1.0],
        [2.0, 1.0],
        [5.0],
        *made_up.make_invalid_vectors(3),
    ]
    rows = list(enumerate(vectors))
    rows += [rows[0], rows[1], (None, vectors[0])]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, made_up.VECTOR_SCHEMA),
        "dimension shard batch score rank",
    )
    result_df = search(
        build_index(vectors_df, shard_rows=6, leaf_rows=2),
        vectors_df,
        neighbours,
        confidence=0.999999,
    )
    assert_rows(result_df, brute_force.find_nearest_neighbors(rows, rows, neighbours))


def test_early_stopping_skips_most_leaves_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(16)
    unit_vectors = normalise_rows(
        np.repeat(rng.standard_normal((64, 32)), 32, axis=0)
        + 0.05 * rng.standard_normal((2_048, 32))
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(made_up.to_float32_rows(unit_vectors))), made_up.VECTOR_SCHEMA
    )
    searcher = _ShardSearch(
        build_index(vectors_df, leaf_rows=16).toArrow(),
        vectors_df.where("vec_id = 7").toArrow(),
        5,
        0.98,
    )
    visited_leaves = []
    original_verify = searcher._verify
    monkeypatch.setattr(
        searcher,
        "_verify",
        lambda leaf, *args: visited_leaves.append(leaf) or original_verify(leaf, *args),
    )
    assert [vec_id < 32 for vec_id in searcher.run()["vec_id"].to_pylist()] == [
        True
    ] * 5
    assert len(visited_leaves) < 128 / 4


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.95, degrees_of_freedom)
        for degrees_of_freedom in (1, 6, 12)
    ] == pytest.approx([3.841, 12.592, 21.026], abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], made_up.VECTOR_SCHEMA)
    assert_rows(find_embedding_duplicates(empty_df), [])
    assert_rows(
        search(
            build_index(empty_df),
            spark.createDataFrame([(1, [1.0])], made_up.VECTOR_SCHEMA),
        ),
        [],
    )


@pytest.mark.usefixtures("sound_plans")
def test_jobs_match_brute_force(spark, sample):
    rows = read_table_rows(sample, "embeddings", "vec_id", "embedding")
    assert_rows(
        jobs.near_duplicate_embeddings(spark, sample.folder),
        brute_force.embedding_duplicates(rows, 0.95),
    )
    actual = jobs.embedding_neighbours(spark, sample.folder).collect()
    expected = brute_force.find_nearest_neighbors(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.95
