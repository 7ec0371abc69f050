import os
import random
import zlib

import numpy as np
import pytest

from tests.brute_force.common import Tables
from tests.llm import made_up
from tests.llm.tables import read_table_rows, with_extra_columns
from tickframe.llm import jobs, toxicity
from tickframe.llm.compression import train_dictionary_pair, split_into_windows
from tickframe.llm.joins import BROADCAST_BYTES_SETTING
from tickframe.llm.quality import fit_quality, fit_isotonic_regression
from tickframe.llm.toxicity import fit_toxicity

# Classifier name -> (fit function, text corruption function, label for corrupted text).
CLASSIFIERS = {
    "quality": (fit_quality, made_up.as_junk, 0),
    "toxicity": (fit_toxicity, made_up.with_insults, 1),
}


def score_texts(spark, model, texts):
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), made_up.DOCUMENT_SCHEMA
    )
    return np.array(
        [
            score
            for _, score in sorted(
                documents_df.select("doc_id", model.probability("text")).collect()
            )
        ]
    )


def generate_labeled_examples(rng, count, corrupt, corrupted_label):
    texts = [made_up.generate_text(rng, rng.randint(3, 40)) for _ in range(count)]
    return [
        (
            (corrupt(rng, text), corrupted_label)
            if rng.random() < 0.2
            else (text, 1 - corrupted_label)
        )
        for text in texts
    ]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifies_unseen_texts_despite_dirty_training_data(spark, settings, name):
    fit, corrupt, corrupted_label = CLASSIFIERS[name]
    rng = random.Random(3)
    train_set = generate_labeled_examples(rng, 300, corrupt, corrupted_label)
    test_set = generate_labeled_examples(rng, 200, corrupt, corrupted_label)
    document_rows = [(doc_id, text) for doc_id, (text, _) in enumerate(train_set)]
    document_rows += [
        document_rows[0],
        (None, "no id"),
        (1000, None),
        (1001, ""),
        (1002, "no label"),
    ]
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(train_set)]
    label_rows += [
        label_rows[1],
        (None, 1),
        (1000, 0),
        (1001, 0),
        (1002, None),
        (5000, 1),
    ]
    documents_df = with_extra_columns(
        spark.createDataFrame(document_rows, made_up.DOCUMENT_SCHEMA),
        "label score fold statistics bytes",
    )
    labels_df = spark.createDataFrame(label_rows, made_up.LABEL_SCHEMA)
    long_text = made_up.generate_text(rng, 20_000)
    texts = [
        *(text for text, _ in test_set),
        None,
        "",
        long_text,
        corrupt(rng, long_text),
        "長" * 5_000,
    ]
    scores = score_texts(spark, fit(documents_df, labels_df), texts)

    assert ((scores >= 0) & (scores <= 1)).all()
    assert np.mean((scores[:200] >= 0.5) == [label for _, label in test_set]) >= 0.98
    assert scores[200] == scores[201]
    assert (scores[202] >= 0.5, scores[203] >= 0.5) == (
        1 - corrupted_label,
        corrupted_label,
    )
    with settings({BROADCAST_BYTES_SETTING: 0}):
        assert score_texts(
            spark, fit(documents_df.repartition(3), labels_df), texts
        ) == pytest.approx(scores, abs=1e-6)


@pytest.mark.parametrize(
    ("fit", "without_labels"), [(fit_quality, 0.5), (fit_toxicity, 0.0)]
)
def test_fit_handles_empty_and_single_class_training_data(spark, fit, without_labels):
    documents_df = spark.createDataFrame(
        [(1, "some words"), (2, "other words")], made_up.DOCUMENT_SCHEMA
    )
    labels_df = spark.createDataFrame([(1, 0), (2, 0)], made_up.LABEL_SCHEMA)
    untrained_model = fit(documents_df.limit(0), labels_df.limit(0))
    assert (
        score_texts(spark, untrained_model, ["text", None]).tolist()
        == [without_labels] * 2
    )
    assert score_texts(spark, untrained_model, []).tolist() == []
    assert score_texts(
        spark, fit(documents_df, labels_df), ["text", None]
    ).tolist() == [0, 0]


@pytest.mark.parametrize(
    ("job", "column", "threshold"),
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
@pytest.mark.usefixtures("sound_plans")
def test_jobs_are_accurate_on_held_out_documents(spark, job, column, threshold):
    # The smaller samples have too few held-out toxic documents to measure recall.
    sample = Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows = job(spark, sample.folder).collect()
    true_labels = dict(read_table_rows(sample, "labels", "doc_id", column))
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_table_rows(sample, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    # Low-quality sample documents keep their toxic label even when they no longer contain the toxic words.
    noisy_label_ids = {
        doc_id
        for doc_id, *labels in read_table_rows(
            sample, "labels", "doc_id", "quality", "toxic"
        )
        if labels == [0, 1]
    }
    eval_rows = [
        row
        for row in rows
        if row.held_out and (column == "quality" or row.doc_id not in noisy_label_ids)
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in eval_rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= 0.97
        )
    training_ids = {
        row.doc_id
        for row in jobs.read_training_labels(spark, sample.folder, column).collect()
    }
    assert (
        training_ids
        == {row.doc_id for row in rows if not row.held_out} & true_labels.keys()
    )


def test_dictionary_sample_respects_row_and_size_limits(spark):
    documents_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "concat(repeat('word ', int(2 + id % 2 * 18)), id % 100) AS text",
    )
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 2) AS label")
    sample = toxicity._sample_labelled_texts(
        documents_df, labels_df, rows=20, size=1_000
    )
    assert sum(row.label == 0 for row in sample) == 20
    assert 800 < sum(len(row.text) for row in sample if row.label == 1) <= 1_000


def test_windows_cover_the_whole_text():
    assert split_into_windows("Hello,  WORLD!!\nÉté") == ["hello", "world", "été"]
    assert "".join(split_into_windows("長" * 100)) == "長" * 100


@pytest.mark.parametrize(
    "text", ["長" * 5_000, "same " * 5_000, ""], ids=["unspaced", "monotonous", "empty"]
)
def test_dictionary_training_handles_degenerate_input(text):
    assert (
        train_dictionary_pair(
            [split_into_windows(text)], [split_into_windows(text)]
        ).gain()("word")
        == 0
    )


def test_isotonic_regression_pools_non_monotonic_bins():
    knots = fit_isotonic_regression(
        [(0.1, 4, 0), (0.2, 2, 2), (0.3, 6, 2), (0.9, 5, 5)]
    )
    assert np.interp([0, 0.2, 0.3, 0.6, 1], *knots) == pytest.approx(
        [0, 0.5, 0.5, 0.75, 1]
    )
