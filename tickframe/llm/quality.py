"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only the
normal equations, which each partition accumulates over all its labelled rows. Calibration uses every labelled
row's leave-one-out score, which has a closed form for ridge regression.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickframe.frames import aggregate, derive, project
from tickframe.llm.batches import (
    flatten_bytes,
    compute_slice_bounds,
    sum_over_partitions,
)
from tickframe.llm.joins import prefilter_by_keys
from tickframe.llm.labels import materialize_labels
from tickframe.llm.shingles import build_shingle_set, sorted_distinct, hash_words
from tickframe.llm.vectors import as_lists, as_matrix
from tickframe.session import materialize, scratch_scope

# Each class contributes one statistic: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+=@^~",
    "|/\\<>[]{}",
    "\n",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6

# Word repetition is measured within passages of this many words.
_PASSAGE_WORDS = 200

# Bin width for ridge scores before the isotonic fit. Scores fall roughly in [0, 1].
_BIN_WIDTH = 1 / 256


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier whose size is independent of the corpus size."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text has label 1. Deterministic; null is scored as empty text."""

        def score(texts: pa.Array) -> pa.Array:
            raw_scores = self.features.of(compute_text_statistics(texts)) @ self.weights
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return arrow_udf(score, "double")(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all ``documents`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``label``).

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Rows with a null id or label are
    skipped, documents are not deduplicated, and other columns are ignored. If only one class is present, every text
    gets that label as its score. If there are no labelled documents, every text scores 0.5.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return as_lists(compute_text_statistics(texts))

    with scratch_scope():
        labels = materialize_labels(labels)
        texts = prefilter_by_keys(
            documents.select("doc_id", "text"), labels.select("doc_id")
        )
        doc_stats = texts.select(
            "doc_id",
            arrow_udf(compute_statistics, "array<double>")("text").alias("statistics"),
        )
        examples = materialize(doc_stats.join(labels, "doc_id").drop("doc_id"))
        features = _sample_fourier_features(examples, frequencies, bandwidth, seed)
        gram, moments = _build_normal_equations(examples, features)
        gram_inverse = np.linalg.inv(gram + ridge * np.eye(features.width))
        weights = gram_inverse @ moments
        return QualityModel(
            features,
            weights,
            *fit_isotonic_regression(
                _bin_leave_one_out_scores(examples, features, weights, gram_inverse)
            ),
        )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text covering length, word length, word/phrase/line repetition and byte class ratios."""
    class_masks = np.array(
        [
            [chr(byte) in byte_class for byte in range(256)]
            for byte_class in _BYTE_CLASSES
        ],
        float,
    )
    statistics = np.zeros((len(texts), _NUM_STATISTICS))
    for start, end in compute_slice_bounds(pc.binary_length(texts)):
        data, offsets = flatten_bytes(texts[start:end])
        for row, words in enumerate(hash_words(texts[start:end])):
            if len(words):
                statistics[start + row] = _compute_document_statistics(
                    data[offsets[row] : offsets[row + 1]], words, class_masks
                )
    return statistics


def fit_isotonic_regression(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of a non-decreasing fit to (score, count, positives) bins, using pool adjacent violators."""
    blocks: list[tuple[float, float, int, int]] = []
    for score, count, positives in sorted(bins):
        min_score = score
        while blocks and blocks[-1][3] * count >= positives * blocks[-1][2]:
            min_score, _, prev_count, prev_positives = blocks.pop()
            count, positives = count + prev_count, positives + prev_positives
        blocks.append((min_score, score, count, positives))
    knots = [
        (score, positives / count)
        for *bounds, count, positives in blocks
        for score in bounds
    ] or [(0.0, 0.5)]
    scores, probabilities = np.array(knots).T
    return scores, probabilities


def _compute_document_statistics(
    text: np.ndarray, words: np.ndarray, class_masks: np.ndarray
) -> list[float]:
    """Compute one document's statistics. All saturate with length, so books and long articles are comparable."""
    words_by_passage = words + np.arange(len(words), dtype=np.uint64) // _PASSAGE_WORDS
    lines = [line for line in text.tobytes().split(b"\n") if line]
    ratios = [
        1 / len(words),
        1 - len(sorted_distinct(words_by_passage)) / len(words),
        (np.unique(words, return_counts=True)[1].max() - 1) / len(words),
        1 - len(build_shingle_set(words, 3)) / max(1, len(words) - 2),
        1 - len(set(lines)) / len(lines),
        *(class_masks @ np.bincount(text, minlength=256) / len(text)),
    ]
    # Most texts have ratios near zero, so apply a square root transform to spread them out.
    return [np.log(len(text) / len(words)), *np.sqrt(ratios)]


def _sample_fourier_features(
    examples: DataFrame, frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    values = project(examples, "posexplode(statistics) AS (place, value)")
    centre = np.zeros(_NUM_STATISTICS)
    scale = np.ones(_NUM_STATISTICS)
    for index, mean, stddev in aggregate(
        values, ["place"], mean="avg(value)", spread="stddev_pop(value)"
    ).collect():
        # Floor the scale so a statistic that is nearly constant in training cannot dominate distances to new texts.
        centre[index], scale[index] = mean, max(stddev, 0.05)
    directions = np.random.default_rng(seed).standard_normal(
        (_NUM_STATISTICS, frequencies)
    )
    return FourierFeatures(centre, directions / (bandwidth * scale[:, None]))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    shape = (features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            design = features.of(as_matrix(batch["statistics"]))
            total += design.T @ np.column_stack([design, batch["label"].to_numpy()])
        return total

    equations = sum_over_partitions(
        examples, sum_partition, shape[0] * shape[1]
    ).reshape(shape)
    return equations[:, :-1], equations[:, -1]


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Aggregate the leave-one-out scores into a bounded number of (mean score, count, positives) bins."""

    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features.of(as_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
        return pa.array(
            (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    scored = examples.select(
        "label",
        arrow_udf(score_leave_one_out, "double")("statistics", "label").alias("score"),
    )
    binned = derive(scored, bin=f"floor(least(greatest(score, -1), 2) / {_BIN_WIDTH})")
    bins = aggregate(
        binned, ["bin"], mean="avg(score)", rows="count(*)", positives="sum(label)"
    )
    return [tuple(row) for row in bins.drop("bin").collect()]
