"""A toxicity classifier based on compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on non-toxic text
(see ``compression``). A window is a hit if the bytes saved by the toxic dictionary reach a threshold, and logistic
regression maps the hit and window counts to a probability. The threshold and coefficients are calibrated on
out-of-fold counts for all labelled documents.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast

from tickframe.frames import aggregate, derive, project, top_per_key
from tickframe.llm.batches import slice_batches
from tickframe.llm.compression import (
    DictionaryPair,
    train_dictionary_pair,
    split_into_windows,
)
from tickframe.llm.joins import prefilter_by_keys
from tickframe.llm.labels import materialize_labels
from tickframe.session import scratch_scope

_NUM_FOLDS = 3
_FOLD_EXPR = f"int(pmod(xxhash64(text), {_NUM_FOLDS}))"

# Candidate thresholds range from 1 to this many bytes.
_MAX_THRESHOLD = 10

_WINDOW_CACHE_SIZE = 1 << 18

# L2 penalty that keeps the coefficients finite when hit counts separate the classes perfectly.
_RIDGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier whose size is independent of the corpus size."""

    dictionaries: DictionaryPair
    threshold: int
    coefficients: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Deterministic; null or text with no words scores 0."""

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_hits = _make_hit_counter(self.dictionaries, _WINDOW_CACHE_SIZE)
            for texts in batches:
                counts = np.array([count_hits(text.as_py()) for text in texts]).reshape(
                    -1, _MAX_THRESHOLD + 1
                )
                windows = counts[:, 0]
                hits = counts[:, self.threshold]
                yield pa.array(
                    np.where(
                        windows > 0,
                        _sigmoid(
                            _build_design_matrix(hits, windows) @ self.coefficients
                        ),
                        0.0,
                    )
                )

        return arrow_udf(score, "double")(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2_000,
    sample_bytes: int = 2 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``label``).

    The dictionaries are trained on a sample of distinct, untruncated texts, capped at ``sample_rows`` and
    ``sample_bytes`` per class. Texts larger than an eighth of ``sample_bytes`` are not sampled. Calibration uses all
    labelled documents, including duplicates. Rows with a null id or label are skipped, and other columns are ignored.
    If there are no toxic examples, every text scores 0.
    """
    with scratch_scope():
        labels = materialize_labels(labels)
        texts = prefilter_by_keys(
            documents.select("doc_id", "text"), labels.select("doc_id")
        )
        *fold_dictionaries, final_dictionaries = _train_by_fold(
            _sample_labelled_texts(texts, labels, sample_rows, sample_bytes)
        )
        return ToxicityModel(
            final_dictionaries,
            *_calibrate(_build_hit_histogram(texts, labels, fold_dictionaries)),
        )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, rows: int, size: int
) -> list[Row]:
    """Collect a sample of (``text_hash``, ``fold``, ``label``, ``text``) rows that is independent of partitioning."""
    hashed = derive(texts, text_hash="xxhash64(text)", bytes="octet_length(text)")
    eligible = (
        hashed.drop("text")
        .where(f"bytes BETWEEN 1 AND {size // 8}")
        .join(labels, "doc_id")
    )
    ranked = top_per_key(
        eligible.drop("doc_id").distinct(), ["label"], ["text_hash"], rows
    )
    capped = derive(
        ranked, total="sum(bytes) OVER (PARTITION BY label ORDER BY rank)"
    ).where(f"total <= {size}")
    sampled = hashed.join(broadcast(capped.select("text_hash", "label")), "text_hash")
    return sorted(
        project(sampled, "text_hash", f"{_FOLD_EXPR} AS fold", "label", "text")
        .distinct()
        .collect()
    )


def _train_by_fold(sample: Sequence[Row]) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by a final pair on the full sample."""
    documents = [
        (row.fold, row.label, list(map(sys.intern, split_into_windows(row.text))))
        for row in sample
    ]

    def select_windows(target_label: int, held_out_fold: int) -> list[list[str]]:
        return [
            windows
            for fold, label, windows in documents
            if label == target_label and fold != held_out_fold
        ]

    return [
        train_dictionary_pair(select_windows(1, fold), select_windows(0, fold))
        for fold in range(_NUM_FOLDS + 1)
    ]


def _make_hit_counter(
    dictionaries: DictionaryPair, cache_size: int
) -> Callable[[str | None], np.ndarray]:
    """Build a function that returns a text's window count, followed by its hit count at each threshold."""
    cached_gain = functools.lru_cache(cache_size)(dictionaries.gain())

    def count_hits(text: str | None) -> np.ndarray:
        gains = np.fromiter(map(cached_gain, split_into_windows(text)), np.int64).clip(
            0, _MAX_THRESHOLD
        )
        return np.bincount(gains, minlength=_MAX_THRESHOLD + 1)[::-1].cumsum()[::-1]

    return count_hits


def _build_hit_histogram(
    texts: DataFrame, labels: DataFrame, fold_dictionaries: Sequence[DictionaryPair]
) -> np.ndarray:
    """Return (threshold, label, hits, windows, documents) rows, aggregated into a bounded number of log-scale bins."""

    def count_batch_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [
            _make_hit_counter(pair, _WINDOW_CACHE_SIZE // _NUM_FOLDS)
            for pair in fold_dictionaries
        ]
        for batch in slice_batches(batches):
            counts = [
                counters[fold](text)
                for fold, text in zip(
                    batch["fold"].to_pylist(), batch["text"].to_pylist()
                )
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "counts": [row.tolist() for row in counts]}
            )

    with_folds = project(texts, "bigint(doc_id) AS doc_id", "text", fold=_FOLD_EXPR)
    hit_counts = with_folds.mapInArrow(
        count_batch_hits, "doc_id BIGINT, counts ARRAY<BIGINT>"
    ).join(labels, "doc_id")
    exploded = project(
        hit_counts,
        "label",
        "posexplode(counts) AS (threshold, hits)",
        windows="counts[0]",
    )
    binned = derive(
        exploded.where("threshold > 0"),
        hit_band="floor(3 * ln(1 + hits))",
        band="floor(2 * ln(1 + windows))",
    )
    group_keys = ["threshold", "label", "hit_band", "band"]
    histogram = aggregate(
        binned,
        group_keys,
        hits="avg(hits)",
        windows="avg(windows)",
        documents="count(*)",
    )
    return np.array(
        sorted(histogram.drop("hit_band", "band").collect()), float
    ).reshape(-1, 5)


def _calibrate(histogram: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the threshold and logistic regression coefficients with the lowest regularised log loss."""
    if not histogram[:, 1].any():
        return _MAX_THRESHOLD, np.array([-np.inf, 0, 0])
    fits = {}
    for threshold in range(_MAX_THRESHOLD, 0, -1):
        _, labels, hits, windows, doc_counts = histogram[histogram[:, 0] == threshold].T
        fits[threshold] = _fit_logistic(
            _build_design_matrix(hits, windows), labels, doc_counts
        )
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


def _fit_logistic(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit L2-regularised logistic regression by Newton's method with line search. Return (loss, coefficients)."""

    def loss(candidate: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ candidate))
            + _RIDGE / 2 * candidate @ candidate
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        fitted = _sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (fitted - labels)) + _RIDGE * coefficients
        hessian = (
            design.T * (weights * fitted * (1 - fitted))
        ) @ design + _RIDGE * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            [coefficients - step / 2**halvings for halvings in range(8)], key=loss
        )
    return loss(coefficients), coefficients


def _build_design_matrix(hits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Build the regression features. Length only corrects for chance hits in long texts and has no effect alone."""
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(hits), (hits > 0) * np.log1p(windows)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
