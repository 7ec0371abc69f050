"""Training labels for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import aggregate
from tickframe.session import materialize

# Deterministic 20% holdout split, used for evaluation and never for training.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def materialize_labels(labels: DataFrame) -> DataFrame:
    """Materialize one 0/1 ``label`` per ``doc_id``. Nulls and other values are dropped; conflicts resolve to 1."""
    valid_labels = labels.where("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    return materialize(aggregate(valid_labels, ["doc_id"], label="max(int(label))"))
