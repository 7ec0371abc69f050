"""Generators for small test corpora. All words, insults, pages and vectors are synthetic."""

import random

import numpy as np

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
LABEL_SCHEMA = "doc_id BIGINT, label INT"
VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

SYLLABLES = "ba de ki lo mu na pe ri so tu an el in or us ma te li".split()
TOXIC_WORDS = "grawlix zzyzx fnordwit quux blargh snivvy".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 16))).capitalize()
        + rng.choice([". ", ". ", ".\n"])
        for _ in range(num_sentences)
    )
    return "".join(sentences).strip()


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the tokens with random substitutions, deletions and insertions."""
    result = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        result[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return result


def with_insults(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for _ in range(2 + len(tokens) // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def as_junk(rng: random.Random, text: str) -> str:
    tokens = text.split()
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            " ".join(tokens[:1] * len(tokens)),
        ]
    )


def make_invalid_vectors(dimension: int) -> list:
    ones = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *ones],
        [float("nan"), *ones],
        [float("inf"), *ones],
        [*ones, -float("inf")],
    ]


def to_float32_rows(matrix: np.ndarray) -> list[list[float]]:
    return matrix.astype(np.float32).astype(float).tolist()
