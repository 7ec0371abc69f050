"""Edit distance tests. All texts are synthetic strings of random characters, deliberately corrupted."""

import random

from tests.llm import brute_force
from tickframe.llm.edit_distance import (
    LONGEST_CODED,
    filter_by_trigram_hashes,
    passes_char_count_filter,
    count_chars,
    filter_candidate_pairs,
    reverse_trigram_hashes,
    hash_trigrams,
    within_edit_distance,
)

PAIR_SCHEMA = "number INT, one STRING, other STRING, allowed INT"
ALPHABETS = (
    "etaoinshr dl",
    "eéèaàoöü ßñn",
    "абвгдеж иклм",
    "日本語中文字 かなカナ語",
    "etaoins hr😀😁𠀀",
)
CHAR_COUNT_FILTER = passes_char_count_filter(
    count_chars("one"), count_chars("other"), "length(one) - length(other)", "allowed"
)


def letters(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def generate_corrupted_texts(rng, alphabet, text):
    num_edits = len(text) // 5
    yield text[num_edits:]
    yield text[:-num_edits]
    yield text[num_edits // 2 :] + "x" * (num_edits // 2)
    yield "x" * (num_edits // 2) + text[: -(num_edits // 2)]
    for positions in (
        range(num_edits),
        range(0, len(text), 5),
        rng.sample(range(len(text)), num_edits),
    ):
        for templates in (["x"], [""], ["{}x"], ["", "{}x", rng.choice(alphabet)]):
            yield "".join(
                rng.choice(templates).format(char) if i in positions else char
                for i, char in enumerate(text)
            )


def test_filters_keep_pairs_at_max_edit_distance(spark):
    rng, rows = random.Random(1), []
    for alphabet in ALPHABETS:
        for length in (30, 110, 171, 260):
            text = letters(rng, alphabet, length)
            for corrupted in generate_corrupted_texts(rng, alphabet, text):
                distance = int(brute_force.edit_distance(text, corrupted))
                for left, right in ((text, corrupted), (corrupted, text)):
                    rows += [
                        (len(rows), left, right, distance),
                        (len(rows) + 1, left, right, distance - 1),
                    ]
    matches_df = within_edit_distance(
        spark.createDataFrame(rows, PAIR_SCHEMA).where(CHAR_COUNT_FILTER),
        "one",
        "other",
        "allowed",
    )
    assert sorted(row.number for row in matches_df.collect()) == list(
        range(0, len(rows), 2)
    )


def test_candidate_filter_rejects_pairs_sharing_only_a_phrase(spark):
    rng, rows = random.Random(2), []
    for alphabet in ALPHABETS:
        for length in (100, 250, 500):
            phrase = letters(rng, alphabet, 20)
            left, right = (
                letters(rng, alphabet, length) + phrase + letters(rng, alphabet, length)
                for _ in range(2)
            )
            rows.append((len(rows), left, right, len(left) // 5))
    assert (
        filter_candidate_pairs(
            spark.createDataFrame(rows, PAIR_SCHEMA), "one", "other", "allowed"
        ).collect()
        == []
    )


def test_char_count_filter_rejects_long_dissimilar_texts(spark):
    rows = [
        (0, "the end " * 900, "the fog " * 900, 1_440),
        (1, "the end " * 900, "the and " * 900, 1_440),
    ]
    assert [
        row.number
        for row in spark.createDataFrame(rows, PAIR_SCHEMA)
        .where(CHAR_COUNT_FILTER)
        .collect()
    ] == [1]


def test_trigram_filter_keeps_pairs_at_max_edit_distance_and_rejects_unrelated_pairs(
    spark,
):
    rng, similar_pairs, unrelated_pairs = random.Random(3), [], []
    for alphabet in ALPHABETS:
        for length in (30, 64, 171):
            text = letters(rng, alphabet, length)
            for corrupted in generate_corrupted_texts(rng, alphabet, text):
                similar_pairs.append(
                    (text, corrupted, int(brute_force.edit_distance(text, corrupted)))
                )
        text = letters(rng, alphabet, LONGEST_CODED + 100)
        similar_pairs += [
            (text, text[200:], 200),
            (text, text[50:], 50),
            ("", text[:9], 9),
        ]
        unrelated_pairs.append((-1, text[:400], text[400:800], 80))
    similar_pairs += [
        (right, left, distance) for left, right, distance in similar_pairs
    ]
    pairs_df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(similar_pairs)]
        + unrelated_pairs,
        PAIR_SCHEMA,
    )
    hashed_df = pairs_df.selectExpr(
        "*", *(f"{hash_trigrams(side)} AS {side}_codes" for side in ("one", "other"))
    )
    candidates_df = filter_by_trigram_hashes(
        hashed_df, ("one_codes", "other_codes"), ("one", "other"), "allowed"
    )
    assert sorted(row.number for row in candidates_df.collect()) == list(
        range(len(similar_pairs))
    )
    reversed_hashes = (
        reverse_trigram_hashes("one_codes"),
        reverse_trigram_hashes("other_codes"),
    )
    candidates_df = filter_by_trigram_hashes(
        hashed_df, reversed_hashes, ("reverse(one)", "reverse(other)"), "allowed"
    )
    assert sorted(row.number for row in candidates_df.collect()) == list(
        range(len(similar_pairs))
    )
