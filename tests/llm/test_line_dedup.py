import itertools
import random

import pytest
import regex

from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, with_extra_columns
from tickframe.llm import line_dedup
from tickframe.llm.joins import BROADCAST_BYTES_SETTING
from tickframe.llm.line_dedup import PASS_CHARACTERS_SETTING, LineMatchRule, dedup_lines


def normalize_line(line):
    return regex.sub(
        "[0-9]", "0", " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
    )


def expected_rows(rows, rule):
    lines = {
        (doc_id, line_no): normalize_line(line)
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate((text or "").split("\n"))
        if regex.search(r"\p{L}", line)
    }
    first_pos = {line: pos for pos, line in reversed(lines.items())}

    def is_near_duplicate(left, right):
        max_distance = round((1 - rule.similarity) * max(len(left), len(right)), 6)
        return (
            abs(len(left) - len(right)) <= max_distance
            and brute_force.edit_distance(left, right) <= max_distance
        )

    roots = brute_force.components(
        (first_pos[left], first_pos[right])
        for left, right in itertools.combinations(first_pos, 2)
        if is_near_duplicate(left, right)
    )
    assert len(roots) > 50
    duplicate_positions = {
        pos
        for pos, line in lines.items()
        if roots.get(first_pos[line], first_pos[line]) != pos
    }
    for doc_id, text in rows:
        retained_lines = [
            line
            for line_no, line in enumerate((text or "").split("\n"))
            if (doc_id, line_no) not in duplicate_positions
        ]
        yield doc_id, text and "\n".join(retained_lines), (text or "").count(
            "\n"
        ) + 1 - len(retained_lines)


@pytest.mark.parametrize(
    ("rule", "bucket_rows", "broadcast_bytes"),
    [(LineMatchRule(), 4_096, 1 << 20), (LineMatchRule(0.95), 5, 0)],
)
def test_dedup_matches_brute_force(spark, settings, rule, bucket_rows, broadcast_bytes):
    rng = random.Random(4)
    lines = ["", "  ", "---", "12 34"] * 3
    for length, num_variants in ((3, 6), (12, 20), (40, 90), (90, 30), (1_500, 3)):
        original = made_up.words(rng, length)
        lines += [
            " ".join(made_up.apply_random_edits(rng, original, rng.randint(0, 3)))
            for _ in range(num_variants)
        ]
        lines += [" ".join(rng.sample(original, length)), " ".join(reversed(original))]
    rng.shuffle(lines)
    rows = [
        (100 - start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ] + [(500, None), (501, "")]
    with settings({BROADCAST_BYTES_SETTING: broadcast_bytes}):
        deduped_df = dedup_lines(
            spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA),
            rule,
            bucket_rows=bucket_rows,
        )
        assert_rows(deduped_df, expected_rows(rows, rule))


@pytest.mark.usefixtures("built_in_functions_only")
def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_line_words = made_up.words(random.Random(5), 60_000)
    repeated_line = " ".join(long_line_words[:40])
    rows = [
        (None, "No id"),
        (1, "Copyright 2019, Made-Up Ltd.\r\nno ID!\n\nown line"),
        (2, "COPYRIGHT 2024 made up ltd\n "),
        *[(3, f"{repeated_line}\n{repeated_line}")] * 3_000,
        (4, None),
        (5, ""),
        (6, " ".join(long_line_words)),
        (7, " ".join([*long_line_words[:-1], "changed"]) + "\nend"),
        (8, "again\n" * 20_000),
    ]
    extra_columns = "row document removed remaining lines lines_removed"
    documents_df = with_extra_columns(
        spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA), extra_columns
    )
    deduped_df = dedup_lines(documents_df, drop_emptied=True)
    assert deduped_df.columns == documents_df.columns
    expected = [
        (None, "No id", 0),
        (1, "Copyright 2019, Made-Up Ltd.\r\n\nown line", 1),
        *[(3, repeated_line, 1)] * 3_000,
        (4, None, 0),
        (5, "", 0),
        (6, " ".join(long_line_words), 0),
        (7, "end", 1),
        (8, "again\n", 19_999),
    ]
    assert_rows(
        deduped_df,
        [
            (doc_id, text, *["extra"] * 5, num_removed)
            for doc_id, text, num_removed in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_lines(spark.createDataFrame([], made_up.DOCUMENT_SCHEMA)), [])


def test_finds_all_near_duplicates_with_one_in_seven_words_changed(spark):
    rng, lines = random.Random(6), []
    for length in (8, 14, 30, 60) * 20:
        words = made_up.words(rng, length)
        lines.append(" ".join(words))
        for pos in rng.sample(range(length), length // 7):
            words[pos] = made_up.words(rng, 1)[0]
        lines.append(" ".join(words))
    rows = list(enumerate(lines))
    assert_rows(
        dedup_lines(spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA)),
        expected_rows(rows, LineMatchRule()),
    )


def test_short_lines_match_regardless_of_edit_positions(spark):
    rng, pairs = random.Random(7), []
    # Use a large alphabet so that each synthetic line matches only its own edited copy.
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x9000)]
    for length in range(5, 20):
        for edit_positions in itertools.combinations(range(length), length // 5):
            for replacement in ("x", ""):
                line = "".join(rng.sample(alphabet, length))
                pairs.append(
                    (
                        line,
                        "".join(
                            replacement if pos in edit_positions else char
                            for pos, char in enumerate(line)
                        ),
                    )
                )
    documents_df = spark.createDataFrame(
        list(enumerate(map("\n".join, pairs))), made_up.DOCUMENT_SCHEMA
    )
    assert_rows(
        dedup_lines(documents_df),
        [(doc_id, line, 1) for doc_id, (line, _) in enumerate(pairs)],
    )


def test_multi_pass_dedup_finds_all_matches(spark, settings, monkeypatch):
    rng = random.Random(8)
    lines = []
    chars_per_pass = []
    original_alike = line_dedup._alike
    for length in list(range(7, 40)) * 2:
        words = made_up.words(rng, length)
        lines += [" ".join(words), " ".join(made_up.apply_random_edits(rng, words, 1))]

    def record_pass_size(candidates_df, *args):
        chars_per_pass.append(sum(pair.longer for pair in candidates_df.collect()))
        return original_alike(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_alike", record_pass_size)
    rows = list(enumerate(lines))
    pass_char_limit = sum(map(len, lines)) // 4
    with settings({PASS_CHARACTERS_SETTING: pass_char_limit}):
        assert_rows(
            dedup_lines(spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA)),
            expected_rows(rows, LineMatchRule()),
        )
    assert max(chars_per_pass) < 1.2 * pass_char_limit < sum(chars_per_pass)


def test_broadcast_tables_do_not_accumulate_on_driver(spark, settings, executed_plans):
    rng, lines = random.Random(9), []
    for _ in range(70):
        words = made_up.words(rng, 12)
        lines += [" ".join(words)] * 2 + [" ".join([*words, "too"])]
    rows = list(enumerate(lines))
    # Individually, the duplicate, candidate and group tables would each fit within this broadcast limit.
    with settings(
        {BROADCAST_BYTES_SETTING: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        deduped_df = dedup_lines(spark.createDataFrame(rows, made_up.DOCUMENT_SCHEMA))
        assert sum(plan.count("BroadcastExchange") for plan in executed_plans) == 0
        assert_rows(deduped_df, expected_rows(rows, LineMatchRule()))


@pytest.mark.parametrize("bucket_rows", [4_096, 50])
def test_shared_prefix_does_not_cause_all_pairs_shuffle(
    spark, monkeypatch, bucket_rows
):
    rng = random.Random(10)
    pairs = []
    candidate_counts = []
    original_alike = line_dedup._alike
    # Generate lines of random letters. The substitutions in each copy leave no seed intact outside the shared prefix.
    shared_prefix = "".join(rng.choices("abcdefghijklmnop", k=40))
    for _ in range(200):
        suffix = rng.choices("abcdefghijklmnop", k=160)
        edited_suffix = [
            "x" if pos % 8 == 0 else char for pos, char in enumerate(suffix)
        ]
        pairs.append(
            (shared_prefix + "".join(suffix), shared_prefix + "".join(edited_suffix))
        )

    def record_candidate_count(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_alike(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_alike", record_candidate_count)
    documents_df = spark.createDataFrame(
        list(enumerate(map("\n".join, pairs))), made_up.DOCUMENT_SCHEMA
    )
    deduped_df = dedup_lines(documents_df, bucket_rows=bucket_rows)
    assert_rows(
        deduped_df, [(doc_id, line, 1) for doc_id, (line, _) in enumerate(pairs)]
    )
    assert sum(candidate_counts) < 20 * len(pairs)
