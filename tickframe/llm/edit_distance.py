"""An exact test of Levenshtein distance in built-in functions, which seldom pays the distance's quadratic cost."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from tickframe.frames import derive, evaluate_once

_COUNTED_CHARACTERS = string.ascii_lowercase + " 0"

# With fewer allowed edits the distance is as cheap as a search for chunks. With more, most chunks are found by chance.
_FEWEST_CHUNK_EDITS, _MOST_CHUNK_EDITS = 20, 600

# Up to this length, the distance within a narrow band is cheaper than the distances between pieces.
_TYPICAL_TEXT_LENGTH = 2_000

# Longer texts get no codes, which keeps rows small. Codes are searched so fast that it pays even for few edits.
LONGEST_CODED, _FEWEST_CODE_EDITS = 3_000, 6

# Texts of this length or more are cut at the runs of so many characters that they share.
_SHORTEST_ANCHORED, _ANCHOR_WIDTH = 100, 8


def count_chars(text: str) -> str:
    """How often a text holds each of some common characters, for ``counts_allow``."""
    counts = (
        f"octet_length({text}) - octet_length(replace({text}, '{each}'))"
        for each in _COUNTED_CHARACTERS
    )
    return f"array({', '.join(counts)})"


def passes_char_count_filter(one: str, other: str, growth: str, allowed: str) -> str:
    """False only if texts with these ``letter_counts``, whose lengths differ by ``growth``, need more edits.

    An edit changes two counts by one, or one count and the length. Null counts rule nothing out.
    """
    changes = " + ".join(
        f"abs(get({one}, {n}) - get({other}, {n}))"
        for n in range(len(_COUNTED_CHARACTERS))
    )
    return f"nvl({changes} + abs({growth}) <= 2 * {allowed}, true)"


def hash_trigrams(text: str) -> str:
    """A byte for each character, hashed from it and the next two, for ``codes_allow``; null for a very long text."""
    code = "char(hash(substr(characters, start, 12)) & 127)"
    codes = f"""transform(array(encode({text}, 'UTF-32')), characters ->
        array_join(transform(sequence(1, length(characters), 4), start -> {code}), ''))[0]"""
    return f"if(length({text}) BETWEEN 1 AND {LONGEST_CODED}, binary({codes}), NULL)"


def reverse_trigram_hashes(codes: str) -> str:
    """What serves as the ``triple_codes`` of a text read backwards, from those of the text."""
    return f"binary(concat(substr(reverse(string({codes})), 3), space(least(length({codes}), 2))))"


def get_prefix_length(longer: str) -> str:
    """How much of the start of two texts is compared directly, if the longer one has that length."""
    return f"int({longer} DIV 7)"


def filter_candidate_pairs(
    pairs: DataFrame, one: str, other: str, allowed: str
) -> DataFrame:
    """All rows whose texts ``one`` and ``other`` are at most ``allowed`` edits apart, and few of the others.

    After its opening, the longer text is cut into chunks. A chunk that the shorter text lacks, within the shift that
    the edits can afford, takes an edit of its own. The spare edits must do for the opening, which is then at most twice
    as many edits from the equally long opening of the shorter text.
    """
    rows = pairs.where(f"abs(length({one}) - length({other})) <= {allowed}")
    rows = _with_chunk_sizes(
        rows,
        one,
        other,
        allowed,
        f"if({_is_latin1(one)} AND {_is_latin1(other)}, 1, 2)",
    )
    longer, shorter = _order_by_length(one, other)
    padded = f"concat(space(_padding), {shorter})"
    lacking = _count_missing_chunks(
        _to_fixed_width_chars(longer, "_bytes"),
        _to_fixed_width_chars(padded, "_bytes"),
        "_chunk_bytes",
    )
    pays = f"{allowed} BETWEEN {_FEWEST_CHUNK_EDITS} AND {_MOST_CHUNK_EDITS} AND _chunk_bytes > _bytes"
    is_possible = f"""if({allowed} < {_FEWEST_CHUNK_EDITS},
        levenshtein({one}, {other}, {allowed}) >= 0, {_prefix_within_edit_budget(one, other)})"""
    rows = evaluate_once(rows, "_spare", f"if({pays}, {allowed} - {lacking}, NULL)")
    return rows.where(is_possible).select(pairs.columns)


def filter_by_trigram_hashes(
    pairs: DataFrame, codes: tuple[str, str], openings: tuple[str, str], allowed: str
) -> DataFrame:
    """Like ``possibly_within``, from the texts' ``triple_codes`` and their starts of at least ``opening_length``.

    A chunk that is intact keeps all its codes but the last two. Unlike letters, codes seldom agree by chance, which
    makes the search several times faster. Null codes rule nothing out.
    """
    rows = derive(
        _with_chunk_sizes(pairs, *codes, allowed, "1"), _kept_bytes="_chunk_bytes - 2"
    )
    longer, shorter = _order_by_length(*codes)
    lacking = _count_missing_chunks(
        longer, f"concat(binary(space(_padding)), {shorter})", "_kept_bytes"
    )
    pays = (
        f"{allowed} >= {_FEWEST_CODE_EDITS} AND _growth IS NOT NULL AND _kept_bytes > 0"
    )
    rows = evaluate_once(rows, "_spare", f"if({pays}, {allowed} - {lacking}, NULL)")
    return rows.where(_prefix_within_edit_budget(*openings)).select(pairs.columns)


def within_edit_distance(
    pairs: DataFrame, one: str, other: str, allowed: str
) -> DataFrame:
    """The rows whose texts ``one`` and ``other`` are at most ``allowed`` edits apart.

    A lower bound turns down most unrelated texts. Of the others a common start and end are cut off, which leaves the
    distance as it is. The sum of the distances between pieces of the rest, cut at shared runs or evenly, is an upper
    bound, as is the distance within a narrow band, and only if those are too high is the true distance taken.
    """
    rows = filter_candidate_pairs(pairs, one, other, allowed)
    rows = evaluate_once(rows, "_head", _common_prefix_length(one, other))
    rows = derive(
        rows,
        _one=f"reverse(substr({one}, _head + 1))",
        _other=f"reverse(substr({other}, _head + 1))",
    )
    rows = evaluate_once(rows, "_tail", _common_prefix_length("_one", "_other"))
    rows = derive(
        rows, _left="substr(_one, _tail + 1)", _right="substr(_other, _tail + 1)"
    )
    rows = derive(
        rows, _pieces="int(sqrt(greatest(length(_left), length(_right))) / 4) + 1"
    )

    def piece(text: str) -> str:
        start, end = (
            f"int(bigint(length({text})) * ({number}) DIV _pieces)"
            for number in ("piece - 1", "piece")
        )
        return f"substr({text}, {start} + 1, {end} - {start})"

    edits = f"levenshtein({piece('_left')}, {piece('_right')})"
    is_close = f"""CASE WHEN greatest(length(_left), length(_right)) <= {allowed} THEN true
        WHEN length(_left) >= {_SHORTEST_ANCHORED}
            AND {_anchored_distance_upper_bound("_left", "_right", allowed)} <= {allowed} THEN true
        WHEN length(_left) > {_TYPICAL_TEXT_LENGTH}
            AND aggregate(sequence(1, _pieces), 0, (total, piece) -> total + {edits}) <= {allowed} THEN true
        WHEN levenshtein(_left, _right, int({allowed} DIV 4)) >= 0 THEN true
        ELSE levenshtein(_left, _right, {allowed}) >= 0 END"""
    return (
        evaluate_once(rows, "_is_close", is_close)
        .where("_is_close")
        .select(pairs.columns)
    )


def _with_chunk_sizes(
    pairs: DataFrame, one: str, other: str, allowed: str, character_bytes: str
) -> DataFrame:
    return derive(
        pairs,
        _growth=f"length({one}) - length({other})",
        _length=f"length({one}) - least(_growth, 0)",
        _opening=get_prefix_length("_length"),
        _padding=f"int(({allowed} + abs(_growth)) DIV 2)",
        _bytes=character_bytes,
        _chunk_bytes=f"_bytes * int(_length DIV greatest({allowed}, 1) - 1)",
        _reach_bytes=f"_bytes * {allowed} + _chunk_bytes",
    )


def _order_by_length(one: str, other: str) -> tuple[str, str]:
    return f"if(_growth < 0, {other}, {one})", f"if(_growth < 0, {one}, {other})"


def _count_missing_chunks(longer: str, padded: str, sought_bytes: str) -> str:
    starts = "sequence(_bytes * _opening + 1, _bytes * _length + 1 - _chunk_bytes, _chunk_bytes)"
    is_found = f"contains(string(substr(padded, start, _reach_bytes)), string(substr(whole, start, {sought_bytes})))"
    # The one-element arrays spare each chunk a copy of the texts.
    return f"""zip_with(array({longer}), array({padded}),
        (whole, padded) -> size(filter({starts}, start -> NOT {is_found})))[0]"""


def _prefix_within_edit_budget(one: str, other: str) -> str:
    return f"""CASE WHEN _spare IS NULL THEN true
        WHEN _spare < 0 THEN false
        ELSE levenshtein(left({one}, _opening), left({other}, _opening), 2 * _spare) >= 0 END"""


def _anchored_distance_upper_bound(one: str, other: str, allowed: str) -> str:
    """An upper bound of the distance, or any number above ``allowed``.

    ``one`` is cut at even steps and ``other`` where the same runs begin, so that an insertion shifts no later piece.
    """
    steps = f"sequence(1, length({one}), greatest(int(sqrt(length({one}))), {2 * _ANCHOR_WIDTH}))"
    there = f"locate(substr({one}, cut, {_ANCHOR_WIDTH}), {other}, greatest(cut - {allowed}, 1))"
    anchors = f"filter(transform({steps}, cut -> named_struct('here', cut, 'there', {there})), cut -> cut.there > 0)"

    def pieces(text: str, side: str) -> str:
        cuts = f"sort_array(anchors.{side})"
        return f"""zip_with(concat(array(1), {cuts}), concat({cuts}, array(length({text}) + 1)),
            (start, stop) -> substr({text}, start, stop - start))"""

    paired = f"zip_with({pieces(one, 'here')}, {pieces(other, 'there')}, (a, b) -> named_struct('a', a, 'b', b))"
    added = f"""CASE WHEN total > {allowed} OR piece.a = piece.b THEN total
        WHEN least(length(piece.a), length(piece.b)) > {allowed} + {4 * _ANCHOR_WIDTH} THEN {allowed} + 1
        ELSE total + levenshtein(piece.a, piece.b) END"""
    return f"transform(array({anchors}), anchors -> aggregate({paired}, 0, (total, piece) -> {added}))[0]"


def _is_latin1(text: str) -> str:
    return (
        rf"(octet_length({text}) = length({text}) OR {text} RLIKE r'^[\x00-\xFF]*+\z')"
    )


def _to_fixed_width_chars(text: str, size: str) -> str:
    """The text in characters of one byte, or of two. Those that need more all read alike, which raises no distance."""
    narrowed = rf"regexp_replace({text}, r'[\x{{10000}}-\x{{10FFFF}}]', '?')"
    return (
        f"if({size} = 1, encode({text}, 'ISO-8859-1'), encode({narrowed}, 'UTF-16LE'))"
    )


def _common_prefix_length(one: str, other: str) -> str:
    """The length of the texts' common start, by bisection; it may exceed their length if they are equal."""
    longer = "shared + shiftleft(1, bit)"
    step = f"if(left({one}, {longer}) = left({other}, {longer}), {longer}, shared)"
    return f"aggregate(sequence(int(log2(length({one}) + 1)), 0, -1), 0, (shared, bit) -> {step})"
