"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Two normalised lines match if their edit similarity is high. The first occurrence in each connected component is kept.
A few edits leave some character n-grams intact, so lines are candidates if they share a seed: an n-gram whose width
depends on the similarity threshold and line length. A line's seeds are its n-grams with the smallest hashes (Broder,
1997), so similar lines tend to share them. Within a seed's bucket, edit distance alone determines a match.

Only the components are needed, not every edge. Lines in a large bucket are therefore first linked to adjacent matches,
forming chains that connect even a huge cluster of variants in linear work. Only cross-chain pairs are then compared.
These are numerous and mostly dissimilar, so exact lower bounds prune them within their bucket, before any pair is
materialized or shuffled.

Seeds, and pairs joined with their texts, take several times the space of the corpus. A large corpus is therefore
searched and compared in passes over lines of similar length, each of which frees its disk space before the next begins.
The passes fetch lines with shuffle joins, since broadcasts would accumulate on the driver.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, evaluate_once, project, union_all
from tickframe.llm.columns import unpack_struct
from tickframe.llm.components import connected_components
from tickframe.llm.edit_distance import (
    LONGEST_CODED,
    filter_by_trigram_hashes,
    passes_char_count_filter,
    count_chars,
    get_prefix_length,
    reverse_trigram_hashes,
    hash_trigrams,
    within_edit_distance,
)
from tickframe.llm.joins import broadcast_if_small
from tickframe.session import materialize, scratch_scope, sparing_disk

# Approximate character budget per pass, counting one side of each pair. Defaults to half the corpus size.
PASS_CHARACTERS_SETTING = "spark.tickframe.llm.passCharacters"

_MIN_PASS_CHARACTERS = 1 << 26

_DOCUMENT_KEY_EXPR = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"
_LINE_POSITION_EXPR = "struct(document, line_no)"
_LONGER_LENGTH_EXPR = "greatest(mine.length, theirs.length)"

# The single-element array binds the lines to a lambda variable, so the text is split only once.
_REMAINING_TEXT_EXPR = r"""transform(array(split(row.text, '\n')), lines ->
    array_join(transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no]), '\n'))[0]"""

# A line's length class is the bit length of its maximum edit distance. The last class includes all longer lines.
_NUM_LENGTH_CLASSES = 7

# Higher classes use the same seeds as this one, but separate buckets.
_WIDEST_CLASS = 6

# Inclusive class range of each pass over a large corpus, largest first. The classes of very short lines are small.
_CLASSES_BY_PASS = ((7, _NUM_LENGTH_CLASSES), (6, 6), (5, 5), (1, 4))

# Join keys of a tile: a pair of partitions within a bucket whose lines are compared.
_TILE_KEYS = ["bucket", "low_part", "high_part"]

# Maximum bucket size for a direct all-pairs comparison.
_SMALL_BUCKET_LINES = 16

# Up to this length, comparing lines is cheaper than computing their character counts.
_TYPICAL_LINE_LENGTH = 1_200


@dataclass(frozen=True)
class LineMatchRule:
    """Criteria for treating two lines as duplicates.

    Normalisation lowercases a line and keeps only its letters and digits, with single spaces between words.
    ``mask_digits`` treats all digits as equal, so that dates and counters do not distinguish lines. Normalised lines
    match if their Levenshtein distance is at most ``1 - similarity`` times the length of the longer one.

    ``seeds`` is the number of n-grams per line used as blocking keys. Matching lines that have no more n-grams than
    that, and allow at most three edits, always share a bucket. Other matches are missed if the edits affect every
    seed, which takes many small edits spread over the whole line. More seeds improve recall but shuffle more data.
    """

    similarity: float = 0.8
    mask_digits: bool = True
    seeds: int = 32

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    def words(self, line: str) -> str:
        """Build a SQL expression that normalises a line and splits it into words."""
        masked = f"regexp_replace({line}, '[1-9]', '0')" if self.mask_digits else line
        # Matching whole runs of the most common characters is much faster than searching for the rare ones.
        matches = rf"regexp_extract_all(lower({masked}), r'(?:[a-z ]+|[\p{{L}}\p{{M}}\p{{N}}])++', 0)"
        return f"array_remove(split(concat_ws(' ', {matches}), ' '), '')"

    def seed_width(self, edits: int) -> int:
        """Return the seed width for lines that allow at least ``edits`` edits, padded with a space at each end.

        This is the larger of two substring lengths: one guaranteed to remain intact after the edits, and one
        expected to remain intact if the edits occur at random positions.
        """
        similarity = Fraction(str(self.similarity))
        unedited_chars = math.ceil(edits / (1 - similarity)) + 2 - edits
        guaranteed_width = min(
            math.ceil(unedited_chars / (edits + 1)),
            math.ceil(similarity / (1 - similarity)),
        )
        return max(guaranteed_width, int(math.log(edits, 1 / similarity)))


def dedup_lines(
    documents: DataFrame,
    rule: LineMatchRule = LineMatchRule(),
    drop_emptied: bool = False,
    count_column: str | None = "lines_removed",
    bucket_rows: int = 4_096,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence in the document with the smallest ``doc_id``.

    Returns all columns, with ``text`` rebuilt and the number of removed lines in ``count_column``. Lines are split
    on line feeds and may be of any length. Lines without letters are always kept, so null and empty texts are
    unchanged. If ``drop_emptied`` is set, documents reduced to whitespace are dropped; all other rows are kept.

    Null ids sort first, and texts that share an id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Empty input produces empty output.

    Buckets are split into partitions of about ``bucket_rows`` lines, which does not affect the result.
    """
    with sparing_disk(documents.sparkSession), scratch_scope() as keep:
        lines, duplicates = _split_exact_duplicates(
            _deduplicate_documents(documents), rule
        )
        if rule.similarity < 1:
            duplicates = duplicates.union(
                _find_near_duplicate_positions(lines, rule, bucket_rows)
            )
        removed = keep(
            aggregate(
                duplicates.select("place.*"),
                ["document"],
                removed="collect_set(line_no)",
            )
        )
    rows = project(documents, row="struct(*)", document=_DOCUMENT_KEY_EXPR).join(
        broadcast_if_small(removed), "document", "left"
    )
    rows = derive(
        rows, remaining=f"if(removed IS NULL, row.text, {_REMAINING_TEXT_EXPR})"
    )
    if drop_emptied:
        rows = rows.where(r"removed IS NULL OR remaining RLIKE r'\S'")
    count_exprs = {count_column: "nvl(array_size(removed), 0)"} if count_column else {}
    return unpack_struct(rows, "row", text="remaining", **count_exprs)


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per ``document`` with its ``text``. Only texts with duplicate ids are shuffled."""
    texts = project(documents, "text", document=_DOCUMENT_KEY_EXPR, id="struct(doc_id)")
    duplicate_ids = materialize(
        aggregate(texts, ["id"], rows="count(*)").where("rows > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return texts.join(duplicate_ids, "id", "left_anti").union(
        texts.join(duplicate_ids, "id", "left_semi").distinct()
    )


def _extract_normalised_lines(texts: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return every line that contains a letter, with its normalised text in ``normal``."""
    lines = texts.selectExpr(
        "document", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    normalised = evaluate_once(
        lines.where(r"line RLIKE r'\p{L}'"),
        "normal",
        f"concat_ws(' ', {rule.words('line')})",
    )
    return project(
        normalised, "normal", place=_LINE_POSITION_EXPR, digest="xxhash64(normal)"
    )


def _split_exact_duplicates(
    texts: DataFrame, rule: LineMatchRule
) -> tuple[DataFrame, DataFrame]:
    """Materialize the distinct normalised lines (with ``id`` and first ``place``) and their duplicates' positions."""
    with scratch_scope() as keep:
        lines = materialize(_extract_normalised_lines(texts, rule))
        first_occurrences = aggregate(
            lines, ["digest"], first="min(struct(place, normal))", copies="count(*)"
        )
        with_length = project(
            first_occurrences,
            "digest",
            "copies",
            "first.*",
            length="length(first.normal)",
        )
        char_counts_expr = (
            f"if(length > {_TYPICAL_LINE_LENGTH}, {count_chars('normal')}, NULL)"
        )
        # Sort by length so each pass can skip data outside its length range.
        sorted_lines = with_length.sortWithinPartitions("length")
        distinct_lines = keep(
            derive(
                sorted_lines,
                letters=char_counts_expr,
                id="monotonically_increasing_id()",
            )
        )
        duplicated = project(
            distinct_lines.where("copies > 1"), "digest", first="place"
        )
        return distinct_lines, keep(
            lines.join(duplicated, "digest").where("place != first").select("place")
        )


def _find_near_duplicate_positions(
    lines: DataFrame, rule: LineMatchRule, bucket_rows: int
) -> DataFrame:
    """Return the positions of all but the earliest distinct line in each connected component."""
    components = connected_components(_link_similar_lines(lines, rule, bucket_rows))
    members = project(
        components, "component", id="explode(array(node, component))"
    ).distinct()
    positions = materialize(members.join(lines, "id").select("component", "place"))
    return positions.join(
        aggregate(positions, ["component"], place="min(place)"), "place", "left_anti"
    ).select("place")


def _link_similar_lines(
    lines: DataFrame, rule: LineMatchRule, bucket_rows: int
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect the ids of all matching lines that share a bucket."""
    spark, (total_chars,) = (
        lines.sparkSession,
        lines.selectExpr("nvl(sum(length), 0)").first(),
    )
    char_budget = int(
        spark.conf.get(
            PASS_CHARACTERS_SETTING, str(max(total_chars // 2, _MIN_PASS_CHARACTERS))
        )
    )
    passes = (
        _CLASSES_BY_PASS if total_chars > char_budget else [(1, _NUM_LENGTH_CLASSES)]
    )
    with scratch_scope() as keep:
        entries = union_all(
            *(
                materialize(_find_shared_seeds(lines, rule, class_range))
                for class_range in passes
            )
        )
        partitioned = derive(
            entries,
            parts=f"ceil(lines / {bucket_rows})",
            part="pmod(xxhash64(id), parts)",
        )
        large_buckets = keep(
            partitioned.where(f"lines > {_SMALL_BUCKET_LINES}").drop("lines")
        )
        small_buckets = entries.where(f"lines <= {_SMALL_BUCKET_LINES}")
        pairs = keep(
            _generate_all_pairs(small_buckets, rule)
            .union(_generate_adjacent_pairs(large_buckets, rule))
            .distinct()
        )
    chains = connected_components(_verify_candidates(pairs, lines, rule, char_budget))
    with_chain = derive(
        large_buckets.join(chains.toDF("id", "chain"), "id", "left"),
        chain="coalesce(chain, id)",
    )
    return _verify_candidates(
        _find_cross_chain_pairs(with_chain, lines, rule, char_budget),
        lines,
        rule,
        char_budget,
    ).union(chains)


def _find_shared_seeds(
    lines: DataFrame, rule: LineMatchRule, class_range: tuple[int, int]
) -> DataFrame:
    """Return the entries of buckets with more than one line, with the bucket size in the ``lines`` column."""
    return derive(
        _bucket_by_seed(lines, rule, class_range),
        lines="count(*) OVER (PARTITION BY bucket)",
    ).where("lines > 1")


def _bucket_by_seed(
    lines: DataFrame, rule: LineMatchRule, class_range: tuple[int, int]
) -> DataFrame:
    """Return one row per line and seed for each length class in the inclusive ``class_range``.

    A pair is compared in its longer line's class, so a line may belong to several classes. ``start`` is the seed's
    position, or null if that n-gram occurs more than once in the line.
    """

    def class_expr(length: str) -> str:
        return f"least(length(bin({_max_edits_expr(length, rule)})), {_NUM_LENGTH_CLASSES})"

    widths = ", ".join(str(rule.seed_width(1 << bit)) for bit in range(_WIDEST_CLASS))
    with_class = derive(
        lines,
        length_class=f"explode(sequence({class_expr('length')}, {class_expr(_max_match_length_expr(rule))}))",
    )
    with_width = derive(
        with_class.where(f"length_class BETWEEN {class_range[0]} AND {class_range[1]}"),
        seed_class=f"least(length_class, {_WIDEST_CLASS})",
        width=f"element_at(array({widths}), seed_class)",
        run_bytes="4 * width",
    )
    hash_expr = "xxhash64(seed_class, substr(characters, start, run_bytes))"
    # A fixed-width encoding allows slicing without a scan. The single-element array avoids a copy per n-gram.
    ngram_hashes_expr = f"""transform(array(encode(concat(' ', normal, ' '), 'UTF-32')), characters ->
        transform(sequence(1, 4 * greatest(length + 2 - width, 0) + 1, 4), start -> {hash_expr}))[0]"""
    hashed = evaluate_once(with_width, "runs", ngram_hashes_expr)
    ranked = evaluate_once(
        hashed, "smallest", f"slice(sort_array(runs), 1, {rule.seeds + 1})"
    )
    # Most lines have no duplicates among their smallest hashes, so they can skip the full duplicate check.
    ranked = evaluate_once(
        ranked, "has_repeats", "size(array_distinct(smallest)) < size(smallest)"
    )
    distinct_hashes_expr = "if(has_repeats, sort_array(array_distinct(runs)), smallest)"
    seeds = derive(
        ranked, seed=f"explode(slice({distinct_hashes_expr}, 1, {rule.seeds}))"
    )
    with_start = evaluate_once(seeds, "start", "int(array_position(runs, seed))")
    is_repeated = (
        "has_repeats AND array_contains(slice(runs, start + 1, size(runs)), seed)"
    )
    return project(
        with_start,
        "id",
        "length",
        start=f"if({is_repeated}, NULL, start)",
        bucket="xxhash64(seed, length_class)",
    )


def _generate_all_pairs(entries: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Self-join each bucket to generate all of its candidate pairs."""
    left, right = (
        project(entries, "bucket", f"struct(id, length, start) AS {side}")
        for side in ("mine", "theirs")
    )
    return _filter_alignable_pairs(
        left.join(right, "bucket").where("mine.id < theirs.id"), rule
    )


def _generate_adjacent_pairs(entries: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Pair each line with its predecessor in every bucket partition, ordered by length and id."""
    lag_expr = "lag(struct(id, length, start)) OVER (PARTITION BY bucket, part ORDER BY length, id)"
    return _filter_alignable_pairs(
        project(entries, mine="struct(id, length, start)", theirs=lag_expr), rule
    )


def _find_cross_chain_pairs(
    entries: DataFrame, lines: DataFrame, rule: LineMatchRule, char_budget: int
) -> DataFrame:
    """Materialize the cross-chain pairs that are not pruned by any edit distance lower bound.

    The features used by the bounds are computed once per line and shuffled once per tile, regardless of pair count.
    """
    with scratch_scope() as keep:
        assignment_expr = (
            f"struct({', '.join(_TILE_KEYS)}, part, start, chain, lead_in)"
        )
        assignments = aggregate(
            _assign_tiles(entries, rule),
            ["id"],
            seats=f"collect_list({assignment_expr})",
        )
        prefix_length = f"if(length <= {LONGEST_CODED}, {get_prefix_length(_max_match_length_expr(rule))}, 0)"
        feature_exprs = {
            "letters": f"coalesce(letters, {count_chars('normal')})",
            "codes": hash_trigrams("normal"),
            "opening": f"left(normal, {prefix_length})",
            "ending": f"left(reverse(normal), {prefix_length})",
        }
        features = materialize(
            project(
                lines.join(assignments, "id"), "id", "length", "seats", **feature_exprs
            )
        )
        (total_chars,) = features.selectExpr(
            f"nvl(sum(least(length, {LONGEST_CODED}L) * size(seats)), 0)"
        ).first()
        members = features.selectExpr("id", "length", *feature_exprs, "inline(seats)")
        num_batches = total_chars // char_budget + 1
        batches = (
            members.where(
                f"pmod(xxhash64({', '.join(_TILE_KEYS)}), {num_batches}) = {i}"
            )
            for i in range(num_batches)
        )
        return keep(
            union_all(
                *(materialize(_find_tile_candidates(batch, rule)) for batch in batches)
            ).distinct()
        )


def _assign_tiles(entries: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Assign entries to the tiles where they pair with another chain. A bucket's largest chain is never self-joined.

    ``lead_in`` encodes the line's previous seed and its offset from the current one.
    """
    window = "OVER (PARTITION BY id ORDER BY start, bucket)"
    entries = materialize(
        derive(
            entries, lead_in=f"(lag(bucket) {window}) ^ (start - lag(start) {window})"
        )
    )
    chain_sizes = aggregate(entries, ["bucket", "chain"], lines="count(*)")
    bucket_stats = aggregate(
        chain_sizes,
        ["bucket"],
        largest="max(struct(lines, chain)).chain",
        chains="count(*)",
    )
    smaller_chains = entries.join(
        materialize(bucket_stats.where("chains > 1")), "bucket"
    ).where("chain != largest")
    line = "struct(id, length, start, chain, part, lead_in)"
    probes = project(
        smaller_chains,
        "bucket",
        "largest",
        mine=line,
        part="explode(sequence(0, parts - 1))",
    )
    pairs = probes.join(
        project(entries, "bucket", "part", theirs=line), ["bucket", "part"]
    )
    pairs = pairs.where("theirs.chain = largest OR theirs.chain < mine.chain").where(
        _is_first_shared_bucket(rule)
    )
    part_exprs = {
        "low_part": "least(mine.part, theirs.part)",
        "high_part": "greatest(mine.part, theirs.part)",
    }
    return project(
        pairs, "bucket", "inline(array(mine, theirs))", **part_exprs
    ).distinct()


def _find_tile_candidates(members: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return the cross-chain pairs in each tile that pass the lower-bound filters."""
    pairs = members.alias("mine").join(members.alias("theirs"), _TILE_KEYS)
    pairs = pairs.where(
        "theirs.chain < mine.chain AND mine.part + theirs.part = low_part + high_part"
    )
    fields = itertools.product(
        ("mine", "theirs"), ("length", "letters", "codes", "opening", "ending")
    )
    pairs = _select_pair_ids(
        pairs.where(_is_first_shared_bucket(rule)),
        *(f"{side}.{name} AS {side}_{name}" for side, name in fields),
    )
    # Keep the large character count predicate out of the join, which Spark would otherwise fail to compile.
    with_max_edits = evaluate_once(pairs, "allowed", _max_edits_expr("longer", rule))
    filtered = with_max_edits.where(
        passes_char_count_filter(
            "mine_letters", "theirs_letters", "mine_length - theirs_length", "allowed"
        )
    )
    candidates = filter_by_trigram_hashes(
        filtered,
        ("mine_codes", "theirs_codes"),
        ("mine_opening", "theirs_opening"),
        "allowed",
    )
    # The bound is weak when the shared phrase is in the prefix, so also check the remaining pairs in reverse.
    reversed_pairs = derive(
        candidates,
        mine_codes=reverse_trigram_hashes("mine_codes"),
        theirs_codes=reverse_trigram_hashes("theirs_codes"),
    )
    candidates = filter_by_trigram_hashes(
        reversed_pairs,
        ("mine_codes", "theirs_codes"),
        ("mine_ending", "theirs_ending"),
        "allowed",
    )
    return candidates.select("one", "other", "longer")


def _filter_alignable_pairs(pairs: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return the ids of (``mine``, ``theirs``) pairs whose seeds can be aligned within the maximum edit distance."""
    return _select_pair_ids(pairs.where(_is_alignable(rule)))


def _select_pair_ids(pairs: DataFrame, *kept: str) -> DataFrame:
    """Select the ``kept`` columns, each pair's ordered ids as ``one`` and ``other``, and its ``longer`` length."""
    return project(
        pairs,
        *kept,
        one="least(mine.id, theirs.id)",
        other="greatest(mine.id, theirs.id)",
        longer=_LONGER_LENGTH_EXPR,
    )


def _is_alignable(rule: LineMatchRule) -> str:
    offset = "nvl(mine.start - theirs.start, 0)"
    length_diff = "mine.length - theirs.length"
    return f"abs({offset}) + abs({length_diff} - {offset}) <= {_max_edits_expr(_LONGER_LENGTH_EXPR, rule)}"


def _is_first_shared_bucket(rule: LineMatchRule) -> str:
    """Build a predicate that selects alignable pairs and skips redundant comparisons.

    Lines with the same ``lead_in`` are equally alignable in their previous bucket and are compared there.
    """
    return f"{_is_alignable(rule)} AND nvl(mine.lead_in != theirs.lead_in, true)"


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, rule: LineMatchRule, char_budget: int
) -> DataFrame:
    """Verify materialized candidate pairs in batches and return the ids (``one``, ``other``) of the matches."""
    return union_all(
        *(
            materialize(_alike(batch, lines, rule))
            for batch in _split_into_batches(pairs, char_budget)
        )
    )


def _split_into_batches(pairs: DataFrame, char_budget: int) -> list[DataFrame]:
    """Split materialized pairs into batches of about ``char_budget`` characters.

    Pairs are binned by length so that each batch reads few lines. Pairs within a bin are distributed by hash.
    """
    binned = derive(pairs, step="int(8 * log2(longer + 1))")
    chars_by_bin = dict(aggregate(binned, ["step"], characters="sum(longer)").collect())
    if sum(chars_by_bin.values()) <= char_budget:
        return [pairs]
    sizes = [chars_by_bin.get(bin_id, 0) for bin_id in range(max(chars_by_bin) + 1)]
    offsets = list(itertools.accumulate(sizes, initial=0))
    offset_expr, size_expr = (
        f"array({', '.join(f'{value}L' for value in values)})[step]"
        for values in (offsets, sizes)
    )
    num_batches = math.ceil(offsets[-1] / char_budget)
    batch_expr = f"({offset_expr} + pmod(xxhash64(one), {size_expr})) DIV {offsets[-1] // num_batches + 1}"
    return [
        binned.where(f"{batch_expr} = {i}").drop("step") for i in range(num_batches)
    ]


def _alike(pairs: DataFrame, lines: DataFrame, rule: LineMatchRule) -> DataFrame:
    with_max_edits = derive(pairs, allowed=_max_edits_expr("longer", rule))
    min_length, max_length = with_max_edits.selectExpr(
        "nvl(min(longer - allowed), 0)", "nvl(max(longer), 0)"
    ).first()
    texts = _join_line_columns(
        with_max_edits,
        lines.where(f"length BETWEEN {min_length} AND {max_length}"),
        "normal",
        "length",
        "letters",
    )
    candidates = texts.where(
        passes_char_count_filter(
            "one_letters", "other_letters", "one_length - other_length", "allowed"
        )
    )
    matches = within_edit_distance(
        candidates.drop("one_letters", "other_letters"),
        "one_normal",
        "other_normal",
        "allowed",
    )
    return matches.select("one", "other")


def _join_line_columns(pairs: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    """Join the given line ``columns`` onto both sides (``one`` and ``other``) of each pair."""
    lookup = lines.select("id", *columns)
    for side in ("one", "other"):
        pairs = pairs.join(
            lookup.toDF(side, *(f"{side}_{column}" for column in columns)), side
        )
    return pairs


def _max_match_length_expr(rule: LineMatchRule) -> str:
    """Build a SQL expression for the maximum length of a line that can match a line of ``length`` characters."""
    return f"floor(length / CAST({rule.similarity} AS DECIMAL(7, 6)))"


def _max_edits_expr(length: str, rule: LineMatchRule) -> str:
    """Build a SQL expression for the maximum edit distance allowed at ``length``.

    Uses integer arithmetic because decimals are too slow for a predicate evaluated on every pair in a bucket.
    """
    similarity_ppm = int(
        (Decimal(str(rule.similarity)) * 1_000_000).to_integral_value(ROUND_HALF_UP)
    )
    return f"int({length} * {1_000_000 - similarity_ppm}L DIV 1000000)"
