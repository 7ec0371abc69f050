"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

With shingles ordered by ascending frequency, two sets that meet the threshold share at least two prefix
shingles. The larger set of a pair probes for the smaller in one of two ways:

* a *light* (small) set enumerates the two-element subsets of its prefix, and a match must contain one of them;
* a *heavy* (large) set scans the posting lists of its prefix, and a match must appear in two of them.

The first is quadratic in the prefix length and the second is linear in the posting list lengths. Both costs are
estimated from the input, and the size boundary between light and heavy is chosen to minimise the total.

Sets that share their longest posting list probe together in blocks of bounded size. Each block's candidates are
verified in bounded tiles that return link counts and a spanning forest, so pairs are never materialised as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.llm.batches import slice_batches, sum_over_partitions
from tickframe.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    with_link_counts_and_components,
)
from tickframe.llm.joins import broadcast_if_small
from tickframe.llm.shingles import build_shingle_set, sorted_distinct, hash_words
from tickframe.session import materialize, scratch_scope

# Number of hash buckets for approximate shingle counts. The resulting order affects only speed, not correctness.
_NUM_COUNTERS = 1 << 22

_SHINGLES_PER_TILE = 1 << 19

# Minimum weight of a set, in shingles, when sizing tiles. This bounds the number of sets per tile.
_MIN_WEIGHT = 512
_WEIGHT_EXPR = f"greatest(size, {_MIN_WEIGHT})"

_SHINGLES_PER_PRODUCT = 4096

_TOKEN_PAIRS_EXPR = """flatten(transform(tokens, (one, place) ->
    transform(slice(tokens, place + 2, size(tokens)), other -> xxhash64(one, other))))"""


def jaccard_join(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    tile_shingles: int = _SHINGLES_PER_TILE,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the connected
    component) and ``n_links`` (number of other directly linked rows). The threshold is inclusive.

    Text is split on ASCII whitespace and A-Z are lowercased. A text with too few words forms one shingle; null or
    blank text has none and is never linked. Texts are never truncated. Repeated rows count as duplicates, and
    different texts sharing an id are evaluated separately. Rows with a null id have no links or component.
    Other columns are ignored, and empty input gives empty output.

    ``boundary`` overrides the cost-based minimum size of a heavy set, and ``tile_shingles`` is the target number
    of shingles per tile side. Neither affects the result.
    """
    return _link_similar_documents(
        documents, words, threshold, boundary, tile_shingles
    ).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each ``jaccard_join`` component. Rows with a null id are kept."""
    linked = _link_similar_documents(
        documents, words, threshold, None, _SHINGLES_PER_TILE
    ).where("n_links > 0")
    decisions = aggregate(
        linked,
        ["doc_id", "text_hash"],
        stays="min(component_id) = doc_id",
        repeats="count(*)",
    )
    decisions = materialize(
        project(
            decisions.where("NOT stays OR repeats > 1"),
            "stays",
            identity="struct(doc_id, text_hash)",
        )
    )
    join_key = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"
    flagged = project(documents, row="struct(*)", identity=join_key).join(
        broadcast_if_small(decisions), "identity", "left"
    )
    return (
        flagged.where("stays IS NULL")
        .union(flagged.where("stays").dropDuplicates(["identity"]))
        .select("row.*")
    )


def find_optimal_size_boundary(sets: DataFrame) -> int:
    """Return the size that minimises the ``light_cost`` of all smaller sets plus the ``heavy_cost`` of the rest."""
    buckets = aggregate(
        derive(sets, band="floor(4 * log2(size))"),
        ["band"],
        largest="max(size)",
        saving="sum(heavy_cost - light_cost)",
    )
    best_boundary, best_saving, saving = 0, 0.0, 0.0
    for bucket in sorted(buckets.collect()):
        saving += bucket.saving
        if saving > best_saving:
            best_boundary = bucket.largest + 1
            best_saving = saving
    return best_boundary


def _link_similar_documents(
    documents: DataFrame,
    words: int,
    threshold: float,
    boundary: int | None,
    tile_shingles: int,
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive and threshold in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = project(
        documents, "bigint(doc_id) AS doc_id", "text", text_hash="xxhash64(text)"
    )
    with scratch_scope() as keep:
        prefixes = materialize(
            derive(
                _compute_prefixes(texts, words, ratio),
                class_id="monotonically_increasing_id()",
            )
        )
        classes = materialize(_group_identical_sets(prefixes))
        representatives = prefixes.join(
            broadcast_if_small(classes.select("class_id")), "class_id", "left_semi"
        )
        sets = materialize(_select_probe_sets(representatives, tile_shingles))
        candidates = _find_candidates(
            sets,
            find_optimal_size_boundary(sets) if boundary is None else boundary,
            ratio,
        )
        members = materialize(
            _assign_tiles(sets, materialize(candidates), tile_shingles)
        )
        summaries = _verify_candidates(
            members.join(_join_class_texts(members, classes, texts), "class_id"),
            words,
            ratio,
        )
        linked = with_link_counts_and_components(
            prefixes.drop("prefix"), "doc_id", classes, summaries
        )
        return keep(
            project(
                linked,
                "doc_id",
                "text_hash",
                "size AS n_shingles",
                "component_id",
                "n_links",
            )
        )


def _build_shingle_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return [build_shingle_set(hashes, words) for hashes in hash_words(batch["text"])]


def _compute_prefixes(texts: DataFrame, words: int, ratio: Fraction) -> DataFrame:
    """Compute each row's set ``size``, ``prefix`` of rarest shingles and set ``digest`` (null if it cannot link)."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(_NUM_COUNTERS, np.uint32)
        for batch in slice_batches(batches):
            np.add.at(
                counters,
                np.concatenate(_build_shingle_sets(batch, words)) & (_NUM_COUNTERS - 1),
                np.uint32(1),
            )
        return counters

    totals = sum_over_partitions(
        texts.select("text"), count_shingles, _NUM_COUNTERS
    ).astype(np.float32)
    frequencies = texts.sparkSession.sparkContext.broadcast(totals)

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        length = len(shingles) - math.ceil(ratio * len(shingles)) + 2
        rarest = shingles[
            np.argsort(
                frequencies.value[shingles & (_NUM_COUNTERS - 1)], kind="stable"
            )[:length]
        ]
        # Sets small enough to match on one shingle get a shared sentinel token, so they still overlap on two.
        return rarest if len(rarest) == length else np.append(rarest, 0)

    def build_prefix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch, words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "prefix": pa.array(
                        [get_prefix(shingles) for shingles in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    prefixes = texts.mapInArrow(
        build_prefix_batches,
        "doc_id BIGINT, text_hash BIGINT, size BIGINT, digest BINARY, prefix ARRAY<BIGINT>",
    )
    return derive(prefixes, digest="if(size > 0 AND doc_id IS NOT NULL, digest, NULL)")


def _group_identical_sets(prefixes: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its representative document."""
    return aggregate(
        prefixes.where("digest IS NOT NULL"),
        ["digest"],
        class_id="min(class_id)",
        first_id="min(doc_id)",
        text_hash="min_by(text_hash, doc_id)",
        copies="count(*)",
    )


def _select_probe_sets(representatives: DataFrame, tile_shingles: int) -> DataFrame:
    """Select sets with at least two prefix ``tokens`` that occur in other sets, and add their ``block`` and costs."""
    postings = project(representatives, "class_id", "size", token="explode(prefix)")
    token_stats = aggregate(
        postings, ["token"], length="count(*)", weight=f"sum({_WEIGHT_EXPR})"
    )
    sets = aggregate(
        postings.join(materialize(token_stats.where("length > 1")), "token"),
        ["class_id", "size"],
        tokens="sort_array(collect_list(token))",
        scanned="sum(length)",
        longest="max(struct(length, token, weight))",
    ).where("size(tokens) >= 2")
    salt = f"pmod(xxhash64(class_id), ceil(longest.weight / {tile_shingles}))"
    return project(
        derive(sets, block=f"xxhash64(longest.token, {salt})"),
        "class_id",
        "size",
        "tokens",
        "block",
        # Each subset costs one write and one lookup; a posting list scan is amortised over all sets in the block.
        light_cost="double(size(tokens)) * (size(tokens) - 1)",
        heavy_cost="size(tokens) + scanned / count(*) OVER (PARTITION BY block)",
    )


def _find_candidates(sets: DataFrame, boundary: int, ratio: Fraction) -> DataFrame:
    """For each block, find the sets that contain one of its token pairs or appear in two of its posting lists."""

    def build_size_filter(probe_size: str) -> str:
        return f"size * {ratio.denominator} >= {probe_size} * {ratio.numerator}L"

    id_cols = ("class_id", "size", "block")
    light = project(
        sets.where(f"size < {boundary}"),
        *id_cols,
        key=f"explode({_TOKEN_PAIRS_EXPR})",
        hits="2",
        seeks="true",
    )
    indexed = sets.where(build_size_filter(str(boundary)))
    heavy = project(
        indexed, *id_cols, key="explode(tokens)", hits="1", seeks=f"size >= {boundary}"
    )
    postings = light.unionByName(heavy)
    probes = aggregate(
        postings.where("seeks"),
        ["block", "key"],
        smallest="min(size)",
        last="max(struct(size, class_id))",
    )
    matches = probes.join(postings.drop("block", "seeks"), "key")
    matches = matches.where(
        f"struct(size, class_id) < last AND {build_size_filter('smallest')}"
    )
    return (
        aggregate(matches, ["block", "class_id", "size"], hits="sum(hits)")
        .where("hits >= 2")
        .drop("hits")
    )


def _assign_tiles(
    sets: DataFrame, candidates: DataFrame, tile_shingles: int
) -> DataFrame:
    """Form a tile from each block and each ``part`` of its candidates, so a pair is verified in at most one tile."""
    parts = materialize(
        aggregate(
            candidates, ["block"], parts=f"ceil(sum({_WEIGHT_EXPR}) / {tile_shingles})"
        )
    )
    id_cols = ("block", "class_id")
    candidate_side = project(
        candidates.join(parts, "block"),
        *id_cols,
        part="pmod(xxhash64(class_id), parts)",
        seeks="false",
    )
    probe_side = project(
        sets.join(parts, "block"),
        *id_cols,
        part="explode(sequence(0, parts - 1))",
        seeks="true",
    )
    return candidate_side.unionByName(probe_side)


def _join_class_texts(
    members: DataFrame, classes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up one text for each class assigned to a tile. Text is shuffled instead of shingles, as it is smaller."""
    tile_classes = materialize(
        classes.drop("digest").join(members, "class_id", "left_semi")
    )
    joined = texts.withColumnRenamed("doc_id", "first_id").join(
        broadcast_if_small(tile_classes), ["first_id", "text_hash"]
    )
    return joined.drop("text_hash").dropDuplicates(["class_id"])


def _verify_candidates(members: DataFrame, words: int, ratio: Fraction) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = [
            shingles
            for batch in slice_batches(tile.to_batches())
            for shingles in _build_shingle_sets(batch, words)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        ids = tile["class_id"].to_numpy()
        is_probe = tile["seeks"].to_numpy()
        probes = np.flatnonzero(is_probe)
        candidates = np.flatnonzero(~is_probe)
        overlaps = _compute_intersection_sizes(
            [sets[row] for row in probes], [sets[row] for row in candidates]
        )
        probe_sizes = sizes[probes, None]
        candidate_sizes = sizes[candidates]
        is_similar = (
            overlaps * (ratio.denominator + ratio.numerator)
            >= (probe_sizes + candidate_sizes) * ratio.numerator
        )
        is_ordered = (candidate_sizes < probe_sizes) | (
            candidate_sizes == probe_sizes
        ) & (ids[candidates] < ids[probes, None])
        left, right = np.nonzero(is_similar & is_ordered)
        return summarize_links(tile, probes[left], candidates[right])

    return members.groupBy("block", "part").applyInArrow(
        verify_tile, LINK_SUMMARY_SCHEMA
    )


def _compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying their incidence matrices."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not overlaps.size:
        return overlaps
    shared = np.intersect1d(
        *(sorted_distinct(np.concatenate(side)) for side in (left, right)),
        assume_unique=True,
    )

    def build_incidence_matrix(
        sets: list[np.ndarray], columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        for row, shingles in zip(matrix, sets):
            in_range = shingles[
                shingles.searchsorted(columns[0]) : shingles.searchsorted(
                    columns[-1], "right"
                )
            ]
            indices = columns.searchsorted(in_range)
            row[indices[columns[indices] == in_range]] = 1
        return matrix

    for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        columns = shared[start : start + _SHINGLES_PER_PRODUCT]
        overlaps += (
            build_incidence_matrix(left, columns)
            @ build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return overlaps
