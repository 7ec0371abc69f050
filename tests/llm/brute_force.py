"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
import string
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        src_component = component_by_node.setdefault(src, {src})
        dst_component = component_by_node.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            component_by_node.update(dict.fromkeys(dst_component, src_component))
    return {node: min(component) for node, component in component_by_node.items()}


def link_counts_and_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and component ID, given an edge predicate on pairs of row indices."""
    indices = [index for index, row_id in enumerate(ids) if row_id is not None]
    edges = [pair for pair in itertools.combinations(indices, 2) if has_edge(*pair)]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(ids))
    nodes = list(zip(ids, itertools.count()))
    roots = components((nodes[i], nodes[j]) for i, j in edges)
    return [
        (int(degree), roots.get(node, node)[0]) for node, degree in zip(nodes, degrees)
    ]


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def jaccard_join(rows: Sequence[tuple], width: int, threshold: float) -> list[tuple]:
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))

    def is_similar(i: int, j: int) -> bool:
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if (
            not min_size
            or min_size * min_similarity.denominator
            < max_size * min_similarity.numerator
        ):
            return False
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap >= min_similarity * (min_size + max_size - overlap)

    node_stats = link_counts_and_components([doc_id for doc_id, _ in rows], is_similar)
    return [
        (doc_id, len(shingles), component, degree)
        for (doc_id, _), shingles, (degree, component) in zip(
            rows, shingle_sets, node_stats
        )
    ]


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and None not in vector
        and bool(np.isfinite(vector).all())
        and any(vector)
    )


def embedding_duplicates(rows: Sequence[tuple], threshold: float) -> list[tuple]:
    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector) if is_valid_vector(vector) else None
        for _, vector in rows
    ]

    def is_similar(i: int, j: int) -> bool:
        left, right = unit_vectors[i], unit_vectors[j]
        return (
            left is not None
            and right is not None
            and len(left) == len(right)
            and left @ right >= threshold
        )

    node_stats = link_counts_and_components([vec_id for vec_id, _ in rows], is_similar)
    return [
        (vec_id, degree, component, vec_id == component)
        for (vec_id, _), (degree, component) in zip(rows, node_stats)
    ]


def find_nearest_neighbors(
    rows: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    valid_vectors = [
        (vec_id, np.array(vector))
        for vec_id, vector in rows
        if vec_id is not None and is_valid_vector(vector)
    ]
    neighbors = []
    for query_id, query in dict(queries).items():
        if query_id is not None and is_valid_vector(query):
            candidates = (
                (vec_id, vector)
                for vec_id, vector in valid_vectors
                if vec_id != query_id and len(vector) == len(query)
            )
            ranked = sorted(
                {
                    (-np.cumsum(vector * query)[-1], vec_id)
                    for vec_id, vector in candidates
                }
            )
            neighbors += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            ]
    return neighbors


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    distances = offsets
    right_chars = np.array(list(right))
    for i, char in enumerate(left, 1):
        costs_without_insertion = np.concatenate(
            [[i], np.minimum(distances[1:] + 1, distances[:-1] + (right_chars != char))]
        )
        distances = np.minimum.accumulate(costs_without_insertion - offsets) + offsets
    return int(distances[-1])
