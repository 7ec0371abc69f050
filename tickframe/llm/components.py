"""Connected components of a similarity graph, computed without collecting edges to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.llm.joins import broadcast_if_small
from tickframe.session import materialize, scratch_scope

LINK_SUMMARY_SCHEMA = "class_id BIGINT, links BIGINT, reaches BIGINT"

_LINKS_PER_FILE = 500_000
_EXPECTED_ITERATIONS = 10


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    The two columns of ``links`` may have any orderable type. In each iteration, a node's smallest neighbour
    becomes its parent. The edge to the parent is rewired to the grandparent, and other edges are rewired to
    the parents of their endpoints. This halves path lengths until only star graphs remain. Both sides of each
    join are materialized so that Spark can split the skewed partition at the centre of a large star. Only
    built-in functions are used.
    """
    src_col, dst_col = links.columns
    with scratch_scope() as retain:
        edges = materialize(_deduplicate_edges(links, src_col, dst_col, moved="true"))
        # Iterations never add edges, so the initial count determines how many files later tables need.
        num_files = edges.count() // _LINKS_PER_FILE + 1
        while not edges.where("moved").isEmpty():
            parents = materialize(
                aggregate(edges, ["high"], parent="min(low)").coalesce(num_files)
            )
            edges = materialize(
                _moved_edges(
                    edges, broadcast_if_small(parents, _EXPECTED_ITERATIONS)
                ).coalesce(num_files)
            )
        return retain(project(edges, node="high", component="low"))


def summarize_links(members: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate one task's links, given as row indices into ``members``, to one row per linked class.

    A class is a group of ``copies`` exact duplicates identified by ``class_id``. Within this task, ``links``
    is the number of rows linked to the class and ``reaches`` is the smallest class ID in its component.
    """
    class_ids, first_indices, inverse = np.unique(
        members["class_id"].to_numpy(), return_index=True, return_inverse=True
    )
    class_sizes = members["copies"].to_numpy()[first_indices]
    left = inverse[left]
    right = inverse[right]
    link_counts = np.zeros(len(first_indices), np.int64)
    np.add.at(link_counts, left, class_sizes[right])
    np.add.at(link_counts, right, class_sizes[left])
    roots = class_ids[_find_local_roots(len(first_indices), left, right)]
    return pa.table(
        {"class_id": class_ids, "links": link_counts, "reaches": roots}
    ).filter(pa.array(link_counts > 0))


def with_link_counts_and_components(
    rows: DataFrame, row_id: str, classes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest ``first_id`` of all connected classes, from the summaries.

    Rows are joined to classes on ``digest``. A row with a null digest has no links and forms its own component.
    """
    summaries = materialize(summaries)
    roots = connected_components(summaries.select("class_id", "reaches")).toDF(
        "class_id", "root"
    )
    with_counts = classes.join(
        aggregate(summaries, ["class_id"], links="sum(links)"), "class_id", "left"
    )
    with_roots = derive(
        with_counts.join(roots, "class_id", "left"), root="coalesce(root, class_id)"
    )
    component_ids = materialize(
        aggregate(with_roots.where("links > 0"), ["root"], smallest="min(first_id)")
    )
    class_stats = project(
        with_roots.join(component_ids, "root", "left"),
        "digest",
        n_links="copies - 1 + coalesce(links, 0)",
        component_id="coalesce(smallest, first_id)",
    )
    joined = rows.join(class_stats, "digest", "left")
    return derive(
        joined,
        n_links="coalesce(n_links, 0)",
        component_id=f"coalesce(component_id, {row_id})",
    )


def _moved_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_parents = edges.join(parents, "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    moved = "low != parent OR low_parent IS NOT NULL"
    return _deduplicate_edges(
        with_parents,
        "if(low = parent, high, parent)",
        "coalesce(low_parent, low)",
        moved,
    )


def _deduplicate_edges(rows: DataFrame, one: str, other: str, moved: str) -> DataFrame:
    oriented = project(
        rows,
        new_high=f"greatest({one}, {other})",
        new_low=f"least({one}, {other})",
        moved=moved,
    )
    return aggregate(
        oriented.toDF("high", "low", "moved").where("high != low"),
        ["high", "low"],
        moved="max(moved)",
    )


def _find_local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in the component of each of the ``count`` nodes."""
    roots = np.arange(count)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
