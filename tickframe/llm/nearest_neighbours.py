"""Approximate maximum inner product search (MIPS), based on the SRS method of Sun et al. (VLDB 2014).

Vectors are hash-partitioned into shards of bounded size. Within a shard, an extra coordinate gives them all the same
norm, which reduces MIPS to nearest neighbour search. They are then projected onto a few Gaussian (2-stable)
directions and stored in the leaves of a kd-tree over those projections.

A query visits leaves in order of increasing distance and verifies candidates against the original vectors. The ratio
of a point's squared projected distance to its true squared distance is chi-square distributed. The search stops once
a point as close as the current k-th best would, with the given confidence, already have been visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project, top_per_key
from tickframe.llm.joins import broadcast_if_small
from tickframe.llm.vectors import (
    IS_VALID_VECTOR,
    as_matrix,
    count_blocks_by_dimension,
    normalise_rows,
)
from tickframe.session import materialize

_TILE_KEYS = ("dimension", "shard", "batch")
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Rounding in matrix products can vary by position, so they are only used to prefilter, with this relative tolerance.
_TOLERANCE = 1e-9

_CELLS_PER_RESCORE = 1 << 20

# Parallel arrays of query indices, vector ids and scores.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_index(
    vectors: DataFrame,
    projections: int = 12,
    shard_rows: int = 16_384,
    leaf_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Index the valid rows of ``vectors`` (``vec_id``, ``embedding``). The index has one row per leaf and can be saved.

    A row is skipped if its id is null, or its vector is null, empty or zero or has a null or non-finite
    component. Other columns are ignored, and empty input produces an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    with_shard_count = valid_vectors.join(
        broadcast_if_small(
            count_blocks_by_dimension(valid_vectors, shard_rows, "shards")
        ),
        "dimension",
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        matrix = as_matrix(shard["embedding"])
        radius = np.einsum("ij,ij->i", normalise_rows(matrix), matrix).max()
        projected = _lift_and_project(matrix / radius, projections, seed)
        metadata = {
            **shard.select(["dimension", "shard"]).slice(0, 1).to_pylist()[0],
            "seed": seed,
            "radius": radius,
        }
        ids = shard["vec_id"].to_numpy()
        embeddings = shard["embedding"].combine_chunks()
        leaves = [
            {
                **metadata,
                "ids": ids[rows],
                "projected": projected[rows].ravel(),
                "components": embeddings.take(rows).flatten().to_numpy(),
            }
            for rows in split_kd_leaves(projected, np.arange(len(ids)), leaf_rows)
        ]
        return pa.Table.from_pylist(leaves)

    schema = f"""dimension BIGINT, shard BIGINT, seed BIGINT, radius DOUBLE, ids ARRAY<BIGINT>,
        projected ARRAY<DOUBLE>, components {valid_vectors.schema['embedding'].dataType.simpleString()}"""
    sharded = derive(
        with_shard_count, shard="pmod(xxhash64(vec_id, embedding), shards)"
    )
    return materialize(
        sharded.groupBy("dimension", "shard").applyInArrow(build_shard_index, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    confidence: float = 0.98,
    batch_rows: int = 1_024,
) -> DataFrame:
    """Find the indexed vectors with the largest inner product for each row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. Each true
    neighbour is found with a probability of at least ``confidence``. A query never matches its own id or vectors of a
    different dimension, and returns all eligible vectors if there are fewer than ``neighbours``. Invalid queries, as
    defined in ``build_index``, return no rows. Rows that share an id are deduplicated, keeping the highest score.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    valid_queries = _filter_valid_vectors(queries)
    shard_counts = aggregate(index, ["dimension"], shards="max(shard) + 1")
    counts = broadcast_if_small(
        materialize(
            count_blocks_by_dimension(valid_queries, batch_rows, "batches").join(
                shard_counts, "dimension"
            )
        )
    )
    batched_queries = derive(
        valid_queries.join(counts, "dimension"),
        batch="pmod(xxhash64(vec_id, embedding), batches)",
    )
    batched_queries = derive(batched_queries, shard="explode(sequence(0, shards - 1))")
    leaves = derive(
        index.join(counts, "dimension"), batch="explode(sequence(0, batches - 1))"
    )

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not batch.num_rows or not shard.num_rows:
            return _RESULT_SCHEMA.empty_table()
        return _ShardSearch(shard, batch, neighbours, confidence).run()

    # Tiles are small but compute-intensive, so Spark must not coalesce these partitions based on size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.drop("shards", "batches").repartition(num_partitions, *_TILE_KEYS)
        for side in (batched_queries, leaves)
    )
    tiles = left.groupBy(*_TILE_KEYS).cogroup(right.groupBy(*_TILE_KEYS))
    hits = tiles.applyInArrow(
        search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    distinct_hits = aggregate(hits, ["query_id", "vec_id"], score="max(score)")
    ranked = top_per_key(
        distinct_hits, ["query_id"], ["score DESC", "vec_id"], neighbours
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def split_kd_leaves(
    points: np.ndarray, rows: np.ndarray, leaf_rows: int
) -> Iterator[np.ndarray]:
    """Recursively split ``rows`` at the median of the highest-variance axis into leaves of at most ``leaf_rows``."""
    if len(rows) <= leaf_rows:
        yield rows
        return
    sorted_rows = rows[
        np.argsort(points[rows, points[rows].var(axis=0).argmax()], kind="stable")
    ]
    for half in np.array_split(sorted_rows, 2):
        yield from split_kd_leaves(points, half, leaf_rows)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection on a series expansion of the CDF."""

    def cdf(value: float) -> float:
        orders = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(order * math.log(value / 2) - value / 2 - math.lgamma(order + 1))
            for order in orders
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = project(
        vectors.where(IS_VALID_VECTOR),
        "bigint(vec_id) AS vec_id",
        "embedding",
        dimension="bigint(size(embedding))",
    )
    return rows.distinct()


def _lift_and_project(
    scaled_vectors: np.ndarray, projections: int, seed: int
) -> np.ndarray:
    """Lift vectors in the unit ball onto the unit sphere one dimension higher, then apply a random projection."""
    extra_coordinate = np.sqrt(
        np.maximum(0, 1 - np.einsum("ij,ij->i", scaled_vectors, scaled_vectors))
    )
    directions = np.random.default_rng(seed).standard_normal(
        (scaled_vectors.shape[1] + 1, projections)
    )
    return np.column_stack([scaled_vectors, extra_coordinate]) @ directions


class _ShardSearch:
    """Search one shard for a batch of queries. Queries that visit the same leaf in a round are processed together."""

    def __init__(
        self, shard: pa.Table, batch: pa.Table, neighbours: int, confidence: float
    ):
        self.ids = pc.list_flatten(shard["ids"]).to_numpy()
        self.vectors, self.points = (
            pc.list_flatten(shard[name]).to_numpy().reshape(len(self.ids), -1)
            for name in ("components", "projected")
        )
        self.bounds = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(shard["ids"]).to_numpy())]
        )
        self.query_ids = batch["vec_id"].to_numpy()
        self.queries = as_matrix(batch["embedding"])
        unit_queries = normalise_rows(self.queries)
        self.query_points = _lift_and_project(
            unit_queries, self.points.shape[1], shard["seed"][0].as_py()
        )
        self.highest_scores = (
            np.einsum("ij,ij->i", unit_queries, self.queries)
            * shard["radius"][0].as_py()
        )
        self.neighbours, self.quantile = neighbours, chi_square_quantile(
            confidence, self.points.shape[1]
        )
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.score_to_beat = np.full(len(self.queries), -np.inf)

    def run(self) -> pa.Table:
        distances = self._leaf_distances()
        leaf_order = np.argsort(distances, axis=1, kind="stable")
        num_visited = 0
        while num_visited < leaf_order.shape[1]:
            max_distances = self._reach()
            next_leaves = leaf_order[:, num_visited : 2 * num_visited + 1]
            query_idx, positions = np.nonzero(
                np.take_along_axis(distances, next_leaves, axis=1)
                <= max_distances[:, None]
            )
            if not len(query_idx):
                break
            leaves = next_leaves[query_idx, positions]
            self._merge(
                [
                    self._verify(leaf, query_idx[leaves == leaf], max_distances)
                    for leaf in np.unique(leaves)
                ]
            )
            num_visited += next_leaves.shape[1]
        query_idx, ids, scores = self.best
        return pa.table([self.query_ids[query_idx], ids, scores], schema=_RESULT_SCHEMA)

    def _leaf_distances(self) -> np.ndarray:
        """Return the squared projected distance from each query to each leaf's bounding box."""
        lows, highs = (
            ufunc.reduceat(self.points, self.bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        deltas = (
            self.query_points - self.query_points.clip(low, high)
            for low, high in zip(lows, highs)
        )
        return np.column_stack(
            [np.einsum("ij,ij->i", delta, delta) for delta in deltas]
        )

    def _reach(self) -> np.ndarray:
        """Return each query's stopping threshold: the squared projected distance beyond which a better hit is unlikely."""
        return self.quantile * (
            2 - 2 * self.score_to_beat / self.highest_scores + _TOLERANCE
        )

    def _verify(
        self, leaf: int, query_idx: np.ndarray, max_distances: np.ndarray
    ) -> _Hits:
        """Return query indices, ids and exact scores for the leaf's top-k candidates within ``max_distances``."""
        rows = slice(self.bounds[leaf], self.bounds[leaf + 1])
        points = self.points[rows]
        query_points = self.query_points[query_idx]
        distances = (
            (query_points**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * query_points @ points.T
        )
        is_candidate = (distances <= max_distances[query_idx, None]) & (
            self.ids[rows] != self.query_ids[query_idx, None]
        )
        min_scores = (self.score_to_beat - _TOLERANCE * self.highest_scores)[
            query_idx, None
        ]
        local_query_idx, vector_idx = np.nonzero(
            is_candidate
            & (self.queries[query_idx] @ self.vectors[rows].T >= min_scores)
        )
        query_idx, vector_idx = query_idx[local_query_idx], vector_idx + rows.start
        scores = np.empty(len(vector_idx))
        chunk_size = max(1, _CELLS_PER_RESCORE // self.queries.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(vector_idx), chunk_size)
        ):
            # Sum from left to right so that identical vectors get identical scores.
            scores[chunk] = np.cumsum(
                self.queries[query_idx[chunk]] * self.vectors[vector_idx[chunk]], axis=1
            )[:, -1]
        return self._top(query_idx, self.ids[vector_idx], scores)

    def _merge(self, hits: list[_Hits]) -> None:
        self.best = query_idx, _, scores = self._top(
            *map(np.concatenate, zip(self.best, *hits))
        )
        is_kth_best = _rank_within_groups(query_idx) == self.neighbours - 1
        self.score_to_beat[query_idx[is_kth_best]] = scores[is_kth_best]

    def _top(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> _Hits:
        """Return each query's top-k hits, deduplicated by id and sorted by descending score."""
        by_id = np.lexsort((-scores, ids, query_idx))
        is_first = np.ones(len(ids), bool)
        is_first[1:] = (np.diff(query_idx[by_id]) != 0) | (np.diff(ids[by_id]) != 0)
        top_idx = by_id[is_first]
        top_idx = top_idx[np.lexsort((-scores[top_idx], query_idx[top_idx]))]
        top_idx = top_idx[_rank_within_groups(query_idx[top_idx]) < self.neighbours]
        return query_idx[top_idx], ids[top_idx], scores[top_idx]


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based rank among entries with the same key."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
