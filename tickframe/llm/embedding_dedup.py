"""Exact near-duplicate detection for embeddings, prefiltered with tiled int8 matrix products.

A unit vector ``u`` is quantised to ``u' = scale * codes`` with a known error ``e = |u - u'|``. By the
Cauchy-Schwarz inequality ``u.v <= u'.v' + e_u + e_v + e_u * e_v``, so a pair whose bound is below the
threshold can safely be pruned. Each pair of quantised blocks forms a tile. Only a tile's candidate vectors are
shuffled to it at full precision, and only the candidate pairs are verified.

Exact duplicates are collapsed first, and tiles return link counts and a spanning forest, so pairs are never
materialised as rows. Tile size is bounded, but the tile count is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    with_link_counts_and_components,
)
from tickframe.llm.joins import broadcast_if_small
from tickframe.llm.vectors import (
    IS_VALID_VECTOR,
    as_matrix,
    count_blocks_by_dimension,
    normalise_rows,
)
from tickframe.session import materialize, scratch_scope

_TILE_KEYS = ("dimension", "low", "high")
_ROWS_PER_STRIP = 256


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors quantised to int8 ``codes``, with a scale factor and quantisation error norm per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).clip(-127, 127)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(
            codes.astype(np.int8),
            scales,
            np.nextafter(errors.astype(np.float32), np.float32(1)),
        )

    def possible_links(
        self, other: QuantisedVectors, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row batch's offset and a mask of its pairs with ``other`` that may reach the threshold."""
        # Float matrix products are much faster than integer ones, and float32 is exact for sums below 2**24.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        columns = other.codes.astype(dtype).T
        tolerance = np.float32(1e-6)
        for start in range(0, len(self.codes), _ROWS_PER_STRIP):
            rows = slice(start, start + _ROWS_PER_STRIP)
            bounds = self.codes[rows].astype(dtype) @ columns
            bounds *= self.scales[rows, None]
            bounds *= other.scales
            bounds += other.errors * (1 + self.errors[rows].max())
            yield start, bounds >= (
                np.float32(threshold) - tolerance - self.errors[rows]
            )[:, None]


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, block_rows: int = 8_192
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, computed in double precision.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other directly linked rows), ``component_id``
    (smallest id in the connected component) and ``kept`` (whether the row has that id).

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of different
    dimensions are not compared. Repeated rows count as duplicates, and different vectors sharing an id are evaluated
    separately. Rows with a null id have no links or component and are kept. Other columns are ignored, and empty
    input gives empty output. ``block_rows`` sets the rows per tile side and does not affect the result.
    """
    digest = f"if({IS_VALID_VECTOR}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL)"
    hashed = project(vectors, "bigint(vec_id) AS vec_id", "embedding", digest=digest)
    valid = hashed.where("digest IS NOT NULL")
    distinct = aggregate(
        valid,
        ["digest"],
        first_id="min(vec_id)",
        copies="count(*)",
        embedding="first(embedding)",
    )
    with scratch_scope() as keep:
        classes = materialize(
            derive(
                distinct,
                class_id="monotonically_increasing_id()",
                dimension="size(embedding)",
            )
        )
        counts = broadcast_if_small(
            count_blocks_by_dimension(classes, block_rows, "blocks")
        )
        blocked = derive(
            classes.drop("digest").join(counts, "dimension"),
            block="pmod(xxhash64(class_id), blocks)",
        )
        candidates = _find_tile_candidates(_quantise_blocks(blocked), threshold).join(
            blocked, "class_id"
        )
        linked = with_link_counts_and_components(
            hashed.drop("embedding"),
            "vec_id",
            classes,
            _verify_candidates(candidates, threshold),
        )
        return keep(
            project(
                linked,
                "vec_id",
                "n_links",
                "component_id",
                kept="vec_id <=> component_id",
            )
        )


def _quantise_blocks(blocked: DataFrame) -> DataFrame:
    """Quantise each block and pack it into one row, a quarter of the size of the original vectors."""

    def quantise(block: pa.Table) -> pa.Table:
        quantised = QuantisedVectors.of(normalise_rows(as_matrix(block["embedding"])))
        packed = block.select(["dimension", "blocks", "block"]).slice(0, 1)
        for name, values in {
            "class_ids": block["class_id"].to_numpy(),
            **vars(quantised),
        }.items():
            packed = packed.append_column(name, [[values.tobytes()]])
        return packed

    schema = "dimension INT, blocks BIGINT, block BIGINT, class_ids BINARY, codes BINARY, scales BINARY, errors BINARY"
    return blocked.groupBy("dimension", "block").applyInArrow(quantise, schema)


def _find_tile_candidates(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return, for each tile, the ``class_id`` of every distinct vector that may have a link in it."""

    def unpack(block: dict) -> tuple[np.ndarray, QuantisedVectors]:
        codes = np.frombuffer(block["codes"], np.int8).reshape(-1, block["dimension"])
        scales, errors = (
            np.frombuffer(block[name], np.float32) for name in ("scales", "errors")
        )
        return np.frombuffer(block["class_ids"], np.int64), QuantisedVectors(
            codes, scales, errors
        )

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        sides = tile.to_pylist()
        (left_ids, left), (right_ids, right) = unpack(sides[0]), unpack(sides[-1])
        candidate_ids = []
        for start, mask in left.possible_links(right, threshold):
            if len(sides) == 1:
                np.fill_diagonal(mask[:, start:], False)
            candidate_ids += [
                left_ids[start + np.flatnonzero(mask.any(axis=1))],
                right_ids[mask.any(axis=0)],
            ]
        class_ids = np.unique(np.concatenate(candidate_ids))
        tile_keys = {
            name: np.full(len(class_ids), sides[0][name]) for name in ("low", "high")
        }
        return pa.table({**tile_keys, "class_id": class_ids})

    block_pairs = derive(blocks, other="explode(sequence(0, blocks - 1))")
    tiles = derive(
        block_pairs, low="least(block, other)", high="greatest(block, other)"
    )
    # Tiles are small but CPU-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    partitioned = tiles.repartition(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_TILE_KEYS
    )
    return partitioned.groupBy(*_TILE_KEYS).applyInArrow(
        prefilter_tile, "low BIGINT, high BIGINT, class_id BIGINT"
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify each tile's candidate pairs in double precision and summarise the resulting links."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        vectors = normalise_rows(as_matrix(tile["embedding"]))
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        summaries = []
        for start, mask in QuantisedVectors.of(vectors[left]).possible_links(
            QuantisedVectors.of(vectors[right]), threshold
        ):
            if tile["low"][0] == tile["high"][0]:
                mask = np.tril(mask, start - 1)
            rows = np.flatnonzero(mask.any(axis=1))
            columns = np.flatnonzero(mask.any(axis=0))
            left_idx = left[start + rows]
            right_idx = right[columns]
            i, j = np.nonzero(
                mask[np.ix_(rows, columns)]
                & (vectors[left_idx] @ vectors[right_idx].T >= threshold)
            )
            summaries.append(summarize_links(tile, left_idx[i], right_idx[j]))
        return pa.concat_tables(summaries)

    return candidates.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, LINK_SUMMARY_SCHEMA
    )
