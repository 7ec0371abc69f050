"""Skew-aware partitioning of ordered series, splitting those that are too large for one task.

The busiest market can hold a third of all rows, so partitioning by market alone causes skew. Short
series are hash-partitioned as usual. Long ones are range-partitioned by sampled quantiles, much as
``Bucketizer`` does for a numeric column. A row's block then depends only on its key and position, so one
shuffle is enough, blocks are evenly distributed, and assignment is deterministic across task retries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from tickframe.frames import aggregate, derive, evaluate_once, project

BLOCK_COLUMN = "_block"

# Series with more rows than this setting are split. Defaults to the rows per core, clamped to a fixed range.
BLOCK_ROWS_SETTING = "spark.tickframe.blockRows"

# Block size grows to stay within this limit, which bounds every table that has one row per block.
_MAX_BLOCKS = 100_000

_MIN_ROWS_TO_SPLIT = 250_000
_FEWEST_TASK_ROWS = 20_000
_USUAL_TASK_ROWS = 2_000_000
_MIN_ROWS_PER_CORE = 1_000
_TASKS_PER_CORE = 4
_SAMPLES_PER_SEGMENT = 50
_JSON_TIMESTAMP_OPTIONS = """map('timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


@dataclass(frozen=True)
class PartitionLayout:
    """Describes how series rows are assigned to partitions.

    If ``is_cut`` is unset, whole series are hash-partitioned by ``keys``. Otherwise rows are partitioned by block
    number, and ``is_cut`` is a predicate matching the series that span blocks. ``is_crowded`` indicates that rows
    with identical sort keys, which no boundary can separate, fill a block.
    """

    keys: tuple[str, ...]
    tasks: int
    is_cut: str | None = None
    is_crowded: bool = False

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` according to this layout."""
        return (
            df.repartitionById(self.tasks, BLOCK_COLUMN)
            if self.is_cut
            else df.repartition(self.tasks, *self.keys)
        )


def plan_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, PartitionLayout]:
    """Plan a layout by counting rows and, if needed, sampling for oversized series. Add block numbers if any are split."""
    spark, keys = df.sparkSession, tuple(keys)
    total_rows = df.count()
    cores = spark.sparkContext.defaultParallelism
    default_threshold = min(
        max(total_rows // cores, _MIN_ROWS_TO_SPLIT), _USUAL_TASK_ROWS
    )
    split_threshold = int(spark.conf.get(BLOCK_ROWS_SETTING, str(default_threshold)))
    segment_rows = _rows_per_segment(total_rows, cores, split_threshold)
    series_hash = f"xxhash64({', '.join(keys)})"
    sort_key = f"struct({series_hash} AS series, {', '.join(order)})"
    splits = (
        _sample_split_bounds(
            project(df, place=sort_key), split_threshold, segment_rows
        ).first()
        if total_rows > split_threshold
        else None
    )
    if not (splits and splits.series):
        return df, PartitionLayout(keys, _task_count(total_rows, cores))

    bounds = json.loads(splits.bounds)
    is_split = f"{series_hash} IN ({', '.join(f'{hash_value}L' for hash_value in splits.series)})"
    num_hash_blocks = _task_count(total_rows - splits.drawn * segment_rows, cores)
    with_sort_key = derive(df, _place=f"IF({is_split}, {sort_key}, NULL)")
    block_expr = f"IF({is_split}, _bucket, {len(bounds) + 1} + int(pmod({series_hash}, {num_hash_blocks})))"
    with_block = evaluate_once(
        _assign_range_bucket(with_sort_key, bounds), BLOCK_COLUMN, block_expr
    ).drop("_place", "_bucket")
    num_tasks = min(
        num_hash_blocks + len(bounds) + 1, max(cores, total_rows // _FEWEST_TASK_ROWS)
    )
    return with_block, PartitionLayout(
        keys, num_tasks, is_split, is_crowded=len(bounds) < splits.drawn
    )


def _rows_per_segment(total_rows: int, cores: int, split_threshold: int) -> int:
    """Return the target segment size: half a block, since a block can hold the end of one series and the start of the next.

    Some passes read only the split series, so blocks are kept small enough for those alone to use all cores.
    """
    block_rows = min(
        split_threshold,
        max(total_rows // (_TASKS_PER_CORE * cores), 2 * _FEWEST_TASK_ROWS),
    )
    return max(block_rows // 2, total_rows // _MAX_BLOCKS + 1)


def _sample_split_bounds(
    sort_keys: DataFrame, split_threshold: int, segment_rows: int
) -> DataFrame:
    """Return one row with the ``series`` estimated to exceed ``split_threshold`` rows and their sorted ``bounds`` as JSON."""
    samples_per_segment = min(_SAMPLES_PER_SEGMENT, segment_rows)
    window_spec = "PARTITION BY place.series ORDER BY place"
    ranked = derive(
        sort_keys.sample(samples_per_segment / segment_rows, seed=0),
        earlier=f"row_number() OVER ({window_spec}) - 1",
        length=f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    return aggregate(
        ranked.where(
            f"length > {split_threshold * samples_per_segment // segment_rows} AND earlier > 0 AND earlier % {samples_per_segment} = 0"
        ),
        [],
        series="collect_set(place.series)",
        bounds=f"to_json(sort_array(collect_set(place)), {_JSON_TIMESTAMP_OPTIONS})",
        drawn="count(*)",
    )


def _assign_range_bucket(df: DataFrame, bounds: list[dict]) -> DataFrame:
    """Add ``_bucket``, the number of sorted bounds less than or equal to ``_place``.

    Uses a binary search unrolled into one projection per bit, which supports codegen, unlike a loop in a lambda.
    """
    key_type = df.schema["_place"].dataType.toNullable()
    df = df.withColumns({"_place": col("_place").cast(key_type), "_bucket": lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = from_json(
            lit(json.dumps(bounds[2**bit - 1 :: 2 ** (bit + 1)])), ArrayType(key_type)
        )
        in_upper_half = when(col("_place") >= get(midpoints, "_bucket"), 1).otherwise(0)
        df = df.withColumn("_bucket", 2 * col("_bucket") + in_upper_half)
    return df


def _task_count(num_rows: int, cores: int) -> int:
    """Choose a task count: few for small batches, and several per core for large ones to offset uneven hashing."""
    balanced_tasks = min(_TASKS_PER_CORE * cores, num_rows // _FEWEST_TASK_ROWS)
    return max(
        min(cores, 2 + num_rows // _MIN_ROWS_PER_CORE),
        balanced_tasks,
        min(num_rows // _USUAL_TASK_ROWS, _MAX_BLOCKS),
    )
