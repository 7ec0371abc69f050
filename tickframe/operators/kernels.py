"""Streams ordered series through Python kernels, in row order and one Arrow batch at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.operators.series import OrderedSeries

# Takes the batches of one segment and yields subsets of its rows, each with its new columns keyed by name.
Kernel = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, Mapping[str, Sequence]]]
]

_IS_FIRST = "_is_first"


def map_segments(
    series: OrderedSeries,
    kernel: Kernel,
    passthrough_columns: Sequence[str],
    new_columns_ddl: str,
) -> DataFrame:
    """Run ``kernel`` on each segment and return ``passthrough_columns`` plus those declared in ``new_columns_ddl``.

    Declared columns that the kernel omits are null. Spark partitions and sorts the rows, so a task holds
    only one batch and the kernel's state in memory, regardless of segment length.
    """
    passthrough_columns, new_columns = list(passthrough_columns), StructType.fromDDL(
        new_columns_ddl
    )
    schema = StructType(
        [*(series.rows.schema[name] for name in passthrough_columns), *new_columns]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    new_fields = to_arrow_schema(new_columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, segment_batches in itertools.groupby(
            _split_batches_by_segment(batches), key=itemgetter(0)
        ):
            for rows, results in kernel(batch for _, batch in segment_batches):
                new_arrays = (
                    _as_array(results.get(field.name), field.type, rows.num_rows)
                    for field in new_fields
                )
                yield pa.record_batch(
                    [*rows.select(passthrough_columns).columns, *new_arrays],
                    schema=arrow_schema,
                )

    with_start_flag = series.shuffled().derive(
        **{_IS_FIRST: f"row_number() OVER ({series.in_block}) = 1"}
    )
    return with_start_flag.rows.mapInArrow(process_partition, schema)


def iter_row_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    """Iterate over the batch's rows as tuples of native Python values."""

    def to_list(column: pa.Array) -> list:
        is_numpy_safe = column.null_count == 0 and not pa.types.is_nested(column.type)
        if is_numpy_safe or pa.types.is_string(column.type):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    return zip(*(to_list(batch[name]) for name in columns))


def _split_batches_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the batches at segment boundaries and yield each slice with its segment id."""
    segment_id = 0
    for batch in batches:
        is_first = batch[_IS_FIRST].to_numpy(zero_copy_only=False)
        for start, end in itertools.pairwise(
            sorted({0, *np.flatnonzero(is_first).tolist(), batch.num_rows})
        ):
            segment_id += int(is_first[start])
            yield segment_id, batch.slice(start, end - start)


def _as_array(values: Sequence | None, data_type: pa.DataType, length: int) -> pa.Array:
    if values is None:
        return pa.nulls(length, data_type)
    return values if isinstance(values, pa.Array) else pa.array(values, data_type)
