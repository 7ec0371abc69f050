"""As-of joins and regular time grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickframe.frames import derive, project, union_all
from tickframe.operators.series import OrderedSeries, previous_row, running_last

_RANGE_CHUNK_SIZE = 10_000


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    on: str,
    name: str,
    left_id: str,
    right_id: str = "NULL",
) -> DataFrame:
    """Join each left row to the right row with the same keys and the latest ``on`` at or before its own.

    The match is added as a single struct column ``name``, so its null fields are never filled from an older
    row; the struct is null if there is no match. The ids must have the same type and distinguish rows with
    equal ``on``: duplicates are dropped, and the greatest ``right_id`` breaks ties. Both sides are unioned
    into one series to avoid a non-equi join.
    """
    value_columns = ", ".join(
        column for column in right_df.columns if column not in keys
    )
    probe_df = derive(left_df, _is_probe="true", _id=left_id)
    lookup_df = project(
        right_df,
        *keys,
        on,
        _is_probe="false",
        _id=right_id,
        _value=f"struct({value_columns})",
    )
    merged = OrderedSeries.of(
        union_all(probe_df, lookup_df), keys, [on, "_is_probe", "_id"], has_copies=True
    )
    matched = merged.running(**{name: running_last("_value")}).where("_is_probe")
    return matched.project(*left_df.columns, name)


def fill_gaps(
    series: OrderedSeries, seconds: int, value_columns: Sequence[str]
) -> DataFrame:
    """Forward-fill a series whose timestamps are multiples of ``seconds`` onto a complete time grid.

    A missing slot takes the ``value_columns`` of the latest row and has ``filled`` set. The struct ``before``
    holds the previous slot's values, and is null for the first slot. Long gaps are expanded across all cores.
    """
    (time_column,) = series.order
    slot = f"unix_seconds({time_column}) DIV {seconds}"
    first_slot = f"ifnull(unix_seconds(before.{time_column}) DIV {seconds} + 1, {slot})"
    lagged_df = series.running(
        before=previous_row(time_column, *value_columns)
    ).to_frame()
    is_long_gap = f"{slot} - {first_slot} >= {_RANGE_CHUNK_SIZE}"
    slots_df = union_all(
        explode_range(
            lagged_df.where(f"NOT ({is_long_gap})"), "_slot", first_slot, slot
        ),
        explode_range(
            lagged_df.where(is_long_gap), "_slot", first_slot, slot, spread=True
        ),
    )
    return project(
        derive(slots_df, filled=f"_slot < {slot}"),
        *series.keys,
        "filled",
        "before",
        **{time_column: f"timestamp_seconds(_slot * {seconds})"},
        **{name: f"IF(filled, before.{name}, {name})" for name in value_columns},
    )


def explode_range(
    df: DataFrame, name: str, first: str, last: str, spread: bool = False
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, in the column ``name``.

    Long ranges are exploded in chunks to bound the array size. Set ``spread`` to repartition the chunks
    first when a range is too long for a single task.
    """
    bounded_df = derive(df, _first=first, _last=last).where("_first <= _last")
    # Constant bounds are evaluated before the filter, so even an empty range must produce a valid sequence.
    chunks_df = derive(
        bounded_df,
        _start=f"explode(sequence(_first, greatest(_first, _last), {_RANGE_CHUNK_SIZE}))",
    )
    if spread:
        chunks_df = chunks_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
        )
    explode_expr = (
        f"explode(sequence(_start, least(_start + {_RANGE_CHUNK_SIZE - 1}, _last)))"
    )
    return derive(chunks_df, **{name: explode_expr}).drop("_first", "_last", "_start")
