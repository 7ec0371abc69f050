"""Recurrences that window functions cannot express, evaluated in parallel over the segments of a series.

A fold carries state through the rows of each series. When a series is split, each segment's entry state
is first estimated from the last rows of the previous segment. All segments then run in parallel, and any
whose entry state differs from its predecessor's actual exit state is rerun until all boundaries agree.
The result is therefore identical to a single sequential pass. Averages and trailing stops are insensitive
to old rows, so the initial estimate is almost always correct. On constant prices they still depend on their
entry state, but quickly reach a fixed point or a cycle, so the state can be fast-forwarded across any number
of constant segments at once. A state that neither converges nor cycles is still folded correctly and in
bounded memory, but one segment at a time.
"""

from __future__ import annotations

import itertools
import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.frames import derive, project, union_all
from tickframe.operators.blocks import BLOCK_COLUMN
from tickframe.operators.kernels import map_segments, iter_row_tuples
from tickframe.operators.series import OrderedSeries
from tickframe.session import materialize

_WARM_UP_ROWS = 5_000
_MAX_PARALLEL_PASSES = 8
_MAX_CYCLE_DETECTION_STEPS = 40_000

# JSON columns: a segment's entry and exit states, plus its row count and input values if the inputs are constant.
_BOUNDARY_COLUMNS = ("_entry", "_exit", "_flat")
_BOUNDARY_SCHEMA = ", ".join(f"{name} STRING" for name in _BOUNDARY_COLUMNS)
_NO_STATE = json.dumps(None)


@dataclass(frozen=True)
class Recurrence:
    """A per-row ``step`` function, its input columns, and the DDL schema of its output columns.

    ``step`` takes the state (initially None) and a row's inputs. It returns the next state, which must
    round-trip through JSON, and a tuple of outputs, or None to set all outputs to null.
    """

    step: Callable[..., tuple[Any, tuple | None]]
    inputs: Sequence[str]
    outputs: str


def fold(series: OrderedSeries, *recurrences: Recurrence) -> OrderedSeries:
    """Apply the recurrences to each series in one pass; outputs overwrite columns of the same name."""
    if not series.is_split:
        return series.with_rows(_apply_recurrences(series, recurrences))
    split_series = series.only_cut().keep(
        *(name for recurrence in recurrences for name in recurrence.inputs)
    )
    estimated_states = _propagate_states(
        split_series,
        recurrences,
        _compute_boundary_states(split_series, recurrences, warm_up_only=True),
    )
    first_pass = materialize(
        _apply_recurrences(
            _attach_entry_states(series, estimated_states), recurrences, with_ends=True
        )
    )
    rows = first_pass.where("_exit IS NULL").drop(*_BOUNDARY_COLUMNS)
    segment_states = _propagate_states(
        split_series, recurrences, first_pass.where("_exit IS NOT NULL")
    )
    if segment_states.where("_is_stale").isEmpty():
        return series.with_rows(rows)
    converged_states, rerun_filter = _rerun_until_converged(
        split_series.reusable(), recurrences, segment_states
    )
    corrected = materialize(
        _apply_recurrences(
            _attach_entry_states(
                series.only_cut().where(rerun_filter), converged_states
            ),
            recurrences,
        )
    )
    return series.with_rows(union_all(rows.where(f"NOT {rerun_filter}"), corrected))


def fold_from(
    series: OrderedSeries, recurrence: Recurrence, entry_states: DataFrame
) -> OrderedSeries:
    """Apply a recurrence to a split series like ``fold``, using precomputed entry states.

    ``entry_states`` has the block, key and order columns of each segment's first row, and its ``state`` as JSON.
    """
    initialized = _attach_entry_states(
        series, derive(entry_states, _reached="concat('[', state, ']')")
    )
    return series.with_rows(_apply_recurrences(initialized, [recurrence]))


class _SegmentRunner:
    """Runs recurrences over one segment and tracks their states."""

    def __init__(self, recurrences: Sequence[Recurrence], first_batch: pa.RecordBatch):
        self._recurrences = recurrences
        self.entry = (
            first_batch["_reached"][0].as_py()
            if "_reached" in first_batch.schema.names
            else None
        )
        self._states = json.loads(self.entry or _NO_STATE) or [None] * len(recurrences)
        self._length = 0
        self._constants = {
            name: first_batch[name][0]
            for recurrence in recurrences
            for name in recurrence.inputs
        }
        self._is_flat = all(
            isinstance(value.as_py(), (int, float))
            for value in self._constants.values()
        )

    def watch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the segment's batches unchanged, tracking the row count and whether the inputs are constant."""
        for batch in batches:
            self._length += batch.num_rows
            self._is_flat = self._is_flat and all(
                pc.all(pc.equal(batch[name], value), skip_nulls=False).as_py()
                for name, value in self._constants.items()
            )
            yield batch

    def advance(self, batch: pa.RecordBatch) -> list[list]:
        """Update the states with a batch of rows and return each recurrence's outputs."""
        outputs = []
        for index, recurrence in enumerate(self._recurrences):
            step = recurrence.step
            state = self._states[index]
            results = []
            for values in iter_row_tuples(batch, recurrence.inputs):
                state, result = step(state, *values)
                results.append(result)
            self._states[index] = state
            outputs.append(results)
        return outputs

    def ends(self) -> dict[str, list[str | None]]:
        inputs = {name: value.as_py() for name, value in self._constants.items()}
        constant_run_json = (
            json.dumps([self._length, inputs]) if self._is_flat else None
        )
        return {
            "_entry": [self.entry],
            "_exit": [_as_json(self._states)],
            "_flat": [constant_run_json],
        }


def _apply_recurrences(
    series: OrderedSeries, recurrences: Sequence[Recurrence], with_ends: bool = False
) -> DataFrame:
    """Return all rows with the recurrence outputs added.

    If ``with_ends`` is set, each segment with an entry state also emits a copy of its first row with its boundary states.
    """
    output_schemas = [recurrence.outputs for recurrence in recurrences]
    output_types = [
        pa.struct(to_arrow_schema(StructType.fromDDL(ddl))) for ddl in output_schemas
    ]
    output_columns = [
        field.name for output_type in output_types for field in output_type
    ]

    def kernel(batches: Iterator[pa.RecordBatch]):
        first_batch = next(batches)
        runner = _SegmentRunner(recurrences, first_batch)
        for batch in runner.watch(itertools.chain([first_batch], batches)):
            arrays = (
                pa.array(results, output_type)
                for results, output_type in zip(runner.advance(batch), output_types)
            )
            yield batch, dict(
                zip(
                    output_columns,
                    (column for array in arrays for column in array.flatten()),
                )
            )
        if with_ends and runner.entry:
            yield first_batch.slice(0, 1), runner.ends()

    passthrough_columns = [
        name
        for name in series.rows.columns
        if name not in (*output_columns, "_reached")
    ]
    return map_segments(
        series,
        kernel,
        passthrough_columns,
        ", ".join([*output_schemas, _BOUNDARY_SCHEMA] if with_ends else output_schemas),
    )


def _compute_boundary_states(
    series: OrderedSeries, recurrences: Sequence[Recurrence], warm_up_only: bool = False
) -> DataFrame:
    """Return each segment's first row with its boundary states; ``warm_up_only`` processes only the trailing batches."""

    def kernel(batches: Iterator[pa.RecordBatch]):
        first_batch = next(batches)
        runner = _SegmentRunner(recurrences, first_batch)
        segment = runner.watch(itertools.chain([first_batch], batches))
        for batch in _take_warm_up_batches(segment) if warm_up_only else segment:
            runner.advance(batch)
        yield first_batch.slice(0, 1), runner.ends()

    return map_segments(series, kernel, series.row_keys, _BOUNDARY_SCHEMA)


def _take_warm_up_batches(batches: Iterator[pa.RecordBatch]) -> deque[pa.RecordBatch]:
    tail, row_count = deque(), 0
    for batch in batches:
        tail.append(batch)
        row_count += batch.num_rows
        while row_count - tail[0].num_rows >= _WARM_UP_ROWS:
            row_count -= tail.popleft().num_rows
    return tail


def _attach_entry_states(
    series: OrderedSeries, entry_states: DataFrame
) -> OrderedSeries:
    """Join each segment's entry state (``_reached``) onto its first row."""
    join_key = f"struct({', '.join(series.row_keys)})"
    states = project(entry_states, "_reached", _first_row=join_key)
    return series.transform(
        lambda df: df.join(states, expr(f"{join_key} = _first_row"), "left").drop(
            "_first_row"
        )
    )


def _propagate_states(
    series: OrderedSeries, recurrences: Sequence[Recurrence], boundary_states: DataFrame
) -> DataFrame:
    """Estimate each segment's entry state (``_reached``) from its predecessors, and flag mismatches as stale."""

    def propagate(table: pa.Table) -> pa.Table:
        ordered = table.sort_by(BLOCK_COLUMN)
        predecessors = ordered.select(_BOUNDARY_COLUMNS).to_pylist()[:-1]
        entry_states = itertools.accumulate(
            predecessors, partial(_estimate_exit_state, recurrences), initial=_NO_STATE
        )
        return ordered.append_column("_reached", [list(entry_states)])

    segments = project(boundary_states, *series.row_keys, *_BOUNDARY_COLUMNS)
    propagated = segments.groupBy(*series.keys).applyInArrow(
        propagate, segments.schema.toNullable().add("_reached", "string")
    )
    return materialize(derive(propagated, _is_stale="_entry != _reached"))


def _estimate_exit_state(
    recurrences: Sequence[Recurrence], entry: str, stretch: dict
) -> str:
    """Estimate a segment's exit state given the ``entry`` state.

    A segment that left a different state unchanged is assumed to leave this one unchanged too.
    """
    if entry == stretch["_entry"]:
        return stretch["_exit"]
    if stretch["_flat"] and (
        exit_state := _fast_forward_constant_rows(
            recurrences, entry, *json.loads(stretch["_flat"])
        )
    ):
        return exit_state
    return entry if stretch["_entry"] == stretch["_exit"] else stretch["_exit"]


def _fast_forward_constant_rows(
    recurrences: Sequence[Recurrence], entry: str, row_count: int, inputs: dict
) -> str | None:
    """Return the states after ``row_count`` identical rows, skipping full cycles, or None if the step limit is hit."""
    step_by_state = {}
    while entry not in step_by_state:
        if len(step_by_state) in (row_count, _MAX_CYCLE_DETECTION_STEPS):
            return entry if len(step_by_state) == row_count else None
        step_by_state[entry] = len(step_by_state)
        states = zip(recurrences, json.loads(entry) or itertools.repeat(None))
        entry = _as_json(
            [
                recurrence.step(state, *map(inputs.get, recurrence.inputs))[0]
                for recurrence, state in states
            ]
        )
    cycle = list(step_by_state)[step_by_state[entry] :]
    return cycle[(row_count - step_by_state[entry]) % len(cycle)]


def _as_json(states: list) -> str:
    return json.dumps(states, sort_keys=True)


def _rerun_until_converged(
    split_series: OrderedSeries,
    recurrences: Sequence[Recurrence],
    segment_states: DataFrame,
) -> tuple[DataFrame, str]:
    """Rerun stale blocks until each segment's entry state matches its predecessor's exit state.

    Returns the converged entry states and a predicate selecting the rerun blocks. States that do not converge
    quickly depend on the full history, so later passes rerun only the first of each run of stale blocks.
    """
    is_first_stale = f"_is_stale AND NOT lag(_is_stale, 1, false) OVER ({split_series.across_blocks})"
    rerun_blocks: set[int] = set()
    for pass_index in itertools.count():
        flagged = derive(
            segment_states,
            _is_due=(
                "_is_stale" if pass_index < _MAX_PARALLEL_PASSES else is_first_stale
            ),
        )
        pending_blocks = set(
            flagged.where("_is_due").agg(collect_set(BLOCK_COLUMN)).first()[0]
        )
        if not pending_blocks:
            return segment_states, _in_blocks(rerun_blocks)
        rerun_blocks |= pending_blocks
        boundary_states = _compute_boundary_states(
            _attach_entry_states(
                split_series.where(_in_blocks(pending_blocks)), segment_states
            ),
            recurrences,
        )
        segment_states = _propagate_states(
            split_series,
            recurrences,
            union_all(
                segment_states.where(f"NOT {_in_blocks(pending_blocks)}"),
                boundary_states,
            ),
        )


def _in_blocks(block_ids: set[int]) -> str:
    return f"({BLOCK_COLUMN} IN ({', '.join(map(str, sorted(block_ids)))}))"
