"""Bars anchored to their first trade rather than aligned to the clock.

A trade opens a bar if none is open. The bar closes at the first event (trade or quote) for which the
whole seconds elapsed since that trade exceed the period. A closing trade also opens the next bar.
"""

from __future__ import annotations

import itertools
import json
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.times import MICROS_PER_SECOND
from tickframe.operators.bars import PRICE_COLUMNS, bar_merge_aggregates
from tickframe.operators.fold import Recurrence, fold, fold_from
from tickframe.operators.kernels import map_segments
from tickframe.operators.series import OrderedSeries, running_count, running_max
from tickframe.session import materialize

PERIOD_SECONDS = 10
BAR_COLUMNS = ("opened_at", "closed_at", *PRICE_COLUMNS, "volume", "trades")

_CLOCK_INPUTS = ("micros", "seq", "is_trade")


def build_partial_bars(
    events: OrderedSeries, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Return each event's contribution to a bar, keyed by ``open_seq``, the sequence number of the bar's first trade.

    Events have ``seq``, ``time``, ``price`` and ``size``; quotes have a null price. Python only finds the
    bar boundaries and ``merge_partial_bars`` does the aggregation, so a large bar can span many tasks.
    """
    duration_micros = (period + 1) * MICROS_PER_SECOND

    def step(state, micros, seq, is_trade):
        deadline, open_seq = state or (None, None)
        closed_bar_id = None
        if state and micros >= deadline:
            state, closed_bar_id = None, open_seq
        if not is_trade:
            return state, (None, closed_bar_id)
        if state:
            return state, (open_seq, None)
        return (micros + duration_micros, seq), (seq, closed_bar_id)

    inputs = events.derive(micros="unix_micros(time)", is_trade="price IS NOT NULL")
    recurrence = Recurrence(step, _CLOCK_INPUTS, "joins BIGINT, closes BIGINT")
    labelled = (
        fold_from(
            inputs, recurrence, _find_open_bars_at_boundaries(inputs, duration_micros)
        )
        if inputs.is_split
        else fold(inputs, recurrence)
    )
    bar_events = project(
        labelled.to_frame(),
        "*",
        "stack(2, joins, true, closes, false) AS (open_seq, is_inside)",
    )
    return derive(
        bar_events.where("open_seq IS NOT NULL"),
        place=f"IF(is_inside, {events.position}, NULL)",
        opened_at="time",
        closed_at="IF(is_inside, NULL, time)",
        close_seq="IF(is_inside, NULL, seq)",
        **{name: "IF(is_inside, price, NULL)" for name in PRICE_COLUMNS},
        volume="IF(is_inside, size, NULL)",
        trades="bigint(is_inside)",
    )


def merge_partial_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per bar; ``closed_at`` is null for open bars. The result can be merged again."""
    return aggregate(
        partial_bars,
        [*keys, "open_seq"],
        place="max(place)",
        opened_at="min_by(opened_at, place)",
        closed_at="max(closed_at)",
        close_seq="max(close_seq)",
        **bar_merge_aggregates("place"),
        trades="sum(trades)",
    )


def build_closed_bars(events: OrderedSeries, period: int = PERIOD_SECONDS) -> DataFrame:
    """Aggregate events into bars, excluding any that are still open."""
    return merge_partial_bars(build_partial_bars(events, period), events.keys).where(
        "closed_at IS NOT NULL"
    )


def build_numbered_bars(
    events: OrderedSeries, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Return the closed bars with a 1-based ``bar_no`` per key."""
    bars = events.regroup(build_closed_bars(events, period), events.keys, ["opened_at"])
    return bars.running(bar_no=running_count()).project(
        *events.keys, "bar_no", *BAR_COLUMNS
    )


def _find_open_bars_at_boundaries(
    events: OrderedSeries, duration_micros: int
) -> DataFrame:
    """Return the bar open at the start of each segment of a split series, as the recurrence's initial ``state``.

    In a continuously trading market, bar boundaries depend on the very first trade, so they cannot be
    inferred from recent rows. Instead, each segment builds a small transition table from every possible
    incoming deadline to the bar left open at its end. These tables are then applied in segment order.
    """

    def build_transition_table(batches: Iterator[pa.RecordBatch]):
        first_batch = next(batches)
        segment = [
            np.column_stack(batch.select(_CLOCK_INPUTS).columns)
            for batch in itertools.chain([first_batch], batches)
        ]
        close_times, end_states = _compute_segment_transitions(
            segment, duration_micros, first_batch["latest_deadline"][0].as_py()
        )
        yield first_batch.slice(0, 1), {
            "closings": [close_times],
            "outcomes": [end_states],
        }

    def apply_transition(state, close_times, end_states):
        index = bisect_left(close_times, state[0]) if state else 0
        return end_states[index] if index < len(close_times) else state, (
            json.dumps(state),
        )

    split_series = events.only_cut().keep(*_CLOCK_INPUTS)
    with_deadline = split_series.running(
        latest_deadline=running_max(
            f"IF(is_trade, micros + {duration_micros}, NULL)"
        ).before()
    )
    transitions = map_segments(
        with_deadline,
        build_transition_table,
        split_series.row_keys,
        "closings ARRAY<BIGINT>, outcomes ARRAY<ARRAY<BIGINT>>",
    )
    initial_states = fold(
        split_series.of_blocks(transitions),
        Recurrence(apply_transition, ["closings", "outcomes"], "state STRING"),
    )
    return materialize(initial_states.project(*split_series.row_keys, "state"))


def _compute_segment_transitions(
    segment: list[np.ndarray], duration_micros: int, latest_deadline: int | None
) -> tuple[list, list]:
    """Return ascending close times and, for each, the bar open at the segment's end if the incoming bar closes then.

    Only an event later than all preceding events can be the first to reach a deadline. A reverse scan keeps
    these on a monotonic stack, each with the end state reached by starting at that event with no open bar.
    """
    negated_times, end_states, end_state = array("q"), [], None
    for events in reversed(segment):
        for micros, seq, is_trade in events[::-1].tolist():
            if is_trade:
                num_candidates = bisect_right(
                    negated_times, -(micros + duration_micros)
                )
                end_state = (
                    end_states[num_candidates - 1]
                    if num_candidates
                    else (micros + duration_micros, seq)
                )
            while end_states and negated_times[-1] >= -micros:
                del negated_times[-1], end_states[-1]
            negated_times.append(-micros)
            end_states.append(end_state)
    times, end_states = -np.asarray(negated_times)[::-1], end_states[::-1]
    last_index = (
        0
        if latest_deadline is None
        else min(bisect_left(times, latest_deadline), len(times) - 1)
    )
    run_ends = [
        i
        for i in range(last_index + 1)
        if i == last_index or end_states[i] != end_states[i + 1]
    ]
    return times[run_ends].tolist(), [end_states[i] for i in run_ends]
