"""Extension points for user-defined stateful logic over ordered series.

Subclass ``Strategy``, ``Indicator`` or ``Analyzer``. Each series gets its own copy of the instance
you pass in. The instance's attributes are its state and must round-trip through JSON. Logic that depends
only on recent history, as most signals do, runs in parallel across the blocks of a long series.
"""

from __future__ import annotations

import copy
import json
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.frames import project
from tickframe.operators.anchored_bars import PERIOD_SECONDS, build_closed_bars
from tickframe.operators.fold import Recurrence, fold
from tickframe.operators.kernels import map_segments, iter_row_tuples
from tickframe.operators.ladders import replay_tops
from tickframe.operators.series import OrderedSeries
from tickframe.session import materialize
from tickframe.sources.feed import IS_TIMESTAMPED_KIND
from tickframe.sources.tables import MARKET_KEY

# A hook's return value: a mapping of metric names to values, or None.
Report = Mapping[str, float] | None

_REPORTS_TYPE = "ARRAY<STRUCT<metric STRING, value DOUBLE>>"


class Strategy:
    """Handles the events of one market. Override any hook; the metrics it returns are added to the output.

    Each event has ``kind``, the resulting best prices and sizes, and ``spread``. Trades also have
    ``price``, ``size`` and ``side``.
    """

    def on_book_snapshot(self, event) -> Report:
        """Called when a snapshot replaces the order book."""

    def on_rollover(self, bar: dict) -> Report:
        """Called when a trade-anchored bar closes; it has ``open``, ``high``, ``low``, ``close`` and ``volume``."""

    def on_match(self, event) -> Report:
        """Called for each trade."""

    def on_spread_update(self, event) -> Report:
        """Called when the spread changes."""

    def on_bbo_update(self, event) -> Report:
        """Called when a best price or size changes but the spread does not."""

    def on_l2_update(self, event) -> Report:
        """Called for every message except snapshots."""


class Indicator:
    """Computes named metrics for each bar of one series."""

    def next(self, bar) -> Report:
        raise NotImplementedError


class Analyzer:
    """Aggregates a whole series. Segments are aggregated independently, then merged in order."""

    def update(self, bar) -> None:
        raise NotImplementedError

    def merge(self, other: Analyzer) -> None:
        """Merge in ``other``, the partial aggregate of the segment that follows this one."""
        raise NotImplementedError

    def result(self) -> Report:
        raise NotImplementedError


def build_market_events(
    messages: DataFrame, period: int = PERIOD_SECONDS
) -> OrderedSeries:
    """Build strategy events by enriching decoded feed messages with the top of book and any bar they close."""
    trade_columns = ("price", "size", "side")
    events = materialize(
        project(
            messages.where(IS_TIMESTAMPED_KIND),
            "seq",
            *MARKET_KEY,
            "time",
            "kind",
            "bids",
            "asks",
            *trade_columns,
        )
    )
    series = OrderedSeries.of(events, MARKET_KEY, ["seq"])
    bars = build_closed_bars(
        series.where("kind != 'snapshot'").keep("time", *trade_columns), period
    )
    closed_bars = project(
        bars,
        *MARKET_KEY,
        seq="close_seq",
        closed_bar="struct(open, high, low, close, volume, trades)",
    )
    enriched = series.with_rows(
        series.rows.join(materialize(closed_bars), [*MARKET_KEY, "seq"], "left")
    )
    return replay_tops(enriched).reusable()


def run_strategy(events: OrderedSeries, strategy: Strategy) -> DataFrame:
    """Run a strategy on the output of ``build_market_events``, returning one row per event and reported ``metric``."""

    def dispatch(strategy: Strategy, event) -> Iterable[Report]:
        if event.kind == "snapshot":
            return [strategy.on_book_snapshot(event)]
        return [
            strategy.on_rollover(event.closed_bar) if event.closed_bar else None,
            strategy.on_match(event) if event.kind == "trade" else None,
            (
                strategy.on_spread_update(event)
                if event.update_kind == "spread_update"
                else None
            ),
            (
                strategy.on_bbo_update(event)
                if event.update_kind == "bbo_update"
                else None
            ),
            strategy.on_l2_update(event),
        ]

    return _run_per_row(events, strategy, dispatch)


def run_indicator(bars: OrderedSeries, indicator: Indicator) -> DataFrame:
    """Run an indicator, returning one row per bar and reported ``metric``."""
    return _run_per_row(bars, indicator, lambda indicator, bar: [indicator.next(bar)])


def run_analyzer(bars: OrderedSeries, analyzer: Analyzer) -> DataFrame:
    """Run an analyzer, returning one row per series and reported ``metric``."""
    row_type = _make_row_type(bars)

    def aggregate_segment(batches: Iterator[pa.RecordBatch]):
        segment_analyzer = copy.deepcopy(analyzer)
        for batch in batches:
            for values in iter_row_tuples(batch, row_type._fields):
                segment_analyzer.update(row_type(*values))
        yield batch.slice(0, 1), {"state": [json.dumps(vars(segment_analyzer))]}

    def merge_partials(batches: Iterator[pa.RecordBatch]):
        state_batches = list(batches)
        states = (
            json.loads(state)
            for batch in state_batches
            for state in batch["state"].to_pylist()
        )
        merged = _restore_state(analyzer, next(states))
        for state in states:
            merged.merge(_restore_state(analyzer, state))
        yield state_batches[0].slice(0, 1), {
            "reports": [_flatten_reports([merged.result()])]
        }

    partials = map_segments(bars, aggregate_segment, bars.block_keys, "state STRING")
    results = map_segments(
        bars.of_blocks(partials), merge_partials, bars.keys, f"reports {_REPORTS_TYPE}"
    )
    return project(results, *bars.keys, "inline(reports)")


def _run_per_row(
    series: OrderedSeries, prototype: object, dispatch: Callable[..., Iterable[Report]]
) -> DataFrame:
    row_type = _make_row_type(series)
    instance = copy.copy(prototype)

    def step(state: dict | None, *values):
        instance.__dict__ = copy.deepcopy(vars(prototype)) if state is None else state
        return vars(instance), (
            _flatten_reports(dispatch(instance, row_type(*values))),
        )

    return fold(
        series, Recurrence(step, row_type._fields, f"reports {_REPORTS_TYPE}")
    ).project(*row_type._fields, "inline(reports)")


def _make_row_type(series: OrderedSeries) -> type:
    return namedtuple("Row", series.to_frame().columns)


def _restore_state(prototype: Analyzer, state: dict) -> Analyzer:
    restored = copy.copy(prototype)
    restored.__dict__ = state
    return restored


def _flatten_reports(reports: Iterable[Report]) -> list[tuple[str, float]]:
    return [
        (metric, float(value))
        for report in reports
        if report
        for metric, value in report.items()
    ]
