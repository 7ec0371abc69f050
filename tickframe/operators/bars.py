"""Clock-aligned and count-based OHLCV bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, latest_per_key, project
from tickframe.functions.numbers import known, or_zero
from tickframe.functions.times import floor_time, add_seconds
from tickframe.operators.series import OrderedSeries
from tickframe.operators.timeseries import fill_gaps

PRICE_COLUMNS = ("open", "high", "low", "close")


def filter_complete_bars(minute_bars: DataFrame) -> DataFrame:
    """Keep vendor rows that have all four OHLC prices, including revisions. Missing volume defaults to 0."""
    complete_bars = minute_bars.where(
        " AND ".join(f"{known(name)} IS NOT NULL" for name in PRICE_COLUMNS)
    )
    return project(
        complete_bars,
        "seq",
        "symbol",
        "timestamp_millis(time) AS start",
        *PRICE_COLUMNS,
        volume=or_zero("volume"),
    )


def get_latest_revisions(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and minute, keeping the last to arrive."""
    return latest_per_key(bars, ["symbol", "start"], ["seq"]).drop("seq")


def build_bar_series(minute_bars: DataFrame) -> OrderedSeries:
    """Build a time-ordered series of one-minute bars per symbol, without filling gaps."""
    return OrderedSeries.of(
        filter_complete_bars(minute_bars), ["symbol"], ["start"], revised_by="seq"
    ).drop("seq")


def forward_fill_minutes(bars: OrderedSeries, repeat_volume: bool = False) -> DataFrame:
    """Forward-fill missing minutes between the first and last bar, and add each minute's return as ``pct_change``.

    Missing minutes are flagged as ``filled`` and get the previous prices with zero volume, preserving total volume.
    With ``repeat_volume``, the entire previous bar is repeated, as in a plain forward fill.
    """
    return derive(
        fill_gaps(bars, 60, [*PRICE_COLUMNS, "volume"]),
        volume="volume" if repeat_volume else "IF(filled, 0, volume)",
        pct_change="try_divide(close, before.close) - 1",
        is_first="before IS NULL",
    ).drop("before")


def bar_merge_aggregates(order: str) -> dict[str, str]:
    """Return the aggregate expressions that merge several bars, ordered by ``order``, into one."""
    return {
        "open": f"min_by(open, {order})",
        "high": "max(high)",
        "low": "min(low)",
        "close": f"max_by(close, {order})",
        "volume": "sum(volume)",
    }


def roll_up(
    bars: DataFrame, timeframes: Sequence[int], /, **measures: str
) -> DataFrame:
    """Aggregate bars into clock-aligned windows for each timeframe in ``minutes``, with any additional ``measures``."""
    exploded = derive(
        bars,
        part_start="start",
        minutes=f"explode(array({', '.join(map(str, timeframes))}))",
    )
    windows = derive(exploded, start=floor_time("part_start", "minutes * 60"))
    return aggregate(
        windows,
        ["symbol", "minutes", "start"],
        **bar_merge_aggregates("part_start"),
        **measures,
    )


def resample(
    bars: OrderedSeries, timeframes: Sequence[int], repeat_volume: bool = False
) -> DataFrame:
    """Resample to gap-free bars for each timeframe. Each symbol's first bar is dropped because it is usually partial."""
    resampled = roll_up(
        forward_fill_minutes(bars, repeat_volume),
        timeframes,
        is_first="bool_or(is_first)",
    )
    return resampled.where("NOT is_first").drop("is_first")


def align_timeframes(
    fast: DataFrame, fast_minutes: int, slow: DataFrame, slow_minutes: int
) -> DataFrame:
    """Add a ``slow`` struct to each fast bar, holding the latest slow bar that ends no later than the fast bar.

    Both inputs come from ``resample`` and have no gaps, so the slow bar's start can be computed and used in
    an equi-join. The join key includes the timestamp, which avoids skew from symbols with long histories.
    """
    latest_end = floor_time(add_seconds("start", fast_minutes * 60), slow_minutes * 60)
    keyed_fast = derive(fast, _slow_start=add_seconds(latest_end, -slow_minutes * 60))
    keyed_slow = project(slow, "symbol", _slow_start="start", slow="struct(*)")
    return keyed_fast.join(keyed_slow, ["symbol", "_slow_start"], "left").drop(
        "_slow_start"
    )


def roll_up_by_count(candles: DataFrame, group_size: int) -> DataFrame:
    """Merge every ``group_size`` candles per symbol using the 1-based ``bin_no``, dropping incomplete groups."""
    groups = aggregate(
        derive(
            candles,
            candle_no=f"(bin_no - 1) DIV {group_size} + 1",
            volume="ifnull(volume, 0)",
        ),
        ["symbol", "candle_no"],
        end_time="max_by(end_time, bin_no)",
        **bar_merge_aggregates("bin_no"),
        vwap="try_divide(sum(vwap * volume), sum(IF(vwap IS NOT NULL, volume, NULL)))",
        bins="count(*)",
    )
    return groups.where(f"bins = {group_size}").drop("bins")
