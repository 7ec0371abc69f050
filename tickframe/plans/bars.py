"""Batch jobs for historical bars: loading, gap filling, resampling and technical indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import project, union_all
from tickframe.locations import Location
from tickframe.operators import indicators
from tickframe.operators.bars import (
    PRICE_COLUMNS,
    align_timeframes,
    build_bar_series,
    forward_fill_minutes,
    resample,
)
from tickframe.operators.fold import fold
from tickframe.operators.series import OrderedSeries
from tickframe.operators.signals import (
    FAST_MINUTES,
    SLOW_MINUTES,
    STRATEGY_MINUTES,
    build_smoothed_bars,
)
from tickframe.session import materialize
from tickframe.sources.tables import read_table
from tickframe.sources.vendor_csv import BAR_LAYOUTS, read_bar_csv

_BAR_KEY = ("symbol", "start")


def load_bar_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Load one-minute bars from CSV files, organized in folders by layout and symbol, into one typed DataFrame."""
    layouts = [
        name for name in BAR_LAYOUTS if name in Location(spark, csv_folder).children()
    ]
    if not layouts:
        raise FileNotFoundError(
            f"{csv_folder} has no folder named {' or '.join(BAR_LAYOUTS)}"
        )
    return union_all(
        *(read_bar_csv(spark, f"{csv_folder}/{layout}", layout) for layout in layouts)
    )


def bar_gap_fill(
    spark: SparkSession, data_dir: str, repeat_volume: bool = False
) -> DataFrame:
    """Forward-fill missing minutes between each symbol's first and last bar, and compute per-minute returns.

    Vendors omit minutes without trades, which would distort row-based windows. Inserted rows are flagged as
    ``filled`` and carry the previous prices forward.
    """
    filled_bars = forward_fill_minutes(_read_bars(spark, data_dir), repeat_volume)
    return project(
        filled_bars, *_BAR_KEY, *PRICE_COLUMNS, "volume", "filled", "pct_change"
    )


def bar_resample(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = STRATEGY_MINUTES,
    repeat_volume: bool = False,
) -> DataFrame:
    """Resample one-minute bars into longer, gap-free bars for backtesting; ``minutes`` identifies the timeframe.

    Each symbol's first bar per timeframe is dropped, since history rarely starts on a bar boundary.
    """
    return resample(_read_bars(spark, data_dir), widths, repeat_volume)


def timeframe_alignment(
    spark: SparkSession,
    data_dir: str,
    fast_minutes: int = FAST_MINUTES,
    slow_minutes: int = SLOW_MINUTES,
) -> DataFrame:
    """Match each fast bar to the latest slow bar that was complete when the fast bar closed.

    Bars are keyed by start time, so joining on that timestamp would introduce look-ahead bias.
    """
    resampled = materialize(
        bar_resample(spark, data_dir, sorted({fast_minutes, slow_minutes}))
    )
    fast_bars, slow_bars = (
        resampled.where(f"minutes = {width}") for width in (fast_minutes, slow_minutes)
    )
    aligned = align_timeframes(fast_bars, fast_minutes, slow_bars, slow_minutes)
    return project(
        aligned,
        *_BAR_KEY,
        "close",
        **{f"slow_{name}": f"slow.{name}" for name in ("start", *PRICE_COLUMNS)},
    )


def heikin_ashi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the 15- and 60-minute bars by applying Heikin-Ashi three times.

    These bars are the input to the two-timeframe strategy.
    """
    return build_smoothed_bars(_read_bars(spark, data_dir)).project(
        "symbol", "minutes", "start", *PRICE_COLUMNS
    )


def ema_crossovers(spark: SparkSession, data_dir: str, period: int = 21) -> DataFrame:
    """Compute the exponential moving average (EMA) of each symbol's close and flag crossovers.

    Returns one row per bar. ``crossover`` is 1 where the EMA crosses above the close and -1 where it crosses
    below, which strategies treat as the end of a trend.
    """
    with_ema = fold(_read_bars(spark, data_dir).keep("close"), indicators.ema(period))
    return indicators.crossover(with_ema, "ema", "close").project(
        *_BAR_KEY, "close", "ema", "crossover"
    )


def parabolic_sar(
    spark: SparkSession, data_dir: str, acceleration: float = 0.02, cap: float = 0.2
) -> DataFrame:
    """Compute Wilder's Parabolic SAR (stop and reverse) for each symbol.

    Returns one row per bar, with the trailing stop in ``sar`` and the trend direction in ``trend``.
    """
    bars = _read_bars(spark, data_dir).keep("high", "low")
    return fold(bars, indicators.parabolic_sar(acceleration, cap)).project(
        *_BAR_KEY, "sar", "trend"
    )


def supertrend_bands(
    spark: SparkSession, data_dir: str, period: int = 7, multiplier: float = 3.0
) -> DataFrame:
    """Compute each symbol's average true range (ATR) and the Supertrend bands derived from it.

    Returns one row per bar. The ``basic`` bands move with every bar, while the ``final`` bands only tighten until
    a close breaks through them.
    """
    with_bands = fold(
        _read_bars(spark, data_dir).keep("high", "low", "close"),
        indicators.supertrend(period, multiplier),
    )
    return with_bands.project(
        *_BAR_KEY,
        "true_range",
        "atr",
        "basic_upper",
        "basic_lower",
        "final_upper",
        "final_lower",
    )


def supertrend(
    spark: SparkSession, data_dir: str, period: int = 1, multiplier: float = 1.0
) -> DataFrame:
    """Compute the Supertrend line, which is below the price in an uptrend and above it in a downtrend.

    Returns one row per bar. The defaults give the tight bands used by the ``supertrend`` trading rule.
    """
    with_bands = fold(
        _read_bars(spark, data_dir).keep("high", "low", "close"),
        indicators.supertrend(period, multiplier),
    )
    return with_bands.project(*_BAR_KEY, "close", "super_trend")


def adaptive_averages(
    spark: SparkSession,
    data_dir: str,
    fast_limit: float = 0.5,
    slow_limit: float = 0.05,
) -> DataFrame:
    """Compute Ehlers' MESA adaptive moving averages over each symbol's bar midpoints.

    Returns one row per bar. ``mama`` is the faster average and ``fama`` the slower; both are null during warm-up.
    """
    with_averages = fold(
        _read_bars(spark, data_dir).keep("high", "low"),
        indicators.mesa_averages(fast_limit, slow_limit),
    )
    return with_averages.project(
        *_BAR_KEY, "(high + low) / 2 AS midpoint", "mama", "fama"
    )


def _read_bars(spark: SparkSession, data_dir: str) -> OrderedSeries:
    return build_bar_series(read_table(spark, data_dir, "minute_bars"))
