"""Backtests of trading rules on each symbol's bars: positions, fills, equity and performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import performance, signals
from tickframe.operators.bars import build_bar_series, resample
from tickframe.operators.series import OrderedSeries
from tickframe.session import materialize, resolve_output_folder
from tickframe.sources.reports import write_csv
from tickframe.sources.tables import read_table

CANDLE_RULES = tuple(signals.CANDLE_RULES)
LINE_RULES = ("sar", "supertrend")
COMPARED_RULES = (*CANDLE_RULES, *LINE_RULES)

_RULE_BAR_KEY = ("symbol", "rule", "start")


def reversal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend-following positions from the latest crossover of the close and a trailing stop line.

    Returns one row per bar and rule (``sar`` and ``supertrend``). A rule is never flat after its first crossover.
    """
    return _compute_positions(spark, data_dir, LINE_RULES).project(
        *_RULE_BAR_KEY, "signal AS crossover", "position"
    )


def adaptive_average_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend-following positions from the latest crossover of the adaptive averages ``mama`` and ``fama``.

    Returns one row per bar. The position is flat until the first crossover.
    """
    positions = _compute_positions(spark, data_dir, ["mama"])
    return positions.project(
        "symbol", "start", "mama", "fama", "signal AS crossover", "position"
    )


def candle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positions for the baseline rules, which trade on each reversal in candle direction.

    Returns one row per bar and rule: long/short, long-only and short-only.
    """
    return _compute_positions(spark, data_dir, CANDLE_RULES).project(
        *_RULE_BAR_KEY, "signal", "position"
    )


def signal_changes(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = COMPARED_RULES
) -> DataFrame:
    """Return the bars where a rule's signal changes, since only these require notifying a trader.

    Each row has the new label (``buy``, ``sell`` or ``flat``) and the previous label.
    """
    return signals.detect_signal_changes(_compute_positions(spark, data_dir, rules))


def two_timeframe_positions(
    spark: SparkSession, data_dir: str, ema_period: int = 21
) -> DataFrame:
    """Run the desk's main strategy, with entry signals from hourly bars and exit signals from 15-minute bars.

    Returns one row per 15-minute bar, with both signals and the resulting position. Only closed bars are used.
    """
    positions = signals.compute_two_timeframe_positions(
        _read_bars(spark, data_dir), [ema_period]
    )
    return positions.project(
        "symbol", "start", "entry_signal", "exit_signal", "position"
    )


def position_fills(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = CANDLE_RULES
) -> DataFrame:
    """Simulate the order fills for each rule.

    Returns one row per single-unit leg. Signals are only known at a bar's close, so orders fill at the next open.
    """
    return performance.fills(_compute_positions(spark, data_dir, rules))


def round_trip_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[str] = CANDLE_RULES,
) -> DataFrame:
    """Build a log of per-trade profit and loss for each rule.

    Returns one row per closed trade, with both legs and the resulting account state. Also writes the log
    to ``trades`` as CSV, partitioned by rule.
    """
    trade_log_df = materialize(
        performance.build_trade_log(_compute_positions(spark, data_dir, rules))
    )
    write_csv(
        trade_log_df,
        f"{resolve_output_folder(spark, output)}/trades",
        folder_per=["rule"],
    )
    return trade_log_df


def equity_curve(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = CANDLE_RULES
) -> DataFrame:
    """Compute the equity curve and drawdown for each rule.

    Returns one row per bar and rule, with the account value at the close and the drawdown in percent.
    """
    curve = performance.compute_equity_curve(_compute_positions(spark, data_dir, rules))
    return curve.project(
        *_RULE_BAR_KEY, "holding", "cash", "value", "drawdown", "max_drawdown"
    )


def strategy_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[str] = COMPARED_RULES,
) -> DataFrame:
    """Rank the rules for each symbol by profit net of commission.

    Returns one row per symbol and rule. Also writes the table to ``results`` as CSV, in descending order
    of net profit.
    """
    return _write_performance_report(
        _compute_positions(spark, data_dir, rules), resolve_output_folder(spark, output)
    )


def timeframe_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[str] = (*COMPARED_RULES, "mama"),
    widths: Sequence[int] = signals.STRATEGY_MINUTES,
) -> DataFrame:
    """Backtest each rule on every bar interval to find its best timeframe, and write the results as CSV."""
    resampled_df = materialize(resample(_read_bars(spark, data_dir), widths))
    bars = OrderedSeries.of(resampled_df, ["symbol", "minutes"], ["start"])
    return _write_performance_report(
        signals.compute_rule_positions(bars, rules),
        resolve_output_folder(spark, output),
    )


def ema_period_grid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[int] = (19, 20, 21),
) -> DataFrame:
    """Measure the sensitivity of the two-timeframe strategy to its exit EMA period.

    Returns one row per symbol and period, ranked within each symbol. Also writes the table to ``results``
    as CSV, in descending order of net profit.
    """
    return _write_performance_report(
        signals.compute_two_timeframe_positions(_read_bars(spark, data_dir), periods),
        resolve_output_folder(spark, output),
    )


def _read_bars(spark: SparkSession, data_dir: str) -> OrderedSeries:
    return build_bar_series(read_table(spark, data_dir, "minute_bars"))


def _compute_positions(
    spark: SparkSession, data_dir: str, rules: Sequence[str]
) -> OrderedSeries:
    return signals.compute_rule_positions(_read_bars(spark, data_dir), rules)


def _write_performance_report(positions: OrderedSeries, folder: str) -> DataFrame:
    results_df = materialize(performance.results(positions))
    write_csv(
        results_df.orderBy("net_profit_percent", ascending=False), f"{folder}/results"
    )
    return results_df
