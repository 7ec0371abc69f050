"""Trading rules. Each adds its target ``position`` (1, 0 or -1) after every bar.

Rules and parameter values become additional series keys, so any number of them can be evaluated
in a single scan of the bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tickframe.frames import project
from tickframe.functions.codes import sign_label
from tickframe.operators import indicators
from tickframe.operators.bars import PRICE_COLUMNS, align_timeframes, resample
from tickframe.operators.fold import Recurrence, fold
from tickframe.operators.indicators import step_previous_crossover
from tickframe.operators.series import OrderedSeries, previous_row, running_last
from tickframe.session import materialize

FAST_MINUTES, SLOW_MINUTES = 15, 60
STRATEGY_MINUTES = (5, FAST_MINUTES, SLOW_MINUTES)

# SQL templates that map a signal to each candle rule's target position.
CANDLE_RULES = {
    "candle_both": "{}",
    "candle_long": "greatest({}, 0)",
    "candle_short": "least({}, 0)",
}

# (indicator, line, reference line) per reversal rule. A rule goes long when the line crosses above the reference.
REVERSAL_RULES = {
    "sar": (indicators.parabolic_sar(), "close", "sar"),
    "supertrend": (
        indicators.supertrend(period=1, multiplier=1),
        "close",
        "super_trend",
    ),
    "mama": (indicators.mesa_averages(), "mama", "fama"),
}

# Indicators used by the two-timeframe strategy.
_SMOOTHING = indicators.heikin_ashi()
_ENTRY_LINE = indicators.parabolic_sar()
_EXIT_LINE = indicators.ema("ema_period")

_CANDLE_SIGNAL = "CASE WHEN close < open AND was_up THEN -1 WHEN close > open AND NOT was_up THEN 1 ELSE 0 END"


def compute_rule_positions(bars: OrderedSeries, rules: Sequence[str]) -> OrderedSeries:
    """Apply candle and reversal rules, adding the key ``rule`` and each bar's ``signal`` and ``position``.

    A candle rule signals a sell on a down bar after an up bar, and a buy on an up bar after a down or flat
    bar. A reversal rule signals the direction of each crossover and always holds a position after the
    first one. Bars without a signal keep the previous position.
    """
    if unknown := set(rules) - CANDLE_RULES.keys() - REVERSAL_RULES.keys():
        raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")
    reversal_rules = {
        rule: REVERSAL_RULES[rule] for rule in rules if rule in REVERSAL_RULES
    }
    series = bars.keep(*PRICE_COLUMNS)
    if reversal_rules:
        series = fold(
            series, *(indicator for indicator, _, _ in reversal_rules.values())
        )
    side_exprs = {
        rule: indicators.line_side_expr(line, ref)
        for rule, (_, line, ref) in reversal_rules.items()
    }
    crossover_exprs = {
        rule: indicators.crossover_expr(side, f"{rule}_side")
        for rule, side in side_exprs.items()
    }
    # Keep the rules in separate columns for as long as possible so that they share window passes.
    signals = series.running(
        was_up=running_last("close > open").before(),
        **{
            f"{rule}_side": running_last(side).before()
            for rule, side in side_exprs.items()
        },
    ).derive(
        **{
            f"{rule}_signal": crossover_exprs.get(rule, _CANDLE_SIGNAL)
            for rule in rules
        }
    )
    target_exprs = {
        rule: CANDLE_RULES.get(rule, "{}").format(f"{rule}_signal") for rule in rules
    }
    positions = signals.running(
        **{
            f"{rule}_position": running_last(
                f"IF({rule}_signal != 0, {target_exprs[rule]}, NULL)"
            )
            for rule in rules
        }
    )
    return positions.branch("rule", list(target_exprs)).derive(
        signal=_case_by_rule(rules, "signal"),
        position=f"ifnull({_case_by_rule(rules, 'position')}, 0)",
    )


def detect_signal_changes(positions: OrderedSeries) -> DataFrame:
    """Return the first bar of each series and every bar where the position changes, labelled buy, sell or flat."""
    changes = positions.running(before=previous_row("position")).where(
        "NOT position <=> before.position"
    )
    return changes.project(
        *positions.keys,
        "start",
        label=sign_label("position"),
        previous_label=sign_label("before.position"),
    )


def build_smoothed_bars(
    bars: OrderedSeries, timeframes: Sequence[int] = (FAST_MINUTES, SLOW_MINUTES)
) -> OrderedSeries:
    """Build the strategies' input: gap-free bars for each timeframe, smoothed by three Heikin-Ashi passes."""
    return fold(_resample_to_series(bars, timeframes), _SMOOTHING)


def compute_two_timeframe_positions(
    bars: OrderedSeries, ema_periods: Sequence[int] = (21,)
) -> OrderedSeries:
    """Run the main strategy on smoothed 15-minute bars, once per ``ema_period``.

    When flat, it enters in the direction of a crossover between the close and the parabolic SAR on the previous
    hourly bar. It exits when the EMA crossed the close against the position on the previous bar.
    """
    entry_recurrence = Recurrence(
        _smooth_and_signal,
        ["minutes", *PRICE_COLUMNS],
        f"{_SMOOTHING.outputs}, entry_signal INT",
    )
    smoothed_df = materialize(
        fold(
            _resample_to_series(bars, (FAST_MINUTES, SLOW_MINUTES)), entry_recurrence
        ).to_frame()
    )
    fast_df, slow_df = (
        smoothed_df.where(f"minutes = {timeframe}")
        for timeframe in (FAST_MINUTES, SLOW_MINUTES)
    )
    aligned_df = align_timeframes(
        fast_df,
        FAST_MINUTES,
        slow_df.select("symbol", "start", "entry_signal"),
        SLOW_MINUTES,
    )
    signals_df = project(
        aligned_df,
        "symbol",
        "start",
        "open",
        "close",
        entry_signal="ifnull(slow.entry_signal, 0)",
    )
    # Add the period as a key before partitioning, so a parameter grid on a single symbol still uses all cores.
    grid_df = materialize(signals_df).withColumn(
        "ema_period", explode(lit(list(ema_periods)))
    )
    position_recurrence = Recurrence(
        _update_position,
        ["close", "ema_period", "entry_signal"],
        "exit_signal INT, position INT",
    )
    return fold(
        OrderedSeries.of(grid_df, ["symbol", "ema_period"], ["start"]),
        position_recurrence,
    )


def _resample_to_series(
    bars: OrderedSeries, timeframes: Sequence[int]
) -> OrderedSeries:
    return OrderedSeries.of(
        materialize(resample(bars, timeframes).drop("volume")),
        ["symbol", "minutes"],
        ["start"],
    )


def _smooth_and_signal(
    state: Sequence | None, minutes: int, *prices: float
) -> tuple[tuple, tuple]:
    smoothing_state, sar_state, crossover_state = state or (None, None, None)
    smoothing_state, (open_, high, low, close) = _SMOOTHING.step(
        smoothing_state, *prices
    )
    entry_signal = None
    if minutes == SLOW_MINUTES:
        sar_state, sar_output = _ENTRY_LINE.step(sar_state, high, low)
        crossover_state, entry_signal = step_previous_crossover(
            crossover_state, close, sar_output and sar_output[0]
        )
    return (smoothing_state, sar_state, crossover_state), (
        open_,
        high,
        low,
        close,
        entry_signal,
    )


def _update_position(
    state: Sequence | None, close: float, ema_period: int, entry_signal: int
) -> tuple[tuple, tuple]:
    ema_state, crossover_state, position = state or (None, None, 0)
    ema_state, (ema,) = _EXIT_LINE.step(ema_state, close, ema_period)
    crossover_state, exit_signal = step_previous_crossover(crossover_state, ema, close)
    if not position:
        position = entry_signal
    elif exit_signal == position:
        position = 0
    return (ema_state, crossover_state, position), (exit_signal, position)


def _case_by_rule(rules: Sequence[str], suffix: str) -> str:
    branches = " ".join(f"WHEN '{rule}' THEN {rule}_{suffix}" for rule in rules)
    return f"CASE rule {branches} END"
