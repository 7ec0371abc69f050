"""Technical indicators implemented as recurrences over bars. ``fold`` evaluates any number of them in one pass.

They follow Wilder, "New Concepts in Technical Trading Systems" (1978), Ehlers, "MESA Adaptive Moving
Averages" (2001), and Valcu, "Using the Heikin-Ashi Technique" (2004). No value depends on a later bar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from tickframe.operators.bars import PRICE_COLUMNS
from tickframe.operators.fold import Recurrence
from tickframe.operators.series import OrderedSeries, running_last

# Prices within this tolerance are treated as equal, so floating-point error never triggers a crossover.
TOLERANCE = 1e-9

SUPERTREND_COLUMNS = (
    "true_range",
    "atr",
    "basic_upper",
    "basic_lower",
    "final_upper",
    "final_lower",
    "super_trend",
)

# Ehlers' Hilbert transform coefficients, the cycle period bounds, and the filter warm-up length in bars.
_HILBERT_OUTER, _HILBERT_INNER = 0.0962, 0.5769
_SHORTEST_CYCLE, _LONGEST_CYCLE = 6.0, 50.0
_MESA_WARM_UP = 32

# Relative magnitudes below this are floating-point rounding error and are treated as zero.
_EPSILON = 1e-12


def line_side_expr(line: str, other: str) -> str:
    """Return SQL that is 1 if ``line`` is above ``other``, -1 if below, and null if equal or either is null."""
    return f"IF(abs({line} - {other}) > {TOLERANCE}, int(sign({line} - {other})), NULL)"


def crossover_expr(side: str, prev_side: str) -> str:
    """Return SQL that is ``side`` (see ``line_side_expr``) if it is the opposite of ``prev_side``, else 0."""
    return f"IF({side} = -{prev_side}, -{prev_side}, 0)"


def crossover(series: OrderedSeries, line: str, other: str) -> OrderedSeries:
    """Add ``crossover``: 1 where ``line`` crosses above ``other``, -1 where below, else 0. Touching does not count."""
    side = line_side_expr(line, other)
    with_prev_side = series.running(_side_before=running_last(side).before())
    return with_prev_side.derive(crossover=crossover_expr(side, "_side_before")).drop(
        "_side_before"
    )


def step_previous_crossover(
    state: Sequence[int] | None, line: float | None, other: float | None
) -> tuple[tuple, int]:
    """Return the updated state and the previous bar's ``crossover``, for use inside recurrences."""
    prev_side, prev_crossover = state or (0, 0)
    diff = 0 if line is None or other is None else line - other
    side = (diff > TOLERANCE) - (diff < -TOLERANCE)
    return (side or prev_side, side if side == -prev_side else 0), prev_crossover


def heikin_ashi(passes: int = 3) -> Recurrence:
    """Build a recurrence that replaces the OHLC prices by applying Heikin-Ashi smoothing ``passes`` times."""

    def step(opens, open_price, high, low, close):
        next_opens = []
        for index in range(passes):
            mean = (open_price + high + low + close) / 4
            open_price = opens[index] if opens else (open_price + close) / 2
            close = mean
            high = max(high, open_price, close)
            low = min(low, open_price, close)
            next_opens.append((open_price + close) / 2)
        return next_opens, (open_price, high, low, close)

    return Recurrence(
        step, PRICE_COLUMNS, ", ".join(f"{name} DOUBLE" for name in PRICE_COLUMNS)
    )


def ema(period: int | str = 21) -> Recurrence:
    """Build a recurrence that adds ``ema``, the exponential moving average of the close.

    The average is seeded with the mean of the first ``period`` closes. ``period`` may name a key column,
    which allows a parameter sweep in one pass.
    """

    def step(state, close, length=period):
        count, value = state or (0, 0.0)
        if count == length:
            value += 2 / (length + 1) * (close - value)
        else:
            count, value = _accumulate_seed_mean(count, value + close, length)
        return (count, value), (value if count == length else None,)

    return Recurrence(
        step, ["close", period] if isinstance(period, str) else ["close"], "ema DOUBLE"
    )


def parabolic_sar(
    acceleration: float = 0.02, max_acceleration: float = 0.2
) -> Recurrence:
    """Build a recurrence that adds the stop-and-reverse line ``sar`` and its ``trend`` (1 for long, -1 for short).

    A short trend is equivalent to a long trend on negated prices, so the state is stored multiplied by the trend.
    """

    def orient_to_trend(trend, high, low):
        return (high, low) if trend > 0 else (-low, -high)

    def step(state, high, low):
        if state is None:
            return (high, low, None), None
        prev_high, prev_low, sar_state = state
        if sar_state is None:
            down_move = prev_low - low
            trend = (
                -1
                if down_move > TOLERANCE and down_move - (high - prev_high) > TOLERANCE
                else 1
            )
            sar_state = (
                trend,
                orient_to_trend(trend, prev_high, prev_low)[1],
                orient_to_trend(trend, high, low)[0],
                acceleration,
            )
            prev_high, prev_low = high, low
        trend, stop, extreme, factor = sar_state
        best, worst = orient_to_trend(trend, high, low)
        recent_best, recent_worst = orient_to_trend(
            trend, max(high, prev_high), min(low, prev_low)
        )
        if worst - stop <= TOLERANCE:
            trend = -trend
            stop = -max(extreme, recent_best)
            extreme = -worst
            factor = acceleration
            recent_worst = -recent_best
        elif best - extreme > TOLERANCE:
            extreme = best
            factor = min(factor + acceleration, max_acceleration)
        next_stop = min(stop + factor * (extreme - stop), recent_worst)
        return (high, low, (trend, next_stop, extreme, factor)), (trend * stop, trend)

    return Recurrence(step, ["high", "low"], "sar DOUBLE, trend INT")


def supertrend(period: int = 7, multiplier: float = 3.0) -> Recurrence:
    """Build a recurrence that adds ``true_range``, Wilder's ``atr``, the basic and final bands, and ``super_trend``.

    A final band can only tighten until a close breaks through it. The ``super_trend`` line starts on the
    upper band and switches bands when the close crosses the active one.
    """

    def step(state, high, low, close):
        if state is None:
            return (close, 0, 0.0, None), None
        prev_close, count, atr, bands = state
        true_range = max(high, prev_close) - min(low, prev_close)
        if count == period:
            atr = (atr * (period - 1) + true_range) / period
        else:
            count, atr = _accumulate_seed_mean(count, atr + true_range, period)
        if count < period:
            return (close, count, atr, None), (
                true_range,
                *[None] * (len(SUPERTREND_COLUMNS) - 1),
            )
        midpoint, is_uptrend = (high + low) / 2, False
        upper, lower = basic_bands = (
            midpoint + multiplier * atr,
            midpoint - multiplier * atr,
        )
        if bands:
            prev_upper, prev_lower, prev_line = bands
            if prev_upper - upper <= TOLERANCE and prev_close - prev_upper <= TOLERANCE:
                upper = prev_upper
            if lower - prev_lower <= TOLERANCE and prev_lower - prev_close <= TOLERANCE:
                lower = prev_lower
            was_uptrend = abs(prev_line - prev_lower) <= TOLERANCE
            is_uptrend = (
                lower - close <= TOLERANCE if was_uptrend else close - upper > TOLERANCE
            )
        bands = upper, lower, lower if is_uptrend else upper
        return (close, count, atr, bands), (true_range, atr, *basic_bands, *bands)

    return Recurrence(
        step,
        ["high", "low", "close"],
        ", ".join(f"{name} DOUBLE" for name in SUPERTREND_COLUMNS),
    )


def mesa_averages(fast_limit: float = 0.5, slow_limit: float = 0.05) -> Recurrence:
    """Build a recurrence that adds ``mama`` and ``fama``, the adaptive moving averages of the bar midpoints.

    The smoothing factor decreases from ``fast_limit`` towards ``slow_limit`` as the phase of the dominant
    cycle changes faster. The averages are seeded with the first midpoint and are null for the first 32 bars.
    """

    def step(state, high, low):
        midpoint = (high + low) / 2
        count, prev_midpoints, mama, fama, prev_phase, cycle_state = state or (
            0,
            [],
            midpoint,
            midpoint,
            0.0,
            None,
        )
        lags = prev_midpoints + [midpoint] * (3 - len(prev_midpoints))
        smoothed = (4 * midpoint + 3 * lags[0] + 2 * lags[1] + lags[2]) / 10
        cycle_state, phase = _track_cycle(
            cycle_state or _initial_cycle_state(smoothed), smoothed
        )
        alpha = max(fast_limit / max(prev_phase - phase, 1.0), slow_limit)
        mama += alpha * (midpoint - mama)
        fama += alpha / 2 * (mama - fama)
        state = (
            min(count + 1, _MESA_WARM_UP),
            [midpoint, *prev_midpoints[:2]],
            mama,
            fama,
            phase,
            cycle_state,
        )
        return state, (mama, fama) if count == _MESA_WARM_UP else None

    return Recurrence(step, ["high", "low"], "mama DOUBLE, fama DOUBLE")


def _accumulate_seed_mean(count: int, total: float, length: int) -> tuple[int, float]:
    """Return the incremented count with the running total, or with the mean once the count reaches ``length``."""
    return count + 1, total / length if count + 1 == length else total


def _initial_cycle_state(price: float) -> tuple:
    """Return the initial ``_track_cycle`` state, assuming a constant price history."""
    zeros = [0.0] * 7
    return [price] * 7, zeros, zeros, zeros, (0.0, 0.0), (0.0, 0.0), _SHORTEST_CYCLE


def _track_cycle(state: tuple, smoothed: float) -> tuple[tuple, float]:
    """Advance Ehlers' homodyne discriminator by one smoothed price and return its state and phase in degrees."""
    prices, detrended, in_phase, quadrature, phasor, homodyne, period = state
    gain = 0.075 * period + 0.54

    def hilbert(values: list[float]) -> float:
        return (
            _HILBERT_OUTER * (values[0] - values[6])
            + _HILBERT_INNER * (values[2] - values[4])
        ) * gain

    prices = [smoothed, *prices[:6]]
    detrended = [hilbert(prices), *detrended[:6]]
    in_phase = [detrended[3], *in_phase[:6]]
    quadrature = [hilbert(detrended), *quadrature[:6]]
    prev_phasor = complex(*phasor)
    phasor = (
        0.2
        * complex(in_phase[0] - hilbert(quadrature), quadrature[0] + hilbert(in_phase))
        + 0.8 * prev_phasor
    )
    homodyne = 0.2 * phasor.conjugate() * prev_phasor + 0.8 * complex(*homodyne)
    angle = math.atan(homodyne.imag / homodyne.real) if homodyne.real else 0.0
    measured_period = min(
        max(math.tau / angle if abs(angle) > _EPSILON else period, 0.67 * period),
        1.5 * period,
    )
    period = (
        0.2 * min(max(measured_period, _SHORTEST_CYCLE), _LONGEST_CYCLE) + 0.8 * period
    )
    phase = (
        math.degrees(math.atan(quadrature[0] / in_phase[0]))
        if abs(in_phase[0]) > _EPSILON * abs(smoothed)
        else 0.0
    )
    return (
        prices,
        detrended,
        in_phase,
        quadrature,
        (phasor.real, phasor.imag),
        (homodyne.real, homodyne.imag),
        period,
    ), phase
