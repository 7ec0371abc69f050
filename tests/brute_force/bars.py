"""Brute-force reference implementations of the jobs that read one-minute bars."""

import math
from bisect import bisect_right
from collections import namedtuple
from datetime import timedelta
from fractions import Fraction

from tests.brute_force.common import (
    EPOCH,
    clock,
    to_decimal,
    floor_time,
    group_by,
    round_half_even,
)

Bar = namedtuple("Bar", "start open high low close volume")
Fill = namedtuple("Fill", "time leg quantity price commission")
CANDLE_RULES = ("candle_both", "candle_long", "candle_short")
LINE_RULES = ("sar", "supertrend")
SIGNAL_LABELS = {1: "buy", -1: "sell", 0: "flat"}


def is_above(value, other):
    return value - other > 1e-9


def get_bar_start(row):
    return EPOCH + timedelta(milliseconds=row.time)


def series(tables):
    valid_rows = (
        row
        for row in tables.minute_bars
        if None not in (row.open, row.high, row.low, row.close)
    )
    for symbol, rows in group_by(valid_rows, lambda row: row.symbol).items():
        latest = {
            r.time: Bar(
                get_bar_start(r), r.open, r.high, r.low, r.close, r.volume or 0.0
            )
            for r in rows
        }
        yield symbol, sorted(latest.values())


def filled(bars):
    by_start = {bar.start: bar for bar in bars}
    latest = None
    for start in clock(bars[0].start, bars[-1].start, 60):
        latest = by_start.get(start) or latest._replace(start=start, volume=0.0)
        yield latest


def aggregate_bars(bars, minutes):
    for start, window_bars in group_by(
        bars, lambda bar: floor_time(bar.start, 60 * minutes)
    ).items():
        _, opens, highs, lows, closes, volumes = zip(*window_bars)
        yield Bar(
            start, opens[0], max(highs), min(lows), closes[-1], sum(volumes)
        ), len(window_bars)


def resample_bars(bars, minutes):
    return [bar for bar, _ in aggregate_bars(filled(bars), minutes)][1:]


def smooth_bars(bars):
    for _ in range(3):
        result = []
        for bar in bars:
            prev_bar = result[-1] if result else bar
            open_ = (prev_bar.open + prev_bar.close) / 2
            close = (bar.open + bar.high + bar.low + bar.close) / 4
            result.append(
                Bar(
                    bar.start,
                    open_,
                    max(bar.high, open_, close),
                    min(bar.low, open_, close),
                    close,
                    0,
                )
            )
        bars = result
    return bars


def count_completed_hours(slow, fast_bar):
    return bisect_right(
        slow,
        fast_bar.start + timedelta(minutes=15),
        key=lambda bar: bar.start + timedelta(hours=1),
    )


def compute_ema(bars, period):
    closes, ema = [bar.close for bar in bars], []
    for count, close in enumerate(closes, 1):
        if count > period:
            ema.append(ema[-1] + 2 / (period + 1) * (close - ema[-1]))
        else:
            ema.append(sum(closes[:period]) / period if count == period else None)
    return ema


def detect_crossovers(line, other):
    result, prev_side = [], 0
    for value, other_value in zip(line, other):
        side = (
            0
            if None in (value, other_value)
            else is_above(value, other_value) - is_above(other_value, value)
        )
        result.append(side if side == -prev_side else 0)
        prev_side = side or prev_side
    return result


def compute_sar(bars):
    result = [(None, None)][: len(bars)]
    if len(bars) < 2:
        return result
    down_move = bars[0].low - bars[1].low
    up_move = bars[1].high - bars[0].high
    is_long = not (is_above(down_move, 0) and is_above(down_move, up_move))
    factor = 0.02
    stop, extreme = (
        (bars[0].low, bars[1].high) if is_long else (bars[0].high, bars[1].low)
    )
    for prev_bar, bar in zip([bars[1], *bars[1:]], bars[1:]):
        if is_long and not is_above(bar.low, stop):
            is_long = False
            stop = max(extreme, bar.high, prev_bar.high)
            extreme = bar.low
            factor = 0.02
        elif not is_long and not is_above(stop, bar.high):
            is_long = True
            stop = min(extreme, bar.low, prev_bar.low)
            extreme = bar.high
            factor = 0.02
        elif is_long and is_above(bar.high, extreme):
            extreme = bar.high
            factor = min(factor + 0.02, 0.2)
        elif not is_long and is_above(extreme, bar.low):
            extreme, factor = bar.low, min(factor + 0.02, 0.2)
        result.append((stop, 1 if is_long else -1))
        stop += factor * (extreme - stop)
        stop = (
            min(stop, bar.low, prev_bar.low)
            if is_long
            else max(stop, bar.high, prev_bar.high)
        )
    return result


def compute_bands(bars, period, multiplier):
    result, true_ranges = [(None,) * 6], []
    for prev_bar, bar in zip(bars, bars[1:]):
        true_ranges.append(max(bar.high, prev_bar.close) - min(bar.low, prev_bar.close))
        if len(true_ranges) < period:
            result.append((true_ranges[-1], *(None,) * 5))
            continue
        _, atr, _, _, upper, lower = result[-1]
        atr = (
            sum(true_ranges) / period
            if atr is None
            else (atr * (period - 1) + true_ranges[-1]) / period
        )
        basic_upper, basic_lower = (
            (bar.high + bar.low) / 2 + sign * multiplier * atr for sign in (1, -1)
        )
        if (
            upper is None
            or is_above(upper, basic_upper)
            or is_above(prev_bar.close, upper)
        ):
            upper = basic_upper
        if (
            lower is None
            or is_above(basic_lower, lower)
            or is_above(lower, prev_bar.close)
        ):
            lower = basic_lower
        result.append((true_ranges[-1], atr, basic_upper, basic_lower, upper, lower))
    return result


def compute_supertrend(bars):
    line, bands = [None], compute_bands(bars, 1, 1)
    for bar, (*_, prev_lower), (*_, upper, lower) in zip(bars[1:], bands, bands[1:]):
        if line[-1] is None:
            line.append(upper)
        elif abs(line[-1] - prev_lower) <= 1e-9:
            line.append(upper if is_above(lower, bar.close) else lower)
        else:
            line.append(lower if is_above(bar.close, upper) else upper)
    return line


def compute_mesa_averages(bars):
    """Compute MAMA and FAMA over full arrays with Ehlers' published formulas, assuming a constant prior price."""
    midpoints = [(bar.high + bar.low) / 2 for bar in bars]
    price = midpoints[:1] * 3
    smooth = midpoints[:1] * 6
    detrend = [0.0] * 6
    i1 = [0.0] * 6
    q1 = [0.0] * 6
    result = []
    i2 = q2 = re = im = phase = 0.0
    period, mama, fama = 6.0, midpoints[0], midpoints[0]

    def hilbert(x):
        return (0.0962 * (x[-1] - x[-7]) + 0.5769 * (x[-3] - x[-5])) * (
            0.075 * period + 0.54
        )

    for count, midpoint in enumerate(midpoints, 1):
        price.append(midpoint)
        lagged = [price[-1 - lag] if lag < count else midpoint for lag in range(4)]
        smooth.append((4 * lagged[0] + 3 * lagged[1] + 2 * lagged[2] + lagged[3]) / 10)
        if count == 1:
            smooth = smooth[-1:] * 7
        detrend.append(hilbert(smooth))
        q1.append(hilbert(detrend))
        i1.append(detrend[-4])
        new_i2 = 0.2 * (i1[-1] - hilbert(q1)) + 0.8 * i2
        new_q2 = 0.2 * (q1[-1] + hilbert(i1)) + 0.8 * q2
        re = 0.2 * (new_i2 * i2 + new_q2 * q2) + 0.8 * re
        im = 0.2 * (new_i2 * q2 - new_q2 * i2) + 0.8 * im
        i2, q2 = new_i2, new_q2
        raw_period = (
            360 / math.degrees(math.atan(im / re))
            if re and abs(im / re) > 1e-12
            else period
        )
        period = (
            0.2 * min(max(min(max(raw_period, 0.67 * period), 1.5 * period), 6), 50)
            + 0.8 * period
        )
        prev_phase = phase
        phase = (
            math.degrees(math.atan(q1[-1] / i1[-1]))
            if abs(i1[-1]) > 1e-12 * abs(smooth[-1])
            else 0.0
        )
        alpha = max(0.5 / max(prev_phase - phase, 1), 0.05)
        mama = alpha * midpoint + (1 - alpha) * mama
        fama = 0.5 * alpha * mama + (1 - 0.5 * alpha) * fama
        result.append((mama, fama) if count > 32 else (None, None))
    return result


def apply_trading_rule(bars, rule):
    """Return the signal and resulting position for each bar."""
    closes = [bar.close for bar in bars]
    if rule == "sar":
        signals = detect_crossovers(closes, [stop for stop, _ in compute_sar(bars)])
    elif rule == "supertrend":
        signals = detect_crossovers(closes, compute_supertrend(bars))
    elif rule == "mama":
        signals = detect_crossovers(*zip(*compute_mesa_averages(bars)))
    else:
        signals = [0] + [
            (
                -(bar.close < bar.open)
                if prev_bar.close > prev_bar.open
                else int(bar.close > bar.open)
            )
            for prev_bar, bar in zip(bars, bars[1:])
        ]
    position, result = 0, []
    for signal in signals:
        if signal:
            position = {
                "candle_long": max(signal, 0),
                "candle_short": min(signal, 0),
            }.get(rule, signal)
        result.append((signal, position))
    return result


def compute_rule_positions(tables, rules):
    for symbol, bars in series(tables):
        for rule in rules:
            yield symbol, rule, bars, [
                position for _, position in apply_trading_rule(bars, rule)
            ]


def run_two_timeframe_strategy(bars, period):
    fast = smooth_bars(resample_bars(bars, 15))
    slow = smooth_bars(resample_bars(bars, 60))
    exits = [
        0,
        *detect_crossovers(compute_ema(fast, period), [bar.close for bar in fast]),
    ]
    entries = [0, 0, *(signal for signal, _ in apply_trading_rule(slow, "sar"))]
    position = 0
    for bar, exit_signal in zip(fast, exits):
        entry_signal = entries[count_completed_hours(slow, bar)]
        position = (
            entry_signal
            if position == 0
            else 0 if exit_signal == position else position
        )
        yield bar, entry_signal, exit_signal, position


def fills(bars, positions):
    for bar, prev_position, position in zip(bars[1:], [0, *positions], positions):
        for leg, quantity in (
            (("close", -prev_position), ("open", position))
            if prev_position != position
            else ()
        ):
            if quantity:
                yield Fill(bar.start, leg, quantity, bar.open, 0.00075 * bar.open)


def compute_equity(bars, positions):
    fills_by_time = group_by(fills(bars, positions), lambda fill: fill.time)
    position = 0
    cash = 10000.0
    peak = 10000.0
    max_drawdown = 0.0
    curve = {}
    for bar in bars:
        for fill in fills_by_time[bar.start]:
            position = position + fill.quantity
            cash = cash - fill.quantity * fill.price - fill.commission
        equity = cash + position * bar.close
        peak = max(peak, equity)
        max_drawdown = max(max_drawdown, 100 * (peak - equity) / peak)
        curve[bar.start] = (
            position,
            cash,
            equity,
            100 * (peak - equity) / peak,
            max_drawdown,
        )
    return curve


def rank_backtest_results(runs):
    results = []
    for symbol, label, bars, positions in runs:
        legs = list(fills(bars, positions))
        fees = sum(Fraction(str(fill.price)) for fill in legs) * Fraction("0.00075")
        cash = (
            10000
            - sum(fill.quantity * Fraction(str(fill.price)) for fill in legs)
            - fees
        )
        equity = cash + sum(fill.quantity for fill in legs) * Fraction(
            str(bars[-1].close)
        )
        cash, equity, net_pnl = (
            round_half_even(to_decimal(float(x), 9), 2)
            for x in (cash, equity, equity - 10000)
        )
        results.append(
            (
                symbol,
                label,
                cash,
                equity,
                net_pnl + float(fees),
                float(fees),
                net_pnl,
                net_pnl / 100,
                len(legs),
            )
        )
    return [
        (*row, 1 + sum(other[0] == row[0] and other[6] > row[6] for other in results))
        for row in results
    ]


def bar_gap_fill(tables):
    for symbol, bars in series(tables):
        filled_bars = list(filled(bars))
        observed = {bar.start for bar in bars}
        for prev_bar, bar in zip([None, *filled_bars], filled_bars):
            yield symbol, *bar, bar.start not in observed, (
                bar.close / prev_bar.close - 1 if prev_bar and prev_bar.close else None
            )


def bar_resample(tables):
    return [
        (symbol, n, *bar)
        for symbol, bars in series(tables)
        for n in (5, 15, 60)
        for bar in resample_bars(bars, n)
    ]


def stream_tumbling_bars(tables):
    return [
        (symbol, minutes, *bar, count)
        for symbol, bars in series(tables)
        for minutes in (5, 15)
        for bar, count in aggregate_bars(bars, minutes)
    ]


def timeframe_alignment(tables):
    for symbol, bars in series(tables):
        slow = resample_bars(bars, 60)
        for bar in resample_bars(bars, 15):
            count = count_completed_hours(slow, bar)
            yield symbol, bar.start, bar.close, *(
                slow[count - 1][:5] if count else (None,) * 5
            )


def heikin_ashi(tables):
    return [
        (symbol, minutes, *bar[:5])
        for symbol, bars in series(tables)
        for minutes in (15, 60)
        for bar in smooth_bars(resample_bars(bars, minutes))
    ]


def ema_crossovers(tables):
    for symbol, bars in series(tables):
        ema = compute_ema(bars, 21)
        for bar, *values in zip(
            bars, ema, detect_crossovers(ema, [bar.close for bar in bars])
        ):
            yield symbol, bar.start, bar.close, *values


def parabolic_sar(tables):
    return [
        (symbol, bar.start, *values)
        for symbol, bars in series(tables)
        for bar, values in zip(bars, compute_sar(bars))
    ]


def supertrend_bands(tables):
    return [
        (symbol, bar.start, *values)
        for symbol, bars in series(tables)
        for bar, values in zip(bars, compute_bands(bars, 7, 3))
    ]


def supertrend(tables):
    for symbol, bars in series(tables):
        for bar, line in zip(bars, compute_supertrend(bars)):
            yield symbol, bar.start, bar.close, line


def adaptive_averages(tables):
    for symbol, bars in series(tables):
        for bar, averages in zip(bars, compute_mesa_averages(bars)):
            yield symbol, bar.start, (bar.high + bar.low) / 2, *averages


def adaptive_average_positions(tables):
    for symbol, bars in series(tables):
        for bar, averages, state in zip(
            bars, compute_mesa_averages(bars), apply_trading_rule(bars, "mama")
        ):
            yield symbol, bar.start, *averages, *state


def generate_signal_rows(tables, rules):
    for symbol, bars in series(tables):
        for rule in rules:
            for bar, state in zip(bars, apply_trading_rule(bars, rule)):
                yield symbol, rule, bar.start, *state


def reversal_positions(tables):
    return generate_signal_rows(tables, LINE_RULES)


def candle_positions(tables):
    return generate_signal_rows(tables, CANDLE_RULES)


def signal_changes(tables):
    for symbol, rule, bars, positions in compute_rule_positions(
        tables, CANDLE_RULES + LINE_RULES
    ):
        for bar, prev_position, position in zip(bars, [None, *positions], positions):
            if prev_position != position:
                yield symbol, rule, bar.start, SIGNAL_LABELS[
                    position
                ], SIGNAL_LABELS.get(prev_position)


def two_timeframe_positions(tables):
    return [
        (symbol, bar.start, *state)
        for symbol, bars in series(tables)
        for bar, *state in run_two_timeframe_strategy(bars, 21)
    ]


def position_fills(tables):
    for symbol, rule, bars, positions in compute_rule_positions(tables, CANDLE_RULES):
        for fill_no, fill in enumerate(fills(bars, positions), 1):
            yield symbol, rule, fill_no, *fill


def equity_curve(tables):
    for symbol, rule, bars, positions in compute_rule_positions(tables, CANDLE_RULES):
        for start, account in compute_equity(bars, positions).items():
            yield symbol, rule, start, *account


def round_trip_log(tables):
    for symbol, rule, bars, positions in compute_rule_positions(tables, CANDLE_RULES):
        legs = list(fills(bars, positions))
        curve = compute_equity(bars, positions)
        gross_total = 0
        net_total = 0
        for trade_no, (entry_fill, exit_fill) in enumerate(
            zip(legs[::2], legs[1::2]), 1
        ):
            pnl = entry_fill.quantity * (exit_fill.price - entry_fill.price)
            fees = entry_fill.commission + exit_fill.commission
            gross_total = gross_total + pnl
            net_total = net_total + pnl - fees
            _, cash, equity, drawdown, max_drawdown = curve[exit_fill.time]
            yield (
                *(
                    symbol,
                    rule,
                    trade_no,
                    entry_fill.time,
                    "long" if entry_fill.quantity > 0 else "short",
                ),
                *(
                    SIGNAL_LABELS[entry_fill.quantity],
                    entry_fill.quantity,
                    entry_fill.price,
                    entry_fill.commission,
                ),
                *(
                    exit_fill.time,
                    SIGNAL_LABELS[exit_fill.quantity],
                    exit_fill.quantity,
                    exit_fill.price,
                    fees,
                ),
                *(
                    pnl,
                    pnl - fees,
                    cash,
                    equity,
                    gross_total,
                    net_total,
                    drawdown,
                    max_drawdown,
                ),
            )


def strategy_performance(tables):
    return rank_backtest_results(
        compute_rule_positions(tables, CANDLE_RULES + LINE_RULES)
    )


def timeframe_performance(tables):
    feeds = [
        (symbol, minutes, resample_bars(bars, minutes))
        for symbol, bars in series(tables)
        for minutes in (5, 15, 60)
    ]
    runs = [
        (
            symbol,
            (minutes, rule),
            bars,
            [position for _, position in apply_trading_rule(bars, rule)],
        )
        for symbol, minutes, bars in feeds
        for rule in (*CANDLE_RULES, *LINE_RULES, "mama")
        if bars
    ]
    return [
        (symbol, *label, *metrics)
        for symbol, label, *metrics in rank_backtest_results(runs)
    ]


def ema_period_grid(tables):
    runs = (
        (symbol, n, list(run_two_timeframe_strategy(bars, n)))
        for symbol, bars in series(tables)
        for n in (19, 20, 21)
    )
    return rank_backtest_results(
        (symbol, n, [r[0] for r in rows], [r[3] for r in rows])
        for symbol, n, rows in runs
        if rows
    )
