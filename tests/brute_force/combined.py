"""Brute-force reference implementations of the jobs that read multiple source types."""

from collections import Counter
from itertools import accumulate

from tests.brute_force import accounts, bars, feed, fix, order_logs, ticks
from tests.brute_force.common import (
    group_by_market,
    floor_time,
    parse_time_with_formats,
    parse_iso_time,
    parse_json_object,
)


def source_activity_timeline(tables):
    log_timestamps = (
        row.line.split(",")[0].replace("\0", "")
        for row in order_logs.get_sorted_log_lines(tables)
    )
    times = {
        "feed": [
            parse_iso_time((parse_json_object(row.line) or {}).get("timestamp"))
            for row in tables.feed_messages
        ],
        "fix": [message.time for message in fix.parse_messages(tables)],
        "order_log": [
            parse_time_with_formats(ts, order_logs.DASHED, order_logs.COMPACT)
            for ts in log_timestamps
        ],
        "bars": [bars.get_bar_start(row) for row in tables.minute_bars],
        "ticks": [
            None if tick.time_ms is None else ticks.get_tick_time(tick)
            for tick in tables.order_ticks
        ],
        "maker_day": [
            entry and accounts.parse_http_time(entry["date"])
            for poll in tables.account_polls
            for entry in poll.maker_day or []
        ],
    }
    counts = Counter(
        (source, time and floor_time(time, 60))
        for source in times
        for time in times[source]
    )
    return [(*key, count) for key, count in counts.items()]


def custom_series_hooks(tables):
    signals = {}
    for message, book in feed.replay_feed(tables):
        market, (_, bid_size, _, ask_size, _) = (
            message.exchange,
            message.symbol,
        ), book.top()
        signal = (
            1
            if bid_size > 0.7 * (bid_size + ask_size)
            else -1 if ask_size > 0.7 * (bid_size + ask_size) else 0
        )
        if signal != signals.get(market, 0):
            yield "strategy", *market, message.seq, message.time, "signal", float(
                signal
            )
        signals[market] = signal
    for market, events in group_by_market(
        feed.decode_messages(tables, "trade", "delta")
    ).items():
        for trades, closing_event in feed.split_anchored_bars(events):
            yield (
                "strategy",
                *market,
                closing_event.seq,
                closing_event.time,
                "bar_return",
                trades[-1].trade[1] / trades[0].trade[1] - 1,
            )
    for symbol, rows in bars.series(tables):
        closes, streak = [bar.close for bar in rows], 0
        for bar, prev_close in zip(rows, closes[:1] + closes):
            direction = (bar.close > prev_close) - (bar.close < prev_close)
            streak = streak + direction if streak * direction > 0 else direction
            yield "indicator", None, symbol, None, bar.start, "streak", float(streak)
        max_drawdown = max(
            peak - close for peak, close in zip(accumulate(closes, max), closes)
        )
        yield "analyzer", None, symbol, None, None, "deepest_fall", max_drawdown
