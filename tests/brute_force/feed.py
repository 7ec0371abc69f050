"""Brute-force reference implementations of the jobs that read the market feed or market listings."""

import re
from datetime import date, datetime, timedelta, timezone
from types import SimpleNamespace

from tests.brute_force.common import (
    PriceLevelBook,
    group_by_market,
    get_latest_listings,
    floor_time,
    group_by,
    to_instrument_name,
    parse_iso_time,
    json_integer,
    json_number,
    parse_json_object,
    lake_name,
    mean,
    safe_divide,
    update_kind,
)

SIDE_NAMES = {"buy": "buy", "bid": "buy", "sell": "sell", "ask": "sell"}


def decode(row):
    message = SimpleNamespace(
        **vars(row),
        kind="invalid",
        time=None,
        entries=[],
        id=None,
        trade=(None, None, None),
    )
    payload = parse_json_object(row.line)
    if payload is None:
        return message
    if payload.get("type") in ("book_change", "book_snapshot"):
        time = parse_iso_time(
            payload.get("localTimestamp" if row.exchange == "gateio" else "timestamp")
        )
        if not (
            time
            and isinstance(payload.get("bids"), list)
            and isinstance(payload.get("asks"), list)
        ):
            return message
        entries = [
            (
                side,
                json_number((level or {}).get("price")),
                json_number((level or {}).get("amount")),
            )
            for side in ("bid", "ask")
            for level in payload[side + "s"]
        ]
        if all(None not in entry for entry in entries):
            is_snapshot = (
                payload.get("isSnapshot") is True
                if payload["type"] == "book_change"
                else payload.get("name") != "quote"
            )
            message.kind, message.time, message.entries = (
                "snapshot" if is_snapshot else "delta",
                time,
                entries,
            )
    elif payload.get("type") == "trade":
        time = parse_iso_time(payload.get("timestamp"))
        price = json_number(payload.get("price"))
        size = json_number(payload.get("amount"))
        if None not in (time, price, size) and payload.get("side") in SIDE_NAMES:
            message.kind, message.time, message.id = (
                "trade",
                time,
                json_integer(payload.get("id")),
            )
            message.trade = (SIDE_NAMES[payload["side"]], round(price, 8), size)
    elif payload.get("type") == "liquidation":
        if json_integer(payload.get("id")) is not None:
            message.kind, message.id = "liquidation", payload["id"]
    else:
        message.kind = "ignored"
    return message


def decode_messages(tables, *kinds):
    return [
        message
        for message in map(decode, tables.feed_messages)
        if message.kind in kinds
    ]


def replay_feed(tables):
    """Yield each snapshot, delta and trade with its market's order book after applying the message."""
    for market_messages in group_by_market(
        decode_messages(tables, "snapshot", "delta", "trade")
    ).values():
        book = PriceLevelBook()
        for message in market_messages:
            message.top_before = book.top()
            book.apply(message.kind == "snapshot", message.entries)
            yield message, book


def feed_decode(tables):
    for message in map(decode, tables.feed_messages):
        header = (message.exchange, message.symbol, message.kind, message.time)
        for entry_no, (side, price, size) in enumerate(message.entries, 1):
            yield message.seq, entry_no, *header, side, round(price, 8), size, None
        if not message.entries:
            yield message.seq, 0, *header, *message.trade, message.id


def archive_trades(tables):
    liquidation_keys = {
        (m.exchange, m.symbol, m.id) for m in decode_messages(tables, "liquidation")
    }
    for m in decode_messages(tables, "trade"):
        if instrument := to_instrument_name(m.symbol):
            side, price, size = m.trade
            yield (
                m.seq,
                m.time,
                m.exchange,
                m.symbol,
                instrument,
                m.id,
                price,
                size,
                side,
                (m.exchange, m.symbol, m.id) in liquidation_keys,
            )


def archive_books(tables):
    for m, book in replay_feed(tables):
        if instrument := to_instrument_name(m.symbol):
            sides = (
                (book.levels(side) + [(None, None)] * 20)[:20]
                for side in ("bid", "ask")
            )
            yield (
                m.seq,
                m.time,
                m.exchange,
                m.symbol,
                instrument,
                *(value for side in sides for level in side for value in level),
            )


def feed_to_minute_features(tables):
    def get_minute_key(row):
        return row[2], row[3], floor_time(row[1], 60)

    trades = group_by(archive_trades(tables), get_minute_key)
    for key, books in group_by(archive_books(tables), get_minute_key).items():
        best_prices = [
            (row[5], row[45])
            for row in books
            if row[5] is not None and row[45] is not None
        ]
        volumes = [
            (sum(filter(None, row[6:45:2])), sum(filter(None, row[46::2])))
            for row in books
        ]
        yield (
            *key,
            len(books),
            mean([ask - bid for bid, ask in best_prices]),
            mean([(ask + bid) / 2 for bid, ask in best_prices]),
            mean(
                [
                    safe_divide(bid_volume, bid_volume + ask_volume)
                    for bid_volume, ask_volume in volumes
                ]
            ),
            len(trades[key]),
            sum(row[8] == "buy" for row in trades[key]),
            sum(row[9] for row in trades[key]),
            sum(row[7] for row in trades[key]),
            mean([row[6] for row in trades[key]]),
        )


def book_ladder_at(tables):
    as_of_time = datetime(2020, 3, 2, 12, tzinfo=timezone.utc)
    for market, market_messages in group_by_market(
        decode_messages(tables, "snapshot", "delta")
    ).items():
        book = PriceLevelBook()
        for message in market_messages:
            if message.time <= as_of_time:
                book.apply(message.kind == "snapshot", message.entries)
        for side in ("bid", "ask"):
            cumulative_size = 0
            for level, (price, size) in enumerate(book.levels(side)):
                cumulative_size += size
                yield *market, side, level, price, size, price * size, cumulative_size


def stream_live_book(tables):
    for m, book in replay_feed(tables):
        kind = update_kind(m.top_before, book.top())
        yield (
            m.seq,
            m.exchange,
            m.symbol,
            m.time,
            *book.top(),
            kind == "spread_update",
            kind == "bbo_update",
            m.kind == "trade",
        )


def split_anchored_bars(events):
    """Yield each closed bar's trades and its closing event. Quote events have a ``trade`` tuple of all None."""
    trades = []
    for event in events:
        if trades and event.time - trades[0].time >= timedelta(seconds=11):
            yield trades, event
            trades = []
        if event.trade[1] is not None:
            trades.append(event)


def build_bar(trades, closing_event):
    prices = [event.trade[1] for event in trades]
    sizes = [event.trade[2] for event in trades]
    return (
        trades[0].time,
        closing_event.time,
        prices[0],
        max(prices),
        min(prices),
        prices[-1],
        sum(sizes),
        len(trades),
    )


def stream_anchored_bars(tables):
    for market, events in group_by_market(
        decode_messages(tables, "trade", "delta")
    ).items():
        for trades, closing_event in split_anchored_bars(events):
            yield trades[0].seq, *market, *build_bar(trades, closing_event)


def archive_daily_plan(tables):
    coins = {row.coin for row in tables.subaccounts}
    plan_keys = set()
    for row in tables.market_listings:
        day = row.fetched_at.date() - timedelta(days=1)
        expiry = parse_iso_time(row.expiry)
        is_live = row.source == "live" and row.type in ("perpetual", "future")
        is_expiring = (row.source, row.type, expiry and expiry.date()) == (
            "expired",
            "future",
            row.fetched_at.date(),
        )
        if (
            row.exchange == "ftx"
            and (is_live or is_expiring)
            and (row.enabled or (expiry and expiry.date() >= day))
        ):
            plan_keys.add((day, row.exchange, row.name))
        if row.exchange == "gateio" and (
            row.name == "BTC_USDT" or row.name.split("_")[0] in coins
        ):
            plan_keys.add((day, row.exchange, row.name))
    return [
        (
            *key,
            to_instrument_name(key[2]),
            "archive" if to_instrument_name(key[2]) else "skip",
        )
        for key in plan_keys
    ]


def archive_backfill_calendar(tables):
    listing_periods = [
        (
            to_instrument_name(row.name),
            parse_iso_time((row.listed_at or "").strip()),
            parse_iso_time(row.expiry),
        )
        for row in get_latest_listings(tables).values()
        if row.exchange == "ftx" and row.type in ("perpetual", "future")
    ]
    for day in map(
        date.fromordinal,
        range(date(2019, 8, 8).toordinal(), date(2020, 4, 3).toordinal()),
    ):
        names = [
            name
            for name, start, end in listing_periods
            if not (start and start.date() > day or end and end.date() < day)
        ]
        yield day, len(names), ",".join(sorted(filter(None, names)))


def archive_nightly_run(tables):
    books, trades = (
        group_by(job(tables), lambda row: (row[1].date(), *row[2:4]))
        for job in (archive_books, archive_trades)
    )
    for *key, instrument, action in archive_daily_plan(tables):
        book_rows, trade_rows = books.get(tuple(key), []), trades.get(tuple(key), [])
        status = "skipped" if action == "skip" else "archived" if book_rows else "empty"
        level_count = sum(price is not None for row in book_rows for price in row[5::2])
        yield *key, instrument, status, len(book_rows), level_count, len(
            trade_rows
        ), sum(row[-1] for row in trade_rows)


def instrument_names_by_year(tables):
    for exchange, market in get_latest_listings(tables):
        for year in (2019, 2020, 2021):
            symbol = (
                market.replace(f"-{year}", "-")
                if re.fullmatch(rf"[A-Z0-9]+-{year}\d{{4}}", market)
                else market
            )
            yield exchange, market, year, symbol, to_instrument_name(
                symbol, year
            ) or "", lake_name(symbol, year)
