"""Brute-force reference implementations of the jobs that read captured venue messages."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.brute_force.common import (
    EPOCH,
    ceil_time,
    clock,
    from_epoch_seconds,
    to_decimal,
    floor_time,
    group_by,
    to_instrument_name,
    parse_iso_time,
    json_number,
    parse_json_object,
    mean,
    safe_divide,
    text_number,
)

CHANNELS = (
    "ticker",
    "trades",
    "orderbook",
    "orders",
    "open_orders",
    "fills",
    "candles",
)
ORDER = (
    "side",
    "type",
    "status",
    "clientId",
    "price",
    "size",
    "remainingSize",
    "filledSize",
    "avgFillPrice",
)
OHLC_FIELDS = ("open", "high", "low", "close")


def parse_payloads(tables, venue):
    return [
        (row, body)
        for row in tables.venue_messages
        if row.venue == venue and (body := parse_json_object(row.payload))
    ]


def get_futures_messages(tables, channel, data_type):
    for row, body in parse_payloads(tables, "ftx"):
        if body.get("channel") == channel and body.get("type") not in (
            "subscribed",
            "error",
        ):
            if isinstance(body.get("data"), data_type):
                yield row, body, body["data"]


def spot(tables):
    return [
        (row, body)
        for row, body in parse_payloads(tables, "gateio")
        if body.get("error") is None
    ]


def has(entry, *fields):
    return isinstance(entry, dict) and all(
        entry.get(field) is not None for field in fields
    )


def get_subaccount_messages(tables, channel, *fields):
    return [
        (row, data)
        for row, _, data in get_futures_messages(tables, channel, dict)
        if row.subaccount is not None and has(data, *fields)
    ]


def get_order_updates(tables):
    return get_subaccount_messages(tables, "orders", "id", "market", "status")


def fills(tables):
    return get_subaccount_messages(tables, "fills", "id", "future", "price", "size")


def deduplicate_fills(fill_messages):
    unique_fills = {}
    for row, fill in fill_messages:
        unique_fills.setdefault(
            (row.subaccount, fill["id"]),
            (
                row,
                fill,
                to_decimal(fill["size"]) * (1 if fill.get("side") == "buy" else -1),
            ),
        )
    return list(unique_fills.values())


def format_envelope_date(row):
    return row.received_at.strftime("%d/%m/%Y %H:%M:%S UTC")


def stream_message_routing(tables):
    for row in tables.venue_messages:
        body = parse_json_object(row.payload)
        if row.venue == "ftx" and body is None:
            yield row.seq, "malformed", None, None, 0
        elif row.venue == "ftx":
            data, record_count = body.get("data"), 0
            if body.get("type") in ("subscribed", "error"):
                outcome = body["type"]
            elif data is None:
                outcome = "no_data"
            elif body.get("channel") not in CHANNELS:
                outcome = "unknown_channel"
            else:
                outcome = "routed"
                record_count = len(data) if isinstance(data, list) else 1
            yield row.seq, outcome, body.get("channel"), body.get(
                "market"
            ), record_count


def stream_ticker_channels(tables):
    """Yield the expected ticker rows, with each payload in parsed form as a list of numbers."""
    for row, body, data in get_futures_messages(tables, "ticker", dict):
        values = [
            json_number(data.get(name))
            for name in ("bid", "bidSize", "ask", "askSize", "last", "time")
        ]
        if None not in (market := body.get("market"), *values):
            yield row.seq, f"stream:ftx:ticker:{market}", market, *values[
                :5
            ], from_epoch_seconds(values[5]), values


def stream_order_updates(tables):
    for row, order in get_order_updates(tables):
        symbols = order["market"], to_instrument_name(order["market"]) or ""
        yield row.seq, row.subaccount, order["id"], *symbols, *map(
            order.get, ORDER
        ), format_envelope_date(row)


def stream_fill_envelopes(tables):
    """Yield the expected fill envelopes, with each payload in parsed form as a dict."""
    source_fields = (
        "id",
        "future",
        "orderId",
        "price",
        "size",
        "side",
        "fee",
        "feeRate",
        "liquidity",
        "time",
    )
    output_fields = (
        "id",
        "market",
        "order_id",
        "price",
        "size",
        "side",
        "fee",
        "fee_rate",
        "liquidity",
        "time",
    )
    for row, fill in fills(tables):
        *values, time = map(fill.get, source_fields)
        data = {
            name: fill[field]
            for name, field in zip(output_fields, source_fields)
            if has(fill, field)
        }
        payload = {"data": data, "date": format_envelope_date(row)}
        yield row.seq, "stream:ftx:fills", *values, parse_iso_time(
            time
        ), format_envelope_date(row), payload


def extract_public_trades(tables):
    for row, body, data in get_futures_messages(tables, "trades", list):
        for trade in data[::-1] if body.get("type") == "history" else data:
            if has(trade, "id", "price", "size") and (
                time := parse_iso_time(trade.get("time"))
            ):
                values = (
                    trade["price"],
                    trade["size"],
                    trade.get("side"),
                    trade.get("liquidation") in (True, "true"),
                )
                yield row, body.get("market"), (
                    (time - EPOCH) // timedelta(milliseconds=1),
                    trade["id"],
                ), values
    for row, body in spot(tables):
        market, trades = (
            (body.get("params") or [None, None])[:2]
            if body.get("method") == "trades.update"
            else (None, None)
        )
        for trade in (trades or [])[::-1]:
            values = (
                text_number(trade.get("price")),
                text_number(trade.get("amount")),
                trade.get("type"),
                False,
            )
            if has(trade, "id", "time") and None not in values[:2]:
                yield row, market, (
                    math.floor(Decimal(str(trade["time"])) * 1000),
                    trade["id"],
                ), values


def stream_trade_tape(tables):
    high_water_marks = {}
    for row, market, entry_id, (price, size, *flags) in extract_public_trades(tables):
        channel = f"stream:{row.venue}:trades:{to_instrument_name(market)}"
        if to_instrument_name(market) and (
            channel not in high_water_marks or entry_id > high_water_marks[channel]
        ):
            high_water_marks[channel] = entry_id
            yield channel, "{}-{}".format(*entry_id), row.seq, round(price, 8), round(
                size, 8
            ), *flags


def replay_open_orders(tables):
    """Yield each order update or snapshot with the resulting open orders of every subaccount."""
    snapshots = [
        (row, data)
        for row, _, data in get_futures_messages(tables, "open_orders", list)
        if row.subaccount is not None
    ]
    open_orders = defaultdict(dict)
    for row, data in sorted(
        get_order_updates(tables) + snapshots, key=lambda pair: pair[0].seq
    ):
        if isinstance(data, list):
            open_orders[row.subaccount] = {
                order["id"]: (row.seq, order)
                for order in data
                if has(order, "id", "market", "status")
            }
        elif data["status"] == "closed":
            open_orders[row.subaccount].pop(data["id"], None)
        else:
            open_orders[row.subaccount][data["id"]] = row.seq, data
        yield row, data, open_orders


def stream_open_order_envelopes(tables):
    for row, data, open_orders in replay_open_orders(tables):
        if isinstance(data, dict):
            yield row.seq, row.subaccount, data[
                "id"
            ], "public:ftx:orders", format_envelope_date(row), sum(
                map(len, open_orders.values())
            )


def stream_open_orders(tables):
    *_, (_, _, open_orders) = replay_open_orders(tables)
    for subaccount, orders in open_orders.items():
        for seq, order in orders.values():
            yield subaccount, order["id"], seq, order["market"], *map(order.get, ORDER)


def client_id_high_water(tables):
    high_water_marks = Counter()
    for row, order in get_order_updates(tables):
        key = (
            to_instrument_name(order["market"]),
            (row.received_at - timedelta(minutes=5)).date(),
        )
        if key[0]:
            client_id = (
                int(order["clientId"])
                if re.fullmatch("[0-9]{1,18}", order.get("clientId") or "")
                else None
            )
            high_water_marks[key] = max(high_water_marks[key], client_id or 0)
            yield row.seq, *key, client_id, high_water_marks[key]


def stream_client_ids(tables):
    return [
        (*key, max_id)
        for key, max_id in {
            row[1:3]: row[4] for row in client_id_high_water(tables)
        }.items()
    ]


def running_positions(tables):
    for market, rows in group_by(
        deduplicate_fills(fills(tables)), lambda entry: entry[1]["future"]
    ).items():
        position = notional = 0
        for row, fill, size in rows:
            position += size
            notional = notional + to_decimal(fill["price"]) * size if position else 0
            yield row.seq, fill["id"], market, *map(
                float, (size, position, notional, safe_divide(notional, position) or 0)
            )


def stream_fill_positions(tables):
    for market, rows in group_by(running_positions(tables), lambda row: row[2]).items():
        yield market, len(rows), rows[-1][0], *rows[-1][4:]


def fill_round_trips(tables):
    signed_fills = deduplicate_fills(
        (row, fill) for row, fill in fills(tables) if fill["size"] > 0
    )
    for key, rows in group_by(
        signed_fills, lambda entry: (entry[0].subaccount, entry[1]["future"])
    ).items():
        position, legs, trip_number, cumulative_pnl = 0, [], 0, 0.0
        for row, fill, size in rows:
            for leg_size in (
                (-position, position + size)
                if position * (position + size) < 0
                else (size,)
            ):
                legs.append(
                    (
                        row.seq,
                        leg_size,
                        to_decimal(fill["price"]),
                        (fill.get("fee") or 0) * float(leg_size / size),
                    )
                )
                position += leg_size
                if position == 0:
                    gross_pnl = float(-sum(leg[1] * leg[2] for leg in legs))
                    fees = sum(leg[3] for leg in legs)
                    trip_number = trip_number + 1
                    cumulative_pnl = cumulative_pnl + gross_pnl - fees
                    round_trip = (
                        "long" if legs[0][1] > 0 else "short",
                        legs[0][0],
                        row.seq,
                        float(sum(max(leg[1], 0) for leg in legs)),
                    )
                    yield *key, trip_number, *round_trip, gross_pnl, fees, gross_pnl - fees, cumulative_pnl
                    legs = []


def spot_fills(tables):
    for row, body in spot(tables):
        if (
            body.get("method") == "order.update"
            and row.subaccount is not None
            and len(body.get("params") or []) == 2
        ):
            event, order = body["params"]
            price, size, fee = (
                text_number(order.get(name))
                for name in ("price", "filledAmount", "dealFee")
            )
            if event not in (1, None) and None not in (price, size):
                order_fields = (
                    order.get("id"),
                    order.get("market"),
                    "sell" if order.get("type") == 1 else "buy",
                )
                yield row.seq, row.subaccount, *order_fields, price, size, fee or 0.0, from_epoch_seconds(
                    order.get("mtime")
                )


def extract_balances(tables):
    for row, body in spot(tables):
        is_update = body.get("method") == "balance.update"
        balance_maps = (
            body.get("params")
            if is_update
            else [body.get("result")] if body.get("id") == 4 else None
        )
        for balances in balance_maps or []:
            for coin, amounts in (balances or {}).items():
                if (
                    row.subaccount is not None
                    and (available := text_number((amounts or {}).get("available")))
                    is not None
                ):
                    yield row, is_update, coin, available, text_number(
                        amounts.get("freeze")
                    ) or 0.0


def stream_spot_balances(tables):
    for key, history in group_by(
        extract_balances(tables), lambda entry: (entry[0].subaccount, entry[2])
    ).items():
        row, _, _, available, frozen = history[-1]
        yield *key, available, frozen, row.seq, row.received_at, len(history)


def stream_spot_positions(tables):
    all_fills = list(spot_fills(tables))
    all_balances = list(extract_balances(tables))
    for account in tables.subaccounts:
        if None in (account.coin, account.starting_balance):
            continue
        fill_prices = {
            fill[0]: fill[5] for fill in all_fills if fill[1] == account.subaccount
        }
        positions = {
            row.seq: to_decimal(available) - to_decimal(account.starting_balance)
            for row, is_update, coin, available, _ in all_balances
            if is_update
            and (row.subaccount, coin) == (account.subaccount, account.coin)
        }
        prices, previous_side = [], None
        for seq in sorted(fill_prices | positions):
            if seq in fill_prices:
                prices.append(fill_prices[seq])
                continue
            side = (
                "buy"
                if positions[seq] > 0
                else "sell" if positions[seq] < 0 else "flat"
            )
            side_changed = previous_side not in (None, side)
            prices = prices[-1:] if side_changed else prices
            previous_side = side
            avg_price = (
                mean(prices) if prices and (side != "flat" or side_changed) else 0.0
            )
            yield seq, account.subaccount, account.coin, side, float(
                abs(positions[seq])
            ), avg_price


def ranges(tables):
    for row, body in spot(tables):
        result = body.get("result")
        if (
            body.get("id") in (6, 7)
            and row.subaccount is not None
            and has(result, "period")
        ):
            prices = [text_number(result.get(name)) for name in OHLC_FIELDS]
            volumes = [
                text_number(result.get(name)) and float(to_decimal(result[name], 2))
                for name in ("baseVolume", "quoteVolume")
            ]
            if None not in prices:
                yield row, result["period"], prices, volumes


def bins(tables):
    for row, body in parse_payloads(tables, "bitmex"):
        for item_number, bar in enumerate(
            body["data"] if has(body, "table", "data") else [], 1
        ):
            if has(bar, "symbol", *OHLC_FIELDS) and (
                end := parse_iso_time(bar.get("timestamp"))
            ):
                yield row, item_number, end, bar


def venue_candles(tables):
    first_markets = {
        row.subaccount: (row.markets or [None])[0] for row in tables.subaccounts
    }
    for row, body, data in get_futures_messages(tables, "candles", list):
        for item_number, bar in enumerate(data, 1):
            if has(bar, *OHLC_FIELDS) and (
                start := parse_iso_time(bar.get("startTime"))
            ):
                yield (
                    row.seq,
                    item_number,
                    "ftx",
                    body.get("market"),
                    start,
                    86400,
                    *map(bar.get, (*OHLC_FIELDS, "volume")),
                    None,
                    None,
                )
    for row, item_number, end, bar in bins(tables):
        start = end - timedelta(minutes=5)
        yield row.seq, item_number, "bitmex", bar["symbol"], start, 300, *map(
            bar.get, (*OHLC_FIELDS, "volume", "vwap")
        ), None
    for row, period, prices, (base_volume, quote_volume) in ranges(tables):
        start = row.received_at - timedelta(seconds=period)
        yield row.seq, 1, "gateio", first_markets.get(
            row.subaccount
        ), start, period, *prices, base_volume, None, quote_volume


def stream_daily_candles(tables):
    latest = {}
    for (
        seq,
        _,
        venue,
        market,
        start,
        _,
        open_price,
        high,
        low,
        close,
        volume,
        *_,
    ) in venue_candles(tables):
        if venue == "ftx" and market is not None:
            message = f"ftx:md:{market}:daily", [
                open_price,
                close,
                high,
                low,
                volume or 0,
            ]
            latest[market, start] = (
                market,
                start,
                open_price,
                high,
                low,
                close,
                volume,
                seq,
                *message,
            )
    return latest.values()


def stream_latest_ranges(tables):
    latest = {}
    for row, period, prices, volumes in ranges(tables):
        if label := {14400: "4h", 86400: "24h"}.get(period):
            latest[row.subaccount, label] = (
                *prices,
                *volumes,
                row.seq,
                math.floor(row.received_at.timestamp()),
            )
    return [(*key, *values) for key, values in latest.items()]


def stream_candle_triples(tables):
    unique_bars = {}
    for _, _, end, bar in bins(tables):
        unique_bars.setdefault((bar["symbol"], end), {**bar, "end": end})
    for symbol, bars in group_by(
        unique_bars.values(), lambda bar: bar["symbol"]
    ).items():
        for triple_number, triple in enumerate(
            zip(bars[::3], bars[1::3], bars[2::3]), 1
        ):
            vwap_inputs = [
                (bar["vwap"], bar["volume"])
                for bar in triple
                if has(bar, "vwap", "volume")
            ]
            yield (
                *(symbol, triple_number, triple[2]["end"], triple[0]["open"]),
                *(
                    max(bar["high"] for bar in triple),
                    min(bar["low"] for bar in triple),
                    triple[2]["close"],
                ),
                sum(bar.get("volume") or 0 for bar in triple),
                safe_divide(
                    sum(price * size for price, size in vwap_inputs),
                    sum(size for _, size in vwap_inputs),
                ),
            )


def stream_order_silence_alerts(tables):
    times = [row.received_at for row in tables.venue_messages]
    monitored_markets = {
        market
        for row in tables.subaccounts
        if row.venue == "ftx"
        for market in row.markets or []
    } - {None}
    updates = group_by(get_order_updates(tables), lambda pair: pair[1]["market"])
    for check_time in clock(ceil_time(min(times), 2400), max(times), 2400):
        for market in monitored_markets:
            day_updates = [
                (row, order)
                for row, order in updates[market]
                if floor_time(check_time, 86400) <= row.received_at <= check_time
            ]
            statuses = {
                (row.subaccount, order["id"]): order["status"]
                for row, order in day_updates
            }
            last_closed_at = max(
                (
                    row.received_at
                    for row, order in day_updates
                    if order["status"] == "closed"
                ),
                default=None,
            )
            idle_seconds = (
                last_closed_at and (check_time - last_closed_at).total_seconds()
            )
            if not {"new", "open"} & set(statuses.values()) and (
                last_closed_at is None or idle_seconds >= 2400
            ):
                yield check_time, market, last_closed_at, idle_seconds
