"""Generate small input tables with far more malformed data and edge cases than production data.

All data is synthetic, including the deliberately corrupted JSON, CSV and FIX text.
Values have low cardinality so that ties, duplicates and boundary values are common, and each table is
skewed so that its first market holds about half of the rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2020, 3, 1, 23, 50, tzinfo=timezone.utc)
FUTURES = [
    "BTC-PERP",
    "ETH-0327",
    "ETH-0330",
    "XRP-20210326",
    "ETH-0315",
    "BTC-MOVE-0306",
]
EXCHANGE_SYMBOLS = [
    *(("ftx", name) for name in FUTURES[:3]),
    ("gateio", "EOS_USDT"),
    ("ftx", "É+ 1%/USD"),
    ("ftx", "007"),
]
SUBACCOUNTS = ["mm.one", "", "Büro"]
SOH = "\x01"


class RandomDataGenerator(random.Random):
    def hot(self, choices):
        """Return a skewed random choice, picking the first item (the hot key) about half of the time."""
        return choices[0] if self.random() < 0.45 else self.choice(choices)

    def rarely(self, default, *edge_cases, chance=0.06):
        """Return None or one of the edge cases with probability ``chance``, otherwise the default."""
        return self.choice([None, *edge_cases]) if self.random() < chance else default

    def price(self, base_price=10_000.0):
        return base_price + self.randint(-12, 12) / 4

    def size(self):
        return self.choice([0.1, 0.2, 0.3, 1.0, 2.5])

    def clock(self, count, steps=(0, 0, 0.25, 1, 4, 10.9, 11, -3), start=START):
        """Yield increasing sequence numbers with gaps, and timestamps with ties, gaps and out-of-order values."""
        seq, time = 0, start
        for _ in range(count):
            seq += self.randint(1, 1000)
            time += timedelta(
                seconds=self.choice(steps) if self.random() < 0.99 else 500
            )
            yield seq, time

    def with_copies(self, rows):
        return rows + [row for row in rows if self.random() < 0.05] + rows[3:4] * 30

    def json_text(self, document):
        document = {
            key: value for key, value in document.items() if self.random() > 0.01
        }
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        escaped = text.replace('"trade', '"\\u0074rade').replace(
            '"fills', '"\\u0066ills'
        )
        return self.rarely(
            text,
            "",
            text[: len(text) // 2],
            text[:-1],
            f"[{text}]",
            '"note"',
            escaped,
            chance=0.05,
        )


def feed_messages(dice):
    def make_levels(base_price, max_levels):
        noise = (0, 0, 1e-10)
        return [
            {
                "price": dice.rarely(
                    dice.price(base_price) + dice.choice(noise), "9", chance=0.002
                ),
                "amount": dice.choice([0, 1, 2.5, 7]),
            }
            for _ in range(dice.randint(0, max_levels))
        ]

    for seq, time in dice.clock(600, start=START + timedelta(hours=11, minutes=30)):
        message = {"timestamp": dice.rarely(time.isoformat(), "soon", chance=0.02)}
        message["localTimestamp"] = (time + timedelta(seconds=1)).strftime(
            "%Y-%m-%dT%H:%M:%S.%fZ"
        )
        msg_type = dice.choices(
            ["delta", "snapshot", "trade", "liquidation", "funding"], [55, 3, 32, 7, 3]
        )[0]
        if msg_type in ("delta", "snapshot"):
            max_levels = 60 if msg_type == "snapshot" else 4
            message |= {
                "bids": make_levels(9997, max_levels),
                "asks": make_levels(10_002, max_levels),
            }
            snapshot_fields = {
                "type": "book_snapshot",
                "name": "quote" if msg_type == "delta" else "depth",
            }
            message |= dice.choice(
                [
                    {"type": "book_change", "isSnapshot": msg_type == "snapshot"},
                    snapshot_fields,
                ]
            )
        else:
            message |= {
                "type": msg_type,
                "id": dice.rarely(dice.randint(1, 60)),
                "price": dice.rarely(dice.price()),
            }
            message |= {
                "amount": dice.size(),
                "side": dice.rarely(dice.choice(["buy", "sell", "bid", "ask"]), "Buy"),
            }
        exchange, symbol = dice.hot(EXCHANGE_SYMBOLS)
        yield {
            "seq": seq,
            "exchange": exchange,
            "symbol": symbol,
            "line": dice.json_text(message),
        }


def book_snapshots(dice):
    rows = []
    for seq, time in dice.clock(450):
        exchange, symbol = dice.hot(EXCHANGE_SYMBOLS)
        row = {"seq": seq, "time": time, "exchange": exchange, "symbol": symbol}
        for side, best, step in (
            ("bid", dice.price(9999), -0.1),
            ("ask", dice.price(10_001), 0.1),
        ):
            depth = dice.choice([0, 1, 3, *[20] * 12])
            for level in range(20):
                price, size = (
                    (best + step * level, dice.choice([0.0, 1.0, 2.5]))
                    if level < depth
                    else (math.nan, None)
                )
                row[f"{side}price{level}"] = dice.rarely(price, math.nan, chance=0.02)
                row[f"{side}size{level}"] = dice.rarely(size, math.nan, chance=0.02)
        rows.append({**rows[-1], "seq": seq} if rows and dice.random() < 0.1 else row)
    rows[0]["time"] = datetime(2018, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    rows[1] |= {
        "time": START - timedelta(days=4),
        "exchange": "ftx",
        "symbol": "BTC-PERP",
    }
    return dice.with_copies(rows)


def market_trades(dice):
    rows = [
        {
            "seq": seq,
            "time": time,
            **dict(
                zip(
                    ("exchange", "symbol"),
                    dice.hot([*EXCHANGE_SYMBOLS, ("ftx", "EOS-1399")]),
                )
            ),
            "trade_id": dice.rarely(2**40 + seq),
            "price": dice.rarely(dice.price(), math.nan),
            "size": dice.rarely(dice.size(), math.nan, 0.0),
            "side": dice.rarely(dice.choice(["buy", "sell"]), "bid", "ask", "BUY"),
            "liquidation": dice.rarely(dice.random() < 0.2),
        }
        for seq, time in dice.clock(350)
    ]
    rows[1] |= {
        "time": START - timedelta(days=3),
        "exchange": "ftx",
        "symbol": "BTC-PERP",
    }
    return dice.with_copies(rows)


def minute_bars(dice):
    rows = []
    for symbol, count in (("LONG", 420), ("A/B c", 70), ("TWO", 2), ("ONE", 1)):
        minute = int(START.timestamp()) // 60 + dice.randint(0, 14)
        close = 100.0
        for _ in range(count):
            minute += dice.choices(
                [1, 2, 9, 25, 130, 0, -2], [45, 10, 25, 12, 1, 4, 3]
            )[0]
            open_ = close
            close = round(close + dice.randint(-6, 6) / 10, 1)
            high = max(open_, close) + dice.choice([0, 0.1, 0.3])
            low = min(open_, close) - dice.choice([0, 0.2])
            ohlcv = {
                "open": open_,
                "close": close,
                "high": high,
                "low": low,
                "volume": dice.size(),
            }
            ohlcv = {
                name: dice.rarely(value, math.nan, chance=0.01)
                for name, value in ohlcv.items()
            }
            rows.append({"symbol": symbol, "time": minute * 60_000, **ohlcv})
    rows.sort(key=lambda row: row["time"] + dice.randint(0, 30) * 60_000)
    return [{"seq": 3 * index, **row} for index, row in enumerate(rows)]


def order_ticks(dice):
    for index, (seq, _) in enumerate(dice.clock(700)):
        event = dice.rarely(dice.choice("BBBAAAT"), "b", "H")
        price = (
            100 + dice.randint(-30, 2) * (-0.5 if event == "A" else 0.5)
            if dice.random() < 0.6
            else 100.0
        )
        symbol, day = dice.hot([("AAA", 2), ("AAA", 3), ("B,B", 2)])
        time_ms = 33_000_000 + index * 36_000
        yield {
            "seq": seq,
            "trade_date": date(2020, 3, day),
            "event": event,
            "symbol": symbol,
            "exchange": "LUMX",
            "id_num": dice.rarely(
                str(dice.choice([1, dice.randint(1, 8), dice.randint(1, 150)])), ""
            ),
            "qty": dice.rarely(
                dice.choice([0.0, 100.0, 100.0, 200.0, 0.1]), -100.0, math.nan
            ),
            "price": dice.rarely(
                dice.choice([f"{price:g}", f"{price:.4f}", f"{price:.8f}9"]),
                "",
                "n/a",
                "-1",
            ),
            "time_ms": dice.rarely(time_ms, 0, time_ms - 5_000_000),
        }


def order_log_lines(dice):
    actions = [
        "new",
        "confirm_new",
        "pending_mass_cancel",
        "confirm_cxl",
        "fill",
        "cancel",
        "mass_cancel",
        "reject",
    ]
    row_counts = {
        "a/om.log": 260,
        "b c+d/om.log": 50,
        "flat/tidy_om.csv": 30,
        "é/om.log": 0,
        "a/custom.log": 5,
        "c/om.log": 1,
    }
    for path, count in row_counts.items():
        lines = [
            "2020-03-01 23:50:00.1,orderid,price,size,fillqty,action,state,side,leavesqty,sym,a,b,c,d,e"
        ]
        for _, time in dice.clock(count, steps=(0.000101, 0.02, 1.25, 20, -0.001)):
            fields = [
                f"{time:%Y-%m-%d %H:%M:%S.%f}",
                str(dice.choice([-1, -1, *range(count // 8 + 1)])),
                "99.5",
                "2",
                "1e0",
            ]
            fields += [
                dice.choice(actions),
                " Sent",
                "1",
                "",
                dice.choice(["BTCUSDP", "EOSUSDT"]),
                "Limit",
                "GTC",
            ]
            fields += [
                dice.choice(["", '"Post,Reject"', '"say ""ö"", twice"']),
                "",
                dice.choice(["", "ladder"]),
            ]
            line = ",".join(fields)
            if "tidy" not in path:
                fields[0] = dice.choices(
                    [
                        fields[0],
                        f"{time:%Y%m%dT%H:%M:%S.%f}"[:-2],
                        "2020-02-30 10:00:00.1",
                        fields[0][:19],
                    ],
                    [12, 6, 1, 1],
                )[0]
                fields[dice.choice([1, 2, 7])] = (
                    dice.rarely(fields[1], "n/a", "NaN", "1.5") or ""
                )
                line = ",".join(
                    [*fields, "0", "0"][
                        : dice.choices(range(12, 18), [1, 3, 3, 15, 3, 1])[0]
                    ]
                )
                line = (
                    dice.rarely(
                        line, line[:9] + "\0\0" + line[9:], line[:-9], "x", chance=0.1
                    )
                    or ""
                )
            lines.append(line)
        yield from (
            {"source_file": path, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        )


def fix_log(dice):
    def make_body(msg_type):
        if msg_type in "WX":
            fields = [f"55={dice.hot(['BTCUSDP', 'ETHH20'])}", "268=9"]
            for _ in range(dice.randint(0, 12 if msg_type == "W" else 3)):
                fields += [
                    f"279={dice.randint(0, 3)}",
                    f"269={dice.choice('000111234')}",
                    f"270={dice.price()}",
                ]
                fields += [
                    f"271={dice.choice(['0', '1', '2.5', '2.5', 'x'])}",
                    "272=20200301-23:50:00.5",
                    f"1057={dice.randint(1, 3)}",
                ]
            return fields
        if msg_type in "D8":
            group_fields = dice.choices(
                [
                    "453=2",
                    "448=a",
                    "448=b",
                    "447=D",
                    "802=1",
                    "523=x",
                    "803=1",
                    "136=1",
                    "137=2",
                    "9411=k=v",
                ],
                k=12,
            )
            return [
                f"11={dice.hot(range(9))}",
                "55=BTCUSDP",
                f"150={dice.choice('0123488')}",
                "58=遅延",
                "58=größe 10=1",
                "453=1",
                *group_fields,
            ]
        seq_num = seq_nums[session, 1]
        return {
            "A": [f"108={dice.choice([1, 10])}"],
            "2": [
                f"7={dice.randint(0, seq_num + 2)}",
                f"16={dice.choice([0, seq_num // 2, seq_num + 9])}",
            ],
            "4": [f"36={dice.choice([1, seq_nums[session, direction] + 4, 'x'])}"],
        }.get(msg_type, [])

    def make_message():
        msg_type = (
            dice.choices("WX82A40", [2, 25, 10, 4, 1, 1, 2])[0]
            if direction == 0
            else dice.choice("DDD0X84")
        )
        seq_nums[session, direction] += dice.choices([1, 0, 3, -2], [20, 2, 1, 1])[0]
        comp_ids = ["DESK", dice.hot(["HUB", "HUB", "hub"])][:: 1 if direction else -1]
        fields = [
            f"35={msg_type}",
            f"49={comp_ids[0]}",
            f"56={comp_ids[1]}",
            f"34={seq_nums[session, direction]}",
        ]
        fields += [
            f"52={time:%Y%m%d-%H:%M:%S.%f}",
            dice.choice(["43=Y", "43=N"]),
            *make_body(msg_type),
        ]
        fields = [
            dice.rarely(field, "noise", field.split("=")[0], chance=0.02)
            for field in fields
        ]
        text = "".join(field + SOH for field in fields if field)
        text = f"8={dice.rarely('FIX.4.4', 'FIX.4.2')}{SOH}9={dice.rarely(len(text), 5)}{SOH}{text}"
        return f"{text}10={dice.rarely(f'{sum(map(ord, text)) % 256:03}', '999')}{SOH}"

    seq_nums = {
        (session, direction): 2 for session in (7, 2**33) for direction in (0, 1)
    }
    for seq, time in dice.clock(320):
        session, direction = dice.hot([7, 7, 2**33]), dice.choice([0, 0, 1])
        text = "".join(make_message() for _ in range(dice.choice([1, 1, 1, 2, 3])))
        yield {
            "seq": seq,
            "session_id": session,
            "direction": direction,
            "msg": dice.rarely(text, text[:-1], text + "8=FI", "", f"10=0{SOH}"),
        }


def venue_messages(dice):
    def make_order():
        status = dice.rarely(
            dice.choice(["new", "open", "closed", "closed"]), "triggered"
        )
        order_id = dice.randint(1, 12)
        fields = {
            "id": dice.rarely(order_id),
            "market": dice.rarely(FUTURES[order_id % 2 * order_id // 2]),
            "status": status,
        }
        fields |= {
            "clientId": dice.rarely(
                str(dice.randint(1, 2000)), "manual-1", "9" * 19, "-5"
            ),
            "type": "limit",
        }
        return fields | {
            "side": "buy",
            "price": dice.rarely(dice.price()),
            "size": 1,
            "filledSize": 0,
            "remainingSize": 1.0,
        }

    def make_candle(cast=float):
        return {
            name: dice.rarely(cast(dice.price()), chance=0.02)
            for name in ("open", "high", "low", "close")
        }

    def make_batch(factory):
        return [factory() for _ in range(dice.randint(0, 3))]

    def make_event_time():
        return time + timedelta(milliseconds=dice.choice([-900, 0, 0, 0.4, 1, 7]))

    def make_balances():
        amounts = ["100", "100.00000000", "100.1", "99.9", "0"]
        return {
            coin: {
                "available": dice.rarely(dice.choice(amounts), ""),
                "freeze": dice.rarely("0.5", "x"),
            }
            for coin in dice.sample(["EOS", "USDT", "eos"], 2)
        }

    def make_futures_trade():
        liquidation = dice.choice([True, False, "true", "false", None])
        return {
            "id": dice.rarely(dice.randint(1, 12)),
            "price": dice.price() + 1e-10,
            "size": 1,
            "side": "buy",
            "liquidation": liquidation,
            "time": make_event_time().isoformat(),
        }

    def make_spot_trade():
        return {
            "id": dice.randint(1, 12),
            "time": make_event_time().timestamp(),
            "price": dice.rarely("3.5", ""),
            "amount": "2",
            "type": "sell",
        }

    def make_fill():
        fields = {
            "id": dice.rarely(dice.randint(1, 110)),
            "future": dice.rarely(dice.hot(FUTURES[:2])),
            "orderId": 2**40,
        }
        fields |= {
            "price": dice.price(),
            "size": dice.rarely(dice.choice([0.1, 0.2, 0.3]), 0),
            "side": dice.rarely(dice.choice(["buy", "sell"]), chance=0.01),
        }
        return fields | {
            "fee": dice.rarely(0.07),
            "feeRate": 0.0007,
            "liquidity": "maker",
            "time": dice.rarely(time.isoformat(), "late"),
        }

    def make_spot_order():
        fields = {
            "id": 5,
            "market": "EOS_USDT",
            "type": dice.rarely(dice.randint(1, 2)),
            "price": dice.rarely(str(dice.price(5)), ""),
        }
        return fields | {
            "filledAmount": dice.rarely("1.5"),
            "dealFee": dice.rarely("0.01", ""),
            "mtime": dice.rarely(make_event_time().timestamp()),
        }

    def make_five_minute_bar():
        end = START + timedelta(minutes=5 * dice.randint(0, 70))
        fields = {
            "timestamp": dice.rarely(end.isoformat()),
            "symbol": dice.rarely(dice.hot(["XBTUSD", "ETHUSD"])),
        }
        return (
            fields
            | make_candle()
            | {
                "volume": dice.rarely(dice.choice([0, 0, 5, 40])),
                "vwap": dice.rarely(dice.price(), chance=0.3),
            }
        )

    futures_factories = {
        "ticker": lambda: {
            "bid": dice.rarely(dice.price()),
            "bidSize": 1,
            "ask": 1e-7,
            "askSize": 2e7,
            "last": 1.5,
            "time": make_event_time().timestamp(),
        },
        "trades": lambda: make_batch(make_futures_trade),
        "orders": make_order,
        "open_orders": lambda: make_batch(make_order) + make_batch(make_order),
        "fills": make_fill,
        "candles": lambda: make_batch(
            lambda: {
                "startTime": dice.rarely(START.isoformat()),
                "volume": 3.0,
                **make_candle(),
            }
        ),
        "Fills": make_fill,
    }
    spot_factories = [
        lambda: {
            "method": "trades.update",
            "params": [
                dice.rarely("EOS_USDT", "eos_usdt"),
                make_batch(make_spot_trade),
            ],
        },
        lambda: {
            "method": "order.update",
            "params": [dice.rarely(dice.randint(1, 3)), make_spot_order()],
        },
        lambda: {"method": "balance.update", "params": make_batch(make_balances)},
        lambda: {"id": 4, "result": make_balances()},
        lambda: {
            "id": dice.choice([5, 6, 7]),
            "result": {
                "period": dice.choice([14400, 86400, 60]),
                **make_candle(str),
                "baseVolume": "2.675",
                "quoteVolume": dice.rarely("-0.125", ""),
            },
        },
    ]
    for seq, time in dice.clock(
        900,
        steps=(0, 0.5, 9.5, 60, 120, -5),
        start=START - timedelta(hours=4, minutes=30),
    ):
        venue = dice.choices(["ftx", "gateio", "bitmex"], [6, 3, 1])[0]
        subaccount = dice.rarely(dice.hot(SUBACCOUNTS))
        if venue == "ftx":
            channel = dice.choices(list(futures_factories), [3, 9, 14, 1, 17, 1, 1])[0]
            payload = {
                "type": dice.rarely(
                    dice.choice(["update", "history"]), "subscribed", "error"
                ),
                "channel": channel,
            }
            payload |= {
                "market": dice.rarely(dice.hot(FUTURES)),
                "data": dice.rarely(futures_factories[channel](), chance=0.02),
            }
        elif venue == "gateio":
            subaccount = dice.rarely(
                dice.hot(["spot.eos", "spot.idle", "spot.unknown"])
            )
            payload = dice.choices(spot_factories, [2, 4, 4, 1, 2])[0]() | {
                "error": dice.rarely(None, {"code": 1})
            }
        else:
            payload = {
                "table": dice.rarely("tradeBin5m"),
                "data": make_batch(make_five_minute_bar),
            }
        yield {
            "seq": seq,
            "received_at": time,
            "venue": venue,
            "subaccount": subaccount,
            "payload": dice.json_text(payload),
        }


def account_polls(dice):
    def make_amount():
        return dice.rarely(
            dice.choice([0.0, 0.004, 2.675, -0.125, 1234.567895, dice.price()]),
            math.nan,
        )

    def make_position(market):
        fields = {
            "future": dice.rarely(market),
            "side": dice.rarely("buy"),
            "entry_price": make_amount(),
        }
        fields["net_size"] = dice.rarely(dice.choice([0.0, 0.5, 0.75, -2.0]), math.nan)
        for name in (
            "open_size",
            "cost",
            "estimated_liquidation_price",
            "recent_pnl",
            "unrealized_pnl",
            "realized_pnl",
        ):
            fields[name] = 1.0 if name == "open_size" else make_amount()
        return fields | {
            "recent_average_open_price": dice.rarely(10_000.000004),
            "recent_break_even_price": make_amount(),
        }

    def make_bbo_fractions(base_fraction):
        return {
            name: dice.rarely(
                base_fraction + dice.choice([0, 0, 0.00005]), math.nan, chance=0.02
            )
            for name in ("at_bbo_fraction", "near_bbo_fraction")
        }

    for index, (_, time) in enumerate(
        dice.clock(
            60, steps=(60, 240, 600, 1800), start=START - timedelta(days=1, hours=5)
        )
    ):
        for subaccount in SUBACCOUNTS:
            pnl = {
                "A": dice.choice([3, 0.005, "7", None, True]),
                "B": dice.choice([-2.67, 1e-3]),
            }
            day = dice.rarely(
                f"{time:%a, %d %b %Y} 00:00:00 GMT",
                "pending",
                "Fri, 28 Feb 2020 00:00:00 GMT",
            )
            responses = {
                "account": {
                    name: make_amount()
                    for name in (
                        "total_account_value",
                        "total_position_size",
                        "collateral",
                        "free_collateral",
                    )
                },
                "wallets": [
                    {
                        "coin": dice.rarely(coin),
                        "free": make_amount(),
                        "total": dice.rarely(
                            dice.choice([0.0, 0.004, 2.675]), math.nan
                        ),
                        "usd_value": make_amount(),
                    }
                    for coin in ("USD", "ETH")
                ],
                "positions": [
                    make_position(market)
                    for market in dice.sample(FUTURES, dice.randint(0, 5))
                ],
                "pnl": dice.json_text(
                    {
                        "today": dice.choice([1, 2]),
                        "pnlByDay": {"1": pnl},
                        "totalPnl": pnl,
                    }
                ),
                "maker_month": [
                    {
                        "market": market,
                        **make_bbo_fractions(dice.choice([0.125, 0.5, 0.3])),
                    }
                    for market in dice.sample(FUTURES, 3)
                ],
                "maker_day": [
                    {
                        "market": dice.rarely(market, chance=0.02),
                        "date": day,
                        **make_bbo_fractions(index // 2 / 100),
                    }
                    for market in FUTURES[:3]
                ],
            }
            yield {
                "polled_at": time,
                "subaccount": subaccount,
                **{name: dice.rarely(value) for name, value in responses.items()},
            }


def hedge_requests(dice):
    rows = [
        {
            "request_id": f"{seq}-0",
            "requested_at": time,
            "symbol": dice.rarely(
                dice.hot(["BTCUSDP", "ETHH20", "XRPH21"]), "btcusdp", ""
            ),
            "side": dice.rarely(dice.choice(["buy", "sell"]), "BUY"),
            "size": dice.rarely(
                dice.choice(["0.5", "-2", "0.00", "3"]), "lots", "1e3", "+1"
            ),
            "subaccount": dice.rarely(dice.hot(SUBACCOUNTS), "nobody"),
        }
        for seq, time in dice.clock(
            150, steps=(0, 60, 600), start=START - timedelta(days=1, hours=6)
        )
    ]
    return dice.with_copies(rows)


def market_listings(dice):
    extra_markets = [
        ("ftx", "USDT-PERP"),
        ("ftx", "EOS-1227"),
        ("gateio", "BTC_USDT"),
        ("gateio", "XRP_USDT"),
        ("other", "BTC-PERP"),
    ]
    rows = [
        {
            "exchange": exchange,
            "name": name,
            "fetched_at": datetime(2020, 3, day, 0, 5, tzinfo=timezone.utc),
            "source": dice.choice(["live"] * 6 + ["expired"]),
            "type": dice.rarely("perpetual" if "PERP" in name else "future", "move"),
            "enabled": dice.rarely(dice.random() < 0.7),
            "price_increment": dice.rarely(
                dice.choice([0.5, 0.5, 10.0, 5e-7]), 0.0, math.nan
            ),
            "size_increment": dice.rarely(dice.choice([0.001, 100.0, 1e-9])),
            "expiry": dice.rarely(
                f"2020-03-0{dice.randint(1, 5)}T03:00:00+{dice.choice(['00', '05'])}:00",
                "never",
                chance=0.3,
            ),
            "listed_at": dice.choice(
                [
                    " 2019-09-04 22:08:27  ",
                    "2020-03-03 03:44:46.208707",
                    "2019-01-01 00:00:00",
                    "soon",
                    None,
                ]
            ),
            "volume_usd_24h": dice.rarely(dice.choice([5.0, 9.0]), math.nan),
            "maker_fee": dice.rarely(-5e-5, math.nan, chance=0.3),
            "taker_fee": dice.rarely(7e-4),
        }
        for day in (1, 2, 3)
        for exchange, name in dict.fromkeys(
            [*(("ftx", name) for name in FUTURES), *EXCHANGE_SYMBOLS, *extra_markets]
        )
        if dice.random() < 0.9
    ]
    return dice.with_copies(rows)


def subaccounts(_):
    rows = [
        (
            "mm.one",
            "ftx",
            ["BTC-PERP", "ETH-0327", "BTC-PERP", "NEVER-PERP", None],
            None,
            None,
        ),
        ("", "ftx", ["ETH-0330"], None, None),
        ("Büro", "ftx", ["BTC-PERP", "BTC-MOVE-0306"], None, None),
        ("idle", "ftx", None, None, None),
        ("spot.eos", "gateio", ["EOS_USDT", "BTC_USDT"], "EOS", 100.0),
        ("spot.idle", "gateio", [], "EOS", None),
    ]
    return [
        dict(zip(("subaccount", "venue", "markets", "coin", "starting_balance"), row))
        for row in rows
    ]


TABLE_GENERATORS = (
    *(
        feed_messages,
        book_snapshots,
        market_trades,
        minute_bars,
        order_ticks,
        order_log_lines,
    ),
    *(
        fix_log,
        venue_messages,
        account_polls,
        hedge_requests,
        market_listings,
        subaccounts,
    ),
)


def write_edge_case_tables(folder, seed=1):
    """Write each input table to ``folder`` as Parquet, with its rows in random order."""
    for generator in TABLE_GENERATORS:
        rng = RandomDataGenerator(f"{generator.__name__}-{seed}")
        rows = list(generator(rng))
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        if generator is fix_log:
            table = table.set_column(
                2, "direction", table["direction"].cast(pa.int32())
            )
        pq.write_table(table, f"{folder}/{generator.__name__}.parquet")
