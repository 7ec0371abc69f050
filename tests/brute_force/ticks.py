"""Brute-force reference implementations of the jobs that read order-level ticks."""

import re
from datetime import datetime, time, timedelta, timezone
from decimal import Decimal
from itertools import takewhile
from types import SimpleNamespace

from tests.brute_force.common import group_by

TICK_TYPES = {"B": "bid", "A": "ask", "T": "trade"}


def is_valid(tick):
    has_price = re.fullmatch(r"\d+(\.\d+)?", tick.price or "")
    has_id = tick.event == "T" or tick.id_num
    return bool(
        tick.event in TICK_TYPES
        and has_price
        and has_id
        and None not in (tick.qty, tick.time_ms)
        and tick.qty >= 0
    )


def get_price_units(tick):
    return int(Decimal(tick.price) * 10**8)


def get_tick_time(tick):
    return datetime.combine(tick.trade_date, time(), timezone.utc) + timedelta(
        milliseconds=tick.time_ms
    )


def group_by_book(ticks):
    return group_by(ticks, lambda tick: (tick.exchange, tick.symbol, tick.trade_date))


def group_valid_ticks(tables):
    return group_by_book(filter(is_valid, tables.order_ticks)).items()


class Book:
    def __init__(self, ticks=()):
        self.sides = {"bid": {}, "ask": {}}
        for tick in ticks:
            self.apply(tick)

    def apply(self, tick):
        orders = self.sides.get(TICK_TYPES[tick.event], {})
        previous = orders.pop(tick.id_num, None)
        if tick.qty > 0:
            price = get_price_units(tick) / 10**8
            keeps_priority = (
                previous and previous.price == price and tick.qty <= previous.qty
            )
            priority_seq = previous.since if keeps_priority else tick.seq
            orders[tick.id_num] = SimpleNamespace(
                id=tick.id_num, price=price, qty=tick.qty, since=priority_seq
            )

    def queue(self, side):
        return sorted(
            self.sides[side].values(),
            key=lambda o: (-o.price if side == "bid" else o.price, o.since),
        )

    def levels(self, side):
        return group_by(self.queue(side), lambda order: order.price)


def session_ticks(tables):
    for book_key, ticks in group_valid_ticks(tables):
        max_time_ms = ticks[0].time_ms
        for tick in ticks:
            max_time_ms = max(max_time_ms, tick.time_ms)
            if 34_200_000 <= max_time_ms < 57_600_000:
                yield tick.seq, *book_key, tick.event, tick.time_ms, max_time_ms


def order_queue_positions(tables):
    for book_key, ticks in group_valid_ticks(tables):
        book = Book(takewhile(lambda tick: tick.time_ms < 57_600_000, ticks))
        for side in book.sides:
            for queue in book.levels(side).values():
                for index, order in enumerate(queue):
                    yield (
                        *book_key,
                        side,
                        order.id,
                        order.price,
                        order.qty,
                        order.since,
                        index + 1,
                        sum(o.qty for o in queue[:index]),
                    )


def order_depth_ladder(tables):
    for book_key, ticks in group_valid_ticks(tables):
        book = Book(ticks)
        for side, orders in book.sides.items():
            totals = sum(order.qty for order in orders.values()), len(orders)
            for level, (price, queue) in zip(range(20), book.levels(side).items()):
                size = sum(order.qty for order in queue)
                yield *book_key, side, level, price, size, price * size, len(
                    queue
                ), *totals


def tick_book_replay(tables):
    empty_quote = SimpleNamespace(price=0.0, qty=0.0)
    for book_key, ticks in group_valid_ticks(tables):
        book = Book()
        for tick in ticks:
            book.apply(tick)
            bids, asks = book.queue("bid"), book.queue("ask")
            bid = (bids or [empty_quote])[0]
            ask = (asks or [empty_quote])[0]
            volumes = (sum(order.qty for order in side) for side in (bids, asks))
            yield tick.seq, *book_key, bid.price, ask.price, bid.qty, ask.qty, *volumes, len(
                bids
            ), len(
                asks
            )
