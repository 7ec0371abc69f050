"""Reference implementations of the jobs that read archived snapshots and trades."""

import math
from bisect import bisect_right
from datetime import date, timedelta
from fractions import Fraction
from types import SimpleNamespace

import numpy as np

from tests.brute_force.common import (
    group_by_market,
    ceil_time,
    clock,
    get_latest_listings,
    deviation,
    to_decimal,
    floor_time,
    group_by,
    deduplicate_and_sort,
    lake_name,
    mean,
    deduplicate_by_seq,
    drop_nulls,
    safe_divide,
    update_kind,
)
from tests.brute_force.feed import split_anchored_bars, build_bar


def levels(row, side):
    return [
        (getattr(row, f"{side}price{n}"), getattr(row, f"{side}size{n}"))
        for n in range(20)
    ]


def volume(row, side):
    return sum(size or 0.0 for _, size in levels(row, side))


def midprice(row):
    return (
        None
        if row is None or None in (row.bidprice0, row.askprice0)
        else (row.bidprice0 + row.askprice0) / 2
    )


def measures(row):
    spread = None if midprice(row) is None else row.askprice0 - row.bidprice0
    bbo_imbalance = (
        None
        if None in (row.bidsize0, row.asksize0)
        else safe_divide(row.bidsize0, row.bidsize0 + row.asksize0)
    )
    return (
        spread,
        midprice(row),
        bbo_imbalance,
        safe_divide(volume(row, "bid"), volume(row, "bid") + volume(row, "ask")),
    )


def group_by_time_bucket(rows, key_fn):
    for seconds in (10, 30, 60):
        for (*key, start), bucket in group_by(
            rows, lambda row: (*key_fn(row), floor_time(row.time, seconds))
        ).items():
            yield (*key, f"{seconds}_second_bucketing", start), bucket


def filter_since_2019(rows):
    return [row for row in rows if row.time.year >= 2019]


def compute_book_features(rows, normalize_symbol):
    for key, bucket in group_by_time_bucket(
        rows, lambda row: (row.exchange, normalize_symbol(row.symbol))
    ):
        columns = zip(*map(measures, bucket))
        yield *key, len(bucket), *(
            agg_fn(column) for column in columns for agg_fn in (mean, deviation)
        )


def book_raw_to_intermediate(tables):
    for row in filter_since_2019(tables.book_snapshots):
        yield row.seq, row.exchange, lake_name(row.symbol), row.time, *measures(
            row
        ), *row.time.timetuple()[:3]


def book_intermediate_to_features(tables):
    return compute_book_features(filter_since_2019(tables.book_snapshots), lake_name)


def trades_raw_to_features(tables):
    for key, rows in group_by_time_bucket(
        filter_since_2019(tables.market_trades),
        lambda row: (row.exchange, row.symbol, lake_name(row.symbol)),
    ):
        prices = [row.price for row in rows]
        sizes = drop_nulls(row.size for row in rows)
        liquidations = [int(row.liquidation is True) for row in rows]
        sells = [int(row.side != "buy") for row in rows]
        yield (
            *key,
            *(len(rows), mean(prices), deviation(prices)),
            *(mean(sizes), deviation(sizes), sum(sizes) if sizes else None),
            *(mean(liquidations), deviation(liquidations), sum(liquidations)),
            *(mean(sells), len(rows) - sum(sells), sum(sells)),
        )


def lake_feature_lookup(tables):
    def matches_filter(exchange, bucket_width, time):
        return (exchange, bucket_width) == ("ftx", "60_second_bucketing") and date(
            2020, 2, 29
        ) <= time.date() <= date(2020, 3, 1)

    books = {
        (r[1], r[3]): r
        for r in book_intermediate_to_features(tables)
        if matches_filter(r[0], r[2], r[3])
    }
    trades = group_by(
        (r for r in trades_raw_to_features(tables) if matches_filter(r[0], r[3], r[4])),
        lambda r: (r[2], r[4]),
    )
    for key in books.keys() | trades.keys():
        book_stats = (
            (books[key][4], books[key][5], books[key][7])
            if key in books
            else (0, None, None)
        )
        sizes = drop_nulls(r[10] for r in trades[key])
        yield (
            *key,
            *book_stats,
            sum(r[5] for r in trades[key]),
            sum(r[13] for r in trades[key]),
            sum(sizes) if sizes else None,
        )


def book_levels(tables):
    for row in deduplicate_by_seq(tables.book_snapshots):
        sides = (
            [level for level in levels(row, side) if None not in level]
            for side in ("bid", "ask")
        )
        yield (
            row.seq,
            row.time,
            row.exchange,
            row.symbol,
            *([level[n] for level in side] for side in sides for n in (0, 1)),
        )


def top(row):
    bid, bid_size, ask, ask_size = (
        value or 0.0
        for value in (row.bidprice0, row.bidsize0, row.askprice0, row.asksize0)
    )
    return bid, bid_size, ask, ask_size, max(round(ask - bid, 8), 0.0)


def top_of_book(tables):
    for market, rows in group_by_market(
        deduplicate_by_seq(tables.book_snapshots)
    ).items():
        prev_quote = (0.0,) * 5
        for row in rows:
            bid, _, ask, _, spread = quote = top(row)
            mid = bid + spread / 2 if bid > 0 and ask > 0 else None
            volumes = volume(row, "bid"), volume(row, "ask")
            yield row.seq, row.time, *market, *quote[
                :4
            ], *volumes, spread, mid, update_kind(prev_quote, quote)
            prev_quote = quote


def spread_activity(tables):
    for market, rows in group_by_market(
        deduplicate_and_sort(tables.book_snapshots)
    ).items():
        spreads = [0.0] + [top(row)[4] for row in rows]
        changes = [
            row
            for row, prev_spread, spread in zip(rows, spreads, spreads[1:])
            if prev_spread != spread
        ]
        buckets = list(group_by(changes, lambda row: floor_time(row.time, 60)).items())
        for (minute, bucket), (lead_minute, lead_bucket) in zip(buckets, buckets[2:]):
            yield *market, minute, len(bucket), lead_minute, midprice(lead_bucket[0])


def build_book_lookup(tables):
    books = group_by_market(deduplicate_and_sort(tables.book_snapshots))

    def get_book_as_of(trade):
        candidates = books[trade.exchange, trade.symbol]
        count = bisect_right(candidates, trade.time, key=lambda row: row.time)
        return candidates[count - 1] if count else None

    return get_book_as_of


def trades_with_mid(tables):
    get_book_as_of = build_book_lookup(tables)
    for row in deduplicate_by_seq(tables.market_trades):
        book = get_book_as_of(row)
        quote = (
            (book.seq, book.time, book.bidprice0, book.askprice0)
            if book
            else (None,) * 4
        )
        yield row.seq, row.exchange, row.symbol, row.time, row.price, row.side, *quote, midprice(
            book
        )


def latest_trades(tables):
    for market, rows in group_by_market(
        deduplicate_and_sort(tables.market_trades)
    ).items():
        for recency, row in enumerate(rows[::-1][:40], 1):
            yield *market, recency, row.seq, row.time, row.trade_id, row.price, row.size, row.side


def trade_prices_on_tick(tables):
    tick_sizes = {
        key: int(to_decimal(row.price_increment) * 10**8)
        for key, row in get_latest_listings(tables).items()
    }
    for row in deduplicate_by_seq(tables.market_trades):
        scaled_price = None if row.price is None else int(to_decimal(row.price) * 10**8)
        tick_size = max(tick_sizes.get((row.exchange, row.symbol), 0), 0) or None
        rounded = (
            None
            if None in (scaled_price, tick_size)
            else round(Fraction(scaled_price, tick_size)) * tick_size
        )
        side_code = {"buy": 1, "bid": 1, "sell": 2, "ask": 2}.get(row.side, -1)
        yield (
            row.seq,
            row.exchange,
            row.symbol,
            scaled_price,
            tick_size,
            rounded,
            None if rounded is None else rounded != scaled_price,
            side_code,
        )


def get_priced_trades(tables):
    return [
        row
        for row in deduplicate_and_sort(tables.market_trades)
        if None not in (row.price, row.size)
    ]


def flow(trades, as_of):
    return sum(
        row.price
        * row.size
        * (1 if row.side == "buy" else -1)
        * math.exp(-((as_of - row.time) // timedelta(seconds=1)) / 60)
        for row in trades
    )


def order_flow(tables):
    get_book_as_of = build_book_lookup(tables)
    for market, rows in group_by_market(get_priced_trades(tables)).items():
        for count, row in enumerate(rows, 1):
            net_flow = flow(rows[max(count - 10, 0) : count], row.time)
            yield row.seq, *market, row.time, net_flow, max(net_flow, 0), max(
                -net_flow, 0
            ), midprice(get_book_as_of(row))


def order_flow_grid(tables):
    for market, rows in group_by_market(get_priced_trades(tables)).items():
        for grid_time in clock(
            floor_time(rows[0].time, 60), ceil_time(rows[-1].time, 60), 60
        ):
            count = bisect_right(rows, grid_time, key=lambda row: row.time)
            recent = rows[max(count - 10, 0) : count]
            yield *market, grid_time, len(recent), (
                recent[-1].time if recent else None
            ), flow(recent, grid_time)


def order_flow_matches(tables):
    for key, rows in group_by(
        get_priced_trades(tables),
        lambda row: (row.exchange, row.symbol, row.time.date()),
    ).items():
        for count, row in enumerate(rows[1:], 1):
            for window_size in (1, 2, 5, 10):
                net_flow = flow(
                    rows[max(count - window_size, 0) : count], rows[count - 1].time
                )
                matches_prediction = row.side == ("buy" if net_flow > 0 else "sell")
                outcome = (
                    "neutral"
                    if abs(net_flow) <= 1e-9
                    else "matched" if matches_prediction else "unmatched"
                )
                yield row.seq, *key, row.time, row.side, row.price * row.size, window_size, net_flow, outcome


def order_flow_hit_rate(tables):
    for key, rows in group_by(
        get_priced_trades(tables),
        lambda row: (row.exchange, row.symbol, row.time.date()),
    ).items():
        for window_size in (1, 2, 5, 10) if len(rows) > 1 else ():
            hits, misses, neutral = [], [], []
            for count, row in enumerate(rows[1:], 1):
                net_flow = flow(
                    rows[max(count - window_size, 0) : count], rows[count - 1].time
                )
                predicted_side = "buy" if net_flow > 0 else "sell"
                outcome_notionals = (
                    neutral
                    if abs(net_flow) <= 1e-9
                    else hits if row.side == predicted_side else misses
                )
                outcome_notionals.append(row.price * row.size)
            yield *key, window_size, len(hits), len(misses), len(neutral), sum(
                hits
            ), sum(misses)


def anchored_bars(tables):
    def make_event(row, price, size):
        return SimpleNamespace(**vars(row), trade=(None, price, size))

    events = [make_event(row, row.price, row.size) for row in get_priced_trades(tables)]
    events += [
        make_event(row, None, None) for row in deduplicate_by_seq(tables.book_snapshots)
    ]
    events.sort(key=lambda row: (row.time, row.trade[1] is None, row.seq))
    for market, rows in group_by_market(events).items():
        for bar_number, (trades, closing_event) in enumerate(
            split_anchored_bars(rows), 1
        ):
            yield *market, bar_number, *build_bar(trades, closing_event)


def midprice_dataset(tables):
    for market, rows in group_by_market(tables.book_snapshots).items():
        buckets = group_by(rows, lambda row: floor_time(row.time, 10))
        means = {
            start: mean(list(map(midprice, buckets[start])))
            for start in sorted(buckets)
        }
        means = {start: value for start, value in means.items() if value is not None}
        for prev_start, start in zip(means, list(means)[1:]):
            target = means.get(start + timedelta(seconds=60))
            if means[prev_start] and target is not None:
                yield *market, start, means[start], len(buckets[start]), means[
                    start
                ] / means[prev_start] - 1, target


def midprice_histograms(tables):
    for market, rows in group_by(midprice_dataset(tables), lambda row: row[:2]).items():
        for column_index, feature in enumerate(
            ("mean_midprice", "n_book_changes", "pct_change"), 3
        ):
            values = [row[column_index] for row in rows]
            low, high = min(values), max(values)
            if high - low < 1e-12:
                low, high = low - 0.5, high + 0.5
            bins = [
                min(math.floor(20 * (value - low) / (high - low) + 1e-7), 19)
                for value in values
            ]
            for n in range(20):
                yield *market, feature, n, low + n * (high - low) / 20, low + (
                    n + 1
                ) * (high - low) / 20, bins.count(n)


def fit_least_squares(rows):
    """Fit a linear regression; return the intercept and both coefficients, and whether the solution is unique."""
    features = np.array([(row[3], row[5]) for row in rows])
    target = np.array([row[6] for row in rows])
    feature_range = np.ptp(features, axis=0)
    scale = np.where(
        feature_range > 1e-12 * np.maximum(np.abs(features).max(axis=0), 1),
        feature_range,
        np.inf,
    )
    solution, _, rank, _ = np.linalg.lstsq(
        (features - features.mean(axis=0)) / scale, target - target.mean(), 1e-7
    )
    coefficients = solution / scale
    return (
        float(target.mean() - features.mean(axis=0) @ coefficients),
        *coefficients.tolist(),
    ), rank == 2


def midprice_forecast_scores(tables):
    for market, rows in group_by(midprice_dataset(tables), lambda row: row[:2]).items():
        if len(rows) < 20:
            continue
        train, test = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        (intercept, midprice_coef, pct_change_coef), is_unique = fit = (
            fit_least_squares(train)
        )
        errors = [
            intercept + midprice_coef * row[3] + pct_change_coef * row[5] - row[6]
            for row in test
        ]
        targets = [row[6] for row in test]
        r2 = (
            1 - mean([error**2 for error in errors]) / np.var(targets)
            if len(set(targets)) > 1
            else None
        )
        scores = (
            (*fit[0], r2, mean(list(map(abs, errors)))) if is_unique else (None,) * 5
        )
        yield *market, len(train), len(test), *scores, mean(
            [abs(row[6] - row[3]) for row in test]
        )
