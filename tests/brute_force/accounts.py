"""Reference implementations of the jobs that read account polls, hedge requests and market listings."""

import calendar
import math
import re
from decimal import Decimal

from tests.brute_force.common import (
    ceil_time,
    clock,
    get_latest_listings,
    to_decimal,
    parse_time_with_formats,
    group_by,
    round_half_even,
    to_instrument_name,
    parse_iso_time,
    json_number,
    parse_json_object,
)


def round_amount(value, places):
    return round_half_even(to_decimal(value), places)


def parse_http_time(text):
    return parse_time_with_formats(text, "%a, %d %b %Y %H:%M:%S GMT")


def held(poll):
    return {
        position["future"]: position
        for position in poll.positions or []
        if position and position["future"] is not None and position["net_size"]
    }


def get_successful_polls(tables):
    polls = sorted(
        (poll for poll in tables.account_polls if poll.positions is not None),
        key=lambda poll: poll.polled_at,
    )
    return group_by(polls, lambda poll: poll.subaccount)


def is_live_future(listing):
    return (listing.exchange, listing.source) == ("ftx", "live") and listing.type in (
        "perpetual",
        "future",
    )


def wallet_view(tables):
    for poll in tables.account_polls:
        for wallet in poll.wallets or []:
            if wallet and wallet["coin"] is not None and wallet["total"] != 0:
                balances = (
                    round_amount(wallet[name], 2)
                    for name in ("free", "total", "usd_value")
                )
                yield poll.polled_at, poll.subaccount, wallet["coin"], *balances


def position_view(tables):
    for poll in tables.account_polls:
        for market, position in held(poll).items():
            yield (
                *(
                    poll.polled_at,
                    poll.subaccount,
                    market,
                    to_instrument_name(market) or "",
                ),
                *(position["side"], position["net_size"], position["open_size"]),
                *(round_amount(position[name], 5) for name in ("entry_price", "cost")),
                *(
                    round_amount(position[name], 5)
                    for name in ("recent_average_open_price", "recent_break_even_price")
                ),
                round_amount(position["estimated_liquidation_price"], 2),
                (
                    round_amount(position["recent_pnl"], 2)
                    if position["recent_pnl"]
                    else None
                ),
                *(
                    round_amount(position[name], 2)
                    for name in ("unrealized_pnl", "realized_pnl")
                ),
            )


def position_search(tables):
    matches = [
        row
        for row in position_view(tables)
        if any("eth" in str(cell).lower() for cell in row)
    ]
    matches.sort(key=lambda row: (-row[13], row[0], row[2], row[1]))
    return [
        (n, *row[:3], row[4], row[5], row[13], len(matches))
        for n, row in enumerate(matches[5:10], 6)
    ]


def stream_position_table(tables):
    for subaccount, (*_, poll) in get_successful_polls(tables).items():
        for market, position in held(poll).items():
            values = (
                abs(position["net_size"]),
                position["side"],
                round_amount(position["recent_average_open_price"], 5),
            )
            yield subaccount, market, to_instrument_name(
                market
            ) or "", *values, poll.polled_at


def closed_positions(tables):
    for subaccount, polls in get_successful_polls(tables).items():
        for prev_poll, poll in zip(polls, polls[1:]):
            for market in held(prev_poll).keys() - held(poll).keys():
                yield subaccount, market, poll.polled_at, prev_poll.polled_at, held(
                    prev_poll
                )[market]["net_size"]


def amounts(poll):
    pnl = parse_json_object(poll.pnl) or {}
    pnl_maps = (pnl.get("pnlByDay") or {}).get(str(pnl.get("today"))), pnl.get(
        "totalPnl"
    )
    totals = (
        sum(to_decimal(json_number(amount)) for amount in (by_market or {}).values())
        for by_market in pnl_maps
    )
    fields = (
        "total_account_value",
        "total_position_size",
        "collateral",
        "free_collateral",
    )
    return [*(to_decimal(poll.account[name]) for name in fields), *totals]


def account_summary(tables):
    for time, polls in group_by(
        (p for p in tables.account_polls if p.account is not None),
        lambda p: p.polled_at,
    ).items():
        for poll in polls:
            yield time, False, poll.subaccount or "Main", *(
                round_half_even(amount, 2) for amount in amounts(poll)
            )
        totals = map(sum, zip(*map(amounts, polls)))
        yield time, True, "all", *(
            round_half_even(total, 4 if n == 1 else 2) for n, total in enumerate(totals)
        )


def compute_quoting_stats(tables):
    """Yield quoting statistics for each poll time and market.

    Each row holds the daily and monthly (deep, BBO) fractions, the number of possible checks so far in each
    period, and the quoting subaccounts.
    """
    assigned_markets = {
        row.subaccount: row.markets or []
        for row in tables.subaccounts
        if row.subaccount
    }
    entries = []
    for poll in tables.account_polls:
        current_day_entries = [
            e
            for e in poll.maker_day or []
            if e
            and (day := parse_http_time(e["date"]))
            and day.date() == poll.polled_at.date()
        ]
        for period, period_entries in (
            ("day", current_day_entries),
            ("month", poll.maker_month or []),
        ):
            for entry in filter(None, period_entries):
                if entry["market"] is not None and entry[
                    "market"
                ] in assigned_markets.get(poll.subaccount, []):
                    entries.append(
                        {
                            **entry,
                            "period": period,
                            "time": poll.polled_at,
                            "who": poll.subaccount,
                        }
                    )
    for (time, market), rows in sorted(
        group_by(entries, lambda entry: (entry["time"], entry["market"])).items()
    ):
        day, month = (
            [
                sum(to_decimal(row[name]) for row in rows if row["period"] == period)
                for name in ("near_bbo_fraction", "at_bbo_fraction")
            ]
            for period in ("day", "month")
        )
        day_checks = 2 * time.hour + (time.minute > 30)
        yield time, market, day, month, day_checks, day_checks + 48 * (
            time.day - 1
        ), sorted({row["who"] for row in rows})


def maker_stats(tables):
    for (
        time,
        market,
        day,
        month,
        day_checks,
        month_checks,
        subaccounts,
    ) in compute_quoting_stats(tables):
        yield (
            *(
                time,
                market,
                *(round_half_even(fraction, 4) for fraction in day),
                *(round_half_even(fraction * day_checks, 2) for fraction in day),
            ),
            *(round_half_even(fraction, 4) for fraction in month),
            *(
                round_half_even(month[0] * month_checks, 2),
                math.ceil(month[1] * month_checks),
                ",".join(subaccounts),
            ),
        )


def maker_targets(tables):
    for time, market, _, (deep, bbo), _, checks, _ in compute_quoting_stats(tables):
        days = calendar.monthrange(time.year, time.month)[1]
        days_left = max(days - time.day, 1)
        deep, bbo = (
            48 * days * Decimal("0.50") - deep * checks,
            48 * days * Decimal("0.15") - bbo * checks,
        )
        yield time, market, days_left, *(
            max(math.ceil(shortfall / days_left), 0)
            for shortfall in (deep + 10, bbo + 5, deep, bbo)
        )


def stream_maker_trend_alerts(tables):
    times = [poll.polled_at for poll in tables.account_polls]
    check_times = group_by(
        clock(ceil_time(min(times), 600), max(times), 600),
        lambda check_time: check_time.date(),
    )
    for (market, day), rows in group_by(
        maker_stats(tables), lambda row: (row[1], row[0].date())
    ).items():
        changes = [
            row
            for prev_row, row in zip([None, *rows], rows)
            if prev_row is None or prev_row[2:4] != row[2:4]
        ]
        for check_time in check_times[day]:
            recent_changes = [row for row in changes if row[0] <= check_time][-3:]
            deep = [row[2] for row in recent_changes]
            bbo = [row[3] for row in recent_changes]
            if (
                len(recent_changes) == 3
                and deep[0] < deep[1] < deep[2]
                and bbo[0] < bbo[1] < bbo[2]
            ):
                yield check_time, market, recent_changes[2][0], *deep, *bbo


def stream_hedge_decisions(tables):
    markets = group_by(
        filter(is_live_future, get_latest_listings(tables).values()),
        lambda row: to_instrument_name(row.name),
    )
    polls = get_successful_polls(tables)
    for request in {row.request_id: row for row in tables.hedge_requests}.values():
        market = (
            request.symbol
            and min((row.name for row in markets[request.symbol]), default=None)
            or None
        )
        prior_polls = [
            poll
            for poll in polls[request.subaccount]
            if poll.polled_at <= request.requested_at
        ]
        position = held(prior_polls[-1]).get(market) if prior_polls else None
        notional = (
            position["net_size"]
            * round_amount(position["recent_average_open_price"], 5)
            if position
            else 0.0
        )
        has_required_fields = None not in (
            request.symbol,
            request.subaccount,
        ) and request.side in ("buy", "sell")
        size = (
            float(request.size)
            if has_required_fields
            and re.fullmatch(r"-?\d+(\.\d+)?", request.size or "")
            else None
        )
        rejections = {
            "invalid": size is None,
            "unknown_instrument": not market,
            "over_cap": notional > 5000,
            "zero_size": not size,
        }
        decision = next(
            (reason for reason, applies in rejections.items() if applies), "hedge"
        )
        order = (None, None)
        if decision == "hedge":
            order = "buy" if (size > 0) == (request.side == "buy") else "sell", abs(
                size
            )
        yield request.request_id, market, notional, decision, *order


def stream_instrument_master(tables):
    live_futures = sorted(
        filter(is_live_future, tables.market_listings), key=lambda row: row.fetched_at
    )
    for row in {row.name: row for row in live_futures}.values():
        fees = (-1.0 if fee is None else fee for fee in (row.maker_fee, row.taker_fee))
        increments = [
            None if increment is None else f"{increment:.8f}".rstrip("0").rstrip(".")
            for increment in (row.price_increment, row.size_increment)
        ]
        decimals = (
            increment and len(increment.partition(".")[2]) for increment in increments
        )
        size = (
            20000
            if row.name.startswith("BTC")
            else 7500 if row.name.startswith(("ETH", "EOS", "XRP")) else 4000
        )
        yield (
            row.name,
            to_instrument_name(row.name) or "",
            row.type,
            row.enabled,
            *fees,
            *increments,
            *decimals,
            size,
            row.fetched_at,
        )


def market_volume_ranking(tables):
    tiers = {
        "BTC": (2500, 20000),
        "ETH|XRP|EOS": (1500, 7500),
        "USDT": (250, 4000),
        "": (1000, 4000),
    }
    live = [
        row
        for row in get_latest_listings(tables).values()
        if (row.exchange, row.source) == ("ftx", "live")
    ]
    eligible = [
        row
        for row in live
        if row.volume_usd_24h is not None
        and not re.search("/USD|/BTC|MOVE|1227", row.name)
    ]
    for rank, row in enumerate(
        sorted(eligible, key=lambda row: (-row.volume_usd_24h, row.name)), 1
    ):
        award, size = next(
            tier for pattern, tier in tiers.items() if re.search(pattern, row.name)
        )
        yield row.name, rank, award, row.volume_usd_24h, size


def select_markets(tables):
    for row in get_latest_listings(tables).values():
        if instrument := to_instrument_name(row.name):
            coin = re.split("[-_]", row.name)[0]
            expiry = parse_iso_time(row.expiry)
            yield row.exchange, row.name, instrument, coin, row.type, row.enabled, expiry and expiry.date()
