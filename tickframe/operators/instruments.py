"""Transforms over venue market listings that select the markets to archive and quote."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickframe.frames import aggregate, derive, latest_per_key, project, union_all
from tickframe.functions.numbers import to_decimal, known
from tickframe.functions.symbols import (
    CURRENT_YEAR,
    to_instrument_label,
    to_instrument_name,
    to_lake_name,
    to_venue_symbol,
)
from tickframe.functions.times import parse_iso_time

IS_FUTURE = "exchange = 'ftx' AND type IN ('perpetual', 'future')"
IS_LIVE_FUTURE = f"{IS_FUTURE} AND source = 'live'"

# Market-making programme tiers: (coins, award for quoting them, quote size in USD).
_PROGRAMME_TIERS = (
    (("BTC",), 2500, 20000),
    (("ETH", "XRP", "EOS"), 1500, 7500),
    (("USDT",), 250, 4000),
)
_OTHER_AWARD, _OTHER_SIZE = 1000, 4000

# Markets whose names contain any of these substrings are excluded from the programme.
_EXCLUDED_MARKET_PATTERNS = ("/USD", "/BTC", "MOVE", "1227")

# The spot market that is archived whether or not the desk trades it.
_BENCHMARK_SPOT_MARKET = "BTC_USDT"

_UNKNOWN_FEE = -1


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each market."""
    return latest_per_key(listings, ["exchange", "name"], ["fetched_at"])


def add_market_names(markets: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Add the venue symbol, instrument label (empty if none) and lake name of each ``market`` for ``year``."""
    with_symbol = derive(
        markets, current_year=str(year), symbol=to_venue_symbol("market", year)
    )
    return derive(
        with_symbol,
        instrument=to_instrument_label("symbol", year),
        lake_name=to_lake_name("symbol", year),
    )


def build_archive_plan(
    listings: DataFrame, subaccounts: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Select the markets to archive for the day before each listing was fetched.

    Futures are included while live, and once more on their expiry date. Spot markets are included if the
    desk trades their coin. Markets without an instrument name are marked ``skip``.
    """
    traded_coins = project(subaccounts, "coin", is_traded="true").distinct()
    enriched = derive(
        listings,
        archive_date="date_sub(to_date(fetched_at), 1)",
        expiry_date=f"to_date({parse_iso_time('expiry')})",
        coin="substring_index(name, '_', 1)",
    ).join(traded_coins, "coin", "left")
    just_expired = "exchange = 'ftx' AND source = 'expired' AND type = 'future' AND expiry_date = to_date(fetched_at)"
    future_filter = f"(({IS_LIVE_FUTURE}) OR ({just_expired})) AND (enabled OR expiry_date >= archive_date)"
    spot_filter = (
        f"exchange = 'gateio' AND (is_traded OR name = '{_BENCHMARK_SPOT_MARKET}')"
    )
    selected = project(
        enriched.where(f"({future_filter}) OR ({spot_filter})"),
        "archive_date",
        "exchange",
        market="name",
    ).distinct()
    with_instrument = derive(selected, instrument=to_instrument_name("market", year))
    return derive(with_instrument, action="IF(instrument IS NULL, 'skip', 'archive')")


def build_market_list(listings: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return the latest listing of every perpetual and future, live or expired."""
    futures = derive(
        get_latest_listings(listings).where(IS_FUTURE),
        instrument=to_instrument_name("name", year),
    )
    return project(futures, "name AS market", "instrument", "type", "enabled", "expiry")


def select_markets(
    listings: DataFrame,
    types: Sequence[str] | None = None,
    coins: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    active_on: date | None = None,
    expiring_on: date | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return the currently listed markets that have an instrument name and match all the given filters.

    A market is active on a day if it is still enabled or had not expired before that day.
    """
    markets = project(
        get_latest_listings(listings),
        "exchange",
        "name AS market",
        instrument=to_instrument_name("name", year),
        coin="split(name, '[-_]')[0]",
        type="type",
        enabled="enabled",
        expiry_date=f"to_date({parse_iso_time('expiry')})",
    ).where("instrument IS NOT NULL")
    for column, allowed_values in (
        ("type", types),
        ("coin", coins),
        ("instrument", names),
    ):
        if allowed_values is not None:
            markets = markets.where(col(column).isin(list(allowed_values)))
    if active_on:
        markets = markets.where(col("enabled") | (col("expiry_date") >= active_on))
    return markets.where(col("expiry_date") == expiring_on) if expiring_on else markets


def get_first_listing_times(listings: DataFrame) -> DataFrame:
    """Return the time at which each futures ``market`` was first listed."""
    futures = get_latest_listings(listings).where("exchange = 'ftx'")
    return project(futures, market="name", listed_at=parse_iso_time("trim(listed_at)"))


def build_listing_calendar(
    markets: DataFrame, listing_times: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the listed, unexpired markets from ``build_market_list`` for each day in the date range.

    A missing or unparseable listing or expiry time is treated as unbounded. The number of names collected
    per day is limited by the size of the venue's catalogue.
    """
    start_date = f"DATE'{first_day}'"
    end_date = f"DATE'{last_day}'"
    active_ranges = derive(
        markets.join(
            aggregate(listing_times, ["market"], listed_at="min(listed_at)"),
            "market",
            "left",
        ),
        since=f"greatest(to_date(listed_at), {start_date})",
        until=f"least(to_date({parse_iso_time('expiry')}), {end_date})",
    )
    full_range = project(
        markets.sparkSession.range(1, numPartitions=1), since=start_date, until=end_date
    )
    days = derive(
        union_all(active_ranges, full_range).where("since <= until"),
        day="explode(sequence(since, until))",
    )
    instruments_expr = "array_join(sort_array(collect_list(instrument)), ',')"
    return aggregate(
        days, ["day"], market_count="count(market)", instruments=instruments_expr
    )


def build_instrument_master(listings: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return reference data for each live futures listing: name, tick size, lot size, fees and quote size."""
    return project(
        listings.where(IS_LIVE_FUTURE),
        "name AS market",
        f"{to_instrument_label('name', year)} AS instrument",
        "type",
        "enabled",
        maker_fee=f"ifnull({known('maker_fee')}, {_UNKNOWN_FEE})",
        taker_fee=f"ifnull({known('taker_fee')}, {_UNKNOWN_FEE})",
        tick_size=_format_decimal("price_increment"),
        min_size=_format_decimal("size_increment"),
        price_precision="length(split_part(tick_size, '.', 2))",
        size_precision="length(split_part(min_size, '.', 2))",
        mm_size=f"{_programme_tier_expr('startswith')}.size",
        fetched_at="fetched_at",
    )


def rank_markets_by_volume(listings: DataFrame) -> DataFrame:
    """Rank the programme's eligible live markets by 24-hour volume, with their award and quote size."""
    eligible = derive(
        get_latest_listings(listings), volume=known("volume_usd_24h")
    ).where(
        f"exchange = 'ftx' AND source = 'live' AND volume IS NOT NULL AND NOT {_name_matches_any('contains', _EXCLUDED_MARKET_PATTERNS)}"
    )
    return project(
        derive(eligible, tier=_programme_tier_expr("contains")),
        "name AS book",
        "row_number() OVER (PARTITION BY exchange ORDER BY volume DESC, name) AS rank",
        "tier.award",
        "volume",
        "tier.size",
    )


def _programme_tier_expr(match_func: str) -> str:
    """Return SQL for the ``award`` and ``size`` of the first tier with a coin satisfying ``match_func(name, coin)``."""

    def tier_struct(award: int, size: int) -> str:
        return f"named_struct('award', {award}, 'size', {size})"

    when_clauses = (
        f"WHEN {_name_matches_any(match_func, coins)} THEN {tier_struct(award, size)}"
        for coins, award, size in _PROGRAMME_TIERS
    )
    return f"(CASE {' '.join(when_clauses)} ELSE {tier_struct(_OTHER_AWARD, _OTHER_SIZE)} END)"


def _name_matches_any(match_func: str, patterns: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(f"{match_func}(name, '{pattern}')" for pattern in patterns)
        + ")"
    )


def _format_decimal(number: str) -> str:
    """Return SQL that formats a number to at most eight decimal places, without exponent or trailing zeros."""
    return f"format_number({to_decimal(number)}, '0.########')"
