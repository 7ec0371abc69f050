"""Public trades: liquidation flags, the prevailing book, tick normalisation and tapes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import derive, evaluate_once, project, top_per_key
from tickframe.functions.codes import side_code
from tickframe.functions.numbers import round_to_multiple, to_price_units
from tickframe.functions.symbols import CURRENT_YEAR, to_instrument_name
from tickframe.functions.times import floor_time
from tickframe.operators.instruments import get_latest_listings
from tickframe.operators.series import OrderedSeries, running_max
from tickframe.operators.snapshots import get_best_quotes
from tickframe.operators.timeseries import asof_join
from tickframe.session import materialize
from tickframe.sources.tables import MARKET_KEY

# A new subscriber to a tape is sent this many past trades.
TAPE_LENGTH = 40


def flag_liquidation_trades(messages: DataFrame) -> DataFrame:
    """The trades among decoded feed messages; ``liquidation`` says whether one, earlier or later, names the trade."""
    trade = [*MARKET_KEY, "trade_id"]
    # Stored apart, the ids have a known size: few are broadcast, many get a join that can split skew.
    named = materialize(
        project(
            messages.where("kind = 'liquidation'"), *trade, liquidation="true"
        ).distinct()
    )
    return (
        messages.where("kind = 'trade'")
        .join(named, trade, "left")
        .fillna(False, ["liquidation"])
    )


def with_prevailing_book(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the struct ``book``: the best quotes of the market's last snapshot at or before the trade."""
    return asof_join(
        trades,
        get_best_quotes(snapshots),
        MARKET_KEY,
        "time",
        "book",
        left_id="seq",
        right_id="seq",
    )


def get_latest_trades(trades: DataFrame, count: int = TAPE_LENGTH) -> DataFrame:
    """Each market's last distinct trades by time; ``recency`` is 1 for the newest.

    They lie within its last ``count`` active minutes, so only those are shuffled to be rid of copies.
    """
    timed = derive(trades, minute=floor_time("time", 60))
    last_minutes = top_per_key(
        project(timed, *MARKET_KEY, "minute").distinct(),
        MARKET_KEY,
        ["minute DESC"],
        count,
    )
    recent = timed.join(
        materialize(last_minutes), [*MARKET_KEY, "minute"], "left_semi"
    ).drop("minute")
    return top_per_key(
        recent.distinct(), MARKET_KEY, ["time DESC", "seq DESC"], count, rank="recency"
    )


def round_prices_to_tick(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Each distinct trade's price in hundred-millionths, rounded half-even to its market's current tick."""
    ticks = project(
        get_latest_listings(listings),
        "exchange",
        symbol="name",
        tick_units=to_price_units("price_increment"),
    )
    priced = project(
        trades,
        "seq",
        *MARKET_KEY,
        price_units=to_price_units("price"),
        side_code=side_code("side"),
    ).distinct()
    return project(
        priced.join(ticks.where("tick_units > 0"), list(MARKET_KEY), "left"),
        "seq",
        *MARKET_KEY,
        "price_units",
        "tick_units",
        rounded_units=round_to_multiple("price_units", "tick_units"),
        off_tick="rounded_units != price_units",
        side_code="side_code",
    )


def build_tape_entries(trades: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Decoded venue trades as entries of their instrument's channel; unnamed markets have no tape."""
    channel = (
        f"concat('stream:', venue, ':trades:', {to_instrument_name('market', year)})"
    )
    return project(
        evaluate_once(trades, "channel", channel).where("channel IS NOT NULL"),
        "channel",
        "concat(epoch_ms, '-', id) AS message_id",
        "seq",
        "round(price, 8) AS price",
        "round(size, 8) AS size",
        "side",
        "liquidation",
        "item",
        mark="struct(epoch_ms, id)",
    )


def drop_late_and_duplicate_entries(entries: OrderedSeries) -> DataFrame:
    """The ``tape_entries`` whose time and id exceed those of all before them: no repeats, nothing late."""
    marked = entries.running(high_mark=running_max("mark").before())
    return (
        marked.where("high_mark IS NULL OR mark > high_mark")
        .to_frame()
        .drop("high_mark")
    )
