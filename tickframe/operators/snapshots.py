"""Order book snapshots: wide and array layouts, top-of-book quotes and update classification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.book import (
    MIDPRICE,
    SIDES,
    get_book_depth,
    clamped_spread,
    side_volume,
)
from tickframe.functions.numbers import known, or_zero
from tickframe.functions.times import floor_time
from tickframe.operators.series import OrderedSeries, previous_row
from tickframe.sources.tables import MARKET_KEY

TOP_OF_BOOK_COLUMNS = ("bid_price", "bid_size", "ask_price", "ask_size")
LEVEL_ARRAY_COLUMNS = ("bid_prices", "bid_sizes", "ask_prices", "ask_sizes")

_MEASURES = ("price", "size")


def to_level_arrays(wide_df: DataFrame) -> DataFrame:
    """Replace the per-level columns with arrays, best level first, omitting levels without a price or size."""
    depth = get_book_depth(wide_df.columns)
    other_columns = [
        name
        for name in wide_df.columns
        if name.lower() not in _wide_column_exprs(depth)
    ]
    is_present = " AND ".join(
        f"{known(f'level.{measure}')} IS NOT NULL" for measure in _MEASURES
    )

    def build_levels_expr(side: str) -> str:
        levels = ", ".join(
            f"named_struct('price', {side}price{n}, 'size', {side}size{n})"
            for n in range(depth)
        )
        return f"filter(array({levels}), level -> {is_present})"

    sides_df = project(
        wide_df, *other_columns, **{side: build_levels_expr(side) for side in SIDES}
    )
    return project(
        sides_df,
        *other_columns,
        **{
            f"{side}_{measure}s": f"{side}.{measure}"
            for side in SIDES
            for measure in _MEASURES
        },
    )


def to_wide(books_df: DataFrame, depth: int = 20) -> DataFrame:
    """Replace the level arrays with a price and a size column per level; missing levels are null."""
    return project(
        books_df,
        *(name for name in books_df.columns if name not in LEVEL_ARRAY_COLUMNS),
        **_wide_column_exprs(depth),
    )


def classify_updates(quotes: OrderedSeries) -> OrderedSeries:
    """Add the clamped ``spread`` and an ``update_kind`` describing the change from the previous row.

    The kind is ``spread_update`` if the spread changed, else ``bbo_update`` if a best price or size changed, else
    ``l2_update``. The input must have the four ``TOP_OF_BOOK_COLUMNS``, with 0 for an empty side, and their
    previous values in the struct ``before``. A null ``before`` is treated as an empty book.
    """
    previous = {name: f"ifnull(before.{name}, 0)" for name in TOP_OF_BOOK_COLUMNS}
    bbo_changed = " OR ".join(
        f"{name} != {previous[name]}" for name in TOP_OF_BOOK_COLUMNS
    )
    return quotes.derive(
        spread=clamped_spread("bid_price", "ask_price"),
        update_kind=f"""CASE WHEN spread != {clamped_spread(previous["bid_price"], previous["ask_price"])} THEN 'spread_update'
            WHEN {bbo_changed} THEN 'bbo_update' ELSE 'l2_update' END""",
    ).drop("before")


def compute_top_of_book(wide_df: DataFrame) -> DataFrame:
    """Compute the best levels, side volumes, clamped spread, mid price and update kind of each distinct snapshot.

    The mid price is the bid for a locked or crossed book, and null for a one-sided book.
    """
    depth = get_book_depth(wide_df.columns)
    quotes_df = project(
        wide_df,
        "seq",
        "time",
        *MARKET_KEY,
        **{
            f"{side}_{measure}": or_zero(f"{side}{measure}0")
            for side in SIDES
            for measure in _MEASURES
        },
        **{f"{side}_volume": side_volume(side, depth) for side in SIDES},
    )
    series = OrderedSeries.of(quotes_df, MARKET_KEY, ["seq"], has_copies=True)
    return classify_updates(
        series.running(before=previous_row(*TOP_OF_BOOK_COLUMNS))
    ).project(
        *quotes_df.columns,
        "spread",
        midprice="IF(bid_price > 0 AND ask_price > 0, bid_price + spread / 2, NULL)",
        update_kind="update_kind",
    )


def compute_spread_activity(wide_df: DataFrame, minutes_ahead: int = 2) -> DataFrame:
    """Count spread changes per minute and pair each count with the mid price ``minutes_ahead`` active minutes later.

    A minute is active if the spread changed in it; the later mid is taken at that minute's first change.
    """
    spread = clamped_spread(or_zero("bidprice0"), or_zero("askprice0"))
    quotes_df = project(
        wide_df, *MARKET_KEY, "time", "seq", spread=spread, midprice=MIDPRICE
    )
    series = OrderedSeries.of(quotes_df, MARKET_KEY, ["time", "seq"], has_copies=True)
    changes = series.running(before=previous_row("spread")).where(
        "spread != ifnull(before.spread, 0)"
    )
    per_minute_df = aggregate(
        derive(changes.rows, minute=floor_time("time", 60)),
        [*MARKET_KEY, "minute"],
        spread_changes="count(*)",
        first_midprice=f"min_by(midprice, {series.position})",
    )
    active_minutes = series.regroup(per_minute_df, MARKET_KEY, ["minute"])
    with_history = active_minutes.history(
        "earlier", "struct(minute, spread_changes)", minutes_ahead
    )
    lagged = with_history.derive(origin=f"get(earlier, {minutes_ahead - 1})").where(
        "origin IS NOT NULL"
    )
    return lagged.project(
        *MARKET_KEY, "origin.*", later_minute="minute", later_midprice="first_midprice"
    )


def get_best_quotes(wide_df: DataFrame) -> DataFrame:
    """Return the best bid, best ask and mid price of each snapshot, null where a side is empty."""
    return project(
        wide_df,
        *MARKET_KEY,
        "time",
        "seq",
        bid_price=known("bidprice0"),
        ask_price=known("askprice0"),
        midprice=MIDPRICE,
    )


def _wide_column_exprs(depth: int) -> dict[str, str]:
    return {
        f"{side}{measure}{level}": f"get({side}_{measure}s, {level})"
        for side in SIDES
        for level in range(depth)
        for measure in _MEASURES
    }
