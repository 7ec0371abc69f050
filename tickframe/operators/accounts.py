"""Views over account polls. A null column means its API call failed; an empty array means there are no holdings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, lit, lower

from tickframe.frames import derive, project
from tickframe.functions.numbers import (
    DECIMAL_TYPE,
    to_decimal,
    to_decimal_or_zero,
    round_half_even,
    known,
)
from tickframe.functions.symbols import CURRENT_YEAR, to_instrument_label
from tickframe.operators.series import OrderedSeries, previous_row
from tickframe.sources.json_text import parse_object

# A poll's positions that have a non-zero net size.
_OPEN_POSITIONS_EXPR = f"filter(positions, entry -> entry.future IS NOT NULL AND {known('entry.net_size')} != 0)"

_NUMBER_AND_TIME_CHARS = set("0123456789.e-: ")
_PNL_SCHEMA = "today STRING, pnlByDay MAP<STRING, MAP<STRING, VARIANT>>, totalPnl MAP<STRING, VARIANT>"
_ACCOUNT_FIELDS = {
    "account_value": "total_account_value",
    "position_size": "total_position_size",
    "collateral": "collateral",
    "free_collateral": "free_collateral",
}


def wallet_view(polls: DataFrame) -> DataFrame:
    """Return the non-empty wallets at each poll, with balances rounded to two decimals."""
    wallets = project(polls, "polled_at", "subaccount", "inline(wallets)")
    return project(
        wallets.where("coin IS NOT NULL AND NOT total <=> 0"),
        "polled_at",
        "subaccount",
        "coin",
        **{name: round_half_even(name, 2) for name in ("free", "total", "usd_value")},
    )


def build_position_view(polls: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return the open positions at each poll, rounding PnL and liquidation price to two decimals and other prices to five."""
    return project(
        project(polls, "polled_at", "subaccount", f"inline({_OPEN_POSITIONS_EXPR})"),
        "polled_at",
        "subaccount",
        "future AS symbol",
        f"{to_instrument_label('future', year)} AS instrument",
        "side",
        "net_size",
        "open_size",
        entry_price=round_half_even("entry_price", 5),
        cost=round_half_even("cost", 5),
        avg_price=round_half_even("recent_average_open_price", 5),
        break_even_price=round_half_even("recent_break_even_price", 5),
        est_liq_price=round_half_even("estimated_liquidation_price", 2),
        recent_pnl=f"IF({known('recent_pnl')} != 0, {round_half_even('recent_pnl', 2)}, NULL)",
        unrealized_pnl=round_half_even("unrealized_pnl", 2),
        realized_pnl=round_half_even("realized_pnl", 2),
    )


def extract_holdings(polls: DataFrame) -> DataFrame:
    """Return each successful positions poll with its open positions in ``held``, using trader-facing field names."""
    position_struct = f"""named_struct('market', entry.future, 'net_size', entry.net_size, 'side', entry.side,
        'avg_px', {round_half_even("entry.recent_average_open_price", 5)})"""
    successful_polls = polls.where("positions IS NOT NULL")
    return project(
        successful_polls,
        "subaccount",
        "polled_at",
        held=f"transform({_OPEN_POSITIONS_EXPR}, entry -> {position_struct})",
    )


def find_closed_positions(polls: DataFrame) -> DataFrame:
    """Return each subaccount's positions that were open at one successful poll but not at the next."""
    series = OrderedSeries.of(extract_holdings(polls), ["subaccount"], ["polled_at"])
    closed_positions = (
        "filter(before.held, entry -> NOT array_contains(held.market, entry.market))"
    )
    return project(
        derive(
            series.running(before=previous_row("polled_at", "held")).rows,
            gone=f"explode({closed_positions})",
        ),
        "subaccount",
        "gone.market",
        closed_at="polled_at",
        last_seen_at="before.polled_at",
        last_net_size="gone.net_size",
    )


def account_summary(polls: DataFrame) -> DataFrame:
    """Summarise value, exposure, collateral and PnL per subaccount and poll, with a desk-wide total for each poll.

    Desk totals are summed before rounding.
    """
    measures = {
        name: to_decimal_or_zero(f"account.{field}")
        for name, field in _ACCOUNT_FIELDS.items()
    }
    measures["today_pnl"] = _sum_numeric_values(
        "try_element_at(doc.pnlByDay, doc.today)"
    )
    measures["pnl"] = _sum_numeric_values("doc.totalPnl")
    keys = ["polled_at", "subaccount"]
    amounts = project(
        parse_object(polls.where("account IS NOT NULL"), "pnl", _PNL_SCHEMA),
        *keys,
        **measures,
    )
    totals = amounts.groupingSets([keys, ["polled_at"]], *keys).agg(
        expr("grouping(subaccount) = 1 AS is_total"),
        *(expr(f"sum({name}) AS {name}") for name in measures),
    )
    rounded = {name: round_half_even(name, 2) for name in measures}
    rounded["position_size"] = (
        f"IF(is_total, {round_half_even('position_size', 4)}, {rounded['position_size']})"
    )
    label = "CASE WHEN is_total THEN 'all' WHEN subaccount = '' THEN 'Main' ELSE subaccount END"
    return project(totals, "polled_at", "is_total", subaccount=label, **rounded)


def search_page(
    df: DataFrame,
    query: str,
    sort_by: str,
    descending: bool,
    tiebreakers: Sequence[str],
    page: int,
    page_size: int,
) -> DataFrame:
    """Return one page (1-based) of the rows in which any column contains ``query``, ignoring case.

    Adds ``row_no`` and ``total_matches``. Each task keeps only the top rows up to the end of the page,
    which avoids a global sort of the matches.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page size count from 1")
    could_be_numeric = set(query.lower()) <= _NUMBER_AND_TIME_CHARS
    search_cols = [
        name
        for name, dtype in df.dtypes
        if could_be_numeric or dtype not in ("double", "timestamp")
    ]
    predicate = " OR ".join(
        f"contains(lower(string(`{name}`)), _text)" for name in search_cols
    )
    matches = (
        df.withColumn("_text", lower(lit(query)))
        .where(predicate or "false")
        .drop("_text")
    )
    order = [desc(sort_by) if descending else asc_nulls_last(sort_by), *tiebreakers]
    offset = (page - 1) * page_size
    page_rows = matches.orderBy(*order).offset(offset).limit(page_size)
    with_total = page_rows.withColumn(
        "total_matches", matches.selectExpr("count(*)").scalar()
    )
    row_number = F.row_number().over(
        Window.partitionBy("total_matches").orderBy(*order)
    )
    return with_total.withColumn("row_no", row_number.cast("bigint") + offset)


def _sum_numeric_values(map_expr: str) -> str:
    """Build SQL for the exact decimal sum of a JSON object's numeric values."""
    is_number = "schema_of_variant(amount) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    next_total = to_decimal(
        f"total + IF({is_number}, {to_decimal_or_zero('amount')}, 0)"
    )
    return f"ifnull(aggregate(map_values({map_expr}), CAST(0 AS {DECIMAL_TYPE}), (total, amount) -> {next_total}), 0)"
