"""Backtest performance of a trading rule.

All functions take a series of bars with ``open``, ``close`` and ``position``. A position change is
executed at the next bar's open, one unit per leg; a reversal closes one position and opens the opposite one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.codes import sign_label
from tickframe.operators.series import (
    OrderedSeries,
    running_count,
    running_last,
    running_max,
    running_sum,
)


@dataclass(frozen=True)
class Account:
    """Backtest account settings: starting cash, and commission as a fraction of each fill's price."""

    cash: float = 10_000
    commission_rate: float = 0.00075


DEFAULT_ACCOUNT = Account()


def fills(positions: OrderedSeries, account: Account = DEFAULT_ACCOUNT) -> DataFrame:
    """Return one row per leg, numbered from 1 by ``fill_no``. In a reversal, the closing leg comes first."""
    trade_bars = (
        _with_trades(positions)
        .where("traded != 0")
        .running(legs_before=running_sum("abs(traded)").before())
    )
    legs = trade_bars.project(
        "*", "stack(2, 'close', -held_before, 'open', holding) AS (leg, quantity)"
    )
    return project(
        legs.where("quantity != 0"),
        *positions.keys,
        "ifnull(legs_before, 0) + IF(leg = 'close', 1, abs(traded)) AS fill_no",
        "start AS time",
        "leg",
        "quantity",
        price="open",
        commission=_commission_expr("open", account),
    )


def compute_equity_curve(
    positions: OrderedSeries, account: Account = DEFAULT_ACCOUNT
) -> OrderedSeries:
    """Add ``holding``, ``cash``, the ``value`` at each close, and ``drawdown`` and ``max_drawdown`` in percent.

    A split series is materialized with its trades and then scanned three times: to aggregate each segment's cash
    and peak, to find each segment's maximum drawdown, and to produce the result.
    """
    trade_cost = f"traded * open + abs(traded) * {_commission_expr('open', account)}"
    bars = positions.keep("open", "close", "position").reusable()
    with_balance = (
        _with_trades(bars)
        .reusable()
        .running_balance(change=f"-({trade_cost})", mark="holding * close")
    )
    with_equity = with_balance.derive(
        cash=f"{account.cash} + balance",
        value=f"{account.cash} + worth",
        peak=f"{account.cash} + greatest(best, 0)",
    )
    with_drawdown = with_equity.derive(
        drawdown="try_divide(100 * (peak - value), peak)"
    )
    return with_drawdown.running(max_drawdown=running_max("drawdown"))


def build_trade_log(
    positions: OrderedSeries, account: Account = DEFAULT_ACCOUNT
) -> DataFrame:
    """Return one row per closed trade, with both legs, its PnL, and the account state after the closing bar."""
    trade_bars = compute_equity_curve(positions, account).where("traded != 0")
    with_entry = trade_bars.running(
        entry=running_last("IF(holding != 0, struct(start, open), NULL)").before(),
        trade_no=running_count("held_before != 0"),
        bought=running_sum("traded * open"),
    )
    # Realised PnL is the cumulative cash flow, excluding the leg opened on this bar.
    closed_trades = with_entry.where("held_before != 0").derive(
        opencomm=_commission_expr("entry.open", account),
        closecomm=f"opencomm + {_commission_expr('open', account)}",
        profitloss="held_before * (open - entry.open)",
        pnlcomm="profitloss - closecomm",
        totalpnl="holding * open - bought",
        totalpnlcomm=f"holding * open + abs(holding) * {_commission_expr('open', account)} + balance",
    )
    return closed_trades.project(
        *positions.keys,
        "trade_no",
        "entry.start AS opentime",
        "IF(held_before > 0, 'long', 'short') AS type",
        f"{sign_label('held_before')} AS onopen",
        "held_before AS openquant",
        "entry.open AS openprice",
        "opencomm",
        "start AS closetime",
        f"{sign_label('-held_before')} AS onclose",
        "-held_before AS closequant",
        "open AS closeprice",
        "closecomm",
        "profitloss",
        "pnlcomm",
        "cash AS finalcash",
        "value AS finalvalue",
        "totalpnl",
        "totalpnlcomm",
        "drawdown",
        "max_drawdown AS maxdrawdown",
    )


def results(positions: OrderedSeries, account: Account = DEFAULT_ACCOUNT) -> DataFrame:
    """Return the final account state of each series, with its ``rank`` by net profit within its symbol.

    Sums use decimal arithmetic, so the rounded amounts do not depend on how the bars were partitioned.
    """
    price = "try_cast(open AS DECIMAL(24, 12))"
    totals = aggregate(
        _with_trades(positions).rows,
        positions.keys,
        number_trades="sum(abs(traded))",
        total_commissions=_commission_expr(
            f"double(sum(abs(traded) * {price}))", account
        ),
        bought=f"double(sum(traded * {price}))",
        marked=f"max_by(holding * close, {positions.position})",
    )
    cash = f"{account.cash} - bought - total_commissions"
    final_balances = derive(
        totals,
        total_cash=_round_to_cents(cash),
        total_value=_round_to_cents(f"{cash} + marked"),
        net_profit=_round_to_cents(f"{cash} + marked - {account.cash}"),
    )
    return project(
        final_balances,
        *positions.keys,
        "total_cash",
        "total_value",
        "net_profit + total_commissions AS gross_profit",
        "total_commissions",
        "net_profit",
        f"try_divide(net_profit, {account.cash} / 100) AS net_profit_percent",
        "number_trades",
        rank="rank() OVER (PARTITION BY symbol ORDER BY net_profit DESC)",
    )


def _with_trades(positions: OrderedSeries) -> OrderedSeries:
    """Add the position held before and after each bar's open, and the signed quantity ``traded`` at that open."""
    lagged = positions.keep("open", "close", "position").history(
        "wanted", "position", 2
    )
    return lagged.derive(
        holding="ifnull(get(wanted, 0), 0)",
        held_before="ifnull(get(wanted, 1), 0)",
        traded="holding - held_before",
    ).drop("wanted")


def _commission_expr(price: str, account: Account) -> str:
    return f"({account.commission_rate}D * {price})"


def _round_to_cents(amount: str) -> str:
    return f"double(bround(try_cast({amount} AS DECIMAL(38, 9)), 2))"
