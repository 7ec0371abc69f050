"""Order flow signal: the sum of recent trades' signed notional, with exponential time decay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.codes import signed_amount
from tickframe.functions.numbers import known
from tickframe.functions.times import (
    MICROS_PER_SECOND,
    ceil_time,
    floor_time,
    micros_between,
)
from tickframe.operators.series import OrderedSeries
from tickframe.operators.timeseries import fill_gaps
from tickframe.sources.tables import MARKET_KEY

DECAY_SECONDS = 60
DEFAULT_WINDOW_SIZE = 10
EVALUATION_WINDOW_SIZES = (1, 2, 5, 10)

_NEUTRAL_BAND = 1e-9
_TRADE_STRUCT_EXPR = "struct(time, signed_notional)"


def compute_flow_at_trades(
    trades: DataFrame, window_size: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the flow at each trade over the last ``window_size`` trades, including the current one."""
    series = _priced_trades(trades, MARKET_KEY).history(
        "earlier", _TRADE_STRUCT_EXPR, max(window_size - 1, 1)
    )
    return series.project(
        "seq",
        *MARKET_KEY,
        "time",
        flow=f"signed_notional + {_decayed_sum_expr('earlier', window_size - 1, 'time')}",
        positive_flow="greatest(flow, 0)",
        negative_flow="IF(flow < 0, -flow, 0)",
    )


def compute_flow_on_grid(
    trades: DataFrame, seconds: int = 60, window_size: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the flow on a time grid spanning each market's first to last trade, including intervals without trades.

    Each grid point that follows a trade stores the latest trades; the remaining points are forward-filled.
    """
    series = _priced_trades(trades, MARKET_KEY).history(
        "earlier", _TRADE_STRUCT_EXPR, max(window_size - 1, 1)
    )
    # A market's first trade also emits the first grid point, which may precede the trade.
    grid_times_expr = f"array({ceil_time('time', seconds)}, IF(get(earlier, 0) IS NULL, {floor_time('time', seconds)}, NULL))"
    grid_trades = derive(series.rows, grid_time=f"explode({grid_times_expr})").where(
        "grid_time IS NOT NULL"
    )
    recent_expr = (
        f"IF(time <= grid_time, concat(array({_TRADE_STRUCT_EXPR}), earlier), array())"
    )
    sampled = aggregate(
        grid_trades,
        [*MARKET_KEY, "grid_time"],
        recent=f"slice(array_compact(max_by({recent_expr}, {series.position})), 1, {window_size})",
    )
    return project(
        fill_gaps(
            series.regroup(sampled, MARKET_KEY, ["grid_time"]), seconds, ["recent"]
        ),
        *MARKET_KEY,
        "grid_time",
        trades="size(recent)",
        last_trade_time="get(recent, 0).time",
        flow=_decayed_sum_expr("recent", window_size, "grid_time"),
    )


def evaluate_flow_predictions(
    trades: DataFrame, window_sizes: Sequence[int] = EVALUATION_WINDOW_SIZES
) -> DataFrame:
    """Compare each trade's side with the ``flow`` at the previous trade, once per ``window_size``.

    The ``outcome`` is ``matched`` if the flow's sign predicted the side, ``neutral`` if the flow was near zero,
    and ``unmatched`` otherwise. The window resets daily, so each day's first trade is excluded.
    """
    keys = [*MARKET_KEY, "day"]
    max_window = max(window_sizes)
    series = _priced_trades(derive(trades, day="to_date(time)"), keys).history(
        "earlier", _TRADE_STRUCT_EXPR, max_window
    )
    terms = {
        f"term_{index}": _decayed_notional_expr(
            "earlier", index, "get(earlier, 0).time"
        )
        for index in range(max_window)
    }
    decayed = series.where("size(earlier) > 0").derive(
        notional=signed_amount("signed_notional", "side"), **terms
    )
    map_entries = ", ".join(
        f"{size}, {' + '.join(reversed(list(terms)[:size]))}" for size in window_sizes
    )
    predictions = decayed.project(
        "seq",
        *keys,
        "time",
        "side",
        "notional",
        f"explode(map({map_entries})) AS (window_size, flow)",
    )
    return derive(
        predictions,
        outcome=f"""CASE WHEN abs(flow) <= {_NEUTRAL_BAND} THEN 'neutral'
            WHEN side = IF(flow > 0, 'buy', 'sell') THEN 'matched' ELSE 'unmatched' END""",
    )


def compute_flow_hit_rate(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``evaluate_flow_predictions`` into counts and notional by outcome, per market, day and window size."""
    return aggregate(
        outcomes,
        [*MARKET_KEY, "day", "window_size"],
        **{
            name: f"count_if(outcome = '{name}')"
            for name in ("matched", "unmatched", "neutral")
        },
        **{
            f"{name}_notional": f"sum(IF(outcome = '{name}', notional, 0))"
            for name in ("matched", "unmatched")
        },
    )


def _priced_trades(trades: DataFrame, keys: Sequence[str]) -> OrderedSeries:
    with_notional = project(
        trades,
        *keys,
        "time",
        "seq",
        "side",
        signed_notional=known(signed_amount("price * size", "side")),
    )
    return OrderedSeries.of(
        with_notional.where("signed_notional IS NOT NULL"),
        keys,
        ["time", "seq"],
        has_copies=True,
    )


def _decayed_sum_expr(trades_col: str, count: int, as_of: str) -> str:
    """Build SQL for the flow at time ``as_of`` over the first ``count`` elements of a trade array.

    The sum is unrolled because a higher-order function over the array would fall back from codegen.
    """
    return f"({' + '.join(['0D', *(_decayed_notional_expr(trades_col, index, as_of) for index in reversed(range(count)))])})"


def _decayed_notional_expr(trades_col: str, index: int, as_of: str) -> str:
    """Build SQL for one array element's decayed notional at time ``as_of``; its age is truncated to whole seconds."""
    trade_expr = f"get({trades_col}, {index})"
    age_expr = f"{micros_between(f'{trade_expr}.time', as_of)} DIV {MICROS_PER_SECOND}"
    return f"ifnull({trade_expr}.signed_notional * exp(({age_expr}) / -{DECAY_SECONDS}), 0)"
