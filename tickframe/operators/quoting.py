"""The desk's quoting obligations.

The venue checks every half hour whether the desk quotes at the best bid and offer (``bbo``) and near them
(``deep``), and reports the pass rate per subaccount and market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, project
from tickframe.functions.numbers import to_decimal, to_decimal_or_zero, round_half_even
from tickframe.functions.times import parse_http_time

CHECKS_PER_DAY = 48

# Check type -> (venue field, required monthly pass rate, safety margin in checks).
_OBLIGATIONS = {
    "deep": ("near_bbo_fraction", "0.50", 10),
    "bbo": ("at_bbo_fraction", "0.15", 5),
}

_CHECKS_TODAY = "(2 * hour(polled_at) + IF(minute(polled_at) > 30, 1, 0))"
_POSSIBLE_CHECKS = {
    "today": _CHECKS_TODAY,
    "month": f"({_CHECKS_TODAY} + {CHECKS_PER_DAY} * (day(polled_at) - 1))",
}


def compute_pass_rates(polls: DataFrame, subaccounts: DataFrame) -> DataFrame:
    """Compute unrounded pass rates per poll and market, summed over the market's assigned subaccounts.

    The columns are ``today_deep``, ``today_bbo``, ``month_deep``, ``month_bbo`` and ``subaccounts``.
    """

    def entries_expr(source: str, period: str) -> str:
        rate_fields = ", ".join(
            f"'{check_type}', entry.{field}"
            for check_type, (field, _, _) in _OBLIGATIONS.items()
        )
        entry_struct = (
            f"named_struct('market', entry.market, 'period', '{period}', {rate_fields})"
        )
        return f"ifnull(transform({source}, entry -> {entry_struct}), array())"

    today_entries = f"filter(maker_day, entry -> to_date({parse_http_time('entry.date')}) = to_date(polled_at))"
    all_entries = f"concat({entries_expr(today_entries, 'today')}, {entries_expr('maker_month', 'month')})"
    reported_rates = project(polls, "polled_at", "subaccount", f"inline({all_entries})")
    assignments = project(
        subaccounts.where("subaccount != ''"), "subaccount", market="explode(markets)"
    )
    return aggregate(
        reported_rates.join(assignments, ["subaccount", "market"], "left_semi"),
        ["polled_at", "market"],
        **{
            f"{period}_{check_type}": to_decimal(
                f"sum(IF(period = '{period}', {to_decimal_or_zero(check_type)}, 0))"
            )
            for period in _POSSIBLE_CHECKS
            for check_type in _OBLIGATIONS
        },
        subaccounts="array_join(sort_array(collect_set(subaccount)), ',')",
    )


def pass_percent_expr(period: str, check_type: str) -> str:
    """Return SQL that rounds a ``compute_pass_rates`` column to its published precision of four decimal places."""
    return round_half_even(f"{period}_{check_type}", 4)


def maker_stats(pass_rates: DataFrame) -> DataFrame:
    """Return the rounded rates from ``compute_pass_rates`` and the equivalent passed check counts (``snaps``)."""
    columns = {}
    for period in _POSSIBLE_CHECKS:
        columns |= {
            f"{period}_{check_type}_pct": pass_percent_expr(period, check_type)
            for check_type in _OBLIGATIONS
        }
        columns |= {
            f"{period}_{check_type}_snaps": round_half_even(
                _snaps(period, check_type), 2
            )
            for check_type in _OBLIGATIONS
        }
    columns["month_bbo_snaps"] = f"bigint(ceil({_snaps('month', 'bbo')}))"
    return project(
        pass_rates, "polled_at", "market", **columns, subaccounts="subaccounts"
    )


def compute_maker_targets(pass_rates: DataFrame) -> DataFrame:
    """Compute how many checks must pass per remaining day of the month. ``day`` targets include the safety margin."""
    days_in_month = "day(last_day(polled_at))"

    def target_expr(check_type: str, with_margin: bool) -> str:
        _, required_rate, margin = _OBLIGATIONS[check_type]
        required_checks = f"{CHECKS_PER_DAY} * {days_in_month} * {required_rate} + {margin if with_margin else 0}"
        shortfall = f"try_cast({required_checks} - {_snaps('month', check_type)} AS DECIMAL(18, 8))"
        return f"greatest(bigint(ceil({shortfall} / days_left)), 0)"

    return project(
        pass_rates,
        "polled_at",
        "market",
        days_left=f"greatest({days_in_month} - day(polled_at), 1)",
        **{
            f"day_{check_type}_target": target_expr(check_type, with_margin=True)
            for check_type in _OBLIGATIONS
        },
        **{
            f"ui_{check_type}_target": target_expr(check_type, with_margin=False)
            for check_type in _OBLIGATIONS
        },
    )


def _snaps(period: str, check_type: str) -> str:
    return to_decimal(f"{period}_{check_type} * {_POSSIBLE_CHECKS[period]}")
