"""Alerts that are evaluated at fixed check times and reset their state at midnight UTC.

Each alert has two steps. The first aggregates events into observations, and can be reapplied to the
union of its results. The second evaluates those observations to produce alerts for a range of checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.numbers import to_decimal
from tickframe.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    ceil_time,
    micros_between,
)
from tickframe.operators.quoting import pass_percent_expr
from tickframe.operators.series import OrderedSeries, previous_row
from tickframe.operators.timeseries import explode_range

SILENCE_SECONDS = 2400
TREND_SECONDS = 600

_KINDS = ("deep", "bbo")


@dataclass(frozen=True)
class CheckRange:
    """The checks numbered ``first`` through ``last`` inclusive; check n occurs at epoch second ``n * seconds``."""

    seconds: int
    first: int
    last: int

    def __post_init__(self):
        if SECONDS_PER_DAY % self.seconds:
            raise ValueError("the interval between checks must divide a day")

    @property
    def per_day(self) -> int:
        return SECONDS_PER_DAY // self.seconds

    @property
    def time(self) -> str:
        """SQL expression that converts the ``check_no`` column to the check's timestamp."""
        return f"timestamp_seconds(check_no * {self.seconds})"


def get_monitored_markets(subaccounts: DataFrame) -> DataFrame:
    """Return the futures markets that at least one subaccount is configured to quote."""
    return (
        project(subaccounts.where("venue = 'ftx'"), market="explode(markets)")
        .dropna()
        .distinct()
    )


def build_order_observations(
    updates: DataFrame, interval_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Convert order updates to observations for ``silence_alerts``, assigning each to the first check at or after it."""
    return project(
        _assign_first_check(updates, "received_at", interval_seconds),
        "symbol AS market",
        "subaccount",
        "order_id",
        "day",
        "check_no",
        "seq",
        is_open="status IN ('new', 'open')",
        closed_at="IF(status = 'closed', received_at, NULL)",
    )


def condense_activity(activity: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_order_observations`` to one row per order and check."""
    keys = ["market", "subaccount", "order_id", "day", "check_no"]
    return aggregate(
        activity,
        keys,
        seq="max(seq)",
        is_open="max_by(is_open, seq)",
        closed_at="max(closed_at)",
    )


def silence_alerts(
    activity: DataFrame,
    checks: CheckRange,
    markets: DataFrame,
    grace: int | None = None,
) -> DataFrame:
    """For each check, return the ``markets`` with no open orders and none closed in the last ``grace`` seconds.

    ``grace`` defaults to one check interval. ``activity`` is pre-aggregated, so each window spans at most one day of checks.
    """
    order_window = (
        "OVER (PARTITION BY market, subaccount, order_id, day ORDER BY check_no)"
    )
    order_states = derive(activity, stands=f"int(max_by(is_open, seq) {order_window})")
    changes = aggregate(
        derive(order_states, opened=f"stands - lag(stands, 1, 0) {order_window}"),
        ["market", "check_no"],
        opened="sum(opened)",
        closed_at="max(closed_at)",
    )
    midnight_check = checks.first - checks.first % checks.per_day
    grid = explode_range(markets, "check_no", f"{midnight_check}L", f"{checks.last}L")
    market_window = "OVER (PARTITION BY market, to_date(check_time) ORDER BY check_no)"
    market_states = derive(
        derive(grid, check_time=checks.time).join(
            changes, ["market", "check_no"], "left"
        ),
        open_orders=f"ifnull(sum(opened) {market_window}, 0)",
        last_close_at=f"max(closed_at) {market_window}",
    )
    idle_markets = project(
        market_states.where(f"check_no >= {checks.first} AND open_orders = 0"),
        "check_time",
        "market",
        "last_close_at",
        seconds_late=f"{micros_between('last_close_at', 'check_time')} / {MICROS_PER_SECOND}",
    )
    return idle_markets.where(
        f"seconds_late IS NULL OR seconds_late >= {checks.seconds if grace is None else grace}"
    )


def build_quoting_observations(pass_fractions: DataFrame) -> DataFrame:
    """Convert current-day pass fractions to observations for ``trend_alerts``."""
    return project(
        pass_fractions,
        "market",
        "polled_at",
        "today_deep",
        "today_bbo",
        day="to_date(polled_at)",
    )


def condense_readings(readings: DataFrame) -> DataFrame:
    """Aggregate to one reading per market and poll, even if the poll's subaccounts arrived separately."""
    sums = {f"today_{kind}": to_decimal(f"sum(today_{kind})") for kind in _KINDS}
    return aggregate(readings, ["market", "day", "polled_at"], **sums)


def trend_alerts(
    readings: DataFrame, checks: CheckRange, rising: bool = True
) -> DataFrame:
    """For each check, return the markets whose last three changed readings that day are strictly rising (or falling)."""
    rounded = derive(
        readings, **{kind: pass_percent_expr("today", kind) for kind in _KINDS}
    )
    series = OrderedSeries.of(rounded, ["market", "day"], ["polled_at"]).running(
        before=previous_row(*_KINDS)
    )
    changed = series.where("NOT before <=> struct(deep, bbo)").history(
        "earlier", "struct(deep, bbo)", 2
    )
    lag_prefixes = ("get(earlier, 1).", "get(earlier, 0).", "")
    reading_exprs = {
        f"{kind}_{n}": f"{prefix}{kind}"
        for kind in _KINDS
        for n, prefix in enumerate(lag_prefixes)
    }
    latest = aggregate(
        _assign_first_check(changed.rows, "polled_at", checks.seconds),
        ["market", "day", "check_no"],
        last_reading_at="max(polled_at)",
        **{name: f"max_by({expr}, polled_at)" for name, expr in reading_exprs.items()},
    )
    next_reading_check = (
        "lead(check_no) OVER (PARTITION BY market, day ORDER BY check_no)"
    )
    intervals = derive(
        latest,
        until=f"ifnull({next_reading_check}, (unix_date(day) + 1L) * {checks.per_day}) - 1",
    )
    comparison = "<" if rising else ">"
    trending = intervals.where(
        " AND ".join(
            f"{kind}_{n} {comparison} {kind}_{n + 1}" for kind in _KINDS for n in (0, 1)
        )
    )
    alerts = explode_range(
        trending,
        "check_no",
        f"greatest(check_no, {checks.first})",
        f"least(until, {checks.last})",
    )
    return project(
        alerts,
        f"{checks.time} AS check_time",
        "market",
        "last_reading_at",
        *reading_exprs,
    )


def _assign_first_check(
    events: DataFrame, time_col: str, interval_seconds: int
) -> DataFrame:
    """Add each event's ``day`` and the first ``check_no`` at or after it, dropping events after the day's last check."""
    check_time = ceil_time(time_col, interval_seconds)
    same_day_events = events.where(f"to_date({check_time}) = to_date({time_col})")
    return derive(
        same_day_events,
        day=f"to_date({time_col})",
        check_no=f"unix_seconds({check_time}) DIV {interval_seconds}",
    )
