"""Analytics over cleaned order-log rows. Order ids are unique only within their ``source_file``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.times import MICROS_PER_SECOND, micros_between
from tickframe.operators.percentiles import compute_exact_percentiles
from tickframe.operators.series import OrderedSeries, running_count
from tickframe.session import materialize

# Order state transitions whose latency is tracked.
TRANSITIONS = (
    ("new", "confirm_new"),
    ("new", "pending_mass_cancel"),
    ("pending_mass_cancel", "confirm_cxl"),
    ("pending_mass_cancel", "fill"),
)
PERCENTILES = {
    "percentile_10": 0.1,
    "percentile_50": 0.5,
    "percentile_90": 0.9,
    "percentile_99": 0.99,
    "percentile_99_99": 0.9999,
}

# Sentinel id for log lines that are not tied to a single order, such as mass cancels.
_NO_ORDER_ID = -1
_ORDER_KEYS = ["source_file", "orderid"]
_TRANSITION_KEYS = ["from_state", "to_state"]


def compute_transition_latencies(
    order_log: DataFrame, legacy: bool = False
) -> DataFrame:
    """Compute the signed latency in microseconds per order and transition, using each action's last log line.

    ``legacy`` matches older latency tables, which kept only the sub-second part.
    """
    actions = sorted({action for transition in TRANSITIONS for action in transition})
    last_times = aggregate(
        order_log.where(f"orderid != {_NO_ORDER_ID}"),
        _ORDER_KEYS,
        **{
            f"{action}_ts": f"max_by(ts, line_no) FILTER (WHERE action = '{action}')"
            for action in actions
        },
    )
    stack_args = ", ".join(
        f"'{start}', '{end}', {start}_ts, {end}_ts" for start, end in TRANSITIONS
    )
    unpivot_expr = f"stack({len(TRANSITIONS)}, {stack_args}) AS (from_state, to_state, from_ts, to_ts)"
    duration = micros_between("from_ts", "to_ts")
    latency = f"pmod({duration}, {MICROS_PER_SECOND})" if legacy else duration
    return derive(
        project(last_times, *_ORDER_KEYS, unpivot_expr), latency_us=latency
    ).where("latency_us IS NOT NULL")


def summarise_latencies(order_log: DataFrame, legacy: bool = False) -> DataFrame:
    """Compute the latency count, mean and exact percentiles per file and transition, in whole microseconds.

    Files without orders are excluded, and transitions that never occurred are zero-filled. Date and symbol
    come from the file's first row.
    """
    keys = ["source_file", *_TRANSITION_KEYS]
    lines = materialize(
        project(order_log, *_ORDER_KEYS, "line_no", "ts", "action", "sym")
    )
    files = aggregate(
        lines,
        ["source_file"],
        date="to_date(min_by(ts, line_no))",
        sym="min_by(sym, line_no)",
        has_orders=f"bool_or(orderid != {_NO_ORDER_ID})",
    )
    stack_args = ", ".join(f"'{start}', '{end}'" for start, end in TRANSITIONS)
    all_transitions = project(
        files.where("has_orders"),
        "*",
        f"stack({len(TRANSITIONS)}, {stack_args}) AS (from_state, to_state)",
    )
    stats = compute_exact_percentiles(
        compute_transition_latencies(lines, legacy), keys, "latency_us", PERCENTILES
    )
    return project(
        all_transitions.join(stats, keys, "left"),
        "source_file",
        "date",
        "sym",
        *_TRANSITION_KEYS,
        count="ifnull(count, 0)",
        **{name: f"ifnull(bround({name}), 0)" for name in ("average", *PERCENTILES)},
    )


def compute_daily_latency_sketch(
    latencies: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Compute the exact count and mean, and approximate percentiles, per day and transition across all files.

    Percentiles are accurate to within ``rank_error``. Sketches are built map-side and then merged, so a
    day's latencies are never collected in one task.
    """
    quantiles = ", ".join(f"{quantile}D" for quantile in PERCENTILES.values())
    daily_stats = aggregate(
        derive(latencies, date="to_date(from_ts)"),
        ["date", *_TRANSITION_KEYS],
        count="count(*)",
        average="double(sum(CAST(latency_us AS DECIMAL(19, 0)))) / count(*)",
        levels=f"percentile_approx(latency_us, array({quantiles}), {round(1 / rank_error)})",
    )
    percentile_exprs = {
        name: f"double(levels[{index}])" for index, name in enumerate(PERCENTILES)
    }
    return derive(daily_stats, **percentile_exprs).drop("levels")


def get_filled_order_history(order_log: DataFrame) -> DataFrame:
    """Return all log lines of every order with a fill, numbered by ``step`` in file order."""
    lines = materialize(
        project(
            order_log.where("orderid IS NOT NULL"),
            *_ORDER_KEYS,
            "line_no",
            "ts",
            "action",
            "fillqty",
        )
    )
    filled_orders = materialize(
        project(lines.where("action = 'fill'"), *_ORDER_KEYS).distinct()
    )
    history = OrderedSeries.of(
        lines.join(filled_orders, _ORDER_KEYS, "left_semi"), _ORDER_KEYS, ["line_no"]
    )
    return history.running(step=running_count()).project(
        "source_file",
        "line_no",
        "orderid",
        "int(step) AS step",
        "ts",
        "action",
        "fillqty",
    )


def cancel_attempts(order_log: DataFrame) -> DataFrame:
    """Count, per file, the attempts to cancel orders that were filled anyway."""
    order_counts = aggregate(
        order_log,
        _ORDER_KEYS,
        fills="count_if(action = 'fill' AND orderid IS NOT NULL)",
        cancels="count_if(action IN ('cancel', 'mass_cancel'))",
    )
    return aggregate(
        order_counts,
        ["source_file"],
        filled_orders="count_if(fills > 0)",
        fill_rows="sum(fills)",
        cancel_attempts="sum(IF(fills > 0, cancels, 0))",
        attempts_per_fill="try_divide(cancel_attempts, fill_rows)",
    )
