"""The desk's orders at the futures venue: open orders, client order ids and hedge decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, latest_per_key, project, union_all
from tickframe.functions.codes import signed_amount
from tickframe.functions.numbers import exact_notional
from tickframe.functions.symbols import CURRENT_YEAR, to_instrument_name
from tickframe.functions.times import add_seconds
from tickframe.operators.instruments import IS_LIVE_FUTURE, get_latest_listings
from tickframe.operators.series import (
    OrderedSeries,
    running_last,
    running_max,
    running_sum,
)
from tickframe.operators.timeseries import asof_join
from tickframe.session import materialize

# No hedge is sent while the position notional in its market exceeds this amount, in USD.
HEDGE_CAP = 5000

# The traders reset their client order ids at 00:05 UTC.
_DAILY_RESET_OFFSET_SECONDS = 300


def build_order_events(updates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union incremental order updates and full snapshots into one change log."""
    return union_all(
        derive(
            updates.drop("received_at"),
            item="0",
            is_list="false",
            is_gone="status = 'closed'",
        ),
        derive(snapshots, is_list="true", is_gone="false"),
    )


def open_orders(events: DataFrame) -> DataFrame:
    """Return each order's latest ``build_order_events`` row, unless it is closed or absent from a newer snapshot."""
    latest_events = latest_per_key(
        events.where("order_id IS NOT NULL"),
        ["subaccount", "order_id"],
        ["seq", "item"],
    )
    latest_snapshots = aggregate(
        events.where("is_list"), ["subaccount"], list_seq="max(seq)"
    )
    candidates = latest_events.where("NOT is_gone").join(
        latest_snapshots, "subaccount", "left"
    )
    return project(
        candidates.where("list_seq IS NULL OR seq >= list_seq"), *events.columns
    )


def with_open_order_counts(events: DataFrame, group_column: str) -> DataFrame:
    """Add ``open_orders``, the open order count per ``group_column`` after each ``build_order_events`` row.

    A full snapshot starts a new epoch (``era``) for its subaccount. Within an epoch, each event adjusts the count
    by the change in its order's open status. The next snapshot subtracts that epoch's total.
    """
    order_by = ["seq", "item"]
    epochs = OrderedSeries.of(events, ["subaccount"], order_by).running(
        era=running_max("IF(is_list, seq, NULL)"),
        era_before=running_max("IF(is_list, seq, NULL)").before(),
    )
    order_states = epochs.regroup(
        epochs.rows, ["subaccount", "era", "order_id"], order_by
    ).derive(is_open="int(order_id IS NOT NULL AND NOT is_gone)")
    with_delta = order_states.running(was_open=running_last("is_open").before()).derive(
        change="is_open - ifnull(was_open, 0)"
    )
    ended_epoch_key = (
        "IF(era <=> era_before, NULL, struct(subaccount, era_before AS era))"
    )
    deltas = materialize(derive(with_delta.to_frame(), ended=ended_epoch_key))
    epoch_totals = aggregate(
        derive(deltas, ended="struct(subaccount, era)"),
        ["ended"],
        dropped="sum(change)",
    )
    with_resets = materialize(
        union_all(
            deltas.where("ended IS NULL"),
            deltas.where("ended IS NOT NULL").join(epoch_totals, "ended", "left"),
        )
    )
    with_counts = OrderedSeries.of(with_resets, [group_column], order_by).running(
        open_orders=running_sum("change - ifnull(dropped, 0)")
    )
    return with_counts.project(*events.columns, "open_orders")


def extract_client_ids(updates: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Extract the numeric ``client_id``, instrument and trading day of each order update."""
    return project(
        updates,
        "seq",
        instrument=to_instrument_name("symbol", year),
        trading_day=f"to_date({add_seconds('received_at', -_DAILY_RESET_OFFSET_SECONDS)})",
        client_id=r"IF(client_id RLIKE r'^\d{1,18}\z', bigint(client_id), NULL)",
    ).where("instrument IS NOT NULL")


def compute_client_id_high_water(
    updates: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the ``extract_client_ids`` rows with ``high_water``, the running maximum id per instrument and day."""
    series = OrderedSeries.of(
        materialize(extract_client_ids(updates, year)),
        ["instrument", "trading_day"],
        ["seq"],
    )
    return series.running(high_water=running_max("ifnull(client_id, 0)")).to_frame()


def get_hedge_markets(listings: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Map each instrument (``symbol``) to the live futures market used to hedge it."""
    live_futures = project(
        get_latest_listings(listings).where(IS_LIVE_FUTURE),
        "name",
        symbol=to_instrument_name("name", year),
    )
    return aggregate(live_futures, ["symbol"], market="min(name)")


def filter_polls_for_requests(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the successful position polls in the requests' time range, plus each subaccount's latest prior one."""
    time_range = requests.selectExpr(
        "unix_micros(min(requested_at))", "unix_micros(max(requested_at))"
    ).first()
    start_ts, end_ts = (f"timestamp_micros({micros or 0})" for micros in time_range)
    successful_polls = project(
        polls.where("positions IS NOT NULL"), "subaccount", "polled_at", "positions"
    )
    prior_polls = latest_per_key(
        successful_polls.where(f"polled_at < {start_ts}"), ["subaccount"], ["polled_at"]
    )
    return union_all(
        prior_polls,
        successful_polls.where(f"polled_at BETWEEN {start_ts} AND {end_ts}"),
    )


def compute_hedge_decisions(
    requests: DataFrame,
    markets: DataFrame,
    holdings: DataFrame,
    cap: float = HEDGE_CAP,
    absolute: bool = False,
) -> DataFrame:
    """Determine the hedge order, if any, for each request, using the latest position polled as of that request.

    The cap applies to the signed notional, so shorts never reach it unless ``absolute`` is set.
    """
    position_polls = holdings.withColumnRenamed("polled_at", "requested_at")
    with_poll = asof_join(
        requests,
        position_polls,
        ["subaccount"],
        "requested_at",
        "poll",
        left_id="request_id",
    )
    enriched = derive(
        with_poll.join(markets, "symbol", "left"),
        position="get(filter(poll.held, entry -> entry.market = market), 0)",
        quantity=r"IF(size RLIKE r'^-?\d+(\.\d+)?\z' AND side IN ('buy', 'sell'), double(size), NULL)",
    )
    return project(
        enriched,
        "request_id",
        "market",
        notional=f"ifnull(double({exact_notional('position.avg_px', 'position.net_size')}), 0)",
        decision=f"""CASE
            WHEN symbol IS NULL OR subaccount IS NULL OR quantity IS NULL THEN 'invalid'
            WHEN market IS NULL THEN 'unknown_instrument'
            WHEN {"abs(notional)" if absolute else "notional"} > {cap} THEN 'over_cap'
            WHEN quantity = 0 THEN 'zero_size'
            ELSE 'hedge' END""",
        order_side=f"IF(decision = 'hedge', IF({signed_amount('quantity', 'side')} > 0, 'buy', 'sell'), NULL)",
        order_size="IF(decision = 'hedge', abs(quantity), NULL)",
    )
