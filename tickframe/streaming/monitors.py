"""Streaming jobs that monitor the trading desk: alerts, hedge decisions and order latencies."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import aggregate, project, union_all
from tickframe.functions.symbols import CURRENT_YEAR
from tickframe.functions.times import MICROS_PER_SECOND
from tickframe.operators import accounts, alerts, orders, quoting
from tickframe.operators.alerts import CheckRange
from tickframe.operators.latency import summarise_latencies
from tickframe.sources import ftx, order_logs
from tickframe.sources.text_files import number_lines, stream_lines
from tickframe.streaming.jobs import StreamJob, batch_job
from tickframe.streaming.outputs import AppendLog, VersionedTable


def order_latency_job(spark: SparkSession, log_folder: str, folder: str) -> StreamJob:
    """Append a summary of each new order log in ``log_folder`` to ``latencies``. Files must arrive complete."""
    latencies_log = AppendLog(spark, f"{folder}/latencies")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latencies_log.commit(
            summarise_latencies(
                order_logs.get_valid_rows(order_logs.repair_lines(batch))
            ),
            batch_id,
        )

    lines = stream_lines(spark, log_folder, order_logs.FILE_PATTERN)
    return batch_job(
        lines,
        folder,
        process_batch,
        latencies_log.read,
        prepare=partial(number_lines, folder=log_folder),
    )


def hedge_job(
    requests: DataFrame,
    load_listings: Callable[[], DataFrame],
    load_polls: Callable[[], DataFrame],
    folder: str,
    cap: float = orders.HEDGE_CAP,
    absolute: bool = False,
    watermark: str | None = None,
    year: int = CURRENT_YEAR,
) -> StreamJob:
    """Append each request's hedge decision to ``decisions``, deduplicating by request id. No orders are sent.

    Listings and polls are reloaded for each batch, so decisions use the latest positions. Deduplication state is
    retained indefinitely unless a ``watermark`` such as ``"1 day"`` is set; older requests are then dropped.
    """
    decisions_log = AppendLog(requests.sparkSession, f"{folder}/decisions")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        markets = orders.get_hedge_markets(load_listings(), year)
        holdings = accounts.extract_holdings(
            orders.filter_polls_for_requests(batch, load_polls())
        )
        decisions_log.commit(
            orders.compute_hedge_decisions(batch, markets, holdings, cap, absolute),
            batch_id,
        )

    if watermark:
        deduplicated_requests = requests.withWatermark(
            "requested_at", watermark
        ).dropDuplicatesWithinWatermark(["request_id"])
    else:
        deduplicated_requests = requests.dropDuplicates(["request_id"])
    return batch_job(deduplicated_requests, folder, process_batch, decisions_log.read)


def order_silence_job(
    messages: DataFrame,
    subaccounts: DataFrame,
    folder: str,
    seconds: int = alerts.SILENCE_SECONDS,
    allowed_lateness: int = 0,
    grace: int | None = None,
) -> StreamJob:
    """At each check, append assigned markets with no recent order activity to ``alerts``.

    Every message advances event time, so a market is reported even if it has no messages of its own.
    """
    updates = project(
        ftx.parse_order_updates(messages),
        "received_at",
        "seq",
        "subaccount",
        "symbol",
        "order_id",
        "status",
    )
    return _alert_job(
        union_all(updates, messages.select("received_at")),
        folder,
        _WatermarkTracker(
            messages.sparkSession,
            f"{folder}/clock",
            "received_at",
            seconds,
            allowed_lateness,
        ),
        observe=lambda batch: alerts.build_order_observations(
            batch.where("order_id IS NOT NULL"), seconds
        ),
        condense=alerts.condense_activity,
        evaluate=partial(
            alerts.silence_alerts,
            markets=alerts.get_monitored_markets(subaccounts),
            grace=grace,
        ),
    )


def quoting_trend_job(
    polls: DataFrame,
    subaccounts: DataFrame,
    folder: str,
    seconds: int = alerts.TREND_SECONDS,
    allowed_lateness: int = 0,
    rising: bool = True,
) -> StreamJob:
    """At each check, append markets whose quoting pass rate is trending in one direction to ``alerts``."""
    return _alert_job(
        polls.select("polled_at", "subaccount", "maker_day", "maker_month"),
        folder,
        _WatermarkTracker(
            polls.sparkSession,
            f"{folder}/clock",
            "polled_at",
            seconds,
            allowed_lateness,
        ),
        observe=lambda batch: alerts.build_quoting_observations(
            quoting.compute_pass_rates(batch, subaccounts)
        ),
        condense=alerts.condense_readings,
        evaluate=partial(alerts.trend_alerts, rising=rising),
    )


class _WatermarkTracker:
    """Tracks finalized checks: those that event time has passed by more than ``allowed_lateness`` seconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        seconds: int,
        allowed_lateness: int,
    ):
        self._table = VersionedTable(spark, path)
        self._time = time
        self._seconds = seconds
        self._lateness = allowed_lateness

    def advance(self, batch: DataFrame, batch_id: int) -> CheckRange:
        """Advance the watermark with a batch and return the newly finalized checks."""
        interval_micros = self._seconds * MICROS_PER_SECOND
        event_micros = f"unix_micros({self._time})"
        check_indices = project(
            batch,
            upcoming=f"({event_micros} - 1) DIV {interval_micros} + 1",
            unsettled=f"({event_micros} - 1 - {self._lateness * MICROS_PER_SECOND}) DIV {interval_micros} + 1",
            reached=f"{event_micros} DIV {interval_micros}",
        )
        start_expr = "ifnull(max(unsettled) FILTER (WHERE NOT is_new), min(upcoming))"
        state_df = aggregate(
            self._table.followed_by(check_indices, batch_id),
            [],
            start=start_expr,
            unsettled=f"greatest(max(unsettled), {start_expr})",
            reached="max(reached)",
        )
        state = self._table.commit(state_df, batch_id).first()
        return self._checks(state.start, state.unsettled)

    def pending(self) -> CheckRange:
        """Return the checks that event time has reached but that late events could still change."""
        state = self._table.read().selectExpr("unsettled", "reached + 1 AS end").first()
        return self._checks(state.unsettled, state.end)

    def _checks(self, start: int | None, end: int | None) -> CheckRange:
        return CheckRange(self._seconds, start or 0, (end or 0) - 1)


def _alert_job(
    events: DataFrame,
    folder: str,
    watermark_tracker: _WatermarkTracker,
    observe: Callable[[DataFrame], DataFrame],
    condense: Callable[[DataFrame], DataFrame],
    evaluate: Callable[[DataFrame, CheckRange], DataFrame],
) -> StreamJob:
    """Append each check's alerts once it is finalized. The job's result also includes alerts for pending checks."""
    spark = events.sparkSession
    alerts_log = AppendLog(spark, f"{folder}/alerts")
    observation_state = VersionedTable(spark, f"{folder}/observations")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        finalized_checks = watermark_tracker.advance(batch, batch_id)
        observations = observation_state.followed_by(observe(batch), batch_id).where(
            f"unix_date(day) >= {finalized_checks.first // finalized_checks.per_day}"
        )
        alerts_log.commit(
            evaluate(
                observation_state.commit(condense(observations), batch_id),
                finalized_checks,
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        pending_checks = watermark_tracker.pending()
        if pending_checks.first > pending_checks.last:
            return alerts_log.read()
        return union_all(
            alerts_log.read(), evaluate(observation_state.read(), pending_checks)
        )

    return batch_job(events, folder, process_batch, read_result)
