"""Drop copy: venue messages republished to the desk's internal channels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import derive, project, top_per_key, union_all
from tickframe.functions.symbols import CURRENT_YEAR, to_instrument_label
from tickframe.functions.times import format_envelope_date
from tickframe.operators.series import OrderedSeries
from tickframe.operators.trades import (
    TAPE_LENGTH,
    drop_late_and_duplicate_entries,
    build_tape_entries,
)
from tickframe.sources import ftx, gateio
from tickframe.sources.reports import comma_join_expr, envelope_expr
from tickframe.streaming.jobs import StreamJob, append_job, batch_job
from tickframe.streaming.outputs import AppendLog, VersionedTable

_QUOTE_COLUMNS = ("bid_px", "bid_qty", "ask_px", "ask_qty", "last_px")
_FILL_COLUMNS = (
    "id",
    "market",
    "order_id",
    "price",
    "size",
    "side",
    "fee",
    "fee_rate",
    "liquidity",
)


def build_ticker_messages(messages: DataFrame) -> DataFrame:
    """Return each complete ticker as typed columns and a comma-separated payload for its market's channel."""
    return project(
        ftx.parse_tickers(messages),
        "seq",
        "concat('stream:ftx:ticker:', market) AS channel",
        "market",
        *_QUOTE_COLUMNS,
        "time",
        payload=comma_join_expr([*_QUOTE_COLUMNS, "epoch_seconds"]),
    )


def build_order_messages(messages: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return each order update, with its instrument name, as typed columns and an envelope for the orders channel."""
    updates = derive(
        ftx.parse_order_updates(messages),
        instrument=to_instrument_label("symbol", year),
    )
    fields = list(
        dict.fromkeys(
            ["subaccount", "order_id", "symbol", "instrument", *ftx.ORDER_FIELDS]
        )
    )
    return project(
        updates,
        "seq",
        *fields,
        date=format_envelope_date("received_at"),
        channel="'stream:ftx:orders'",
        payload=envelope_expr(f"struct({', '.join(fields)})", "received_at"),
    )


def build_fill_messages(messages: DataFrame) -> DataFrame:
    """Return each fill as typed columns and a fills channel envelope that keeps the venue's raw timestamp string."""
    return project(
        ftx.fills(messages),
        "seq",
        "'stream:ftx:fills' AS channel",
        *_FILL_COLUMNS,
        "time",
        date=format_envelope_date("received_at"),
        payload=envelope_expr(
            f"struct({', '.join(_FILL_COLUMNS)}, time_text AS time)", "received_at"
        ),
    )


def build_spot_fill_messages(messages: DataFrame) -> DataFrame:
    """Return each spot fill as typed columns and an envelope for the Gate.io fills channel."""
    fields = (
        "subaccount",
        "order_id",
        "market",
        "side",
        "price",
        "size",
        "fee",
        "time",
    )
    payload = envelope_expr(f"struct({', '.join(fields)})", "received_at")
    return project(
        gateio.fills(messages),
        "seq",
        *fields,
        channel="'stream:gateio:fills'",
        payload=payload,
    )


def routing_job(messages: DataFrame, folder: str) -> StreamJob:
    """Write futures messages partitioned by ``route``: the message's channel, ``quarantine`` or ``skipped``.

    Subscription acknowledgements are written to ``skipped`` with a null payload.
    """
    routed_df = derive(
        ftx.route(messages),
        route="CASE outcome WHEN 'routed' THEN channel WHEN 'subscribed' THEN 'skipped' ELSE 'quarantine' END",
        payload="IF(outcome = 'subscribed', NULL, payload)",
    )
    return append_job(routed_df, folder, partition_by=["route"])


def trade_tape_job(
    messages: DataFrame, folder: str, year: int = CURRENT_YEAR
) -> StreamJob:
    """Append ordered, deduplicated trades from both venues to ``tape``, keeping the latest per channel in ``newest``.

    The ``newest`` table also serves as the job's state, since it holds each tape's high-water mark.
    """
    spark = messages.sparkSession
    tape = AppendLog(spark, f"{folder}/tape")
    latest_table = VersionedTable(spark, f"{folder}/newest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = OrderedSeries.of(
            latest_table.followed_by(batch_df, batch_id),
            ["channel"],
            ["is_new", "seq", "item"],
        )
        appended_df = tape.commit(
            drop_late_and_duplicate_entries(entries).where("is_new").drop("is_new"),
            batch_id,
        )
        latest_df = top_per_key(
            latest_table.followed_by(appended_df, batch_id),
            ["channel"],
            ["mark DESC"],
            TAPE_LENGTH,
        )
        latest_table.commit(latest_df.drop("is_new", "rank"), batch_id)

    trades = build_tape_entries(
        union_all(ftx.trades(messages), gateio.trades(messages)), year
    )
    return batch_job(
        trades,
        folder,
        process_batch,
        lambda: tape.read().drop("item", "mark"),
        ordered_by=["channel"],
    )
