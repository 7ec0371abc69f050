"""Streaming jobs that process all available data in the input tables and then stop.

Each job returns its cumulative result. Rerunning with the same ``output`` resumes from the previous run and
processes only new files. To run a job continuously, call ``start`` on its ``StreamJob``. Jobs that resolve
instrument names take ``year``, the expiry year for symbols such as ``BTC-0327``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.symbols import CURRENT_YEAR
from tickframe.operators.orders import HEDGE_CAP
from tickframe.session import resolve_output_folder
from tickframe.sources.tables import read_for_parsing, read_table, stream_table
from tickframe.streaming import channels, desk_tables, market_data, monitors
from tickframe.streaming.jobs import append_job


def stream_message_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the futures venue's messages by channel, so that each consumer reads only its own folder.

    Every message is tagged with an ``outcome``. Messages that no handler can process are routed to ``quarantine``.
    """
    job = channels.routing_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    )
    return job.drain().drop("payload", "route")


def stream_ticker_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish best bids and asks to traders on one channel per market.

    Payloads are comma-separated numbers, which are faster to parse than JSON. Incomplete quotes are
    dropped.
    """
    return append_job(
        channels.build_ticker_messages(_read_message_stream(spark, data_dir)),
        resolve_output_folder(spark, output),
    ).drain()


def stream_order_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Publish the desk's order updates, normalized to internal field and instrument names.

    The ``messages`` table also stores the channel and envelope consumed by alerts and dashboards.
    """
    job = append_job(
        channels.build_order_messages(_read_message_stream(spark, data_dir), year),
        resolve_output_folder(spark, output),
    )
    return job.drain().drop("channel", "payload")


def stream_fill_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the desk's futures fills as they arrive, without deduplication.

    Each row contains the typed fill and, in ``payload``, the envelope sent to subscribers.
    """
    return append_job(
        channels.build_fill_messages(_read_message_stream(spark, data_dir)),
        resolve_output_folder(spark, output),
    ).drain()


def stream_trade_tape(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Publish a deduplicated, strictly ordered tape of public trades per venue and instrument.

    Venues replay recent history after every reconnect, so a trade is appended only if it is newer than all
    previous trades. The ``newest`` table holds the initial snapshot for new subscribers.
    """
    return channels.trade_tape_job(
        _read_message_stream(spark, data_dir),
        resolve_output_folder(spark, output),
        year,
    ).drain()


def stream_open_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the desk's open orders.

    Returns one row per open order. Incremental updates can be lost, so each full snapshot of a subaccount's
    orders overrides them.
    """
    return desk_tables.open_orders_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_open_order_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a snapshot of all open orders to the dashboard, sorted by symbol, on every order update.

    Returns one row per order update, with the resulting open order count. The snapshot envelopes are written to
    ``messages``.
    """
    return desk_tables.open_order_envelopes_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_client_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Maintain the client order ID high-water mark per instrument and trading day, for traders to resume from."""
    return desk_tables.client_ids_job(
        _read_message_stream(spark, data_dir),
        resolve_output_folder(spark, output),
        year,
    ).drain()


def stream_fill_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the desk's futures positions from fills, without waiting for the next poll.

    Returns one row per market ever traded, aggregated across subaccounts, with its break-even price.
    """
    return desk_tables.fill_positions_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_position_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Maintain the traders' lookup table of the latest positions reported by the venue.

    Returns one row per subaccount and market with an open position. Positions missing from a successful poll
    are deleted.
    """
    polls = stream_table(spark, data_dir, "account_polls")
    return desk_tables.polled_positions_job(
        polls, resolve_output_folder(spark, output), year
    ).drain()


def stream_instrument_master(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Maintain the instrument master, the reference data that traders use to price and size futures orders.

    Returns the latest listing of every market that has ever been live. Markets without an internal instrument name
    are written to ``unnamed``.
    """
    listings = stream_table(spark, data_dir, "market_listings")
    return desk_tables.instrument_master_job(
        listings, resolve_output_folder(spark, output), year
    ).drain()


def stream_spot_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the available and frozen coin balances of each spot subaccount.

    Returns the latest reported balance per subaccount and coin.
    """
    return desk_tables.spot_balances_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_spot_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive spot positions from coin balance changes, since the spot venue does not report positions.

    Returns one row per pushed balance update, with the mean fill price since the position last changed sides. The
    latest row per subaccount is stored in ``current``.
    """
    subaccounts = read_table(spark, data_dir, "subaccounts")
    return desk_tables.spot_positions_job(
        _read_message_stream(spark, data_dir),
        subaccounts,
        resolve_output_folder(spark, output),
    ).drain()


def stream_latest_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the recent highs and lows that spot traders use to price their quotes.

    Returns two rows per subaccount: one for the last 4 hours and one for the last 24.
    """
    return desk_tables.latest_ranges_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_candle_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 15-minute candles for a venue that provides only 5-minute candles.

    Returns one row for every three new candles of a symbol, in arrival order. The 5-minute candles are written to
    ``bins``.
    """
    return market_data.merged_candles_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_daily_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily futures candles into a history table keyed by market and day."""
    return market_data.daily_candles_job(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_tumbling_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate a stream of one-minute bars into 5- and 15-minute tumbling windows.

    Late or revised one-minute bars update their windows, with no limit on lateness.
    """
    minute_bars = stream_table(spark, data_dir, "minute_bars")
    return market_data.tumbling_bars_job(
        minute_bars, resolve_output_folder(spark, output)
    ).drain()


def stream_live_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the top of book after every feed message, and flag whether it changed.

    The full book depth is kept as state between micro-batches, since removing the best level exposes the next one.
    """
    return market_data.live_book_job(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_anchored_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 10-second bars that each start at a trade, so that no bar is empty.

    A bar is appended once a later trade or quote shows that its window has ended.
    """
    return market_data.anchored_bars_job(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).drain()


def stream_hedge_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cap: float = HEDGE_CAP,
    absolute: bool = False,
    watermark: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Deduplicate hedge requests and emit one decision for each: the order to send or the reason for skipping it.

    Hedging is skipped while the market's position value exceeds ``cap``; set ``absolute`` to apply the cap to short
    positions too. ``watermark`` limits how long request IDs are retained for deduplication.
    """
    read_listings, read_polls = (
        partial(read_table, spark, data_dir, name)
        for name in ("market_listings", "account_polls")
    )
    requests = stream_table(spark, data_dir, "hedge_requests")
    job = monitors.hedge_job(
        requests,
        read_listings,
        read_polls,
        resolve_output_folder(spark, output),
        cap,
        absolute,
        watermark,
        year,
    )
    return job.drain()


def stream_order_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grace: int | None = None,
) -> DataFrame:
    """Alert when a market has no open or recently closed orders, which suggests that its trader is down.

    Returns one row per inactive market at each 40-minute check. A closed order counts as recent for ``grace``
    seconds, which defaults to one check interval.
    """
    messages = _read_message_stream(spark, data_dir)
    subaccounts = read_table(spark, data_dir, "subaccounts")
    return monitors.order_silence_job(
        messages, subaccounts, resolve_output_folder(spark, output), grace=grace
    ).drain()


def stream_maker_trend_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, rising: bool = True
) -> DataFrame:
    """Alert when a market's pass rate on quoting checks trends in one direction.

    Returns one row per market and 10-minute check where the day's last three distinct readings are increasing,
    or decreasing if ``rising`` is false.
    """
    polls = stream_table(spark, data_dir, "account_polls")
    subaccounts = read_table(spark, data_dir, "subaccounts")
    return monitors.quoting_trend_job(
        polls, subaccounts, resolve_output_folder(spark, output), rising=rising
    ).drain()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "venue_messages")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "feed_messages", streaming=True)
