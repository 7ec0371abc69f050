"""Reports on the desk's own accounts, fills, orders and quoting obligations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import project
from tickframe.functions.symbols import CURRENT_YEAR, to_instrument_name
from tickframe.operators import accounts, instruments, orders, positions, quoting
from tickframe.operators.series import OrderedSeries
from tickframe.session import materialize, resolve_output_folder
from tickframe.sources import ftx, gateio
from tickframe.sources.candles import parse_all_candles
from tickframe.sources.reports import (
    comma_join_expr,
    build_poll_envelopes,
    write_csv,
    write_table,
)
from tickframe.sources.tables import read_for_parsing, read_table
from tickframe.streaming.channels import build_spot_fill_messages

# Dashboard channel for each report, and the prefix of the per-instrument channels that send pass rates to traders.
_DASHBOARD_CHANNELS = {
    "wallets": "public:ftx:wallets",
    "positions": "public:ftx:positions",
    "maker_stats": "public:ftx:mmstats",
    "account": "public:ftx:accountinfo",
}
_TRADER_CHANNEL_PREFIX = "stream:ftx:mmstats:"


def wallet_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report wallet balances per poll, subaccount and coin, to two decimal places.

    Empty wallets are excluded. Also writes one dashboard envelope per poll to ``messages``.
    """
    wallets = accounts.wallet_view(_read_polls(spark, data_dir))
    return _write_with_envelopes(
        wallets, "wallets", ["subaccount", "coin"], resolve_output_folder(spark, output)
    )


def position_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Report each subaccount's futures positions at each poll, with prices and PnL.

    Flat positions are excluded. Also writes one dashboard envelope per poll to ``messages``.
    """
    open_positions = accounts.build_position_view(_read_polls(spark, data_dir), year)
    return _write_with_envelopes(
        open_positions,
        "positions",
        ["symbol", "subaccount"],
        resolve_output_folder(spark, output),
    )


def position_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "eTh",
    sort_by: str = "unrealized_pnl",
    descending: bool = True,
    page: int = 2,
    page_size: int = 5,
) -> DataFrame:
    """Return one sorted page of the positions that match a case-insensitive search for ``text``.

    Each row includes its row number across all matches and the total match count, for dashboard pagination.
    """
    position_history = accounts.build_position_view(_read_polls(spark, data_dir))
    tiebreakers = ["polled_at", "symbol", "subaccount"]
    page_df = accounts.search_page(
        position_history, text, sort_by, descending, tiebreakers, page, page_size
    )
    output_columns = (
        "polled_at",
        "subaccount",
        "symbol",
        "side",
        "net_size",
        "unrealized_pnl",
    )
    return project(page_df, "row_no", *output_columns, "total_matches")


def closed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closed positions, which the venue signals only by omitting them from a later poll.

    Returns one row per close, with the last poll that listed the position and the first that did not. Failed
    polls do not close positions.
    """
    return accounts.find_closed_positions(_read_polls(spark, data_dir))


def account_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report account value and PnL at each poll, per subaccount and for the desk as a whole.

    The desk total is flagged by ``is_total``. Also writes one dashboard envelope per poll to ``messages``.
    """
    summary = accounts.account_summary(_read_polls(spark, data_dir))
    return _write_with_envelopes(
        summary,
        "account",
        ["is_total", "subaccount"],
        resolve_output_folder(spark, output),
    )


def maker_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Report the desk's pass rates on the venue's quoting checks, which determine its market-maker awards.

    Returns one row per poll and market, with pass rates and counts for the day and month. Also writes one
    dashboard envelope per poll, and per-instrument trader messages with the month's BBO and deep pass rates.
    """
    folder = resolve_output_folder(spark, output)
    stats = _write_with_envelopes(
        quoting.maker_stats(_load_pass_rates(spark, data_dir)),
        "maker_stats",
        ["market"],
        folder,
    )
    instrument_messages = project(
        stats,
        "polled_at",
        channel=f"concat('{_TRADER_CHANNEL_PREFIX}', {to_instrument_name('market', year)})",
        payload=comma_join_expr(["month_bbo_pct", "month_deep_pct"]),
    )
    write_table(
        instrument_messages.where("channel IS NOT NULL"),
        f"{folder}/instrument_messages",
    )
    return stats


def maker_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more quoting checks each market must pass per day to earn this month's award.

    Returns one row per poll and market. The ``ui`` targets are the minimum; the ``day`` targets add a margin.
    """
    return quoting.compute_maker_targets(_load_pass_rates(spark, data_dir))


def market_volume_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the markets eligible for quoting by volume, highest first.

    Each row includes the market's award and required quote size. The result is also written to ``ranking``
    as CSV.
    """
    ranking = instruments.rank_markets_by_volume(
        read_table(spark, data_dir, "market_listings")
    )
    report = project(
        ranking.orderBy("rank"),
        Book="book",
        Award="award",
        Volume="volume",
        Size="size",
    )
    write_csv(report, f"{resolve_output_folder(spark, output)}/ranking")
    return ranking


def client_id_high_water(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute the client order ID high-water mark per instrument and trading day.

    Returns one row per order update, with the running maximum ID. The venue rejects reused IDs, so a restarted
    trader must resume above this value.
    """
    return orders.compute_client_id_high_water(
        ftx.parse_order_updates(_read_messages(spark, data_dir)), year
    )


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's running position and break-even price from fills across all subaccounts.

    Returns one row per deduplicated fill. Sums use decimal arithmetic so that a flat position is exactly 0.
    """
    fills = OrderedSeries.of(
        _load_deduplicated_fills(spark, data_dir), ["market"], ["seq"]
    )
    double_casts = {
        name: f"double({name})"
        for name in ("signed_size", "position", "notional", "avg_price")
    }
    return positions.with_position(fills).project(
        "seq", "id AS fill_id", "market", **double_casts
    )


def fill_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PnL per round trip, which runs from a flat position back to flat.

    Returns one row per subaccount, market and completed round trip, with PnL before and after fees.
    """
    fills = _load_deduplicated_fills(spark, data_dir, "size > 0").where(
        "signed_size != 0"
    )
    return positions.round_trips(
        OrderedSeries.of(fills, ["subaccount", "market"], ["seq"])
    )


def spot_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive the desk's spot fills from order updates, since the spot venue does not report fills directly.

    Writes the fills and their envelopes to ``messages``, and the venue's error responses to ``errors``.
    """
    folder = resolve_output_folder(spark, output)
    messages = _read_messages(spark, data_dir)
    write_table(gateio.errors(messages), f"{folder}/errors")
    return write_table(build_spot_fill_messages(messages), f"{folder}/messages").drop(
        "channel", "payload"
    )


def venue_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize candles from all venues to a common schema for comparison.

    Returns one row per candle received, with its start time and its duration in ``seconds``.
    """
    return parse_all_candles(
        read_table(spark, data_dir, "venue_messages"),
        read_table(spark, data_dir, "subaccounts"),
    )


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_polls")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "venue_messages")


def _load_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quoting.compute_pass_rates(
        _read_polls(spark, data_dir), read_table(spark, data_dir, "subaccounts")
    )


def _load_deduplicated_fills(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return materialize(
        positions.first_deliveries(
            ftx.fills(_read_messages(spark, data_dir)).where(condition)
        )
    )


def _write_with_envelopes(
    rows: DataFrame, topic: str, sort_columns: Sequence[str], folder: str
) -> DataFrame:
    """Write the rows to the topic's table and one envelope per poll to ``messages``; return the stored rows."""
    stored_df = write_table(rows, f"{folder}/{topic}")
    write_table(
        build_poll_envelopes(stored_df, _DASHBOARD_CHANNELS[topic], sort_columns),
        f"{folder}/messages",
    )
    return stored_df
