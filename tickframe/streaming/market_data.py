"""Streaming jobs for order books and bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickframe.frames import derive, latest_per_key, project, top_per_key, union_all
from tickframe.operators import anchored_bars, bars, ladders
from tickframe.operators.series import OrderedSeries, running_count, running_max
from tickframe.operators.snapshots import TOP_OF_BOOK_COLUMNS
from tickframe.session import materialize
from tickframe.sources import bitmex, ftx
from tickframe.sources.feed import IS_TIMESTAMPED_KIND, decode_feed
from tickframe.sources.lake import Layer
from tickframe.sources.reports import comma_join_expr
from tickframe.sources.tables import MARKET_KEY
from tickframe.streaming.jobs import (
    StreamJob,
    batch_job,
    daily_merge_job,
    deduplicate_keep_first,
)
from tickframe.streaming.outputs import AppendLog, VersionedTable


def live_book_job(lines: DataFrame, folder: str) -> StreamJob:
    """Append the top of book and its change flags to ``tops`` after every feed message.

    The ``ladders`` table holds the full book as state. Each stored level is replayed as a delta in the next batch.
    """
    spark = lines.sparkSession
    tops_log = AppendLog(spark, f"{folder}/tops")
    ladder_state = VersionedTable(spark, f"{folder}/ladders")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        messages = ladder_state.followed_by(batch, batch_id)
        replayed = ladders.replay_tops(
            OrderedSeries.of(messages, MARKET_KEY, ["is_new", "seq", "part"])
        ).where("is_new")
        change_flags = {
            kind: f"update_kind = '{kind}'" for kind in ("spread_update", "bbo_update")
        }
        tops = replayed.project(
            "seq",
            *MARKET_KEY,
            "time",
            *TOP_OF_BOOK_COLUMNS,
            "spread",
            **change_flags,
            is_match="kind = 'trade'",
        )
        tops_log.commit(tops, batch_id)
        levels = ladders.resting_levels(messages, MARKET_KEY, ["is_new", "seq"])
        ladder_state.commit(
            ladders.as_deltas(
                levels, "seq", *MARKET_KEY, f"{ladders.LEVEL_PART} AS part"
            ),
            batch_id,
        )

    decoded = project(
        decode_feed(lines).where(IS_TIMESTAMPED_KIND),
        "seq",
        *MARKET_KEY,
        "time",
        "kind",
        "bids",
        "asks",
        part="0",
    )
    return batch_job(
        decoded, folder, process_batch, tops_log.read, ordered_by=MARKET_KEY
    )


def anchored_bars_job(
    lines: DataFrame, folder: str, period: int = anchored_bars.PERIOD_SECONDS
) -> StreamJob:
    """Append each trade-anchored bar to ``bars`` once a trade or quote closes it; store open bars in ``open``."""
    spark = lines.sparkSession
    bars_log = AppendLog(spark, f"{folder}/bars")
    open_bar_state = VersionedTable(spark, f"{folder}/open")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Replay each stored bar as its opening trade to set the deadline, then merge it as a partial aggregate.
        events = open_bar_state.followed_by(batch, batch_id)
        series = OrderedSeries.of(
            project(events, *batch.columns, "is_new"), MARKET_KEY, ["seq"]
        )
        partial_bars = union_all(
            anchored_bars.build_partial_bars(series, period).where("is_new"),
            events.where("NOT is_new"),
        )
        merged_bars = materialize(
            anchored_bars.merge_partial_bars(partial_bars, MARKET_KEY)
        )
        closed_bars = merged_bars.where("closed_at IS NOT NULL")
        bars_log.commit(
            project(closed_bars, "open_seq", *MARKET_KEY, *anchored_bars.BAR_COLUMNS),
            batch_id,
        )
        open_bars = derive(
            merged_bars.where("closed_at IS NULL"),
            seq="open_seq",
            time="opened_at",
            price="open",
        )
        open_bar_state.commit(open_bars, batch_id)

    events = project(
        decode_feed(lines).where("kind IN ('trade', 'delta')"),
        "seq",
        *MARKET_KEY,
        "time",
        "price",
        "size",
    )
    return batch_job(
        events, folder, process_batch, bars_log.read, ordered_by=MARKET_KEY
    )


def merged_candles_job(
    messages: DataFrame, folder: str, bins_per_candle: int = 3
) -> StreamJob:
    """Append new five-minute bins to ``bins``, and roll up every ``bins_per_candle`` per symbol into ``candles``."""
    spark = messages.sparkSession
    bins_log = AppendLog(spark, f"{folder}/bins")
    candles_log = AppendLog(spark, f"{folder}/candles")
    recent_bin_state = VersionedTable(spark, f"{folder}/recent")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bins = derive(batch, bin_no="0L")
        series = OrderedSeries.of(
            recent_bin_state.followed_by(new_bins, batch_id),
            ["symbol"],
            ["seq", "item"],
        )
        with_counts = series.running(
            stored=running_max("bin_no"), added=running_count("is_new")
        ).where("is_new")
        numbered_bins = bins_log.commit(
            with_counts.project(*batch.columns, bin_no="stored + added"), batch_id
        )
        combined_bins = recent_bin_state.followed_by(numbered_bins, batch_id).drop(
            "is_new"
        )
        # The state retains too few bins to form a complete candle, so no candle is emitted twice.
        candles_log.commit(
            bars.roll_up_by_count(combined_bins, bins_per_candle), batch_id
        )
        recent_bin_state.commit(
            top_per_key(
                combined_bins, ["symbol"], ["bin_no DESC"], bins_per_candle - 1
            ).drop("rank"),
            batch_id,
        )

    if bins_per_candle < 2:
        raise ValueError("at least two candles are needed to merge")
    deduplicated_bins = deduplicate_keep_first(
        bitmex.bins(messages), ["symbol", "end_time"], ["seq", "item"]
    )
    return batch_job(
        deduplicated_bins,
        folder,
        process_batch,
        candles_log.read,
        output_mode="update",
        ordered_by=["symbol"],
    )


def daily_candles_job(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest revision of each daily candle per futures market, with a text payload for traders."""
    candles = project(
        ftx.candles(messages).where("symbol IS NOT NULL"),
        "symbol AS market",
        "start",
        *bars.PRICE_COLUMNS,
        *("volume", "seq", "item"),
        channel="concat('ftx:md:', symbol, ':daily')",
        payload=comma_join_expr(["open", "close", "high", "low", "ifnull(volume, 0)"]),
    )
    get_latest_candles = partial(
        latest_per_key, keys=["market", "start"], order=["seq", "item"]
    )
    job = daily_merge_job(
        candles, folder, Layer(f"{folder}/current", [], "start"), get_latest_candles
    )
    return job.showing(lambda df: df.drop("item"))


def tumbling_bars_job(
    minute_bars: DataFrame, folder: str, widths: Sequence[int] = (5, 15)
) -> StreamJob:
    """Maintain clock-aligned tumbling ``bars`` of each width, partitioned by width and day.

    A watermarked aggregation would drop late bars and double-count revised ones, so each batch
    reaggregates the days it affects instead.
    """

    def roll_up(df: DataFrame) -> DataFrame:
        return bars.roll_up(bars.get_latest_revisions(df), widths, bars="int(count(*))")

    table = Layer(f"{folder}/bars", ["minutes"], "start")
    return daily_merge_job(
        bars.filter_complete_bars(minute_bars), folder, table, roll_up
    )
