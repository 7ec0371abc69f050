"""Microstructure research on archived trades and order books."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import aggregate, derive, project, union_all
from tickframe.functions.numbers import known
from tickframe.functions.times import floor_time
from tickframe.operators import flow, forecast, hooks, snapshots, trades
from tickframe.operators.anchored_bars import PERIOD_SECONDS, build_numbered_bars
from tickframe.operators.bars import build_bar_series
from tickframe.operators.example_hooks import CloseStreak, MaxDrawdown, QueuePressure
from tickframe.operators.series import OrderedSeries
from tickframe.session import materialize
from tickframe.sources import record_times
from tickframe.sources.feed import decode_feed
from tickframe.sources.tables import MARKET_KEY, read_for_parsing, read_table


def trades_with_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing quotes to assess its execution price.

    Returns one row per distinct trade. The book columns are null until the market's first snapshot.
    """
    trade_columns = ("seq", *MARKET_KEY, "time", "price", "side")
    joined_df = trades.with_prevailing_book(
        project(_read_trades(spark, data_dir), *trade_columns),
        _read_books(spark, data_dir),
    )
    book_columns = (
        "book.seq AS book_seq",
        "book.time AS book_time",
        "book.bid_price",
        "book.ask_price",
        "book.midprice",
    )
    return project(joined_df, *trade_columns, *book_columns)


def latest_trades(
    spark: SparkSession, data_dir: str, count: int = trades.TAPE_LENGTH
) -> DataFrame:
    """Return the latest ``count`` trades per market, used to initialize a trade tape.

    ``recency`` is 1 for the latest trade. Late-arriving trades are ordered by event time.
    """
    columns = ("seq", "time", "trade_id", "price", "size", "side")
    latest_df = trades.get_latest_trades(
        project(_read_trades(spark, data_dir), *MARKET_KEY, *columns), count
    )
    return project(latest_df, *MARKET_KEY, "recency", *columns)


def trade_prices_on_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trade prices to integer units of 1e-8 and identify those not aligned to the market's tick size.

    Returns one row per distinct trade, with the nearest valid price and a numeric side.
    """
    return trades.round_prices_to_tick(
        _read_trades(spark, data_dir), read_table(spark, data_dir, "market_listings")
    )


def order_flow(
    spark: SparkSession, data_dir: str, window: int = flow.DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the order flow imbalance at every trade.

    ``flow`` is the time-decayed buy value minus sell value over the last ``window`` trades.
    The mid price is included to check whether it follows the flow.
    """
    flow_df = materialize(
        flow.compute_flow_at_trades(_read_trades(spark, data_dir), window)
    )
    return project(
        trades.with_prevailing_book(flow_df, _read_books(spark, data_dir)),
        *flow_df.columns,
        "book.midprice",
    )


def order_flow_grid(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 60,
    window: int = flow.DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Sample order flow on a regular time grid so that markets can be aligned.

    Returns one row per market and grid time. The flow continues to decay between trades.
    """
    return flow.compute_flow_on_grid(_read_trades(spark, data_dir), seconds, window)


def order_flow_matches(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = flow.EVALUATION_WINDOW_SIZES,
) -> DataFrame:
    """Check whether the preceding order flow predicted each trade's side, for each window size."""
    return flow.evaluate_flow_predictions(_read_trades(spark, data_dir), windows)


def order_flow_hit_rate(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = flow.EVALUATION_WINDOW_SIZES,
) -> DataFrame:
    """Compare the predictive accuracy of order flow across window sizes.

    Returns one row per market, day and window size, counting the trades whose side was and was not predicted.
    """
    return flow.compute_flow_hit_rate(order_flow_matches(spark, data_dir, windows))


def spread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset for testing whether frequent spread changes precede price moves.

    Returns one row per market and minute with a spread change, with the change count and the mid price
    two active minutes later.
    """
    return snapshots.compute_spread_activity(_read_books(spark, data_dir))


def anchored_bars(
    spark: SparkSession, data_dir: str, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Aggregate archived trades into short bars that each start at a trade, matching those used by live strategies.

    Returns one row per closed bar. Either a snapshot or a trade can close a bar.
    """
    valid_trades_df = _read_trades(spark, data_dir).where(
        "price IS NOT NULL AND size IS NOT NULL"
    )
    events_df = union_all(
        project(
            valid_trades_df,
            *MARKET_KEY,
            "time",
            "seq",
            "price",
            "size",
            is_quote="false",
        ),
        project(
            _read_books(spark, data_dir), *MARKET_KEY, "time", "seq", is_quote="true"
        ),
    )
    return build_numbered_bars(
        OrderedSeries.of(
            events_df, MARKET_KEY, ["time", "is_quote", "seq"], has_copies=True
        ),
        period,
    )


def custom_series_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example strategy over the feed, and the example indicator and analyzer over the bars.

    Returns one row per reported metric. ``exchange`` and ``seq`` are set for the strategy only.
    Analyzer rows have a null ``time`` because they describe an entire series.
    """
    events = hooks.build_market_events(
        decode_feed(read_for_parsing(spark, data_dir, "feed_messages"))
    )
    bars = build_bar_series(read_table(spark, data_dir, "minute_bars")).keep("close")
    metrics_df = union_all(
        derive(hooks.run_strategy(events, QueuePressure()), hook="'strategy'"),
        derive(
            hooks.run_indicator(bars, CloseStreak()), hook="'indicator'", time="start"
        ),
        derive(hooks.run_analyzer(bars, MaxDrawdown()), hook="'analyzer'"),
    )
    return project(metrics_df, "hook", *MARKET_KEY, "seq", "time", "metric", "value")


def midprice_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training dataset for the mid-price forecast.

    Returns one row per market and ten-second interval, with the mean mid price and its latest change.
    ``target`` is the mean mid price one minute later.
    """
    return forecast.midprice_dataset(_read_books(spark, data_dir))


def midprice_histograms(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of each forecast feature to detect outliers before fitting.

    Returns one row per market, feature and bin, including empty bins.
    """
    return forecast.compute_histograms(midprice_dataset(spark, data_dir), bins=bins)


def midprice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's mid price one minute ahead using least-squares regression.

    Returns one row per sample, with its prediction and error. The model is trained on half of the samples,
    selected by a deterministic shuffled split and flagged ``is_train``.
    """
    predictions_df = forecast.predict(
        forecast.split_train_test(midprice_dataset(spark, data_dir), shuffled=True)
    )
    return project(
        predictions_df,
        *MARKET_KEY,
        "timestamp",
        "target",
        "is_train",
        "predicted",
        "error",
        "pct_error",
    )


def midprice_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forecast on a chronological train/test split of each market.

    Returns one row per market. ``baseline_mae`` is the error of a naive no-change forecast.
    """
    return forecast.score(
        forecast.predict(
            forecast.split_train_test(midprice_dataset(spark, data_dir), shuffled=False)
        )
    )


def source_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records from all sources on a common timeline to reveal outages in individual sources.

    Returns one row per source and UTC minute. Records with unparseable timestamps are counted under a null minute.
    """
    source_dfs = (
        project(
            extract_times(read_table(spark, data_dir, table)),
            source=f"'{source}'",
            minute=floor_time("time", 60),
        )
        for source, (table, extract_times) in record_times.SOURCES.items()
    )
    return aggregate(union_all(*source_dfs), ["source", "minute"], records="count(*)")


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive(
        read_table(spark, data_dir, "market_trades"),
        price=known("price"),
        size=known("size"),
    )


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_snapshots")
