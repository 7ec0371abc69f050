"""Data lake features: per-snapshot order book metrics and statistics per time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project, union_all
from tickframe.functions.book import (
    BBO_IMBALANCE,
    MIDPRICE,
    SPREAD,
    get_book_depth,
    book_imbalance,
)
from tickframe.functions.numbers import known
from tickframe.functions.times import floor_time
from tickframe.sources.tables import MARKET_KEY

BUCKET_SECONDS = (10, 30, 60)
BOOK_MEASURES = ("spread", "midprice", "bbo_imbalance", "book_imbalance")


def bucket_label(seconds: int) -> str:
    """Return the stored ``bucket_size`` label for a bucket width."""
    return f"{seconds}_second_bucketing"


def with_book_measures(snapshots: DataFrame) -> DataFrame:
    """Add spread, mid price and both imbalances to wide snapshots, and rename ``time`` to ``timestamp``."""
    return derive(
        snapshots.withColumnRenamed("time", "timestamp"),
        spread=SPREAD,
        midprice=MIDPRICE,
        bbo_imbalance=BBO_IMBALANCE,
        book_imbalance=book_imbalance(get_book_depth(snapshots.columns)),
    )


def book_features(
    measured: DataFrame, widths: Sequence[int] = BUCKET_SECONDS
) -> DataFrame:
    """Compute the event count and each book measure's mean and sample stddev per market and non-empty bucket."""
    return aggregate(
        _explode_time_buckets(
            project(measured, *MARKET_KEY, "timestamp", *BOOK_MEASURES), widths
        ),
        [*MARKET_KEY, "bucket_size", "timestamp"],
        count_events="count(*)",
        **_mean_and_stddev_aggregates(*BOOK_MEASURES),
    )


def trade_features(
    trades: DataFrame,
    keys: Sequence[str] = MARKET_KEY,
    widths: Sequence[int] = BUCKET_SECONDS,
    legacy: bool = False,
) -> DataFrame:
    """Compute price, size, side and liquidation statistics per key and non-empty bucket.

    ``side_mean`` is the fraction of trades that were not buys. ``legacy`` matches older layers, which compute
    the liquidation mean and stddev from the side, and count all trades in ``liquidation_count``.
    """
    measures = project(
        trades,
        *keys,
        timestamp="time",
        price=known("price"),
        size=known("size"),
        side="IF(side = 'buy', 0, 1)",
        liquidation="IF(side = 'buy', 0, 1)" if legacy else "IF(liquidation, 1, 0)",
    )
    return aggregate(
        _explode_time_buckets(measures, widths),
        [*keys, "bucket_size", "timestamp"],
        trade_count="count(*)",
        **_mean_and_stddev_aggregates("price", "size"),
        size_sum="sum(size)",
        **_mean_and_stddev_aggregates("liquidation"),
        liquidation_count="count(*)" if legacy else "sum(liquidation)",
        side_mean="avg(side)",
        buy_side_count="sum(1 - side)",
        ask_side_count="sum(side)",
    )


def compute_minute_features(books: DataFrame, trades: DataFrame) -> DataFrame:
    """Aggregate book measures and trades into one feature row per market and minute.

    The inputs are unioned and aggregated together to avoid a join.
    """
    events = union_all(
        project(
            books,
            *MARKET_KEY,
            *BOOK_MEASURES,
            minute=floor_time("timestamp", 60),
            is_book="true",
        ),
        project(
            trades,
            *MARKET_KEY,
            "price",
            "size",
            "side",
            "liquidation",
            minute=floor_time("time", 60),
        ),
    )
    return aggregate(
        events,
        [*MARKET_KEY, "minute"],
        count_events="count(is_book)",
        spread_mean="avg(spread)",
        midprice_mean="avg(midprice)",
        book_imbalance_mean="avg(book_imbalance)",
        trade_count="count(side)",
        buy_side_count="count_if(side = 'buy')",
        liquidation_count="count_if(liquidation)",
        size_sum="ifnull(sum(size), 0)",
        price_mean="avg(price)",
    )


def combine_book_and_trade_features(book: DataFrame, trades: DataFrame) -> DataFrame:
    """Full outer join stored book and trade features on symbol and bucket, for one exchange and bucket width."""
    join_keys = ["symbol", "timestamp"]
    sum_exprs = {
        name: f"sum({name})"
        for name in ("trade_count", "liquidation_count", "size_sum")
    }
    book_stats = project(
        book, *join_keys, "count_events", "spread_mean", "midprice_mean"
    )
    joined = book_stats.join(
        aggregate(trades, join_keys, **sum_exprs), join_keys, "full"
    )
    return joined.fillna(0, ["count_events", "trade_count", "liquidation_count"])


def _explode_time_buckets(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each row into one row per bucket width, so all widths share a single scan and shuffle."""
    map_entries = ", ".join(
        f"'{bucket_label(seconds)}', {seconds}" for seconds in widths
    )
    exploded = project(
        df, "*", f"explode(map({map_entries})) AS (bucket_size, _seconds)"
    )
    return derive(exploded, timestamp=floor_time("timestamp", "_seconds"))


def _mean_and_stddev_aggregates(*measures: str) -> dict[str, str]:
    statistics = {"mean": "avg", "std": "stddev_samp"}
    return {
        f"{name}_{suffix}": f"{function}({name})"
        for name in measures
        for suffix, function in statistics.items()
    }
