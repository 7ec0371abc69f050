"""Feature lake load jobs: raw order books to an intermediate layer to features, and raw trades to features.

An ``initial-load`` processes all data since 2019. A ``delta-load`` is incremental for symbols already in the
target and loads other symbols in full. Both overwrite whole daily partitions, so they are idempotent and safe
to restart, and both record their type in the ``load_type`` column.

Incremental loads start one day before the earliest of the symbols' last loaded dates, so exclude expired markets
from ``symbols``. A load lists and returns only the partitions it covers. ``year`` is the expiry year for symbols
such as ``BTC-0327``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tickframe.frames import derive, project
from tickframe.functions.symbols import CURRENT_YEAR, to_lake_name
from tickframe.functions.times import date_partition_columns
from tickframe.operators import features
from tickframe.session import resolve_output_folder
from tickframe.sources.lake import (
    DATE_PARTITION_COLUMNS,
    PARTITION_DATE,
    feature_layer,
    intermediate_layer,
    read_raw,
)
from tickframe.sources.loads import (
    INITIAL_LOAD,
    LoadType,
    build_partition_filter,
    load,
    filter_by_symbols,
)
from tickframe.sources.tables import SCHEMAS, read_table
from tickframe.sources.vendor_csv import read_book_csv


def load_book_intermediate(
    spark: SparkSession,
    load_type: LoadType,
    raw: str,
    lake: str,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load raw book partitions into the intermediate layer, adding spread, mid price and imbalances."""
    partition_filter = build_partition_filter(
        spark, intermediate_layer(lake), load_type, symbols, year
    )
    return refresh_book_intermediate(
        read_raw(spark, raw, only=partition_filter), lake, load_type, symbols, year
    )


def load_book_features(
    spark: SparkSession,
    load_type: LoadType,
    lake: str,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load the intermediate layer into the book feature layer, in 10-, 30- and 60-second buckets."""
    partition_filter = build_partition_filter(
        spark, feature_layer(lake, "book"), load_type, symbols, year
    )
    return refresh_book_features(
        intermediate_layer(lake).read(spark, only=partition_filter),
        lake,
        load_type,
        symbols,
        year,
    )


def load_trade_features(
    spark: SparkSession,
    load_type: LoadType,
    raw: str,
    lake: str,
    symbols: Sequence[str] | None = None,
    legacy: bool = False,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load raw trade partitions into the trade feature layer, in 10-, 30- and 60-second buckets.

    Set ``legacy`` for compatibility with older layers, whose liquidation columns are computed from sell trades.
    """
    partition_filter = build_partition_filter(
        spark, feature_layer(lake, "trades"), load_type, symbols, year
    )
    trades = read_raw(spark, raw, SCHEMAS["market_trades"], partition_filter)
    return refresh_trade_features(trades, lake, load_type, symbols, legacy, year)


def load_vendor_books(spark: SparkSession, csv_folder: str, lake: str) -> DataFrame:
    """Load vendor CSV snapshots into the intermediate and book feature layers, keeping the vendor's symbols."""
    intermediate = intermediate_layer(lake).write(
        features.with_book_measures(read_book_csv(spark, csv_folder))
    )
    return feature_layer(lake, "book").write(features.book_features(intermediate))


def lookup_features(
    spark: SparkSession,
    lake: str,
    exchange: str,
    first_day: date,
    last_day: date,
    seconds: int = 60,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Read and combine stored book and trade features, listing and scanning only the requested partitions."""

    def select_partitions(partition_keys: DataFrame) -> DataFrame:
        date_bounds = {"first_day": lit(first_day), "last_day": lit(last_day)}
        return filter_by_symbols(
            partition_keys.where(_matches_exchange_and_bucket(exchange, seconds)),
            symbols,
            year,
        ).withColumns(date_bounds)

    book_features, trade_features = (
        feature_layer(lake, kind).read(spark, only=select_partitions)
        for kind in ("book", "trades")
    )
    return features.combine_book_and_trade_features(book_features, trade_features)


def book_intermediate_to_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Build the intermediate and book feature layers from the snapshot table, and return the stored features."""
    lake = resolve_output_folder(spark, output)
    intermediate = refresh_book_intermediate(
        _read_with_date_parts(spark, data_dir, "book_snapshots"),
        lake,
        INITIAL_LOAD,
        year=year,
    )
    return select_feature_columns(
        refresh_book_features(intermediate, lake, INITIAL_LOAD)
    ).drop("load_type")


def lake_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exchange: str = "ftx",
    first_day: date = date(2020, 2, 29),
    last_day: date = date(2020, 3, 1),
    seconds: int = 60,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Build both feature layers from the snapshot and trade tables, and return combined features for a date range."""
    lake = resolve_output_folder(spark, output)
    intermediate = features.with_book_measures(
        _with_lake_symbols(
            _read_with_date_parts(spark, data_dir, "book_snapshots"), year
        )
    )
    book_features = refresh_book_features(intermediate, lake, INITIAL_LOAD)
    trade_features = refresh_trade_features(
        _read_with_date_parts(spark, data_dir, "market_trades"),
        lake,
        INITIAL_LOAD,
        year=year,
    )
    predicate = _matches_exchange_and_bucket(exchange, seconds) & expr(
        PARTITION_DATE
    ).between(first_day, last_day)
    return features.combine_book_and_trade_features(
        *(
            filter_by_symbols(df, symbols, year).where(predicate)
            for df in (book_features, trade_features)
        )
    )


def refresh_book_intermediate(
    raw: DataFrame,
    lake: str,
    load_type: LoadType,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load pending daily partitions of raw snapshots into the intermediate layer, and return the stored rows."""
    books = _with_lake_symbols(raw, year)
    return load(
        books,
        features.with_book_measures,
        intermediate_layer(lake),
        load_type,
        symbols,
        year,
    )


def refresh_book_features(
    intermediate: DataFrame,
    lake: str,
    load_type: LoadType,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load pending partitions of the intermediate layer into the book feature layer, and return the stored rows."""
    return load(
        intermediate,
        features.book_features,
        feature_layer(lake, "book"),
        load_type,
        symbols,
        year,
    )


def refresh_trade_features(
    raw: DataFrame,
    lake: str,
    load_type: LoadType,
    symbols: Sequence[str] | None = None,
    legacy: bool = False,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load pending daily partitions of raw trades into the trade feature layer, and return the stored rows."""
    trades = _with_lake_symbols(derive(raw, market="symbol"), year)
    compute_market_features = partial(
        features.trade_features, keys=["exchange", "market", "symbol"], legacy=legacy
    )
    return load(
        trades,
        compute_market_features,
        feature_layer(lake, "trades"),
        load_type,
        symbols,
        year,
    )


def select_feature_columns(df: DataFrame) -> DataFrame:
    """Move a feature layer's key columns to the front and drop its date partition columns."""
    key_columns = [
        name
        for name in ("exchange", "market", "symbol", "bucket_size", "timestamp")
        if name in df.columns
    ]
    return project(
        df,
        *key_columns,
        *(
            name
            for name in df.columns
            if name not in (*key_columns, *DATE_PARTITION_COLUMNS)
        ),
    )


def _matches_exchange_and_bucket(exchange: str, seconds: int) -> Column:
    return (col("exchange") == exchange) & (
        col("bucket_size") == features.bucket_label(seconds)
    )


def _with_lake_symbols(df: DataFrame, year: int) -> DataFrame:
    return derive(df, symbol=to_lake_name("symbol", year))


def _read_with_date_parts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return derive(read_table(spark, data_dir, table), **date_partition_columns("time"))
