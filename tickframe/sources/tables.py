"""The desk's input tables, each stored as a ``<name>.parquet`` file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import derive
from tickframe.locations import Location
from tickframe.session import configure

MARKET_KEY = ("exchange", "symbol")

# book_snapshots is omitted: its schema depends on the number of levels and is inferred from the files.
SCHEMAS = {
    "feed_messages": "seq BIGINT, exchange STRING, symbol STRING, line STRING",
    "market_trades": """seq BIGINT, time TIMESTAMP, exchange STRING, symbol STRING, trade_id BIGINT,
        price DOUBLE, size DOUBLE, side STRING, liquidation BOOLEAN""",
    "minute_bars": """seq BIGINT, symbol STRING, time BIGINT,
        open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, volume DOUBLE""",
    "order_ticks": """seq BIGINT, trade_date DATE, event STRING, symbol STRING, exchange STRING,
        id_num STRING, qty DOUBLE, price STRING, time_ms BIGINT""",
    "order_log_lines": "source_file STRING, line_no BIGINT, line STRING",
    "fix_log": "seq BIGINT, session_id BIGINT, direction INT, msg STRING",
    "venue_messages": "seq BIGINT, received_at TIMESTAMP, venue STRING, subaccount STRING, payload STRING",
    "account_polls": """polled_at TIMESTAMP, subaccount STRING,
        account STRUCT<total_account_value DOUBLE, total_position_size DOUBLE,
            collateral DOUBLE, free_collateral DOUBLE>,
        wallets ARRAY<STRUCT<coin STRING, free DOUBLE, total DOUBLE, usd_value DOUBLE>>,
        positions ARRAY<STRUCT<future STRING, side STRING, entry_price DOUBLE, net_size DOUBLE,
            open_size DOUBLE, cost DOUBLE, estimated_liquidation_price DOUBLE, recent_pnl DOUBLE,
            unrealized_pnl DOUBLE, realized_pnl DOUBLE, recent_average_open_price DOUBLE,
            recent_break_even_price DOUBLE>>,
        pnl STRING,
        maker_month ARRAY<STRUCT<market STRING, at_bbo_fraction DOUBLE, near_bbo_fraction DOUBLE>>,
        maker_day ARRAY<STRUCT<market STRING, date STRING,
            at_bbo_fraction DOUBLE, near_bbo_fraction DOUBLE>>""",
    "hedge_requests": """request_id STRING, requested_at TIMESTAMP, symbol STRING, side STRING,
        size STRING, subaccount STRING""",
    "market_listings": """exchange STRING, name STRING, fetched_at TIMESTAMP, source STRING, type STRING,
        enabled BOOLEAN, price_increment DOUBLE, size_increment DOUBLE, expiry STRING, listed_at STRING,
        volume_usd_24h DOUBLE, maker_fee DOUBLE, taker_fee DOUBLE""",
    "subaccounts": """subaccount STRING, venue STRING, markets ARRAY<STRING>,
        coin STRING, starting_balance DOUBLE""",
}

STREAM_BATCH_BYTES_SETTING = "spark.tickframe.stream.maxBytesPerTrigger"

_TARGET_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    configure(spark)
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path)
        if name in SCHEMAS
        else localize_time_to_utc(spark.read.parquet(path))
    )


def localize_time_to_utc(df: DataFrame) -> DataFrame:
    """Interpret a timezone-naive ``time`` column (the pandas and Arrow default) as UTC."""
    return derive(df, time="timestamp(time)")


def read_for_parsing(
    spark: SparkSession, data_dir: str, name: str, streaming: bool = False
) -> DataFrame:
    """Read a raw text table, repartitioning it if it is too small for its row groups to use all cores.

    Parsing costs far more than the shuffle. Larger tables keep their input partitioning.
    """
    df = (stream_table if streaming else read_table)(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        Location(spark, f"{data_dir}/{name}.parquet").size()
        >= num_cores * _TARGET_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, "seq" if "seq" in df.columns else "line_no")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream.

    By default a micro-batch includes all available files, so a backlog may be stored in any order. If files
    arrive in order, set ``spark.tickframe.stream.maxBytesPerTrigger`` to limit the batch size.
    """
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes := spark.conf.get(STREAM_BATCH_BYTES_SETTING, None):
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
