"""Candles from all three venues, normalized to a common schema."""

from pyspark.sql import DataFrame

from tickframe.frames import derive, project, union_all
from tickframe.functions.times import add_seconds
from tickframe.sources import bitmex, ftx, gateio

_COLUMNS = ("seq", "item", "venue", "symbol", "start", "seconds")
_MEASURES = ("open", "high", "low", "close", "volume", "vwap", "quote_volume")


def parse_all_candles(messages_df: DataFrame, subaccounts_df: DataFrame) -> DataFrame:
    """Parse all candles with their ``start`` time and duration in ``seconds``. Fields a venue omits are null.

    Spot ranges have no symbol, so they are assigned to the first market of the requesting subaccount.
    """
    bitmex_df = derive(
        bitmex.bins(messages_df),
        start=add_seconds("end_time", -bitmex.BIN_SECONDS),
        seconds=str(bitmex.BIN_SECONDS),
    )
    first_markets_df = project(subaccounts_df, "subaccount", symbol="get(markets, 0)")
    gateio_df = derive(
        gateio.ranges(messages_df).join(first_markets_df, "subaccount", "left"),
        item="1",
        start=add_seconds("received_at", "-period"),
        seconds="period",
    )
    return project(
        union_all(ftx.candles(messages_df), bitmex_df, gateio_df), *_COLUMNS, *_MEASURES
    )
