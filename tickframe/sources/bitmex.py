"""Decoder for BitMEX candle payloads. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from tickframe.frames import project
from tickframe.functions.times import parse_iso_time
from tickframe.sources.json_text import parse_object

VENUE = "bitmex"
BIN_SECONDS = 300

_ENVELOPE_SCHEMA = """table STRING, data ARRAY<STRUCT<timestamp STRING, symbol STRING,
    open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, vwap DOUBLE>>"""


def bins(messages_df: DataFrame) -> DataFrame:
    """Parse five-minute candles, timestamped by end time. ``item`` is the 1-based position within the message."""
    parsed_df = parse_object(
        messages_df.where(f"venue = '{VENUE}'"), "payload", _ENVELOPE_SCHEMA
    )
    exploded_df = parsed_df.where("doc.table IS NOT NULL").selectExpr(
        "seq", "venue", "posexplode(doc.data) AS (place, bar)"
    )
    return project(
        exploded_df,
        "seq",
        "venue",
        *(
            f"bar.{name}"
            for name in ("symbol", "open", "high", "low", "close", "volume", "vwap")
        ),
        item="place + 1",
        end_time=parse_iso_time("bar.timestamp"),
    ).dropna(subset=["symbol", "end_time", "open", "high", "low", "close"])
