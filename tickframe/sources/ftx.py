"""Parsers for FTX futures payloads. They support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from tickframe.frames import derive, project
from tickframe.functions.times import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    parse_iso_time,
)
from tickframe.sources.json_text import may_contain_string, parse_object

VENUE = "ftx"

# The channels that the desk subscribes to.
CHANNELS = (
    "ticker",
    "trades",
    "orderbook",
    "orders",
    "open_orders",
    "fills",
    "candles",
)

# Maps output column names to order payload fields.
ORDER_FIELDS = {
    "order_id": "id",
    "symbol": "market",
    "side": "side",
    "type": "type",
    "status": "status",
    "client_id": "clientId",
    "price": "price",
    "size": "size",
    "remaining_size": "remainingSize",
    "filled_size": "filledSize",
    "avg_fill_price": "avgFillPrice",
}

_TICKER_SCHEMA = "STRUCT<bid DOUBLE, bidSize DOUBLE, ask DOUBLE, askSize DOUBLE, last DOUBLE, time DOUBLE>"
_TRADE_SCHEMA = "STRUCT<id BIGINT, price DOUBLE, size DOUBLE, side STRING, liquidation STRING, time STRING>"
_CANDLE_SCHEMA = "STRUCT<startTime STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE>"
_ORDER_SCHEMA = """STRUCT<id BIGINT, clientId STRING, market STRING, type STRING, side STRING, price DOUBLE,
    size DOUBLE, status STRING, filledSize DOUBLE, remainingSize DOUBLE, avgFillPrice DOUBLE>"""
_FILL_SCHEMA = """STRUCT<id BIGINT, future STRING, orderId BIGINT, price DOUBLE, size DOUBLE, side STRING,
    fee DOUBLE, feeRate DOUBLE, liquidity STRING, time STRING>"""
_IS_VALID_ORDER = "order_id IS NOT NULL AND symbol IS NOT NULL AND status IS NOT NULL"


def route(messages: DataFrame) -> DataFrame:
    """Classify each message, setting ``outcome`` to ``routed`` or the reason it cannot be routed."""
    envelope_schema = "type STRING, channel STRING, market STRING, data STRING"
    data_array_expr = "IF(startswith(doc.data, '['), from_json(payload, 'data ARRAY<STRING>').data, NULL)"
    return project(
        parse_object(messages.where(f"venue = '{VENUE}'"), "payload", envelope_schema),
        "seq",
        "payload",
        outcome=f"""CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN doc.type IN ('subscribed', 'error') THEN doc.type
            WHEN doc.data IS NULL THEN 'no_data'
            WHEN doc.channel IN {CHANNELS} THEN 'routed'
            ELSE 'unknown_channel' END""",
        channel="doc.channel",
        market="doc.market",
        records=f"IF(outcome = 'routed', ifnull(array_size({data_array_expr}), 1), 0)",
    )


def parse_tickers(messages: DataFrame) -> DataFrame:
    """Parse quotes and drop incomplete ones. The venue time is returned as a timestamp and as ``epoch_seconds``."""
    quotes = project(
        _parse_channel(messages, "ticker", _TICKER_SCHEMA),
        "seq",
        "market",
        bid_px="data.bid",
        bid_qty="data.bidSize",
        ask_px="data.ask",
        ask_qty="data.askSize",
        last_px="data.last",
        epoch_seconds="data.time",
    )
    return derive(quotes.dropna(), time=from_epoch_seconds("epoch_seconds"))


def trades(messages: DataFrame) -> DataFrame:
    """Parse public trades. ``item`` orders the trades within a message from oldest to newest."""
    exploded_df = _parse_channel(
        messages, "trades", f"ARRAY<{_TRADE_SCHEMA}>"
    ).selectExpr(
        "seq",
        "venue",
        "market",
        "posexplode(IF(type = 'history', reverse(data), data)) AS (item, trade)",
    )
    return project(
        exploded_df,
        "seq",
        "item",
        "venue",
        "market",
        "trade.id",
        "trade.price",
        "trade.size",
        "trade.side",
        epoch_ms=f"unix_millis({parse_iso_time('trade.time')})",
        liquidation="trade.liquidation <=> 'true'",
    ).dropna(subset=["id", "epoch_ms", "price", "size"])


def candles(messages: DataFrame) -> DataFrame:
    """Parse daily candles. ``item`` is the candle's 1-based position in its message."""
    exploded_df = _parse_channel(
        messages, "candles", f"ARRAY<{_CANDLE_SCHEMA}>"
    ).selectExpr("*", "posexplode(data) AS (place, bar)")
    return project(
        exploded_df,
        "seq",
        "venue",
        *(f"bar.{name}" for name in ("open", "high", "low", "close", "volume")),
        item="place + 1",
        symbol="market",
        start=parse_iso_time("bar.startTime"),
        seconds=str(SECONDS_PER_DAY),
    ).dropna(subset=["start", "open", "high", "low", "close"])


def parse_order_updates(messages: DataFrame) -> DataFrame:
    """Parse updates to the desk's own orders, one per message."""
    updates = _parse_channel(
        messages.where("subaccount IS NOT NULL"), "orders", _ORDER_SCHEMA
    )
    return project(
        updates, "seq", "received_at", "subaccount", **_order_column_exprs("data")
    ).where(_IS_VALID_ORDER)


def parse_order_snapshots(messages: DataFrame) -> DataFrame:
    """Explode each snapshot of a subaccount's open orders into one row per entry.

    An empty snapshot or an invalid entry produces a row with a null ``order_id``, because any
    snapshot implies that the orders missing from it are no longer open.
    """
    snapshots = _parse_channel(
        messages.where("subaccount IS NOT NULL"),
        "open_orders",
        f"ARRAY<{_ORDER_SCHEMA}>",
    )
    entries = snapshots.where("data IS NOT NULL").selectExpr(
        "*", "posexplode_outer(data) AS (item, entry)"
    )
    orders = project(
        entries, "seq", "item", "subaccount", **_order_column_exprs("entry")
    )
    return derive(orders, order_id=f"IF({_IS_VALID_ORDER}, order_id, NULL)")


def fills(messages: DataFrame) -> DataFrame:
    """Parse the desk's own fills without deduplicating resends. ``time_text`` is the venue's raw timestamp string."""
    return project(
        _parse_channel(messages.where("subaccount IS NOT NULL"), "fills", _FILL_SCHEMA),
        "seq",
        "received_at",
        "subaccount",
        *(
            f"data.{name}"
            for name in ("id", "price", "size", "side", "fee", "liquidity")
        ),
        market="data.future",
        order_id="data.orderId",
        fee_rate="data.feeRate",
        time=parse_iso_time("data.time"),
        time_text="data.time",
    ).dropna(subset=["id", "market", "price", "size"])


def _parse_channel(messages: DataFrame, channel: str, data_type: str) -> DataFrame:
    """Parse one channel's data messages, prefiltering to avoid parsing other channels."""
    candidates = messages.where(
        f"venue = '{VENUE}' AND {may_contain_string('payload', channel)}"
    )
    parsed_df = parse_object(
        candidates,
        "payload",
        f"type STRING, channel STRING, market STRING, data {data_type}",
    )
    channel_df = parsed_df.where(
        f"doc.channel = '{channel}' AND ifnull(doc.type, '') NOT IN ('subscribed', 'error')"
    )
    return project(
        channel_df,
        "seq",
        "received_at",
        "venue",
        "subaccount",
        "doc.type",
        "doc.market",
        "doc.data",
    )


def _order_column_exprs(order: str) -> dict[str, str]:
    return {column: f"{order}.{field}" for column, field in ORDER_FIELDS.items()}
