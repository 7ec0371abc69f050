"""Decoder for the normalized market feed, which has one JSON line per message."""

from collections.abc import Sequence
from datetime import date, timedelta
from os.path import commonprefix

from pyspark.sql import DataFrame

from tickframe.frames import derive, evaluate_once, project
from tickframe.functions.codes import side_name
from tickframe.functions.times import parse_iso_time
from tickframe.sources.json_text import (
    may_be_complete_object,
    may_contain_string,
    parse_object,
)

IS_BOOK_KIND = "kind IN ('snapshot', 'delta')"
IS_TIMESTAMPED_KIND = "kind IN ('snapshot', 'delta', 'trade')"

_BOOK_TYPES = ("book_change", "book_snapshot")
_LINE_SCHEMA = """type STRING, name STRING, isSnapshot BOOLEAN, timestamp STRING, localTimestamp STRING,
    bids ARRAY<STRUCT<price DOUBLE, amount DOUBLE>>, asks ARRAY<STRUCT<price DOUBLE, amount DOUBLE>>,
    id BIGINT, price DOUBLE, amount DOUBLE, side STRING"""

_UTC_TIME_PATTERN = r'T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|\+00:00)"'

# This venue's book messages have no usable timestamp, so the capture time is used instead.
_LOCAL_TIMESTAMP_EXCHANGE = "gateio"


def prefilter_book_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that cannot be snapshots or deltas, without parsing them."""
    return lines.where(
        " OR ".join(
            may_contain_string("line", message_type) for message_type in _BOOK_TYPES
        )
    )


def prefilter_trade_lines(lines: DataFrame) -> DataFrame:
    """Drop complete lines that cannot be trades or liquidations, without parsing them."""
    type_filter = " OR ".join(
        may_contain_string("line", message_type)
        for message_type in ("trade", "liquidation")
    )
    return lines.where(f"{type_filter} OR NOT {may_be_complete_object('line')}")


def prefilter_lines_for_days(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Keep lines that may be liquidations or fall on ``days`` in any time zone, without parsing them.

    Adjacent dates match unless the timestamp is explicitly UTC. Null, truncated and undated lines could belong
    to any day, so they are always kept.
    """
    candidate_days = {
        day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
    }
    day_patterns = [
        str(day) if day in days else f"{day}(?!{_UTC_TIME_PATTERN})"
        for day in sorted(candidate_days)
    ]
    # Regex search is much faster when the pattern starts with a literal prefix.
    prefix = commonprefix(day_patterns)
    combined_pattern = f"{prefix}(?:{'|'.join(pattern.removeprefix(prefix) for pattern in day_patterns)})"
    has_no_date = (
        r"""try_cast(regexp_extract(line, r'"(\d{4}-\d\d-\d\d)') AS DATE) IS NULL"""
    )
    is_date_unknown = f"NOT {may_be_complete_object('line')} OR {has_no_date}"
    return lines.where(
        f"{may_contain_string('line', 'liquidation')} OR line RLIKE r'{combined_pattern}' OR {is_date_unknown}"
    )


def decode_feed(lines: DataFrame) -> DataFrame:
    """Decode each feed line into a typed message.

    ``kind`` is ``snapshot``, ``delta``, ``trade`` or ``liquidation``; ``ignored`` for objects of any other
    type; and ``invalid`` otherwise. Invalid rows retain the raw ``line``. Book messages have ``bids`` and
    ``asks`` as arrays of price and size. Prices are rounded to eight decimals so that floating-point error
    cannot split a price level in two.
    """
    is_book = f"doc.type IN {_BOOK_TYPES}"
    timestamp_expr = f"IF({is_book} AND exchange = '{_LOCAL_TIMESTAMP_EXCHANGE}', doc.localTimestamp, doc.timestamp)"
    parsed_df = derive(
        parse_object(lines, "line", _LINE_SCHEMA),
        time=parse_iso_time(timestamp_expr),
        side=side_name("doc.side"),
    )
    level_fields = (
        f"doc.{side}.{field}"
        for side in ("bids", "asks")
        for field in ("price", "amount")
    )
    has_valid_levels = " AND ".join(map(_has_no_nulls, level_fields))
    is_snapshot = (
        "IF(doc.type = 'book_change', doc.isSnapshot, NOT doc.name <=> 'quote')"
    )
    is_valid_trade = (
        "time IS NOT NULL AND side IS NOT NULL AND doc.price + doc.amount IS NOT NULL"
    )
    kind_expr = f"""CASE
        WHEN {is_book} THEN
            IF(time IS NOT NULL AND {has_valid_levels}, IF({is_snapshot}, 'snapshot', 'delta'), 'invalid')
        WHEN doc.type = 'trade' THEN IF({is_valid_trade}, 'trade', 'invalid')
        WHEN doc.type = 'liquidation' THEN IF(doc.id IS NOT NULL, 'liquidation', 'invalid')
        ELSE IF(doc IS NOT NULL, 'ignored', 'invalid') END"""
    return project(
        evaluate_once(parsed_df, "kind", kind_expr),
        "seq",
        "exchange",
        "symbol",
        "kind",
        time=f"IF({IS_TIMESTAMPED_KIND}, time, NULL)",
        bids=_levels_expr("doc.bids"),
        asks=_levels_expr("doc.asks"),
        trade_id="IF(kind IN ('trade', 'liquidation'), doc.id, NULL)",
        price="IF(kind = 'trade', round(doc.price, 8), NULL)",
        size="IF(kind = 'trade', doc.amount, NULL)",
        side="IF(kind = 'trade', side, NULL)",
        line="IF(kind = 'invalid', line, NULL)",
    )


def get_invalid_lines(messages_df: DataFrame) -> DataFrame:
    """Return the raw lines that could not be decoded."""
    return project(
        messages_df.where("kind = 'invalid'"), "seq", "exchange", "symbol", "line"
    )


def flatten_feed_entries(messages_df: DataFrame) -> DataFrame:
    """Explode messages into book entries numbered from 1, bids first. Messages without entries get item 0."""
    entries_df = messages_df.selectExpr(
        "*",
        "size(bids) AS bid_count",
        "posexplode_outer(concat(bids, asks)) AS (place, level)",
    )
    return project(
        entries_df,
        "seq",
        "ifnull(place + 1, 0) AS item",
        "exchange",
        "symbol",
        "kind",
        "time",
        side="CASE WHEN place IS NULL THEN side WHEN place < bid_count THEN 'bid' ELSE 'ask' END",
        price="ifnull(level.price, price)",
        size="ifnull(level.size, size)",
        trade_id="trade_id",
    )


def _has_no_nulls(numbers: str) -> str:
    """Build a SQL predicate that checks that an array is non-null and has no null elements.

    With no match, ``array_contains`` returns null exactly when there is a null. Unlike ``forall``, it supports codegen.
    """
    return f"array_contains({numbers}, double('NaN')) IS NOT NULL"


def _levels_expr(entries: str) -> str:
    level_expr = "named_struct('price', round(level.price, 8), 'size', level.amount)"
    return f"IF({IS_BOOK_KIND}, transform({entries}, level -> {level_expr}), array())"
