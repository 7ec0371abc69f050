"""Input table loading and shared helpers for the brute-force reference implementations."""

import calendar
import json
import math
import re
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, getcontext
from types import SimpleNamespace

import pyarrow.parquet as pq

getcontext().prec = 60
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MONTH_CODES = "FGHJKMNQUVXZ"


class Tables:
    """Expose a folder's Parquet tables as attributes: lists of rows in arrival order, with NaN replaced by None."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        rows = [
            SimpleNamespace(**_nan_to_none(row))
            for row in sorted(rows, key=lambda row: row.get("seq", 0))
        ]
        setattr(self, name, rows)
        return rows


def _nan_to_none(value):
    if isinstance(value, dict):
        return {key: _nan_to_none(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_nan_to_none(item) for item in value]
    return None if isinstance(value, float) and math.isnan(value) else value


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_market(rows):
    return group_by(rows, lambda row: (row.exchange, row.symbol))


def deduplicate_by_seq(rows):
    return list({row.seq: row for row in rows}.values())


def deduplicate_and_sort(rows):
    return sorted(deduplicate_by_seq(rows), key=lambda row: (row.time, row.seq))


def drop_nulls(values):
    return [value for value in values if value is not None]


def mean(values):
    return statistics.mean(drop_nulls(values)) if drop_nulls(values) else None


def deviation(values):
    return statistics.stdev(drop_nulls(values)) if len(drop_nulls(values)) > 1 else None


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def to_decimal(value, places=8):
    return Decimal(str(value or 0)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def round_half_even(value, places):
    return float(Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_EVEN))


def json_number(value):
    return float(value) if type(value) in (int, float) else None


def json_integer(value):
    return value if type(value) is int else None


def text_number(text):
    return (
        float(text)
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(text))
        else None
    )


def text_integer(text):
    return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", str(text)) else None


def parse_json_object(text):
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def parse_iso_time(text):
    try:
        time = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        time.astimezone(timezone.utc)
        if time.tzinfo
        else time.replace(tzinfo=timezone.utc)
    )


def parse_time_with_formats(text, *formats):
    for fmt in formats:
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except (TypeError, ValueError):
            continue
    return None


def from_epoch_seconds(seconds):
    return (
        None
        if seconds is None
        else EPOCH + int(to_decimal(seconds, 6) * 10**6) * MICROSECOND
    )


def floor_time(time, seconds):
    return time - (time - EPOCH) % timedelta(seconds=seconds)


def ceil_time(time, seconds):
    return time + (EPOCH - time) % timedelta(seconds=seconds)


def clock(start, end, step_seconds):
    while start <= end:
        yield start
        start += timedelta(seconds=step_seconds)


def lake_name(symbol, current_year=2020):
    if match := re.fullmatch(r"([^-]+)-PERP", symbol):
        return match[1] + "USDP"
    match = re.fullmatch(r"([^-]+)-(?:\d\d(\d\d))?(\d\d)\d\d", symbol)
    if match and 1 <= int(match[3]) <= 12:
        return (
            match[1]
            + MONTH_CODES[int(match[3]) - 1]
            + (match[2] or str(current_year)[2:])
        )
    return symbol


def to_instrument_name(symbol, current_year=2020):
    suffixes = _SUFFIXES_BY_YEAR[current_year]
    base, separator, suffix = re.fullmatch(
        r"([A-Z0-9]*)(.?)(.*)", symbol or "", re.DOTALL
    ).groups()
    if base and separator == "_" and re.fullmatch("[A-Z0-9]+", suffix):
        return base + suffix
    return (
        base + suffixes[suffix]
        if base and separator == "-" and suffix in suffixes
        else None
    )


def _generate_expiry_suffixes(current_year):
    for year in (2019, 2020, 2021):
        for month in range(1, 13):
            for weekday in (calendar.MONDAY, calendar.FRIDAY):
                day = date(
                    year,
                    month,
                    max(week[weekday] for week in calendar.monthcalendar(year, month)),
                )
                yield day.strftime(
                    "%m%d" if year == current_year else "%Y%m%d"
                ), MONTH_CODES[month - 1] + day.strftime("%y")


_SUFFIXES_BY_YEAR = {
    year: {"PERP": "USDP", **dict(_generate_expiry_suffixes(year))}
    for year in (2019, 2020, 2021)
}


def get_latest_listings(tables):
    return {
        (row.exchange, row.name): row
        for row in sorted(tables.market_listings, key=lambda row: row.fetched_at)
    }


class PriceLevelBook:
    """An order book aggregated by price level (L2)."""

    def __init__(self):
        self.sides = {"bid": {}, "ask": {}}

    def apply(self, is_snapshot, entries):
        if is_snapshot:
            self.sides = {"bid": {}, "ask": {}}
        for side, price, size in entries:
            self.sides[side][round(price, 8)] = size
            if size == 0:
                del self.sides[side][round(price, 8)]

    def levels(self, side):
        return sorted(self.sides[side].items(), reverse=side == "bid")

    def top(self):
        """Return the best bid price and size, the best ask price and size, and the spread clamped at zero."""
        bid, ask = ((self.levels(side) or [(0.0, 0.0)])[0] for side in ("bid", "ask"))
        return (*bid, *ask, max(round(ask[0] - bid[0], 8), 0.0))


def update_kind(top_before, top_after):
    if top_before[4] != top_after[4]:
        return "spread_update"
    return "bbo_update" if top_before != top_after else "l2_update"
