"""Extraction of record timestamps from each source's native format."""

from pyspark.sql import DataFrame

from tickframe.frames import project
from tickframe.functions.text import remove_nul_chars
from tickframe.functions.times import parse_http_time, parse_iso_time, parse_log_time
from tickframe.sources import fix
from tickframe.sources.json_text import parse_object
from tickframe.sources.order_logs import filter_order_logs
from tickframe.sources.ticks import TICK_TIME


def _extract_feed_times(lines: DataFrame) -> DataFrame:
    return project(
        parse_object(lines, "line", "timestamp STRING"),
        time=parse_iso_time("doc.timestamp"),
    )


def _extract_fix_times(log: DataFrame) -> DataFrame:
    return project(fix.parse_messages(log), time=fix.HEADER_EXPRS["sending_time"])


def _extract_order_log_times(lines: DataFrame) -> DataFrame:
    raw_timestamps = project(
        filter_order_logs(lines),
        stamp=remove_nul_chars("substring_index(line, ',', 1)"),
    )
    return project(raw_timestamps, time=parse_log_time("stamp"))


def _extract_bar_times(bars: DataFrame) -> DataFrame:
    return project(bars, time="timestamp_millis(time)")


def _extract_tick_times(ticks: DataFrame) -> DataFrame:
    return project(ticks, time=TICK_TIME)


def _extract_maker_day_times(polls: DataFrame) -> DataFrame:
    return project(
        project(polls, date="explode(maker_day.date)"), time=parse_http_time("date")
    )


# Maps each source to its table and an extractor that returns one ``time`` per record (null if unparseable).
SOURCES = {
    "feed": ("feed_messages", _extract_feed_times),
    "fix": ("fix_log", _extract_fix_times),
    "order_log": ("order_log_lines", _extract_order_log_times),
    "bars": ("minute_bars", _extract_bar_times),
    "ticks": ("order_ticks", _extract_tick_times),
    "maker_day": ("account_polls", _extract_maker_day_times),
}
