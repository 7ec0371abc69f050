"""Timestamp parsers for each source format, and time bucketing helpers. All timestamps are UTC."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"\.\d{1,6}"


def parse_iso_time(text: str) -> str:
    """Parse an ISO-8601 timestamp such as ``2020-02-28T09:30:00.5Z``. Fractional seconds and offset are optional."""
    return _parse_time_if_matches(text, f"^{_DATE_PATTERN}", text)


def parse_dashed_time(text: str) -> str:
    """Parse a log timestamp such as ``2020-02-28 09:30:00.5``. Fractional seconds are required."""
    return _parse_time_if_matches(
        text, rf"^{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN}\z", text
    )


def parse_compact_time(text: str, separator: str = "T") -> str:
    """Parse a log timestamp such as ``20200228T09:30:00.5``. Fractional seconds are required."""
    # Reference the input once, as it may be expensive. A mismatch leaves only separators, which cast to null.
    pattern = rf"(?s)^(?:(\d{{4}})(\d\d)(\d\d){separator}({_TIME_PATTERN}{_FRACTION_PATTERN})|.*)\z"
    return f"try_cast(regexp_replace({text}, r'{pattern}', '$1-$2-$3 $4') AS TIMESTAMP)"


def parse_log_time(text: str) -> str:
    """Parse an order log timestamp in either the dashed or the compact format."""
    return f"coalesce({parse_dashed_time(text)}, {parse_compact_time(text)})"


def parse_fix_time(text: str) -> str:
    """Parse a FIX timestamp such as ``20200228-09:30:00.5``."""
    return parse_compact_time(text, separator="-")


def parse_http_time(text: str) -> str:
    """An HTTP date such as ``Fri, 28 Feb 2020 00:00:00 GMT``. Spark cannot parse the weekday."""
    datetime_text = rf"regexp_extract({text}, r'^\w{{3}}, (\d\d? \w{{3}} \d{{4}} {_TIME_PATTERN}) GMT\z', 1)"
    return f"try_to_timestamp(nullif({datetime_text}, ''), 'd MMM yyyy HH:mm:ss')"


def parse_envelope_date(text: str) -> str:
    """Parse a message envelope's ``date`` field, such as ``28/02/2020 09:30:00 UTC``. Zero padding is optional."""
    return f"try_to_timestamp({text}, 'd/M/yyyy H:m:s[ z]')"


def format_envelope_date(timestamp: str) -> str:
    """Format a timestamp for a message envelope's ``date`` field."""
    return f"concat(date_format({timestamp}, 'dd/MM/yyyy HH:mm:ss'), ' UTC')"


def from_epoch_seconds(seconds: str) -> str:
    """Convert fractional epoch seconds to a timestamp, rounded to the microsecond."""
    return f"timestamp_seconds(try_cast({seconds} AS DECIMAL(17, 6)))"


def floor_time(timestamp: str, seconds: int | str) -> str:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, ({seconds}) * {MICROS_PER_SECOND}L))"


def ceil_time(timestamp: str, seconds: int | str) -> str:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} + pmod(-{micros}, ({seconds}) * {MICROS_PER_SECOND}L))"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add an integer number of seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def micros_between(start: str, end: str) -> str:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def date_partition_columns(timestamp: str) -> dict[str, str]:
    """Return expressions for the ``year``, ``month`` and ``day`` partition columns."""
    return {
        "year": f"year({timestamp})",
        "month": f"month({timestamp})",
        "day": f"day({timestamp})",
    }


def _parse_time_if_matches(text: str, pattern: str, iso_text: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', try_cast({iso_text} AS TIMESTAMP), NULL)"
