"""Readers for vendor CSV files of book snapshots and historical bars."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickframe.frames import project
from tickframe.functions.numbers import known, or_zero, parse_integer
from tickframe.functions.text import unescape_path
from tickframe.functions.times import parse_iso_time
from tickframe.session import configure
from tickframe.sources.day_folders import HIVE_DEFAULT_PARTITION

_LEVEL_COLUMN_PATTERN = re.compile(
    r"(?P<side>bid|ask)s(?P<level>\d+)(?P<measure>price|amount)"
)

# In both bar layouts the close column comes before the high column.
_OHLCV_SCHEMA = "open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, volume DOUBLE"
BAR_LAYOUTS = {
    "epoch_ms": (f"time BIGINT, {_OHLCV_SCHEMA}", "timestamp_millis(time)", known),
    "positional": (
        f"row_no BIGINT, {_OHLCV_SCHEMA}, time STRING",
        parse_iso_time("time"),
        or_zero,
    ),
}

# The name of a file's parent directory, in either ``name`` or ``column=name`` form.
# It is escaped twice, once as a directory name and once as part of a URI.
_RAW_FOLDER_EXPR = "substring_index(substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1), '=', -1)"
_FOLDER_NAME_EXPR = f"""CASE
    WHEN {_RAW_FOLDER_EXPR} = '{HIVE_DEFAULT_PARTITION}' THEN ''
    WHEN contains({_RAW_FOLDER_EXPR}, '%') THEN {unescape_path(unescape_path(_RAW_FOLDER_EXPR))}
    ELSE {_RAW_FOLDER_EXPR} END"""


def read_book_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read book snapshots from per-exchange directories into the archive's wide format.

    Book depth is inferred from the header: ``bids[0].amount`` becomes ``bidsize0``, and so on. ``timestamp`` may be
    an ISO-8601 string or epoch microseconds. The read fails if headers differ between files.
    """
    configure(spark)
    options = {"header": True, "recursiveFileLookup": True, "escape": '"'}
    header = spark.read.options(**options).csv(folder).columns
    level_columns = {}
    for name in header:
        if match := _LEVEL_COLUMN_PATTERN.fullmatch(re.sub(r"[.\[\]]", "", name)):
            level_columns[name] = (
                match["side"]
                + match["measure"].replace("amount", "size")
                + match["level"]
            )
    schema = ", ".join(
        f"`{name}` {'DOUBLE' if name in level_columns else 'STRING'}" for name in header
    )
    return project(
        spark.read.options(**options, enforceSchema=False).csv(folder, schema),
        "symbol",
        exchange=_FOLDER_NAME_EXPR,
        time=f"coalesce({parse_iso_time('timestamp')}, timestamp_micros({parse_integer('timestamp')}))",
        **{column: f"`{name}`" for name, column in level_columns.items()},
    )


def read_bar_csv(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Read one-minute bars from per-symbol directories, matching columns by position.

    Empty values become null in the ``epoch_ms`` layout and 0 in the ``positional`` layout.
    """
    if layout not in BAR_LAYOUTS:
        raise ValueError(
            f"unknown bar layout {layout!r}; expected one of {', '.join(BAR_LAYOUTS)}"
        )
    configure(spark)
    schema, start_expr, normalize_value = BAR_LAYOUTS[layout]
    bars = project(
        spark.read.csv(folder, schema, header=True, recursiveFileLookup=True),
        symbol=_FOLDER_NAME_EXPR,
        start=start_expr,
        **{
            name: normalize_value(name)
            for name in ("open", "high", "low", "close", "volume")
        },
    )
    return bars.select(lit(layout).alias("layout"), "*")
