"""Readers for manually maintained text files of markets and their listing times."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import derive, project
from tickframe.functions.times import parse_iso_time
from tickframe.session import configure
from tickframe.sources.reports import CSV_OPTIONS

_MARKET_LIST_SCHEMA = (
    "market STRING, instrument STRING, type STRING, enabled BOOLEAN, expiry STRING"
)


def read_market_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV market list by column position, stripping the prefix from types such as ``MarketType.future``."""
    configure(spark)
    markets = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
        path, _MARKET_LIST_SCHEMA
    )
    return derive(markets, type="substring_index(type, '.', -1)")


def read_listing_times(spark: SparkSession, path: str) -> DataFrame:
    """Read ``market`` and ``listed_at`` from comma-delimited text or pipe-delimited database output.

    Headers, separator lines and footers are skipped because they contain no timestamp.
    """
    configure(spark)
    split_df = project(spark.read.text(path), cells="split(value, '[,|]')")
    listings = project(
        split_df,
        market="trim(cells[0])",
        listed_at=parse_iso_time("trim(get(cells, 1))"),
    )
    return listings.where("listed_at IS NOT NULL")
