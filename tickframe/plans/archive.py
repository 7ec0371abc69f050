"""Archive jobs: select the markets to archive and rebuild their order books and trades from the feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from tickframe.frames import aggregate, derive, project, union_all
from tickframe.functions.book import SIDES
from tickframe.functions.numbers import known
from tickframe.functions.symbols import CURRENT_YEAR, to_instrument_name
from tickframe.operators import features, instruments
from tickframe.operators.daily_replay import select_book_messages, get_replay_messages
from tickframe.operators.ladders import replay_depth_sums, replay_ladders
from tickframe.operators.series import OrderedSeries
from tickframe.operators.snapshots import to_wide
from tickframe.operators.trades import flag_liquidation_trades
from tickframe.session import materialize, resolve_output_folder, scratch_scope
from tickframe.sources.feed import (
    decode_feed,
    flatten_feed_entries,
    get_invalid_lines,
    prefilter_trade_lines,
    prefilter_lines_for_days,
)
from tickframe.sources.lake import archive_layer, read_raw
from tickframe.sources.market_files import read_listing_times, read_market_list
from tickframe.sources.reports import (
    append_new,
    write_csv,
    write_run_report,
    write_table,
)
from tickframe.sources.tables import MARKET_KEY, read_for_parsing, read_table
from tickframe.streaming.outputs import VersionedTable

ARCHIVE_DEPTH = 20

_STORED_COUNT_EXPRS = {
    "book_rows": "count(levels)",
    "stored_levels": "sum(levels)",
    "trade_rows": "count(liquidation)",
    "liquidations": "count_if(liquidation)",
}


def feed_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the raw feed into typed rows, one per book entry and one for every other line.

    Every line is retained and classified by ``kind``. Decoded messages are written to ``messages``, and
    malformed lines are copied to ``quarantine`` for review.
    """
    output_dir = resolve_output_folder(spark, output)
    messages = write_table(
        decode_feed(read_for_parsing(spark, data_dir, "feed_messages")),
        f"{output_dir}/messages",
    )
    write_table(get_invalid_lines(messages), f"{output_dir}/quarantine")
    return flatten_feed_entries(messages)


def archive_trades(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] | None = None,
    names: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Extract trades from the feed into the archive, partitioned by instrument and day.

    A trade is a ``liquidation`` if a liquidation message for its market references it at any time. ``days`` and the
    instrument ``names`` restrict the run, which overwrites and returns only the days it covers. Malformed lines
    that may contain trades for this run are saved to ``undecodable``.
    """
    run = _ArchiveRun(resolve_output_folder(spark, output), days, names, year)
    return run.store_trades(
        run.decode(
            prefilter_trade_lines(_read_instrument_feed(spark, data_dir, names, year))
        )
    )


def archive_books(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] | None = None,
    names: Sequence[str] | None = None,
    depth: int = ARCHIVE_DEPTH,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Archive the top book levels after every snapshot, delta and trade, partitioned by instrument and day.

    ``days`` and the instrument ``names`` restrict the run. Only those days are then replayed, starting from the
    ``ladders`` state saved in the output for an earlier day.
    """
    run = _ArchiveRun(resolve_output_folder(spark, output), days, names, year)
    lines = _read_instrument_feed(spark, data_dir, names, year)
    return run.store_books(lines, run.decode(lines), depth)


def archive_day(
    spark: SparkSession,
    data_dir: str,
    day: date,
    output: str | None = None,
    names: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Archive one day of books and trades for the markets in that day's plan.

    Returns one row per planned market, optionally filtered by instrument ``names``, with its status (``archived``,
    ``empty`` or ``skipped``) and counts read back from the archive. The report is also written to ``reports`` as
    CSV. A rerun overwrites this day's files and leaves other days untouched.
    """
    run = _ArchiveRun(resolve_output_folder(spark, output), [day], names, year)
    day_plan_df = archive_daily_plan(spark, data_dir, year).where(
        col("archive_date") == day
    )
    with scratch_scope() as keep:
        plan_df = materialize(
            derive(_filter_by_instruments(day_plan_df, names), symbol="market")
        )
        # Resolving an instrument name costs more than reading a line, so filter the plan by name instead of the feed.
        feed_df = read_for_parsing(spark, data_dir, "feed_messages")
        lines = feed_df.join(
            _filter_named_markets(plan_df, names, year), list(MARKET_KEY), "left_semi"
        )
        messages = run.decode(lines)
        price_columns = (
            f"{side}price{level}" for side in SIDES for level in range(ARCHIVE_DEPTH)
        )
        level_count = " + ".join(
            f"int({known(column)} IS NOT NULL)" for column in price_columns
        )
        archived_df = union_all(
            project(
                run.store_books(lines, messages, ARCHIVE_DEPTH),
                *MARKET_KEY,
                levels=level_count,
            ),
            project(run.store_trades(messages), *MARKET_KEY, "liquidation"),
        )
        counts_df = aggregate(archived_df, MARKET_KEY, **_STORED_COUNT_EXPRS)
        status = "IF(action = 'skip', 'skipped', IF(book_rows = 0, 'empty', 'archived')) AS status"
        joined_df = plan_df.join(counts_df, list(MARKET_KEY), "left").fillna(
            0, list(_STORED_COUNT_EXPRS)
        )
        report_df = keep(
            project(
                joined_df,
                "archive_date",
                "exchange",
                "market",
                "instrument",
                status,
                *_STORED_COUNT_EXPRS,
            )
        )
    write_run_report(report_df, f"{run.folder}/reports/{day}")
    return report_df


def archive_nightly_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Run ``archive_day`` for every day in the plan, oldest first, and return the combined reports."""
    output_dir = resolve_output_folder(spark, output)
    (days,) = (
        archive_daily_plan(spark, data_dir, year)
        .selectExpr("sort_array(collect_set(archive_date))")
        .first()
    )
    # If the plan is empty, run an arbitrary day to produce an empty report.
    return union_all(
        *(
            archive_day(spark, data_dir, day, output_dir, year=year)
            for day in days or [date(year, 1, 1)]
        )
    )


def lookup_archive(
    spark: SparkSession,
    archive: str,
    exchange: str,
    first_day: date,
    last_day: date,
    names: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Read archived books or trades by instrument name and date range, without listing files for other days."""

    def select_partitions(keys: DataFrame) -> DataFrame:
        mapped_df = derive(
            keys, instrument=f"coalesce({to_instrument_name('symbol', year)}, symbol)"
        )
        return _with_date_range(
            _filter_by_instruments(mapped_df.where(col("exchange") == exchange), names),
            first_day,
            last_day,
        )

    return read_raw(spark, archive, only=select_partitions)


def feed_to_minute_features(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute book and trade features per market and minute directly from the raw feed.

    This gives researchers the same results as the archive and lake jobs without waiting for either. Book metrics
    are averaged over the book state after each message.
    """
    messages = materialize(
        decode_feed(_read_instrument_feed(spark, data_dir, None, year)).drop("line")
    )
    books_df = replay_depth_sums(
        OrderedSeries.of(
            select_book_messages(messages).drop("part"), MARKET_KEY, ["seq"]
        ),
        ARCHIVE_DEPTH,
    )
    return features.compute_minute_features(
        features.with_book_measures(books_df), flag_liquidation_trades(messages)
    )


def instrument_names_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = (2019, 2020, 2021),
) -> DataFrame:
    """Report every listed market's names in each of the ``years``, to validate the mapping before a year rollover.

    Returns one row per market and ``current_year``, with the venue symbol, internal instrument name and lake name.
    Markets with no instrument name are also written to ``unnamed`` as CSV, partitioned by year.
    """
    markets_df = project(
        read_table(spark, data_dir, "market_listings"), "exchange", market="name"
    ).distinct()
    mapping_df = union_all(
        *(instruments.add_market_names(markets_df, year) for year in years)
    )
    unmapped_df = mapping_df.where("instrument = ''").drop("instrument")
    write_csv(
        unmapped_df,
        f"{resolve_output_folder(spark, output)}/unnamed",
        folder_per=["current_year"],
    )
    return mapping_df


def select_markets(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] | None = None,
    coins: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    active_on: date | None = None,
    expiring_on: date | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """List the desk's instruments, filtered by type, base coin, name, active date or expiry date."""
    listings_df = read_table(spark, data_dir, "market_listings")
    return instruments.select_markets(
        listings_df, types, coins, names, active_on, expiring_on, year
    )


def archive_daily_plan(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the archive plan, with one row per day and market.

    Each morning's market listings determine what is archived for the previous day. Markets with no instrument
    name stay in the plan with the action ``skip``, so that the omission is visible.
    """
    listings_df = read_table(spark, data_dir, "market_listings")
    return instruments.build_archive_plan(
        listings_df, read_table(spark, data_dir, "subaccounts"), year
    )


def archive_backfill_calendar(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date(2019, 8, 8),
    last_day: date = date(2020, 4, 2),
    markets_csv: str | None = None,
    listing_times: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """List the futures that traded on each day of a historical period, so that a backfill requests only those.

    The market list is saved as CSV, and can be edited and passed to a later run as ``markets_csv``. Similarly,
    a ``listing_times`` file overrides the listing times reported by the venue.
    """
    output_dir = resolve_output_folder(spark, output)
    listings_df = read_table(spark, data_dir, "market_listings")
    if markets_csv is None:
        markets_csv = f"{output_dir}/markets"
        write_csv(instruments.build_market_list(listings_df, year), markets_csv)
    listing_times_df = (
        read_listing_times(spark, listing_times)
        if listing_times
        else instruments.get_first_listing_times(listings_df)
    )
    calendar_df = instruments.build_listing_calendar(
        read_market_list(spark, markets_csv), listing_times_df, first_day, last_day
    )
    write_csv(calendar_df.orderBy("day"), f"{output_dir}/calendar")
    return calendar_df


@dataclass(frozen=True)
class _ArchiveRun:
    """Steps for archiving the given ``days`` and instrument ``names`` to ``folder``; None selects all."""

    folder: str
    days: Sequence[date] | None
    names: Sequence[str] | None
    year: int

    def __post_init__(self):
        if self.days is not None and not self.days:
            raise ValueError("name at least one day, or None for all")

    def decode(self, lines: DataFrame) -> DataFrame:
        """Decode the lines relevant to this run's days, appending malformed lines to ``undecodable``."""
        messages = materialize(
            decode_feed(
                prefilter_lines_for_days(lines, self.days) if self.days else lines
            )
        )
        append_new(get_invalid_lines(messages), f"{self.folder}/undecodable", "seq")
        return messages.drop("line")

    def store_trades(self, messages: DataFrame) -> DataFrame:
        return self._store(
            flag_liquidation_trades(messages),
            ("trade_id", "price", "size", "side", "liquidation"),
            "trades",
        )

    def store_books(
        self, lines: DataFrame, messages: DataFrame, depth: int
    ) -> DataFrame:
        ladder_table = VersionedTable(lines.sparkSession, f"{self.folder}/ladders")
        replay_df = (
            get_replay_messages(lines, messages, self.days, ladder_table)
            if self.days
            else select_book_messages(messages)
        )
        books_df = to_wide(
            replay_ladders(
                OrderedSeries.of(replay_df, MARKET_KEY, ["seq", "part"]), depth
            ),
            depth,
        )
        level_columns = [
            name for name in books_df.columns if name not in replay_df.columns
        ]
        return self._store(books_df, level_columns, "book", in_place=True)

    def _store(
        self,
        rows: DataFrame,
        value_columns: Sequence[str],
        kind: str,
        in_place: bool = False,
    ) -> DataFrame:
        columns = ("seq", "time", *MARKET_KEY, "instrument", *value_columns)
        layer = archive_layer(f"{self.folder}/{kind}")
        output_df = project(
            derive(rows, instrument=to_instrument_name("symbol", self.year)), *columns
        )
        if not self.days:
            return project(
                _filter_by_instruments(layer.write(output_df, in_place), self.names),
                *columns,
            )
        is_target_day = to_date("time").isin(list(self.days))
        layer.replace_days(output_df.where(is_target_day), in_place)
        return project(
            layer.read(rows.sparkSession, output_df.schema, self._choose).where(
                is_target_day
            ),
            *columns,
        )

    def _choose(self, keys: DataFrame) -> DataFrame:
        return _with_date_range(
            _filter_by_instruments(keys, self.names), min(self.days), max(self.days)
        )


def _read_instrument_feed(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None, year: int
) -> DataFrame:
    """Read the feed for markets that map to an instrument name, restricted to ``names`` if given."""
    return _filter_named_markets(
        read_for_parsing(spark, data_dir, "feed_messages"), names, year
    )


def _filter_named_markets(
    rows: DataFrame, names: Sequence[str] | None, year: int
) -> DataFrame:
    instrument_name = expr(to_instrument_name("symbol", year))
    return rows.where(
        instrument_name.isNotNull()
        if names is None
        else instrument_name.isin(list(names))
    )


def _filter_by_instruments(rows: DataFrame, names: Sequence[str] | None) -> DataFrame:
    return rows if names is None else rows.where(col("instrument").isin(list(names)))


def _with_date_range(keys: DataFrame, first_day: date, last_day: date) -> DataFrame:
    return keys.withColumns({"first_day": lit(first_day), "last_day": lit(last_day)})
