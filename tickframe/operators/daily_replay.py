"""Selects the feed messages needed to replay order books for given days without replaying their full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from tickframe.frames import aggregate, project, union_all
from tickframe.operators.ladders import LEVEL_PART, as_deltas, resting_levels
from tickframe.session import materialize
from tickframe.sources.feed import IS_TIMESTAMPED_KIND, decode_feed
from tickframe.sources.tables import MARKET_KEY
from tickframe.streaming.outputs import VersionedTable


def select_book_messages(decoded: DataFrame) -> DataFrame:
    """Select the decoded messages used for order book replay; ``seq`` and ``part`` define the replay order."""
    return project(
        decoded.where(IS_TIMESTAMPED_KIND),
        "seq",
        "time",
        *MARKET_KEY,
        "kind",
        "bids",
        "asks",
        part="0",
    )


def get_replay_messages(
    lines: DataFrame,
    decoded: DataFrame,
    days: Sequence[date],
    snapshots: VersionedTable,
) -> DataFrame:
    """Return each market's messages from its first through its last in ``days``, preceded by its opening book levels.

    ``decoded`` must contain at least the messages for those days. Opening levels are aggregated, not replayed, from an
    earlier day's version of ``snapshots`` and the ``lines`` since then, and are committed back for the next day to use.
    """
    join_keys = list(MARKET_KEY)
    version = min(days).toordinal()
    day_messages = select_book_messages(decoded).where(to_date("time").isin(list(days)))
    seq_ranges = materialize(
        aggregate(day_messages, MARKET_KEY, first_seq="min(seq)", last_seq="max(seq)")
    )
    stored_levels = snapshots.before(version) or project(
        day_messages.drop("time").limit(0), "*", before_seq="seq"
    )

    usable_levels = (
        stored_levels.join(seq_ranges, join_keys)
        .where("before_seq <= first_seq")
        .select(stored_levels.columns)
    )
    read_ranges = seq_ranges.join(
        aggregate(usable_levels, MARKET_KEY, since="max(before_seq)"), join_keys, "left"
    )
    read_ranges = materialize(
        project(
            read_ranges, "since", "last_seq", of_exchange="exchange", of_symbol="symbol"
        )
    )
    # Unlike an inner join, a semi-join is pushed down below the repartition of the lines.
    join_condition = "exchange = of_exchange AND symbol = of_symbol AND seq >= ifnull(since, seq) AND seq <= last_seq"
    new_lines = lines.join(read_ranges, expr(join_condition), "left_semi")
    messages = materialize(
        union_all(
            select_book_messages(decode_feed(new_lines)),
            usable_levels.drop("before_seq"),
        ).join(seq_ranges, join_keys)
    )

    levels = resting_levels(
        messages.where("seq < first_seq"), MARKET_KEY, ["seq"]
    ).join(seq_ranges, join_keys)
    opening_deltas = materialize(
        as_deltas(
            levels,
            "seq",
            *MARKET_KEY,
            f"{LEVEL_PART} AS part",
            "first_seq AS before_seq",
        )
    )
    snapshots.commit(
        union_all(
            opening_deltas, stored_levels.join(seq_ranges, join_keys, "left_anti")
        ),
        version,
    )
    return union_all(
        messages.where("seq >= first_seq").drop("first_seq", "last_seq"),
        opening_deltas.drop("before_seq"),
    )
