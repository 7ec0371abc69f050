"""Batch jobs for the FIX journal: message parsing, session audits and market data replay."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import project
from tickframe.operators import fix_sessions as audits
from tickframe.operators.ladders import replay_tops
from tickframe.operators.series import OrderedSeries
from tickframe.operators.snapshots import TOP_OF_BOOK_COLUMNS
from tickframe.session import materialize, resolve_output_folder
from tickframe.sources import fix
from tickframe.sources.fix_groups import (
    ALL_GROUPS,
    COMMON_GROUPS,
    read_groups,
    with_message_trees,
)
from tickframe.sources.reports import write_table
from tickframe.sources.tables import read_for_parsing


def fix_message_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the journal's socket reads and writes into complete FIX messages and write them to ``messages``.

    Header fields are typed, and field order is preserved because tags can repeat. Trailing text after a record's
    last complete message is written to ``tails``.
    """
    folder = resolve_output_folder(spark, output)
    fix_log = _read_fix_log(spark, data_dir)
    tails = fix.split_records(fix_log).where("tail IS NOT NULL")
    write_table(
        project(tails, "seq", "session_id", "direction", "tail"), f"{folder}/tails"
    )
    return write_table(
        fix.build_message_table(fix.parse_messages(fix_log)), f"{folder}/messages"
    )


def fix_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed messages to identify faulty connections.

    Returns one row per session and direction, with counts of messages that have an invalid version, length or
    checksum, and of records that end in a truncated message.
    """
    return audits.build_integrity_report(
        fix.split_records(_read_fix_log(spark, data_dir))
    )


def fix_group_entries(
    spark: SparkSession, data_dir: str, dictionary: str | None = None
) -> DataFrame:
    """Flatten FIX repeating groups: market data entries, parties, party sub-IDs and fees.

    Returns one row per entry. Nested entries reference their parent through ``parent_entry_no``. To parse other
    groups, pass ``dictionary``, the path to a JSON file that maps each count tag to its member tags.
    """
    groups = read_groups(spark, dictionary) if dictionary else COMMON_GROUPS
    return fix.parse_group_entries(_read_messages(spark, data_dir), groups)


def fix_message_trees(
    spark: SparkSession, data_dir: str, dictionary: str | None = None
) -> DataFrame:
    """Parse each message into a nested record, for back-office systems that need allocations and legs inline.

    Returns one row per message, with ``fields`` keyed by tag and ``groups`` keyed by count tag. Each group is a list
    of entries with their own fields and groups. Parses all known groups unless ``dictionary`` is given.
    """
    groups = read_groups(spark, dictionary) if dictionary else ALL_GROUPS
    trees = with_message_trees(fix.with_header(_read_messages(spark, data_dir)), groups)
    return project(
        trees,
        *fix.ARRIVAL_ORDER,
        "session_id",
        "direction",
        "msg_type",
        "fields",
        "groups",
    )


def fix_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the market data entries received from the venue over FIX.

    Returns one row per bid, offer, trade or index value in an inbound snapshot or refresh.
    """
    entries = project(
        fix.parse_market_data(_read_messages(spark, data_dir)),
        "*",
        "posexplode(entries) AS (place, entry)",
    )
    return project(
        entries,
        *fix.ARRIVAL_ORDER,
        "place + 1 AS entry_no",
        "session_id",
        "kind",
        "symbol",
        "entry.*",
    )


def fix_book_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay market data to reconstruct the order book a strategy saw, for post-trade analysis.

    Returns one row per market data message, with the session's top of book and the ``event`` the message raised.
    """
    updates = materialize(
        fix.extract_book_updates(fix.parse_market_data(_read_messages(spark, data_dir)))
    )
    top_of_book = replay_tops(
        OrderedSeries.of(updates, ["session_id", "symbol"], fix.ARRIVAL_ORDER)
    )
    event_expr = "IF(kind = 'snapshot', kind, update_kind) AS event"
    return top_of_book.project(
        *fix.ARRIVAL_ORDER,
        *top_of_book.keys,
        *TOP_OF_BOOK_COLUMNS,
        "spread",
        event_expr,
        "matches",
    )


def fix_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's lifecycle from submission to its terminal state.

    Returns one row per submission or execution report, with the resulting order ``state`` and any rejection
    reason.
    """
    return audits.track_order_states(_read_messages(spark, data_dir))


def fix_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each session for sequence number gaps, duplicates and resets, and for venue inactivity.

    Returns one row per message and ``finding``; ``amount`` is the size of the anomaly.
    """
    return audits.audit_sequence_numbers(_read_messages(spark, data_dir))


def fix_journal_query(
    spark: SparkSession,
    data_dir: str,
    sessions: Sequence[int] | None = None,
    direction: int | None = None,
    first: int | None = None,
    last: int | None = None,
    order: Literal["sequence", "arrival"] = "sequence",
) -> DataFrame:
    """Query journal messages by session, direction (0 inbound, 1 outbound) and sequence number range.

    Messages without a sequence number are included when no range is given. ``order`` sorts the result either by
    sequence number within each session and direction, or by arrival order.
    """
    sort_columns = {
        "sequence": ("session_id", "direction", "msg_seq_num", *fix.ARRIVAL_ORDER),
        "arrival": fix.ARRIVAL_ORDER,
    }[order]
    return audits.get_journal_range(
        _read_messages(spark, data_dir), sessions, direction, first, last
    ).orderBy(*sort_columns)


def fix_journal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outbound messages to retransmit for each of the venue's resend requests.

    Returns one row per resend request and outbound message in its range, in retransmission order.
    """
    return audits.resolve_resend_requests(_read_messages(spark, data_dir))


def fix_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the sequence numbers for each session's next logon from the journal.

    Returns one row per session and sender/target pair, from the desk's perspective.
    """
    return audits.build_session_table(_read_messages(spark, data_dir))


def _read_fix_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "fix_log")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fix.parse_messages(_read_fix_log(spark, data_dir))
