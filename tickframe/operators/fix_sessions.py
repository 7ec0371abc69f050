"""FIX session audits: message integrity, sequence numbers, order states and resend requests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from tickframe.frames import (
    aggregate,
    derive,
    evaluate_once,
    first_per_key,
    project,
    union_all,
)
from tickframe.functions.codes import translate
from tickframe.functions.numbers import parse_integer
from tickframe.functions.times import MICROS_PER_SECOND, micros_between
from tickframe.operators.series import (
    OrderedSeries,
    previous_row,
    running_count,
    running_last,
    running_max,
)
from tickframe.operators.timeseries import explode_range
from tickframe.session import materialize
from tickframe.sources.fix import (
    ARRIVAL_ORDER,
    INBOUND,
    OUTBOUND,
    SOH,
    integer_tag,
    explode_messages_outer,
    tag,
    with_header,
)

FIX_VERSION = "FIX.4.4"

# A peer times out after this many heartbeat intervals without a message. The interval is 30 seconds unless negotiated.
_HEARTBEAT_TIMEOUT_FACTOR = "1.1"
_DEFAULT_HEARTBEAT_SECONDS = 30

# Maps ExecType (150) to the resulting order state; other values leave the state unchanged.
_EXECUTION_STATES = {
    "0": "opened",
    "1": "partial_fill",
    "2": "filled",
    "4": "cancelled",
    "8": "rejected",
}

_STREAM_KEYS = ("session_id", "direction")
_REQUEST_KEYS = ("request_seq", "request_msg_no")


def build_integrity_report(records: DataFrame) -> DataFrame:
    """Count version, body length and checksum errors, and trailing fragments, per session and direction."""
    # The checksum covers everything before the CheckSum (10) field; the body length also excludes the first two fields.
    checksum_input_expr = (
        f"left(text, length(text) - length({tag(10)}) - length('10={SOH}'))"
    )
    messages = evaluate_once(
        explode_messages_outer(records), "covered", checksum_input_expr
    )
    with_checksum = messages.withColumn(
        "checksum", pandas_udf(_compute_checksums, "int")("covered")
    )
    header_template = (
        r"regexp_extract(text, r'^[^\x01]*+\x01(?:9=([^\x01]*+))\x01', {})"
    )
    error_conditions = {
        "bad_version": f"NOT startswith(text, '8={FIX_VERSION}{SOH}')",
        "bad_length": f"NOT {parse_integer(header_template.format(1))} <=> length(covered) - length({header_template.format(0)})",
        "bad_checksum": f"NOT {integer_tag(10)} <=> checksum",
    }
    flagged = derive(
        with_checksum,
        **{
            name: f"text IS NOT NULL AND {condition}"
            for name, condition in error_conditions.items()
        },
    )
    return aggregate(
        flagged,
        _STREAM_KEYS,
        messages="count(text)",
        tails="count_if(tail IS NOT NULL AND ifnull(msg_no, 1) = 1)",
        **{name: f"count_if({name})" for name in error_conditions},
        bad_messages=f"count_if({' OR '.join(error_conditions)})",
    )


def track_order_states(messages: DataFrame) -> DataFrame:
    """Return each order's state after submission and after each of its execution reports."""
    parsed = project(
        messages,
        *ARRIVAL_ORDER,
        *_STREAM_KEYS,
        cl_ord_id=tag(11),
        msg_type=tag(35),
        symbol=tag(55),
        exec_type=tag(150),
        reject_reason=f"IF(msg_type = '8' AND exec_type = '8', ifnull({tag(58)}, 'Unknown'), NULL)",
    )
    order_events = parsed.where(
        f"cl_ord_id IS NOT NULL AND msg_type = IF(direction = {OUTBOUND}, 'D', '8')"
    )
    orders = OrderedSeries.of(
        materialize(order_events), ["session_id", "cl_ord_id"], ARRIVAL_ORDER
    )
    new_state_expr = (
        f"IF(msg_type = 'D', 'pending', {translate('exec_type', _EXECUTION_STATES)})"
    )
    return orders.running(state=running_last(new_state_expr)).project(
        *ARRIVAL_ORDER,
        *orders.keys,
        "msg_type",
        "symbol",
        "exec_type",
        "ifnull(state, 'unknown') AS state",
        "reject_reason",
    )


def audit_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Return one row per message and finding: ``gap``, ``duplicate``, ``reset`` or inbound ``silence``.

    ``amount`` is the gap size, the number of earlier occurrences, the new sequence number, or the idle
    time in milliseconds, respectively. Each gap is reported once, on the first message after it.
    """
    parsed = project(
        with_header(messages),
        *ARRIVAL_ORDER,
        *_STREAM_KEYS,
        "msg_seq_num",
        "sending_time",
        "poss_dup",
        is_reset="msg_type <=> '4'",
        reset_to=f"IF(is_reset, {integer_tag(36)}, NULL)",
        agreed_heartbeat=f"IF(msg_type = 'A', {integer_tag(108)}, NULL)",
    )
    streams = OrderedSeries.of(
        materialize(parsed).where("msg_seq_num IS NOT NULL"),
        _STREAM_KEYS,
        ARRIVAL_ORDER,
    ).running(
        next_number=running_max("greatest(try_add(msg_seq_num, 1), reset_to)").before(),
        heartbeat=running_last("agreed_heartbeat").before(),
        before=previous_row("sending_time"),
    )
    occurrences = streams.regroup(
        streams.rows, [*_STREAM_KEYS, "msg_seq_num"], ARRIVAL_ORDER
    ).running(copy_no=running_count())
    audited = occurrences.derive(
        expected="greatest(next_number, 1)",
        pause=micros_between("before.sending_time", "sending_time"),
    )
    timeout_expr = f"{_HEARTBEAT_TIMEOUT_FACTOR} * {MICROS_PER_SECOND} * ifnull(heartbeat, {_DEFAULT_HEARTBEAT_SECONDS})"
    findings_expr = f"""stack(4,
        'gap', msg_seq_num > expected, try_subtract(msg_seq_num, expected),
        'duplicate', copy_no > 1, copy_no - 1,
        'reset', is_reset, reset_to,
        'silence', direction = {INBOUND} AND pause > {timeout_expr}, pause DIV 1000
    ) AS (finding, applies, amount)"""
    findings = audited.project("*", findings_expr).where("applies")
    return project(
        findings,
        *ARRIVAL_ORDER,
        "finding",
        *_STREAM_KEYS,
        "msg_seq_num",
        "expected",
        "amount",
        "poss_dup",
    )


def build_session_table(messages: DataFrame) -> DataFrame:
    """Return the sequence numbers to resume from, per session and CompID pair, from the local side's perspective."""
    is_outbound = f"direction = {OUTBOUND}"
    is_inbound = f"direction = {INBOUND}"
    headers = project(
        with_header(messages),
        *ARRIVAL_ORDER,
        *_STREAM_KEYS,
        "msg_seq_num",
        sender_comp_id=f"IF({is_outbound}, sender, target)",
        target_comp_id=f"IF({is_outbound}, target, sender)",
    )
    last_seq_num_template = "max_by(msg_seq_num, struct(seq, msg_no)) FILTER (WHERE {})"
    return aggregate(
        headers.dropna(),
        ["session_id", "sender_comp_id", "target_comp_id"],
        outbound_seq_no=f"ifnull({last_seq_num_template.format(is_outbound)}, 0)",
        next_expected_seq_no=f"try_add(ifnull({last_seq_num_template.format(is_inbound)}, 0), 1)",
        outbound_messages=f"count_if({is_outbound})",
        inbound_messages=f"count_if({is_inbound})",
    )


def get_journal_range(
    messages: DataFrame,
    session_ids: Sequence[int] | None,
    direction: int | None,
    min_seq_num: int | None,
    max_seq_num: int | None,
) -> DataFrame:
    """Filter messages by session, direction and inclusive sequence number range; None disables a filter."""
    filtered = with_header(messages)
    if session_ids is not None:
        filtered = filtered.where(col("session_id").isin(list(session_ids)))
    if direction is not None:
        filtered = filtered.where(col("direction") == direction)
    if min_seq_num is not None:
        filtered = filtered.where(col("msg_seq_num") >= min_seq_num)
    if max_seq_num is not None:
        filtered = filtered.where(col("msg_seq_num") <= max_seq_num)
    return project(
        filtered,
        *_STREAM_KEYS,
        "msg_seq_num",
        *ARRIVAL_ORDER,
        "msg_type",
        "sending_time",
        "text",
    )


def resolve_resend_requests(messages: DataFrame) -> DataFrame:
    """Match each resend request to the earlier outbound messages it covers; ``place`` ranks them by sequence number.

    A range join would compare every request with every message in its session. Instead, the journal is
    indexed by sequence number, and each request is exploded into a range of indexes for an equi-join.
    """
    parsed = project(
        with_header(messages),
        *ARRIVAL_ORDER,
        "session_id",
        "msg_type",
        msg_seq_num=f"IF(direction = {OUTBOUND}, msg_seq_num, NULL)",
        first_wanted=f"IF(direction = {INBOUND} AND msg_type = '2', {integer_tag(7)}, NULL)",
        last_wanted=f"IF(first_wanted IS NOT NULL, {integer_tag(16)}, NULL)",
    )
    outbound_and_requests = materialize(parsed).where(
        "msg_seq_num IS NOT NULL OR last_wanted IS NOT NULL"
    )
    outbound = outbound_and_requests.where("msg_seq_num IS NOT NULL").drop(
        "first_wanted", "last_wanted"
    )
    journal = derive(
        first_per_key(outbound, ["session_id", "msg_seq_num"], ARRIVAL_ORDER), edge="0"
    )
    # For equal sequence numbers, a request's lower bound sorts before the message and its upper bound after.
    journal_with_bounds = materialize(
        union_all(journal, _explode_request_bounds(outbound_and_requests))
    )
    by_seq_num = OrderedSeries.of(
        journal_with_bounds, ["session_id"], ["msg_seq_num", "edge", *ARRIVAL_ORDER]
    )
    indexed = materialize(
        by_seq_num.running(index=running_count("edge = 0")).to_frame()
    )
    index_ranges = aggregate(
        project(
            indexed.where("edge != 0"),
            "session_id",
            "edge",
            "index",
            request_seq="seq",
            request_msg_no="msg_no",
        ),
        ["session_id", *_REQUEST_KEYS],
        first_index="max(IF(edge < 0, index + 1, NULL))",
        last_index="max(IF(edge > 0, index, NULL))",
    )
    requested_indexes = explode_range(
        index_ranges, "index", "first_index", "last_index", spread=True
    )
    matched = requested_indexes.join(
        indexed.where("edge = 0"), ["session_id", "index"]
    ).where("seq < request_seq")
    resend_messages = materialize(
        project(
            matched,
            *_REQUEST_KEYS,
            "session_id",
            "msg_seq_num",
            *ARRIVAL_ORDER,
            "msg_type",
        )
    )
    ranked = OrderedSeries.of(resend_messages, _REQUEST_KEYS, ["msg_seq_num"]).running(
        place=running_count()
    )
    return ranked.project(
        *_REQUEST_KEYS,
        "session_id",
        "msg_seq_num",
        "int(place) AS place",
        *ARRIVAL_ORDER,
        "msg_type",
    )


def _explode_request_bounds(messages: DataFrame) -> DataFrame:
    """Emit a lower and an upper bound row per request, capping the upper at the highest sequence number sent so far."""
    sessions = OrderedSeries.of(messages, ["session_id"], ARRIVAL_ORDER).running(
        highest_sent=running_max("msg_seq_num")
    )
    requests = sessions.where("last_wanted IS NOT NULL AND highest_sent IS NOT NULL")
    bounds_expr = "stack(2, -1, first_wanted, 1, least(nullif(last_wanted, 0), highest_sent)) AS (edge, msg_seq_num)"
    return requests.project("session_id", *ARRIVAL_ORDER, bounds_expr)


def _compute_checksums(texts: pd.Series) -> pd.Series:
    """Sum each text's code points modulo 256. Spark's built-in functions would allocate a string per character."""
    texts = texts.fillna("")
    lengths = texts.str.len().to_numpy()
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
    prefix_sums = np.concatenate([[0], np.cumsum(code_points, dtype=np.int64)])
    end_offsets = np.cumsum(lengths)
    return pd.Series(
        (prefix_sums[end_offsets] - prefix_sums[end_offsets - lengths]) % 256,
        dtype="int32",
    )
