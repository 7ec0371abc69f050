"""Brute-force reference implementations of the jobs that read the FIX journal."""

from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force.common import (
    PriceLevelBook,
    parse_time_with_formats,
    group_by,
    text_integer,
    text_number,
    update_kind,
)

SOH = "\x01"
REPEATING_GROUP_TAGS = {
    "268": {
        str(tag)
        for tag in (
            15,
            18,
            37,
            59,
            110,
            126,
            *range(269, 275),
            *range(276, 280),
            285,
            432,
            1057,
        )
    },
    "453": {"447", "448", "452", "802"},
    "802": {"523", "803"},
    "136": {"137", "138", "139", "891"},
}


def parse_fix_time(text):
    return parse_time_with_formats(text, "%Y%m%d-%H:%M:%S.%f")


def cut(row):
    """Return the row's complete messages as lists of raw fields, and whether any trailing data remains."""
    *fields, remainder = (row.msg or "").split(SOH)
    messages, current = [], []
    for field in fields:
        current.append(field)
        if field.startswith("10="):
            messages.append(current)
            current = []
    return messages, bool(current or remainder)


def parse_messages(tables):
    for row in tables.fix_log:
        for message_no, raw_fields in enumerate(cut(row)[0], 1):
            fields = [text.partition("=")[::2] for text in raw_fields]
            tags = dict(fields)
            yield SimpleNamespace(
                **vars(row),
                id=(row.seq, message_no),
                texts=raw_fields,
                fields=fields,
                tag=tags.get,
                type=tags.get("35"),
                number=text_integer(tags.get("34")),
                time=parse_fix_time(tags.get("52")),
            )


def fix_message_table(tables):
    for m in parse_messages(tables):
        header = (
            m.type,
            m.tag("49"),
            m.tag("56"),
            m.number,
            m.time,
            m.tag("43") == "Y",
        )
        yield *m.id, m.session_id, m.direction, *header, *map(list, zip(*m.fields))


def fix_journal_query(tables):
    for m in parse_messages(tables):
        yield m.session_id, m.direction, m.number, *m.id, m.type, m.time, SOH.join(
            m.texts
        ) + SOH


def check_message_integrity(texts):
    body_length = sum(len(text) + 1 for text in texts[2:-1])
    has_valid_length = (
        len(texts) > 1
        and texts[1].startswith("9=")
        and text_integer(texts[1][2:]) == body_length
    )
    checksum = (
        sum(ord(character) for text in texts[:-1] for character in text + SOH) % 256
    )
    return (
        texts[0] != "8=FIX.4.4",
        not has_valid_length,
        text_integer(texts[-1][3:]) != checksum,
    )


def fix_integrity_report(tables):
    for key, rows in group_by(
        tables.fix_log, lambda row: (row.session_id, row.direction)
    ).items():
        error_flags = [
            check_message_integrity(raw_fields)
            for row in rows
            for raw_fields in cut(row)[0]
        ]
        error_counts = (sum(flags[i] for flags in error_flags) for i in range(3))
        yield *key, len(error_flags), sum(
            cut(row)[1] for row in rows
        ), *error_counts, sum(map(any, error_flags))


def entries(message):
    """Return the repeating group entries that directly contain at least one field, numbered per group."""
    group_entries, stack = [], []

    def start_entry(group):
        group_entries.append(
            SimpleNamespace(
                group=group, fields={}, parent=stack[-1] if stack else None, number=None
            )
        )
        stack.append(group_entries[-1])

    for tag, value in message.fields:
        while stack and tag not in REPEATING_GROUP_TAGS[stack[-1].group]:
            stack.pop()
        if tag in REPEATING_GROUP_TAGS:
            start_entry(tag)
        elif stack:
            if tag in stack[-1].fields:
                start_entry(stack.pop().group)
            stack[-1].fields[tag] = value
    for members in group_by(
        (entry for entry in group_entries if entry.fields), lambda entry: entry.group
    ).values():
        for entry_no, entry in enumerate(members, 1):
            entry.number = entry_no
    return [entry for entry in group_entries if entry.fields]


def fix_group_entries(tables):
    for message in parse_messages(tables):
        for entry in entries(message):
            text = "|".join(f"{tag}={value}" for tag, value in entry.fields.items())
            yield *message.id, int(
                entry.group
            ), entry.number, entry.parent and entry.parent.number, text


def fix_market_data(tables):
    for m in parse_messages(tables):
        for entry in entries(m) if m.direction == 0 and m.type in ("W", "X") else ():
            if entry.group == "268":
                get_tag = entry.fields.get
                entry_type = {
                    "0": "bid",
                    "1": "offer",
                    "2": "trade",
                    "3": "index_value",
                }.get(get_tag("269"))
                yield (
                    *(
                        *m.id,
                        entry.number,
                        m.session_id,
                        "snapshot" if m.type == "W" else "refresh",
                        m.tag("55"),
                        entry_type,
                    ),
                    {"0": "new", "1": "change", "2": "delete"}.get(get_tag("279")),
                    *(
                        text_number(get_tag("270")),
                        text_number(get_tag("271")),
                        parse_fix_time(get_tag("272")),
                    ),
                    (
                        {"1": "buy", "2": "sell"}.get(get_tag("1057"))
                        if entry_type == "trade"
                        else None
                    ),
                )


def fix_book_replay(tables):
    books = {}
    for message_id, rows in group_by(
        fix_market_data(tables), lambda row: row[:2]
    ).items():
        session_id, kind, symbol = rows[0][3:6]
        if symbol is None:
            continue
        book = books.setdefault((session_id, symbol), PriceLevelBook())
        top_before = book.top()
        changes = [
            ({"bid": "bid", "offer": "ask"}.get(row[6]), row[8], row[9]) for row in rows
        ]
        book.apply(
            kind == "snapshot", [change for change in changes if None not in change]
        )
        event = kind if kind == "snapshot" else update_kind(top_before, book.top())
        yield *message_id, session_id, symbol, *book.top(), event, sum(
            row[6] == "trade" for row in rows
        )


def fix_order_states(tables):
    exec_type_states = {
        "0": "opened",
        "1": "partial_fill",
        "2": "filled",
        "4": "cancelled",
        "8": "rejected",
    }
    states = {}
    for m in parse_messages(tables):
        if m.tag("11") is not None and (m.direction, m.type) in ((1, "D"), (0, "8")):
            key = m.session_id, m.tag("11")
            states[key] = (
                "pending"
                if m.type == "D"
                else exec_type_states.get(m.tag("150"), states.get(key, "unknown"))
            )
            reason = (
                m.tag("58", "Unknown") if (m.type, m.tag("150")) == ("8", "8") else None
            )
            yield *m.id, *key, m.type, m.tag("55"), m.tag("150"), states[key], reason


def get_sequenced_messages(tables):
    return [message for message in parse_messages(tables) if message.number is not None]


def fix_sequence_audit(tables):
    for key, stream in group_by(
        get_sequenced_messages(tables), lambda m: (m.session_id, m.direction)
    ).items():
        expected_seq_num = 1
        seen = Counter()
        heartbeat_seconds = 30
        prev_time = None
        for m in stream:
            findings = {}
            new_seq_num = text_integer(m.tag("36")) if m.type == "4" else None
            if m.number > expected_seq_num:
                findings["gap"] = m.number - expected_seq_num
            if seen[m.number]:
                findings["duplicate"] = seen[m.number]
            if m.type == "4":
                findings["reset"] = new_seq_num
            if (
                m.direction == 0
                and m.time
                and prev_time
                and m.time - prev_time
                > timedelta(milliseconds=1100 * heartbeat_seconds)
            ):
                findings["silence"] = (m.time - prev_time) // timedelta(milliseconds=1)
            for finding, amount in findings.items():
                yield *m.id, finding, *key, m.number, expected_seq_num, amount, m.tag(
                    "43"
                ) == "Y"
            expected_seq_num = max(expected_seq_num, m.number + 1, new_seq_num or 0)
            prev_time = m.time
            seen[m.number] += 1
            if m.type == "A" and text_integer(m.tag("108")) is not None:
                heartbeat_seconds = int(m.tag("108"))


def fix_journal_recovery(tables):
    sent = group_by(
        (m for m in get_sequenced_messages(tables) if m.direction == 1),
        lambda m: m.session_id,
    )
    for request in parse_messages(tables):
        begin_seq_num = text_integer(request.tag("7"))
        end_seq_num = text_integer(request.tag("16"))
        if (request.direction, request.type) == (0, "2") and None not in (
            begin_seq_num,
            end_seq_num,
        ):
            to_resend = {}
            for m in sent[request.session_id]:
                if (
                    m.seq < request.seq
                    and begin_seq_num <= m.number
                    and (end_seq_num == 0 or m.number <= end_seq_num)
                ):
                    to_resend.setdefault(m.number, m)
            for position, seq_num in enumerate(sorted(to_resend), 1):
                yield *request.id, request.session_id, seq_num, position, *to_resend[
                    seq_num
                ].id, to_resend[seq_num].type


def fix_sessions(tables):
    def get_session_key(m):
        return (
            (m.session_id, m.tag("49"), m.tag("56"))
            if m.direction
            else (m.session_id, m.tag("56"), m.tag("49"))
        )

    for key, rows in group_by(get_sequenced_messages(tables), get_session_key).items():
        if None not in key:
            sent, received = (
                [m.number for m in rows if m.direction == direction]
                for direction in (1, 0)
            )
            yield *key, (sent or [0])[-1], (received or [0])[-1] + 1, len(sent), len(
                received
            )
