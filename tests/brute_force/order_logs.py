"""Brute-force reference implementations of the jobs that read the order logs."""

import csv
import math
from collections import namedtuple
from fractions import Fraction

from tests.brute_force.common import (
    MICROSECOND,
    parse_time_with_formats,
    group_by,
    text_integer,
    text_number,
)

DASHED = "%Y-%m-%d %H:%M:%S.%f"
COMPACT = "%Y%m%dT%H:%M:%S.%f"
FIELD_PARSERS = {
    1: text_integer,
    2: text_number,
    3: text_number,
    4: text_number,
    7: text_integer,
    8: text_number,
}
TRANSITIONS = [
    ("new", "confirm_new"),
    ("new", "pending_mass_cancel"),
    ("pending_mass_cancel", "confirm_cxl"),
    ("pending_mass_cancel", "fill"),
]
QUANTILES = [Fraction(level) for level in ("0.1", "0.5", "0.9", "0.99", "0.9999")]

Clean = namedtuple(
    "Clean",
    "file line_no ts orderid price size fillqty action state side leavesqty sym ordtype tif execinst why strategy",
)


def get_sorted_log_lines(tables):
    logs = (
        row
        for row in tables.order_log_lines
        if f"/{row.source_file}".endswith(("/om.log", "om.csv"))
    )
    return sorted(logs, key=lambda row: (row.source_file, row.line_no))


def split(line):
    return next(csv.reader([line]), [])


def validate_log_lines(tables):
    for row in get_sorted_log_lines(tables):
        line = row.line.replace("\0", "")
        fields = split(line)
        reject_flags = {
            "reject": "reject" in line,
            "header": fields[1:2] == ["orderid"],
            "field_count": not 13 <= len(fields) <= 16,
            "bad_time": not (
                fields and parse_time_with_formats(fields[0], DASHED, COMPACT)
            ),
        }
        yield row, line, fields, next(
            (reason for reason, is_rejected in reject_flags.items() if is_rejected),
            None,
        )


def order_log_rejects(tables):
    return [
        (row.source_file, row.line_no, reason, len(fields), line)
        for row, line, fields, reason in validate_log_lines(tables)
        if reason
    ]


def order_log_clean(tables):
    for row, _, fields, reason in validate_log_lines(tables):
        if reason:
            continue
        if len(fields) < 15:
            fields = [
                *(fields + [""])[:14],
                (
                    "ftx_market_maker"
                    if "USDT" in fields[9]
                    else "ftx_hedged_market_maker"
                ),
            ]
        values = [
            FIELD_PARSERS.get(i, str)(fields[i]) if fields[i] else None
            for i in range(1, 15)
        ]
        yield Clean(
            row.source_file,
            row.line_no,
            parse_time_with_formats(fields[0], DASHED, COMPACT),
            *values,
        )


def orders(tables):
    return group_by(
        (row for row in order_log_clean(tables) if row.orderid is not None),
        lambda row: (row.file, row.orderid),
    )


def order_transition_latencies(tables):
    for order_key, rows in orders(tables).items():
        last_ts = {row.action: row.ts for row in rows}
        for start, end in TRANSITIONS:
            if order_key[1] != -1 and start in last_ts and end in last_ts:
                yield *order_key, start, end, last_ts[start], last_ts[end], (
                    last_ts[end] - last_ts[start]
                ) // MICROSECOND


def percentile(sorted_values, quantile):
    rank = quantile * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(rank)]
    upper = sorted_values[math.ceil(rank)]
    return lower + (upper - lower) * (rank - math.floor(rank))


def order_latency_backfill(tables):
    latencies = group_by(
        order_transition_latencies(tables), lambda row: (row[0], row[2], row[3])
    )
    for file, rows in group_by(order_log_clean(tables), lambda row: row.file).items():
        for transition in (
            TRANSITIONS if any(row.orderid not in (None, -1) for row in rows) else ()
        ):
            values = sorted(row[-1] for row in latencies[file, *transition])
            stats = (
                [
                    Fraction(sum(values), len(values)),
                    *(percentile(values, p) for p in QUANTILES),
                ]
                if values
                else [0] * 6
            )
            yield file, rows[0].ts.date(), rows[0].sym, *transition, len(values), *(
                float(round(value)) for value in stats
            )


def filled_order_history(tables):
    for rows in orders(tables).values():
        if any(row.action == "fill" for row in rows):
            for step, row in enumerate(rows, 1):
                yield row.file, row.line_no, row.orderid, step, row.ts, row.action, row.fillqty


def cancel_attempts(tables):
    history = group_by(filled_order_history(tables), lambda row: row[0])
    for file in {row.file for row in order_log_clean(tables)}:
        actions = [row[5] for row in history[file]]
        fills = actions.count("fill")
        cancels = actions.count("cancel") + actions.count("mass_cancel")
        yield file, len({row[2] for row in history[file]}), fills, cancels, (
            cancels / fills if fills else None
        )
