"""Parsing, repair and validation of the traders' order logs.

All functions take numbered lines: ``source_file``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, evaluate_once, project
from tickframe.functions.numbers import parse_integer, parse_number
from tickframe.functions.text import split_csv_fields, remove_nul_chars
from tickframe.functions.times import parse_dashed_time, parse_log_time

FILE_PATTERN = "{om.log,*om.csv}"

# The fields of a log line, in order.
FIELDS = {
    "ts": "TIMESTAMP",
    "orderid": "BIGINT",
    "price": "DOUBLE",
    "size": "DOUBLE",
    "fillqty": "DOUBLE",
    "action": "STRING",
    "state": "STRING",
    "side": "INT",
    "leavesqty": "DOUBLE",
    "sym": "STRING",
    "ordtype": "STRING",
    "tif": "STRING",
    "execinst": "STRING",
    "rejreason": "STRING",
    "strategy": "STRING",
}

# Older logs have no strategy field, so it is inferred from whether the symbol is a USDT instrument.
_USDT_STRATEGY = "ftx_market_maker"
_DEFAULT_STRATEGY = "ftx_hedged_market_maker"

_FEWEST_FIELDS, _MOST_FIELDS = 13, 16
_LINE_KEY = ("source_file", "line_no")
_RAW_FIELD_EXPRS = {name: f"get(fields, {index})" for index, name in enumerate(FIELDS)}


def filter_order_logs(lines: DataFrame) -> DataFrame:
    """Keep only lines from order log files."""
    return lines.where(
        "substring_index(source_file, '/', -1) = 'om.log' OR endswith(source_file, 'om.csv')"
    )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, repairing them where possible. ``reason`` explains why a line is invalid.

    Order rejects are marked invalid because they are logged with an extra field that shifts the others.
    """
    parsed_df = _parse_fields(
        derive(filter_order_logs(lines), line=remove_nul_chars("line")),
        parse_log_time(_RAW_FIELD_EXPRS["ts"]),
    )
    default_strategy = f"IF(contains({_RAW_FIELD_EXPRS['sym']}, 'USDT'), '{_USDT_STRATEGY}', '{_DEFAULT_STRATEGY}')"
    return derive(
        parsed_df,
        strategy=f"IF(field_count < {len(FIELDS)}, {default_strategy}, strategy)",
        reason=f"""CASE
            WHEN contains(line, 'reject') THEN 'reject'
            WHEN {_RAW_FIELD_EXPRS["orderid"]} = 'orderid' THEN 'header'
            WHEN field_count NOT BETWEEN {_FEWEST_FIELDS} AND {_MOST_FIELDS} THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time' END""",
    ).drop("fields")


def get_valid_rows(repaired_df: DataFrame) -> DataFrame:
    """Return the valid lines from ``repair_lines`` as typed rows."""
    return project(repaired_df.where("reason IS NULL"), *_LINE_KEY, *FIELDS)


def get_rejected_lines(repaired_df: DataFrame) -> DataFrame:
    """Return the invalid lines from ``repair_lines`` with their file, line number and rejection reason."""
    return project(
        repaired_df.where("reason IS NOT NULL"),
        *_LINE_KEY,
        "reason",
        "field_count",
        "line",
    )


def parse_strictly(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns without repair. ``is_bad`` flags lines that fail schema validation."""
    parsed_df = _parse_fields(
        filter_order_logs(lines), parse_dashed_time(_RAW_FIELD_EXPRS["ts"])
    )
    parse_failures = [
        f"({name} IS NULL AND {_RAW_FIELD_EXPRS[name]} != '')"
        for name, data_type in FIELDS.items()
        if data_type != "STRING"
    ]
    error_conditions = [
        "contains(line, chr(0))",
        f"field_count != {len(FIELDS)}",
        "ts IS NULL",
        *parse_failures,
    ]
    return project(parsed_df, *_LINE_KEY, *FIELDS, is_bad=" OR ".join(error_conditions))


def classify_files(parsed_df: DataFrame) -> DataFrame:
    """Classify each file from ``parse_strictly`` as ``empty``, ``failed`` or ``loaded`` (all data lines valid).

    Line 1 is always treated as the header.
    """
    return aggregate(
        parsed_df,
        ["source_file"],
        data_lines="count_if(line_no > 1)",
        bad_lines="count_if(line_no > 1 AND is_bad)",
        first_bad_line="min(IF(line_no > 1 AND is_bad, line_no, NULL))",
        status="CASE WHEN data_lines = 0 THEN 'empty' WHEN bad_lines > 0 THEN 'failed' ELSE 'loaded' END",
    )


def _parse_fields(lines: DataFrame, time_expr: str) -> DataFrame:
    split_df = evaluate_once(
        evaluate_once(lines, "fields", split_csv_fields("line")), "ts", time_expr
    )
    typed_exprs = {
        name: _parse_numeric(_RAW_FIELD_EXPRS[name], data_type)
        for name, data_type in FIELDS.items()
        if name != "ts"
    }
    return derive(split_df, field_count="size(fields)", **typed_exprs)


def _parse_numeric(field_expr: str, data_type: str) -> str:
    if data_type == "STRING":
        return f"nullif({field_expr}, '')"
    return (
        parse_number(field_expr)
        if data_type == "DOUBLE"
        else parse_integer(field_expr, data_type)
    )
