"""Helpers for comparing a job's output with the expected rows."""

import csv
import io
import json
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.brute_force import (
    accounts,
    archive,
    bars,
    combined,
    feed,
    fix,
    order_logs,
    ticks,
    venues,
)

_BRUTE_FORCE_MODULES = (
    accounts,
    archive,
    bars,
    combined,
    feed,
    fix,
    order_logs,
    ticks,
    venues,
)

# Published payloads may format the same value differently, so parse them before comparing.
_PAYLOAD_PARSERS = {
    "stream_ticker_channels": lambda text: json.loads(f"[{text}]"),
    "stream_daily_candles": lambda text: json.loads(f"[{text}]"),
    "stream_fill_envelopes": json.loads,
}


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC regardless of the system time zone."""
    columns = to_arrow_table(result).columns
    utc_columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in columns
    )
    return list(zip(*(column.to_pylist() for column in utc_columns)))


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(query))


def read_csv_records(folder) -> list[dict]:
    """Read the records of a CSV report in part-file order."""
    texts = (file.read_text() for file in sorted(folder.glob("*.csv")))
    return [record for text in texts for record in csv.DictReader(io.StringIO(text))]


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def find_unscalable_operators(plans):
    """Find joins without keys, row-at-a-time Python UDFs, and single-partition shuffles with no prior aggregate or limit."""
    single_partition_pattern = r"Exchange SinglePartition.*\n(?!.*(?:Aggregate|Limit))"
    return re.findall(
        f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{single_partition_pattern}",
        "\n".join(plans),
    )


def find_brute_force_function(name: str):
    """Return the brute-force function with the given name, or None if there is none."""
    candidates = (getattr(module, name, None) for module in _BRUTE_FORCE_MODULES)
    return next((function for function in candidates if callable(function)), None)


def assert_matches_brute_force(
    job_name: str, result: DataFrame | pa.Table, tables
) -> None:
    result, expected = to_arrow_table(result), list(
        find_brute_force_function(job_name)(tables)
    )
    assert expected, "the input gives this job nothing to do"
    if parse_payload := _PAYLOAD_PARSERS.get(job_name):
        assert {row[:2]: parse_payload(row[-1]) for row in collect_rows(result)} == {
            row[:2]: row[-1] for row in expected
        }
        result, expected = result.drop_columns("payload"), [
            row[:-1] for row in expected
        ]
    assert_same_rows(result, expected)


def assert_same_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result matches the expected rows in any order, within floating-point tolerance."""
    result = to_arrow_table(result)
    float_mask = [pa.types.is_floating(data_type) for data_type in result.schema.types]

    def sort_key(row):
        values = [
            (None if value != value else value, is_float)
            for value, is_float in zip(row, float_mask, strict=True)
        ]
        exact_values = [str(value) for value, is_float in values if not is_float]
        return exact_values, [
            (value is None, round(value or 0, 6))
            for value, is_float in values
            if is_float
        ]

    actual = sorted(collect_rows(result), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        mismatched_columns = [
            name
            for name, *values in zip(result.column_names, actual_row, expected_row)
            if not _values_match(*values)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
