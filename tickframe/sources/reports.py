"""Sinks for reports, warehouse tables and published messages. None of them overwrites existing data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, project
from tickframe.functions.times import format_envelope_date
from tickframe.locations import Location

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Write a new CSV report. Sort order is preserved across the numbered part files."""
    df.write.options(**CSV_OPTIONS).partitionBy(*folder_per).csv(path)


def write_run_report(df: DataFrame, folder: str) -> None:
    """Write a rerunnable job's CSV report to the next run directory (``run=1``, ``run=2`` and so on)."""
    previous_run_count = len(Location(df.sparkSession, folder).glob("run=*"))
    write_csv(df, f"{folder}/run={previous_run_count + 1}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new(df: DataFrame, path: str, key: str, as_csv: bool = False) -> DataFrame:
    """Append rows whose ``key`` (such as a source file) is not yet in the table, and return the full table.

    The table is created if it does not exist. Rerunning with the same rows is idempotent.
    """
    format_options = (
        {"format": "csv", **CSV_OPTIONS} if as_csv else {"format": "parquet"}
    )
    read_target = partial(
        df.sparkSession.read.load, path, schema=df.schema, **format_options
    )
    new_df = df
    if Location(df.sparkSession, path).exists():
        new_df = df.join(read_target().select(key).distinct(), key, "left_anti").select(
            df.columns
        )
    new_df.write.save(path, mode="append", **format_options)
    return read_target()


def envelope_expr(data_expr: str, time_expr: str) -> str:
    """Build an expression for the ``{data, date}`` JSON envelope sent to subscribers."""
    struct_expr = (
        f"named_struct('data', {data_expr}, 'date', {format_envelope_date(time_expr)})"
    )
    return f"""to_json({struct_expr}, map('timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))"""


def comma_join_expr(values: Sequence[str]) -> str:
    """Build an expression for the compact comma-separated payload sent to traders."""
    return f"concat_ws(',', {', '.join(f'string({value})' for value in values)})"


def build_poll_envelopes(
    df: DataFrame, channel: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Collect each poll's rows into one message. The desk's configuration bounds the number of rows per poll."""
    fields = [
        *sort_columns,
        *(name for name in df.columns if name not in ("polled_at", *sort_columns)),
    ]
    polls = aggregate(
        df, ["polled_at"], data=f"sort_array(collect_list(struct({', '.join(fields)})))"
    )
    return project(
        polls,
        "polled_at",
        channel=f"'{channel}'",
        payload=envelope_expr("data", "polled_at"),
    )
