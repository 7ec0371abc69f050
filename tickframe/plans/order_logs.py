"""Jobs that load the traders' order logs into the warehouse and analyze order latency.

Spark cannot read a file if its name or its folder's name starts with ``_`` or ``.``. Jobs that take a log folder
warn about these hidden logs and list them in the ``not_loaded`` table; rename them and rerun the job.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from tickframe.frames import aggregate, project
from tickframe.operators import latency
from tickframe.session import materialize, resolve_output_folder
from tickframe.sources import order_logs
from tickframe.sources.reports import (
    append_new,
    write_csv,
    write_run_report,
    write_table,
)
from tickframe.sources.tables import read_for_parsing
from tickframe.sources.text_files import list_hidden_files, read_lines
from tickframe.streaming.monitors import order_latency_job


def clean_log_folder(
    spark: SparkSession, log_folder: str, output: str | None = None
) -> DataFrame:
    """Clean all order logs in a folder tree, writing typed rows to ``clean`` and rejected lines to ``errors``."""
    folder = resolve_output_folder(spark, output)
    _report_hidden_logs(spark, log_folder, folder)
    repaired_lines = order_logs.repair_lines(
        read_lines(spark, log_folder, order_logs.FILE_PATTERN)
    )
    clean_df = write_table(order_logs.get_valid_rows(repaired_lines), f"{folder}/clean")
    write_csv(order_logs.get_rejected_lines(repaired_lines), f"{folder}/errors")
    if (
        not set(order_logs.FIELDS) <= set(clean_df.columns)
        or not clean_df.where("ts IS NULL").isEmpty()
    ):
        raise ValueError(
            f"{folder}/clean holds rows without a time or without all fields"
        )
    return clean_df


def upload_log_folder(
    spark: SparkSession, log_folder: str, output: str | None = None
) -> DataFrame:
    """Append well-formed order logs to the ``order_log`` table and return a load report with one row per file.

    Each file is loaded in full or not at all, and previously loaded files are skipped. Each failed file is recorded
    once in ``errors``.
    """
    folder = resolve_output_folder(spark, output)
    _report_hidden_logs(spark, log_folder, folder)
    parsed_lines = order_logs.parse_strictly(
        read_lines(spark, log_folder, order_logs.FILE_PATTERN)
    )
    file_statuses = materialize(order_logs.classify_files(parsed_lines))
    valid_lines = parsed_lines.where("line_no > 1").join(
        file_statuses.where("status = 'loaded'"), "source_file", "left_semi"
    )
    loaded_df = append_new(
        valid_lines.drop("is_bad"), f"{folder}/order_log", "source_file"
    )
    append_new(
        file_statuses.where("status = 'failed'"),
        f"{folder}/errors",
        "source_file",
        as_csv=True,
    )
    report = file_statuses.join(
        aggregate(loaded_df, ["source_file"], rows="count(*)"), "source_file", "left"
    )
    stat_columns = ("data_lines", "bad_lines", "first_bad_line")
    return project(
        report, "source_file", "status", *stat_columns, rows_loaded="ifnull(rows, 0)"
    )


def watch_log_folder(
    spark: SparkSession, log_folder: str, output: str | None = None
) -> DataFrame:
    """Summarize the order logs added since the last run and append the results to the latency table."""
    folder = resolve_output_folder(spark, output)
    _report_hidden_logs(spark, log_folder, folder)
    return order_latency_job(spark, log_folder, folder).drain()


def order_log_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the order log lines rejected during cleaning.

    Returns one row per rejected line, with its file, line number and ``reason``. The result is also written to
    ``rejects`` as CSV.
    """
    rejected_lines = materialize(
        order_logs.get_rejected_lines(_read_repaired_logs(spark, data_dir))
    )
    write_csv(rejected_lines, f"{resolve_output_folder(spark, output)}/rejects")
    return rejected_lines


def order_latency_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Backfill venue latency summaries for past trader runs.

    Returns four rows per log file, one per order state transition, with exact percentiles in microseconds. Rows are
    written as CSV, one folder per run, and appended to ``table`` (default: ``latencies`` in the output folder),
    skipping files already loaded. Set ``legacy`` for compatibility with older tables, which store only the
    sub-second part of each latency.
    """
    folder = resolve_output_folder(spark, output)
    summary = materialize(
        latency.summarise_latencies(_read_clean_logs(spark, data_dir), legacy)
    )
    write_run_report(summary, f"{folder}/summary")
    append_new(summary, table or f"{folder}/latencies", "source_file")
    return summary


def order_transition_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's confirmation, cancellation and fill latency, to trace tail latency to specific orders.

    Returns one row per order and state transition. Latency is negative if the logged timestamps are out of order.
    """
    return latency.compute_transition_latencies(_read_clean_logs(spark, data_dir))


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0001
) -> DataFrame:
    """Compute daily latency statistics for the whole desk.

    Returns one row per day and state transition. Count and mean are exact; percentiles are approximated by
    quantile sketches with a rank error of at most ``rank_error``.
    """
    return latency.compute_daily_latency_sketch(
        order_transition_latencies(spark, data_dir), rank_error
    )


def filled_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full log history of every order that has a fill.

    Returns one row per log line, numbered by ``step`` within its order.
    """
    return latency.get_filled_order_history(_read_clean_logs(spark, data_dir))


def cancel_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often orders were filled while the trader was trying to cancel them.

    Returns one row per log file. Many cancel attempts per fill indicate that the trader is too slow for its market.
    """
    return latency.cancel_attempts(_read_clean_logs(spark, data_dir))


def _report_hidden_logs(spark: SparkSession, log_folder: str, folder: str) -> None:
    if hidden_files := list_hidden_files(spark, log_folder, order_logs.FILE_PATTERN):
        append_new(
            spark.createDataFrame(zip(hidden_files), "source_file STRING"),
            f"{folder}/not_loaded",
            "source_file",
        )
        warnings.warn(
            f"{len(hidden_files)} hidden order logs were not loaded; see {folder}/not_loaded",
            stacklevel=3,
        )


def _read_repaired_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_logs.repair_lines(read_for_parsing(spark, data_dir, "order_log_lines"))


def _read_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_logs.get_valid_rows(_read_repaired_logs(spark, data_dir))
