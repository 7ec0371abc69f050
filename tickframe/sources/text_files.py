"""Readers that load text files as numbered lines, for formats ordered only by line position."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tickframe.frames import aggregate, derive, project
from tickframe.functions.text import unescape_path
from tickframe.locations import Location
from tickframe.session import configure, materialize


def read_lines(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Recursively read matching files into ``source_file``, ``line_no`` (1-based) and ``line`` columns.

    Hidden files are skipped; see ``list_hidden_files``.
    """
    configure(spark)
    return number_lines(_scan(spark.read, folder, name_pattern), folder)


def stream_lines(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch to ``number_lines`` before any shuffle."""
    configure(spark)
    return _scan(spark.readStream, folder, name_pattern)


def list_hidden_files(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> list[str]:
    """List matching files that Spark skips because a file or directory name starts with ``_`` or ``.``."""
    root, hidden_paths, glob_prefix = Location(spark, folder), [], ""
    while root.glob(f"{glob_prefix}*"):
        hidden_paths += [
            path
            for path in root.glob(glob_prefix + name_pattern)
            if re.search("(^|/)[_.]", path)
        ]
        glob_prefix += "*/"
    return hidden_paths


def number_lines(scanned: DataFrame, folder: str) -> DataFrame:
    """Assign each line of an unshuffled scan its path relative to ``folder`` and its original line number.

    Large files are read in multiple splits, and rows within a split get consecutive IDs. The line number is the ID
    plus an offset based on the row counts of preceding splits, which avoids moving a file into a single partition.
    """
    split_key = ["uri", "split_start"]
    lines = materialize(derive(scanned, row_id="monotonically_increasing_id()"))
    root = Location(scanned.sparkSession, folder).absolute_path().rstrip("/")
    path_expr = unescape_path("regexp_replace(uri, '^[^:/]+:(//[^/]*)?', '')")
    offsets = project(
        aggregate(lines, split_key, lines="count(*)", last_id="max(row_id)"),
        *split_key,
        source_file=f"substr({path_expr}, {len(root) + 2})",
        offset="sum(lines) OVER (PARTITION BY uri ORDER BY split_start) - last_id",
    )
    return project(
        lines.join(materialize(offsets), split_key),
        "source_file",
        "row_id + offset AS line_no",
        "line",
    )


def _scan(
    reader: DataFrameReader | DataStreamReader, folder: str, name_pattern: str
) -> DataFrame:
    lines = reader.text(folder, recursiveFileLookup=True, pathGlobFilter=name_pattern)
    return project(
        lines,
        uri="_metadata.file_path",
        split_start="_metadata.file_block_start",
        line="value",
    )
