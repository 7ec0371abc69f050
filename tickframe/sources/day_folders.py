"""Partition discovery from data lake folder names, so that daily jobs avoid listing the full history."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickframe.locations import Location

# The folder name Spark uses for null or empty partition values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Takes a DataFrame of partition keys and returns the selected rows, each with an inclusive ``first_day`` and ``last_day``.
PartitionFilter = Callable[[DataFrame], DataFrame]


class DailyPartitions:
    """Index of folders partitioned by ``keys``, year, month and day, named ``column=value`` or just ``value``.

    Month partitions are listed up front for every key; day partitions are listed only for the requested months.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._months: dict[str, dict[tuple[int, int], str]] = {}
        for *key_parts, year, month in self._listed("*/*"):
            if _value(year).isdigit() and _value(month).isdigit():
                self._months.setdefault("/".join(key_parts), {})[
                    int(_value(year)), int(_value(month))
                ] = f"{year}/{month}"

    def last_days(self) -> DataFrame:
        """Return each partition key with its latest partition date as ``last_day``."""
        last_day_by_key = dict(
            sorted(
                self._days((key, max(months)) for key, months in self._months.items())
            )
        )
        return self._key_table(
            list(last_day_by_key),
            last_day=pa.array(last_day_by_key.values(), pa.date32()),
        )

    def chosen(self, partition_filter: PartitionFilter) -> list[str]:
        """Return the paths of the existing day partitions selected by ``partition_filter``."""
        selected_rows = (
            partition_filter(self._key_table(list(self._months)))
            .select("folder", "first_day", "last_day")
            .collect()
        )
        date_ranges = {
            key: (first_day, last_day) for key, first_day, last_day in selected_rows
        }
        months = (
            (key, month)
            for key, (first_day, last_day) in date_ranges.items()
            for month in self._months[key]
            if (first_day.year, first_day.month)
            <= month
            <= (last_day.year, last_day.month)
        )
        return [
            path
            for (key, day), path in self._days(months).items()
            if date_ranges[key][0] <= day <= date_ranges[key][1]
        ]

    def any_day(self) -> str:
        """Return the path of a recent day partition for schema inference."""
        day_paths = self._days(
            (key, max(months)) for key, months in self._months.items()
        )
        if not day_paths:
            raise FileNotFoundError(f"nothing is stored under {self._path}")
        return day_paths[max(day_paths)]

    def _days(
        self, months: Iterable[tuple[str, tuple[int, int]]]
    ) -> dict[tuple[str, date], str]:
        selected_months = {
            (key, self._months[key][month]): month for key, month in months
        }
        day_paths = {}
        for folder in {folder for _, folder in selected_months}:
            for *key_parts, _, _, day in self._listed(f"{folder}/*"):
                key = "/".join(key_parts)
                if (key, folder) in selected_months and _value(day).isdigit():
                    day_paths[
                        key, date(*selected_months[key, folder], int(_value(day)))
                    ] = f"{self._path}/{key}/{folder}/{day}"
        return day_paths

    def _listed(self, date_glob: str) -> list[list[str]]:
        paths = Location(self._spark, self._path).glob(
            "[^_.]*/" * len(self._keys) + date_glob
        )
        return [path.split("/") for path in paths]

    def _key_table(self, folders: list[str], **extra_columns: pa.Array) -> DataFrame:
        key_columns = {
            key: pa.array(
                [_value(folder.split("/")[level]) or None for folder in folders],
                pa.string(),
            )
            for level, key in enumerate(self._keys)
        }
        return self._spark.createDataFrame(
            pa.table(
                {
                    "folder": pa.array(folders, pa.string()),
                    **key_columns,
                    **extra_columns,
                }
            )
        )


def _value(folder_name: str) -> str:
    return unquote(folder_name.rpartition("=")[2]).removeprefix(HIVE_DEFAULT_PARTITION)
