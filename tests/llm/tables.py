"""Helpers for building and comparing test tables."""

from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each space-separated name, to test for column name collisions."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def read_table_rows(tables, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{tables.folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
