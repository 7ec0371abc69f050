"""Test helper for writing synthetic rows to Parquet input tables."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.sources.tables import SCHEMAS


def add_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Append a Parquet file with the table's latest mtime and return the data folder. Omitted columns are null."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        table_dir / f"{file_index}.parquet",
    )
    os.utime(table_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)
    return str(folder)
