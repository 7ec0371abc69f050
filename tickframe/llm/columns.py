"""Helpers for operators that nest input columns in a struct to avoid name collisions with internal columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def unpack_struct(rows: DataFrame, struct_name: str, /, **columns: str) -> DataFrame:
    """Select a struct's fields as top-level columns, adding or replacing fields with the named expressions."""
    struct_col = col(struct_name)
    for name, sql in columns.items():
        struct_col = struct_col.withField(f"`{name}`", expr(sql))
    return rows.select(struct_col.alias(struct_name)).select(f"{struct_name}.*")
