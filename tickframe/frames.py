"""DataFrame transformation helpers that take columns as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined earlier in the call."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the named expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(sql) for sql in _alias_expressions(aggregations))
    )


def evaluate_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it only once per row.

    Filter pushdown inlines a projected expression into every predicate that references it. Generator
    output is never inlined, so the value is passed through a single-element ``explode``.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS `{name}`")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Map-side partial aggregation avoids skew from hot keys."""
    return _extreme_per_key(rows, keys, order, "max_by")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return _extreme_per_key(rows, keys, order, "min_by")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in the ``rank`` column.

    Spark also applies the limit map-side, so each task shuffles at most ``limit`` rows per key.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return derive(rows, **{rank: row_number}).where(f"{rank} <= {limit}")


def build_sort_key(order: Sequence[str]) -> str:
    """Combine the ``order`` columns into a single sort key expression."""
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _extreme_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    return aggregate(
        rows,
        keys,
        **{
            name: f"{agg_func}(`{name}`, {build_sort_key(order)})"
            for name in value_cols
        },
    )


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]
