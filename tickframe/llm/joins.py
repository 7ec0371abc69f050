"""Join helpers that avoid shuffling long texts by broadcasting the other side when its measured size is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES_SETTING = "spark.tickframe.llm.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 48 << 20
_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame, num_broadcasts: int = 1) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the threshold.

    Otherwise Spark shuffles it and splits skewed keys. The driver retains broadcasts until garbage collection, so the
    size of a DataFrame that is broadcast in a loop is multiplied by ``num_broadcasts``.
    """
    return broadcast(df) if _fits_broadcast_threshold(df, num_broadcasts) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the materialized ``keys`` if they can be broadcast; otherwise return it unfiltered."""
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if _fits_broadcast_threshold(keys)
        else df
    )


def _fits_broadcast_threshold(df: DataFrame, num_broadcasts: int = 1) -> bool:
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = " + ".join(
        [
            f"{_ROW_OVERHEAD_BYTES}L",
            *(_estimated_bytes_expr(field.name, field.dataType) for field in df.schema),
        ]
    )
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] * num_broadcasts
        < threshold
    )


def _estimated_bytes_expr(column: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the size of a column value in bytes."""
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimated_bytes_expr(f"{column}.{field.name}", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"nvl(aggregate({column}, 24L, (total, element) -> total + {_estimated_bytes_expr('element', dtype.elementType)}), 8)"
    return (
        f"8 + nvl(octet_length({column}), 0)"
        if isinstance(dtype, (StringType, BinaryType))
        else "8"
    )
