"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickframe.frames import aggregate
from tickframe.operators.series import OrderedSeries, running_sum
from tickframe.session import materialize


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``average`` and the named, linearly interpolated percentiles of a non-null column per key.

    Values are pre-aggregated into frequency counts. Spark's ``percentile`` holds a group's counts in one task,
    so it is used only when every group is small. Otherwise, cumulative counts are computed block by block, and
    each percentile is interpolated between the values on either side of its rank.
    """
    value_counts = materialize(aggregate(df, [*keys, column], _times="count(*)"))
    series = OrderedSeries.of(value_counts, keys, [column])
    base_aggs = {
        "count": "sum(_times)",
        "average": f"sum(double({column}) * _times) / sum(_times)",
    }
    if not series.is_split:
        percentile_aggs = {
            name: f"percentile({column}, {quantile}D, _times)"
            for name, quantile in quantiles.items()
        }
        return aggregate(series.shuffled().rows, keys, **base_aggs, **percentile_aggs)

    def percentile_expr(quantile: float) -> str:
        rank = f"{quantile}D * (_size - 1)"
        lower, upper = (
            f"double(min(IF(_place > {round_func}({rank}), {column}, NULL)))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    group_sizes = materialize(aggregate(value_counts, keys, _size="sum(_times)"))
    ranked = series.running(_place=running_sum("_times")).rows.join(
        group_sizes, list(keys)
    )
    return aggregate(
        ranked,
        keys,
        **base_aggs,
        **{name: percentile_expr(quantile) for name, quantile in quantiles.items()},
    )
