"""Initial and delta (incremental) loads of a layer partitioned by day.

A delta load derives its scope from the layer's existing partitions. A failure during commit leaves only some
partitions written, which would give the next load the wrong scope. Each load therefore records its scope before
writing and a success marker afterwards. If the previous load is incomplete, a delta load reuses its scope.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from tickframe.frames import derive
from tickframe.functions.symbols import CURRENT_YEAR, to_lake_name
from tickframe.locations import Location
from tickframe.sources.day_folders import PartitionFilter
from tickframe.sources.lake import PARTITION_DATE, Layer

LoadType = Literal["initial-load", "delta-load"]
INITIAL_LOAD, DELTA_LOAD = get_args(LoadType)

_FIRST_DAY = "2019-01-01"
_KEY = "concat_ws(chr(0), exchange, symbol)"


@dataclass(frozen=True)
class _LoadScope:
    """The scope of a load: keys in ``stored`` are loaded from ``start`` onward, and all others in full."""

    start: str = _FIRST_DAY
    stored: Sequence[str] = ()

    @property
    def first_day(self) -> Column:
        is_stored = expr(_KEY).isin(list(self.stored))
        return (
            when(is_stored, max(self.start, _FIRST_DAY))
            .otherwise(_FIRST_DAY)
            .cast("date")
        )

    def of(self, source_df: DataFrame) -> DataFrame:
        """Filter to this scope. Comparing partition columns with literals lets Spark prune the other days."""
        return source_df.where(expr(PARTITION_DATE) >= self.first_day)

    def folders(self, symbols: Sequence[str] | None, year: int) -> PartitionFilter:
        """Build a filter matching at least the in-scope partitions, whether named by symbol, lake name or instrument."""

        def select_partitions(keys_df: DataFrame) -> DataFrame:
            date_ranges = derive(
                keys_df,
                symbol=to_lake_name("symbol", year),
                last_day=f"DATE'{date.max}'",
            )
            # An instrument name is a lake name without the underscore.
            normalized_df = derive(
                date_ranges.withColumn("first_day", self.first_day),
                symbol="replace(symbol, '_', '')",
            )
            return filter_by_symbols(
                normalized_df,
                symbols and [symbol.replace("_", "") for symbol in symbols],
                year,
            )

        return select_partitions


def load(
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: Layer,
    load_type: LoadType,
    symbols: Sequence[str] | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Apply ``transform`` to the in-scope source rows, write them to ``target``, and return that part of the layer.

    The source must have the date partition columns and use lake names as symbols. Rows are tagged with ``load_type``.
    """
    spark = source_df.sparkSession
    scope = _resolve_load_scope(spark, target, load_type, symbols, year)
    journal = _LoadJournal(spark, target, symbols)
    is_new = not Location(spark, target.path).exists()
    journal.begin(scope)
    output_df = transform(
        scope.of(filter_by_symbols(source_df, symbols, year))
    ).withColumn("load_type", lit(load_type))
    target.replace_days(output_df)
    journal.end()
    return target.read(
        spark, output_df.schema, None if is_new else scope.folders(symbols, year)
    )


def build_partition_filter(
    spark: SparkSession,
    target: Layer,
    load_type: LoadType,
    symbols: Sequence[str] | None,
    year: int = CURRENT_YEAR,
) -> PartitionFilter | None:
    """Return a filter for the source partitions a load needs, or None if it needs all of them."""
    scope = _resolve_load_scope(spark, target, load_type, symbols, year)
    return scope.folders(symbols, year) if scope.stored or symbols is not None else None


def filter_by_symbols(
    df: DataFrame, symbols: Sequence[str] | None, year: int = CURRENT_YEAR
) -> DataFrame:
    """Filter by lake name so that markets sharing a partition are always rewritten together."""
    if symbols is None:
        return df
    with_symbols_df = df.withColumn("_wanted", lit(list(symbols)).cast("array<string>"))
    return with_symbols_df.where(
        f"exists(_wanted, wanted -> symbol = {to_lake_name('wanted', year)})"
    ).drop("_wanted")


def _resolve_load_scope(
    spark: SparkSession,
    target: Layer,
    load_type: LoadType,
    symbols: Sequence[str] | None,
    year: int,
) -> _LoadScope:
    """Determine the load scope. A delta load starts one day before the latest partition of the symbol furthest behind."""
    if load_type not in (INITIAL_LOAD, DELTA_LOAD):
        raise ValueError(
            f"unknown load type {load_type!r}; expected {INITIAL_LOAD} or {DELTA_LOAD}"
        )
    if load_type == INITIAL_LOAD:
        return _LoadScope()
    if unfinished_scope := _LoadJournal(spark, target, symbols).unfinished():
        return unfinished_scope
    # Safe to collect: one row per symbol directory, built from the directory listing.
    latest_partitions = (
        filter_by_symbols(target.folders(spark).last_days(), symbols, year)
        .selectExpr(_KEY, "last_day")
        .collect()
    )
    if not latest_partitions:
        return _LoadScope()
    return _LoadScope(
        str(min(last_day for _, last_day in latest_partitions) - timedelta(days=1)),
        sorted({key for key, _ in latest_partitions}),
    )


class _LoadJournal:
    """Tracks the loads of one layer and symbol list using numbered ``.begun`` and ``.ended`` marker files."""

    def __init__(
        self, spark: SparkSession, target: Layer, symbols: Sequence[str] | None
    ):
        parent_dir, layer_name = posixpath.split(target.path)
        symbols_key = (
            "all"
            if symbols is None
            else hashlib.sha256(json.dumps(sorted(symbols)).encode()).hexdigest()[:16]
        )
        self._spark = spark
        self._path = f"{parent_dir}/_loads/{layer_name}-{symbols_key}"
        self._earlier = sum(
            name.endswith(".begun") for name in Location(spark, self._path).children()
        )

    def unfinished(self) -> _LoadScope | None:
        if not self._earlier or self._note(self._earlier, "ended").exists():
            return None
        return _LoadScope(**json.loads(self._note(self._earlier, "begun").read_text()))

    def begin(self, scope: _LoadScope) -> None:
        self._note(self._earlier + 1, "begun").write_text(json.dumps(asdict(scope)))

    def end(self) -> None:
        self._note(self._earlier + 1, "ended").write_text("")

    def _note(self, load_number: int, status: str) -> Location:
        return Location(self._spark, f"{self._path}/{load_number:06}.{status}")
