"""Running aggregates and lookbacks over ordered series of any length.

When every series fits in one task, the aggregates are plain window functions after a single shuffle.
Longer series are split into segments, one per block (see ``blocks``). The windows then run within each
segment, after the same shuffle, and a summary table with one row per segment supplies the carry-over
from earlier segments. Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tickframe.frames import (
    aggregate,
    derive,
    latest_per_key,
    project,
    build_sort_key,
    union_all,
)
from tickframe.operators.blocks import BLOCK_COLUMN, PartitionLayout, plan_partitions
from tickframe.session import materialize

_IS_OWN = "_is_own"
_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a series that can be computed from per-segment partial results.

    The SQL templates aggregate ``value`` over a window, aggregate it over a segment, and merge two partial results.
    """

    value: str
    over_rows: str
    over_block: str
    merge: str
    counts_copies: bool = False
    frame: str = _FRAME_THROUGH_CURRENT

    def before(self) -> RunningAggregate:
        """Return the same aggregate with the current row excluded from its window frame."""
        return replace(self, frame=_FRAME_BEFORE_CURRENT)


def running_sum(value: str) -> RunningAggregate:
    """Build a running sum of the non-null values."""
    merge = "coalesce({earlier} + {later}, {earlier}, {later})"
    return RunningAggregate(
        value, "sum({value})", "sum({value})", merge, counts_copies=True
    )


def running_count(condition: str = "true") -> RunningAggregate:
    """Build a running count of the rows matching ``condition``; by default, the row number."""
    return running_sum(f"IF({condition}, 1, 0)")


def running_max(value: str) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(
        value, "max({value})", "max({value})", "greatest({earlier}, {later})"
    )


def running_last(value: str) -> RunningAggregate:
    """Build an aggregate that forward-fills the latest non-null value."""
    last_of_block = "max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", last_of_block, "coalesce({later}, {earlier})"
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Build a struct of the previous row's ``columns``, which is null on the first row."""
    return running_last(f"struct({', '.join(columns)})").before()


@dataclass(frozen=True)
class OrderedSeries:
    """Rows grouped by ``keys`` and sorted by ``order``, which uniquely identifies a row within a key.

    If ``has_copies`` is set, ``rows`` may still contain duplicates. The first shuffle removes them.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    layout: PartitionLayout
    has_copies: bool = False
    is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        has_copies: bool = False,
        revised_by: str | None = None,
    ) -> OrderedSeries:
        """Plan partitions for the series in ``df``, splitting those that are too large for one task.

        Planning rescans the key and order columns once or twice, so materialize expensive input first.
        Rows may share key and order values if ``has_copies`` is set, or if the one with the greatest ``revised_by``
        supersedes the others. Deduplication reuses the series' shuffle, unless duplicates would overload a block.
        """
        planned_df, layout = plan_partitions(df, keys, order)
        if layout.is_crowded and (has_copies or revised_by):
            row_keys = [*keys, *order]
            deduped_df = (
                latest_per_key(df, row_keys, [revised_by])
                if revised_by
                else df.dropDuplicates(row_keys)
            )
            return cls.of(materialize(deduped_df), keys, order)
        series = cls(planned_df, tuple(keys), tuple(order), layout, has_copies)
        if not revised_by:
            return series
        return series.shuffled().transform(
            lambda shuffled_df: latest_per_key(
                shuffled_df, series.row_keys, [revised_by]
            )
        )

    @property
    def is_split(self) -> bool:
        """Whether any series is split across blocks, in which case the rows have a block number."""
        return self.layout.is_cut is not None

    @property
    def block_keys(self) -> tuple[str, ...]:
        """The columns that identify a bounded segment of one series."""
        return (BLOCK_COLUMN, *self.keys) if self.is_split else self.keys

    @property
    def row_keys(self) -> list[str]:
        """The partition and order columns, which together identify a row."""
        return [*self.block_keys, *self.order]

    @property
    def position(self) -> str:
        """A sort key expression that increases within each series."""
        return build_sort_key(self.order)

    @property
    def in_block(self) -> str:
        """The window spec over the rows of each segment."""
        return f"PARTITION BY {', '.join(self.block_keys)} ORDER BY {', '.join(self.order)}"

    @property
    def across_blocks(self) -> str:
        """The window spec over a summary table with one row per segment."""
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY {BLOCK_COLUMN}"

    def to_frame(self) -> DataFrame:
        """Return a deduplicated DataFrame with all columns except the block number."""
        return self._without_copies().rows.drop(BLOCK_COLUMN)

    def project(self, *kept: str, **columns: str) -> DataFrame:
        """Return a deduplicated DataFrame with the ``kept`` columns followed by the named expressions."""
        return project(self._without_copies().rows, *kept, **columns)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedSeries:
        """Apply a DataFrame transformation, which must preserve the block, key and order columns."""
        return replace(self, rows=func(self.rows))

    def derive(self, **columns: str) -> OrderedSeries:
        return replace(self, rows=derive(self.rows, **columns))

    def keep(self, *columns: str) -> OrderedSeries:
        """Select only ``row_keys`` and the given columns, e.g. before passing rows to Python."""
        return replace(
            self, rows=project(self.rows, *dict.fromkeys([*self.row_keys, *columns]))
        )

    def drop(self, *columns: str) -> OrderedSeries:
        return replace(self, rows=self.rows.drop(*columns))

    def where(self, condition: str) -> OrderedSeries:
        return replace(self, rows=self.rows.where(condition))

    def only_cut(self) -> OrderedSeries:
        """Filter to the series that span multiple blocks. Spark pushes the predicate below the shuffle."""
        return self.where(self.layout.is_cut)

    def shuffled(self) -> OrderedSeries:
        """Repartition by the layout and remove duplicates, unless already shuffled."""
        if self.is_shuffled:
            return self
        shuffled_df = self.layout.shuffle(self.rows)
        deduped_df = (
            shuffled_df.dropDuplicates(self.row_keys)
            if self.has_copies
            else shuffled_df
        )
        return replace(self, rows=deduped_df, has_copies=False, is_shuffled=True)

    def with_rows(self, df: DataFrame) -> OrderedSeries:
        """Reuse the keys, order and layout for ``df``, which must be deduplicated but may have any partitioning."""
        return replace(self, rows=df, has_copies=False, is_shuffled=False)

    def reusable(self) -> OrderedSeries:
        """Materialize a split series, since each operation on it scans it twice. Call this after expensive steps."""
        return (
            self.with_rows(materialize(self._without_copies().rows))
            if self.is_split
            else self
        )

    def of_blocks(self, summary_df: DataFrame) -> OrderedSeries:
        """Wrap a summary table with one row per segment as a series, which never needs splitting."""
        layout = PartitionLayout(
            self.keys,
            min(
                self.layout.tasks,
                summary_df.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        return OrderedSeries(summary_df, self.keys, self.block_keys[:1], layout)

    def branch(self, key: str, values: Sequence[str | int]) -> OrderedSeries:
        """Replicate every series once per value, adding the value (e.g. a rule name) as a key column."""
        return replace(
            self,
            rows=self.rows.withColumn(key, explode(lit(list(values)))),
            keys=(*self.keys, key),
        )

    def regroup(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedSeries:
        """Apply new keys and ordering to ``df``, which must be derived from this series without adding rows.

        Partition planning is skipped if the series is unsplit and ``keys`` includes the current partition keys.
        """
        if not self.is_split and set(self.layout.keys) <= set(keys):
            return replace(
                self, rows=df, keys=tuple(keys), order=tuple(order), has_copies=False
            )
        return OrderedSeries.of(materialize(df.drop(BLOCK_COLUMN)), keys, order)

    def with_preamble(self, df: DataFrame) -> OrderedSeries:
        """Prepend the rows of ``df``, which must have the block keys, to their segments in no particular order."""
        union_df = union_all(
            derive(self._without_copies().rows, **{_IS_OWN: "true"}),
            derive(df, **{_IS_OWN: "false"}),
        )
        return replace(self.with_rows(union_df), order=(_IS_OWN, *self.order))

    def without_preamble(self) -> OrderedSeries:
        """Undo ``with_preamble``, if it was applied."""
        return (
            replace(self.where(_IS_OWN).drop(_IS_OWN), order=self.order[1:])
            if _IS_OWN in self.order
            else self
        )

    def running(self, **aggregates: RunningAggregate) -> OrderedSeries:
        """Add one column per running aggregate. Aggregates in the same call share a pass over the rows."""
        windowed = self.shuffled().derive(
            **{
                name: f"{agg.over_rows.format(value=agg.value)} OVER ({self.in_block} {agg.frame})"
                for name, agg in aggregates.items()
            }
        )
        if not self.is_split:
            return windowed
        total_exprs, carry_exprs, merge_exprs = {}, {}, {}
        for name, agg in aggregates.items():
            data_type = windowed.rows.schema[name].dataType.simpleString()
            total_exprs[name] = agg.over_block.format(
                value=agg.value, position=self.position
            )
            prior_total = f"{agg.over_rows.format(value=name)} OVER ({self.across_blocks} {_FRAME_BEFORE_CURRENT})"
            carry_exprs[name] = f"CAST({prior_total} AS {data_type})"
            merge_exprs[name] = (
                f"CAST({agg.merge.format(earlier=f'_carry.{name}', later=name)} AS {data_type})"
            )
        # Pre-aggregate segment totals without shuffling first, unless duplicates would be double-counted.
        source = (
            self._without_copies()
            if any(agg.counts_copies for agg in aggregates.values())
            else self
        )
        return windowed._carry_in(
            aggregate(source.only_cut().rows, self.block_keys, **total_exprs),
            carry_exprs,
            merge_exprs,
        )

    def running_balance(self, change: str, mark: str) -> OrderedSeries:
        """Add ``balance`` (running sum of ``change``), ``worth`` (balance + ``mark``) and ``best`` (running max worth).

        A segment's maximum worth is simply offset by its opening balance, so one pass summarises all three.
        """
        running_window = f"OVER ({self.in_block} {_FRAME_THROUGH_CURRENT})"
        prior_window = f"OVER ({self.across_blocks} {_FRAME_BEFORE_CURRENT})"
        balances = self.shuffled().derive(
            balance=f"ifnull(sum({change}) {running_window}, 0)"
        )
        windowed = balances.derive(worth=f"balance + ({mark})").derive(
            best=f"max(worth) {running_window}"
        )
        if not self.is_split:
            return windowed
        totals_df = aggregate(
            windowed.only_cut().rows,
            self.block_keys,
            _sum=f"sum({change})",
            _best="max(worth)",
        )
        opening_df = derive(totals_df, _opening=f"ifnull(sum(_sum) {prior_window}, 0)")
        carry_exprs = {
            "balance": "_opening",
            "best": f"max(_opening + _best) {prior_window}",
        }
        offset_exprs = {
            name: f"ifnull(_carry.balance, 0) + {name}"
            for name in ("balance", "worth", "best")
        }
        return windowed._carry_in(
            opening_df,
            carry_exprs,
            {**offset_exprs, "best": f"greatest(_carry.best, {offset_exprs['best']})"},
        )

    def history(self, name: str, value: str, depth: int) -> OrderedSeries:
        """Add an array of the non-null ``value`` from the previous ``depth`` rows, most recent first.

        Index it with ``get``, which returns null where the series has no row that far back.
        """
        frame = f"ROWS BETWEEN {depth} PRECEDING AND 1 PRECEDING"
        windowed = self.shuffled().derive(
            **{name: f"reverse(collect_list({value}) OVER ({self.in_block} {frame}))"}
        )
        if not self.is_split:
            return windowed
        order_desc = ", ".join(f"{column} DESC" for column in self.order)
        reverse_rank = f"dense_rank() OVER (PARTITION BY {', '.join(self.block_keys)} ORDER BY {order_desc})"
        tails_df = aggregate(
            derive(self.only_cut().rows, _back=reverse_rank).where(f"_back <= {depth}"),
            self.block_keys,
            _tail=f"sort_array(collect_set(struct(_back, {value} AS value))).value",
        )
        carry_expr = f"slice(flatten(reverse(collect_list(_tail) OVER ({self.across_blocks} {frame}))), 1, {depth})"
        concat_expr = f"slice(concat({name}, _carry.{name}), 1, {depth})"
        merge_expr = (
            f"IF(_carry IS NULL OR size({name}) = {depth}, {name}, {concat_expr})"
        )
        return windowed._carry_in(tails_df, {name: carry_expr}, {name: merge_expr})

    def _without_copies(self) -> OrderedSeries:
        return self.shuffled() if self.has_copies else self

    def _carry_in(
        self,
        totals_df: DataFrame,
        carry_exprs: dict[str, str],
        merge_exprs: dict[str, str],
    ) -> OrderedSeries:
        """Join the carry-over from earlier segments as ``_carry``, then apply ``merge_exprs``.

        Materializing the carry-over table gives it a known size, so Spark broadcasts it unless it is too large.
        The join key is a struct, which makes the join null-safe.
        """
        segment_key = f"struct({', '.join(self.block_keys)})"
        fields = ", ".join(f"{expr} AS {name}" for name, expr in carry_exprs.items())
        carry_df = materialize(
            project(totals_df, _stretch=segment_key, _carry=f"struct({fields})")
        )
        joined_df = self.rows.join(
            carry_df, F.expr(f"{segment_key} = _stretch"), "left"
        )
        return replace(
            self, rows=derive(joined_df, **merge_exprs).drop("_stretch", "_carry")
        )
