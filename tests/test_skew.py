"""Check that skewed keys are distributed across tasks without changing the results."""

import random
from datetime import timedelta

import pytest
from pyspark import TaskContext

from tests.brute_force.common import EPOCH
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tickframe.operators.anchored_bars import build_closed_bars
from tickframe.operators.fold import Recurrence, fold
from tickframe.operators.series import (
    OrderedSeries,
    running_count,
    running_max,
    running_sum,
)
from tickframe.operators.timeseries import asof_join

ROWS = 1_200_000
TINY_ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and time."""
    return spark.range(ROWS).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "IF(key < 0, 0, id) AS time", "id"
    )


def get_max_partition_rows(df):
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def test_hot_key_is_distributed_with_single_shuffle(skewed):
    series = OrderedSeries.of(skewed, ["key"], ["time", "id"], has_copies=True)
    counted_series = series.running(number=running_count()).running(
        highest=running_max("number")
    )
    plan = get_physical_plan(counted_series.rows)
    assert plan.count(") Exchange") == 1
    assert "from_json" not in plan, "the bounds must be parsed once, not for every row"
    assert get_max_partition_rows(counted_series.rows) < ROWS / 6
    assert counted_series.where("key < 0 AND highest != id DIV 3 + 1").rows.isEmpty()


def test_many_short_series_are_not_split(skewed):
    assert not OrderedSeries.of(skewed.where("key >= 0"), ["key"], ["id"]).is_split


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(skewed):
    series = OrderedSeries.of(skewed.drop("id"), ["key"], ["time"], has_copies=True)
    assert not series.is_split
    assert collect_rows(
        series.running(total=running_sum("1")).where("key < 0").project("total")
    ) == [(1,)]


def test_asof_join_distributes_rows_with_same_key_and_time(skewed):
    quotes_df = skewed.where("id < 3")
    joined_df = asof_join(
        skewed, quotes_df, ["key"], "time", "quote", left_id="id", right_id="id"
    )
    assert get_max_partition_rows(joined_df) < ROWS / 6
    assert joined_df.where("key < 0 AND quote.id = 0").count() == ROWS // 3


def test_fold_applies_multiple_recurrences_across_small_arrow_batches(
    spark, settings, blocks_of
):
    df = spark.range(300).selectExpr(
        "IF(id % 4 = 0, 'rare', NULL) AS key", "id", "id % 17 AS value"
    )
    change = Recurrence(
        lambda previous, value: (value, (value - (previous or 0),)),
        ["value"],
        "change BIGINT",
    )
    doubling = Recurrence(
        lambda _, value: (None, (2 * value,)), ["value"], "value BIGINT"
    )
    with settings(TINY_ARROW_BATCHES), blocks_of(80):
        actual_df = fold(
            OrderedSeries.of(df, ["key"], ["id"]), change, doubling
        ).project("id", "change", "value")
        expected_df = df.selectExpr(
            "id",
            "value - lag(value, 1, 0) OVER (PARTITION BY key ORDER BY id)",
            "2 * value",
        )
        assert_same_rows(actual_df, collect_rows(expected_df))


def test_task_retries_do_not_change_results(spark, settings, blocks_of):
    def compute_change_or_fail(previous, value):
        if value % 150 == 70 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")
        return value, (value - (previous or 0),)

    with settings(TINY_ARROW_BATCHES), blocks_of(100):
        series = OrderedSeries.of(
            spark.range(400).selectExpr("0 AS key", "id"), ["key"], ["id"]
        )
        totals = fold(
            series, Recurrence(compute_change_or_fail, ["id"], "change BIGINT")
        ).running(total=running_sum("change"))
        assert_same_rows(
            totals.project("id", "total"), [(number, number) for number in range(400)]
        )


@pytest.mark.parametrize(
    ("jitter", "block_rows"), [(0, 20), (0, 400), (30_000, 20), (30_000, 400)]
)
def test_bar_boundaries_are_correct_without_trading_gaps(
    spark, settings, blocks_of, jitter, block_rows
):
    rng = random.Random(jitter)
    events = [
        (
            "busy",
            seq,
            EPOCH + timedelta(milliseconds=300 * seq - rng.randint(0, jitter)),
            price,
            1.0,
        )
        for seq in range(3000)
        for price in [float(seq) if rng.random() < 0.9 else None]
    ]
    expected, opening_event = [], None
    for event in events:
        if opening_event and event[2] - opening_event[2] >= timedelta(seconds=11):
            expected.append((opening_event[1], event[1]))
            opening_event = None
        if event[3] is not None:
            opening_event = opening_event or event
    events_df = spark.createDataFrame(
        events, "symbol STRING, seq BIGINT, time TIMESTAMP, price DOUBLE, size DOUBLE"
    )
    with settings(TINY_ARROW_BATCHES), blocks_of(block_rows):
        bars_df = build_closed_bars(OrderedSeries.of(events_df, ["symbol"], ["seq"]))
        assert_same_rows(bars_df.select("open_seq", "close_seq"), expected)
