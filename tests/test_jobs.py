"""Check that each job reading the input tables matches its brute-force and SQL versions and has a scalable plan."""

import inspect
import re

import pytest

from tests.comparing import (
    assert_matches_brute_force,
    assert_same_rows,
    find_brute_force_function,
    collect_rows,
    run_sql,
    find_unscalable_operators,
)
from tickframe.cli import find_jobs
from tickframe.plans import sql
from tickframe.session import materialize


def get_required_parameters(job):
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]


JOBS = {
    name: job
    for name, job in find_jobs().items()
    if get_required_parameters(job) == ["spark", "data_dir"]
}

# These jobs have no single correct output, so their properties are tested elsewhere.
INEXACT_JOBS = {"fix_message_trees", "latency_percentiles_approx", "midprice_model"}
EXACT_JOBS = sorted(JOBS.keys() - INEXACT_JOBS)

# Moving averages need on the order of a hundred warm-up rows, so much smaller blocks cost one pass per block.
LONG_WARMUP_PATTERN = re.compile(
    "adaptive_|ema_|heikin_ashi|supertrend_bands|two_timeframe"
)


def assert_correct(name, result_df, tables):
    actual = result_df.toArrow()
    assert_matches_brute_force(name, actual, tables)
    if name in sql.names():
        sql_result = run_sql(sql.build_query(name), tables.folder)
        assert sql_result.column_names == actual.column_names
        assert_same_rows(actual, collect_rows(sql_result))


def test_detects_unscalable_operators_upstream_of_materialized_table(
    spark, executed_plans
):
    materialize(spark.range(9).crossJoin(spark.range(9).toDF("other"))).toArrow()
    materialize(
        spark.range(9).selectExpr("sum(id) OVER (ORDER BY -id) AS total")
    ).toArrow()
    assert [operator[:9] for operator in find_unscalable_operators(executed_plans)] == [
        "Broadcast",
        "Exchange ",
    ]


def test_every_exact_job_has_brute_force_reference():
    assert [name for name in EXACT_JOBS if not find_brute_force_function(name)] == []


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_is_correct_and_scalable_on_realistic_data(
    spark, sample, executed_plans, name
):
    assert_correct(name, JOBS[name](spark, sample.folder), sample)
    assert find_unscalable_operators(executed_plans) == []
    assert name == "position_search" or "SinglePartition" not in executed_plans[-1]


@pytest.mark.parametrize(
    "name", [name for name in EXACT_JOBS if not name.startswith("stream_")]
)
def test_job_is_correct_on_edge_cases_with_small_blocks(
    spark, awkward, blocks_of, name
):
    with blocks_of(150 if LONG_WARMUP_PATTERN.match(name) else 11):
        assert_correct(name, JOBS[name](spark, awkward.folder), awkward)
