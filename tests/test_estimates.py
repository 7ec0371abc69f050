"""Tests for fitted models and approximate percentiles."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.brute_force import archive, order_logs
from tests.brute_force.common import group_by
from tests.comparing import collect_rows
from tickframe.operators import forecast, latency
from tickframe.plans.order_logs import latency_percentiles_approx
from tickframe.plans.research import midprice_model

DATASET_SCHEMA = """exchange STRING, symbol STRING, timestamp TIMESTAMP,
    mean_midprice DOUBLE, n_book_changes BIGINT, pct_change DOUBLE, target DOUBLE"""


def assert_within_rank_error(estimates, sorted_values):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip(order_logs.QUANTILES, estimates, strict=True):
        rank_bounds = (
            math.floor((quantile - 0.001) * len(sorted_values)),
            math.ceil((quantile + 0.001) * len(sorted_values)) + 1,
        )
        low, high = (
            sorted_values[min(max(rank, 1), len(sorted_values)) - 1]
            for rank in rank_bounds
        )
        assert low <= estimate <= high


def test_daily_percentiles_have_exact_counts_and_means(spark, sample):
    groups = group_by(
        order_logs.order_transition_latencies(sample),
        lambda row: (row[4].date(), *row[2:4]),
    )
    result = collect_rows(latency_percentiles_approx(spark, sample.folder))
    assert {row[:3] for row in result} == groups.keys()
    for row in result:
        latencies = sorted(transition[-1] for transition in groups[row[:3]])
        assert row[3:5] == (
            len(latencies),
            pytest.approx(sum(latencies) / len(latencies)),
        )
        assert_within_rank_error(row[5:], latencies)


def test_merged_sketches_stay_within_rank_error_for_large_group(spark):
    transition_exprs = (
        "'new' AS from_state",
        "'fill' AS to_state",
        "TIMESTAMP'2020-03-01' AS from_ts",
    )
    latencies_df = spark.range(300_000, numPartitions=12).selectExpr(
        *transition_exprs, "id * id - 5000 AS latency_us"
    )
    (row,) = collect_rows(latency.compute_daily_latency_sketch(latencies_df))
    assert_within_rank_error(row[5:], [n * n - 5000 for n in range(300_000)])


def test_model_matches_least_squares_on_deterministic_shuffled_split(
    spark, sample, blocks_of
):
    predictions = {
        row[:3]: row for row in collect_rows(midprice_model(spark, sample.folder))
    }
    markets = [
        rows
        for rows in group_by(
            archive.midprice_dataset(sample), lambda row: row[:2]
        ).values()
        if len(rows) >= 20
    ]
    assert predictions.keys() == {row[:3] for rows in markets for row in rows}
    for rows in markets:
        train_rows = [row for row in rows if predictions[row[:3]][4]]
        assert len(train_rows) == len(rows) // 2
        assert train_rows != rows[: len(train_rows)]
        (intercept, coef_midprice, coef_pct_change), _ = archive.fit_least_squares(
            train_rows
        )
        for row in rows:
            predicted = intercept + coef_midprice * row[3] + coef_pct_change * row[5]
            error = predicted - row[6]
            assert predictions[row[:3]][5:] == pytest.approx(
                (predicted, error, 100 * error / row[6]), abs=1e-7
            )
    with blocks_of(15):
        rerun_split = {
            row[:3]: row[4]
            for row in collect_rows(midprice_model(spark, sample.folder))
        }
    assert rerun_split == {key: row[4] for key, row in predictions.items()}


@pytest.fixture(scope="module")
def planted(spark):
    """Return predictions for synthetic markets where target = 5 + 0.9 * midprice + 40 * pct_change.

    One market has a noisy target, and three have degenerate features.
    """
    rng, start, rows = random.Random(5), datetime(2020, 3, 1, tzinfo=timezone.utc), []
    for step in range(400):
        midprice = 10_000 + rng.gauss(0, 5)
        pct_change = rng.gauss(0, 0.01)
        features = {
            "noisy": (midprice, pct_change),
            "flat mid": (0.1, pct_change),
            "flat": (0.1, 0.0),
            "collinear": (midprice, midprice / 1e4 - 1),
        }
        for symbol, (x, y) in features.items():
            target = (
                5 + 0.9 * x + 40 * y + (rng.gauss(0, 0.01) if symbol == "noisy" else 0)
            )
            rows.append(
                ("ftx", symbol, start + timedelta(seconds=10 * step), x, 1, y, target)
            )
    rows += [("ftx", "short", *row[2:]) for row in rows[:76:4]]
    return forecast.predict(
        forecast.split_train_test(
            spark.createDataFrame(rows, DATASET_SCHEMA), shuffled=False
        )
    )


def test_model_recovers_known_coefficients_and_generalises_to_later_data(planted):
    metrics = forecast.score(planted).where("symbol = 'noisy'").first()
    assert (metrics.coef_midprice, metrics.coef_pct_change) == pytest.approx(
        (0.9, 40), rel=0.01
    )
    assert metrics.r2 > 0.999
    assert metrics.mae < 0.02 < metrics.baseline_mae


def test_degenerate_features_still_predict_but_report_no_coefficients(planted):
    degenerate_df = planted.where("symbol != 'noisy'")
    assert degenerate_df.selectExpr("max(abs(error))").first()[0] < 1e-6
    metrics_df = forecast.score(degenerate_df).select(
        "symbol", "intercept", "r2", "mae"
    )
    assert sorted(collect_rows(metrics_df)) == [
        (symbol, None, None, None) for symbol in ("collinear", "flat", "flat mid")
    ]
