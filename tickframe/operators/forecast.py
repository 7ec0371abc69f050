"""Mid price forecasting with one linear regression per market.

Each model is solved from variances and covariances aggregated by Spark, so all markets are fitted in
one pass without collecting a market's rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickframe.frames import aggregate, derive, project
from tickframe.functions.book import MIDPRICE
from tickframe.functions.times import floor_time, add_seconds
from tickframe.operators.series import OrderedSeries, previous_row, running_count
from tickframe.session import materialize
from tickframe.sources.tables import MARKET_KEY

FEATURE_COLUMNS = ("mean_midprice", "n_book_changes", "pct_change")
MIN_ROWS_TO_FIT = 20

# Floating-point tolerance for treating values as constant and features as collinear.
_EPSILON = 1e-12


def midprice_dataset(
    snapshots: DataFrame, seconds: int = 10, horizon: int = 60
) -> DataFrame:
    """Build the training dataset, with one row per market and time bucket.

    Each row has the mean mid price, its change since the previous bucket with a mid price, and as ``target``
    the mean mid price exactly ``horizon`` seconds later. Buckets missing any of the three are dropped.
    """
    bucket_keys = [*MARKET_KEY, "timestamp"]
    bucketed = derive(snapshots, timestamp=floor_time("time", seconds))
    means = aggregate(
        bucketed,
        bucket_keys,
        mean_midprice=f"avg({MIDPRICE})",
        n_book_changes="count(*)",
    )
    midprices = materialize(means.where("mean_midprice IS NOT NULL"))
    lagged = OrderedSeries.of(midprices, MARKET_KEY, ["timestamp"]).running(
        before=previous_row("mean_midprice")
    )
    features = lagged.project(
        *midprices.columns,
        pct_change="try_divide(mean_midprice, before.mean_midprice) - 1",
    )
    targets = project(
        midprices,
        *MARKET_KEY,
        timestamp=add_seconds("timestamp", -horizon),
        target="mean_midprice",
    )
    return features.where("pct_change IS NOT NULL").join(targets, bucket_keys)


def compute_histograms(
    dataset: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, bins: int = 20
) -> DataFrame:
    """Compute equal-width histograms per market and feature, including empty bins; the last bin includes the maximum."""
    keys = [*MARKET_KEY, "feature"]
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    unpivoted = project(
        materialize(dataset),
        *MARKET_KEY,
        f"stack({len(features)}, {stack_args}) AS (feature, value)",
    )
    padding_expr = f"IF(max(value) - min(value) < {_EPSILON}, 0.5D, 0D)"
    ranges = materialize(
        aggregate(
            unpivoted,
            keys,
            low=f"min(value) - {padding_expr}",
            high=f"max(value) + {padding_expr}",
        )
    )
    # The small offset prevents floating-point error from assigning a value on a bin edge to the lower bin.
    bin_expr = (
        f"int(least(floor({bins} * (value - low) / (high - low) + 1e-7), {bins - 1}))"
    )
    counts = aggregate(
        derive(unpivoted.join(ranges, keys), bin=bin_expr),
        [*keys, "bin"],
        count="count(*)",
    )
    all_bins = derive(ranges, bin=f"explode(sequence(0, {bins - 1}))")
    return project(
        all_bins.join(counts, [*keys, "bin"], "left"),
        *keys,
        "bin",
        lower_edge=f"low + bin * (high - low) / {bins}",
        upper_edge=f"IF(bin = {bins - 1}, high, low + (bin + 1) * (high - low) / {bins})",
        count="ifnull(count, 0)",
    )


def split_train_test(dataset: DataFrame, shuffled: bool) -> DataFrame:
    """Flag the first half of each market's rows as ``is_train``, ordered by time or, if ``shuffled``, by a hash.

    Markets with too few rows to fit are dropped.
    """
    rows = materialize(
        derive(
            dataset,
            draw=f"xxhash64({', '.join(MARKET_KEY)}, timestamp)" if shuffled else "0",
        )
    )
    row_counts = materialize(
        aggregate(rows, MARKET_KEY, market_rows="count(*)").where(
            f"market_rows >= {MIN_ROWS_TO_FIT}"
        )
    )
    ranked = (
        OrderedSeries.of(rows, MARKET_KEY, ["draw", "timestamp"])
        .running(place=running_count())
        .to_frame()
    )
    split_dataset = project(
        ranked.join(row_counts, list(MARKET_KEY)),
        *dataset.columns,
        is_train="place <= market_rows DIV 2",
    )
    return materialize(split_dataset)


def fit(split_dataset: DataFrame) -> DataFrame:
    """Fit an OLS regression of ``target`` on ``mean_midprice`` and ``pct_change`` to each market's training rows.

    If a feature is constant or the two are collinear, ``is_unique`` is false and the coefficients
    come from the best single-feature model, which fits equally well.
    """
    moments = aggregate(
        split_dataset.where("is_train"),
        MARKET_KEY,
        mid_mean="avg(mean_midprice)",
        change_mean="avg(pct_change)",
        target_mean="avg(target)",
        mid_mid="var_pop(mean_midprice)",
        change_change="var_pop(pct_change)",
        mid_change="covar_pop(mean_midprice, pct_change)",
        mid_target="covar_pop(mean_midprice, target)",
        change_target="covar_pop(pct_change, target)",
        mid_varies=_is_non_constant("mean_midprice"),
        change_varies=_is_non_constant("pct_change"),
    )
    determinant = "(mid_mid * change_change - mid_change * mid_change)"
    return project(
        moments,
        *MARKET_KEY,
        is_unique=f"mid_varies AND change_varies AND {determinant} > {_EPSILON} * mid_mid * change_change",
        coef_midprice=f"""CASE
            WHEN is_unique THEN (change_change * mid_target - mid_change * change_target) / {determinant}
            WHEN mid_varies THEN mid_target / mid_mid ELSE 0 END""",
        coef_pct_change=f"""CASE
            WHEN is_unique THEN (mid_mid * change_target - mid_change * mid_target) / {determinant}
            WHEN change_varies AND NOT mid_varies THEN change_target / change_change ELSE 0 END""",
        intercept="target_mean - coef_midprice * mid_mean - coef_pct_change * change_mean",
    )


def predict(split_dataset: DataFrame) -> DataFrame:
    """Fit a model per market and add its coefficients, the ``predicted`` value and the error to every row."""
    return derive(
        split_dataset.join(materialize(fit(split_dataset)), list(MARKET_KEY)),
        predicted="intercept + coef_midprice * mean_midprice + coef_pct_change * pct_change",
        error="predicted - target",
        pct_error="try_divide(100 * error, target)",
    )


def score(predictions: DataFrame) -> DataFrame:
    """Return each market's coefficients, test set metrics, and the MAE of a no-change baseline.

    Coefficients and model metrics are null when the fit is not unique, since they are not meaningful.
    """

    def mask_train_rows(expr: str) -> str:
        return f"IF(is_train, NULL, {expr})"

    def null_unless_unique(expr: str) -> str:
        return f"IF(bool_and(is_unique), {expr}, NULL)"

    unexplained_ratio = f"try_divide(avg({mask_train_rows('error * error')}), var_pop({mask_train_rows('target')}))"
    return aggregate(
        predictions,
        MARKET_KEY,
        train_rows="count_if(is_train)",
        test_rows="count_if(NOT is_train)",
        **{
            name: null_unless_unique(f"max({name})")
            for name in ("intercept", "coef_midprice", "coef_pct_change")
        },
        r2=null_unless_unique(
            f"IF({_is_non_constant(mask_train_rows('target'))}, 1 - {unexplained_ratio}, NULL)"
        ),
        mae=null_unless_unique(f"avg({mask_train_rows('abs(error)')})"),
        baseline_mae=f"avg({mask_train_rows('abs(target - mean_midprice)')})",
    )


def _is_non_constant(expr: str) -> str:
    return f"(max({expr}) - min({expr}) > {_EPSILON} * greatest(max(abs({expr})), 1))"
