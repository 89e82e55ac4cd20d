"""Validate sketches and models against exact results and held-out outcomes."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopwarden.models.breaches import (
    defective_rate_forecast,
    next_week_breach_model,
    suspension_risk_model,
)
from shopwarden.models.opens import open_propensity_model
from shopwarden.models.segments import seller_segments
from shopwarden.models.shrinkage import log_gamma, shrunk_defective_rates
from shopwarden.plans.followup.engagement import (
    approx_hot_tracking_ids,
    approx_time_to_open,
)
from shopwarden.plans.insights.markets import (
    approx_breaching_sellers,
    approx_rate_quantiles,
)
from shopwarden.policy import DEFAULT_RUN_DATE
from shopwarden.sources.schemas import HISTORY, LOADED_HISTORY, REQUESTS, TRACKING
from shopwarden.sources.tables import read_output
from shopwarden.statements import load_statement
from tests.awkward import generate_edge_case_tables
from tests.builders import SENT_AT, hit, weekly_snapshot_rows, snapshot_row
from tests.support import (
    assert_matches_sql,
    columns,
    connect_duckdb,
    append_table_file,
    collect_by_key,
    tuples,
    write_tables,
)


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def query(folder: str, name: str) -> list[tuple]:
    return connect_duckdb(folder).sql(load_statement(name)).fetchall()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    num_positives = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(is_positive) - num_positives)
    )


def assert_quantiles(
    estimates: list[tuple], exact: list[tuple], probabilities: list[float]
) -> None:
    """Assert that each estimated quantile has a rank error of at most 0.5%.

    Rows in `exact` hold the group keys followed by a list of sorted values. Rows in
    `estimates` hold the group keys, the value count and one estimate per probability.
    """
    for estimate, (*group_keys, values) in zip(estimates, sorted(exact), strict=True):
        assert estimate[: -len(probabilities)] == (*group_keys, len(values))
        for probability, value in zip(
            probabilities, estimate[-len(probabilities) :], strict=True
        ):
            low = math.floor((probability - 0.005) * len(values))
            high = math.ceil((probability + 0.005) * len(values))
            assert (
                values[max(low, 1) - 1] <= value <= values[min(high, len(values)) - 1]
            )


def test_rate_quantiles_are_within_half_percent_rank_error(spark, data):
    exact = query(data, "sorted_seller_rates")
    assert_quantiles(
        tuples(approx_rate_quantiles(spark, data)), exact, [0.5, 0.9, 0.99]
    )


def test_time_to_open_quantiles_are_within_half_percent_rank_error(spark, data):
    exact = query(data, "sorted_open_delays")
    assert_quantiles(tuples(approx_time_to_open(spark, data)), exact, [0.5, 0.9])


def test_distinct_breaching_seller_counts_are_within_five_percent(spark, data):
    exact = query(data, "weekly_breaching_sellers")
    weekly_sellers = {(market, day): set(sellers) for market, day, sellers in exact}
    estimates = tuples(approx_breaching_sellers(spark, data))
    assert [row[:3] for row in estimates] == sorted(
        (*market_week, len(sellers)) for market_week, sellers in weekly_sellers.items()
    )
    for market, day, _, *window_estimates in estimates:
        for window_start, estimate in zip(
            [day - timedelta(weeks=3), date.min], window_estimates, strict=True
        ):
            exact_count = len(
                set().union(
                    *[
                        ids
                        for (m, d), ids in weekly_sellers.items()
                        if m == market and window_start <= d <= day
                    ]
                )
            )
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_detects_heavy_hitter_spread_across_files(spark, tmp_path):
    for part in range(8):
        ids = ["just hot enough"] * 10 + ["just not"] * (10 - (part == 0))
        ids += [f"{part}-{n}" for n in range(2000 - len(ids))]
        append_table_file(
            tmp_path,
            REQUESTS,
            [
                hit(part * 2000 + n, tracking_id, SENT_AT)
                for n, tracking_id in enumerate(ids)
            ],
        )
    hot_ids_df = approx_hot_tracking_ids(spark, write_tables(tmp_path, {TRACKING: []}))
    assert tuples(hot_ids_df) == [("just hot enough", 80, False, None)]


# Maps each model to its prediction column and the reference SQL query for its remaining columns.
MODELS = {
    next_week_breach_model: ("probability", "next_week_outcomes"),
    suspension_risk_model: ("risk", "suspension_outcomes"),
    defective_rate_forecast: ("forecast", "next_week_rates"),
    open_propensity_model: ("probability", "held_out_opens"),
}


def get_predictions(spark, model, folder: str, **options) -> pd.DataFrame:
    prediction_col, query_name = MODELS[model]
    scored_df = model(spark, folder, **options)
    assert_matches_sql(
        scored_df.drop(prediction_col), load_statement(query_name), folder
    )
    predictions = (
        scored_df.toArrow().to_pandas().set_index(scored_df.columns[0]).sort_index()
    )
    assert predictions[prediction_col].between(0, 1).all()
    return predictions


def test_breach_model_outperforms_current_week_baseline(spark, large_data, tmp_path):
    labeled = get_predictions(
        spark, next_week_breach_model, large_data, output_dir=tmp_path
    ).dropna()
    labels = labeled.breached_next.astype(float)
    auc = roc_auc(labels, labeled.probability)
    brier_score = ((labeled.probability - labels) ** 2).mean()
    assert auc > roc_auc(labels, labeled.breaching_now) + 0.05
    assert brier_score < 0.6 * labels.var(ddof=0)
    quality_df = read_output(spark, tmp_path, "next_week_breach_quality")
    saved_metrics = collect_by_key(
        quality_df, "predictor", "mean_squared_error", "constant_error", "roc_auc"
    )
    assert saved_metrics.keys() == {"model", "baseline"}
    assert saved_metrics["model"] == pytest.approx(
        (brier_score, labels.var(ddof=0), auc), abs=1e-4
    )
    assert len(list(Path(tmp_path).glob("next_week_breach_model/*/metadata"))) == 1


def test_suspension_risk_outperforms_streak_baseline_and_is_calibrated(
    spark, large_data
):
    predictions = get_predictions(spark, suspension_risk_model, large_data)
    assert (
        roc_auc(predictions.reached_five, predictions.risk)
        > roc_auc(predictions.reached_five, predictions.longest_streak) + 0.05
    )
    assert predictions.risk.mean() == pytest.approx(
        predictions.reached_five.mean(), abs=0.03
    )


def test_forecast_outperforms_current_rate_and_constant_baselines(spark, large_data):
    labeled = get_predictions(spark, defective_rate_forecast, large_data).dropna()
    best_baseline_mse = min(
        ((labeled.rate_now - labeled.rate_next) ** 2).mean(),
        labeled.rate_next.var(ddof=0),
    )
    assert (
        (labeled.forecast - labeled.rate_next) ** 2
    ).mean() < 0.8 * best_baseline_mse


def test_open_propensity_outperforms_notice_type_baseline_and_is_calibrated(
    spark, large_data, tmp_path
):
    predictions = get_predictions(
        spark, open_propensity_model, large_data, output_dir=tmp_path
    )
    baseline_auc = collect_by_key(
        read_output(spark, tmp_path, "open_propensity_quality"), "predictor", "roc_auc"
    )["baseline"]
    assert (
        roc_auc(predictions.was_opened, predictions.probability)
        > max(baseline_auc, 0.5) + 0.05
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.was_opened.mean(), abs=0.03
    )


@pytest.fixture(scope="module")
def other_futures(tmp_path_factory) -> dict:
    """Map each model to a copy of the edge-case dataset with post-cutoff values altered, to detect leakage."""
    tables = generate_edge_case_tables()

    def write_with_overrides(table, is_future, overrides) -> str:
        rows = [
            {**row, **overrides} if is_future(row) else row for row in tables[table]
        ]
        return write_tables(tmp_path_factory.mktemp("future"), {**tables, table: rows})

    def inflate_defects_after(day: date) -> str:
        return write_with_overrides(
            LOADED_HISTORY,
            lambda row: (row["date_kpi"] or day) > day,
            {"nb_defective_issue": 999},
        )

    cutoff = datetime(2025, 8, 11, tzinfo=timezone.utc)
    opened_overrides = {"opened": "Yes", "opened_at": SENT_AT, "view_count": 9}
    return {
        next_week_breach_model: inflate_defects_after(DEFAULT_RUN_DATE),
        defective_rate_forecast: inflate_defects_after(DEFAULT_RUN_DATE),
        suspension_risk_model: inflate_defects_after(cutoff.date()),
        open_propensity_model: write_with_overrides(
            TRACKING,
            lambda row: row["sent_at"] and row["sent_at"] >= cutoff,
            opened_overrides,
        ),
    }


@pytest.mark.parametrize("model", MODELS)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_data, other_futures, model
):
    prediction_col, _ = MODELS[model]
    original = get_predictions(spark, model, awkward_data)
    perturbed = get_predictions(spark, model, other_futures[model])
    assert not original.drop(columns=prediction_col).equals(
        perturbed.drop(columns=prediction_col)
    )
    pd.testing.assert_series_equal(
        original[prediction_col], perturbed[prediction_col], rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_input(spark, empty_data, model):
    assert get_predictions(spark, model, empty_data).empty


def min_segmentation_cost(
    points: np.ndarray, num_segments: int, num_restarts: int = 40
) -> float:
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_segments, replace=False)
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == segment].mean(axis=0)
                    for segment in np.unique(assignments)
                ]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost


@pytest.mark.parametrize("tables", ["small_data", "large_data", "awkward_data"])
def test_segmentation_cost_is_close_to_reference_kmeans(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    result_df = seller_segments(spark, folder, output_dir=tmp_path)
    assert_matches_sql(
        result_df.drop("segment"), load_statement("seller_profiles"), folder
    )

    features = (
        result_df.toArrow().to_pandas().set_index("segment").drop(columns="seller_id")
    )
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby("segment").mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == points.index).mean() >= 0.98
    assert (
        (points.values - centroids.values[points.index]) ** 2
    ).sum() <= 1.15 * min_segmentation_cost(points.values, 5)
    saved_centroids = np.array(tuples(read_output(spark, tmp_path, "segment_centres")))
    assert saved_centroids[:, 1:] == pytest.approx(centroids.values, abs=0.05)
    assert collect_by_key(
        read_output(spark, tmp_path, "segment_scaling"), "feature", "mean"
    ) == pytest.approx(dict(features.mean()))


@pytest.mark.parametrize("sellers", [0, 1, 3])
def test_handles_fewer_distinct_seller_profiles_than_segments(spark, tmp_path, sellers):
    folder = write_tables(
        tmp_path,
        {
            HISTORY: [
                row
                for n in range(sellers)
                for row in weekly_snapshot_rows(str(n), "X..")
            ]
        },
    )
    assert tuples(seller_segments(spark, folder), "segment") == [(0,)] * sellers


def test_log_gamma(spark):
    values = np.geomspace(1e-9, 1e12, 200).tolist()
    actual = collect_by_key(
        columns(spark, x=values).withColumn("y", log_gamma(F.col("x"))), "x", "y"
    )
    assert actual == pytest.approx(
        {value: math.lgamma(value) for value in values}, rel=1e-14, abs=1e-10
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_prior_strength_maximizes_likelihood(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result_df = shrunk_defective_rates(spark, folder)
    ((mean, strength),) = set(tuples(result_df, "prior_mean", "prior_strength"))
    assert_matches_sql(
        result_df, load_statement("rates_shrunk_by", repr(strength)), folder
    )
    counts = tuples(result_df, "defective", "delivered")

    def log_likelihood(s: float) -> float:
        def log_beta(a: float, b: float) -> float:
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        alpha, beta = s * mean, s * (1 - mean)
        return math.fsum(
            log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta) for k, n in counts
        )

    candidate_strengths = np.clip(
        [strength * 0.999, strength * 1.001, *np.geomspace(1, 1e5, 50)], 1, 1e5
    )
    assert log_likelihood(strength) >= max(map(log_likelihood, candidate_strengths))


@pytest.mark.parametrize(
    ("counts", "strength"),
    [
        ([], None),
        ([(0, 5), (0, 9)], 1e5),
        ([(0, 1), (1, 1)], 1e5),
        ([(5, 100)] * 3, 1e5),
        ([(0, 50), (50, 50)], 1.0),
    ],
)
def test_prior_strength_edge_cases(spark, tmp_path, counts, strength):
    history = [
        snapshot_row(str(n), DEFAULT_RUN_DATE, defective, 0, delivered)
        for n, (defective, delivered) in enumerate(counts)
    ]
    result_df = shrunk_defective_rates(
        spark, write_tables(tmp_path, {HISTORY: history})
    )
    assert tuples(result_df, "prior_strength") == [(strength,)] * len(counts)
