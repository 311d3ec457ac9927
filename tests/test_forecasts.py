"""Compare the per-series ridge forecaster with a brute-force fit of each full series."""

from dataclasses import dataclass

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    run_duckdb,
    collect_sorted,
)
from tickloom.operators import forecasting
from tickloom.plans import forecasts
from tickloom.plans.future import forecast_future
from tickloom.plans.series_sql import FUTURE_FRAME, SCALED_TIME_FEATURES
from tickloom.sources.runs import RunStore

STEPS = range(1, 25)
RIDGE_PENALTIES = (0.1, 1, 10, 100, 1000)


@dataclass
class ReferenceForecaster:
    series_id: int
    times: list
    raw: np.ndarray
    marks: np.ndarray

    def cases(self, split: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = brute_force.scale(self.raw)
        indices = brute_force.window_indices(scaled, split)
        return (
            indices,
            np.hstack([scaled[indices[:, :96]], self.marks[indices[:, 95]]]),
            scaled[indices[:, 96:]],
        )

    def predict(self, features: np.ndarray, penalty: float = 10) -> np.ndarray:
        intercepts, weights = brute_force.ridge(*self.cases("train")[1:], penalty)
        return intercepts + features @ weights


@pytest.fixture(scope="module")
def fitted(awkward_dir) -> list[ReferenceForecaster]:
    features = (
        run_duckdb(SCALED_TIME_FEATURES, awkward_dir).to_pandas().sort_values("ts")
    )
    features_by_series = {
        series_id: np.vstack(rows["features"])
        for series_id, rows in features.groupby("series_id")
    }
    forecasters = []
    for series_id, rows in brute_force.iter_series(awkward_dir):
        time_features = features_by_series.get(series_id, np.empty((len(rows), 0)))
        forecasters.append(
            ReferenceForecaster(
                series_id,
                list(rows["ts"]),
                rows["temperature"].to_numpy(),
                time_features,
            )
        )
    return [series for series in forecasters if len(series.cases("train")[0])]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(forecasting, "MIN_BLOCK_ROWS", 1)


def check(result, expected_rows) -> None:
    assert expected_rows
    assert_same_rows(
        result,
        create_arrow_table(
            expected_rows, result.schema.toDDL().replace(" NOT NULL", "")
        ),
    )


def expected_forecast_points(
    fitted: list[ReferenceForecaster], penalty: float
) -> list[tuple]:
    points = []
    for series in fitted:
        indices, features, targets = series.cases("test")
        for window, preds, actuals in zip(
            indices, series.predict(features, penalty), targets
        ):
            origin, *times = (series.times[i] for i in window[95:])
            points += [
                (series.series_id, origin, *point)
                for point in zip(STEPS, times, preds, actuals)
            ]
    return points


def test_coefficients_match_brute_force(spark, awkward_dir, fitted):
    expected = []
    for series in fitted:
        _, features, targets = series.cases("train")
        intercepts, weights = brute_force.ridge(features, targets, 10)
        for step, intercept, step_weights in zip(STEPS, intercepts, weights.T):
            expected.append(
                (series.series_id, step, len(features), intercept, step_weights)
            )
    check(forecasts.fit_forecaster(spark, awkward_dir), expected)


def test_every_test_window_is_scored_when_series_span_many_tasks(
    spark, awkward_dir, fitted, as_if_huge, monkeypatch
):
    monkeypatch.setattr(forecasting, "MAX_MOMENTS_PER_SUM", 2)
    check(
        forecasts.score_test_windows(spark, awkward_dir),
        expected_forecast_points(fitted, 10),
    )


def test_refit_overwrites_saved_model(spark, awkward_dir, fitted, tmp_path):
    for penalty in (10.0, 500.0):
        forecasts.fit_forecaster(
            spark, awkward_dir, penalty=penalty, runs=str(tmp_path)
        )
    models = forecasts.load_models(
        RunStore(spark, str(tmp_path)), forecasts.TARGET_TASK
    )
    check(
        forecasts.score_test_windows(spark, awkward_dir, models=models),
        expected_forecast_points(fitted, 500),
    )


def test_penalty_with_lowest_validation_error_is_saved(
    spark, awkward_dir, fitted, tmp_path
):
    expected = []
    for series in fitted:
        _, features, targets = series.cases("val")
        if len(features):
            errors = [
                np.mean((series.predict(features, penalty) - targets) ** 2)
                for penalty in RIDGE_PENALTIES
            ]
            for penalty, mse in zip(RIDGE_PENALTIES, errors):
                expected.append(
                    (series.series_id, penalty, len(features), mse, mse == min(errors))
                )
    result = forecasts.select_ridge_penalty(spark, awkward_dir, runs=str(tmp_path))
    check(result.withColumn("penalty", result["penalty"].cast("double")), expected)
    saved = forecasts.load_models(RunStore(spark, str(tmp_path)), forecasts.TARGET_TASK)
    assert collect_sorted(saved.select("series_id", "penalty")) == [
        row[:2] for row in expected if row[-1]
    ]


def test_every_series_has_forecast_or_skip_reason(spark, awkward_dir, fitted, tmp_path):
    times = {
        (row["series_id"], row["step"]): row["ts"]
        for row in run_duckdb(FUTURE_FRAME, awkward_dir).to_pylist()
    }
    expected = []
    for series in fitted:
        key, last_window = series.series_id, brute_force.scale(series.raw)[-96:]
        if (key, 0) in times and not np.isnan(last_window).any():
            mean, std = brute_force.train_statistics(series.raw)
            for step, pred in zip(
                STEPS, series.predict(np.concatenate([last_window, series.marks[-1]]))
            ):
                expected.append(
                    (
                        key,
                        step,
                        times[key, 0],
                        times[key, step],
                        pred,
                        pred * std + mean,
                    )
                )
    check(forecast_future(spark, awkward_dir, runs=str(tmp_path)), expected)

    skipped = dict(
        collect_sorted(
            RunStore(spark, str(tmp_path)).load(
                "skipped", "series_id bigint, reason string"
            )
        )
    )
    all_series = {series_id for series_id, _ in brute_force.iter_series(awkward_dir)}
    assert set(skipped) == all_series - {row[0] for row in expected}
    assert [skipped[key] for key in (-99, -8, -11)] == [
        "no supported frequency",
        "no model",
        "incomplete last window",
    ]
