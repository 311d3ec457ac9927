"""Tests for models without fixed expected predictions: check the scored samples by brute force and compare to a baseline."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pytest import approx

from tests import brute_force
from tests.awkward import make_seasonal_readings
from tests.support import run_duckdb, collect_sorted, write_inputs
from tickloom.models.linear import StationaryRidge
from tickloom.operators import forecasting
from tickloom.operators.splits import FixedSplit
from tickloom.plans.csv_files import csv_forecast_experiment
from tickloom.plans.csv_files_sql import SERIES_CSV_INGEST
from tickloom.plans.experiments import (
    BENCHMARK_TASKS,
    experiment_grid,
    forecast_experiment,
)
from tickloom.plans.future import experiment_future
from tickloom.plans.research import next_close_model
from tickloom.plans.research_sql import RESEARCH_TRAINING_SET
from tickloom.plans.series import Mode, Task
from tickloom.sources.inputs import input_path
from tickloom.sources.runs import RunStore

SCORING_SPLITS = ("train", "test")
HOURS = pd.date_range("2023-01-01", periods=600, freq="h")


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(forecasting, "MIN_BLOCK_ROWS", 1)


def summarize_test_actuals(data_dir: str, task: Task) -> list[tuple]:
    """Return the number of test points and their mean squared value for each series."""
    rows = []
    for series_id, readings in brute_force.iter_series(data_dir):
        actuals = []
        for channel in task.outputs if len(readings) >= task.window else ():
            scaled = brute_force.scale(readings[channel].to_numpy())
            train, test = (
                brute_force.window_indices(scaled, split, task.seq_len, task.pred_len)
                for split in SCORING_SPLITS
            )
            if len(train):
                actuals.append(scaled[test[:, task.seq_len :]].ravel())
        if sum(map(len, actuals)):
            rows.append(
                (
                    series_id,
                    sum(map(len, actuals)),
                    approx(np.mean(np.concatenate(actuals) ** 2)),
                )
            )
    return rows


def relative_mse(result: pd.DataFrame) -> float:
    return (result["mse"] @ result["test_points"]) / (
        result["baseline_mse"] @ result["test_points"]
    )


def extract_baseline_stats(result: pd.DataFrame) -> list[tuple]:
    return sorted(
        result[["series_id", "test_points", "baseline_mse"]].itertuples(
            index=False, name=None
        )
    )


def test_stationary_ridge_matches_least_squares_on_zero_padded_series():
    values = np.random.default_rng(4).normal(size=50)
    model = StationaryRidge(seq_len=5, pred_len=3)
    blocks = [
        (values[start : start + 27, None], min(20, 50 - start)) for start in (0, 20, 40)
    ]
    weights = model.weights(
        model.solve(
            sum(
                model.moments(rows, None, num_owned_rows)
                for rows, num_owned_rows in blocks
            ),
            penalty=2,
        )
    )
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(values, 7), 8)
    lags, targets = windows[:, :5], windows[:, 5:]
    assert weights == approx(
        np.linalg.solve(lags.T @ lags + 2 * np.eye(5), lags.T @ targets)
    )


def test_experiment_scores_every_sample_and_metrics_match_saved_predictions(
    spark, awkward_dir, tmp_path
):
    result = (
        forecast_experiment(spark, awkward_dir, runs=str(tmp_path))
        .toArrow()
        .to_pandas()
        .sort_values("series_id")
    )
    assert extract_baseline_stats(result) == summarize_test_actuals(awkward_dir, Task())
    assert relative_mse(result) < 0.35
    saved_predictions = (
        RunStore(spark, str(tmp_path))
        .load("predictions", forecasting.HORIZON_COLUMNS)
        .toArrow()
        .to_pandas()
    )
    for metrics, (_, horizons) in zip(
        result.itertuples(), saved_predictions.groupby("series_id"), strict=True
    ):
        actuals = np.vstack(horizons["actuals"])
        errors = np.vstack(horizons["preds"]) - actuals
        assert (metrics.mae, metrics.rmse) == approx(
            (np.abs(errors).mean(), np.sqrt(np.mean(errors**2)))
        )
        relative_errors = errors / actuals
        assert (metrics.mape, metrics.mspe) == approx(
            (np.abs(relative_errors).mean(), np.mean(relative_errors**2))
        )


def test_grid_scores_every_benchmark_task(spark, awkward_dir):
    result = experiment_grid(spark, awkward_dir).toArrow().to_pandas()
    for task in BENCHMARK_TASKS:
        task_result = result.query(
            "mode == @task.mode and seq_len == @task.seq_len and pred_len == @task.pred_len"
        )
        assert extract_baseline_stats(task_result) == summarize_test_actuals(
            awkward_dir, task
        )
    assert relative_mse(result) < 0.4


def test_no_test_data_leakage_and_rerun_preserves_other_runs(spark, tmp_path):
    readings = make_seasonal_readings(1, HOURS)
    perturbed_readings = readings[:480] + make_seasonal_readings(
        1, HOURS[480:], temperature=99.0, load_1=-5.0
    )
    tasks = [Task(mode, 48, 6) for mode in Mode]
    store = RunStore(spark, f"{tmp_path}/runs")
    results = []
    for name, rows, selected_tasks in (
        ("first", readings, tasks),
        ("second", perturbed_readings, tasks[1:]),
    ):
        data_dir = write_inputs(
            tmp_path / name, series_readings=rows, series_catalog=[]
        )
        experiment_grid(spark, data_dir, selected_tasks, runs=store.folder)
        models = (
            store.load("models", forecasting.MODEL_COLUMNS)
            .orderBy("run_id", "channel")
            .collect()
        )
        mse_by_mode = dict(
            collect_sorted(store.load("metrics", "mode string, mse double"))
        )
        results.append(
            (np.concatenate([model.parameters for model in models]), mse_by_mode)
        )
    (first_params, first_mse), (second_params, second_mse) = results
    assert second_params == approx(first_params)
    assert [second_mse[mode] == first_mse[mode] for mode in Mode] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("mode", [Mode.ALL_TO_ALL, Mode.ALL_TO_TARGET])
def test_truncated_series_forecast_matches_saved_prediction_at_same_origin(
    spark, tmp_path, mode
):
    task = Task(mode, 48, 6, 12, channels=["temperature", "load_2"])
    readings = make_seasonal_readings(1, HOURS)
    runs_dir = str(tmp_path)
    full_dir, truncated_dir = (
        write_inputs(
            tmp_path / str(count),
            series_readings=readings[:count],
            series_catalog=[(1, None, "h")],
        )
        for count in (600, 550)
    )
    forecast_experiment(spark, full_dir, task, runs=runs_dir)
    predictions_df = RunStore(spark, runs_dir).load(
        "predictions", forecasting.HORIZON_COLUMNS
    )
    expected = []
    for row in (
        predictions_df.where(f"origin = TIMESTAMP_NTZ '{HOURS[549]}'")
        .orderBy("channel")
        .collect()
    ):
        mean, std = brute_force.train_statistics(
            np.array([reading[row.channel] for reading in readings])
        )
        for ts, pred in zip(HOURS[550:], row.preds):
            expected.append((row.channel, ts, approx(pred * std + mean, abs=1e-4)))
    assert len(expected) == 6 * len(task.outputs)
    assert (
        collect_sorted(
            experiment_future(spark, truncated_dir, task, runs_dir).select(
                "channel", "ts", "pred"
            )
        )
        == expected
    )


def test_every_channel_gets_forecast_or_skip_reason(spark, tmp_path):
    readings = (
        make_seasonal_readings(1, HOURS[:-1], load_1=3.0)
        + make_seasonal_readings(1, HOURS[-1:], load_2=None)
        + make_seasonal_readings(2, HOURS)
    )
    data_dir = write_inputs(
        tmp_path, series_readings=readings, series_catalog=[(1, None, "h")]
    )
    task = Task(Mode.ALL_TO_ALL, 48, 6, channels=["load_1", "load_2", "temperature"])
    forecast_df = experiment_future(spark, data_dir, task, f"{tmp_path}/runs")
    assert collect_sorted(forecast_df.groupBy("series_id", "channel").count()) == [
        (1, "temperature", 6)
    ]
    skipped_df = RunStore(spark, f"{tmp_path}/runs").load(
        "skipped", "series_id bigint, channel string, reason string"
    )
    assert collect_sorted(skipped_df) == [
        (1, "load_1", "no model"),
        (1, "load_2", "incomplete last window"),
        *((2, channel, "no supported frequency") for channel in task.channels),
    ]


def test_original_units_rescale_metrics_and_grid_preserves_experiment_predictions(
    spark, tmp_path
):
    readings = make_seasonal_readings(1, HOURS)
    task = Task(Mode.TARGET_ONLY, 48, 6)
    runs_dir = f"{tmp_path}/runs"
    data_dir = write_inputs(tmp_path, series_readings=readings, series_catalog=[])
    (original,) = forecast_experiment(
        spark, data_dir, task, runs=runs_dir, original_units=True
    ).collect()
    (scaled,) = experiment_grid(
        spark, data_dir, [task], repeats=5, runs=runs_dir
    ).collect()
    _, std = brute_force.train_statistics(
        np.array([reading["temperature"] for reading in readings])
    )
    assert (original.mae, original.baseline_mse) == approx(
        (scaled.mae * std, scaled.baseline_mse * std**2)
    )
    assert (
        RunStore(spark, runs_dir)
        .load("predictions", forecasting.HORIZON_COLUMNS)
        .count()
        == 115
    )


def test_fixed_splits_score_only_test_months(spark, tmp_path):
    days = pd.date_range("2022-01-01", periods=700, freq="D")
    readings = (
        make_seasonal_readings(1, days)
        + make_seasonal_readings(2, days[:500])
        + make_seasonal_readings(3, days[:400])
        + make_seasonal_readings(4, days)
    )
    data_dir = write_inputs(
        tmp_path,
        series_readings=readings,
        series_catalog=[(series_id, None, "d") for series_id in (1, 2, 3)],
    )
    result_df = forecast_experiment(
        spark, data_dir, Task(Mode.TARGET_ONLY, 48, 6), FixedSplit()
    )
    assert collect_sorted(result_df.select("series_id", "test_points")) == [
        (1, 115 * 6),
        (2, 15 * 6),
    ]


def test_csv_files_are_scored_in_original_units(spark, awkward_dir):
    result = csv_forecast_experiment(spark, awkward_dir).toArrow().to_pandas()
    expected = []
    for file_id, cells in (
        run_duckdb(SERIES_CSV_INGEST, awkward_dir)
        .to_pandas()
        .sort_values("ts")
        .groupby("file_id")
    ):
        target = cells.query("channel == 'target'")["value"].to_numpy()
        train, test = (
            brute_force.window_indices(brute_force.scale(target), split)
            for split in SCORING_SPLITS
        )
        if len(train) and len(test):
            baseline_mse = np.mean(
                (target[test[:, 96:]] - brute_force.train_statistics(target)[0]) ** 2
            )
            expected.append(
                (file_id, cells["channel"].nunique(), len(test), approx(baseline_mse))
            )
    assert sorted(result.iloc[:, :4].itertuples(index=False, name=None)) == expected
    assert (
        np.average(result["mse"] / result["baseline_mse"], weights=result["test_cases"])
        < 0.6
    )


def test_next_close_model_covers_valid_samples_and_is_no_worse_than_persistence_baseline(
    spark, awkward_dir
):
    result = (
        next_close_model(spark, awkward_dir)
        .orderBy("symbol", "label_date")
        .toArrow()
        .to_pandas()
    )
    valid_samples_sql = f"""
        SELECT symbol, label_date, features[60][8] AS last_close, label AS actual FROM ({RESEARCH_TRAINING_SET})
        WHERE split = 'test' AND label > 0 AND last_close > 0 ORDER BY symbol, label_date"""
    pd.testing.assert_frame_equal(
        result.drop(columns="pred"),
        run_duckdb(valid_samples_sql, awkward_dir).to_pandas(),
    )
    model_mape, persistence_mape = (
        (result[["pred", "last_close"]].div(result["actual"], axis=0) - 1).abs().mean()
    )
    assert (
        np.isfinite(result["pred"]).all()
        and (result["pred"] != result["last_close"]).all()
    )
    assert model_mape < 1.02 * persistence_mape


def test_held_out_closes_do_not_leak_into_next_close_model(spark, tiny_dir, tmp_path):
    for name in ("index_quotes", "listings", "prices"):
        pdf = pd.read_parquet(input_path(tiny_dir, name), dtype_backend="pyarrow")
        if name == "prices":
            pdf.loc[pdf["trade_date"].astype(str) >= "2024", "close"] *= 3
        pdf.to_parquet(input_path(str(tmp_path), name))
    weights = []
    for index, data_dir in enumerate((tiny_dir, str(tmp_path))):
        next_close_model(spark, data_dir, f"{tmp_path}/model-{index}")
        weights.append(
            LinearRegressionModel.load(
                f"{tmp_path}/model-{index}"
            ).coefficients.toArray()
        )
    assert weights[0] == approx(weights[1])
