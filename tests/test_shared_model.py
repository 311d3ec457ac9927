"""Tests for the global forecasting model: gradient, training schedule, checkpoints and validation accuracy."""

import numpy as np
import pandas as pd
from pytest import approx

from tests import brute_force
from tests.awkward import make_seasonal_readings
from tests.support import (
    assert_same_rows,
    session_settings,
    collect_sorted,
    write_inputs,
)
from tickloom.models.linear import GlobalLinearModel
from tickloom.operators.training import TrainingConfig
from tickloom.plans.shared_model import WEIGHT_COLUMNS, train_with_early_stopping
from tickloom.sources.runs import RunStore


def test_loss_and_gradient_from_cross_products_match_direct_computation():
    model = GlobalLinearModel(13, 4)
    rng = np.random.default_rng(5)
    weights = rng.normal(0, 0.1, 14 * 4)
    series = rng.normal(size=(40, 1))
    starts = np.array([0, 3, 4, 23])
    mean_products = model.products(series, starts) / len(starts)

    def compute_mse(params: np.ndarray) -> float:
        return np.mean(
            (
                model.predict(params, model.lags(series, starts))
                - model.targets(series, starts)
            )
            ** 2
        )

    assert model.error(weights, mean_products) == approx(compute_mse(weights))
    gradient = model.gradient(weights, mean_products)
    for step in rng.normal(0, 1e-7, (3, len(weights))):
        assert gradient @ step == approx(
            (compute_mse(weights + step) - compute_mse(weights - step)) / 2, rel=1e-5
        )


def test_training_history_is_independent_of_shuffle_partition_count(spark, sample_dir):
    history_8_partitions = train_with_early_stopping(spark, sample_dir).toArrow()
    with session_settings(spark, {"spark.sql.shuffle.partitions": 64}):
        assert_same_rows(
            train_with_early_stopping(spark, sample_dir),
            history_8_partitions,
            atol=1e-12,
        )


def test_history_metrics_match_reloaded_best_checkpoint(spark, awkward_dir, tmp_path):
    history = (
        train_with_early_stopping(spark, awkward_dir, runs=str(tmp_path))
        .orderBy("epoch")
        .collect()
    )
    assert [row.rate_factor for row in history] == [1, 1, 0.5, 0.25, 0.125, 0.0625]
    (best_epoch,) = (row for row in history if row.is_best)
    assert (
        best_epoch.val_mse
        == min(row.val_mse for row in history)
        < 0.5 * best_epoch.baseline_mse
    )

    (checkpoint,) = (
        RunStore(spark, str(tmp_path)).load("weights", WEIGHT_COLUMNS).collect()
    )
    scaled_series = [
        brute_force.scale(rows["temperature"].to_numpy())
        for _, rows in brute_force.iter_series(awkward_dir)
    ]
    for split in ("train", "val"):
        samples = np.vstack(
            [
                values[brute_force.window_indices(values, split)]
                for values in scaled_series
            ]
        )
        mse = np.mean(
            (
                GlobalLinearModel().predict(
                    np.array(checkpoint.weights), samples[:, :96]
                )
                - samples[:, 96:]
            )
            ** 2
        )
        assert (best_epoch[f"{split}_cases"], best_epoch[f"{split}_mse"]) == (
            len(samples),
            approx(mse),
        )
    assert best_epoch.baseline_mse == approx(np.mean(samples[:, 96:] ** 2))


def test_training_stops_after_three_epochs_without_improvement(
    spark, tiny_dir, tmp_path
):
    diverging_config = TrainingConfig(
        rate_factor=lambda epoch: 1.0 if epoch == 1 else 1000.0
    )
    history_df = train_with_early_stopping(
        spark, tiny_dir, schedule=diverging_config, runs=str(tmp_path)
    )
    expected = [(epoch, epoch == 1, epoch == 1) for epoch in (1, 2, 3, 4)]
    assert collect_sorted(history_df.select("epoch", "improved", "is_best")) == expected
    assert collect_sorted(
        RunStore(spark, str(tmp_path)).load("checkpoints", "epoch int")
    ) == [(1,)]


def test_history_is_empty_without_validation_samples(spark, tmp_path):
    readings = make_seasonal_readings(
        1, pd.date_range("2023-01-01", periods=200, freq="h")
    )
    data_dir = write_inputs(tmp_path, series_readings=readings, series_catalog=[])
    assert train_with_early_stopping(spark, data_dir).isEmpty()
