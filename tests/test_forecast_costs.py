"""Runtime, memory and data transfer costs of forecasting on long series and on many series."""

import weakref

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.awkward import make_seasonal_readings
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    collect_sorted,
    write_inputs,
)
from tickloom.models.linear import StationaryRidge
from tickloom.operators import forecasting
from tickloom.operators.blocks import map_records
from tickloom.plans.experiments import Experiment, build_experiment_blocks
from tickloom.plans.series import Mode, Series, Task, forecast_dataset_build
from tickloom.session import PYTHON_BATCH_SETTING
from tickloom.workspace import materialize

TASK = Task(Mode.ALL_TO_TARGET, 12, 6, 6, channels=["load_1", "temperature"])


@pytest.fixture(scope="module")
def blocks(spark, tmp_path_factory):
    """Blocks for four series: no validation window, one block, a test-only second block, and three blocks."""
    hours = pd.date_range("2023-01-01", periods=600, freq="h")
    readings = [
        row
        for key, count in enumerate((30, 150, 240, 600))
        for row in make_seasonal_readings(key, hours[:count])
    ]
    data_dir = write_inputs(
        tmp_path_factory.mktemp("series"), series_readings=readings, series_catalog=[]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecasting, "MIN_BLOCK_ROWS", 200)
        return build_experiment_blocks(Series.of_task(spark, data_dir, TASK), [TASK])


@pytest.mark.parametrize(
    "seq_len, pred_len", [(1, 1), (5, 3), (3, 17), (48, 24), (336, 720), (720, 25)]
)
@pytest.mark.parametrize("gaps", [[], [3, 1500]])
def test_multi_step_errors_avoid_lag_matrix_and_dense_solve(
    monkeypatch, seq_len, pred_len, gaps
):
    rows = (
        np.sin(np.arange(3000) / 4) + np.random.default_rng(2).normal(0, 0.1, 3000)
    )[:, None]
    rows[gaps] = np.nan
    model = StationaryRidge(seq_len, pred_len)
    sliding_windows = np.lib.stride_tricks.sliding_window_view
    starts = np.flatnonzero(
        ~np.isnan(sliding_windows(rows[:, 0], seq_len + pred_len)).any(axis=1)
    )
    parameters = model.solve(model.moments(rows, starts, len(rows)), penalty=10)
    lags = np.arange(seq_len)[:, None]
    weights = np.linalg.solve(
        parameters[abs(lags - lags.T)], parameters[seq_len - lags + np.arange(pred_len)]
    )
    targets = model.targets(rows, starts)
    expected = model.lags(rows, starts) @ weights - targets

    monkeypatch.setattr(np.linalg, "solve", None)
    monkeypatch.setattr(StationaryRidge, "lags", None)
    errors = np.vstack(
        [chunk.copy() for chunk in model.errors(parameters, rows, starts)]
    ).T
    np.testing.assert_allclose(model.weights(parameters), weights, atol=1e-10)
    np.testing.assert_allclose(errors, expected, atol=1e-10)
    assert model.target_squares(rows, starts) == approx(np.sum(targets**2), rel=1e-12)


def test_buffered_results_do_not_retain_input_batches(spark):
    def count_retained_batches(blocks):
        batch_refs = []
        for block in blocks:
            batch_refs.append(weakref.ref(block["means"].base))
            yield block | {"held": sum(ref() is not None for ref in batch_refs)}

    blocks = spark.range(0, 50, 1, 1).selectExpr("array(double(id)) AS means")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        rows = map_records(
            blocks, count_retained_batches, "means array<double>, held int"
        ).collect()
    assert [row.means for row in rows] == [[i] for i in range(50)]
    assert max(row.held for row in rows) <= 2


def test_candidates_are_materialized_only_for_multi_block_series(blocks, monkeypatch):
    fits, materialized = [Experiment(TASK).fit], []
    candidates = materialize(forecasting.fit_candidates(blocks, fits))
    expected = forecasting.select_best_models(
        candidates, forecasting.validate_candidates(blocks, candidates)
    ).toArrow()
    monkeypatch.setattr(
        forecasting,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert expected.num_rows == 4
    assert_same_rows(forecasting.fit_best(blocks, fits), expected)
    assert [collect_sorted(df.select("series_id")) for df in materialized] == [
        [(3,)] * 3
    ]


def test_blocks_are_shuffled_once_when_models_are_too_large_to_broadcast(spark, blocks):
    models = materialize(
        forecasting.fit_candidates(blocks, [Experiment(TASK, penalties=[10.0]).fit])
    )
    expected = forecasting.predict_split(blocks, models, "test").toArrow()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        predictions = forecasting.predict_split(blocks, models, "test")
        assert "REPARTITION" not in get_executed_plan(predictions)
        assert_same_rows(predictions, expected)


def test_samples_are_sliced_before_python_udf(spark, tmp_path):
    readings = make_seasonal_readings(
        1, pd.date_range("2023-01-01", periods=30, freq="h")
    )
    data_dir = write_inputs(
        tmp_path, series_readings=readings, series_catalog=[(1, None, "h")]
    )
    python_nodes = [
        line
        for line in get_executed_plan(
            forecast_dataset_build(spark, data_dir, TASK)
        ).splitlines()
        if "Python" in line
    ]
    assert len(python_nodes) == 1 and "substring" not in python_nodes[0]


def test_python_batch_size_is_bounded_for_large_blocks(spark):
    def get_batch_bytes(blocks):
        return ({"bytes": block["values"].base.nbytes} for block in blocks)

    blocks = spark.range(0, 200, 1, 1).selectExpr(
        "array_repeat(double(id), 25000) AS `values`"
    )
    with session_settings(spark, {PYTHON_BATCH_SETTING: "1m"}):
        assert (
            max(map_records(blocks, get_batch_bytes, "bytes bigint").collect()).bytes
            < 2 * 2**20
        )
        spark.conf.unset(PYTHON_BATCH_SETTING)
        assert (
            max(map_records(blocks, get_batch_bytes, "bytes bigint").collect()).bytes
            < 13 * 2**20
        )


@pytest.mark.parametrize("split", ["train", "val", "test"])
def test_candidates_are_scored_only_on_rows_of_requested_split(
    blocks, monkeypatch, split
):
    candidates = materialize(forecasting.fit_candidates(blocks, [Experiment(TASK).fit]))
    row_counts = []

    def map_records_spy(pairs, *args):
        row_counts.append(
            pairs.where("series_id = 1")
            .selectExpr("max(size(`values`) div size(means))")
            .first()[0]
        )
        return map_records(pairs, *args)

    monkeypatch.setattr(forecasting, "map_records", map_records_spy)
    errors = forecasting.evaluate_split(blocks, candidates, split).toArrow()
    assert row_counts == [{"train": 105, "val": 12 + 15, "test": 12 + 30}[split]]
    monkeypatch.setattr(forecasting, "_cut_to_split", lambda pairs, split: pairs)
    assert_same_rows(errors, forecasting.evaluate_split(blocks, candidates, split))
