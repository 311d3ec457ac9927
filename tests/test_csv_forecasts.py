"""Tests for experiments and forecasts on user-supplied CSV files and tables, against least squares on each full series."""

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pytest import approx

from tests import brute_force
from tests.awkward import make_seasonal_readings
from tests.support import create_df, collect_sorted, write_inputs
from tickloom import cli
from tickloom.operators.splits import FixedSplit
from tickloom.plans.csv_files import (
    FileTask,
    validate_files,
    csv_forecast_future,
    csv_multichannel_experiment,
    forecast_files,
    forecast_files_future,
)
from tickloom.plans.experiments import PENALTIES, stock_panel_forecast_experiment
from tickloom.plans.market import adjusted_panel
from tickloom.plans.series import Mode, Series, Task
from tickloom.sources.runs import RunStore

LAGS, STEPS = 24, 3


def readings(seed: int, num_rows: int, freq: str, *channels: str) -> pd.DataFrame:
    pdf = pd.DataFrame(
        make_seasonal_readings(
            seed, pd.date_range("2024-01-01", periods=num_rows, freq=freq)
        )
    ).set_index("ts")
    return (
        pdf.iloc[:, 1 : len(channels) + 1]
        .set_axis(channels, axis=1)
        .rename_axis("date")
    )


def to_csv_text(pdf: pd.DataFrame) -> str:
    return pdf.to_csv(date_format="%Y-%m-%d %H:%M:%S")


def forecasts(
    target: np.ndarray, covariates: np.ndarray | None, windows: np.ndarray
) -> np.ndarray:
    """Return reference ridge forecasts from lags and covariates. Without covariates, fit on zero-padded training rows."""
    scaled = brute_force.scale(target)

    def build_features(indices: np.ndarray) -> np.ndarray:
        lags = scaled[indices[:, :LAGS]]
        return (
            lags
            if covariates is None
            else np.hstack([lags, covariates[indices[:, LAGS - 1]]])
        )

    def predict(indices: np.ndarray, penalty: float) -> np.ndarray:
        if covariates is None:
            padded = np.pad(scaled[: int(len(scaled) * 0.7)], LAGS + STEPS - 1)
            lags, targets = np.split(
                sliding_window_view(padded, LAGS + STEPS), [LAGS], axis=1
            )
            return build_features(indices) @ np.linalg.solve(
                lags.T @ lags + penalty * np.eye(LAGS), lags.T @ targets
            )
        train = brute_force.window_indices(scaled, "train", LAGS, STEPS)
        intercepts, weights = brute_force.ridge(
            build_features(train), scaled[train[:, LAGS:]], penalty
        )
        return intercepts + build_features(indices) @ weights

    val = brute_force.window_indices(scaled, "val", LAGS, STEPS)
    best_penalty = min(
        PENALTIES,
        key=lambda penalty: np.mean(
            (predict(val, penalty) - scaled[val[:, LAGS:]]) ** 2
        ),
    )
    mean, std = brute_force.train_statistics(target)
    return predict(windows, best_penalty) * std + mean


def compute_test_errors(
    target: pd.Series, covariates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast errors and full window values for every test sample."""
    values = target.to_numpy()
    windows = brute_force.window_indices(values, "test", LAGS, STEPS)
    return (
        forecasts(values, covariates, windows) - values[windows[:, LAGS:]],
        values[windows],
    )


def horizon(
    pdf: pd.DataFrame, channel: str, covariates: np.ndarray | None = None
) -> list[tuple]:
    period = pdf.index[1] - pdf.index[0]
    last_window = np.arange(len(pdf))[None, -LAGS:]
    (values,) = forecasts(pdf[channel].to_numpy(), covariates, last_window)
    return [
        (channel, pdf.index[-1] + step * period, approx(value))
        for step, value in enumerate(values, 1)
    ]


def test_every_file_is_forecast_or_skipped_in_every_mode(spark, tmp_path):
    files = {
        1: readings(1, 300, "h", "b", "target", "a"),
        2: readings(2, 200, "h", "target"),
    }
    csv_texts = {file_id: to_csv_text(pdf) for file_id, pdf in files.items()} | {
        3: to_csv_text(files[2][:30])
    }
    csv_texts |= {4: "date,target", 5: "date"}
    lines = [
        (file_id, *line)
        for file_id, text in csv_texts.items()
        for line in enumerate(text.splitlines(), 1)
    ]
    expected = []
    for file_id, pdf in files.items():
        covariates = np.apply_along_axis(brute_force.scale, 0, pdf)[
            :, pdf.columns != "target"
        ]
        expected += [
            (file_id, "M", *row)
            for channel in sorted(pdf)
            for row in horizon(pdf, channel)
        ]
        expected += [
            (file_id, "MS", *row) for row in horizon(pdf, "target", covariates)
        ]
        expected += [(file_id, "S", *row) for row in horizon(pdf, "target")]
    data_dir = write_inputs(tmp_path, series_csv_lines=lines)
    tasks = [FileTask(mode, LAGS, STEPS) for mode in Mode]
    forecast_df = csv_forecast_future(spark, data_dir, tasks, f"{tmp_path}/out")
    assert (
        collect_sorted(forecast_df.select("file_id", "mode", "channel", "ts", "pred"))
        == expected
    )
    skipped_df = RunStore(spark, f"{tmp_path}/out/runs").load(
        "skipped", "file string, reason string"
    )
    reasons = [
        ("file_id=3", "no model"),
        ("file_id=4", "no good line"),
        ("file_id=5", "header lacks the target"),
    ]
    assert collect_sorted(skipped_df) == sorted(reasons * 3)


@pytest.fixture
def upload(spark, tmp_path):
    def write_and_validate(name: str, **files: pd.DataFrame):
        (tmp_path / name).mkdir()
        for file_name, pdf in files.items():
            (tmp_path / name / file_name).write_text(to_csv_text(pdf))
        return validate_files(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out", "power"
        ), RunStore(spark, f"{tmp_path}/runs")

    return write_and_validate


def test_saved_models_with_selected_channels_and_time_features_are_reused_for_later_upload(
    upload,
):
    pdf = readings(3, 300, "30min", "wind", "power", "noise")
    task = FileTask(
        Mode.ALL_TO_TARGET,
        LAGS,
        STEPS,
        channels=["wind", "absent"],
        freq="30min",
        time_features=True,
    )
    metrics_df = forecast_files(*upload("first", plant=pdf, renamed=pdf), task)
    assert collect_sorted(metrics_df.select("file", "channel", "test_cases")) == [
        ("plant", "power", 58),
        ("renamed", "power", 58),
    ]

    ts = pdf.index
    time_features = [
        ts.minute / 59,
        ts.hour / 23,
        ts.weekday / 6,
        (ts.day - 1) / 30,
        (ts.dayofyear - 1) / 365,
    ]
    covariates = np.column_stack(
        [
            np.column_stack(time_features) - 0.5,
            brute_force.scale(pdf["wind"].to_numpy()),
        ]
    )
    too_short_to_fit = upload(
        "second", plant=pdf[-LAGS:], renamed=pdf.rename(columns={"wind": "sun"})
    )
    forecast_df = forecast_files_future(*too_short_to_fit, task)
    assert collect_sorted(forecast_df.select("channel", "ts", "pred")) == horizon(
        pdf, "power", covariates
    )


def test_fixed_splits_use_file_frequency(upload):
    task = FileTask(Mode.ALL_TO_ALL, LAGS, STEPS, freq="12h", rule=FixedSplit(2, 1, 1))
    metrics_df = forecast_files(
        *upload("files", plant=readings(4, 300, "12h", "power", "wind")), task
    )
    assert collect_sorted(metrics_df.select("channel", "test_cases")) == [
        ("power", 58),
        ("wind", 58),
    ]


def test_every_channel_is_scored_against_raw_values(spark, tmp_path):
    pdf = readings(5, 300, "h", "target", "a") + 0.1
    pdf.loc[pdf.index[-5], "a"] = 0.0
    lines = [(7, *line) for line in enumerate(to_csv_text(pdf).splitlines(), 1)]
    ts = pdf.index
    expected = []
    for channel in sorted(pdf):
        errors, windows = compute_test_errors(
            pdf[channel], np.column_stack([ts.month, ts.day, ts.weekday, ts.hour])
        )
        mape = (
            None
            if channel == "a"
            else approx(np.abs(errors / windows[:, LAGS:]).mean())
        )
        expected.append(
            ("M", 7, channel, len(errors), approx(np.mean(errors**2)), mape)
        )
    task = FileTask(Mode.ALL_TO_ALL, LAGS, STEPS, time_features=True, scaled_time=False)
    metrics_df = csv_multichannel_experiment(
        spark, write_inputs(tmp_path, series_csv_lines=lines), [task]
    )
    assert (
        collect_sorted(
            metrics_df.select("mode", "file_id", "channel", "test_cases", "mse", "mape")
        )
        == expected
    )


@pytest.mark.parametrize("mode", ["MS", "S"])
def test_experiment_accepts_table_with_custom_column_names_and_frequency(
    spark, tmp_path, monkeypatch, mode
):
    pdf = readings(6, 300, "12h", "wind.speed", "power")
    pdf.reset_index().assign(plant="north").to_parquet(
        tmp_path / "plants.parquet", coerce_timestamps="us"
    )
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    table_args = "--key plant --time date --channels wind.speed --target power --freq 12h --original-units"
    path_args = f"--data {tmp_path}/plants.parquet --output {tmp_path}/runs"
    cli.main(
        f"experiment-table {path_args} {table_args} --mode {mode} --seq-len {LAGS} --pred-len {STEPS}".split()
    )

    ts = pdf.index
    covariates = (
        np.column_stack(
            [ts.hour / 23, ts.weekday / 6, (ts.day - 1) / 30, (ts.dayofyear - 1) / 365]
        )
        - 0.5
    )
    if mode == "MS":
        covariates = np.column_stack(
            [covariates, brute_force.scale(pdf["wind.speed"].to_numpy())]
        )
    errors, windows = compute_test_errors(pdf["power"], covariates)
    persistence_errors = windows[:, LAGS:] - windows[:, [LAGS - 1]]
    store = RunStore(spark, f"{tmp_path}/runs")
    assert collect_sorted(store.load("series", "series_key string")) == [("north",)]
    saved_metrics = collect_sorted(
        store.load("metrics", "mse double, last_input_mse double")
    )
    assert saved_metrics == [
        (approx(np.mean(errors**2)), approx(np.mean(persistence_errors**2)))
    ]


@pytest.mark.parametrize(
    ("channel", "freq", "complaint"),
    [
        ("y", "h", "no column y"),
        ("freq", "h", "be called"),
        ("x", "often", "multiple"),
        ("x", "b", "divides"),
    ],
)
def test_rejects_invalid_column_names_and_frequencies(spark, channel, freq, complaint):
    df = create_df(spark, [], "key string, day date, x double, freq double")
    with pytest.raises(ValueError, match=complaint):
        Series.of_table(
            df,
            "key",
            "day",
            Task(target=channel, channels=[channel]),
            freq,
            FixedSplit(),
        )


def test_every_stock_with_samples_is_scored_and_models_beat_train_mean_baseline(
    spark, sample_dir
):
    expected = []
    for symbol, rows in (
        adjusted_panel(spark, sample_dir)
        .toPandas()
        .sort_values("trade_date")
        .groupby("symbol")
    ):
        closes = rows["adj_close"].to_numpy()
        train, test = (
            brute_force.window_indices(brute_force.scale(closes), split)
            for split in ("train", "test")
        )
        if len(train) and len(test):
            baselines = (brute_force.train_statistics(closes)[0], closes[test[:, [95]]])
            baseline_mses = (
                approx(np.mean((closes[test[:, 96:]] - baseline) ** 2))
                for baseline in baselines
            )
            expected.append((symbol, len(test), *baseline_mses))
    metrics_df = stock_panel_forecast_experiment(spark, sample_dir)
    assert collect_sorted(metrics_df.drop("mae", "mse")) == expected
    assert (
        metrics_df.selectExpr("median(try_divide(mse, baseline_mse))").first()[0] < 0.9
    )
