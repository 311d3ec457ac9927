"""Per-series ridge regression forecaster on lag and time features: training, penalty tuning and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.forecasting import (
    MODEL_COLUMNS,
    FitSpec,
    select_best_models,
    fit_candidates,
    model_blocks,
    predict_split,
    validate_candidates,
)
from tickloom.operators.metrics import explode_horizons
from tickloom.plans.series import Mode, Series, Task
from tickloom.sources.runs import RunStore
from tickloom.workspace import materialize

TARGET_TASK = Task(Mode.TARGET_ONLY)
DEFAULT_PENALTY = 10.0


def get_ridge_run_id(task: Task) -> str:
    return f"ridge_{task.name}"


def build_ridge_blocks(series: Series, task: Task) -> DataFrame:
    """Build blocks whose rows hold time features followed by the target, or only the target for unknown frequencies."""
    numbered_df = (
        series.with_frequency()
        .numbered([task.target])
        .filter(f"row_count >= {task.window}")
    )
    return model_blocks(
        numbered_df, [task.target], task.window, series.frequencies.fields_or_none("ts")
    )


def fit_ridge(
    blocks_df: DataFrame, task: Task, penalties: Sequence[float] = (DEFAULT_PENALTY,)
) -> DataFrame:
    return fit_candidates(
        blocks_df,
        [
            FitSpec(
                get_ridge_run_id(task), "ridge", task.seq_len, task.pred_len, penalties
            )
        ],
    )


def save_models(store: RunStore, task: Task, models: DataFrame) -> DataFrame:
    """Overwrite the task's models in the run store and return them as read back from it."""
    attempt = store.new_attempt(get_ridge_run_id(task))
    attempt.save("models", models)
    attempt.finish([get_ridge_run_id(task)])
    return load_models(store, task)


def load_models(store: RunStore, task: Task) -> DataFrame:
    return store.load("models", MODEL_COLUMNS, get_ridge_run_id(task))


def fit_forecaster(
    spark: SparkSession,
    data_dir: str,
    task: Task = TARGET_TASK,
    penalty: float = DEFAULT_PENALTY,
    runs: str | None = None,
) -> DataFrame:
    """Fit and save each series' model and scaling parameters, and return the intercept and weights per forecast step."""
    models = fit_ridge(
        build_ridge_blocks(Series.of_task(spark, data_dir, task), task), task, [penalty]
    )
    steps_df = save_models(RunStore.at(spark, runs), task, models).selectExpr(
        "*",
        "int(size(parameters) div pred_len) AS width",
        "explode(sequence(1, pred_len)) AS step",
    )
    return steps_df.selectExpr(
        "series_id",
        "step",
        "train_cases",
        "parameters[(step - 1) * width] AS intercept",
        "slice(parameters, (step - 1) * width + 2, width - 1) AS weights",
    )


def score_test_windows(
    spark: SparkSession,
    data_dir: str,
    task: Task = TARGET_TASK,
    models: DataFrame | None = None,
) -> DataFrame:
    """Return scaled predictions and actuals for each step of each test window. Fits new models if `models` is None."""
    blocks_df = materialize(
        build_ridge_blocks(Series.of_task(spark, data_dir, task), task)
    )
    if models is None:
        models = save_models(RunStore.at(spark, None), task, fit_ridge(blocks_df, task))
    predictions_df = explode_horizons(
        predict_split(blocks_df, models, "test", with_times=True)
    )
    return predictions_df.selectExpr(
        "series_id", "origin", "step", "times[step - 1] AS ts", "pred", "actual"
    )


def select_ridge_penalty(
    spark: SparkSession,
    data_dir: str,
    task: Task = TARGET_TASK,
    penalties: Sequence[float] = (0.1, 1.0, 10.0, 100.0, 1000.0),
    runs: str | None = None,
) -> DataFrame:
    """Fit all penalties in one pass over the training rows, compare validation MSE and save each series' best model."""
    blocks_df = materialize(
        build_ridge_blocks(Series.of_task(spark, data_dir, task), task)
    )
    candidates_df = materialize(fit_ridge(blocks_df, task, penalties))
    validation_df = materialize(
        validate_candidates(blocks_df, candidates_df).filter("val_cases > 0")
    )
    save_models(
        RunStore.at(spark, runs), task, select_best_models(candidates_df, validation_df)
    )
    decimal_penalty = f"element_at(map({', '.join(f'{penalty!r}D, {penalty!r}BD' for penalty in penalties)}), penalty)"
    return validation_df.selectExpr(
        "series_id", f"{decimal_penalty} AS penalty", "val_cases", "val_mse", "chosen"
    )
