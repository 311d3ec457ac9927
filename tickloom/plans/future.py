"""Forecast beyond the end of each series using models saved by earlier runs.

Forecasts are saved as a separate run, `future_<model_run_id>`, so a rerun overwrites them without affecting the models.
That run's `skipped` output lists the channels with no forecast and the reason for each.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.periods import Frequencies
from tickloom.functions.text import literal, format_literals, quote_identifiers, quoted
from tickloom.operators.columns import to_agg_columns
from tickloom.operators.forecasting import CHANNEL_KEY, MODEL_COLUMNS, predict_future
from tickloom.plans.experiments import (
    Experiment,
    build_experiment_blocks,
    fit_and_select_best,
)
from tickloom.plans.forecasts import (
    TARGET_TASK,
    fit_ridge,
    load_models,
    build_ridge_blocks,
    get_ridge_run_id,
    save_models,
)
from tickloom.plans.series import Mode, Series, Task
from tickloom.sources.runs import RunStore
from tickloom.workspace import materialize

log = logging.getLogger(__name__)

ORIGIN_COLUMNS = "origin timestamp_ntz, freq string"


def forecast_future(
    spark: SparkSession,
    data_dir: str,
    task: Task = TARGET_TASK,
    runs: str | None = None,
) -> DataFrame:
    """Forecast the target in original units using the ridge models in `runs`, fitting them first if missing."""
    series = Series.of_task(spark, data_dir, task)
    store = RunStore.at(spark, runs)
    models = load_models(store, task)
    if models.isEmpty():
        models = save_models(
            store, task, fit_ridge(build_ridge_blocks(series, task), task)
        )
    tails_df = _get_series_tails(series, [task.target], task.seq_len)
    rows_expr = f"zip_with(times, rows, (ts, row) -> {series.frequencies.fields_or_none('ts')} || row)"
    return _forecast_and_save(
        series,
        _flatten_tails_by_channel(tails_df, {task.target: rows_expr}),
        models,
        store,
        get_ridge_run_id(task),
    ).drop("channel")


def experiment_future(
    spark: SparkSession, data_dir: str, task: Task = Task(), runs: str | None = None
) -> DataFrame:
    """Forecast every output channel using an experiment's models in `runs`, fitting them first if missing."""
    series = Series.of_task(spark, data_dir, task)
    store = RunStore.at(spark, runs)
    fit_spec = Experiment(task).fit
    models = store.load("models", MODEL_COLUMNS, fit_spec.run_id)
    if models.isEmpty():
        attempt = store.new_attempt(fit_spec.run_id)
        models = fit_and_select_best(
            build_experiment_blocks(series, [task]), [fit_spec], attempt
        )
        attempt.finish([fit_spec.run_id])
    tails_df = _get_series_tails(series, task.inputs, task.seq_len)
    if task.mode == Mode.ALL_TO_TARGET:
        rows_expr_by_channel = {task.target: "rows"}
    else:
        rows_expr_by_channel = {
            channel: f"transform(rows, row -> array(row[{index}]))"
            for index, channel in enumerate(task.inputs)
        }
    return _forecast_and_save(
        series,
        _flatten_tails_by_channel(tails_df, rows_expr_by_channel),
        models,
        store,
        fit_spec.run_id,
    )


def save_future_forecasts(
    tails_df: DataFrame,
    horizons_df: DataFrame,
    models: DataFrame,
    frequencies: Frequencies,
    store: RunStore,
    model_run_id: str,
    id_column: str = "series_id",
) -> DataFrame:
    """Save the forecasts, one row per step, and a skip reason for each channel in `tails_df` that has no forecast.

    If `tails_df` has a `fault` column, its non-null values override the derived skip reason.
    """
    run_id = f"future_{model_run_id}"
    attempt = store.new_attempt(run_id)
    key_exprs = [f"{literal(run_id)} AS run_id", id_column, "channel"]
    forecasts_df = horizons_df.selectExpr(
        "*", "explode(sequence(1, size(preds))) AS step"
    ).selectExpr(
        *key_exprs,
        "step",
        "origin",
        f"{frequencies.later('origin', 'step')} AS ts",
        "scaled_preds[step - 1] AS scaled_pred",
        "preds[step - 1] AS pred",
    )
    saved_df = attempt.save("forecasts", forecasts_df)

    skip_reason = """CASE
        WHEN freq IS NULL THEN 'no supported frequency'
        WHEN has_model THEN 'incomplete last window'
        ELSE 'no model' END"""
    if "fault" in tails_df.columns:
        skip_reason = f"coalesce(fault, {skip_reason})"
    skipped_df = (
        tails_df.join(saved_df.filter("step = 1"), [id_column, "channel"], "left_anti")
        .join(
            models.selectExpr(*CHANNEL_KEY, "true AS has_model"),
            list(CHANNEL_KEY),
            "left",
        )
        .selectExpr(*key_exprs, f"{skip_reason} AS reason")
    )
    attempt.save("skipped", skipped_df)
    attempt.finish([run_id])
    log.info(
        "The forecasts, and the channels that got none, are in run %s of %s.",
        run_id,
        store.folder,
    )
    return saved_df.drop("run_id")


def _forecast_and_save(
    series: Series,
    tails_df: DataFrame,
    models: DataFrame,
    store: RunStore,
    model_run_id: str,
) -> DataFrame:
    horizons_df = predict_future(
        tails_df.filter("freq IS NOT NULL"), models, ORIGIN_COLUMNS
    )
    return save_future_forecasts(
        tails_df, horizons_df, models, series.frequencies, store, model_run_id
    )


def _get_series_tails(series: Series, channels: list[str], length: int) -> DataFrame:
    """Return each series' last `length` readings as `times` and unscaled `rows`, with `origin` and `freq` if known."""
    readings_df = series.readings.select("series_id", "ts", *map(quoted, channels))
    sorted_readings_expr = f"sort_array(collect_list(struct(ts, array({quote_identifiers(channels)}) AS row)))"
    supported_freq_df = series.catalog.filter(
        f"freq IN ({format_literals(series.frequencies.with_fields())})"
    )
    return materialize(
        replace(series, readings=readings_df)
        .latest(length)
        .groupBy("series_id")
        .agg(*to_agg_columns({"readings": sorted_readings_expr, "origin": "max(ts)"}))
        .join(supported_freq_df, "series_id", "left")
        .selectExpr(
            "series_id",
            "origin",
            "freq",
            "readings.ts AS times",
            "readings.row AS rows",
        )
    )


def _flatten_tails_by_channel(
    tails_df: DataFrame, rows_expr_by_channel: dict[str, str]
) -> DataFrame:
    """Explode each series tail into one row per channel, with the flattened `values` array its model expects."""
    channel_structs = ", ".join(
        f"struct({literal(channel)} AS channel, flatten({rows_expr}) AS `values`)"
        for channel, rows_expr in rows_expr_by_channel.items()
    )
    return tails_df.selectExpr(
        "series_id", "origin", "freq", f"inline(array({channel_structs}))"
    )
