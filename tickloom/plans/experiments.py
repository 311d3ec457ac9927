"""End-to-end forecasting experiments: fit on train, select on validation, evaluate on test and save the results."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.text import literal
from tickloom.operators.columns import to_agg_columns
from tickloom.operators.forecasting import (
    NO_MARKS,
    FitSpec,
    channel_blocks,
    fit_best,
    model_blocks,
    predict_split,
    evaluate_split,
)
from tickloom.operators.metrics import PRIMARY_METRICS, explode_horizons, error_metrics
from tickloom.operators.splits import RatioSplit, SplitRule
from tickloom.plans.market import Market
from tickloom.plans.series import Mode, Series, Task
from tickloom.sources.runs import Attempt, RunStore
from tickloom.workspace import materialize

PENALTIES = (10.0, 100.0, 1000.0)

# Input and horizon lengths of the standard long-horizon benchmark: one day to one month of hourly rows.
BENCHMARK_TASKS = (
    *(
        Task(Mode.ALL_TO_ALL, *lengths)
        for lengths in ((48, 24), (96, 48), (168, 168), (168, 336), (336, 720))
    ),
    *(Task(Mode.TARGET_ONLY, 720, pred_len) for pred_len in (24, 48, 168, 336, 720)),
)

STOCK_CHANNELS = ("ret", "adj_volume", "traded_value", "cap", "adj_close")
STOCK_TASK = Task(Mode.ALL_TO_TARGET, target="adj_close", channels=STOCK_CHANNELS)

_GRID_METRICS = ("baseline_mse", "mae", "mse")


@dataclass(frozen=True)
class Experiment:
    """Configuration for one run of a task.

    Each channel is predicted from its own history; in mode MS the other channels are covariates for the target. If
    `freq` is set, the model inputs also include that frequency's time features.
    """

    task: Task
    prefix: str = ""
    penalties: Sequence[float] = PENALTIES
    freq: str | None = None

    @property
    def fit(self) -> FitSpec:
        task = self.task
        family = get_model_family(self.task.mode, time_features=bool(self.freq))
        run_id = f"{self.prefix}{family}_{task.name}" + (
            f"_{self.freq}" if self.freq else ""
        )
        return FitSpec(
            run_id, family, task.seq_len, task.pred_len, self.penalties, task.outputs
        )


def get_model_family(mode: Mode, time_features: bool) -> str:
    return "ridge" if mode == Mode.ALL_TO_TARGET or time_features else "stationary"


def build_experiment_blocks(series: Series, tasks: Sequence[Task]) -> DataFrame:
    """Build and materialize blocks shared by all `tasks`.

    Either all tasks must use mode MS with the same inputs, or none may use mode MS.
    """
    channels = list(dict.fromkeys(name for task in tasks for name in task.inputs))
    window_sizes = [task.window for task in tasks]
    numbered_df = series.numbered(channels).filter(
        f"least(train_end, row_count) >= {min(window_sizes)}"
    )
    build_blocks = (
        model_blocks if tasks[0].mode == Mode.ALL_TO_TARGET else channel_blocks
    )
    time_features_expr = (
        series.frequencies.fields("ts") if series.common_frequency else NO_MARKS
    )
    return materialize(
        build_blocks(numbered_df, channels, max(window_sizes), time_features_expr)
    )


def fit_and_select_best(
    blocks: DataFrame, fit_specs: Sequence[FitSpec], attempt: Attempt
) -> DataFrame:
    """Fit all candidate models, and save the best one per channel with its scaling statistics."""
    return attempt.save("models", fit_best(blocks, fit_specs))


def save_predictions_and_metrics(predictions: DataFrame, attempt: Attempt) -> DataFrame:
    """Save test predictions with their actuals, then compute per-series metrics from the saved copy and save those."""
    metrics = error_metrics(
        explode_horizons(attempt.save("predictions", predictions)),
        ["run_id", "series_id"],
    )
    output_columns = [
        "run_id",
        "series_id",
        "points AS test_points",
        "baseline_mse",
        *PRIMARY_METRICS,
        "last_input_mse",
    ]
    return attempt.save("metrics", metrics.selectExpr(*output_columns))


def run_experiment(
    series: Series, task: Task, store: RunStore, original_units: bool = False
) -> DataFrame:
    """Run one task on series from a data directory or any table, and return per-series test metrics.

    The run stores `models` with their scaling statistics, `predictions` with actuals, `metrics`, and the catalog as
    `series`. Predictions and errors are in standardized units unless `original_units` is set.
    """
    fit_spec = Experiment(task, freq=series.common_frequency).fit
    attempt = store.new_attempt(fit_spec.run_id)
    attempt.save(
        "series",
        series.catalog.selectExpr(f"{literal(fit_spec.run_id)} AS run_id", "*"),
    )
    blocks = build_experiment_blocks(series, [task])
    models = fit_and_select_best(blocks, [fit_spec], attempt)
    metrics = save_predictions_and_metrics(
        predict_split(blocks, models, "test", original_units), attempt
    )
    attempt.finish([fit_spec.run_id])
    return metrics.drop("run_id")


def run_table_experiment(
    df: DataFrame,
    key_column: str,
    time_column: str,
    task: Task,
    freq: str,
    store: RunStore,
    rule: SplitRule = RatioSplit(),
    original_units: bool = False,
) -> DataFrame:
    """Call `run_experiment` on a table with custom column names (see `Series.of_table`), returning metrics by `series_key`."""
    series = Series.of_table(df, key_column, time_column, task, freq, rule)
    metrics = run_experiment(series, task, store, original_units)
    return series.catalog.join(metrics, "series_id").drop("series_id", "freq")


def forecast_experiment(
    spark: SparkSession,
    data_dir: str,
    task: Task = Task(),
    rule: SplitRule = RatioSplit(),
    runs: str | None = None,
    original_units: bool = False,
) -> DataFrame:
    """Run one task on all series, saving models, predictions and metrics. Returns per-series test metrics.

    Predictions and errors are in standardized units unless `original_units` is set.
    """
    series = Series.of_task(spark, data_dir, task, rule)
    return run_experiment(series, task, RunStore.at(spark, runs), original_units).drop(
        "last_input_mse"
    )


def stock_panel_forecast_experiment(
    spark: SparkSession, data_dir: str, task: Task = STOCK_TASK, runs: str | None = None
) -> DataFrame:
    """Forecast each stock's adjusted close 24 sessions ahead, reporting errors in price units with two naive baselines."""
    panel = Market.read(spark, data_dir).panel()
    store = RunStore.at(spark, runs)
    return run_table_experiment(
        panel, "symbol", "trade_date", task, "b", store, original_units=True
    ).selectExpr(
        "series_key AS symbol",
        f"test_points div {task.pred_len} AS test_cases",
        "baseline_mse",
        "last_input_mse AS last_close_mse",
        "mae",
        "mse",
    )


def experiment_grid(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[Task] = BENCHMARK_TASKS,
    repeats: int = 1,
    rule: SplitRule = RatioSplit(),
    runs: str | None = None,
) -> DataFrame:
    """Run multiple tasks, each under its own `grid_...` run ID, and compare their test metrics per series.

    Tasks that can share blocks are batched into the same scans, which is much cheaper than running them separately.
    The models are deterministic, so each task is fitted once and `repeats` is only recorded in its saved metrics.
    """
    if repeats < 1:
        raise ValueError("Every task must run at least once.")
    if len({(task.mode, task.seq_len, task.pred_len) for task in tasks}) < len(tasks):
        raise ValueError(
            "Two tasks have the same mode and lengths, so their results could not be told apart."
        )
    channels = list(dict.fromkeys(name for task in tasks for name in task.inputs))
    frequencies = [name for task in tasks for name in task.frequencies]
    combined_task = replace(
        tasks[0], mode=Mode.ALL_TO_ALL, channels=channels, frequencies=frequencies
    )
    series = Series.of_task(spark, data_dir, combined_task, rule)
    store = RunStore.at(spark, runs)
    batches: dict[tuple[str, ...], list[Experiment]] = {}
    for task in tasks:
        batch_key = tuple(task.inputs) if task.mode == Mode.ALL_TO_TARGET else ()
        batches.setdefault(batch_key, []).append(Experiment(task, "grid_"))
    batch_metrics = [
        _run_experiment_batch(series, batch, repeats, store)
        for batch in batches.values()
    ]
    metrics = reduce(lambda left, right: left.unionByName(right), batch_metrics)
    return metrics.select(
        "mode", "seq_len", "pred_len", "series_id", "test_points", *_GRID_METRICS
    )


def _run_experiment_batch(
    series: Series, experiments: Sequence[Experiment], repeats: int, store: RunStore
) -> DataFrame:
    tasks_by_run_id = {
        experiment.fit.run_id: experiment.task for experiment in experiments
    }
    blocks = build_experiment_blocks(series, list(tasks_by_run_id.values()))
    attempt = store.new_attempt()
    models = fit_and_select_best(
        blocks, [experiment.fit for experiment in experiments], attempt
    )
    weighted_means = {
        name: f"sum({name} * points) / sum(points)" for name in _GRID_METRICS
    }
    when_clauses = " ".join(
        f"WHEN {literal(run_id)} THEN ('{task.mode}' AS mode, {task.seq_len} AS seq_len, {task.pred_len} AS pred_len)"
        for run_id, task in tasks_by_run_id.items()
    )
    metrics = (
        evaluate_split(blocks, models, "test")
        .groupBy("run_id", "series_id")
        .agg(
            *to_agg_columns(
                {
                    "test_points": "sum(points)",
                    **weighted_means,
                    "task": f"CASE run_id {when_clauses} END",
                }
            )
        )
        .selectExpr("* EXCEPT (task)", "task.*", f"{repeats} AS repeats")
    )
    saved_metrics = attempt.save("metrics", metrics)
    attempt.finish(list(tasks_by_run_id))
    return saved_metrics
