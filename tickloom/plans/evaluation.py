"""Evaluation and archiving of forecasts produced by external models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.columns import to_agg_columns
from tickloom.operators.joins import join_skew_aware
from tickloom.operators.metrics import (
    PRIMARY_METRICS,
    collect_horizons,
    error_metrics,
    error_quantiles,
    mark_best,
    step_correlation,
)
from tickloom.operators.scaling import (
    inverse_standardize_expr,
    unpivot_channel_statistics,
)
from tickloom.plans.series import Series
from tickloom.sources.inputs import CHANNELS, read_input
from tickloom.sources.runs import RunStore

SPLIT_KEY = ("run_id", "series_id", "split")


def archive_forecasts(points: DataFrame, store: RunStore) -> None:
    """Save each run's forecast points and primary metrics to its folder, overwriting only the runs in `points`."""
    attempt = store.new_attempt()
    metrics = error_metrics(attempt.save("points", points), ["run_id"]).select(
        "run_id", *PRIMARY_METRICS
    )
    attempt.finish(attempt.save("metrics", metrics))


def forecast_results_archive(
    spark: SparkSession, data_dir: str, runs: str | None = None
) -> DataFrame:
    """Archive the external forecasts by run, and read them back with each forecast's full horizon in one row."""
    points = read_input(spark, data_dir, "forecast_points")
    store = RunStore.at(spark, runs)
    archive_forecasts(points, store)
    return collect_horizons(
        store.load("points", points.schema), [*SPLIT_KEY, "origin", "channel"]
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, MAPE, MSPE and RSE per run, series and split."""
    return error_metrics(
        read_input(spark, data_dir, "forecast_points"), SPLIT_KEY
    ).drop("baseline_mse")


def forecast_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate predictions with actuals at each horizon step, using both the project's default formula and Pearson's."""
    return step_correlation(
        read_input(spark, data_dir, "forecast_points"), [*SPLIT_KEY, "step"]
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the absolute error per run, split and step."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return error_quantiles(
        read_input(spark, data_dir, "forecast_points"),
        ["run_id", "split", "step"],
        quantiles,
    )


def select_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the lowest validation MSE for each series, along with its test MSE."""
    mse = "avg(power(pred - actual, 2))"
    mse_exprs = {
        "val_mse": f"{mse} FILTER (WHERE split = 'val')",
        "test_mse": f"{mse} FILTER (WHERE split = 'test')",
    }
    candidates = (
        read_input(spark, data_dir, "forecast_points")
        .groupBy("series_id", "run_id")
        .agg(*to_agg_columns(mse_exprs))
        .filter("val_mse IS NOT NULL")
        .selectExpr("*", "int(count(*) OVER (PARTITION BY series_id)) AS candidates")
    )
    best_runs = mark_best(candidates, ["series_id"], "val_mse", "run_id").filter(
        "chosen"
    )
    return best_runs.select("series_id", "run_id", "candidates", *mse_exprs)


def inverse_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert standardized predictions and actuals back to original units, using each series' train statistics."""
    first_readings = (
        Series.read(spark, data_dir).numbered(CHANNELS).filter("row_no = 0")
    )
    train_stats = unpivot_channel_statistics(first_readings, CHANNELS)
    points = read_input(spark, data_dir, "forecast_points")
    return join_skew_aware(
        points, train_stats, ["series_id", "channel"], spread_by=["origin"]
    ).selectExpr(
        *SPLIT_KEY,
        "origin",
        "step",
        "channel",
        f"{inverse_standardize_expr('pred')} AS pred_value",
        f"{inverse_standardize_expr('actual')} AS actual_value",
    )
