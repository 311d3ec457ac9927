"""Forecast evaluation metrics over points (rows with `pred` and `actual`). Points where either is null are skipped."""

from collections.abc import Mapping, Sequence
from math import isnan

from pyspark.sql import DataFrame

from tickloom.functions.text import quote_identifiers, quoted
from tickloom.operators.columns import to_agg_columns, with_formulas
from tickloom.operators.joins import join_group_summary

IS_SCORED = "pred IS NOT NULL AND actual IS NOT NULL"
MEAN_ERROR_EXPRS = {
    "mae": "avg(abs(error))",
    "mse": "avg(error * error)",
    "rmse": "sqrt(avg(error * error))",
}
PRIMARY_METRICS = ("mae", "mse", "rmse", "mape", "mspe")
# Errors within this relative tolerance of the minimum count as ties.
TIE_TOLERANCE = 1e-9
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def error_metrics(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `points` and `skipped` counts, the `PRIMARY_METRICS`, `rse` and `baseline_mse` for each group.

    `mape` and `mspe` are null if any actual is zero. `rse` is the RMSE divided by the standard deviation of the actuals.
    `baseline_mse` is the MSE of always predicting `train_mean`, or 0 (the mean in scaled units) if that column is absent.
    If a `last_input` column is present, `last_input_mse` gives the MSE of the naive forecast that repeats it.
    """
    baseline_error = (
        "(actual - train_mean)" if "train_mean" in points.columns else "actual"
    )
    errors_df = with_formulas(
        points, {"error": "pred - actual", "actual": "if(pred IS NULL, NULL, actual)"}
    )
    relative_error = "try_divide(error, actual)"
    metric_exprs = {
        "points": "count(error)",
        "skipped": "count(*) - count(error)",
        **MEAN_ERROR_EXPRS,
        "mape": f"if(any(actual = 0), NULL, avg(abs({relative_error})))",
        "mspe": f"if(any(actual = 0), NULL, avg({relative_error} * {relative_error}))",
        "rse": "if(min(actual) < max(actual), try_divide(sqrt(avg(error * error)), stddev_pop(actual)), NULL)",
        "baseline_mse": f"avg({baseline_error} * {baseline_error})",
    }
    if "last_input" in points.columns:
        metric_exprs["last_input_mse"] = (
            "avg((actual - last_input) * (actual - last_input))"
        )
    return errors_df.groupBy(*map(quoted, keys)).agg(*to_agg_columns(metric_exprs))


def step_correlation(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the correlation of predictions and actuals across origins, averaged over each group's `channels`.

    With a and b the mean-centred values, `corr_default` is sum(a*b) / sqrt(sum(a*a*b*b)) and can exceed 1;
    `corr_pearson` is the Pearson coefficient. The group mean is null if any channel's correlation is undefined.
    """
    channel_keys = [*keys, "channel"]
    scored_df = points.filter(IS_SCORED)
    has_variance = "min(actual) < max(actual) AND min(pred) < max(pred)"
    mean_exprs = {
        "actual_mean": f"if({has_variance}, avg(actual), NULL)",
        "pred_mean": "avg(pred)",
        "_rows": "count(*)",
    }
    means_df = scored_df.groupBy(*channel_keys).agg(*to_agg_columns(mean_exprs))
    centred_df = join_group_summary(
        scored_df, means_df, channel_keys, spread_by=["origin"]
    ).selectExpr(*channel_keys, "actual - actual_mean AS a", "pred - pred_mean AS b")
    corr_exprs = {
        "corr_default": "try_divide(sum(a * b), sqrt(sum(a * a * b * b)))",
        "corr_pearson": "try_divide(sum(a * b), sqrt(sum(a * a) * sum(b * b)))",
    }
    avg_exprs = {
        name: f"if(count({name}) = count(*), avg({name}), NULL)" for name in corr_exprs
    }
    channel_corr_df = centred_df.groupBy(*channel_keys).agg(*to_agg_columns(corr_exprs))
    return channel_corr_df.groupBy(*keys).agg(
        *to_agg_columns({"channels": "int(count(*))"} | avg_exprs)
    )


def error_quantiles(
    points: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `points` count and named absolute error quantiles, approximated with mergeable sketches."""
    probabilities = ", ".join(f"{probability!r}D" for probability in quantiles.values())
    percentile_expr = f"percentile_approx(abs(pred - actual), array({probabilities}), {QUANTILE_ACCURACY})"
    agg_exprs = {"points": "count(*)"} | {
        name: f"{percentile_expr}[{i}]" for i, name in enumerate(quantiles)
    }
    return points.filter(IS_SCORED).groupBy(*keys).agg(*to_agg_columns(agg_exprs))


def mark_best(
    candidates: DataFrame, keys: Sequence[str], error_col: str, name_col: str
) -> DataFrame:
    """Add a `chosen` flag that marks the candidate with the lowest error in each group.

    Ties are broken by the greatest `name_col`. If every error in a group is null, all its candidates tie.
    """
    over_clause = f"OVER (PARTITION BY {quote_identifiers(keys)})"
    is_tied = (
        f"_lowest IS NULL OR {quoted(error_col)} <= _lowest * {1 + TIE_TOLERANCE!r}D"
    )
    min_error_df = candidates.selectExpr(
        "*", f"min({quoted(error_col)}) {over_clause} AS _lowest"
    )
    best_name = f"max(if({is_tied}, {quoted(name_col)}, NULL)) {over_clause}"
    return min_error_df.selectExpr(
        "* EXCEPT (_lowest)", f"{quoted(name_col)} = {best_name} AS chosen"
    )


def select_best_candidate(errors: Mapping[float, float]) -> float:
    """Return the name of the candidate that `mark_best` would choose in one group. NaN represents a missing error."""
    valid_errors = {name: error for name, error in errors.items() if not isnan(error)}
    tied = [
        name
        for name, error in valid_errors.items()
        if error <= min(valid_errors.values()) * (1 + TIE_TOLERANCE)
    ]
    return max(tied or errors)


def explode_horizons(horizons: DataFrame) -> DataFrame:
    """Explode the `preds` and `actuals` arrays into one point per 1-based `step`."""
    exploded_df = horizons.selectExpr("*", "posexplode(preds) AS (_place, pred)")
    return exploded_df.selectExpr(
        "* EXCEPT (preds, actuals, _place)",
        "_place + 1 AS step",
        "actuals[_place] AS actual",
    )


def collect_horizons(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect points into one row per forecast, with `horizon` (the steps), `preds` and `actuals` arrays in step order."""
    grouped_df = points.groupBy(*keys).agg(
        *to_agg_columns(
            {"steps": "sort_array(collect_list(struct(step, pred, actual)))"}
        )
    )
    return grouped_df.selectExpr(
        *keys, "steps.step AS horizon", "steps.pred AS preds", "steps.actual AS actuals"
    )
