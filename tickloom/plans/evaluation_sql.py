"""DuckDB SQL reference queries for the deterministic results of `tickloom.plans.evaluation`."""

from tickloom.plans.series_sql import TRAIN_STATISTICS
from tickloom.sources.inputs import CHANNELS

SCORED_POINTS = "(SELECT *, pred - actual AS e FROM forecast_points WHERE pred IS NOT NULL AND actual IS NOT NULL)"

FORECAST_RESULTS_ARCHIVE = """
SELECT run_id, series_id, split, origin, channel,
       list(step ORDER BY step) AS horizon, list(pred ORDER BY step) AS preds, list(actual ORDER BY step) AS actuals
FROM forecast_points GROUP BY ALL
"""

FORECAST_ERROR_METRICS = """
SELECT run_id, series_id, split, count(e) AS points, count(*) - count(e) AS skipped,
       avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
       if(bool_or(truth = 0), NULL, avg(abs(e / nullif(truth, 0)))) AS mape,
       if(bool_or(truth = 0), NULL, avg(pow(e / nullif(truth, 0), 2))) AS mspe,
       if(count(DISTINCT truth) > 1, rmse / stddev_pop(truth), NULL) AS rse
FROM (SELECT *, pred - actual AS e, if(pred IS NULL, NULL, actual) AS truth FROM forecast_points)
GROUP BY run_id, series_id, split
"""

FORECAST_CORRELATION = f"""
WITH centred AS (
    SELECT *, actual - avg(actual) OVER origins AS a, pred - avg(pred) OVER origins AS b
    FROM {SCORED_POINTS} WINDOW origins AS (PARTITION BY run_id, series_id, split, step, channel)
), scores AS (
    SELECT run_id, series_id, split, step, count(DISTINCT actual) > 1 AND count(DISTINCT pred) > 1 AS varies,
           if(varies, sum(a * b) / nullif(sqrt(sum(a * a * b * b)), 0), NULL) AS house,
           if(varies, corr(actual, pred), NULL) AS pearson
    FROM centred GROUP BY run_id, series_id, split, step, channel
)
SELECT run_id, series_id, split, step, count(*)::INT AS channels,
       if(count(house) = count(*), avg(house), NULL) AS corr_default,
       if(count(pearson) = count(*), avg(pearson), NULL) AS corr_pearson
FROM scores GROUP BY ALL
"""

SELECT_BEST_RUN = f"""
WITH runs AS (
    SELECT series_id, run_id, (count(*) OVER (PARTITION BY series_id))::INT AS candidates,
           avg(e * e) FILTER (split = 'val') AS val_mse, avg(e * e) FILTER (split = 'test') AS test_mse
    FROM {SCORED_POINTS} GROUP BY series_id, run_id HAVING val_mse IS NOT NULL
), tied AS (SELECT * FROM runs QUALIFY val_mse <= (1 + 1e-9) * min(val_mse) OVER (PARTITION BY series_id))
SELECT * FROM tied QUALIFY run_id = max(run_id) OVER (PARTITION BY series_id)
"""

INVERSE_STANDARDIZE = f"""
WITH scaling AS (
    SELECT series_id, unnest({list(CHANNELS)}) AS channel,
           unnest([{", ".join(f"{name}_mean" for name in CHANNELS)}]) AS mean,
           unnest([{", ".join(f"{name}_deviation" for name in CHANNELS)}]) AS deviation
    FROM {TRAIN_STATISTICS}
)
SELECT run_id, series_id, split, origin, step, channel,
       pred * deviation + mean AS pred_value, actual * deviation + mean AS actual_value
FROM forecast_points LEFT JOIN scaling USING (series_id, channel)
"""
