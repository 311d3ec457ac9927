"""DuckDB SQL reference queries for `tickloom.plans.series`."""

from tickloom.sources.inputs import CHANNELS

ALL_CHANNELS = ", ".join(CHANNELS)
_IS_SUPPORTED_FREQ = (
    "freq IN ('y', 'q', 'm', 'w', 'd', 'b', 'h', '3h', 't', '15min', 's')"
)

NUMBERED_READINGS = """(
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no,
       count(*) OVER (PARTITION BY series_id) AS n,
       floor(n * 0.7::DOUBLE)::BIGINT AS train_end, n - floor(n * 0.2::DOUBLE)::BIGINT AS val_end
FROM (SELECT DISTINCT * FROM series_readings)
)"""

_CHANNEL_STATS_COLUMNS = ", ".join(
    f"avg({name}) AS {name}_mean, if(min({name}) = max({name}), 0, stddev_pop({name})) AS {name}_deviation"
    for name in CHANNELS
)
TRAIN_STATISTICS = f"(SELECT series_id, {_CHANNEL_STATS_COLUMNS} FROM {NUMBERED_READINGS} WHERE row_no < train_end GROUP BY series_id)"

_SCALED_READINGS = f"""(
SELECT series_id, ts, row_no, n, train_end, val_end, temperature AS raw,
       {", ".join(f"({name} - {name}_mean) / nullif({name}_deviation, 0) AS {name}" for name in CHANNELS)}
FROM {NUMBERED_READINGS} LEFT JOIN {TRAIN_STATISTICS} USING (series_id)
)"""

_SCALED_TIME_FEATURES_EXPR = """list_transform(
    CASE WHEN freq IN ('q', 'm') THEN [(month(ts) - 1) / 11]
         WHEN freq = 'w' THEN [(day(ts) - 1) / 30, (weekofyear(ts) - 1) / 52]
         ELSE [second(ts) / 59, minute(ts) / 59, hour(ts) / 23,
               (isodow(ts) - 1) / 6, (day(ts) - 1) / 30, (dayofyear(ts) - 1) / 365][
              CASE WHEN freq = 's' THEN 1 WHEN freq IN ('t', '15min') THEN 2 WHEN freq IN ('h', '3h') THEN 3
                   WHEN freq IN ('d', 'b') THEN 4 ELSE 7 END:]
    END, lambda fraction: fraction - 0.5)"""


def _explode_splits_sql(relation: str, test_end: str = "n") -> str:
    return f"""(
    SELECT *, row_no - split_start AS position
    FROM (
        SELECT *, unnest(['train', 'val', 'test']) AS split, unnest([train_end, val_end, {test_end}]) AS split_end,
               unnest([0, greatest(train_end - 96, 0), greatest(val_end - 96, 0)]) AS split_start
        FROM {relation}
    ) WHERE row_no >= split_start AND row_no < split_end)"""


def _collect_following_sql(expr: str, frame_start: int, frame_end: int) -> str:
    return f"list({expr}) OVER (onward ROWS BETWEEN {frame_start} FOLLOWING AND {frame_end} FOLLOWING)"


_COMPLETE_WINDOWS_CLAUSE = """
WINDOW onward AS (PARTITION BY series_id, split ORDER BY ts) QUALIFY lead(ts, 119) OVER onward IS NOT NULL
"""

SELECT_CHANNELS = """
SELECT series_id, ts, unnest(['S', 'M', 'MS']) AS mode,
       unnest([[temperature], chosen, chosen]) AS inputs, unnest([[temperature], chosen, [temperature]]) AS outputs
FROM (SELECT DISTINCT *, [load_3, load_1, load_5, temperature] AS chosen FROM series_readings)
"""

SPLIT_RATIO = f"SELECT series_id, ts, split, row_no, position FROM {_explode_splits_sql(NUMBERED_READINGS)}"

_FIXED_SPLIT_READINGS = f"""(
SELECT series_id, ts, row_no,
       CASE freq WHEN '15min' THEN 96 WHEN 'h' THEN 24 WHEN '3h' THEN 8 WHEN 'd' THEN 1 END AS daily,
       360 * daily AS train_end, 480 * daily AS val_end
FROM {NUMBERED_READINGS} JOIN series_catalog USING (series_id)
)"""
SPLIT_FIXED = f"SELECT series_id, ts, split, row_no, position FROM {_explode_splits_sql(_FIXED_SPLIT_READINGS, '600 * daily')}"

STANDARDIZE_CHANNELS = f"SELECT series_id, ts, {ALL_CHANNELS} FROM {_SCALED_READINGS}"

CALENDAR_FEATURES = """
SELECT series_id, ts, freq, [month(ts), day(ts), isodow(ts) - 1, hour(ts), minute(ts) // 15][:width]::INT[] AS features
FROM (
    SELECT DISTINCT series_id, ts, freq,
           CASE WHEN freq = 'y' THEN 0 WHEN freq IN ('m', 'w') THEN 1 WHEN freq IN ('d', 'b') THEN 3
                WHEN freq IN ('h', '3h') THEN 4 WHEN freq IN ('t', '15min') THEN 5 END AS width
    FROM series_readings JOIN series_catalog USING (series_id)
) WHERE width IS NOT NULL
"""

SCALED_TIME_FEATURES = f"""
SELECT DISTINCT series_id, ts, freq, {_SCALED_TIME_FEATURES_EXPR} AS features
FROM series_readings JOIN series_catalog USING (series_id) WHERE {_IS_SUPPORTED_FREQ}
"""

UNSUPPORTED_SERIES = f"""
SELECT r.series_id, freq,
       CASE WHEN c.series_id IS NULL THEN 'not in the catalog' WHEN freq IS NULL THEN 'no frequency'
            ELSE 'unsupported frequency' END AS reason,
       count(*) AS rows
FROM series_readings r LEFT JOIN series_catalog c ON r.series_id = c.series_id
WHERE NOT coalesce({_IS_SUPPORTED_FREQ}, false)
GROUP BY ALL
"""

HEAD_TAIL_ROWS = f"""
SELECT series_id, 'head' AS side, row_no::INT AS position, ts, {ALL_CHANNELS} FROM {NUMBERED_READINGS} WHERE row_no < 100
UNION ALL
SELECT series_id, 'tail', (row_no - greatest(n - 96, 0))::INT, ts, {ALL_CHANNELS} FROM {NUMBERED_READINGS} WHERE row_no >= n - 96
"""

SEQ2SEQ_WINDOWS = f"""
SELECT series_id, split, position AS sample_no, lead(ts, 95) OVER onward AS origin,
       {_collect_following_sql("temperature", 0, 95)} AS x, {_collect_following_sql("temperature", 48, 95)} || {_collect_following_sql("raw", 96, 119)} AS y
FROM {_explode_splits_sql(_SCALED_READINGS)} {_COMPLETE_WINDOWS_CLAUSE}
"""

DECODER_INPUT = f"""
SELECT series_id, position AS sample_no, lead(ts, 95) OVER onward AS origin,
       {_collect_following_sql(f"[{ALL_CHANNELS}]", 48, 95)} || repeat([repeat([0::DOUBLE], 7)], 24) AS decoder_rows,
       {_collect_following_sql("temperature", 96, 119)} AS truth
FROM {_explode_splits_sql(_SCALED_READINGS)} WHERE split = 'test' {_COMPLETE_WINDOWS_CLAUSE}
"""

FORECAST_DATASET_BUILD = f"""
SELECT series_id, split, position AS sample_no,
       ts AS start_ts, lead(ts, 95) OVER onward AS origin, lead(ts, 119) OVER onward AS end_ts,
       cells AS x_first, lead(cells, 48) OVER onward AS y_first, lead(cells, 119) OVER onward AS y_last,
       marks AS x_mark_first, lead(marks, 119) OVER onward AS y_mark_last,
       (sum(gaps) OVER (onward ROWS BETWEEN CURRENT ROW AND 95 FOLLOWING)
        + sum(gaps) OVER (onward ROWS BETWEEN 48 FOLLOWING AND 119 FOLLOWING))::INT AS null_cells
FROM (
    SELECT *, [{ALL_CHANNELS}] AS cells, len(cells) - list_count(cells) AS gaps, {_SCALED_TIME_FEATURES_EXPR} AS marks
    FROM {_explode_splits_sql(_SCALED_READINGS)} JOIN series_catalog USING (series_id) WHERE {_IS_SUPPORTED_FREQ}
) {_COMPLETE_WINDOWS_CLAUSE}
"""

FUTURE_FRAME = f"""
WITH RECURSIVE frame AS (
    SELECT series_id, (row_no + 1 - n)::INT AS step, ts, temperature AS scaled_temperature, freq
    FROM {_SCALED_READINGS} JOIN series_catalog USING (series_id)
    WHERE {_IS_SUPPORTED_FREQ} AND n >= 96 AND row_no >= n - 96
    UNION ALL
    SELECT series_id, step + 1, ts + CASE freq
        WHEN 's' THEN to_seconds(1) WHEN 't' THEN to_minutes(1) WHEN '15min' THEN to_minutes(15)
        WHEN 'h' THEN to_hours(1) WHEN '3h' THEN to_hours(3) WHEN 'd' THEN to_days(1)
        WHEN 'b' THEN to_days([1, 1, 1, 1, 3, 2, 1][isodow(ts)])
        WHEN 'w' THEN to_days([6, 5, 4, 3, 2, 1, 7][isodow(ts)])
        WHEN 'm' THEN to_days(last_day(ts::DATE + 1) - ts::DATE)
        WHEN 'q' THEN to_days(last_day(date_trunc('quarter', ts::DATE + 1) + to_months(2)) - ts::DATE)
        ELSE to_days(make_date(year(ts::DATE + 1), 12, 31) - ts::DATE) END, NULL, freq
    FROM frame WHERE step BETWEEN 0 AND 23
)
SELECT series_id, step, ts, scaled_temperature, {_SCALED_TIME_FEATURES_EXPR} AS features FROM frame
"""
