"""DuckDB SQL reference queries for the deterministic results of `tickloom.plans.csv_files`."""

_VALIDATED_LINES_CTE = r"""
WITH split AS (
    SELECT file_id, line_no, coalesce(line, '') AS text,
           list_transform(string_split(text, ','), lambda cell: trim(cell, ' ' || chr(13))) AS cells
    FROM series_csv_lines
), headers AS (
    SELECT file_id, coalesce(any_value(cells) FILTER (line_no = 1), ['']) AS header, header[2:] AS names
    FROM split GROUP BY file_id
), checked AS (
    SELECT *, try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS ts, CASE
        WHEN header[1] != 'date' THEN 'header does not start with the time column'
        WHEN list_contains(names, '') THEN 'header has an empty name'
        WHEN list_unique(names) < len(names) THEN 'header repeats a name'
        WHEN NOT list_contains(names, 'target') THEN 'header lacks the target'
        WHEN line_no = 1 THEN NULL
        WHEN len(cells) != len(header) THEN 'wrong number of cells'
        WHEN line_no < 1 OR strftime(ts, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM cells[1] THEN 'unreadable time'
        WHEN list_bool_or(list_transform(cells[2:], lambda cell: cell NOT IN ('', 'NaN') AND NOT (
            regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)))) THEN 'unreadable number'
        END AS reason
    FROM split JOIN headers USING (file_id)
)"""

SERIES_CSV_INGEST = f"""{_VALIDATED_LINES_CTE},
kept AS (
    SELECT * FROM checked WHERE reason IS NULL AND line_no > 1
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, ts)
), long AS (
    SELECT file_id, ts, row_no, unnest(names) AS channel, unnest(cells[2:]) AS cell, unnest(range(len(names))) AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY ts) - 1 AS row_no FROM kept)
)
SELECT file_id, ts, row_no, channel,
       (row_number() OVER (PARTITION BY file_id, ts ORDER BY channel = 'target', place) - 1)::INT AS channel_no,
       try_cast(nullif(cell, 'NaN') AS DOUBLE) AS value
FROM long
"""

CSV_QUARANTINE_SUMMARY = rf"""{_VALIDATED_LINES_CTE},
rejects AS (
    SELECT file_id, reason,
           if(line_no < 1, '#', '') || replace(replace(text, chr(10), '\n'), chr(65279), '<BOM>') AS text
    FROM checked WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_id, any_value(reason), '' FROM checked GROUP BY file_id HAVING NOT bool_or(line_no = 1)
)
SELECT file_id, reason, count(*) AS lines, min(text) AS example FROM rejects GROUP BY ALL
"""
