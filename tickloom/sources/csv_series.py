"""Read a directory of CSV time series in which each file has its own header and column count.

Spark's CSV reader requires one schema for all files, so the files are read as text and split with column expressions.
A series is a single file, or a subdirectory whose files are concatenated in name order. Large files are read in
parallel. As usual in Spark, names that start with `_` or `.` are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.parsing import parse_double, parse_local_time
from tickloom.functions.text import literal
from tickloom.operators.columns import to_agg_columns
from tickloom.operators.joins import join_skew_aware
from tickloom.operators.ordering import with_group_row_numbers
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import escaped, materialize, publishing, qualify_path

TIME_HEADER = "date"
LINES_PER_CHUNK = 10_000

_CELLS_EXPR = r"transform(split(line, ','), cell -> btrim(cell, ' \r'))"


@dataclass(frozen=True)
class CsvSeries:
    """Validated CSV files: their `headers`, and their `lines` with either parsed values or a rejection reason."""

    headers: DataFrame
    lines: DataFrame

    def rejects(self) -> DataFrame:
        """Return `(file, line, reason)` for each invalid line, including all lines of a file with an invalid header."""
        return self.lines.filter("reason IS NOT NULL").select("file", "line", "reason")

    def rows(self) -> DataFrame:
        """Return the first valid line per `file` and `ts`, numbered in time order, with the target last in `values`."""
        valid_df = self.lines.filter("reason IS NULL")
        deduped_df = valid_df.groupBy("file", "ts").agg(
            *to_agg_columns({"values": "min_by(`values`, place)"})
        )
        return with_group_row_numbers(deduped_df, ["file"], "ts", sized_by=valid_df)

    def cells(self) -> DataFrame:
        """Unpivot `rows` to long format, which supports any column count: one row per `channel`, numbered from 0."""
        joined_df = join_skew_aware(
            self.rows(),
            self.headers.select("file", "channels"),
            ["file"],
            spread_by=["ts"],
        )
        return joined_df.selectExpr(
            "*", "posexplode(`values`) AS (channel_no, value)"
        ).selectExpr(
            "file",
            "ts",
            "row_no",
            "channels[channel_no] AS channel",
            "channel_no",
            "value",
        )


def read_csv_series(
    spark: SparkSession, path: str, target: str = "target"
) -> CsvSeries:
    """Read and validate every file in a directory.

    A valid header is `date` followed by distinct channel names that include `target`. A valid line has the same number
    of cells: a timestamp, then finite numbers, with an empty cell or `NaN` for null. Quoting is not supported.
    """
    series_path_expr = f"substring_index(_metadata.file_path, '/', {qualify_path(spark, path).count('/') + 2})"
    chunk_expr = f"substring(_metadata.file_path, length({series_path_expr}) + 1)"
    lines_df = spark.read.text(
        escaped(path), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"url_decode(replace(substring_index({series_path_expr}, '/', -1), '+', '%2B')) AS file",
        f"struct({chunk_expr} AS piece, _metadata.file_block_start AS offset, monotonically_increasing_id() AS id) AS place",
        "value AS line",
    )
    headers_df = materialize(_parse_headers(lines_df, target))
    layouts_df = headers_df.selectExpr(
        "file", "header", "header_place", "width", "target_cell", "header_fault"
    )
    return CsvSeries(
        headers_df,
        materialize(
            _validate_lines(
                join_skew_aware(lines_df, layouts_df, ["file"], spread_by=["place"])
            )
        ),
    )


def write_csv_files(lines_df: DataFrame, path: str) -> None:
    """Write `(file_id, line_no, line)` rows as text files under `file_id=<id>`, splitting long files into chunks.

    Line 1 is always written first. Lines with a lower number follow it, prefixed with `#` so they are rejected on read.
    Line feeds and byte-order marks are escaped because the reader would not preserve them.
    """
    header_flags_df = lines_df.groupBy("file_id").agg(
        *to_agg_columns({"has_header": "any(line_no = 1)"})
    )
    missing_headers_df = header_flags_df.filter("NOT has_header").selectExpr(
        "file_id", "1 AS line_no", "'' AS line"
    )
    escaped_line_expr = (
        r"replace(replace(coalesce(line, ''), '\n', '\\n'), '\uFEFF', '<BOM>')"
    )
    with publishing(lines_df.sparkSession, path) as staging_path:
        (
            lines_df.unionByName(missing_headers_df)
            .selectExpr(
                "*",
                f"format_string('%06d', greatest(line_no, 1) div {LINES_PER_CHUNK}) AS piece",
            )
            .repartition(
                get_shuffle_partitions(lines_df.sparkSession), "file_id", "piece"
            )
            .sortWithinPartitions("file_id", "piece", F.expr("line_no != 1"), "line_no")
            .selectExpr(
                "file_id",
                "piece",
                f"if(line_no < 1, '#', '') || {escaped_line_expr} AS line",
            )
            .write.partitionBy("file_id", "piece")
            .text(staging_path)
        )


def _parse_headers(lines_df: DataFrame, target: str) -> DataFrame:
    headers_df = lines_df.groupBy("file").agg(
        *to_agg_columns({"line": "min_by(line, place)", "header_place": "min(place)"})
    )
    return headers_df.selectExpr(
        "*", f"{_CELLS_EXPR} AS cells", "slice(cells, 2, size(cells)) AS names"
    ).selectExpr(
        "file",
        "line AS header",
        "header_place",
        "size(cells) AS width",
        f"int(array_position(names, {literal(target)})) AS target_cell",
        f"array_append(array_remove(names, {literal(target)}), {literal(target)}) AS channels",
        f"""CASE
            WHEN cells[0] != {literal(TIME_HEADER)} THEN 'header does not start with the time column'
            WHEN array_contains(names, '') THEN 'header has an empty name'
            WHEN size(array_distinct(names)) < size(names) THEN 'header repeats a name'
            WHEN NOT array_contains(names, {literal(target)}) THEN 'header lacks the target'
        END AS header_fault""",
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    body_df = lines_df.filter(
        "header_fault IS NOT NULL OR place != header_place OR line != header"
    )
    parsed_df = body_df.selectExpr(
        "*",
        f"{_CELLS_EXPR} AS cells",
        "slice(cells, 2, size(cells)) AS texts",
        f"{parse_local_time('cells[0]')} AS ts",
        f"transform(texts, cell -> {parse_double('cell')}) AS numbers",
        "size(array_remove(array_remove(texts, ''), 'NaN')) AS filled_cells",
        """CASE
            WHEN header_fault IS NOT NULL THEN header_fault
            WHEN size(cells) != width THEN 'wrong number of cells'
            WHEN ts IS NULL THEN 'unreadable time'
            WHEN filled_cells > size(array_compact(numbers)) THEN 'unreadable number'
        END AS reason""",
    )
    non_target_expr = (
        "slice(numbers, 1, target_cell - 1) || slice(numbers, target_cell + 1, width)"
    )
    return parsed_df.selectExpr(
        "file",
        "place",
        "ts",
        f"if(reason IS NULL, {non_target_expr} || slice(numbers, target_cell, 1), NULL) AS `values`",
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
    )
