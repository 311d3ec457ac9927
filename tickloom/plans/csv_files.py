"""Ingestion, forecast evaluation and future forecasting for user-supplied CSV series with any number of channels."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.periods import Frequencies
from tickloom.functions.text import literal, format_literals
from tickloom.operators.blocks import pack_blocks
from tickloom.operators.columns import to_agg_columns, with_formulas
from tickloom.operators.forecasting import (
    MODEL_COLUMNS,
    NO_MARKS,
    FitSpec,
    choose_block_size,
    predict_future,
    predict_split,
)
from tickloom.operators.joins import join_skew_aware
from tickloom.operators.metrics import PRIMARY_METRICS, explode_horizons, error_metrics
from tickloom.operators.scaling import correct_constant_statistics
from tickloom.operators.splits import RatioSplit, SplitRule
from tickloom.plans.experiments import PENALTIES, get_model_family, fit_and_select_best
from tickloom.plans.future import ORIGIN_COLUMNS, save_future_forecasts
from tickloom.plans.series import Mode
from tickloom.sources.csv_series import CsvSeries, read_csv_series, write_csv_files
from tickloom.sources.inputs import read_input
from tickloom.sources.runs import Attempt, RunStore
from tickloom.workspace import materialize, new_scratch_path, materialize_to_parquet

CSV_TARGET = "target"
FILE_COLUMNS = "file string, series_id bigint, names array<string>"

_FILE_ID_EXPR = "bigint(substring_index(file, '=', -1)) AS file_id"


@dataclass(frozen=True)
class FileTask:
    """A forecasting task for files that may each have different channels.

    `channels` lists the channels to use in addition to the target, where a file has them; by default all are used.
    `freq` is the files' frequency, such as `h` or `30min`. `time_features` adds calendar features to the model inputs,
    encoded as fractions centered on 0, or as integers if `scaled_time` is false.
    """

    mode: Mode = Mode.ALL_TO_TARGET
    seq_len: int = 96
    pred_len: int = 24
    channels: Sequence[str] | None = None
    freq: str = "h"
    time_features: bool = False
    rule: SplitRule = RatioSplit()
    scaled_time: bool = True

    def __post_init__(self):
        if self.freq not in self.frequencies.with_fields(self.scaled_time):
            raise ValueError(
                f"The frequency {self.freq!r} has no integer calendar fields."
            )

    @property
    def frequencies(self) -> Frequencies:
        return Frequencies({}).including([self.freq])

    @property
    def fit(self) -> FitSpec:
        family = get_model_family(self.mode, self.time_features)
        feature_hash = hashlib.sha256(
            f"{self._used} {self._marks}".encode()
        ).hexdigest()[:8]
        run_id = f"{family}_csv_{self.mode}_in{self.seq_len}_out{self.pred_len}_{feature_hash}"
        return FitSpec(run_id, family, self.seq_len, self.pred_len, PENALTIES)

    def per_model(self, segments: DataFrame) -> DataFrame:
        """Explode file segments to one row per predicted `channel`, with its model's inputs flattened into `values`.

        `segments` must have `times`, `rows` and the channel `names`; `means` and `deviations` are optional.
        """
        input_indices = (
            f"array({self._used})"
            if self.mode != Mode.ALL_TO_ALL
            else f"transform({self._used}, at -> array(at))"
        )
        exprs = {
            "channel": "names[element_at(seen, -1)]",
            "values": "flatten(zip_with(marks, rows, (mark, row) -> mark || transform(seen, at -> row[at])))",
        }
        for name, identity_value in (("means", "0D"), ("deviations", "1D")):
            if name in segments.columns:
                exprs[name] = (
                    f"array_repeat({identity_value}, size(marks[0])) || transform(seen, at -> {name}[at])"
                )
        structs = f"transform({input_indices}, seen -> named_struct({', '.join(f'{literal(key)}, {exprs[key]}' for key in exprs)}))"
        with_freq = with_formulas(segments, {"freq": literal(self.freq)})
        with_time_features = with_formulas(
            with_freq,
            {"marks": f"transform(times, ts -> cast({self._marks} AS array<double>))"},
        )
        return with_time_features.selectExpr(
            *with_freq.drop("rows", "names", *exprs).columns, f"inline({structs})"
        )

    @property
    def _used(self) -> str:
        """SQL expression for the indices of the selected channels in a file's `names`, where the target comes last."""
        name_filter = (
            "true"
            if self.channels is None
            else f"names[at] IN ({format_literals(['', *sorted(self.channels)])})"
        )
        non_target_filter = "false" if self.mode == Mode.TARGET_ONLY else name_filter
        return f"filter(sequence(0, size(names) - 1), at -> at = size(names) - 1 OR {non_target_filter})"

    @property
    def _marks(self) -> str:
        return (
            self.frequencies.fields("ts", self.scaled_time)
            if self.time_features
            else NO_MARKS
        )


MULTICHANNEL_TASKS = tuple(
    FileTask(mode, time_features=True) for mode in (Mode.ALL_TO_ALL, Mode.TARGET_ONLY)
)


def validate_files(
    spark: SparkSession, folder: str, output: str, target: str = CSV_TARGET
) -> CsvSeries:
    """Read a folder of CSV series, and write invalid lines and files to `<output>/quarantine` with a rejection reason."""
    files = read_csv_series(spark, folder, target)
    materialize_to_parquet(files.rejects(), f"{output}/quarantine")
    return files


def ingest_files(
    spark: SparkSession, folder: str, output: str, target: str = CSV_TARGET
) -> DataFrame:
    """Load a folder of CSV series into the table `<output>/readings`, one row per file, timestamp and channel."""
    return materialize_to_parquet(
        validate_files(spark, folder, output, target).cells(), f"{output}/readings"
    )


def forecast_files(
    files: CsvSeries, store: RunStore, task: FileTask = FileTask()
) -> DataFrame:
    """Fit each file's models, and return test metrics for every predicted channel in original units.

    The run stores models and predictions by `series_id`; its `files` dataset maps each ID to a file.
    """
    attempt = store.new_attempt(task.fit.run_id)
    file_lookup, blocks, models = _fit(files, task, attempt)
    predictions = attempt.save(
        "predictions", predict_split(blocks, models, "test", original_units=True)
    )
    errors = error_metrics(
        explode_horizons(predictions), ["run_id", "series_id", "channel"]
    ).join(file_lookup, "series_id")
    count_exprs = [
        "size(names) AS channels",
        f"points div {task.pred_len} AS test_cases",
    ]
    report = errors.selectExpr(
        "run_id", "file", "channel", *count_exprs, "baseline_mse", *PRIMARY_METRICS
    )
    metrics = attempt.save("metrics", report)
    attempt.finish([task.fit.run_id])
    return metrics.drop("run_id")


def forecast_files_future(
    files: CsvSeries, store: RunStore, task: FileTask = FileTask()
) -> DataFrame:
    """Forecast past the end of each file in original units, using the task's saved models or fitting them if absent.

    A model applies only to the file it was fitted on, and only while that file's channels are unchanged. The forecast
    run's `skipped` dataset lists every other channel with a reason, including those of files with an invalid header or
    no valid lines.
    """
    run_id = task.fit.run_id
    if store.load("files", FILE_COLUMNS, run_id).isEmpty():
        attempt = store.new_attempt(run_id)
        _fit(files, task, attempt)
        attempt.finish([run_id])
    file_lookup = store.load("files", FILE_COLUMNS, run_id)
    models = store.load("models", MODEL_COLUMNS, run_id)
    skip_reason = "coalesce(header_fault, if(origin IS NULL, 'no good line', NULL))"
    latest_windows = (
        files.rows()
        .filter(f"row_no >= row_count - {task.seq_len}")
        .groupBy("file")
        .agg(
            *to_agg_columns(
                {
                    "origin": "max(ts)",
                    "each": "sort_array(collect_list(struct(ts, `values`)))",
                }
            )
        )
        .join(
            files.headers.selectExpr("file", "channels AS names", "header_fault"),
            "file",
            "right",
        )
        .join(file_lookup, ["file", "names"], "left")
        .selectExpr(
            "* EXCEPT (each, header_fault)",
            "each.ts AS times",
            "each.`values` AS rows",
            f"{skip_reason} AS fault",
        )
    )
    model_inputs = materialize(task.per_model(latest_windows))
    forecasts = predict_future(
        model_inputs.filter("fault IS NULL"), models, f"{ORIGIN_COLUMNS}, file string"
    )
    return save_future_forecasts(
        model_inputs, forecasts, models, task.frequencies, store, run_id, "file"
    )


def series_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the uploaded lines as CSV files and load them into one typed table, with each file's target channel last."""
    output = output or new_scratch_path(spark, "csv-ingest")
    return ingest_files(
        spark, _stage_csv_files(spark, data_dir, output), output
    ).selectExpr(_FILE_ID_EXPR, "* EXCEPT (file)")


def csv_quarantine_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rejected lines per uploaded file and reason, with an example line to report to the file's owner."""
    rejects = read_csv_series(
        spark,
        _stage_csv_files(
            spark, data_dir, output or new_scratch_path(spark, "csv-check")
        ),
    ).rejects()
    summary = rejects.groupBy("file", "reason").agg(
        *to_agg_columns({"lines": "count(*)", "example": "min(line)"})
    )
    return summary.selectExpr(_FILE_ID_EXPR, "* EXCEPT (file)")


def csv_forecast_experiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the target of every uploaded file, saving models, predictions and metrics to `<output>/runs`."""
    metrics = forecast_files(*_load_uploaded_files(spark, data_dir, output))
    return metrics.selectExpr(
        _FILE_ID_EXPR, "channels", "test_cases", "baseline_mse", "mae", "mse"
    )


def csv_multichannel_experiment(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[FileTask] = MULTICHANNEL_TASKS,
    output: str | None = None,
) -> DataFrame:
    """Run all-channel and univariate target forecasts for every uploaded file, with errors in original units.

    Each task saves its models, predictions and metrics as a separate run in `<output>/runs`.
    """
    files, store = _load_uploaded_files(spark, data_dir, output)
    return _run_tasks_by_mode(
        tasks, lambda task: forecast_files(files, store, task)
    ).drop("channels")


def csv_forecast_future(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[FileTask] = (*MULTICHANNEL_TASKS, FileTask()),
    output: str | None = None,
) -> DataFrame:
    """Forecast the next periods of every uploaded file in each mode, in original units.

    Reuses the models that `csv_forecast_experiment` and `csv_multichannel_experiment` save in `<output>/runs`, and
    fits only the missing ones.
    """
    files, store = _load_uploaded_files(spark, data_dir, output)
    return _run_tasks_by_mode(
        tasks, lambda task: forecast_files_future(files, store, task)
    )


def _run_tasks_by_mode(
    tasks: Sequence[FileTask], run_task: Callable[[FileTask], DataFrame]
) -> DataFrame:
    if not tasks or len({task.mode for task in tasks}) < len(tasks):
        raise ValueError(
            "There must be a task, and no two in one mode, whose results could not be told apart."
        )
    results = (
        run_task(task).selectExpr(
            f"'{task.mode}' AS mode", _FILE_ID_EXPR, "* EXCEPT (file)"
        )
        for task in tasks
    )
    return reduce(lambda left, right: left.union(right), results)


def _stage_csv_files(spark: SparkSession, data_dir: str, output: str) -> str:
    write_csv_files(read_input(spark, data_dir, "series_csv_lines"), f"{output}/files")
    return f"{output}/files"


def _load_uploaded_files(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[CsvSeries, RunStore]:
    output = output or new_scratch_path(spark, "csv-experiment")
    return validate_files(
        spark, _stage_csv_files(spark, data_dir, output), output
    ), RunStore(spark, f"{output}/runs")


def _fit(
    files: CsvSeries, task: FileTask, attempt: Attempt
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign each file a `series_id` and fit its models, saving both. Returns `(file_lookup, blocks, models)`."""
    lookup_exprs = [
        "file",
        "monotonically_increasing_id() AS series_id",
        "channels AS names",
    ]
    file_lookup = attempt.save(
        "files",
        files.headers.selectExpr(
            f"{literal(task.fit.run_id)} AS run_id", *lookup_exprs
        ),
    )
    blocks = _build_blocks(files, file_lookup, task)
    return (
        file_lookup.drop("run_id"),
        blocks,
        fit_and_select_best(blocks, [task.fit], attempt),
    )


def _build_blocks(
    files: CsvSeries, file_lookup: DataFrame, task: FileTask
) -> DataFrame:
    """Build and materialize the blocks for the task's models.

    Train statistics are computed in long format because the number of channels varies between files.
    """
    window = task.seq_len + task.pred_len
    split_ends = task.rule.knowing(task.frequencies.periods).ends
    rows = with_formulas(
        files.rows(), {"series_id": "file", "freq": literal(task.freq), **split_ends}
    )
    packed = pack_blocks(
        rows.filter(f"train_end >= {window}"),
        {"times": "ts", "rows": "`values`"},
        {},
        window,
        choose_block_size(window),
    )
    packed = materialize(packed.withColumnRenamed("series_id", "file"))

    owned_train_rows = (
        "slice(rows, 1, int(greatest(least(owned, train_end - first_row), 0)))"
    )
    train_stats = (
        packed.selectExpr("file", f"explode({owned_train_rows}) AS row")
        .selectExpr("file", "posexplode(row) AS (place, x)")
        .groupBy("file", "place")
        .agg(
            *to_agg_columns(
                correct_constant_statistics(
                    "avg(x)", "stddev_pop(x)", "min(x)", "max(x)"
                )
            )
        )
        .groupBy("file")
        .agg(
            *to_agg_columns(
                {"each": "sort_array(collect_list(struct(place, mean, deviation)))"}
            )
        )
        .join(file_lookup, "file")
        .selectExpr(
            "file",
            "series_id",
            "names",
            "each.mean AS means",
            "each.deviation AS deviations",
        )
    )
    blocks = join_skew_aware(
        packed, train_stats, ["file"], "inner", spread_by=["first_row"], min_rows=1
    ).drop("file")
    return materialize(task.per_model(blocks).drop("freq"))
