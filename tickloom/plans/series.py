"""Prepare sensor series for forecasting: channels, splits, scaling, time features and sliding-window samples.

A series consists of deduplicated readings ordered by timestamp. Windows are row-based and ignore gaps in time.
"""

import hashlib
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.periods import Frequencies
from tickloom.functions.text import literal, format_literals, quote_identifiers, quoted
from tickloom.operators.blocks import pack_blocks, slice_window, window_starts
from tickloom.operators.columns import to_agg_columns, to_select_exprs
from tickloom.operators.joins import join_skew_aware
from tickloom.operators.ordering import sort_order
from tickloom.operators.relational import top_n_distinct_per_key
from tickloom.operators.scaling import (
    add_row_numbers_and_train_stats,
    standardized,
    unpivot_channel_statistics,
)
from tickloom.operators.splits import (
    SPLITS,
    FixedSplit,
    RatioSplit,
    SplitRule,
    filter_to_split,
    explode_by_split,
)
from tickloom.sources.inputs import CHANNELS, TARGET, read_input, read_readings
from tickloom.sources.samples import (
    null_count,
    packed,
    packed_rows,
    unless_complete,
    unpacked,
    write_samples,
)
from tickloom.workspace import materialize, new_scratch_path, materialize_to_parquet

log = logging.getLogger(__name__)

SAMPLES_PER_BLOCK = 1024

_WORKING_COLUMNS = (
    "series_id",
    "series_key",
    "ts",
    "freq",
    "row_no",
    "row_count",
    *(f"{name}_end" for name in SPLITS),
)


class Mode(StrEnum):
    """Forecasting mode, which determines the input and output channels."""

    TARGET_ONLY = "S"
    ALL_TO_ALL = "M"
    ALL_TO_TARGET = "MS"


class Units(StrEnum):
    """Which values of a sample are standardized: all, all except the forecast horizon, or none."""

    SCALED = "scaled"
    ORIGINAL_HORIZON = "original-horizon"
    ORIGINAL = "original"


@dataclass(frozen=True)
class Task:
    """A forecasting task: predict `pred_len` rows from the preceding `seq_len` rows.

    The last `label_len` input rows seed the decoder. `channels` are column names in the readings, and `frequencies`
    lists catalog frequencies to support in addition to the defaults.
    """

    mode: Mode = Mode.ALL_TO_ALL
    seq_len: int = 96
    pred_len: int = 24
    label_len: int = 48
    target: str = TARGET
    channels: Sequence[str] = CHANNELS
    frequencies: Sequence[str] = ()

    def __post_init__(self):
        if self.mode not in Mode:
            raise ValueError(
                f"The mode is one of {', '.join(Mode)}, not {self.mode!r}."
            )
        if self.target not in self.channels:
            raise ValueError(
                f"The target {self.target!r} is not among the channels {list(self.channels)}."
            )
        if (
            min(self.seq_len, self.pred_len) < 1
            or not 0 <= self.label_len <= self.seq_len
        ):
            raise ValueError(
                "seq_len and pred_len must be positive, and label_len between 0 and seq_len."
            )

    @property
    def inputs(self) -> list[str]:
        """The model's input channels, with the target last."""
        covariates = (
            []
            if self.mode == Mode.TARGET_ONLY
            else [name for name in self.channels if name != self.target]
        )
        return [*covariates, self.target]

    @property
    def outputs(self) -> list[str]:
        return self.inputs if self.mode == Mode.ALL_TO_ALL else [self.target]

    @property
    def window(self) -> int:
        return self.seq_len + self.pred_len

    @property
    def name(self) -> str:
        """The name used in run IDs. It ends in a hash of the inputs, since a model is tied to its training channels."""
        inputs_hash = hashlib.sha256(
            quote_identifiers(self.inputs).encode()
        ).hexdigest()[:8]
        return f"{self.mode}_{self.target}_in{self.seq_len}_out{self.pred_len}_{inputs_hash}"


@dataclass(frozen=True)
class Series:
    """Time series readings with their frequency catalog, split rule and supported frequencies.

    If all series share a `common_frequency`, the readings include it as a column and experiments use its time features.
    """

    readings: DataFrame
    catalog: DataFrame
    rule: SplitRule = RatioSplit()
    frequencies: Frequencies = Frequencies()
    common_frequency: str | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rule: SplitRule = RatioSplit()
    ) -> "Series":
        return cls(
            read_input(spark, data_dir, "series_readings"),
            read_input(spark, data_dir, "series_catalog"),
            rule,
        )

    @classmethod
    def of_task(
        cls,
        spark: SparkSession,
        data_dir: str,
        task: Task,
        rule: SplitRule = RatioSplit(),
    ) -> "Series":
        """Read the series in `data_dir` using the task's channels and frequencies."""
        tables = read_readings(spark, data_dir, task.inputs), read_input(
            spark, data_dir, "series_catalog"
        )
        extra_frequencies = Frequencies({}).including(task.frequencies)
        return cls(
            *tables,
            rule.knowing(extra_frequencies.periods),
            Frequencies().including(task.frequencies),
        )

    @classmethod
    def of_table(
        cls,
        table: DataFrame,
        key: str,
        time: str,
        task: Task,
        freq: str,
        rule: SplitRule = RatioSplit(),
    ) -> "Series":
        """Build one series per `key` value from an arbitrary table, ordered by `time`, with the task's channels.

        The catalog maps each `series_id` to its `series_key`. Rows with a null key or time are dropped, rows with the
        same key and time are treated as duplicates, and non-finite values become null.
        """
        if missing := [
            name for name in (key, time, *task.channels) if name not in table.columns
        ]:
            raise ValueError(
                f"The table has no column {', '.join(missing)}; it has {', '.join(table.columns)}."
            )
        if reserved := [
            name for name in task.inputs if name.lower() in _WORKING_COLUMNS
        ]:
            raise ValueError(f"A channel cannot be called {', '.join(reserved)}.")
        frequencies = Frequencies({}).including([freq])
        rule = rule.knowing(frequencies.periods)
        if isinstance(rule, FixedSplit) and freq not in rule.rows_per_day:
            raise ValueError(
                f"Fixed splits need a frequency that divides a day, not {freq!r}."
            )
        cast_exprs = {name: f"double({quoted(name)})" for name in task.inputs}
        finite_exprs = {
            name: f"if(abs({expr}) < double('inf'), {expr}, NULL)"
            for name, expr in cast_exprs.items()
        }
        key_exprs = {
            "series_key": quoted(key),
            "ts": f"cast({quoted(time)} AS timestamp_ntz)",
        }
        keys_not_null = "series_key IS NOT NULL AND ts IS NOT NULL"
        valid_df = materialize(
            table.selectExpr(*to_select_exprs(key_exprs | finite_exprs)).filter(
                keys_not_null
            )
        )
        catalog_exprs = {
            "series_id": "monotonically_increasing_id()",
            "freq": literal(freq),
        }
        catalog = materialize(
            valid_df.select("series_key")
            .distinct()
            .selectExpr("*", *to_select_exprs(catalog_exprs))
        )
        readings = join_skew_aware(
            valid_df, catalog, ["series_key"], "inner", ["ts"]
        ).drop("series_key")
        return cls(readings, catalog, rule, frequencies, freq)

    def with_frequency(self, allowed_freqs: Collection[str] | None = None) -> "Series":
        """Join `freq` onto the readings. If `allowed_freqs` is given, drop series with any other or no frequency."""
        freq_df = self.catalog.select("series_id", "freq")
        if allowed_freqs is not None:
            freq_df = freq_df.filter(f"freq IN ({format_literals(allowed_freqs)})")
        how = "left" if allowed_freqs is None else "inner"
        return replace(
            self,
            readings=join_skew_aware(
                self.readings.drop("freq"), freq_df, ["series_id"], how, ["ts"]
            ),
        )

    def unsupported(self, scaled_time: bool = True) -> DataFrame:
        """Return series whose frequency lacks the requested time features, with a `reason` and a `rows` count."""
        supported_freqs = format_literals(self.frequencies.with_fields(scaled_time))
        counts_df = self.readings.groupBy("series_id").agg(
            *to_agg_columns({"rows": "count(*)"})
        )
        joined_df = counts_df.join(
            self.catalog.selectExpr("series_id", "freq", "true AS listed"),
            "series_id",
            "left",
        )
        reason = f"""CASE
            WHEN listed IS NULL THEN 'not in the catalog'
            WHEN freq IS NULL THEN 'no frequency'
            WHEN freq NOT IN ({supported_freqs}) THEN 'unsupported frequency' END"""
        return joined_df.selectExpr(
            "series_id", "freq", f"{reason} AS reason", "rows"
        ).filter("reason IS NOT NULL")

    def supported(self, report: str | None, scaled_time: bool = True) -> "Series":
        """Write the `unsupported` series to the `report` directory and return the rest with their frequency."""
        report = report or new_scratch_path(
            self.readings.sparkSession, "unsupported-series"
        )
        materialize_to_parquet(self.unsupported(scaled_time), report)
        log.info("Series without a supported frequency are listed in %s.", report)
        return self.with_frequency(self.frequencies.with_fields(scaled_time))

    def numbered(self, channels: Sequence[str] = ()) -> DataFrame:
        """Return deduplicated readings of `channels` with row numbers, split boundaries and training statistics."""
        readings = self.readings
        if isinstance(self.rule, FixedSplit):
            readings = self.with_frequency(self.rule.rows_per_day).readings
        base_cols = [
            name for name in ("series_id", "ts", "freq") if name in readings.columns
        ]
        return add_row_numbers_and_train_stats(
            readings.select(*base_cols, *map(quoted, channels)), channels, self.rule
        )

    def latest(self, n: int) -> DataFrame:
        """Return the latest `n` readings of each series, ranked by `place` (1 is the most recent)."""
        return top_n_distinct_per_key(
            self.readings, ["series_id"], sort_order(["ts"], descending=["ts"]), n
        )

    def sample_blocks(
        self, task: Task, split: str | None = None, **row_exprs: str
    ) -> DataFrame:
        """Pack readings into blocks from which the task's samples are sliced.

        Each block holds `times`, one array per entry of `row_exprs`, and the training statistics. If `split` is given,
        only its rows are shuffled into blocks, and `first_row` is relative to the start of that split.
        """
        numbered_df = self.numbered(task.inputs).filter(f"row_count >= {task.window}")
        if split is not None:
            numbered_df = filter_to_split(numbered_df, split, task.seq_len)
        stat_exprs = {
            name: quoted(name)
            for name in numbered_df.columns
            if name.endswith(("_mean", "_deviation"))
        }
        return pack_blocks(
            numbered_df,
            {"times": "ts"} | row_exprs,
            stat_exprs,
            task.window,
            SAMPLES_PER_BLOCK,
        )


def scaled_row_expr(channels: Sequence[str]) -> str:
    return f"array({', '.join(map(standardized, channels))})"


def select_channels(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = ("load_3", "temperature", "load_1", "load_5"),
    target: str = TARGET,
) -> DataFrame:
    """Return each reading's unscaled model inputs and outputs in all three modes, with the target last."""
    tasks = [Task(mode, target=target, channels=channels) for mode in Mode]
    mode_structs = ", ".join(
        f"""struct('{task.mode}' AS mode,
            array({quote_identifiers(task.inputs)}) AS inputs, array({quote_identifiers(task.outputs)}) AS outputs)"""
        for task in tasks
    )
    readings = Series.read(spark, data_dir).readings.dropDuplicates(["series_id", "ts"])
    return readings.selectExpr("series_id", "ts", f"inline(array({mode_structs}))")


def split_ratio(
    spark: SparkSession,
    data_dir: str,
    rule: RatioSplit = RatioSplit(),
    seq_len: int = 96,
) -> DataFrame:
    """Assign readings to train, validation and test splits (default 70/10/20) that overlap by one input window."""
    return _assign_splits(Series.read(spark, data_dir, rule), seq_len)


def split_fixed(
    spark: SparkSession,
    data_dir: str,
    rule: FixedSplit = FixedSplit(),
    seq_len: int = 96,
) -> DataFrame:
    """Assign readings to fixed splits (default 12/4/4 thirty-day months), for frequencies that evenly divide a day."""
    return _assign_splits(Series.read(spark, data_dir, rule), seq_len)


def standardize_channels(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Standardize each reading using the mean and population standard deviation of its series' training rows."""
    numbered_df = Series.read(spark, data_dir).numbered(channels)
    return numbered_df.selectExpr(
        "series_id",
        "ts",
        *to_select_exprs({name: standardized(name) for name in channels}),
    )


def calendar_features(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Compute integer calendar features per reading. Unsupported series are listed in the `report` directory."""
    return _add_time_features(Series.read(spark, data_dir), report, scaled=False)


def scaled_time_features(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Compute calendar features scaled to [-0.5, 0.5]. Unsupported series are listed in the `report` directory."""
    return _add_time_features(Series.read(spark, data_dir), report, scaled=True)


def unsupported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series excluded from time features, samples and future forecasts because of their frequency."""
    return Series.read(spark, data_dir).unsupported()


def head_tail_rows(
    spark: SparkSession, data_dir: str, head: int = 100, tail: int = 96
) -> DataFrame:
    """Return the first `head` and last `tail` readings per series, each group numbered from 0 in time order."""
    series = Series.read(spark, data_dir)
    output_cols = [
        quoted(name) for name in series.readings.columns if name != "series_id"
    ]
    head_df = top_n_distinct_per_key(
        series.readings, ["series_id"], sort_order(["ts"]), head
    )
    tail_df = series.latest(tail).selectExpr(
        "*", "max(place) OVER (PARTITION BY series_id) AS places"
    )
    return head_df.selectExpr(
        "series_id", "'head' AS side", "place - 1 AS position", *output_cols
    ).union(
        tail_df.selectExpr(
            "series_id", "'tail' AS side", "places - place AS position", *output_cols
        )
    )


def seq2seq_windows(
    spark: SparkSession, data_dir: str, task: Task = Task(Mode.TARGET_ONLY)
) -> DataFrame:
    """Build univariate samples: scaled inputs `x`, and `y` with scaled decoder start rows and an unscaled horizon."""
    blocks = Series.read(spark, data_dir).sample_blocks(
        task, scaled=standardized(task.target), raw=quoted(task.target)
    )
    start_rows = slice_window("scaled", task.seq_len - task.label_len, task.label_len)
    return window_starts(blocks, task.seq_len, task.pred_len).selectExpr(
        "series_id",
        "split",
        "sample_no",
        f"times[start + {task.seq_len - 1}] AS origin",
        f"{slice_window('scaled', 0, task.seq_len)} AS x",
        f"{start_rows} || {slice_window('raw', task.seq_len, task.pred_len)} AS y",
    )


def decoder_input(
    spark: SparkSession,
    data_dir: str,
    task: Task = Task(Mode.ALL_TO_TARGET),
    padding: int = 0,
) -> DataFrame:
    """Build each test sample's decoder input (start rows followed by padding) and ground-truth target values."""
    if padding not in (0, 1):
        raise ValueError(f"The padding is 0 or 1, not {padding!r}.")
    series = Series.read(spark, data_dir)
    blocks = series.sample_blocks(
        task,
        "test",
        scaled=scaled_row_expr(task.inputs),
        target=standardized(task.target),
    )
    padding_rows = (
        f"array_repeat(array_repeat({padding:d}D, {len(task.inputs)}), {task.pred_len})"
    )
    start_rows = slice_window("scaled", task.seq_len - task.label_len, task.label_len)
    samples = window_starts(blocks, task.seq_len, task.pred_len).filter(
        "split = 'test'"
    )
    return samples.selectExpr(
        "series_id",
        "sample_no",
        f"times[start + {task.seq_len - 1}] AS origin",
        f"{start_rows} || {padding_rows} AS decoder_rows",
        f"{slice_window('target', task.seq_len, task.pred_len)} AS truth",
    )


def future_frame(
    spark: SparkSession, data_dir: str, task: Task = Task(Mode.TARGET_ONLY)
) -> DataFrame:
    """Return each series' last input window (step <= 0) and future timestamps (step >= 1), with time features."""
    series = Series.read(spark, data_dir)
    numbered_df = series.with_frequency(series.frequencies.with_fields()).numbered(
        [task.target]
    )
    last_window_df = numbered_df.filter(
        f"row_count >= {task.seq_len} AND row_no >= row_count - {task.seq_len}"
    )
    row_step = "int(row_no + 1 - row_count)"
    steps = f"sequence({row_step}, if({row_step} = 0, {task.pred_len}, {row_step}))"
    extended_df = last_window_df.selectExpr(
        "*", f"explode({steps}) AS step"
    ).selectExpr(
        "series_id",
        "step",
        f"if(step > 0, {series.frequencies.later('ts', 'step')}, ts) AS ts",
        *to_select_exprs(
            {
                f"scaled_{task.target}": f"if(step > 0, NULL, {standardized(task.target)})"
            }
        ),
        "freq",
    )
    return extended_df.selectExpr(
        "* EXCEPT (freq)", f"{series.frequencies.fields('ts')} AS features"
    )


def write_dataset(
    series: Series,
    task: Task,
    output: str,
    units: Units = Units.SCALED,
    scaled_time: bool = True,
) -> DataFrame:
    """Write each sample's four packed matrices to `<output>/samples/split=<split>` and return the stored samples.

    `x` holds the input rows and `y` holds the decoder start rows plus the horizon; `x_mark` and `y_mark` are their time
    features. Training statistics are written to `<output>/scaling` and excluded series to
    `<output>/unsupported_series`.
    """
    matrices = {"marks": series.frequencies.fields("ts", scaled_time)}
    if units != Units.ORIGINAL:
        matrices["scaled"] = scaled_row_expr(task.inputs)
    if units != Units.SCALED:
        matrices["raw"] = f"array({quote_identifiers(task.inputs)})"
    blocks = series.supported(
        f"{output}/unsupported_series", scaled_time
    ).sample_blocks(task, **matrices)
    blocks = materialize(
        blocks.withColumns({name: packed(F.flatten(name)) for name in matrices})
    )
    materialize_to_parquet(
        unpivot_channel_statistics(blocks.filter("first_row = 0"), task.inputs),
        f"{output}/scaling",
    )

    def slice_rows(matrix: str, offset: int, count: int) -> str:
        return packed_rows(matrix, "size(times)", f"start + {offset}", count)

    input_col = "scaled" if "scaled" in matrices else "raw"
    horizon_col = "raw" if "raw" in matrices else "scaled"
    decoder_start = task.seq_len - task.label_len
    samples = window_starts(blocks, task.seq_len, task.pred_len).selectExpr(
        "series_id",
        "split",
        "sample_no",
        "times[start] AS start_ts",
        f"times[start + {task.seq_len - 1}] AS origin",
        f"times[start + {task.window - 1}] AS end_ts",
        f"{slice_rows(input_col, 0, task.seq_len)} AS x",
        f"{slice_rows(input_col, decoder_start, task.label_len)} || {slice_rows(horizon_col, task.seq_len, task.pred_len)} AS y",
        f"{slice_rows('marks', 0, task.seq_len)} AS x_mark",
        f"{slice_rows('marks', decoder_start, task.label_len + task.pred_len)} AS y_mark",
    )
    return write_samples(samples, f"{output}/samples", SPLITS)


def forecast_dataset_build(
    spark: SparkSession,
    data_dir: str,
    task: Task = Task(),
    rule: SplitRule = RatioSplit(),
    output: str | None = None,
) -> DataFrame:
    """Write the train, validation and test samples of all series and return an index of the written samples."""
    samples = write_dataset(
        Series.of_task(spark, data_dir, task, rule),
        task,
        output or new_scratch_path(spark, "dataset"),
    )
    x_rows = task.seq_len
    y_rows = task.label_len + task.pred_len
    boundary_rows = {
        "x_first": packed_rows("x", x_rows, 0),
        "y_first": packed_rows("y", y_rows, 0),
        "y_last": packed_rows("y", y_rows, y_rows - 1),
        "x_mark_first": packed_rows("x_mark", x_rows, 0),
        "y_mark_last": packed_rows("y_mark", y_rows, y_rows - 1),
    }
    # Spark copies a Python UDF's entire input row, and copies a matrix again for every reference to it. Slice the
    # matrices first using a generator, which, unlike a projection, is not collapsed into the UDF call.
    sliced_fields = ", ".join(
        to_select_exprs(
            boundary_rows | {name: unless_complete(name) for name in ("x", "y")}
        )
    )
    sliced_df = samples.selectExpr(
        "* EXCEPT (x, y, x_mark, y_mark)", f"inline(array(struct({sliced_fields})))"
    )
    index_cols = {name: unpacked(name) for name in boundary_rows} | {
        "null_cells": null_count("x") + null_count("y")
    }
    return sliced_df.withColumns(index_cols).drop("x", "y")


def _assign_splits(series: Series, overlap: int) -> DataFrame:
    return explode_by_split(series.numbered(), overlap).select(
        "series_id", "ts", "split", "row_no", "position"
    )


def _add_time_features(series: Series, report: str | None, scaled: bool) -> DataFrame:
    readings = (
        series.supported(report, scaled)
        .readings.select("series_id", "ts", "freq")
        .distinct()
    )
    return readings.selectExpr(
        "*", f"{series.frequencies.fields('ts', scaled)} AS features"
    )
