"""Fit, select and apply one linear forecaster per series and channel.

The input is blocks with a `channel`, flat unscaled `values`, their `means` and `deviations`, and `times`. Each model
is a table row that includes its configuration and scaling statistics, so a saved model can be applied to new blocks.
The model table grows with the number of series and is joined to the blocks. Multiple runs share each pass over them.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from math import isqrt
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import literal, quote_identifiers, quoted
from tickloom.models.linear import (
    MODEL_FAMILIES,
    LagRidge,
    StationaryRidge,
    split_into_batches,
)
from tickloom.operators.blocks import (
    Record,
    find_window_starts,
    map_records,
    pack_blocks,
    standardize_block,
)
from tickloom.operators.columns import to_agg_columns, with_formulas
from tickloom.operators.joins import join_skew_aware
from tickloom.operators.metrics import select_best_candidate, mark_best
from tickloom.operators.scaling import deviation_of, mean_of
from tickloom.operators.splits import SPLITS
from tickloom.session import fits_broadcast, get_shuffle_partitions
from tickloom.workspace import materialize

CHANNEL_KEY = ("series_id", "channel")
MODEL_KEY = ("run_id", *CHANNEL_KEY)
_CANDIDATE_KEY = [*MODEL_KEY, "penalty"]
_KEY_COLUMNS = "run_id string, series_id bigint, channel string"
_FITTED_ON = (
    f"{_KEY_COLUMNS}, means array<double>, deviations array<double>, train_cases bigint"
)
_MOMENTS = f"{_FITTED_ON}, moments array<double>"
MODEL_COLUMNS = f"{_FITTED_ON}, family string, seq_len int, pred_len int, penalty double, parameters array<double>"
HORIZON_COLUMNS = (
    f"{_KEY_COLUMNS}, origin timestamp_ntz, preds array<double>, actuals array<double>"
)
NO_MARKS = "array()"

# Above this many shuffle partitions, the moments of long series are summed in a salted two-stage aggregation.
MAX_MOMENTS_PER_SUM = 256
MIN_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one run, with one candidate model per penalty.

    `family` is a key of `MODEL_FAMILIES`. If `channels` is None, all channels are fitted.
    """

    run_id: str
    family: str
    seq_len: int
    pred_len: int
    penalties: Sequence[float]
    channels: Sequence[str] | None = None


def choose_block_size(window: int) -> int:
    """Return a block size that keeps the overhead of overlapping rows to at most 25%."""
    return max(MIN_BLOCK_ROWS, 4 * window)


def model_blocks(
    numbered: DataFrame,
    channels: Sequence[str],
    window: int,
    marks: str = NO_MARKS,
    rows: int | None = None,
) -> DataFrame:
    """Pack readings into blocks whose rows hold the unscaled `marks` array followed by the `channels`.

    The readings must already have row numbers and scaling statistics.
    """
    series_exprs = {
        "channel": literal(channels[-1]),
        "means": f"array_repeat(0D, size({marks})) || array({', '.join(map(mean_of, channels))})",
        "deviations": f"array_repeat(1D, size({marks})) || array({', '.join(map(deviation_of, channels))})",
    }
    row_exprs = {
        "times": "ts",
        "values": f"{marks} || array({quote_identifiers(channels)})",
    }
    blocks = pack_blocks(
        numbered, row_exprs, series_exprs, window, rows or choose_block_size(window)
    )
    return with_formulas(blocks, {"values": "flatten(`values`)"}).sortWithinPartitions(
        "series_id", "first_row"
    )


def channel_blocks(
    numbered: DataFrame, channels: Sequence[str], window: int, marks: str = NO_MARKS
) -> DataFrame:
    """Like `model_blocks`, but with separate blocks per channel. Channels that cannot be standardized are dropped."""
    row_exprs = {"times": "ts"} | {
        f"_values_{index}": quoted(name) for index, name in enumerate(channels)
    }
    series_exprs = {
        "_means": f"array({', '.join(map(mean_of, channels))})",
        "_deviations": f"array({', '.join(map(deviation_of, channels))})",
    }
    values_template, n_marks = "_values_{}", "0"
    if marks != NO_MARKS:
        row_exprs["_marks"] = marks
        values_template, n_marks = (
            "flatten(zip_with(_marks, _values_{}, (mark, x) -> mark || array(x)))",
            "size(_marks[0])",
        )
    channel_structs = ", ".join(
        f"""struct({literal(name)} AS channel,
            array_repeat(0D, {n_marks}) || array(_means[{index}]) AS means,
            array_repeat(1D, {n_marks}) || array(_deviations[{index}]) AS deviations,
            {values_template.format(index)} AS `values`)"""
        for index, name in enumerate(channels)
    )
    blocks = pack_blocks(
        numbered, row_exprs, series_exprs, window, choose_block_size(window)
    )
    exploded_df = blocks.selectExpr(
        *(name for name in blocks.columns if not name.startswith("_")),
        f"inline(array({channel_structs}))",
    )
    return exploded_df.filter("element_at(deviations, -1) > 0").sortWithinPartitions(
        *CHANNEL_KEY
    )


def fit_candidates(blocks: DataFrame, specs: Sequence[FitSpec]) -> DataFrame:
    """Fit one candidate model per spec, penalty, series and channel that has at least one training sample."""
    specs_by_run = {spec.run_id: spec for spec in specs}

    def compute_moments(partition: Iterator[Record]) -> Iterator[Record]:
        for _, channel_group in groupby(partition, itemgetter(*CHANNEL_KEY)):
            totals: dict[str, Record] = {}
            for block in channel_group:
                for part in _compute_block_moments(block, specs):
                    totals[part["run_id"]] = _merge_moments(
                        totals.get(part["run_id"]), part
                    )
            yield from (total for total in totals.values() if np.ndim(total["moments"]))

    def solve(parts: Iterator[Record]) -> Iterator[Record]:
        for total in _sum_moments_by_model(parts):
            if total["train_cases"]:
                spec = specs_by_run[total["run_id"]]
                solutions = [
                    _create_forecaster(vars(spec)).solve(total["moments"], penalty)
                    for penalty in spec.penalties
                ]
                yield vars(spec) | total | {
                    "penalty": np.array(spec.penalties, float),
                    "parameters": np.array(solutions),
                }

    # Moments can be far larger than a short series, so skip the shuffle when one block holds all the training rows.
    train_blocks = blocks.filter("first_row < train_end").drop("times")
    is_single_block = F.expr("train_end <= owned")
    single_block_models = map_records(
        train_blocks.filter(is_single_block),
        lambda partition: solve(compute_moments(partition)),
        MODEL_COLUMNS,
    )
    moments = _partition_by_model(
        map_records(train_blocks.filter(~is_single_block), compute_moments, _MOMENTS)
    )
    return single_block_models.union(map_records(moments, solve, MODEL_COLUMNS))


def evaluate_split(blocks: DataFrame, models: DataFrame, split: str) -> DataFrame:
    """Return `cases`, `points`, `baseline_mse`, `mse` and `mae` for each model that has samples in the split.

    Errors are in scaled units.
    """

    def compute_block_errors(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            n_samples, error_sums = _sum_errors(record, split)
            if n_samples:
                yield record | {
                    "cases": n_samples,
                    "points": n_samples * record["pred_len"],
                    "sums": error_sums,
                }

    schema = f"{_KEY_COLUMNS}, penalty double, cases bigint, points bigint, sums array<double>"
    agg_exprs = {
        "cases": "sum(cases)",
        "points": "sum(points)",
        "baseline_mse": "sum(sums[0]) / sum(points)",
        "mse": "sum(sums[1]) / sum(points)",
        "mae": "sum(sums[2]) / sum(points)",
    }
    block_errors = map_records(
        _cut_to_split(
            _join_blocks_to_models(blocks.drop("times"), models, split), split
        ),
        compute_block_errors,
        schema,
    )
    return block_errors.groupBy(*_CANDIDATE_KEY).agg(*to_agg_columns(agg_exprs))


def validate_candidates(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's key, `penalty`, `val_cases` and `val_mse`, flagging the best per model as `chosen`."""
    metrics_df = evaluate_split(blocks, candidates, "val").selectExpr(
        *_CANDIDATE_KEY, "cases AS val_cases", "mse AS val_mse"
    )
    scored_df = candidates.select(*_CANDIDATE_KEY).join(
        metrics_df, _CANDIDATE_KEY, "left"
    )
    return mark_best(scored_df, MODEL_KEY, "val_mse", "penalty")


def select_best_models(candidates: DataFrame, validation_df: DataFrame) -> DataFrame:
    return candidates.join(validation_df.filter("chosen"), _CANDIDATE_KEY, "left_semi")


def fit_best(blocks: DataFrame, specs: Sequence[FitSpec]) -> DataFrame:
    """Fit all candidates and return the one that `validate_candidates` selects for each spec, series and channel.

    Candidates can be far larger than a short series. When one block holds all training and validation rows, they are
    compared within the task that fits them and only the best is emitted.
    """
    specs_by_run = {spec.run_id: spec for spec in specs}

    def fit_and_select(partition: Iterator[Record]) -> Iterator[Record]:
        for total in (
            total
            for block in partition
            for total in _compute_block_moments(block, specs)
            if total["train_cases"]
        ):
            spec = specs_by_run[total["run_id"]]
            candidates = {}
            val_mse = {}
            for penalty in map(float, spec.penalties):
                parameters = _create_forecaster(vars(spec)).solve(
                    total["moments"], penalty
                )
                candidates[penalty] = (
                    vars(spec) | total | {"penalty": penalty, "parameters": parameters}
                )
                n_samples, error_sums = _sum_errors(candidates[penalty], "val")
                val_mse[penalty] = (
                    error_sums[1] / (n_samples * spec.pred_len) if n_samples else np.nan
                )
            yield candidates[select_best_candidate(val_mse)]

    train_val_blocks = blocks.filter("first_row < val_end").drop("times")
    is_single_block = F.expr("val_end <= owned")
    multi_block_df = train_val_blocks.filter(~is_single_block)
    candidates_df = materialize(fit_candidates(multi_block_df, specs))
    single_block_models = map_records(
        train_val_blocks.filter(is_single_block), fit_and_select, MODEL_COLUMNS
    )
    return select_best_models(
        candidates_df, validate_candidates(multi_block_df, candidates_df)
    ).unionByName(single_block_models)


def predict_split(
    blocks: DataFrame,
    models: DataFrame,
    split: str,
    original_units: bool = False,
    with_times: bool = False,
) -> DataFrame:
    """Return one row per model and sample in a split, with `origin`, `preds`, `actuals` and optional step `times`.

    `last_input` is the channel's value at the forecast origin. With `original_units`, `last_input` and `actuals` are
    the raw input values, and the output also includes `train_mean`, which would be 0 in scaled units.
    """

    def predict(records: Iterator[Record]) -> Iterator[Record]:
        for record in _with_weights(records):
            mean, deviation = (
                (record["means"][-1], record["deviations"][-1])
                if original_units
                else (0.0, 1.0)
            )
            rows = (
                record["values"].reshape(-1, len(record["means"]))
                if original_units
                else standardize_block(record)
            )
            for starts, preds in _predict_batches(record, split):
                row_indices = (
                    starts[:, None]
                    + record["seq_len"]
                    - 1
                    + np.arange(record["pred_len"] + 1)
                )
                times = record["times"][row_indices]
                observed = rows[row_indices, -1]
                values = {
                    "preds": preds * deviation + mean,
                    "actuals": observed[:, 1:],
                    "last_input": observed[:, 0],
                }
                yield record | values | {
                    "origin": times[:, 0],
                    "times": times[:, 1:],
                    "train_mean": mean,
                }

    optional_fields = (
        ", times array<timestamp_ntz>" * with_times
        + ", train_mean double" * original_units
    )
    joined_df = _join_blocks_to_models(blocks, models, split).sortWithinPartitions(
        *_CANDIDATE_KEY
    )
    return map_records(
        joined_df, predict, f"{HORIZON_COLUMNS}, last_input double{optional_fields}"
    )


def predict_future(
    latest_df: DataFrame, models: DataFrame, passthrough_schema: str
) -> DataFrame:
    """Forecast the horizon after each series' latest rows as `scaled_preds` and `preds`.

    `latest_df` has one row per series and channel, with the flat unscaled `values` of the latest rows and the columns
    declared in the DDL string `passthrough_schema`. Series without a complete input window are skipped.
    """

    def predict(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            forecaster = _create_forecaster(record)
            rows = standardize_block(record)[-forecaster.seq_len :]
            if np.count_nonzero(~np.isnan(rows[:, -1])) == forecaster.seq_len:
                scaled = forecaster.features(
                    rows, np.zeros(1, int)
                ) @ forecaster.weights(record["parameters"])
                yield record | {
                    "scaled_preds": scaled,
                    "preds": scaled * record["deviations"][-1] + record["means"][-1],
                }

    schema = f"{_KEY_COLUMNS}, {passthrough_schema}, scaled_preds array<double>, preds array<double>"
    return map_records(latest_df.join(models, list(CHANNEL_KEY)), predict, schema)


def _create_forecaster(model: Record) -> LagRidge | StationaryRidge:
    return MODEL_FAMILIES[model["family"]](model["seq_len"], model["pred_len"])


def _compute_block_moments(block: Record, specs: Sequence[FitSpec]) -> Iterator[Record]:
    train_rows = standardize_block(block)[: block["train_end"] - block["first_row"]]
    for spec in specs:
        includes_channel = spec.channels is None or block["channel"] in spec.channels
        if includes_channel and block["train_end"] >= spec.seq_len + spec.pred_len:
            starts = find_window_starts(
                block,
                ~np.isnan(train_rows[:, -1]),
                "train",
                spec.seq_len,
                spec.pred_len,
            )
            moments = _create_forecaster(vars(spec)).moments(
                train_rows, starts, block["owned"]
            )
            yield block | {
                "run_id": spec.run_id,
                "train_cases": len(starts),
                "moments": moments,
            }


def _merge_moments(total: Record | None, part: Record) -> Record:
    return (
        part
        if total is None
        else total
        | {name: total[name] + part[name] for name in ("train_cases", "moments")}
    )


def _sum_moments_by_model(parts: Iterable[Record]) -> Iterator[Record]:
    """Sum partial moments per model, streaming one part at a time. `parts` must be sorted by model key."""
    for _, model_group in groupby(parts, itemgetter(*MODEL_KEY)):
        total = None
        for part in model_group:
            total = _merge_moments(total, part)
        yield total


def _partition_by_model(moments: DataFrame) -> DataFrame:
    """Repartition and sort by model key so that each model's partial moments are contiguous in one partition."""
    n_partitions = get_shuffle_partitions(moments.sparkSession)
    if n_partitions > MAX_MOMENTS_PER_SUM:
        salted_df = moments.repartition(
            *MODEL_KEY, F.pmod(F.spark_partition_id(), isqrt(n_partitions))
        )
        moments = map_records(
            salted_df.sortWithinPartitions(*MODEL_KEY), _sum_moments_by_model, _MOMENTS
        )
    return moments.repartition(*MODEL_KEY).sortWithinPartitions(*MODEL_KEY)


def _join_blocks_to_models(
    blocks: DataFrame, models: DataFrame, split: str
) -> DataFrame:
    """Join the blocks that overlap a split to their channel's models, keeping the models' scaling statistics."""
    split_start = _split_start_expr(split)
    split_blocks = blocks.filter(
        f"first_row < {split}_end AND first_row + size(`values`) div size(means) > {split_start}"
    )
    left_df = split_blocks.drop("means", "deviations")
    # Only a broadcast join needs an explicit repartition; a shuffle join already redistributes the blocks.
    if fits_broadcast(models):
        left_df = left_df.repartition(
            get_shuffle_partitions(blocks.sparkSession), *CHANNEL_KEY, "first_row"
        )
    joined_df = join_skew_aware(
        left_df, models, CHANNEL_KEY, "inner", spread_by=["first_row"], min_rows=1
    )
    return joined_df.filter(f"{split}_end - {split_start} >= pred_len")


def _split_start_expr(split: str) -> str:
    split_index = SPLITS.index(split)
    return f"{SPLITS[split_index - 1]}_end" if split_index else "0"


def _cut_to_split(joined_df: DataFrame, split: str) -> DataFrame:
    """Trim `values` to the rows covered by a split's windows, since each block is sent to Python once per model."""
    row_offset = f"greatest({_split_start_expr(split)} - seq_len - first_row, 0)"
    n_values = (
        f"least(({split}_end - first_row - {row_offset}) * size(means), size(`values`))"
    )
    values_expr = (
        f"slice(`values`, int({row_offset} * size(means)) + 1, int({n_values}))"
    )
    trim_exprs = {
        "values": values_expr,
        "first_row": f"first_row + {row_offset}",
        "owned": f"owned - {row_offset}",
    }
    return with_formulas(joined_df, trim_exprs)


def _with_weights(records: Iterable[Record]) -> Iterator[Record]:
    """Add `weights` to joined block-model records, computing them once per model. Input must be sorted by model."""
    for _, model_group in groupby(records, itemgetter(*_CANDIDATE_KEY)):
        first = next(model_group)
        weights_field = {
            "weights": _create_forecaster(first).weights(first["parameters"])
        }
        yield from (record | weights_field for record in chain([first], model_group))


def _predict_batches(
    record: Record, split: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window starts and scaled predictions for a block's samples, in batches."""
    rows, starts = _cases(record, split)
    for batch_starts in split_into_batches(starts):
        yield batch_starts, _create_forecaster(record).features(
            rows, batch_starts
        ) @ record["weights"]


def _sum_errors(record: Record, split: str) -> tuple[int, np.ndarray]:
    """Return a block's sample count and its sums of squared actuals, squared errors and absolute errors."""
    forecaster, (rows, starts) = _create_forecaster(record), _cases(record, split)
    if len(starts) == 0:
        return 0, np.zeros(3)
    squared_error_sum = abs_error_sum = 0.0
    for errors in forecaster.errors(record["parameters"], rows, starts):
        squared_error_sum += np.vdot(errors, errors)
        abs_error_sum += np.abs(errors, out=errors).sum()
    return len(starts), np.array(
        [forecaster.target_squares(rows, starts), squared_error_sum, abs_error_sum]
    )


def _cases(record: Record, split: str) -> tuple[np.ndarray, np.ndarray]:
    rows = standardize_block(record)
    return rows, find_window_starts(
        record, ~np.isnan(rows[:, -1]), split, record["seq_len"], record["pred_len"]
    )
