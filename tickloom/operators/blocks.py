"""Pack series into overlapping blocks, the unit of work for extracting, fitting and scoring sliding windows.

A block owns the windows that start in its rows and includes the overlap rows needed to complete them. This spreads a
series of any length across many tasks and avoids shuffling the windows, which are about 100x the size of the readings.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.text import quoted
from tickloom.operators.columns import to_agg_columns, to_select_exprs
from tickloom.operators.splits import SPLITS, with_split_ranges
from tickloom.session import limit_arrow_batch_size, get_shuffle_partitions

Record = dict[str, Any]

VALUES_PER_BATCH = 500_000
# Each buffered record has about 1 KB of Python object overhead, however few values it holds.
RECORDS_PER_BATCH = 1000


def pack_blocks(
    numbered_df: DataFrame,
    row_exprs: Mapping[str, str],
    series_exprs: Mapping[str, str],
    window: int,
    block_size: int,
) -> DataFrame:
    """Group row-numbered readings into one row per block, with enough overlap for windows of up to `window` rows.

    Each block has `series_id`, `first_row`, the `owned` row count, the end of each split, a column for each of
    `series_exprs`, and an array in row order for each of `row_exprs`.
    """
    constants = {f"{split}_end": f"{split}_end" for split in SPLITS} | dict(
        series_exprs
    )
    block_ids_expr = f"sequence(greatest(row_no - {window - 1}, 0) div {block_size}, row_no div {block_size})"
    exploded_df = numbered_df.selectExpr(
        "*", f"explode({block_ids_expr}) AS _block"
    ).selectExpr(
        "series_id",
        f"_block * {block_size} AS first_row",
        f"struct(row_no, {', '.join(to_select_exprs(row_exprs))}) AS row",
        f"if(row_no = _block * {block_size}, struct({', '.join(to_select_exprs(constants))}), NULL) AS constants",
    )
    return (
        exploded_df.repartition(
            get_shuffle_partitions(numbered_df.sparkSession), "series_id", "first_row"
        )
        .groupBy("series_id", "first_row")
        .agg(
            *to_agg_columns(
                {
                    "rows": "sort_array(collect_list(row))",
                    "constants": "first(constants, true)",
                }
            )
        )
        .selectExpr(
            "series_id",
            "first_row",
            f"least(size(rows), {block_size}) AS owned",
            "constants.*",
            *to_select_exprs({name: f"rows.{quoted(name)}" for name in row_exprs}),
        )
    )


def window_starts(blocks: DataFrame, seq_len: int, pred_len: int) -> DataFrame:
    """Explode each block into one row per window it owns within each `split`. Blocks must have a `times` array.

    `sample_no` is the window's zero-based index in its split, and `start` is its offset in the block's arrays. Slice
    those arrays immediately after this call so that Spark fuses the two steps and never copies the block.
    """
    window = seq_len + pred_len
    min_start = "greatest(split_start - first_row, 0)"
    max_start = (
        f"least(owned - 1, size(times) - {window}, split_end - first_row - {window})"
    )
    split_blocks = with_split_ranges(blocks, seq_len).where(
        f"{min_start} <= {max_start}"
    )
    starts_df = split_blocks.selectExpr(
        "*", f"explode(sequence(int({min_start}), int({max_start}))) AS start"
    )
    return starts_df.selectExpr("*", "first_row + start - split_start AS sample_no")


def slice_window(array_expr: str, offset: int, length: int) -> str:
    """Return a SQL expression for `length` elements of a block's array, starting at `offset` within the window."""
    return f"slice({array_expr}, start + {offset + 1}, {length})"


def map_records(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows, passed as dicts with array columns as NumPy views.

    `func` yields dicts, which are buffered into Arrow batches. An array with one more dimension than its column is
    exploded into multiple rows, repeating the record's other values. NaN represents null in both input and output.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_values = [], 0
        for record in func(
            record for batch in batches for record in _iter_records(batch)
        ):
            buffer.append([_copy_if_view(record[name]) for name in spark_schema.names])
            n_values += sum(getattr(value, "size", 1) for value in buffer[-1])
            if n_values >= VALUES_PER_BATCH or len(buffer) >= RECORDS_PER_BATCH:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, n_values = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def standardize_block(block: Record) -> np.ndarray:
    """Reshape a block's flat `values` into a matrix and standardize it with the block's `means` and `deviations`."""
    deviations = np.where(block["deviations"] > 0, block["deviations"], np.nan)
    return (block["values"].reshape(-1, len(deviations)) - block["means"]) / deviations


def find_window_starts(
    block: Record, valid_mask: np.ndarray, split: str, seq_len: int, pred_len: int
) -> np.ndarray:
    """Return the start offsets of the windows that a block owns within a split and that contain only valid rows."""
    window = seq_len + pred_len
    split_index = SPLITS.index(split)
    split_start = (
        block[f"{SPLITS[split_index - 1]}_end"] - seq_len if split_index else 0
    )
    end_offset = min(block[f"{split}_end"] - block["first_row"], len(valid_mask))
    starts = np.arange(
        max(split_start - block["first_row"], 0),
        min(block["owned"], end_offset - window + 1),
    )
    valid_cumsum = np.concatenate(([0], np.cumsum(valid_mask)))
    return starts[valid_cumsum[starts + window] - valid_cumsum[starts] == window]


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    columns = []
    for column in batch.columns:
        if isinstance(column, (pa.ListArray, pa.LargeListArray)):
            values, offsets = (
                column.values.to_numpy(zero_copy_only=False),
                column.offsets.to_numpy(),
            )
            columns.append(
                [values[start:end] for start, end in zip(offsets, offsets[1:])]
            )
        else:
            columns.append(column.to_pylist())
    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*columns))


def _copy_if_view(value: Any) -> Any:
    """Copy a NumPy view before buffering it, since even a small view keeps its entire input batch in memory."""
    return (
        value.copy()
        if isinstance(value, np.ndarray) and value.base is not None
        else value
    )


def _to_record_batch(records: list[list], schema: pa.Schema) -> pa.RecordBatch:
    is_list = [pa.types.is_list(field.type) for field in schema]
    row_counts = [
        next(
            (
                len(value)
                for value, column_ndim in zip(record, is_list)
                if getattr(value, "ndim", 0) > column_ndim
            ),
            1,
        )
        for record in records
    ]
    columns = [
        _build_arrow_column(values, row_counts, field.type)
        for values, field in zip(zip(*records), schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _build_arrow_column(
    values: tuple, row_counts: list[int], data_type: pa.DataType
) -> pa.Array:
    if pa.types.is_list(data_type):
        widths = [value.shape[-1] for value in values]
        flat = np.concatenate(
            [
                np.broadcast_to(*args).ravel()
                for args in zip(values, zip(row_counts, widths))
            ]
        )
        offsets = np.concatenate(
            ([0], np.repeat(widths, row_counts).cumsum()), dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(flat, data_type.value_type, from_pandas=True), data_type
        )
    if any(getattr(value, "ndim", 0) for value in values):
        return pa.array(
            np.concatenate(list(map(np.broadcast_to, values, row_counts))),
            data_type,
            from_pandas=True,
        )
    return pa.array(values, data_type, from_pandas=True).take(
        np.repeat(np.arange(len(values)), row_counts)
    )
