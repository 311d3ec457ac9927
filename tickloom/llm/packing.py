"""Pack tokenized documents into fixed-length sequences with best-fit decreasing, and store them as binary matrices."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.text import quoted
from tickloom.llm.batches import build_binary_array, unpack_binary_array, list_offsets
from tickloom.llm.bpe import ByteLevelBpe
from tickloom.llm.frames import valid_utf8_bytes
from tickloom.workspace import escaped, materialize_to_parquet

_PACKED_ROW_DDL = (
    "matrix_id bigint, row_no int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_offsets array<bigint>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Layout of the packed sequences.

    `end_id`, if set, is appended to every document. Each matrix holds roughly `matrix_tokens` tokens.
    """

    length: int
    vocabulary_size: int
    end_id: int | None = None
    pad_id: int = 0
    matrix_tokens: int = 1 << 22

    def __post_init__(self):
        if self.length < 1 or not all(
            0 <= token_id < self.vocabulary_size
            for token_id in (self.end_id or 0, self.pad_id)
        ):
            raise ValueError(
                "Rows need room for a token, and the end and padding ids must be in the vocabulary."
            )

    @property
    def dtype(self) -> np.dtype:
        """The dtype of token ids and positions: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size, self.length) <= 1 << 16 else "<u4"
        )

    def as_matrix(self, rows: pa.Array) -> np.ndarray:
        """Return a 2D view of stored `input_ids` or `position_ids`, with one row per sequence."""
        return unpack_binary_array(rows)[0].view(self.dtype).reshape(-1, self.length)


def pack_sequences(
    docs: DataFrame,
    config: PackingConfig,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Pack tokenized documents and return one row per sequence, keyed by `matrix_id` and `row_no`.

    A document is split only if it exceeds the sequence length, into full sequences plus a remainder. `input_ids` and
    `position_ids` are binary; positions reset at each segment and are 0 for padding. `cu_seqlens` holds the segment
    boundaries, from 0 to the number of non-padding tokens. `doc_ids` and `doc_offsets` record the source of each
    segment, so packing is lossless.

    Each task packs its own partition, one matrix at a time. There is no shuffle and no key skew, but which documents
    share a sequence depends on the input partitioning. Segments of equal size keep their order.
    A null token array is treated as an empty document, which contributes only its `end_id`. Null tokens are skipped,
    and out-of-vocabulary ids raise an error. Duplicate rows and rows with null ids are packed like any other.
    """
    tokens = docs.select(
        F.col(quoted(id_column)).alias("id"),
        F.col(quoted(tokens_column)).alias("tokens"),
    )
    return tokens.mapInArrow(
        lambda batches: _pack_partition(batches, config), _build_row_schema(tokens)
    )


def pack_texts(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    config: PackingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack in a single pass, so unpacked token ids never leave the task.

    Equivalent to `bpe.encode` followed by `pack_sequences`.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["id"]
            for (tokens,) in tokenizer.encode_batch(batch["text"], ["token_ids"]):
                yield pa.record_batch({"id": doc_ids[: len(tokens)], "tokens": tokens})
                doc_ids = doc_ids[len(tokens) :]

    texts = docs.select(
        F.col(quoted(id_column)).alias("id"),
        valid_utf8_bytes(text_column).alias("text"),
    )
    return texts.mapInArrow(
        lambda batches: _pack_partition(encode_batches(batches), config),
        _build_row_schema(texts),
    )


def write_packed(packed_df: DataFrame, config: PackingConfig, path: str) -> DataFrame:
    """Write packed sequences to Parquet and return the stored DataFrame.

    Each matrix is written contiguously, and `config` is saved in the schema metadata.
    """
    return materialize_to_parquet(
        packed_df.withMetadata("input_ids", asdict(config)), path
    )


def read_packed(spark: SparkSession, path: str) -> tuple[DataFrame, PackingConfig]:
    """Read packed sequences, along with the config needed to decode them into matrices."""
    packed_df = spark.read.parquet(escaped(path))
    return packed_df, PackingConfig(**packed_df.schema["input_ids"].metadata)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items are placed largest first, each into the fullest bin it fits in."""
    bins = []
    open_bins = _CapacitySegmentTree(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, remaining = open_bins.take(sizes[item]) or (len(bins), capacity)
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if remaining > sizes[item]:
            open_bins.put(bin_index, remaining - sizes[item])
    return bins


class _CapacitySegmentTree:
    """Segment tree that indexes open bins by remaining capacity. Each node holds the maximum in its range."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._rows = defaultdict(list)

    def put(self, bin_index: int, remaining: int) -> None:
        self._rows[remaining].append(bin_index)
        self._update(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `size` and return its index and remaining capacity, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._first_leaf
        bin_index = self._rows[remaining].pop()
        self._update(remaining)
        return bin_index, remaining

    def _update(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._largest[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _build_row_schema(docs: DataFrame) -> StructType:
    return StructType.fromDDL(_PACKED_ROW_DDL).add(
        "doc_ids", ArrayType(docs.schema["id"].dataType)
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    for matrix_id, batch in enumerate(
        _rebatch_by_tokens(batches, config.matrix_tokens),
        TaskContext.get().partitionId() << 32,
    ):
        yield _pack_matrix(batch, matrix_id, config)


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents, flushing as soon as `target_tokens` is reached. Counts one end token per document."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        start = 0
        for stop, size in enumerate(np.diff(list_offsets(batch["tokens"])).tolist(), 1):
            buffered_tokens += size + 1
            if buffered_tokens >= target_tokens:
                yield pa.concat_batches([*buffer, batch[start:stop]])
                buffer, buffered_tokens, start = [], 0, stop
        buffer.append(pa.concat_batches([batch[start:]]))
    if buffered_tokens:
        yield pa.concat_batches(buffer)


def _concat_tokens(
    token_lists: pa.ListArray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all documents, including any end tokens, and the document boundaries."""
    flattened = token_lists.flatten()
    bounds = list_offsets(token_lists)
    if flattened.null_count:
        bounds -= np.searchsorted(
            np.flatnonzero(flattened.is_null().to_numpy(zero_copy_only=False)), bounds
        )
    tokens = flattened.drop_null().to_numpy()
    if tokens.min(initial=0) < 0 or tokens.max(initial=0) >= config.vocabulary_size:
        raise ValueError(
            f"Token ids must be between 0 and {config.vocabulary_size - 1}."
        )
    if config.end_id is None:
        return tokens.astype(config.dtype), bounds
    return np.insert(
        tokens.astype(config.dtype), bounds[1:], config.end_id
    ), bounds + np.arange(len(bounds))


def _pack_matrix(
    batch: pa.RecordBatch, matrix_id: int, config: PackingConfig
) -> pa.RecordBatch:
    tokens, bounds = _concat_tokens(batch["tokens"], config)
    segments = [
        (doc, offset, min(config.length, size - offset))
        for doc, size in enumerate(np.diff(bounds).tolist())
        for offset in range(0, size, config.length)
    ]
    bins = best_fit_decreasing([size for _, _, size in segments], config.length)
    rows = [[segments[item] for item in items] for items in bins]
    cu_seqlens = [
        list(accumulate((size for _, _, size in row), initial=0)) for row in rows
    ]
    input_ids = np.full((len(rows), config.length), config.pad_id, config.dtype)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(config.length, dtype=config.dtype)
    for row_no, row in enumerate(rows):
        for (doc, offset, size), start in zip(row, cu_seqlens[row_no]):
            input_ids[row_no, start : start + size] = tokens[bounds[doc] + offset :][
                :size
            ]
            position_ids[row_no, start : start + size] = position_range[:size]
    doc_indices, doc_offsets, _ = (
        np.array([segment for row in rows for segment in row], np.int64)
        .reshape(-1, 3)
        .T
    )
    row_segment_offsets = pa.array(accumulate(map(len, rows), initial=0), pa.int32())
    row_byte_offsets = np.arange(len(rows) + 1) * config.length * config.dtype.itemsize
    return pa.record_batch(
        {
            "matrix_id": np.full(len(rows), matrix_id),
            "row_no": np.arange(len(rows), dtype=np.int32),
            "input_ids": build_binary_array(input_ids.ravel(), row_byte_offsets),
            "position_ids": build_binary_array(position_ids.ravel(), row_byte_offsets),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_offsets": pa.ListArray.from_arrays(
                row_segment_offsets, pa.array(doc_offsets)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                row_segment_offsets, batch["id"].take(doc_indices)
            ),
        }
    )
