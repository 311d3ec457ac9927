"""Vectorized splitting of Arrow text batches into words or pieces, without creating a Python object for each one."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Intermediate arrays are many times larger than the input text, so process batches in chunks of about this size.
CHUNK_BYTES = 1 << 20
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def chunk_slices(row_sizes: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to roughly `CHUNK_BYTES`."""
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(row_sizes.fill_null(0).to_numpy()) // CHUNK_BYTES)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(row_sizes)])
        if stop > start
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of the `text` column."""
    for batch in batches:
        for row_slice in chunk_slices(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a binary array's bytes and the start offset of each value, followed by the end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int32)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in `lists.flatten()`, followed by the end offset."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit integers uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_and_dictionary_encode(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, pa.ListArray]:
    """Split texts before each byte flagged by `find_splits`. Return the distinct pieces and each text's piece indices.

    Most words in a batch are duplicates, so tokenizing each distinct piece once saves most of the work.
    """
    data, text_offsets = unpack_binary_array(texts)
    piece_starts = []
    for row_slice in chunk_slices(pc.binary_length(texts)):
        chunk, text_starts = unpack_binary_array(texts[row_slice])
        is_piece_start = find_splits(chunk)
        is_piece_start[text_starts[text_starts < len(chunk)]] = True
        piece_starts.append(
            np.flatnonzero(is_piece_start).astype(np.int32)
            + text_offsets[row_slice.start]
        )
    piece_offsets = np.concatenate([*piece_starts, text_offsets[-1:]])
    pieces = build_binary_array(data, piece_offsets).dictionary_encode()
    return pieces.dictionary, pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets), pieces.indices
    )


class WordIndex:
    """Index of the words in a chunk of texts, numbered consecutively across the chunk.

    A word is a run of non-space bytes after applying the `translation` table.
    """

    def __init__(self, texts: pa.Array, translation: bytes = WHITESPACE_TO_SPACE):
        data, text_offsets = unpack_binary_array(texts)
        self._data = data.tobytes().translate(translation)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert chunk-level word indices to positions within their own texts."""
        return (word_indices - self.bounds[self.rows[word_indices]]).astype(np.int32)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words that fits within a single text."""
        return np.flatnonzero(
            np.repeat(self.bounds[1:] - window_size, self.counts)
            >= np.arange(len(self.starts))
        )

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Return a signed 64-bit hash of the window starting at each word. Only valid at `window_starts` indices."""
        hashes = self._hashes.copy()
        for shift in range(1, window_size):
            hashes *= _GOLDEN_RATIO
            hashes[:-shift] += self._hashes[shift:]
        return hashes.view(np.int64)

    def joined(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> list[bytes]:
        """Join the words in each half-open index range with single spaces."""
        spans = zip(
            self.starts[start_indices].tolist(), self.ends[stop_indices - 1].tolist()
        )
        texts = (self._data[start:end] for start, end in spans)
        return [b" ".join(text.split()) if b"  " in text else text for text in texts]

    @cached_property
    def _hashes(self) -> np.ndarray:
        """Word hashes, from the length and first and last 8 bytes. Words over 16 bytes are hashed individually."""
        uint64_view = np.ndarray(
            len(self._data) + 1, "<u8", self._data + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = (
            mix64(hashes[over_8_bytes]) + uint64_view[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = np.fromiter(
            map(xxh64_intdigest, self.joined(over_16_bytes, over_16_bytes + 1)),
            np.uint64,
        )
        return mix64(hashes)
