"""Encode text to token IDs and decode it back with a byte-level BPE tokenizer."""

import codecs
import json
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    chunk_slices,
    build_binary_array,
    split_and_dictionary_encode,
    unpack_binary_array,
    list_offsets,
)
from tickloom.llm.frames import valid_utf8_bytes, with_arrow_columns

OUTPUT_TYPES = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: int, stop: int>>",
    "decoded": "binary",
}

_PIECES_PER_BATCH = 1000


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    printable = {
        *range(ord("!"), ord("~") + 1),
        *range(ord("¡"), ord("¬") + 1),
        *range(ord("®"), ord("ÿ") + 1),
    }
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class ByteLevelBpe:
    """Tokenizer loaded from a `tokenizers` JSON file. It is serialized with tasks, so executors don't need the file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level_bpe = (
            config["model"]["type"] == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
        )
        if (
            not is_byte_level_bpe
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer["use_regex"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that splits words and leaves texts unchanged."
            )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(byte_level_alphabet())
        }
        regular_tokens = (
            item
            for item in config["model"]["vocab"].items()
            if item[0] not in self.special_ids
        )
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in regular_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.token_bytes = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._definition = json.dumps(
            config | {"added_tokens": [], "truncation": None, "padding": None}
        )

    def encode_batch(
        self, texts: pa.Array, outputs: Sequence[str]
    ) -> Iterator[list[pa.Array]]:
        """Encode a batch of UTF-8 texts, yielding the requested `OUTPUT_TYPES` columns for each chunk of rows."""
        pieces, piece_indices = split_and_dictionary_encode(texts, _find_safe_splits)
        encoded_pieces = self._encode_pieces(pieces)
        for row_slice in chunk_slices(pc.binary_length(texts)):
            ids_per_piece = encoded_pieces.take(piece_indices[row_slice].flatten())
            ids = pa.ListArray.from_arrays(
                list_offsets(ids_per_piece)[list_offsets(piece_indices[row_slice])],
                ids_per_piece.flatten(),
            )
            yield [self._output(name, texts[row_slice], ids) for name in outputs]

    def _output(self, name: str, texts: pa.Array, ids: pa.ListArray) -> pa.Array:
        match name:
            case "n_tokens":
                return ids.value_lengths().cast(pa.int64())
            case "packed_ids":
                return build_binary_array(
                    ids.flatten().to_numpy().astype("<u4"), 4 * list_offsets(ids)
                )
            case "offsets":
                return self._offsets(texts, ids)
            case "decoded":
                return _decode_to_bytes(ids, self.token_bytes)
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token IDs. Tokens cover the input exactly, so their byte lengths map them to pieces."""
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(pieces), _PIECES_PER_BATCH):
            batch = (
                pieces.slice(start, _PIECES_PER_BATCH)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return pa.ListArray.from_arrays(
            np.searchsorted(self._byte_bounds(ids), unpack_binary_array(pieces)[1]), ids
        )

    def _offsets(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        data, text_offsets = unpack_binary_array(texts)
        cum_char_counts = np.concatenate(
            [[0], np.cumsum(data & 0xC0 != 0x80)], dtype=np.int32
        )
        text_char_starts = np.repeat(
            cum_char_counts[text_offsets[:-1]], ids.value_lengths().to_numpy()
        )
        byte_offsets = self._byte_bounds(ids.flatten().to_numpy())
        spans = [
            cum_char_counts[byte_offsets[:-1] + 1] - 1 - text_char_starts,
            cum_char_counts[byte_offsets[1:]] - text_char_starts,
        ]
        return pa.ListArray.from_arrays(
            ids.offsets, pa.StructArray.from_arrays(spans, ["start", "stop"])
        )

    def _byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.diff(unpack_binary_array(self.token_bytes)[1])[ids])]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


def encode(
    docs_df: DataFrame,
    tokenizer: ByteLevelBpe,
    outputs: Sequence[str] = ("n_tokens", "token_ids"),
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the text column and replace it with the requested `OUTPUT_TYPES` columns, in one pass with no shuffle.

    `packed_ids` holds the `token_ids` as little-endian unsigned 32-bit integers. `offsets` holds each token's character
    span `[start, stop)`; a character split across tokens is included in each of their spans. `decoded` is the result of
    `decode_bytes` on the IDs, for round-trip checks. Null and empty texts produce no tokens, malformed bytes are
    encoded as U+FFFD, special token strings are treated as plain text, and duplicate rows are preserved.
    """
    output_schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    text_bytes = valid_utf8_bytes(text_column)
    return with_arrow_columns(
        docs_df,
        [text_bytes],
        lambda texts: tokenizer.encode_batch(texts, outputs),
        output_schema,
        [text_column],
    )


def decode_bytes(ids: Column, tokenizer: ByteLevelBpe) -> Column:
    """Decode an array of token IDs to bytes. Return null if the array is null or contains a null or unknown ID."""
    token_bytes = tokenizer.token_bytes

    @F.arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        row_slices = chunk_slices(id_lists.value_lengths())
        return pa.concat_arrays(
            [
                _decode_to_bytes(id_lists[row_slice], token_bytes)
                for row_slice in row_slices
            ]
        )

    return to_bytes(ids)


def decode(ids: Column, tokenizer: ByteLevelBpe) -> Column:
    """Decode token IDs to a string. Characters split across tokens are reassembled; truncated ones become U+FFFD."""
    return F.make_valid_utf8(decode_bytes(ids, tokenizer).cast("string"))


def decode_tokens(ids: Column, tokenizer: ByteLevelBpe) -> Column:
    """Like `decode`, but return one string per token. A split character is assigned to the token that completes it."""
    token_bytes = tokenizer.token_bytes

    def decode_incrementally(tokens: list[bytes]) -> list[str]:
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        return [
            decoder.decode(token, final=position == len(tokens))
            for position, token in enumerate(tokens, 1)
        ]

    @F.arrow_udf("array<string>")
    def to_texts(id_lists: pa.Array) -> pa.Array:
        decoded_chunks = []
        for row_slice in chunk_slices(id_lists.value_lengths()):
            texts = [
                tokens and decode_incrementally(tokens)
                for tokens in _lookup_token_bytes(
                    id_lists[row_slice], token_bytes
                ).to_pylist()
            ]
            decoded_chunks.append(pa.array(texts, pa.list_(pa.string())))
        return pa.concat_arrays(decoded_chunks)

    return to_texts(ids)


def _decode_to_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    tokens = _lookup_token_bytes(id_lists, token_bytes)
    data, offsets = unpack_binary_array(tokens.values)
    return pc.if_else(
        tokens.is_valid(),
        build_binary_array(data, offsets[list_offsets(id_lists)]),
        None,
    )


def _lookup_token_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.ListArray:
    """Look up the bytes of each token ID, returning null for any list that cannot be decoded."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = list_offsets(id_lists)
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    unknown_positions = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    is_invalid = pc.or_(
        id_lists.is_null(),
        pa.array(np.diff(np.searchsorted(unknown_positions, offsets)) > 0),
    )
    return pa.ListArray.from_arrays(offsets, tokens, mask=is_invalid)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the tokenizer always splits, regardless of context.

    These are any ASCII non-letter after an ASCII letter, and a space or line feed after a character that cannot be
    whitespace (visible ASCII, or U+00C0 to U+07FF). The tokenizer finds the remaining splits itself.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letter, after_visible = np.zeros((2, len(data)), bool)
    after_letter[1:] = is_letter[:-1]
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return after_letter & ~is_letter & (data < 0x80) | after_visible & (
        (data == ord(" ")) | (data == ord("\n"))
    )
