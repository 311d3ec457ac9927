"""Test that BPE token ids match an independent tokenizer and decode back to the original text."""

import random
import struct
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    to_multiset,
    stored_rows,
)
from tests.support import create_df
from tickloom.llm import bpe, reports
from tickloom.llm.inputs import BPE_FILE, resolve_tokenizer_path

FRAGMENTS = [
    *"aZ9 \n\t.'`@[{éß×٣東😀́ \u0085 　\x1c\x7f",
    "  ",
    "'s",
    "'ll",
    "the",
    "\r\n",
]


def test_ids_and_offsets_match_reference_for_mixed_character_classes(
    spark, in_small_pieces, tokenizer
):
    rng = random.Random(4)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 90))) for n in range(700)]
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_FILE)))
    encoded = sorted(
        collect_rows(
            bpe.encode(documents(spark, rows), tokenizer, list(bpe.OUTPUT_TYPES))
        )
    )
    for (_, text), (_, n_tokens, ids, packed, offsets, decoded) in zip(
        rows, encoded, strict=True
    ):
        assert ids == token_ids(text) and n_tokens == len(ids)
        assert packed == struct.pack(f"<{n_tokens}I", *ids) and decoded == text.encode()
        assert [
            (span["start"], span["stop"]) for span in offsets
        ] == reference_tokenizer.encode(text).offsets


def test_edge_case_rows_round_trip(odd_docs, tokenizer):
    decoded_df = bpe.encode(odd_docs, tokenizer).withColumn(
        "text", bpe.decode(F.col("token_ids"), tokenizer)
    )
    actual = collect_rows(
        decoded_df, "doc_id", "text", "token_ids", "n_tokens", passes_through=True
    )
    expected = [
        (doc_id, text or "", ids := token_ids(text), len(ids))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_decode_handles_partial_characters_and_unknown_ids(spark, tokenizer):
    emoji_ids = token_ids("a😀")
    id_lists = [emoji_ids, emoji_ids[:-1], [], [50256], None, [64, None], [-1], [10**6]]
    ids_df = create_df(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    decoders = (bpe.decode_bytes, bpe.decode, bpe.decode_tokens)
    decoded_df = ids_df.select(
        "n",
        *(decode(ids_df.ids, tokenizer).alias(decode.__name__) for decode in decoders),
    )
    assert [row[1:] for row in sorted(collect_rows(decoded_df))] == [
        ("a😀".encode(), "a😀", ["a", "", "😀"]),
        ("a😀".encode()[:-1], "a�", ["a", "�"]),
        (b"", "", []),
        (b"<|endoftext|>", "<|endoftext|>", ["<|endoftext|>"]),
        *[(None, None, None)] * 4,
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_rows(bpe.encode(corrupted_df, tokenizer), "token_ids") == [
        (token_ids("a�b"),)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        bpe.ByteLevelBpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_report_matches_reference_on_sample_documents(spark, tiny_dir):
    expected = []
    for doc_id, text in stored_rows(tiny_dir, "documents", "doc_id", "text"):
        ids = token_ids(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(collect_rows(reports.byte_bpe_round_trip(spark, tiny_dir))) == sorted(
        expected
    )
