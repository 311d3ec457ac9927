"""Tests that token counts match reference unigram tokenizers."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    to_multiset,
    stored_rows,
)
from tickloom.llm import reports
from tickloom.llm.inputs import PIECES_FILE, resolve_tokenizer_path
from tickloom.llm.unigram import UnigramVocabulary, count_tokens

# Appended to a SentencePiece model file, this protobuf field sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(resolve_tokenizer_path(PIECES_FILE))


def reference_token_counts(vocabulary, rows):
    max_score = max(vocabulary.scores.values())
    reserved_pieces = [
        ("\U0010ffff", max_score),
        *((f"<0x{byte:02X}>", max_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_pieces, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows]


def test_tie_break_prefers_longer_last_piece_even_with_more_tokens(spark):
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    counts_df = count_tokens(
        documents(spark, [(1, "abcd"), (2, "abc")]), UnigramVocabulary(scores)
    )
    assert sorted(collect_rows(counts_df, "doc_id", "n_tokens")) == [(1, 4), (2, 2)]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "letters", ["abc", "abc▁"], ids=["pieces within words", "pieces across words"]
)
def test_matches_reference_with_ties_and_unknown_characters(
    spark, in_small_pieces, byte_fallback, letters
):
    rng = random.Random(5)
    pieces = [
        rng.choice("▁abc") + "".join(rng.choices(letters, k=rng.randrange(4)))
        for _ in range(60)
    ]
    scores = {
        piece: -float(len(piece) + rng.randrange(2))
        for piece in [*pieces, "▁", "▁▁", "éa", "bz"]
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    rows = [(n, "".join(rng.choices("aaabbbccc  éz", k=n % 70))) for n in range(300)]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert sorted(
        collect_rows(counts_df, "doc_id", "n_tokens")
    ) == reference_token_counts(vocabulary, rows)


def test_handles_edge_case_rows(odd_docs, vocabulary):
    actual = collect_rows(
        count_tokens(odd_docs, vocabulary), "doc_id", "n_tokens", passes_through=True
    )
    assert to_multiset(actual) == to_multiset(
        reference_token_counts(vocabulary, EDGE_CASE_ROWS)
    )


def test_token_count_report_on_sample_documents(spark, tiny_dir, vocabulary):
    expected = reference_token_counts(
        vocabulary, stored_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert sorted(
        collect_rows(reports.unigram_token_counts(spark, tiny_dir))
    ) == sorted(expected)


def test_sentence_token_counts_match_sentencepiece(spark, tiny_dir, tmp_path):
    # SentencePiece sums scores in float32, where this model's -1e9 score for spaces would round away all other scores.
    serialized = (
        resolve_tokenizer_path(PIECES_FILE)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    )
    (path := tmp_path / "unigram.model").write_bytes(
        serialized + UNIGRAM_MODEL_TYPE_PROTO
    )
    texts = stored_rows(tiny_dir, "documents", "text")
    rows = list(
        enumerate(
            sentence
            for (text,) in texts
            for sentence in text.split(".")
            if len(sentence) < 400
        )
    )
    counts_df = count_tokens(
        documents(spark, rows), UnigramVocabulary.from_sentencepiece(path)
    )
    model = SentencePieceProcessor(model_file=str(path))
    assert sorted(collect_rows(counts_df, "doc_id", "n_tokens")) == [
        (doc_id, len(model.encode(text))) for doc_id, text in rows
    ]
