"""Count unigram tokenizer tokens without materializing them."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickloom.llm.batches import (
    chunk_slices,
    split_and_dictionary_encode,
    unpack_binary_array,
    list_offsets,
)
from tickloom.llm.frames import valid_utf8_bytes

SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

_WORDS_PER_BATCH = 20_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores, usually log probabilities.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as a single token. `normalizer` is a serialized SentencePiece model used to normalize the text.
    If it is None, `▁` replaces each space and is prepended to the text.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a SentencePiece model file, which is only read on the driver.

        BPE models are also loaded as unigram vocabularies, so their counts can differ from those of BPE merging.
        """
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model_proto)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the highest-scoring segmentation of each text, without a shuffle.

    Scores are summed per word in double precision, and ties go to the path with the longer last piece, as in the
    unigram model of the `tokenizers` library. Null and empty texts have zero tokens, malformed bytes count as U+FFFD,
    and duplicate rows are preserved.
    """
    spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
    can_split_words = SPACE_MARKER in vocabulary.scores and not any(
        map(spans_words, vocabulary.scores)
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        find_boundaries = (
            _find_word_starts
            if can_split_words
            else lambda data: np.zeros(len(data), bool)
        )
        words, word_ids = split_and_dictionary_encode(
            _normalize_texts(texts, vocabulary.normalizer), find_boundaries
        )
        automaton = _build_automaton(
            vocabulary, set(str(unpack_binary_array(words)[0], "utf-8"))
        )
        tokens_per_word = np.fromiter(
            _viterbi_token_counts(_iter_strings(words), automaton), np.int64, len(words)
        )
        totals = []
        for chunk in chunk_slices(word_ids.value_lengths()):
            prefix_sums = np.concatenate(
                [[0], np.cumsum(tokens_per_word[word_ids[chunk].flatten().to_numpy()])]
            )
            totals.append(np.diff(prefix_sums[list_offsets(word_ids[chunk])]))
        return pa.array(np.concatenate(totals))

    return docs.withColumn("n_tokens", count_tokens_udf(valid_utf8_bytes(text_column)))


def _normalize_texts(texts: pa.Array, normalizer: bytes | None) -> pa.Array:
    values = (text.as_py() for text in texts)
    if normalizer is None:
        normalized = (
            text and (b" " + text).replace(b" ", SPACE_MARKER.encode())
            for text in values
        )
    else:
        normalized = map(
            SentencePieceProcessor(model_proto=normalizer).normalize, values
        )
    return pa.array(normalized, pa.binary(), size=len(texts))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first byte of each run of space markers."""
    first, second, third = SPACE_MARKER.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask


def _iter_strings(words: pa.Array) -> Iterator[str]:
    for start in range(0, len(words), _WORDS_PER_BATCH):
        yield from words.slice(start, _WORDS_PER_BATCH).cast(pa.string()).to_numpy(
            zero_copy_only=False
        )


def _build_automaton(
    vocabulary: UnigramVocabulary, characters: set[str]
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps pieces and unknown characters to `(length, score, n_tokens)`.

    An `n_tokens` of 0 marks an unknown character that is fused with adjacent unknown characters into one token.
    """
    automaton = ahocorasick.Automaton()
    unknown_score = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
    for character in characters:
        automaton.add_word(
            character,
            (
                1,
                unknown_score,
                len(character.encode()) if vocabulary.byte_fallback else 0,
            ),
        )
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    return automaton


def _viterbi_token_counts(
    words: Iterable[str], automaton: ahocorasick.Automaton
) -> Iterator[int]:
    """Yield the token count of each word's best segmentation, using Viterbi without backtracking.

    Each position stores the score and token count of the best path ending there; index -1 holds the empty path.
    Matches are ordered by end position, longest first, so the strict comparison breaks ties toward the longer piece.
    """
    for word in words:
        best_scores = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, n_tokens) in automaton.iter(word):
            prev_end = end - length
            path_score = best_scores[prev_end] + score
            if path_score > best_scores[end]:
                if not n_tokens:
                    n_tokens = last_unknown_end != prev_end
                    last_unknown_end = end
                best_scores[end] = path_score
                counts[end] = counts[prev_end] + n_tokens
        yield counts[-2]
