"""Naive reference implementations of the exact corpus operators."""

import base64
import re
from functools import cache

import tiktoken
from xxhash import xxh64_intdigest

from tickloom.llm.inputs import resolve_tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
        if shingle
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def group_fingerprints(
    fingerprints: list[int], max_distance: int = 2
) -> list[set[int]]:
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                (fingerprint ^ member).bit_count() <= max_distance for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


def near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return `(doc id, unsigned fingerprint, component id)` for each row."""
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    component_ids = {}
    for group in group_fingerprints(
        [fingerprint for _, fingerprint in doc_fingerprints]
    ):
        ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def find_contamination(
    rows: list[tuple], items: list[tuple], window: int = 10, containment: float = 1.0
) -> list[tuple]:
    """Return `(doc id, word count, matched word positions, matched item ids)` for each row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    def meets_containment(doc_ngram: tuple, item_ngram: tuple) -> bool:
        matches = [
            doc_ngram[start : start + 3] == item_ngram[start : start + 3]
            for start in range(max(len(item_ngram) - 2, 1))
        ]
        return len(doc_ngram) == len(item_ngram) and sum(matches) >= containment * len(
            matches
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                doc_ngram = words[start : start + length]
                for item_ngram in (
                    [doc_ngram] * (doc_ngram in ngram_index)
                    if containment == 1
                    else ngram_index
                ):
                    if meets_containment(doc_ngram, item_ngram):
                        matched_positions.update(range(start, start + length))
                        item_ids |= ngram_index[item_ngram]
        results.append(
            (doc_id, len(words), sorted(matched_positions), sorted(item_ids - {None}))
        )
    return results


def without_repeats(rows: list[tuple], window: int = 20) -> list[tuple]:
    """Return `(doc id, word count, removed word count, deduplicated text)` for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            None if text is None else deduped_text,
        )
    return [results[row] for row in rows]


@cache
def _build_tiktoken_encoding() -> tiktoken.Encoding:
    lines = resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(text: str | None) -> list[int]:
    return _build_tiktoken_encoding().encode_ordinary(text or "")


def decode_tokens(ids: list[int]) -> str:
    return _build_tiktoken_encoding().decode(ids)
