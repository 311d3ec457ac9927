"""Exact substring deduplication using a compacted De Bruijn graph.

Every window of k words is an edge, from the node of its first k - 1 words to the node of its last k - 1.

1. Identical windows share a minimizer, so only spans of windows whose minimizer occurs more than once enter the graph.
   Candidate spans with identical text form a single walk.
2. A node is a junction if the walks through it differ in their incoming or outgoing edge.
3. Joining the walks with the junctions splits them into unitigs: non-branching paths whose edges always occur
   together. A duplicate passage is then a single row, regardless of its length.
4. Each unitig is mapped back to its source offsets. Among unitigs with identical text, the first occurrence is kept.

Every window of a candidate span outside a first occurrence is a duplicate. Window hashes only generate candidates;
removal is decided by comparing the words or their SHA-256.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import quoted
from tickloom.llm.batches import (
    WordIndex,
    chunk_slices,
    unpack_binary_array,
    mix64,
    iter_text_chunks,
)
from tickloom.llm.frames import (
    document_key,
    select_keyed_texts,
    build_schema,
    with_arrow_columns,
    join_doc_results,
)
from tickloom.workspace import materialize

WINDOW_WORDS = 20
# Shorter minimizers produce fewer rows; longer ones let fewer false-positive windows into the graph.
_MINIMIZER_SHARE = 0.4
# Size of the per-task cache of minimizers already reported as duplicates.
_REMEMBERED_MINIMIZERS = 1 << 18
# Broadcast the top _BUSY_JUNCTIONS junctions with at least _BUSY_VISITS visits.
# Any junction beyond that limit accounts for at most 1 / _BUSY_JUNCTIONS of all visits.
_BUSY_VISITS = 1000
_BUSY_JUNCTIONS = 100_000


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the words of every window that already occurs in a document with a smaller id or earlier in the same text.

    Words are split on ASCII whitespace and compared without normalization, and duplicates are detected on the original
    input. Every row is returned with its new text, `n_words` before removal, `n_removed` and `removed_spans` (word
    ranges `[start, stop)`). With `keep_spacing`, the remaining text keeps its whitespace and line breaks; otherwise its
    words are joined by single spaces.

    Null text stays null and has no words. Null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts that share an id are separate documents, ordered by hash.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    candidate_spans = materialize(
        _find_candidate_spans(
            select_keyed_texts(docs, id_column, text_column), window_words
        )
    )
    first_occurrences = _find_first_occurrences(
        _build_unitigs(candidate_spans, window_words)
    )
    marks = candidate_spans.selectExpr("doc", "start", "stop", "1 AS sign").union(
        first_occurrences.selectExpr("*", "-1 AS sign")
    )
    marks_by_doc = materialize(
        marks.groupBy("doc").agg(
            F.collect_set(F.struct("start", "stop", "sign")).alias("marks")
        )
    )
    marked_docs, result_column = join_doc_results(
        docs, document_key(id_column, text_column), marks_by_doc
    )
    quoted_text_column = quoted(text_column)
    deduplicated = with_arrow_columns(
        marked_docs,
        [F.col(quoted_text_column).cast("binary"), F.col(result_column)["marks"]],
        lambda texts, marks: _remove_marked_spans(
            texts, marks, window_words, keep_spacing
        ),
        f"{quoted_text_column} binary, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>",
        without=[result_column],
    )
    column_order = dict.fromkeys(
        [
            *(name for name in docs.columns if name in deduplicated.columns),
            *deduplicated.columns,
        ]
    )
    return deduplicated.withColumn(
        text_column, F.col(quoted_text_column).cast("string")
    ).select(*map(quoted, column_order))


def _compute_minimizers(
    texts: DataFrame, window_words: int, minimizer_words: int
) -> DataFrame:
    """Return `(minimizer, owner, start, twice)` per run of windows that share a minimizer.

    `twice` is true if the same task has already detected the minimizer as a duplicate.
    """
    ngrams_per_window = window_words - minimizer_words + 1

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Initialize each slot with a value that maps to a different slot, so an empty slot is never a cache hit.
        duplicate_cache = ~np.arange(_REMEMBERED_MINIMIZERS)
        for chunk in iter_text_chunks(batches):
            words = WordIndex(chunk["text"])
            hashes = words.window_hashes(minimizer_words)
            windows = words.window_starts(window_words)
            min_positions = _sliding_argmin(hashes, ngrams_per_window)[windows]
            run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
            starts = windows[run_starts]
            minimizers = hashes[min_positions[run_starts]]
            doc_hashes = chunk["owner"].to_numpy()[words.rows[starts]]
            offsets = words.places(starts)
            distinct, first_indices, inverse, counts = np.unique(
                minimizers, return_index=True, return_inverse=True, return_counts=True
            )
            slots = distinct % len(duplicate_cache)
            is_cached = duplicate_cache[slots] == distinct
            is_duplicate = is_cached | (counts > 1)
            duplicate_cache[slots[is_duplicate]] = distinct[is_duplicate]
            # Only one row per minimizer keeps the real key. The others get synthetic keys to avoid skew from hot keys.
            keys = mix64((doc_hashes + offsets).view(np.uint64)).view(np.int64)
            keys[first_indices[~is_cached]] = distinct[~is_cached]
            yield pa.record_batch(
                {
                    "minimizer": keys,
                    "owner": doc_hashes,
                    "start": offsets,
                    "twice": is_duplicate[inverse],
                }
            )

    return texts.mapInArrow(
        extract_minimizers, "minimizer bigint, owner bigint, start int, twice boolean"
    )


def _find_candidate_spans(texts: DataFrame, window_words: int) -> DataFrame:
    """Return `(doc, start, stop, text)` spans covering all duplicate windows. Offsets refer to window starts."""
    minimizer_words = max(round(_MINIMIZER_SHARE * window_words), 1)
    ngrams_per_window = window_words - minimizer_words + 1

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordIndex(chunk["text"])
            rows = _list_parent_indices(chunk["starts"])
            starts = words.bounds[rows] + chunk["starts"].flatten().to_numpy()
            start, stop = _find_covered_ranges(
                starts,
                np.minimum(
                    starts + ngrams_per_window,
                    words.bounds[rows + 1] - window_words + 1,
                ),
            )
            text = pa.array(words.joined(start, stop + window_words - 1), pa.binary())
            offsets = {"start": words.places(start), "stop": words.places(stop)}
            yield pa.record_batch(
                {"doc": chunk["doc"].take(words.rows[start]), **offsets, "text": text}
            )

    texts = texts.withColumn("owner", F.xxhash64("doc"))
    minimizers = _compute_minimizers(texts.drop("doc"), window_words, minimizer_words)
    duplicate_minimizers = minimizers.selectExpr(
        "*", "count(*) OVER (PARTITION BY minimizer) AS uses"
    ).filter("twice OR uses > 1")
    candidate_starts = materialize(
        duplicate_minimizers.groupBy("owner").agg(
            F.collect_set("start").alias("starts")
        )
    )
    schema = build_schema(texts, "doc", "start int, stop int, text binary")
    return texts.join(candidate_starts, "owner").mapInArrow(extract_spans, schema)


def _build_unitigs(candidate_spans: DataFrame, window_words: int) -> DataFrame:
    """Return `(doc, start, stop, digest)` unitigs by splitting each distinct span's first occurrence at junctions."""
    node_words = window_words - 1

    def generate_node_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordIndex(chunk["text"])
            nodes = words.window_starts(node_words)
            edge_starts = words.window_starts(window_words)
            # Positions with no edge hold the sentinel 0, so a walk's endpoints count as distinct in- and out-edges.
            edges = np.zeros(len(words.starts) + 1, np.uint64)
            edges[edge_starts] = words.window_hashes(window_words).view(np.uint64)[
                edge_starts
            ]
            edge_pair_hashes = (mix64(edges[nodes - 1]) + edges[nodes]).view(np.int64)
            positions = {
                "walk": chunk["walk"].take(words.rows[nodes]),
                "step": words.places(nodes),
            }
            yield pa.record_batch(
                {
                    "node": words.window_hashes(node_words)[nodes],
                    "turn": edge_pair_hashes,
                    **positions,
                }
            )

    def split_at_junctions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordIndex(chunk["text"])
            junctions = (
                words.bounds[_list_parent_indices(chunk["steps"])]
                + chunk["steps"].flatten().to_numpy()
            )
            split_points = np.unique(
                np.concatenate(
                    [words.bounds[:-1], junctions, words.bounds[1:] - node_words]
                )
            )
            same_walk = words.rows[split_points[:-1]] == words.rows[split_points[1:]]
            start, stop = split_points[:-1][same_walk], split_points[1:][same_walk]
            rows = words.rows[start]
            source_offsets = chunk["start"].to_numpy()[rows]
            offsets = {
                "start": source_offsets + words.places(start),
                "stop": source_offsets + words.places(stop),
            }
            digests = pa.array(
                [
                    sha256(text).digest()
                    for text in words.joined(start, stop + node_words)
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"doc": chunk["doc"].take(rows), **offsets, "digest": digests}
            )

    distinct_spans = candidate_spans.groupBy("text").agg(
        F.min(F.struct("doc", "start")).alias("source")
    )
    walks = materialize(
        distinct_spans.select(
            F.monotonically_increasing_id().alias("walk"), "source.*", "text"
        )
    )
    node_visits = walks.select("walk", "text").mapInArrow(
        generate_node_visits, "node bigint, turn bigint, walk bigint, step int"
    )
    junction_steps = (
        _filter_junction_visits(node_visits)
        .groupBy("walk")
        .agg(F.collect_list("step").alias("steps"))
    )
    schema = build_schema(walks, "doc", "start int, stop int, digest binary")
    return walks.join(junction_steps, "walk", "left").mapInArrow(
        split_at_junctions, schema
    )


def _filter_junction_visits(node_visits: DataFrame) -> DataFrame:
    """Keep only the visits to junction nodes. Hot join keys are salted to avoid skew."""
    node_stats = node_visits.groupBy("node").agg(
        F.expr("min(turn) != max(turn) AS branches"), F.count("*").alias("visits")
    )
    junctions = materialize(node_stats.filter("branches").select("node", "visits"))
    hot_junctions = (
        junctions.filter(F.col("visits") >= _BUSY_VISITS)
        .orderBy(F.desc("visits"), "node")
        .limit(_BUSY_JUNCTIONS)
    )
    flagged = node_visits.join(
        F.broadcast(hot_junctions.selectExpr("node", "true AS busy")), "node", "left"
    )
    salted = flagged.withColumn("node", F.expr("if(busy, xxhash64(walk, step), node)"))
    return salted.join(junctions, "node", "left").filter("busy OR visits IS NOT NULL")


def _find_first_occurrences(unitigs: DataFrame) -> DataFrame:
    earliest = unitigs.groupBy("digest").agg(
        F.min(F.struct("doc", "start", "stop")).alias("source")
    )
    return earliest.select("source.*")


def _remove_marked_spans(
    texts: pa.Array, marks: pa.ListArray, window_words: int, keep_spacing: bool
) -> Iterator[list[pa.Array]]:
    for chunk in chunk_slices(pc.binary_length(texts)):
        words = WordIndex(texts[chunk])
        starts, stops, signs = (
            field.to_numpy() for field in marks[chunk].flatten().flatten()
        )
        text_starts = words.bounds[_list_parent_indices(marks[chunk])]
        duplicate_starts, duplicate_stops = _find_covered_ranges(
            text_starts + starts, text_starts + stops, signs
        )
        # Shift each text by its row index so that spans from adjacent texts are not merged.
        shifts = words.rows[duplicate_starts]
        start, stop = _find_covered_ranges(
            duplicate_starts + shifts, duplicate_stops + window_words - 1 + shifts
        )
        rows = shifts[np.searchsorted(duplicate_starts + shifts, start)]
        start, stop = start - rows, stop - rows
        cleaned_texts = _remove_word_spans(texts[chunk], words, rows, start, stop)
        if not keep_spacing:
            cleaned_texts = [text and b" ".join(text.split()) for text in cleaned_texts]
        spans = pa.StructArray.from_arrays(
            [words.places(start), words.places(stop - 1) + 1], ["start", "stop"]
        )
        removed_counts = np.bincount(rows, stop - start, len(cleaned_texts)).astype(
            np.int64
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(cleaned_texts) + 1)), spans
        )
        yield [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(words.counts),
            pa.array(removed_counts),
            spans_per_text,
        ]


def _remove_word_spans(
    texts: pa.Array,
    words: WordIndex,
    rows: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> list:
    """Remove each word span with its trailing whitespace, and also its leading whitespace if it ends the text."""
    cleaned_texts = texts.to_pylist()
    text_starts = unpack_binary_array(texts)[1][rows]
    byte_ranges = np.column_stack(
        [words.starts[start] - text_starts, words.ends[stop - 1] - text_starts]
    )
    affected_rows, first_indices = np.unique(rows, return_index=True)
    for row, spans in zip(
        affected_rows.tolist(), np.split(byte_ranges, first_indices[1:])
    ):
        text, boundaries = cleaned_texts[row], [*spans.ravel().tolist(), None]
        fragments = [
            text[begin:end].lstrip()
            for begin, end in zip(boundaries[1::2], boundaries[2::2])
        ]
        joined = b"".join([text[: boundaries[0]], *fragments])
        cleaned_texts[row] = joined if fragments[-1] else joined.rstrip()
    return cleaned_texts


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return, for each position i, the index of the minimum of `values[i : i + window_size]`. Ties go to the first."""
    minimums = values.copy()
    offsets = np.zeros(len(values), np.int32)
    for shift in range(1, window_size):
        np.maximum(
            offsets[:-shift],
            (values[shift:] < minimums[:-shift]) * np.int32(shift),
            out=offsets[:-shift],
        )
        np.minimum(minimums[:-shift], values[shift:], out=minimums[:-shift])
    return np.arange(len(values)) + offsets


def _find_covered_ranges(
    starts: np.ndarray, stops: np.ndarray, signs: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges in which the signs of the overlapping input ranges sum to more than 0."""
    weights = (stops > starts) * signs
    boundaries, inverse = np.unique(
        np.concatenate([starts, stops]), return_inverse=True
    )
    is_covered = (
        np.cumsum(np.bincount(inverse, np.concatenate([weights, -weights]))) > 0
    )
    transitions = boundaries[np.diff(is_covered, prepend=False)]
    return transitions[::2], transitions[1::2]


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each value in `lists.flatten()`."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
