"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. Any text that contains enough of them must contain at
least one shingle from the window's prefix: the few that are rarest in the corpus. Only prefix shingles are joined with
the documents. Candidate matches whose window fits within the document are then verified by comparing the actual words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import WordIndex, chunk_slices, iter_text_chunks
from tickloom.llm.frames import (
    raw_bytes,
    document_key,
    select_keyed_texts,
    build_schema,
    unique_column_name,
    join_doc_results,
)
from tickloom.operators.joins import join_skew_aware
from tickloom.workspace import materialize

MAX_FILTER_BITS = 1 << 28

_FILTER_BITS_PER_SHINGLE = 512
# Words consist of ASCII letters, digits and any non-ASCII characters. Only A-Z is lowercased.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching document text against a benchmark item.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. It matches a document
    span of the same length that has at least the `containment` fraction of its shingles at the same positions.
    A containment of 1 requires an exact match.
    """

    window_words: int = 10
    containment: float = 1.0
    shingle_words: int = 3

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word at least, and containment must be above 0 and up to 1."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with the words that match a window of a `benchmark` item `(item_id, text)`.

    Adds `n_words`, `hit_words` (zero-based word positions), `item_ids` (sorted and distinct) and `contaminated`.
    Documents and items whose text is null or has no words never match. Each row is evaluated on its own text, even if
    its id is null or duplicated. An item with a null id still contributes to `hit_words`, but not to `item_ids`.
    """
    results = _find_contaminated_docs(
        select_keyed_texts(docs, id_column, text_column), benchmark, config
    )
    with_word_counts = docs.withColumn("n_words", _word_count(raw_bytes(text_column)))
    joined, result_column = join_doc_results(
        with_word_counts, document_key(id_column, text_column), results
    )
    array_columns = {
        name: F.coalesce(F.col(result_column)[name], F.array())
        for name in ("hit_words", "item_ids")
    }
    return joined.withColumns(
        array_columns | {"contaminated": F.col(result_column).isNotNull()}
    ).drop(result_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, and return the rest unchanged."""
    results = _find_contaminated_docs(
        select_keyed_texts(docs, id_column, text_column), benchmark, config
    )
    join_key = unique_column_name(docs, "doc")
    keyed_docs = docs.withColumn(join_key, document_key(id_column, text_column))
    return keyed_docs.join(
        results.select(F.col("doc").alias(join_key)), join_key, "left_anti"
    ).drop(join_key)


def _find_contaminated_docs(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `(doc, hit_words, item_ids)` for each contaminated document."""
    shingles = materialize(
        _build_window_shingles(benchmark, config.window_words, config.shingle_words)
    )
    prefixes = materialize(_select_prefix_shingles(shingles, texts, config.containment))
    per_doc = _find_window_matches(texts, prefixes, config.window_words).groupBy("doc")
    hit_words = _collect_sorted_union(F.expr("sequence(start, start + length - 1)"))
    return materialize(
        per_doc.agg(
            hit_words.alias("hit_words"),
            _collect_sorted_union(F.col("item_ids")).alias("item_ids"),
        )
    )


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter that drops nearly all non-matching corpus shingles before the shuffle.

    The bitmap is capped at `MAX_FILTER_BITS`. An oversized benchmark causes more false positives, but never false
    negatives.
    """

    bitmap: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        num_shingles, widths = shingles.agg(
            F.approx_count_distinct("shingle"), F.collect_set("width")
        ).first()
        num_bits = min(
            1 << (_FILTER_BITS_PER_SHINGLE * (num_shingles + 1)).bit_length(),
            MAX_FILTER_BITS,
        )
        per_cell = shingles.groupBy(
            F.expr(f"shiftright(shingle & {num_bits - 1}, 6) AS cell")
        )
        cell_masks = per_cell.agg(
            F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
        ).toArrow()
        bitmap = np.zeros(num_bits // 64, np.int64)
        bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(bitmap, widths)

    def passing(self, words: WordIndex) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle width, yield the start indices and hashes of the shingles that pass the filter."""
        for width in self.widths:
            starts = words.window_starts(width)
            hashes = words.window_hashes(width)[starts]
            hits = np.flatnonzero(
                self.bitmap[hashes >> 6 & len(self.bitmap) - 1] >> (hashes & 63) & 1
            )
            yield starts[hits], hashes[hits]


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per shingle of each distinct window, with the window's `item_ids`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordIndex(chunk["text"], _NORMALIZATION_TABLE)
            short_item_starts = words.bounds[:-1][
                (words.counts > 0) & (words.counts < window_words)
            ]
            starts = np.concatenate(
                [words.window_starts(window_words), short_item_starts]
            )
            rows = words.rows[starts]
            texts = words.joined(
                starts, starts + np.minimum(words.counts[rows], window_words)
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(rows),
                    "text": pa.array(texts, pa.binary()),
                }
            )

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = WordIndex(texts)
        hashes_by_width = np.stack(
            [words.window_hashes(width + 1) for width in range(shingle_words)]
        )
        hashes = hashes_by_width[
            np.minimum(words.counts, shingle_words)[words.rows] - 1,
            np.arange(len(words.rows)),
        ]
        return pa.ListArray.from_arrays(words.bounds, hashes)

    items = benchmark.select("item_id", raw_bytes("text").alias("text"))
    windows = (
        items.mapInArrow(extract_windows, items.schema)
        .groupBy("text")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    hashed = windows.select(
        F.split(F.col("text").cast("string"), " ").alias("words"),
        "item_ids",
        hash_shingles("text"),
    )
    with_sizes = hashed.toDF("words", "item_ids", "hashes").withColumn(
        "length", F.size("words")
    )
    with_sizes = with_sizes.withColumn("width", F.least("length", F.lit(shingle_words)))
    explode_expr = (
        "posexplode(slice(hashes, 1, length - width + 1)) AS (offset, shingle)"
    )
    return with_sizes.selectExpr("* EXCEPT (hashes)", explode_expr)


def _select_prefix_shingles(
    shingles: DataFrame, texts: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, enough that a text with none of them cannot reach `needed` matches."""
    bloom_filter = _Sieve.of(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for _, hashes in bloom_filter.passing(
                WordIndex(chunk["text"], _NORMALIZATION_TABLE)
            ):
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "uses"]
                )

    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, uses bigint"
    )
    ranked = shingles.join(
        counts.groupBy("shingle").agg(F.sum("uses").alias("uses")), "shingle", "left"
    ).selectExpr(
        "* EXCEPT (uses)",
        f"int(ceil({containment:.9f} * (length - width + 1))) AS needed",
        "row_number() OVER (PARTITION BY words ORDER BY uses NULLS FIRST, offset) AS rarity",
    )
    return ranked.filter("rarity <= (length - width + 1) - needed + 1").drop("rarity")


def _find_window_matches(
    texts: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the matching windows with their `doc` and `start`.

    Only the words around a prefix shingle are shuffled. If `prefixes` is too large to broadcast, skewed shingles
    (those that occur in very many documents) are salted.
    """
    bloom_filter = _Sieve.of(prefixes)

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordIndex(chunk["text"], _NORMALIZATION_TABLE)
            for starts, hashes in bloom_filter.passing(words):
                rows = words.rows[starts]
                context_starts = np.maximum(
                    starts - window_words + 1, words.bounds[rows]
                )
                context = words.joined(
                    context_starts,
                    np.minimum(starts + window_words, words.bounds[rows + 1]),
                )
                hit_columns = {
                    "doc": chunk["doc"].take(rows),
                    "shingle": hashes,
                    "place": words.places(starts),
                }
                context_columns = {
                    "context_start": words.places(context_starts),
                    "context": pa.array(context, pa.binary()),
                }
                yield pa.record_batch(
                    hit_columns | {"n_words": words.counts[rows]} | context_columns
                )

    probe_ddl = (
        "shingle bigint, place int, n_words bigint, context_start int, context binary"
    )
    probes = texts.mapInArrow(extract_probes, build_schema(texts, "doc", probe_ddl))
    candidates = (
        join_skew_aware(
            probes, prefixes, ["shingle"], "inner", spread_by=["doc", "place"]
        )
        .withColumn("start", F.expr("place - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .withColumn(
            "found",
            F.expr(
                "slice(split(string(context), ' '), start - context_start + 1, length)"
            ),
        )
    )
    overlap_expr = "size(filter(sequence(1, length - width + 1), at -> slice(found, at, width) = slice(words, at, width)))"
    return candidates.filter(
        f"found = words OR needed <= length - width AND {overlap_expr} >= needed"
    )


def _collect_sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _word_count(text: Column) -> Column:
    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            WordIndex(texts[rows], _NORMALIZATION_TABLE).counts
            for rows in chunk_slices(pc.binary_length(texts))
        ]
        return pa.array(np.concatenate(counts))

    return count_words(text)
