"""Near-duplicate detection by the Hamming distance between SimHash fingerprints.

Bucketing avoids an all-pairs comparison. Each fingerprint is split into more segments than the maximum distance, so
for any near-duplicate pair, one segment matches exactly and the next (wrapping around) differs by at most one bit.
A bucket key therefore combines one exact segment with a Golay codeword near the next segment. Fingerprints are joined
on these keys, and the candidate pairs are filtered by their actual Hamming distance.
"""

from collections.abc import Iterator
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm.components import connected_components
from tickloom.llm.frames import document_key, select_keyed_texts, unique_column_name
from tickloom.llm.golay import INDEX_BITS, GolayDecoder, bit_patterns
from tickloom.operators.joins import join_skew_aware
from tickloom.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
LARGE_BUCKET_THRESHOLD = 128

_SHINGLES_PER_BATCH = 50_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `(id, fingerprint, component_id)` per row, labeling each connected component with its smallest id.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle. Null
    and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows are preserved, and rows that
    share an id are each clustered by their own text. `component_id` is null only if every id in the component is null.
    """
    clustered = _cluster_documents(
        select_keyed_texts(docs, id_column, text_column), shingle_words, max_distance
    )
    return clustered.select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("first_doc.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicate_groups` cluster, preserving all columns."""
    clustered = _cluster_documents(
        select_keyed_texts(docs, id_column, text_column), shingle_words, max_distance
    )
    key_column = unique_column_name(docs, "doc")
    duplicate_keys = (
        clustered.filter("doc != first_doc")
        .select(F.col("doc").alias(key_column))
        .distinct()
    )
    # With identical join key types on both sides, the join reuses the shuffle from deduplication.
    keyed = docs.withColumn(
        key_column,
        document_key(id_column, text_column).cast(
            duplicate_keys.schema[key_column].dataType
        ),
    )
    return (
        keyed.dropDuplicates([key_column])
        .join(duplicate_keys, key_column, "left_anti")
        .drop(key_column)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash of the text's bytes. A bit is set if over half of the shingles' XXH64 hashes set it."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return enough edges between `fingerprint` values within `max_distance` bits to connect every such pair.

    Buckets larger than `large_bucket_threshold` skip the self-join. Their members are linked through shared midpoints
    in Hamming space instead, which is still exact and scales linearly with the bucket size.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must be between 0 and 4 bits.")
    decoder = GolayDecoder()
    num_segments = max(max_distance + 1, 3)
    bucket_keys = materialize(fingerprints.select("fingerprint").distinct()).mapInArrow(
        lambda batches: _generate_bucket_keys(batches, decoder, num_segments),
        "bucket bigint, fingerprint bigint, nearest boolean",
    )
    large_buckets = materialize(
        bucket_keys.groupBy("bucket")
        .count()
        .filter(F.col("count") > large_bucket_threshold)
        .select("bucket")
    )
    small_bucket_keys = bucket_keys.join(large_buckets, "bucket", "left_anti")
    pairs = small_bucket_keys.join(
        small_bucket_keys.filter("nearest").selectExpr(
            "bucket", "fingerprint AS other"
        ),
        "bucket",
    )
    large_bucket_members = (
        bucket_keys.join(large_buckets, "bucket", "left_semi")
        .select("fingerprint")
        .distinct()
    )
    candidates = pairs.filter("other < fingerprint").select("fingerprint", "other")
    candidates = candidates.union(
        _find_edges_via_midpoints(large_bucket_members, max_distance)
    )
    return candidates.filter(f"bit_count(fingerprint ^ other) <= {max_distance}")


def _cluster_documents(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(doc, fingerprint, first_doc)` per row. Exact duplicates share a fingerprint and so one graph node."""
    fingerprints = materialize(
        texts.select(
            "doc", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root = join_skew_aware(fingerprints, roots, ["fingerprint"], spread_by=["doc"])
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    clusters = with_root.groupBy("root").agg(
        F.min("doc").alias("first_doc"), F.count("*").alias("members")
    )
    representatives = materialize(clusters.filter("members > 1").drop("members"))
    labeled = join_skew_aware(with_root, representatives, ["root"], spread_by=["doc"])
    return labeled.select(
        "doc", "fingerprint", F.coalesce("first_doc", "doc").alias("first_doc")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch], decoder: GolayDecoder, num_segments: int
) -> Iterator[pa.RecordBatch]:
    boundaries = [FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> low & (1 << high - low) - 1
            for low, high in pairwise(boundaries)
        ]
        for i, exact_segment in enumerate(segments):
            codewords = decoder.nearby(segments[(i + 1) % num_segments])
            rows, ranks = np.nonzero(codewords >= 0)
            buckets = (
                exact_segment[rows] << INDEX_BITS | codewords[rows, ranks]
            ) * num_segments + i
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "fingerprint": fingerprints[rows],
                    "nearest": ranks == 0,
                }
            )


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints within half of `max_distance` (rounded up) of a midpoint to the one nearest that midpoint.

    Every near-duplicate pair shares a midpoint. Group size is bounded by the number of flip masks, 65 at distance 2.
    """
    flip_masks = np.array(
        bit_patterns(FINGERPRINT_BITS, (max_distance + 1) // 2), np.uint64
    ).view(np.int64)
    probes = fingerprints.select(
        "fingerprint", F.explode(F.lit(flip_masks)).alias("flip")
    )
    midpoints = probes.groupBy(F.expr("fingerprint ^ flip")).agg(
        F.expr("min(struct(bit_count(flip), fingerprint)).fingerprint AS other"),
        F.collect_list("fingerprint").alias("visitors"),
    )
    edges = midpoints.filter("size(visitors) > 1").select(
        F.explode("visitors").alias("fingerprint"), "other"
    )
    return edges.filter("fingerprint != other")
