"""Exact top-k inner product search over integer vectors, using score-at-a-time query processing.

The index is a table of shards. Within a shard, each dimension's postings are segmented by quantized magnitude.
A query accumulates segments in descending impact order while tracking an error bound for the unread segments and the
quantization. It terminates early once that bound prunes all but a few candidates, which are then rescored exactly.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import quoted
from tickloom.operators.joins import SPLITS_PER_TASK
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize

QUANTIZATION_SCALE = 1024
COMPONENTS_PER_SHARD = 1 << 20
QUERIES_PER_BLOCK = 1 << 14

_LEVELS = 32
# Once at most this fraction of a shard remains, exact rescoring is cheaper than reading more segments.
_RESCORE_FRACTION = 1 / 16
# Candidates are pruned each time the error bound drops to one of these fractions of its initial value.
_UNCERTAINTY_CHECKPOINTS = np.array([1 / 4, 1 / 16, 1 / 24, 1 / 32, 0])
# Widen the bounds by this fraction of the maximum score to absorb floating-point rounding errors.
_ROUNDING_TOLERANCE = 1e-9


def quantize_vectors(
    vectors: DataFrame,
    scale: float = QUANTIZATION_SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `(vec_id, vector)` for each valid row, with every component x quantized to floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or a vector whose squared norm would
    overflow 64 bits.
    """
    scaled = vectors.select(
        F.col(quoted(id_column)).cast("bigint").alias("vec_id"),
        F.transform(
            quoted(vector_column), lambda component: component.cast("double") * scale
        ).alias("vector"),
    )
    # A null or NaN component makes the sum fail the comparison too.
    valid = scaled.filter(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + x * x) < 9.2e18"
    )
    return valid.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(component))
    )


def build_index(
    vectors: DataFrame, shard_components: int = COMPONENTS_PER_SHARD
) -> DataFrame:
    """Build and materialize an index of `quantize_vectors` output, one row per shard, without a shuffle."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                group, shard_size = batch.filter(lengths == length), max(
                    shard_components // max(length, 1), 1
                )
                for rows in (
                    group.slice(start, shard_size)
                    for start in range(0, len(group), shard_size)
                ):
                    matrix = (
                        rows["vector"].flatten().to_numpy().reshape(len(rows), length)
                    )
                    yield pa.record_batch(
                        {
                            "shard": [
                                Shard.of(rows["vec_id"].to_numpy(), matrix).to_bytes()
                            ]
                        }
                    )

    return materialize(
        vectors.select("vec_id", "vector").mapInArrow(build_shards, "shard binary")
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the k highest inner products of each query.

    `queries` is the output of `quantize_vectors`. Ranks start at 1, ties go to the smaller id, and a query returns
    fewer than k rows if there are fewer candidates. With `exclude_self`, vectors with the query's id are excluded.
    Duplicate indexed rows are separate candidates. Duplicate queries are deduplicated, while different queries that
    share an id are ranked independently. Missing trailing components are treated as 0.

    Queries are joined to shards in blocks, and each shard returns only its local top k, so neither side is broadcast.
    The index is shuffled once per block, so a block is as large as a shard unless that would leave tasks idle.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one result.")
    numbered = (
        queries.select("vec_id", "vector")
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    unique_queries = materialize(numbered)
    num_queries, num_components = unique_queries.selectExpr(
        "count(*)", "coalesce(sum(size(vector)), 0)"
    ).first()
    num_partitions = get_shuffle_partitions(index.sparkSession)
    min_blocks = SPLITS_PER_TASK * num_partitions / max(index.count(), 1)
    num_blocks = ceil(
        max(
            num_queries / queries_per_block,
            num_components / COMPONENTS_PER_SHARD,
            min_blocks,
        )
    )
    num_stripes = ceil(SPLITS_PER_TASK * num_partitions / num_blocks)
    by_block = unique_queries.groupBy(
        F.expr(f"pmod(hash(query), {num_blocks}) AS block")
    )
    packed_queries = by_block.agg(
        F.collect_list(F.struct("query", "vec_id", "vector")).alias("queries")
    )
    striped_index = index.selectExpr(
        "shard", f"pmod(hash(shard), {num_stripes}) AS stripe"
    )
    join_sides = (
        striped_index.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        ),
        packed_queries.selectExpr(
            "*", f"explode(sequence(0, {num_stripes - 1})) AS stripe"
        ),
    )
    shards, query_blocks = (
        side.repartition(num_partitions, "block", "stripe") for side in join_sides
    )
    tiles = shards.join(query_blocks.hint("merge"), ["block", "stripe"]).select(
        "shard", "queries"
    )
    schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
    local_top_k = tiles.mapInArrow(
        lambda batches: _search_tiles(batches, k, exclude_self), schema
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank"
    )
    return local_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class Shard:
    """Vectors of equal length and their inverted index.

    Segment `dimension * _LEVELS + level - 1` lists the rows whose component magnitude rounds to
    `level * steps[dimension]`. A posting is twice the row index, plus 1 if the component is negative.
    """

    ids: np.ndarray
    vectors: np.ndarray
    steps: np.ndarray
    segment_bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        max_abs = np.abs(vectors).max(axis=0)
        steps = np.maximum(max_abs, 1) / _LEVELS
        levels = np.rint(np.abs(vectors) / steps).astype(np.int32)
        rows, dimensions = np.nonzero(levels)
        segments = dimensions * _LEVELS + levels[rows, dimensions] - 1
        order = np.argsort(segments, kind="stable")
        postings = (2 * rows + (vectors[rows, dimensions] < 0))[order].astype(
            np.min_scalar_type(2 * len(ids))
        )
        bounds = np.searchsorted(
            segments[order], np.arange(len(steps) * _LEVELS + 1)
        ).astype(np.int32)
        return cls(
            ids,
            vectors.astype(np.min_scalar_type(-1 - max_abs.max(initial=0))),
            steps,
            bounds,
            postings,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def top(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top k vectors."""
        if len(query) != len(self.steps):
            query = np.pad(query, (0, len(self.steps)))[: len(self.steps)]
        rows = self.possible_members(query, k, np.flatnonzero(self.ids != excluded_id))
        scores = self.vectors[rows] @ query
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, rows: np.ndarray
    ) -> np.ndarray:
        """Return the top-k candidates among `rows`, pruning those that provably score below k others."""
        unit_impacts = query * self.steps
        impacts = np.outer(unit_impacts, np.arange(1, _LEVELS + 1)).ravel()
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        # Each segment read lowers its dimension's bound by one level. Half a level remains for quantization error.
        initial_bound = np.abs(unit_impacts).sum() * (_LEVELS + 0.5)
        error_bounds = initial_bound * (1 + _ROUNDING_TOLERANCE) - np.cumsum(
            np.abs(unit_impacts)[order // _LEVELS]
        )
        segments = pa.ListArray.from_arrays(self.segment_bounds, self.postings)
        segment_sizes = np.diff(self.segment_bounds)
        accumulators = np.zeros(2 * len(self.ids))
        num_read = 0
        for stop in np.searchsorted(
            -error_bounds, -initial_bound * _UNCERTAINTY_CHECKPOINTS
        ).tolist():
            if len(rows) <= max(k, _RESCORE_FRACTION * len(self.ids)):
                break
            if stop > num_read:
                segment_ids, num_read = order[num_read:stop], stop
                postings = segments.take(segment_ids).flatten().to_numpy()
                accumulators += np.bincount(
                    postings,
                    np.repeat(impacts[segment_ids], segment_sizes[segment_ids]),
                    len(accumulators),
                )
                estimates = accumulators[2 * rows] - accumulators[2 * rows + 1]
                score_threshold = (
                    self.vectors[rows[np.argpartition(estimates, -k)[-k:]]] @ query
                ).min()
                rows = rows[estimates + error_bounds[num_read - 1] >= score_threshold]
        return rows


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized_shard, block in zip(batch["shard"], batch["queries"]):
            shard = Shard.from_bytes(serialized_shard.as_py())
            query_keys, query_ids, vectors = block.values.flatten()
            excluded_ids = (
                query_ids.to_pylist() if exclude_self else [None] * len(vectors)
            )
            ids, scores = zip(
                *(
                    shard.top(query.values.to_numpy(), k, excluded_id)
                    for query, excluded_id in zip(vectors, excluded_ids)
                )
            )
            query_indices = np.repeat(np.arange(len(ids)), list(map(len, ids)))
            hits = {"vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
            yield pa.record_batch(
                {
                    "query": query_keys.take(query_indices),
                    "query_id": query_ids.take(query_indices),
                    **hits,
                }
            )
