"""Tests that vector search matches brute-force scoring and prunes most vectors without scoring them."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import collect_rows, create_df_with_conflicting_columns
from tests.support import create_df
from tickloom.llm.search import Shard, build_index, quantize_vectors, search

RNG = np.random.default_rng(6)
VECTOR_DATASETS = {
    "dense": RNG.normal(0, 128, (2000, 32)),
    "sparse": RNG.exponential(300, (2000, 60)) * (RNG.random((2000, 60)) < 0.1),
    "heavy tails": RNG.standard_cauchy((2000, 8)) * 50,
    "all ties": RNG.integers(-1, 2, (2000, 3)),
    "huge": RNG.integers(-(2**30), 2**30, (2000, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_shard_returns_exact_top_k(shape):
    vectors = VECTOR_DATASETS[shape].astype(np.int64)
    ids = np.random.default_rng(7).permutation(2000)
    shard = Shard.from_bytes(Shard.of(ids, vectors).to_bytes())
    for query in [*vectors[:25], *-vectors[:25], np.zeros_like(vectors[0])]:
        expected = sorted(zip((-vectors[1:] @ query).tolist(), ids[1:].tolist()))
        result_ids, scores = shard.top(query, 10, ids[0])
        assert list(zip(-scores, result_ids)) == expected[:10]


def test_pruning_leaves_few_candidates():
    vectors = VECTOR_DATASETS["dense"].astype(np.int64)
    shard = Shard.of(np.arange(2000), vectors)
    assert (
        max(
            len(shard.possible_members(query, 10, np.arange(2000)))
            for query in vectors[:50]
        )
        <= 2000 / 16
    )


def test_search_across_shards_and_blocks_with_duplicate_vectors(spark, in_small_pieces):
    vectors = np.random.default_rng(8).integers(-20, 20, (240, 5))
    vectors[::3] = vectors[0]
    vectors_df = create_df(
        spark, list(enumerate(vectors.tolist())), "vec_id bigint, vector array<bigint>"
    )
    result_df = search(
        build_index(vectors_df, 60),
        vectors_df.filter("vec_id % 20 = 0"),
        4,
        queries_per_block=3,
    )
    expected = []
    for query_id in range(0, 240, 20):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((vectors @ vectors[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:4], 1)
        ]
    assert sorted(collect_rows(result_df)) == expected


def test_search_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [-0.25, 1.5]),
        (2, [1]),
        (2, [1]),
        (3, []),
        (4, [0, 1, 9]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan, 1.0]),
        (8, [-inf, 1.0]),
        (9, [3e38, 1.0]),
        (None, [1.0, 1.0]),
    ]
    input_df = create_df_with_conflicting_columns(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = quantize_vectors(input_df, scale=2)
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 4"), k=10
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 10),
        (0, 2, 4, 8),
        (0, 3, 2, 4),
        (0, 4, 2, 4),
        (0, 5, 3, 0),
    ]
