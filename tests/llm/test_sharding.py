"""Tests that shard sizes follow weights, slots are contiguous, and rebalancing only moves rows where weights changed."""

from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    to_multiset,
    stored_rows,
    create_df_with_conflicting_columns,
)
from tickloom.llm import reports
from tickloom.llm.sharding import (
    Shard,
    assign_shards,
    moves,
    compute_placement,
    build_uniform_tree,
    write_shards,
)

ROWS = 40_000
EIGHT_SHARD_TREE = build_uniform_tree(8)


def count_shard_moves(spark, new_tree):
    return Counter(
        collect_rows(
            moves(spark.range(ROWS), EIGHT_SHARD_TREE, new_tree, "id"),
            "from_shard",
            "to_shard",
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, "n", "a", 1),
        Shard(1, "n", "a", 3),
        Shard(2, "n", "b", 2),
        Shard(5, "s", "a", 4),
    ]
    tree.append(Shard(6, "drained", "c", 0))
    keys_df = spark.range(ROWS)
    shard_sizes = dict(
        collect_rows(
            keys_df.groupBy(
                compute_placement(keys_df.id, tree)["shard"].alias("shard")
            ).count()
        )
    )
    assert shard_sizes == pytest.approx(
        {shard.number: ROWS * shard.weight / 10 for shard in tree[:4]}, rel=0.04
    )


def test_adding_shard_in_new_region_only_moves_rows_to_that_shard(spark):
    move_counts = count_shard_moves(spark, build_uniform_tree(9))
    assert {to_shard for _, to_shard in move_counts} == {
        8
    } and move_counts.total() == pytest.approx(ROWS / 9, rel=0.05)


def test_rows_only_move_towards_shard_with_increased_weight(spark):
    def count_shared_levels(shard):
        return (shard == 0) + (shard < 2) + (shard < 4)

    move_counts = count_shard_moves(
        spark, [replace(EIGHT_SHARD_TREE[0], weight=3), *EIGHT_SHARD_TREE[1:]]
    )
    assert move_counts and all(
        count_shared_levels(to_shard) > count_shared_levels(from_shard)
        for from_shard, to_shard in move_counts
    )


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    assert set(
        count_shard_moves(
            spark,
            [
                *EIGHT_SHARD_TREE[:1:-1],
                replace(EIGHT_SHARD_TREE[0], weight=0.5),
                replace(EIGHT_SHARD_TREE[1], weight=1.5),
            ],
        )
    ) == {(0, 1)}


def test_edge_case_rows_and_hot_key_get_contiguous_slots_regardless_of_partitioning(
    spark,
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(77, "the same row")] * 60,
        *((100 + n, "the same text") for n in range(100)),
    ]
    docs_df = create_df_with_conflicting_columns(spark, rows)
    assignments, repartitioned_assignments = (
        collect_rows(
            assign_shards(input_df, EIGHT_SHARD_TREE),
            "doc_id",
            "text",
            "shard",
            "slot",
            passes_through=True,
        )
        for input_df in (docs_df, docs_df.repartition(7))
    )
    assert to_multiset(assignments) == to_multiset(
        repartitioned_assignments
    ) and to_multiset(row[:2] for row in assignments) == to_multiset(rows)
    shard_sizes = Counter(shard for _, _, shard, _ in assignments)
    assert sorted(row[2:] for row in assignments) == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert len({(doc_id, shard) for doc_id, _, shard, _ in assignments}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_written_shard_can_be_read_independently(spark, tmp_path):
    written_df = write_shards(
        documents(spark, [(n, f"text {n}") for n in range(200)]),
        EIGHT_SHARD_TREE,
        f"{tmp_path}/shards",
    )
    shard_df = spark.read.parquet(
        f"{tmp_path}/shards/region=region-1/rack=rack-2/shard=5"
    )
    assert (
        sorted(collect_rows(shard_df))
        == sorted(
            collect_rows(written_df.filter("shard = 5"), "doc_id", "text", "slot")
        )
        != []
    )


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [EIGHT_SHARD_TREE[0], EIGHT_SHARD_TREE[0]],
        [Shard(0, "r", "a", -1)],
        [Shard(0, "r", "a", 0)],
    ],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        compute_placement(spark.range(1).id, tree)


def test_sharding_report_on_sample_documents(spark, tiny_dir):
    report_df = reports.hash_tree_sharding(spark, tiny_dir)
    actual = collect_rows(
        report_df, "doc_id", "size", "text_crc32", "shard", "grown_shard"
    )
    encoded_texts = [
        (doc_id, text.encode())
        for doc_id, text in stored_rows(tiny_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, len(text) + 1, crc32(text)) for doc_id, text in encoded_texts
    )
    assert {new_shard for *_, shard, new_shard in actual if new_shard != shard} == {8}
