"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    replace_random_words,
    to_multiset,
    random_text,
    stored_rows,
)
from tests.support import create_df
from tickloom.llm import reports
from tickloom.llm.components import connected_components
from tickloom.llm.golay import WORD_BITS, GolayDecoder, bit_patterns
from tickloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def create_fingerprint_df(spark, fingerprints):
    return create_df(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint bigint",
    )


def collect_unsigned_groups(docs_df):
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_rows(
            near_duplicate_groups(docs_df)
        )
    ]


def test_nearest_codeword_remains_candidate_after_single_bit_flip():
    decoder = GolayDecoder()
    words = np.random.default_rng(0).integers(1 << WORD_BITS, size=20_000)
    candidates = decoder.nearby(words)
    assert set((candidates >= 0).sum(axis=1)) == {1, 6} and candidates.max() == 4095
    for bit in range(WORD_BITS):
        assert (decoder.nearby(words ^ 1 << bit) == candidates[:, :1]).any(axis=1).all()


@pytest.mark.parametrize("crowded", [128, 0], ids=["paired", "through midpoints"])
def test_finds_edges_within_hamming_distance_two_but_not_three(spark, crowded):
    rng = random.Random(1)
    error_masks = bit_patterns(64, 2)[1:] + rng.sample(bit_patterns(64, 3)[2081:], 300)
    pairs = [(value := rng.getrandbits(64), value ^ mask) for mask in error_masks]
    edges = collect_rows(
        find_near_duplicate_edges(
            create_fingerprint_df(spark, [value for pair in pairs for value in pair]),
            2,
            crowded,
        )
    )
    assert {frozenset(value % 2**64 for value in edge) for edge in edges} == set(
        map(frozenset, pairs[:2080])
    )


@pytest.mark.parametrize(("distance", "crowded"), [(1, 4), (2, 12), (3, 8), (4, 1000)])
def test_densely_clustered_fingerprints_match_brute_force_groups(
    spark, distance, crowded
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(150):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    groups = {}
    for node, root in collect_rows(
        connected_components(
            find_near_duplicate_edges(
                create_fingerprint_df(spark, fingerprints), distance, crowded
            )
        )
    ):
        groups.setdefault(root, {root % 2**64}).add(node % 2**64)
    expected = [
        group
        for group in brute_force.group_fingerprints(fingerprints, distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_components_larger_than_one_block_are_merged_across_tasks(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (500, 500),
        (7, 7),
    ]
    random.Random(3).shuffle(edges)
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), links_per_block=25
    )
    expected = [
        *((node, -20) for node in range(-19, 20)),
        *((node, 100) for node in [*range(101, 130), 199]),
    ]
    assert sorted(collect_rows(components_df)) == expected


def test_handles_edge_case_rows_and_large_duplicate_groups(spark, in_small_pieces):
    original = random_text(900, 1)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, replace_random_words(original, n % 2, n)) for n in range(80)),
    ]
    actual = collect_unsigned_groups(documents(spark, rows))
    assert to_multiset(actual) == to_multiset(brute_force.near_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(odd_docs):
    actual = collect_rows(
        drop_near_duplicates(odd_docs), "doc_id", "text", passes_through=True
    )
    expected = [
        EDGE_CASE_ROWS[index] for index in (0, 3, 4, 5, 6, 9, 10, 12, 14, 15, 16)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_simhash_report_on_sample_documents(spark, tiny_dir):
    expected = brute_force.near_duplicate_groups(
        stored_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert sorted(collect_rows(reports.simhash_near_dedup(spark, tiny_dir))) == sorted(
        expected_hex
    )
