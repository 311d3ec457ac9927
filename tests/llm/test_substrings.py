"""Tests that substring deduplication removes exactly the words covered by previously seen windows."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    replace_random_words,
    to_multiset,
    random_text,
    create_df_with_conflicting_columns,
)
from tickloom.llm import substrings
from tickloom.llm.frames import select_keyed_texts
from tickloom.llm.substrings import remove_repeats

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b\tc d \n"),
        (2, "x  y\na b c\nz  q"),
        (3, "b c d\n\nthen  more a b c "),
        (4, "a b c d"),
        (5, "A b c, la la la la"),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows), window_words=3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert sorted(collect_rows(deduplicated_df)) == [
        (1, " a b\tc d \n", 4, 0, []),
        (2, "x  y\nz  q", 7, 3, [{"start": 2, "stop": 5}]),
        (3, "then  more", 8, 6, [{"start": 0, "stop": 3}, {"start": 5, "stop": 8}]),
        (4, "", 4, 4, [{"start": 0, "stop": 4}]),
        (5, "A b c, la", 7, 3, [{"start": 4, "stop": 7}]),
    ]


def test_handles_edge_case_rows_duplicates_and_frequent_passage(spark, in_small_pieces):
    passage = random_text(55, 1)
    original = random_text(300, 2)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                400 - n,
                f"{random_text(n, 100 + n)}\n{passage}  {random_text(n % 7, 200 + n)}",
            )
            for n in range(40)
        ),
        *((500 + n, replace_random_words(original, n % 9, n)) for n in range(30)),
        *(
            (600 + size, " ".join(passage.split()[5 : 5 + size]))
            for size in (19, 20, 21)
        ),
    ]
    deduplicated_df = remove_repeats(
        create_df_with_conflicting_columns(spark, rows), keep_spacing=False
    )
    assert to_multiset(
        collect_rows(deduplicated_df, *RESULT_COLUMNS, passes_through=True)
    ) == to_multiset(brute_force.without_repeats(rows))


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (8, 3), (13, 2)])
def test_graph_with_many_branches_and_cycles_matches_brute_force(
    spark, monkeypatch, window, vocabulary
):
    # Treat only some junctions as hot keys, so both code paths for finding their occurrences are exercised.
    monkeypatch.setattr(substrings, "_BUSY_VISITS", 3)
    monkeypatch.setattr(substrings, "_BUSY_JUNCTIONS", 20)
    rows = [(n * 37 % 101, random_text(n, n, vocabulary)) for n in range(100)]
    deduplicated_df = remove_repeats(documents(spark, rows), window, keep_spacing=False)
    assert sorted(collect_rows(deduplicated_df, *RESULT_COLUMNS)) == sorted(
        brute_force.without_repeats(rows, window)
    )


def test_long_shared_passage_is_compacted_into_one_unitig(spark):
    rows = [
        (
            n,
            f"{random_text(50 * n, n)} {random_text(1000, 0)} {random_text(50, 10 + n)}",
        )
        for n in (1, 2, 3)
    ]
    texts_df = select_keyed_texts(documents(spark, rows), "doc_id", "text")
    unitigs_df = substrings._build_unitigs(
        substrings._find_candidate_spans(texts_df, 20), 20
    ).filter("stop - start > 40")
    spans = collect_rows(unitigs_df.select("doc.id", "start", "stop"))
    assert sorted(spans) == [(n, 50 * n, 50 * n + 981) for n in (1, 2, 3)]


def test_frequent_minimizer_is_emitted_once_per_task(spark, in_small_pieces):
    duplicates_df = documents(
        spark, [(n, random_text(25, 1)) for n in range(200)]
    ).coalesce(1)
    minimizers_df = substrings._compute_minimizers(
        duplicates_df.selectExpr("xxhash64(doc_id) AS owner", "binary(text) AS text"),
        20,
        8,
    )
    minimizers, repeated_flags = zip(*collect_rows(minimizers_df, "minimizer", "twice"))
    assert all(repeated_flags) and len(set(minimizers)) == len(minimizers) >= 200
