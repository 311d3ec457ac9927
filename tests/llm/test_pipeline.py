"""Test that each corpus pipeline stage processes the full output of the previous stage."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    to_multiset,
    stored_rows,
    create_df_with_conflicting_columns,
)
from tests.test_lost_executors import losing_shuffle_output
from tickloom.llm import reports
from tickloom.sources.inputs import input_path
from tickloom.workspace import escaped


def test_pipeline_matches_reference_despite_lost_shuffle_output(spark, tiny_dir):
    accepted_ids = {
        doc_id
        for doc_id, _, _, predicted in collect_rows(
            reports.compression_quality(spark, tiny_dir)
        )
        if predicted
    }
    input_rows = stored_rows(tiny_dir, "documents", "doc_id", "text")
    accepted_rows = [row for row in input_rows if row[0] in accepted_ids]
    groups = brute_force.near_duplicate_groups(accepted_rows)
    unique_rows = [
        row
        for row, (_, _, component_id) in zip(accepted_rows, groups)
        if row[0] == component_id
    ]
    dedup_results = brute_force.without_repeats(unique_rows)
    deduped_rows = [(doc_id, text) for doc_id, _, _, text in dedup_results if text]
    contamination = brute_force.find_contamination(
        deduped_rows, stored_rows(tiny_dir, "benchmark", "item_id", "text")
    )
    clean_texts = {
        doc_id: text
        for (doc_id, text), (_, _, matched_positions, _) in zip(
            deduped_rows, contamination
        )
        if not matched_positions
    }
    assert len(input_rows) > len(accepted_rows) > len(unique_rows) >= len(
        deduped_rows
    ) > len(clean_texts) and any(result[2] for result in dedup_results)

    with losing_shuffle_output(spark):
        encoded = dict(
            collect_rows(corpus_pipeline.run(spark, tiny_dir), "doc_id", "token_ids")
        )
    assert {
        doc_id: " ".join(brute_force.decode_tokens(ids).split())
        for doc_id, ids in encoded.items()
    } == clean_texts
    unmodified_ids = {
        doc_id for doc_id, _, n_removed, _ in dedup_results if not n_removed
    } & set(clean_texts)
    assert all(
        encoded[doc_id] == brute_force.token_ids(text)
        for doc_id, text in input_rows
        if doc_id in unmodified_ids
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        (corpus_pipeline.drop_near_duplicates, 11),
        (corpus_pipeline.cut_repeated_passages, len(EDGE_CASE_ROWS) - 2),
        (corpus_pipeline.drop_benchmark_leaks, len(EDGE_CASE_ROWS)),
    ],
)
def test_stage_preserves_schema_on_edge_case_rows(
    spark, tiny_dir, odd_docs, stage, rows
):
    result_df = stage(spark, odd_docs, tiny_dir)
    assert (
        result_df.dtypes == odd_docs.dtypes
        and len(collect_rows(result_df, "doc_id", passes_through=True)) == rows
    )


def test_quality_filter_depends_only_on_text(spark, tiny_dir):
    sample_rows = stored_rows(tiny_dir, "documents", "doc_id", "text")
    rows = [
        *sample_rows,
        *((None, text) for _, text in [*sample_rows, *sample_rows, *EDGE_CASE_ROWS]),
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark, create_df_with_conflicting_columns(spark, rows), tiny_dir
    )
    text_counts = Counter(
        text
        for _, text in collect_rows(filtered_df, "doc_id", "text", passes_through=True)
    )
    assert len(sample_rows) > len(text_counts) > len(sample_rows) / 2 and all(
        text_counts
    )
    assert text_counts == Counter(text for _, text in rows if text in text_counts)


def test_unlabelled_edge_case_rows_pass_quality_filter_and_are_encoded(
    spark, tiny_dir, odd_docs
):
    filtered_df = corpus_pipeline.filter_quality(
        spark, odd_docs.withColumn("doc_id", F.col("doc_id") + 10**6), tiny_dir
    )
    encoded = collect_rows(
        corpus_pipeline.encode(spark, filtered_df, tiny_dir),
        "token_ids",
        "n_tokens",
        passes_through=True,
    )
    assert to_multiset(encoded) == to_multiset(
        (ids := brute_force.token_ids(text), len(ids)) for _, text in EDGE_CASE_ROWS
    )


def test_substring_dedup_updates_n_chars_only_for_modified_texts(
    spark, tiny_dir, odd_docs
):
    docs = odd_docs.filter("doc_id IN (-5, 4)").select(
        "doc_id", "text", F.lit(600).cast("bigint").alias("n_chars")
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, tiny_dir)
    assert sorted(collect_rows(deduped_df)) == [(-5, "again", 5), (4, "One", 600)]


def test_rerun_skips_completed_stages_unless_inputs_change(
    spark, tiny_dir, sample_dir, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            stage_calls.append(divisor)
            return docs.filter(
                "raise_error('stopped') IS NULL"
                if stage_calls == [2, 3]
                else f"doc_id % {divisor} != 0"
            )

        return f"without_{divisor}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_filter_stage, (2, 3))))
    for table in corpus_pipeline.INPUTS:
        shutil.copyfile(input_path(tiny_dir, table), input_path(tmp_path, table))
    job_args = spark, str(tmp_path), f"{tmp_path}/out[1]"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.materialize_stages(*job_args)
    stage_dirs = corpus_pipeline.materialize_stages(*job_args)
    assert corpus_pipeline.materialize_stages(
        *job_args
    ) == stage_dirs and stage_calls == [2, 3, 3]
    expected = [
        row
        for row in stored_rows(tiny_dir, "documents", "doc_id")
        if row[0] % 2 and row[0] % 3
    ]
    assert sorted(
        collect_rows(spark.read.parquet(escaped(stage_dirs["without_3"])), "doc_id")
    ) == sorted(expected)

    shutil.copyfile(input_path(sample_dir, "labels"), input_path(tmp_path, "labels"))
    assert corpus_pipeline.materialize_stages(
        *job_args
    ) != stage_dirs and stage_calls == [2, 3, 3, 2, 3]
