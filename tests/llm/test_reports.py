"""Test that the corpus reports match their reference SQL and handle empty and all-null tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMAS, collect_rows, stored_rows
from tests.support import create_arrow_table, assert_same_rows, get_executed_plan
from tickloom.llm import inputs, reports, reports_sql
from tickloom.llm.cli import REPORTS, main
from tickloom.sources.inputs import input_path

JOBS = REPORTS | {"pipeline": corpus_pipeline.run}


def write_corpus_tables(output_dir, rows) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows, schema), input_path(str(output_dir), name)
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["benchmark_decontamination", "substring_dedup", "exact_top_k"]
)
def test_result_matches_sql(spark, tiny_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_path(tiny_dir, table)}'"
            )
        expected = pa.table(connection.sql(getattr(reports_sql, name.upper())))
    assert expected.num_rows > 0
    assert_same_rows(getattr(reports, name)(spark, tiny_dir), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus_tables(tmp_path, [])).collect() == []


@pytest.mark.parametrize("name", REPORTS)
def test_handles_all_null_rows(spark, tmp_path, name):
    expected_count = {"exact_top_k": 0, "packed_token_rows": 1}.get(name, 2)
    assert (
        len(REPORTS[name](spark, write_corpus_tables(tmp_path, [{}, {}])).collect())
        == expected_count
    )


def test_cli_writes_report(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.llm.cli.build_session", lambda master: spark)
    main(["unigram_token_counts", "--data", tiny_dir, "--output", f"{tmp_path}/counts"])
    assert pq.read_table(f"{tmp_path}/counts").column_names == ["doc_id", "n_tokens"]


def test_read_documents_repartitions_only_when_cores_would_be_idle(
    spark, data_root, monkeypatch
):
    data_dir = f"{data_root}/sf0.1"
    doc_ids, partition_ids = zip(
        *collect_rows(
            inputs.read_documents(spark, data_dir).selectExpr(
                "doc_id", "spark_partition_id()"
            )
        )
    )
    assert sorted(zip(doc_ids)) == sorted(stored_rows(data_dir, "documents", "doc_id"))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(inputs, "_SMALLEST_SPLIT_BYTES", 1000)
    assert "Exchange" not in get_executed_plan(inputs.read_documents(spark, data_dir))
