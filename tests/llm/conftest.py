from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, create_df_with_conflicting_columns
from tests.support import session_settings
from tickloom.llm.bpe import ByteLevelBpe
from tickloom.llm.inputs import BPE_FILE, resolve_tokenizer_path
from tickloom.operators.joins import MIN_LARGE_GROUP_ROWS_KEY


@pytest.fixture(autouse=True)
def few_tasks(spark: SparkSession) -> Iterator[None]:
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 3},
    ):
        yield


@pytest.fixture
def in_small_pieces(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force large-input code paths on small data: multiple batches and chunks, no broadcast joins, skew handling."""
    monkeypatch.setattr("tickloom.llm.batches.CHUNK_BYTES", 700)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        MIN_LARGE_GROUP_ROWS_KEY: 1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def tokenizer() -> ByteLevelBpe:
    return ByteLevelBpe(resolve_tokenizer_path(BPE_FILE))
