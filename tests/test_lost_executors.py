"""Check that results are unchanged when shuffle output is lost mid-job, as happens on executor failure."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tests.support import assert_same_rows, run_duckdb
from tickloom.plans import prices, prices_sql, series, series_sql

KILL_INTERVAL_SECONDS = 1.0
# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_KILLS = 3


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(NUM_EXECUTOR_KILLS):
            if not stop_event.wait(KILL_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (prices.sorted_price_rows, prices_sql.SORTED_PRICE_ROWS),
        (prices.price_upsert, prices_sql.PRICE_UPSERT),
        (series.split_fixed, series_sql.SPLIT_FIXED),
    ],
    ids=["total order", "upsert", "salted join and numbering"],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, sample_dir, as_if_huge, report, sql
):
    with losing_shuffle_output(spark):
        result = report(spark, sample_dir).toArrow()
    assert_same_rows(result, run_duckdb(sql, sample_dir))
