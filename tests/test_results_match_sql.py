"""Check that every report with a reference SQL query matches that query's rows and schema."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_duckdb
from tickloom.cli import get_reports

REPORTS = get_reports()
# A position of millions of shares amplifies floating-point rounding error in the price.
ABSOLUTE_TOLERANCES = {"strategy_mark_to_market": 0.01, "sma_strategy_report": 0.01}
SIZE_DEPENDENT_REPORTS = [
    "label_encode",
    "statement_duplicate_rows",
    "split_fixed",
    "standardize_channels",
    "seq2seq_windows",
    "inverse_standardize",
    "forecast_correlation",
    "series_csv_ingest",
    "crossover_signals",
]


def sql_of(name: str) -> str | None:
    module = REPORTS[name].__module__
    module = (
        "tickloom.streaming.results_sql"
        if module.startswith("tickloom.streaming")
        else f"{module}_sql"
    )
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def check(spark, data_dir: str, name: str) -> None:
    expected = run_duckdb(sql_of(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        REPORTS[name](spark, data_dir), expected, ABSOLUTE_TOLERANCES.get(name, 1e-7)
    )


@pytest.mark.parametrize("name", list(filter(sql_of, REPORTS)))
def test_result_matches_sql(spark, awkward_dir, name):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_REPORTS)
def test_result_matches_sql_with_large_input_plan(spark, awkward_dir, as_if_huge, name):
    check(spark, awkward_dir, name)
