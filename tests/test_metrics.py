"""Tests for error metrics on worked examples and for the error bounds of sketch-based approximations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import create_df, collect_sorted, write_inputs
from tickloom.operators.duplicates import estimate_duplicates
from tickloom.operators.metrics import (
    error_metrics,
    error_quantiles,
    mark_best,
    step_correlation,
)
from tickloom.plans.evaluation import approx_error_quantiles
from tickloom.plans.screens import approx_cap_breakpoints
from tickloom.plans.statements import LINE_KEY, approx_duplicate_rate
from tickloom.sources.inputs import input_path

POINTS_SCHEMA = "run string, channel string, origin int, pred double, actual double"


def is_approx_quantile(
    value: float, values: np.ndarray, quantile: float, tolerance: float
) -> bool:
    return (
        value in values
        and np.mean(values < value) <= quantile + tolerance
        and np.mean(values <= value) >= quantile - tolerance
    )


def test_error_metrics(spark):
    points = create_df(
        spark,
        [
            ("r", "c", 0, pred, actual)
            for pred, actual in ((2, 1), (2, 2), (2, 4), (None, 0))
        ],
        POINTS_SCHEMA,
    )
    (row,) = collect_sorted(error_metrics(points, ["run"]).drop("run"))
    assert row == approx(
        (3, 1, 1, 1.666667, 1.290994, 0.5, 0.416667, 1.035098, 7), rel=1e-6
    )


def test_custom_correlation_can_exceed_one(spark):
    points = create_df(
        spark, [("r", "c", value, value, value) for value in (1, 2, 3)], POINTS_SCHEMA
    )
    assert collect_sorted(step_correlation(points, ["run"])) == [
        ("r", 1, approx(2**0.5), approx(1))
    ]


@pytest.mark.parametrize(
    ("errors", "winner"),
    [
        ((1, 1 + 1e-12, 2), 1),
        ((1, 1 + 1e-6, 2), 0),
        ((0, 0, None), 1),
        ((None, None, None), 2),
    ],
)
def test_mark_best_selects_last_candidate_on_tie(spark, errors, winner):
    candidates = create_df(
        spark,
        [("g", *pair) for pair in enumerate(errors)],
        "g string, name int, error double",
    )
    assert collect_sorted(
        mark_best(candidates, ["g"], "error", "name").where("chosen").select("name")
    ) == [(winner,)]


def test_cap_breakpoints(spark, awkward_dir):
    prices = pd.read_parquet(input_path(awkward_dir, "prices")).dropna(subset="cap")
    caps = {
        day: values.to_numpy() for day, values in prices.groupby("trade_date")["cap"]
    }
    actual = collect_sorted(approx_cap_breakpoints(spark, awkward_dir))
    assert [row[:3] for row in actual] == [
        (day, decile, len(caps[day])) for day in caps for decile in range(1, 10)
    ]
    assert all(
        is_approx_quantile(cap, caps[day], decile / 10, 0.01)
        for day, decile, _, cap in actual
    )


def test_cap_breakpoints_preserve_values_beyond_double_precision(spark, tmp_path):
    caps = {
        date(2024, 1, day): cap
        for day, cap in enumerate((2**53 + 1, 2**63 - 2, -(2**53) - 1), 1)
    }
    data_dir = write_inputs(
        tmp_path, prices=[{"trade_date": day, "cap": cap} for day, cap in caps.items()]
    )
    assert (
        dict(
            collect_sorted(
                approx_cap_breakpoints(spark, data_dir).select(
                    "trade_date", "cap_breakpoint"
                )
            )
        )
        == caps
    )


def test_error_quantiles(spark, awkward_dir):
    points = (
        pd.read_parquet(input_path(awkward_dir, "forecast_points"))
        .dropna()
        .eval("error = abs(pred - actual)")
    )
    errors = {
        key: values.to_numpy()
        for key, values in points.groupby(["run_id", "split", "step"])["error"]
    }
    actual = collect_sorted(approx_error_quantiles(spark, awkward_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(values) for key, values in errors.items()
    }
    for row in actual:
        assert all(
            is_approx_quantile(value, errors[row[:3]], quantile, 0.005)
            for quantile, value in zip((0.5, 0.9, 0.99), row[4:])
        )


def test_duplicate_rate(spark, awkward_dir):
    lines = pd.read_parquet(input_path(awkward_dir, "statement_lines"))[
        list(LINE_KEY)
    ].dropna()
    expected = [
        (
            *group,
            len(rows),
            approx(len(rows.drop_duplicates()), rel=0.02),
            approx(rows.duplicated().mean(), abs=0.02),
        )
        for group, rows in lines.groupby(["fiscal_year", "statement"])
    ]
    assert collect_sorted(approx_duplicate_rate(spark, awkward_dir)) == expected


def test_sketches_stay_within_error_bounds_after_compression(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr(
        "'g' AS g", "id % 700000 AS key", "double(id) AS pred", "0D AS actual"
    )
    assert estimate_duplicates(df, ["key"], ["g"]).first().approx_keys == approx(
        700_000, rel=0.02
    )
    assert error_quantiles(df, ["g"], {"p99": 0.99}).first().p99 == approx(
        990_000, abs=1000
    )
