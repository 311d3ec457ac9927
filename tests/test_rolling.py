"""Tests for rolling windows, momentum indicators, signals and the strategy, using worked examples and brute force."""

from datetime import date, timedelta

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pytest import approx

from tests.support import (
    evaluate,
    create_df,
    get_executed_plan,
    session_settings,
    collect_sorted,
)
from tickloom.functions.finance import Convention, annualized_return, restated_shares
from tickloom.functions.signals import crossover, compare_lines
from tickloom.operators.momentum import MomentumConfig, with_momentum
from tickloom.operators.rolling import RollingWindows
from tickloom.plans.features import Features, FeatureSettings
from tickloom.plans.strategy import Strategy


def over(spark, values, build_formula) -> list:
    windows = RollingWindows("key", "place")
    df = create_df(
        spark,
        [("k", position, value) for position, value in enumerate(values)],
        "key string, place int, x double",
    )
    return [
        value
        for _, value in collect_sorted(
            windows.select(df, {"place": "place", "result": build_formula(windows)})
        )
    ]


def create_price_panel(spark, closes, opens=None):
    bars = enumerate(zip(opens or closes, closes))
    rows = [(date(2024, 1, 1) + timedelta(day), "S", *prices) for day, prices in bars]
    return create_df(
        spark, rows, "trade_date date, symbol string, adj_open double, adj_close double"
    )


def column(df, name) -> list:
    return [value for _, value in collect_sorted(df.select("trade_date", name))]


def test_incomplete_window_returns_null(spark):
    assert over(spark, [1, 2, 3, None, 5, 6, 7], lambda w: w.mean("x", 3)) == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]


def test_total_loss_compounds_to_zero(spark):
    assert over(spark, [10, -10, -100], lambda w: w.product("1 + x / 100", 2)) == [
        None,
        approx(0.99),
        0,
    ]


def test_large_values_outside_window_cause_no_rounding_error(spark):
    assert over(spark, [1e18, 0.3, *[0] * 20], lambda w: w.sum("x", 20))[-1] == 0
    assert (
        over(
            spark, [1e18, 0.3, *[0.1] * 60], lambda w: w.deviation("x", 60, sample=True)
        )[-1]
        == 0
    )


@pytest.mark.parametrize("lengths", [(1, 2, 3), (5, 20, 60, 252), (97,), (131, 7, 14)])
def test_rolling_aggregates_match_brute_force(spark, lengths):
    values = np.random.default_rng(1).normal(1, 0.1, (2, 400))
    values[0, [5, 290]] = np.nan
    rows = [
        (key, position, None if np.isnan(x) else x)
        for (key, position), x in np.ndenumerate(values)
    ]
    windows = RollingWindows("key", "place")
    formulas = {"key": "key", "place": "place"}
    expected = {}
    for length in lengths:
        frames = sliding_window_view(
            np.pad(values, ((0, 0), (length - 1, 0)), constant_values=np.nan),
            length,
            axis=1,
        )
        for name, formula, numpy_func in (
            ("sum", windows.sum("x", length), np.sum),
            ("product", windows.product("x", length), np.prod),
            ("max", windows.max("x", length), np.max),
            ("min", windows.min("x", length), np.min),
            ("deviation", windows.deviation("x", length, sample=False), np.std),
        ):
            formulas[f"{name}_{length}"], expected[f"{name}_{length}"] = (
                formula,
                numpy_func(frames, axis=2).ravel(),
            )
    df = create_df(spark, rows, "key int, place int, x double")
    result = windows.select(df, formulas).orderBy("key", "place").toArrow()
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            result[name].to_numpy(), expected_values, rtol=1e-12, err_msg=name
        )


@pytest.mark.parametrize("batch_rows", [1, 17, 10_000])
def test_windows_after_final_transform_avoid_lag_and_match_exactly(spark, batch_rows):
    values = np.random.default_rng(4).normal(1, 0.1, (12, 70)).astype(object)
    values[0, [5, 66]], values[1, 30], values[2, 8], values[3] = (
        None,
        np.nan,
        np.inf,
        0.1,
    )
    input_df = create_df(
        spark,
        [(*index, x) for index, x in np.ndenumerate(values)],
        "key int, place int, x double",
    )
    windows = RollingWindows("key", "place")
    formulas = {"key": "key", "place": "place"}
    for length in (5, 14, 60):
        formulas |= {
            f"{agg}{length}": getattr(windows, agg)("x", length)
            for agg in ("sum", "product", "max", "min")
        }
        formulas[f"deviation{length}"] = windows.deviation("x", length, sample=True)
    expected_df = windows.select(input_df, formulas).filter("place > 2")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual_df = windows.select(
            input_df, formulas, lambda df: with_momentum(df, "key", "place", "x")
        ).filter("place > 2")
        assert "lag(" not in get_executed_plan(actual_df)
        assert repr(collect_sorted(actual_df, "key", "place")) == repr(
            collect_sorted(expected_df, "key", "place")
        )


def test_zero_length_window_raises():
    with pytest.raises(ValueError, match="at least one row"):
        RollingWindows("key", "place").sum("x", 0)


def test_crossover_treats_values_within_tolerance_as_equal(spark):
    def build_signal(windows):
        return crossover(
            compare_lines("x", "2"), windows.previous(compare_lines("x", "2"))
        )

    assert over(spark, [None, 3, 2, 3, 1], build_signal) == [None, 0, 0, 1, -1]
    assert over(spark, [1, 2 + 1e-9, 2 - 1e-9, 3], build_signal) == [0, 0, 0, 1]


def test_rsi_worked_example():
    rsi = MomentumConfig(strength=3).lines(np.array([10.0, 11, 10, 12, 13, 13]))["rsi"]
    assert rsi == approx(
        [np.nan, np.nan, 40, 78.571429, 85.542169, 85.542169], nan_ok=True
    )


def test_macd_worked_example():
    indicators = MomentumConfig(fast=1, slow=3, signal=3).lines(
        np.array([8.0, 16, 4, 12, 20, 7])
    )
    assert indicators["macd"] == approx([np.nan, np.nan, -4, 2, 5, -4], nan_ok=True)
    assert indicators["macd_signal"] == approx([np.nan] * 4 + [2, -1], nan_ok=True)
    assert indicators["macd_hist"] == approx([np.nan] * 4 + [3, -3], nan_ok=True)


def test_momentum_resumed_from_state_matches_full_history_at_any_split():
    closes = np.random.default_rng(8).normal(100, 5, 70)
    momentum = MomentumConfig()
    closes[[0, 1, 9, 30, 31, 32, 50]] = np.nan
    expected = momentum.lines(closes)
    for split in range(len(closes)):
        state = momentum.state_after(
            closes[split // 2 : split], momentum.state_after(closes[: split // 2])
        )
        for name, values in momentum.lines(closes[split:], state).items():
            np.testing.assert_array_equal(values, expected[name][split:])


def test_macd_warms_up_for_26_and_34_rows():
    indicators = MomentumConfig().lines(np.arange(40.0))
    assert [
        np.isnan(indicators[name]).sum() for name in ("macd", "macd_signal", "rsi")
    ] == [25, 33, 13]


def test_momentum_spans_arrow_batches_and_ignores_downstream_filters(spark):
    closes = np.random.default_rng(2).normal(100, 5, (20, 45))
    reversed_rows = [(key, day, close) for (key, day), close in np.ndenumerate(closes)][
        ::-1
    ]
    df = create_df(spark, reversed_rows, "key int, day int, x double")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        result_df = with_momentum(df, "key", "day", "x", lagged=["rsi"]).filter(
            "day = 44"
        )
        actual = collect_sorted(result_df.select("key", "macd_signal", "previous_rsi"))
    expected = map(MomentumConfig().lines, closes)
    assert actual == [
        (key, indicators["macd_signal"][-1], indicators["rsi"][-2])
        for key, indicators in enumerate(expected)
    ]


def test_crossover_accepts_any_feature_pair(spark):
    pairs = {"trend": ("adj_close", "close_ma_2"), "mixed": ("rsi", "adj_close")}
    features = Features(
        FeatureSettings(
            lengths=[2], momentum=MomentumConfig(strength=2), crossovers=pairs
        )
    )
    result_df = features.select(
        create_price_panel(spark, [50, 49, 55, 40]), ["trade_date", *pairs]
    )
    assert column(result_df, "trend") == column(result_df, "mixed") == [None, 0, 1, -1]


@pytest.mark.parametrize(
    ("convention", "signal"), [(Convention.HOUSE, 0), (Convention.STANDARD, -1)]
)
def test_only_standard_convention_signals_break_below_bollinger_bands(
    spark, convention, signal
):
    features = Features(FeatureSettings(convention=convention))
    result_df = features.select(
        create_price_panel(spark, [100] * 20 + [50]), ["trade_date", "bb_cross"]
    )
    assert column(result_df, "bb_cross")[-1] == signal


def test_annualized_returns(spark):
    house_expr, standard_expr = (
        annualized_return("growth", 5, convention) for convention in Convention
    )
    assert evaluate(spark, house_expr, [1.331, 0.0, -0.5], "growth double") == [
        approx(10),
        -100,
        None,
    ]
    assert evaluate(spark, standard_expr, [1.01, 1e10], "growth double") == [
        approx((1.01**48 - 1) * 100),
        None,
    ]


def test_restated_shares_are_exact(spark):
    cases = [
        (2**63 - 1, 7, 999),
        (-10, 1, 3),
        (2**62 + 1, 10**17, 10**17 + 1),
        (49, 1, 49),
    ]
    actual = evaluate(
        spark,
        restated_shares("a", "b", "c"),
        [*cases, (2**62, 4, 1)],
        "a bigint, b bigint, c bigint",
    )
    assert actual == [
        *(shares * par // new_par for shares, par, new_par in cases),
        None,
    ]


def test_strategy_trades_at_next_open_and_keeps_crossover_state_through_ties(spark):
    closes = [10, 9, 9, 11, 0, 12, 10, 16, 17]
    opens = [10, 9, 9, 10, 0, 11, 13, 15, 16]
    daily_df = Strategy(fast=1, slow=2, stake=1, cash=100).daily(
        create_price_panel(spark, closes, opens)
    )
    assert column(daily_df, "signal") == [None, None, 0, 1, 0, -1, 1, 0]
    assert column(daily_df, "position") == [0, 0, 0, 1, 1, 0, 1, 1]
    assert column(daily_df, "account_value") == [100, 100, 100, 100, 101, 99, 104, 105]
