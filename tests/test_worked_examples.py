"""Tests for stock reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.awkward import make_bar, make_listing
from tests.support import collect_sorted, write_inputs
from tickloom.plans import features, market, research, screens
from tickloom.plans.market import NO_PAR
from tickloom.sources.inputs import input_path

DAYS = list(pd.bdate_range("2024-01-01", periods=30).date)
ONE, TWO, THREE, FOUR = DAYS[:4]


def make_index_row(
    day: date, name: str = "코스피", version: int = 1, **metrics
) -> dict:
    return {
        "version_ts": datetime(2024, 3, version),
        "trade_date": day,
        "index_name": name,
    } | metrics


@pytest.fixture(scope="module")
def three_sessions(spark, tmp_path_factory) -> str:
    """Write inputs covering a stock split and data quality issues, and return the data directory.

    A has a 5-for-1 split in the third session. B has one missing bar and one invalid par value. C to G are ineligible.
    """
    return write_inputs(
        tmp_path_factory.mktemp("three-sessions"),
        market_index=[
            make_index_row(ONE, mkt_cap=1, mkt_value=1),
            make_index_row(ONE, version=2, mkt_cap=700, mkt_value=70),
            make_index_row(ONE, "코스닥", mkt_cap=300),
            make_index_row(ONE, "코스피 200", mkt_cap=5000),
            make_index_row(TWO, mkt_cap=800, mkt_value=80),
            make_index_row(THREE),
        ],
        index_quotes=[
            *(
                {"trade_date": day, "index_name": "코스피", "close": 2000.0 + day.day}
                for day in (ONE, THREE)
            ),
            {"trade_date": THREE, "index_name": "코스닥지수", "close": 900.0},
        ],
        listings=[
            *(
                make_listing(ONE, "A"),
                make_listing(TWO, "A"),
                make_listing(THREE, "A", par="100"),
                make_listing(FOUR, "A", par="100"),
            ),
            *(
                make_listing(ONE, "B"),
                make_listing(TWO, "B", par="0"),
                make_listing(THREE, "B"),
            ),
            make_listing(ONE, "C", market="KONEX"),
            make_listing(ONE, "D", par=NO_PAR),
            make_listing(ONE, "E", share_class="우선주"),
            make_listing(ONE, "F", listing_date=FOUR),
            make_listing(date(2023, 12, 29), "G"),
        ],
        prices=[
            *(
                make_bar(ONE, "A", 1000.0),
                make_bar(TWO, "A", 1100.0),
                make_bar(THREE, "A", 242.0),
                make_bar(FOUR, "A", 250.0),
            ),
            *(make_bar(TWO, "B", 50.0), make_bar(THREE, "B", 242.0, ret=None)),
            make_bar(ONE, "X", 5.0),
        ],
    )


@pytest.fixture(scope="module")
def a_jump(spark, tmp_path_factory) -> str:
    """Write inputs covering a price jump, and return the data directory.

    J closes at 100 for 25 sessions, then doubles on ten times its usual volume and gains 10% a day. K's price is constant.
    """
    closes = [100.0] * 25 + [200 * 1.1**day for day in range(5)]
    returns = [0.0] * 25 + [100.0] + [10.0] * 4
    prices = [make_bar(day, "K", 50.0, ret=-1.0) for day in DAYS]
    for day, close, ret in zip(DAYS, closes, returns):
        prices.append(
            make_bar(
                day,
                "J",
                close,
                ret=ret,
                **({"volume": 100, "traded_value": 20_000} if ret == 100 else {}),
            )
        )
    return write_inputs(
        tmp_path_factory.mktemp("a-jump"),
        market_index=[
            make_index_row(day, mkt_value=100_000, mkt_ret_5=2.0) for day in DAYS
        ],
        listings=[make_listing(day, symbol) for day in DAYS for symbol in "JK"],
        prices=prices,
    )


def test_market_indices(spark, three_sessions):
    result_df = market.market_indices(spark, three_sessions).select(
        "trade_date", "market", "total_cap", "total_value"
    )
    assert collect_sorted(result_df) == [
        (ONE, "KOSDAQ", 1000, 70),
        (ONE, "KOSPI", 1000, 70),
        (TWO, "KOSPI", 800, 80),
        (THREE, "KOSPI", 0, 0),
    ]


def test_eligible_universe(spark, three_sessions):
    assert collect_sorted(
        market.eligible_universe(spark, three_sessions).groupBy("symbol").count()
    ) == [("A", 4), ("B", 3)]


def test_par_change_events(spark, three_sessions):
    events = collect_sorted(market.par_change_events(spark, three_sessions))
    assert events == [(THREE, "A", TWO, 500, 100, 5, approx(0.22), approx(1.1))]


def test_panel_input_validation(spark, three_sessions):
    assert collect_sorted(market.panel_input_validation(spark, three_sessions)) == [
        (ONE, "B", "no_bar"),
        (ONE, "X", "no_listing"),
        (TWO, "B", "bad_par"),
        (THREE, "B", "incomplete_bar"),
        (FOUR, "A", "no_index"),
    ]


def test_research_panel(spark, three_sessions):
    result_df = research.research_panel(spark, three_sessions).select(
        "mkt_close", "symbol", "close", "volume"
    )
    assert collect_sorted(result_df) == [
        (900, None, None, None),
        (2001, "A", 200, 50),
        (2001, "B", None, None),
        (2003, "A", 242, 10),
        (2003, "B", 242, 10),
    ]


def collect_jump_day_rows(report_df) -> list[tuple]:
    return collect_sorted(
        report_df.where(f"trade_date = DATE '{DAYS[25]}'").drop("trade_date")
    )


def test_stochastic_oscillator(spark, a_jump):
    fast_k = 100 * (200 - 98) / (202 - 98)
    fast_d = (50 + 50 + fast_k) / 3
    result_df = features.stochastic_oscillator(spark, a_jump)
    assert collect_jump_day_rows(result_df) == [
        approx(("J", fast_k, fast_d, fast_d, (50 + 50 + fast_d) / 3)),
        ("K", 50, 50, 50, 50),
    ]


def test_liquidity_ratios(spark, a_jump):
    expected_ratios = (
        100 * 100 / 14.5,
        100 * 28 / 14.5,
        10,
        100 * 4800 / 120_000,
        2000,
        100 * 20_000 / 4800,
    )
    assert collect_jump_day_rows(features.liquidity_ratios(spark, a_jump)) == [
        approx(("J", *expected_ratios)),
        ("K", 100, 100, 1, 1, 100, 100),
    ]


def test_top_traded_per_session(spark, a_jump):
    assert collect_jump_day_rows(screens.top_traded_per_session(spark, a_jump)) == [
        ("KOSPI", 1, "J", 20_000, 20, approx(100 * 20_000 / 4800)),
        ("KOSPI", 2, "K", 500, 0.5, 100),
    ]


def test_market_breadth(spark, a_jump):
    weighted_return = (100 * 200_000 - 50_000) / 250_000
    assert collect_jump_day_rows(screens.market_breadth(spark, a_jump)) == [
        ("KOSPI", 2, 1, 1, 1, 0, 0, 0, weighted_return)
    ]


def test_latest_signal_screen(spark, a_jump):
    screen_df = screens.latest_signal_screen(spark, a_jump)
    assert collect_sorted(
        screen_df.select(
            "symbol", "signal_name", "signal_date", "direction", "rows_since", "rsi"
        )
    ) == [
        ("AJ", signal, DAYS[25], 1, 4, 100)
        for signal in ("bb_cross", "stoch_fast_cross", "stoch_slow_cross")
    ]


def test_signal_forward_returns(spark, a_jump, tmp_path):
    assert screens.signal_forward_returns(spark, a_jump).isEmpty()
    next_day = date(2024, 2, 12)
    new_rows = {
        "market_index": make_index_row(next_day, mkt_ret_5=2.0),
        "listings": make_listing(next_day, "J"),
        "prices": make_bar(next_day, "J", 200 * 1.1**5, ret=10.0),
    }
    tables = {
        name: [*pq.read_table(input_path(a_jump, name)).to_pylist(), row]
        for name, row in new_rows.items()
    }
    assert collect_sorted(
        screens.signal_forward_returns(spark, write_inputs(tmp_path, **tables))
    ) == [
        (signal, 1, 5, 1, approx(61.051), approx(59.051))
        for signal in ("bb_cross", "stoch_fast_cross", "stoch_slow_cross")
    ]
