"""Tests for the daily job: an incremental run must match a full refresh, regardless of how earlier runs ended."""

import re
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import make_bar, make_listing
from tests.support import (
    create_df,
    get_executed_plan,
    session_settings,
    collect_sorted,
    write_inputs,
)
from tickloom import cli
from tickloom.plans.features import FeatureSettings
from tickloom.plans.features_sql import DAILY_FEATURES_FULL
from tickloom.plans.market import Market
from tickloom.sources.inputs import SCHEMAS
from tickloom.sources.jdbc import get_session_database
from tickloom.sources.tables import Table, open_table

DAYS = list(pd.bdate_range("2020-01-01", periods=900).date)
CUTOFF_SESSION = 880
SETTINGS = FeatureSettings(lengths=[5, 720], extreme_lengths=[252])
TRADED_BY_SYMBOL = {"BIG": 3 * 10**14, "SMALL": 100}
VERSION_TIMESTAMPS = [datetime(2024, 4, day) for day in range(1, 5)]


@pytest.fixture
def market(spark, tmp_path):
    """A market with a normal stock, a post-cutoff split and listing, a long gap, unparsable par values and flat prices."""
    closes = np.round(
        1000 * np.exp(np.random.default_rng(3).normal(0, 0.02, len(DAYS)).cumsum())
    )
    listings, prices = [], []
    for session, (day, close) in enumerate(zip(DAYS, closes)):
        split_factor = 5 if session <= CUTOFF_SESSION + 5 else 1
        stocks = {
            "STEADY": (close, 500),
            "SPLIT": (close * split_factor, 100 * split_factor),
        }
        stocks["FROZEN"] = (closes[min(session, 100)], 500)
        stocks["HALTED"] = (closes[min(session, CUTOFF_SESSION - 715)], 500)
        stocks["ODDPAR"] = (
            close + 3,
            "0.5" if 150 < session < CUTOFF_SESSION - 9 else 500,
        )
        if session > CUTOFF_SESSION + 2:
            stocks["NEW"] = (close + 1, 500)
        if not 300 < session < 400:
            stocks["GAP"] = (close + 2, 500)
        listings += [
            make_listing(day, symbol, par=str(par))
            for symbol, (_, par) in stocks.items()
        ]
        prices += [
            make_bar(day, symbol, price, ret=float(session % 7 - 3))
            for symbol, (price, _) in stocks.items()
        ]
    index = [
        {
            "version_ts": VERSION_TIMESTAMPS[0],
            "trade_date": day,
            "index_name": "코스피",
            "mkt_cap": 10**9,
        }
        for day in DAYS
    ]
    return Market.read(
        spark,
        write_inputs(tmp_path, listings=listings, prices=prices, market_index=index),
    )


def market_as_of(market: Market, session: int) -> Market:
    inputs = (market.listings, market.prices, market.index)
    return Market(*(df.where(F.col("trade_date") <= DAYS[session]) for df in inputs))


@pytest.mark.parametrize(
    "options", [{}, {"createTableColumnTypes": "share_class VARCHAR(9)"}]
)
def test_database_read_pushes_down_date_filters_but_not_string_filters(spark, options):
    source = get_session_database(spark)
    name = "한글 'quoted' "
    share_classes = {"000010": "보통주", "000020": "보통주 "}
    listings = [
        make_listing(day, code, share_class=share_class, name=name)
        for day in DAYS[:3]
        for code, share_class in share_classes.items()
    ]
    replace(source, options=options).append(
        create_df(spark, listings, SCHEMAS["listings"]), "master"
    )
    source.append(
        create_df(
            spark, [make_bar(DAYS[1], "000010", 1.0, cap=2**62 + 1)], SCHEMAS["prices"]
        ),
        "bars",
    )
    index = [
        {
            "version_ts": VERSION_TIMESTAMPS[0],
            "trade_date": DAYS[1],
            "index_name": "코스피",
        }
    ]
    market = Market.read_database(
        spark,
        source,
        "master",
        "bars",
        create_df(spark, index, SCHEMAS["market_index"]),
    )
    panel = market.panel().select("trade_date", "symbol", "name", "cap")
    assert collect_sorted(panel) == [(DAYS[1], "000010", name, 2**62 + 1)]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)\]", get_executed_plan(market.universe())
        )[1]
    assert (
        f"GreaterThanOrEqual(trade_date,{DAYS[1]})" in pushed_filters
        and "보통주" not in pushed_filters
    )


def test_daily_job_reads_database_and_nulls_overflowing_values(
    spark, database, monkeypatch, caplog
):
    source = get_session_database(spark)
    days = DAYS[:6]
    rows_by_table = {
        "listings": [
            make_listing(day, symbol) for day in days for symbol in ("BIG", "SMALL")
        ],
        "prices": [
            make_bar(day, symbol, 10.0, traded_value=value)
            for day in days
            for symbol, value in TRADED_BY_SYMBOL.items()
        ],
        "market_index": [
            {
                "version_ts": VERSION_TIMESTAMPS[0],
                "trade_date": day,
                "index_name": "코스피",
            }
            for day in days
        ],
    }
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    for batch_days in (days[:5], days[5:]):
        for name, table_rows in rows_by_table.items():
            batch_df = create_df(spark, table_rows, SCHEMAS[name]).where(
                F.col("trade_date").isin(batch_days)
            )
            varchar_ddl = ", ".join(
                f"{column} VARCHAR(40)"
                for column, dtype in batch_df.dtypes
                if dtype == "string"
            )
            replace(source, options={"createTableColumnTypes": varchar_ddl}).append(
                batch_df.fillna(""), name
            )
        cli.main(["daily", "--data", source.url, "--table", f"{database}.features"])
        table = open_table(spark, f"{database}.features")
        last_day_df = table.current(since=batch_days[-1]).select(
            "symbol", "close_ma_5", "value_sum_5"
        )
        assert collect_sorted(last_day_df) == [("ABIG", 10, None), ("ASMALL", 10, 500)]
    assert table.rows().count() == len(days) * len(TRADED_BY_SYMBOL)
    assert (
        "1 values of value_sum_5 were too large" in caplog.text
        and "ABIG" in caplog.text
    )
