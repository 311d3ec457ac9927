"""Tests for the persisted training set used to predict the next closing price."""

import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.awkward import make_bar, make_listing
from tests.support import get_executed_plan, collect_sorted, write_inputs
from tickloom.plans.market import NO_PAR
from tickloom.plans.research import SAMPLE_FEATURES, research_training_set
from tickloom.workspace import materialize


def test_listings_are_scanned_once_for_market_codes_and_once_for_samples(
    spark, tiny_dir, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "tickloom.plans.research.materialize", capture_plan_and_materialize
    )
    research_training_set(spark, tiny_dir)
    assert [
        len(re.findall(r"FileScan parquet \[[^]]*share_class", plan)) for plan in plans
    ] == [1, 1]
    assert plans[1].count("Window [") == 2


def test_no_par_excludes_only_non_null_symbols_on_dates_with_index_quotes(
    spark, tmp_path
):
    unquoted_day, *days = pd.bdate_range("2020-01-01", periods=3).date
    listings = [
        *(
            make_listing(days[0], "MOVED", market="KOSDAQ"),
            make_listing(days[1], "MOVED", par=NO_PAR),
        ),
        *(make_listing(days[0], None, par=NO_PAR), make_listing(days[1], None)),
        *(
            make_listing(days[0], "ZERO", par="0"),
            make_listing(days[1], "ZERO", par=None),
        ),
        *(
            make_listing(unquoted_day, "TWICE", par=NO_PAR),
            make_listing(days[0], "TWICE", par="1000"),
        ),
        *[make_listing(days[1], "TWICE")] * 2,
    ]
    quotes = [
        {"trade_date": day, "index_name": name}
        for day in days
        for name in ("코스피", "코스닥지수")
    ]
    bars = [
        make_bar(day, symbol, 100.0)
        for day in days
        for symbol in ("MOVED", None, "ZERO", "TWICE")
    ]

    def build_training_set(dir_name, listing_rows):
        data_dir = write_inputs(
            tmp_path / dir_name, index_quotes=quotes, listings=listing_rows, prices=bars
        )
        samples_df = research_training_set(spark, data_dir, 1, f"{data_dir}/out")
        feature_exprs = (
            f"features[0][{SAMPLE_FEATURES.index(column)}] AS {column}"
            for column in ("par", "close")
        )
        codes_df = spark.read.parquet(f"{data_dir}/out/market_codes")
        return collect_sorted(codes_df.select("label", "code")), collect_sorted(
            samples_df.selectExpr("symbol", *feature_exprs, "label")
        )

    assert build_training_set("odd", listings) == (
        [("KOSPI", 0)],
        [
            ("TWICE", 500, None, 100),
            ("TWICE", 1000, 50, None),
            ("ZERO", None, None, None),
            (None, None, None, 100),
        ],
    )
    assert build_training_set("empty", []) == ([], [])
