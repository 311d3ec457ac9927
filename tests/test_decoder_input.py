"""Tests for building decoder input samples from only the rows of the test split."""

import pandas as pd
import pytest

from tests.awkward import make_seasonal_readings
from tests.support import (
    assert_same_rows,
    run_duckdb,
    session_settings,
    collect_sorted,
    write_inputs,
)
from tickloom.operators.blocks import pack_blocks, slice_window, window_starts
from tickloom.operators.joins import MIN_LARGE_GROUP_ROWS_KEY
from tickloom.operators.splits import SPLITS
from tickloom.plans import series, series_sql

HOURS = list(pd.date_range("2024-01-01", periods=6000, freq="h").to_pydatetime())


def test_only_test_split_rows_are_shuffled_into_blocks(spark, tmp_path, monkeypatch):
    packed_row_counts = []

    def pack_blocks_spy(numbered_df, *args):
        packed_row_counts.append(numbered_df.count())
        return pack_blocks(numbered_df, *args)

    monkeypatch.setattr(series, "pack_blocks", pack_blocks_spy)
    data_dir = write_inputs(
        tmp_path,
        series_readings=make_seasonal_readings(1, HOURS[:1000]),
        series_catalog=[],
    )
    assert series.decoder_input(spark, data_dir).count() == 200 - 23
    assert packed_row_counts == [200 + 96]


@pytest.mark.parametrize("large_from", [1000, 10_000])
def test_short_long_duplicated_and_incomplete_series_match_reference_sql(
    spark, tmp_path, large_from
):
    readings = [
        *(
            row
            for length in (1, 119, 120, 121, 125, 6000)
            for row in make_seasonal_readings(length, HOURS[:length])
        ),
        *make_seasonal_readings(2, HOURS[:300]) * 2,
        *make_seasonal_readings(3, HOURS[:300], load_1=None, load_2=7.0),
        *make_seasonal_readings(4, HOURS[:280]),
        *make_seasonal_readings(4, HOURS[280:300], temperature=None),
    ]
    data_dir = write_inputs(tmp_path, series_readings=readings, series_catalog=[])
    with session_settings(spark, {MIN_LARGE_GROUP_ROWS_KEY: large_from}):
        assert_same_rows(
            series.decoder_input(spark, data_dir),
            run_duckdb(series_sql.DECODER_INPUT, data_dir),
        )


def test_null_id_forms_a_series_and_null_timestamp_sorts_last(spark, tmp_path):
    null_id_rows = [
        row | {"series_id": None}
        for row in make_seasonal_readings(1, [*HOURS[:199], None])
    ]
    data_dir = write_inputs(
        tmp_path,
        series_readings=[*make_seasonal_readings(1, HOURS[:200]), *null_id_rows],
        series_catalog=[],
    )
    samples_df = series.decoder_input(spark, data_dir)
    non_null_id_samples, null_id_samples = (
        samples_df.where(f"series_id <=> {key}").drop("series_id").toArrow()
        for key in ("1", "NULL")
    )
    assert non_null_id_samples.num_rows == 40 - 23
    assert_same_rows(null_id_samples, non_null_id_samples)


def test_empty_input_produces_no_samples(spark, tmp_path):
    assert series.decoder_input(
        spark, write_inputs(tmp_path, series_readings=[], series_catalog=[])
    ).isEmpty()


def test_split_blocks_contain_exactly_the_windows_of_that_split(spark, tmp_path):
    task = series.Task(series.Mode.TARGET_ONLY, seq_len=8, pred_len=2, label_len=4)
    readings = [
        row
        for length in (10, 11, 40)
        for row in make_seasonal_readings(length, HOURS[:length])
    ]
    input_series = series.Series.read(
        spark, write_inputs(tmp_path, series_readings=readings, series_catalog=[])
    )

    def collect_windows(split):
        starts_df = window_starts(
            input_series.sample_blocks(task, split), task.seq_len, task.pred_len
        )
        windows_df = starts_df.selectExpr(
            "split", "series_id", "sample_no", slice_window("times", 0, task.window)
        )
        return collect_sorted(windows_df, "split", "series_id", "sample_no")

    all_windows = collect_windows(None)
    for split in SPLITS:
        assert (
            collect_windows(split)
            == [window for window in all_windows if window[0] == split]
            != []
        )
