"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_executed_plan, session_settings
from tickloom.plans import features, prices, screens, series, strategy


@pytest.fixture(autouse=True)
def no_broadcast_by_size(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "report",
    [
        features.daily_features_full,
        features.crossover_signals,
        strategy.strategy_mark_to_market,
    ],
)
def test_join_windows_and_indicators_share_one_shuffle_and_sort(
    spark, sample_dir, report
):
    plan = get_executed_plan(report(spark, sample_dir))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*symbol#\d+[^)]*\)[^\n]*\n[ :+-]*Union",
                plan,
            )
        )
        == 1
    )
    assert len(re.findall(r"Sort \[symbol#\d+ ASC NULLS FIRST, trade_date", plan)) == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_reports_prune_columns_and_avoid_unneeded_python_udfs(spark, sample_dir):
    plan = get_executed_plan(features.bollinger_breakout(spark, sample_dir))
    assert "ReadSchema: struct<trade_date:date,symbol:string,close:double>" in plan
    assert "EqualTo(security_type," in plan
    assert "Python" not in plan and "LeftOuter" not in plan


def test_top_n_and_latest_version_apply_window_group_limit_before_shuffle(
    spark, sample_dir
):
    for report in (screens.top_traded_per_session, prices.latest_version_read):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_executed_plan(report(spark, sample_dir))
        )


@pytest.mark.parametrize("report", [series.seq2seq_windows, series.decoder_input])
def test_samples_are_generated_and_sliced_in_same_codegen_stage(
    spark, tiny_dir, report
):
    samples = report(spark, tiny_dir)
    samples.toArrow()
    fused_stage_pattern = r"ResultQueryStage \d+\s+\+- \*\((\d+)\) Project .*slice.*\s+\+- \*\(\1\) Generate"
    assert re.search(fused_stage_pattern, get_executed_plan(samples))
