"""Tests for argument validation, stored outputs, the JDBC source, the working directory and the CLI."""

from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tests.support import (
    evaluate,
    create_df,
    get_executed_plan,
    session_settings,
    collect_sorted,
    write_inputs,
)
from tickloom import cli, workspace
from tickloom.functions.periods import Frequencies
from tickloom.operators.relational import combine_conditions, counts_and_bounds
from tickloom.plans import prices, series
from tickloom.plans.series import Mode, Series, Task, Units
from tickloom.sources.csv_series import read_csv_series
from tickloom.sources.jdbc import matches_exactly, get_session_database
from tickloom.sources.runs import RunStore
from tickloom.sources.tables import DuplicateKeyError


@pytest.mark.parametrize(
    ("call", "complaint"),
    [
        (lambda: Task(target="load_1", channels=["load_2"]), "not among the channels"),
        (lambda: Task("SM"), "mode is one of"),
        (lambda: Task(seq_len=10, label_len=11), "label_len"),
        (lambda: Frequencies().including(["fortnight"]), "not a multiple"),
        (lambda: combine_conditions(["true"], "XOR"), "AND or OR"),
        (
            lambda: counts_and_bounds(None, {}, maximum=False, minimum=False),
            "maximum, the minimum",
        ),
        (lambda: series.decoder_input(None, "", padding=2), "0 or 1"),
    ],
)
def test_invalid_arguments_fail_fast(call, complaint):
    with pytest.raises(ValueError, match=complaint):
        call()


def test_tasks_share_run_name_only_if_model_input_channels_match():
    channel_orders = [
        ["load_1", "load_2", "temperature"],
        ["load_2", "load_1", "temperature"],
    ]
    assert (
        len(
            {
                Task(Mode.ALL_TO_TARGET, channels=channels).name
                for channels in channel_orders
            }
        )
        == 2
    )
    assert (
        len(
            {
                Task(Mode.TARGET_ONLY, channels=channels).name
                for channels in channel_orders
            }
        )
        == 1
    )


def test_empty_read_preserves_schema(spark, tiny_dir):
    empty_df = prices.latest_version_read(spark, tiny_dir, ["volume < 0", ""])
    assert (
        empty_df.isEmpty()
        and empty_df.schema == prices.latest_version_read(spark, tiny_dir).schema
    )


def test_sql_parameters_prevent_injection(spark, tiny_dir):
    # Synthetic SQL injection payload.
    assert prices.sql_monthly_market_summary(
        spark, tiny_dir, parameters={"security_type": "' OR '' = '"}
    ).isEmpty()


def test_frequency_multiples_match_pandas_offsets(spark):
    periods = {
        "30min": (30, "t"),
        "3B": (3, "b"),
        "2W": (2, "w"),
        "2ME": (2, "m"),
        "QE": (1, "q"),
        "YE": (1, "y"),
    }
    starts = pd.date_range("2023-12-20 02:30", "2024-04-02")
    cases = [
        (name, start, steps) for name in periods for start in starts for steps in (1, 7)
    ]
    shifted_ts = Frequencies(periods).later("ts", "steps")
    actual = evaluate(
        spark, shifted_ts, cases, "freq string, ts timestamp_ntz, steps int"
    )
    assert actual == [
        start + steps * pd.tseries.frequencies.to_offset(name)
        for name, start, steps in cases
    ]


def test_decoder_input_supports_padding_with_ones(spark, tiny_dir):
    assert (
        series.decoder_input(spark, tiny_dir, padding=1).first().decoder_rows[48:]
        == [[1.0] * 7] * 24
    )


def test_csv_read_preserves_line_order_across_partitions(spark, tmp_path):
    csv_dir = tmp_path / "my files"
    csv_dir.mkdir()
    lines = [f"{datetime(2024, 1, 1, i % 20)},{i},0" for i in range(400)]
    (csv_dir / "plant a+b.csv").write_text("\n".join(["date,power,other", *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        df = read_csv_series(spark, str(csv_dir), target="power").rows()
    first_occurrences = [("plant a+b.csv", hour, [0, hour]) for hour in range(20)]
    assert (
        collect_sorted(df.select("file", "row_no", "values"), "row_no")
        == first_occurrences
    )


def test_database_filters_are_pushed_down_and_exact(spark):
    database = get_session_database(spark)
    texts = ["it's", "it's ", "IT'S", "it's too", "가%", "가나", None]
    for _ in range(2):
        database.append(
            create_df(
                spark, [*enumerate(texts), (None, "it's")], "id int, text string"
            ),
            "texts",
        )
    matched_df = database.read(spark, "texts", split_by="id").where(
        matches_exactly("text", "가%", "IT")
    )
    assert "StringStartsWith" in get_executed_plan(matched_df)
    assert collect_sorted(matched_df) == [(4, "가%")] * 2
    quoted_text_df = database.read(spark, "texts", split_by="id").where(
        matches_exactly("text", "it's")
    )
    assert collect_sorted(quoted_text_df.distinct()) == [(0, "it's"), (None, "it's")]


def test_database_upsert_uses_primary_key_and_is_atomic(spark):
    database = get_session_database(spark)
    schema = "CODE string, PLACE int, PRICE double"
    columns_ddl = (
        "code VARCHAR(6) NOT NULL, place INT NOT NULL, price DOUBLE CHECK (price > 0)"
    )
    database.execute(
        spark, f"CREATE TABLE keyed ({columns_ddl}, PRIMARY KEY (place, code))"
    )
    database.execute(spark, f"CREATE TABLE keyless ({columns_ddl})")
    for table in ("keyed", "keyless"):
        database.upsert(create_df(spark, [("a", 1, 1.0), ("b", 1, 2.0)], schema), table)
        database.upsert(
            create_df(spark, [("a", 1, None), ("a", 2, 3.0)], schema), table
        )
    with pytest.raises(DuplicateKeyError):
        database.upsert(
            create_df(spark, [("c", 1, 1.0), ("c", 1, 2.0)], schema), "keyed"
        )
    with pytest.raises(Exception, match="check constraint"):
        database.upsert(create_df(spark, [("b", 1, -1.0)], schema), "keyed")
    assert database.primary_key(spark, "keyed") == ["PLACE", "CODE"]
    assert collect_sorted(database.read(spark, "keyed")) == [
        ("a", 1, None),
        ("a", 2, 3),
        ("b", 1, 2),
    ]
    assert database.read(spark, "keyless").count() == 4


def test_working_directory_comes_from_session_config_and_is_required_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.shared_folder(
            make_cluster_session({workspace.CHECKPOINT_DIR_KEY: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_folder(make_cluster_session({}))


def test_cli_list_report_and_strategy_commands(
    spark, tiny_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(["list"])
    assert "trading_calendar: The trading sessions" in capsys.readouterr().out
    cli.main(
        [
            "report",
            "trading_calendar",
            "--data",
            tiny_dir,
            "--output",
            f"{tmp_path}/calendar",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/calendar").count() > 0
    cli.main(
        [
            "strategy",
            "--data",
            tiny_dir,
            "--output",
            f"{tmp_path}/daily",
            "--stake",
            "0",
            "--cash",
            "5",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/daily").select("account_value").distinct()
    ) == [(5,)]


def test_cli_experiment_and_forecast_with_custom_channels_and_frequency(
    spark, tmp_path, monkeypatch
):
    times = pd.date_range("2024-01-01", periods=300, freq="30min", unit="us")
    data_dir = write_inputs(tmp_path, series_catalog=[(1, None, "30min")])
    readings = pd.DataFrame(
        {
            "series_id": 1,
            "ts": times,
            "wind m/s": np.arange(300) % 7,
            "power": np.arange(300) % 5,
        }
    )
    readings.to_parquet(tmp_path / "series_readings.parquet")
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    task_args = [
        "--channels",
        "power",
        "wind m/s",
        "--target",
        "power",
        "--seq-len",
        "35",
        "--pred-len",
        "2",
    ]
    for job in ("experiment", "forecast"):
        cli.main(
            [
                job,
                "--data",
                data_dir,
                "--output",
                f"{tmp_path}/runs",
                "--freq",
                "30min",
                *task_args,
            ]
        )
    forecasts = RunStore(spark, f"{tmp_path}/runs").load(
        "forecasts", "channel string, ts timestamp_ntz, pred double"
    )
    assert collect_sorted(forecasts) == [
        (channel, times[0] + row * pd.Timedelta("30min"), approx(row % period, abs=0.3))
        for channel, period in (("power", 5), ("wind m/s", 7))
        for row in (300, 301)
    ]
