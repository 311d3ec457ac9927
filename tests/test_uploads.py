"""Tests for parsing typed values from strings, with Python's Decimal as the reference. Malformed inputs are synthetic."""

import re
from datetime import UTC, date, datetime
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Context, Decimal
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.support import get_executed_plan, collect_sorted, write_inputs
from tickloom.plans.prices import bar_upload_load
from tickloom.sources.tables import create_table, open_table
from tickloom.workspace import glob_paths

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
EDGE_CASE_NUMBERS = [
    *("0.0005", "-0.0005", "1.", ".5", "-1.5", "+7", " 12 ", "-0"),
    *("0e99", "1e15", "1e-999999", "-1e-999999", "1e999999"),
    *(
        "0.0004" + "9" * 60,
        "0." + "9" * 60,
        "0" * 60 + "1",
        "1" + "0" * 60 + "e-60",
        "999999999999999.9995",
    ),
    *(
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775808.1",
    ),
    *(
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1d",
        "1f",
        "0x10",
        "1,000",
        "1 2",
        "1..2",
        "１２",
        "\t1",
        "1\n",
        "Infinity",
    ),
]


def parse_exact_number(
    text: str, scale: int, rounding: str, limit: int
) -> Decimal | None:
    if not re.fullmatch(NUMBER_PATTERN, text) or abs(Decimal(text)) > 10**30:
        return None
    value = Decimal(text).quantize(Decimal(10) ** -scale, rounding, Context(prec=60))
    return value if abs(value) < limit or (scale == 0 and value == -limit) else None


def parse_decimal(text: str) -> Decimal | None:
    return parse_exact_number(text, 3, ROUND_HALF_UP, 10**15)


def parse_integer(text: str) -> Decimal | None:
    return parse_exact_number(text, 0, ROUND_FLOOR, 2**63)


def parse_timestamp(text: str, *formats: str) -> datetime | None:
    for pattern in formats:
        try:
            value = datetime.strptime(text, pattern)
        except ValueError:
            continue
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return None


def test_batch_without_valid_rows_writes_no_table_files(spark, database, tmp_path):
    data_dir = write_inputs(tmp_path, bar_uploads=[{"upload_id": 1}])
    assert [
        row.accepted
        for row in bar_upload_load(spark, data_dir, f"{database}.bars").collect()
    ] == [False]
    assert not glob_paths(spark, open_table(spark, f"{database}.bars").location, "*")


def test_second_batch_appends_to_same_table_and_quarantine(spark, database, tmp_path):
    for batch_id in (1, 2):
        valid_row = {
            "upload_id": batch_id,
            "version_ts": "2024-01-01 00:00:00",
            "trade_date": "2024-01-01",
            "symbol": "1",
        }
        data_dir = write_inputs(
            tmp_path / f"batch-{batch_id}",
            bar_uploads=[valid_row, {"upload_id": -batch_id}],
        )
        bar_upload_load(spark, data_dir, f"{database}.bars", f"{tmp_path}/rejects")
    assert collect_sorted(
        open_table(spark, f"{database}.bars").rows().select("upload_id")
    ) == [(1,), (2,)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejects").select("upload_id")
    ) == [(-2,), (-1,)]


def test_describe_uses_vectorized_scans_for_wide_table(spark, database):
    table = create_table(
        spark, f"{database}.wide", ", ".join(f"c{i} bigint" for i in range(130))
    )
    table.append(
        spark.range(130).selectExpr(
            *(f"if(id < {i}, id, NULL) AS c{i}" for i in range(130))
        )
    )
    description_df = table.describe()
    assert "Batched: false" not in get_executed_plan(description_df)
    assert collect_sorted(description_df.select("position", "filled_rows")) == [
        (i + 1, i) for i in range(130)
    ]
