"""Helpers for comparing results and for building small inputs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.sources.inputs import SCHEMAS, input_path


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(input_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-7
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name, atol
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, atol: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), name, atol)
        return
    assert actual.type == expected.type, f"type of {name}"
    if pa.types.is_floating(actual.type):
        values = (column.fill_null(0).to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=atol, equal_nan=False, err_msg=name
        )
    elif not actual.equals(expected):
        assert actual.to_pylist() == expected.to_pylist(), name


def create_arrow_table(rows: Sequence[tuple | dict], ddl_schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a DDL schema. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, rows: Sequence[tuple | dict], ddl_schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl_schema), ddl_schema)


def write_inputs(data_dir: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write the input tables as Parquet files and return the data directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), input_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *sort_columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (all by default) with nulls last."""
    table = df.toArrow().sort_by(
        [(name, "ascending") for name in sort_columns or df.columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def evaluate(
    spark: SparkSession, expression: str, rows: Sequence, ddl_schema: str
) -> list:
    """Evaluate a SQL expression for each row. Non-tuple values are treated as single-column rows."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_df(spark, rows, ddl_schema)
        .selectExpr(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
