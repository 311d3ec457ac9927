"""Append to and read from an SQLite database. Each task opens the file directly, so no server is needed."""

import math
import sqlite3
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tickloom.functions.text import quoted

_DECLARED_TYPES = {
    StringType(): "TEXT",
    IntegerType(): "INT",
    LongType(): "INTEGER",
    DoubleType(): "REAL",
    DateType(): "DATE",
    TimestampNTZType(): "TIMESTAMP",
}
_SPARK_TYPES = {
    sql_type: spark_type for spark_type, sql_type in _DECLARED_TYPES.items()
}
# Store NaN as a string because SQLite would otherwise convert it to null.
_NAN = "NaN"
_LOCK_TIMEOUT_SECONDS = 3600


@dataclass(frozen=True)
class SqliteDatabase:
    """An SQLite file that all executors mount at `path`. The file system must support file locking."""

    path: str
    rows_per_task: int = 100_000
    rows_per_trip: int = 2_000

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows, creating the table if needed. Each task commits its own rows exactly once, even if retried."""
        schema, load_id = df.schema, uuid.uuid4().hex
        with self._connection() as connection:
            connection.execute(
                f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({_definition(schema)})"
            )
            connection.execute(
                "CREATE TABLE IF NOT EXISTS _appended_parts (part TEXT PRIMARY KEY)"
            )

        def insert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            self._insert(
                batches, schema, table, f"{load_id}-{TaskContext.get().partitionId()}"
            )
            yield from ()

        df.mapInArrow(insert_partition, "unused int").collect()

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table's current rows in parallel. If `columns` is given, only those columns are fetched.

        Each task lists the distinct values of the numeric or date column `split_by` in its rowid range, then fetches
        the matching rows. Spark applies filters on that column between the two steps, so pruned rows are never fetched.
        """
        with self._connection() as connection:
            table_info = connection.execute(
                "SELECT name, upper(type) FROM pragma_table_info(?)", [table]
            ).fetchall()
            bounds = (
                f"(SELECT coalesce({agg}(rowid), 0) FROM {_quote_identifier(table)})"
                for agg in ("min", "max")
            )
            low, high = connection.execute(f"SELECT {', '.join(bounds)}").fetchone()
        fields = _to_struct_fields(table_info, columns)
        (split_field,) = (
            _to_struct_fields(table_info, [split_by])
            if split_by
            else [StructField("_unsplit", LongType())]
        )
        if split_field.dataType == StringType():
            raise TypeError(
                f"A read is split by a number or a date, and {split_by} is a text."
            )
        split_expr = (
            f"stored.{_quote_identifier(split_field.name)}" if split_by else "NULL"
        )
        fetch_schema = StructType(
            [
                StructField("_place", LongType()),
                *(field for field in fields if field != split_field),
            ]
        )
        range_size = min(
            self.rows_per_task,
            math.ceil((high - low + 1) / spark.sparkContext.defaultParallelism),
        )
        range_subquery = f"(SELECT * FROM {_quote_identifier(table)} WHERE rowid BETWEEN :start AND min(:start + {range_size - 1}, {high}))"
        select_list = ", ".join(
            [
                "_place",
                *(
                    f"stored.{_quote_identifier(name)}"
                    for name in fetch_schema.names[1:]
                ),
            ]
        )
        query = f"SELECT {select_list} FROM {range_subquery} AS stored CROSS JOIN _wanted WHERE _value IS {split_expr}"

        def list_split_values(start: int) -> list[tuple]:
            with self._connection() as connection:
                cursor = connection.execute(
                    f"SELECT DISTINCT {split_expr} FROM {range_subquery} AS stored",
                    {"start": start},
                )
                values = _from_sqlite_values(
                    [value for (value,) in cursor], to_arrow_type(split_field.dataType)
                )
            return [(start, value) for value in values.to_pylist()]

        @F.arrow_udf(ArrayType(fetch_schema))
        def fetch_rows(starts: pa.Array, values: pa.Array) -> pa.Array:
            return self._fetch(
                query,
                to_arrow_schema(fetch_schema),
                starts.to_pylist(),
                _to_sqlite_values(values),
            )

        # Use an RDD, which has no size estimate. With `spark.range`, the result would look small enough to broadcast.
        range_starts = range(low, high + 1, range_size)
        splits_rdd = spark.sparkContext.parallelize(
            range_starts, len(range_starts)
        ).flatMap(list_split_values)
        splits_df = spark.createDataFrame(
            splits_rdd, StructType([StructField("_start", LongType()), split_field])
        )
        rows_df = splits_df.select(
            quoted(split_field.name),
            F.inline(fetch_rows("_start", quoted(split_field.name))),
        )
        return rows_df.select(*(quoted(field.name) for field in fields))

    def _insert(
        self,
        batches: Iterable[pa.RecordBatch],
        schema: StructType,
        table: str,
        idempotency_key: str,
    ) -> None:
        """Stage rows in a temp table and lock the file only to copy them, since SQLite allows one writer at a time."""
        column_list = ", ".join(map(_quote_identifier, schema.names))
        placeholders = ", ".join("?" * len(schema))
        with self._connection() as connection:
            connection.execute(f"CREATE TEMP TABLE _staged ({_definition(schema)})")
            connection.execute("BEGIN")
            for batch in batches:
                connection.executemany(
                    f"INSERT INTO _staged VALUES ({placeholders})",
                    zip(*map(_to_sqlite_values, batch.columns)),
                )
            connection.commit()
            connection.execute("BEGIN IMMEDIATE")
            if connection.execute(
                "INSERT OR IGNORE INTO _appended_parts VALUES (?)", [idempotency_key]
            ).rowcount:
                connection.execute(
                    f"INSERT INTO {_quote_identifier(table)} ({column_list}) SELECT * FROM _staged"
                )
            connection.commit()

    def _fetch(
        self, query: str, schema: pa.Schema, starts: Sequence[int], values: Sequence
    ) -> pa.ListArray:
        """Return a list of rows for each (range start, split value) pair. One scan of a range covers all its values."""
        batches = []
        with self._connection() as connection:
            connection.execute(
                "CREATE TEMP TABLE _wanted (_place INTEGER PRIMARY KEY, _value NUMERIC UNIQUE)"
            )
            connection.execute("BEGIN")
            for start, indexed_values in groupby(
                enumerate(values), lambda pair: starts[pair[0]]
            ):
                connection.execute("DELETE FROM _wanted")
                connection.executemany(
                    "INSERT INTO _wanted VALUES (?, ?)", indexed_values
                )
                cursor = connection.execute(query, {"start": start})
                while rows := cursor.fetchmany(self.rows_per_trip):
                    batches.append(
                        pa.record_batch(
                            list(map(_from_sqlite_values, zip(*rows), schema.types)),
                            schema,
                        )
                    )
        sorted_table = pa.Table.from_batches(batches, schema).sort_by("_place")
        offsets = np.searchsorted(
            sorted_table["_place"].to_numpy(), np.arange(len(values) + 1)
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in sorted_table.columns], schema.names
        )
        return pa.ListArray.from_arrays(offsets, structs)

    def _connection(self) -> closing[sqlite3.Connection]:
        return closing(
            sqlite3.connect(
                self.path, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level=None
            )
        )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _definition(schema: StructType) -> str:
    if unsupported := [
        field.simpleString()
        for field in schema
        if field.dataType not in _DECLARED_TYPES
    ]:
        raise TypeError(
            f"These columns cannot be stored in SQLite: {', '.join(unsupported)}."
        )
    return ", ".join(
        f"{_quote_identifier(field.name)} {_DECLARED_TYPES[field.dataType]}"
        for field in schema
    )


def _to_struct_fields(
    table_info: Sequence[tuple[str, str]], columns: Sequence[str] | None
) -> list[StructField]:
    selected = [
        (name, sql_type)
        for name, sql_type in table_info
        if columns is None or name.lower() in map(str.lower, columns)
    ]
    if unsupported := [
        f"{name}:{sql_type}"
        for name, sql_type in selected
        if sql_type not in _SPARK_TYPES
    ]:
        raise TypeError(
            f"These columns cannot be read from SQLite: {', '.join(unsupported)}."
        )
    return [StructField(name, _SPARK_TYPES[sql_type]) for name, sql_type in selected]


def _to_sqlite_values(column: pa.Array) -> list:
    """Convert an Arrow array to SQLite-compatible values. Dates and timestamps become ISO strings."""
    if not (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    numbers = column.fill_null(0).to_numpy()
    values = numbers.astype(object)
    values[np.isnan(numbers)] = _NAN
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _from_sqlite_values(values: Sequence, kind: pa.DataType) -> pa.Array:
    if pa.types.is_temporal(kind):
        return pa.array(values, pa.string()).cast(kind)
    if pa.types.is_floating(kind) and _NAN in values:
        values = [math.nan if value == _NAN else value for value in values]
    return pa.array(values, kind)
