"""Parquet tables in Spark's catalog that support safe appends and upserts.

Each write is staged in a new directory before its partitions are registered in the catalog. Readers therefore never see
partial output from an interrupted job, and existing files are never overwritten. A table supports one writer at a time,
and persists across sessions only if the catalog does.
"""

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from dataclasses import field as attribute
from datetime import date
from functools import reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tickloom.functions.text import literal, format_literals, quote_identifiers, quoted
from tickloom.operators.joins import join_null_safe
from tickloom.operators.relational import get_latest_versions
from tickloom.session import default_settings
from tickloom.workspace import (
    glob_paths,
    new_scratch_path,
    qualify_path,
    delete_owned_dir,
)

LAYOUT_PROPERTY = "tickloom.layout"
MAX_ROWS_PER_FILE = 1_000_000
PERIOD_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}
DEFAULT_GRAIN = "month"

_LOAD, _PERIOD = "load_id", "period"
_UNDATED_PARTITION = "undated"
# Spark falls back to row-based reads for wider projections, which are several times slower per column.
_COLUMNS_PER_SCAN = 40
# By default Spark registers new partitions in batches of 100, so a failure between batches would leave a partial commit.
_PARTITION_BATCH_SETTINGS = {"spark.sql.addPartitionInBatch.size": "1000000"}


class TableLookupError(LookupError):
    """Raised when a table name is not found or matches tables in multiple databases."""


class DuplicateKeyError(ValueError):
    """Raised when a batch for a keyed table contains duplicate keys."""


@dataclass(frozen=True)
class Layout:
    """A table's key columns, version ordering columns, and the date column and grain used to partition it by period."""

    key: Sequence[str] = ()
    version: Sequence[str] = ()
    date_column: str | None = None
    grain: str = DEFAULT_GRAIN

    def __post_init__(self):
        if self.grain not in PERIOD_FORMATS:
            raise ValueError(
                f"The grain is one of {', '.join(PERIOD_FORMATS)}, not {self.grain!r}."
            )

    def period_of(self, date_expr: str) -> str:
        return f"date_format({date_expr}, '{PERIOD_FORMATS[self.grain]}')"

    @property
    def period(self) -> str:
        period_expr = (
            self.period_of(quoted(self.date_column)) if self.date_column else "NULL"
        )
        return f"coalesce({period_expr}, '{_UNDATED_PARTITION}')"

    @property
    def one_row_per_key(self) -> bool:
        return bool(self.key) and not self.version


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table. Use `create_table` or `open_table` to get one.

    Each handle has a unique `writer` ID, which is included in the names of the directories it creates.
    """

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    layout: Layout
    writer: str = attribute(
        default_factory=lambda: uuid.uuid4().hex, compare=False, kw_only=True
    )

    def rows(self, since: date | None = None) -> DataFrame:
        """Return all rows, including superseded versions. `since` filters by date and prunes earlier partitions."""
        df = self._with_partitions()
        if since is not None:
            since_literal = f"DATE '{since.isoformat()}'"
            date_filter = f"{_PERIOD} >= {self.layout.period_of(since_literal)} AND {quoted(self.layout.date_column)} >= {since_literal}"
            df = df.filter(date_filter)
        return df.drop(_LOAD, _PERIOD)

    def current(self, since: date | None = None) -> DataFrame:
        """Return the current snapshot, keeping only the latest version of each key if the table is versioned."""
        df = self.rows(since)
        return (
            get_latest_versions(df, self.layout.key, self.layout.version)
            if self.layout.version
            else df
        )

    def is_empty(self) -> bool:
        return not self._partitions()

    def sibling(
        self, suffix: str, columns_ddl: str, layout: Layout
    ) -> "AppendOnlyTable | KeyedTable":
        """Return the table `<name>_<suffix>`, creating it if it does not exist."""
        return create_table(
            self.spark, f"{self.name.replace('`', '')}_{suffix}", columns_ddl, layout
        )

    def unused_folders(self) -> list[str]:
        """List directories left by interrupted or superseded writes. They are safe to delete when no job is using the table."""
        referenced_dirs = {
            file.rpartition("/files-")[2].rpartition("/")[0]
            for file in self._with_partitions().inputFiles()
        }
        all_dirs = glob_paths(self.spark, self.location, f"files-*/{_PERIOD}=*")
        return [
            path
            for path in all_dirs
            if path.rpartition("/files-")[2] not in referenced_dirs
        ]

    def free_space(self) -> list[str]:
        """Delete the `unused_folders` created by this writer and return the remaining ones.

        Readers that started before the directories were superseded may still need them, so wait for those to finish.
        """
        owned_dirs = set(
            glob_paths(self.spark, self.location, f"files-{self.writer}-*/{_PERIOD}=*")
        )
        unused_dirs = self.unused_folders()
        for path in owned_dirs.intersection(unused_dirs):
            delete_owned_dir(self.spark, path)
        return [path for path in unused_dirs if path not in owned_dirs]

    def describe(self) -> DataFrame:
        """Return one row per column with its position, data type, key position, version flag and non-null count."""
        key_columns = list(self.layout.key)
        column_metadata = [
            {
                "column_name": field.name,
                "position": position,
                "data_type": field.dataType.simpleString(),
                "key_position": (
                    key_columns.index(field.name) + 1
                    if field.name in key_columns
                    else None
                ),
                "is_version": field.name in self.layout.version,
            }
            for position, field in enumerate(self.schema, start=1)
        ]
        metadata_ddl = "column_name string, position int, data_type string, key_position int, is_version boolean"
        df = self.rows()

        def profile_columns(columns: Sequence[dict]) -> DataFrame:
            counts_df = df.select(
                F.array(
                    *(F.count(quoted(column["column_name"])) for column in columns)
                ).alias("filled")
            )
            exploded_df = counts_df.select(
                "filled",
                F.inline(
                    F.from_json(
                        F.lit(json.dumps(columns)), f"array<struct<{metadata_ddl}>>"
                    )
                ),
            )
            return exploded_df.selectExpr(
                "* EXCEPT (filled)",
                f"filled[position - {columns[0]['position']}] AS filled_rows",
            )

        return reduce(
            lambda left, right: left.union(right),
            map(profile_columns, batched(column_metadata, _COLUMNS_PER_SCAN)),
        )

    def _with_partitions(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _partitions(self, **partition_spec: str) -> list[dict[str, str]]:
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(partition_spec) if partition_spec else ''}"
        )
        return [
            dict(map(unquote, pair.split("=")) for pair in name.split("/"))
            for (name,) in partitions_df.collect()
        ]

    def _typed(self, batch_df: DataFrame) -> DataFrame:
        """Cast the batch to the table schema, filling missing columns with nulls, and add the period partition column."""
        batch_columns = set(batch_df.columns)
        if unknown_columns := batch_columns - set(self.schema.names):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}."
            )
        if missing_columns := {*self.layout.key, *self.layout.version} - batch_columns:
            raise ValueError(
                f"Rows for {self.name} need the column {', '.join(sorted(missing_columns))}."
            )
        cast_exprs = [
            f"cast({quoted(field.name) if field.name in batch_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in self.schema
        ]
        return batch_df.selectExpr(*cast_exprs).selectExpr(
            "*", f"{self.layout.period} AS {_PERIOD}"
        )

    def _by_period(self, df: DataFrame) -> DataFrame:
        """Rebalance by period to avoid small files, and sort by key so that key lookups benefit from data skipping."""
        if not self.layout.date_column:
            return df
        sort_columns = [
            quoted(name) for name in self.layout.key if name != self.layout.date_column
        ]
        return df.hint("rebalance", _PERIOD).sortWithinPartitions(
            _PERIOD, *sort_columns
        )

    def _stage(self, df: DataFrame) -> tuple[int, dict[str, str]]:
        """Write to a staging directory not yet visible to readers. Return the row count and each period's directory."""
        staging_dir = f"{self.location}/files-{self.writer}-{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = self._by_period(df).observe(
            observation, F.expr("count(*) AS count")
        )
        # Decimals have high cardinality, so Parquet would build a dictionary per column and file only to discard it.
        decimal_columns = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, DecimalType)
        )
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in decimal_columns
        }
        observed_df.write.options(
            maxRecordsPerFile=MAX_ROWS_PER_FILE, **encoding_options
        ).partitionBy(_PERIOD).parquet(staging_dir)
        partition_dirs = {
            path.rpartition("=")[2]: path
            for path in glob_paths(self.spark, staging_dir, f"{_PERIOD}=*")
        }
        return observation.get["count"] if partition_dirs else 0, partition_dirs

    def _add_partitions(self, partition_dirs: dict[str, str], **load_spec: str) -> None:
        clauses = [
            f"{_partition_clause(load_spec | {_PERIOD: period})} LOCATION {literal(path)}"
            for period, path in partition_dirs.items()
        ]
        if clauses:
            with default_settings(self.spark, _PARTITION_BATCH_SETTINGS):
                self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")


class AppendOnlyTable(Table):
    """A table written in atomic loads. It either has no key or retains every version of each key."""

    def append(self, batch_df: DataFrame, load_id: str | None = None) -> int:
        """Append the batch atomically and return the number of rows written. A repeated `load_id` is a no-op."""
        if load_id is not None and self.has_load(load_id):
            return 0
        row_count, partition_dirs = self._stage(self._typed(batch_df))
        self._add_partitions(partition_dirs, load_id=load_id or uuid.uuid4().hex)
        return row_count

    def upsert(self, batch_df: DataFrame) -> int:
        """Delegate to `append`: newer versions supersede older ones, and a table without a key has no rows to update."""
        return self.append(batch_df)

    def compact(self, min_loads: int = 1) -> None:
        """Compact periods with at least `min_loads` loads into a single load containing only the latest versions.

        The new load is added before the old ones are dropped, so an interrupted run loses no data and can be retried.
        The old files remain until `free_space` is called.
        """
        if not self.layout.version:
            raise ValueError(
                f"{self.name} keeps no versions, so it has none to compact."
            )
        partitions = self._partitions()
        loads_per_period = Counter(partition[_PERIOD] for partition in partitions)
        if periods := {
            period for period, count in loads_per_period.items() if count >= min_loads
        }:
            old_partitions = [
                partition for partition in partitions if partition[_PERIOD] in periods
            ]
            df = (
                self._with_partitions()
                .filter(f"{_PERIOD} IN ({format_literals(periods)})")
                .drop(_LOAD, _PERIOD)
            )
            self.append(get_latest_versions(df, self.layout.key, self.layout.version))
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(_partition_clause, old_partitions))}"
            )

    def has_load(self, load_id: str) -> bool:
        return bool(self._partitions(load_id=load_id))

    def latest_date(self) -> date | None:
        """Return the maximum value of the date column, scanning only the latest period."""
        periods = {partition[_PERIOD] for partition in self._partitions()} - {
            _UNDATED_PARTITION
        }
        if not periods:
            return None
        latest_period_df = self._with_partitions().filter(
            f"{_PERIOD} = {literal(max(periods))}"
        )
        return latest_period_df.agg(F.max(quoted(self.layout.date_column))).first()[0]


class KeyedTable(Table):
    """A table that stores one row per key."""

    def upsert(self, batch_df: DataFrame, newest_by: Sequence[str] = ()) -> int:
        """Update rows with matching keys, insert the rest, and return the batch's row count.

        With `newest_by`, an existing row is replaced only by one with greater values in those columns. Only affected
        partitions are rewritten. Each is swapped atomically, so an interrupted run loses no data and can be retried.
        """
        batch_df = self._typed(batch_df)
        row_count, periods = self._check_unique(batch_df)
        if row_count == 0:
            return 0
        periods_to_rewrite = set(periods) & {
            partition[_PERIOD] for partition in self._partitions()
        }
        merged_df = batch_df
        if periods_to_rewrite:
            existing_df = self._with_partitions().filter(
                f"{_PERIOD} IN ({format_literals(periods_to_rewrite)})"
            )
            if newest_by:
                matched_df = join_null_safe(
                    existing_df, batch_df, self.layout.key, "left_semi"
                )
                merged_df = get_latest_versions(
                    matched_df.unionByName(batch_df), self.layout.key, newest_by
                )
            merged_df = join_null_safe(
                existing_df, batch_df, self.layout.key, "left_anti"
            ).unionByName(merged_df)
        _, partition_dirs = self._stage(merged_df)
        self._add_partitions(
            {
                period: path
                for period, path in partition_dirs.items()
                if period not in periods_to_rewrite
            }
        )
        for period in sorted(periods_to_rewrite):
            self._switch(period, partition_dirs[period])
        return row_count

    def append_missing(self, batch_df: DataFrame) -> int:
        """Insert rows with new keys, without rewriting existing rows, and return the number inserted.

        Files are written directly to the partition directories. Retrying after a failure inserts any rows still missing.
        """
        batch_df = self._typed(batch_df)
        row_count, periods = self._check_unique(batch_df)
        if row_count == 0:
            return 0
        existing_df = self._with_partitions().filter(
            f"{_PERIOD} IN ({format_literals(periods)})"
        )
        new_rows_df = join_null_safe(
            batch_df, existing_df, self.layout.key, "left_anti"
        )
        observation = Observation()
        self._by_period(new_rows_df).observe(
            observation, F.expr("count(*) AS count")
        ).write.insertInto(self.name)
        return observation.get["count"]

    def _check_unique(self, batch_df: DataFrame) -> tuple[int, list[str]]:
        """Return the batch's row count and periods, raising `DuplicateKeyError` if its keys are not unique."""
        key_counts_df = batch_df.groupBy(_PERIOD, *map(quoted, self.layout.key)).agg(
            F.expr("count(*) AS _rows")
        )
        duplicate_key_expr = f"min(to_json(struct({quote_identifiers(self.layout.key)}))) FILTER (WHERE _rows > 1)"
        row_count, periods, duplicate_key = key_counts_df.selectExpr(
            "count(*)", f"collect_set({_PERIOD})", duplicate_key_expr
        ).first()
        if duplicate_key is not None:
            raise DuplicateKeyError(
                f"The batch for {self.name} holds the key {duplicate_key} more than once."
            )
        return row_count, periods

    def _switch(self, period: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {_partition_clause({_PERIOD: period})} SET LOCATION {literal(location)}"
        )


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist and return its name. `location` defaults to the warehouse directory."""
    location_clause = (
        f"LOCATION {literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")
    return name


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared scratch directory, for jobs that do not specify one."""
    return create_database(
        spark, f"tickloom_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
    )


def create_table(
    spark: SparkSession, name: str, columns_ddl: str, layout: Layout = Layout()
) -> AppendOnlyTable | KeyedTable:
    """Create `database.table` from a DDL schema, and its database if needed. An existing table is left unchanged."""
    database, _, table = name.rpartition(".")
    if not database:
        raise ValueError(f"Name the database too, as in 'stocks.{table}'.")
    if layout.one_row_per_key and layout.date_column not in (None, *layout.key):
        raise ValueError(
            "A keyed table can only be divided by a date that is part of its key."
        )
    create_database(spark, database)
    full_name = f"{quoted(database)}.{quoted(table)}"
    if not spark.catalog.tableExists(full_name):
        # An explicit location makes the table external, so the catalog never deletes its files.
        location = f"{spark.catalog.getDatabase(quoted(database)).locationUri}/{table}"
        if glob_paths(spark, location, "*"):
            raise FileExistsError(
                f"{location} holds files, but the catalog has no table {name}. Is it persistent?"
            )
        partition_columns = [_PERIOD] if layout.one_row_per_key else [_LOAD, _PERIOD]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({columns_ddl}) USING parquet LOCATION {literal(location)}"
            f" PARTITIONED BY ({', '.join(f'{column} string' for column in partition_columns)})"
            f" TBLPROPERTIES ('{LAYOUT_PROPERTY}' = {literal(json.dumps(vars(layout)))})"
        )
    return open_table(spark, name)


def open_table(spark: SparkSession, name: str) -> AppendOnlyTable | KeyedTable:
    """Look up a table in the catalog. The database may be omitted if the table name is unique across databases."""
    database, _, table = name.rpartition(".")
    databases = (
        [database] if database else [db.name for db in spark.catalog.listDatabases()]
    )
    candidates = [f"{quoted(candidate)}.{quoted(table)}" for candidate in databases]
    matches = [
        candidate for candidate in candidates if spark.catalog.tableExists(candidate)
    ]
    if not matches:
        raise TableLookupError(f"There is no table {name}.")
    if len(matches) > 1:
        raise TableLookupError(
            f"{name} is ambiguous; it could be {' or '.join(matches)}."
        )
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {matches[0]} AS JSON").first()[0]
    )
    if LAYOUT_PROPERTY not in metadata.get("table_properties", {}):
        raise TableLookupError(
            f"{name} has no {LAYOUT_PROPERTY} property; it was not made by create_table."
        )
    layout = Layout(**json.loads(metadata["table_properties"][LAYOUT_PROPERTY]))
    fields = [
        field
        for field in spark.table(matches[0]).schema
        if field.name not in metadata["partition_columns"]
    ]
    table_cls = KeyedTable if layout.one_row_per_key else AppendOnlyTable
    return table_cls(
        spark, matches[0], metadata["location"], StructType(fields), layout
    )


def _partition_clause(values: dict[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{name} = {literal(value)}' for name, value in values.items())})"
