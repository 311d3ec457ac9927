"""Read from, append to and upsert into a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.text import literal, quoted
from tickloom.session import is_single_process
from tickloom.sources.sqlite import SqliteDatabase
from tickloom.sources.tables import DuplicateKeyError
from tickloom.workspace import CHECKPOINT_DIR_KEY, create_mounted_scratch_dir

URL_SETTING = "spark.tickloom.jdbcUrl"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its options (such as `user` and `password`) and a limit on concurrent connections."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows, creating the table if it does not exist. Each task commits its own rows.

        A task that fails just after committing inserts duplicates when retried. If writes must be idempotent, give
        the table a primary key and use `upsert`.
        """
        write_options = {
            "numPartitions": self.connections,
            "batchsize": self.rows_per_trip,
        }
        df.write.format("jdbc").options(
            url=self.url, dbtable=table, **write_options, **self.options
        ).mode("append").save()

    def upsert(self, df: DataFrame, table: str) -> None:
        """Upsert rows by primary key, or append them if the table has no primary key.

        Tasks load a staging table in parallel, and the database then merges it in a single transaction.
        """
        spark = df.sparkSession
        key_columns = self.primary_key(spark, table)
        if not key_columns:
            return self.append(df, table)
        if (
            duplicate := df.groupBy(*map(quoted, key_columns))
            .agg(F.expr("count(*) AS _rows"))
            .filter("_rows > 1")
            .first()
        ):
            raise DuplicateKeyError(
                f"The batch for {table} holds the key {duplicate[:-1]} more than once."
            )
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        column_list = ", ".join(self._quoted(spark, name) for name in df.columns)
        quoted_keys = (self._quoted(spark, name) for name in key_columns)
        match_condition = " AND ".join(
            f"{staging_table}.{name} = {table}.{name}" for name in quoted_keys
        )
        self.execute(
            spark,
            f"CREATE TABLE {staging_table} AS SELECT {column_list} FROM {table} WITH NO DATA",
        )
        try:
            self.append(df, staging_table)
            self.execute(
                spark,
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {match_condition})",
                f"INSERT INTO {table} ({column_list}) SELECT DISTINCT {column_list} FROM {staging_table}",
            )
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def primary_key(self, spark: SparkSession, table: str) -> list[str]:
        """Return the primary key columns of `table` or `schema.table` from the database metadata, in key order."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            schema, _, table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            ).rpartition(".")
            result_set = metadata.getPrimaryKeys(
                None, schema or connection.getSchema(), table_name
            )
            key_columns = {}
            while result_set.next():
                key_columns[result_set.getInt("KEY_SEQ")] = result_set.getString(
                    "COLUMN_NAME"
                )
        return [key_columns[position] for position in sorted(key_columns)]

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric or date column `split_by`.

        If `columns` is given, only those columns are returned. Filters and projections are pushed down to the database.
        """
        if columns is not None:
            df = self.read(spark, table, split_by)
            return df.drop(
                *(
                    name
                    for name in df.columns
                    if name.lower() not in map(str.lower, columns)
                )
            )
        unpartitioned_df = self._load(spark, dbtable=table)
        if split_by is None:
            return unpartitioned_df
        column = self._quoted(spark, split_by)
        low, high = self._load(
            spark,
            query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}",
        ).first()
        if low is None:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": str(low),
            "upperBound": str(high),
        }
        return self._load(
            spark,
            dbtable=table,
            numPartitions=str(self.connections),
            **partition_options,
        )

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _load(self, spark: SparkSession, **read_options: str) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.rows_per_trip
        )
        return reader.options(**read_options, **self.options).load()


AnyDatabase = Database | SqliteDatabase


def get_session_database(spark: SparkSession) -> AnyDatabase:
    """The database that the session names in `spark.tickloom.jdbcUrl`.

    A session that names none gets an empty one that needs no server and goes when the application ends: in-memory Derby
    in a single process, and otherwise an SQLite file in the shared folder, which every executor can open.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not is_single_process(spark):
        if scratch_dir := create_mounted_scratch_dir(spark):
            return SqliteDatabase(f"{scratch_dir}/database.sqlite")
        raise RuntimeError(
            f"Set {URL_SETTING} to a shared database, or {CHECKPOINT_DIR_KEY} to a mounted folder."
        )
    # Prevent Derby from leaving a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:tickloom_{uuid.uuid4().hex};create=true")


def disable_string_pushdown(df: DataFrame) -> DataFrame:
    """Disable predicate pushdown for string columns. Filters on other columns are still pushed down.

    A database may ignore case or trailing spaces, or may not support comparing long strings at all.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast("binary").cast("string")
            for name in string_columns
        }
    )


def matches_exactly(column: str, *values: str) -> Column:
    """Build an exact string match predicate that selects the same rows on any database.

    Many databases ignore trailing spaces or case, so only a prefix filter is pushed down and Spark does the
    byte-for-byte comparison.
    """
    quoted_column = quoted(column)
    prefix_filter = " OR ".join(
        f"startswith({quoted_column}, {literal(value)})" for value in values
    )
    binary_literals = ", ".join(f"binary({literal(value)})" for value in values)
    return F.expr(
        f"({prefix_filter}) AND binary({quoted_column}) IN ({binary_literals})"
    )
