"""DataFrame helpers for keying documents and attaching results to them, regardless of their other columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.text import quoted


def text_or_empty(name: str) -> Column:
    """Return a column as a string, replacing null with the empty string."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))


def raw_bytes(name: str) -> Column:
    """Return the raw bytes of a text column, which may not be valid UTF-8."""
    return text_or_empty(name).cast("binary")


def valid_utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name)).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies and orders documents even when ids are null or duplicated.

    The key sorts by id (nulls last), then by text hash. Rows that match on both are treated as the same document.
    """
    doc_id = F.col(quoted(id_column))
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("hash"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `(doc, text)`: the `document_key` and raw text bytes of each row."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"),
        raw_bytes(text_column).alias("text"),
    )


def build_schema(df: DataFrame, column: str, extra_ddl: str) -> StructType:
    """Build a schema from one column of `df`, followed by the fields in `extra_ddl`."""
    return StructType([df.schema[column], *StructType.fromDDL(extra_ddl)])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `results` on `doc == key` as a single struct column, which is null for unmatched rows.

    Returns the joined DataFrame and the name of the struct column. `results` should be materialized, so that Spark
    knows whether it is small enough to broadcast and can otherwise split the skewed partition of a heavily duplicated
    document.
    """
    join_key = unique_column_name(docs, "doc")
    result_column = unique_column_name(docs, "findings")
    nested = results.select(
        F.col("doc").alias(join_key),
        F.struct(*results.drop("doc").columns).alias(result_column),
    )
    return (
        docs.withColumn(join_key, key).join(nested, join_key, "left").drop(join_key),
        result_column,
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Iterator[Sequence[pa.Array]]],
    output_ddl: str,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `compute` to each batch of `inputs`, and drop those in `without`.

    `compute` yields results a few rows at a time, so outputs larger than their inputs don't accumulate in memory.
    """
    output_fields = StructType.fromDDL(output_ddl).fields
    dropped_names = {
        name.lower() for name in [*without, *(field.name for field in output_fields)]
    }
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in dropped_names
    ]
    schema = StructType([*passthrough_fields, *output_fields])
    num_passthrough = len(passthrough_fields)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for results in compute(*batch.columns[num_passthrough:]):
                rows = batch.slice(offset, len(results[0]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:num_passthrough], *results], schema.names
                )
                offset += len(rows)

    columns = [*(F.col(quoted(field.name)) for field in passthrough_fields), *inputs]
    return df.select(
        *(column.alias(f"c{i}") for i, column in enumerate(columns))
    ).mapInArrow(append_columns, schema)
