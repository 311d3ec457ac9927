"""Detect, inspect and remove duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.text import quote_identifiers, quoted
from tickloom.operators.columns import to_agg_columns
from tickloom.operators.joins import join_group_summary

# 2^16 HyperLogLog registers give a standard error of 0.4% using at most 64 KB per group.
SKETCH_BITS = 16


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], probe_column: str
) -> DataFrame:
    """Return the keys that have more than one row with a non-null `probe_column`, skipping keys that contain nulls.

    `probed_rows` counts those rows, `all_rows` counts all rows for the key, and `distinct_rows` counts the distinct
    ones: 1 means exact duplicates and more means conflicting records.
    """
    distinct_df = count_duplicates(_drop_null_keys(df, keys))
    agg_exprs = {
        "probed_rows": f"sum(copies) FILTER (WHERE {quoted(probe_column)} IS NOT NULL)",
        "all_rows": "sum(copies)",
        "distinct_rows": "count(*)",
    }
    return (
        distinct_df.groupBy(*map(quoted, keys))
        .agg(*to_agg_columns(agg_exprs))
        .filter("probed_rows > 1")
    )


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], load_column: str, probe_column: str
) -> DataFrame:
    """Return all rows, across loads, for keys with more than one non-null `probe_column` value in a single load."""
    valid_df = _drop_null_keys(df, keys)
    agg_exprs = {"_rows": "count(*)", "_probed": f"count({quoted(probe_column)})"}
    per_load = valid_df.groupBy(*map(quoted, [load_column, *keys])).agg(
        *to_agg_columns(agg_exprs)
    )
    per_key = per_load.groupBy(*map(quoted, keys)).agg(
        *to_agg_columns({"_rows": "sum(_rows)", "_probed": "max(_probed)"})
    )
    return join_group_summary(
        valid_df,
        per_key.filter("_probed > 1").drop("_probed"),
        keys,
        "left_semi",
        [load_column, probe_column],
    )


def count_duplicates(df: DataFrame, ignored: Sequence[str] = ()) -> DataFrame:
    """Drop the `ignored` columns and deduplicate, adding each row's number of occurrences as `copies`."""
    group_columns = [quoted(name) for name in df.columns if name not in ignored]
    return df.groupBy(*group_columns).agg(*to_agg_columns({"copies": "count(*)"}))


def estimate_duplicates(
    df: DataFrame, keys: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Return each group's row count, approximate distinct key count and estimated duplicate rate.

    Rows with a null in any key column are excluded. Only HyperLogLog sketches are shuffled, not the rows.
    """
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(xxhash64({quote_identifiers(keys)}), {SKETCH_BITS}))"
    agg_exprs = {
        "line_count": "count(*)",
        "approx_keys": f"least({estimate_expr}, count(*))",
    }
    counts_df = (
        _drop_null_keys(df, keys)
        .groupBy(*map(quoted, group_columns))
        .agg(*to_agg_columns(agg_exprs))
    )
    return counts_df.selectExpr("*", "1 - approx_keys / line_count AS duplicate_share")


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
