"""Common relational operations: filters, projections, counts and bounds, unions, and per-key row selection."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.text import literal, quote_identifiers, quoted
from tickloom.operators.columns import to_agg_columns, to_select_exprs
from tickloom.operators.ordering import sort_order, with_global_row_number

Condition = Column | str

_LOGICAL_OPERATORS = {"AND": operator.and_, "OR": operator.or_}


def combine_conditions(
    conditions: Sequence[Condition], logical_op: str = "AND"
) -> Column:
    """Combine conditions with AND or OR. Blank strings are ignored, and with no conditions every row matches."""
    if logical_op.upper() not in _LOGICAL_OPERATORS:
        raise ValueError(f"Conditions are joined with AND or OR, not {logical_op!r}.")
    non_blank = [
        condition
        for condition in conditions
        if not isinstance(condition, str) or condition.strip()
    ]
    predicates = [
        F.expr(condition) if isinstance(condition, str) else condition
        for condition in non_blank
    ]
    return (
        reduce(_LOGICAL_OPERATORS[logical_op.upper()], predicates)
        if predicates
        else F.lit(True)
    )


def explode_matching_filters(
    df: DataFrame, filters: Mapping[str, Column], output_col: str = "filter_name"
) -> DataFrame:
    """Return each row once per named filter that it matches, using a single scan."""
    matched_labels = F.array(
        *(F.when(condition, label) for label, condition in filters.items())
    )
    matched_df = df.filter(combine_conditions(list(filters.values()), "OR"))
    return matched_df.select(F.explode(matched_labels).alias(output_col), "*").filter(
        f"{quoted(output_col)} IS NOT NULL"
    )


def filter_and_select(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    conditions: Sequence[Condition] = (),
    logical_op: str = "AND",
    distinct: bool = False,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Filter, project (`symbol AS code` renames) and optionally deduplicate. Passing `order` adds a 1-based `position`."""
    result_df = df.filter(combine_conditions(conditions, logical_op)).selectExpr(
        *columns
    )
    if distinct:
        result_df = result_df.distinct()
    return with_global_row_number(result_df, order) if order else result_df


def counts_and_bounds(
    df: DataFrame,
    scopes: Mapping[str, str],
    count_cols: Sequence[str] = (),
    min_max_cols: Mapping[str, str] | None = None,
    maximum: bool = True,
    minimum: bool = True,
) -> DataFrame:
    """Compute one summary row per named condition in a single pass, including conditions that match no rows.

    Each row has `row_count`, a non-null `<column>_count` for each of `count_cols`, and `max_<label>` and `min_<label>`
    for each entry in `min_max_cols`, which maps labels to columns.
    """
    if not (maximum or minimum):
        raise ValueError("Ask for the maximum, the minimum or both.")
    agg_exprs = {"row_count": "count(*)"} | {
        f"{name}_count": f"count({quoted(name)})" for name in count_cols
    }
    bounds = [
        bound for bound, enabled in (("max", maximum), ("min", minimum)) if enabled
    ]
    for label, name in (min_max_cols or {}).items():
        agg_exprs |= {
            f"{bound}_{label}": f"{bound}({quoted(name)})" for bound in bounds
        }

    def build_summary_expr(scope: str, condition: str) -> str:
        filtered_exprs = {
            name: f"{expr} FILTER (WHERE {condition or 'true'})"
            for name, expr in agg_exprs.items()
        }
        return f"struct({literal(scope)} AS scope, {', '.join(to_select_exprs(filtered_exprs))})"

    summaries = ", ".join(
        build_summary_expr(scope, condition) for scope, condition in scopes.items()
    )
    return df.selectExpr(f"array({summaries}) AS scopes").selectExpr("inline(scopes)")


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name and deduplicate the result. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    ).distinct()


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based row number as `place`.

    Spark limits each task to `n` rows per key before the shuffle, so a skewed key costs no more than a small one.
    This applies for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order)
    )
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def top_n_distinct_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows for each key like `top_n_per_key`, but deduplicated on `keys` and `order`.

    The pre-shuffle limit does not remove duplicates, however many there are, so each input partition is first reduced
    separately.
    """
    ranked_df = df.withColumn("_input", F.spark_partition_id())
    for partition_cols in ([*keys, "_input"], keys):
        window = Window.partitionBy(*map(quoted, partition_cols)).orderBy(*order)
        rank_exprs = {
            "place": F.dense_rank(),
            "_rank": F.rank(),
            "_row": F.row_number(),
        }
        ranked_df = ranked_df.withColumns(
            {name: expr.over(window) for name, expr in rank_exprs.items()}
        )
        ranked_df = ranked_df.filter(f"place <= {n} AND _rank = _row")
    return ranked_df.drop("_input", "_rank", "_row")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `version_cols` for each key. Null versions are treated as the oldest."""
    latest_first = Window.partitionBy(*map(quoted, keys)).orderBy(
        *sort_order(version_cols, descending=version_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def get_latest_with_last_non_null(
    df: DataFrame, key: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest row, nulls included, plus the last non-null value of each of `value_cols` as `last_<column>`."""
    non_key_cols = quote_identifiers(name for name in df.columns if name != key)
    last_non_null_exprs = {
        f"last_{name}": f"max_by({quoted(name)}, {quoted(order_col)}) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        for name in value_cols
    }
    latest_row_expr = {
        "_newest": f"max_by(struct({non_key_cols}), {quoted(order_col)})"
    }
    grouped_df = df.groupBy(quoted(key)).agg(
        *to_agg_columns(latest_row_expr | last_non_null_exprs)
    )
    return grouped_df.select(
        quoted(key), "_newest.*", *map(quoted, last_non_null_exprs)
    )
