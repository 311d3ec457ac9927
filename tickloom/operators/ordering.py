"""Row numbering, ranking and label encoding without moving a whole table or a skewed group into a single task.

Groups that fit in one task use regular window functions. Skewed groups use a distributed sort: each row gets a global
position, and its position within the group is derived from the group's start offset.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import literal, quote_identifiers, quoted
from tickloom.operators.columns import to_agg_columns, to_select_exprs, with_formulas
from tickloom.operators.joins import (
    SPLITS_PER_TASK,
    transform_by_group_size,
    join_null_safe,
    join_skew_aware,
)
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in these low bits, and the partition ID above.
_ROW_BITS = 33


def sort_order(columns: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Build nulls-last sort expressions, ascending unless the column is listed in `descending`."""
    return [
        (F.desc_nulls_last if name in descending else F.asc_nulls_last)(quoted(name))
        for name in columns
    ]


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in the given sort order as the first column."""
    return _with_sort_position(df, order).selectExpr(
        f"_position + 1 AS {quoted(output_col)}", *map(quoted, df.columns)
    )


def with_group_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, str] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 0-based `row_no` within each group, and the group's `row_count`.

    Rows are deduplicated on `keys` and `order_col`. `aggregates` maps column names to group-level aggregate expressions
    to add to every row; these may reference the two new columns.
    """
    aggregates = aggregates or {}
    partition_clause = f"PARTITION BY {quote_identifiers(keys)}"

    def number_regular_groups(groups_df: DataFrame) -> DataFrame:
        window_spec = f"{partition_clause} ORDER BY {quoted(order_col)} NULLS LAST"
        numbered_df = (
            groups_df.selectExpr(
                "*",
                f"rank() OVER ({window_spec}) = row_number() OVER ({window_spec}) AS _first_copy",
            )
            .filter("_first_copy")
            .selectExpr(
                "* EXCEPT (_first_copy)",
                f"bigint(row_number() OVER ({window_spec}) - 1) AS row_no",
                f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS row_count",
            )
        )
        return numbered_df.selectExpr(
            "*",
            *to_select_exprs(
                {
                    name: f"{expr} OVER ({partition_clause})"
                    for name, expr in aggregates.items()
                }
            ),
        )

    def number_skewed_groups(groups_df: DataFrame) -> DataFrame:
        sorted_df = _with_sort_position(
            groups_df.dropDuplicates([*keys, order_col]), sort_order([*keys, order_col])
        )
        range_exprs = {"_start": "min(_position)", "row_count": "count(*)"}
        numbered_df = _with_group_totals(sorted_df, keys, range_exprs).selectExpr(
            "*", "_position - _start AS row_no"
        )
        return (
            _with_group_totals(numbered_df, keys, aggregates)
            if aggregates
            else numbered_df
        ).drop("_position", "_stripe", "_start")

    return transform_by_group_size(
        df, keys, number_regular_groups, number_skewed_groups, sized_by
    )


def with_average_ranks(
    df: DataFrame,
    group_col: str,
    member_col: str,
    measures: Mapping[str, str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add 1-based ascending ranks within each group, assigning ties their average rank.

    `group_col` and `member_col` must uniquely identify a row. `measures` maps each rank's name to the column to rank.
    Each also gets `<name>_pct`, the rank divided by the group's non-null count. Null values get a null rank.
    """

    def rank_regular_groups(groups_df: DataFrame) -> DataFrame:
        for name, measure in measures.items():
            value = quoted(measure)
            window_spec = (
                f"PARTITION BY {quoted(group_col)} ORDER BY {value} NULLS LAST"
            )
            unbounded_spec = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            rank = f"if({value} IS NULL, NULL, (rank() OVER ({window_spec}) + count(*) OVER ({window_spec})) / 2)"
            ranked_df = groups_df.selectExpr(
                "*",
                *to_select_exprs(
                    {name: rank, "_count": f"count({value}) OVER ({unbounded_spec})"}
                ),
            )
            groups_df = with_formulas(
                ranked_df, {f"{name}_pct": f"try_divide({quoted(name)}, _count)"}
            ).drop("_count")
        return groups_df

    def rank_skewed_groups(groups_df: DataFrame) -> DataFrame:
        rank_keys = [group_col, "_measure"]
        tie_keys = [group_col, "_measure", "_value"]
        unpivot_expr = f"posexplode(array({quote_identifiers(measures.values())})) AS (_measure, _value)"
        unpivoted_df = groups_df.selectExpr(
            quoted(group_col), quoted(member_col), unpivot_expr
        )
        sorted_df = _with_sort_position(
            unpivoted_df, sort_order([*tie_keys, member_col])
        )
        counted_df = _with_group_totals(
            sorted_df,
            rank_keys,
            {"_start": "min(_position)", "_count": "count(_value)"},
        )
        tie_bounds_df = join_null_safe(
            counted_df,
            _tie_bounds_per_stripe(sorted_df, tie_keys),
            [*tie_keys, "_stripe"],
            "left",
        )
        rank = "(coalesce(_low + _high, 2 * _position) / 2 - _start + 1)"
        agg_exprs = {}
        for i, name in enumerate(measures):
            filter_clause = f"FILTER (WHERE _measure = {i} AND _value IS NOT NULL)"
            agg_exprs |= {
                name: f"max({rank}) {filter_clause}",
                f"{name}_pct": f"max(try_divide({rank}, _count)) {filter_clause}",
            }
        row_key = F.struct(quoted(group_col), quoted(member_col)).alias("_identity")
        ranks_df = tie_bounds_df.groupBy(row_key).agg(*to_agg_columns(agg_exprs))
        return (
            groups_df.select("*", row_key)
            .join(ranks_df, "_identity", "left")
            .drop("_identity")
        )

    return transform_by_group_size(
        df, [group_col], rank_regular_groups, rank_skewed_groups, sized_by
    )


def build_label_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(column_name, label, code)` rows encoding each string column's distinct values from 0 in ascending order."""
    labels_df = (
        df.unpivot([], list(map(quoted, columns)), "column_name", "label")
        .filter("label IS NOT NULL")
        .distinct()
    )
    return with_group_row_numbers(labels_df, ["column_name"], "label").selectExpr(
        "column_name", "label", "int(row_no) AS code"
    )


def with_label_codes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_code` using the output of `build_label_dictionary`. Null and unknown values get a null code."""
    for name in columns:
        codes_df = dictionary.filter(f"column_name = {literal(name)}")
        df = join_skew_aware(
            df,
            codes_df.selectExpr(
                *to_select_exprs({name: "label", f"{name}_code": "code"})
            ),
            [name],
        )
    return df


def _with_sort_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add `_position`, the 0-based global sort position, and `_stripe`, which buckets positions into equal ranges.

    The sorted rows are materialized because range partition boundaries are sampled and could change between evaluations.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    partition_sizes = dict(
        materialized_df.groupBy(F.expr(partition_id)).count().collect()
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    stripe_size = (
        offsets[-1] // (SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1
    )
    position = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[{partition_id}] + (_id & {2**_ROW_BITS - 1})"
    return materialized_df.selectExpr(
        "* EXCEPT (_id)",
        f"{position} AS _position",
        f"({position}) div {stripe_size} AS _stripe",
    )


def _with_group_totals(
    skewed_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Add group-level aggregates to each row. The number of skewed groups is bounded, so the aggregates are broadcast."""
    aggregated_df = skewed_df.groupBy(*map(quoted, keys)).agg(
        *to_agg_columns(aggregates)
    )
    return join_null_safe(skewed_df, F.broadcast(aggregated_df), keys, "left")


def _tie_bounds_per_stripe(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last position of each tie, replicated for every stripe it spans to avoid hot join keys."""
    bound_exprs = {
        "_low": "min(_position)",
        "_high": "max(_position)",
        "_stripe": "sequence(min(_stripe), max(_stripe))",
    }
    ties_df = (
        sorted_df.groupBy(*map(quoted, keys))
        .agg(*to_agg_columns(bound_exprs))
        .filter("_high > _low")
    )
    return ties_df.withColumn("_stripe", F.explode("_stripe"))
