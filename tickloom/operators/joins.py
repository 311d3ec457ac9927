"""Skew-aware joins and per-group transformations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.functions.text import quoted
from tickloom.operators.columns import with_formulas
from tickloom.session import (
    fits_broadcast,
    repartition_across_cores,
    get_shuffle_partitions,
)
from tickloom.workspace import materialize

# Below this size, the overhead of splitting a group outweighs the benefit.
MIN_LARGE_GROUP_ROWS_KEY = "spark.tickloom.minLargeGroupRows"
MIN_LARGE_GROUP_ROWS = 4096
# Above this size, a group is split even if it is smaller than the average partition, as happens with too few partitions.
MAX_GROUP_ROWS_KEY = "spark.tickloom.maxGroupRows"
MAX_GROUP_ROWS = 250_000
MAX_LARGE_GROUPS = 10_000
SPLITS_PER_TASK = 4

Transform = Callable[[DataFrame], DataFrame]


def broadcast_daily(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame whose size is bounded by a fixed number of rows per calendar day."""
    return F.broadcast(df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns using null-safe equality."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_copartitioned(
    left: DataFrame, right: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Left join on `key` and `order_col`, leaving the result partitioned for windows over `key`.

    The two columns must uniquely identify a row on both sides. A regular join would shuffle by both columns, and later
    windows would shuffle again by key. Here the sides are unioned to share the windows' shuffle and sort, which places
    each right row directly before its matching left row.
    """
    right_cols = [name for name in right.columns if name not in (key, order_col)]
    if duplicate_cols := set(right_cols) & set(left.columns):
        raise ValueError(
            f"Both sides have the column {', '.join(sorted(duplicate_cols))}."
        )
    union_df = repartition_across_cores(
        left.selectExpr("*", "true AS _left").unionByName(
            right, allowMissingColumns=True
        ),
        key,
    )
    over_clause = f"OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(order_col)}, _left NULLS FIRST)"
    lag_exprs = {name: f"lag({quoted(name)}) {over_clause}" for name in right_cols}
    lagged_df = with_formulas(
        union_df,
        lag_exprs
        | {"_matched": f"lag({quoted(order_col)}) {over_clause} = {quoted(order_col)}"},
    )
    joined_df = with_formulas(
        lagged_df.filter("_left"),
        {name: f"if(_matched, {quoted(name)}, NULL)" for name in right_cols},
    )
    return joined_df.drop("_left", "_matched")


def large_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> DataFrame | None:
    """Return the skewed keys with their split counts as `_pieces`, or None if there are none.

    A key is skewed if its row count exceeds the average partition size or the configured maximum group size. Only the
    largest keys are returned, so the result is safe to broadcast. The limit is the greater of `MAX_LARGE_GROUPS` and
    the number of shuffle partitions, which covers every key above the average partition size.
    """
    return _largest(
        df.groupBy(*map(quoted, keys)).agg(F.expr("count(*) AS _rows")), keys, min_rows
    )


def _largest(
    counts_df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> DataFrame | None:
    spark = counts_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    if min_rows is None:
        min_rows = int(
            spark.conf.get(MIN_LARGE_GROUP_ROWS_KEY, str(MIN_LARGE_GROUP_ROWS))
        )
    observation = Observation()
    sizes_df = counts_df.select(*map(quoted, keys), "_rows").observe(
        observation, F.expr("sum(_rows) AS total")
    )
    sorted_df = sizes_df.filter(f"_rows > {min_rows}").orderBy(F.desc("_rows"))
    top_groups = sorted_df.limit(max(num_partitions, MAX_LARGE_GROUPS)).toArrow()
    if top_groups.num_rows == 0:
        return None
    threshold = max(
        min(
            observation.get["total"] // num_partitions,
            int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(MAX_GROUP_ROWS))),
        ),
        1,
    )
    if max(top_groups["_rows"].to_pylist()) <= threshold:
        return None
    skewed_keys = spark.createDataFrame(top_groups, sizes_df.schema).filter(
        f"_rows > {threshold}"
    )
    num_splits_expr = f"int(ceil({SPLITS_PER_TASK} * _rows / {threshold}))"
    return F.broadcast(
        skewed_keys.selectExpr(*map(quoted, keys), f"{num_splits_expr} AS _pieces")
    )


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_regular: Transform,
    transform_skewed: Transform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a cheap single-task transform to regular groups and a distributed one to skewed groups, then union them.

    If `df` is expensive to compute, pass the DataFrame it was filtered or aggregated from as `sized_by` to estimate
    group sizes from that instead.
    """
    skewed_keys = large_groups(df if sized_by is None else sized_by, keys)
    if skewed_keys is None:
        return transform_regular(df)
    regular_df = transform_regular(join_null_safe(df, skewed_keys, keys, "left_anti"))
    return regular_df.unionByName(
        transform_skewed(join_null_safe(df, skewed_keys, keys, "left_semi"))
    )


def join_skew_aware(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
    min_rows: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one or a few rows per key, using null-safe equality.

    The lookup is broadcast if it is small enough. Otherwise skewed keys are salted by input partition and the
    `spread_by` columns, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return _join_salted(
        df, lookup, keys, how, spread_by, large_groups(df, keys, min_rows)
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to its own per-key aggregate, handling skew like `join_skew_aware`.

    `summary` must have one row per key, with that key's row count in `_rows`. It is materialized so that the broadcast
    decision uses its actual size and skewed keys can be detected without another pass over `df`.
    """
    materialized_df = materialize(summary)
    lookup = materialized_df.drop("_rows")
    if fits_broadcast(materialized_df):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return _join_salted(
        df, lookup, keys, how, spread_by, _largest(materialized_df, keys)
    )


def _join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    skewed_keys: DataFrame | None,
) -> DataFrame:
    if skewed_keys is None:
        return join_null_safe(df, lookup, keys, how)
    # Adding the partition ID varies the salt even for identical rows, while keeping it deterministic on task retries.
    salt_hash = (
        F.hash(*map(quoted, [*keys, *spread_by])).cast("bigint")
        + F.spark_partition_id()
    )
    salt = F.pmod(salt_hash, F.expr("coalesce(_pieces, 1)"))
    all_salts = F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    salted_df = (
        join_null_safe(df, skewed_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    replicated_lookup = (
        join_null_safe(lookup, skewed_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return join_null_safe(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def anti_join_existing(
    batch: DataFrame, table: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the batch rows with no match in `table` on `columns`, which defaults to all shared columns.

    The join columns are first cast to the table's types. Matching is null-safe, and duplicates in the batch are kept.
    If the batch's row hashes are small enough to broadcast, they are used to prefilter the table before the shuffle.
    """
    table_types = dict(table.dtypes)
    columns = list(columns) or [name for name in batch.columns if name in table_types]
    if not columns:
        raise ValueError("The batch and the table share no column.")
    typed_batch = with_formulas(
        batch,
        {name: f"cast({quoted(name)} AS {table_types[name]})" for name in columns},
    )
    existing_df = table.select(*map(quoted, columns))
    row_hash = F.xxhash64(*map(quoted, columns))
    if fits_broadcast(batch_hashes := typed_batch.select(row_hash.alias("_hash"))):
        candidates_df = existing_df.join(
            F.broadcast(batch_hashes), row_hash == F.col("_hash"), "left_semi"
        )
        return join_null_safe(
            typed_batch, candidates_df.distinct(), columns, "left_anti"
        )
    if len(columns) < len(table_types):
        existing_df = existing_df.distinct()
    return join_skew_aware(typed_batch, existing_df, columns, "left_anti")
