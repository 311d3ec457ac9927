"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of the key and the child's name,
divided by its weight. The lowest score is selected, so children are chosen in proportion to their weights, and no
score depends on a sibling. When weights change, a row moves only if it leaves a subtree that lost weight or enters
one that gained weight.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import fsum, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import quoted
from tickloom.operators.ordering import with_global_row_number
from tickloom.workspace import materialize_to_parquet

TOPOLOGY_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard moves rows only into that shard's region. If the region is new, rows move only to the new shard.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def compute_placement(key: Column, tree: Sequence[Shard]) -> Column:
    """Return a `(region, rack, shard)` struct that depends only on the key's string value and the tree. Null is valid."""
    if len({shard.number for shard in tree}) < len(tree) or not all(
        0 <= shard.weight < inf for shard in tree
    ):
        raise ValueError(
            "Shards need numbers of their own, and weights that are finite and not negative."
        )
    weights = {
        (shard.region, shard.rack, shard.number): shard.weight
        for shard in tree
        if shard.weight
    }
    if not weights:
        raise ValueError("At least one shard needs a weight above 0.")
    key_hash, parents, selected_node = F.xxhash64(key.cast("string")), [()], F.lit(0)
    for depth in range(1, len(TOPOLOGY_LEVELS) + 1):
        subtree_weights = defaultdict(list)
        children = {parent: [] for parent in parents}
        for path, weight in sorted(weights.items()):
            subtree_weights[path[:depth]].append(weight)
        for node_index, (path, leaf_weights) in enumerate(subtree_weights.items()):
            children[path[:-1]].append(
                {
                    "node": node_index,
                    "name": json.dumps(path),
                    "weight": fsum(leaf_weights),
                }
            )
        children_by_parent = _json_literal(
            list(children.values()),
            "array<array<struct<node: int, name: string, weight: double>>>",
        )
        parents, selected_node = list(subtree_weights), _rendezvous_select(
            key_hash, children_by_parent[selected_node]
        )
    leaves = [dict(zip(TOPOLOGY_LEVELS, path)) for path in parents]
    return _json_literal(
        leaves, "array<struct<region: string, rack: string, shard: int>>"
    )[selected_node]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_column: str = "doc_id"
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, the row's contiguous zero-based position within its shard.

    Slots are ordered by key hash, giving a pseudorandom order that is independent of input partitioning. Rows with the
    same key, including null, go to the same shard and are ordered by content hash; duplicate rows each get a slot.
    The sort is distributed, so no shard or key has to fit in a single task. The result is materialized in that order.
    """
    data_schema = df.drop(*TOPOLOGY_LEVELS, "slot").schema
    key = F.col(quoted(key_column))
    # Spark cannot hash maps or variants, so nested values are hashed as strings.
    content_columns = (
        F.col(quoted(field.name)).cast("string") for field in data_schema
    )
    with_placement = df.select(
        *(
            F.col(quoted(name)).alias(f"c{i}")
            for i, name in enumerate(data_schema.names)
        ),
        compute_placement(key, tree).alias("place"),
        F.xxhash64(key.cast("string"), F.lit("slot")).alias("by_key"),
        F.xxhash64(F.lit(0), *content_columns).alias("by_content"),
        F.spark_partition_id().alias("by_origin"),
    )
    ordered = with_global_row_number(
        with_placement,
        list(map(F.col, ["place.shard", "by_key", "by_content", "by_origin"])),
    )
    flattened = ordered.select("*", "place.*")
    shard_offsets = flattened.groupBy("shard").agg(F.min("position").alias("start"))
    return flattened.join(F.broadcast(shard_offsets), "shard").select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(data_schema.names)),
        *TOPOLOGY_LEVELS,
        (F.col("position") - F.col("start")).alias("slot"),
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], output_dir: str, key_column: str = "doc_id"
) -> DataFrame:
    """Write `assign_shards` output as Parquet partitioned by `region=/rack=/shard=`, each file sorted by slot."""
    return materialize_to_parquet(
        assign_shards(df, tree, key_column).sortWithinPartitions(
            *TOPOLOGY_LEVELS, "slot"
        ),
        output_dir,
        TOPOLOGY_LEVELS,
    )


def moves(
    df: DataFrame,
    old_tree: Sequence[Shard],
    new_tree: Sequence[Shard],
    key_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that a topology change reassigns to another shard, with `from_shard` and `to_shard`."""
    key = F.col(quoted(key_column))
    assignments = df.withColumns(
        {
            "from_shard": compute_placement(key, old_tree)["shard"],
            "to_shard": compute_placement(key, new_tree)["shard"],
        }
    )
    return assignments.filter("from_shard != to_shard")


def _rendezvous_select(key_hash: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("time"),
            child["node"].alias("node"),
        )

    return F.array_min(F.transform(children, score_child))["node"]


def _json_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
