"""Compaction of a versioned table to the latest row per key, without changing what readers see."""

import logging

from pyspark.sql import DataFrame

from tickloom.functions.text import quoted
from tickloom.operators.columns import to_agg_columns
from tickloom.sources.tables import AppendOnlyTable
from tickloom.workspace import materialize

log = logging.getLogger(__name__)


def compact_table(table: AppendOnlyTable) -> DataFrame:
    """Deduplicate the table to the latest full row per key. Returns the affected keys with their `removed_rows` count.

    The key and version ordering come from the table's metadata. Obsolete files are deleted only if they were written
    through this `table` instance. Those from earlier runs are logged for manual cleanup.
    """
    if not table.layout.version:
        raise ValueError(f"{table.name} keeps no versions, so it has none to compact.")
    stale_counts = (
        table.rows()
        .groupBy(*map(quoted, table.layout.key))
        .agg(*to_agg_columns({"removed_rows": "count(*) - 1"}))
    )
    removed_counts = materialize(stale_counts.filter("removed_rows > 0"))
    if not removed_counts.isEmpty():
        table.compact()
    for folder in table.free_space():
        log.info("%s no longer uses %s.", table.name, folder)
    return removed_counts
