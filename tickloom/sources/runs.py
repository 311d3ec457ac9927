"""Store the models, predictions and metrics of each forecasting run in its own directory.

The layout is `<folder>/run=<name>/attempt=<time>/part=<kind>`. Rewriting a run adds an attempt, which replaces the
previous one only once it is committed, so an interrupted write leaves the old results intact. Superseded attempts are
moved to the run's `_replaced` directory, which Parquet readers skip and an operator can delete.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.text import literal, format_literals
from tickloom.operators.columns import with_formulas
from tickloom.workspace import escaped, glob_paths, move_dir, new_scratch_path

# Run directories use a readable, path-safe name plus a hash, so IDs that sanitize to the same name do not collide.
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9_.-]"
_RUN_FOLDER_EXPR = f"concat(left(regexp_replace(run_id, '{_UNSAFE_CHARS_PATTERN}', '_'), 80), '-', left(sha2(run_id, 256), 16))"
_SUCCESS_MARKER = "finished"


@dataclass(frozen=True)
class RunStore:
    """A directory of run outputs. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "RunStore":
        """Return the store at `folder`, or a new store in the shared directory if none is given."""
        return cls(spark, folder or new_scratch_path(spark, "runs"))

    def new_attempt(self, only_run: str | None = None) -> "Attempt":
        """Start a write attempt. For a single run, pass `only_run` to avoid the sort of a partitioned write."""
        return Attempt(
            self,
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}",
            only_run,
        )

    def load(
        self, part: str, schema: StructType | str, run_id: str | None = None
    ) -> DataFrame:
        """Load `part` from the latest committed attempt of every run, or only of `run_id` if given."""
        run_glob = "*" if run_id is None else _get_run_folder(run_id)
        committed_attempts = (
            path.rpartition("/")[0]
            for path in self.part_folders(_SUCCESS_MARKER, run=run_glob)
        )
        latest_by_run = {
            attempt.rpartition("/")[0]: attempt for attempt in committed_attempts
        }
        part_paths = {f"{attempt}/part={part}" for attempt in latest_by_run.values()}
        return self.read(
            part_paths.intersection(self.part_folders(part, run=run_glob)), schema
        )

    def part_folders(self, part: str, attempt: str = "*", run: str = "*") -> list[str]:
        """List the directories of `part` for the matching runs and attempts, with each run's oldest attempt first."""
        return glob_paths(
            self.spark, self.folder, f"run={run}/attempt={attempt}/part={part}"
        )

    def read(self, paths: Iterable[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(escaped, paths))


@dataclass(frozen=True)
class Attempt:
    """A write attempt covering any number of runs, or just `only_run` if set."""

    store: RunStore
    name: str
    only_run: str | None = None

    def save(self, part: str, df: DataFrame) -> DataFrame:
        """Write rows partitioned by `run_id`, all runs in a single job, and return them read back from storage."""
        if self.only_run is None:
            partition_exprs = {
                "run": _RUN_FOLDER_EXPR,
                "attempt": literal(self.name),
                "part": literal(part),
            }
            with_formulas(df, partition_exprs).write.mode("append").partitionBy(
                *partition_exprs
            ).parquet(self.store.folder)
        else:
            run_path = f"{self.store.folder}/run={_get_run_folder(self.only_run)}"
            df.write.mode("append").parquet(
                f"{run_path}/attempt={self.name}/part={part}"
            )
        return self.load(part, df.schema)

    def load(self, part: str, schema: StructType | str) -> DataFrame:
        """Load all rows that this attempt has saved to `part` so far."""
        return self.store.read(self.store.part_folders(part, self.name), schema)

    def finish(self, runs: DataFrame | Sequence[str]) -> None:
        """Commit this attempt so readers see it for `runs`, given as IDs or as a DataFrame with a `run_id` column."""
        if not isinstance(runs, DataFrame):
            runs = self.store.spark.sql(
                f"SELECT explode(array({format_literals(runs)})) AS run_id"
            )
        self.save(_SUCCESS_MARKER, runs.select("run_id"))
        for marker_path in self.store.part_folders(_SUCCESS_MARKER, self.name):
            run_path, current_attempt, _ = marker_path.rsplit("/", 2)
            attempts = {
                path.rpartition("/")[2]
                for path in glob_paths(self.store.spark, run_path, "attempt=*")
            }
            for attempt in attempts - {current_attempt}:
                move_dir(
                    self.store.spark,
                    f"{run_path}/{attempt}",
                    f"{run_path}/_replaced/{attempt}",
                )


def _get_run_folder(run_id: str) -> str:
    return f"{re.sub(_UNSAFE_CHARS_PATTERN, '_', run_id)[:80]}-{hashlib.sha256(run_id.encode()).hexdigest()[:16]}"
