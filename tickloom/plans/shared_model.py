"""Train a global forecasting model across all series, with checkpointing and early stopping."""

import json
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.models.linear import GlobalLinearModel
from tickloom.operators.forecasting import model_blocks
from tickloom.operators.training import TrainingConfig, train
from tickloom.plans.series import Mode, Series, Task
from tickloom.sources.runs import RunStore

WEIGHT_COLUMNS = "run_id string, model string, epoch int, weights array<double>"
HISTORY_COLUMNS = (
    "run_id string, epoch int, rate_factor double, train_cases bigint, val_cases bigint, baseline_mse double, "
    "train_mse double, val_mse double, improved boolean, is_best boolean"
)


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    task: Task = Task(Mode.TARGET_ONLY),
    schedule: TrainingConfig = TrainingConfig(),
    runs: str | None = None,
) -> DataFrame:
    """Train a single linear model of the target across all series and return per-epoch metrics.

    The run stores the `checkpoints` and `history`. The best checkpoint is reloaded and saved as the final `weights`.
    """
    run_id = f"shared_{task.name}"
    attempt = RunStore.at(spark, runs).new_attempt(run_id)
    model = GlobalLinearModel(task.seq_len, task.pred_len)

    def save_checkpoint(epoch: int, weights: np.ndarray) -> None:
        checkpoint = {
            "run_id": run_id,
            "model": json.dumps(asdict(model)),
            "epoch": epoch,
            "weights": weights,
        }
        attempt.save(
            "checkpoints", _create_dataframe(spark, [checkpoint], WEIGHT_COLUMNS)
        )

    numbered_df = (
        Series.of_task(spark, data_dir, task)
        .numbered([task.target])
        .where(f"row_count >= {task.window}")
    )
    epoch_results = train(
        model_blocks(numbered_df, [task.target], task.window),
        model,
        schedule,
        save_checkpoint,
    )
    best_epoch = max(
        (result.epoch for result in epoch_results if result.improved), default=0
    )
    rows = [
        asdict(result) | {"run_id": run_id, "is_best": result.epoch == best_epoch}
        for result in epoch_results
    ]
    history = attempt.save("history", _create_dataframe(spark, rows, HISTORY_COLUMNS))
    attempt.save(
        "weights",
        attempt.load("checkpoints", WEIGHT_COLUMNS).where(f"epoch = {best_epoch}"),
    )
    attempt.finish([run_id])
    return history.drop("run_id")


def _create_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
