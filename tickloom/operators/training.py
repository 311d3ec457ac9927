"""Epoch-based training of a global linear forecaster across all series.

Under squared error, a linear model's loss and gradient depend only on the second moments (mean pairwise products) of
the samples. Spark aggregates these in a single pass over the blocks. Every step is then a full-batch update, so the
result does not depend on partitioning, and the cost of an epoch does not grow with the size of the data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.models.linear import GlobalLinearModel
from tickloom.operators.blocks import (
    Record,
    find_window_starts,
    map_records,
    standardize_block,
)
from tickloom.operators.columns import to_agg_columns

MOMENTUM = 0.9
# Clip gradients to this norm, so that an excessive learning rate gives a large loss rather than an infinite one.
MAX_GRADIENT_NORM = 1.0


def halving(epoch: int) -> float:
    """Return the learning rate multiplier: 1 for the first two epochs, then halved every epoch."""
    return 0.5 ** max(epoch - 2, 0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `learning_rate` is relative to the loss's maximum curvature; up to 1 is always stable."""

    learning_rate: float = 1.0
    rate_factor: Callable[[int], float] = halving
    epochs: int = 6
    patience: int = 3
    steps_per_epoch: int = 12


@dataclass(frozen=True)
class EpochResult:
    """Metrics for a completed epoch. `baseline_mse` is the validation error of predicting the train mean."""

    epoch: int
    rate_factor: float
    train_cases: int
    val_cases: int
    baseline_mse: float
    train_mse: float
    val_mse: float
    improved: bool


def train(
    blocks: DataFrame,
    model: GlobalLinearModel,
    config: TrainingConfig,
    save_checkpoint: Callable[[int, np.ndarray], None],
) -> list[EpochResult]:
    """Train with early stopping, checkpointing the weights whenever the validation loss is the best so far.

    Uses gradient descent with Nesterov momentum. Returns an empty history if either the train or the validation split
    has no samples.
    """
    train_sums, val_sums = _sum_products_by_split(blocks, model, ("train", "val"))
    sample_counts = int(train_sums[0, 0]), int(val_sums[0, 0])
    if not all(sample_counts):
        return []
    train_moments = train_sums / sample_counts[0]
    val_moments = val_sums / sample_counts[1]
    weights = velocity = model.initial_weights()
    baseline_mse = model.error(weights, val_moments)
    history = []
    for epoch in range(1, config.epochs + 1):
        step_size = (
            config.learning_rate
            * config.rate_factor(epoch)
            / model.curvature(train_moments)
        )
        for _ in range(config.steps_per_epoch):
            gradient = model.gradient(weights + MOMENTUM * velocity, train_moments)
            velocity = MOMENTUM * velocity - step_size * gradient / max(
                np.linalg.norm(gradient) / MAX_GRADIENT_NORM, 1
            )
            weights = weights + velocity
        train_mse, val_mse = model.error(weights, train_moments), model.error(
            weights, val_moments
        )
        improved = all(val_mse <= result.val_mse for result in history)
        history.append(
            EpochResult(
                epoch,
                config.rate_factor(epoch),
                *sample_counts,
                baseline_mse,
                train_mse,
                val_mse,
                improved,
            )
        )
        if improved:
            save_checkpoint(epoch, weights)
        elif not any(result.improved for result in history[-config.patience :]):
            break
    return history


def _sum_products_by_split(
    blocks: DataFrame, model: GlobalLinearModel, splits: tuple[str, ...]
) -> list[np.ndarray]:
    """Sum `GlobalLinearModel.products` over all samples, returning one matrix per split."""
    width = 1 + model.seq_len + model.pred_len

    def aggregate_partition(partition: Iterator[Record]) -> Iterator[Record]:
        totals = {split: np.zeros((width, width)) for split in splits}
        for block in partition:
            rows = standardize_block(block)
            for split, total in totals.items():
                starts = find_window_starts(
                    block, ~np.isnan(rows[:, -1]), split, model.seq_len, model.pred_len
                )
                if len(starts):
                    total += model.products(rows, starts)
        for split, total in totals.items():
            yield {
                "split": split,
                "place": np.arange(total.size, dtype=np.int32),
                "product": total.ravel(),
            }

    relevant_blocks = blocks.filter(f"first_row < {splits[-1]}_end").drop("times")
    partial_sums = map_records(
        relevant_blocks, aggregate_partition, "split string, place int, product double"
    )
    entries = (
        partial_sums.groupBy("split", "place")
        .agg(*to_agg_columns({"product": "sum(product)"}))
        .toArrow()
    )
    sums = [np.zeros((width, width)) for _ in splits]
    for split, total in zip(splits, sums):
        split_entries = entries.filter(pc.field("split") == split)
        total.flat[split_entries["place"].to_numpy()] = split_entries[
            "product"
        ].to_numpy()
    return sums
