"""Naive in-memory reference implementations of splitting, scaling, windowing and ridge regression for one series."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tickloom.sources.inputs import input_path


def iter_series(data_dir: str) -> Iterator[tuple[int, pd.DataFrame]]:
    readings = pd.read_parquet(input_path(data_dir, "series_readings"))
    return iter(readings.drop_duplicates().sort_values("ts").groupby("series_id"))


def train_statistics(values: np.ndarray) -> tuple[float, float]:
    train = pd.Series(values[: int(len(values) * 0.7)]).dropna()
    return train.mean(), train.std(ddof=0) if train.nunique() > 1 else np.nan


def scale(values: np.ndarray) -> np.ndarray:
    mean, std = train_statistics(values)
    return (values - mean) / std


def window_indices(
    scaled: np.ndarray, split: str, seq_len: int = 96, pred_len: int = 24
) -> np.ndarray:
    """Return the row indices of each full window in a split, excluding windows that contain NaN."""
    n_rows = len(scaled)
    window_size = seq_len + pred_len
    train_end = int(n_rows * 0.7)
    val_end = n_rows - int(n_rows * 0.2)
    ranges = {
        "train": (0, train_end),
        "val": (train_end - seq_len, val_end),
        "test": (val_end - seq_len, n_rows),
    }
    start, end = ranges[split]
    indices = np.arange(max(start, 0), end - window_size + 1)[:, None] + np.arange(
        window_size
    )
    return indices[~np.isnan(scaled[indices]).any(axis=1)]


def ridge(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge intercepts and weights, solved by least squares on centred data augmented with penalty rows."""
    n_features = features.shape[1]
    augmented_features = np.vstack(
        [features - features.mean(axis=0), np.sqrt(penalty) * np.eye(n_features)]
    )
    augmented_targets = np.vstack(
        [targets - targets.mean(axis=0), np.zeros((n_features, targets.shape[1]))]
    )
    weights = np.linalg.lstsq(augmented_features, augmented_targets)[0]
    return targets.mean(axis=0) - features.mean(axis=0) @ weights, weights
