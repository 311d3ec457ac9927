"""MACD and RSI indicators, which are recursive over the full price history and cannot be expressed as SQL windows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOMENTUM_COLUMNS = ("macd", "macd_signal", "macd_hist", "rsi")
MOMENTUM_STATE_COLUMN = "momentum_state"


@dataclass(frozen=True)
class MomentumConfig:
    """Periods of the exponential moving averages (EMAs) used for MACD and RSI."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    strength: int = 14

    def lines(
        self, closes: np.ndarray, state: bytes | None = None
    ) -> dict[str, np.ndarray]:
        """Compute all indicators for one series, oldest first, optionally resuming from `state`. NaN represents null."""
        fast, slow, signal, gain, loss = (
            ema.shown for ema in self._averages(closes, state)
        )
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            rsi = np.where(loss == 0, 100.0, 100 - 100 / (1 + gain / loss))
        return {
            "macd": fast - slow,
            "macd_signal": signal,
            "macd_hist": fast - slow - signal,
            "rsi": rsi,
        }

    def state_after(
        self, closes: np.ndarray, state: bytes | None = None
    ) -> bytes | None:
        """Serialize the state needed to resume after `closes`: the last close and each EMA's state, at full precision."""
        if len(closes) == 0:
            return state
        return np.concatenate(
            [closes[-1:], *(ema.state for ema in self._averages(closes, state))]
        ).tobytes()

    def _averages(self, closes: np.ndarray, state: bytes | None) -> list["_Average"]:
        initial_state = (
            np.frombuffer(state) if state else np.array([np.nan] + [0.0] * 15)
        )
        ema_states = iter(initial_state[1:].reshape(5, 3))
        fast, slow = (
            _Average(closes, period, 2 / (period + 1), next(ema_states))
            for period in (self.fast, self.slow)
        )
        signal = _Average(
            fast.shown - slow.shown,
            self.signal,
            2 / (self.signal + 1),
            next(ema_states),
        )
        deltas = np.nan_to_num(np.diff(closes, prepend=initial_state[0]))
        gains_and_losses = (np.maximum(deltas, 0), np.maximum(-deltas, 0))
        gain, loss = (
            _Average(series, self.strength, 1 / self.strength, next(ema_states))
            for series in gains_and_losses
        )
        return [fast, slow, signal, gain, loss]


class _Average:
    """A resumable exponential moving average that is NaN until it has `period` observations.

    Across missing values, the average is carried forward while its weight decays. The state consists of the current
    average, the observation count and the number of rows since the last observation. To resume, the average is replayed
    once per observation, followed by that many missing rows, which reproduces the state exactly.
    """

    def __init__(
        self, values: np.ndarray, period: int, weight: float, initial_state: np.ndarray
    ):
        warmup = np.repeat([initial_state[0], np.nan], initial_state[1:].astype(int))
        series = np.concatenate([warmup, values])
        averages = pd.Series(series).ewm(alpha=weight, adjust=False).mean().to_numpy()
        counts = np.cumsum(~np.isnan(series))
        self.shown = np.where(counts >= period, averages, np.nan)[len(warmup) :]
        self.state = (
            averages[-1],
            min(counts[-1], period),
            len(counts) - 1 - np.searchsorted(counts, counts[-1]),
        )


def momentum_state(
    closes: Column, state: Column, config: MomentumConfig = MomentumConfig()
) -> Column:
    """Apply `MomentumConfig.state_after` to an array column of closes, resuming from `state` unless it is null."""

    @F.arrow_udf("binary")
    def compute_state(histories: pa.Array, states: pa.Array) -> pa.Array:
        arrays = (
            history.values.to_numpy(zero_copy_only=False) for history in histories
        )
        return pa.array(
            map(config.state_after, arrays, states.to_pylist()), pa.binary()
        )

    return compute_state(closes, state)


def with_momentum(
    df: DataFrame,
    key: str,
    order_col: str,
    close_col: str,
    config: MomentumConfig = MomentumConfig(),
    lagged: Sequence[str] = (),
) -> DataFrame:
    """Add the `MOMENTUM_COLUMNS`, plus a one-row lag named `previous_<indicator>` for each indicator in `lagged`.

    Only the key, which must not be null, the close and any state are sent to Python, one history at a time. Rows that
    are already partitioned by key and sorted are not shuffled again, but Spark loses track of that partitioning and
    ordering afterwards, so call this after window functions.
    If `df` contains `MOMENTUM_STATE_COLUMN`, each history resumes from the state in that column.
    """
    output_cols = [
        *MOMENTUM_COLUMNS,
        *(f"previous_{indicator}" for indicator in lagged),
    ]

    def compute_indicators(closes: np.ndarray, state: bytes | None) -> np.ndarray:
        indicators = config.lines(closes, state)
        indicators |= {
            f"previous_{indicator}": np.concatenate(
                ([np.nan], indicators[indicator][:-1])
            )
            for indicator in lagged
        }
        return np.column_stack([indicators[name] for name in output_cols])

    @F.pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def momentum_udf(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        # A history can span batches, so buffer the last one and recompute it together with the next batch's rows.
        last_key, last_history = None, np.empty(0)
        for key_series, close_series, state_series in batches:
            keys = key_series.to_numpy()
            starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            histories = np.split(close_series.to_numpy(dtype=float), starts)
            states = state_series.iloc[[0, *starts]]
            if keys[0] == last_key:
                histories[0] = np.concatenate((last_history, histories[0]))
            last_key, last_history = keys[-1], histories[-1]
            yield pd.DataFrame(
                np.vstack(list(map(compute_indicators, histories, states)))[
                    -len(keys) :
                ],
                columns=output_cols,
            )

    state = (
        F.col(MOMENTUM_STATE_COLUMN)
        if MOMENTUM_STATE_COLUMN in df.columns
        else F.lit(None).cast("binary")
    )
    # The result depends on neighbouring rows, so mark the UDF nondeterministic to prevent filter pushdown.
    indicators = momentum_udf.asNondeterministic()(key, close_col, state)
    sorted_df = df.repartition(key).sortWithinPartitions(key, order_col)
    return (
        sorted_df.withColumn("_momentum", indicators)
        .select("*", "_momentum.*")
        .drop("_momentum")
    )
