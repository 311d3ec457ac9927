"""Linear multi-step forecasters that predict the whole horizon at once and minimize squared error.

A block is passed as a matrix of scaled rows with the target in the last column, and a sample is identified by the
start offset of its window. Per-series models are fitted from moments (sufficient statistics) that can be summed
across blocks, so no task needs to hold a whole series.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CASES_PER_BATCH = 512
STEPS_PER_BATCH = 8


@dataclass(frozen=True)
class _WindowedModel:
    seq_len: int
    pred_len: int

    def lags(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _extract_windows(rows[:, -1], starts, self.seq_len)

    def targets(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _extract_windows(rows[:, -1], starts + self.seq_len, self.pred_len)

    def target_squares(self, rows: np.ndarray, starts: np.ndarray) -> float:
        """Return the sum of squared `targets`, weighting each row by the number of horizons that contain it."""
        offsets = np.arange(len(rows)) - self.seq_len
        counts = np.searchsorted(starts, offsets, "right") - np.searchsorted(
            starts, offsets - self.pred_len, "right"
        )
        return counts[counts > 0] @ rows[counts > 0, -1] ** 2


class LagRidge(_WindowedModel):
    """Ridge regression on the target's lags and the covariates at the forecast origin, with an unpenalized intercept.

    The flat parameters hold the intercept followed by the weights for each step. Missing covariates are mean-imputed.
    """

    def features(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        covariates = np.nan_to_num(rows[starts + self.seq_len - 1, :-1])
        return np.hstack(
            [np.ones((len(starts), 1)), self.lags(rows, starts), covariates]
        )

    def moments(
        self, train_rows: np.ndarray, starts: np.ndarray, n_owned: int
    ) -> np.ndarray | float:
        if len(starts) == 0:
            return 0.0
        features = self.features(train_rows, starts)
        return np.vstack(
            [features.T @ features, self.targets(train_rows, starts).T @ features]
        ).ravel()

    def solve(self, moments: np.ndarray, penalty: float) -> np.ndarray:
        n_features = (isqrt(self.pred_len**2 + 4 * len(moments)) - self.pred_len) // 2
        gram, cross_products = np.split(moments.reshape(-1, n_features), [n_features])
        return np.linalg.solve(
            gram + np.diag([0] + [penalty] * (n_features - 1)), cross_products.T
        ).T.ravel()

    def weights(self, parameters: np.ndarray) -> np.ndarray:
        return parameters.reshape(self.pred_len, -1).T

    def errors(
        self, parameters: np.ndarray, rows: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield prediction minus target for every sample and step, in batches of samples."""
        for batch_starts in split_into_batches(starts):
            yield self.features(rows, batch_starts) @ self.weights(
                parameters
            ) - self.targets(rows, batch_starts)


class StationaryRidge(_WindowedModel):
    """Ridge regression on the target's lags, with normal equations built from its autocovariances.

    This is the multi-step Yule-Walker predictor. It uses every training row, which suits short series, and stores
    `seq_len + pred_len` parameters instead of `seq_len * pred_len` weights.
    """

    def features(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.lags(rows, starts)

    def moments(
        self, train_rows: np.ndarray, starts: np.ndarray, n_owned: int
    ) -> np.ndarray:
        padded = np.zeros(n_owned + self.seq_len + self.pred_len - 1)
        values = np.nan_to_num(train_rows[: len(padded), -1])
        padded[: len(values)] = values
        return np.correlate(padded, padded[:n_owned], "valid")

    def solve(self, moments: np.ndarray, penalty: float) -> np.ndarray:
        return np.concatenate(([moments[0] + penalty], moments[1:]))

    def weights(self, parameters: np.ndarray) -> np.ndarray:
        filters, coefs = self._recursion(parameters)
        step_weights = coefs @ filters[:, :-1]
        for previous, current in zip(step_weights[:, :-1], step_weights[1:, 1:]):
            current += previous
        return step_weights.T

    def errors(
        self, parameters: np.ndarray, rows: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield prediction minus target for every step and sample, in batches of steps.

        Each step's weights are the previous step's weights, shifted, plus a linear combination of two fixed filters.
        Its error is therefore the next sample's error at the previous step plus the same combination of the filter
        outputs for this sample, so the cost per step is independent of `seq_len`.
        The output buffer is reused: each yielded array is overwritten by the next.
        """
        filters, coefs = self._recursion(parameters)
        values = rows[starts[0] : starts[-1] + self.seq_len + self.pred_len, -1]
        values = np.concatenate(
            (np.where(np.isfinite(values), values, 0), np.zeros(2 * STEPS_PER_BATCH))
        )
        filtered = np.array([np.correlate(values, taps) for taps in filters])
        shifted = np.vstack(
            [
                filtered[:, shift : shift - STEPS_PER_BATCH]
                for shift in range(STEPS_PER_BATCH)
            ]
        )
        lagged_steps = np.arange(self.pred_len)[:, None] - np.arange(STEPS_PER_BATCH)
        step_coefs = np.vstack([coefs, np.zeros((STEPS_PER_BATCH, 2))])[
            lagged_steps
        ].reshape(self.pred_len, -1)

        contiguous_runs = np.split(
            starts - starts[0], np.flatnonzero(np.diff(starts) > 1) + 1
        )
        run_slices = [slice(run[0], run[-1] + 1) for run in contiguous_runs]
        errors_by_target = np.zeros(
            (STEPS_PER_BATCH, starts[-1] - starts[0] + self.pred_len)
        )
        scratch = np.empty(errors_by_target.size)
        for step in range(0, self.pred_len, STEPS_PER_BATCH):
            errors = errors_by_target[: self.pred_len - step, step:]
            delta, output = (
                np.ndarray((len(errors), size), buffer=scratch)
                for size in (errors.shape[1], len(starts))
            )
            errors += np.matmul(
                step_coefs[step : step + STEPS_PER_BATCH],
                shifted[:, : errors.shape[1]],
                out=delta,
            )
            yield np.concatenate(
                [errors[:, run_slice] for run_slice in run_slices], axis=1, out=output
            )

    def _recursion(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two filters, which span the lags and the next row, and their coefficients for each step."""
        filters = _levinson_durbin(parameters[: self.seq_len + 1].tobytes())
        return filters, np.column_stack(
            [
                np.correlate(parameters, filters[1]),
                -np.correlate(parameters, filters[0]),
            ]
        )


MODEL_FAMILIES = {"ridge": LagRidge, "stationary": StationaryRidge}


@dataclass(frozen=True)
class GlobalLinearModel(_WindowedModel):
    """A linear map from the target's lags to its horizon, shared by all series and trained by gradient descent.

    The flat weights hold the intercepts followed by one row per lag. `mean_products` is the result of `products`
    divided by the number of samples.
    """

    seq_len: int = 96
    pred_len: int = 24

    def initial_weights(self) -> np.ndarray:
        return np.zeros((self.seq_len + 1) * self.pred_len)

    def predict(self, weights: np.ndarray, lags: np.ndarray) -> np.ndarray:
        matrix = weights.reshape(-1, self.pred_len)
        return lags @ matrix[1:] + matrix[0]

    def products(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the Gram matrix of `[1, lags, targets]` over the given samples."""
        samples = np.hstack(
            [
                np.ones((len(starts), 1)),
                self.lags(rows, starts),
                self.targets(rows, starts),
            ]
        )
        return samples.T @ samples

    def error(self, weights: np.ndarray, mean_products: np.ndarray) -> float:
        residual_map = self._residual(weights)
        return (
            float(np.vdot(residual_map, mean_products @ residual_map)) / self.pred_len
        )

    def gradient(self, weights: np.ndarray, mean_products: np.ndarray) -> np.ndarray:
        return (
            (mean_products[: self.seq_len + 1] @ self._residual(weights)).ravel()
            * 2
            / self.pred_len
        )

    def curvature(self, mean_products: np.ndarray) -> float:
        """Return the largest eigenvalue of the Hessian of the mean squared error."""
        return (
            np.linalg.eigvalsh(mean_products[: self.seq_len + 1, : self.seq_len + 1])[
                -1
            ]
            * 2
            / self.pred_len
        )

    def _residual(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix that maps a `[1, lags, targets]` sample to its prediction errors."""
        return np.vstack([weights.reshape(-1, self.pred_len), -np.eye(self.pred_len)])


def split_into_batches(starts: np.ndarray) -> list[np.ndarray]:
    """Split window starts into batches of up to `CASES_PER_BATCH` to bound the memory used by their windows."""
    return [
        starts[offset : offset + CASES_PER_BATCH]
        for offset in range(0, len(starts), CASES_PER_BATCH)
    ]


@lru_cache(maxsize=256)
def _levinson_durbin(packed_covariances: bytes) -> np.ndarray:
    """Return the one-step prediction error filter and the first column of the lags' inverse covariance matrix.

    Both filters are ordered oldest lag first. Neither depends on the horizon, so models that differ only in horizon
    share the cached result.
    """
    covariances = np.frombuffer(packed_covariances)
    n_lags = len(covariances) - 1
    whitening = np.eye(1, n_lags + 1)[0]
    variance = covariances[0]
    reversed_covariances = covariances[::-1].copy()
    for order in range(1, n_lags + 1):
        if order == n_lags:
            first_column = whitening[:n_lags] / variance
        reflection = (
            whitening[:order].dot(reversed_covariances[n_lags - order : n_lags])
            / variance
        )
        whitening[1 : order + 1] -= reflection * whitening[order - 1 :: -1]
        variance *= 1 - reflection * reflection
    return np.array([-whitening[::-1], np.append(first_column, 0)])


def _extract_windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the window of `length` values at each of the ascending `starts`, with a fast path for contiguous ones."""
    windows = sliding_window_view(np.ascontiguousarray(values), length)
    return (
        windows[starts[0] : starts[-1] + 1].copy()
        if starts[-1] - starts[0] < len(starts)
        else windows[starts]
    )
