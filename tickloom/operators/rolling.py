"""Rolling statistics whose per-row cost does not grow with the window length.

Spark re-aggregates a sliding frame for every row, so a 720-row mean costs 720 additions. This module instead merges a
few adjacent subwindows: a 720-row window is three 240-row windows, fetched with `lag`. Values are never subtracted from
a running total, so no precision is lost and zeros stay exactly zero. A null or missing row makes the result null.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import quote_identifiers, quoted
from tickloom.operators.columns import to_select_exprs

MAX_PIECES = 5

_HELPER_COLUMN_PATTERN = re.compile(r"\b_step(\d+)_\d+\b")
_FINISHED_PREFIX = "_finished_"
_ARRAY_STAT_PREFIX = "_on_arrays"

# A window's state is one or more SQL expressions. A merge function takes the (length, state) of adjacent subwindows.
SqlState = tuple[str, ...]
MergeFunction = Callable[[list[tuple[int, SqlState]]], SqlState]
ArrayState = tuple[np.ndarray, ...]
# (merge function, single-row state, window length, index into the window's state)
RollingStatistic = tuple[MergeFunction, SqlState, int, int]


class RollingWindows:
    """Builder for rolling window expressions over each key's trailing rows, including the current row.

    The methods return SQL expressions that can be nested and combined freely; `select` then evaluates them with one
    shuffle and one sort. Request short windows first so that longer ones can reuse them. Each key is processed in a
    single task, so this suits keys with a bounded history, such as one row per symbol and day.
    """

    def __init__(self, key: str, order: str):
        self._key, self._identity = key, {key, order}
        self._over = f"PARTITION BY {quoted(key)} ORDER BY {quoted(order)}"
        self._helpers: dict[str, str] = {}
        self._states: dict[tuple[MergeFunction, SqlState], dict[int, SqlState]] = {}
        self._sizes: dict[tuple[MergeFunction, SqlState], dict[int, list[int]]] = {}

    def previous(self, value: str, offset: int = 1) -> str:
        return (
            self._helper(f"lag({value}, {offset}) OVER ({self._over})", windowed=True)
            if offset
            else value
        )

    def following(self, value: str, offset: int) -> str:
        return self._helper(
            f"lead({value}, {offset}) OVER ({self._over})", windowed=True
        )

    def so_far(self, aggregate: str) -> str:
        """Return a cumulative aggregate over the key's rows, up to and including the current row."""
        return self._helper(
            f"{aggregate} OVER ({self._over} ROWS UNBOUNDED PRECEDING)", windowed=True
        )

    def sum(self, value: str, length: int) -> str:
        return self._window(_merge_sum, (f"double({value})",), length)[0]

    def mean(self, value: str, length: int) -> str:
        return f"({self.sum(value, length)} / {length})"

    def product(self, value: str, length: int) -> str:
        return self._window(_merge_product, (f"double({value})",), length)[0]

    def max(self, value: str, length: int) -> str:
        return self._window(_merge_max, (f"({value})",), length)[0]

    def min(self, value: str, length: int) -> str:
        return self._window(_merge_min, (f"({value})",), length)[0]

    def deviation(self, value: str, length: int, sample: bool) -> str:
        """Return the rolling sample or population standard deviation, which is exactly 0 for constant values."""
        sum_squares = self._window(
            _merge_moments, (f"double({value})", f"abs(0D * ({value}))"), length
        )[1]
        return f"sqrt(try_divide({sum_squares}, {length - 1 if sample else length}))"

    def inputs(self) -> set[str]:
        """Return the identifiers referenced by the windows defined so far. Other columns affect only their own row."""
        return self._identity | _extract_identifiers(self._helpers)

    def select(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        final_transform: Callable[[DataFrame], DataFrame] | None = None,
        final_transform_inputs: Sequence[str] = (),
    ) -> DataFrame:
        """Select the named expressions, computing only the windows they depend on.

        Every window step copies all columns of each row, so columns needed only in the output are packed into structs.
        `final_transform` can add columns for the expressions while the rows are still narrow. It must keep each key's
        rows contiguous and sorted, because windows that no other window depends on are deferred until after it and
        computed as doubles on NumPy arrays. This gives the same values without carrying their subwindow columns
        through every step.
        """
        output_refs = _extract_identifiers(columns.values())
        plain_stats = self._plain_statistics(output_refs) if final_transform else {}
        steps = self._steps(output_refs - plain_stats.keys())
        deferred_stats = {
            name: statistic
            for name, statistic in plain_stats.items()
            if not any(name in step for step in steps)
        }
        final_refs = (
            self._identity
            | set(final_transform_inputs)
            | _extract_identifiers(
                row_state[0] for _, row_state, _, _ in deferred_stats.values()
            )
        )
        available_cols, struct_cols = df.columns, []
        for i, step in enumerate(steps):
            downstream_exprs = (
                expr for later_step in steps[i + 1 :] for expr in later_step.values()
            )
            downstream_refs = final_refs | _extract_identifiers(downstream_exprs)
            step_refs = _extract_identifiers(step.values())
            output_only_cols = [
                name
                for name in available_cols
                if name in output_refs - downstream_refs - step_refs
            ]
            if len(output_only_cols) > 1:
                struct_cols.append(f"{_FINISHED_PREFIX}{i}")
                df = df.selectExpr(
                    "*",
                    f"struct({quote_identifiers(output_only_cols)}) AS {struct_cols[-1]}",
                )
                available_cols = [
                    name for name in available_cols if name not in output_only_cols
                ]
            available_cols = [
                name for name in available_cols if name in output_refs | downstream_refs
            ]
            df = df.selectExpr(
                *map(quoted, available_cols), *struct_cols, *to_select_exprs(step)
            )
            available_cols += step
        if final_transform:
            df = final_transform(df)
        if deferred_stats:
            struct_cols.append(_ARRAY_STAT_PREFIX)
            df = df.withColumn(_ARRAY_STAT_PREFIX, self._on_arrays(deferred_stats))
        return df.selectExpr(
            "*", *(f"{struct_col}.*" for struct_col in struct_cols)
        ).selectExpr(*to_select_exprs(columns))

    def _plain_statistics(self, names: set[str]) -> dict[str, RollingStatistic]:
        """Return the rolling statistics among `names` whose input does not depend on another window."""
        return {
            name: (merge, row_state, length, state_index)
            for (merge, row_state), lengths in self._sizes.items()
            for length in lengths
            for state_index, name in enumerate(self._states[merge, row_state][length])
            if name in names and not _max_helper_step(row_state[0])
        }

    def _on_arrays(self, statistics: Mapping[str, RollingStatistic]) -> Column:
        """Compute the statistics as a struct column with an Arrow UDF. Each key's rows must be contiguous and sorted."""
        sizes = {
            (merge, row_state): self._sizes[merge, row_state]
            for merge, row_state, _, _ in statistics.values()
        }
        sources = sorted({row_state[0] for _, row_state in sizes})
        lookback = max(length for _, _, length, _ in statistics.values())

        @F.arrow_udf(", ".join(f"{name} double" for name in statistics))
        def rolling_stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookback_buffer = []
            for batch in batches:
                rows = pa.concat_arrays([*lookback_buffer, batch])
                lookback_buffer, batch_slice = [rows[-lookback:]], slice(
                    len(rows) - len(batch), None
                )
                keys, *columns = rows.flatten()
                values = dict(zip(sources, columns))
                run_lengths = {
                    source: _count_consecutive_non_null(keys, column)[batch_slice]
                    for source, column in values.items()
                }
                states = {
                    (merge, row_state): _compute_array_states(
                        merge, values[row_state[0]], sizes[merge, row_state]
                    )
                    for merge, row_state in sizes
                }
                results = [
                    pa.array(
                        states[merge, row_state][length][state_index][batch_slice],
                        mask=run_lengths[row_state[0]] < length,
                    )
                    for merge, row_state, length, state_index in statistics.values()
                ]
                yield pa.StructArray.from_arrays(results, list(statistics))

        input_cols = (
            F.expr(f"double({source}) AS _value_{i}")
            for i, source in enumerate(sources)
        )
        # The result depends on neighbouring rows, so mark the UDF nondeterministic to prevent filter pushdown.
        return rolling_stats_udf.asNondeterministic()(
            F.struct(quoted(self._key), *input_cols)
        )

    def _helper(self, expr: str, windowed: bool = False) -> str:
        """Register a helper column, scheduled after its dependencies. Windows use odd steps, arithmetic even steps."""
        step = _max_helper_step(expr) + 1
        if step % 2 != windowed:
            step += 1
        return self._helpers.setdefault(expr, f"_step{step}_{len(self._helpers)}")

    def _steps(self, exprs: Iterable[str]) -> list[dict[str, str]]:
        """Return the helper columns that the expressions depend on, grouped by step in evaluation order."""
        steps: dict[int, dict[str, str]] = {}
        required = _extract_identifiers(exprs)
        for expr, name in reversed(self._helpers.items()):
            if name in required:
                steps.setdefault(_max_helper_step(name), {})[name] = expr
                required |= _extract_identifiers([expr])
        return [steps[step] for step in sorted(steps)]

    def _window(
        self, merge: MergeFunction, row_state: SqlState, length: int
    ) -> SqlState:
        if length < 1:
            raise ValueError(f"A window needs at least one row, not {length}.")
        cached_states = self._states.setdefault((merge, row_state), {1: row_state})
        if length not in cached_states:
            pieces, offset = [], 0
            sizes = _get_subwindow_sizes(
                length, max(size for size in cached_states if size < length)
            )
            for size in sizes:
                state = self._window(merge, row_state, size)
                pieces.append(
                    (size, tuple(self.previous(value, offset) for value in state))
                )
                offset += size
            cached_states[length] = tuple(map(self._helper, merge(pieces)))
            self._sizes.setdefault((merge, row_state), {})[length] = sizes
        return cached_states[length]


def _max_helper_step(expr: str) -> int:
    return max(map(int, _HELPER_COLUMN_PATTERN.findall(expr)), default=0)


def _extract_identifiers(exprs: Iterable[str]) -> set[str]:
    return {
        name.strip("`") for expr in exprs for name in re.findall(r"`[^`]+`|\w+", expr)
    }


def _get_subwindow_sizes(length: int, max_cached_length: int) -> list[int]:
    """Split a window into a few equal subwindows and a remainder, reusing a cached window if it is long enough."""
    size = max_cached_length
    if length > MAX_PIECES * size:
        size = length // next(
            (count for count in range(MAX_PIECES, 2, -1) if length % count == 0), 2
        )
    count, remainder = divmod(length, size)
    return [size] * count + ([remainder] if remainder else [])


def _merge_sum(pieces: list[tuple[int, SqlState]]) -> SqlState:
    return (" + ".join(value for _, (value,) in pieces),)


def _merge_product(pieces: list[tuple[int, SqlState]]) -> SqlState:
    return (" * ".join(value for _, (value,) in pieces),)


def _merge_max(pieces: list[tuple[int, SqlState]]) -> SqlState:
    return _merge_extremum("greatest", pieces)


def _merge_min(pieces: list[tuple[int, SqlState]]) -> SqlState:
    return _merge_extremum("least", pieces)


def _merge_extremum(sql_function: str, pieces: list[tuple[int, SqlState]]) -> SqlState:
    values = [value for _, (value,) in pieces]
    all_non_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
    return (f"CASE WHEN {all_non_null} THEN {sql_function}({', '.join(values)}) END",)


def _merge_moments(pieces: list[tuple[int, SqlState]]) -> SqlState:
    """Merge (mean, sum of squared deviations) states. Means are shifted by the first mean so equal ones cancel exactly."""
    length = sum(size for size, _ in pieces)
    base_mean = pieces[0][1][0]
    deltas = [(size, f"({mean} - {base_mean})") for size, (mean, _) in pieces[1:]]
    delta_sum = "(" + " + ".join(f"{size} * {delta}" for size, delta in deltas) + ")"
    ss_within = [sum_squares for size, (_, sum_squares) in pieces if size > 1]
    ss_between = [f"{size} * {delta} * {delta}" for size, delta in deltas]
    return (
        f"{base_mean} + {delta_sum} / {length}",
        f"{' + '.join(ss_within + ss_between)} - {delta_sum} * {delta_sum} / {length}",
    )


def _count_consecutive_non_null(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the length of the run of non-null values ending at each row, resetting when the key changes."""
    indices = np.arange(len(keys))
    key_starts = np.where(
        np.append(True, pc.not_equal(keys[1:], keys[:-1])), indices, 0
    )
    return (
        indices
        + 1
        - np.maximum.accumulate(np.where(values.is_null(), indices + 1, key_starts))
    )


def _compute_array_states(
    merge: MergeFunction, values: pa.Array, sizes: Mapping[int, list[int]]
) -> dict[int, ArrayState]:
    """Compute the state of the window ending at each row, keyed by length. States of incomplete windows are undefined."""
    states = {1: (values.to_numpy(zero_copy_only=False),)}
    for length, piece_sizes in sizes.items():
        lags = np.cumsum([0, *piece_sizes])
        pieces = [
            (size, tuple(np.roll(component, lag) for component in states[size]))
            for size, lag in zip(piece_sizes, lags)
        ]
        with np.errstate(all="ignore"):
            states[length] = _merge_array_states(merge, pieces)
    return states


def _merge_array_states(
    merge: MergeFunction, pieces: list[tuple[int, ArrayState]]
) -> ArrayState:
    """Apply a merge in NumPy, in the SQL version's operation order so rounding matches. As in Spark, NaN sorts highest."""
    if merge is not _merge_moments:
        ufunc = {
            _merge_sum: np.add,
            _merge_product: np.multiply,
            _merge_max: np.maximum,
            _merge_min: np.fmin,
        }[merge]
        return (reduce(ufunc, (value for _, (value,) in pieces)),)
    length = sum(size for size, _ in pieces)
    base_mean = pieces[0][1][0]
    deltas = [(size, state[0] - base_mean) for size, state in pieces[1:]]
    delta_sum = reduce(np.add, (size * delta for size, delta in deltas))
    ss_within = [state[1] for size, state in pieces if size > 1]
    ss_between = [size * delta * delta for size, delta in deltas]
    return (
        base_mean + delta_sum / length,
        reduce(np.add, ss_within + ss_between) - delta_sum * delta_sum / length,
    )
