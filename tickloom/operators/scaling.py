"""Channel standardization (z-score scaling) using statistics computed on the train split only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.text import literal, quoted
from tickloom.operators.columns import to_select_exprs
from tickloom.operators.ordering import with_group_row_numbers
from tickloom.operators.splits import SplitRule


def add_row_numbers_and_train_stats(
    readings: DataFrame, channels: Sequence[str], rule: SplitRule
) -> DataFrame:
    """Add per-series row numbers, split boundaries and per-channel train statistics to deduplicated readings.

    The statistics are `<channel>_mean` and `<channel>_deviation`, the population standard deviation, which is exactly 0
    for a constant channel.
    """
    agg_exprs, stat_exprs = {}, {}
    for index, channel in enumerate(channels):
        train_value = f"if(row_no < {rule.ends['train_end']}, {quoted(channel)}, NULL)"
        aliases = {
            function: f"_{function}_{index}"
            for function in ("avg", "stddev_pop", "min", "max")
        }
        agg_exprs |= {
            alias: f"{function}({train_value})" for function, alias in aliases.items()
        }
        stat_exprs |= {
            f"{channel}_{name}": expr
            for name, expr in correct_constant_statistics(*aliases.values()).items()
        }
    numbered = with_group_row_numbers(readings, ["series_id"], "ts", agg_exprs)
    return numbered.selectExpr(
        *map(quoted, readings.columns),
        "row_no",
        "row_count",
        *to_select_exprs(rule.ends | stat_exprs),
    )


def correct_constant_statistics(
    mean: str, deviation: str, minimum: str, maximum: str
) -> dict[str, str]:
    """Return mean and standard deviation expressions that are exact for constant values.

    Merging partial aggregates introduces floating-point error, which must not be mistaken for real variance.
    """
    is_constant = f"{minimum} = {maximum}"
    return {
        "mean": f"if({is_constant}, {minimum}, {mean})",
        "deviation": f"if({is_constant}, 0D, {deviation})",
    }


def mean_of(channel: str) -> str:
    return quoted(f"{channel}_mean")


def deviation_of(channel: str) -> str:
    return quoted(f"{channel}_deviation")


def standardized(channel: str) -> str:
    """Return the z-score expression for a channel, which is null if its train values are constant.

    Requires the columns added by `add_row_numbers_and_train_stats`.
    """
    return (
        f"try_divide({quoted(channel)} - {mean_of(channel)}, {deviation_of(channel)})"
    )


def inverse_standardize_expr(
    scaled: str, mean: str = "mean", deviation: str = "deviation"
) -> str:
    return f"({scaled} * {deviation} + {mean})"


def unpivot_channel_statistics(
    series_stats: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Unpivot one row of train statistics per series into `(series_id, channel, mean, deviation)` rows."""
    structs = ", ".join(
        f"struct({literal(channel)} AS channel, {mean_of(channel)} AS mean, {deviation_of(channel)} AS deviation)"
        for channel in channels
    )
    return series_stats.selectExpr("series_id", f"inline(array({structs}))")
