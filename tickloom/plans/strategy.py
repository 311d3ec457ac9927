"""Backtest a moving-average crossover strategy on all stocks at once using window functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.signals import compare_lines
from tickloom.operators.columns import to_agg_columns
from tickloom.operators.rolling import RollingWindows
from tickloom.plans.market import Market
from tickloom.sources.inputs import BAR_KEY
from tickloom.workspace import new_scratch_path, materialize_to_parquet

# Moving averages within this tolerance are treated as equal.
MEAN_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Strategy:
    """Buy `stake` shares when the fast moving average crosses above the slow one, and sell when it crosses below.

    Orders fill at the next open. There are no fees and no cash check, so an account can go negative.
    """

    fast: int = 20
    slow: int = 50
    stake: int = 3_000_000
    cash: float = 1_000_000.0

    def daily(self, panel: DataFrame) -> DataFrame:
        """Compute moving averages, signal, position, profit and account value for bars with positive open and close."""
        windows = RollingWindows("symbol", "trade_date")
        fast_ma = windows.mean("adj_close", self.fast)
        slow_ma = windows.mean("adj_close", self.slow)
        spread_sign = compare_lines(fast_ma, slow_ma, MEAN_TOLERANCE)
        prev_sign = windows.previous(
            windows.so_far(f"last(nullif({spread_sign}, 0), true)")
        )
        is_warmed_up = f"{windows.previous(spread_sign)} IS NOT NULL"
        signal = f"CASE WHEN {spread_sign} = -{prev_sign} THEN -{prev_sign} WHEN {is_warmed_up} THEN 0 END"
        position = f"int({windows.so_far(f'last(nullif({signal}, 0), true)')} <=> 1)"

        held, held_overnight = (
            f"coalesce({windows.previous(position, lag)}, 0)" for lag in (1, 2)
        )
        intraday_pnl = f"if({held} = 1, adj_close - adj_open, 0)"
        overnight_pnl = (
            f"if({held_overnight} = 1, adj_open - {windows.previous('adj_close')}, 0)"
        )
        profit = f"{self.stake} * ({intraday_pnl} + {overnight_pnl})"
        columns = {
            **{name: name for name in BAR_KEY},
            "fast_ma": fast_ma,
            "slow_ma": slow_ma,
            "signal": signal,
            "position": position,
            "held": held,
            "profit": profit,
            "account_value": f"{self.cash!r}D + {windows.so_far(f'sum({profit})')}",
        }
        return windows.select(panel.filter("adj_open > 0 AND adj_close > 0"), columns)


def summarize_backtest(daily_df: DataFrame) -> DataFrame:
    """Aggregate `Strategy.daily` output to one row per symbol. Open positions are valued at the last close."""
    agg_exprs = {
        "first_date": "min(trade_date)",
        "last_date": "max(trade_date)",
        "bars": "count(*)",
        "entries": "count_if(position > held)",
        "exits": "count_if(position < held)",
        "final_position": "max_by(position, trade_date)",
        "final_value": "max_by(account_value, trade_date)",
    }
    return daily_df.groupBy("symbol").agg(*to_agg_columns(agg_exprs))


def sma_cross_positions(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the strategy's signals and the resulting long (1) or flat (0) position for every stock and bar."""
    daily_df = strategy.daily(Market.read(spark, data_dir).panel())
    return daily_df.select(*BAR_KEY, "fast_ma", "slow_ma", "signal", "position")


def strategy_mark_to_market(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the strategy's daily profit and account value, trading each stock independently."""
    return strategy.daily(Market.read(spark, data_dir).panel()).select(
        *BAR_KEY, "held", "profit", "account_value"
    )


def sma_strategy_report(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = Strategy(),
    output: str | None = None,
) -> DataFrame:
    """Write the daily backtest results to `output` and return each stock's trade counts and final account value."""
    daily_df = strategy.daily(Market.read(spark, data_dir).panel())
    return summarize_backtest(
        materialize_to_parquet(daily_df, output or new_scratch_path(spark, "strategy"))
    )
