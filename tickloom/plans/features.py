"""Daily stock features: rolling statistics, liquidity ratios, technical indicators and their signals.

Each feature is a SQL expression over the adjusted panel, and all requested features share the panel's single shuffle
by symbol. Data leaves the JVM only when MACD or RSI is needed, in which case the rolling windows are computed with them.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.finance import (
    Convention,
    annualized_return,
    annualized_volatility,
    finite_or_null,
    percent_of,
    to_stored_symbol,
)
from tickloom.functions.parsing import without_markers
from tickloom.functions.signals import band_breakout, crossover, compare_lines
from tickloom.operators.momentum import (
    MOMENTUM_COLUMNS,
    MOMENTUM_STATE_COLUMN,
    MomentumConfig,
    with_momentum,
)
from tickloom.operators.rolling import RollingWindows
from tickloom.plans.market import (
    RANKED_COLUMNS,
    REPORT_DATE,
    ADJUSTED_PRICE_COLUMNS,
    Market,
    days_listed,
)
from tickloom.sources.inputs import BAR_KEY, INDEX_RETURN_LENGTHS

CROSSOVERS = {
    "macd_cross": ("macd", "macd_signal"),
    "stoch_fast_cross": ("fast_k", "fast_d"),
    "stoch_slow_cross": ("slow_k", "slow_d"),
}
MARKET_SHARES = (
    "value_to_mkt_cap",
    "value_to_mkt_value",
    "value_to_total_cap",
    "value_to_total_value",
)
STOCHASTIC_LINES = ("fast_k", "fast_d", "slow_k", "slow_d")
BOLLINGER_BANDS = ("bb_mid", "bb_upper", "bb_lower")
# Column name templates for features computed once per window length.
PRICE_MA_TEMPLATES = ("close_ma_{}", "close_ma_{}_disparity")
ACTIVITY_TEMPLATES = (
    "volume_ma_{}",
    "volume_sum_{}",
    "cap_ma_{}",
    "value_ma_{}",
    "value_sum_{}",
)
RETURN_TEMPLATES = ("ret_{}", "excess_ret_{}", "volatility_{}")
ANNUALIZED_RETURN_TEMPLATES = ("ret_{}_ann", "volatility_{}_ann", "sharpe_{}")


@dataclass(frozen=True)
class FeatureSettings:
    """Feature configuration: window lengths in rows, crossover line pairs and the as-of date for listing age."""

    lengths: Sequence[int] = (5, 20, 60, 120, 240, 720)
    extreme_lengths: Sequence[int] = (240, 252)
    momentum: MomentumConfig = MomentumConfig()
    stochastic_length: int = 14
    stochastic_smoothing: int = 3
    band_length: int = 20
    band_deviations: float = 2.0
    crossovers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: dict(CROSSOVERS)
    )
    convention: Convention = Convention.HOUSE
    run_date: date = REPORT_DATE

    @property
    def signals(self) -> list[str]:
        return [*self.crossovers, "bb_cross"]

    def per_length(self, *templates: str) -> list[str]:
        """Expand templates such as `close_ma_{}` into one column name per window length, grouped by template."""
        return [
            template.format(length) for template in templates for length in self.lengths
        ]

    @property
    def extremes(self) -> list[str]:
        levels = [
            f"{side}_{length}"
            for length in self.extreme_lengths
            for side in ("high", "low")
        ]
        return [*levels, *(f"{level}_disparity" for level in levels)]

    @property
    def table_columns(self) -> list[str]:
        """The feature table's columns in schema order, excluding the leading version timestamp."""
        return [
            *(*BAR_KEY, "name"),
            *(
                name
                for price in ADJUSTED_PRICE_COLUMNS
                for name in (price, f"adj_{price}")
            ),
            *("ret", "excess_ret", "volume", "adj_volume"),
            *(
                "traded_value",
                "value_rank",
                "value_rank_pct",
                "value_vs_prev",
                "value_vs_ma5",
                *MARKET_SHARES,
            ),
            *("cap", "cap_rank", "cap_rank_pct"),
            *("market", "par", "adj_par", "shares", "adj_shares"),
            *("section", "listing_date", "days_listed", "security_type", "share_class"),
            *self.per_length(*PRICE_MA_TEMPLATES),
            *self.extremes,
            *self.per_length(
                *ACTIVITY_TEMPLATES, *RETURN_TEMPLATES, *ANNUALIZED_RETURN_TEMPLATES
            ),
            *("volume_surge_1", "volume_surge_5", "turnover_1", "turnover_5"),
            *(*MOMENTUM_COLUMNS, *STOCHASTIC_LINES, *BOLLINGER_BANDS, *self.signals),
        ]


DEFAULT_FEATURE_SETTINGS = FeatureSettings()


class Features:
    """SQL expressions for all features, keyed by name. Reports can derive additional features using `windows`."""

    def __init__(self, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS):
        self.settings = settings
        self.windows = RollingWindows("symbol", "trade_date")
        self.formulas = self._against_market()
        for length in sorted(settings.lengths):
            self.formulas |= self._averages(length) | self._return_and_risk(length)
        self.formulas |= self._liquidity() | self._stochastic() | self._bands()
        for length in sorted(settings.extreme_lengths):
            self.formulas |= self._extremes(length)
        self.formulas |= {
            name: self._crossover(*pair) for name, pair in settings.crossovers.items()
        }

    def formula(self, name: str) -> str:
        """Return a feature's SQL expression. Momentum and panel column names are returned unchanged."""
        return f"({self.formulas[name]})" if name in self.formulas else name

    def history_columns(self) -> set[str]:
        """Return the lowercase names of columns read from preceding rows. Other columns affect only the current row."""
        return {name.lower() for name in self.windows.inputs()} | {
            "adj_close",
            MOMENTUM_STATE_COLUMN,
        }

    def select(
        self, panel_df: DataFrame, columns: Sequence[str], **extra_exprs: str
    ) -> DataFrame:
        """Select features and panel columns, one row per panel row. `extra_exprs` override or append columns."""
        exprs = {name: self.formula(name) for name in columns} | extra_exprs
        referenced_names = set(re.findall(r"\w+", " ".join(exprs.values())))
        if referenced_names.isdisjoint(MOMENTUM_COLUMNS):
            return self.windows.select(panel_df, exprs)
        lagged_columns = [
            column
            for column in MOMENTUM_COLUMNS
            if f"previous_{column}" in referenced_names
        ]

        def add_momentum(df: DataFrame) -> DataFrame:
            return with_momentum(
                df,
                "symbol",
                "trade_date",
                "adj_close",
                self.settings.momentum,
                lagged_columns,
            )

        return self.windows.select(
            panel_df, exprs, add_momentum, ["adj_close", MOMENTUM_STATE_COLUMN]
        )

    def _crossover(self, line: str, reference_line: str) -> str:
        comparison = compare_lines(self.formula(line), self.formula(reference_line))
        if line not in MOMENTUM_COLUMNS and reference_line not in MOMENTUM_COLUMNS:
            return crossover(comparison, self.windows.previous(comparison))
        lagged_exprs = [
            (
                f"previous_{name}"
                if name in MOMENTUM_COLUMNS
                else self.windows.previous(self.formula(name))
            )
            for name in (line, reference_line)
        ]
        return crossover(comparison, compare_lines(*lagged_exprs))

    def _against_market(self) -> dict[str, str]:
        as_of_date = (
            None
            if self.settings.convention == Convention.STANDARD
            else self.settings.run_date
        )
        return {
            "excess_ret": "ret - mkt_ret",
            **{
                name: percent_of("traded_value", name.removeprefix("value_to_"))
                for name in MARKET_SHARES
            },
            "days_listed": days_listed(as_of_date),
        }

    def _averages(self, length: int) -> dict[str, str]:
        close_ma = self.windows.mean("adj_close", length)
        return {
            f"close_ma_{length}": close_ma,
            f"close_ma_{length}_disparity": percent_of("adj_close", close_ma),
            f"volume_ma_{length}": self.windows.mean("adj_volume", length),
            f"volume_sum_{length}": self.windows.sum("adj_volume", length),
            f"cap_ma_{length}": self.windows.mean("cap", length),
            f"value_ma_{length}": self.windows.mean("traded_value", length),
            f"value_sum_{length}": self.windows.sum("traded_value", length),
        }

    def _return_and_risk(self, length: int) -> dict[str, str]:
        growth_factor = self.windows.product("1 + ret / 100", length)
        compounded_return = f"({growth_factor} - 1) * 100"
        # Index returns exist only for some window lengths; the excess return is null for the others.
        market_return = (
            f"mkt_ret_{length}" if length in INDEX_RETURN_LENGTHS else "NULL"
        )
        volatility = self.windows.deviation("ret", length, sample=True)
        annual_return = annualized_return(
            growth_factor, length, self.settings.convention
        )
        annual_volatility = annualized_volatility(volatility, self.settings.convention)
        return {
            f"ret_{length}": compounded_return,
            f"excess_ret_{length}": f"{compounded_return} - {market_return}",
            f"volatility_{length}": volatility,
            f"ret_{length}_ann": annual_return,
            f"volatility_{length}_ann": annual_volatility,
            f"sharpe_{length}": finite_or_null(
                f"try_divide({annual_return}, {annual_volatility})"
            ),
        }

    def _extremes(self, length: int) -> dict[str, str]:
        levels = {
            f"high_{length}": self.windows.max("adj_high", length),
            f"low_{length}": self.windows.min("adj_low", length),
        }
        return levels | {
            f"{name}_disparity": percent_of("adj_close", level)
            for name, level in levels.items()
        }

    def _liquidity(self) -> dict[str, str]:
        mean = self.windows.mean
        return {
            "volume_surge_1": percent_of("adj_volume", mean("adj_volume", 20)),
            "volume_surge_5": percent_of(mean("adj_volume", 5), mean("adj_volume", 20)),
            "turnover_1": percent_of("traded_value", "cap"),
            "turnover_5": percent_of(mean("traded_value", 5), mean("cap", 5)),
            "value_vs_prev": percent_of(
                "traded_value", self.windows.previous("traded_value")
            ),
            "value_vs_ma5": percent_of("traded_value", mean("traded_value", 5)),
        }

    def _stochastic(self) -> dict[str, str]:
        high = self.windows.max("adj_high", self.settings.stochastic_length)
        low = self.windows.min("adj_low", self.settings.stochastic_length)
        fast_k = percent_of(f"adj_close - {low}", f"{high} - {low}")
        fast_d = self.windows.mean(fast_k, self.settings.stochastic_smoothing)
        slow_d = self.windows.mean(fast_d, self.settings.stochastic_smoothing)
        return {"fast_k": fast_k, "fast_d": fast_d, "slow_k": fast_d, "slow_d": slow_d}

    def _bands(self) -> dict[str, str]:
        middle = self.windows.mean("adj_close", self.settings.band_length)
        stddev = self.windows.deviation(
            "adj_close", self.settings.band_length, sample=False
        )
        upper, lower = (
            f"({middle} {sign} {self.settings.band_deviations!r}D * {stddev})"
            for sign in "+-"
        )

        def band_crossover(band: str) -> str:
            comparison = compare_lines("adj_close", band)
            return crossover(comparison, self.windows.previous(comparison))

        breakout = band_breakout(
            band_crossover(upper),
            band_crossover(lower),
            (lower, middle, upper),
            self.settings.convention,
        )
        return {
            "bb_mid": middle,
            "bb_upper": upper,
            "bb_lower": lower,
            "bb_cross": breakout,
        }


def build_feature_rows(
    ranked_panel_df: DataFrame,
    settings: FeatureSettings,
    version_ts: datetime,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Build unrounded feature table rows with prefixed symbols, integer ranks and the UTC timestamp `version_ts`.

    Null markers such as `N/A` become null. Returns `version_ts` plus `columns`, or all table columns by default.
    """
    columns = ["version_ts", *(columns or settings.table_columns)]
    storage_exprs = {
        "version_ts": f"TIMESTAMP_NTZ '{version_ts.isoformat()}'",
        "symbol": to_stored_symbol("symbol"),
        "volume": "double(volume)",
        **{column: without_markers(column) for column in ("name", "section")},
        **{rank: f"int(floor({rank}))" for rank in RANKED_COLUMNS},
    }
    overrides = {name: expr for name, expr in storage_exprs.items() if name in columns}
    return Features(settings).select(ranked_panel_df, columns, **overrides)


def build_feature_history(
    market: Market,
    settings: FeatureSettings,
    version_ts: datetime,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Run `build_feature_rows` for all eligible stocks and trading days, with one shuffle by date and one by symbol."""
    return build_feature_rows(
        replace(market, prices=market.ranked_bars()).panel(),
        settings,
        version_ts,
        columns,
    )


def daily_features_full(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build the full feature table (145 columns by default) per stock and trading day, versioned by run date."""
    return build_feature_history(
        Market.read(spark, data_dir),
        settings,
        datetime.combine(settings.run_date, time()),
    )


def market_relative_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's excess return, and its traded value relative to its own market and both markets combined."""
    return _build_feature_report(
        spark,
        data_dir,
        DEFAULT_FEATURE_SETTINGS,
        ["market", "excess_ret", *MARKET_SHARES],
    )


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute rolling means and sums of price, volume, cap and traded value, and the close as a percentage of its mean."""
    return _build_feature_report(
        spark,
        data_dir,
        settings,
        settings.per_length(*PRICE_MA_TEMPLATES, *ACTIVITY_TEMPLATES),
    )


def rolling_return_risk(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute compounded and excess returns, volatility, annualized return and volatility, and the Sharpe ratio."""
    return _build_feature_report(
        spark,
        data_dir,
        settings,
        settings.per_length(*RETURN_TEMPLATES, *ANNUALIZED_RETURN_TEMPLATES),
    )


def rolling_high_low(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute rolling one-year highs and lows, and the close as a percentage of each."""
    return _build_feature_report(spark, data_dir, settings, settings.extremes)


def liquidity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume surge, turnover and traded value growth as percentages. For surge and growth, 100 is unchanged."""
    columns = [
        "volume_surge_1",
        "volume_surge_5",
        "turnover_1",
        "turnover_5",
        "value_vs_prev",
        "value_vs_ma5",
    ]
    return _build_feature_report(spark, data_dir, DEFAULT_FEATURE_SETTINGS, columns)


def macd_lines(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute the MACD line, signal line and histogram over each stock's full adjusted history."""
    return _build_feature_report(
        spark, data_dir, settings, ["macd", "macd_signal", "macd_hist"]
    )


def relative_strength(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) of the adjusted close."""
    return _build_feature_report(spark, data_dir, settings, ["rsi"])


def stochastic_oscillator(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute the fast and slow stochastic oscillator lines (%K and %D)."""
    return _build_feature_report(spark, data_dir, settings, STOCHASTIC_LINES)


def bollinger_breakout(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute Bollinger bands and a breakout signal for closes that cross outside sufficiently wide bands."""
    return _build_feature_report(
        spark, data_dir, settings, [*BOLLINGER_BANDS, "bb_cross"]
    )


def crossover_signals(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Flag golden (1) and death (-1) crosses for the configured line pairs, which may be any two features."""
    return _build_feature_report(spark, data_dir, settings, list(settings.crossovers))


def textbook_convention_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features whose in-house and standard formulas differ, using the standard convention."""
    settings = FeatureSettings(convention=Convention.STANDARD)
    return _build_feature_report(
        spark,
        data_dir,
        settings,
        [*settings.per_length(*ANNUALIZED_RETURN_TEMPLATES), "bb_cross", "days_listed"],
    )


def _build_feature_report(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings,
    columns: Sequence[str],
) -> DataFrame:
    return Features(settings).select(
        Market.read(spark, data_dir).panel(), [*BAR_KEY, *columns]
    )
