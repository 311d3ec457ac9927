"""Build training samples and a next-close model from raw index quotes, listings and bars."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.finance import parse_par_value
from tickloom.functions.text import literal, format_literals
from tickloom.operators.columns import to_agg_columns, to_select_exprs, with_formulas
from tickloom.operators.joins import join_copartitioned, broadcast_daily
from tickloom.operators.ordering import build_label_dictionary, with_label_codes
from tickloom.plans.market import (
    IS_COMMON_STOCK,
    NO_PAR,
    FULL_HISTORY_WINDOW,
    index_to_market_expr,
)
from tickloom.session import get_shuffle_partitions
from tickloom.sources.inputs import BAR_KEY, read_input
from tickloom.sources.samples import CELL, packed, unpack_windows, write_samples
from tickloom.workspace import (
    materialize,
    new_scratch_path,
    publishing,
    materialize_to_parquet,
)

# Maps each headline index name, as it appears in the raw quotes, to its main market.
QUOTED_INDICES = {"코스피": "KOSPI", "코스닥지수": "KOSDAQ"}
QUOTE_COLUMNS = {
    "mkt_close": "close",
    "mkt_ret": "ret",
    "mkt_volume": "volume",
    "mkt_value": "traded_value",
    "mkt_cap": "cap",
}
STOCK_COLUMNS = ("par", "close", "ret", "volume", "traded_value", "cap")
SAMPLE_FEATURES = ("market_code", *QUOTE_COLUMNS, *STOCK_COLUMNS)

# The next-close model's features are the log changes of these columns at these lags, in rows.
LEVEL_COLUMNS = (
    "close",
    "volume",
    "traded_value",
    "cap",
    "mkt_close",
    "mkt_volume",
    "mkt_value",
    "mkt_cap",
)
LOG_CHANGE_LAGS = (1, 2, 5, 10, 20, 59)
# Candidate ridge penalties. The best one is selected on a validation set from the end of the training period.
NEXT_CLOSE_PENALTIES = (0.001, 0.01, 0.1, 1.0)
VALIDATION_FRACTION = 0.2

_MARKET_DAY_KEY = ["trade_date", "market"]


@dataclass(frozen=True)
class Research:
    """The research inputs from `start` onward, with the last `test_sessions` dates held out as the test set."""

    index_quotes: DataFrame
    listings: DataFrame
    prices: DataFrame
    start: date = date(2015, 1, 1)
    test_sessions: int = 240

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Research":
        return cls(
            *(
                read_input(spark, data_dir, name)
                for name in ("index_quotes", "listings", "prices")
            )
        )

    def quotes(self) -> DataFrame:
        """Return one index quote per date and main market."""
        condition = f"index_name IN ({format_literals(QUOTED_INDICES)}) AND trade_date >= DATE '{self.start.isoformat()}'"
        market_expr = index_to_market_expr("index_name", QUOTED_INDICES)
        return self.index_quotes.filter(condition).selectExpr(
            "trade_date", f"{market_expr} AS market", *to_select_exprs(QUOTE_COLUMNS)
        )

    def panel(self) -> DataFrame:
        """Join quotes with split-adjusted stocks on date and market, keeping quotes that have no listed stocks."""
        quotes_df = self.quotes()
        unmatched_df = quotes_df.join(
            broadcast_daily(self._listed().select(*_MARKET_DAY_KEY).distinct()),
            _MARKET_DAY_KEY,
            "left_anti",
        )
        panel_df = (
            self._stocks()
            .join(broadcast_daily(quotes_df), _MARKET_DAY_KEY)
            .unionByName(unmatched_df, allowMissingColumns=True)
        )
        return panel_df.select(
            *_MARKET_DAY_KEY, "symbol", *QUOTE_COLUMNS, *STOCK_COLUMNS
        )

    def market_codes(self) -> DataFrame:
        """Build the label dictionary for the markets that have stocks."""
        agg_exprs = {"trade_date": "min(trade_date)", "par": "min(par)"}
        stocks_df = self._always_with_par(
            self._listed().groupBy("symbol", "market").agg(*to_agg_columns(agg_exprs))
        )
        return build_label_dictionary(
            materialize(stocks_df.select("market").distinct()), ["market"]
        )

    def samples(
        self, market_codes_df: DataFrame, window_length: int = 60, pack: bool = False
    ) -> DataFrame:
        """Pair each close (`label`) with the preceding `window_length` rows of `SAMPLE_FEATURES`, per symbol and split.

        `features` is an array of rows or, if `pack` is set, a `packed` matrix, which is far cheaper to store.
        """
        dates_df = self.quotes().selectExpr(
            "sort_array(collect_set(trade_date)) AS dates"
        )
        test_start = dates_df.selectExpr(
            f"get(dates, greatest(size(dates) - {self.test_sessions}, 0))"
        ).scalar()
        split_col = F.when(F.col("trade_date") >= test_start, "test").otherwise("train")
        quotes_df = with_label_codes(
            self.quotes(), market_codes_df, ["market"]
        ).withColumn("split", split_col)

        feature_exprs = ", ".join(f"double({name})" for name in SAMPLE_FEATURES)
        row_expr = f"struct(trade_date, close, array({feature_exprs}) AS features)"
        histories_df = (
            self._stocks()
            .join(broadcast_daily(quotes_df), _MARKET_DAY_KEY)
            .groupBy("symbol", "split")
            .agg(F.expr(f"sort_array(collect_list({row_expr})) AS rows"))
            .filter(f"size(rows) > {window_length}")
            .selectExpr(
                "symbol",
                "split",
                "rows.trade_date AS dates",
                "rows.close AS closes",
                "rows.features",
            )
        )
        window_expr = f"slice(features, start + 1, {window_length})"
        if pack:
            histories_df = histories_df.withColumn(
                "features", packed(F.flatten("features"), keep_nan=True)
            )
            row_bytes = len(SAMPLE_FEATURES) * CELL.itemsize
            window_expr = f"substring(features, start * {row_bytes} + 1, {window_length * row_bytes})"
        # Exploding histories into samples greatly increases their size, so repartition even a small input across all tasks.
        repartitioned_df = materialize(
            histories_df.repartition(
                get_shuffle_partitions(histories_df.sparkSession), "symbol", "split"
            )
        )
        exploded_df = repartitioned_df.selectExpr(
            "*", f"explode(sequence(0, size(dates) - {window_length + 1})) AS start"
        )
        return exploded_df.selectExpr(
            "symbol",
            f"dates[start + {window_length}] AS label_date",
            "split",
            "dates[start] AS start_date",
            f"{window_expr} AS features",
            f"closes[start + {window_length}] AS label",
        )

    def _listed(self) -> DataFrame:
        """Return common stock listings on dates with quotes. `par` is 0 for no-par symbols, else positive or null."""
        quotes_df = self.quotes()
        is_listed = (
            F.col("listing_date") <= quotes_df.selectExpr("max(trade_date)").scalar()
        )
        common_stocks_df = self.listings.filter(
            F.expr(IS_COMMON_STOCK) & is_listed
        ).select(*_MARKET_DAY_KEY, "symbol", "par")
        par_expr = f"if(symbol IS NOT NULL AND par = {literal(NO_PAR)}, 0, {parse_par_value('par')})"
        return with_formulas(
            common_stocks_df.join(
                broadcast_daily(quotes_df.select(*_MARKET_DAY_KEY)),
                _MARKET_DAY_KEY,
                "left_semi",
            ),
            {"par": par_expr},
        )

    @staticmethod
    def _always_with_par(df: DataFrame) -> DataFrame:
        """Keep the symbols whose `par` is never 0. Uses a window instead of a join to avoid a second scan."""
        with_min_par_df = df.selectExpr(
            "*", f"min(par) OVER ({FULL_HISTORY_WINDOW}) AS lowest_par"
        )
        return with_min_par_df.filter("lowest_par IS DISTINCT FROM 0").drop(
            "lowest_par"
        )

    def _stocks(self) -> DataFrame:
        bars_df = self.prices.select(
            *BAR_KEY, *(name for name in STOCK_COLUMNS if name != "par")
        )
        joined_df = join_copartitioned(self._listed(), bars_df, "symbol", "trade_date")
        with_latest_par_df = joined_df.selectExpr(
            "*", f"last(par, true) OVER ({FULL_HISTORY_WINDOW}) AS latest_par"
        )
        with_factor_df = self._always_with_par(with_latest_par_df).selectExpr(
            "*", "try_divide(latest_par, par) AS factor"
        )
        return with_formulas(
            with_factor_df,
            {"close": "close * factor", "volume": "try_divide(volume, factor)"},
        )


def build_model_inputs(samples_df: DataFrame) -> DataFrame:
    """Convert samples with a positive label and last close to log changes, which are comparable across symbols."""

    def feature_expr(name: str, lag: int = 0) -> str:
        return f"try_element_at(features, {-1 - lag})[{SAMPLE_FEATURES.index(name)}]"

    def log_change_expr(current: str, previous: str) -> str:
        return f"coalesce(ln({current}) - ln({previous}), 0)"

    log_changes = [
        log_change_expr(feature_expr(name), feature_expr(name, lag))
        for name in LEVEL_COLUMNS
        for lag in LOG_CHANGE_LAGS
    ]
    return samples_df.filter(f"label > 0 AND {feature_expr('close')} > 0").selectExpr(
        "symbol",
        "label_date",
        "split",
        f"{feature_expr('close')} AS last_close",
        "label AS actual",
        f"array({', '.join(log_changes)}) AS moves",
        f"{log_change_expr('label', feature_expr('close'))} AS next_move",
    )


def compute_validation_errors(
    train_df: DataFrame, penalties: Sequence[float]
) -> dict[float, float]:
    """Return each penalty's mean relative error on a validation set held out from the end of the training period.

    Each model is fitted on the earlier `build_model_inputs` rows. With only one date, nothing can be held out and
    all errors are 0.
    """
    dates = sorted(
        row.label_date for row in train_df.select("label_date").distinct().collect()
    )
    if len(dates) < 2:
        return dict.fromkeys(penalties, 0.0)
    is_before_cutoff = (
        F.col("label_date") < dates[-ceil(VALIDATION_FRACTION * len(dates))]
    )
    validation_df = train_df.filter(~is_before_cutoff)
    for i, penalty in enumerate(penalties):
        validation_df = (
            _build_ridge_estimator(penalty)
            .fit(train_df.filter(is_before_cutoff))
            .setPredictionCol(f"move_{i}")
            .transform(validation_df)
        )
    error_exprs = (
        f"avg(abs(last_close * exp(move_{i}) / actual - 1))"
        for i in range(len(penalties))
    )
    return dict(zip(penalties, validation_df.selectExpr(*error_exprs).first()))


def _build_ridge_estimator(penalty: float) -> LinearRegression:
    return LinearRegression(
        featuresCol="moves", labelCol="next_move", regParam=penalty, solver="normal"
    )


def research_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index quotes joined with split-adjusted bars, excluding stocks that ever had no par value."""
    return Research.read(spark, data_dir).panel()


def research_training_set(
    spark: SparkSession,
    data_dir: str,
    window_length: int = 60,
    output_dir: str | None = None,
) -> DataFrame:
    """Write next-close samples to `<output_dir>/samples`, partitioned by split, with their market codes alongside.

    The files store `features` packed. The returned samples are read back from them and unpacked into arrays of rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "training-set")
    research = Research.read(spark, data_dir)
    market_codes_df = materialize_to_parquet(
        research.market_codes(), f"{output_dir}/market_codes"
    )
    samples_df = write_samples(
        research.samples(market_codes_df, window_length, pack=True),
        f"{output_dir}/samples",
        ("train", "test"),
    )
    return unpack_windows(samples_df, "features", window_length)


def next_close_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = NEXT_CLOSE_PENALTIES,
) -> DataFrame:
    """Fit one ridge model of the next log return on all training samples, save it, and predict the test set closes.

    The penalty is selected within the training period to avoid test set leakage. Ties go to the larger penalty.
    """
    output_dir = output_dir or new_scratch_path(spark, "next-close-model")
    research = Research.read(spark, data_dir)
    inputs_df = materialize(
        build_model_inputs(research.samples(research.market_codes()))
    )
    inputs_df = inputs_df.withColumn("moves", array_to_vector(F.col("moves")))
    train_df = inputs_df.filter("split = 'train'")
    test_df = inputs_df.filter("split = 'test'")
    output_columns = ["symbol", "label_date", "last_close", "actual"]
    if train_df.isEmpty():
        return train_df.selectExpr(*output_columns, "last_close AS pred")
    errors = compute_validation_errors(train_df, sorted(penalties, reverse=True))
    model = _build_ridge_estimator(min(errors, key=errors.get)).fit(train_df)
    with publishing(spark, output_dir) as staging_dir:
        model.save(staging_dir)
    return model.transform(test_df).selectExpr(
        *output_columns, "last_close * exp(prediction) AS pred"
    )
