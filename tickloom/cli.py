"""Command-line interface: `python -m tickloom <job> ...`, or the same arguments after `spark-submit tickloom/__main__.py`."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans, streaming
from tickloom.functions.finance import Convention
from tickloom.operators.splits import FixedSplit, RatioSplit
from tickloom.plans import (
    compaction,
    csv_files,
    experiments,
    future,
    refresh,
    series,
    strategy,
)
from tickloom.plans.features import FeatureSettings
from tickloom.plans.market import INPUT_TABLES, Market
from tickloom.session import build_session
from tickloom.sources.csv_series import CsvSeries
from tickloom.sources.inputs import read_input
from tickloom.sources.jdbc import Database
from tickloom.sources.runs import RunStore
from tickloom.sources.tables import DEFAULT_GRAIN, PERIOD_FORMATS, open_table
from tickloom.workspace import escaped, materialize_to_parquet

SPLIT_RULES = {"ratio": RatioSplit(), "fixed": FixedSplit()}
PERSISTENT_CATALOG = {"spark.sql.catalogImplementation": "hive"}
# Read credentials from the environment, since command-line arguments are visible to other users.
CREDENTIAL_VARIABLES = {
    "user": "TICKLOOM_JDBC_USER",
    "password": "TICKLOOM_JDBC_PASSWORD",
}


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public jobs and reports that require only `spark` and `data_dir`, keyed by name."""
    reports = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    reports[name] = function
    return reports


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.job is None:
        for name, function in get_reports().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result_df = options.job(build_session(options.master, options.settings), options)
    if result_df is not None:
        result_df.show(truncate=40)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = FeatureSettings(convention=options.convention, run_date=options.run_date)
    table = refresh.create_feature_table(spark, options.table, settings, options.grain)
    run_timestamp = datetime.now(UTC).replace(tzinfo=None)
    refresh.refresh_features(
        _load_market(spark, options), table, run_timestamp, options.full, settings
    )


def _load_market(spark: SparkSession, options: argparse.Namespace) -> Market:
    if not options.data.startswith("jdbc:"):
        return Market.read(spark, options.data)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    listings_table, prices_table, index_source = options.source_tables
    if options.index_data:
        index_source = read_input(spark, options.index_data, "market_index")
    return Market.read_database(
        spark,
        Database(options.data, credentials),
        listings_table,
        prices_table,
        index_source,
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return compaction.compact_table(open_table(spark, options.table))


def _strategy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    sma_strategy = strategy.Strategy(
        options.fast, options.slow, options.stake, options.cash
    )
    return strategy.sma_strategy_report(
        spark, options.data, sma_strategy, options.output
    )


def _dataset(spark: SparkSession, options: argparse.Namespace) -> None:
    time_series = series.Series.of_task(
        spark, options.data, _build_task(options), SPLIT_RULES[options.split]
    )
    series.write_dataset(
        time_series,
        _build_task(options),
        options.output,
        options.units,
        not options.integer_time,
    )


def _experiment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    task = _build_task(options)
    split_rule = SPLIT_RULES[options.split]
    return experiments.forecast_experiment(
        spark, options.data, task, split_rule, options.output, options.original_units
    )


def _experiment_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    channels = list(dict.fromkeys([*options.channels, options.target]))
    task = series.Task(
        options.mode, options.seq_len, options.pred_len, 0, options.target, channels
    )
    experiment_args = (
        spark.read.parquet(escaped(options.data)),
        options.key,
        options.time,
        task,
        options.freq,
    )
    run_store = RunStore(spark, options.output)
    split_rule = SPLIT_RULES[options.split]
    return experiments.run_table_experiment(
        *experiment_args, run_store, split_rule, options.original_units
    )


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return future.experiment_future(
        spark, options.data, _build_task(options), options.output
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return csv_files.ingest_files(spark, options.data, options.output, options.target)


def _experiment_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return csv_files.forecast_files(*_build_csv_job_args(spark, options))


def _forecast_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return csv_files.forecast_files_future(*_build_csv_job_args(spark, options))


def _build_csv_job_args(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[CsvSeries, RunStore, csv_files.FileTask]:
    task_args = (
        options.mode,
        options.seq_len,
        options.pred_len,
        options.channels,
        options.freq,
    )
    use_time_features = options.time_features or options.integer_time
    task = csv_files.FileTask(
        *task_args,
        use_time_features,
        SPLIT_RULES[options.split],
        not options.integer_time,
    )
    csv_series = csv_files.validate_files(
        spark, options.data, options.output, options.target
    )
    return csv_series, RunStore(spark, f"{options.output}/runs"), task


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = get_reports()[options.name](spark, options.data)
    return (
        materialize_to_parquet(result_df, options.output)
        if options.output
        else result_df
    )


def _build_task(options: argparse.Namespace) -> series.Task:
    window_lengths = (
        options.seq_len,
        options.pred_len,
        min(options.label_len, options.seq_len),
    )
    return series.Task(
        options.mode, *window_lengths, options.target, options.channels, options.freq
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Stock features and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    subparsers.add_parser("list", help="list the reports").set_defaults(job=None)
    default_task = series.Task()

    def add_command(
        name: str, job: Callable, help_text: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--data", required=True, help="folder of the inputs")
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit names none"
        )
        if needs_output:
            subparser.add_argument(
                "--output", required=True, help="folder for the results"
            )
        subparser.set_defaults(job=job, settings={})
        return subparser

    def add_shape_args(
        options: argparse.ArgumentParser, defaults, default_target: str
    ) -> argparse.ArgumentParser:
        options.add_argument(
            "--mode", type=series.Mode, choices=list(series.Mode), default=defaults.mode
        )
        options.add_argument(
            "--channels", nargs="+", default=defaults.channels, help="columns to use"
        )
        options.add_argument("--target", default=default_target)
        options.add_argument(
            "--seq-len", type=int, default=defaults.seq_len, help="input rows"
        )
        options.add_argument(
            "--pred-len", type=int, default=defaults.pred_len, help="rows to predict"
        )
        return options

    def add_task_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--label-len",
            type=int,
            default=default_task.label_len,
            help="input rows that start the decoder",
        )
        options.add_argument(
            "--freq",
            nargs="+",
            default=(),
            help="further frequencies in the catalog, such as 30min",
        )
        return add_shape_args(options, default_task, default_task.target)

    def add_csv_task_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--freq", default="h", help="the files' period, such as h or 30min"
        )
        options.add_argument(
            "--time-features",
            action="store_true",
            help="let the models see the calendar",
        )
        options.add_argument(
            "--integer-time",
            action="store_true",
            help="the same, with integer calendar fields",
        )
        return add_shape_args(options, csv_files.FileTask(), csv_files.CSV_TARGET)

    daily = add_command(
        "daily",
        _daily,
        "update the feature table; --data may be a JDBC address",
        needs_output=False,
    )
    daily.add_argument(
        "--source-tables",
        nargs=3,
        default=INPUT_TABLES,
        metavar=INPUT_TABLES,
        help="their names in the database",
    )
    daily.add_argument(
        "--index-data", help="folder that holds market_index, if the database does not"
    )
    daily.add_argument(
        "--grain",
        choices=PERIOD_FORMATS,
        default=DEFAULT_GRAIN,
        help="periods of a new table",
    )
    daily.add_argument("--table", default="stocks.daily_features")
    daily.add_argument("--full", action="store_true", help="recompute all history")
    daily.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="day to count listing ages to",
    )
    daily.add_argument(
        "--convention",
        type=Convention,
        choices=list(Convention),
        default=Convention.HOUSE,
    )
    daily.set_defaults(settings=PERSISTENT_CATALOG)

    compact = subparsers.add_parser(
        "compact", help="keep only the current rows of a versioned table"
    )
    compact.add_argument("--table", required=True)
    compact.add_argument("--master", help="Spark master, if spark-submit names none")
    compact.set_defaults(job=_compact, settings=PERSISTENT_CATALOG)

    backtest = add_command(
        "strategy", _strategy, "evaluate the moving-average strategy on every stock"
    )
    for name, default in vars(strategy.Strategy()).items():
        backtest.add_argument(f"--{name}", type=type(default), default=default)

    dataset = add_task_args(
        add_command("dataset", _dataset, "write train, validation and test samples")
    )
    dataset.add_argument(
        "--units",
        type=series.Units,
        choices=list(series.Units),
        default=series.Units.SCALED,
    )
    dataset.add_argument(
        "--integer-time", action="store_true", help="use integer calendar fields"
    )

    experiment = add_task_args(
        add_command("experiment", _experiment, "fit, choose and score a forecaster")
    )
    experiment_table = add_command(
        "experiment-table",
        _experiment_table,
        "the same on any Parquet table, given as --data",
    )
    add_shape_args(experiment_table, default_task, default_task.target).set_defaults(
        channels=()
    )
    experiment_table.add_argument(
        "--key", required=True, help="column that tells the series apart"
    )
    experiment_table.add_argument(
        "--time", required=True, help="date or timestamp column"
    )
    experiment_table.add_argument(
        "--freq", required=True, help="the series' period, such as b or 30min"
    )
    for subparser in (experiment, experiment_table):
        subparser.add_argument(
            "--original-units",
            action="store_true",
            help="don't scale predictions and errors",
        )
    add_task_args(
        add_command(
            "forecast",
            _forecast,
            "predict past each series' end with an experiment's model",
        )
    )

    add_command("load-csv", _load_csv, "load a folder of CSV series").add_argument(
        "--target", default=csv_files.CSV_TARGET
    )
    experiment_csv = add_csv_task_args(
        add_command(
            "experiment-csv", _experiment_csv, "fit and score forecasters of CSV series"
        )
    )
    forecast_csv = add_csv_task_args(
        add_command(
            "forecast-csv", _forecast_csv, "predict past the end of each CSV series"
        )
    )
    for subparser in (
        dataset,
        experiment,
        experiment_table,
        experiment_csv,
        forecast_csv,
    ):
        subparser.add_argument("--split", choices=SPLIT_RULES, default="ratio")

    report = add_command(
        "report",
        _report,
        "run any report with its default settings",
        needs_output=False,
    )
    report.add_argument(
        "name",
        choices=get_reports(),
        metavar="name",
        help="as shown by 'tickloom list'",
    )
    report.add_argument(
        "--output",
        help="folder to write the result to, instead of showing its first rows",
    )
    return parser
