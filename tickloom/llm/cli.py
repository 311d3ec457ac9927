"""Command-line interface for corpus reports: `python -m tickloom.llm <report> --data <folder> [--output <folder>]`."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm import reports
from tickloom.session import build_session
from tickloom.workspace import materialize_to_parquet

REPORTS = {
    report.__name__: report
    for report in (
        reports.compression_quality,
        reports.license_scan,
        reports.simhash_near_dedup,
        reports.substring_dedup,
        reports.benchmark_decontamination,
        reports.unigram_token_counts,
        reports.byte_bpe_round_trip,
        reports.packed_token_rows,
        reports.hash_tree_sharding,
        reports.exact_top_k,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="report", metavar="report")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(report).splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="folder of the inputs")
        subparser.add_argument("--output", help="folder to write the result to")
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit names none"
        )
    options = parser.parse_args(argv)
    result_df = REPORTS[options.report](build_session(options.master), options.data)
    (
        materialize_to_parquet(result_df, options.output)
        if options.output
        else result_df
    ).show(truncate=40)
