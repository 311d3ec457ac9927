"""Corpus pipeline: quality filtering, near-deduplication, substring deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared directory and
read back, so no stage is recomputed after executor loss. All stages but the last preserve the input schema, including
any extra columns. Texts are never truncated, and an empty input produces an empty output.

Usage: `python corpus_pipeline.py --data <folder> --output <folder>`.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.text import quoted
from tickloom.llm import bpe, decontamination, quality, simhash, substrings
from tickloom.llm.inputs import (
    BPE_FILE,
    fingerprint_tables,
    read_documents,
    read_table,
    resolve_tokenizer_path,
    use_small_batches,
)
from tickloom.llm.reports import read_training_labels
from tickloom.session import build_session
from tickloom.workspace import (
    escaped,
    is_published,
    materialize,
    materialize_to_parquet,
)

INPUTS = ("documents", "labels", "benchmark")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Decorate a stage with `use_small_batches` to bound its memory usage, even when it is called standalone."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the document labels and drop documents that score below 0.7.

    The score depends only on the text: null and empty texts are dropped, and duplicate rows are kept or dropped
    together. If the labels don't cover both classes, no classifier is trained and all documents are kept.
    """
    model = quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model) if model.tells_apart else docs


@_with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster SimHash fingerprints within Hamming distance 2 and keep each cluster's smallest id (nulls last).

    Null texts and texts with no words form one cluster. Duplicate rows are reduced to one, and ties on id are broken
    by text hash.
    """
    return simhash.drop_near_duplicates(docs)


@_with_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words and update `n_chars` for the modified texts.

    Documents with all words removed are dropped. The rest keep their whitespace, and null texts and texts with no words
    are unchanged. Null ids sort last. Duplicate rows count as one document, so they are not matched against each other.
    """
    other_columns = F.struct(
        *(docs[quoted(name)] for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = substrings.remove_repeats(
        docs.select("doc_id", "text", other_columns)
    ).filter("n_removed < greatest(n_words, 1)")
    columns = {name: deduped_df.others[name] for name in docs.columns} | {
        "text": deduped_df.text
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            deduped_df.n_removed > 0, F.length("text")
        ).otherwise(columns["n_chars"])
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


@_with_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 10 consecutive words of a benchmark item, or a shorter item in full.

    Each row is checked on its own text, regardless of id. Null texts and texts with no words are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@_with_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with `n_tokens` and byte-level BPE `token_ids`, overwriting any columns with those names.

    Every row is encoded independently, including duplicates. Null and empty texts produce no tokens.
    """
    return bpe.encode(docs, bpe.ByteLevelBpe(resolve_tokenizer_path(BPE_FILE)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels` and `benchmark`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def materialize_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Like `run`, but write each stage's result to `<output>/inputs-<digest>/<stage>` and return the paths by stage.

    Completed stages are skipped, so an interrupted job resumes where it stopped. The digest is a fingerprint of the
    input files: if any of them changes, all stages are recomputed. Use a different `output` after modifying a stage.
    """
    results_dir = f"{output}/inputs-{fingerprint_tables(spark, sf_dir, INPUTS)}"
    stage_dirs = {name: f"{results_dir}/{name}" for name, _ in STAGES}
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not is_published(spark, stage_dirs[name]):
            materialize_to_parquet(stage(spark, docs, sf_dir), stage_dirs[name])
        docs = spark.read.parquet(escaped(stage_dirs[name]))
    return stage_dirs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate and encode a text corpus on Spark."
    )
    parser.add_argument(
        "--data", required=True, help=f"folder of the tables {', '.join(INPUTS)}"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; finished ones are reused",
    )
    parser.add_argument("--master", help="Spark master, if spark-submit names none")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, stage_dir in materialize_stages(spark, args.data, args.output).items():
        print(
            f"{name}: {spark.read.parquet(escaped(stage_dir)).count():,} documents in {stage_dir}"
        )


if __name__ == "__main__":
    main()
