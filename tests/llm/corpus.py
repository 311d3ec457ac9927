"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tickloom.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' intermediate and output columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "_doc",
        "findings",
        "c0",
        "owner",
        "start",
        "size",
        "position",
        "place",
        "_id",
        "root",
        "fingerprint",
    ),
    *(
        "N_WORDS",
        "n_tokens",
        "token_ids",
        "score",
        "license",
        "shard",
        "slot",
        "a.b",
        "two words",
    ),
)


def random_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"changed{seed}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "one  TWO"),
    (6, "Größe naïve ÉCOLE 東京 👩‍👩‍👧 \x00 \x1c it's <|endoftext|>  \n\n 12,5%"),
    (7, random_text(60, 7)),
    (7, random_text(60, 7)),
    (8, random_text(60, 7)),
    (9, random_text(40, 9)),
    (9, random_text(40, 10)),
    (None, random_text(40, 9)),
    (None, random_text(30, 11)),
    (None, None),
    (-5, "again " * 100),
    (2**62, "x" * 5000),
    (12, random_text(60_000, 12)),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_df(spark, rows, schema).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(input_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_rows(
    df: DataFrame, *columns: str, passes_through: bool = False
) -> list[tuple]:
    """Collect the given columns (all by default) as a list of tuples.

    With `passes_through`, also assert that each conflicting column appears exactly once and is unchanged unless it is
    listed in `columns`.
    """
    table = df.toArrow()
    if passes_through:
        name_counts = Counter(name.lower() for name in table.column_names)
        assert all(name_counts[name.lower()] == 1 for name in CONFLICTING_COLUMNS)
        assert all(
            set(table[name].to_pylist()) == {"mine"}
            for name in CONFLICTING_COLUMNS
            if name.lower() not in columns
        )
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(map(repr, rows))
