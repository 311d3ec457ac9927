"""Detect license notices and license texts in documents, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.text import literal
from tickloom.llm.frames import document_key, text_or_empty, join_doc_results
from tickloom.llm.license_templates import TEMPLATES
from tickloom.workspace import materialize

MIN_DICE = 0.8
# If the templates total more characters than this, use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_CHARACTERS = 4_000_000

_SENTENCE_END = r"[.!?] |\n"
# Any line without letters or digits ends a paragraph, so paragraphs are also detected inside code comments.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_WORD = r"[\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `licenses` (all matches with their `dice` scores, best first) and the top match's `license` and `dice`.

    Each sentence, each paragraph and the full text are compared with the `(license, text)` templates as sets of word
    bigrams, ignoring case and punctuation. A passage matches the license of its most similar template if their Dice
    coefficient is at least `min_dice`. Ties are broken by license name.

    If nothing matches, as with null or empty text, `licenses` is empty and the other two columns are null. Each row is
    evaluated on its own text, even if its id is null or duplicated. Templates with fewer than two words never match.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "There must be a template, and the least Dice coefficient must be above 0 and up to 1."
        )
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates, min_dice)
    min_size, max_size = template_bigrams.agg(F.min("fewest"), F.max("most")).first()
    can_broadcast = sum(len(text) for _, text in templates) <= MAX_BROADCAST_CHARACTERS
    key = document_key(id_column, text_column)
    passages = _with_bigrams(
        _split_passages(
            docs.select(key.alias("doc"), text_or_empty(text_column).alias("text"))
        )
    )
    candidate_bigrams = F.when(
        F.col("size").between(min_size, max_size), F.col("bigrams")
    )
    matches = (
        passages.select(
            "doc", "passage", "size", F.explode(candidate_bigrams).alias("bigram")
        )
        .join(
            template_bigrams.hint("broadcast" if can_broadcast else "merge"), "bigram"
        )
        .filter("size BETWEEN fewest AND most")
        .groupBy("doc", "passage", "size", "template", "license", "template_size")
        .agg(F.expr("2 * count(DISTINCT bigram) / (size + template_size) AS dice"))
        .filter(F.col("dice") >= min_dice)
    )
    sort_key = F.struct((-F.col("dice")).alias("order"), "license", "dice")
    best_per_passage = (
        matches.groupBy("doc", "passage")
        .agg(F.min(sort_key).alias("best"))
        .select("doc", "best.*")
    )
    per_license = best_per_passage.groupBy("doc", "license").agg(
        F.max("dice").alias("dice")
    )
    ranked = F.transform(
        F.sort_array(F.collect_list(sort_key)), lambda match: match.dropFields("order")
    )
    joined, result_column = join_doc_results(
        docs, key, materialize(per_license.groupBy("doc").agg(ranked.alias("licenses")))
    )
    licenses = F.col(result_column)["licenses"]
    top_match = {name: licenses[0][name] for name in ("license", "dice")}
    return joined.withColumns(
        top_match | {"licenses": F.coalesce(licenses, F.array())}
    ).drop(result_column)


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Return one row per template and bigram.

    `fewest` and `most` are length filter bounds: a passage with a bigram count outside them cannot reach `min_dice`.
    """
    values_sql = ", ".join(
        f"({i}, {literal(name)}, {literal(text)})"
        for i, (name, text) in enumerate(templates)
    )
    templates_df = spark.sql(
        f"VALUES {values_sql} AS templates(template, license, text)"
    )
    return _with_bigrams(
        templates_df.withColumn("text", _normalize_text(F.col("text")))
    ).selectExpr(
        "template",
        "license",
        "size AS template_size",
        f"floor(size * {min_dice / (2 - min_dice)}D) AS fewest",
        f"ceil(size * {(2 - min_dice) / min_dice}D) AS most",
        "explode(bigrams) AS bigram",
    )


def _normalize_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _split_passages(texts: DataFrame) -> DataFrame:
    """Explode each normalized text into numbered `(doc, passage, text)` rows: sentences, paragraphs and full text."""
    normalized = texts.withColumn("text", _normalize_text(F.col("text")))
    with_paragraphs = normalized.withColumn(
        "paragraphs", F.split("text", _PARAGRAPH_END)
    )
    full_text = F.when(F.size("paragraphs") > 1, F.array("text")).otherwise(F.array())
    passages = F.concat(F.split("text", _SENTENCE_END), "paragraphs", full_text)
    return with_paragraphs.select(
        "doc", F.posexplode(passages).alias("passage", "text")
    )


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Replace `text` with `bigrams` (the hashes of its distinct word bigrams) and `size` (their count)."""
    tokenized = texts.withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), 0))
    bigram_expr = "zip_with(words, slice(words, 2, size(words)), (word, next) -> xxhash64(word, next))"
    hashed = tokenized.withColumn(
        "bigrams",
        F.expr(
            f"array_distinct(slice({bigram_expr}, 1, greatest(size(words) - 1, 0)))"
        ),
    )
    # Keep `size` non-nullable, or Spark would infer a not-null filter that splits every text a second time.
    return hashed.withColumn("size", F.coalesce(F.size("bigrams"), F.lit(0))).drop(
        "text", "words"
    )
