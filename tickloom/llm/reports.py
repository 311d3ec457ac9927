"""Reports that run each corpus operator on a full table with production settings.

Long outputs are reported as digests, so that two runs or two copies of a corpus can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    decontamination,
    licenses,
    packing,
    quality,
    search,
    sharding,
    simhash,
    substrings,
    unigram,
)
from tickloom.llm.frames import raw_bytes
from tickloom.llm.inputs import (
    BPE_FILE,
    PIECES_FILE,
    read_documents,
    read_table,
    resolve_tokenizer_path,
    use_small_batches,
)
from tickloom.workspace import new_scratch_path

END_OF_TEXT = "<|endoftext|>"


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its cluster's smallest id (Hamming distance <= 2)."""
    clusters = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation, using a SentencePiece vocabulary."""
    vocabulary = unigram.UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    )
    return unigram.count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return the token count and digests of the ids and bytes."""
    tokenizer = bpe.ByteLevelBpe(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = bpe.encode(
        _read_texts(spark, data_dir), tokenizer, ["n_tokens", "packed_ids", "decoded"]
    )
    digests = [
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr("doc_id", "n_tokens", *digests)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word passages; return each document's word counts and a digest of the remaining text."""
    use_small_batches(spark)
    deduplicated = substrings.remove_repeats(
        _read_texts(spark, data_dir), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(raw_bytes("text"), 256).alias("kept_sha256"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the labels of a 25% holdout set."""
    docs = _read_texts(spark, data_dir)
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def packed_token_rows(
    spark: SparkSession,
    data_dir: str,
    length: int = 2048,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode documents with byte-level BPE, append an EOS token to each, and write packed sequences to `output`."""
    tokenizer = bpe.ByteLevelBpe(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    eos_id = tokenizer.special_ids[END_OF_TEXT]
    config = packing.PackingConfig(
        length, len(tokenizer.token_bytes), end_id=eos_id, pad_id=eos_id
    )
    sequences = packing.pack_texts(_read_texts(spark, data_dir), tokenizer, config)
    return packing.write_packed(
        sequences, config, output or new_scratch_path(spark, "packed")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes, with their similarity to the reference text."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).drop("text")


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top-k neighbors by inner product of each embedding whose id is divisible by `query_every`."""
    vectors = search.quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return search.search(
        search.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def hash_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 8 shards in two regions, and its shard with a ninth in a new region."""
    return sharding.assign_shards(
        _read_texts(spark, data_dir), sharding.build_uniform_tree(8)
    ).select(
        "doc_id",
        (F.length(raw_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(raw_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_placement(F.col("doc_id"), sharding.build_uniform_tree(9))[
            "shard"
        ].alias("grown_shard"),
        "region",
        "rack",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 25% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def _is_holdout() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
