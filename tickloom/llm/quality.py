"""Score text quality by comparing compressed sizes under dictionaries trained on good and on bad text."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.text import quoted
from tickloom.llm.frames import raw_bytes
from tickloom.workspace import escaped, materialize_to_parquet

THRESHOLD = 0.7
SAMPLE_ROWS = 2000
SAMPLE_TEXT_BYTES = 1 << 14
DICTIONARY_BYTES = 1 << 19

_LEVEL = 3
# Compress in independent blocks, since a long text soon matches its own history instead of the dictionary.
_BLOCK_BYTES = 1024
# Smoothing term added to the denominators, so that a few bytes don't dominate the score of a very short text.
_DAMPING_BYTES = 200
# Savings beyond these fractions of the raw and compressed size are clear-cut, so they are scaled logarithmically.
_CLEAR_SAVINGS = np.array([0.03, 0.06])
_FOLDS = 4
_RIDGE = 1e-5
_MODEL_COLUMNS = "bad_dictionary binary, good_dictionary binary, weights array<double>"


@dataclass(frozen=True)
class QualityModel:
    """Two Zstandard dictionaries, and logistic regression weights that map the size difference to a probability."""

    bad_dictionary: bytes
    good_dictionary: bytes
    weights: list[float]

    @property
    def tells_apart(self) -> bool:
        """Whether the model was trained on both good and bad text."""
        return bool(self.bad_dictionary and self.good_dictionary)

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        return _sigmoid(
            _extract_features(texts, self.bad_dictionary, self.good_dictionary)
            @ self.weights
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        materialize_to_parquet(
            spark.createDataFrame(pa.Table.from_pylist([vars(self)]), _MODEL_COLUMNS),
            folder,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        return cls(
            **spark.read.schema(_MODEL_COLUMNS)
            .parquet(escaped(folder))
            .toArrow()
            .to_pylist()[0]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_text_bytes: int = SAMPLE_TEXT_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents labeled 1 (good) or 0 (bad) in `labels`, joined by id.

    Training uses a bounded sample of up to `sample_rows` ids per class, selected by hash. Their texts are deduplicated,
    and those longer than `sample_text_bytes` are skipped rather than truncated. The model is calibrated on out-of-fold
    features, with the classes reweighted to match the full label distribution.

    Null ids, empty texts, labels other than 0 and 1, and ids with conflicting labels are excluded. If either class has
    no texts left, the model always predicts the smoothed fraction of good labels, which is 0.5 if there are no labels.
    """
    key = F.col(quoted(id_column)).alias("id")
    label = F.col(quoted(label_column))
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(key)
        .agg(F.avg(label).alias("mark"))
        .filter("mark IN (0, 1)")
    )
    labeled_ids = valid_labels.join(docs.select(key).distinct(), "id").selectExpr(
        "id", "mark = 1 AS good"
    )
    bad_ids, good_ids = (
        labeled_ids.filter(condition).orderBy(F.xxhash64("id")).limit(sample_rows)
        for condition in ("!good", "good")
    )
    eligible_docs = docs.select(key, raw_bytes(text_column).alias("text")).filter(
        F.length("text").between(1, sample_text_bytes)
    )
    examples = (
        eligible_docs.join(F.broadcast(bad_ids.union(good_ids)), "id")
        .select("text", "good")
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64("text"), "good").limit(2 * sample_rows).toArrow()
    )
    num_labeled, num_good = labeled_ids.agg(F.count("*"), F.count_if("good")).first()
    good_prior = (num_good + 1) / (num_labeled + 2)
    return _fit(
        sample["text"].to_pylist(),
        sample["good"].to_numpy().astype(bool),
        good_prior,
        dictionary_bytes,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the full text is good, and `predicted`: 1 if `score >= threshold`, else 0.

    The score depends only on the text, so identical texts get identical scores. Duplicate rows are preserved, and null
    or empty texts score 0. No shuffle is required.
    """
    scored = docs.withColumn("score", _make_score_udf(model)(raw_bytes(text_column)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, without adding columns."""
    return docs.filter(_make_score_udf(model)(raw_bytes(text_column)) >= threshold)


def _make_score_udf(model: QualityModel):
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = model.probabilities(text.as_py() for text in texts)
        return pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, scores, 0.0))

    return score_texts


def _fit(
    texts: Sequence[bytes],
    is_good: np.ndarray,
    good_prior: float,
    dictionary_bytes: int,
) -> QualityModel:
    def train_dictionaries(train_mask: np.ndarray | bool) -> list[bytes]:
        return [
            _train_dictionary(
                compress(texts, train_mask & class_mask), dictionary_bytes
            )
            for class_mask in (~is_good, is_good)
        ]

    if is_good.all() or not is_good.any():
        return QualityModel(
            b"", b"", [float(np.log(good_prior / (1 - good_prior))), 0.0, 0.0, 0.0, 0.0]
        )
    folds = [np.arange(len(texts)) % _FOLDS == fold for fold in range(_FOLDS)]
    features = np.concatenate(
        [
            _extract_features(compress(texts, fold), *train_dictionaries(~fold))
            for fold in folds
        ]
    )
    weights = _fit_platt_scaling(
        features, np.concatenate([is_good[fold] for fold in folds]), good_prior
    )
    return QualityModel(*train_dictionaries(True), weights.tolist())


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionary(texts: Iterable[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, split_point=1.0, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:]


def _extract_features(texts: Iterable[bytes], *dictionaries: bytes) -> np.ndarray:
    """Return one feature row per text: an intercept, the smoothing term and the bytes saved by the good dictionary.

    The last two each appear twice, normalized by the raw size and by the compressed size.
    """
    options = {"level": _LEVEL, "write_content_size": False, "write_dict_id": False}
    zstd_dicts = map(zstandard.ZstdCompressionDict, dictionaries)
    compressors = [
        zstandard.ZstdCompressor(dict_data=dictionary, **options)
        for dictionary in zstd_dicts
    ]
    sizes = []
    for text in texts:
        blocks = _split_blocks(text)
        sizes.append(
            [
                len(text),
                *(
                    sum(map(len, map(compressor.compress, blocks)))
                    for compressor in compressors
                ),
            ]
        )
    raw_sizes, bad_dict_sizes, good_dict_sizes = np.array(sizes, float).reshape(-1, 3).T
    smoothed_sizes = (
        np.column_stack([raw_sizes, (bad_dict_sizes + good_dict_sizes) / 2])
        + _DAMPING_BYTES
    )
    savings = np.arcsinh(
        (bad_dict_sizes - good_dict_sizes)[:, None] / smoothed_sizes / _CLEAR_SAVINGS
    )
    return np.column_stack(
        [np.ones(len(raw_sizes)), _DAMPING_BYTES / smoothed_sizes, savings]
    )


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, good_prior: float
) -> np.ndarray:
    """Fit Platt scaling weights: logistic regression on smoothed labels, solved with Newton's method."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    sample_weights = np.where(
        is_good, good_prior / is_good.mean(), (1 - good_prior) / (1 - is_good.mean())
    )
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + _RIDGE * weights
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
