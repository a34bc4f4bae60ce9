"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Features are n-gram counts, each multiplied by the n-gram's log-likelihood ratio between toxic and clean texts
(Wang and Manning, "Baselines and Bigrams", 2012). Counts are capped at three and are not normalized by length,
so a few insults remain detectable in a long text and common n-grams do not dominate. Feature hashing bounds
the model size regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marmita.llm.arrays import changes, runs, split_text_batches
from marmita.llm.corpus import repartition_if_small, text_bytes
from marmita.llm.hashing import extended, mix_hash
from marmita.workspace import IntermediateTables

MAX_EXAMPLES = 200_000
MAX_FEATURES = 16_384
THRESHOLD = 0.5

_NGRAM_LENGTHS = range(3, 7)
_FEATURE_BITS = 22
_SATURATION = 3
# G-test critical value at p = 1e-5, chosen because a few hundred texts already contain about 100,000 n-grams.
_SIGNIFICANCE_THRESHOLD = 19.51
_MIN_FEATURES = 100
_L2_PENALTY = 3.0
_ITERATIONS = 50
_EXAMPLES_PER_TASK = 8_000
_BLOCK_BYTES = 4 << 20
_CHARACTERS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted n-gram hashes, their log-odds weights per occurrence, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a toxicity ``score`` in [0, 1] and a 0/1 ``predicted`` label for each document.

        The full text is the only input. Null or empty text scores the same as text with no model features.
        """
        texts = repartition_if_small(documents.select("doc_id", "text"))
        scored = texts.select("doc_id", self._probability().alias("score"))
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
        return documents.where(self._probability() < threshold)

    def _probability(self) -> Column:
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(self.features)
            for texts in batches:
                feature_counts = (
                    _extract_feature_counts(text.as_py(), feature_index)
                    for text in texts
                )
                log_odds = np.array(
                    [
                        (self.weights[idx] * counts).sum()
                        for idx, counts in feature_counts
                    ]
                )
                yield pa.array(
                    np.exp(-np.logaddexp(0, -log_odds - self.intercept)), pa.float64()
                )

        return arrow_udf(predict_probabilities, "double")(text_bytes())


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on ``documents`` joined to ``labels`` on ``doc_id``, with the 0/1 ``toxic`` column as the target.

    At most ``max_examples`` labels are sampled by ID hash. Up to ``max_features`` n-grams that differ
    significantly between classes are selected, falling back to the top 100 if too few are significant.
    Null labels and IDs are ignored, and conflicting labels resolve to 1. With fewer than two classes, the
    model always predicts the smoothed toxic rate, which is below the threshold when there are no labels.
    """
    with IntermediateTables(documents.sparkSession, "toxicity") as staging:
        examples = _select_training_examples(documents, labels, max_examples, staging)
        n_total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
        features, ratios = np.empty(0, np.int32), np.empty(0)
        if 0 < n_toxic < n_total:
            features, ratios = _log_count_ratios(examples, max_features, staging)
        if not len(features):
            return ToxicityModel(
                features, ratios, math.log((n_toxic + 0.5) / (n_total - n_toxic + 1))
            )
        regression = LogisticRegression(
            regParam=_L2_PENALTY / n_total, standardization=False, maxIter=_ITERATIONS
        )
        model = regression.fit(
            staging.store(_vectorize_examples(examples, features, ratios))
        )
    return ToxicityModel(
        features, model.coefficients.toArray() * ratios, model.intercept
    )


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int, staging: IntermediateTables
) -> DataFrame:
    """Sample up to ``limit`` labels before the broadcast join so that only the sampled texts are shuffled."""
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    deduplicated_labels = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    sampled = staging.store(
        deduplicated_labels.orderBy(xxhash64("doc_id")).limit(limit)
    )
    n_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        sampled.count() // _EXAMPLES_PER_TASK,
    )
    examples = documents.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return staging.store(
        examples.repartition(n_partitions, "doc_id").select("label", "text")
    )


def _log_count_ratios(
    examples: DataFrame, limit: int, staging: IntermediateTables
) -> tuple[np.ndarray, np.ndarray]:
    partial = examples.mapInArrow(_count_features, "feature INT, clean INT, toxic INT")
    counts = staging.store(
        partial.groupBy("feature").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    totals = (
        counts.agg(*(F.sum(name).alias(name) for name in ("clean", "toxic")))
        .fillna(0)
        .first()
        .asDict()
    )
    priors = {
        name: (total + 1) / (sum(totals.values()) + 2) for name, total in totals.items()
    }

    pooled = col("clean") + col("toxic")
    clean_term, toxic_term = (
        col(name) * zeroifnull(log(col(name) / pooled / priors[name]))
        for name in priors
    )
    # Smooth with two pseudocounts, split by class prior, to keep the log ratio of rare n-grams near zero.
    ratio = log(col("toxic") / priors["toxic"] + 2) - log(
        col("clean") / priors["clean"] + 2
    )
    scored = counts.select(
        "feature",
        ratio.alias("ratio"),
        (2 * (clean_term + toxic_term)).alias("significance"),
    )
    top_features = (
        scored.orderBy(desc("significance"), "feature").limit(limit).toArrow()
    )
    n_significant = np.count_nonzero(
        top_features["significance"].to_numpy() > _SIGNIFICANCE_THRESHOLD
    )
    selected = top_features[: max(n_significant, _MIN_FEATURES)].sort_by("feature")
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum feature counts by class (clean or toxic) within a partition."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    for block in split_text_batches(batches, _BLOCK_BYTES):
        for label, text in zip(
            block["label"].to_pylist(), block["text"].to_pylist(), strict=True
        ):
            features, occurrences = _count_distinct_values(_ngrams(text))
            np.add.at(counts[label], features, occurrences)
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _vectorize_examples(
    examples: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Convert examples to sparse vectors of n-gram counts scaled by their log-count ratios."""
    vector_type = to_arrow_type(VectorUDT())

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(features)
        for block in split_text_batches(batches, _BLOCK_BYTES):
            counts = (
                _extract_feature_counts(text, feature_index)
                for text in block["text"].to_pylist()
            )
            vectors = [
                {
                    "type": 0,
                    "size": len(ratios),
                    "indices": idx,
                    "values": ratios[idx] * n,
                }
                for idx, n in counts
            ]
            yield pa.record_batch(
                {"label": block["label"], "features": pa.array(vectors, vector_type)}
            )

    return examples.mapInArrow(
        vectorize_batches,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def _ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield batches of hashed character n-grams from the lowercased text, with a single space around each word."""
    characters = b" ".join([b"", *text.split(), b""]).decode(errors="replace").lower()
    for start in range(0, len(characters), _CHARACTERS_PER_BATCH):
        chunk = characters[
            start : start + _CHARACTERS_PER_BATCH + _NGRAM_LENGTHS[-1] - 1
        ]
        hashes = char_hashes = mix_hash(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        for length in range(2, _NGRAM_LENGTHS.stop):
            hashes = extended(hashes[:-1], char_hashes[length - 1 :])
            if length in _NGRAM_LENGTHS:
                yield (hashes[:_CHARACTERS_PER_BATCH] >> (64 - _FEATURE_BITS)).astype(
                    np.int32
                )


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup table from each feature hash to its 1-based index in ``features``, or 0 if absent."""
    feature_index = np.zeros(1 << _FEATURE_BITS, np.min_scalar_type(len(features)))
    feature_index[features] = np.arange(1, len(features) + 1)
    return feature_index


def _extract_feature_counts(
    text: bytes, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based indices and capped counts of the model features present in ``text``."""
    index_batches = (feature_index.take(ngrams) for ngrams in _ngrams(text))
    return _count_distinct_values(
        idx[idx > 0].astype(np.int32) - 1 for idx in index_batches
    )


def _count_distinct_values(
    arrays: Iterator[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and their capped counts. Memory use is bounded regardless of text length."""

    def count_capped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values.sort()
        starts, lengths = runs(changes(values))
        return values[starts], np.minimum(lengths, _SATURATION).astype(np.int32)

    buffer = np.empty(0, np.int32)
    for chunk in arrays:
        buffer = np.concatenate([buffer, chunk])
        if len(buffer) > (_SATURATION + 1) << _FEATURE_BITS:
            buffer = np.repeat(*count_capped(buffer))
    return count_capped(buffer)
