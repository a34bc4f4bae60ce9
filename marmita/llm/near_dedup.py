"""Detect near-duplicate documents using MinHash, a multi-index Hamming join and exact verification.

Two documents *match* if the Jaccard similarity of their word shingle sets meets a threshold.
Documents with identical sets are collapsed to one representative up front. The Hamming join finds every pair
of representatives with close signatures, and pairs that are not already connected are verified against their
full shingle sets. The connected components of the verified matches form the duplicate groups.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull
from xxhash import xxh3_128_hexdigest

from marmita.llm.arrays import changes, split_text_batches
from marmita.llm.corpus import (
    NULL_ID,
    ROW_KEY,
    as_doc_id,
    filter_by_row_keys,
    keyed_texts,
    repartition_if_small,
)
from marmita.llm.hamming_join import MatchVerifier, HammingIndex
from marmita.llm.hashing import mix_hash, window_hashes, word_hashes, split_words
from marmita.llm.signatures import SignatureScheme
from marmita.operators.components import connected_components
from marmita.operators.joins import lookup, lookup_all
from marmita.workspace import IntermediateTables, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
FALSE_NEGATIVE_RATE = 1e-4

_BLOCK_BYTES = 4 << 20
_SKETCHES_SCHEMA = (
    "id LONG, text_hash LONG, n_shingles LONG, set_digest STRING, signature BINARY"
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_threshold: float = SIMILARITY_THRESHOLD,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Texts are tokenized by lowercasing ASCII letters and splitting on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Rows with no words or a null id never match and are always
    kept. Rows that share an id are treated as one document when linking matches. There are no false positives.
    A pair exactly at ``similarity_threshold`` is missed with probability at most ``false_negative_rate``, which
    drops steeply as similarity increases.
    """
    return _find_duplicate_components(
        documents, shingle_words, similarity_threshold, false_negative_rate
    ).select(
        as_doc_id("id").alias("doc_id"),
        "n_shingles",
        as_doc_id("component").alias("component_id"),
        "kept",
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_threshold: float = SIMILARITY_THRESHOLD,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns. Identical rows are deduplicated."""
    return filter_by_row_keys(
        documents,
        _find_duplicate_components(
            documents, shingle_words, similarity_threshold, false_negative_rate
        ).filter("kept"),
    )


def _find_duplicate_components(
    documents: DataFrame,
    shingle_words: int,
    similarity_threshold: float,
    false_negative_rate: float,
) -> DataFrame:
    scheme = SignatureScheme.for_similarity(similarity_threshold, false_negative_rate)
    threshold_ratio = Fraction(str(similarity_threshold)).as_integer_ratio()
    verifier = MatchVerifier(
        partial(_shingle_set, shingle_words=shingle_words),
        partial(_meets_jaccard_threshold, *threshold_ratio),
    )
    texts = keyed_texts(documents)
    with IntermediateTables(documents.sparkSession, "near-copies") as intermediates:
        sketches = intermediates.store(
            repartition_if_small(texts).mapInArrow(
                lambda batches: _sketch(batches, shingle_words, scheme),
                _SKETCHES_SCHEMA,
            )
        )
        grouped_sketches = sketches.filter(isnotnull("set_digest")).groupBy(
            "set_digest", "signature"
        )
        representatives = intermediates.store(
            grouped_sketches.agg(
                F.min("id").alias("id"), F.min("n_shingles").alias("size")
            )
        )
        index = HammingIndex(representatives, scheme, intermediates)
        pivots = intermediates.store(index.pivots().withColumnRenamed("pivot", "other"))
        candidates = intermediates.store(
            texts.join(pivots, "id", "left_semi").select("id", "text")
        )

        pivot_components = connected_components(
            _verify_pairs(pivots.filter("id != other"), candidates, verifier)
        )
        cross_group_edges = index.links_across(
            pivot_components.toDF("id", "group"), candidates, verifier
        )
        components = connected_components(
            pivot_components.union(cross_group_edges)
        ).withColumnRenamed("node", "id")

        digest_roots = representatives.join(components, "id", "left").select(
            "set_digest", coalesce("component", "id").alias("root")
        )
        component = coalesce("root", "id")
        columns = (
            *ROW_KEY,
            "n_shingles",
            component.alias("component"),
            (component == col("id")).alias("kept"),
        )
        return materialize(
            lookup(sketches, digest_roots, "set_digest").select(*columns), "near-copies"
        )


def _sketch(
    batches: Iterator[pa.RecordBatch], shingle_words: int, scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches, _BLOCK_BYTES):
        shingle_counts, digests, signatures = [], [], []
        hashes, words_per_text = word_hashes(block["text"].to_pylist())
        for row_id, words in zip(
            block["id"].to_pylist(),
            np.split(hashes, np.cumsum(words_per_text)[:-1]),
            strict=True,
        ):
            shingles = _shingle_hashes(words, shingle_words)
            can_match = len(shingles) > 0 and row_id != NULL_ID
            shingle_counts.append(len(shingles))
            digests.append(xxh3_128_hexdigest(shingles) if can_match else None)
            signatures.append(scheme.sign(shingles) if can_match else None)
        yield pa.record_batch(
            {
                **{name: block[name] for name in ROW_KEY},
                "n_shingles": pa.array(shingle_counts, pa.int64()),
                "set_digest": pa.array(digests, pa.string()),
                "signature": pa.array(signatures, pa.binary()),
            }
        )


def _shingle_hashes(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes in ascending order."""
    shingles = np.sort(mix_hash(window_hashes(words, min(shingle_words, len(words)))))
    return shingles[changes(shingles)]


def _shingle_set(text: bytes, shingle_words: int) -> set[bytes]:
    words = split_words(text)
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    return set(map(b" ".join, zip(*shifted, strict=False)))


def _meets_jaccard_threshold(
    numerator: int, denominator: int, one: set, other: set
) -> bool:
    intersection_size = len(one & other)
    return (
        denominator * intersection_size
        >= numerator * (len(one) + len(other) - intersection_size)
        > 0
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, verifier: MatchVerifier
) -> DataFrame:
    """Filter the materialized (``id``, ``other``) pairs to those whose texts match according to ``verifier``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_cached = lru_cache(maxsize=2)(verifier.prepare)
        for batch in batches:
            text_pairs = zip(batch["other_text"], batch["text"], strict=True)
            is_match = [
                verifier.matches(
                    prepare_cached(other_text.as_py()), prepare_cached(text.as_py())
                )
                for other_text, text in text_pairs
            ]
            yield batch.select(["id", "other"]).filter(pa.array(is_match, pa.bool_()))

    texts_by_join_key = {"id": texts, "other": texts.toDF("other", "other_text")}
    return lookup_all(pairs, texts_by_join_key, "inner").mapInArrow(
        verify_batches, "id LONG, other LONG"
    )
