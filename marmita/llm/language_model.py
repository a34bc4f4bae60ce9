"""Score texts using the n-gram count tables built by :mod:`marmita.llm.kneser_ney`.

Texts are tokenized by lowercasing ASCII letters, splitting on ASCII whitespace and appending an end marker.
Start markers pad the context of the first words. Workers memory-map the tables and interpolate at scoring time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marmita.llm.arrays import (
    changes,
    distinct_keys,
    lengths_to_offsets,
    pack_records,
    ragged_range,
    runs,
    split_text_batches,
    unpack_records,
)
from marmita.llm.corpus import assign_blocks, repartition_if_small, text_bytes
from marmita.llm.hash_arrays import BYTES_PER_KEY, HashArrays, MappedArrays
from marmita.llm.hashing import assign_shards, word_hashes
from marmita.llm.ngram_counts import KeyScheme
from marmita.llm.workers import WorkerLocal

MAX_MAPPED_BYTES = 16 << 30
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
BLOCK_BYTES = 4 << 20
# A context row holds the total count of its following words, and how many have a count of 1, 2 and 3+.
CONTEXT_WIDTH = 4

# Sentinel hash for the end of a text.
_END_MARKER = 0
_MANIFEST = "manifest"
_SCORES_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"
)
_LOOKUPS_SCHEMA = "block LONG, table LONG, shard LONG, records BINARY"

# Maps keys in ascending order to their count rows.
_Lookup = Callable[[np.ndarray], np.ndarray]


def build_key_schemes(order: int, pass_bits: int) -> list[KeyScheme]:
    """Return the key scheme of each model table: unigrams, then contexts and n-grams for each higher order."""
    key_schemes = [KeyScheme(1, 0, pass_bits)]
    for length in range(1, order):
        key_schemes += [
            KeyScheme(length, length - 1, pass_bits),
            KeyScheme(length + 1, length - 1, pass_bits),
        ]
    return key_schemes


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column vector of all token hashes and the token count of each text."""
    hashes, words_per_text = word_hashes(texts.to_pylist())
    return (
        np.insert(hashes, np.cumsum(words_per_text), _END_MARKER).view(np.int64)[
            :, None
        ],
        words_per_text + 1,
    )


class Tokens(NamedTuple):
    """A block of texts, dictionary-encoded as one ``stream`` of indices into its distinct ``words``.

    Each word is stored as its vocabulary rank, with the vocabulary size for the start marker and -1 for
    out-of-vocabulary words. ``places`` holds the token positions in the stream, and ``frequencies`` holds
    their counts in the training corpus.
    """

    words: np.ndarray
    stream: np.ndarray
    places: np.ndarray
    frequencies: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: MappedArrays, order: int) -> Self:
        hashes, tokens_per_text = token_hashes(texts)
        keys, token_to_key = distinct_keys(KeyScheme(1).keys(hashes))
        ranks, counts = vocabulary.find(keys)
        padded_offsets = lengths_to_offsets(tokens_per_text + order - 1)
        positions = ragged_range(padded_offsets[:-1] + order - 1, tokens_per_text)
        stream = np.full(padded_offsets[-1], len(keys))
        stream[positions] = token_to_key
        return cls(
            np.append(ranks, vocabulary.size),
            stream,
            positions,
            counts.ravel()[token_to_key],
            tokens_per_text,
        )

    @property
    def ids(self) -> np.ndarray:
        return self.words[self.stream]

    def keys(self, key_scheme: KeyScheme) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct lookup keys of the stream's n-grams and the key index for each start position."""
        if key_scheme.length > 1:
            return distinct_keys(
                key_scheme.keys(sliding_window_view(self.ids, key_scheme.length))
            )
        keys, word_to_key = distinct_keys(key_scheme.keys(self.words[:, None]))
        return keys, word_to_key[self.stream]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model: table metadata, ordered as in :func:`build_key_schemes`, and per-order statistics."""

    vocabulary: HashArrays
    tables: list[HashArrays]
    pass_bits: int
    empty_context: list[int]
    discounts: list[list[float]]
    train_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a trained model from the manifest in ``folder``."""
        fields = json.loads(spark.read.text(f"{folder}/{_MANIFEST}").first()[0])
        tables = [HashArrays(**table) for table in fields["tables"]]
        return cls(
            **fields
            | {"vocabulary": HashArrays(**fields["vocabulary"]), "tables": tables}
        )

    def save_manifest(self, spark: SparkSession, folder: str) -> None:
        spark.range(0, 1, 1, 1).select(lit(json.dumps(asdict(self)))).write.text(
            f"{folder}/{_MANIFEST}"
        )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def score(
        self, documents: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under an additively smoothed
        unigram model. All out-of-vocabulary words are treated as a single extra word. A null or empty text is
        just the end marker, and a model trained on an empty corpus assigns every text a probability of one.

        If the model fits in ``max_mapped_bytes``, workers memory-map all tables and lookups need no shuffle.
        Otherwise, only the vocabulary is mapped by every worker, and n-grams are shuffled to tasks that map
        one shard each. Both strategies produce the same result.
        """
        texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        if sum(table.size for table in self.tables) * BYTES_PER_KEY <= max_mapped_bytes:
            mapped_tables = WorkerLocal(
                documents.sparkSession,
                _mapped,
                *map(asdict, (self.vocabulary, *self.tables)),
            )
            scores = repartition_if_small(texts).mapInArrow(
                lambda batches: self._score_in_place(batches, *mapped_tables.get()),
                _SCORES_SCHEMA,
            )
        else:
            blocks = assign_blocks(texts, BLOCK_BYTES).rows
            requests = blocks.groupBy("block").applyInArrow(
                lambda block: self._ask(block), _LOOKUPS_SCHEMA
            )
            # With N shards, batching requests from N blocks gives each group about one block's worth of keys.
            grouped_requests = requests.groupBy(
                "table", "shard", expr(f"block DIV {len(self.tables[0].sizes)}")
            )
            responses = grouped_requests.applyInArrow(
                lambda shard_requests: self._answer(shard_requests), _LOOKUPS_SCHEMA
            )
            cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
            scores = cogrouped.applyInArrow(
                lambda block, block_responses: self._score_answered(
                    block, block_responses
                ),
                _SCORES_SCHEMA,
            )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _score_in_place(
        self,
        batches: Iterator[pa.RecordBatch],
        vocabulary: MappedArrays,
        *tables: MappedArrays,
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            yield from self._score_block(
                block, vocabulary, [table.counts for table in tables]
            ).to_batches()

    def _ask(self, block: pa.Table) -> pa.Table:
        tokens = Tokens.of(block["text"], MappedArrays(self.vocabulary), self.order)
        requests = []
        for table_id, key_scheme in enumerate(
            build_key_schemes(self.order, self.pass_bits)
        ):
            keys, _ = tokens.keys(key_scheme)
            shard_ids = assign_shards(keys, len(self.tables[table_id].sizes))
            starts, sizes = runs(changes(shard_ids))
            routing_columns = {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "table": np.full(len(starts), table_id),
            }
            requests.append(
                pa.table(
                    {
                        **routing_columns,
                        "shard": shard_ids[starts],
                        "records": pack_records(keys, sizes),
                    }
                )
            )
        return pa.concat_tables(requests)

    def _answer(self, requests: pa.Table) -> pa.Table:
        table = self.tables[requests["table"][0].as_py()]
        requested_keys, sizes = unpack_records(requests["records"], np.uint64)
        keys, key_indices = distinct_keys(requested_keys)
        counts = MappedArrays(table).counts(keys).take(key_indices, axis=0)
        return requests.drop_columns("records").append_column(
            "records", pack_records(counts.ravel(), sizes * table.width)
        )

    def _score_answered(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block from its lookup responses. Sorting a table's responses by shard restores the key order."""

        def lookup_counts(table_id: int, keys: np.ndarray) -> np.ndarray:
            table_responses = responses.filter(
                responses["table"].to_numpy() == table_id
            ).sort_by("shard")
            return unpack_records(table_responses["records"], np.int64)[0].reshape(
                len(keys), -1
            )

        lookups = [
            partial(lookup_counts, table_id) for table_id in range(len(self.tables))
        ]
        return self._score_block(block, MappedArrays(self.vocabulary), lookups)

    def _score_block(
        self,
        block: pa.Table | pa.RecordBatch,
        vocabulary: MappedArrays,
        lookups: Sequence[_Lookup],
    ) -> pa.Table:
        tokens = Tokens.of(block["text"], vocabulary, self.order)
        num_outcomes = vocabulary.size + 1
        base_probabilities = (tokens.frequencies + BASE_SMOOTHING) / (
            self.train_tokens + BASE_SMOOTHING * num_outcomes
        )
        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(tokens.per_text)[:-1]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.per_text,
                "n_known": sum_per_text(tokens.frequencies > 0, dtype=np.int64),
                "base_score": sum_per_text(np.log10(base_probabilities)),
                "score": sum_per_text(
                    np.log10(self._probabilities(tokens, lookups, num_outcomes))
                ),
            }
        )

    def _probabilities(
        self, tokens: Tokens, lookups: Sequence[_Lookup], num_outcomes: int
    ) -> np.ndarray:
        """Compute interpolated token probabilities, starting from a uniform distribution.

        Each order with a known context redistributes its discounted mass according to the next lower order.
        """
        key_schemes = build_key_schemes(self.order, self.pass_bits)

        def lookup_rows(
            table_id: int, starts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return a table's count rows for the block's distinct keys, and the row index for each start position."""
            keys, key_indices = tokens.keys(key_schemes[table_id])
            return lookups[table_id](keys), key_indices[starts]

        probabilities = np.full(len(tokens.places), 1 / num_outcomes)
        contexts = np.array([self.empty_context])
        context_indices = 0
        for context_length, discounts in enumerate(self.discounts):
            if context_length:
                contexts, context_indices = lookup_rows(
                    2 * context_length - 1, tokens.places - context_length
                )
            totals, n1, n2, n3_plus = contexts.T
            backoff_mass = (
                discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus
            )
            counts, ngram_indices = lookup_rows(
                2 * context_length, tokens.places - context_length
            )
            discounted = (
                counts - np.array([0, *discounts]).take(counts, mode="clip")
            ).ravel()
            total = totals[context_indices]
            np.divide(
                discounted[ngram_indices]
                + backoff_mass[context_indices] * probabilities,
                total,
                out=probabilities,
                where=total > 0,
            )
        return probabilities


def _mapped(*tables: dict) -> list[MappedArrays]:
    return [MappedArrays(HashArrays(**table)) for table in tables]
