"""Train an n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The highest order uses raw counts. Each order's distinct n-grams yield its context statistics and the next
lower order's continuation counts (the number of distinct words preceding an n-gram). Nothing is pruned.

All entries derived from an n-gram, down to bigrams, share the word preceding the predicted word. A large corpus
is partitioned on that word and counted in up to eight passes, so it needs shuffle space for only one pass.
The passes read texts encoded as vocabulary ranks, which are materialized once at the minimum byte width.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marmita.llm.arrays import (
    narrow_to_bytes,
    pack_records,
    split_text_batches,
    unpack_records,
    widen_from_bytes,
)
from marmita.llm.corpus import repartition_if_small, text_bytes, total_bytes
from marmita.llm.hash_arrays import HashArrays, MappedArrays
from marmita.llm.language_model import (
    BLOCK_BYTES,
    CONTEXT_WIDTH,
    LanguageModel,
    Tokens,
    build_key_schemes,
    token_hashes,
)
from marmita.llm.ngram_counts import (
    MESSAGES_SCHEMA,
    CountTable,
    KeyScheme,
    CountSummary,
    NgramCounts,
    aggregate_counts,
    compact_shards,
    finalize_tables,
)
from marmita.operators.shaping import union_by_name
from marmita.sources.folders import Folder, TemporaryFolder
from marmita.workspace import IntermediateTables, create_scratch_dir

ORDER = 3
TOKENS_PER_PASS = 16_000_000
TOKENS_PER_SHARD = 1_000_000

_MAX_PASS_BITS = 3
_TEXT_BYTES_PER_VOCABULARY_SHARD = 32 << 20
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]


def train(
    documents: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    tokens_per_pass: int = TOKENS_PER_PASS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Train on all n-grams of up to ``order`` tokens, writing to a new shared ``folder`` or to a scratch directory.

    A null or empty text counts as an end marker, and duplicate rows are counted each time. The last two
    arguments do not affect scores: ``tokens_per_pass`` trades shuffle space against the number of passes, and
    ``tokens_per_shard`` trades task memory (about 200 bytes per token) against the number of files.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = documents.sparkSession
    root = Folder(spark, folder or create_scratch_dir(spark, "language-model"))
    texts = documents.select("doc_id", text_bytes().alias("text"))
    with IntermediateTables(spark, "language-model") as intermediates:
        vocabulary, num_tokens = _count_words(texts, root, tokens_per_shard)
        pass_bits = min((num_tokens // tokens_per_pass).bit_length(), _MAX_PASS_BITS)
        num_shards = (
            _shard_count(root, (num_tokens >> pass_bits) / tokens_per_shard)
            << pass_bits
        )
        word_bytes = vocabulary.size.bit_length() // 8 + 1
        tables = [
            CountTable(
                table_id,
                _new_folder(root, f"table-{table_id}"),
                num_shards,
                key_scheme,
                word_bytes,
                CONTEXT_WIDTH if table_id % 2 else 1,
            )
            for table_id, key_scheme in enumerate(build_key_schemes(order, pass_bits))
        ]
        encoded_texts = intermediates.store(
            _encode_as_ranks(texts, vocabulary, tables[-1])
        )
        pass_results = [
            intermediates.store(
                _count_pass(encoded_texts, tables, vocabulary.size, pass_id)
            )
            for pass_id in range(1 << pass_bits)
        ]
        intermediates.release(encoded_texts)
        arrays, summaries = zip(
            *finalize_tables(union_by_name(pass_results), tables), strict=True
        )

    total, (n1, n2, *_) = summaries[0]
    empty_context = [total, n1, n2, arrays[0].size - n1 - n2]
    discounts = [_discounts(summary) for summary in summaries[::2]]
    model = LanguageModel(
        vocabulary, list(arrays), pass_bits, empty_context, discounts, num_tokens
    )
    if folder:
        model.save_manifest(spark, folder)
    return model


def _count_words(
    texts: DataFrame, root: Folder, words_per_shard: int
) -> tuple[HashArrays, int]:
    min_shards = _shard_count(
        root, total_bytes(texts) / _TEXT_BYTES_PER_VOCABULARY_SHARD
    )
    staging_folder = TemporaryFolder(root, "draft")
    table = CountTable(
        0,
        staging_folder.qualified(),
        1 << (min_shards - 1).bit_length(),
        KeyScheme(1),
        word_bytes=8,
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            yield from table.send(token_hashes(block["text"])[0])

    ((word_counts, summary),) = finalize_tables(
        repartition_if_small(texts).mapInArrow(count_tokens, MESSAGES_SCHEMA), [table]
    )
    vocabulary = compact_shards(
        root.spark, word_counts, _new_folder(root, "vocabulary"), words_per_shard
    )
    staging_folder.remove()
    return vocabulary, summary.total


def _encode_as_ranks(
    texts: DataFrame, vocabulary: HashArrays, highest_order_table: CountTable
) -> DataFrame:
    """Encode each ``text`` as packed token ids, left-padded with start markers."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped_vocabulary = MappedArrays(vocabulary)
        order = highest_order_table.keying.length
        for block in split_text_batches(batches, BLOCK_BYTES):
            tokens = Tokens.of(block["text"], mapped_vocabulary, order)
            data = narrow_to_bytes(
                tokens.ids[:, None], highest_order_table.word_bytes
            ).ravel()
            yield pa.record_batch(
                {
                    "text": pack_records(
                        data,
                        (tokens.per_text + order - 1) * highest_order_table.word_bytes,
                    )
                }
            )

    return repartition_if_small(texts).mapInArrow(encode_batches, "text BINARY")


def _count_pass(
    encoded_texts: DataFrame, tables: list[CountTable], start_marker: int, pass_id: int
) -> DataFrame:
    """Return this pass's messages for the single-word tables. Evaluating the result writes the pass's shards."""
    highest_order_table = tables[-1]
    (order, pivot, pass_bits), word_bytes = (
        highest_order_table.keying,
        highest_order_table.word_bytes,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES // 2 << pass_bits):
            ids = unpack_records(block["text"])[0].reshape(-1, word_bytes)
            pivots = ids[pivot : len(ids) - order + 1 + pivot, 0]
            starts = np.flatnonzero(pivots & ((1 << pass_bits) - 1) == pass_id)
            ngrams = widen_from_bytes(
                np.hstack(
                    [ids.take(starts + offset, axis=0) for offset in range(order)]
                ),
                word_bytes,
            )
            yield from highest_order_table.send(
                ngrams.compress(ngrams[:, -1] != start_marker, axis=0)
            )

    messages = encoded_texts.mapInArrow(count_ngrams, MESSAGES_SCHEMA)
    for _ in range(order - 1):
        messages = aggregate_counts(
            messages, tables, partial(_derive_continuation_counts, tables)
        )
    return messages


def _derive_continuation_counts(
    tables: list[CountTable], table: CountTable, ngrams: NgramCounts
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct n-gram's contribution to its context's statistics and its suffix's continuation count."""
    if table.width == CONTEXT_WIDTH:
        return
    counts, (suffix_table, context_table) = (
        ngrams.counts,
        tables[table.number - 2 : table.number],
    )
    yield from context_table.send(
        ngrams.words[:, :-1], np.hstack([counts, counts == 1, counts == 2, counts > 2])
    )
    yield from suffix_table.send(ngrams.words[:, 1:])


def _discounts(summary: CountSummary) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+."""
    counts_of_counts = summary.counts_of_counts
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    base_discount = counts_of_counts[0] / (
        counts_of_counts[0] + 2 * counts_of_counts[1]
    )
    discounts = [
        count
        - (count + 1)
        * base_discount
        * counts_of_counts[count]
        / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _shard_count(root: Folder, estimated_shards: float) -> int:
    return max(root.spark.sparkContext.defaultParallelism, math.ceil(estimated_shards))


def _new_folder(root: Folder, name: str) -> str:
    folder = root.child(name)
    folder.create()
    return folder.qualified()
