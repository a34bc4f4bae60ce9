"""Aggregate n-gram counts across a corpus into sorted hash arrays.

Each task pre-aggregates its own block, so a frequent n-gram is emitted once per block. N-grams are then
range-partitioned by hash, which avoids skew from frequent words or contexts, and the task that aggregates a
range writes it as one shard. In the same stage, it can forward derived counts to the next shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marmita.llm.arrays import (
    changes,
    narrow_to_bytes,
    pack_records,
    runs,
    stable_argsort,
    unpack_records,
    widen_from_bytes,
)
from marmita.llm.hash_arrays import HashArrays, Shard, has_shard, map_shard, write_shard
from marmita.llm.hashing import row_hashes, assign_shards

MESSAGES_SCHEMA = "table LONG, shard LONG, wide BOOLEAN, records BINARY"

_MESSAGES_ARROW_SCHEMA = pa.schema(
    {
        "table": pa.int64(),
        "shard": pa.int64(),
        "wide": pa.bool_(),
        "records": pa.binary(),
    }
)
_MAX_NARROW_COUNT = 255
_COUNT_BYTES = {False: 1, True: 8}
_COUNTS_OF_COUNTS = 4


class KeyScheme(NamedTuple):
    """Hashing scheme for n-grams of ``length`` words.

    Each key is prefixed with the low ``pass_bits`` bits of the word at index ``pivot``. When counting is split
    into multiple passes by word, each pass therefore writes to a disjoint range of shards.
    """

    length: int
    pivot: int = 0
    pass_bits: int = 0

    def keys(self, words: np.ndarray) -> np.ndarray:
        return row_hashes(words) >> self.pass_bits | words[:, self.pivot].astype(
            np.uint64
        ) << (64 - self.pass_bits)


class NgramCounts(NamedTuple):
    """Distinct n-grams sorted by ``keys``, with one row of ``words`` and one row of ``counts`` per n-gram."""

    keys: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class CountSummary(NamedTuple):
    """Statistics for a table's first count column: its ``total`` and the number of keys with count 1, 2, 3 and 4."""

    total: int
    counts_of_counts: list[int]


@dataclass(frozen=True)
class CountTable:
    """A count table being built, with ``width`` counts per key. Messages encode each word in ``word_bytes`` bytes."""

    number: int
    folder: str
    shards: int
    keying: KeyScheme
    word_bytes: int
    width: int = 1

    def send(
        self, words: np.ndarray, counts: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield shuffle messages that increment each n-gram in ``words`` by its row of ``counts`` (default 1).

        Nearly all per-block sums fit in one byte; larger ones are sent in separate messages.
        """
        aggregated = self._tally(words, counts)
        is_wide = np.any(
            [column > _MAX_NARROW_COUNT for column in aggregated.counts.T], axis=0
        )
        for wide, count_bytes in _COUNT_BYTES.items():
            indices = np.flatnonzero(is_wide == wide)
            encoded_counts = narrow_to_bytes(
                aggregated.counts.take(indices, axis=0), count_bytes
            )
            records = np.hstack(
                [
                    narrow_to_bytes(
                        aggregated.words.take(indices, axis=0), self.word_bytes
                    ),
                    encoded_counts,
                ]
            )
            shard_ids = assign_shards(aggregated.keys[indices], self.shards)
            starts, sizes = runs(changes(shard_ids))
            header_columns = [
                np.full(len(starts), self.number),
                shard_ids[starts],
                np.full(len(starts), wide),
            ]
            yield pa.record_batch(
                [
                    *header_columns,
                    pack_records(records.ravel(), sizes * records.shape[1]),
                ],
                _MESSAGES_ARROW_SCHEMA,
            )

    def write(self, messages: pa.Table) -> NgramCounts:
        """Aggregate all messages for one shard, write the shard and return its counts."""
        is_wide = messages["wide"].to_numpy()
        words = []
        counts = []
        counts_offset = self.keying.length * self.word_bytes
        for wide, count_bytes in _COUNT_BYTES.items():
            data, _ = unpack_records(messages["records"].filter(is_wide == wide))
            records = data.reshape(-1, counts_offset + self.width * count_bytes)
            words.append(records[:, :counts_offset])
            counts.append(widen_from_bytes(records[:, counts_offset:], count_bytes))
        aggregated = self._tally(
            widen_from_bytes(np.concatenate(words), self.word_bytes),
            np.concatenate(counts),
        )
        shard = Shard.of(
            aggregated.keys, aggregated.counts, exact=self.keying.length == 1
        )
        write_shard(self.folder, messages["shard"][0].as_py(), shard)
        return aggregated

    def _tally(self, words: np.ndarray, counts: np.ndarray | None) -> NgramCounts:
        keys = self.keying.keys(words)
        order = stable_argsort(keys)
        starts, lengths = runs(changes(keys[order]))
        if counts is None:
            sums = lengths[:, None]
        else:
            cumulative_counts = np.cumsum(counts.take(order, axis=0), axis=0)
            sums = np.diff(
                cumulative_counts.take(starts + lengths - 1, axis=0), axis=0, prepend=0
            )
        first_indices = order[starts]
        return NgramCounts(keys[first_indices], words.take(first_indices, axis=0), sums)


ForwardFn = Callable[[CountTable, NgramCounts], Iterable[pa.RecordBatch]]


def aggregate_counts(
    messages: DataFrame, tables: Sequence[CountTable], forward_fn: ForwardFn
) -> DataFrame:
    """Aggregate messages by shard and return the messages that ``forward_fn`` derives from each shard.

    The shards are written as a side effect when the returned DataFrame is evaluated.
    """

    def aggregate_shard(shard_messages: pa.Table) -> pa.Table:
        table = tables[shard_messages["table"][0].as_py()]
        return pa.Table.from_batches(
            forward_fn(table, table.write(shard_messages)), _MESSAGES_ARROW_SCHEMA
        )

    return messages.groupBy("table", "shard").applyInArrow(
        aggregate_shard, MESSAGES_SCHEMA
    )


def finalize_tables(
    messages: DataFrame, tables: Sequence[CountTable]
) -> list[tuple[HashArrays, CountSummary]]:
    """Aggregate the final messages and return each table with its summary."""
    _compute(aggregate_counts(messages, tables, lambda table, ngram_counts: []))
    return _summarise_tables(messages.sparkSession, tables)


def compact_shards(
    spark: SparkSession, table: HashArrays, output_dir: str, keys_per_shard: int
) -> HashArrays:
    """Copy a unigram table into as few shards as its size requires.

    Aggregation needs a power-of-two shard count proportional to the corpus size, while readers need one
    proportional to the vocabulary size. Adjacent shards hold adjacent hash ranges, so no shuffle is required.
    """
    merge_factor = min(
        len(table.sizes),
        1 << (keys_per_shard // max(*table.sizes, 1) // 2).bit_length(),
    )
    sizes = np.reshape(table.sizes, (-1, merge_factor))

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                if source_shards := [
                    map_shard(table.folder, shard_id * merge_factor + i)
                    for i in np.flatnonzero(sizes[shard_id])
                ]:
                    keys = np.concatenate(
                        [shard.exact_keys() for shard in source_shards]
                    )
                    counts = np.concatenate(
                        [shard.all_counts() for shard in source_shards]
                    )
                    write_shard(
                        output_dir, shard_id, Shard.of(keys, counts, exact=True)
                    )
            yield batch

    _compute(spark.range(len(sizes)).mapInArrow(merge_shards, "id LONG"))
    return HashArrays(output_dir, sizes.sum(axis=1).tolist(), table.width)


def _compute(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _summarise_tables(
    spark: SparkSession, tables: Sequence[CountTable]
) -> list[tuple[HashArrays, CountSummary]]:
    """Read the shards on the executors and collect only their statistics. All tables must have the same shard count."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array(
                [
                    [_shard_stats(table, shard_id) for table in tables]
                    for shard_id in batch["id"].to_pylist()
                ]
            )
            yield batch.append_column(
                "figures", pack_records(stats.ravel(), [stats[0].size] * len(batch))
            )

    stats_by_shard = (
        spark.range(tables[0].shards)
        .mapInArrow(compute_stats, "id LONG, figures BINARY")
        .toArrow()
        .sort_by("id")
    )
    stats_by_table = (
        unpack_records(stats_by_shard["figures"], np.int64)[0]
        .reshape(len(stats_by_shard), len(tables), -1)
        .transpose(1, 2, 0)
    )
    return [
        (
            HashArrays(table.folder, sizes, table.width),
            CountSummary(
                sum(totals), [sum(key_counts) for key_counts in counts_of_counts]
            ),
        )
        for table, (sizes, totals, *counts_of_counts) in zip(
            tables, stats_by_table.tolist(), strict=True
        )
    ]


def _shard_stats(table: CountTable, shard_id: int) -> list[int]:
    is_empty = not has_shard(table.folder, shard_id)
    counts = (
        np.empty(0, np.int64)
        if is_empty
        else map_shard(table.folder, shard_id).all_counts()[:, 0]
    )
    return [
        len(counts),
        counts.sum(),
        *(np.count_nonzero(counts == n + 1) for n in range(_COUNTS_OF_COUNTS)),
    ]
