"""Self-join signatures on Hamming distance without materializing pairs within a known group.

Signatures that share a key form a *bucket*. :meth:`HammingIndex.pivots` assigns each signature one likely
match, which is enough to connect most of a large group of near duplicates in linear time.
:meth:`HammingIndex.links_across` then checks every candidate pair that is not yet in the same group. It splits
each bucket into tiles of bounded size, skips tiles entirely within the bucket's largest group, and verifies
pairs within each tile. As a result, only edges that connect two groups are emitted as rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marmita.llm.arrays import (
    lengths_to_offsets,
    ragged_range,
    slice_by_size,
    unpack_records,
)
from marmita.llm.signatures import SignatureScheme
from marmita.workspace import IntermediateTables

TILE_SIDE = 1024

# Each side of a tile holds fewer members if their total size would exceed this limit.
_SIZE_PER_SIDE = 400_000
_KEYS_PER_TASK = 2_000_000
_PAIRS_PER_BATCH = 1 << 13
_TILE_KEY = ["key", "low_band", "high_band"]


class MatchVerifier(NamedTuple):
    """Exact check for candidate pairs: ``prepare`` preprocesses each text and ``matches`` compares the results."""

    prepare: Callable[[bytes], Any]
    matches: Callable[[Any, Any], bool]


class HammingIndex:
    """Bucket index over a materialized table of ``id``, ``signature`` and ``size``.

    The index is only valid for the lifetime of ``intermediates``.
    """

    def __init__(
        self,
        signatures: DataFrame,
        scheme: SignatureScheme,
        intermediates: IntermediateTables,
    ):
        self._signatures = signatures
        self._scheme = scheme
        self._steps = intermediates
        postings = _postings(signatures.select("id", "signature"), scheme)
        buckets = intermediates.store(
            postings.groupBy("key").count().filter("count > 1")
        )
        centrality = F.sum("count").over(Window.partitionBy("id")).alias("centrality")
        self._members = intermediates.store(
            postings.join(buckets.hint("shuffle_hash"), "key").select(
                "key", "id", centrality
            )
        )
        intermediates.release(buckets)

    def pivots(self) -> DataFrame:
        """Return a ``pivot`` for each ``id`` that shares a key: the most central signature across its buckets.

        Among near duplicates this is the original, which is closer to each copy than the copies are to each other.
        """
        most_central = F.max(struct("centrality", col("id").alias("pivot"))).alias(
            "best"
        )
        bucket_pivots = self._steps.store(
            self._members.groupBy("key").agg(most_central)
        )
        return (
            self._members.join(bucket_pivots, "key")
            .groupBy("id")
            .agg(F.max("best")["pivot"].alias("pivot"))
        )

    def links_across(
        self,
        groups: DataFrame,
        texts: DataFrame,
        verifier: MatchVerifier,
        tile_side: int = TILE_SIDE,
    ) -> DataFrame:
        """Return edges between groups that yield the same connected components as all verified candidate pairs.

        ``groups`` maps ``id`` to ``group``; an id missing from it is used as its own group id. Each ``text``
        in ``texts`` is shuffled only to the tiles where its ``id`` is part of a candidate pair.
        """
        scheme = self._scheme
        assignments = _assign_tiles(self._contested(groups, tile_side))
        candidates = _collect_tile_members(assignments).mapInArrow(
            lambda batches: _candidate_members(batches, scheme), assignments.schema
        )
        tiles = _collect_tile_members(self._steps.store(candidates).join(texts, "id"))
        return tiles.mapInArrow(
            lambda batches: _spanning_edges(batches, scheme, verifier),
            "id LONG, other LONG",
        )

    def _contested(self, groups: DataFrame, tile_side: int) -> DataFrame:
        """Return the members of multi-group buckets, with band counts for the largest group and for the rest."""
        band_fraction = greatest(
            col("size") / _SIZE_PER_SIDE, lit(1 / tile_side)
        ).alias("share")
        grouped = self._signatures.join(groups, "id", "left").withColumn(
            "group", coalesce("group", "id")
        )
        nodes = self._steps.store(
            grouped.select("id", "group", "signature", band_fraction)
        )
        members = self._members.select("key", "id")
        group_shares = (
            members.join(nodes, "id")
            .groupBy("key", "group")
            .agg(F.sum("share").alias("share"))
        )
        buckets = group_shares.groupBy("key").agg(
            F.max(struct("share", "group")).alias("main"),
            F.sum("share").alias("total"),
            count("*").alias("groups"),
        )
        multi_group_buckets = buckets.filter("groups > 1").select(
            "key",
            col("main.group").alias("main_group"),
            ceil("main.share").alias("main_bands"),
            ceil(col("total") - col("main.share")).alias("other_bands"),
        )
        return members.join(self._steps.store(multi_group_buckets), "key").join(
            nodes, "id"
        )


def _postings(signatures: DataFrame, scheme: SignatureScheme) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = scheme.keys(_signature_matrix(batch["signature"], scheme))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "id": np.repeat(batch["id"].to_numpy(), keys.shape[1]),
                }
            )

    parallelism = signatures.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        math.ceil(signatures.count() * scheme.keys_per_signature / _KEYS_PER_TASK),
    )
    return signatures.repartition(num_partitions, "id").mapInArrow(
        explode_keys, "key LONG, id LONG"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each bucket's members into bands, main group last, and pair each non-main band with every band."""
    id_hash = xxhash64("id")
    other_bands = col("other_bands")
    is_main = col("group") == col("main_group")
    band = when(is_main, other_bands + pmod(id_hash, "main_bands")).otherwise(
        pmod(id_hash, other_bands)
    )
    partner_bands = sequence(
        lit(0),
        when(is_main, other_bands).otherwise(other_bands + col("main_bands")) - 1,
    )
    replicated = members.withColumn("band", band).withColumn(
        "partner", explode(partner_bands)
    )
    band_columns = least("band", "partner").alias("low_band"), greatest(
        "band", "partner"
    ).alias("high_band")
    return replicated.select("key", *band_columns, "band", "id", "group", "signature")


def _collect_tile_members(assignments: DataFrame) -> DataFrame:
    """Aggregate to one row per tile, with its ``members`` sorted by band."""
    member = struct("band", *assignments.drop(*_TILE_KEY, "band").columns)
    return assignments.groupBy(*_TILE_KEY).agg(
        sort_array(collect_list(member)).alias("members")
    )


def _candidate_pairs(
    tiles: pa.RecordBatch, scheme: SignatureScheme
) -> Iterator[np.ndarray]:
    """Yield matrices whose rows hold a tile index and two indices into the flattened members of all tiles.

    Candidates are pairs from different groups within the scheme's maximum distance. To avoid duplicates,
    each pair is emitted only under its first shared key.
    """
    members = tiles["members"].flatten()
    member_counts = tiles["members"].value_lengths().to_numpy()
    band = members.field("band").to_numpy()
    group = members.field("group").to_numpy()
    signatures = _signature_matrix(members.field("signature"), scheme)
    offsets = lengths_to_offsets(member_counts)
    tile_indices = np.repeat(np.arange(len(tiles)), member_counts)
    key, low_band, high_band = (
        tiles[name].to_numpy()[tile_indices] for name in _TILE_KEY
    )
    high_band_starts = offsets[:-1] + np.add.reduceat(
        band < high_band, offsets[:-1], dtype=np.int64
    )
    partner_starts = np.maximum(
        np.arange(len(members)) + 1, high_band_starts[tile_indices]
    )
    partner_counts = np.where(
        band == low_band, offsets[tile_indices + 1] - partner_starts, 0
    )
    for chunk in slice_by_size(partner_counts, _PAIRS_PER_BATCH):
        left_indices = np.repeat(
            np.arange(chunk.start, chunk.stop), partner_counts[chunk]
        )
        pairs = np.stack(
            [
                tile_indices[left_indices],
                left_indices,
                ragged_range(partner_starts[chunk], partner_counts[chunk]),
            ],
            axis=1,
        )
        pairs = pairs[group[pairs[:, 1]] != group[pairs[:, 2]]]
        left_signatures = signatures[pairs[:, 1]]
        right_signatures = signatures[pairs[:, 2]]
        is_close = (
            np.count_nonzero(left_signatures != right_signatures, axis=1)
            <= scheme.max_distance
        )
        pairs = pairs[is_close]
        keys = scheme.keys(left_signatures[is_close])
        first_shared = (keys == scheme.keys(right_signatures[is_close])).argmax(axis=1)
        yield pairs[keys[np.arange(len(pairs)), first_shared] == key[pairs[:, 1]]]


def _candidate_members(
    batches: Iterator[pa.RecordBatch], scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that appear in at least one of its candidate pairs."""
    for tiles in batches:
        members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        tile_indices = np.full(len(members), -1)
        for pairs in _candidate_pairs(tiles, scheme):
            tile_indices[pairs[:, 1:]] = pairs[:, :1]
        tile_keys = tiles.select(_TILE_KEY).take(tile_indices[tile_indices >= 0])
        candidates = members.filter(tile_indices >= 0)
        yield pa.record_batch(
            tile_keys.columns + candidates.columns,
            tile_keys.schema.names + candidates.schema.names,
        )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], scheme: SignatureScheme, verifier: MatchVerifier
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        members, edges = tiles["members"].flatten(), []
        groups = members.field("group").to_pylist()
        texts = members.field("text")
        pairs = (
            pair
            for pair_batch in _candidate_pairs(tiles, scheme)
            for pair in pair_batch.tolist()
        )
        for _, tile_pairs in groupby(pairs, itemgetter(0)):
            edges += _merge_matching_groups(tile_pairs, groups, texts, verifier)
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["id", "other"]
        )


def _merge_matching_groups(
    pairs: Iterator[list[int]],
    groups: list[int],
    texts: pa.Array,
    verifier: MatchVerifier,
) -> Iterator[tuple]:
    """Verify one tile's pairs and yield an edge per merge, using union-find to skip already connected groups."""
    prepare_cached = cache(lambda member: verifier.prepare(texts[member].as_py()))
    parents = {}

    def find_root(group: int) -> int:
        while group in parents:
            group = parents[group]
        return group

    for _, left, right in pairs:
        min_root, max_root = sorted((find_root(groups[left]), find_root(groups[right])))
        if min_root != max_root and verifier.matches(
            prepare_cached(left), prepare_cached(right)
        ):
            parents[max_root] = min_root
            yield min_root, max_root


def _signature_matrix(signatures: pa.Array, scheme: SignatureScheme) -> np.ndarray:
    return unpack_records(signatures)[0].reshape(-1, scheme.length)
