"""Co-locate the chunks of a corpus that may contain identical byte windows.

A window's *anchor* is its minimizer: the minimum hash over its substrings of a fixed, shorter length.
Identical windows have the same anchor, and adjacent windows usually do too. Each block of documents emits
its distinct anchors. An anchor found in only one document cannot be part of a duplicate, so its text is
skipped. Every other anchor is assigned a *route*: a partition key derived from the position of its first
occurrence. Anchors from the same passage share that position, so a duplicated passage is shuffled in long
chunks rather than one window at a time.

Routes of very frequent anchors are salted, which bounds the amount of text per route at any scale.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marmita.llm.arrays import (
    changes,
    lengths_to_offsets,
    pack_records,
    ragged_range,
    runs,
    stable_argsort,
    unpack_records,
)
from marmita.llm.corpus import ROW_KEY, assign_blocks
from marmita.llm.hashing import byte_window_hashes, mix_hash, assign_shards

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_SHARD = 3
_POSITION_UNIT_BYTES = 512
_HASH_BATCH_BYTES = 64 * _POSITION_UNIT_BYTES
# Longer anchors cause fewer chance matches; shorter ones yield fewer anchors to process.
_ANCHOR_FRACTION = 0.55

# An anchor is identified by its shard plus 32 hash bits. A collision only causes extra text to be sorted.
# ``use`` is 2 * ceil(log2(count in the block)), plus 1 if the anchor occurs in multiple documents.
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("place", "<u2"), ("use", "u1")])
_ROUTE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("block", "<u4"), ("place", "<u2"), ("salt_bits", "u1")]
)
_MESSAGES_SCHEMA = "shard LONG, block LONG, records BINARY"
_CHUNKS_SCHEMA = (
    "route LONG, salted BOOLEAN, id LONG, text_hash LONG, start LONG, text BINARY"
)


class _Segments(NamedTuple):
    """Runs of windows with the same document and anchor, sorted by anchor. Positions are relative to the block."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def route_chunks(
    texts_df: DataFrame, window_size: int, copies_per_route: int
) -> DataFrame:
    """Return ``route``, ``salted``, the row key, ``start`` and ``text`` for each chunk.

    If a window occurs in two documents, each occurrence falls in exactly one chunk. Those chunks either share
    a route or are all ``salted`` across routes that receive about ``copies_per_route`` of them each.
    """
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    blocks = assign_blocks(
        texts_df, _BLOCK_BYTES, at_least=_BLOCKS_PER_SHARD * parallelism
    )
    num_shards = math.ceil(blocks.count / _BLOCKS_PER_SHARD)
    occurrences_df = blocks.rows.groupBy("block").applyInArrow(
        lambda rows: _emit_anchor_occurrences(rows, window_size, num_shards),
        _MESSAGES_SCHEMA,
    )
    routes_df = occurrences_df.groupBy("shard").applyInArrow(
        lambda messages: _assign_routes(messages, copies_per_route), _MESSAGES_SCHEMA
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(routes_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, route_messages: _extract_chunks(
            rows, route_messages, window_size, num_shards
        ),
        _CHUNKS_SCHEMA,
    )


def _emit_anchor_occurrences(
    rows: pa.Table, window_size: int, num_shards: int
) -> pa.Table:
    """Emit one occurrence record per distinct anchor in a block."""
    segments = _segments(
        *unpack_records(_sort_deterministically(rows)["text"]), window_size, num_shards
    )
    first_indices, counts = runs(changes(segments.anchor))
    occurrences = np.empty(len(first_indices), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = segments.anchor[first_indices]
    occurrences["place"] = segments.start[first_indices] // _POSITION_UNIT_BYTES
    occurrences["use"] = 2 * _ceil_log2(counts) + (
        segments.row[first_indices] != segments.row[first_indices + counts - 1]
    )
    shard_ids = (segments.anchor[first_indices] >> 32).astype(np.int64)
    starts, sizes = runs(changes(shard_ids))
    block_ids = np.full(len(starts), rows["block"][0].as_py())
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": block_ids,
            "records": pack_records(occurrences, sizes),
        }
    )


def _assign_routes(messages: pa.Table, copies_per_route: int) -> pa.Table:
    """For each anchor shared by multiple documents, send its first position to every block that contains it."""
    messages = messages.sort_by("block")
    occurrences, sizes = unpack_records(messages["records"], _OCCURRENCE_DTYPE)
    block_ids = np.repeat(messages["block"].to_numpy(), sizes)
    order = stable_argsort(occurrences["anchor"].astype(np.uint64) << 32)
    starts, counts = runs(changes(occurrences["anchor"][order]))
    is_shared = (counts > 1) | (occurrences["use"][order[starts]] % 2 == 1)
    starts = starts[is_shared]
    counts = counts[is_shared]

    shared_indices = order[ragged_range(starts, counts)]
    first_indices = order[starts]
    estimated_counts = np.add.reduceat(
        1 << (occurrences["use"][shared_indices] // 2).astype(np.int64),
        lengths_to_offsets(counts)[:-1],
    )
    routes = np.empty(len(first_indices), _ROUTE_DTYPE)
    routes["anchor"], routes["place"] = (
        occurrences["anchor"][first_indices],
        occurrences["place"][first_indices],
    )
    routes["block"], routes["salt_bits"] = block_ids[first_indices], _ceil_log2(
        np.ceil(estimated_counts / copies_per_route)
    )

    block_order = np.argsort(shared_indices)
    target_blocks = block_ids[shared_indices[block_order]]
    starts, sizes = runs(changes(target_blocks))
    shard_ids = np.full(len(starts), messages["shard"][0].as_py())
    packed_routes = pack_records(np.repeat(routes, counts).take(block_order), sizes)
    return pa.table(
        {"shard": shard_ids, "block": target_blocks[starts], "records": packed_routes}
    )


def _extract_chunks(
    rows: pa.Table, route_messages: pa.Table, window_size: int, num_shards: int
) -> pa.Table:
    """Merge adjacent segments with the same route and extract their text from the block."""
    rows = _sort_deterministically(rows)
    data, lengths = unpack_records(rows["text"])
    segments, routes = _with_routes(
        _segments(data, lengths, window_size, num_shards), route_messages
    )
    num_salts = np.uint64(1) << routes["salt_bits"]
    salt = (
        mix_hash(
            (rows["block"][0].as_py() << 32) + segments.start // _POSITION_UNIT_BYTES
        )
        % num_salts
    )
    route_keys = mix_hash(
        mix_hash(routes["block"].astype(np.uint64) << 16 | routes["place"])
        + num_salts
        + salt
    ).view(np.int64)

    ends = segments.start + segments.windows
    first_indices, counts = runs(
        changes(route_keys, segments.row) | (segments.start != np.roll(ends, 1))
    )
    row_indices = segments.row[first_indices]
    starts = segments.start[first_indices]
    sizes = ends[first_indices + counts - 1] - starts + window_size - 1
    return pa.table(
        {
            "route": route_keys[first_indices],
            "salted": num_salts[first_indices] > 1,
            **{name: rows[name].take(row_indices) for name in ROW_KEY},
            "start": starts - lengths_to_offsets(lengths)[row_indices],
            "text": pack_records(data[ragged_range(starts, sizes)], sizes),
        }
    )


def _with_routes(
    segments: _Segments, route_messages: pa.Table
) -> tuple[_Segments, np.ndarray]:
    """Inner-join segments to routes on anchor and return both in text order."""
    routes, sizes = unpack_records(route_messages["records"], _ROUTE_DTYPE)
    anchors = (
        np.repeat(route_messages["shard"].to_numpy(), sizes).astype(np.uint64) << 32
        | routes["anchor"]
    )
    first_indices = np.searchsorted(segments.anchor, anchors)
    counts = np.searchsorted(segments.anchor, anchors, "right") - first_indices
    matched_indices = ragged_range(first_indices, counts)
    order = np.argsort(segments.start[matched_indices])
    return _Segments(
        *(column[matched_indices[order]] for column in segments)
    ), np.repeat(routes, counts).take(order)


def _segments(
    data: np.ndarray, lengths: np.ndarray, window_size: int, num_shards: int
) -> _Segments:
    offsets = lengths_to_offsets(lengths)
    window_start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[::_POSITION_UNIT_BYTES] = is_boundary[offsets] = is_boundary[
        window_start_limits
    ] = True
    is_boundary = is_boundary[: max(0, len(data) - window_size + 1)]
    anchor_batches = [np.empty(0, np.uint64)]
    for start in range(0, len(is_boundary), _HASH_BATCH_BYTES):
        anchors = _anchors(
            data[start : start + _HASH_BATCH_BYTES + window_size - 1], window_size
        )
        is_boundary[start : start + len(anchors)] |= changes(anchors)
        anchor_batches.append(anchors[is_boundary[start : start + len(anchors)]])

    starts, window_counts = runs(is_boundary)
    row_indices = np.repeat(
        np.arange(len(lengths)), np.diff(np.searchsorted(starts, offsets))
    )
    valid_indices = np.flatnonzero(starts < window_start_limits[row_indices])
    hashes = mix_hash(np.concatenate(anchor_batches)[valid_indices])
    anchor_keys = (
        assign_shards(hashes, num_shards).astype(np.uint64) << 32 | hashes & 0xFFFFFFFF
    )
    order = stable_argsort(anchor_keys << (32 - num_shards.bit_length()))
    return _Segments(
        anchor_keys[order],
        *(
            column[valid_indices[order]]
            for column in (row_indices, starts, window_counts)
        ),
    )


def _anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor of every window using a sliding minimum whose width doubles at each step."""
    anchor_length = math.ceil(window_size * _ANCHOR_FRACTION)
    min_hashes = byte_window_hashes(data, anchor_length)
    width = 1
    while step := min(width, window_size - anchor_length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Sort by row key. Shuffle order is nondeterministic, but a retried task must emit the same positions."""
    return rows.sort_by([(name, "ascending") for name in ROW_KEY])


def _ceil_log2(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(counts)).astype(np.uint8)
