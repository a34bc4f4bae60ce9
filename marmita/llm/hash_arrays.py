"""A read-only lookup table from 64-bit hashes to count rows, stored as sorted arrays that tasks write and memory-map.

The table is range-partitioned by hash into shards of bounded size, each an uncompressed Arrow file in a shared
folder. No process loads the full table: a worker holds only the pages it accesses in memory.

Each key takes under six bytes. Sorted hashes share their leading bits, so a directory holds the offset of
each bucket of about eight keys, and only the next 32 bits are stored. The false positive rate for missing keys
is about two per billion lookups. The most frequent count rows are dictionary-encoded.
"""

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from marmita.llm.arrays import changes, distinct_keys, lengths_to_offsets, runs
from marmita.llm.hashing import row_hashes, assign_shards

BYTES_PER_KEY = 6

_KEYS_PER_BUCKET = 8
_UNCOMMON = 255
# Each mapped shard counts toward the default limit of 65,530 memory maps per process.
_MAPPED_SHARDS = 4096


class Shard(NamedTuple):
    """The encoded keys and counts for one hash range.

    ``layout`` holds the minimum key, the number of key bits below the bucket prefix, the number of dropped
    bits, and the row width. ``rows`` holds the dictionary entries, followed by the rows for the keys at the
    indices in ``uncommon``.
    """

    layout: np.ndarray
    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    uncommon: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, exact: bool) -> Self:
        """Build a shard from one or more keys in ascending order. An ``exact`` shard retains all key bits."""
        dtype = np.dtype(np.uint64 if exact else np.uint32)
        deltas = keys - keys[0]
        low_bits = max(
            0,
            int(deltas[-1]).bit_length()
            - (len(keys) // _KEYS_PER_BUCKET + 1).bit_length(),
        )
        dropped_bits = max(0, low_bits - 8 * dtype.itemsize)
        directory = lengths_to_offsets(
            np.bincount((deltas >> low_bits).view(np.int64))
        ).astype(np.int32)

        distinct_hashes, key_to_row = distinct_keys(row_hashes(counts))
        common_indices = np.argsort(-np.bincount(key_to_row), kind="stable")[:_UNCOMMON]
        row_to_code = np.full(len(distinct_hashes), _UNCOMMON, np.uint8)
        code_to_key = np.zeros(_UNCOMMON + 1, np.int64)
        row_to_code[common_indices] = np.arange(len(common_indices))
        codes = row_to_code[key_to_row]
        code_to_key[codes] = np.arange(len(keys))
        uncommon_indices = np.flatnonzero(codes == _UNCOMMON)
        rows = counts[
            np.concatenate([code_to_key[:_UNCOMMON], uncommon_indices])
        ].ravel()

        layout = np.array([keys[0], low_bits, dropped_bits, counts.shape[1]], np.uint64)
        return cls(
            layout,
            directory,
            (deltas >> dropped_bits).astype(dtype),
            codes,
            uncommon_indices,
            rows,
        )

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if missing, using binary search within its bucket."""
        min_key, low_bits, dropped_bits, _ = self.layout
        deltas = keys - min_key
        buckets = np.minimum(deltas >> low_bits, len(self.directory)).view(np.int64)
        indices, bucket_ends = (
            self.directory.take(idx, mode="clip").astype(np.int64)
            for idx in (buckets, buckets + 1)
        )
        targets = (deltas >> dropped_bits).astype(self.remainders.dtype)
        for bit in reversed(range(int((bucket_ends - indices).max()).bit_length())):
            probe = indices + ((1 << bit) - 1)
            indices += (
                (probe < bucket_ends)
                & (self.remainders.take(probe, mode="clip") < targets)
            ) * (1 << bit)
        return np.where(
            (indices < bucket_ends)
            & (self.remainders.take(indices, mode="clip") == targets),
            indices,
            -1,
        )

    def counts_at(self, indices: np.ndarray) -> np.ndarray:
        row_indices = self.codes.take(indices).astype(np.int64)
        uncommon_indices = np.flatnonzero(row_indices == _UNCOMMON)
        row_indices[uncommon_indices] += np.searchsorted(
            self.uncommon, indices[uncommon_indices]
        )
        return self.rows.reshape(-1, self.layout[3]).take(row_indices, axis=0)

    def all_counts(self) -> np.ndarray:
        return self.counts_at(np.arange(len(self.codes)))

    def exact_keys(self) -> np.ndarray:
        """Reconstruct the original keys. Only valid if the shard retains all key bits."""
        return self.layout[0] + self.remainders


@dataclass(frozen=True)
class HashArrays:
    """Table metadata: the shard ``folder``, the number of keys in each shard, and the number of counts per key."""

    folder: str
    sizes: list[int]
    width: int

    @property
    def size(self) -> int:
        return sum(self.sizes)


class MappedArrays:
    """Worker-side table reader that lazily memory-maps each shard on first lookup."""

    def __init__(self, table: HashArrays):
        self._table = table
        self._ranks_before = lengths_to_offsets(table.sizes)
        self._shard = lru_cache(_MAPPED_SHARDS)(partial(map_shard, table.folder))
        self.size = int(self._ranks_before[-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's rank in the table and its counts, or -1 and zeros if missing. ``keys`` must be ascending."""
        ranks = np.full(len(keys), -1)
        counts = np.zeros((len(keys), self._table.width), np.int64)
        shard_ids = assign_shards(keys, len(self._table.sizes))
        for start, length in zip(*runs(changes(shard_ids)), strict=True):
            shard_id = int(shard_ids[start])
            key_slice = slice(start, start + length)
            if self._table.sizes[shard_id]:
                indices = self._shard(shard_id).places_of(keys[key_slice])
                ranks[key_slice] = np.where(
                    indices < 0, -1, self._ranks_before[shard_id] + indices
                )
                counts[key_slice] = self._shard(shard_id).counts_at(
                    np.maximum(indices, 0)
                )
        counts[ranks < 0] = 0
        return ranks, counts

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return self.find(keys)[1]


def write_shard(folder: str, number: int, shard: Shard) -> None:
    """Write a shard atomically, so task retries and concurrent attempts are safe."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in shard._asdict().items()
        }
    )
    filesystem, path = _locate(folder, number)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def has_shard(folder: str, number: int) -> bool:
    filesystem, path = _locate(folder, number)
    return filesystem.get_file_info(path).is_file


def map_shard(folder: str, number: int) -> Shard:
    """Memory-map a shard. A shard on a remote filesystem is first downloaded and cached on the executor."""
    filesystem, path = _locate(folder, number)
    with pa.memory_map(
        path
        if isinstance(filesystem, fs.LocalFileSystem)
        else _fetch_to_executor(filesystem, path)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return Shard(*(batch[name].values.to_numpy() for name in Shard._fields))


def _locate(folder: str, number: int) -> tuple[fs.FileSystem, str]:
    """Return a shard's filesystem and path. ``folder`` is Hadoop-qualified, so local paths are not URL-encoded."""
    is_local = folder.startswith("file:")
    filesystem, path = (
        (fs.LocalFileSystem(), folder.removeprefix("file:"))
        if is_local
        else fs.FileSystem.from_uri(folder)
    )
    return filesystem, f"{path}/{number}.arrow"


def _fetch_to_executor(filesystem: fs.FileSystem, path: str) -> str:
    """Cache a file in this executor's SparkFiles directory and return its local path."""
    local_path = Path(
        SparkFiles.getRootDirectory(), f"{uuid.uuid5(uuid.NAMESPACE_URL, path)}.arrow"
    )
    if not local_path.exists():
        temp_path = f"{local_path.absolute()}.{uuid.uuid4().hex}"
        fs.copy_files(
            path,
            temp_path,
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, local_path)
    return str(local_path)
