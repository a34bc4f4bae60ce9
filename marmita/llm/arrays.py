"""Small NumPy and Arrow helpers for the work that tasks do on their blocks of rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes add up to at most ``limit``. A larger item stands alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks whose ``text`` column has at most ``limit`` bytes, or a single row."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of the items starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``lengths`` numbers from ``starts``, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows that begin where ``opens`` is true."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit keys.

    NumPy sorts values several times faster than indexes, so each index rides in the low bits of its
    key. Keys that tie in the remaining bits, which hashes seldom do, are put right afterwards.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    riding = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    riding.sort()
    order = (riding & low).view(np.int64)
    ordered = keys[order]
    return (
        order[np.argsort(ordered, kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct unsigned 64-bit keys in ascending order, and the place of each given key among them."""
    order = stable_argsort(keys)
    ordered = keys[order]
    opens = changes(ordered)
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(opens) - 1
    return ordered[opens], places


def narrow_to_bytes(values: np.ndarray, size: int) -> np.ndarray:
    """A matrix of 64-bit integers as a matrix of bytes, with the lowest ``size`` bytes of each."""
    rows, columns = values.shape
    lowest = np.ndarray(
        values.size, f"V{size}", np.ascontiguousarray(values, "<i8"), strides=8
    )
    return lowest.copy().view(np.uint8).reshape(rows, columns * size)


def widen_from_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """The reverse of :func:`narrowed`."""
    rows, columns = len(data), data.shape[1] // size
    overlapping = np.ndarray(
        rows * columns, "<u8", np.pad(data.ravel(), (0, 8)), strides=size
    )
    return (
        (overlapping & np.uint64(256**size - 1)).view(np.int64).reshape(rows, columns)
    )


def pack_records(records: np.ndarray, counts: Iterable[int]) -> pa.Array:
    """Consecutive groups of ``counts`` records, each group as one binary value.

    A shuffle spends more on a row than on a small record, so records that go the same way share a row.
    """
    offsets = pa.array(lengths_to_offsets(counts) * records.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], data]
    )


def unpack_records(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The records in binary values, laid end to end, and how many each value holds."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.empty(0, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    records = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return records, np.diff(offsets) // records.itemsize
