"""64-bit hashes of words and sliding windows, deterministic across processes and runs."""

from functools import reduce

import numpy as np
from xxhash import xxh3_64_intdigest

from marmita.llm.arrays import lengths_to_offsets

# SplitMix64 constants: the increment, also used here as the polynomial hash base, and the two multipliers.
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LONG_WORD_BYTES = 32
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace (space and 0x09 to 0x0D)."""
    return text.lower().split()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, as tokenized by :func:`split_words`, and the word count of each text.

    Words are hashed directly from the buffer, eight bytes at a time; only rare long words become Python objects.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix_hash(
        extended(
            uint64_windows[starts] & _LOW_BYTES.take(lengths, mode="clip"),
            lengths.view(np.uint64),
        )
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_indices = np.flatnonzero(lengths > offset)
        next_chunks = uint64_windows[
            starts[remaining_indices] + offset
        ] & _LOW_BYTES.take(lengths[remaining_indices] - offset, mode="clip")
        hashes[remaining_indices] = mix_hash(hashes[remaining_indices] ^ next_chunks)
    for idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[idx] = xxh3_64_intdigest(
            joined[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += _BASE
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def extended(hashes: np.ndarray, following: np.ndarray, length: int = 1) -> np.ndarray:
    """Extend each polynomial hash with a suffix of ``length`` symbols whose hash is ``following``."""
    combined = hashes * pow(_BASE, length, 2**64)
    combined += following
    return combined


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of each window of ``width`` symbols. The symbols must already be hashes.

    Windows are built by doubling rather than sliding, which takes about ``log2(width)`` passes over the array.
    """
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = extended(
            hashes[:-current_width], hashes[current_width:], current_width
        )
        current_width = 2 * current_width
        if bit == "1":
            hashes = extended(hashes[:-1], symbols[current_width:])
            current_width = current_width + 1
    return hashes


_BYTE_HASHES = mix_hash(np.arange(256))


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of each window of ``width`` bytes."""
    return window_hashes(_BYTE_HASHES.take(data), width)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each hash to one of ``num_shards`` equal ranges. Sorted hashes are therefore also sorted by shard."""
    return ((keys >> 32) * num_shards >> 32).view(np.int64)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of 64-bit integers."""
    return mix_hash(reduce(extended, rows.view(np.uint64).T))
